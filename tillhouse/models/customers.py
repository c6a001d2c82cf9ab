"""Customer segmentation and next-quarter purchase and revenue predictions."""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.reports import customer_activity
from tillhouse.functions.measures import zero_if_null, safe_divide, sum_or_zero
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.workspace import materialize

# Half-lives, in days, of the exponentially decayed order counts that capture purchase habits.
_HALF_LIVES = (30, 120, 480)
_DECAYED_ORDER_FEATURES = [f"orders_halved_every_{days}" for days in _HALF_LIVES]
# Churn features: the orders expected since the last purchase at the customer's historical rate,
# and a saturating recency measure in which each additional inactive day adds less.
_MISSED_ORDERS = "(frequency - 1) * recency_days / (tenure_days - recency_days + 30)"
_INACTIVITY_RATIO = "recency_days / (recency_days + 365)"
# Order count at which a customer's own mean order value and the global mean are weighted equally.
_CREDIBILITY_ORDERS = 20


def customer_clusters(
    fact_df: DataFrame, as_of: date | None = None, k: int = 5, n_init: int = 3
) -> DataFrame:
    """Cluster customers by k-means on standardised log recency, frequency and monetary value (RFM).

    Keeps the lowest-cost model of `n_init` runs, since a single run can converge to a poor local optimum.
    """
    customers_df = customer_activity(fact_df, as_of).withColumn(
        "monetary_value", zero_if_null("monetary_value")
    )
    customers_df = materialize(customers_df, "customers")
    if customers_df.isEmpty():
        return customers_df.withColumn("cluster_id", F.lit(0))
    log_rfm_df = customers_df.withColumn(
        "logs",
        array_to_vector(
            F.array(*_log_features("recency_days", "frequency", "monetary_value"))
        ),
    )
    scaled_df = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(log_rfm_df)
        .transform(log_rfm_df)
    )
    # The default, block-wise solver fails if there are fewer distinct points than clusters.
    make_estimator = partial(
        KMeans, k=k, maxIter=50, tol=0.01, solver="row", predictionCol="cluster_id"
    )
    models = run_concurrently(
        fact_df.sparkSession,
        *(partial(make_estimator(seed=seed).fit, scaled_df) for seed in range(n_init)),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(scaled_df)
        .drop("logs", "features")
    )


def repeat_purchase_model(fact_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict each customer's probability of ordering in the quarter starting at `cutoff`, by logistic regression.

    Falls back to the smoothed repeat-purchase rate if there is too little history to train on.
    """
    previous_df, current_df = _build_customer_snapshots(fact_df, cutoff)
    has_repurchased = F.col("next_orders") > 0
    customer_count, buyer_count = previous_df.select(
        F.count("*"), F.count_if(has_repurchased)
    ).first()
    probability = F.lit((buyer_count + 1) / (customer_count + 2))
    if 0 < buyer_count < customer_count:
        features = [
            *_log_features("frequency", _DECAYED_ORDER_FEATURES[1], _MISSED_ORDERS),
            F.expr(_INACTIVITY_RATIO),
        ]
        train_df = previous_df.withColumn("label", has_repurchased.cast("double"))
        probability = 1 / (
            1
            + F.exp(
                -_fit_linear(
                    LogisticRegression(regParam=1e-3, tol=1e-4), train_df, features
                )
            )
        )
    return current_df.select(
        "customer_id",
        "recency_days",
        "frequency",
        has_repurchased.alias("bought_again"),
        probability.alias("probability"),
    )


def customer_value_forecast(fact_df: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each customer's revenue in the quarter starting at `cutoff`.

    Revenue is too heavy-tailed to model directly. Instead, a linear model predicts the order
    count, with sample weights that stop large accounts from dominating the fit. That count is
    multiplied by the customer's mean order value, shrunk towards the global mean. Falls back to
    the previous quarter's revenue if there is no earlier quarter to train on.
    """
    previous_df, current_df = _build_customer_snapshots(fact_df, cutoff)
    predicted_revenue = F.col("previous_revenue").cast("double")
    if not previous_df.filter("next_orders > 0").isEmpty():
        features = [
            *map(F.col, _DECAYED_ORDER_FEATURES),
            F.expr("frequency / (tenure_days + 30)"),
        ]
        train_df = previous_df.withColumn(
            "weight", F.pow(F.col(_DECAYED_ORDER_FEATURES[1]) + 2, -2)
        )
        estimator = LinearRegression(
            labelCol="next_orders", weightCol="weight", regParam=1e-3
        )
        predicted_orders = _fit_linear(estimator, train_df, features)
        global_mean = current_df.select(
            safe_divide(F.sum("past_revenue"), F.sum("frequency"))
        ).first()[0]
        order_value = (F.col("past_revenue") + global_mean * _CREDIBILITY_ORDERS) / (
            F.col("frequency") + _CREDIBILITY_ORDERS
        )
        predicted_revenue = F.greatest(predicted_orders, F.lit(0.0)) * order_value
    return current_df.select(
        "customer_id",
        "previous_revenue",
        F.col("next_revenue").alias("actual_revenue"),
        F.greatest(predicted_revenue, F.lit(0.0)).alias("predicted_revenue"),
    )


def _build_customer_snapshots(
    fact_df: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Build customer snapshots as of one quarter before `cutoff` and as of `cutoff`, in a single scan.

    `next_orders` and `next_revenue` are the outcomes in the quarter after each snapshot. For the
    earlier snapshot that quarter ends at `cutoff`, so training on it does not leak future data.
    """
    order_date = F.col("order_date")
    revenue = F.col("revenue")
    snapshot_date = F.col("start")
    is_past = order_date < snapshot_date
    age_days = F.datediff(snapshot_date, order_date)
    snapshots_df = (
        fact_df.withColumn(
            "start", F.explode(F.array(F.add_months(F.lit(cutoff), -3), F.lit(cutoff)))
        )
        .filter(order_date < F.add_months(snapshot_date, 3))
        .groupBy("customer_id", "start")
        .agg(
            F.count_if(is_past).alias("frequency"),
            F.min(F.when(is_past, age_days)).alias("recency_days"),
            F.max(F.when(is_past, age_days)).alias("tenure_days"),
            *(
                F.sum(F.when(is_past, F.pow(0.5, age_days / half_life))).alias(name)
                for name, half_life in zip(_DECAYED_ORDER_FEATURES, _HALF_LIVES)
            ),
            sum_or_zero(F.when(is_past, revenue)).alias("past_revenue"),
            sum_or_zero(
                F.when(
                    is_past & (order_date >= F.add_months(snapshot_date, -3)), revenue
                )
            ).alias("previous_revenue"),
            F.count_if(~is_past).alias("next_orders"),
            sum_or_zero(F.when(~is_past, revenue)).alias("next_revenue"),
        )
        .filter("frequency > 0")
    )
    snapshots_df = materialize(snapshots_df, "customer_quarters")
    return snapshots_df.filter(snapshot_date < cutoff), snapshots_df.filter(
        snapshot_date == cutoff
    )


def _log_features(*columns: str) -> list[Column]:
    return [F.expr(f"log1p(greatest({name}, 0))") for name in columns]


def _fit_linear(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: list[Column],
) -> Column:
    """Fit a linear model and return its linear predictor as a native column expression, so scoring uses codegen."""
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    return sum(
        (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        ),
        F.lit(model.intercept),
    )
