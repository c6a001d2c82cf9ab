"""Shared fixtures, including a local Spark session and the test data directories."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import write_edge_case_dataset
from tillhouse.datasets.sandbox import Sandbox
from tillhouse.operators import lookups
from tillhouse.runtime.session import local_session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.log.level": "FATAL",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        # Increase the stack size: Spark's scan recurses over empty splits, and some tests use one-byte splits.
        "spark.driver.defaultJavaOptions": "-Xss16m",
    }
    with local_session_builder("tests", cores=8).config(
        map=settings
    ).getOrCreate() as session:
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over a sample dataset and a generated one with many ties, nulls and hot keys."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_data")
    return str(request.getfixturevalue("data_root") / "sf0.01")


@pytest.fixture
def sandbox(spark) -> Sandbox:
    return Sandbox(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that makes the next call to `owner.name` raise. With `after`, the original runs first."""

    def inject_failure(owner: object, name: str, after: bool = False) -> None:
        original = getattr(owner, name)

        def crash(*args, **kwargs):
            monkeypatch.setattr(owner, name, original)
            if after:
                original(*args, **kwargs)
            raise RuntimeError("staged crash")

        monkeypatch.setattr(owner, name, crash)

    return inject_failure


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every write, and fail on cross joins, nested loop joins or row-wise Python UDFs."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    yield plans
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


@pytest.fixture
def counted(spark):
    """Provide a function that returns a pass-through DataFrame and an accumulator counting every read of each row."""

    def track_reads(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return track_reads


@pytest.fixture
def as_at_scale(configure, monkeypatch) -> None:
    """Disable broadcast joins and partition coalescing so that plans match those for large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
