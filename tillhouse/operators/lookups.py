"""Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

Spark splits a skewed join automatically only if no downstream step needs the join's partitioning,
and it learns a computed table's size only after starting to shuffle the other side. Lookups are
therefore materialized and sized first. Small ones are broadcast, and large ones have their hot keys salted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.measures import zero_if_null
from tillhouse.runtime.folders import write_parquet
from tillhouse.runtime.workspace import new_folder

BROADCAST_BYTES = 64 * 2**20

# Per-row memory overhead of a broadcast table.
_ROW_BYTES = 64
# Number of salts per hot key. A key is hot if it holds at least 1 / _SALT_BUCKETS of the rows.
_SALT_BUCKETS = 256


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its estimated in-memory size."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Wrap an already materialized table and estimate its size."""
        return cls(table, table.select(estimate_broadcast_bytes(table)).first()[0])

    @classmethod
    def store(cls, table: DataFrame, path: str | None = None) -> "Lookup":
        """Write the table, by default to a new working folder, and estimate its size during the write."""
        observation = Observation()
        observed = table.observe(
            observation, estimate_broadcast_bytes(table).alias("bytes")
        )
        return cls(
            write_parquet(observed, path or new_folder(table.sparkSession, "lookup")),
            observation.get["bytes"],
        )

    def join(
        self, rows: DataFrame, keys: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run `rows.join(table, keys, how)` as a broadcast or salted join. Supports inner, left, semi and anti."""
        keys = [keys] if isinstance(keys, str) else list(keys)
        if fits_broadcast(self.size_bytes):
            return rows.join(F.broadcast(self.table), keys, how)
        is_hot = _is_hot_key(rows, keys)
        # Derive the salt from the row's content so that a retried task sends the row to the same partition.
        hash_columns = (
            F.col(name).cast("string") if "map<" in dtype else name
            for name, dtype in rows.dtypes
        )
        salt = F.when(
            is_hot, F.pmod(F.hash(*hash_columns), F.lit(_SALT_BUCKETS))
        ).otherwise(0)
        all_salts = F.sequence(F.lit(0), F.when(is_hot, _SALT_BUCKETS - 1).otherwise(0))
        salted_lookup = self.table.withColumn("_salt", F.explode(all_salts)).hint(
            "merge"
        )
        return (
            rows.withColumn("_salt", salt)
            .join(salted_lookup, [*keys, "_salt"], how)
            .drop("_salt")
        )


def join_one_to_one(
    rows: DataFrame, details: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that have one row per key, so that neither is broadcast.

    Spark would choose a broadcast based on file size, which for sorted names is a fraction of the in-memory size.
    """
    return rows.join(details.hint("merge"), key, how)


def estimate_broadcast_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the table's broadcast size in bytes."""
    return zero_if_null(
        F.sum(F.octet_length(F.struct(*table.columns).cast("string")) + _ROW_BYTES)
    )


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a size from `estimate_broadcast_bytes` is within the broadcast threshold."""
    return size_bytes <= BROADCAST_BYTES


def _is_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching hot keys, detected by a frequent-items sketch in one pass over the key columns."""
    key_hash = F.xxhash64(*keys)
    hashes = rows.select(key_hash.alias("key"))
    total_rows, top_keys = hashes.select(
        F.count("*"), F.expr(f"approx_top_k(key, {_SALT_BUCKETS})")
    ).first()
    return key_hash.isin(
        [key for key, count in top_keys if count * _SALT_BUCKETS >= total_rows]
    )
