"""Shared input and output helpers for the operators.

Each operator uses its own working columns. Input columns are packed into a single `row` struct to
avoid name collisions, and an output column replaces an input column of the same name.
Pass-through columns with duplicate names, such as those left by a join, are all preserved.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Number of low bits that `monotonically_increasing_id` uses for the row offset within a partition.
_SEQUENCE_OFFSET_BITS = 33
# Inside `row`, duplicate column names are suffixed with this separator and the column index.
_DUPLICATE_NAME_SEPARATOR = "\x1f"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col("`{}`".format(name.replace("`", "``")))


def text_or_empty(name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(quoted_col(name), F.lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that distinguishes documents even with duplicate or null ids. Sorts by `id`, nulls last."""
    doc_id = quoted_col(id_col)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text"),
    )


def project(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select the given columns, aliased to their keyword names."""
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a `row` struct and add the given columns."""
    return project(_disambiguate_columns(rows), row=F.struct("*"), **columns)


def unpack_rows(rows: DataFrame, outputs: dict[str, Column] | None = None) -> DataFrame:
    """Unpack the `row` struct. Each output replaces the input column of the same name, or is appended."""
    output_columns = {
        name.lower(): column.alias(name) for name, column in (outputs or {}).items()
    }
    columns = {}
    for field in rows.schema["row"].dataType.names:
        name = _original_column_name(field)
        columns[name.lower() if name.lower() in output_columns else field] = F.col(
            "row"
        )[field].alias(name)
    return rows.select(*(columns | output_columns).values())


def with_sequence_ids(rows: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Range-partition and sort the rows, then add an increasing id, `ticket`, consecutive within each partition."""
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return sorted_df.withColumn("ticket", F.monotonically_increasing_id())


def sequence_block_id() -> Column:
    """Return the id of the partition in which a row's sequence id (`ticket`) was generated."""
    return F.shiftright("ticket", _SEQUENCE_OFFSET_BITS)


def replace_column(
    rows: DataFrame,
    input_col: str,
    convert: Callable[[pa.Array], pa.Array],
    output_col: str,
    output_type: DataType,
) -> DataFrame:
    """Replace a column using a Python function, in small batches to limit task memory for large values."""
    rows = _disambiguate_columns(rows)
    other_cols = [
        name
        for name in rows.columns
        if _original_column_name(name).lower()
        not in (input_col.lower(), output_col.lower())
    ]
    positional_df = rows.select(
        *(
            quoted_col(name).alias(f"_{i}")
            for i, name in enumerate([*other_cols, input_col])
        )
    )

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.set_column(len(other_cols), "new", convert(batch.columns[-1]))

    return positional_df.mapInArrow(
        convert_batches, positional_df.schema[:-1].add("new", output_type)
    ).toDF(*map(_original_column_name, other_cols), output_col)


def slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int = 128
) -> Iterator[pa.RecordBatch]:
    """Yield zero-copy slices of at most `rows` rows, to limit how much of a batch is decoded at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts as UTF-8 bytes."""
    return (text.as_buffer().to_pybytes() for text in texts)


def _disambiguate_columns(rows: DataFrame) -> DataFrame:
    lower_names = [name.lower() for name in rows.columns]
    names = (
        (
            f"{name}{_DUPLICATE_NAME_SEPARATOR}{i}"
            if lower_names[i] in lower_names[:i]
            else name
        )
        for i, name in enumerate(rows.columns)
    )
    return rows.toDF(*names)


def _original_column_name(field: str) -> str:
    return field.partition(_DUPLICATE_NAME_SEPARATOR)[0]
