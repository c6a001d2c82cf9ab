"""Per-partition file operations on a landing folder that Spark's data sources do not provide.

This module is pickled by value for the executors, so it must not import the rest of the package.
"""

import posixpath
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql.pandas.types import from_arrow_type

Batches = Iterable[pa.RecordBatch]

_BATCH_ROWS = 20_000
_BATCH_BYTES = 4 * 2**20
_FILE_METADATA_SCHEMA = pa.schema(
    {
        "exists": pa.bool_(),
        "bytes_now": pa.int64(),
        "rows": pa.int64(),
        "layout": pa.string(),
    }
)


def list_folders(
    batches: Batches, root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each key with a null size into its file entry or, for a folder, the folder's contents."""
    filesystem, base_path = _open_filesystem(root)

    def list_entries(key: str) -> Iterator[tuple[str, int | None, int]]:
        path = posixpath.join(base_path, key)
        path_info = filesystem.get_file_info(path)
        selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
        for entry in (
            [path_info] if path_info.is_file else filesystem.get_file_info(selector)
        ):
            if entry.is_file or not recursive:
                size = entry.size if entry.is_file else None
                yield entry.path.removeprefix(base_path).lstrip("/"), size, (
                    entry.mtime_ns or 0
                ) // 1000

    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        unresolved_keys = (
            batch["source_file"].filter(batch["size_bytes"].is_null()).to_pylist()
        )
        for entries in batched(
            chain.from_iterable(map(list_entries, unresolved_keys)), _BATCH_ROWS
        ):
            yield pa.record_batch(list(zip(*entries)), schema=batch.schema)


def write_files(batches: Batches, root: str) -> Iterator[pa.RecordBatch]:
    """Atomically write each file's `content` to its `object_key`, and yield the file count.

    Consecutive rows with the same key are concatenated into one file.
    """
    filesystem, base_path = _open_filesystem(root)
    rows = (
        row
        for batch in batches
        for row in zip(batch["object_key"].to_pylist(), batch["content"])
    )
    file_count = 0
    ensure_folder = lru_cache(_BATCH_ROWS)(filesystem.create_dir)
    for key, parts in groupby(rows, itemgetter(0)):
        path = posixpath.join(base_path, key)
        folder = posixpath.dirname(path)
        temp_path = f"{folder}/.{uuid4().hex}.part"
        ensure_folder(folder)
        with filesystem.open_output_stream(temp_path) as stream:
            for _, content in parts:
                stream.write(content.as_buffer())
        filesystem.move(temp_path, path)
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def prepare_files(
    batches: Batches, root: str, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Add `exists` and `bytes_now` for each file, plus `rows` and `layout` if it has a valid Parquet footer.

    Files flagged `is_copied` are copied to their `path`. Storage errors fail the task.
    """
    filesystem, base_path = _open_filesystem(root)

    def prepare_file(file: dict) -> dict:
        try:
            source = filesystem.open_input_file(
                posixpath.join(base_path, file["source_file"])
            )
        except FileNotFoundError:
            return {"exists": False}
        with source:
            if file["is_copied"]:
                target_filesystem, target_path = _open_filesystem(file["path"])
                target_filesystem.create_dir(posixpath.dirname(target_path))
                with target_filesystem.open_output_stream(target_path) as target:
                    target.upload(source)
            footer = (
                _read_footer(source, columns) if file["format"] == "parquet" else {}
            )
            return {"exists": True, "bytes_now": source.size()} | footer

    for batch in batches:
        metadata = pa.RecordBatch.from_pylist(
            [prepare_file(file) for file in batch.to_pylist()], _FILE_METADATA_SCHEMA
        )
        yield pa.record_batch(
            batch.columns + metadata.columns,
            batch.schema.names + _FILE_METADATA_SCHEMA.names,
        )


def read_files(batches: Batches, root: str) -> Iterator[pa.RecordBatch]:
    """Yield each `source_file` with its full `content`, in batches of a few megabytes."""
    keys, contents, buffered_bytes = [], [], 0
    for key, content in _iter_file_contents(batches, root):
        keys.append(key)
        contents.append(content)
        buffered_bytes += len(key) + len(content)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch({"source_file": keys, "content": contents})
            keys, contents, buffered_bytes = [], [], 0
    if keys:
        yield pa.record_batch({"source_file": keys, "content": contents})


def read_parquet_files(
    batches: Batches, root: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read each file's rows, cast to `schema` and tagged with `source_file`, up to its first corrupt batch."""

    def parse_file(key: str, content: bytes) -> Iterator[pa.Table]:
        with suppress(pa.ArrowException, OSError, KeyError):
            file = parquet.ParquetFile(
                pa.BufferReader(content), coerce_int96_timestamp_unit="us"
            )
            present_columns = [
                name for name in schema.names if name in file.schema_arrow.names
            ]
            for batch in file.iter_batches(
                _BATCH_ROWS, columns=present_columns, use_threads=False
            ):
                arrays = (
                    batch[name] if name in present_columns else pa.nulls(len(batch))
                    for name in schema.names
                )
                cast_arrays = [
                    array.cast(data_type)
                    for array, data_type in zip(arrays, schema.types)
                ]
                yield pa.table(
                    [*cast_arrays, pa.repeat(key, len(batch))],
                    [*schema.names, "source_file"],
                )

    return _rebatch_tables(
        table
        for file in _iter_file_contents(batches, root)
        for table in parse_file(*file)
    )


def _iter_file_contents(batches: Batches, root: str) -> Iterator[tuple[str, bytes]]:
    filesystem, base_path = _open_filesystem(root)
    for batch in batches:
        for key in batch["source_file"].to_pylist():
            with filesystem.open_input_file(posixpath.join(base_path, key)) as source:
                yield key, source.read()


def _read_footer(file: pa.NativeFile, columns: Sequence[str]) -> dict:
    """Parse the Parquet footer in memory, so that corruption can be distinguished from storage errors."""

    def read_tail(length: int) -> bytes:
        return file.read_at(min(length, file.size()), max(file.size() - length, 0))

    trailer = read_tail(8)
    footer = (
        read_tail(8 + int.from_bytes(trailer[:4], "little"))
        if trailer.endswith(b"PAR1")
        else b""
    )
    try:
        metadata = parquet.read_metadata(pa.BufferReader(footer))
        types = {
            field.name: field.type
            for field in metadata.schema.to_arrow_schema()
            if field.type != pa.null()
        }
        int96_columns = {
            column.name for column in metadata.schema if column.physical_type == "INT96"
        }
        types |= dict.fromkeys(int96_columns, pa.timestamp("us"))
        schema_ddl = ", ".join(
            f"{name} {_spark_type(types[name])}" for name in columns if name in types
        )
    except (pa.ArrowException, OSError, TypeError, UnicodeDecodeError):
        return {}
    return {"rows": metadata.num_rows, "layout": schema_ddl or "no_sales_column string"}


def _spark_type(kind: pa.DataType) -> str:
    if pa.types.is_unsigned_integer(kind):
        return "decimal(20,0)" if kind == pa.uint64() else "bigint"
    if pa.types.is_time(kind) or pa.types.is_timestamp(kind) and kind.unit == "ns":
        raise TypeError(f"Spark cannot read {kind}")
    return from_arrow_type(kind, prefer_timestamp_ntz=True).simpleString()


def _rebatch_tables(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Combine small tables and split large ones into batches before sending them to the JVM."""
    buffer, buffered_rows = [], 0
    for table in tables:
        for batch in table.to_batches(_BATCH_ROWS):
            buffer.append(batch)
            buffered_rows += len(batch)
            if buffered_rows >= _BATCH_ROWS:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def _open_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified Hadoop path, which is not percent-encoded."""
    scheme, _, location = root.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
