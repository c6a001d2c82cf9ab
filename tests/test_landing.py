"""Tests for listing, reading and validating uploaded files. The corrupt files are synthetic."""

import io
import random
import re
from datetime import datetime

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from tests.builders import (
    NOON_UTC,
    csv_bytes,
    make_df,
    json_bytes,
    order,
    parquet_bytes,
    sale,
    upload,
)
from tests.comparison import assert_tables_equal, rows_of, sorted_column_values
from tests.uploads import csv_records, decode_uploads, read_uploads
from tillhouse.audits.queries import file_structure_check
from tillhouse.plans.runs import Run
from tillhouse.plans.validation import validate_landing
from tillhouse.schemas import SALES_COLUMNS
from tillhouse.sources import file_tasks, landing


def test_manifest_lists_supported_files_with_exact_keys(spark, tmp_path):
    supported = [
        "raw/.hidden.json",
        "raw/_a b+c%20[1]:é.csv",
        "raw/a/b/c/d/e=1/deep.parquet",
        "raw/empty.csv",
    ]
    ignored = [
        "raw/a.CSV",
        "raw/a.csv.gz",
        "raw/notes.txt",
        "archive/raw/a.csv",
        "raw/folder.csv/inner.txt",
    ]
    root = upload(
        tmp_path / "drop zone %41",
        dict.fromkeys(supported + ignored, b"x") | {"raw/empty.csv": b""},
    )
    manifest_df = landing.file_manifest(spark, root).select("source_file", "size_bytes")
    assert rows_of(manifest_df) == list(zip(supported, [1, 1, 1, 0]))


def parquet_from_columns(**columns) -> bytes:
    buffer = io.BytesIO()
    parquet.write_table(
        pa.table(columns),
        buffer,
        row_group_size=10_000,
        compression=None,
        use_dictionary=False,
    )
    return buffer.getvalue()


CSV_CASES = {
    "reordered": (b"region,order_id\nNorth,A\n", [("A", "North")]),
    "unknown_and_missing": (b"note,order_id,Region\nx,A,North\n", [("A", None)]),
    "marked_with_crlf": (
        b"\xef\xbb\xbf\r\norder_id,region\r\n\r\nA,North\r\n",
        [("A", "North")],
    ),
    "ragged": (b"order_id,region\nA\nB,South,surplus", [("A", None), ("B", "South")]),
    "quoted": (b'"order_id",region\nA,"x,""y""\r\n\nz"\n', [("A", 'x,"y"\r\n\nz')]),
    "empty_fields": (
        b'order_id,region\n"",\nNA, \n,\n',
        [("NA", " "), (None, None), (None, None)],
    ),
    "backslash": (b'order_id,region\n"A\\",\\N\n', [("A\\", "\\N")]),
    "latin_1": (b"order_id,region\nA,R\xedo\n", [("A", "R\ufffdo")]),
    "lone_carriage_return": (b"order_id,region\nA,x\ry\n", [("A", "x\ry")]),
    "repeated_header_line": (
        b"order_id,region\norder_id,region\n",
        [("order_id", "region")],
    ),
    "one_column": (b'order_id\n""\n\n#A\n', [("#A", None), (None, None)]),
    "no_known_column": (b"a;b\n1;2\n", [(None, None)]),
    "very_long_field": (
        b"order_id,region\nA," + b"r" * 3_000_000,
        [("A", "r" * 3_000_000)],
    ),
    "stray_quote": (
        b'order_id,region\nA,27" wide\nB,"x\ny"\n',
        [("A", '27" wide'), ("B", "x\ny")],
    ),
    "never_closed": (b'order_id,region\nA,"x\nB,y\n', [("A", '"x'), ("B", "y")]),
    "header_of_two_lines": (b'"a\nb",order_id\n1,A\n', [("A", None)]),
    "header_only": (b"order_id,region", []),
    "blank": (b"\n\r\n", []),
}
JSON_CASES = {
    "as_written": (
        b'{"order_id": 1.50, "region": true}\n{"order_id": -1E2}\n',
        [("-1E2", None), ("1.50", "true")],
    ),
    "empty_text": (
        b'{"order_id": "", "region": null, "extra": [1]}\r\n{}',
        [("", None), (None, None)],
    ),
    "broken_lines": (
        b'{"order_id": "A"\n[{}]\n7\n\n{} x\n{"a": NaN}\n{"order_id": "B"}',
        [("B", None)],
    ),
    "numbers_in_text": (
        b'{"order_id": "a\\"1 \\\\ud800", "region": 0}\n{1: 2}\n{"a": 01}',
        [('a"1 \\ud800', "0")],
    ),
    "surrogate_pair": (
        b'{"order_id": "\\ud83d\\ude00", "marker": []}',
        [("\U0001f600", None)],
    ),
    "lone_surrogate": (b'{"order_id": "\\ud800"}', [("\ufffd", None)]),
}
PARQUET_CASES = {
    "other_types": (
        parquet_from_columns(order_id=pa.array([7], pa.uint32()), region=[1.5]),
        [("7", "1.5")],
    ),
    "other_case": (
        parquet_from_columns(
            order_id=pa.array(["A"]).dictionary_encode(), Region=["North"]
        ),
        [("A", None)],
    ),
    "no_known_column": (parquet_from_columns(note=[1, 2]), [(None, None)] * 2),
    "unreadable_type": (
        parquet_from_columns(
            order_id=pa.array([datetime(2024, 1, 1)], pa.timestamp("ns"))
        ),
        [],
    ),
    "whole": (parquet_bytes(order("A")), [("A", "North")]),
    "cut_off": (parquet_bytes(order("A"))[:-20], []),
    "zeroed_pages": (b"PAR1" + bytes(200) + parquet_bytes(order("A"))[204:], []),
}
CASES = {
    f"raw/{name}.{suffix}": case
    for suffix, cases in {
        "csv": CSV_CASES,
        "json": JSON_CASES,
        "parquet": PARQUET_CASES,
    }.items()
    for name, case in cases.items()
}


@pytest.fixture(scope="module")
def scanned(spark, tmp_path_factory):
    root = upload(
        tmp_path_factory.mktemp("cases"),
        {key: content for key, (content, _) in CASES.items()},
    )
    return rows_of(
        landing.multi_format_scan(spark, root).select(
            "source_file", "order_id", "region"
        )
    )


@pytest.mark.parametrize("key", CASES)
def test_each_file_is_parsed_with_its_own_header_and_format(scanned, key):
    assert [row[1:] for row in scanned if row[0] == key] == CASES[key][1]


def test_parquet_values_are_cast_to_raw_feed_strings(spark, tmp_path):
    root = upload(tmp_path, {"raw/a.parquet": parquet_bytes(order("A"))})
    assert rows_of(landing.multi_format_scan(spark, root)) == [
        (*sale("A", "raw/a.parquet").values(), "parquet")
    ]


@pytest.mark.parametrize("piece_bytes", [1, 7, 100, 1000])
def test_file_splits_do_not_drop_or_duplicate_rows(
    spark, configure, tmp_path, piece_bytes
):
    names = ["plain", 'two\n"quoted"\nlines', "é,\U0001f600", "\n\n", '"']
    rows = [sale(f"O{i}", product_name=names[i % len(names)]) for i in range(25)]
    files = {
        "raw/a.csv": b"\xef\xbb\xbf\n" + csv_bytes(*rows, line_end="\r\n"),
        "raw/b.json": json_bytes(*rows),
        "raw/c.parquet": parquet_bytes(
            *(order(row["order_id"]) for row in rows), row_group_size=10
        ),
    }
    root = upload(tmp_path, files)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(piece_bytes),
            "spark.sql.files.maxPartitionNum": "16",
        }
    )
    assert_tables_equal(
        landing.multi_format_scan(spark, root).drop("format"), decode_uploads(files)
    )


@pytest.mark.parametrize("frozen", [True, False])
def test_small_csv_files_are_parsed_once_and_not_shuffled(
    spark, tmp_path, written_plans, frozen
):
    root = upload(
        tmp_path, {"raw/a.csv": csv_bytes(sale("A", product_name="two\nlines"))}
    )
    if frozen:
        landing.scan_files(landing.file_manifest(spark, root), root)
    else:
        landing.csv_scan(spark, root).write.format("noop").mode("append").save()
    _listing_plan, read_plan = written_plans
    assert "Exchange" not in read_plan and read_plan.count("\\G") == 1


def test_lazy_scan_materializes_no_rows_and_parses_json_once_when_filtered(
    spark, tmp_path, written_plans
):
    root = upload(
        tmp_path,
        {"raw/a.csv": b"order_id\nA\nB\n", "raw/b.json": b'{"order_id": "A"}\n{"cut'},
    )
    df = landing.multi_format_scan(spark, root).filter("order_id = 'A'")
    assert sorted_column_values(df, "source_file") == ["raw/a.csv", "raw/b.json"]
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert (plan.count("FileScan text"), plan.count("from_json(")) == (2, 1)
    assert "FileScan text" not in "".join(written_plans)


def test_materialized_scan_is_unaffected_by_overwritten_files(spark, tmp_path):
    root = upload(
        tmp_path, {"raw/a.csv": b"order_id\nA\n", "raw/b.json": b'{"order_id": "B"}'}
    )
    scan = landing.scan_files(landing.file_manifest(spark, root), root)
    upload(
        tmp_path, {"raw/a.csv": b"order_id\nX\n", "raw/b.json": b'{"order_id": "Y"}'}
    )
    assert sorted_column_values(scan.rows, "order_id") == ["A", "B"]


def test_large_file_is_split_evenly_across_partitions(spark, configure, tmp_path):
    content = csv_bytes(*(sale(f"O{i:04d}") for i in range(800)))
    configure({"spark.sql.files.maxPartitionBytes": str(len(content) // 8 + 1)})
    df = landing.csv_scan(spark, upload(tmp_path, {"raw/large.csv": content}))
    assert (
        sorted_column_values(df.groupBy(F.spark_partition_id()).count(), "count")
        == [pytest.approx(100, abs=2)] * 8
    )


@pytest.mark.parametrize("pieces", [1, 40])
def test_unescaped_quote_does_not_split_records_or_skew_partitions(
    spark, as_at_scale, configure, tmp_path, pieces
):
    names = [
        "stray",
        *random.Random(1).choices(["plain", "two\nlines", ",\n", '\n"\n,'], k=2000),
    ]
    content = csv_bytes(
        *(sale(f"O{i}", product_name=name) for i, name in enumerate(names))
    )
    files = {"raw/large.csv": content.replace(b"stray", b'27" monitor')}
    configure({"spark.sql.files.maxPartitionBytes": str(len(content) // pieces + 9)})
    df = landing.csv_scan(spark, upload(tmp_path, files))
    assert_tables_equal(df, decode_uploads(files))
    assert (
        max(sorted_column_values(df.groupBy(F.spark_partition_id()).count(), "count"))
        < len(names) / 4
    )


@pytest.mark.parametrize("mebibytes", [1, 13])
def test_parquet_file_with_corrupt_page_is_skipped_without_failing_scan(
    spark, tmp_path, mebibytes
):
    content = parquet_from_columns(
        order_id=[f"{i:060d}" for i in range(mebibytes * 2**14)]
    )
    footer = parquet.read_metadata(pa.BufferReader(content))
    offset = footer.row_group(footer.num_row_groups - 1).column(0).data_page_offset
    root = upload(
        tmp_path,
        {
            "raw/a.parquet": content,
            "raw/b.parquet": content[:offset] + bytes(40) + content[offset + 40 :],
        },
    )
    scan = landing.scan_files(landing.file_manifest(spark, root), root)
    assert rows_of(scan.rows.groupBy("source_file").count()) == [
        ("raw/a.parquet", mebibytes * 2**14)
    ]
    assert sorted_column_values(scan.files, "read_status") == ["ok", "unreadable"]


def test_special_file_names_are_read_across_multiple_batches(
    spark, tmp_path, monkeypatch
):
    names = [
        ".hidden",
        "_a b",
        "d=1/_x/a+b%20[1]{é}*",
        "c:d/e",
        "_" + "long" * 60,
        "#?;\\",
    ]
    files = {f"raw/{name}.csv": csv_bytes(sale(name)) for name in names}
    files |= {
        "raw/_.json": json_bytes(sale("J")),
        "raw/.parquet": parquet_bytes(order("P")),
    }
    monkeypatch.setattr(landing, "FILES_PER_READ", 5)
    df = landing.multi_format_scan(spark, upload(tmp_path / "drop zone %41", files))
    assert_tables_equal(df.drop("format"), decode_uploads(files))


def test_read_raw_accepts_file_or_directory_and_rejects_missing_or_unsupported_input(
    spark, tmp_path
):
    upload(
        tmp_path,
        {"in/a.csv": csv_bytes(sale("A")), "in/more/b.csv": csv_bytes(sale("B"))},
    )
    assert sorted_column_values(
        landing.read_raw(spark, f"{tmp_path}/in/a.csv"), "order_id"
    ) == ["A"]
    assert sorted_column_values(
        landing.read_raw(spark, f"{tmp_path}/in/"), "order_id"
    ) == ["A", "B"]
    upload(tmp_path, {"sales.txt": csv_bytes(sale("C"))})
    for name in ("elsewhere", "sales.txt"):
        with pytest.raises(FileNotFoundError):
            landing.read_raw(spark, f"{tmp_path}/{name}")


def test_write_objects_rejects_path_traversal(spark, tmp_path):
    traversal_object = {
        "object_key": "raw/../../outside.csv",
        "modified_at": NOON_UTC,
        "content": b"x",
    }
    with pytest.raises(Exception, match="does not name a file inside"):
        landing.write_objects(
            make_df(spark, "landing_files", [traversal_object]), f"{tmp_path}/landing"
        )
    assert not (tmp_path / "outside.csv").exists()


def test_structure_check_matches_reference_implementation(spark, data_dir):
    files = read_uploads(data_dir, (".csv",))
    expected = []
    for key, content in files.items():
        header = next(iter(csv_records(content)), [])
        missing = [name for name in SALES_COLUMNS if name not in header]
        unknown = [name for name in header if name not in SALES_COLUMNS]
        checks = {
            "empty": not header,
            "not_utf8": content.decode(errors="ignore").encode() != content,
            "no_key": "order_id" in missing,
            "drifted": missing or unknown,
            "reordered": tuple(header) != SALES_COLUMNS,
            "ok": True,
        }
        duplicate_of = min(
            (other for other in files if files[other] == content and other < key),
            default=None,
        )
        expected.append(
            (
                key,
                next(filter(checks.get, checks)),
                ",".join(missing),
                ",".join(unknown),
                duplicate_of,
            )
        )
    assert rows_of(file_structure_check(spark, data_dir)) == sorted(expected)


def test_scan_without_supported_files_returns_no_rows(spark, tmp_path):
    assert (
        rows_of(
            landing.multi_format_scan(spark, upload(tmp_path, {"raw/notes.txt": b"x"}))
        )
        == []
    )


@pytest.fixture
def gathered(monkeypatch) -> list[str]:
    """Record the file names that scans collect to the driver during the test."""
    names, original_reader_of = [], landing.reader_of

    def spy_reader_of(file, task_bytes):
        names.extend([file["source_file"]] if "source_file" in file else [])
        return original_reader_of(file, task_bytes)

    monkeypatch.setattr(landing, "reader_of", spy_reader_of)
    return names


def make_bulk_uploads() -> dict[str, bytes]:
    files = {f"raw/{i}.csv": csv_bytes(sale(f"C{i}")) for i in range(40)}
    return files | {
        "raw/_a:b.json": json_bytes(sale("J")),
        "raw/.parquet": parquet_bytes(order("P")),
    }


def test_bulk_scan_collects_only_names_of_large_files_to_driver(
    spark, configure, tmp_path, gathered
):
    files = make_bulk_uploads() | {
        "raw/large.csv": csv_bytes(*(sale(f"L{i}") for i in range(2000)))
    }
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    assert_tables_equal(
        landing.multi_format_scan(spark, upload(tmp_path, files)).drop("format"),
        decode_uploads(files),
    )
    assert gathered == ["raw/large.csv"]


def test_rows_and_statuses_are_independent_of_file_count_threshold(
    spark, monkeypatch, tmp_path
):
    files = {key: content for key, (content, _) in CASES.items()} | {
        "raw/marked.json": b'\xef\xbb\xbf{"order_id": "R\xedo\xf0\x9f"}\r\n \n\xef\xbb\xbf{}\n{"region":\r"x"}',
        "raw/times.parquet": parquet_from_columns(
            order_id=pa.array([2**64 - 1], pa.uint64()),
            product_name=pa.array(["x"], pa.large_string()),
            category=[["a", None]],
            order_date=pa.array([NOON_UTC], pa.timestamp("ms", "Europe/Oslo")),
            quantity=pa.array([3], pa.int8()),
            region=[datetime(2024, 1, 1, 5)],
        ),
        **{f"raw/nothing.{suffix}": b"" for suffix in ("csv", "json", "parquet")},
    }
    root, scans = upload(tmp_path, files), []
    for threshold in (0, len(files)):
        monkeypatch.setattr(landing, "FEW_FILES", threshold)
        scans.append(
            list(
                map(
                    rows_of,
                    landing.scan_files(landing.file_manifest(spark, root), root),
                )
            )
        )
    assert scans[0] == scans[1]


def test_validation_of_many_small_files_collects_no_names_to_driver(
    spark, sandbox, tmp_path, gathered
):
    root = upload(
        tmp_path,
        make_bulk_uploads() | {"raw/empty.csv": b"", "raw/cut.json": b'{"order_id'},
    )
    statuses = sorted_column_values(
        validate_landing(spark, root, Run.start(sandbox.root)), "read_status"
    )
    assert (statuses, gathered) == (["empty", *["ok"] * 42, "unreadable"], [])


def test_notified_file_lookup_does_not_create_arrow_table_per_file(
    tmp_path, monkeypatch
):
    files = make_bulk_uploads()
    table_calls = []
    make_table = pa.table
    schema = pa.schema(
        {
            "source_file": pa.string(),
            "size_bytes": pa.int64(),
            "modified_at": pa.timestamp("us", "UTC"),
        }
    )
    notified_files = pa.RecordBatch.from_pylist(
        [{"source_file": key} for key in [*files, "raw/gone.csv"]], schema
    )
    root = upload(tmp_path, files)
    monkeypatch.setattr(
        pa,
        "table",
        lambda *args, **kwargs: table_calls.append(args) or make_table(*args, **kwargs),
    )
    listing = pa.concat_batches(
        file_tasks.list_folders([notified_files], f"file:{root}", recursive=True)
    ).to_pylist()
    assert {file["source_file"]: file["size_bytes"] for file in listing} == {
        key: len(files[key]) for key in files
    }
    assert table_calls == []


def test_csv_scan_of_many_small_files_collects_no_names_to_driver(
    spark, tmp_path, gathered
):
    df = landing.csv_scan(spark, upload(tmp_path, make_bulk_uploads()))
    assert (sorted_column_values(df, "order_id"), gathered) == (
        sorted(f"C{i}" for i in range(40)),
        [],
    )


def test_validation_broadcasts_only_names_of_corrupt_files(
    spark, sandbox, tmp_path, written_plans
):
    content = parquet_from_columns(order_id=[f"P{i}" for i in range(100)])
    root = upload(
        tmp_path,
        make_bulk_uploads()
        | {"raw/torn.parquet": content[:4] + b"\xff" * 40 + content[44:]},
    )
    statuses = sorted_column_values(
        validate_landing(spark, root, Run.start(sandbox.root)), "read_status"
    )
    assert statuses == [*["ok"] * 42, "unreadable"]
    assert set(
        re.findall(r"BroadcastHashJoin .*, (\w+), Build", "".join(written_plans))
    ) == {"LeftAnti"}
