"""Derive file metadata from object keys and sizes. Keys have the form `raw/<upload date>/<feed>/<name>`."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key prefix that feeds upload to, and the file extensions loaded from it. Both are case-sensitive.
RAW_ZONE = "raw/"
FORMATS = ("csv", "json", "parquet")


def has_supported_suffix(key: str) -> Column:
    """Check whether the key's file extension is one of `FORMATS`."""
    return reduce(
        operator.or_, (F.col(key).endswith(f".{extension}") for extension in FORMATS)
    )


def is_sales_upload(key: str) -> Column:
    """Check whether the key refers to a file of a supported format in the raw zone."""
    return F.col(key).startswith(RAW_ZONE) & has_supported_suffix(key)


def is_safe_path(key: str) -> Column:
    """Check that no key segment is empty, `.` or `..`, to prevent path traversal."""
    return ~F.col(key).rlike(r"(\A|/)\.{0,2}(/|\z)")


def file_suffix(key: str) -> Column:
    """Return the file extension: the part of the key after the last dot."""
    return F.substring_index(key, ".", -1)


def feed(key: str) -> Column:
    """Return the feed name (the third key segment), or null if it is missing."""
    return F.get(F.split(key, "/", 4), 2)


def report_key(key: str) -> Column:
    """Return the object key of a file's quality report."""
    metadata_key = F.replace(F.col(key), F.lit(RAW_ZONE), F.lit("metadata/"))
    return F.replace(metadata_key, F.lit(".csv"), F.lit("_metadata.json"))


def mebibytes(size_bytes: str) -> Column:
    """Convert bytes to MiB, rounded half to even to two decimal places."""
    return F.bround(F.col(size_bytes) / 2**20, 2)
