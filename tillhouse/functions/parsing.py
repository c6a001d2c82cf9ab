"""Parse raw strings into typed values. Malformed input returns null, regardless of ANSI mode.

Spark's casts accept formats that are not allowed in feeds (`1d`, `0x1p3`, `2024-1-5`), so values
are validated with a regex before casting.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_NUMBER_PATTERN = r"(?i)\A *+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)|nan) *+\z"
_INTEGER_PATTERN = r"\A *+([+-]?\d++)(?:\.\d*+)? *+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process, so that input data cannot spoof it.
_SENTINEL = uuid4().hex


def parse_double(column: str) -> Column:
    """Parse a double from decimal or scientific notation, `NaN`, `Inf` or `Infinity`."""
    text = F.col(column)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_int(column: str) -> Column:
    """Parse a 32-bit integer, truncating any fractional part (`2.5` gives 2)."""
    return F.regexp_extract(column, _INTEGER_PATTERN, 1).try_cast("int")


def parse_date(column: str) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format."""
    text = F.col(column)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def is_json_object(column: str) -> Column:
    """Check whether the string is a single well-formed JSON object with no trailing content."""
    return _parse_strict_json(column, StructType()).isNotNull()


def parse_json_object(column: str, schema: str) -> Column:
    """Parse a JSON object into a struct. Return null for any other input, even if it starts with an object."""
    return _parse_strict_json(column, StructType.fromDDL(schema))


def _parse_strict_json(column: str, schema: StructType) -> Column:
    """Parse a JSON object in a single pass, rejecting trailing content.

    `from_json` stops after the first value. Wrapping the input in an array with a sentinel element
    forces it to continue, and the sentinel is the second element only if nothing follows the object.
    """
    wrapped = F.concat(F.lit("["), column, F.lit(f',{{"marker":"{_SENTINEL}"}}]'))
    parsed = F.from_json(
        wrapped, ArrayType(schema[:].add("marker", "string")), _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(elements: Column) -> Column:
        first = F.get(elements, 0)
        return F.when(
            F.get(elements, 1)["marker"] == _SENTINEL,
            first.dropFields("marker") if schema else first,
        )

    return F.get(F.transform(F.array(parsed), unwrap_if_valid), 0)
