"""Parse missing values, numbers and timestamps in CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers in CSV fields, matching the default NA values in pandas.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Reject input that Spark's casts accept: "12d", "0x1p3", "2026" as a timestamp, or a time zone.
_NUMBER_PATTERN = r"^[\d\s.eE+-]*+$|^[+-]?(?i:inf|infinity)$"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?$"


def null_if_missing(cell: Column) -> Column:
    """Replace exact matches of ``NULL_MARKERS`` with null, leaving other values unchanged."""
    return F.when(~cell.isin(*NULL_MARKERS), cell)


def try_parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is malformed."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def try_parse_timestamp(text: Column) -> Column:
    """Parse a string as ``timestamp_ntz``, returning null if it is malformed or out of range."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
