"""Code-to-label mapping and JSON serialization of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# By default Spark omits null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def decode(code: Column, labels: Mapping[int, str], default: str) -> Column:
    """Map a code to its label, using ``default`` for null or unknown codes."""
    matches = (F.when(code == key, label) for key, label in labels.items())
    return F.coalesce(*matches, F.lit(default))


def to_row_json(columns: Sequence[str]) -> Column:
    """Serialize the columns to a JSON object that :func:`parse_row_json` restores losslessly."""
    return F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS)


def parse_row_json(json_col: Column | str, schema: StructType) -> Column:
    """Parse JSON produced by :func:`to_row_json` into a struct with the given ``schema``."""
    return F.from_json(json_col, schema, _LOSSLESS_JSON_OPTIONS)
