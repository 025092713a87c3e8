"""Reference DuckDB SQL that defines each query's expected result, without optimizing for scale.

The statements are in the ``sql`` directory next to each query's code. The tests compare every
query with its reference statement; the jobs themselves never run them.
"""

import re
from importlib.resources import files


def load_statement(package: str, name: str) -> str:
    """Load a full statement over the inputs, e.g. ``load_statement("reports", "top_routes")``."""
    return with_layer_ctes(_read_sql_template(package, name))


def with_layer_ctes(query: str) -> str:
    """Prepend the shared CTEs (zones, valid trips, etc.) to a query."""
    return f"{_read_sql_template('plans', 'layers')}SELECT * FROM (\n{query})"


def _read_sql_template(package: str, name: str) -> str:
    """Read a SQL file, recursively replacing ``$other`` with the sibling file ``other.sql``."""
    template = (
        files(f"meterhouse.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"\$(\w+)", lambda match: _read_sql_template(package, match[1]), template
    )
