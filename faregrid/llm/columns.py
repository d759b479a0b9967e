"""Names for helper columns beside a table's own ones."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, or with underscores in front if ``rows`` has such a column; Spark ignores letter case."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
