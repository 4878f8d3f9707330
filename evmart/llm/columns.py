"""Names for columns that an operator adds for itself."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_name(table: DataFrame, name: str) -> str:
    """``name`` with as many underscores after it as keep it apart from the table's columns."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
