"""Names for a table's columns that leave room for helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def numbered_names(table: DataFrame, *used: str) -> list[str]:
    """The names of ``table`` with all but the ``used`` ones replaced by numbered ones.

    Under these names (``toDF``) helper columns clash with none of the table's
    own, whatever those are called; the last step gives the names back.
    """
    return [name if name in used else f"column{i}" for i, name in enumerate(table.columns)]
