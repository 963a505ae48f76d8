"""Column references by exact name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def by_name(name: str) -> Column:
    """Reference a column by its exact name, even when it holds spaces, dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
