"""Paged views of sorted tables for review screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def paginate(df: DataFrame, sort_by: str, tie_breaker: str, page: int = 1, size: int = 10, order: str = "desc"):
    """Rows at positions ``(page - 1) * size + 1 .. page * size`` of the sorted table.

    Only the first ``page * size`` rows are kept by a distributed top-k before positions are
    numbered, so no task ever sorts the whole table.
    """
    if not 1 <= size <= 100:
        raise ValueError("size must be between 1 and 100")
    if page < 1:
        raise ValueError("page must be at least 1")
    if order not in ("asc", "desc"):
        raise ValueError("order must be asc or desc")
    key = F.col(sort_by).desc() if order == "desc" else F.col(sort_by).asc()
    ordering = [key, F.col(tie_breaker).asc()]
    head = df.orderBy(*ordering).limit(page * size)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*ordering)).cast("long"))
    return numbered.where(F.col("position") > F.lit((page - 1) * size))
