"""Helpers shared by the jobs: the clean transaction set of a folder and bounded broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.prepare import clean_matching, clean_transactions
from ledgerflow.sources.tables import read_table

__all__ = ["clean_set", "clean_where"]


def clean_set(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The clean transaction set of a folder; ``columns`` limits what is read and shuffled."""
    return clean_transactions(read_table(spark, root, "transactions"), columns)


def clean_where(spark: SparkSession, root: str, predicate, columns=None) -> DataFrame:
    """Clean transactions of a folder that satisfy a row predicate (see ``clean_matching``)."""
    return clean_matching(read_table(spark, root, "transactions"), predicate, columns)
