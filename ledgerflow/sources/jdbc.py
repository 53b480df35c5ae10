"""Relational stores over JDBC: parallel range scans and batched loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 8,
    fetchsize: int = 2000,
    properties: dict | None = None,
) -> DataFrame:
    """Scan a table or a SQL query. With ``partition_column`` the scan is split into
    ``num_partitions`` key ranges read in parallel; filters and projections on the result are
    pushed into the generated queries."""
    table = query if query.strip().lower().startswith("(") or " " not in query.strip() else f"({query}) q"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetchsize)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower is None or upper is None:
            raise ValueError("lower and upper bounds are required for a partitioned scan")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_rows: int = 10_000,
               properties: dict | None = None) -> None:
    """Load rows into a table in batches of ``batch_rows`` per insert round trip."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_rows)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode(mode).save()
