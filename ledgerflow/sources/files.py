"""JSON and CSV files: reading with explicit schemas and writing safe exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV settings for exports that read back unchanged: doubled quotes inside quoted fields,
# white space kept, empty fields for nulls, microsecond timestamps in UTC.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
}


def read_json(spark: SparkSession, path: str, schema=None, multiline: bool | None = False) -> DataFrame:
    """Read JSON lines (``multiline=False``) or whole JSON documents such as an array of records.

    With ``multiline=None`` the layout is detected: the files are read as lines first, and read
    again as whole documents when some lines are not records and the second reading has fewer
    such failures. A missing path is an error.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    def reader(multi: bool, sch):
        r = spark.read.option("mode", "PERMISSIVE").option("multiLine", str(multi).lower())
        return r.schema(sch) if sch is not None else r

    if multiline is not None:
        return reader(bool(multiline), schema).json(path)
    if schema is None:
        lines = reader(False, None).json(path)
        if "_corrupt_record" not in lines.columns:
            return lines
        return reader(True, None).json(path)
    base = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    probe = StructType(base.fields + [StructField("_corrupt_record", StringType())])

    def failures(df: DataFrame) -> int:
        first = base.fields[0].name
        row = df.agg(F.count_if(F.col("_corrupt_record").isNotNull()), F.count(first)).collect()[0]
        return row[0]

    as_lines = reader(False, probe).json(path)
    bad_lines = failures(as_lines)
    if bad_lines == 0:
        return reader(False, base).json(path)
    bad_docs = failures(reader(True, probe).json(path))
    return reader(bad_docs < bad_lines, base).json(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a JSON-lines dataset. To replace a dataset without deleting it, write a new version
    with ``ledgerflow.sources.versioned.write_version(df, root, fmt="json")``."""
    df.write.mode(mode).option("timestampFormat", TIMESTAMP_FORMAT).option("timeZone", "UTC").json(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Export CSV with a header row and standard quoting; nulls are empty fields."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export written by ``write_csv`` with its schema (quoted line breaks included)."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
