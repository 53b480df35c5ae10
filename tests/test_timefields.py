"""UTC time fields do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerflow.functions.timefields import local_wallclock, parse_utc_text, utc_date, utc_hour, utc_month_text


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/New_York"])
def test_utc_fields_ignore_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # A made-up instant just before midnight UTC at the end of a month.
        instant = dt.datetime(2025, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(instant, "2025-03-31 23:30:00")], "ts timestamp, text string")
        row = df.select(
            utc_hour("ts").alias("h"),
            utc_date("ts").alias("d"),
            utc_month_text("ts").alias("m"),
            (F.unix_micros(parse_utc_text("text")) == F.unix_micros("ts")).alias("same"),
            F.date_format(local_wallclock("ts", "Asia/Shanghai"), "yyyy-MM-dd HH").alias("sh"),
        ).collect()[0]
        assert (row["h"], row["d"], row["m"], row["same"]) == (23, dt.date(2025, 3, 31), "2025-03", True)
        assert row["sh"] == "2025-04-01 07"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
