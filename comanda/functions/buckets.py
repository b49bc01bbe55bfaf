"""Quarter-hour time buckets over local order times.

Bounds are built from ``timestamp_ntz`` values so that a day always has 96
buckets; zoned bounds would give 92 or 100 on daylight-saving days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_MINUTES = 15


def day_start(day: dt.date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def day_end(day: dt.date) -> Column:
    return F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")


def on_day(time: Column, day: dt.date) -> Column:
    """``day 00:00 <= time < day+1 00:00``: a range the Parquet scan can prune by."""
    return (time >= day_start(day)) & (time < day_end(day))


def bucket_start(time: Column, minutes: int = BUCKET_MINUTES) -> Column:
    """Start of the ``minutes`` bucket holding ``time``, aligned to midnight."""
    return F.window(time, f"{minutes} minutes").start


def buckets_per_day(minutes: int = BUCKET_MINUTES) -> int:
    if (24 * 60) % minutes:
        raise ValueError(f"{minutes} minutes do not divide a day")
    return (24 * 60) // minutes


def day_buckets(spark: SparkSession, day: dt.date,
                minutes: int = BUCKET_MINUTES) -> DataFrame:
    """The day's bucket starts, 00:00 up to the last bucket, ascending."""
    n = buckets_per_day(minutes)
    return (spark.range(n, numPartitions=1)
            .select(F.timestamp_add("MINUTE", F.col("id") * minutes, day_start(day))
                    .alias("time_window"))
            .orderBy("time_window"))


def truncate_to_second(ts: Column) -> Column:
    """Drop the fraction of a local timestamp without passing through a zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.minute(ts), F.second(ts))
