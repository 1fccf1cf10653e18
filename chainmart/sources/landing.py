"""The landing table: one semi-structured payload per delivered transaction.

Source rows are packed into VARIANT objects keyed by their column names. The daily
loader appends the previous day's high-value rows; a backfill runs the daily load
for a range of days and records finished days durably, so a restart neither skips
nor repeats a day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chainmart.config import HIGH_VALUE_FLOOR_WEI
from chainmart.schema import SOURCE_COLUMNS
from chainmart.sources.tables import checkpoint, read_or_empty

LOAD_DATE = "load_date"
LANDING_DDL = f"payload variant, {LOAD_DATE} date"


def pack_payloads(source: DataFrame) -> DataFrame:
    """One VARIANT ``payload`` per source row; keys are the 22 source column names.

    Reading a key back with its column's type returns the source value exactly,
    including wei beyond 64 bits and microsecond timestamps.
    """
    return source.select(F.to_variant_object(F.struct(*[F.col(c) for c in SOURCE_COLUMNS])).alias("payload"))


def wei_literal(wei: int):
    """A wei amount as a ``decimal(38,0)`` literal (it may exceed the 64-bit range)."""
    return F.lit(Decimal(wei)).cast("decimal(38,0)")


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def daily_high_value_rows(
    source: DataFrame, run_date: str | dt.date, floor_wei: int = HIGH_VALUE_FLOOR_WEI
) -> DataFrame:
    """Source rows of the day before ``run_date`` worth strictly more than ``floor_wei``.

    Both predicates reach the Parquet scan as pushed filters.
    """
    day = _as_date(run_date) - dt.timedelta(days=1)
    return source.where(
        (F.col("date") == F.lit(day)) & (F.col("value") > wei_literal(floor_wei))
    )


def load_daily_high_value(
    source: DataFrame, run_date: str | dt.date, floor_wei: int = HIGH_VALUE_FLOOR_WEI
) -> DataFrame:
    """Payloads of the daily load for ``run_date`` (all versions and repeats kept)."""
    return pack_payloads(daily_high_value_rows(source, run_date, floor_wei))


def append_to_landing(payloads: DataFrame, landing_path: str, run_date: str | dt.date) -> DataFrame:
    """Append payloads to the landing table under their load date; return that load's rows.

    Loading a day twice appends it twice; staging deduplicates such reloads.
    """
    day = _as_date(run_date)
    payloads.select("payload", F.lit(day).alias(LOAD_DATE)).write.mode("append").partitionBy(
        LOAD_DATE
    ).parquet(landing_path)
    spark = payloads.sparkSession
    landed = read_or_empty(spark, landing_path, LANDING_DDL)
    return landed.where(F.col(LOAD_DATE) == F.lit(day)).select("payload")


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """All payloads of a landing table (empty if nothing was ever landed)."""
    return read_or_empty(spark, landing_path, LANDING_DDL).select("payload")


def _finished_days(spark: SparkSession, progress_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(progress_path)
    except AnalysisException:
        return None


def backfill_daily_loads(
    source: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    landing_path: str,
    progress_path: str,
    floor_wei: int = HIGH_VALUE_FLOOR_WEI,
) -> DataFrame:
    """Run the daily load for every run date in [first, last], once each.

    All unfinished days are loaded in one pass over the source, each into its own
    landing partition, replacing whatever an interrupted earlier attempt left there.
    Only then are the days recorded as finished in the progress table. On restart,
    finished days are skipped and unfinished ones redone. Returns (run_date,
    rows_loaded) for every day of the range.
    """
    spark = source.sparkSession
    first_d, last_d = _as_date(first), _as_date(last)
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_d), F.lit(last_d))).alias("run_date")
    )
    progress = _finished_days(spark, progress_path)
    pending = calendar if progress is None else calendar.join(progress, "run_date", "left_anti")
    # Stored so that every later step sees the same pending days, even after a lost executor.
    pending = checkpoint(pending)
    if pending.count() > 0:
        rows = source.where(
            (F.col("value") > wei_literal(floor_wei))
            & F.col("date").between(F.lit(first_d - dt.timedelta(days=1)), F.lit(last_d - dt.timedelta(days=1)))
        ).withColumn(LOAD_DATE, F.date_add("date", 1))
        # The pending days are at most the days of the range, so broadcasting them is bounded.
        rows = rows.join(F.broadcast(pending.withColumnRenamed("run_date", LOAD_DATE)), LOAD_DATE, "left_semi")
        (
            rows.select(
                F.to_variant_object(F.struct(*[F.col(c) for c in SOURCE_COLUMNS])).alias("payload"), LOAD_DATE
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_DATE)
            .parquet(landing_path)
        )
        loaded = (
            read_or_empty(spark, landing_path, LANDING_DDL)
            .join(F.broadcast(pending.withColumnRenamed("run_date", LOAD_DATE)), LOAD_DATE, "left_semi")
            .groupBy(F.col(LOAD_DATE).alias("run_date"))
            .agg(F.count(F.lit(1)).alias("rows_loaded"))
        )
        finished = pending.join(loaded, "run_date", "left").select(
            "run_date", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded")
        )
        finished.write.mode("append").parquet(progress_path)
    done = spark.read.parquet(progress_path)
    return done.join(calendar, "run_date", "left_semi").select("run_date", "rows_loaded")
