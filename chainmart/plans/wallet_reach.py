"""How many different wallets were active per day, week and month.

Each day's wallets are summed up once, in a sketch of fixed size. Longer periods combine the
sketches of their days, so no transaction is read again for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.sources.tables import replace_partitions

# 2^16 registers: a relative standard deviation of about 0.4 %, in at most 64 KB for each day.
SKETCH_LG_SIZE = 16


def store_days(staged: DataFrame, path: str) -> DataFrame:
    """Sum up the days of ``staged`` in the table at ``path``; return the whole table.

    Days that are there already are replaced, so ``staged`` must hold all transactions of the
    days it brings. Columns: tx_date, tx_count and the sketch ``wallets`` of all senders and
    recipients. Transactions without a date belong to no day.
    """
    sides = staged.where("tx_date IS NOT NULL").select(
        "tx_date", F.posexplode(F.array("from_address", "to_address")).alias("side", "wallet")
    )
    days = sides.groupBy("tx_date").agg(
        F.count_if(F.col("side") == 0).alias("tx_count"), F.hll_sketch_agg("wallet", SKETCH_LG_SIZE).alias("wallets")
    )
    replace_partitions(days.repartition("tx_date"), path, "tx_date")
    return staged.sparkSession.read.schema(days.schema).parquet(path)


def reach_by_period(days: DataFrame) -> DataFrame:
    """(period, period_start, tx_count, approx_wallets) for each day, week (from Monday) and
    month that ``days``, the table of :func:`store_days`, has transactions of."""
    starts = [("day", F.col("tx_date")), ("week", F.trunc("tx_date", "week")), ("month", F.trunc("tx_date", "month"))]
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts])
    return (
        days.select(F.inline(periods), "tx_count", "wallets")
        .groupBy("period", "period_start")
        .agg(F.sum("tx_count").alias("tx_count"), F.hll_sketch_estimate(F.hll_union_agg("wallets")).alias("approx_wallets"))
    )
