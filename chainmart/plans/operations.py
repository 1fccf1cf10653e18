"""Running the warehouse from day to day: scheduled loads, gated releases, and upkeep and
auditing of the landing table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.config import HIGH_VALUE_FLOOR_WEI
from chainmart.plans import staged_table, staging
from chainmart.plans.build import MART_NAMES
from chainmart.plans.checks import check_report
from chainmart.schema import STAGED_COLUMNS, STAGED_FIELDS
from chainmart.sources.landing import LOAD_DATE, daily_high_value_rows, pack_payloads, wei_literal
from chainmart.sources.tables import new_run_dir, read_if_written, read_or_empty, write_table
from chainmart.sources.target import Target

RUNS = "daily_runs"

STAGED = "stg_eth"

# Writes the six marts of a staged set to a folder and returns them by name. Given are also the
# marts it returned last, if any, and all staged rows that differ since then, before and after.
BuildMarts = Callable[[DataFrame, str, dict[str, DataFrame] | None, DataFrame], dict[str, DataFrame]]


def _land(payloads: DataFrame, path: str, day: dt.date | None) -> DataFrame:
    """Make ``payloads`` (text) the landing rows of one load, in place of what a stopped run
    may have left of it; return the whole landing table. The first contents have no day."""
    (
        payloads.select("payload", F.lit(day).cast("date").alias(LOAD_DATE))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_DATE)
        .parquet(path)
    )
    return read_or_empty(payloads.sparkSession, path, f"payload string, {LOAD_DATE} date")


def scheduled_daily_runs(
    source: DataFrame, first_landing: DataFrame, path: str, first: dt.date, last: dt.date, build_marts: BuildMarts
) -> DataFrame:
    """Load and build for every run date from ``first`` to ``last`` that isn't finished yet.

    ``path`` keeps the landing table, what was staged from its first contents, and a target with
    the staged table, the six marts and the report of finished days. A day appends the high-value
    rows of the day before to the landing table, merges them into the staged table and replaces
    the marts; all tables of the target then take effect together. After a stop, the day is run
    again: its landing rows are replaced, and the target is as the last finished day left it.

    Unreadable payloads of the first landing go to a quarantine table. Returns one row per
    finished run date: rows_loaded, landing_rows, staged_rows and the whale alerts by tier, as
    they stood after that run.
    """
    spark = source.sparkSession
    staged_path, landing_path, target = f"{path}/stg_eth", f"{path}/landing", Target(spark, f"{path}/marts")
    if not staged_table.is_stored(spark, staged_path):
        _land(first_landing, landing_path, None)
        parsed = write_table(staging.parse_payload_text(first_landing), f"{path}/landing_parsed")
        write_table(staging.quarantine(parsed), f"{path}/landing_quarantine")
        staged_table.store_staged(parsed.where("reason IS NULL").select(*STAGED_COLUMNS), staged_path)
    report = target.read(RUNS)
    finished = set() if report is None else {r.run_date for r in report.select("run_date").collect()}
    built = None
    for day in (first + dt.timedelta(days=n) for n in range((last - first).days + 1)):
        if day in finished:
            continue
        rows = daily_high_value_rows(source, day)
        landed = _land(pack_payloads(rows).select(F.to_json("payload").alias("payload")), landing_path, day)
        before = target.read(STAGED)
        before = staged_table.read_staged(spark, staged_path) if before is None else before
        staged, met = staged_table.merged_copy(before, staging.typed_from_source(rows), f"{target.draft}/{STAGED}")
        built = build_marts(staged, target.draft, built, met)
        whales = built["whale_alert"]
        loads = landed.agg(F.count_if(F.col(LOAD_DATE) == day).alias("rows_loaded"), F.count("*").alias("landing_rows"))
        tiers = [F.count_if(F.col("whale_tier") == t).alias(f"{t}_count") for t in ("whale", "large_whale", "mega_whale")]
        counts = loads.join(staged.agg(F.count("*").alias("staged_rows"))).join(whales.agg(*tiers))  # one row each
        row = counts.select(F.lit(day).alias("run_date"), "*")
        report = target.read(RUNS)
        write_table(row if report is None else report.unionByName(row), f"{target.draft}/{RUNS}")
        target.release()
    return target.read(RUNS)


# The models in an order in which each follows those that feed it.
FEEDS: dict[str, tuple[str, ...]] = {
    "stg_eth": (),
    "int_eth_gas": ("stg_eth",),
    "int_eth_transfers": ("stg_eth",),
    "block_activity": ("stg_eth",),
    "failed_tx_analysis": ("stg_eth",),
    "int_eth_contract_activity": ("int_eth_transfers",),
    "gas_price_trends": ("int_eth_gas",),
    "whale_alert": ("int_eth_transfers",),
    "active_wallets": ("int_eth_transfers", "whale_alert"),
    "contract_leaderboard": ("int_eth_contract_activity",),
}


def gated_release(model: Callable[[str], DataFrame], development: str, production: str) -> DataFrame:
    """Build and check every model, and release the marts that pass.

    ``model`` builds one model by name, in the development target where it is stored. A model
    is ``skipped`` if one that feeds it did not pass, else ``failed`` if any of its declared
    checks finds a violation, else ``passed``. Passed marts replace theirs in ``production``, a
    folder with a target for each mart; all others keep what they had. Returns (model, status,
    row_count), with no count for skipped models; the release as a whole, ``passed`` only if
    all models did, is recorded in the development target.
    """
    outcome: dict[str, tuple[str, int | None]] = {}
    built: dict[str, DataFrame] = {}
    while len(outcome) < len(FEEDS):
        # Models whose feeds are all decided are checked in one job.
        ready = [m for m in FEEDS if m not in outcome and all(f in outcome for f in FEEDS[m])]
        blocked = [m for m in ready if any(outcome[f][0] != "passed" for f in FEEDS[m])]
        outcome |= {m: ("skipped", None) for m in blocked}
        if fresh := {m: model(m) for m in ready if m not in blocked}:
            failed = {r.model for r in check_report(fresh).where("status = 'fail'").select("model").distinct().collect()}
            outcome |= {m: ("failed" if m in failed else "passed", df.count()) for m, df in fresh.items()}
            built |= fresh
    spark = next(iter(built.values())).sparkSession
    for mart in MART_NAMES:
        if outcome[mart][0] == "passed":
            Target(spark, f"{production}/{mart}").replace(mart, built[mart])
    rows = spark.createDataFrame([(m, *outcome[m]) for m in FEEDS], "model string, status string, row_count bigint")
    passed = F.when(F.bool_and(F.col("status") == "passed"), "passed").otherwise("failed")
    write_table(rows.agg(passed.alias("status")), f"{development}/release_status")
    return write_table(rows, f"{development}/release_report")


def compacted_landing(landing: DataFrame) -> DataFrame:
    """The payload texts that staging still needs, each once.

    Dropped are readable payloads of which the same hash has a newer version (greater
    ``last_modified``, none counting as greatest). Payloads without a hash and unreadable ones
    stay. Staging the result gives what staging the whole landing table gives.
    """
    parsed = staging.parse_payload_text(landing).select(
        "payload",
        F.when(F.col("reason").isNull(), F.col("hashkey")).alias("hashkey"),
        F.struct(F.col("last_modified").isNull().alias("open"), "last_modified").alias("version"),
    )
    stored = write_table(parsed, f"{new_run_dir(landing.sparkSession, 'compact_landing')}/versions")
    newest = stored.where("hashkey IS NOT NULL").groupBy("hashkey").agg(F.max("version").alias("newest"))
    needed = F.col("newest").isNull() | (F.col("version") == F.col("newest")) | (F.col("version.open") & F.col("newest.open"))
    return stored.join(newest, "hashkey", "left").where(needed).select("payload").distinct()


def lasting_landing(first: DataFrame, path: str) -> str:
    """The folder below ``path`` of a landing table that starts with the payloads of ``first``.

    A marker says that they are all there. Nothing is appended before that, so a copy that was
    stopped is made anew without losing anything."""
    if read_if_written(first.sparkSession, f"{path}/_started") is None:
        started = write_table(first.select("payload"), f"{path}/landing")
        write_table(started.agg(F.count("*").alias("payloads")), f"{path}/_started")
    return f"{path}/landing"


def repair_landing(staged: DataFrame, landing_path: str) -> DataFrame:
    """Append what the landing table lacks of the source's high-value transactions.

    ``staged`` has the source's current row of each hash. Of those above the value floor, one
    is ``missing`` if the landing table can't stage its hash, and ``outdated`` if it stages an
    older version with another status or block (no ``last_modified`` counts as newest). Each
    gets a payload of its own; what has landed before stays, also where it is newer.

    Returns (hashkey, tx_date, reason) for each payload appended. What is lacking is worked out
    from the landing table itself, so after a stop a rerun appends just the rest.
    """
    spark = staged.sparkSession
    parsed = staging.parse_payload_text(spark.read.schema("payload string").parquet(landing_path))
    fields = F.struct("receipt_status", "block_number", "last_modified")
    landed = staging.stg_eth_payloads(parsed).where("hashkey IS NOT NULL").select("hashkey", fields.alias("landed"))
    changed = ~F.col("receipt_status").eqNullSafe(F.col("landed.receipt_status")) | ~F.col("block_number").eqNullSafe(
        F.col("landed.block_number")
    )
    newer = F.col("landed.last_modified").isNotNull() & F.coalesce(F.col("last_modified") > F.col("landed.last_modified"), F.lit(True))
    reason = F.when(F.col("landed").isNull(), "missing").when(changed & newer, "outdated")
    payload = F.to_json(F.to_variant_object(F.struct(*[F.col(name).alias(key) for name, key, _ in STAGED_FIELDS])))
    lacking = (
        staged.where((F.col("value_wei") > wei_literal(HIGH_VALUE_FLOOR_WEI)) & F.col("hashkey").isNotNull())
        .join(landed, "hashkey", "left")
        .select("hashkey", "tx_date", reason.alias("reason"), payload.alias("payload"))
        .where("reason IS NOT NULL")
    )
    # Stored first, since the landing table is read to find them and then written to.
    lacking = write_table(lacking, f"{new_run_dir(spark, 'repair_landing')}/lacking")
    lacking.select("payload").write.mode("append").parquet(landing_path)
    return lacking.select("hashkey", "tx_date", "reason")


def landing_reconciliation(staged: DataFrame, landed: DataFrame, label: str = "landing_reconciliation") -> DataFrame:
    """Per day, how far the landing table has what the load rule wants of the source.

    ``staged`` and ``landed`` are the current rows of the source and of the landing table, one
    per hash. Both are stored in the same buckets of the hash, each sorted, so that they are
    matched bucket by bucket without another shuffle.

    Columns: tx_date; of the source's rows above the value floor of that day expected_count
    (all), missing_count (not landed) and outdated_count (landed with another status or block);
    of the landed rows of that day landed_count (all), below_floor_count and unknown_count (not
    in the source at all).
    """
    spark = staged.sparkSession
    folder = new_run_dir(spark, label)
    buckets = staged_table.default_buckets(spark)
    sides = {}
    for side, rows in (("source", staged), ("landing", landed)):
        name = f"{folder.rsplit('/', 1)[1]}_{side}".replace("-", "_")
        fields = F.struct("tx_date", "receipt_status", "block_number", "value_wei").alias(side)
        (
            rows.where("hashkey IS NOT NULL")
            .select("hashkey", fields)
            .repartition(buckets, "hashkey")
            .write.bucketBy(buckets, "hashkey")
            .sortBy("hashkey")
            .option("path", f"{folder}/{side}")
            .saveAsTable(name)
        )
        sides[side] = spark.table(name)
    in_source, in_landing = F.col("source").isNotNull(), F.col("landing").isNotNull()
    wanted = in_source & (F.col("source.value_wei") > wei_literal(HIGH_VALUE_FLOOR_WEI))
    same = F.col("source.receipt_status").eqNullSafe(F.col("landing.receipt_status")) & F.col("source.block_number").eqNullSafe(
        F.col("landing.block_number")
    )
    low = ~F.coalesce(F.col("landing.value_wei") > wei_literal(HIGH_VALUE_FLOOR_WEI), F.lit(False))
    names = ["expected_count", "missing_count", "outdated_count", "landed_count", "below_floor_count", "unknown_count"]

    def entry(there, day: str, marks: dict):
        flags = [F.coalesce(marks.get(n, F.lit(False)), F.lit(False)).cast("long").alias(n) for n in names]
        return F.when(there, F.struct(F.col(day).alias("tx_date"), *flags))

    entries = F.array(
        entry(
            wanted, "source.tx_date",
            {"expected_count": F.lit(True), "missing_count": ~in_landing, "outdated_count": in_landing & ~same},
        ),
        entry(
            in_landing, "landing.tx_date",
            {"landed_count": F.lit(True), "below_floor_count": low, "unknown_count": ~in_source},
        ),
    )
    matched = sides["source"].join(sides["landing"], "hashkey", "full").select(F.inline(F.array_compact(entries)))
    return matched.groupBy("tx_date").agg(*[F.sum(n).alias(n) for n in names])
