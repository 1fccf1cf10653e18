"""Exact quantiles per group without holding a group's values in one task's memory.

Two exact methods:

* ``bracket`` (default): a quantile sketch brackets each wanted position between two
  values whose ranks are guaranteed to enclose it; one aggregation pass then counts the
  values below the bracket and the occurrences of each distinct value inside it, and
  cumulative counts over that small histogram give the exact values at the positions.
  No sort of the full data and no copy of it. Suited to few, large groups. A group
  whose bracket misses falls back to ``rank``; that is the rule for small groups, where
  one position is wider than the sketch's error, so many small groups should use
  ``rank`` directly.
* ``rank``: values are numbered in ascending order with
  :func:`chainmart.operators.ranking.ranked` (range-partitioned, so a huge group is
  spread over many tasks); the one or two rows at each position are joined back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.operators.ranking import BROADCAST_OFFSETS_MAX_ROWS, ranked
from chainmart.sources.tables import checkpoint


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    partition_by: list[str],
    spread_by: str | None = None,
    method: str = "bracket",
) -> DataFrame:
    """One row per group with ``_n`` (non-NULL values) and one column per quantile; see
    :func:`ranked_quantiles` for the interpolation rule. ``method`` is ``bracket`` or
    ``rank`` (module docstring)."""
    if method == "rank":
        return ranked_quantiles(df, value, probs, partition_by, spread_by)
    return bracketed_quantiles(df, value, probs, partition_by, spread_by)


def ranked_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    partition_by: list[str],
    spread_by: str | None = None,
) -> DataFrame:
    """One row per group with ``_n`` (non-NULL values) and one column per quantile.

    For n sorted values at positions 0..n-1, quantile p is linearly interpolated at
    position p x (n - 1): (hi - pos) x v[lo] + (pos - lo) x v[hi], with lo and hi the
    floor and ceiling of pos (the same rule as Spark's ``percentile``). Groups whose
    values are all NULL are absent.

    ``spread_by`` names a column (ideally unique) that orders equal values, so a long
    run of one value is still cut into several range slices; quantile values do not
    depend on that order.
    """
    g = list(partition_by)
    extra = [F.col(spread_by).alias("_s")] if spread_by else []
    vals = df.where(F.col(value).isNotNull()).select(*g, F.col(value).cast("double").alias("_v"), *extra)
    order = [F.col("_v").asc()] + ([F.col("_s").asc_nulls_first()] if spread_by else [])
    numbered = ranked(vals, order, g, name="_r")
    sizes = numbered.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"))
    wanted = sizes.select(
        *g,
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("_q"), (F.lit(p) * (F.col("_n") - 1)).alias("_pos"))
                    for name, p in probs.items()
                ]
            )
        ).alias("_t"),
    ).select(*g, "_n", "_t._q", "_t._pos")
    wanted = wanted.select(
        "*",
        F.floor("_pos").cast("long").alias("_lo"),
        F.ceil("_pos").cast("long").alias("_hi"),
    ).select("*", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_idx"))
    if wanted.count() <= BROADCAST_OFFSETS_MAX_ROWS:
        wanted = F.broadcast(wanted)
    a, w = numbered.alias("a"), wanted.alias("w")
    cond = reduce(
        lambda x, y: x & y,
        [F.col("a._r") == F.col("w._idx") + 1] + [F.col(f"a.{c}").eqNullSafe(F.col(f"w.{c}")) for c in g],
    )
    picked = a.join(w, cond).select(
        *[F.col(f"w.{c}").alias(c) for c in g], "w._n", "w._q", "w._pos", "w._lo", "w._hi", "w._idx", "a._v"
    )
    aggs = [F.max("_n").alias("_n")]
    for name in probs:
        sel = F.col("_q") == name
        lo_v = F.max(F.when(sel & (F.col("_idx") == F.col("_lo")), F.col("_v")))
        hi_v = F.max(F.when(sel & (F.col("_idx") == F.col("_hi")), F.col("_v")))
        pos = F.max(F.when(sel, F.col("_pos")))
        lo = F.max(F.when(sel, F.col("_lo")))
        hi = F.max(F.when(sel, F.col("_hi")))
        aggs.append(
            F.when((hi == lo) | (lo_v == hi_v), lo_v)
            .otherwise((hi - pos) * lo_v + (pos - lo) * hi_v)
            .alias(name)
        )
    return picked.groupBy(*g).agg(*aggs)


# Rank accuracy of the sketch that brackets each position: rank error <= n / ACCURACY.
BRACKET_ACCURACY = 10_000


def _interpolate(lo_v, hi_v, pos, lo, hi):
    return F.when((hi == lo) | (lo_v == hi_v), lo_v).otherwise((hi - pos) * lo_v + (pos - lo) * hi_v)


def bracketed_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    partition_by: list[str],
    spread_by: str | None = None,
    accuracy: int = BRACKET_ACCURACY,
) -> DataFrame:
    """Exact quantiles from a sketch bracket and a histogram of the values inside it."""
    if not partition_by:
        # One constant group key; the per-quantile targets are then a handful of rows.
        keyed = df.withColumn("_all", F.lit(0))
        return bracketed_quantiles(keyed, value, probs, ["_all"], spread_by, accuracy).drop("_all")
    g = list(partition_by)
    names = list(probs)
    eps = 2.0 / accuracy
    vals = df.where(F.col(value).isNotNull()).select(*g, F.col(value).cast("double").alias("_v"))
    edges = []
    for name in names:
        p = probs[name]
        edges += [max(0.0, p - eps), min(1.0, p + eps)]
    sketch = vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", edges, accuracy).alias("_edges")
    )
    # One row per (group, quantile): its bracket and the two wanted 0-based indexes.
    targets = sketch.select(
        *g,
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("_q"),
                        (F.lit(probs[name]) * (F.col("_n") - 1)).alias("_pos"),
                        F.col("_edges")[2 * i].alias("_lo_edge"),
                        F.col("_edges")[2 * i + 1].alias("_hi_edge"),
                    )
                    for i, name in enumerate(names)
                ]
            )
        ).alias("_t"),
    ).select(*g, "_n", "_t.*")
    targets = checkpoint(
        targets.select("*", F.floor("_pos").cast("long").alias("_lo"), F.ceil("_pos").cast("long").alias("_hi"))
    )
    small = targets.count() <= BROADCAST_OFFSETS_MAX_ROWS
    t, v = (F.broadcast(targets) if small else targets).alias("t"), vals.alias("v")
    joined = v.join(t, [F.col(f"t.{c}").eqNullSafe(F.col(f"v.{c}")) for c in g]).select(
        *[F.col(f"t.{c}").alias(c) for c in g], "t._q", "t._lo_edge", "t._hi_edge", "v._v"
    )
    inside = (F.col("_v") >= F.col("_lo_edge")) & (F.col("_v") <= F.col("_hi_edge"))
    below = joined.groupBy(*g, "_q").agg(F.count_if(F.col("_v") < F.col("_lo_edge")).alias("_below"))
    hist = joined.where(inside).groupBy(*g, "_q", "_v").agg(F.count(F.lit(1)).alias("_k"))
    # Distinct values inside one bracket: about 4n/accuracy at most, duplicates collapsed.
    within = Window.partitionBy(*g, "_q").orderBy("_v")
    cum = hist.select("*", (F.sum("_k").over(within) - F.col("_k")).alias("_before"))

    def same(a: str, b: str) -> list:
        return [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in g] + [F.col(f"{a}._q") == F.col(f"{b}._q")]

    located = (
        cum.alias("c")
        .join(below.alias("b"), same("c", "b"))
        .join(targets.alias("t2"), same("c", "t2"))
        .select(
            *[F.col(f"t2.{c}").alias(c) for c in g],
            "t2._q", "t2._n", "t2._pos", "t2._lo", "t2._hi", "b._below", "c._v", "c._k", "c._before",
        )
    )
    start = F.col("_below") + F.col("_before")

    def holds(idx):
        return (start <= idx) & (idx < start + F.col("_k"))

    per_q = located.groupBy(*g, "_q").agg(
        F.max("_n").alias("_n"),
        F.max("_pos").alias("_pos"),
        F.max("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
        F.max(F.when(holds(F.col("_lo")), F.col("_v"))).alias("_lo_v"),
        F.max(F.when(holds(F.col("_hi")), F.col("_v"))).alias("_hi_v"),
    )
    found = per_q.where(F.col("_lo_v").isNotNull() & F.col("_hi_v").isNotNull())
    per_group = found.groupBy(*g).agg(
        F.max("_n").alias("_n"),
        F.count(F.lit(1)).alias("_found"),
        *[
            F.max(
                F.when(
                    F.col("_q") == name,
                    _interpolate(F.col("_lo_v"), F.col("_hi_v"), F.col("_pos"), F.col("_lo"), F.col("_hi")),
                )
            ).alias(name)
            for name in names
        ],
    )
    complete = checkpoint(per_group.where(F.col("_found") == len(names)).drop("_found"))
    groups = sketch.select(*g).alias("s")
    missed = groups.join(
        complete.select(*g).alias("k"), [F.col(f"s.{c}").eqNullSafe(F.col(f"k.{c}")) for c in g], "left_anti"
    )
    if missed.limit(1).count() == 0:
        return complete
    rest = df.alias("d").join(missed.alias("m"), [F.col(f"d.{c}").eqNullSafe(F.col(f"m.{c}")) for c in g], "left_semi")
    return complete.unionByName(ranked_quantiles(rest, value, probs, g, spread_by))
