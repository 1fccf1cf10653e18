"""Small DataFrame helpers of the text operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from chainmart.sources.tables import new_run_dir, write_table


def free_name(columns: Iterable[str], wanted: str) -> str:
    """``wanted``, with underscores before it while a column has that name (in any case)."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the cluster's shared folder and read it back, so
    that later steps neither repeat its work nor depend on the executors that did it."""
    return write_table(df, f"{new_run_dir(df.sparkSession, label)}/table")
