"""Reading the input tables and writing the output tables.

Outputs live in a shared folder: the one the cluster names in ``spark.checkpoint.dir``
unless the caller passes an explicit location. Nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


# Parquet options of tables that hold whole transactions: half the size of the default's.
COMPRESSED = {"compression": "zstd"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh output folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/chainmart/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table.

    The write goes through Spark's job commit protocol, so a failed or lost task never
    leaves partial output visible; rerunning replaces the table completely.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of schema ``ddl`` if nothing
    was ever written there (for example a load that found no rows)."""
    found = read_if_written(spark, path)
    return spark.createDataFrame([], ddl) if found is None else found


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there. Any other
    fault in reading it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def replace_partitions(df: DataFrame, path: str, by: str, options: dict[str, str] | None = None) -> None:
    """Replace the partitions (column ``by``) of the table at ``path`` that ``df`` has rows of.

    Spark removes a partition's old files before the new ones are in place. So the new rows
    are first written beside the table, and a marker then says that they are complete. From
    there on, :func:`finish_replacement` can put them in place again after a stop at any point;
    after a stop before it, the table is as it was. ``options`` are those of the Parquet writer.
    """
    df.write.mode("overwrite").options(**COMPRESSED).parquet(f"{path}/_pending")
    _mark(df.sparkSession, path, True)
    finish_replacement(df.sparkSession, path, by, options)


def _mark(spark: SparkSession, path: str, complete: bool) -> None:
    """Say whether the rows beside the table at ``path`` are complete and not yet in place."""
    spark.range(1).select(F.lit(complete).alias("complete")).write.mode("overwrite").parquet(f"{path}/_prepared")


def finish_replacement(spark: SparkSession, path: str, by: str, options: dict[str, str] | None = None) -> None:
    """Complete a replacement that was stopped half-way, if there is one."""
    marker = read_if_written(spark, f"{path}/_prepared")
    if marker is not None and marker.where("complete").count():
        pending = spark.read.parquet(f"{path}/_pending")
        writer = pending.write.mode("overwrite").options(**COMPRESSED, **(options or {})).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(by).parquet(path)
        _mark(spark, path, False)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name`` as a temporary view without storing it."""
    df.createOrReplaceTempView(name)
    return df


def row_counts(tables: dict[str, str], spark: SparkSession, name_col: str = "mart") -> DataFrame:
    """(name, row_count) for each stored table, counted on the executors."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_col), "row_count"
        )
        for name, path in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
