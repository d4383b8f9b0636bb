"""Reading the input tables and choosing where jobs write their outputs.

Every job reads Parquet tables by name from a source folder and, where it has
side outputs (quarantines, snapshots, partitioned reports), writes them below an
output folder.  The output folder comes from the session, never from a
machine-local default:

* ``spark.tablewright.outputDir`` when set, else
* a ``tablewright-out`` folder beside the session's checkpoint directory
  (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), else
* a ``tablewright-out`` folder in the SQL warehouse (``spark.sql.warehouse.dir``),
  where managed tables of the session live anyway.

Each call gets a fresh, uniquely named sub-folder, so concurrent or repeated
runs never overwrite each other and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.tablewright.outputDir"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any.

    ``spark.checkpoint.dir`` is honoured by registering it with the
    SparkContext so that ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    return None


def cut_lineage(df: DataFrame, job: str) -> DataFrame:
    """Materialise ``df`` so later steps do not recompute (or re-plan) its lineage.

    Writes the rows as Parquet below the output folder (beside the session's
    checkpoint folder when one is named) and reads them back.  Unlike an eager
    ``checkpoint()`` of an unpersisted DataFrame, which computes the rows once
    to count them and again to save them, this computes them once; the stored
    copy survives the loss of executors.
    """
    return write_parquet(df, new_output_path(df.sparkSession, job, "step"))


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/tablewright-out"


def new_output_path(spark: SparkSession, job: str, part: str = "") -> str:
    """A fresh folder for one output of one job run."""
    suffix = f"/{part}" if part else ""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}{suffix}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back.

    Reading the written table back both proves the write and cuts the lineage
    of what follows.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def deal_out(df: DataFrame, key: str) -> DataFrame:
    """Deal rows out by ``key`` before costly work on each (parsing pages, splitting texts).

    Files hold few large row groups, and long rows lie side by side; the fixed number
    of partitions keeps Spark from gathering small ones in one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
