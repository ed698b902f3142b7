"""Exact, gap-free row numbering in a global order without a single-partition window.

The frame is range-partitioned and sorted on the order columns, so partition p
holds keys below those of partition p + 1.  Each row gets a partition-local
increasing id; a per-partition count table (one row per partition, so its size
is bounded by the partition count and safe to broadcast) gives each
partition's offset, and the index is offset + position inside the partition.

The tagged frame is read twice (counts, then tagging), and range bounds are
sampled from an input whose row order after a shuffle is not fixed, so it is
materialised once with a reliable checkpoint: both reads see the same rows,
and a lost executor cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def local_folder(spark: SparkSession, name: str) -> str:
    """A folder below the warehouse for sessions that name no shared one; only a local session may do so."""
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + name


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``); when the session names none,
    a folder below its warehouse location is set, as a local session needs."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = local_folder(spark, "_matchframe_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def with_ordered_index(df: DataFrame, order_cols, start: int = 0, name: str = "idx") -> DataFrame:
    """Add ``name`` = start + the row's position in ``order_cols`` order (ties in arbitrary order)."""
    order_cols = list(order_cols)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    stats = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = stats.select(
        "_pid", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.lit(start) + F.col("_off") + F.col("_mid") - F.col("_first"))
            .drop("_pid", "_mid", "_first", "_off"))


def shared(df: DataFrame) -> DataFrame:
    """Materialise a frame that several branches of one job read (for example the played matches
    behind form, head-to-head and Elo), so the raw feed is parsed once.

    A reliable checkpoint in the session's checkpoint folder cuts the lineage: every branch reads
    the same rows, and a lost executor re-reads them instead of re-parsing the source.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
