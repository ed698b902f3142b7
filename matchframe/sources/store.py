"""Table semantics of the match store on plain Parquet: upsert, insert-if-absent, append.

Parquet has no MERGE, so each operation returns the merged frame and the
caller writes it to a new path (or appends, for append-only tables).  All of
them are set-based: a union and one grouped aggregate per key, never a row
at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(existing: DataFrame | None, batch: DataFrame, keys, mutable) -> DataFrame:
    """Insert new keys; on a conflict overwrite only the ``mutable`` columns with the batch's
    values (even nulls) and keep the others from the existing row.

    ``batch`` must already hold one row per key.  Applying the same batch twice
    gives the same table.
    """
    keys, mutable = list(keys), list(mutable)
    cols = batch.columns
    rest = [c for c in cols if c not in keys and c not in mutable]
    if existing is None:
        return batch
    both = (existing.select(*cols).withColumn("_seq", F.lit(0))
            .unionByName(batch.select(*cols).withColumn("_seq", F.lit(1))))
    merged = both.groupBy(*keys).agg(
        F.max_by(F.struct(*mutable), "_seq").alias("_m") if mutable else F.lit(None).alias("_m"),
        F.min_by(F.struct(*rest), "_seq").alias("_r") if rest else F.lit(None).alias("_r"),
    )
    return merged.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in mutable],
                         *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*cols)


def insert_if_absent(existing: DataFrame | None, batch: DataFrame, keys) -> DataFrame:
    """Rows of ``batch`` whose key is not yet stored (the first write wins); the caller appends them."""
    if existing is None:
        return batch
    return batch.join(existing.select(*keys), list(keys), "left_anti")


def next_ids(existing: DataFrame | None, id_col: str) -> int:
    """First free id after the stored maximum (one small aggregate)."""
    if existing is None:
        return 1
    top = existing.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
