"""Keyed Parquet tables that are updated in place: buckets by key hash, switched by a manifest.

A bucket holds the keys whose hash ends in the bucket's bits.  An upsert reads only the buckets that its keys fall into and rewrites only
those in which a row is new or differs.  A bucket that outgrows its size is split by one bit or more, so buckets stay alike in size
whatever the table's growth, and the others stay as they are.

The manifest lists each bucket's folder and rows.  It is written last: readers see the old table or the new one, and a load that fails half-way changes
nothing.  It holds one entry per BUCKET_ROWS rows of the table.  Folders of earlier versions stay until the caller removes them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.indexing import shared

BUCKET_ROWS = 2_000_000


class BucketedTable:
    """One row per key, below ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, keys, bucket_rows: int = BUCKET_ROWS):
        self.spark, self.path, self.keys, self.bucket_rows = spark, path.rstrip("/"), list(keys), bucket_rows

    def _versions(self) -> list[int]:
        place = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/manifest")
        fs = place.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = fs.listStatus(place) if fs.exists(place) else []
        return sorted(int(f.getPath().getName()[2:]) for f in found if fs.exists(f.getPath().suffix("/_SUCCESS")))

    def manifest(self) -> tuple[int, dict]:
        """Version and {(depth, bits): (folder, rows)}; a new table is one empty bucket."""
        versions = self._versions()
        if not versions:
            return 0, {(0, 0): (None, 0)}
        rows = self.spark.read.parquet(f"{self.path}/manifest/v={versions[-1]}").collect()
        return versions[-1], {(r["depth"], r["bits"]): (r["folder"], r["rows"]) for r in rows}

    def _read(self, places) -> DataFrame | None:
        folders = [folder for folder, _ in places if folder]
        return self.spark.read.parquet(*folders) if folders else None

    def read(self) -> DataFrame | None:
        """The whole table, or None before the first row."""
        return self._read(self.manifest()[1].values())

    def _bits(self, depth):
        return F.xxhash64(*self.keys).bitwiseAND(F.expr(f"shiftleft(1L, {depth}) - 1"))

    def _placed(self, rows: DataFrame, buckets: dict) -> DataFrame:
        """Rows with the depth and bits of their bucket."""
        depths = sorted({depth for depth, _ in buckets})
        if len(depths) == 1:
            return rows.withColumns({"_depth": F.lit(depths[0]), "_bits": self._bits(depths[0])})
        places = self.spark.createDataFrame(list(buckets), "_depth int, _bits long")
        options = F.array(*[F.struct(F.lit(d).alias("_depth"), self._bits(d).alias("_bits")) for d in depths])
        return rows.select("*", F.inline(options)).join(places, ["_depth", "_bits"], "left_semi")

    def upsert(self, batch: DataFrame, mutable=()) -> int:
        """Insert new keys; on known ones overwrite only the ``mutable`` columns.  Returns the rows that were new or changed.

        ``batch`` holds one row per key.  The same batch again changes nothing and writes nothing.
        """
        version, buckets = self.manifest()
        columns, mutable = batch.columns, list(mutable)
        placed = self._placed(batch, buckets)
        touched = [tuple(r) for r in placed.select("_depth", "_bits").distinct().collect()]
        old = self._read([buckets[b] for b in touched])
        if old is None:
            changed = placed.withColumn("_new", F.lit(True))
        else:
            known = old.select(*[F.col(c).alias(f"_old_{c}") for c in columns], F.lit(True).alias("_known"))
            pairs = placed.join(known, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in self.keys]), "left")
            new = F.col("_known").isNull()
            differs = reduce(or_, [~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in mutable], F.lit(False))
            changed = pairs.where(new | differs).select(
                *[F.col(c) if c in mutable or c in self.keys else F.when(new, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) for c in columns],
                "_depth", "_bits", new.alias("_new"))
        changed = shared(changed)
        counts = changed.groupBy("_depth", "_bits").agg(F.count(F.lit(1)).alias("n"), F.count_if("_new").alias("new")).collect()
        if counts:
            self._rewrite(version + 1, buckets, changed.drop("_new"), counts)
        return sum(r["n"] for r in counts)

    def _rewrite(self, version: int, buckets: dict, changed: DataFrame, counts) -> None:
        splits = []
        for r in counts:
            rows = buckets[r["_depth"], r["_bits"]][1] + r["new"]
            splits.append((r["_depth"], r["_bits"], r["_depth"] + max(0, (-(-rows // self.bucket_rows) - 1).bit_length())))
        old = self._read([buckets[d, b] for d, b, _ in splits])
        rows = changed
        if old is not None:
            kept = old.join(changed.select(*[F.col(k).alias(f"_new_{k}") for k in self.keys]),
                            reduce(and_, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in self.keys]), "left_anti")
            rows = self._placed(kept, buckets).unionByName(changed)
        to = self.spark.createDataFrame(splits, "_depth int, _bits long, _to int")
        rows = rows.join(to, ["_depth", "_bits"]).withColumn("_bucket", F.concat_ws("-", "_to", self._bits("_to"))).drop("_depth", "_bits", "_to")
        out = f"{self.path}/data/v={version}"
        rows.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(out)
        for depth, bits, deeper in splits:
            del buckets[depth, bits]
            buckets.update({(deeper, bits | k << depth): (None, 0) for k in range(1 << deeper - depth)})
        sizes = self.spark.read.option("basePath", out).schema("_bucket string").parquet(out).groupBy("_bucket").count().collect()
        for name, n in sizes:
            buckets[tuple(map(int, name.split("-")))] = (f"{out}/_bucket={name}", n)
        listed = [(d, b, folder, n) for (d, b), (folder, n) in buckets.items()]
        (self.spark.createDataFrame(listed, "depth int, bits long, folder string, rows long").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/manifest/v={version}"))
