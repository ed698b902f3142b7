"""Stream plumbing: table sources, checkpoint folders and an upserting Parquet sink.

Each micro-batch of updated keyed rows replaces those keys in a bucketed
Parquet table; a per-batch manifest names the current folder of every bucket.
Rewriting batch b starts from the newest manifest below b, so a batch replayed
after a failure produces the same folders and manifest again: the sink is
idempotent and, with the query's checkpoint, exactly-once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.indexing import local_folder
from matchframe.sources.tables import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None):
    """A landed table as a file stream (a dataset folder, or a single Parquet file)."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def stream_root(spark: SparkSession) -> str:
    """Folder for stream checkpoints and stores: the cluster's ``spark.checkpoint.dir``, else, in a local session, a
    folder below its warehouse."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = local_folder(spark, "_matchframe_streams")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    return f"{stream_root(spark)}/{job}/{uuid.uuid4().hex}"


class VersionedTable:
    """A keyed Parquet table updated by replacing keys, without rewriting untouched rows.

    Rows live in ``buckets`` hash buckets of a bucket key (the table's keys, or a coarser column
    such as the league).  Each batch writes new folders only for the buckets it touches and a
    small manifest (bucket -> folder) naming the current folder of every bucket; reading the table
    reads the latest complete manifest.  A replayed batch rewrites the same folders and manifest,
    so the sink stays idempotent, and the work per batch follows the batch, not the table.
    """

    def __init__(self, spark: SparkSession, path: str, keys, buckets: int = 64, bucket_by=None):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)
        self.buckets = buckets
        self.bucket_by = list(bucket_by or keys)

    def _bucket(self):
        return F.pmod(F.xxhash64(*[F.col(c) for c in self.bucket_by]), F.lit(self.buckets)).cast("int")

    def _manifests(self) -> list[int]:
        fs, p = _fs(self.spark, f"{self.path}/manifest")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def _manifest(self, below=None):
        vs = [v for v in self._manifests() if below is None or v < below]
        if not vs:
            return None, {}
        rows = self.spark.read.parquet(f"{self.path}/manifest/v={vs[-1]:012d}").collect()
        return vs[-1], {r["bucket"]: r["folder"] for r in rows}

    def latest(self, below: int | None = None) -> DataFrame | None:
        _, folders = self._manifest(below)
        if not folders:
            return None
        return self.spark.read.parquet(*sorted(set(folders.values()))).drop("_bucket")

    def _apply(self, batch: DataFrame, batch_id: int, replace_on) -> None:
        _, folders = self._manifest(below=batch_id)
        tagged = batch.withColumn("_bucket", self._bucket())
        touched = [r[0] for r in tagged.select("_bucket").distinct().collect()]
        if touched:
            old_folders = [folders[b] for b in touched if b in folders]
            new = tagged
            if old_folders:
                # each folder holds one bucket; its rows get their bucket number back
                old = self.spark.read.parquet(*sorted(set(old_folders))).withColumn("_bucket", self._bucket())
                new = old.join(tagged.select(*replace_on).distinct(), replace_on, "left_anti").unionByName(tagged)
            out = f"{self.path}/data/v={batch_id:012d}"
            new.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(out)
            for b in touched:
                folders[b] = f"{out}/_bucket={b}"
        manifest = self.spark.createDataFrame(sorted(folders.items()), "bucket int, folder string")
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/manifest/v={batch_id:012d}")

    def replace_keys(self, batch: DataFrame, batch_id: int) -> None:
        self._apply(batch, batch_id, self.keys)

    def replace_where(self, batch: DataFrame, column: str, batch_id: int) -> None:
        """Replace every row whose ``column`` value occurs in ``batch`` (for example whole leagues);
        the table must be bucketed by that column."""
        assert self.bucket_by == [column], "replace_where needs the table bucketed by its column"
        self._apply(batch, batch_id, [column])


def run_available(query_builder, checkpoint: str):
    """Start a query over everything available now and wait for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
