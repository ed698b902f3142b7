"""Saved models and the log of the runs that made them.

Every training run appends one row: what was trained on which rows, with which settings, metrics and importances, and where its models lie.
A run is known by its cut-off, the kick-off of its latest training match, so scoring can ask for the model that existed at any earlier time.
"""

from __future__ import annotations

import json
import uuid
import zlib
from dataclasses import dataclass, field

from pyspark.ml import classification, regression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import boosting, forest, ml
from matchframe.streaming.sink import stream_root

RUN_SCHEMA = ("run_id string, model_name string, cutoff timestamp, logged_at timestamp, train_rows long, test_rows long, features array<string>, "
              "scaler map<string, array<double>>, settings string, metrics map<string, double>, importances map<string, double>, members map<string, string>")


@dataclass
class Trained:
    """Fitted models with what scoring needs: feature order and scaling; and what the log keeps."""
    models: dict
    features: tuple
    scaler: dict
    predictions: DataFrame | None = None
    metrics: dict = field(default_factory=dict)
    settings: dict = field(default_factory=dict)

    def importances(self) -> dict:
        """Mean importance of each feature over the tree models, summing to 1; empty without trees."""
        shares = [m.featureImportances.toArray() for m in self.models.values() if hasattr(m, "featureImportances")]
        total = sum(s / (s.sum() or 1.0) for s in shares) if shares else []
        whole = float(sum(total)) or 1.0
        return {f: float(v) / whole for f, v in zip(self.features, total)}

    def ready(self, df: DataFrame) -> DataFrame:
        """Rows scaled and assembled as in training."""
        return ml.assemble(ml.standardise(df, self.scaler), self.features)


class ModelRuns:
    """The run log and the models below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def save(self, runs: dict[str, Trained], frame: DataFrame) -> None:
        """Save the models of each named run and append one log row per run; ``frame`` holds the rows (kickoff, part) they were trained and tested on."""
        r = frame.agg(F.max(F.when(F.col("part") == "train", F.col("kickoff"))).alias("cutoff"), F.count_if(F.col("part") == "train").alias("train"),
                      F.count_if(F.col("part") == "test").alias("test")).select(F.col("cutoff").cast("string"), "train", "test").first()
        rows = []

        def write(item):
            place, model = item
            model.save(place)

        places = []
        for name, t in runs.items():
            run_id = uuid.uuid4().hex
            places += [(f"{self.path}/models/{run_id}/{member}", model) for member, model in t.models.items()]
            rows.append((run_id, name, r["train"], r["test"], list(t.features), {k: [float(x) for x in v] for k, v in t.scaler.items()}, json.dumps(t.settings),
                         {k: float(v) for k, v in t.metrics.items()}, t.importances(), {member: type(m).__name__ for member, m in t.models.items()}))
        ml.fit_all([lambda item=item: write(item) for item in places])
        columns = [c.split(" ", 1) for c in RUN_SCHEMA.replace("map<string, ", "map<string,").split(", ")]
        kept = ", ".join(f"{name} {kind}" for name, kind in columns if name not in ("cutoff", "logged_at"))
        (self.spark.createDataFrame(rows, kept).withColumns({"cutoff": F.lit(r["cutoff"]).cast("timestamp"), "logged_at": F.current_timestamp()})
         .select(*[name for name, _ in columns]).coalesce(1).write.mode("append").parquet(f"{self.path}/runs"))

    def log(self) -> DataFrame:
        """All runs so far."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/runs")
        if not place.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(place):
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(f"{self.path}/runs")

    def as_of(self, as_of=None) -> DataFrame:
        """The latest run of every model whose training matches had all kicked off by ``as_of``."""
        runs = self.log()
        if as_of is not None:
            runs = runs.where(F.col("cutoff") <= F.lit(as_of).cast("timestamp"))
        return runs.groupBy("model_name").agg(F.max_by(F.struct(*runs.columns), F.struct("cutoff", "logged_at", "run_id")).alias("r")).select("r.*")

    def best(self, names, metric: str = "accuracy"):
        """The run with the highest ``metric`` among the latest ones of ``names``; ties to the first name."""
        return self.as_of().where(F.col("model_name").isin(list(names))).orderBy(F.desc(F.col("metrics")[metric]), "model_name").first()

    def load(self, run) -> Trained:
        """The models of a log row."""
        def read(item):
            member, kind = item
            return next(getattr(m, kind) for m in (boosting, forest, classification, regression) if hasattr(m, kind)).load(f"{self.path}/models/{run['run_id']}/{member}")

        models = dict(zip(run["members"], ml.fit_all([lambda item=item: read(item) for item in run["members"].items()])))
        return Trained(models, tuple(run["features"]), {k: tuple(v) for k, v in run["scaler"].items()}, metrics=run["metrics"], settings=json.loads(run["settings"]))


def runs_for(spark: SparkSession, root: str) -> ModelRuns:
    """The run log of the tables below ``root``, in the session's shared folder."""
    return ModelRuns(spark, f"{stream_root(spark)}/model_runs/{zlib.crc32(root.rstrip('/').encode()):08x}")
