"""Prepare a text corpus for training in five steps, each written as Parquet before the next one reads it.

    python corpus_pipeline.py FOLDER    # FOLDER holds documents.parquet and benchmark.parquet

A stage is a function of (spark, docs, folder) and returns what it keeps, with the columns of the documents;
the last one returns the encoded documents.
"""

from __future__ import annotations

import os
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from matchframe.llm import decontaminate, jaccard_join, pii, quality_rules, sentence_pieces
from matchframe.operators.indexing import ensure_checkpoint_dir
from matchframe.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_texts(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of similar ones."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Ids of every document and the text that they decode to."""
    return sentence_pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good),
    ("similar texts", drop_copies),
    ("benchmark passages", drop_benchmark),
    ("personal data", redact_people),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; their results stay in the session's shared folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    from matchframe.session import build_session

    run(build_session("corpus-pipeline"), sys.argv[1]).show()
