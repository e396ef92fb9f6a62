"""From raw documents to training data: filter, remove duplicates and benchmark leaks, encode.

Every stage takes (spark, docs, source) and returns a DataFrame: ``docs`` are the
documents that the stages before it kept, ``source`` the folder of the other
tables.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm import decontamination, piece_codec, quality_classifier, repeated_spans, simhash
from scoreloom.operators.execution import shared_folder
from scoreloom.sources.tables import load_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    model = quality_classifier.fit_quality(docs, load_table(spark, source, "labels"))
    return quality_classifier.score_quality(docs, model, score="_score", at_least=quality_classifier.KEEP_SCORE).drop("_score")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near-duplicates, that of the smallest id."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, without the passages that earlier ones hold."""
    text = F.col("kept").cast("string")
    cut = repeated_spans.remove_repeats(docs, characters=True).withColumn("text", F.when(F.col("text").isNotNull(), text))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, load_table(spark, source, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Piece ids in place of the text."""
    return piece_codec.encode(docs, piece_codec.default_vocabulary()).drop("text")


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", keep_unleaked),
    ("encoding", encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to ``documents``; what each keeps is written as Parquet in the checkpoint folder."""
    docs = load_table(spark, source, "documents")
    folder = os.path.join(shared_folder(spark), f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES[:-1]:
        path = os.path.join(folder, name)
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, source)
