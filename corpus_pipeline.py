"""Prepare a corpus for training: keep good documents, one of each near-duplicate group, in the wanted mix, as token ids.

Each stage takes the documents that the one before it kept. Its result is
written to the shared folder and read again, so a lost executor never sets the
pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickyard.llm.bpe import encode_texts, word_vocabulary
from tickyard.llm.mixing import mixed_documents
from tickyard.llm.near_duplicates import distinct_documents
from tickyard.llm.quality import good_documents
from tickyard.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels of ``folder``, rejects."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return distinct_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until their sources have the wanted shares."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text, and the text that they decode to."""
    return encode_texts(docs, word_vocabulary(), decode=True)


STAGES = [("keep good documents", keep_good), ("keep distinct documents", keep_distinct), ("mix sources", mix_sources), ("encode", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
