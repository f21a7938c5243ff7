"""Cleaning a text corpus for language-model training, stage by stage.

Each stage takes (spark, docs, source_dir) and returns what is left, with the columns of ``documents``; the last one returns
token ids. ``source_dir`` holds the tables that a stage consults (``labels``, ``benchmark``). The result
of a stage is written as Parquet and read back as the next one's input, so a stage can be repeated alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewhouse.llm.byte_bpe import encode_texts
from reviewhouse.llm.decontaminate import drop_leaking
from reviewhouse.llm.pii import remove_pii
from reviewhouse.llm.simhash import drop_near_copies
from reviewhouse.llm.tables import read_table
from reviewhouse.llm.toxicity import drop_toxic
from reviewhouse.session import shared_scratch


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that aren't predicted toxic."""
    return drop_toxic(docs, read_table(spark, source_dir, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints link."""
    return drop_near_copies(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaking(docs, read_table(spark, source_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return remove_pii(docs)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """(doc_id, ids, decoded): byte-level BPE ids of each document and the bytes they stand for."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, rank_file, decoded=True)


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("benchmark_leaks", without_leaks),
    ("personal_data", without_personal_data),
    ("byte_bpe", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result stays in the shared checkpoint folder."""
    docs, folder = read_table(spark, source_dir, "documents"), shared_scratch(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
