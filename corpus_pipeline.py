"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. All but the last return rows of the same
columns; the last returns where each piece of each document lies in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sessionflow.llm.common import documents, stored
from sessionflow.llm.mixing import mixed_documents
from sessionflow.llm.packing import VOCABULARY, pack
from sessionflow.llm.quality import good_documents
from sessionflow.llm.simhash import without_copies
from sessionflow.llm.toxicity import without_toxic
from sessionflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality rules hold for bad."""
    return good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject toxic documents, as learnt from the labels table."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that each source has its target share."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences of at most 1,024 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
