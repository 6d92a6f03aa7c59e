"""Prepares a training corpus: STAGES turn the documents into token ids, one written table after another.

Each stage is a function of (spark, docs, folder) that works on all documents its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.llm import jaccard, language, mixing, pieces, secrets
from wardline.llm.common import read_table, written


def drop_unidentified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a main language, judged by what the labelled documents teach."""
    return language.keep_identified(docs, language.learn(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class whose five-word shingles agree to four fifths."""
    return jaccard.keep_one_of_each(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return secrets.redact(docs, secrets.train_forest(secrets.self_labelled(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in training order, small sources up to twice, every block with the target weights."""
    mixed = mixing.mix_sources(docs)
    return mixed.repartitionByRange("block", "rank").sortWithinPartitions("block", "rank").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text."""
    return pieces.encode(docs, pieces.load_vocabulary(pieces.default_model()))


STAGES = [
    ("language", drop_unidentified),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
