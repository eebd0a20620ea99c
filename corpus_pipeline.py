"""Turns crawled documents into packed training sequences, stage by stage.

Every stage's result is written under the shared checkpoint folder and read again, so a failed
stage starts from its predecessor's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pkgweave.llm.mixing import mix
from pkgweave.llm.packing import pack, vocabulary
from pkgweave.llm.quality import keep_clean
from pkgweave.llm.repeats import without_repeats
from pkgweave.llm.simhash import drop_near_copies
from pkgweave.llm.texts import stash, table

SOURCE_WEIGHTS = [1, 2, 3]
PASSAGE_WORDS = 51


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for clean text."""
    return keep_clean(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of more than 50 words, or of 400 bytes, that occur elsewhere."""
    return without_repeats(docs, words=PASSAGE_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out until the sources have their target weights."""
    return mix(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in the training sequences."""
    return pack(docs, vocabulary())


STAGES = [
    ("reject_junk", reject_junk),
    ("drop_copies", drop_copies),
    ("drop_passages", drop_passages),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name)
    return docs
