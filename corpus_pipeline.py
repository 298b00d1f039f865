"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with their columns; the last returns the packed pieces. Every result is
written as Parquet and read again, so a failed run can go on from the last
complete stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from searchlens.llm.common import DOCUMENTS, materialize, read_input
from searchlens.llm.exact_dedup import drop_duplicates
from searchlens.llm.language import keep_known_languages
from searchlens.llm.mixing import mix_sources
from searchlens.llm.ngram_join import drop_near_duplicates
from searchlens.llm.packing import pack_documents


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language the letter model knows; empty and unreadable ones go."""
    return keep_known_languages(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as its source's weight asks."""
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                          with_ids=True)


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", distinct_texts),
    ("near_duplicates", distinct_contents),
    ("source_mix", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_input(spark, data_dir, "documents", DOCUMENTS)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
