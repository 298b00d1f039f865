"""The corpus operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and returns one row per document (or
page, or piece), so that its result can be joined to the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm import exact_dedup, language, lm_scoring, mixing, nearest, ngram_join, packing, pii, sharding
from searchlens.llm.bloom import mark_listed
from searchlens.llm.common import DOCUMENTS, PAGES, materialize, read_input, whole_text

LABELS = "doc_id bigint, quality int, toxic int"
EMBEDDINGS = "vec_id bigint, embedding array<float>"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents", DOCUMENTS)


def tokenizer_file() -> str:
    """The lower-casing word tokenizer in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    marked = exact_dedup.mark_duplicates(documents(spark, data_dir).select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 80% of their five-word shingles."""
    return ngram_join.near_duplicate_components(documents(spark, data_dir))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal row counts that keep copies of a text together."""
    text = whole_text()
    rows = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text).alias("copy_of"))
    return sharding.assign_shards(rows, "copy_of").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document by the weighted mix of sources."""
    marked = mixing.mark_mix(documents(spark, data_dir))
    return marked.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).alias("taken"), "copies")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document (doc_id) and every crawled page (page_id).

    A page brings its markup's declaration and its host; a document its lang
    column and its source.
    """
    docs = documents(spark, data_dir)
    html = whole_text("html")
    pages = read_input(spark, data_dir, "pages", PAGES).select(
        F.lit(None).cast("bigint").alias("doc_id"), "page_id", language.page_text(html).alias("text"),
        language.declared_language(html).alias("declared"),
        F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1)).alias("host"))
    rows = docs.select("doc_id", F.lit(None).cast("bigint").alias("page_id"), "text",
                       F.col("lang").alias("declared"), F.col("source").alias("host")).unionByName(pages)
    return language.identify_languages(rows, language.fit_letter_model(docs)).select(
        "doc_id", "page_id", "declared", "language", "confidence", "accepted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document resembles the ones labelled good than the
    whole corpus: cross-entropy difference per word, lower is closer."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    good = materialize(read_input(spark, data_dir, "labels", LABELS).filter("quality = 1").select("doc_id"), "good")
    models = lm_scoring.fit_models(mark_listed(docs, "doc_id", good, "in_target"))
    return lm_scoring.score_documents(docs, models)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the
    strict spans, and all spans."""
    found = pii.find_personal_data(documents(spark, data_dir))
    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("bigint").alias(f"n_{kind}")
              for i, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.spans_text(strict), 256).alias("base_sha256"),
                        pii.spans_text(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return nearest.nearest_neighbours(read_input(spark, data_dir, "embeddings", EMBEDDINGS), F.col("vec_id") % 50 == 0)
