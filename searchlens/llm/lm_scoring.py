"""Scoring documents by cross-entropy difference.

Two bigram models with one vocabulary, one of target documents and one of the
whole corpus, each say how surprising a text is. A text that surprises the
target model less than the background model resembles the target. N-grams
are counted over every document and enter the models from a fixed number of
uses, so the models grow with the corpus and never pass through one process.
Texts are read in runs of about a million words. A run sends each of its
n-grams once to the block of hashes that counts it, and once more to be told
the counts it needs for scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.common import materialize, ship_package, whole_text
from searchlens.llm.ngrams import chunks, mix, word_hashes

LEAST_USES = 2  # of an n-gram in the models; one used once tells nothing about other texts
BIGRAM_WEIGHT = 0.6
RUN_WORDS = 1 << 20
BLOCK_BYTES = 16 << 20  # of text per block of hashes
# 48 bits tell a billion n-grams apart but for one in 280,000; the others would only fill the shuffle.
_BITS = np.uint64(0xFFFFFFFFFFFF0000)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_COUNTS = ("length int, block int, grams binary, target binary, background binary, entries bigint, "
           "kept_target bigint, kept_background bigint, all_target bigint, all_background bigint")
_ASKED = "run bigint, length int, block int, grams binary, places binary, sizes binary, ids binary, missing binary"


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, so that small numbers and sorted hashes compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pairs(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring words and the index of the second; none across texts."""
    second = np.ones(len(words), dtype=bool)
    second[starts[:-1][starts[:-1] < len(words)]] = False
    at = np.flatnonzero(second)
    return mix(words[at - 1] * _PAIR ^ words[at]) & _BITS, at


def _runs(batches):
    """(rows without text, word hashes, where each row's words start), for
    about RUN_WORDS words and rows at a time."""
    def joined():
        run = (pd.concat(rows, ignore_index=True), np.concatenate(words),
               np.concatenate([[0], np.cumsum(np.concatenate(sizes))]))
        for parts in (rows, words, sizes):
            parts.clear()
        return run

    rows, words, sizes, held = [], [], [], 0
    for batch in batches:
        texts = batch["text"].tolist()
        for a, b in chunks(texts):
            found, starts = word_hashes(texts[a:b])
            rows.append(batch.iloc[a:b].drop(columns="text"))
            words.append(found & _BITS)
            sizes.append(np.diff(starts))
            held += len(found) + b - a
            if held >= RUN_WORDS:
                yield joined()
                held = 0
    if rows:
        yield joined()


def _cuts(grams: np.ndarray, blocks: int) -> list[tuple[int, int]]:
    """Where each block's range of hashes lies in sorted ``grams``."""
    inner = np.searchsorted(grams, np.arange(1, blocks).astype(np.uint64) * np.uint64((1 << 64) // blocks))
    return list(zip(np.append(0, inner), np.append(inner, len(grams))))


def count_ngrams(docs: DataFrame, blocks: int) -> DataFrame:
    """A row per length and block of hashes: the words or word pairs used at
    least LEAST_USES times, with their uses in the rows with ``in_target`` and
    in all rows, and the sums of those uses and of all uses."""

    def count(batches):
        for rows, words, starts in _runs(batches):
            wanted = np.repeat(rows["in_target"].to_numpy(bool), np.diff(starts))
            pairs, at = _pairs(words, starts)
            for length, grams, mine in ((1, words, wanted), (2, pairs, wanted[at])):
                found, place, uses = np.unique(grams, return_inverse=True, return_counts=True)
                hits = np.bincount(place, weights=mine, minlength=len(found)).astype(np.int64)
                cuts = _cuts(found, blocks)
                yield pd.DataFrame({"length": length, "block": np.arange(blocks),
                                    **{name: [_pack(x[i:j]) for i, j in cuts]
                                       for name, x in (("grams", found), ("target", hits), ("uses", uses))}})

    def add(key, group):
        grams, target, uses = (np.concatenate([_unpack(x, kind) for x in group[c]])
                               for c, kind in (("grams", np.uint64), ("target", np.int64), ("uses", np.int64)))
        found, place = np.unique(grams, return_inverse=True)
        hits, total = (np.bincount(place, weights=x, minlength=len(found)).astype(np.int64) for x in (target, uses))
        keep = total >= LEAST_USES
        return pd.DataFrame([[*key, _pack(found[keep]), _pack(hits[keep]), _pack(total[keep]), keep.sum(),
                              hits[keep].sum(), total[keep].sum(), hits.sum(), total.sum()]],
                            columns=[c.split()[0] for c in _COUNTS.split(", ")])

    return (docs.select(whole_text().alias("text"), "in_target")
            .mapInPandas(count, "length int, block int, grams binary, target binary, uses binary")
            .groupBy("length", "block").applyInPandas(add, _COUNTS))


@dataclass
class Models:
    """Counts in blocks of hashes, and sums over all words as (target, background)."""
    counts: DataFrame
    blocks: int
    vocabulary: int
    kept: np.ndarray
    totals: np.ndarray


def fit_models(docs: DataFrame) -> Models:
    """Count the n-grams of ``docs`` (text, in_target)."""
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 8
    counts = materialize(count_ngrams(docs, blocks), "ngram-counts")
    sums = counts.filter("length = 1").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (
        "entries", "kept_target", "kept_background", "all_target", "all_background")]).first()
    return Models(counts.select("length", "block", "grams", "target", "background"), blocks, sums[0],
                  np.array(sums[1:3], dtype=np.float64), np.array(sums[3:5], dtype=np.float64))


def _losses(counts: np.ndarray, second: np.ndarray, together: np.ndarray, vocabulary: int, total: float) -> np.ndarray:
    """Negative log-probability of every word in one model. ``second`` lists the
    words that end a pair, ``together`` the uses of these pairs."""
    # The vocabulary and one place for all other words.
    chance = (counts + 1.0) / (total + vocabulary + 1.0)
    chance[second] = (BIGRAM_WEIGHT * np.minimum(together / np.maximum(counts[second - 1], 1.0), 1.0)
                      + (1 - BIGRAM_WEIGHT) * chance[second])
    return -np.log(chance, out=chance)


def score_documents(docs: DataFrame, models: Models) -> DataFrame:
    """(doc_id, words, target_loss, background_loss, score) of every row.

    Losses are means per word in nats; score is target minus background, so
    lower means more like the target. A text without words has null losses
    and score. Repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)
    blocks, vocabulary, models_kept, models_total = models.blocks, models.vocabulary, models.kept, models.totals

    def ask(batches):
        first = TaskContext.get().partitionId() << 32
        for n, (rows, words, starts) in enumerate(_runs(batches)):
            found, places = np.unique(words, return_inverse=True)
            # The run itself travels as length 0.
            yield pd.DataFrame({
                "run": [first + n], "length": 0, "block": (first // (1 << 32) + n) % blocks, "grams": [_pack(found)],
                "places": [_pack(places.astype(np.uint32))], "sizes": [_pack(np.diff(starts))],
                "ids": [_pack(rows["id"].to_numpy(np.int64))], "missing": [rows["missing"].to_numpy(bool).tobytes()]})
            for length, grams in ((1, found), (2, np.unique(_pairs(words, starts)[0]))):
                yield pd.DataFrame({"run": first + n, "length": length, "block": np.arange(blocks),
                                    "grams": [_pack(grams[i:j]) for i, j in _cuts(grams, blocks)],
                                    "places": None, "sizes": None, "ids": None, "missing": None})

    def answer(key, asked, counts):
        if key[0] == 0 or asked.empty:
            return asked.assign(target=None, background=None)
        # A last entry without uses, so that every search ends at an entry.
        known = np.append(_unpack(counts["grams"].iloc[0], np.uint64), np.uint64((1 << 64) - 1)) if len(counts) else None
        told = {"target": [], "background": []}
        uses = {c: np.append(_unpack(counts[c].iloc[0], np.int64), 0) for c in told} if len(counts) else None
        for data in asked["grams"]:
            grams = _unpack(data, np.uint64)
            at = np.searchsorted(known, grams) if len(counts) else None
            for c, out in told.items():
                out.append(_pack(np.where(known[at] == grams, uses[c][at], 0) if len(counts)
                                 else np.zeros(len(grams), dtype=np.int64)))
        return asked.assign(grams=None, **told)

    def score(_, group):
        run = group[group["length"] == 0].iloc[0]
        group = group.sort_values("block")

        def told(length, model):
            return np.concatenate([_unpack(x, np.int64) for x in group.loc[group["length"] == length, model]])

        places, sizes = _unpack(run["places"], np.uint32), _unpack(run["sizes"], np.int64)
        pairs, second = _pairs(_unpack(run["grams"], np.uint64)[places], np.concatenate([[0], np.cumsum(sizes)]))
        pairs = np.unique(pairs, return_inverse=True)[1]
        row = np.repeat(np.arange(len(sizes)), sizes)
        known, means = told(1, "background") > 0, []
        # One model at a time: a run's arrays are the worker's largest.
        for model, kept, total in zip(("target", "background"), models_kept, models_total):
            counts = np.where(known, told(1, model), total - kept)[places]
            losses = _losses(counts, second, told(2, model)[pairs], vocabulary, total)
            means.append(np.bincount(row, weights=losses, minlength=len(sizes)) / np.maximum(sizes, 1))
        ids = pd.arrays.IntegerArray(_unpack(run["ids"], np.int64), np.frombuffer(run["missing"], dtype=bool).copy())
        return pd.DataFrame({"doc_id": ids, "words": sizes, "target_loss": means[0], "background_loss": means[1]})

    asked = docs.select(F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("id"), F.isnull("doc_id").alias("missing"),
                        whole_text().alias("text")).mapInPandas(ask, _ASKED)
    told = (asked.groupBy("length", "block").cogroup(models.counts.groupBy("length", "block"))
            .applyInPandas(answer, _ASKED + ", target binary, background binary"))
    scored = told.groupBy("run").applyInPandas(
        score, "doc_id bigint, words bigint, target_loss double, background_loss double")
    losses = {c: F.when(F.col("words") > 0, F.col(c)) for c in ("target_loss", "background_loss")}
    return scored.withColumns(losses).withColumn("score", F.col("target_loss") - F.col("background_loss"))
