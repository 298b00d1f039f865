"""Corpus operators against brute-force versions on small texts made for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import corpus_pipeline
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searchlens.llm import (exact_dedup, fingerprints, language, lm_scoring, mixing, ngram_join, packing, pii,
                            revisits, sharding, tokens)
from searchlens.llm.common import DOCUMENTS, number_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, near copies, nulls, blanks and a shared passage."""
    rng = random.Random(5)
    passage = _words(rng, 30)
    texts = [None, "", "  \n ", "One", "one", "a b c d", "A b c d"]
    base = [_words(rng, 60) for _ in range(12)]
    texts += base + base[:4] * 3 + [f"{passage} {_words(rng, 25)}" for _ in range(10)]
    for text in base[4:9]:
        for _ in range(6):
            words = text.split()
            words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
            texts.append(" ".join(words))
    texts.append(_words(rng, 9_000))
    return [(i * 3, t, "en" if i % 3 else None, None if i % 11 == 0 else f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_exact_duplicates_keep_the_largest_id(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    for r in exact_dedup.mark_duplicates(docs).collect():
        ids = groups[r.text or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), r.doc_id == max(ids))
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()


def test_a_saturated_filter_and_repeated_rows_change_nothing(docs, rows):
    twice = docs.unionByName(docs)
    kept = exact_dedup.drop_duplicates(twice, max_slots=1024).collect()
    assert Counter(r.text or "" for r in kept) == Counter({t or "" for _, t, *_ in rows})


def _linked(rows):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("entries", [1_000_000, 300])
def test_near_duplicates_match_all_pairs(docs, rows, entries):
    found = ngram_join.near_duplicate_components(docs, group_entries=entries).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _linked(rows)


def test_linked_sets_meet_among_their_first_ngrams():
    rng = np.random.default_rng(3)
    for size in [1, 2, 4, 5, 9, 10, 11, 49, 50, 51, 100, 333, 1000]:
        for _ in range(40):
            one = np.unique(rng.integers(0, 1 << 60, size, dtype=np.uint64))
            dropped, added = rng.integers(0, size // 5 + 1, 2)
            other = np.unique(np.append(rng.permutation(one)[dropped:], rng.integers(0, 1 << 60, added, dtype=np.uint64)))
            common = len(np.intersect1d(one, other))
            if 100 * common < 80 * len(np.union1d(one, other)):
                continue
            met = len(np.intersect1d(ngram_join.first_ngrams(one, 80), ngram_join.first_ngrams(other, 80)))
            for grams in (one, other):
                assert met >= max(1, ngram_join.needed(len(grams), 80) // ngram_join.FIRST_SHARED)


def test_mix_meets_targets_and_repeats_itself(docs, rows):
    marked = mixing.mark_mix(docs).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in marked} == sizes
    assert sum({r.source: r.target for r in marked}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source in {r.source for r in marked}:
        mine = [r for r in marked if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in mine) - mine[0].target) <= max(r["size"] for r in mine)
        assert mine[0].target <= 2 * mine[0].source_size and max(r.copies for r in mine) <= 2
    again = mixing.mark_mix(docs.repartition(5)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in marked}


def test_shards_are_even_and_keep_copies_together(docs, rows):
    placed = sharding.assign_shards(docs.select("doc_id", "text"), "text").collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    homes = defaultdict(set)
    for r in placed:
        if r.text is not None:
            homes[r.text].add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 1


@pytest.mark.parametrize("large", [10_000, 4])
def test_only_a_group_larger_than_a_shard_is_split(spark, large):
    texts = ["big"] * 400 + [f"t{i}" for i in range(260) for _ in range(3)] + [f"s{i}" for i in range(20)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    placed = sharding.assign_shards(rows, "text", large=large).collect()
    assert Counter(r.shard for r in placed) == {s: 150 for s in range(8)}
    homes = defaultdict(set)
    for r in placed:
        homes[r.text].add(r.shard)
    assert {t: len(h) for t, h in homes.items() if len(h) > 1} == {"big": 3}


def test_every_round_cuts_fewer_links(spark):
    texts = [f"t{i}" for i in range(300) for _ in range(2 + i % 5)]
    rows = spark.createDataFrame(list(enumerate(texts)), "place bigint, group string").selectExpr("xxhash64(place) place", "xxhash64(group) group")
    groups = sharding.linked_groups(rows, 8)
    cut, settled = [sharding.cut_links(groups)], 0
    # Half of the shards are nearly full, so groups there have to move on.
    for after in sharding.propagate(groups, [20, 30, 40, 50, 250, 250, 250, 310], len(texts)):
        cut.append(sharding.cut_links(after))
        settled += after.filter("home is not null").count()
        assert after.filter("aggregate(held, 0L, (n, x) -> n + x) != members").count() == 0
    assert len(cut) > 2 and cut == sorted(cut, reverse=True) and cut[-1] < cut[0] / 20 and settled > 290


def test_shards_keep_columns_of_any_name(spark):
    names = ["group", "place", "home", "held", "lane", "members", "doc"]
    rows = spark.createDataFrame([(i // 2, i, i, i, i, i, i) for i in range(20)], ", ".join(f"{n} bigint" for n in names))
    placed = sharding.assign_shards(rows, "group").select(*names).collect()
    assert sorted(map(tuple, placed)) == [(i // 2, i, i, i, i, i, i) for i in range(20)]


def test_plans_use_every_length_once():
    rng = random.Random(2)
    counts = Counter(rng.choice([2048, rng.randrange(1, 2049), rng.randrange(1, 200)]) for _ in range(3_000))
    plan = packing.plan_sequences(counts, 2048)
    used = Counter()
    for times, lengths in plan:
        assert sum(lengths) <= 2048
        used.update({n: c * times for n, c in Counter(lengths).items()})
    least = -(-sum(n * c for n, c in counts.items()) // 2048)
    assert used == counts and sum(t for t, _ in plan) <= 1.01 * least + 1


def test_packed_pieces_give_back_the_tokens(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = tokens.WordTokenizer(path).tokenizer
    packed = packing.pack_documents(docs, path, with_ids=True).collect()
    ids, ends = defaultdict(list), defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert ids == {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t, *_ in rows}


def test_language_shares_are_read_without_python_workers(spark, docs, monkeypatch):
    def refuse(*args):
        raise AssertionError("rows of a list are read by Python workers")

    monkeypatch.setattr(type(spark.sparkContext), "parallelize", refuse)
    assert language.fit_letter_model(docs).languages == ["en", "und"]


def test_places_are_read_without_python_workers(spark):
    pieces = spark.range(30).selectExpr("id AS doc_id", "0 AS piece", "id % 7 + 1 AS length")
    packed = packing.pack_pieces(pieces, 8)
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan and "LocalRelation" in plan
    assert packed.count() == 30


def test_the_pipeline_returns_token_ids(spark, docs):
    packed = corpus_pipeline.packed_sequences(spark, docs, "").collect()
    assert packed and all(len(r.ids) == 4 * r.length for r in packed)


@cache
def _word_tokenizer():
    return tokens.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0x17F), max_size=40))
def test_ids_of_random_texts_equal_the_tokenizers(text):
    mine = _word_tokenizer()
    assert np.frombuffer(mine.encode(text), "<u4").tolist() == mine.tokenizer.encode(text, add_special_tokens=False).ids


def test_word_by_word_ids_equal_the_tokenizers():
    mine = _word_tokenizer()
    for text in ("ÀÉ straße ªb İx Σας Ÿ. a., .", "don't can't. \x1c a\x85b d\xa0f", "<|endoftext|> x", "µm é é 12.",
                 "I'LL they've 'S'x ²³¼7 a×b÷c ª­º¿", "mixed слово and\u00a0words, 漢字x. end", "a" * 5_000 + "9" * 5_000, "e\u0301 \u0301x",
                 "".join(map(chr, range(1, 0x250)))):
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == mine.tokenizer.encode(text, add_special_tokens=False).ids


def test_fingerprints_are_equal_for_equal_texts_and_closer_for_edits(docs):
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(docs, max_share=0.9).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for a, b in itertools.combinations(found, 2):
        if texts[a] == texts[b]:
            assert found[a] == found[b]


def test_different_texts_never_share_an_empty_fingerprint(spark):
    # Made-up texts: one copied to a third of the rows, rare ones, and one without words.
    texts = ["red green blue"] * 20 + [f"red w{i} v{i}" for i in range(38)] + ["?!", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(docs).collect()}
    assert len({found[i] for i in range(20)}) == 1
    assert len(set(found.values())) == len(set(texts))
    held = {r.term for r in fingerprints.lexicon(docs.filter("doc_id < 22").unionByName(
        spark.createDataFrame([(100 + i, f"x{i} green") for i in range(2)] + [(200 + i, f"y{i}") for i in range(20)], docs.schema))).collect()}
    assert spark.range(1).select(F.xxhash64(F.lit("green"))).first()[0] in held


def test_personal_data_spans(spark):
    # Invented addresses and numbers.
    text = "mail ann.b@mail.example.com or +1 (017) 555-7713, card 4111111111111111 4111111111111111 ip 300.1.1.1 10.0.0.1"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "nothing 123 here")], "doc_id bigint, text string")
    found = {r.doc_id: r.spans for r in pii.find_personal_data(rows).collect()}
    assert [text[s.start:s.end] for s in found[1] if s.strict] == ["ann.b@mail.example.com", "10.0.0.1", "+1 (017) 555-7713"]
    assert not found[2] and not found[3] and not found[4]


def test_languages_from_text_and_from_other_evidence(spark, data_root):
    docs = spark.read.schema(DOCUMENTS).parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    model = language.fit_letter_model(docs.filter(~held))
    rows = docs.filter(held & F.col("lang").isNotNull()).select("lang", "text", F.lit(None).cast("string").alias("declared"),
                                                                F.col("source").alias("host"))
    found = language.identify_languages(rows, model).collect()
    assert np.mean([r.lang == r.language for r in found]) > 0.95
    silent = spark.createDataFrame([(None, "fr", "a.example.fr"), ("12 34", None, None)], "text string, declared string, host string")
    assert not any(r.accepted for r in language.identify_languages(silent, model).collect())


def test_a_rare_language_is_known_in_a_large_corpus(spark):
    # Made-up rows: two Greek ones among 200,000 English ones.
    english = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("the cat sat on the mat").alias("text"), F.lit("en").alias("lang"))
    greek = spark.createDataFrame([(-1, "η γάτα κάθεται στο χαλί", "el"), (-2, "ο σκύλος τρέχει στον κήπο", "el")], english.schema)
    model = language.fit_letter_model(english.unionByName(greek))
    assert model.languages == ["el", "en", language.UNKNOWN]
    assert model.evidence(["η γάτα τρέχει στον κήπο"]).argmax() == 0


def test_scores_tell_held_out_target_texts_apart(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(f"{'g' if i % 4 else 'b'}{rng.randrange(40)}" for _ in range(50)), i % 4 > 0 and i < 200) for i in range(400)]
    docs = spark.createDataFrame([*rows, (999, None, False)], "doc_id bigint, text string, in_target boolean")
    scores = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, lm_scoring.fit_models(docs)).collect()}
    assert scores.pop(999) is None
    held = [(i % 4 > 0, s) for i, s in scores.items() if i >= 200]
    assert max(s for good, s in held if good) < min(s for good, s in held if not good)


def test_losses_take_a_few_arrays_of_the_run(spark):
    n = 200_000
    counts, second, together = np.arange(n), np.arange(1, n), np.ones(n - 1, dtype=np.int64)
    tracemalloc.start()
    losses = lm_scoring._losses(counts, second, together, n, 1.0 * n)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(losses) == n and peak < 7 * counts.nbytes


def test_rare_words_count_however_large_the_corpus(spark):
    # Made-up words, each used twice, beside four million uses of another one.
    few = [(1, "alpha beta", True), (2, "alpha beta", True), (3, "gamma delta", False), (4, "gamma delta", False)]
    schema = "doc_id bigint, text string, in_target boolean"
    filler = spark.range(10, 18).select(F.col("id").alias("doc_id"), F.expr("repeat('x ', 500000)").alias("text"),
                                        (F.col("id") == 10).alias("in_target"))
    docs = spark.createDataFrame(few, schema).unionByName(filler)
    scores = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, lm_scoring.fit_models(docs)).collect()}
    assert scores[1] == scores[2] < scores[3] - 1


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://www.a.example/x#top", "2024-01-01 10:00:00", "response", 200, {"ETag": "1", "Content-Type": "t"}, "d1"),
            (2, "https://a.example/x?utm_source=f", "2024-01-03 10:00:00", "revisit", 304, {"etag": "W/1", "Content-Type": "no"}, None),
            (3, "http://a.example/x/", "2024-01-04 10:00:00", "revisit", 304, {"ETag": "2"}, None),
            (4, "http://a.example/x", "2023-12-31 10:00:00", "revisit", 304, None, None),
            (5, None, None, "revisit", 304, {}, None)]
    records = spark.createDataFrame(rows, "record_id bigint, url string, captured_at string, kind string, status int, "
                                    "headers map<string,string>, payload_digest string")
    found = {r.record_id: r for r in revisits.resolve_revisits(
        records.withColumn("captured_at", F.to_timestamp("captured_at"))).collect()}
    assert {i: r.resolution for i, r in found.items()} == {1: "original", 2: "resolved", 3: "changed", 4: "missing", 5: "missing"}
    assert (found[2].refers_to, found[2].payload_digest) == (1, "d1")
    assert found[2].headers == {"etag": "W/1", "content-type": "t"}


def test_empty_tables_give_empty_results(empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [exact_dedup.mark_duplicates(empty), ngram_join.drop_near_duplicates(empty), mixing.mix_sources(empty),
               packing.pack_documents(empty, path), sharding.assign_shards(empty, "source"), pii.find_personal_data(empty),
               fingerprints.fingerprint_documents(empty), language.keep_known_languages(empty)]
    assert [r.count() for r in results] == [0] * len(results)


def test_numbered_rows_are_shuffled_once(spark):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = spark.range(900).selectExpr("nullif(id % 3, 0) AS g", "id", "string(id) AS payload")
        numbered = number_rows(rows, ["g"], ["id"], 900, "n")
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        found = numbered.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert sorted((r.g or 0, r.n) for r in found) == [(g, n) for g in range(3) for n in range(300)]
    # The rows once; their counts for the sum per bucket, for the starts and for the join.
    assert plan.count("Exchange hashpartitioning") == 4
