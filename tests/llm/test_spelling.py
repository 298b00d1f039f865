"""Spelling variants against brute force, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from searchlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(rows)


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(6)
    words = {"".join(rng.choice("abcéÿ×") for _ in range(rng.choice([5, 6, 7]))) for _ in range(1_500)}
    return {w: int(3 * 2 ** rng.uniform(0, 9)) for w in words} | {"a" * 3_000: 3, "a" * 2_999: 6}


@pytest.mark.parametrize("cell, leaf", [(20_000, 128), (100, 8)])
def test_variants_match_brute_force(spark, counts, monkeypatch, cell, leaf):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n bigint, root string")
    found = spelling.group_variants(words.repartition(3)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == brute_force(counts)


def test_word_counts(spark):
    texts = ["Grüße, GRÜßE grüße! don't Wörter123wörter", None, "", "abcde ABCDE\tabcdÈ 漢字abcde漢字"] + ["x" * 100_000] * 3
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n bigint, text string")
    found = {r.word: r.n for r in spelling.count_words(docs, least_uses=1).collect()}
    runs = Counter()
    for text in texts:
        run = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
            else:
                runs[run] += 1
                run = ""
    assert found == {w: n for w, n in runs.items() if len(w) >= 5}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0
