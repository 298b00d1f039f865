"""Spelling variants: words one edit apart, found by k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at
most two in all. So the words near a given one lie in a small box around its
counts, among the words of the same length and those one letter longer. Words
are dealt into cells by the upper levels of a k-d tree per length; each word
is looked for in all cells its box reaches, and in a cell a deeper tree prunes
the search. Letter order is checked for the pairs that remain.

Words consist of the letters A-Z and U+00C0 to U+00FF, so one byte holds a letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.common import materialize, ship_package, whole_text

LEAST_LETTERS = 5
LEAST_USES = 3
DOMINANCE = 2  # a word's form is at least this many times as frequent
CELL_WORDS = 20_000
SAMPLE_WORDS = 100_000  # that settle where the cells' borders lie; every word is dealt into cells
LEAF_WORDS = 128
COUNTED_WORDS = 400_000  # bounds the counts a worker holds before it passes them on
PAIRS_AT_ONCE = 1 << 18

# What each byte of a Latin-1 text counts as: a lower-cased letter or a gap.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))
# The coordinate each letter counts in: a to z have their own, the others share six.
AXES = 32
AXIS = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 6 for b in range(256)])


def letter_runs(text: str) -> list[bytes]:
    """Maximal runs of letters with A-Z lowered, one byte a letter."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """(word, n) of the words in the whole texts of ``docs`` that are long and
    frequent enough. Null and empty texts have none; rows repeated count again."""
    ship_package(docs.sparkSession)

    def frame(counts):
        return pd.DataFrame([(w.decode("latin-1"), n) for w, n in counts.items()], columns=["word", "n"])

    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(letter_runs(text))
                if len(counts) > COUNTED_WORDS:
                    yield frame({w: n for w, n in counts.items() if len(w) >= least_letters})
                    counts.clear()
        yield frame({w: n for w, n in counts.items() if len(w) >= least_letters})

    return (docs.select(whole_text().alias("text")).mapInPandas(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_uses))


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Counts per axis of words of one length, given as a matrix of bytes."""
    places = AXIS[words] + AXES * np.arange(len(words))[:, None]
    return np.bincount(places.ravel(), minlength=AXES * len(words)).reshape(-1, AXES)


def as_bytes(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def best_split(counts: np.ndarray) -> tuple[int, int] | None:
    """(axis, bound) that divides the points most evenly into those below the
    bound and the others; None if all are equal."""
    bounds = np.median(counts, axis=0).astype(int)
    below = np.stack([(counts < bounds).mean(axis=0), (counts <= bounds).mean(axis=0)])
    evenness = np.minimum(below, 1 - below)
    above, axis = np.unravel_index(evenness.argmax(), evenness.shape)
    return (int(axis), int(bounds[axis] + above)) if evenness[above, axis] > 0 else None


def grow(counts: np.ndarray, size: float, leaves: list[str], path: str):
    """Upper levels of a length's tree, as nested (axis, bound, below, above).
    ``size`` estimates how many words all of ``counts`` stand for."""
    split = best_split(counts) if size > CELL_WORDS and len(counts) > 1 else None
    if not split:
        leaves.append(path)
        return path
    axis, bound = split
    below = counts[:, axis] < bound
    return (axis, bound, grow(counts[below], size * below.mean(), leaves, path + "0"),
            grow(counts[~below], size * (1 - below.mean()), leaves, path + "1"))


def reached(tree, counts: np.ndarray, rows: np.ndarray, gains: np.ndarray, losses: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
    """(cell, rows) for all cells within the letters each row may still gain and lose."""
    if isinstance(tree, str):
        if len(rows):
            yield tree, rows
        return
    axis, bound, below, above = tree
    at = counts[rows, axis]
    lost, gained = np.maximum(at - bound + 1, 0), np.maximum(bound - at, 0)
    for child, fits, g, l in ((below, lost <= losses, gains, losses - lost), (above, gained <= gains, gains - gained, losses)):
        yield from reached(child, counts, rows[fits], g[fits], l[fits])


def near_pairs(points: np.ndarray, asking: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (point, asking) of words exactly one edit apart. Words are
    matrices of bytes; those asking are as long as the points or a letter shorter."""
    kind = np.float32 if points.shape[1] < 2_000 else np.float64  # exact for squares of such counts
    here, there = letter_counts(points).astype(kind), letter_counts(asking).astype(kind)
    shorter = points.shape[1] - asking.shape[1]
    # Differences of whole counts that add up to 0 or 1: their squares add up to
    # no more than 2 or 1 just where the differences do so themselves.
    radius = 1 if shorter else 2
    squares = (there ** 2).sum(axis=1)

    def verified(p, a):
        for at in range(0, len(p), PAIRS_AT_ONCE):
            i, j = p[at:at + PAIRS_AT_ONCE], a[at:at + PAIRS_AT_ONCE]
            x, y = points[i], asking[j]
            if shorter:  # equal up to some letter of x, and equal after it
                start = np.logical_and.accumulate(x[:, :-1] == y, axis=1).sum(axis=1)
                end = np.logical_and.accumulate((x[:, 1:] == y)[:, ::-1], axis=1).sum(axis=1)
                same = start + end >= y.shape[1]
            else:
                same = (x != y).sum(axis=1) == 1
            yield i[same], j[same]

    stack = [(np.arange(len(points)), np.arange(len(asking)))]
    while stack:
        inside, rows = stack.pop()
        box = here[inside]
        low, high = box.min(axis=0), box.max(axis=0)
        q = there[rows]
        away = np.maximum(np.maximum(low - q, q - high), 0).sum(axis=1)
        rows = rows[away <= radius]
        if not len(rows):
            continue
        split = best_split(box) if len(inside) > LEAF_WORDS else None
        if split:
            below = box[:, split[0]] < split[1]
            stack += [(inside[below], rows), (inside[~below], rows)]
            continue
        step = max(1, (1 << 22) // len(inside))
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            apart = (box ** 2).sum(axis=1)[:, None] + squares[some] - 2 * (box @ there[some].T)
            p, a = np.nonzero(apart <= radius)
            yield from verified(inside[p], some[a])


def fit_trees(words: DataFrame) -> dict[int, object]:
    """Cells per word length. Their borders come from a sample of at most about
    SAMPLE_WORDS words, chosen by hash; their number follows the true counts."""
    lengths = {r["l"]: r["n"] for r in words.groupBy(F.length("word").alias("l")).agg(F.count("*").alias("n")).collect()}
    rate = max(1, -(-sum(lengths.values()) // SAMPLE_WORDS))
    large = [n for n, count in lengths.items() if count > CELL_WORDS]
    chosen = words.filter(F.length("word").isin(large) & (F.pmod(F.xxhash64("word"), F.lit(rate)) == 0)) if large else None
    sample = pd.Series([r["word"] for r in chosen.select("word").collect()] if large else [], dtype=object)
    trees = {n: f"{n}:" for n in lengths}
    for n, group in sample.groupby(sample.str.len()):
        trees[n] = grow(letter_counts(as_bytes(group.tolist(), n)), lengths[n], [], f"{n}:")
    return trees


def _deal(trees: dict[int, object]):
    """Rows (cell, length, word, n, asks): each word once where it is a point,
    and once for every cell it is looked for in."""
    def deal(batches):
        for batch in batches:
            for n, group in batch.groupby(batch["word"].str.len()):
                counts, rows = letter_counts(as_bytes(group["word"].tolist(), n)), np.arange(len(group))
                for length, gain, loss, asks in ((n, 0, 0, False), (n, 1, 1, True), (n + 1, 1, 0, True)):
                    if length not in trees:
                        continue
                    every = np.ones(len(group), dtype=int)
                    for cell, found in reached(trees[length], counts, rows, gain * every, loss * every):
                        yield group.iloc[found].assign(cell=cell, length=length, asks=asks)[["cell", "length", "word", "n", "asks"]]
    return deal


NEIGHBOURS = "word string, n_near bigint, best_n bigint, best string"


def _best_neighbours(cell: pd.DataFrame) -> pd.DataFrame:
    """For the words of one cell, and those asking there: how many near words
    they met, and the most frequent one."""
    length = int(cell["length"].iat[0])
    ranked = cell.sort_values(["n", "word"], ascending=[False, True], kind="stable").reset_index(drop=True)
    word, asks, size = ranked["word"], ranked["asks"].to_numpy(), ranked["word"].str.len().to_numpy()
    met, best = np.zeros(len(ranked), dtype=np.int64), np.full(len(ranked), len(ranked))
    points = np.flatnonzero(~asks)
    for shorter in (0, 1):
        asking = np.flatnonzero(asks & (size == length - shorter))
        if not len(points) or not len(asking):
            continue
        for p, a in near_pairs(as_bytes(word[points].tolist(), length), as_bytes(word[asking].tolist(), length - shorter)):
            p, a = points[p], asking[a]
            met += np.bincount(a, minlength=len(met))
            np.minimum.at(best, a, p)
            if shorter:  # words of equal length find each other, each in the other's cell
                met += np.bincount(p, minlength=len(met))
                np.minimum.at(best, p, a)
    some = np.flatnonzero(met)
    return pd.DataFrame({"word": word[some], "n_near": met[some], "best_n": ranked["n"].to_numpy()[best[some]],
                         "best": word.to_numpy()[best[some]]})


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the last word reached from form
    to form. Each round doubles the steps taken, and a form is at least twice
    as frequent as its word, so a few rounds do."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        moved = roots.join(further, F.col("root") == F.col("_word"), "left")
        moved = materialize(moved.select("word", F.coalesce("_root", "root").alias("root"),
                                         F.col("_root").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return roots


def group_variants(words: DataFrame) -> DataFrame:
    """``words`` (word, n; each word once) with form, root, n_near and form_n.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other. A word's form is its most frequent near word, the first in
    code-point order of equally frequent ones, if that is at least DOMINANCE
    times as frequent as the word; else null. The root is where following
    forms ends, the word itself if it has none. An empty table gives an empty
    result; other columns are not read.
    """
    ship_package(words.sparkSession)
    words = materialize(words.select("word", "n"), "words")
    dealt = words.mapInPandas(_deal(fit_trees(words)), "cell string, length bigint, word string, n bigint, asks boolean")
    met = dealt.groupBy("cell").applyInPandas(_best_neighbours, NEIGHBOURS)
    first = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word")))
    near = met.groupBy(F.col("word").alias("_word")).agg(F.sum("n_near").alias("n_near"), first.alias("best"))
    follows = -F.col("best.less") >= DOMINANCE * F.col("n")
    found = materialize(words.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, F.col("best.word")).alias("form"),
        F.when(follows, -F.col("best.less")).alias("form_n")), "variants")
    roots = follow(found.filter("form is not null")).withColumnRenamed("word", "_word")
    return found.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
