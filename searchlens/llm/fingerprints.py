"""I-Match document fingerprints.

A document is reduced to its terms of middling rarity: terms in most
documents say nothing, and terms in hardly any are typing errors and numbers.
Several random subsets of that lexicon are drawn, and the sorted distinct
terms a document has in each are hashed. A small edit changes the hashes of
the subsets that hold an edited term and leaves the others equal. A text
without terms in any subset is known by the hash of all its terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.common import materialize, whole_text
from searchlens.llm.exact_dedup import drop_duplicates

MIN_SHARE = 0.0005  # least share of distinct texts holding a lexicon term
MAX_SHARE = 0.2  # greatest share
SUBSETS = 32
# A term is in a subset with probability 1 / rate. Long documents need thin
# subsets, short ones dense subsets, so the rates are dealt in turn.
# They are powers of two: a term's hash bits say which subsets it is in.
RATES = (4, 32, 128, 1024)
FIRST_BIT = 36  # bits below are left to the lexicon's filter
FILTER_BITS = 22  # the lexicon's filter takes half a megabyte, whatever the corpus
LEAST_USED = 4
NO_TERMS = "-"


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of letters and digits."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.array_remove(F.transform(words, lambda t: F.xxhash64(t)), F.xxhash64(F.lit(""))))


def lexicon(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> DataFrame:
    """Terms held by a share of the distinct texts within the band, as hashes.

    The lower end bounds the lexicon: there are at most (distinct terms per
    document) / ``min_share`` terms, however many documents there are.
    """
    total = docs.select(F.xxhash64(whole_text())).distinct().count()
    held = drop_duplicates(docs.select("doc_id", "text")).select(F.explode(terms(whole_text())).alias("term")).groupBy("term").count()
    least = max(2.0, min_share * total)
    return held.filter((F.col("count") >= least) & (F.col("count") <= max(least, max_share * total))).select("term")


def _slots(term: Column) -> list[Column]:
    return [F.shiftright(term, FILTER_BITS * i).bitwiseAND((1 << FILTER_BITS) - 1).cast("int") for i in range(2)]


def _lexicon_filter(words: DataFrame) -> DataFrame:
    """One row: the lexicon as a Bloom filter, an array of 64-bit words.

    A term outside the lexicon passes by chance, in about one case in a
    thousand, but then it does so in every text and counts as a lexicon term."""
    slots = words.select(F.explode(F.array(*_slots(F.col("term")))).alias("slot"))
    taken = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, slot & 63)")).alias("bits"))
    every = words.sparkSession.range(1 << FILTER_BITS - 6).select(F.col("id").cast("int").alias("word")).join(taken, "word", "left")
    in_order = F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))))
    return every.agg(F.transform(in_order, lambda w: w["bits"]).alias("_lexicon"))


def _in_lexicon(term: Column) -> Column:
    passes = [F.getbit(F.get("_lexicon", F.shiftright(slot, 6)), slot.bitwiseAND(63)) == 1 for slot in _slots(term)]
    return passes[0] & passes[1]


def _subsets(count: int) -> list[tuple[int, int, int]]:
    """(mask, first value above it, own value) of every subset's bits in a term's hash.
    Some bits deal the lexicon into as many buckets as the rate says; each
    bucket can serve as a subset, and further ones take further bits."""
    per_rate, shift, found = -(-count // len(RATES)), FIRST_BIT, {}
    for rate in RATES:
        for first in range(0, per_rate, rate):
            buckets = range(min(rate, per_rate - first))
            found |= {(rate, first + b): ((rate - 1) << shift, len(buckets) << shift, b << shift) for b in buckets}
            shift += rate.bit_length() - 1
    return [found[RATES[i % len(RATES)], i // len(RATES)] for i in range(count)]


def _bits_below(mask: int, end: int):
    return lambda term: term.bitwiseAND(mask) < end


def _bits_equal(mask: int, value: int):
    return lambda term: term.bitwiseAND(mask) == value


def _subset_hashes(lists: DataFrame, name: str, subsets: int) -> DataFrame:
    """``lists`` with the sorted terms in column ``name`` replaced by their
    hash in every subset, that of an empty list where a subset holds none of them."""
    chosen = _subsets(subsets)
    # Few terms are in any thin subset, so those are picked once for all subsets of the same bits.
    ends = {mask: end for mask, end, _ in chosen}
    picked = [(F.filter(name, _bits_below(mask, end)) if end <= mask else F.col(name)).alias(f"_bits_{mask}")
              for mask, end in ends.items()]
    hashes = [F.xxhash64(F.filter(f"_bits_{mask}", _bits_equal(mask, value))) for mask, _, value in chosen]
    others = [c for c in lists.columns if c != name]
    return lists.select(*others, *picked).select(*others, F.array(*hashes).alias(name))


def _short_hex(value: Column) -> Column:
    return F.substring(F.lpad(F.hex(value), 16, "0"), 1, 12)


def _own_hash(text: str, held: str) -> Column:
    """Hash of all terms of a text, or of the text if it has none; null if it is empty."""
    own = F.when(F.size(held) > 0, F.xxhash64(F.sort_array(held))).when(whole_text(text) != "", F.xxhash64(text))
    return _short_hex(own)


def fingerprints(rows: DataFrame, keys: list[str], texts: dict[str, str], words: DataFrame,
                 subsets: int = SUBSETS) -> DataFrame:
    """(keys, one fingerprint column per entry of ``texts``).

    ``texts`` maps result names to text columns, and ``words`` is the lexicon.
    A text without terms in any subset has the hash of its own terms in all
    places, and a null or empty one NO_TERMS. Every row is read where it is;
    repeated rows give repeated results.
    """
    own = [f"_own{i}" for i in range(len(texts))]
    read = rows.select(*keys, *[F.col(c).alias(f"_text{i}") for i, c in enumerate(texts.values())],
                       *[terms(whole_text(c)).alias(name) for name, c in texts.items()])
    read = read.select(*keys, *texts, *[_own_hash(f"_text{i}", name).alias(o) for i, (name, o) in enumerate(zip(texts, own))])
    lists = read.crossJoin(F.broadcast(_lexicon_filter(words))).select(
        *keys, *own, *[F.array_sort(F.filter(name, _in_lexicon)).alias(name) for name in texts])
    for name in texts:
        lists = _subset_hashes(lists, name, subsets)
    empty = F.xxhash64(F.array().cast("array<bigint>"))
    return lists.select(*keys, *[
        F.when(F.forall(name, lambda h: h == empty) & F.col(o).isNotNull(), F.array_join(F.array_repeat(o, subsets), " "))
        .otherwise(F.array_join(F.transform(name, lambda h: F.when(h == empty, NO_TERMS).otherwise(_short_hex(h))), " "))
        .alias(name) for name, o in zip(texts, own)])


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, 0 to 1.

    It is the share of equal hashes among the subsets where either document
    has terms. Dense subsets differ after any edit of a long text, and thin
    ones are mostly empty for a short text, so each rate is judged by itself
    where at least LEAST_USED subsets are used, and the best one counts. Two
    empty documents are alike.
    """
    pairs = F.arrays_zip(F.split(a, " ").alias("a"), F.split(b, " ").alias("b"))

    def share(chosen: Column, least: int) -> Column:
        used = F.filter(chosen, lambda p: (p["a"] != NO_TERMS) | (p["b"] != NO_TERMS))
        equal = F.size(F.filter(used, lambda p: p["a"] == p["b"]))
        return F.when(F.size(used) >= least, equal / F.size(used))

    by_rate = [share(F.filter(pairs, _every(len(RATES), i)), LEAST_USED) for i in range(len(RATES))]
    return F.coalesce(F.greatest(*by_rate), share(pairs, 1), F.lit(1.0))


def _every(step: int, first: int):
    return lambda _, place: place % step == first


def fingerprint_documents(docs: DataFrame, **band) -> DataFrame:
    """(doc_id, fingerprint) of every document, repeated rows included. An
    empty table gives an empty result; further columns are not read."""
    words = materialize(lexicon(docs, **band), "lexicon")
    return fingerprints(docs.select("doc_id", "text"), ["doc_id"], {"fingerprint": "text"}, words)
