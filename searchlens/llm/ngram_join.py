"""Near-duplicate documents by an n-gram Jaccard join.

The documents' overlaps are the product of the document-by-n-gram incidence
matrix with its own transpose. Nearly all of it is empty, and three exact
bounds keep it from being formed:

1. With all columns in one order, partners must share some of their first
   ones: a third of a document's n-grams is enough to tell. Blocks of columns
   count how many documents hold an n-gram there, and a document that shares
   fewer with anybody than its size asks for leaves. Most do.
2. Linked documents must meet among their rarest n-grams. Documents joined by
   such an n-gram form candidate groups, and no link leaves a group.
3. Within a group the overlap counts are accumulated row by row over the
   columns, skipping pairs whose sizes alone rule out a link. Large groups
   are cut into blocks of rows, and every pair of blocks is one task's work.

Only a spanning set of links leaves a task, so a group of thousands of near
copies never becomes a table of all its pairs. Documents with equal n-gram
sets are one row of the matrix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.bloom import filter_words, flag_possible, mark_listed, slots_for
from searchlens.llm.common import join_group_facts, materialize, ship_package, whole_text
from searchlens.llm.components import connected_components
from searchlens.llm.ngrams import chunks, mix, ngram_hashes, word_hashes

WORDS = 5
PERCENT = 80  # least shared n-grams, in percent of the union
BLOCK_BYTES = 16 << 20  # text behind one block of columns
FIRST_BLOCK_BYTES = 48 << 20  # the same for the first bound, which sends a third of the n-grams
FIRST_SHARED = 10  # partners share a tenth of the least overlap among their first n-grams
SHORT_HASH = 4  # bytes that tell n-grams of a block apart in the first bound; a mix-up only lets a document pass
DEALT_ENTRIES = 500_000  # incidence entries dealt out at a time
GROUP_ENTRIES = 1_000_000  # incidence entries of one group that one task multiplies


def _sets(texts: list[str], n: int):
    """The distinct n-grams of each text, sorted."""
    for a, b in chunks(texts):
        words, starts = word_hashes(texts[a:b])
        for i in range(b - a):
            yield np.unique(ngram_hashes(words[starts[i]:starts[i + 1]], n))


def _set_id(grams: np.ndarray) -> int:
    """One number for a set: equal sets have equal numbers."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(grams + np.uint64(7))) + np.uint64(len(grams))]))
               .view(np.int64)[0])


def needed(size, percent: int):
    """Least overlap of a set of ``size`` with any partner."""
    return (percent * size + 99) // 100


def first_ngrams(grams: np.ndarray, percent: int) -> np.ndarray:
    """The part of a sorted set in which a partner shows.

    Of an overlap of at least ``needed``, the first k common n-grams lie among
    the first size - needed + k of either set. With k growing with the size,
    the k of the smallest possible partner holds for both.
    """
    return grams[:len(grams) - needed(len(grams), percent) + max(1, len(grams) // FIRST_SHARED)]


def ngram_sets(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, n_shingles, set_id) of every row; no words: size 0, no id."""

    def measure(batches):
        for batch in batches:
            sets = [(len(s), _set_id(s) if len(s) else None) for s in _sets(batch["text"].tolist(), n)]
            out = pd.DataFrame(sets, columns=["n_shingles", "set_id"], dtype=object)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": out["n_shingles"].astype("int64"),
                                "set_id": out["set_id"].astype("Int64")})

    return (docs.select("doc_id", whole_text().alias("text"))
            .mapInPandas(measure, "doc_id bigint, n_shingles bigint, set_id bigint"))


def _pack(ids: np.ndarray, grams: np.ndarray, blocks: int, width: int = 8) -> pd.DataFrame:
    """Incidence entries as one row per block of columns: runs of equal ids,
    their lengths, and the lowest ``width`` bytes of each n-gram's hash."""
    block = (grams >> np.uint64(32)) % np.uint64(blocks)
    order = np.argsort(block, kind="stable")
    found, starts = np.unique(block[order], return_index=True)
    ids, raw = ids[order], grams[order].view(np.uint8).reshape(-1, 8)[:, :width]
    parts = []
    for a, b in zip(starts, np.append(starts[1:], len(order))):
        first = a + np.flatnonzero(np.append(True, ids[a + 1:b] != ids[a:b - 1]))
        parts.append((ids[first].tobytes(), np.diff(np.append(first, b)).astype(np.uint32).tobytes(), raw[a:b].tobytes()))
    out = pd.DataFrame(parts, columns=["ids", "runs", "grams"])
    out.insert(0, "block", found.astype("int32"))
    return out


def _unpack(group: pd.DataFrame, width: int = 8) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(group["ids"]), dtype=np.int64)
    runs = np.frombuffer(b"".join(group["runs"]), dtype=np.uint32)
    raw = np.frombuffer(b"".join(group["grams"]), dtype=np.uint8).reshape(-1, width)
    grams = np.zeros((len(raw), 8), dtype=np.uint8)
    grams[:, :width] = raw
    return np.repeat(ids, runs), grams.view(np.uint64).ravel()


def documents_with_enough_shared(docs: DataFrame, n: int, percent: int, blocks: int) -> DataFrame:
    """First bound: set_id of the documents that share enough of their first
    n-grams."""

    def deal(batches):
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks(texts):
                sets = [s for s in _sets(texts[a:b], n) if len(s)]
                if not sets:
                    continue
                sizes = np.array([len(s) for s in sets])
                ids = np.array([_set_id(s) for s in sets])
                firsts = [first_ngrams(s, percent) for s in sets]
                row, grams = np.repeat(np.arange(len(sets)), [len(f) for f in firsts]), np.concatenate(firsts)
                _, first, place, count = np.unique(grams, return_index=True, return_inverse=True, return_counts=True)
                # N-grams repeated within the chunk are known to be shared. One
                # entry tells the other chunks, however many documents have it.
                shared = count[place] > 1
                alone = ~shared
                told = first[count > 1]
                known = np.bincount(row[shared], minlength=len(sets))
                out = _pack(np.append(ids[row[alone]], np.zeros(len(told), np.int64)),
                            np.append(grams[alone], grams[told]), blocks, SHORT_HASH)
                out["known"] = None
                out.loc[len(out)] = [int(ids[0] % blocks), None, None, None, np.stack([ids, sizes, known]).tobytes()]
                yield out

    def count_shared(key, group):
        known = [np.frombuffer(x, dtype=np.int64).reshape(3, -1) for x in group["known"].dropna()]
        parts = [pd.DataFrame({"set_id": k[0], "size": k[1], "shared": k[2]}) for k in known]
        entries = group[group["grams"].notna()]
        if len(entries):
            ids, grams = _unpack(entries, SHORT_HASH)
            order = np.argsort(grams)
            ids, grams = ids[order], grams[order]
            same = grams[1:] == grams[:-1]
            shared = np.append(same, False) | np.append(False, same)
            found, count = np.unique(ids[shared], return_counts=True)
            parts.append(pd.DataFrame({"set_id": found, "size": 0, "shared": count}))
        out = pd.concat(parts, ignore_index=True)
        return out[out["set_id"] != 0]

    return (docs.select(whole_text().alias("text"))
            .mapInPandas(deal, "block int, ids binary, runs binary, grams binary, known binary")
            .groupBy("block").applyInPandas(count_shared, "set_id bigint, size bigint, shared bigint")
            .groupBy("set_id").agg(F.max("size").alias("size"), F.sum("shared").alias("shared"))
            .filter(F.expr(f"shared >= greatest(1, ({percent} * size + 99) div 100 div {FIRST_SHARED})"))
            .select("set_id"))


def rare_ngrams(sets: DataFrame, percent: int, blocks: int) -> DataFrame:
    """Second bound: (gram, set_id) for the rarest shared n-grams of each set,
    as many as must include a common one with any partner."""

    def deal(batches):
        for batch in batches:
            sizes, ids = batch["size"].to_numpy(), batch["set_id"].to_numpy()
            cut = np.flatnonzero(np.diff(np.cumsum(sizes) // DEALT_ENTRIES)) + 1
            for a, b in zip([0, *cut], [*cut, len(sizes)]):
                if b > a:
                    grams = np.frombuffer(b"".join(batch["grams"].iloc[a:b]), dtype=np.uint64)
                    yield _pack(np.repeat(ids[a:b], sizes[a:b]), grams, blocks)

    def count_documents(key, group):
        ids, grams = _unpack(group)
        _, place, count = np.unique(grams, return_inverse=True, return_counts=True)
        count = count[place]
        keep = count > 1
        ids, grams, count = ids[keep], grams[keep], count[keep]
        lane = ids % blocks
        order = np.argsort(lane, kind="stable")
        found, starts = np.unique(lane[order], return_index=True)
        cuts = list(zip(starts, np.append(starts[1:], len(order))))
        return pd.DataFrame({"lane": found.astype("int32"), "ids": [ids[order[a:b]].tobytes() for a, b in cuts],
                             "grams": [grams[order[a:b]].tobytes() for a, b in cuts],
                             "counts": [count[order[a:b]].tobytes() for a, b in cuts]})

    def choose(key, group):
        ids, grams, count = (np.concatenate([np.frombuffer(x, dtype=t) for x in group[c]])
                             for c, t in (("ids", np.int64), ("grams", np.uint64), ("counts", np.int64)))
        order = np.lexsort((grams, count, ids))
        ids, grams = ids[order], grams[order]
        found, starts, shared = np.unique(ids, return_index=True, return_counts=True)
        rank = np.arange(len(ids)) - np.repeat(starts, shared)
        shared = np.repeat(shared, shared)
        early = rank <= shared - needed(shared, percent)  # a set has no fewer n-grams than shared ones
        return pd.DataFrame({"set_id": ids[early], "gram": grams[early].view(np.int64), "rank": rank[early],
                             "shared": shared[early]})

    sizes = sets.select(F.col("set_id").alias("_id"), "size").distinct()
    need = F.expr(f"({percent} * size + 99) div 100")
    ranked = (sets.mapInPandas(deal, "block int, ids binary, runs binary, grams binary")
              .groupBy("block").applyInPandas(count_documents, "lane int, ids binary, grams binary, counts binary")
              .groupBy("lane").applyInPandas(choose, "set_id bigint, gram bigint, rank bigint, shared bigint"))
    # N-grams of one document only come first in the order of rarity; they use up part of the prefix.
    return (ranked.join(sizes, F.col("set_id") == F.col("_id"))
            .filter((F.col("shared") >= need) & (F.col("rank") <= F.col("shared") - need)).select("gram", "set_id"))


def link_rows(ids: np.ndarray, sets: list[np.ndarray], percent: int, split: np.ndarray | None = None) -> list[tuple]:
    """Third bound: links (id, smallest id it reaches) among ``sets``, from overlap counts
    accumulated over the columns. With ``split``, only pairs on different
    sides of it count, the others being another task's work."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sizes, sets = ids[order], sizes[order], [sets[i] for i in order]
    side = None if split is None else split[order]
    row, grams = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    _, column = np.unique(grams, return_inverse=True)
    by_column = np.argsort(column, kind="stable")
    rows_of = row[by_column]
    counts = np.bincount(column)
    column_start = np.cumsum(counts) - counts
    row_start = np.cumsum(sizes) - sizes
    place = np.empty(len(column), dtype=np.int64)  # of an entry within its column
    place[by_column] = np.arange(len(column)) - np.repeat(column_start, counts)
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(sets) - 1):
        mine = slice(row_start[i], row_start[i] + sizes[i])
        later = counts[column[mine]] - place[mine] - 1  # rows are in order of size, so partners follow
        if not later.any():
            continue
        begin = column_start[column[mine]] + place[mine] + 1
        steps = np.arange(later.sum()) - np.repeat(np.cumsum(later) - later, later)
        overlap = np.bincount(rows_of[np.repeat(begin, later) + steps] - i)
        possible = np.flatnonzero(overlap >= needed(sizes[i], percent))
        union = sizes[i] + sizes[i + possible] - overlap[possible]
        for j in (i + possible[100 * overlap[possible] >= percent * union]).tolist():
            if side is not None and side[i] == side[j]:
                continue
            a, b = root(i), root(j)
            if ids[a] > ids[b]:
                a, b = b, a
            parent[b] = a
    return [(int(ids[i]), int(ids[root(i)])) for i in range(len(sets)) if parent[i] != i]


def _multiply(sets: DataFrame, groups: DataFrame, percent: int, entries: int, lanes: int) -> DataFrame:
    """Links (u, v) between the sets of each candidate group."""
    members = sets.join(groups, F.col("set_id") == F.col("node")).drop("node")
    weights = members.groupBy("component").agg(F.sum("size").alias("_entries"), F.count("*").alias("_rows"))
    members = join_group_facts(members, weights, "component", "_rows", max(1, groups.count()))
    # A group too large for one task is cut into row blocks; block pair (i, j)
    # holds both blocks, and pairs within a block are done where i = j.
    parts = F.ceil(F.col("_entries") * 2 / F.lit(entries)).cast("int")
    members = members.withColumn("_parts", F.when(F.col("_entries") <= entries, 1).otherwise(parts))
    members = members.withColumn("_part", F.pmod(F.xxhash64("set_id"), F.col("_parts")).cast("int"))
    members = members.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    low, high = F.least("_part", "_other"), F.greatest("_part", "_other")
    small = F.col("_parts") == 1
    lane = F.when(small, F.pmod(F.xxhash64("component"), F.lit(lanes))).otherwise(
        F.xxhash64("component", low, high))
    dealt = members.select(lane.alias("lane"), "component", "_part", (low == high).alias("within"), "set_id", "grams")

    def multiply(key, group):
        links = []
        for _, one in group.groupby(["component", "within"], sort=False):
            one = one.drop_duplicates("set_id")
            if len(one) > 1:
                split = None if one["within"].iloc[0] else one["_part"].to_numpy()
                links += link_rows(one["set_id"].to_numpy(np.int64),
                                   [np.frombuffer(g, dtype=np.uint64) for g in one["grams"]], percent, split)
        return pd.DataFrame(links, columns=["u", "v"], dtype="int64")

    return dealt.groupBy("lane").applyInPandas(multiply, "u bigint, v bigint")


def near_duplicate_components(docs: DataFrame, n: int = WORDS, percent: int = PERCENT,
                              group_entries: int = GROUP_ENTRIES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when they share ``percent`` of all distinct
    word n-grams either has; a component is named by its smallest doc_id. A
    text of fewer than ``n`` words is one n-gram; a null or blank one has none
    and is linked with nothing. Repeated rows give repeated results. Columns
    beyond doc_id and text are not read. N-grams are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 8
    measured = materialize(ngram_sets(docs, n), "ngram-sets")
    shared = documents_with_enough_shared(docs, n, percent, int(size // FIRST_BLOCK_BYTES) + 8)
    first = measured.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    survivors = materialize(first.join(shared, "set_id").select("doc_id"), "ngram-survivors")

    # A filter of fixed size picks the survivors' texts without moving any text.
    slots = slots_for(survivors.count())
    words = materialize(filter_words(survivors, F.col("doc_id"), slots), "ngram-filter")
    texts = (flag_possible(docs.select("doc_id", whole_text().alias("text")), F.col("doc_id"), words, slots, "_possible")
             .filter("_possible").select("text"))

    def collect_sets(batches):
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks(texts):
                found = [(_set_id(s), len(s), s.tobytes()) for s in _sets(texts[a:b], n) if len(s)]
                yield pd.DataFrame(found, columns=["set_id", "size", "grams"])

    sets = materialize(texts.mapInPandas(collect_sets, "set_id bigint, size bigint, grams binary"), "ngram-rows")
    rare = materialize(rare_ngrams(sets, percent, blocks), "ngram-rare")
    hubs = rare.groupBy("gram").agg(F.min("set_id").alias("hub"), F.count("*").alias("_members"))
    stars = join_group_facts(rare, hubs.filter("_members > 1"), "gram", "_members", max(1, rare.count()))
    groups = connected_components(stars.filter("hub is not null").select(F.col("set_id").alias("u"),
                                                                         F.col("hub").alias("v")), "ngram-groups")
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions")) + blocks
    found = connected_components(_multiply(sets, groups, percent, group_entries, lanes), "ngram-links")

    total = measured.count()
    rows = measured.join(found, F.col("set_id") == F.col("node"), "left")
    rows = rows.withColumn("_class", F.coalesce("component", "set_id")).drop("node", "component")
    smallest = rows.filter("_class is not null").groupBy("_class").agg(F.min("doc_id").alias("component_id"),
                                                                       F.count("*").alias("_members"))
    named = join_group_facts(rows, smallest, "_class", "_members", max(1, total))
    return named.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that name their component: one document of each
    group stays, the one with the smallest doc_id. A row without doc_id
    stays. Texts only move where they may belong to a dropped document."""
    found = near_duplicate_components(docs, n, percent)
    dropped = materialize(found.filter("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    return mark_listed(docs, "doc_id", dropped, "_dropped").filter("not _dropped").select(*docs.columns)
