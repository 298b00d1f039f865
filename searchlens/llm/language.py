"""Language identification by fusing evidence with Bayes' rule.

Four witnesses speak for a language: the text's letters (byte trigram
likelihoods), the language its markup declares, its address suffix, and what
else its host publishes. A host's prior is smoothed towards its domain's, and
the domain's towards the whole corpus, so a host with few pages borrows from
its neighbours. How far declarations and suffixes can be trusted is counted
on the corpus itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.bloom import mark_listed
from searchlens.llm.common import join_group_facts, materialize, ship_package, whole_text
from searchlens.llm.ngrams import chunks

LABELLED_ROWS = 500  # about so many labelled documents per language fit the letter model, chosen by hash
UNKNOWN = "und"  # no language of the model: the trigrams look random
CODES = 1 << 16
EFFECTIVE_TRIGRAMS = 60.0  # neighbouring trigrams repeat each other's evidence
SMOOTHING = 20.0  # weight of the level above, in documents

# Letters keep their bytes in lower case; everything else separates.
_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes of all texts in order, and each text's first code."""
    raw = [b" " + t.lower().encode("utf-8", "replace") + b"  " for t in texts]
    x = _LETTERS[np.frombuffer(b"".join(raw), dtype=np.uint8)]
    codes = (x[:-2] * np.uint32(40_503) + x[1:-1] * np.uint32(2_057) + x[2:] * np.uint32(97)) % np.uint32(CODES)
    codes[(x[:-2] == 32) & (x[1:-1] == 32)] = CODES  # no letters: no evidence
    return codes, np.cumsum([0] + [len(r) for r in raw[:-1]])


@dataclass
class LetterModel:
    languages: list[str]  # the last is UNKNOWN
    log_likelihood: np.ndarray  # a row per trigram code, and one of zeros

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Log-likelihood of each text per language, for EFFECTIVE_TRIGRAMS at most."""
        out = np.zeros((len(texts), len(self.languages)))
        for a, b in chunks(texts):
            codes, starts = _trigrams(texts[a:b])
            sums = np.add.reduceat(self.log_likelihood[codes], starts, axis=0, dtype=np.float64)
            used = np.add.reduceat((codes < CODES).astype(np.float64), starts)
            out[a:b] = sums * (np.minimum(used, EFFECTIVE_TRIGRAMS) / np.maximum(used, 1.0))[:, None]
        return out


def fit_letter_model(docs: DataFrame, rows: int = LABELLED_ROWS) -> LetterModel:
    """Fit on the documents (doc_id, text, lang) with a known language: all of
    a language with up to ``rows`` of them, about ``rows`` of any other."""
    labelled = docs.filter("lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    # From a list of rows, Spark would start more Python workers on the executors only to read it.
    shares = docs.sparkSession.createDataFrame(pa.table({
        "lang": pa.array(sizes, pa.string()), "share": pa.array([rows / n for n in sizes.values()], pa.float64())}))
    place = F.pmod(F.xxhash64("doc_id", whole_text()), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = (labelled.join(F.broadcast(shares), "lang").filter(place < F.col("share"))
              .select("lang", whole_text().alias("text")).toPandas())
    counts = np.full((CODES, len(languages)), 0.05)
    for i, lang in enumerate(languages):
        texts = sample.loc[sample["lang"] == lang, "text"].tolist()
        for a, b in chunks(texts):
            counts[:, i] += np.bincount(_trigrams(texts[a:b])[0], minlength=CODES + 1)[:CODES]
    likelihood = np.log(counts / counts.sum(axis=0))
    random = np.full((CODES, 1), -np.log(CODES) + 1.0)
    table = np.vstack([np.hstack([likelihood, random]), np.zeros((1, len(languages) + 1))])
    return LetterModel([*languages, UNKNOWN], table.astype(np.float32))


def page_text(html: Column) -> Column:
    """Visible text of a page."""
    hidden = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", " ")
    return F.regexp_replace(F.regexp_replace(hidden, r"<[^>]*>", " "), r"&#?\w+;", " ")


def declared_language(html: Column) -> Column:
    return F.regexp_extract(html, r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)


def _shares(counts: DataFrame, key: str, languages: list[str], above: str | None, name: str) -> DataFrame:
    """Counts per language turned into shares, smoothed towards ``above``."""
    total = sum(F.col(f"n{i}") for i in range(len(languages)))
    base = [F.element_at(above, i + 1) if above else F.lit(1.0 / len(languages)) for i in range(len(languages))]
    shares = F.array(*[(F.col(f"n{i}") + SMOOTHING * base[i]) / (total + SMOOTHING) for i in range(len(languages))])
    return counts.withColumn(name, shares).withColumn("_rows", total)


def identify_languages(rows: DataFrame, model: LetterModel) -> DataFrame:
    """``rows`` without their text, with language, confidence and accepted.

    ``rows`` holds text, declared (a language code or null), host (null if
    unknown) and any other columns, which are kept. Missing evidence counts
    for nothing. A text without letters, or unlike every known language, is
    UNKNOWN and not accepted. An empty table gives an empty result.
    """
    ship_package(rows.sparkSession)
    rows = rows.drop("language", "confidence", "accepted")
    languages = model.languages
    shared = rows.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in rows.columns if c != "text"]
    fields = [f for f in rows.schema.fields if f.name != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["evidence array<double>"])

    def read(batches):
        for batch in batches:
            found = batch[keep].copy()
            found["evidence"] = list(shared.value.evidence(batch["text"].tolist()))
            yield found

    suffix = F.when(F.col("host").contains("."), F.lower(F.substring_index("host", ".", -1)))
    heard = rows.withColumn("text", whole_text()).mapInPandas(read, schema)
    heard = materialize(
        heard.withColumn("declared", F.when(F.lower("declared").rlike("^[a-z]{2,3}$"), F.lower("declared")))
        .withColumn("_best", F.array_position("evidence", F.array_max("evidence")).cast("int") - 1), "language-evidence")

    def per_language(df, *keys):
        return df.groupBy(*keys).agg(*[F.count_if(F.col("_best") == i).cast("double").alias(f"n{i}")
                                       for i in range(len(languages))])

    overall = _shares(per_language(heard), "", languages, None, "overall").select("overall")
    by_host = materialize(per_language(heard.filter("host is not null"), "host"), "language-hosts")
    by_host = by_host.withColumn("domain", F.lower(F.substring_index("host", ".", -2))).withColumn("suffix", suffix)
    sums = [F.sum(f"n{i}").alias(f"n{i}") for i in range(len(languages))]
    domains = _shares(by_host.groupBy("domain").agg(*sums).crossJoin(F.broadcast(overall)),  # one row
                      "domain", languages, "overall", "domain_share").select("domain", "domain_share")
    # How much likelier a suffix is in a language than overall.
    suffixes = _shares(by_host.groupBy("suffix").agg(*sums).crossJoin(F.broadcast(overall)),
                       "suffix", languages, "overall", "suffix_share")
    suffixes = suffixes.select(F.col("suffix").alias("_suffix"),
                               F.zip_with("suffix_share", "overall", lambda a, b: F.log(a / b)).alias("suffix_gain"))
    hosts = _shares(by_host.join(domains, "domain").join(suffixes, F.col("suffix") == F.col("_suffix"), "left"),
                    "host", languages, "domain_share", "host_share")
    hosts = hosts.select("host", "host_share", "suffix_gain", "_rows")
    # Codes of two or three letters: at most 26**2 + 26**3 rows.
    declared = _shares(per_language(heard.filter("declared is not null"), "declared").crossJoin(F.broadcast(overall)),
                       "declared", languages, "overall", "declared_share")
    declared = declared.select(F.col("declared").alias("_declared"),
                               F.zip_with("declared_share", "overall", lambda a, b: F.log(a / b)).alias("declared_gain"))

    known = join_group_facts(heard, hosts, "host", "_rows", max(1, heard.count()))
    known = (known.join(F.broadcast(declared), F.col("declared") == F.col("_declared"), "left")
             .crossJoin(F.broadcast(overall)))
    scores = F.array(*[
        F.element_at("evidence", i) + F.log(F.element_at(F.coalesce("host_share", "overall"), i))
        + F.coalesce(F.element_at("suffix_gain", i), F.lit(0.0))
        + F.coalesce(F.element_at("declared_gain", i), F.lit(0.0)) for i in range(1, len(languages) + 1)])
    # Without letters there is nothing to weigh.
    silent = F.array_max("evidence") == F.array_min("evidence")
    judged = known.withColumn("_scores", scores).withColumn("_top", F.array_max("_scores"))
    mass = F.aggregate("_scores", F.lit(0.0), lambda total, s: total + F.exp(s - F.col("_top")))
    names = F.array(*[F.lit(x) for x in languages])
    language = F.when(silent, UNKNOWN).otherwise(
        F.element_at(names, F.array_position("_scores", F.col("_top")).cast("int")))
    return (judged.withColumn("language", language).withColumn("confidence", F.when(silent, 0.0).otherwise(1.0 / mass))
            .select(*keep, "language", "confidence", (F.col("language") != UNKNOWN).alias("accepted")))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is known. Their lang column is the
    declaration and their source the host; the letter model is fitted on
    labelled rows among them. Without any labelled row all documents stay."""
    model = fit_letter_model(docs)
    if model.languages == [UNKNOWN]:
        return docs
    key = F.xxhash64("doc_id", whole_text())
    rows = docs.select(key.alias("_row"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    rejected = materialize(identify_languages(rows, model).filter("not accepted").select("_row"), "language-rejected")
    return mark_listed(docs.withColumn("_row", key), "_row", rejected, "_gone").filter("not _gone").select(*docs.columns)
