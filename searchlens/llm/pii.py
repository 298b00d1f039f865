"""Personal data found by weak supervision.

Strict patterns find most e-mail addresses, IP addresses, card and phone
numbers, and always count. They miss some: two card numbers side by side read
as one long number, a phone number without its plus sign is only digits. For
such candidates several simple labelers vote: regular expressions, gazetteers
and the words around. None is reliable alone. Expectation-maximisation
estimates how reliable each one is from where they agree, over all candidates
of the corpus, and a classifier trained on the resulting probabilities
decides. Only counts per pattern of votes reach the driver, and there are few
possible patterns.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.common import materialize, ship_package, whole_text

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and fixed starts keep the patterns linear on runs of any length.
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser candidates, looked for only outside the strict matches.
LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[.+-]*+([\w][\w.+-]*+) ?(?:\(at\)|\[at\]) ?[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]+)+", re.I | re.A),
    "card": re.compile(r"(?<![0-9.])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9.])"),
    "phone": re.compile(r"(?<![0-9.+-])(?:\+[0-9]{1,3} ?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])"),
}
# First digits of the large card issuers, and words that announce a kind, in four languages.
ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6(?:011|5)")
ANNOUNCED = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|schreib\w*|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|adresse|dirección)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|master|credit|karte|tarjeta|carte)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|teléfono|téléphone)\b", re.I),
}
OTHER_NUMBER = re.compile(r"(?:\b(?:isbn|order|invoice|version|id|no|nr|token|key)\W*|[#$€=/\"])$", re.I)
CONTEXT = 40  # characters before a candidate
LABELERS = 5
ACCEPT = 0.9  # least probability of a span that no strict pattern backs


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _is_address(text: str) -> bool:
    """Whether all parts between the dots are at most 255."""
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in text.split(".")))


def _strict_emails(text: str):
    """Leftmost non-overlapping e-mail addresses, looked for around each @."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the strict patterns, leftmost and non-overlapping
    per kind. A match that fails its test is dropped, not tried again."""
    found = [(0, a, b) for a, b in _strict_emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if _is_address(m[0])]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _digits(m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def votes(kind: int, text: str, start: int, end: int) -> str:
    """The labelers' votes on a span: 1 for, 0 against, - no opinion."""
    name, span, before = KINDS[kind], text[start:end], text[max(0, start - CONTEXT):start]
    digits = _digits(span)
    strict = {"email": "@" in span, "ip": name == "ip" and _is_address(span),
              "card": luhn(digits) if digits else False, "phone": span.startswith("+") or "(" in span}[name]
    issuer = {"card": ISSUERS.match(digits) is not None, "phone": len(digits) in (10, 11, 12)}.get(name)
    alone = not (start and text[start - 1].isalnum()) and not text[end:end + 1].isalnum()
    return "".join((
        "1" if strict else "0",
        "-" if issuer is None else "1" if issuer else "0",
        "1" if ANNOUNCED[name].search(before) else "-",
        "0" if OTHER_NUMBER.search(before.rstrip()) else "-",
        "1" if alone else "0"))


def candidates(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int, str]]]:
    """The strict spans, and all spans to vote on: the strict ones, and loose
    ones that overlap none of them."""
    strict = strict_spans(text)
    seen = [(k, a, b, votes(k, text, a, b)) for k, a, b in strict]
    if any(c.isdigit() for c in text) or "at" in text:
        taken = bytearray(len(text))
        for _, a, b in strict:
            taken[a:b] = b"\1" * (b - a)
        for kind in (2, 1, 3, 0):
            if kind == 0 and "at)" not in text.lower() and "at]" not in text.lower():
                continue
            for m in LOOSE[KINDS[kind]].finditer(text):
                a, b = m.start(m.re.groups), m.end()  # an address starts at its first letter or digit
                if taken.find(1, a, b) < 0:
                    taken[a:b] = b"\1" * (b - a)
                    seen.append((kind, a, b, votes(kind, text, a, b)))
    return strict, seen


def estimate_reliability(patterns: list[str], counts: np.ndarray, backed: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each pattern of votes marks personal data.

    Expectation-maximisation over two classes; ``backed`` is the share of a
    pattern's spans that a strict pattern found, which are certain.
    """
    table = np.array([[{"1": 1, "0": 0, "-": 2}[v] for v in p] for p in patterns])
    guess = np.clip((table == 1).sum(axis=1) / np.maximum((table != 2).sum(axis=1), 1), 0.05, 0.95)
    chance = np.maximum(backed, guess * 0.9)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - chance), counts * chance])
        prior = (weight.sum(axis=1) + 1) / (weight.sum() + 2)
        log = np.log(prior)[:, None].repeat(len(patterns), axis=1)
        for j in range(table.shape[1]):
            share = np.stack([np.bincount(table[:, j], weights=w, minlength=3) + 1 for w in weight])
            log += np.log(share / share.sum(axis=1, keepdims=True))[:, table[:, j]]
        found = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        chance = backed + (1 - backed) * found
    return chance


def _features(patterns: list[str]) -> np.ndarray:
    return np.array([[1.0] + [float(v == x) for v in p for x in "10"] for p in patterns])


def train_classifier(patterns: list[str], counts: np.ndarray, chance: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Logistic regression on the votes, fitted to the estimated probabilities."""
    x, w = _features(patterns), np.log1p(counts)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-x @ weights)) - chance
        weights -= 2.0 * (x.T @ (w * error) / w.sum() + 1e-3 * weights)
    return weights


def accepted_patterns(spans: DataFrame) -> list[str]:
    """Patterns "kind:votes" the trained classifiers accept. ``spans`` has a
    row per candidate with kind, votes and strict; 4 * 3**5 patterns at most."""
    counted = spans.groupBy("kind", "votes").agg(F.count("*").alias("n"), F.avg(F.col("strict").cast("double"))
                                                 .alias("backed")).orderBy("kind", "votes").toPandas()
    accepted = []
    for kind, one in counted.groupby("kind"):
        patterns, counts = one["votes"].tolist(), one["n"].to_numpy(float)
        chance = estimate_reliability(patterns, counts, one["backed"].to_numpy(float))
        score = 1 / (1 + np.exp(-_features(patterns) @ train_classifier(patterns, counts, chance)))
        accepted += [f"{kind}:{p}" for p, s, c in zip(patterns, score, chance) if min(s, c) >= ACCEPT]
    return accepted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row; spans is an array of kind (index in
    KINDS), start, end (code points, end exclusive) and strict.

    Whole texts are read once. A null or empty text has no spans; repeated
    rows give repeated results; further columns are not read.
    """
    ship_package(docs.sparkSession)
    span = "array<struct<kind: int, start: bigint, end: bigint, strict: boolean, votes: string>>"

    def read(batches):
        for batch in batches:
            spans = []
            for text in batch["text"]:
                strict, seen = candidates(text)
                known = set(strict)
                spans.append([{"kind": k, "start": a, "end": b, "strict": (k, a, b) in known, "votes": v}
                              for k, a, b, v in seen])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "spans": spans})

    seen = materialize(docs.select("doc_id", whole_text().alias("text"))
                       .mapInPandas(read, f"doc_id bigint, spans {span}"), "personal-data")
    accepted = accepted_patterns(seen.select(F.explode("spans").alias("s")).select("s.*"))
    wanted = F.array(*[F.lit(p) for p in accepted]) if accepted else F.array().cast("array<string>")
    kept = F.filter("spans", lambda s: s["strict"] | F.array_contains(
        wanted, F.concat_ws(":", s["kind"].cast("string"), s["votes"])))
    return seen.select("doc_id", F.array_sort(F.transform(kept, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["strict"].alias("strict")))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in square brackets;
    doc_id must be unique. Overlapping spans are cut where the former ends."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    found = spans.filter(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), F.array_sort(F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("_spans"))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))

    def step(done, s):
        between = F.substr(F.col("text"), (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        return F.struct(F.concat(done["out"], between, F.element_at(names, s["kind"] + 1)).alias("out"),
                        F.greatest(s["end"], done["at"]).alias("at"))

    joined = docs.join(found, F.col("doc_id") == F.col("_id"), "left")
    text = F.aggregate("_spans", start, step, lambda done: F.concat(
        done["out"], F.substr(F.col("text"), (done["at"] + 1).cast("int"))))
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(text)).select(*docs.columns)
