"""Token ids of whole documents, for vocabularies of lower-cased words.

The tokenizer cuts a text into words, digits and runs of other signs, and
merges the bytes of each. Text in Latin letters is cut here and merged by
tiktoken, which takes the same vocabulary as ranks: a word's end, ``</w>`` in
the file, is a space behind it. Text with other letters takes the tokenizer's
own normalising and cutting.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import cached_property
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from searchlens.llm.common import ship_package, whole_text

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PIECES_WITH_IDS = PIECES + ", ids binary"

FRAME_ROWS = 2_000  # pieces that a task hands over at a time
FRAME_BYTES = 1 << 20  # the same in bytes of their ids

WORD_END = "</w>"
LETTERS = "a-zªµºß-öø-ÿ"  # up to U+00FF, after lower-casing
DIGITS = "0-9²³¹¼½¾"
BLANKS = r" \t-\r\x85\xa0"
LATIN_WORD = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[{DIGITS}]|[^{BLANKS}{LETTERS}{DIGITS}]+")
SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to split(), not to the tokenizer


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _bytes_by_letter() -> dict[str, bytes]:
    """The letter that stands for each byte in vocabulary files: visible signs
    for themselves, the other bytes for letters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): bytes([b]) for b in visible} | {chr(256 + i): bytes([b]) for i, b in enumerate(others)}


class WordTokenizer:
    """Encodes texts as little-endian 32-bit ids, adding no special tokens."""

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        self.special = [t["content"] for t in content["added_tokens"]]
        letters = _bytes_by_letter()
        ranks = {}
        for token, rank in content["model"]["vocab"].items():
            if token not in self.special:
                word = token.removesuffix(WORD_END)
                ranks[b"".join(letters[c] for c in word) + b" " * (word != token)] = rank
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def tokenizer(self):
        """The tokenizer itself; it takes over 100 MB, so only texts that need it load it."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def encode_latin(self, text: str) -> bytes:
        words = LATIN_WORD.findall(text.lower())
        return self.merges.encode_to_numpy(" ".join(words) + " ").astype("<u4").tobytes() if words else b""

    def encode_any(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self.encode_any(text)
        if _is_latin(text):
            return self.encode_latin(text)
        if SEPARATORS.search(text):
            return self.encode_any(text)
        # No token joins characters across white space.
        return b"".join((self.encode_latin if latin else self.encode_any)(" ".join(parts))
                        for latin, parts in groupby(text.split(), _is_latin))


_loaded: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and cut it into pieces
    of at most ``max_tokens``: only longer documents are cut.

    A null or blank text is one piece holding only ``end_id``. A null doc_id
    is kept. ``tokenizer_path`` names a tokenizers JSON file that every
    executor can open.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()
    step = 4 * max_tokens

    def cut(batches):
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append(row + (part,) if with_ids else row)
                    held += len(part) * with_ids
                    if len(rows) >= FRAME_ROWS or held >= FRAME_BYTES:
                        yield frame(rows)
                        rows, held = [], 0
            yield frame(rows)

    def frame(rows):
        names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
        return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return (docs.select("doc_id", whole_text().alias("text"))
            .mapInPandas(cut, PIECES_WITH_IDS if with_ids else PIECES))
