"""Personal-data spans against the plain patterns. All texts, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from searchlens.llm import pii

PLAIN = {
    0: re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    1: re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    2: re.compile(r"[0-9]([\x20-]?[0-9])+"),
    3: re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def plainly(text):
    """The four patterns with their tests, as they are stated."""
    found = []
    for kind, pattern in PLAIN.items():
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            luhn = sum(n - 9 * (n > 9) for n in doubled) % 10 == 0
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and luhn or kind == 3 and 8 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return sorted(found)


def test_random_texts_match_the_plain_patterns():
    rng = random.Random(8)
    parts = ["a", "Bc", "@", ".", ".", "-", " ", "+", "(", "1", "25", "256", "007", "4111 1111 1111 1111", "é", "%",
             "x@y.de", "+49 (30) 123-4567", "10.0.0.1", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))
        assert sorted(pii.strict_spans(text)) == plainly(text), text


@pytest.mark.parametrize("text", [
    "7" * 1_000_000, "1." * 100_000, "9" * 5_000 + ".1.1.1", "a@" + "b" * 1_000_000, "b" * 1_000_000 + "@", "a.b@" * 250_000,
    "a." * 500_000 + " (at) b", "+1" + "(" * 1_000_000, "0" * 6_000 + "1.2.3.4", "030 123-4567 " * 50_000])
def test_long_texts_take_linear_time(text):
    start = time.process_time()
    pii.candidates(text)
    assert time.process_time() - start < 3


def test_spaced_out_addresses_start_at_a_letter():
    _, seen = pii.candidates("Write to .-jo.doe (at) example (dot) org today")
    assert [(k, a, b) for k, a, b, _ in seen] == [(0, 11, 40)]
