"""Rounding, fingerprints and redaction on hand-built text and numbers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from searchlens.functions.numeric import div_round, ratio_round, round_away
from searchlens.functions.patterns import query_fingerprint, redact, redact_precise


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("num,den,digits,expected", [(1, 3, 2, 0.33), (201, 200, 2, 1.01), (-201, 200, 2, -1.01),
                                                     (1, 8, 2, 0.13), (5, 2, 0, 3.0), (-5, 2, 0, -3.0), (1, 0, 2, None)])
def test_ratio_round_halves_away(spark, num, den, digits, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(ratio_round(F.col("n"), F.col("d"), digits).alias("r")).first().r == expected


def test_div_round_is_exact_for_large_values(spark):
    df = spark.createDataFrame([(Decimal(10**30 + 5), Decimal(10))], "n decimal(38,0), d decimal(38,0)")
    assert int(df.select(div_round(F.col("n"), F.col("d")).alias("r")).first().r) == 10**29 + 1


def test_round_away_removes_float_noise(spark):
    assert one(spark, lambda c: round_away(c, 2), 1.005, "v double") == 1.01
    assert one(spark, lambda c: round_away(c, 0), 2.5, "v double") == 3.0


def test_fingerprint_known_value(spark):
    assert one(spark, query_fingerprint, "test 123 query") == "TEST <NUM> QUERY"


def test_fingerprint_quotes_whitespace_and_case(spark):
    text = 'find "red shoes"  size 42\tand \'blue\' straße'
    assert one(spark, query_fingerprint, text) == "FIND <STRING> SIZE <NUM> AND <STRING> STRASSE"
    assert one(spark, query_fingerprint, "Straße") == one(spark, query_fingerprint, "STRASSE")


# The inputs below are made up for the test; none is a real person's data.
@pytest.mark.parametrize("text,expected", [
    ("my password is 1234", "***CREDENTIAL_DETECTED***"),
    ("ssn 123-45-6789 and jo@corp.io", "***SSN_DETECTED***"),
    ("card 4111 1111 1111 1111", "***CC_DETECTED***"),
    ("mail jo@corp.io or al@x.org", "mail ***EMAIL*** or ***EMAIL***"),
    ("line one\nmy Secret\nline three", "***CREDENTIAL_DETECTED***"),
    ("nothing here", "nothing here"),
])
def test_redact(spark, text, expected):
    assert one(spark, redact, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("ssn 123-45-6789 mail jo@corp.io", "ssn ***SSN*** mail jo@corp.io"),
    ("paid with 4111-1111-1111-1111", "paid with 4111-1111-1111-1111"),
    ("card 4111-1111-1111-1111", "card ***CC***"),
    ("mail jo@example.com", "mail jo@example.com"),
    ("mail jo@corp.io", "mail ***EMAIL***"),
    ("my api_key is x", "***CREDENTIAL_DETECTED***"),
    ("order 1123-45-67890", "order 1123-45-67890"),
])
def test_redact_precise(spark, text, expected):
    assert one(spark, redact_precise, text) == expected
