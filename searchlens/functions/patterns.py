"""Text patterns: query fingerprints and redaction of personal data.

Every pattern is searched anywhere in the text, across line breaks. Only ASCII
digits count as digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space collapsed by the cleaners: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"

# Query fingerprint steps, applied in this order.
DOUBLE_QUOTED = '"[^"]*"'
SINGLE_QUOTED = "'[^']*'"
DIGIT_RUN = "[0-9]+"
STRING_MARK = "<STRING>"
NUMBER_MARK = "<NUM>"

# Detection patterns of the basic redaction.
SSN = "[0-9]{3}-[0-9]{2}-[0-9]{4}"
CARD = "[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}"
CREDENTIAL = "(?iu)(password|passwd|pwd|secret|token)"
EMAIL = "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}"

# Markers written by the basic redaction.
SSN_DETECTED = "***SSN_DETECTED***"
CC_DETECTED = "***CC_DETECTED***"
CREDENTIAL_DETECTED = "***CREDENTIAL_DETECTED***"
EMAIL_MARK = "***EMAIL***"

# The precise redaction: stand-alone numbers, exemption words, dummy domains.
SSN_ALONE = "(?<![0-9])" + SSN + "(?![0-9])"
CARD_ALONE = "(?<![0-9])" + CARD + "(?![0-9])"
CARD_EXEMPTION = "(?ius)(version|timestamp|datetime|order.?number|id|code)"
EMAIL_LETTER_START = "[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}"
DUMMY_DOMAIN = "(?iu)(example|test|sample|placeholder)\\.com"
CREDENTIAL_PRECISE = "(?ius)(password|passwd|pwd|secret|token|api.key)"
SSN_MARK = "***SSN***"
CC_MARK = "***CC***"

# Values shown to viewers without the right to read query text.
REDACTED_SUFFIX = "***REDACTED***"
MASKED = "***MASKED***"


def _lit_replacement(marker: str) -> str:
    """Escape a marker for use as a regexp_replace replacement."""
    return marker.replace("\\", "\\\\").replace("$", "\\$")


def collapse_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, WHITESPACE_RUN, " ")


def query_fingerprint(text: Column) -> Column:
    """Normalized query shape: quoted spans, digit runs and white space are
    replaced in that order, then the text is upper-cased."""
    shape = F.regexp_replace(text, DOUBLE_QUOTED, STRING_MARK)
    shape = F.regexp_replace(shape, SINGLE_QUOTED, STRING_MARK)
    shape = F.regexp_replace(shape, DIGIT_RUN, NUMBER_MARK)
    shape = collapse_whitespace(shape)
    return F.upper(shape)


def redact(text: Column) -> Column:
    """Basic redaction; the first rule that matches wins.

    An SSN, a card number or a credential word replaces the whole text with
    its marker; otherwise each e-mail address becomes ``***EMAIL***``.
    Because only the first rule applies, an e-mail next to an SSN is hidden
    with the rest of the text, while text without any match is unchanged.
    """
    return (F.when(text.rlike(SSN), F.lit(SSN_DETECTED))
            .when(text.rlike(CARD), F.lit(CC_DETECTED))
            .when(text.rlike(CREDENTIAL), F.lit(CREDENTIAL_DETECTED))
            .otherwise(F.regexp_replace(text, EMAIL, _lit_replacement(EMAIL_MARK))))


def redact_precise(text: Column) -> Column:
    """Stricter redaction that masks in place; the first rule that applies wins.

    1. A stand-alone SSN: every SSN-shaped match becomes ``***SSN***``.
    2. A stand-alone card number and none of the exemption words (version,
       timestamp, datetime, order number, id, code; so "paid" exempts):
       every card-shaped match becomes ``***CC***``.
    3. An e-mail whose local part starts with a letter or digit, and no dummy
       domain: every e-mail becomes ``***EMAIL***``.
    4. A credential word (or api?key): the whole text is replaced.

    An SSN beside an e-mail therefore leaves the e-mail visible.
    """
    return (F.when(text.rlike(SSN_ALONE), F.regexp_replace(text, SSN, _lit_replacement(SSN_MARK)))
            .when(text.rlike(CARD_ALONE) & ~text.rlike(CARD_EXEMPTION),
                  F.regexp_replace(text, CARD, _lit_replacement(CC_MARK)))
            .when(text.rlike(EMAIL_LETTER_START) & ~text.rlike(DUMMY_DOMAIN),
                  F.regexp_replace(text, EMAIL, _lit_replacement(EMAIL_MARK)))
            .when(text.rlike(CREDENTIAL_PRECISE), F.lit(CREDENTIAL_DETECTED))
            .otherwise(text))


def pii_type(text: Column) -> Column:
    """First detected kind among SSN, CREDIT_CARD, CREDENTIAL and EMAIL."""
    return (F.when(text.rlike(SSN), F.lit("SSN"))
            .when(text.rlike(CARD), F.lit("CREDIT_CARD"))
            .when(text.rlike(CREDENTIAL), F.lit("CREDENTIAL"))
            .when(text.rlike(EMAIL), F.lit("EMAIL")))
