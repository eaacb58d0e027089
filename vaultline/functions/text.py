"""String cleaning and tokenising expressions (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Leading or trailing white space (space, tab, line breaks, form feed).
_EDGE_SPACE = r"^\s+|\s+$"
# Token boundary: any character that is not a Unicode letter or decimal digit.
TOKEN_SPLIT = r"[^\p{L}\p{Nd}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """Trim white space at both ends; an empty result becomes null."""
    trimmed = F.regexp_replace(_col(c), _EDGE_SPACE, "")
    return F.when(trimmed != "", trimmed)


def clean_upper(c) -> Column:
    return F.upper(clean(c))


def clean_lower(c) -> Column:
    return F.lower(clean(c))


def is_blank(c) -> Column:
    """True for null, empty or white-space-only text."""
    return clean(c).isNull()


def tokens(c) -> Column:
    """Lower-cased tokens: split at every non letter/digit, empty pieces dropped."""
    parts = F.split(F.lower(_col(c)), TOKEN_SPLIT)
    return F.filter(parts, lambda t: t != "")


def accepted_or_null(c: Column, values: list[str]) -> Column:
    """Keep the value when it is one of ``values``, else null."""
    return F.when(c.isin(values), c)


# A sentence ends after '.', '!' or '?' before white space, and at every line break.
SENTENCE_BREAK = r"(?<=[.!?])(?=\s)|\r?\n|\r"


def register_text_sentences(spark: SparkSession) -> None:
    """Offer ``text_sentences(text)`` to SQL: a table of (position, sentence), cut as above.

    White space inside a sentence becomes single blanks; empty sentences are left
    out. Use it per row: ``SELECT id, s.* FROM t, LATERAL text_sentences(t.body) s``.
    """
    pieces = f"split(text, r'{SENTENCE_BREAK}')"
    spark.sql(rf"""
        CREATE OR REPLACE TEMPORARY FUNCTION text_sentences(text STRING)
        RETURNS TABLE (position INT, sentence STRING)
        RETURN SELECT pos, col FROM (SELECT posexplode(filter(
            transform({pieces}, piece -> trim(regexp_replace(piece, r'\s+', ' '))), piece -> piece <> '')))
    """)
