"""Visible text and title of raw HTML pages, as regex expressions.

Comments go first, then script and style elements with their content (to the
first closing tag), then every remaining tag. The six common entities are
decoded as one mapping (``&amp;`` last, so ``&amp;lt;`` stays ``&lt;``), and
white space runs collapse to one space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMENT = r"<!--[\s\S]*?-->"
SCRIPT = r"(?is)<script[^>]*>.*?</script\s*>"
STYLE = r"(?is)<style[^>]*>.*?</style\s*>"
TAG = r"<[^>]*>"
TITLE = r"(?is)<title[^>]*>(.*?)</title\s*>"
# Entity and its text; &amp; is decoded last.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "),
            ("&amp;", "&")]


def _decode_and_squeeze(c: Column) -> Column:
    for entity, text in ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(text))
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def visible_text(html) -> Column:
    c = F.col(html) if isinstance(html, str) else html
    for pattern in (COMMENT, SCRIPT, STYLE, TAG):
        c = F.regexp_replace(c, pattern, "")
    return _decode_and_squeeze(c)


def page_title(html) -> Column:
    c = F.col(html) if isinstance(html, str) else html
    inner = F.regexp_replace(F.regexp_extract(c, TITLE, 1), TAG, "")
    return F.when(c.rlike(TITLE), _decode_and_squeeze(inner))
