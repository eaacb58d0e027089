"""Redaction of personal data by category, as chained ``regexp_replace`` expressions.

Patterns (Java regex; the labelled-line forms are anchored at a line start):

- EMAIL        ``[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}``
- PHONE_NUMBER ``+1 (ddd) ddd-dddd``, ``(ddd) ddd dddd`` or ``ddd-ddd-dddd``
- SSN          ``ddd-dd-dddd``
- NAME         document lines labelled "Full name" or "Account holder"; in free text,
               the two words after "my name is"
- ADDRESS      document lines labelled "Address"; in free text, everything after
               "my address is" up to the next full stop

Every replacement is idempotent: redacting redacted text changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_NUMBER = (r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}"
                r"|\([0-9]{3}\) [0-9]{3} [0-9]{4}"
                r"|[0-9]{3}-[0-9]{3}-[0-9]{4}")
SSN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"

# Labelled lines of identity forms and statements (label case-insensitive,
# blanks allowed before the colon). Group 1 is the line break, group 2 the label.
NAME_LINE = r"(?i)(^|\n)([ \t]*(?:full name|account holder)[ \t]*:)[^\n]*"
ADDRESS_LINE = r"(?i)(^|\n)([ \t]*address[ \t]*:)[^\n]*"
# The same lines once redacted.
NAME_LINE_DONE = r"(?i)(?:^|\n)[ \t]*(?:full name|account holder)[ \t]*: \[NAME\](?=\n|$)"
ADDRESS_LINE_DONE = r"(?i)(?:^|\n)[ \t]*address[ \t]*: \[ADDRESS\](?=\n|$)"
NAME_LINE_ANY = r"(?i)(?:^|\n)[ \t]*(?:full name|account holder)[ \t]*:"
ADDRESS_LINE_ANY = r"(?i)(?:^|\n)[ \t]*address[ \t]*:"

# Free-text forms used in support messages.
NAME_PHRASE = r"(?i)(my name is )\p{L}+ \p{L}+"
ADDRESS_PHRASE = r"(?i)(my address is )[^.]*"

TOKENS = {"EMAIL": "[EMAIL]", "PHONE_NUMBER": "[PHONE_NUMBER]", "SSN": "[SSN]",
          "NAME": "[NAME]", "ADDRESS": "[ADDRESS]"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def redact_contacts(c) -> Column:
    """E-mail addresses, then phone numbers."""
    out = F.regexp_replace(_col(c), EMAIL, TOKENS["EMAIL"])
    return F.regexp_replace(out, PHONE_NUMBER, TOKENS["PHONE_NUMBER"])


def redact_document(c) -> Column:
    """Document text: e-mail, phone, SSN, then labelled name and address lines."""
    out = F.regexp_replace(redact_contacts(c), SSN, TOKENS["SSN"])
    out = F.regexp_replace(out, NAME_LINE, "$1$2 [NAME]")
    return F.regexp_replace(out, ADDRESS_LINE, "$1$2 [ADDRESS]")


def redact_message(c) -> Column:
    """Support message text: e-mail, phone, then named and addressed phrases."""
    out = F.regexp_replace(redact_contacts(c), NAME_PHRASE, "$1[NAME]")
    return F.regexp_replace(out, ADDRESS_PHRASE, "$1[ADDRESS]")


def pattern_matches(c, category: str) -> Column:
    """Remaining personal-data matches of one category in a text."""
    text = _col(c)
    if category in ("EMAIL", "PHONE_NUMBER", "SSN"):
        pattern = {"EMAIL": EMAIL, "PHONE_NUMBER": PHONE_NUMBER, "SSN": SSN}[category]
        return F.regexp_count(text, F.lit(pattern))
    any_line, done = {"NAME": (NAME_LINE_ANY, NAME_LINE_DONE),
                      "ADDRESS": (ADDRESS_LINE_ANY, ADDRESS_LINE_DONE)}[category]
    return F.regexp_count(text, F.lit(any_line)) - F.regexp_count(text, F.lit(done))
