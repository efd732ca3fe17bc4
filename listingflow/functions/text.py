"""White space handling shared by all cleaning steps.

Spark's ``trim`` only removes U+0020, and ``\\s`` in Java regular expressions
misses the no-break space. Job text is full of tabs, no-break spaces and em
spaces, so every step uses the explicit set below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters treated as white space: Unicode White_Space plus the
# information separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as the body of a Java regular-expression character class.
WS_CLASS_BODY = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
WS_CLASS = f"[{WS_CLASS_BODY}]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (the full set above)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def clean_text(c) -> Column:
    """NULL or "" gives NULL; anything else is stripped, so blanks become ""."""
    c = col_of(c)
    return F.when(F.length(c) > 0, strip_ws(c))


def clean_phone(c) -> Column:
    """Clean like text, then turn each U+0020 space into a hyphen."""
    return F.translate(clean_text(c), " ", "-")


def join_stripped(c, sep: str) -> Column:
    """NULL or empty list gives NULL; else non-NULL elements stripped and joined.

    Blank elements stay as empty pieces; a list of only NULLs gives "".
    """
    c = col_of(c)
    return F.when(F.size(c) > 0, F.array_join(F.transform(c, strip_ws), sep))


def collapse_ws(c) -> Column:
    """Strip, then turn every run of white space into one U+0020 space."""
    return F.regexp_replace(strip_ws(c), WS_CLASS + "+", " ")


def non_empty(c) -> Column:
    """True when a raw value is neither NULL nor ""."""
    return F.coalesce(F.length(col_of(c)) > 0, F.lit(False))


# The white-space set as a SQL expression, for reference SQL over the tables.
WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
