"""Text expressions: trimming, blank handling and LIKE patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as JavaScript's trim sees it: ASCII and Unicode spaces, line
# ends and the byte-order mark.  Spark's own trim only strips plain spaces.
_EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space of every kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, null when nothing remains."""
    t = trim_ws(c)
    return F.when(F.length(t) > 0, t)


def is_blank(c: Column) -> Column:
    return c.isNull() | (F.length(trim_ws(c)) == 0)


def like_pattern(text: str) -> str:
    """Turn user text into a LIKE pattern that keeps ``%`` and ``_`` as wildcards.

    A backslash escapes the next character.  Spark refuses a backslash
    before an ordinary character, so such backslashes are dropped (the
    character then matches itself); a trailing backslash matches itself.
    """
    out = []
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            if i + 1 < len(text):
                nxt = text[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def like_tokens(c: Column) -> Column:
    """A LIKE text column cut into its characters, each with the backslash before it."""
    return F.regexp_extract_all(c, F.lit(r"(?s)(\\.|.)"), F.lit(1))


def like_patterns(c: Column) -> Column:
    """``like_pattern`` for a column."""
    return F.array_join(F.transform(like_tokens(c), lambda t: (
        F.when(t == "\\", F.lit("\\\\"))
        .when((F.length(t) == 2) & ~F.right(t, F.lit(1)).isin("%", "_", "\\"), F.right(t, F.lit(1)))
        .otherwise(t))), "")


def contains_pattern(text: str) -> str:
    return "%" + like_pattern(text) + "%"


def py_trim(text: str | None) -> str | None:
    """Python twin of ``trim_ws`` for parameters handled on the driver."""
    if text is None:
        return None
    return re.sub(r"^[\s\ufeff]+|[\s\ufeff]+$", "", text)
