"""Text expressions: field splitting with trailing-empty removal, word tokens, blank tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and underscore; everything else separates words
# (the ASCII meaning of the regex class \w).  Accented letters and CJK text are separators.
WORD_SEPARATOR = "[^A-Za-z0-9_]+"

# Unicode White_Space characters without the no-break spaces U+00A0, U+2007 and U+202F.
BLANK_CHARS = (
    "\\t\\n\\u000B\\f\\r \\u0085\\u1680\\u2000-\\u2006\\u2008-\\u200A"
    "\\u2028\\u2029\\u205F\\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty, or white-space-only strings."""
    c = _col(c)
    return c.isNull() | c.rlike(f"^[{BLANK_CHARS}]*$")


def trim_control(c: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020 (spaces, tabs, controls)."""
    return F.regexp_replace(_col(c), "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def split_fields(c: Column | str, separator: str) -> Column:
    """Split on a regex separator, dropping trailing empty fields.

    Leading and inner empty fields are kept.  An empty string gives one empty field and a
    string made only of separators gives no field at all.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, f"(?:{separator})+\\z", "")
    return F.when((c != "") & (stripped == ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, separator))


def drop_trailing_run(parts: Column, original: Column) -> Column:
    """Trailing-empty removal for an array already split on a run separator (``...+``).

    Such a split leaves at most one trailing empty field, or exactly two empty fields for a
    string made only of separators; an empty string keeps its single empty field.  Pass
    columns computed beforehand: the array is referenced several times.
    """
    n = F.size(parts)
    keep = (F.when(F.get(parts, n - 1) != "", n)
            .when((n == 2) & (F.get(parts, 0) == ""), F.lit(0))
            .otherwise(n - 1))
    return F.when(original == "", parts).otherwise(F.slice(parts, 1, keep))


def word_tokens(c: Column | str, lower: bool = True, keep_empty: bool = False,
                separator: str = WORD_SEPARATOR) -> Column:
    """Tokens of a line: optionally lower-cased (Unicode rules), split at word separators.

    With ``keep_empty`` the empty tokens produced by a leading separator or an empty line stay
    (trailing ones never do); otherwise every empty token is dropped.
    """
    c = _col(c)
    if lower:
        c = F.lower(c)
    if keep_empty:
        return split_fields(c, separator)
    return F.filter(F.split(c, separator), lambda t: t != "")
