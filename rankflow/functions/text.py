"""Column expressions for the text forms of graphs and rank states.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, LF, CR and
# form feed.  Vertical tab and no-break space are ordinary id characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# The characters that separate tokens, as a regex character class.
SEPARATOR_CLASS = r"[ \t\n\r\f]"
# A raw double-quoted href attribute: the exact text href=" then a non-empty
# run without a quote or separator, then the closing quote.
HREF_PATTERN = r'href="([^" \t\n\r\f]+)"'

# A plain decimal with an optional exponent; casts alone also take NaN, 1d or hex forms.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def tokens(line: Column | str) -> Column:
    """Array of the line's tokens, in order; empty for a blank line."""
    return F.regexp_extract_all(F.col(line) if isinstance(line, str) else line, F.lit(TOKEN_PATTERN), 0)


def holds_separator(value: Column) -> Column:
    """True where the text holds a space, tab, LF, CR or form feed."""
    return value.rlike(SEPARATOR_CLASS)


def text_unsafe(value: Column) -> Column:
    """True where an id cannot be written as one token of a text line.

    A leading U+FEFF is taken for a byte order mark, and lost, where it comes
    first in a file.
    """
    return (value == F.lit("")) | holds_separator(value) | value.startswith("\ufeff")


def href_targets(html: Column | str) -> Column:
    """Array of the raw href targets in the html, left to right."""
    return F.regexp_extract_all(F.col(html) if isinstance(html, str) else html, F.lit(HREF_PATTERN), 1)


def rank_text(rank: Column) -> Column:
    """Shortest decimal text that reads back as exactly the same double."""
    return rank.cast("string")


def trailing_spaced(values: Column) -> Column:
    """Each array element followed by one space, concatenated ('' if empty)."""
    return F.concat_ws("", F.transform(values, lambda v: F.concat(v, F.lit(" "))))


def parse_rank(token: Column, line: Column) -> Column:
    """A rank token read as a double; a missing token or one that is no finite decimal fails the job."""
    number = F.when(token.rlike(DECIMAL_PATTERN), token.try_cast("double"))
    value = F.when(F.abs(number) < F.lit(float("inf")), number)
    return F.when(value.isNull(), F.raise_error(F.concat(F.lit("rank state line without a numeric rank: "), line))).otherwise(value)
