"""Text column helpers built from Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around free text: space, tab, carriage return, line feed.
EDGE_WS = " \t\r\n"

# A term is a maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"

# A word is a maximal run of characters that are not white space (Unicode
# white space, as in the (?U) flag of Java regular expressions).
WORD_PATTERN = r"(?U)\S+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c) -> Column:
    """Remove spaces, tabs, carriage returns and line feeds at both ends."""
    return F.btrim(col_of(c), F.lit(EDGE_WS))


def strip_ws(c) -> Column:
    """Remove any (Unicode) white space at both ends."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    c = col_of(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def is_blank(c) -> Column:
    """True for null text or text that is empty once its edges are stripped."""
    c = col_of(c)
    return c.isNull() | (strip_edges(c) == "")


def words(c) -> Column:
    """Array of the words of a text (empty for null or blank text)."""
    return F.coalesce(F.regexp_extract_all(col_of(c), F.lit(WORD_PATTERN), 0),
                      F.array().cast("array<string>"))


def terms(c) -> Column:
    """Array of lower-cased terms of a text, in order, repeats kept."""
    return F.coalesce(F.regexp_extract_all(F.lower(col_of(c)), F.lit(TERM_PATTERN), 0),
                      F.array().cast("array<string>"))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def counted(items: Column) -> Column:
    """Each distinct entry of an array as ``term, n_occurrences``.

    Equal entries lie side by side once sorted, so a row is counted by itself, without
    memory for the rows around it.
    """
    def runs(ordered: Column) -> Column:
        first = lambda i: (i == 0) | (F.get(ordered, i) != F.get(ordered, i - 1))
        starts = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), first)
        return with_value(starts, lambda at: F.transform(at, lambda i, k: F.struct(
            F.get(ordered, i).alias("term"),
            (F.coalesce(F.get(at, k + 1), F.size(ordered)) - i).alias("n_occurrences"))))

    return F.when(F.size(items) > 0, with_value(F.sort_array(items), runs))


def split_list(c, sep: str = ",") -> Column:
    """Split packed text at ``sep``; entries stripped, empties dropped,
    repeats dropped keeping the first appearance.  Null gives an empty array."""
    parts = F.transform(F.split(col_of(c), sep), lambda x: strip_ws(x))
    cleaned = F.array_distinct(F.filter(parts, lambda x: x != ""))
    return F.coalesce(cleaned, F.array().cast("array<string>"))


def hash_bucket(c, modulus: int) -> Column:
    """First eight hex digits of MD5, as an unsigned integer, modulo ``modulus``."""
    return F.pmod(unsigned_md5_prefix(c), F.lit(modulus)).cast("int")


def unsigned_md5_prefix(c) -> Column:
    """First eight hex digits of the MD5 of the UTF-8 bytes, as a bigint."""
    return F.conv(F.substring(F.md5(col_of(c)), 1, 8), 16, 10).cast("bigint")
