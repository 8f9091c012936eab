"""String column helpers: keyword search, regular-expression rewrite, case and words."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_regex(text: str) -> str:
    """``text`` as a Java regular expression matching exactly itself."""
    return "".join("\\" + ch if ch.isascii() and not ch.isalnum() and ch != "_" else ch
                   for ch in text)


def escape_replacement(text: str) -> str:
    """``text`` as a literal replacement string (``$`` and ``\\`` lose their meaning)."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def normal_keywords(keywords: list[str]) -> list[str]:
    """Keywords lower-cased, empty ones dropped, first occurrence order kept."""
    out: list[str] = []
    for keyword in keywords:
        low = keyword.lower()
        if low and low not in out:
            out.append(low)
    return out


def keyword_pattern(keywords: list[str]) -> str | None:
    """One alternation matching any keyword literally, or None for no keywords."""
    words = normal_keywords(keywords)
    return "|".join(escape_regex(w) for w in words) if words else None


def matches_any_keyword(col: Column, keywords: list[str]) -> Column:
    """True where ``col`` contains a lower-cased keyword, by one regular expression.

    The column itself keeps its case, so upper-case values do not match lower-cased
    keywords. An empty keyword list matches nothing (an empty pattern would match all).
    """
    pattern = keyword_pattern(keywords)
    if pattern is None:
        return F.lit(False)
    return col.rlike(pattern)


def contains_any_keyword(col: Column, keywords: list[str]) -> Column:
    """The same test as :func:`matches_any_keyword`, as OR-ed substring tests."""
    return reduce(or_, [col.contains(w) for w in normal_keywords(keywords)], F.lit(False))


def first_match(col: Column, pattern: str) -> Column:
    """The first match of ``pattern`` in ``col``, or an empty string without a match."""
    return F.regexp_extract(col, pattern, 0)


def replace_matches(col: Column, pattern: str, replacement: str) -> Column:
    """``col`` with every non-overlapping match replaced by the literal ``replacement``."""
    return F.regexp_replace(col, pattern, escape_replacement(replacement))


def capitalise_words(col: Column) -> Column:
    """First letter of each space-separated word upper-cased, the other letters lower."""
    return F.initcap(col)


# A word is a maximal run of characters other than space and comma.
WORD_PATTERN = "[^ ,]+"


def words(col: Column) -> Column:
    """The words of ``col`` as an array; separators never give empty words."""
    return F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)
