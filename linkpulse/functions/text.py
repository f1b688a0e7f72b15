"""Column expressions for splitting and normalising text.

All of these are native Spark expressions, so they stay inside whole-stage
code generation; none of them needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the ASCII controls TAB, LF, VT, FF, CR, plus NEL (U+0085)
# and every space, line and paragraph separator (category Z).
WHITESPACE_CLASS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# The 32 ASCII punctuation characters (Java's \p{Punct}), among them # @ _ and '.
ASCII_PUNCT_CLASS = r"[!-/:-@\[-`{-~]"

# English stop words dropped from post tokens (122 words). Contractions such as
# "don't" are absent on purpose: tokenising splits them at the apostrophe, so
# they could never match a token.
ENGLISH_STOP_WORDS = (
    "a", "about", "above", "after", "again", "against", "all", "am", "an", "and", "any",
    "are", "as", "at", "be", "because", "been", "before", "being", "below",
    "between", "both", "but", "by", "cannot", "could", "did",
    "do", "does", "doing", "down", "during", "each", "few", "for", "from",
    "further", "had", "has", "have", "having", "he",
    "her", "here", "hers", "herself", "him", "himself", "his", "how",
    "i", "if", "in", "into", "is", "it", "its",
    "itself", "me", "more", "most", "my", "myself", "no", "nor", "not", "of", "off",
    "on", "once", "only", "or", "other", "ought", "our", "out", "over", "own", "same",
    "she", "should", "so", "some", "such", "than", "that",
    "the", "their", "theirs", "them", "themselves", "then", "there", "these", "they",
    "this", "those", "through", "to", "too", "under", "until", "up", "very", "was",
    "we", "were", "what", "when", "where",
    "which", "while", "who", "whom", "why", "with", "would", "you",
    "your", "yours", "yourself", "yourselves",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_for_tokens(text: str | Column) -> Column:
    """ASCII punctuation to spaces, CR and LF deleted, lower-cased.

    Line breaks are deleted rather than turned into spaces, so ``a\\nb``
    becomes ``ab``; tabs are left alone and therefore do not split.
    """
    no_punct = F.regexp_replace(_col(text), ASCII_PUNCT_CLASS, " ")
    return F.lower(F.regexp_replace(no_punct, r"[\r\n]", ""))


def tokenize(text: str | Column, min_len: int = 1) -> Column:
    """Array of normalised tokens, split on single spaces, shorter ones dropped."""
    parts = F.split(normalise_for_tokens(text), " ")
    return F.filter(parts, lambda t: F.length(t) >= F.lit(min_len))


def split_whitespace(text: str | Column) -> Column:
    """Array of the pieces between runs of white space, empty pieces dropped."""
    return F.filter(F.split(_col(text), WHITESPACE_RUN), lambda t: t != F.lit(""))


def split_spaces(text: str | Column) -> Column:
    """Array of the pieces between single spaces, empty pieces dropped.

    Only U+0020 separates; tabs and line breaks stay inside a piece.
    """
    return F.filter(F.split(_col(text), " "), lambda t: t != F.lit(""))


def trim_whitespace(text: str | Column) -> Column:
    """Remove leading and trailing white space (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(_col(text), f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def escape_line(text: str | Column) -> Column:
    """Escape backslash, LF and CR so that one text is one line of a text file."""
    out = F.regexp_replace(_col(text), r"\\", r"\\\\")
    out = F.regexp_replace(out, "\n", r"\\n")
    return F.regexp_replace(out, "\r", r"\\r")


def tag_set(tags: str | Column) -> Column:
    """Parse ``#a#b#c`` into the distinct non-empty items in first-seen order."""
    return F.array_distinct(F.array_remove(F.split(_col(tags), "#"), ""))
