"""Tokenizers for free text and mail bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words dropped from mail terms before scoring (29 English function words plus "message").
STOP_WORDS = (
    "a", "am", "an", "and", "are", "as", "at", "be", "by", "can", "for", "have", "i", "in", "is",
    "it", "message", "not", "of", "on", "or", "that", "the", "there", "this", "to", "was", "with",
    "you",
)

# Word characters for counting: ASCII letters, ASCII digits and underscore.
WORD_SEPARATORS = "[^a-z0-9_]+"

# Whitespace that separates mail tokens: space, tab, newline, carriage return, form feed.
TERM_SEPARATORS = "[ \\t\\n\\r\\f]+"


def words(line: Column) -> Column:
    """Array of lower-cased words; empty tokens removed.

    Lower-casing uses full Unicode case mapping and happens before splitting,
    so any character that is not an ASCII letter, digit or underscore
    afterwards separates words.
    """
    tokens = F.split(F.lower(line), WORD_SEPARATORS, -1)
    return F.filter(tokens, lambda t: F.length(t) > 0)


def terms(body: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Array of mail terms: whitespace tokens, lower-cased, all a-z letters, not stop words."""
    tokens = F.split(F.lower(body), TERM_SEPARATORS, -1)
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(tokens, lambda t: t.rlike("\\A[a-z]+\\z") & ~F.array_contains(stop, t))
