"""Text expressions: message text choice, word tokens and topic matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters or digits.
TOKEN_REGEX = r"[\p{L}\p{N}]+"
# Topic terms are separated by commas and white space.
TERM_SEPARATOR_REGEX = r"(?U)[,\s]+"
# Pieces for sentiment scoring are separated by white space.
PIECE_SEPARATOR_REGEX = r"(?U)\s+"
# Characters other than letters and digits at either end of a piece.
EDGE_PUNCTUATION_REGEX = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def message_text(full_text="full_text", text="text") -> Column:
    """The full text when present, else the short text."""
    return F.coalesce(_c(full_text), _c(text))


def word_tokens(text) -> Column:
    """Lower-cased maximal runs of letters or digits, in order."""
    return F.transform(F.regexp_extract_all(_c(text), F.lit(TOKEN_REGEX), 0), lambda t: F.lower(t))


def topic_terms(topic: str | Column) -> Column:
    """Lower-cased terms of a topic (a value or a column) written as words separated by commas or spaces."""
    parts = F.split(F.lower(F.lit(topic)), TERM_SEPARATOR_REGEX)
    return F.filter(parts, lambda t: t != F.lit(""))


def matches_topic(text, topic: str) -> Column:
    """True when every term of the topic equals one of the text's tokens.

    A topic without terms matches nothing; a null text never matches.
    """
    tokens, terms = word_tokens(text), topic_terms(topic)
    hit = F.forall(terms, lambda t: F.array_contains(tokens, t))
    return F.coalesce((F.size(terms) > 0) & hit, F.lit(False))


def pieces(text) -> Column:
    """White-space separated pieces of a text, empty pieces removed."""
    return F.filter(F.split(_c(text), PIECE_SEPARATOR_REGEX), lambda p: p != F.lit(""))


def strip_edges(piece) -> Column:
    """A piece without leading and trailing characters other than letters and digits."""
    return F.regexp_replace(_c(piece), EDGE_PUNCTUATION_REGEX, "")
