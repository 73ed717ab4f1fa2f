"""Tokenization rules and predicates on words and word counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything but Unicode letters, numbers and the underscore. Java's \W would split at accents too.
SEPARATOR_PATTERN = r"[^\p{L}\p{N}_]+"
LATIN_LETTER_PATTERN = "[a-z]"


def pieces(text: Column | str) -> Column:
    """Lowercase the text and split it into tokens. Accents are not normalised."""
    return F.split(F.lower(text), SEPARATOR_PATTERN)


def is_word(piece: Column) -> Column:
    """Check whether a token contains a letter from a to z.

    Most tokens start with one, so a cheaper range comparison runs before the regex.
    """
    return piece.between("a", "z") | piece.rlike(LATIN_LETTER_PATTERN)


def words(text: Column | str) -> Column:
    """Return the words of a text in order, or null for null input.

    "Ab-c's 12 é x_1" gives ab, c, s and x_1.
    """
    return F.filter(pieces(text), is_word)


def exceeds_share_of_max(n: Column, max_n: Column, percent: Column | int) -> Column:
    """Check whether a count is strictly greater than ``percent`` of the maximum count.

    If no word repeats, frequency cannot distinguish the words, so every count passes.
    """
    return (max_n <= 1) | (n * 100 > max_n * percent)
