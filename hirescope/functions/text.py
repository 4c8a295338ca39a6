"""Cleaning, normalization and tokenization of free text."""

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including non-breaking spaces, and the four ASCII separator control codes.
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Legal forms that employers may or may not include in their company name.
_LEGAL_FORMS = ("sa", "sas", "sasu", "sarl", "eurl")

# Tokens left by the "H/F" (male/female) marker in job titles after normalization.
_GENDER_MARKS = ("h", "f")

# Script-independent combining marks, such as accents encoded after their base letter.
_ACCENTS = "".join(
    mark
    for mark in map(
        chr, (*range(0x0300, 0x0370), *range(0x1AB0, 0x2100), *range(0xFE00, 0xFE30))
    )
    if unicodedata.name(mark, "").startswith(("COMBINING", "VARIATION"))
)

# Maps each uppercase or accented Latin letter to its lowercase ASCII base letter.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0x2200))
    if "a" <= (plain := unicodedata.normalize("NFD", letter.lower())[0]) <= "z"
    and plain != letter
}


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or whitespace-only; null for null input."""
    return F.regexp_like(text, F.lit(rf"\A{_WHITE_SPACE}*+\z"))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(text, rf"\A{_WHITE_SPACE}+|{_WHITE_SPACE}+\z", "")


def clean_text(text: Column | str) -> Column:
    """Collapse whitespace and line breaks to single spaces and trim; null if blank."""
    return null_if_empty(F.trim(F.regexp_replace(text, rf"{_WHITE_SPACE}+", " ")))


def strip_tags(text: Column | str) -> Column:
    """Replace each markup tag with a space."""
    return F.regexp_replace(text, "<[A-Za-z/][^>]*+>", " ")


def normalize_text(text: Column | str) -> Column:
    """Normalize text to lowercase, unaccented tokens of a-z and 0-9 joined by single spaces."""
    return F.array_join(normalized_words(text), " ")


def normalized_words(text: Column | str) -> Column:
    """Tokenize text into lowercase, unaccented words, preserving their order."""
    letters = "".join(_UNACCENTED_LETTERS)
    base_letters = "".join(_UNACCENTED_LETTERS.values())
    normalized_text = F.translate(text, letters + _ACCENTS, base_letters)
    return F.regexp_extract_all(normalized_text, F.lit("[a-z0-9]+"), 0)


def distinct_ngrams(words_col: str, n: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each n-gram of ``words_col`` and return the distinct results."""
    ngram_count = F.greatest(F.size(words_col) - (n - 1), F.lit(0))
    shifted = [
        F.slice(words_col, i + 1, ngram_count).alias(f"word_{i}") for i in range(n)
    ]

    def combine_ngram(ngram: Column) -> Column:
        return combine(*(ngram[f"word_{i}"] for i in range(n)))

    return F.array_distinct(F.transform(F.arrays_zip(*shifted), combine_ngram))


def title_words(title: Column | str) -> Column:
    """Return the sorted, distinct tokens used to compare job titles, excluding gender markers."""
    return F.sort_array(
        F.array_except(normalized_words(title), F.lit(list(_GENDER_MARKS)))
    )


def name_key(name: Column | str) -> Column:
    """Normalize a company name and remove its legal form; null if the result is empty."""
    legal_form_regex = rf"\b(?:{'|'.join(_LEGAL_FORMS)})\b ?"
    return null_if_empty(
        F.trim(F.regexp_replace(normalize_text(name), legal_form_regex, ""))
    )
