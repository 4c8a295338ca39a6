"""Matching a table of phrases against a table of texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.reuse import materialize
from hirescope.operators.sizing import is_broadcastable
from hirescope.operators.skew import lookup_join


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per occurrence of a ``phrase`` in ``words``, with both inputs' other columns.

    ``words`` is an array, and a phrase is a string of words separated by single spaces. Nested and
    overlapping matches are included. Candidate n-grams are generated only at words that start a
    phrase, and only for the lengths of those phrases. ``texts`` may be a streaming DataFrame.
    """
    phrase_starts = phrases.select(
        F.substring_index("phrase", " ", 1).alias("_word"),
        F.size(F.split("phrase", " ")).alias("_length"),
    )
    max_length = phrase_starts.agg(F.zeroifnull(F.max("_length"))).first()[0]
    passthrough = texts.drop("words").columns
    word_positions = texts.select(
        "*", F.posexplode("words").alias("_place", "_word")
    ).select(
        *passthrough,
        "_word",
        F.slice("words", F.col("_place") + 1, max_length).alias("_ahead")
    )
    candidates = (
        lookup_join(word_positions, phrase_starts.distinct(), ["_word"], "inner")
        .filter(F.size("_ahead") >= F.col("_length"))
        .select(
            *passthrough,
            F.array_join(F.slice("_ahead", 1, "_length"), " ").alias("phrase")
        )
    )
    if not (texts.isStreaming or is_broadcastable(phrases)):
        candidates = materialize(candidates)
    return lookup_join(candidates, phrases, ["phrase"], "inner")
