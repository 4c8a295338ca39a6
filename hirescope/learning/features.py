"""Bag-of-words feature extraction for the models trained on offers."""

from datetime import date

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import normalized_words

# Number of hash buckets. Feature hashing bounds the model size without dropping any terms.
FEATURES = 1 << 18


def published_before(cutoff: date) -> Column:
    """Return whether an offer predates the training ``cutoff``. False if its date is null."""
    return (F.col("date_publication") < F.lit(cutoff)).eqNullSafe(True)


def word_terms(column: str, weight: int = 1) -> Column:
    """Return a column's distinct words, prefixed with its name and repeated ``weight`` times."""
    words = F.array_distinct(normalized_words(F.coalesce(column, F.lit(""))))
    prefixed_words = F.transform(
        words, lambda word: F.concat(F.lit(f"{column}:"), word)
    )
    return F.flatten(F.array_repeat(prefixed_words, weight))


def value_terms(*columns: str) -> Column:
    """Return one categorical term per column, treating null as its own category."""
    return F.array(*(F.concat_ws("=", F.lit(column), column) for column in columns))


def hash_terms(*terms: Column) -> Column:
    """Hash ``terms`` into feature buckets, adding a constant term so that no array is empty."""
    all_terms = F.concat(F.array(F.lit("*")), *terms)
    hashed = F.transform(
        all_terms, lambda term: F.pmod(F.xxhash64(term), F.lit(FEATURES))
    )
    return hashed.cast("array<string>").alias("terms")


def round_score(score: Column) -> Column:
    """Round a score to remove floating-point noise caused by summation order across tasks."""
    return F.round(score, 6)


def build_count_vectorizer() -> CountVectorizer:
    """Build a vectorizer from ``terms`` to ``features``, with one dimension per observed hash."""
    return CountVectorizer(inputCol="terms", outputCol="features", vocabSize=FEATURES)
