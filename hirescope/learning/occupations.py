"""Predict an offer's occupation code from its title and description."""

import math
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.codes import API_SOURCE
from hirescope.learning.features import (
    hash_terms,
    published_before,
    round_score,
    word_terms,
)
from hirescope.operators.reuse import materialize
from hirescope.operators.sizing import get_shuffle_partitions, repartition_small_input
from hirescope.plans.unified import OFFER_KEY, all_offers
from hirescope.sources.warehouse import Warehouse

DEFAULT_TRAINING_END = date(2026, 1, 1)

# Upweight the short, informative title so that a long description does not dominate it.
_TITLE_WEIGHT = 6
_SMOOTHING = 0.1

# Codes are scored in blocks of roughly this many weights. A code has at most one weight per
# feature, so this bounds the broadcast size.
_BLOCK_WEIGHTS = 2_000_000

# Target number of term and score rows to group and sort per task. Task count scales with input.
_TASK_ROWS = 1_000_000


def predict_occupations(train_df: DataFrame, offers: DataFrame) -> DataFrame:
    """Add ``predicted_rome`` and ``confidence`` to ``offers`` using naive Bayes over ``terms``.

    ``train_df`` needs ``code_rome`` and terms from ``hash_terms``; if it is empty, both outputs are
    null. The model is stored as a table of counts, so it scales to any number of codes.
    """
    feature = F.explode(F.col("terms").cast("array<int>")).alias("feature")
    train_features = train_df.select(F.xxhash64("code_rome").alias("code"), feature)
    counts = materialize(train_features.groupBy("code", "feature").count())
    n_weights, n_features, n_codes = counts.agg(
        F.count("*"), F.count_distinct("feature"), F.count_distinct("code")
    ).first()
    unseen_log_prob = F.log(
        _SMOOTHING / (F.sum(F.size("terms")) + _SMOOTHING * n_features)
    )
    codes = train_df.groupBy("code_rome", F.xxhash64("code_rome").alias("code")).agg(
        F.log(F.count("*")).alias("prior"), unseen_log_prob.alias("unseen")
    )
    indexed_offers = materialize(
        offers.withColumn("offer", F.monotonically_increasing_id())
    )
    n_blocks = math.ceil(n_weights / _BLOCK_WEIGHTS) or 1
    term_freqs = (
        _repartition_for_scoring(indexed_offers, math.ceil(n_codes / n_blocks))
        .select("offer", feature)
        .join(F.broadcast(counts.select("feature").distinct()), "feature")
        .groupBy("offer", "feature")
        .agg(F.count("*").alias("times"))
        .withColumn("n_known", F.sum("times").over(Window.partitionBy("offer")))
    )
    filters = (F.pmod("code", F.lit(n_blocks)) == block for block in range(n_blocks))
    top_codes = (
        _best_codes_in_block(term_freqs, counts.filter(f), codes.filter(f))
        for f in filters
    )
    predictions = _select_best_code(reduce(DataFrame.union, top_codes)).select(
        "offer",
        F.col("code_rome").alias("predicted_rome"),
        round_score(1 / F.col("mass")).alias("confidence"),
    )
    return indexed_offers.join(predictions, "offer", "left").drop("offer")


def _repartition_for_scoring(df: DataFrame, n_scores: int) -> DataFrame:
    """Repartition terms by offer, bounding partition size given ``n_scores`` scores per offer.

    Scoring only aggregates within an offer, so it needs no further shuffle.
    """
    (n_rows,) = df.agg(F.sum(F.array_size("terms") + n_scores)).first()
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession), math.ceil((n_rows or 0) / _TASK_ROWS)
    )
    return df.select("offer", "terms").repartition(n_partitions, "offer")


def _best_codes_in_block(
    term_freqs: DataFrame, counts: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return each offer's top code in a block. The constant term joins each offer to every code."""
    weights = counts.select(
        "code", "feature", F.log1p(F.col("count") / _SMOOTHING).alias("gain")
    )
    score = F.col("prior") + F.col("n_known") * F.col("unseen") + F.col("gained")
    scored = (
        term_freqs.join(F.broadcast(weights), "feature")
        .groupBy("offer", "n_known", "code")
        .agg(F.sum(F.col("times") * F.col("gain")).alias("gained"))
        .join(F.broadcast(codes), "code")
        .select(
            "offer",
            "code_rome",
            round_score(score).alias("score"),
            F.lit(1.0).alias("mass"),
        )
    )
    return materialize(_select_best_code(scored))


def _select_best_code(scored: DataFrame) -> DataFrame:
    """Return each offer's top code, its score, and total probability ``mass`` relative to it."""
    max_score = F.max("score").over(Window.partitionBy("offer"))
    return (
        scored.withColumn("mass", F.col("mass") * F.exp(F.col("score") - max_score))
        .groupBy("offer")
        .agg(
            F.min_by("code_rome", F.struct(-F.col("score"), "code_rome")).alias(
                "code_rome"
            ),
            F.max("score").alias("score"),
            F.sum("mass").alias("mass"),
        )
    )


def rome_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train on labelled API offers published before ``training_end``, and classify all others.

    Accuracy is reported on the later API offers, whose labels are held out from training.
    """
    label = F.when(F.col("source") == API_SOURCE, F.nullif("code_rome", F.lit("")))
    is_training = label.isNotNull() & published_before(training_end)
    terms = hash_terms(word_terms("titre", _TITLE_WEIGHT), word_terms("description"))
    offers = materialize(
        repartition_small_input(all_offers(spark, data_dir)).select(
            *OFFER_KEY, terms, label.alias("code_rome"), is_training.alias("is_example")
        )
    )
    predictions = predict_occupations(
        offers.filter("is_example"), offers.filter("not is_example")
    )
    predictions = materialize(predictions.drop("terms", "is_example"))
    is_correct = (F.col("predicted_rome") == F.col("code_rome")).cast("int")
    n_held_out, accuracy = predictions.agg(
        F.count("code_rome"), F.avg(is_correct)
    ).first()
    Warehouse(spark, output_dir).report(
        "rome_classifier", n_held_out=n_held_out, accuracy=accuracy
    )
    return predictions.drop("code_rome")
