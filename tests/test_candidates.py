"""Test that candidate pairs scale with the match count, not quadratically, on similar inputs."""

import random
from itertools import product
from string import ascii_letters, ascii_lowercase

import pytest
from pyspark.sql import functions as F

from hirescope.operators import minhash, similarity
from hirescope.operators.candidates import BUCKET
from tests.support import collect_sorted_tuples


def count_candidate_pairs(candidates):
    left_counts_df, right_counts_df = (
        df.groupBy(BUCKET).count() for df in (candidates.left, candidates.right)
    )
    joined_df = left_counts_df.join(
        right_counts_df.withColumnRenamed("count", "other"), BUCKET
    )
    return joined_df.agg(F.zeroifnull(F.sum(F.col("count") * F.col("other")))).first()[
        0
    ]


def make_minhash_candidates(spark, n_rows, shared, own):
    shingles_sql = f"sequence(-{shared}, -1) || sequence(id * 99, id * 99 + {own - 1})"
    shingles_df = spark.range(n_rows).selectExpr(
        f"transform({shingles_sql}, run -> xxhash64(run)) as runs"
    )
    return minhash.find_similar_minhash_pairs(
        minhash.add_minhash_bands(shingles_df, "runs", 0.8), "runs", 0.8
    )


def test_jaccard_join_limits_candidates_for_titles_with_common_tokens(spark):
    rng = random.Random(1)
    suffixes = (
        [f"town{rng.randrange(40)}", f"team{rng.randrange(40)}"] for _ in range(600)
    )
    titles = list(enumerate([*"abcd", *suffix] for suffix in suffixes))
    df = spark.createDataFrame(titles, "n int, words array<string>")
    candidates = similarity.jaccard_join(df, df, "words", 0.6)
    expected = [
        (a, b) for a, x in titles for b, y in titles if x[4] == y[4] or x[5] == y[5]
    ]
    assert collect_sorted_tuples(candidates.pairs(), "left.n", "right.n") == expected
    assert count_candidate_pairs(candidates) < 1.1 * len(expected)


def test_jaccard_join_finds_all_pairs_across_set_sizes(spark):
    token_sets = [(size, list(map(str, range(size)))) for size in range(1, 90)]
    df = spark.createDataFrame(token_sets, "n int, words array<string>")
    actual = collect_sorted_tuples(
        similarity.jaccard_join(df, df, "words", 0.6).pairs(), "left.n", "right.n"
    )
    assert actual == [
        (a, b)
        for a, _ in token_sets
        for b, _ in token_sets
        if min(a, b) / max(a, b) >= 0.6
    ]


@pytest.mark.parametrize("count", [1000, 2000])
def test_edit_distance_join_limits_candidates_for_common_prefix(spark, count):
    rng = random.Random(count)
    names = [
        ("ateliers " + "".join(rng.choices(ascii_lowercase, k=5)),)
        for _ in range(2 * count)
    ]
    left_df, right_df = (
        spark.createDataFrame(names[offset::2], "name string").distinct()
        for offset in (0, 1)
    )
    candidates = similarity.edit_distance_join(left_df, right_df, "name", 2)
    assert (
        count_candidate_pairs(candidates)
        < 15 * candidates.pairs().count()
        < count**2 / 50
    )


def test_edit_distance_join_matches_long_names_at_any_edit_position(spark):
    name = ascii_letters
    prefixes = [name[:length] for length in (39, 40, 41, 52)]
    left_df = spark.createDataFrame([(prefix,) for prefix in prefixes], "name string")
    edits = product(prefixes, range(0, 38, 6), (0, 2))
    edited_pairs = {
        (prefix, f"{prefix[:pos]}##{prefix[pos + n_replaced :]}")
        for prefix, pos, n_replaced in edits
    }
    right_df = spark.createDataFrame(sorted(edited_pairs), "stem string, name string")
    pairs_df = (
        similarity.edit_distance_join(left_df, right_df, "name", 2)
        .pairs()
        .filter("left.name = right.stem")
    )
    assert collect_sorted_tuples(pairs_df, "right.*") == sorted(edited_pairs)


def test_minhash_limits_candidates_for_shared_boilerplate(spark):
    candidates = make_minhash_candidates(spark, 2000, shared=98, own=20)
    assert candidates.pairs().isEmpty()
    assert count_candidate_pairs(candidates) < 50 * 2000


def test_minhash_compares_near_duplicates_about_once_per_ordered_pair(spark):
    candidates = make_minhash_candidates(spark, 400, shared=118, own=1)
    assert candidates.pairs().count() == 400 * 399 // 2
    assert count_candidate_pairs(candidates) < 1.1 * 400**2
