"""Compare table operators with brute-force results on the code paths for large and skewed inputs."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from hirescope.operators import (
    graphs,
    itemsets,
    keyed,
    minhash,
    ordered,
    similarity,
    skew,
)
from hirescope.operators.candidates import BUCKET, CandidatePairs
from hirescope.operators.phrases import find_phrases
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def facts(spark):
    """Return 12,000 skewed rows: a third have key 0 and a sixth have a null key."""
    return spark.range(0, 12_000, 1, 8).selectExpr(
        "id",
        "int(case when id % 3 = 0 then 0 when id % 6 != 1 then id % 50 end) as key",
    )


def largest_task_share(df):
    partition_ids_df = df.select(F.spark_partition_id().alias("task"))
    sizes = [size for _, size in partition_ids_df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def jaccard(a, b):
    return len(set(a) & set(b)) / max(len(set(a) | set(b)), 1)


def shortest_distances(start, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        unvisited = neighbours[node] - distances.keys()
        distances |= dict.fromkeys(unvisited, distances[node] + 1)
        queue += unvisited
    return distances


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, facts, how):
    dimension_df = spark.range(30).selectExpr("id as key", "id * 2 as value")
    assert len(skew.hot_keys(facts, ["key"])) == 2
    result = skew.lookup_join(facts, dimension_df, ["key"], how)
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        facts.join(dimension_df, "key", how), *result.columns
    )


def test_null_safe_lookup_join_matches_null_keys(spark, facts):
    dimension_df = spark.createDataFrame([(None,)], "key int")
    assert (
        skew.lookup_join(
            facts, dimension_df, ["key"], "left_semi", null_safe=True
        ).count()
        == 2000
    )


def test_lookup_join_distributes_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 8).selectExpr("id div 8000 as key")
    assert (
        largest_task_share(
            skew.lookup_join(duplicates_df, spark.range(3).toDF("key"), ["key"])
        )
        < 0.5
    )


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark):
    left_df = spark.range(400).selectExpr("id as a", "greatest(id, 300) as key")
    right_df = spark.range(100, 350).selectExpr(
        "id as b", "int(greatest(id, 300)) as key"
    )
    result = skew.tiled_join(left_df, right_df, ["key"], rows_per_tile=25)
    assert collect_sorted_tuples(result, "a", "b") == collect_sorted_tuples(
        left_df.join(right_df, "key"), "a", "b"
    )
    assert largest_task_share(result) < 0.3


def test_upsert_replaces_whole_rows_and_preserves_unmatched_duplicates(spark):
    schema = "key string, value string"
    existing = [
        ("a", "old"),
        ("a", "older"),
        ("A", "kept"),
        ("A", "kept"),
        (None, "old"),
    ]
    updates = [("a", None), (None, "new"), ("b", "new")]
    input_dfs = (spark.createDataFrame(rows, schema) for rows in (existing, updates))
    result = keyed.upsert(*input_dfs, ["key"])
    assert Counter(collect_sorted_tuples(result)) == Counter(existing[2:4] + updates)


def test_sparse_upsert_prunes_most_rows_with_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(keyed, "_MIN_FILTERED_BYTES", 0)
    existing_df = spark.range(20_000).selectExpr(
        "nullif(id, 0) as key", "'old' as value"
    )
    updates_df = spark.range(0, 30_000, 100).selectExpr(
        "int(nullif(id, 0)) as key", "'new' as value"
    )
    _, candidates_df = keyed.split_by_bloom_filter(
        existing_df, updates_df.select("key")
    )
    assert 200 <= candidates_df.count() < 210
    merged_df = keyed.upsert(existing_df, updates_df, ["key"])
    assert collect_sorted_tuples(merged_df.groupBy("value").count()) == [
        ("new", 300),
        ("old", 19_800),
    ]


def test_windows_span_range_partitions_of_hot_key(facts):
    keys, order_by = ["key"], ["id"]
    partitioned_df = ordered.partition_by_range_if_skewed(
        facts.dropna(), keys, order_by
    )
    result = ordered.with_previous_row(partitioned_df, keys, order_by, ["id"], "before")
    result = ordered.with_running_total(result, keys, order_by, F.col("id"), "total")
    expected = []
    for key, rows in groupby(
        collect_sorted_tuples(facts.dropna(), "key", "id"), lambda row: row[0]
    ):
        ids = [row[1] for row in rows]
        expected += [(key, *row) for row in zip(ids, [None, *ids], accumulate(ids))]
    assert collect_sorted_tuples(result, "key", "id", "before.id", "total") == expected
    assert partitioned_df.filter("key = 0").select("_range").distinct().count() > 1


@pytest.mark.parametrize("threshold", [0.5, 0.6])
def test_jaccard_join_finds_every_pair_once(spark, rng, threshold):
    left, right = (
        [
            (n, rng.choice("xy"), rng.sample("abcdefghijkl", rng.randint(0, 7)))
            for n in range(120)
        ]
        for _ in range(2)
    )
    schema = "n int, block string, words array<string>"
    input_dfs = (spark.createDataFrame(rows, schema) for rows in (left, right))
    result = similarity.jaccard_join(*input_dfs, "words", threshold, ["block"]).pairs()
    pairs = (
        (a[0], b[0], jaccard(a[2], b[2])) for a in left for b in right if a[1] == b[1]
    )
    expected = [pair for pair in pairs if pair[2] >= threshold]
    assert collect_sorted_tuples(result, "left.n", "right.n", "similarity") == expected


def test_edit_distance_join_finds_every_pair_once(spark, rng):
    texts = sorted(
        {"".join(rng.choices("aab#", k=rng.randint(0, 13))) for _ in range(200)}
    )
    names_df = spark.createDataFrame([(text,) for text in texts], "name string")
    result = similarity.edit_distance_join(names_df, names_df, "name", 2).pairs()
    pairs = ((a, b, edit_distance(a, b)) for a in texts for b in texts)
    expected = [pair for pair in pairs if pair[2] <= 2]
    assert (
        collect_sorted_tuples(result, "left.name", "right.name", "distance") == expected
    )


def test_minhash_has_high_recall_at_threshold(spark, rng):
    hash_sets = {}
    for group_id in range(300):
        hashes = [rng.getrandbits(63) for _ in range(60)]
        variants = {
            "a": hashes[:45],
            "b": hashes[5:50],
            "c": hashes[15:],
            "d": hashes[:14:-1],
        }
        hash_sets |= {
            f"{group_id}{name}": variant for name, variant in variants.items()
        }
    df = spark.createDataFrame(
        list(hash_sets.items()), "name string, hashes array<bigint>"
    )
    banded_df = minhash.add_minhash_bands(df, "hashes", 0.8)
    hashes_by_id = dict(collect_sorted_tuples(banded_df, "number", "hashes"))
    pairs_df = minhash.find_similar_minhash_pairs(banded_df, "hashes", 0.8).pairs()
    matches = collect_sorted_tuples(
        pairs_df, "left.number", "right.number", "similarity"
    )
    assert all(
        a < b and score == jaccard(hashes_by_id[a], hashes_by_id[b])
        for a, b, score in matches
    )
    score_counts = Counter(score for _, _, score in matches)
    assert score_counts.keys() == {0.8, 1.0}
    assert score_counts[1.0] == 300 >= score_counts[0.8] >= 294


def test_connected_components_across_partitions(spark, rng):
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(150)]
    edges += [("hub", f"leaf{n}") for n in range(100)] + [("loop", "loop")]
    edges += [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(80)]
    names = sorted({name for edge in edges for name in edge} | {"alone"})
    nodes_df = spark.createDataFrame([(name,) for name in names], "name string")
    edges_df = spark.createDataFrame(edges, "a string, b string").repartition(8)
    labelled_df = graphs.with_component(
        nodes_df, "name", graphs.find_components(edges_df)
    )
    result = collect_sorted_tuples(labelled_df, "component", "name")
    components = [
        tuple(name for _, name in rows)
        for _, rows in groupby(result, lambda row: row[0])
    ]
    assert sorted(components) == sorted(
        {tuple(sorted(shortest_distances(name, edges))) for name in names}
    )


def test_groups_near_duplicates_without_comparing_all_pairs(spark):
    values = {str(n): 0 for n in range(3000)} | {
        "near": 1,
        "further": 2,
        "x": 7,
        "y": 8,
        "z": 20,
    }
    df = spark.createDataFrame(list(values.items()), "name string, value int")
    comparison_counts = []

    def verify_pairs(pairs_df):
        comparison_counts.append(pairs_df.count())
        return pairs_df.filter("abs(left.value - right.value) <= 1")

    input_dfs = (
        df.select(F.struct("*").alias(side), F.lit(0).cast("long").alias(BUCKET))
        for side in ("left", "right")
    )
    groups = dict(CandidatePairs(*input_dfs, verify_pairs).groups("name").collect())
    assert Counter(groups.values()) == {groups["further"]: 3002, groups["x"]: 2}
    assert sum(comparison_counts) < 40 * len(values)


def test_nearest_targets_across_partitions(spark, rng):
    edges = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(70)] + [
        ("x", "y")
    ]
    targets = ["n1", "n2", "n3", "alone"]
    result = graphs.nearest_targets(
        spark.createDataFrame(edges, "a string, b string"),
        spark.createDataFrame([(target,) for target in targets], "node string"),
    )
    paths = sorted(
        (*path, target)
        for target in targets
        for path in shortest_distances(target, edges).items()
    )
    assert collect_sorted_tuples(result) == [
        next(rows) for _, rows in groupby(paths, lambda path: path[0])
    ]


@pytest.fixture
def baskets(rng):
    """Return 80 small random baskets and two that contain nearly every item."""
    small_baskets = [
        set(rng.sample("abcdefghij", rng.randint(1, 7))) for _ in range(80)
    ]
    return small_baskets + [set("abcdefghi") | {f"rare{n}" for n in range(3000)}] * 2


def make_basket_items_df(spark, baskets):
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return spark.createDataFrame(rows, "basket string, item string")


def support(items, baskets):
    return sum(basket.issuperset(items) for basket in baskets)


def test_frequent_pairs_match_brute_force(spark, baskets):
    pairs = (
        (a, b, *(support(items, baskets) for items in ([a, b], [a], [b])))
        for a, b in combinations("abcdefghij", 2)
    )
    result = itemsets.find_frequent_pairs(make_basket_items_df(spark, baskets), 15)
    assert collect_sorted_tuples(result) == [pair for pair in pairs if pair[2] >= 15]


def test_frequent_itemsets_match_brute_force(spark, baskets):
    candidates = (
        list(items) for size in (2, 3, 4) for items in combinations("abcdefghij", size)
    )
    expected = [
        (items, count)
        for items in candidates
        if (count := support(items, baskets)) >= 6
    ]
    assert collect_sorted_tuples(
        itemsets.find_frequent_itemsets(make_basket_items_df(spark, baskets), 6, 4)
    ) == sorted(expected)


def test_lossy_counts_stay_within_error_bound(spark, rng):
    rows = [
        sorted({str(int(rng.paretovariate(0.5))) for _ in range(5)})
        for _ in range(4000)
    ]
    df = spark.createDataFrame([(row,) for row in [*rows, None]], "words array<string>")
    approx_counts = Counter(
        dict(itemsets.approx_element_counts(df, "words", 0.01).collect())
    )
    exact_counts = Counter(word for row in rows for word in row)
    assert all(
        0 <= count - approx_counts[word] <= 40 for word, count in exact_counts.items()
    )
    assert len(approx_counts) < len(exact_counts) / 4


def test_phrases_match_whole_consecutive_words(spark):
    texts = [(1, "a b c a b".split()), (2, ["ab", "c"]), (3, []), (4, None)]
    phrases = [("a b",), ("a b c",), ("b c",), ("b c d",), ("a c",), ("",)]
    result = find_phrases(
        spark.createDataFrame(texts, "text int, words array<string>"),
        spark.createDataFrame(phrases, "phrase string"),
    )
    assert collect_sorted_tuples(result) == [
        (1, "a b"),
        (1, "a b"),
        (1, "a b c"),
        (1, "b c"),
    ]
