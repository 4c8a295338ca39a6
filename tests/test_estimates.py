"""Test that approximate queries stay within their documented error bounds on the sample tables."""

from bisect import bisect_left, bisect_right

import pytest

from hirescope.plans import descriptions, employers, salaries, skill_mentions
from hirescope.statements import load_statement
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def near_duplicates(spark, sample_dir):
    rows = descriptions.near_duplicate_offers(spark, sample_dir).collect()
    assert len({row[:4] for row in rows}) == len(rows)
    return set(map(tuple, rows))


def test_near_duplicates_have_no_false_positives_and_high_recall(duck, near_duplicates):
    exact_pairs = {
        tuple(row.values()) for row in duck(load_statement("near_duplicate_offers"))
    }
    false_negatives = exact_pairs - near_duplicates
    assert near_duplicates <= exact_pairs
    assert len(false_negatives) <= max(2, 0.05 * len(exact_pairs))
    assert all(similarity < 1 for *_, similarity in false_negatives)


def test_families_are_connected_components_of_near_duplicates(
    spark, sample_dir, near_duplicates
):
    components = {}
    for pair in near_duplicates:
        merged = components.get(pair[0:2], {pair[0:2]}) | components.get(
            pair[2:4], {pair[2:4]}
        )
        components |= dict.fromkeys(merged, merged)
    expected = [
        (*offer, *min(component), len(component))
        for offer, component in components.items()
    ]
    assert collect_sorted_tuples(
        descriptions.description_families(spark, sample_dir)
    ) == sorted(expected)


def test_distinct_employer_counts_within_tolerance(spark, sample_dir, duck):
    exact_by_month = {
        row["mois"]: row for row in duck(load_statement("approx_distinct_employers"))
    }
    estimates = employers.approx_distinct_employers(spark, sample_dir).collect()
    assert sorted(row.mois for row in estimates) == sorted(exact_by_month)
    for row in estimates:
        assert row.n_offres == exact_by_month[row.mois]["n_offres"]
        for column in ("n_employers", "n_employers_to_date"):
            assert row[column] == pytest.approx(
                exact_by_month[row.mois][column], rel=0.05, abs=2
            )


def test_salary_quantiles_within_rank_error(spark, sample_dir, duck):
    groups = duck(
        "SELECT qualification_libelle, type_contrat, list(salaire_min ORDER BY salaire_min)"
        f" FROM board_offres JOIN ({load_statement('salary_annual')}) USING (id)"
        " WHERE salaire_min IS NOT NULL GROUP BY ALL"
    )
    salaries_by_group = {
        tuple(group_key): values for *group_key, values in map(dict.values, groups)
    }
    for row in salaries.approx_salary_quantiles(spark, sample_dir).collect():
        values = salaries_by_group.pop(row[:2])
        assert row.n_offres == len(values)
        assert row.p10 <= row.p50 <= row.p90
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            rank_errors = (abs(rank - quantile * len(values)) for rank in ranks)
            assert min(rank_errors) <= 0.01 * len(values) + 1
    assert not salaries_by_group


def test_frequent_phrase_counts_within_tolerance(spark, sample_dir, duck):
    exact_counts = dict(
        map(dict.values, duck(load_statement("unlisted_phrase_counts")))
    )
    threshold = max(
        3, 0.005 * len(duck("SELECT id FROM offres WHERE offres_manque_candidats"))
    )
    estimates = dict(
        skill_mentions.frequent_unlisted_phrases(spark, sample_dir).collect()
    )
    assert {
        phrase for phrase, count in exact_counts.items() if count >= threshold
    } <= estimates.keys()
    for phrase, estimate in estimates.items():
        assert exact_counts[phrase] >= 0.8 * threshold
        assert abs(exact_counts[phrase] - estimate) <= 0.2 * threshold
