"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from hirescope.jobs.marts import offer_history
from hirescope.jobs.offers import offer_upsert
from hirescope.operators import ordered, skew
from hirescope.plans import api_offers, api_pages, board_pages, models, salaries
from hirescope.plans.copies import _match_pairwise
from hirescope.plans.employers import employer_siren_match
from hirescope.plans.fusion import merge_offers
from hirescope.plans.postings import with_match_features
from hirescope.plans.skill_demand import skill_shortage
from hirescope.plans.skill_mentions import extract_dictionary_links
from hirescope.plans.tension import offer_access_rate
from hirescope.plans.unified import all_offers
from hirescope.sources.tables import read_table
from tests.support import land_rows


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_shuffled_columns(plan):
    return " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan))


def test_tension_mart_prunes_columns_and_avoids_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(models.offres_tension(spark, sample_dir))
    assert not re.search("Exchange|description|raw_data", plan)


def test_sector_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(api_offers.manufacturing_scope(spark, sample_dir))
    assert "PushedFilters: [In(secteur_activite" in plan


@pytest.mark.parametrize("query", [api_offers.offer_flatten, salaries.salary_annual])
def test_parsing_uses_no_python_udfs(spark, sample_dir, plan_of, query):
    assert not re.search("Python|InArrow|InPandas", plan_of(query(spark, sample_dir)))


@pytest.mark.usefixtures("as_if_large")
def test_sector_read_status_does_not_shuffle_response_bodies(
    spark, sample_dir, plan_of
):
    plan = plan_of(api_pages.sector_read_status(spark, sample_dir))
    assert "n_elements" in get_shuffled_columns(plan)
    assert not re.search("body|payloads", get_shuffled_columns(plan))


@pytest.mark.usefixtures("as_if_large")
def test_payloads_are_shuffled_once(spark, sample_dir, plan_of):
    plan = plan_of(api_offers.offer_flatten(spark, sample_dir))
    assert len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        employer_siren_match,
        offer_access_rate,
        skill_shortage,
        offer_history,
        offer_upsert,
    ],
)
def test_hot_key_detection_inputs_have_no_shuffle_or_join(
    spark, sample_dir, plan_of, monkeypatch, query
):
    input_plans = []
    for module in (skew, ordered):
        monkeypatch.setattr(
            module, "hot_keys", lambda df, _: input_plans.append(plan_of(df))
        )
    query(spark, sample_dir)
    assert not re.search("Exchange|Join", " ".join(input_plans))
    assert bool(input_plans) == (query is not offer_upsert)


@pytest.mark.usefixtures("as_if_large")
def test_employer_match_uses_one_hot_key_scan_and_one_join(
    spark, sample_dir, plan_of, monkeypatch
):
    hot_key_calls = []
    monkeypatch.setattr(skew, "hot_keys", lambda _, keys: hot_key_calls.append(keys))
    plan = plan_of(employer_siren_match(spark, sample_dir))
    assert hot_key_calls == [["name_key"]]
    assert plan.count("etablissements.parquet") == plan.count(") SortMergeJoin") == 1


@pytest.mark.usefixtures("as_if_large")
def test_offers_are_shuffled_without_company_codes(spark, sample_dir, plan_of):
    duplicates_df = spark.range(9).selectExpr(
        "string(id) AS board_id", "string(id) AS api_id"
    )
    job_names_df = duplicates_df.selectExpr(
        "board_id AS id", "struct(api_id AS code_rome) AS job_name"
    )
    establishments_df = read_table(spark, sample_dir, "etablissements")
    plan = plan_of(
        merge_offers(
            all_offers(spark, sample_dir),
            duplicates_df,
            job_names_df,
            establishments_df,
        )
    )
    title_shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*titre.*)", plan)
    assert title_shuffles
    assert not re.search("siren|company_naf", " ".join(title_shuffles))


@pytest.mark.usefixtures("as_if_large")
def test_small_employer_titles_are_shuffled_as_strings(spark, sample_dir, plan_of):
    plan = plan_of(_match_pairwise(with_match_features(all_offers(spark, sample_dir))))
    assert len(re.findall(r"array_join\(words", plan)) == 2
    assert "words" not in get_shuffled_columns(plan)


def test_pages_are_parsed_once_and_pruned_before_shuffle(spark, tmp_path, plan_of):
    plan = plan_of(
        board_pages.page_outcome(
            spark, land_rows(tmp_path, "board_pages", {"fetch_id": 1})
        )
    )
    assert len(re.findall(r"\) MapInArrow", plan)) == 1
    assert "row_number(), 1, Partial" in plan
    assert "page_type" in get_shuffled_columns(plan)
    assert "html" not in get_shuffled_columns(plan)


def test_dictionary_join_respects_broadcast_threshold(
    spark, sample_dir, configure, plan_of
):
    input_dfs = [
        read_table(spark, sample_dir, name)
        for name in ("offres", "competences_referentiel")
    ]
    assert "SortMergeJoin" not in plan_of(extract_dictionary_links(*input_dfs))
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in plan_of(extract_dictionary_links(*input_dfs))
