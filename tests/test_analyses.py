"""Edge-case tests for the analysis rules, using small inputs."""

from datetime import date, datetime, timedelta

import pytest

from hirescope.plans import (
    board_charts,
    descriptions,
    duplicates,
    employers,
    lifecycle,
    salaries,
    tension,
)
from hirescope.plans.copies import _with_rare_words, board_copies
from hirescope.plans.fusion import merge_offers
from hirescope.plans.unified import union_offer_sources
from tests.support import table, collect_sorted_tuples


def day(offset):
    return date(2026, 1, 1) + timedelta(offset)


def offer(
    offer_id, titre="Soudeur", published=0, employer="Forges du Nord", departement="59"
):
    return {
        "id": offer_id,
        "titre": titre,
        "nom_acheteur": employer,
        "code_departement": departement,
        "date_publication": None if published is None else day(published),
    }


def make_unified_offers(spark, api_rows, board_rows=()):
    return union_offer_sources(
        table(spark, "offres", *api_rows), table(spark, "board_offres", *board_rows)
    )


def make_establishments_df(spark, *rows):
    columns = ("siret", "denomination", "code_departement", "code_naf")
    records = (dict(zip(columns, row), siren=row[0][0]) for row in rows)
    return table(spark, "etablissements", *records)


def make_employment_rates_df(spark, *rows):
    columns = ("code_departement", "annee", "taux_acces_emploi")
    defaults = {"code_rome": "H2101", "duree_mois": 6}
    return table(
        spark,
        "raw_stat_acces_emploi",
        *(defaults | dict(zip(columns, row)) for row in rows),
    )


def test_parses_and_annualizes_salaries(spark):
    cases = {
        "De 28 000 € à 34 000 € brut par an": ("year", 28000, 34000),
        "Sur 13 mois : 30000 €": ("year", 30000, 30000),
        "38 - 32,5 K€, prime 500": ("year", 32500, 38000),
        "2 100 € brut MENSUEL": ("month", 25200, 25200),
        "12.50 € de l'heure, payé au mois": ("hour", 22750, 22750),
        "1 2345": ("year", 1, 2345),
        "À convenir, par mois": (None, None, None),
        None: (None, None, None),
    }
    offers_df = table(
        spark, "board_offres", *({"salaire_libelle": text} for text in cases)
    )
    salary_rows = salaries.with_yearly_pay(
        offers_df.select("salaire_libelle")
    ).collect()
    assert {row[0]: row[1:] for row in salary_rows} == cases


@pytest.mark.parametrize(
    ("figures", "bins"),
    [
        ([7, 7], {1: 2}),
        ([0, 9, 10, 99, 100], {1: 2, 2: 1, 10: 2}),
        ([0, 2**63 - 1], {1: 1, 10: 1}),
    ],
)
def test_salary_bins(spark, figures, bins):
    offers_df = table(
        spark, "board_offres", *({"salaire_libelle": f"{n} €"} for n in figures)
    )
    assert (
        dict(
            collect_sorted_tuples(
                board_charts.salary_bins(offers_df), "bin", "nb_offres"
            )
        )
        == bins
    )


def test_board_copies_selects_best_api_match(spark):
    api_rows = [
        offer("too late", "a b c", 15),
        offer("less alike", "a b c d e", 0),
        offer("too unlike", "a b c d e g", 0),
        offer("best", "C, B, Â (H/F)", -14, "FORGES DU NORD!"),
        offer("best too", "a b c", 14),
        offer("elsewhere", "a b c", departement="62"),
        offer("wordless", "H/F"),
    ]
    board_rows = [offer("1", "a b c"), offer("2", "F/H"), offer("3", "a b c", None)]
    copies_df = board_copies(make_unified_offers(spark, api_rows, board_rows))
    assert collect_sorted_tuples(copies_df) == [("1", "best", 1.0, 14, 3)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_extracts_rare_title_words_only_for_large_employers(
    spark, configure, monkeypatch, broadcast_limit
):
    def spy_with_rare_words(df):
        captured_groups.extend(
            collect_sorted_tuples(df.groupBy("employer", "code_departement").count())
        )
        return _with_rare_words(df)

    captured_groups = []
    monkeypatch.setattr("hirescope.plans.copies._with_rare_words", spy_with_rare_words)
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    api_rows = [
        *(offer(f"forge {n:02}") for n in range(49)),
        *(offer(f"agency {n:02}", employer="Agence") for n in range(50)),
        offer("branch", employer="Agence", departement="62"),
    ]
    board_rows = [
        offer("1"),
        offer("2", employer="Agence"),
        offer("3", "Soudeur", 3, "Agence", "62"),
    ]
    assert collect_sorted_tuples(
        board_copies(make_unified_offers(spark, api_rows, board_rows))
    ) == [
        ("1", "forge 00", 1.0, 0, 49),
        ("2", "agency 00", 1.0, 0, 50),
        ("3", "branch", 1.0, 3, 1),
    ]
    assert captured_groups == [("agence", "59", 51)]


def test_board_copies_ignores_offers_with_missing_fields(spark):
    offers = [
        offer("whole"),
        offer("no title", None),
        offer("empty title", ""),
        offer("no date", published=None),
        offer("no employer", employer=None),
        offer("empty employer", employer=""),
        offer("no place", departement=None),
    ]
    copies_df = board_copies(make_unified_offers(spark, offers, offers))
    assert collect_sorted_tuples(copies_df) == [("whole", "whole", 1.0, 0, 1)]


@pytest.mark.parametrize(
    ("api_ids", "board_ids", "expected"),
    [
        (["a", "a"], ["1"], [("1", "a", 4)]),
        (["a"], ["1", "1"], [("1", "a", 2), ("1", "a", 2)]),
        (["a", None], ["1"], [("1", "a", 1)]),
    ],
)
def test_board_copies_handles_duplicate_and_null_ids(
    spark, api_ids, board_ids, expected
):
    copies_df = board_copies(
        make_unified_offers(spark, map(offer, api_ids), map(offer, board_ids))
    )
    assert (
        collect_sorted_tuples(copies_df, "board_id", "api_id", "n_matches") == expected
    )


def test_board_copies_scales_to_a_billion_matches(spark):
    numbered_offers = [offer(str(n), f"Soudeur TIG inox {n}") for n in range(32_000)]
    copies_df = board_copies(
        make_unified_offers(spark, numbered_offers, numbered_offers)
    )
    matches_df = copies_df.selectExpr(
        "board_id = api_id as is_own", "similarity", "n_matches"
    )
    assert collect_sorted_tuples(matches_df.groupBy(matches_df.columns).count()) == [
        (True, 1.0, 32_000, 32_000)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_vacancy_clustering_is_transitive_across_many_duplicates(spark):
    copies = [offer(f"copy {n}") for n in range(3000)]
    chain = [offer(f"{n:02}", published=14 * n) for n in range(30)]
    singletons = [
        offer("00", published=None),
        offer("01", published=None),
        offer("02", published=-15),
    ]
    clusters_df = duplicates.cluster_vacancies(
        make_unified_offers(spark, copies + singletons, chain)
    )
    sizes_df = clusters_df.groupBy("cluster_id", "cluster_size").count()
    assert collect_sorted_tuples(sizes_df) == [
        ("00", 1, 1),
        ("01", 1, 1),
        ("02", 1, 1),
        ("copy 0", 3030, 3030),
    ]


def test_thousands_of_near_duplicates_form_one_vacancy_and_one_family(spark):
    template = " ".join(f"mot{n}" for n in range(40))
    near_duplicates = [
        offer(str(n), f"Soudeur TIG inox {n}", n % 40)
        | {"description": f"{template} {n}"}
        for n in range(6000)
    ]
    offers_df = make_unified_offers(
        spark, [*near_duplicates, offer("other", "Soudeur alu")]
    )
    clusters_df = (
        duplicates.cluster_vacancies(offers_df)
        .groupBy("cluster_id", "cluster_size")
        .count()
    )
    assert collect_sorted_tuples(clusters_df) == [("0", 6000, 6000), ("other", 1, 1)]
    families_df = (
        descriptions.cluster_near_duplicates(offers_df).groupBy("family_id").count()
    )
    assert collect_sorted_tuples(families_df) == [("0", 6000)]


def test_long_gap_ends_repost_series(spark):
    day_offsets = {"b": 0, "a": 0, "c": 60, "d": 121, "e": 182, "f": 183, "g": None}
    offers_df = table(
        spark,
        "offres",
        *(
            offer(offer_id, published=offset)
            for offer_id, offset in day_offsets.items()
        ),
    )
    series = collect_sorted_tuples(
        duplicates.find_repost_series(offers_df), "first_id", "last_id", "n_offres"
    )
    assert series == [("a", "c", 3), ("e", "f", 2)]


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_pairs_in_large_group_of_identical_descriptions(spark):
    text = " ".join(f"mot{n}" for n in range(40))
    copies = [{"id": str(n), "description": text} for n in range(1500)]
    short_offers = [{"id": offer_id, "description": text[:100]} for offer_id in "ab"]
    offers_df = make_unified_offers(
        spark, copies + short_offers, [{"id": "0", "description": f"<p>{text}</p>fin"}]
    )
    pair_counts_df = (
        descriptions.find_near_duplicate_pairs(offers_df)
        .groupBy("source_b", "similarity")
        .count()
    )
    expected = [
        ("france_travail", 1.0, 1500 * 1499 // 2),
        ("lindustrie_recrute", 38 / 39, 1500),
    ]
    assert collect_sorted_tuples(pair_counts_df) == expected


def test_ambiguous_company_names_resolve_by_departement_or_stay_unmatched(spark):
    establishments_df = make_establishments_df(
        spark,
        ("11", "FORGES DU NORD SA", "59", None),
        ("13", "FORGES DU NORD", "59", "2550B"),
        ("12", "Forges du Nord", "59", "2550A"),
        ("21", "FORGES DU NORD", None, "2410Z"),
        ("31", "SARL", "59", "2410Z"),
    )
    offers = [offer("a"), offer("b", departement=None), offer("c", employer="SARL")]
    matched_df = employers.with_company(
        table(spark, "offres", *offers), establishments_df
    )
    assert collect_sorted_tuples(
        matched_df, "id", "n_sirens", "siren", "company_naf"
    ) == [
        ("a", 1, "1", "2550A"),
        ("b", 2, None, None),
        ("c", 0, None, None),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_company_matching_handles_duplicate_and_incomplete_rows(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    establishments_df = make_establishments_df(
        spark,
        *[("11", "Forges du Nord", "59", "2550A")] * 2,
        ("21", "Forges du Nord", "", None),
        ("31", "Fonderie", None, "2451Z"),
        ("32", "Fonderie", "01", "2452Z"),
        ("41", None, "59", "2410Z"),
    ).union(
        table(
            spark,
            "etablissements",
            {"denomination": "Fonderie", "code_departement": "62"},
        )
    )
    offers = [
        *[offer("a")] * 2,
        offer("b", departement=""),
        offer("c", departement="62"),
        offer("d", employer="Fonderie", departement=None),
        offer("e", employer="Fonderie", departement="62"),
        offer(None, employer=None),
    ]
    matched_df = employers.with_company(
        table(spark, "offres", *offers), establishments_df
    )
    assert collect_sorted_tuples(
        matched_df, "id", "n_sirens", "siren", "company_naf"
    ) == [
        (None, 0, None, None),
        *[("a", 1, "1", "2550A")] * 2,
        ("b", 1, "2", None),
        ("c", 2, None, None),
        ("d", 1, "3", "2451Z"),
        ("e", 0, None, None),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merge_offers_handles_duplicate_and_null_ids(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    api_rows = [
        *[offer("a") | {"code_rome": "H1"}] * 2,
        offer("b", None, employer=None),
        offer(None),
    ]
    offers_df = make_unified_offers(
        spark, api_rows, map(offer, ["a", "b", "c", "c", None])
    )
    copies_df = spark.sql("SELECT 'b' AS board_id, 'a' AS api_id")
    job_names_df = spark.sql(
        "SELECT explode(array('b', 'c', 'c', NULL)) AS id, struct('H2' AS code_rome) AS job_name"
    )
    merged_df = merge_offers(
        offers_df,
        copies_df,
        job_names_df,
        make_establishments_df(spark, ("11", "Forges du Nord", "59", "2550A")),
    )
    assert collect_sorted_tuples(
        merged_df, "id", "code_rome", "siren", "n_board_copies"
    ) == [
        *[(None, None, "1", 0)] * 2,
        ("a", None, "1", 0),
        *[("a", "H1", "1", 1)] * 2,
        ("b", None, None, 0),
        *[("c", "H2", "1", 0)] * 4,
    ]


def test_hiring_rates_handle_duplicate_and_incomplete_rows(spark):
    columns = ("siret", "siren", "code_naf")
    establishment_rows = [
        *[("11", "1", "25")] * 2,
        ("12", "1", "24"),
        ("21", None, "24"),
        (None, "3", "24"),
    ]
    defaults = {"code_departement": "59", "actif": True}
    establishments_df = table(
        spark,
        "etablissements",
        *(defaults | dict(zip(columns, row)) for row in establishment_rows),
    )
    offer_rows = [
        *[("1", "59")] * 2,
        ("1", None),
        (None, "59"),
        ("3", "59"),
        ("4", "59"),
    ]
    offers_df = spark.createDataFrame(
        offer_rows, "siren string, code_departement string"
    )
    hard_to_fill_df = offers_df.selectExpr("*", "true AS offres_manque_candidats")
    assert collect_sorted_tuples(
        employers.compute_hiring_rates(hard_to_fill_df, establishments_df)
    ) == [
        ("59", "24", 3, 3, 0, 0, 0, 0.0),
        ("59", "25", 2, 1, 2, 1, 1, 1.0),
    ]


def test_suggests_closest_company_by_edit_distance(spark):
    establishments_df = make_establishments_df(
        spark,
        ("1", "FORGES", "59"),
        ("3", "FONDERIE A", "59"),
        ("2", "FONDERIE B", "59"),
    )
    names = ["Forges x", "Forges xy", "Forgesx", "Fonderie C", "Fonderie A"]
    offers_df = table(spark, "offres", *(offer(name, employer=name) for name in names))
    suggestions_df = employers.suggest_companies(offers_df, establishments_df)
    actual = collect_sorted_tuples(suggestions_df, "name_key", "siren", "distance")
    assert actual == [
        ("fonderie c", "2", 1),
        ("forges x", "1", 2),
        ("forges xy", None, None),
    ]


def test_tension_index_increases_with_volume_and_rate(spark):
    markets = {
        "a": (1, -5.0),
        "b": (2, 30.0),
        "c": (2, 60.0),
        "d": (50, 150.0),
        "e": (51, 151.0),
    }
    departement_codes = [
        code for code, (volume, _) in markets.items() for _ in range(volume)
    ] + ["f"]
    records = (
        {"code_rome": "H2101", "code_departement": code} for code in departement_codes
    )
    offers_df = table(spark, "offres", *records)
    rates_df = make_employment_rates_df(
        spark, *((code, 2025, rate) for code, (_, rate) in markets.items())
    )
    tension_df = tension.compute_market_tension(offers_df, rates_df)
    *indices, index_without_rate = (
        row[1]
        for row in collect_sorted_tuples(
            tension_df, "code_departement", "tension_index"
        )
    )
    assert [0, *indices, 100] == sorted({0, *indices, 100})
    assert index_without_rate is None


def test_access_rate_uses_only_years_before_publication(spark):
    rates_df = make_employment_rates_df(
        spark,
        ("59", 2022, 10.0),
        ("59", 2026, 99.0),
        ("62", 2025, 30.0),
        ("80", 2025, 50.0),
    )
    offers = [offer("a"), offer("b", departement=None)]
    offers += [offer("c", published=-1200), offer("d", published=None)]
    offers_df = table(
        spark, "offres", *(row | {"code_rome": "H2101"} for row in offers)
    )
    enriched_df = tension.with_prior_access_rate(offers_df, rates_df)
    assert collect_sorted_tuples(enriched_df, "id", "level", "annee", "taux") == [
        ("a", "dept", 2022, 10.0),
        ("b", "national", 2025, 40.0),
        ("c", "none", None, None),
        ("d", "none", None, None),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_version_history_handles_skewed_offer_id(spark):
    def timestamp_at(minute):
        return datetime(2026, 4, 1) + timedelta(minutes=minute)

    def make_delivery(minute):
        flag = {"offres_manque_candidats": [None, True][minute // 700 % 2]}
        return {"seq": -minute, "id": "hot", "fetched_at": timestamp_at(minute)} | flag

    other_delivery = {"seq": 1, "id": "other", "fetched_at": timestamp_at(0)}
    deliveries_df = table(
        spark,
        "offer_deliveries",
        *map(make_delivery, range(2800)),
        other_delivery,
        other_delivery,
    )
    columns = (
        "id",
        "version",
        "offres_manque_candidats",
        "valid_from",
        "valid_to",
        "n_sightings",
    )
    assert collect_sorted_tuples(
        lifecycle.build_version_history(deliveries_df), *columns
    ) == [
        ("hot", 1, None, timestamp_at(0), timestamp_at(700), 700),
        ("hot", 2, True, timestamp_at(700), timestamp_at(1400), 700),
        ("hot", 3, None, timestamp_at(1400), timestamp_at(2100), 700),
        ("hot", 4, True, timestamp_at(2100), None, 700),
        ("other", 1, None, timestamp_at(0), None, 1),
    ]


def test_daily_counts_skip_days_without_open_offers(spark):
    deliveries = [("a", 0), ("a", 2), ("b", 2), ("c", 5)]
    rows = (
        {"seq": seq, "id": offer_id, "fetched_at": datetime(2026, 1, 1 + offset, 23)}
        for seq, (offer_id, offset) in enumerate(deliveries)
    )
    daily_counts_df = lifecycle.count_daily_open_offers(
        table(spark, "offer_deliveries", *rows)
    ).drop("code_departement")
    expected = [
        (day(0), 1, 1, 0),
        (day(1), 1, 0, 0),
        (day(2), 2, 1, 2),
        (day(5), 1, 1, 1),
    ]
    assert collect_sorted_tuples(daily_counts_df) == expected
