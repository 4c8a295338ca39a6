"""Test model quality on held-out offers and check that held-out labels never leak into training."""

import os
import statistics
from bisect import bisect_left
from collections import Counter
from datetime import date
from functools import reduce
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame

from hirescope.learning import occupations
from hirescope.learning.features import hash_terms
from hirescope.learning.occupations import predict_occupations, rome_classifier
from hirescope.learning.recogniser import extract_skills_with_model
from hirescope.learning.salaries import estimate_salary, salary_estimate
from hirescope.learning.segments import offer_skill_segments, segment_offers
from hirescope.learning.skill_cues import skill_tagger
from hirescope.learning.tension import score_offers, tension_classifier
from hirescope.operators.reuse import materialize
from hirescope.plans.salaries import with_yearly_pay
from hirescope.plans.skill_demand import load_skill_links
from hirescope.sources.tables import read_table
from tests.support import land_rows, read_last_report, collect_sorted_tuples

OLD, NEW = date(2025, 6, 1), date(2026, 2, 1)


@pytest.fixture(scope="module")
def large_sample():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


def land_offers(data_dir, table_name, *offers):
    return land_rows(
        data_dir,
        table_name,
        *({"id": f"{n:03}"} | offer for n, offer in enumerate(offers)),
    )


def test_occupation_accuracy(spark, large_sample, tmp_path):
    predictions_df = rome_classifier(spark, large_sample, str(tmp_path))
    labeled_df = (
        read_table(spark, large_sample, "offres")
        .filter("code_rome != ''")
        .drop("source")
    )
    held_out = (
        predictions_df.filter("source = 'france_travail'")
        .join(labeled_df, "id")
        .collect()
    )
    accuracy = statistics.mean(row.predicted_rome == row.code_rome for row in held_out)
    assert accuracy >= 0.75
    assert read_last_report(tmp_path, "rome_classifier")["accuracy"] == pytest.approx(
        accuracy
    )
    assert all(0 <= row.confidence <= 1 for row in predictions_df.collect())


def test_tension_auc_and_calibration(spark, large_sample, tmp_path):
    predictions = tension_classifier(spark, large_sample, str(tmp_path)).collect()
    pos_scores, neg_scores = (
        sorted(row.probability for row in predictions if row.actual is label)
        for label in (True, False)
    )
    assert (
        sum(bisect_left(neg_scores, score) for score in pos_scores)
        / (len(pos_scores) * len(neg_scores))
        >= 0.72
    )
    assert statistics.mean(pos_scores + neg_scores) == pytest.approx(
        len(pos_scores) / len(pos_scores + neg_scores), abs=0.05
    )
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_salary_mae_beats_median_baseline(spark, sample_dir, tmp_path):
    offers_df = with_yearly_pay(read_table(spark, sample_dir, "board_offres"))
    train_df = offers_df.filter("date_publication < '2025-11-01'")
    median_salary = train_df.selectExpr("median(salaire_min)").first()[0]
    predictions = salary_estimate(spark, sample_dir, str(tmp_path)).collect()
    held_out = [row for row in predictions if row.stated is not None]
    total_abs_error = sum(abs(row.estimate - row.stated) for row in held_out)
    assert total_abs_error <= 0.7 * sum(
        abs(median_salary - row.stated) for row in held_out
    )
    assert all(row.estimate > 0 for row in predictions)


def test_tagger_f1(spark, large_sample, tmp_path):
    links = load_skill_links(spark, large_sample, "date_publication").collect()
    held_out = {
        link[:2] for link in links if (link.date_publication or NEW) >= date(2026, 1, 1)
    }
    train_counts = Counter(
        link.code_competence for link in links if link[:2] not in held_out
    )
    expected = {
        (offer_id, skill) for offer_id, skill in held_out if train_counts[skill] >= 20
    }
    held_out_ids = {offer_id for offer_id, _ in held_out}
    tags = skill_tagger(spark, large_sample, str(tmp_path)).collect()
    predicted = {tag[:2] for tag in tags if tag.offre_id in held_out_ids}
    assert 2 * len(predicted & expected) / (len(predicted) + len(expected)) >= 0.8
    assert all(
        0 < tag.score_confiance <= 1 and train_counts[tag.code_competence] >= 20
        for tag in tags
    )


def test_segments_are_compact(spark, sample_dir):
    offer_ids, skills = zip(*load_skill_links(spark, sample_dir).collect())
    row_indices, col_indices = (
        np.unique(keys, return_inverse=True)[1] for keys in (offer_ids, skills)
    )
    vectors = np.zeros((row_indices.max() + 1, col_indices.max() + 1))
    vectors[row_indices, col_indices] = np.bincount(row_indices)[row_indices] ** -0.5
    _, n_skills, segments = map(
        np.array, zip(*collect_sorted_tuples(offer_skill_segments(spark, sample_dir)))
    )
    segment_ids, assignments = np.unique(segments, return_inverse=True)
    centroids = [
        vectors[segments == segment_id].mean(axis=0) for segment_id in segment_ids
    ]
    sq_distances = np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_sq_distances = sq_distances[assignments, np.arange(len(vectors))]
    assert (n_skills == np.bincount(row_indices)).all()
    assert set(segment_ids) <= set(range(20))
    assert (assigned_sq_distances <= sq_distances.min(axis=0) + 1e-12).mean() >= 0.9
    assert (
        assigned_sq_distances.sum()
        <= 0.92 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_classifiers_have_no_label_leakage(spark, tmp_path):
    welder = {"titre": "Soudeur", "description": "urgent"}
    turner = {"titre": "Tourneur", "description": "calme"}
    welder_labels = {
        "code_rome": "H2913",
        "offres_manque_candidats": True,
        "date_publication": OLD,
    }
    turner_labels = {
        "code_rome": "H2903",
        "offres_manque_candidats": False,
        "date_publication": OLD,
    }
    held_out = [
        welder
        | {"code_rome": code, "offres_manque_candidats": flag, "date_publication": NEW}
        for code, flag in [("X0001", False), ("X0002", True)] * 20
    ]
    offers = [*held_out, {}, *[welder | welder_labels, turner | turner_labels] * 15]
    data_dir = land_offers(land_rows(tmp_path, "board_offres"), "offres", *offers)
    codes = collect_sorted_tuples(
        rome_classifier(spark, data_dir, data_dir), "id", "predicted_rome"
    )
    scores = collect_sorted_tuples(
        tension_classifier(spark, data_dir, data_dir), "id", "probability"
    )
    assert {code for _, code in codes[:40]} == {"H2913"}
    assert len({score for _, score in scores[:40]}) == 1
    assert codes[40][1] in ("H2913", "H2903")
    assert 0 < scores[40][1] < scores[0][1]


def test_salary_estimates_have_no_label_leakage(spark, tmp_path):
    salaries = [("Chef", "40000"), ("Aide", "20000")] * 100 + [("Aide", "0")]
    train_offers = [
        {"titre": title, "salaire_libelle": text} for title, text in salaries
    ]
    held_out = [
        {"titre": "Chef", "salaire_libelle": text} for text in ("10000", "90000", None)
    ]
    offers = [*held_out, *(offer | {"date_publication": OLD} for offer in train_offers)]
    predictions_df = salary_estimate(
        spark, land_offers(tmp_path, "board_offres", *offers), str(tmp_path)
    )
    assert [row.estimate for row in predictions_df.collect()] == [
        pytest.approx(40000, rel=0.02)
    ] * 3


def test_predicts_rarest_occupation_among_thousands_of_classes(spark, monkeypatch):
    monkeypatch.setattr(occupations, "_BLOCK_WEIGHTS", 4000)
    labeled_df = spark.range(10_201).selectExpr(
        "string(id div 2) code_rome", "array(code_rome) words"
    )
    train_df = labeled_df.select("code_rome", hash_terms("words"))
    offers_df = (
        train_df.filter("code_rome in ('17', '5100')").select("terms").distinct()
    )
    assert collect_sorted_tuples(
        predict_occupations(train_df, offers_df), "predicted_rome"
    ) == [("17",), ("5100",)]


def test_scoring_task_count_scales_with_offer_count(spark, monkeypatch):
    labeled_df = spark.range(2000).selectExpr(
        "id", "string(id % 20) code_rome", "array(code_rome, string(id % 7)) words"
    )
    offers_df = labeled_df.select("id", "code_rome", hash_terms("words"))
    train_df = offers_df.filter("id < 100")
    expected = collect_sorted_tuples(predict_occupations(train_df, offers_df))
    offers_per_task = []

    def spy_materialize(df):
        materialized_df = materialize(df)
        if "score" in materialized_df.columns:
            counts_by_file = (
                materialized_df.groupBy("_metadata.file_name").count().collect()
            )
            offers_per_task.extend(row["count"] for row in counts_by_file)
        return materialized_df

    monkeypatch.setattr(occupations, "materialize", spy_materialize)
    # Size each task for 100 offers, with 3 terms and 20 scores per offer.
    monkeypatch.setattr(occupations, "_TASK_ROWS", 2300)
    assert collect_sorted_tuples(predict_occupations(train_df, offers_df)) == expected
    assert sum(offers_per_task) == 2000 and max(offers_per_task) < 150


def test_rare_terms_affect_predictions_in_large_vocabulary(spark):
    common_df = spark.range(0, 600, 1, 1).selectExpr(
        "transform(sequence(1, 700), at -> string(id % 100 * 700 + at)) as words",
        "double(20000 + id % 4 * 20000) as stated",
        "id % 3 = 0 as actual",
    )
    rare_df = spark.createDataFrame(
        [(["low"], 2e4, False), (["high"], 8e4, True)], common_df.schema
    )
    common_df, rare_df = (
        df.select("*", hash_terms("words")).coalesce(1) for df in (common_df, rare_df)
    )
    # The two rare terms each occur in five training examples; the other 70,000 each occur in six.
    train_df = reduce(DataFrame.union, [common_df, *[rare_df] * 5]).coalesce(1)
    (_, high_estimate), (_, low_estimate) = collect_sorted_tuples(
        estimate_salary(train_df, rare_df), "words", "estimate"
    )
    assert high_estimate > 2 * low_estimate
    (_, pos_score), (_, neg_score) = collect_sorted_tuples(
        score_offers(train_df, rare_df), "words", "probability"
    )
    assert pos_score > neg_score


def test_rare_skills_form_separate_segments_in_large_vocabulary(spark):
    link_exprs = ("string(id % 3) as offre_id", "string(id div 3) as code_competence")
    common_df = spark.range(210_000).selectExpr(*link_exprs)
    rare_df = spark.createDataFrame(
        [("a", "x"), ("b", "x"), ("c", "y")], common_df.schema
    )
    segments = dict(
        collect_sorted_tuples(
            segment_offers(common_df.union(rare_df), 3), "offre_id", "segment"
        )
    )
    assert (
        segments["a"] == segments["b"]
        and len({segments[offer_id] for offer_id in "0ac"}) == 3
    )


def test_tagger_learns_most_predictive_phrase_for_skill(spark, tmp_path):
    phrases = ["Réglage de presse", "Nettoyage de presse", "Réglage de four"]
    descriptions = [(f"Poste {n}. {phrases[n % 3]}, lot {n}.", OLD) for n in range(60)]
    descriptions += [
        ("REGLAGE DE PRESSE", NEW),
        ("Nettoyage de presse", NEW),
        (None, None),
    ]
    offers = (
        {"description": text, "date_publication": published_on}
        for text, published_on in descriptions
    )
    skills = ["setting", "other", "other"] * 19 + [
        "setting",
        "rare",
        "rare",
        "rare",
        "setting",
    ]
    links = (
        {"offre_id": f"{n:03}", "code_competence": skill}
        for n, skill in enumerate(skills)
    )
    data_dir = land_rows(
        land_offers(tmp_path, "offres", *offers), "competences_extraites", *links
    )
    tags_df = skill_tagger(spark, data_dir, data_dir).filter(
        "code_competence != 'other'"
    )
    assert collect_sorted_tuples(tags_df) == [("060", "setting", 1.0)]


def test_custom_model_processes_descriptions_without_truncation(spark, tmp_path):
    def load_model():
        # Test stub for a pretrained model.
        def predict_skills(chunks):
            assert all(len(chunk.split()) <= 200 for chunk in chunks)
            skill_scores = {"Soudage TIG": 0.9, "soudage tig": 0.5, "Pont roulant": 0.7}
            return [
                [entry for entry in skill_scores.items() if entry[0] in chunk]
                for chunk in chunks
            ]

        return predict_skills

    long_sentence = "mot " * 199 + "soudage tig " + "mot " * 500 + "Pont roulant"
    descriptions = [long_sentence, "soudage tig. Soudage TIG", None]
    data_dir = land_offers(
        tmp_path, "offres", *({"description": text} for text in descriptions)
    )
    land_rows(
        data_dir,
        "competences_referentiel",
        {"code_competence": "C1", "libelle": "Soudage (TIG)"},
    )
    assert collect_sorted_tuples(
        extract_skills_with_model(spark, data_dir, load_model, "ner", data_dir)
    ) == [
        ("000", "C1", 0.5, "ner"),
        ("000", "pont roulant", 0.7, "ner"),
        ("001", "C1", 0.9, "ner"),
    ]
