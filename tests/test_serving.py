"""Tests for publishing to the serving layer."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from hirescope.jobs import serving as serving_jobs
from hirescope.plans import serving
from hirescope.schemas import SKILL_LINKS
from hirescope.sources.remote import FolderTarget
from hirescope.storage.direct import UnreachableFolderError, to_arrow_uri
from tests.support import land_rows, read_last_report, table, collect_sorted_tuples


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    offers_df = table(
        spark, "offres", {"id": "a", "titre": ""}, {"id": "b", "source": "x"}
    )
    columns = ("id", "source", "offres_manque_candidats", "broken_rule")
    assert collect_sorted_tuples(
        serving.validate_serving_offers(offers_df), *columns
    ) == [
        ("a", None, None, "source is required"),
        ("b", "x", None, "titre is required"),
    ]
    assert collect_sorted_tuples(
        serving.validate_serving_offers(offers_df.select("id", "titre")), *columns
    ) == [
        ("a", "france_travail", False, None),
        ("b", "france_travail", False, "titre is required"),
    ]


def test_skill_links_are_validated_and_deduplicated_by_priority(spark, tmp_path):
    extracted_at = datetime(2026, 1, 1)
    columns = SKILL_LINKS.names
    links = [
        *[
            ("a", "dated", 0.1, "winner", extracted_at),
            ("a", "dated", 0.9, "undated", None),
        ]
        * 2,
        *[
            ("a", "scored", None, "winner", extracted_at),
            ("a", "scored", 0.9, "lower", extracted_at),
        ],
        *[("a", "named", 0.5, "winner", None), ("a", "named", 0.5, "zed", None)],
        ("A", "x", 1.0, "regex", extracted_at),
        ("a", None, 1.0, "regex", extracted_at),
        ("a", "x", 1.0, None, extracted_at),
    ]
    data_dir = land_rows(tmp_path / "data", "offres", {"id": "a"})
    land_rows(
        data_dir, "competences_extraites", *(dict(zip(columns, link)) for link in links)
    )
    loaded_df = serving_jobs.backend_skill_links_load(spark, data_dir, str(tmp_path))
    expected = [
        ("dated", 0.1, "winner"),
        ("named", 0.5, "winner"),
        ("scored", 1.0, "winner"),
    ]
    assert collect_sorted_tuples(loaded_df.dropna(), *columns[1:4]) == expected
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects/serving_competences/*")
    assert collect_sorted_tuples(rejects_df, "broken_rule") == [
        ("code_competence is required",),
        ("methode_extraction is required",),
        ("offre_id is no stored offer",),
    ]


def test_remote_upsert_continues_after_rejected_batch(spark, tmp_path):
    offers = (
        {"id": str(n), "titre": None if n in (3, 47) else "Soudeur"} for n in range(95)
    )
    data_dir = land_rows(tmp_path / "data", "offres", *offers)
    target = FolderTarget(f"file:{tmp_path}/dépôt distant", "id", required=["titre"])
    for _ in range(2):
        acks_df = serving_jobs.backend_remote_upsert(
            spark, data_dir, str(tmp_path), target, 10
        )
    rows = acks_df.collect()
    batch_sizes = Counter(row.batch for row in rows)
    invalid_batches = {row.batch for row in rows if not row.has_titre}
    assert sorted(batch_sizes.values()) == [5] + [10] * 9
    assert all(row.batch_size == batch_sizes[row.batch] for row in rows)
    assert all(row.acknowledged == (row.batch not in invalid_batches) for row in rows)
    assert collect_sorted_tuples(target.read(spark), "id") == collect_sorted_tuples(
        acks_df.filter("acknowledged"), "id"
    )
    assert read_last_report(tmp_path, "remote_upsert") == {
        "n_acknowledged": 75,
        "n_failed_batches": 2,
    }


def test_remote_upsert_fails_on_unreachable_target(spark, tmp_path):
    data_dir = land_rows(tmp_path, "offres", {"id": "a", "titre": "Soudeur"})
    target = FolderTarget(str(tmp_path / "remote"), "id")
    (tmp_path / "remote").rmdir()
    (tmp_path / "remote").write_text("a file where the folder should be")
    with pytest.raises(PythonException, match="Cannot write to"):
        serving_jobs.backend_remote_upsert(spark, data_dir, data_dir, target)
    with pytest.raises(UnreachableFolderError):
        serving_jobs.backend_remote_upsert(spark, data_dir, str(tmp_path / "remote"))
    assert to_arrow_uri("s3a://bucket/s3a:x") == "s3://bucket/s3a:x"


def test_offer_purge_cascades_to_skill_links(spark, tmp_path):
    before_cutoff = datetime(2025, 3, 31, 23, 59)
    cutoff = datetime(2025, 4, 1)
    offers = [
        {"id": "expired", "date_creation": before_cutoff},
        {"id": "renewed", "date_creation": before_cutoff, "date_modification": cutoff},
        {"id": "undated"},
    ]
    linked_offer_ids = ["expired", "renewed", "renewed", "undated", "unknown", None]
    data_dir = land_rows(tmp_path / "data", "offres", *offers)
    land_rows(
        data_dir,
        "competences_extraites",
        *({"offre_id": offer_id} for offer_id in linked_offer_ids),
    )
    for expected_delete_counts in ((1, 3), (0, 0)):
        links_df = serving_jobs.offer_purge_cascade(
            spark, data_dir, str(tmp_path), cutoff
        )
        assert collect_sorted_tuples(links_df, "offre_id") == [
            ("renewed",),
            ("renewed",),
            ("undated",),
        ]
        assert (
            tuple(read_last_report(tmp_path, "offer_purge").values())
            == expected_delete_counts
        )
