"""Tests for resuming an interrupted pipeline."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hirescope.llm.stages import fingerprint, run_stages
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import collect_sorted_tuples


def test_restart_skips_completed_stages_and_reruns_failed_stage(spark, tmp_path):
    executed_stages = []

    def make_filter_stage(name, condition):
        return name, lambda _, df, __: executed_stages.append(name) or df.filter(
            condition
        )

    docs_df = documents(spark, make_edge_case_rows())
    non_null_stage = make_filter_stage("named", "doc_id is not null")
    failing_stage = make_filter_stage(
        "sourced", F.assert_true(F.col("doc_id") != 905).isNull()
    )
    with pytest.raises(PySparkException):
        run_stages([non_null_stage, failing_stage], docs_df, "", str(tmp_path))
    for _ in range(2):
        result_df = run_stages(
            [non_null_stage, make_filter_stage("sourced", "source = 'c'")],
            docs_df,
            "",
            str(tmp_path),
        )
        assert collect_sorted_tuples(result_df, "doc_id") == [
            (904,),
            (904,),
            (904,),
            (905,),
        ]
    assert executed_stages == ["named", "sourced", "sourced"]


def test_stage_with_empty_output_counts_as_completed(spark, tmp_path):
    docs_df = documents(spark, [])
    stages = [("all", lambda _, df, __: df)]
    for _ in range(2):
        result_df = run_stages(stages, docs_df, "", str(tmp_path))
        assert (result_df.dtypes, result_df.count()) == (docs_df.dtypes, 0)


def test_fingerprint_changes_only_when_input_files_change(spark, tmp_path):
    fingerprints = []
    for rows in ([], [(1, "one")], [(1, "one")]):
        documents(spark, rows).write.parquet(str(tmp_path), mode="append")
        fingerprints += [
            fingerprint(spark.read.parquet(str(tmp_path))) for _ in range(2)
        ]
    assert fingerprints[0::2] == fingerprints[1::2] and len(set(fingerprints)) == 3
