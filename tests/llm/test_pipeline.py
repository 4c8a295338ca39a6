"""End-to-end tests from raw documents to shards, on a corpus with synthetic defects."""

from collections import Counter

import corpus_pipeline
from hirescope.llm.tables import SCHEMAS
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.support import collect_sorted_tuples

BENCHMARK_ITEM = generate_text("item", 30)


def create_data_folder(spark, data_dir, rows):
    document_rows = [
        (doc_id, text, None, source, None) for doc_id, text, source in rows
    ]
    for name, table_rows in (
        ("documents", document_rows),
        ("benchmark", [(1, BENCHMARK_ITEM)]),
    ):
        df = spark.createDataFrame(table_rows, SCHEMAS[name]).repartition(2)
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    valid_rows = [
        (doc_id, generate_text(doc_id, 100), "ab"[doc_id % 2]) for doc_id in range(40)
    ]
    defective_rows = [
        (50, generate_text(50, 100).upper().replace(" ", "### "), "a"),
        (51, f"Home | Shop | Help\n{valid_rows[1][1]}", "a"),
        (52, f"{valid_rows[2][1]} Two more.", "b"),
        (53, f"{generate_text(53, 100)} {BENCHMARK_ITEM}", "b"),
    ]
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, df, *args: stage_inputs.append(df) or stage(
            spark, df, *args
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    shards_df = corpus_pipeline.run(
        spark,
        create_data_folder(
            spark, tmp_path, valid_rows + defective_rows + make_edge_case_rows()
        ),
    )
    assert all(df.dtypes == stage_inputs[0].dtypes for df in stage_inputs)
    id_counts = (Counter(row.doc_id for row in df.collect()) for df in stage_inputs[1:])
    cleaned, deduplicated, decontaminated, mixed = id_counts
    assert decontaminated == Counter([*range(40), None, 903, 903, 904, 905])
    assert deduplicated == decontaminated + Counter([53])
    assert cleaned == deduplicated + Counter([51, 52, 904, 904])
    assert decontaminated < mixed <= decontaminated + decontaminated
    assert collect_sorted_tuples(
        shards_df, *stage_inputs[0].columns
    ) == collect_sorted_tuples(stage_inputs[-1])
    assert shards_df.filter("n_chars = length(text)").select(
        "shard", "slot"
    ).distinct().count() == (mixed.total())


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, create_data_folder(spark, tmp_path, [])).count() == 0
    )
