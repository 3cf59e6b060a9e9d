"""Test the corpus pipeline stage by stage and end to end."""

import pytest

import corpus_pipeline
from playtrail.llm.tables import read_documents
from playtrail.storage.scratch import materialize
from tests.llm.support import documents, make_edge_case_documents, select
from tests.support import create_df, rows


def test_each_stage_processes_previous_stage_output(spark, sample_dir, plain_ids):
    docs = read_documents(spark, sample_dir)
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        results[name] = rows(docs)
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = (
        {r.doc_id for r in stage_rows} for stage_rows in results.values()
    )
    assert non_toxic_ids > exact_dedup_ids > near_dedup_ids > mixed_ids == packed_ids

    labels = select(sample_dir, "SELECT doc_id, toxic FROM labels")
    assert sum(
        (doc_id in non_toxic_ids) != toxic for doc_id, toxic in labels
    ) > 0.97 * len(labels)
    distinct_texts = {row.text.encode().lower() for row in results["toxicity"]}
    assert sorted(
        row.text.encode().lower() for row in results["exact_dedup"]
    ) == sorted(distinct_texts)
    expected_tokens = sum(len(plain_ids(row.text)) for row in results["mixing"])
    assert sum(row.n_tokens for row in results["packing"]) == expected_tokens


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "empty tables"])
def test_pipeline_runs_end_to_end(spark, tmp_path, is_empty):
    docs = documents(spark, []) if is_empty else make_edge_case_documents(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = create_df(
        spark, "doc_id long, toxic int", [] if is_empty else [(6, 0), (None, None)]
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty() == is_empty
