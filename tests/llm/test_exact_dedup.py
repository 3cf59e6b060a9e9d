"""Test exact deduplication against a pure-Python reference implementation."""

import hashlib
from collections import defaultdict

import pytest

from playtrail.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from playtrail.llm.queries import exact_copies
from playtrail.session import configured
from tests.llm.support import (
    LARGE_SCALE_CONF,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_matches_reference,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, rows


def reference_exact_dedup(records, choose):
    ids_by_content = defaultdict(list)
    for doc_id, text, *_ in records:
        ids_by_content[(text or "").encode().lower()].append(doc_id)
    for content, ids in ids_by_content.items():
        keep_id = choose(
            (candidate_id for candidate_id in ids if candidate_id is not None),
            default=None,
        )
        for index, doc_id in enumerate(ids):
            is_kept = index == ids.index(keep_id)
            yield doc_id, keep_id, len(ids), is_kept, hashlib.sha256(
                content
            ).hexdigest()


def test_ignores_only_ascii_case(spark):
    texts = [
        "Abc",
        "aBC",
        "abc ",
        "École A",
        "école A",
        "ÉCOLE a",
        LONG_TEXT,
        LONG_TEXT + ".",
    ]
    actual = sorted(rows(find_exact_duplicates(make_numbered_documents(spark, texts))))
    assert [row.keep_id for row in actual] == [0, 0, 2, 3, 4, 3, 6, 7]


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_handles_duplicate_groups_spanning_many_partitions(spark, keep, choose):
    prefix = random_text(20, "shared")
    texts = ["hot" if n % 2 else f"{prefix} {n % 70}" for n in range(400)]
    records = [*enumerate(texts), *[(None, "HOT")] * 60, *[(None, "nobody's")] * 90]
    with configured(spark, LARGE_SCALE_CONF):
        actual = rows(find_exact_duplicates(documents(spark, records), keep))
    assert_same_rows(actual, reference_exact_dedup(records, choose))


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert_same_rows(
        rows(find_exact_duplicates(docs)),
        reference_exact_dedup(EDGE_CASE_DOCUMENTS, min),
    )
    deduplicated = drop_exact_duplicates(docs, "largest")
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        (row[:4] for row in rows(deduplicated)), set(EDGE_CASE_DOCUMENTS[1:-1])
    )


def test_handles_empty_input(spark):
    assert (
        rows(find_exact_duplicates(documents(spark, [])))
        == rows(drop_exact_duplicates(documents(spark, [])))
        == []
    )


def test_matches_reference_on_sample_data(spark, sample_dir):
    assert_matches_reference(exact_copies, spark, sample_dir)
