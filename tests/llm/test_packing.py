"""Test length bucketing against brute-force search and batch packing with a round trip."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrail.llm.packing import (
    BatchLimits,
    fill_batches,
    find_optimal_boundaries,
    plan_batches,
)
from playtrail.session import configured
from tests.llm.support import (
    LARGE_SCALE_CONF,
    EDGE_CASE_DOCUMENTS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import rows

SHAPE = BatchLimits(max_length=40, batch_tokens=100, buckets=3)
TEXTS = [random_text(n * n % 37 if n % 3 else 2, n) for n in range(150)]


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


def min_padded_tokens(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(n_buckets - 1, len(shorter)))
    return min(
        count_padded_tokens(histogram, [*inner_boundaries, longest])
        for inner_boundaries in candidates
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=10),
    st.data(),
)
def test_boundaries_minimize_padding(histogram, data):
    n_buckets = data.draw(st.integers(1, 6))
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= n_buckets
    assert count_padded_tokens(histogram, boundaries) == min_padded_tokens(
        histogram, n_buckets
    )


def test_batches_fill_token_budget_and_are_independent_of_partitioning(
    spark, vocabulary
):
    plan = rows(plan_batches(make_numbered_documents(spark, TEXTS), vocabulary, SHAPE))
    with configured(spark, LARGE_SCALE_CONF):
        repartitioned_plan = plan_batches(
            make_numbered_documents(spark, TEXTS).repartition(5), vocabulary, SHAPE
        )
        assert sorted(rows(repartitioned_plan)) == sorted(plan)
    histogram = Counter(row.n_tokens for row in plan)
    assert sum(row.padded_length for row in plan) == min_padded_tokens(
        histogram, SHAPE.buckets
    )

    slots_by_batch = defaultdict(list)
    for row in plan:
        slots_by_batch[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    for (batch_id, length), used_slots in slots_by_batch.items():
        capacity = SHAPE.batch_tokens // length
        is_last = (batch_id + 1, length) not in slots_by_batch
        assert sorted(used_slots) == list(range(len(used_slots)))
        assert len(used_slots) == capacity or (is_last and len(used_slots) < capacity)


def test_edge_case_rows_round_trip_through_batches(spark, vocabulary, plain_ids):
    plan = plan_batches(make_edge_case_documents(spark), vocabulary)
    batches_df = fill_batches(
        plan, make_edge_case_documents(spark), vocabulary, pad_id=-1
    )
    batches = {row.batch_id: row for row in rows(batches_df)}
    actual = Counter()
    for row in rows(plan):
        ids = batches[row.batch_id].token_ids[row.slot]
        assert batches[row.batch_id].lengths[row.slot] == row.n_tokens
        assert ids[row.n_tokens :] == [-1] * (row.padded_length - row.n_tokens)
        actual[row.doc_id, row.token_start, tuple(ids[: row.n_tokens])] += 1

    encoded = [(doc_id, plain_ids(text)) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS]
    assert actual == Counter(
        (doc_id, start, tuple(ids[start : start + 2048]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    )


def test_handles_empty_input(spark, vocabulary):
    assert rows(plan_batches(documents(spark, []), vocabulary)) == []


def test_rejects_batch_token_budget_below_max_length():
    with pytest.raises(ValueError):
        BatchLimits(max_length=10, batch_tokens=9)
