"""Tests for token encoding, the wavelet matrix, and token store round trips."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from playtrail.llm.queries import stored_token_digests
from playtrail.llm.token_store import TokenStore, write_token_store
from playtrail.llm.tokens import Vocabulary
from playtrail.llm.wavelet import WaveletMatrix
from playtrail.session import configured
from tests.llm.support import (
    LARGE_SCALE_CONF,
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    random_text,
    select,
)
from tests.support import assert_same_rows, get_data_file_mtimes, rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "'s",
    "'",
    "a",
    "the",
    "é",
    "7",
    "!",
    "東",
]
edge_case_texts = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=12
).map("".join)


def encode_to_lists(vocabulary, texts):
    chunks = vocabulary.encode(pa.array(texts, pa.string()))
    return [row.tolist() for chunk in chunks for row in chunk.rows()]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=400)
@given(st.lists(edge_case_texts | st.text(), max_size=6))
def test_piecewise_encoding_matches_whole_text_encoding(vocabulary, plain_ids, texts):
    assert encode_to_lists(vocabulary, texts) == [plain_ids(text) for text in texts]


def test_invalid_utf8_bytes_are_replaced(vocabulary, plain_ids):
    (chunk,) = vocabulary.encode(
        pa.array([b"deliberately \xff broken"]).view(pa.string())
    )
    assert chunk.values.tolist() == plain_ids("deliberately \ufffd broken")


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    texts = ["Two  words and More", "", "Two  words and More"]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_to_lists(Vocabulary.load(path, end_id=9), texts) == [
        [*encoding.ids, 9] for encoding in expected
    ]


@pytest.mark.parametrize("length", [1, 2, 511, 512, 513, 5000])
@pytest.mark.parametrize("distinct", [1, 2, 5, 256, 70_000])
def test_wavelet_matrix_queries_match_numpy_reference(length, distinct):
    rng = np.random.default_rng(length + distinct)
    ids = rng.integers(distinct, size=length) * 3
    matrix = WaveletMatrix.build(ids)
    positions = rng.permutation(length)
    assert matrix.decode().tolist() == ids.tolist()
    assert matrix.access(positions).tolist() == ids[positions].tolist()
    start, stop = sorted(rng.integers(length + 1, size=2))
    for token_id in [*ids[:4], 1, 10**6]:
        assert (
            matrix.occurrences(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )
        assert matrix.count(token_id) == np.sum(ids == token_id)
        assert matrix.count(token_id, start, stop) == np.sum(
            ids[start:stop] == token_id
        )


def test_multi_shard_store_supports_range_reads_counts_and_search(
    spark, tmp_path, vocabulary, plain_ids
):
    records = [(n * 37 % 101, random_text(n % 9, n)) for n in range(101)]
    with configured(spark, LARGE_SCALE_CONF):
        write_token_store(
            documents(spark, records), f"{tmp_path}/ids", vocabulary, shard_tokens=60
        )
    store = TokenStore(spark, f"{tmp_path}/ids")
    stream = [
        (n, *token)
        for n, text in sorted(records)
        for token in enumerate(plain_ids(text))
    ]
    tokens = [(position, *token) for position, token in enumerate(stream)]
    assert len(get_data_file_mtimes(tmp_path)) > 15
    assert store.token_count == len(tokens)
    for start, stop in [(-5, 10**6), (200, 431), (77, 78), (90, 90), (90, 10)]:
        assert_same_rows(rows(store.tokens(start, stop)), tokens[max(start, 0) : stop])

    counts = Counter(token[3] for token in tokens[100:700])
    top_token_ids = [token_id for token_id, _ in counts.most_common(3)]
    assert_same_rows(
        rows(store.counts([*top_token_ids, 50_000], 100, 700)), counts.most_common(3)
    )
    for token_id in (top_token_ids[1], 50_000):
        expected = [token[:3] for token in tokens if token[3] == token_id]
        assert_same_rows(rows(store.occurrences(token_id)), expected)


def test_edge_case_documents_round_trip(spark, tmp_path, vocabulary, plain_ids):
    store = write_token_store(
        make_edge_case_documents(spark), f"{tmp_path}/ids", vocabulary
    )
    actual = sorted(rows(store.documents()), key=lambda row: row.start)
    assert [row.doc_id for row in actual] == [
        record[0] for record in EDGE_CASE_DOCUMENTS
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]
    assert Counter((row.doc_id, row.token_ids) for row in actual) == Counter(
        (doc_id, packed(plain_ids(text))) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )


def test_empty_input_writes_empty_store_and_overwrite_fails(
    spark, tmp_path, vocabulary
):
    store = write_token_store(documents(spark, []), f"{tmp_path}/ids", vocabulary)
    assert (store.token_count, rows(store.documents()), rows(store.counts([0]))) == (
        0,
        [],
        [],
    )
    with pytest.raises(AnalysisException):
        write_token_store(documents(spark, []), f"{tmp_path}/ids", vocabulary)


def test_token_digests_match_reference_on_sample_data(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for doc_id, text in select(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        ids = plain_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert_same_rows(rows(stored_token_digests(spark, sample_dir)), expected)
