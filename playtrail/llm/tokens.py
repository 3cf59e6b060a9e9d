"""Text tokenization using a vocabulary file in the ``tokenizers`` library's format."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playtrail.llm.text import RaggedArray, iter_text_chunks, lengths_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_CHUNK_BYTES = 6 << 20
_JOINED_BYTES = 32 << 10
_CACHE_BYTES = 32 << 20
_ID_LIST_TYPE = pa.list_(pa.int32())

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and the end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int = 0

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> Vocabulary:
        """Load a local tokenizer file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
        return cls(file.read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Tokenize non-null texts in batches, without truncation, appending ``end_id`` to each."""
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            ids, offsets = _get_encoder(self.definition).encode(
                _replace_invalid_utf8(chunk)
            )
            pa.default_memory_pool().release_unused()
            terminated_ids = np.insert(ids, offsets[1:], self.end_id)
            yield RaggedArray(terminated_ids, offsets + np.arange(len(offsets)))

    def token_count(self, text: Column) -> Column:
        """Return the token count of a non-null text, including ``end_id``."""

        def count(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([np.diff(ids.offsets) for ids in self.encode(texts)])
            )

        return arrow_udf(count, "long")(text)

    def token_ids(self, text: Column) -> Column:
        """Return the token ids of a non-null text, including ``end_id``."""

        def encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays([ids.to_arrow() for ids in self.encode(texts)])

        return arrow_udf(encode, "array<int>")(text)


class _PlainEncoder:
    """Encoder that passes whole texts directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> RaggedArray:
        ids = pa.concat_arrays(
            [self._tokenize(chunk) for chunk in iter_text_chunks(texts)]
        )
        return RaggedArray(
            ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        )

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)


class _CachedWordEncoder:
    """Encoder that tokenizes word by word and caches each word's token ids.

    A byte-level BPE always starts a new token at a space followed by a non-whitespace character, so
    texts can be split or concatenated there without changing their token ids.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._plain = _PlainEncoder(tokenizer)
        added = {
            i: str(token).encode()
            for i, token in tokenizer.get_added_tokens_decoder().items()
        }
        id_to_token = {i: token for token, i in tokenizer.get_vocab().items()} | added
        self._token_bytes = np.array(
            [len(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)]
        )
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added.values())]
        ] = False
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> RaggedArray:
        data, text_starts = _get_text_bytes(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _split_at_offsets(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, text_starts)]
        return RaggedArray(ids.values.to_numpy(), offsets.astype(np.int64))

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_safe = np.zeros(len(data) + 1, bool)
        is_safe[spaces] = self._opens_word[data[spaces + 1]]
        return is_safe

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, caching new words until the cache is full."""
        word_indices = pc.index_in(self._known_words, words)
        cache_hits = word_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        new_words = words.take(cache_misses)
        new_ids = [
            self._tokenize(chunk)
            for chunk in iter_text_chunks(new_words, _JOINED_BYTES)
        ]
        ids = pa.concat_arrays(
            [self._known_ids.filter(word_indices.is_valid()), *new_ids]
        )
        if self._known_words.nbytes + self._known_ids.nbytes < _CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words, concatenating them where safe to halve the tokenizer time per word."""
        data, starts = _get_text_bytes(words)
        is_joined = (
            self._safe_cuts(data)[starts]
            & (np.diff(starts, append=0) > 1)
            & (starts > 0)
        )
        ids = self._plain.encode(_split_at_offsets(data, starts[~is_joined])).values
        return RaggedArray(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), starts)
        ).to_arrow()


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _PlainEncoder | _CachedWordEncoder:
    # Disable tokenizer parallelism by default: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or " " in token.content for token in added
        )
    )
    return (
        _CachedWordEncoder(tokenizer)
        if is_plain_byte_level
        else _PlainEncoder(tokenizer)
    )


def _get_text_bytes(texts: pa.Array) -> RaggedArray:
    _, offsets, data = pa.concat_arrays([texts.cast(pa.binary())]).buffers()
    starts = np.frombuffer(offsets, np.int32, len(texts) + 1)
    return RaggedArray(np.frombuffer(data, np.uint8, starts[-1]), starts)


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the byte slices between consecutive offsets as a zero-copy binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences with the Unicode replacement character."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            text.as_py().decode(errors="replace") for text in texts.cast(pa.binary())
        )
    return texts
