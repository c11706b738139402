"""Tokenization of documents into chunks of token ids that each fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from treelab.llm.arrays import offsets
from treelab.llm.documents import select_id_and_text
from treelab.llm.tasks import (
    ColumnBatch,
    Record,
    rows_to_columns,
    map_partitions,
    release_free_memory,
    iter_text_blocks,
)

BLOCK_BYTES = 14 * 2**20
WORDS_PER_BATCH = 500
CHUNKS_PER_BATCH = 1000

# Word splitting needs several times the text's size in memory, so it uses sub-blocks of this size.
SPLIT_BYTES = 2**20

ID_TYPE = np.dtype("<u4")

# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split into chunks of at most `max_tokens`.

    Returns `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document),
    `length` and `ids`, packed as little-endian uint32. Only a document's first chunk can be shorter
    than `max_tokens`. A null or empty text yields only the EOS token, and invalid UTF-8 is replaced
    with U+FFFD. Executors need no access to `tokenizer_file`, a `tokenizers` JSON file.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = np.array(eos_id, dtype=ID_TYPE).tobytes()

    def iter_chunks(rows: Iterator[Record]) -> Iterator[Record]:
        encoder = Encoder(tokenizer_json)
        release_free_memory()
        for block in iter_text_blocks(rows, BLOCK_BYTES):
            for doc_id, ids in zip(block["doc_id"], encoder.encode(block["text"])):
                yield from _chunk_token_ids(doc_id, ids + eos_bytes, max_tokens)

    def tokenize_partition(rows: Iterator[Record]) -> Iterator[ColumnBatch]:
        yield from (
            rows_to_columns(*batch)
            for batch in batched(iter_chunks(rows), CHUNKS_PER_BATCH)
        )
        release_free_memory()

    valid_text = F.make_valid_utf8(F.col("text").cast("string")).cast("binary")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(
        select_id_and_text(docs).withColumn("text", valid_text),
        tokenize_partition,
        schema,
    )


def _chunk_token_ids(
    doc_id: int | None, ids: bytes, max_tokens: int
) -> Iterator[Record]:
    n_tokens = len(ids) // ID_TYPE.itemsize
    for index, end in enumerate(
        range((n_tokens - 1) % max_tokens + 1, n_tokens + 1, max_tokens)
    ):
        start = max(end - max_tokens, 0)
        chunk = ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        yield {
            "doc_id": doc_id,
            "piece": index,
            "start": start,
            "length": end - start,
            "ids": chunk,
        }


class Encoder:
    """Tokenizer wrapper that returns identical ids but encodes each distinct word once if possible.

    A plain byte-level tokenizer always starts a new token at a space followed by a non-whitespace
    character. Texts are split at these boundaries, and the per-word token ids are concatenated.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The word cache outlives its model, so each task would leak one in the Python worker.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._starts_word = np.arange(256) > 0x20
        self._starts_word[_UNICODE_SPACE_LEAD_BYTES] = False
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._starts_word[token.content.encode()[0]] = False
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._splits_at_words = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
            and not any(
                t.lstrip or t.rstrip or " " in t.content for t in added_tokens.values()
            )
        )

    def encode(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        """Return the token ids of each UTF-8 text, packed as `ID_TYPE` bytes."""
        if self._splits_at_words:
            return self._encode_by_word(texts)
        return (self._ids(text.decode()) for text in texts)

    def _encode_by_word(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        if not texts:
            return
        blocks = iter_text_blocks(({"text": text} for text in texts), SPLIT_BYTES)
        word_arrays, text_offsets = zip(
            *(self._split(block["text"]) for block in blocks)
        )
        words = pa.concat_arrays(
            [array.dictionary for array in word_arrays]
        ).dictionary_encode()
        release_free_memory()
        ids_by_word = self._ids_by_word(words.dictionary)
        dict_offsets = offsets([len(array.dictionary) for array in word_arrays])
        for array, text_bounds, dict_offset in zip(
            word_arrays, text_offsets, dict_offsets
        ):
            word_indices = words.indices[dict_offset:].take(array.indices)
            for start, end in pairwise(text_bounds):
                yield ids_by_word.take(
                    word_indices[start:end]
                ).values.to_numpy().tobytes()

    def _split(self, texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the words of all texts as one flat array, and each text's offset into it."""
        data = b"".join(texts)
        text_bounds = offsets(list(map(len, texts)))
        is_boundary = self._word_starts(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(data)
        ).dictionary_encode()
        return words, word_bounds.searchsorted(text_bounds)

    def _ids_by_word(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Tokenize words in concatenated batches, split wherever a token could span two words."""
        _, bounds, data = words.buffers()
        bounds, data = (
            np.frombuffer(bounds, np.int64, count=len(words) + 1),
            data.to_pybytes(),
        )
        is_batch_start = ~self._word_starts(data)[bounds] | (
            np.diff(bounds, append=0) < 2
        )
        is_batch_start[::WORDS_PER_BATCH] = True
        batches = (
            data[start:end].decode() for start, end in pairwise(bounds[is_batch_start])
        )
        ids = np.frombuffer(b"".join(map(self._ids, batches)), dtype=ID_TYPE)
        # Tokens cover every byte exactly once, so their byte lengths map them back to words.
        token_offsets = offsets(self._token_bytes[ids]).searchsorted(bounds)
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _word_starts(self, text: bytes) -> np.ndarray:
        """Return a mask of the byte offsets, 0 through `len(text)`, where a token must start."""
        data = np.frombuffer(text, dtype=np.uint8)
        is_start = np.zeros(len(data) + 1, dtype=bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_start[spaces] = self._starts_word[data[spaces + 1]]
        return is_start

    def _ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, dtype=ID_TYPE).tobytes()
