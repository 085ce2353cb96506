"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterator, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wickwork.llm.batches import (
    Words,
    to_binary_array,
    counts_to_bounds,
    to_bytes_list,
    concat_ranges,
    segment_sums,
    split_batches,
    flatten_text_bytes,
)

ID_TYPE = np.dtype("<u4")
SHORT_ID_TYPE = np.dtype("<u2")
MAX_CACHED_WORDS = 600_000
WORDS_PER_CALL = 200
SEPARATOR = b" \x01 "


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_token_id: int,
    max_tokens: int,
    by_word: bool = False,
    carry: Sequence[str] = (),
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Tokenize each row, append ``end_token_id``, and split the ids into pieces of ``max_tokens`` plus any remainder.

    Output columns are ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens``
    and ``ids``, packed as ``id_type``, which must fit every id. Null or empty text yields only ``end_token_id``.
    All rows are tokenized, including duplicates and those with a null ``doc_id``. The ``carry`` columns pass through.

    Set ``by_word`` for a tokenizer that drops whitespace and splits punctuation from letters. A text's ids are then
    the concatenated ids of its words, so a task encodes each distinct word only once, which is several times faster.
    The tokenizer file is read on the driver and broadcast, so executors don't need a local copy.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        word_cache = {}
        for batch in split_batches(batches, 2 << 20):
            texts = batch["text"]
            ids, counts = (
                _encode_words(tokenizer, texts, word_cache)
                if by_word
                else _encode_texts(tokenizer, texts)
            )
            ids = np.insert(ids, np.cumsum(counts), end_token_id)
            counts = counts + 1
            if ids.max() > np.iinfo(id_type).max:
                raise ValueError(f"token id {ids.max()} is too large for {id_type}")
            piece_counts = -(-counts // max_tokens)
            row_indices = np.repeat(np.arange(len(counts)), piece_counts)
            starts = (
                concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_tokens
            )
            lengths = np.minimum(counts[row_indices] - starts, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": counts[row_indices],
                    "ids": to_binary_array(
                        ids.astype(id_type, copy=False), counts_to_bounds(lengths)
                    ),
                    **{name: batch[name].take(row_indices) for name in carry},
                }
            )

    texts = docs.select(
        docs["doc_id"].cast("long"), docs["text"].cast("string"), *carry
    )
    base_schema = StructType.fromDDL(
        "doc_id long, start long, length long, doc_tokens long, ids binary"
    )
    return texts.mapInArrow(
        tokenize_batches,
        StructType([*base_schema, *(texts.schema[name] for name in carry)]),
    )


def _encode(tokenizer: Tokenizer, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    decoded = [text.decode(errors="replace") for text in texts]
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
        map(len, ids), np.int64, len(ids)
    )


def _encode_with_separator(
    tokenizer: Tokenizer, words: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words in separator-delimited batches, falling back to ``_encode`` if the separator's id is ambiguous."""
    separator_ids, _ = _encode(tokenizer, [SEPARATOR])
    ids, _ = _encode(
        tokenizer,
        [SEPARATOR.join((*batch, b"")) for batch in batched(words, WORDS_PER_CALL)],
    )
    ends = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) != 1 or len(ends) != len(words):
        return _encode(tokenizer, words)
    return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return _encode(tokenizer, texts.cast(pa.binary()).fill_null(b"").to_pylist())


def _space_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase letter and a period or comma, so these don't change a word's cache key."""
    data, bounds = flatten_text_bytes(texts)
    offsets = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    offsets = offsets[(data[offsets - 1] >= ord("a")) & (data[offsets - 1] <= ord("z"))]
    return to_binary_array(
        np.insert(data, offsets, ord(" ")), bounds + np.searchsorted(offsets, bounds)
    ).view(pa.string())


def _encode_words(
    tokenizer: Tokenizer, texts: pa.Array, word_cache: dict[bytes, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(_space_punctuation(texts))
    if len(word_cache) > MAX_CACHED_WORDS:
        word_cache.clear()
    encoded_vocab = list(map(word_cache.get, words.vocabulary))
    cache_misses = [code for code, cached in enumerate(encoded_vocab) if cached is None]
    ids, counts = _encode_with_separator(
        tokenizer, [words.vocabulary[code] for code in cache_misses]
    )
    for code, encoded in zip(
        cache_misses, to_bytes_list(to_binary_array(ids, counts_to_bounds(counts)))
    ):
        encoded_vocab[code] = word_cache[words.vocabulary[code]] = encoded

    vocab_token_counts = (
        np.fromiter(map(len, encoded_vocab), np.int64, len(encoded_vocab))
        // ID_TYPE.itemsize
    )
    word_token_counts = vocab_token_counts[words.codes]
    ids = np.frombuffer(b"".join(encoded_vocab), ID_TYPE)[
        concat_ranges(
            counts_to_bounds(vocab_token_counts)[words.codes], word_token_counts
        )
    ]
    return ids, segment_sums(word_token_counts, counts_to_bounds(words.counts))
