"""NumPy and Arrow helpers for processing text batches on executors: byte buffers, tokens and word n-grams."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``text`` each to limit memory use. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds((np.cumsum(sizes) - sizes) // target_bytes)
        ):
            yield batch.slice(start, end - start)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)]


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.r_[0, np.cumsum(counts, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum ``values`` between each pair of adjacent bounds. The last bound must equal ``len(values)``."""
    non_empty = bounds[:-1] < bounds[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between each pair of adjacent bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert to a list. Over ten times faster than ``to_pylist``, which creates an Arrow scalar per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in order, each with an index into ``vocabulary`` and the index of its source text."""

    vocabulary: list[bytes]
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts`` into words, defined as the matches of ``WORD_PATTERN``."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = token_lists.flatten().cast(pa.binary())
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        text_indices = token_lists.value_parent_indices().to_numpy()[non_empty]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(
            to_bytes_list(encoded.dictionary),
            encoded.indices.to_numpy()[non_empty],
            text_indices,
            counts,
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each n-gram of ``width`` words, and the index of its first word.

        A text with at least one word but fewer than ``width`` produces a single n-gram of all its words.
        """
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary),
            np.uint64,
            len(self.vocabulary),
        )
        padding = width - 1
        padded = np.zeros(len(self.codes) + padding * len(self.counts), np.uint64)
        padded[np.arange(len(self.codes)) + padding * self.owners] = vocab_hashes[
            self.codes
        ]
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(width):
            hashes = (
                hashes ^ (hashes >> np.uint64(31)) ^ padded[shift : shift + len(hashes)]
            ) * HASH_MULTIPLIER
        starts = concat_ranges(
            counts_to_bounds(self.counts)[:-1],
            np.maximum(self.counts - padding, self.counts > 0),
        )
        return hashes[starts + padding * self.owners[starts]], starts
