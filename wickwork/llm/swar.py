"""Count and locate units of UTF-8 text eight bytes at a time using SWAR (SIMD within a register).

Bytes are viewed as 64-bit words. Bitwise arithmetic sets the high bit of each byte that ends a unit. A cumulative
popcount then supports rank (how many units end before a byte) and select (where the k-th unit ends) queries.
"""

from collections.abc import Callable

import numpy as np

BYTE_ONES = np.uint64(0x0101010101010101)
HIGH_BITS = np.uint64(0x8080808080808080)
LOW_BITS = ~HIGH_BITS


def as_words(data: np.ndarray) -> np.ndarray:
    """Pack ``data`` into little-endian 64-bit words, padded with at least one zero byte."""
    words = np.zeros(len(data) // 8 + 1, "<u8")
    words.view(np.uint8)[: len(data)] = data
    return words


def line_ends(words: np.ndarray) -> np.ndarray:
    return _bytes_equal(words, ord("\n"))


def word_ends(words: np.ndarray) -> np.ndarray:
    """Mark the last byte of each whitespace run, since a word includes its trailing whitespace."""
    whitespace = _bytes_equal(words, ord(" ")) | (
        _bytes_at_least(words, ord("\t")) & ~_bytes_at_least(words, ord("\r") + 1)
    )
    return whitespace & ~_shift_from_next_byte(whitespace)


def character_ends(words: np.ndarray) -> np.ndarray:
    """Mark each byte that is not followed by a UTF-8 continuation byte (10xxxxxx)."""
    return HIGH_BITS & ~_shift_from_next_byte(
        words & ~(words << np.uint64(1)) & HIGH_BITS
    )


UNIT_ENDS = {"line": line_ends, "word": word_ends, "character": character_ends}


class TextUnits:
    """Rank/select index over concatenated texts delimited by ``bounds``. A text's last byte always ends a unit."""

    def __init__(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        ends: Callable[[np.ndarray], np.ndarray],
    ):
        self._marks = ends(words).astype("<u8", copy=False)
        self._marks.view(np.uint8)[bounds[bounds > 0] - 1] = 0x80
        self._before = np.r_[
            0, np.cumsum(np.bitwise_count(self._marks), dtype=np.int64)
        ]

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Count the units that end in the bytes before each offset."""
        word_index, byte_index = np.divmod(offsets, 8)
        prefix_mask = (np.uint64(1) << (8 * byte_index).astype(np.uint64)) - np.uint64(
            1
        )
        return self._before[word_index] + np.bitwise_count(
            self._marks[word_index] & prefix_mask
        )

    def select(self, counts: np.ndarray) -> np.ndarray:
        """Return the byte offset just past the first ``counts`` units."""
        word_index = np.maximum(np.searchsorted(self._before, counts) - 1, 0)
        target_rank = (counts - self._before[word_index]).astype(np.uint64)
        # Byte i counts the marks in the bytes below i, so it is less than ``target_rank`` up to the target mark.
        prefix_counts = (
            (self._marks[word_index] >> np.uint64(7)) * BYTE_ONES
        ) << np.uint64(8)
        is_past_target = (
            (prefix_counts | HIGH_BITS) - target_rank * BYTE_ONES
        ) & HIGH_BITS
        return 8 * word_index + 8 - np.bitwise_count(is_past_target)


def _bytes_at_least(words: np.ndarray, value: int) -> np.ndarray:
    """Mark bytes that are at least ``value`` (1 to 128). Adding two 7-bit numbers never carries into the next byte."""
    return (
        ((words & LOW_BITS) + BYTE_ONES * np.uint64(0x80 - value)) | words
    ) & HIGH_BITS


def _bytes_equal(words: np.ndarray, value: int) -> np.ndarray:
    return HIGH_BITS & ~_bytes_at_least(words ^ (BYTE_ONES * np.uint64(value)), 1)


def _shift_from_next_byte(mask: np.ndarray) -> np.ndarray:
    shifted = mask >> np.uint64(8)
    shifted[:-1] |= mask[1:] << np.uint64(56)
    return shifted
