"""Vectorised word splitting and n-gram hashing, using offsets and 64-bit hashes to avoid a Python object per word."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripledger.llm import arrays

# Small enough for the working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LONG_WORD_BYTES = 32


class WordSpans(NamedTuple):
    """Word offsets: word i is ``data[starts[i]:ends[i]]``, and text t spans words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``size``-word sliding window within a text, and the window count per text."""
        counts = np.maximum(self.counts() - size + 1, 0)
        return arrays.concat_ranges(self.bounds[:-1], counts), counts


def iter_text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice an array on text boundaries so that memory use scales with the longest text, not the batch size."""
    return arrays.slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of newline-terminated texts and their offsets. Nulls are treated as empty.

    The buffer is padded with eight spaces so that an 8-byte read from any position in a text stays in bounds.
    """
    empty, newline = pa.array([b"", b"\n"], pa.large_binary())
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, newline
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
    data = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])
    return np.concatenate((data, np.full(8, ord(" "), np.uint8))), offsets


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 with U+FFFD. Nulls are treated as empty."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive character range."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, without normalisation."""
    data, offsets = to_utf8_buffer(texts)
    return _runs(data, offsets, ~is_space(data))


def split_terms(texts: pa.Array) -> WordSpans:
    """Split texts on whitespace and punctuation into lowercase search terms."""
    try:
        lowercased = pc.utf8_lower(texts)
    except pa.ArrowInvalid:
        lowercased = pc.utf8_lower(pa.array(decode_texts(texts)))
    data, offsets = to_utf8_buffer(lowercased)
    term_mask = is_between(data, "a", "z") | is_between(data, "0", "9") | (data >= 0x80)

    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 or E2 81, CJK punctuation with E3 80.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(is_between(data, "\xe2", "\xe3"))
    three_byte_starts = three_byte_starts[
        (data[three_byte_starts + 1] == 0x80)
        | ((data[three_byte_starts] == 0xE2) & (data[three_byte_starts + 1] == 0x81))
    ]
    term_mask[
        np.concatenate(
            (
                two_byte_starts,
                two_byte_starts + 1,
                three_byte_starts,
                three_byte_starts + 1,
                three_byte_starts + 2,
            )
        )
    ] = False
    return _runs(data, offsets, term_mask)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty ranges of a ``to_utf8_buffer`` buffer in 8-byte blocks, vectorised across ranges."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = (ends - starts).astype(np.uint64)

    def read_block(start: np.ndarray, size: np.ndarray) -> np.ndarray:
        return uint64_view[start] << (64 - 8 * np.minimum(size, 8))

    hashes = mix64(read_block(starts, sizes) + sizes * _GOLDEN)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = mix64(
            hashes[pending]
            + read_block(starts[pending] + offset, sizes[pending] - offset)
        )
        pending = pending[sizes[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` consecutive values."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        combined *= _GOLDEN
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)


def _runs(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> WordSpans:
    starts, ends = (
        np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
    )
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))
