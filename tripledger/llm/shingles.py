"""Convert texts to sets of word n-grams (shingles) and compute their MinHash sketches."""

import numpy as np
import pyarrow as pa
import xxhash

from tripledger.llm import arrays, words

SKETCH_TOKENS = 128
TOKEN_BYTES = 2
SKETCH_SCHEMA = "struct<digest: binary, sketch: binary>"

_PERMUTATIONS = (
    words.mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)) | 1
).astype(np.uint32)


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct n-grams.

    A text with fewer than ``ngram_size`` words yields a single shingle, or none if it has no words.
    """
    word_spans = words.split_words(texts)
    hashes = word_spans.hashes()
    bounds = word_spans.bounds.tolist()
    ngrams = words.ngram_hashes(hashes, ngram_size)
    return [
        (
            arrays.distinct(ngrams[start : end - ngram_size + 1])
            if end - start >= ngram_size
            else words.ngram_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(bounds, bounds[1:], strict=False)
    ]


def sketch_texts(texts: pa.Array, ngram_size: int) -> pa.StructArray:
    """Return a ``digest`` and a MinHash ``sketch`` of each text's shingle set.

    Equal sets have the same digest, which is null for an empty set. The probability that two sketches match at a
    given position equals the Jaccard similarity of their sets.
    """
    sets = shingle_sets(texts, ngram_size)
    set_sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets).astype(np.uint32)
    starts = arrays.sizes_to_offsets(set_sizes)[:-1][set_sizes > 0]
    sketches = np.zeros((len(sets), SKETCH_TOKENS), np.uint16)
    if len(starts):
        sketches[set_sizes > 0] = np.transpose(
            [np.minimum.reduceat(hashes * factor, starts) for factor in _PERMUTATIONS]
        )
    digests = pa.array(
        [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ],
        pa.binary(),
    )
    binary_sketches = arrays.binary_array(
        np.arange(len(sets) + 1) * SKETCH_TOKENS, sketches.ravel()
    )
    return pa.StructArray.from_arrays([digests, binary_sketches], ["digest", "sketch"])


def sketch_matrix(sketches: pa.Array) -> np.ndarray:
    """Convert binary sketches to a matrix with one row of tokens per sketch."""
    fixed_width = sketches.cast(pa.binary(SKETCH_TOKENS * TOKEN_BYTES))
    tokens = np.frombuffer(
        fixed_width.buffers()[1],
        np.uint16,
        (fixed_width.offset + len(fixed_width)) * SKETCH_TOKENS,
    )
    return tokens.reshape(-1, SKETCH_TOKENS)[fixed_width.offset :]
