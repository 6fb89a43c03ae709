"""Batch tokenization with the ``tokenizers`` library, caching token ids per word when that gives identical results."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripledger.llm import arrays, words
from tripledger.sources import files

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Larger than the default chunk size because the word cache is re-indexed for every chunk.
CHUNK_BYTES = 4 << 20

_MAX_KNOWN_BYTES = 16 << 20

# Preprocessing config of lowercasing BPE tokenizers with end-of-word markers, for which per-word encoding is exact.
_WORDWISE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def read_tokenizer(spark: SparkSession, location: str | None = None) -> str:
    """Read a tokenizer's JSON definition so that it can be shipped to the executors.

    Defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory. A location without a URI scheme
    is a local path on the Spark driver.
    """
    if location is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Name a tokenizer file, or set TOKENIZER_DIR to the folder of the default one."
            )
        location = files.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return files.read_text_file(
        spark, location if ":/" in location else f"file://{os.path.abspath(location)}"
    )


class Encoder:
    """Encodes texts without adding special tokens, truncating or padding. Reuse one instance per task."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(tokenizer_json)
        self._added = [
            token["content"].encode().lower() for token in config["added_tokens"]
        ]
        self._is_wordwise = all(
            config[step] == expected for step, expected in _WORDWISE_STEPS.items()
        ) and not any(token["normalized"] for token in config["added_tokens"])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it. Nulls are treated as empty."""
        piece_token_ids, piece_indices, piece_offsets = self._pieces(texts)
        token_offsets, token_ids = arrays.unpack_list_array(
            piece_token_ids.take(piece_indices)
        )
        return token_ids.to_numpy(), token_offsets[piece_offsets]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        piece_token_ids, piece_indices, piece_offsets = self._pieces(texts)
        return np.diff(
            arrays.sizes_to_offsets(
                piece_token_ids.value_lengths().take(piece_indices).to_numpy()
            )[piece_offsets]
        )

    def _pieces(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array, np.ndarray]:
        """Split texts into dictionary-encoded pieces.

        Returns the token ids per dictionary entry, the dictionary indices, and each text's offsets into the indices.
        """
        data, byte_offsets = words.to_utf8_buffer(texts)
        lowercased = data.tobytes().lower()
        if not self._is_wordwise or any(token in lowercased for token in self._added):
            text_token_ids = self._id_lists(
                [self._ids(text) for text in words.decode_texts(texts)]
            )
            return (
                text_token_ids,
                pa.array(np.arange(len(texts))),
                np.arange(len(texts) + 1),
            )

        # Preserve the case of a letter before a combining mark, since it may compose differently in lowercase.
        data[:-1] = np.where(
            data[1:] < 0x80, np.frombuffer(lowercased, np.uint8)[:-1], data[:-1]
        )
        is_space = words.is_space(data)
        is_punctuation = words.is_between(data, "!", "/") | words.is_between(
            data, ":", "@"
        )
        is_piece_start = ~is_space
        is_piece_start[1:] &= is_space[:-1] | (
            is_punctuation[1:] & words.is_between(data[:-1], "a", "z")
        )
        starts = np.flatnonzero(is_piece_start)

        # Each piece extends to the start of the next; the tokenizer drops its trailing whitespace.
        pieces = arrays.binary_array(
            np.append(starts, len(data)), data
        ).dictionary_encode()
        return (
            self._look_up(pieces.dictionary),
            pieces.indices,
            np.searchsorted(starts, byte_offsets),
        )

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._known_ids.nbytes > _MAX_KNOWN_BYTES:
            self._forget()
        cache_indices = pc.index_in(pieces, self._known).fill_null(-1).to_numpy().copy()
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        new_ids = self._id_lists(
            [
                self._piece_ids(piece.rstrip())
                for piece in cache_misses.to_numpy(zero_copy_only=False)
            ]
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)

    def _piece_ids(self, piece: bytes) -> list[int]:
        if piece.isalpha() and piece.islower():
            # The normalizer and pre-tokenizer are no-ops on a-z, so call the model directly.
            return [token.id for token in self._model.tokenize(piece.decode())]
        return self._ids(piece.decode(errors="replace"))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.binary()), self._id_lists([])

    @staticmethod
    def _id_lists(id_lists: list[list[int]]) -> pa.ListArray:
        offsets = arrays.sizes_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return arrays.list_array(
            offsets, np.fromiter(chain.from_iterable(id_lists), "<u4", offsets[-1])
        )
