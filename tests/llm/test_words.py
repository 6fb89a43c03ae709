"""Tests that batched splitting, hashing and encoding match processing each text individually."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, token_ids, tokenizer_path, split_words
from tripledger.llm import arrays, tokens, words
from tripledger.llm.components import label_local_components

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x00\x1c\x85\xa0aAJzΣİé̌́.,'!<|19漢😀",
    "'s",
    "'LL",
    "x" * 9,
    "y" * 40,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def to_word_lists(batch):
    all_words = [
        batch.data[start:end].tobytes().decode()
        for start, end in zip(batch.starts, batch.ends, strict=True)
    ]
    return [
        all_words[start:end]
        for start, end in zip(batch.bounds, batch.bounds[1:], strict=False)
    ]


def load_encoder(name):
    with open(tokenizer_path(name), encoding="utf-8") as file:
        return tokens.Encoder(file.read())


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert (
        encoder.lengths(pa.array(texts, pa.string())).tolist()
        == np.diff(offsets).tolist()
    )
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def wordwise():
    return load_encoder("word_bpe_49k.json")


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    batch = words.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert to_word_lists(batch) == [split_words(text) for text in texts]
    pairs = set(
        zip(
            (word for text in texts for word in split_words(text)),
            batch.hashes().tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_terms_ignore_case_and_punctuation():
    terms = words.split_terms(pa.array(["“Über—ALL”,\xa0it's 4.0。漢字", None, "?!"]))
    assert to_word_lists(terms) == [
        ["über", "all", "it", "s", "4", "0", "漢字"],
        [],
        [],
    ]


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_per_word_encoding_matches_tokenizer(wordwise, texts):
    assert encode_texts(wordwise, texts) == [token_ids(text) for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_special_tokens_and_other_tokenizers_use_full_text_encoding(name):
    texts = ["One  more<|endoftext|> line.\n", "<|ENDOFTEXT|>", None]
    assert encode_texts(load_encoder(name), texts) == [
        token_ids(text, name) for text in texts
    ]


def test_invalid_utf8_is_treated_as_replacement_character(wordwise):
    # The malformed text is synthetic test data.
    invalid_utf8 = pa.array([b"One \xff Two"]).view(pa.string())
    assert to_word_lists(words.split_terms(invalid_utf8)) == [["one", "\ufffd", "two"]]
    assert wordwise.encode(invalid_utf8)[0].tolist() == token_ids("One \ufffd Two")


def test_word_cache_eviction_does_not_change_token_ids(wordwise, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_BYTES", 100)
    for text in (generate_text(seed, 50, vocabulary=80) for seed in range(3)):
        assert encode_texts(wordwise, [text]) == [token_ids(text)]


def test_slices_respect_budget_and_cover_all_rows():
    assert list(arrays.slice_by_budget(np.array([3, 3, 9, 1, 1]), 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_local_component_labels_propagate_along_long_chains():
    nodes = np.random.default_rng(1).permutation(200) + 7
    left = np.delete(np.arange(199), 99)
    assert (
        label_local_components(nodes, left, left + 1).tolist()
        == [nodes[:100].min()] * 100 + [nodes[100:].min()] * 100
    )
