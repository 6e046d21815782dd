"""Test token encoding and hash grouping against pure Python. The garbled texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from haulscope.llm.keys import assign_buckets, group_keys
from haulscope.llm.words import TokenizedTexts, hash_strings_64, flatten_to_bytes
from tests.llm.corpus import random_text, split

NEAR_DUPLICATE_WORDS = [
    f"{'a' * n}{suffix}"
    for n in range(20)
    for suffix in ("a", "b", "\0", "\0\0", "é", "\x0f")
]


def make_garbled_text(seed):
    return "".join(
        random.Random(seed).choices("aab\0\x08\x0e\x1f\x85\xa0é \t\n\v\f\r", k=seed)
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None, "", " \n"],
        ["one"],
        ["ab", "cd", None, "abcd", " ".join(NEAR_DUPLICATE_WORDS * 2)],
        [make_garbled_text(n) for n in range(300)],
        [random_text(n, 20_000, vocabulary=30_000) for n in range(4)],
    ],
)
def test_words_are_encoded_in_first_occurrence_order(texts):
    tokenized = TokenizedTexts.of(
        pa.array(["cut off", *texts, "cut off"], pa.string())[1:-1]
    )
    expected = [word for text in texts for word in split(text)]
    assert tokenized.vocabulary.to_pylist() == list(dict.fromkeys(expected))
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == expected
    assert tokenized.lengths.tolist() == [len(split(text)) for text in texts]


def test_word_hashes_are_unique_and_uniformly_distributed():
    words = pa.array(
        [
            *NEAR_DUPLICATE_WORDS,
            *(f"{n:0{width}d}" for n in range(10**5) for width in (5, 12)),
        ]
    )
    hashes = hash_strings_64(words)
    assert len(set(hashes.tolist())) == len(words)
    assert [
        hash_strings_64(pa.array([word]))[0] for word in NEAR_DUPLICATE_WORDS
    ] == list(hashes[: len(NEAR_DUPLICATE_WORDS)])
    for bits in (hashes >> 60, hashes & 15):
        assert np.bincount(bits.astype(int)) == pytest.approx(
            [len(words) / 16] * 16, rel=0.05
        )


def test_flatten_to_bytes_respects_slice_bounds():
    data, offsets = flatten_to_bytes(pa.array(["no", "é", "", "yes", "no"])[1:4])
    assert data.tobytes() == "éyes".encode() and offsets.tolist() == [0, 2, 2, 5]


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_keys_differing_only_in_low_bits_form_separate_groups(count):
    high_bits, low_bits = np.random.default_rng(0).integers(
        16, size=(2, count), dtype=np.uint64
    )
    keys = high_bits << 60 | low_bits
    order, offsets = group_keys(keys)
    assert np.array_equal(order, np.argsort(keys, kind="stable"))
    assert np.array_equal(np.diff(offsets), np.unique(keys, return_counts=True)[1])
    assert np.array_equal(assign_buckets(keys, 16), high_bits)
