"""Texts as arrays of word codes, for the operators that work with NumPy inside their tasks."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A word of up to so many bytes fits into two 64-bit numbers, along with its length.
_MAX_SHORT_WORD_BYTES = 15
_MASKS = (
    np.tri(_MAX_SHORT_WORD_BYTES + 2, _MAX_SHORT_WORD_BYTES + 1, -1, np.uint8) * 255
).view("<u8")
_WORDS_AT_ONCE = 2**14


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, end to end. A word is a run without ASCII white space.

    Text ``i`` has the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``; a null has none.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        nothing, space = (pa.scalar(gap, pa.large_binary()) for gap in (b"", b" "))
        texts = texts.cast(pa.large_binary()).fill_null(nothing)
        letters, bounds = flatten_to_bytes(
            pc.binary_join_element_wise(texts, nothing, space)
        )
        edges = np.flatnonzero(
            np.diff((letters == 0x20) | (letters - 0x09 < 5), prepend=True)
        )
        firsts = _first_occurrences(letters, edges)
        distinct = np.flatnonzero(firsts == np.arange(len(firsts)))
        codes = np.empty(len(firsts), np.intp)
        codes[distinct] = np.arange(len(distinct))
        vocabulary = _take_words(letters, edges, distinct).cast(pa.string())
        return cls(vocabulary, codes.take(firsts), np.searchsorted(edges, bounds) // 2)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def positions(self) -> np.ndarray:
        """For each word, how many precede it in its text."""
        return indices_within_runs(self.lengths)

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each word, how many its text has from there on."""
        return self.lengths[self.owners] - self.positions


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def indices_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... starting anew for each run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def as_bytes(strings: pa.Array) -> np.ndarray:
    """The UTF-8 form of each string, as Python objects."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets of the strings in them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, letters = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(letters or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings_128(strings: pa.Array) -> np.ndarray:
    """A 128-bit hash of each string, as two rows of 64-bit numbers."""
    digests = np.fromiter(
        map(xxhash.xxh3_128_digest, as_bytes(strings)), "S16", len(strings)
    )
    return digests.view("<u8").reshape(-1, 2).T.copy()


def hash_strings_64(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string. Only long ones become Python objects on the way."""
    letters, offsets = flatten_to_bytes(strings)
    lengths = np.diff(offsets)
    keys = np.full(len(strings), _HASH_MULTIPLIER)
    for half in _pack_word_keys(
        _sliding_16_byte_windows(letters), offsets[:-1], lengths
    ).T:
        keys = mix_bits(mix_bits(mix_bits(keys + half)))
        keys ^= keys >> 32
    long = np.flatnonzero(lengths > _MAX_SHORT_WORD_BYTES)
    keys[long] = hash_strings_128(strings.take(long))[0]
    return keys


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers, whose high bits depend on all input bits."""
    return (values ^ (values >> np.uint64(31))) * _HASH_MULTIPLIER


def _take_words(
    letters: np.ndarray, edges: np.ndarray, numbers: np.ndarray
) -> pa.Array:
    """Some of the words whose starts and ends alternate in ``edges``."""
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(letters)]
    pieces = pa.Array.from_buffers(pa.large_string(), max(len(edges) - 1, 0), buffers)
    return pieces.take(2 * numbers)


def _sliding_16_byte_windows(letters: np.ndarray) -> np.ndarray:
    """The sixteen bytes from each place on."""
    padded = np.concatenate([letters, np.zeros(16, np.uint8)])
    return np.ndarray(len(letters) + 1, "V16", padded, strides=(1,))


def _pack_word_keys(
    sixteens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Two numbers per word. A short word shares them with no other."""
    pairs = sixteens[starts].view("<u8").reshape(-1, 2)
    lengths = np.minimum(lengths, _MAX_SHORT_WORD_BYTES + 1)
    pairs &= _MASKS.take(lengths, axis=0)
    pairs.view(np.uint8)[:, _MAX_SHORT_WORD_BYTES] = lengths
    return pairs


def _first_occurrences(letters: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each word, the number of the first that is spelled like it.

    A word is compared with the first one of its hash slot. Only the few that differ from it, and
    the long ones, are handled as strings.
    """
    count = len(edges) // 2
    sixteens = _sliding_16_byte_windows(letters)
    bits = count.bit_length()
    holders = np.full(1 << bits, count, np.min_scalar_type(count))
    pairs = np.empty((count, 2), np.uint64)
    firsts = np.empty(count, np.intp)
    unsettled = np.empty(count, bool)
    for start in range(0, count, _WORDS_AT_ONCE):
        part = slice(start, start + _WORDS_AT_ONCE)
        starts, stops = edges.reshape(-1, 2)[part].T
        lengths = stops - starts
        pairs[part] = own = _pack_word_keys(sixteens, starts, lengths)
        slots = (mix_bits(own[:, 0] * _HASH_MULTIPLIER + own[:, 1]) >> 64 - bits).view(
            np.int64
        )
        np.minimum.at(
            holders, slots, np.arange(start, start + len(own), dtype=holders.dtype)
        )
        firsts[part] = holders.take(slots)
        own ^= pairs.take(firsts[part], axis=0)
        unsettled[part] = (own[:, 0] | own[:, 1] != 0) | (
            lengths > _MAX_SHORT_WORD_BYTES
        )

    rest = np.flatnonzero(unsettled)
    codes = _take_words(letters, edges, rest).dictionary_encode().indices.to_numpy()
    is_new = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    firsts[rest] = rest[is_new][codes]
    return firsts
