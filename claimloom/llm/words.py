"""Vectorized word tokenization and hashing for batches of texts, using NumPy."""

from __future__ import annotations

import sys
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex

# Scripts written without spaces. Each character is treated as a separate word.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def find_run_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive rows with equal `keys`."""
    is_edge = np.ones(len(keys[0]) + 1, bool)
    is_edge[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_edge[:-1]), np.flatnonzero(is_edge[1:])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@cache
def _all_characters() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


@cache
def character_class(pattern: str) -> np.ndarray:
    """Build a boolean lookup table of the code points that match a single-character pattern."""
    table = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(f"{pattern}+", _all_characters()):
        table[match.start() : match.end()] = True
    return table


@cache
def character_hashes() -> np.ndarray:
    """Build a lookup table of case-insensitive hashes, indexed by code point."""
    lower_codes = np.arange(sys.maxunicode + 1, dtype=np.uint64)
    upper_codes = np.flatnonzero(character_class(r"[\p{Lu}\p{Lt}]"))
    lower_codes[upper_codes] = [ord(chr(code).lower()[0]) for code in upper_codes]
    return mix64(lower_codes + np.uint64(_HASH_BASE))


class SpanHasher:
    """Polynomial rolling hash of any span in constant time. Equal spans get equal hashes, even across sequences."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._unscale = np.uint64(pow(_HASH_BASE, -len(values), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._unscale
        )


class Words:
    """A batch of texts tokenized into words (runs of letters, marks and digits). Null texts have no words.

    `codes` holds the code points of all texts, with a newline before and after each. Word `i` is
    `codes[starts[i]:ends[i]]` and belongs to the text at index `owners[i]`.
    """

    def __init__(self, texts: pa.Array, word_char_pattern: str = _WORD_CHARACTER):
        strings = texts.fill_null("").to_pylist()
        self.text_count = len(strings)
        self.text_starts = np.cumsum([1, *(len(string) + 1 for string in strings)])
        self.codes = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)

        is_word_char = character_class(word_char_pattern)[self.codes]
        is_joinable = is_word_char & ~character_class(_UNSPACED_SCRIPTS)[self.codes]
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        self.starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owners = np.repeat(np.arange(self.text_count), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hash_characters(self) -> SpanHasher:
        """A case-insensitive hasher for spans of `codes`."""
        return SpanHasher(character_hashes()[self.codes])

    @cached_property
    def hashes(self) -> np.ndarray:
        """The case-insensitive hash of each word."""
        return self.hash_characters(self.starts, self.ends)

    def sections(self, separator: str) -> np.ndarray:
        """Return each word's section index, in ascending order. The `separator` pattern must match a newline."""
        next_word_idx = np.searchsorted(
            self.starts, np.flatnonzero(character_class(separator)[self.codes])
        )
        return (
            np.cumsum(np.bincount(next_word_idx, minlength=len(self) + 1)[:-1] > 0) - 1
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words that lies within a single text."""
        return np.flatnonzero(
            self.owners[width - 1 :] == self.owners[: max(len(self) - width + 1, 0)]
        )

    def spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word ranges to zero-based start and end code point offsets within their texts."""
        text_offsets = self.text_starts[self.owners[first_words]]
        return (
            self.starts[first_words] - text_offsets,
            self.ends[last_words] - text_offsets,
        )

    def punctuated_spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets from `spans`, extended to include trailing punctuation."""
        start, end = self.spans(first_words, last_words)
        spaces = np.flatnonzero(character_class(r"\s")[self.codes])
        next_space = spaces[np.searchsorted(spaces, self.ends[last_words])]
        next_word = np.append(self.starts, len(self.codes))[last_words + 1]
        return start, end + np.minimum(next_space, next_word) - self.ends[last_words]

    def within(
        self, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each span in the texts at `text_idx`. Inverse of `spans`."""
        text_offsets = self.text_starts[text_idx]
        return (
            np.searchsorted(self.starts, text_offsets + start),
            np.searchsorted(self.starts, text_offsets + end) - 1,
        )


class HashIndex:
    """A lookup index over a fixed array of distinct 64-bit hashes, optimized for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        bits = max(len(hashes).bit_length() + 5, 16)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each match in `hashes` and in the indexed array."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        positions = np.searchsorted(self._sorted, hashes[candidates]).clip(
            max=len(self._sorted) - 1
        )
        is_match = self._sorted[positions] == hashes[candidates]
        return candidates[is_match], self._order[positions[is_match]]
