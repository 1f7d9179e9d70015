"""Tokenize texts into templates, replacing numbers, names, units and pronouns with typed placeholders."""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa

from claimloom.llm.words import HashIndex, Words, character_class, mix64


class TokenKind(IntEnum):
    """The type of a template token."""

    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3
    PRONOUN = 4


# English words with a fixed token kind, regardless of capitalization or context.
_KNOWN_WORDS = {
    TokenKind.NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
        sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
        million billion half dozen""",
    TokenKind.UNIT: """mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet
        yard yards mile miles mg kg gram grams kilogram kilograms ton tons ounce ounces pound pounds ml liter liters
        litre litres gallon gallons seconds minute minutes hour hours day days week weeks month months year years
        cent cents dollar dollars euro euros yen percent degree degrees mph""",
    TokenKind.PRONOUN: "he she they him her them his hers their himself herself themselves",
    TokenKind.WORD: """a about after all an and are as at be before but by calculate can did do does each every find for
        from given has have how i if in into is it less more of on or per so suppose than that the then there these
        this times to was we were what when where which who why will with you""",
}


@cache
def _build_lexicon() -> tuple[HashIndex, np.ndarray]:
    words = Words(pa.array(_KNOWN_WORDS.values()))
    return HashIndex(words.hashes), np.array(list(_KNOWN_WORDS), np.uint8)[words.owners]


def _classify_words(words: Words) -> np.ndarray:
    """Return the `TokenKind` of each word.

    A leading digit marks a number and a leading capital marks a name. Any other word directly after a number
    is a unit. Lexicon entries override these rules.
    """
    first_chars = words.codes[words.starts]
    kinds = np.zeros(len(words), np.uint8)
    kinds[character_class(r"[\p{Lu}\p{Lt}]")[first_chars]] = TokenKind.NAME
    kinds[character_class(r"\p{N}")[first_chars]] = TokenKind.NUMBER
    lexicon, lexicon_kinds = _build_lexicon()
    known_idx, lexicon_idx = lexicon.find(words.hashes)
    kinds[known_idx] = lexicon_kinds[lexicon_idx]

    after_number_idx = np.flatnonzero(kinds[:-1] == TokenKind.NUMBER) + 1
    prev_ends = words.ends[after_number_idx - 1]
    is_adjacent = (words.starts[after_number_idx] == prev_ends + 1) & (
        words.codes[prev_ends] == ord(" ")
    )
    kinds[
        after_number_idx[is_adjacent & (kinds[after_number_idx] == TokenKind.WORD)]
    ] = TokenKind.UNIT
    kinds[known_idx] = lexicon_kinds[lexicon_idx]
    return kinds


@dataclass(frozen=True)
class Tokens:
    """A token sequence over `Words`. Token `i` spans the words `edges[i]:edges[i + 1]`.

    `hashes` identifies each token; placeholders of the same kind share a hash. `values` holds the hash of the
    text a placeholder replaced. It is 0 for literal words and for pronouns, whose forms do not map one-to-one.
    """

    edges: np.ndarray
    hashes: np.ndarray
    values: np.ndarray
    is_slot: np.ndarray

    @classmethod
    def verbatim(cls, words: Words) -> Tokens:
        """Create one literal token per word, without placeholders."""
        return cls(
            np.arange(len(words) + 1),
            words.hashes,
            np.zeros_like(words.hashes),
            np.zeros(len(words), bool),
        )

    @classmethod
    def template(cls, words: Words) -> Tokens:
        """Tokenize words with typed placeholders.

        Words of the same kind that are one character apart, as in 1,200.50 or Mary Ann, share a placeholder.
        """
        kinds = _classify_words(words)
        same_kind_idx = (
            np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != TokenKind.WORD))
            + 1
        )
        prev_ends = words.ends[same_kind_idx - 1]
        is_edge = np.ones(len(words) + 1, bool)
        is_edge[
            same_kind_idx[
                (words.starts[same_kind_idx] == prev_ends + 1)
                & (words.codes[prev_ends] != ord("\n"))
            ]
        ] = False

        edges = np.flatnonzero(is_edge)
        kinds = kinds[edges[:-1]]
        hashes = np.diff(np.append(np.uint64(0), np.cumsum(words.hashes))[edges])
        is_slot = kinds != TokenKind.WORD
        placeholders = mix64(np.arange(len(TokenKind), dtype=np.uint64))[kinds]
        return cls(
            edges,
            np.where(is_slot, placeholders, hashes),
            hashes * (is_slot & (kinds != TokenKind.PRONOUN)),
            is_slot,
        )
