"""Regex splitting that matches tiktoken, whose Unicode tables may be older.

The ``regex`` module treats a recently added Unicode letter as a letter, but tiktoken treats it as
an unassigned code point and ends the word there. tiktoken is only used to find those code points.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import cache

import regex
import tiktoken

#: A code point that no version of Unicode will ever assign.
_NONCHARACTER = chr(0xFFFF)


@cache
def too_new_characters() -> str:
    """Return the characters that are assigned in the ``regex`` module but not in tiktoken."""
    planes = (
        range(start, start + 0x10000) for start in range(0, sys.maxunicode, 0x10000)
    )
    assigned = "".join(
        regex.sub(r"[\p{Cn}\p{Cs}]+", "", "".join(map(chr, plane))) for plane in planes
    )
    # With a byte-only vocabulary, the token ids are the UTF-8 bytes of the pattern's matches.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(assigned)).decode()


def make_splitter(pattern: str, unassigned: str) -> Callable[[str], list[str]]:
    """Return a function that finds all matches, treating the given characters as unassigned."""
    compiled = regex.compile(pattern)
    chars_to_mask = frozenset(unassigned)

    def split(text: str) -> list[str]:
        if text.isascii() or chars_to_mask.isdisjoint(text):
            return compiled.findall(text)
        masked = "".join(
            _NONCHARACTER if char in chars_to_mask else char for char in text
        )
        return [
            text[match.start() : match.end()] for match in compiled.finditer(masked)
        ]

    return split
