"""SQL expressions for masks: sets of classes, stored as arrays of 64-bit words.

The class of rank ``c`` is bit ``c % 64`` of word ``c // 64``, so any number of classes fits.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

WORD_BITS = 64


@dataclass(frozen=True)
class MaskLayout:
    """Writes mask expressions word by word, which keeps them inside generated code."""

    n_classes: int

    @property
    def words(self) -> range:
        return range(max(1, -(-self.n_classes // WORD_BITS)))

    def full_word(self, word: int) -> str:
        """One word of the mask that holds every class."""
        n_bits = self.n_classes - word * WORD_BITS
        return "-1L" if n_bits >= WORD_BITS else f"{(1 << n_bits) - 1}L"

    def class_bit(self, class_index: str, word: int) -> str:
        """One word of the mask that holds only the class of rank ``class_index``."""
        bit = f"shiftleft(1L, {class_index} % {WORD_BITS})"
        return f"if({class_index} div {WORD_BITS} = {word}, {bit}, 0L)"

    def intersection(self, *masks: str) -> str:
        """The classes common to ``masks``. A null mask rules out no class."""
        return array_sql(
            " & ".join(
                [self.full_word(word), *(f"nvl({mask}[{word}], -1L)" for mask in masks)]
            )
            for word in self.words
        )

    def size(self, mask: str) -> str:
        """The number of classes in ``mask``."""
        counts = (f"bit_count({mask}[{word}])" for word in self.words)
        return f"bigint({' + '.join(counts)})"

    def holds(self, mask: str, class_index: str) -> str:
        """Whether ``mask`` holds the class of rank ``class_index``."""
        word = f"{mask}[int({class_index} div {WORD_BITS})]"
        return f"getbit({word}, {class_index} % {WORD_BITS}) = 1"

    def text(self, mask: str) -> str:
        """``mask`` as one '0' or '1' per class, by ascending label."""
        digits = (
            f"reverse(lpad(bin({mask}[{word}]), {WORD_BITS}, '0'))"
            for word in self.words
        )
        return f"substring(concat({', '.join(digits)}), 1, {self.n_classes})"


def array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
