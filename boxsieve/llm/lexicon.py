"""A worker's memory of the words that it has encoded, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.list_(pa.int32())


class WordTokenCache:
    """Token ids by word, in Arrow arrays of ``max_bytes`` at most.

    An entry takes about a fifth of what it would in a dictionary of Python objects. Frequent words
    tend to come first, so a full lexicon simply learns no more.
    """

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._entries = pa.schema(
            {"word": pa.binary(), "ids": TOKEN_IDS_TYPE}
        ).empty_table()
        self.n_bytes = 0

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the ids of distinct words, of which only the unknown ones go to ``encode``."""
        places = pc.index_in(self._entries["word"], value_set=words)
        known = pa.table({"place": places, "ids": self._entries["ids"]}).filter(
            places.is_valid()
        )
        rows = np.full(len(words), -1, np.int32)
        rows[known["place"].to_numpy()] = np.arange(len(known))
        unknown = np.flatnonzero(rows < 0)
        rows[unknown] = np.arange(len(known), len(words))

        new_words = words.take(unknown)
        new_ids = encode(new_words)
        self._learn(pa.table({"word": new_words, "ids": new_ids}))
        return pa.concat_arrays([*known["ids"].chunks, new_ids]).take(rows)

    def _learn(self, entries: pa.Table) -> None:
        if len(entries) and self.n_bytes + entries.nbytes <= self._max_bytes:
            self._entries = pa.concat_tables([self._entries, entries])
            self.n_bytes += entries.nbytes


def concat_word_token_ids(per_word: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Join the ids of consecutive words into a list per text, given the texts' first words."""
    return pa.ListArray.from_arrays(per_word.offsets.take(bounds), per_word.values)
