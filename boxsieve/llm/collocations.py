"""Exact frequent phrase counting and collocation ranking.

Texts are ASCII-lowercased, then split into *clauses* at punctuation and line breaks, and into
*words* at spaces and tabs. A *phrase* is a word n-gram within one clause, joined by single spaces.
All occurrences are counted, including overlapping ones, separately for each language.

1. Frequent words are assigned ids by frequency rank, and texts are encoded as blocks of those ids.
2. Adjacent id pairs are counted in tiles; see ``pair_tiles``.
3. Frequent pairs are in turn assigned ids by rank, which are stored in the blocks. A longer phrase
   is then again a pair, of a phrase and a word. It is counted only where both its prefix and suffix
   are frequent phrases, which any frequent phrase must satisfy (Apriori pruning).

No vocabulary is broadcast or collected, so the number of words and languages is unbounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import union_all
from boxsieve.llm.packing import LARGE_ROW_WRITE_OPTIONS, encode_varints, decode_varints
from boxsieve.llm.pair_tiles import Pairs, assign_frequency_ids
from boxsieve.llm.words import split_batches, split_words, sanitize_text
from boxsieve.ordering import with_row_number
from boxsieve.skew import lookup_join, salted_join
from boxsieve.storage import ScratchDir, shuffle_cleanup, materialize

MIN_COUNT = 10
MAX_WORDS = 3
NESTED_PERCENT = 50
MAX_SCORE = 1_000_000
UNKNOWN_LANGUAGE = "und"

CLAUSE_DELIMITERS = ".,;:!?\n\v\f\r"
WORD_DELIMITERS = " \t" + CLAUSE_DELIMITERS

_IS_WORD_BYTE = bytes(chr(byte) not in WORD_DELIMITERS for byte in range(256))
_IS_CLAUSE_DELIMITER = np.array([chr(byte) in CLAUSE_DELIMITERS for byte in range(256)])
# Within a block, codes and ids start at 1. A 0 marks a clause end or an infrequent word or phrase.
_TOKENIZED_SCHEMA = "block long, codes binary, vocabulary array<struct<lang string, word string, count long>>"
_BLOCK_SCHEMA = "block long, n_pairs long, words binary, phrases binary"


@dataclass(frozen=True)
class PhraseCounts:
    """The frequent phrases of a corpus, including single words."""

    #: ``lang``, ``phrase``, ``n_words`` and ``count``.
    phrases: DataFrame
    #: ``lang`` and ``total``, the language's word count, including infrequent words.
    totals: DataFrame


def count_phrases(
    documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS
) -> PhraseCounts:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    ``documents`` must have ``lang`` and ``text`` columns. A null language defaults to ``und``. Rows
    are not deduplicated, and ids are ignored. Null and blank texts contribute nothing, so an empty
    input or a language without words yields no rows.
    """
    spark = documents.sparkSession
    lang_col = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE))
    texts_df = documents.select(lang_col.alias("lang"), sanitize_text().alias("text"))
    with ScratchDir(spark) as scratch, shuffle_cleanup(spark):
        with ScratchDir(spark) as tokenize_scratch:
            tokenized_df = tokenize_scratch.write(
                texts_df.mapInArrow(_tokenize_blocks, _TOKENIZED_SCHEMA),
                options=LARGE_ROW_WRITE_OPTIONS,
            )
            vocab_df = tokenized_df.select("block", F.posexplode("vocabulary"))
            vocab_df = vocab_df.selectExpr(
                "block AS sender", "pos + 1 AS code", "col.*"
            )
            totals_df = materialize(
                vocab_df.groupBy("lang").agg(F.sum("count").alias("total"))
            )
            words_df = vocab_df.groupBy("word", "lang").agg(
                F.sum("count").alias("count")
            )
            words_df = tokenize_scratch.write(
                words_df.filter(F.col("count") >= min_count)
            )
            words_df = assign_frequency_ids(words_df, ["word", "lang"], scratch)
            code_to_id_df = vocab_df.join(words_df, ["word", "lang"]).select(
                "sender", "code", "id"
            )
            cogrouped = (
                tokenized_df.drop("vocabulary")
                .groupBy("block")
                .cogroup(code_to_id_df.groupBy("sender"))
            )
            blocks_df = scratch.write(
                cogrouped.applyInArrow(_with_word_ids, _BLOCK_SCHEMA),
                (),
                LARGE_ROW_WRITE_OPTIONS,
            )

        ngram_dfs = [
            words_df.withColumns({"phrase": F.col("word"), "n_words": F.lit(1)})
        ]
        for n_words in range(2, max_words + 1):
            if ngram_dfs[-1].isEmpty():
                break
            pairs = Pairs(
                blocks_df,
                partial(_generate_candidates, n_words=n_words),
                ngram_dfs[-1],
                words_df,
            )
            frequent_df = pairs.count(min_count, scratch)
            if n_words < max_words:
                frequent_df = assign_frequency_ids(
                    frequent_df, ["left", "right"], scratch
                )
                blocks_df = pairs.map_with_ids(
                    frequent_df, _with_phrase_ids, _BLOCK_SCHEMA, scratch
                )
                blocks_df = scratch.write(blocks_df, options=LARGE_ROW_WRITE_OPTIONS)
            ngram_dfs.append(
                scratch.write(_with_phrase_text(frequent_df, ngram_dfs[-1], words_df))
            )
        phrases_df = union_all(
            df.select("lang", "phrase", "n_words", "count") for df in ngram_dfs
        )
        return PhraseCounts(materialize(phrases_df), totals_df)


def rank_collocations(
    counts: PhraseCounts, nested_percent: int = NESTED_PERCENT
) -> DataFrame:
    """Rank each language's multi-word phrases by how strongly their parts are associated.

    Each two-way split of a phrase scores ``floor(MAX_SCORE * count ** 2 / (left_count *
    right_count))``, in exact arithmetic. The lowest-scoring split is used, or the first on a tie.
    A phrase is dropped if a longer frequent phrase containing it has at least ``nested_percent``
    percent of its count. Score ties are broken by descending count, then by the phrase's UTF-8
    bytes.

    Returns ``lang``, ``rank`` (1-based), ``phrase``, ``count``, ``left_count``, ``right_count``,
    ``total`` and ``score``.
    """
    spark = counts.phrases.sparkSession
    with ScratchDir(spark) as scratch, shuffle_cleanup(spark):
        scored_df = _score_weakest_splits(
            _drop_nested_phrases(counts.phrases, nested_percent),
            counts.phrases,
            scratch,
        )
        sort_cols = ["lang", F.desc("score"), F.desc("count"), "phrase"]
        numbered_df = with_row_number(
            scratch.write(scored_df), sort_cols, "place", scratch
        )
        languages_df = numbered_df.groupBy("lang").agg(
            F.min("place").alias("first_place")
        )
        languages_df = scratch.write(languages_df.join(counts.totals, "lang"))
        output_cols = ["phrase", "count", "left_count", "right_count", "total", "score"]
        numbered_df = lookup_join(numbered_df, languages_df, ["lang"], ["place"])
        return materialize(
            numbered_df.selectExpr(
                "lang", "place - first_place + 1 AS rank", *output_cols
            )
        )


def _drop_nested_phrases(phrases_df: DataFrame, percent: int) -> DataFrame:
    """Keep multi-word phrases unless a containing phrase has at least ``percent``% of their count.

    A phrase is at least as frequent as any phrase containing it, so it is enough to check the
    phrases that are one word longer.
    """
    subphrases = (
        F.expr(f"substring_index(phrase, ' ', {n})")
        for n in ("n_words - 1", "1 - n_words")
    )
    longer_df = phrases_df.filter("n_words > 2").withColumn(
        "phrase", F.explode(F.array(*subphrases))
    )
    longer_df = longer_df.groupBy("phrase", "lang").agg(
        F.max("count").alias("longer_count")
    )
    joined_df = phrases_df.filter("n_words > 1").join(
        longer_df, ["phrase", "lang"], "left"
    )
    return joined_df.filter(f"nvl(100 * longer_count < {percent} * count, true)").drop(
        "longer_count"
    )


def _score_weakest_splits(
    candidates_df: DataFrame, phrases_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the lowest-scoring split of each candidate phrase.

    Common words occur in many phrases and skew the join keys, so the joins are salted.
    """
    splits_df = candidates_df.withColumn(
        "cut", F.expr("explode(sequence(1, n_words - 1))")
    )
    for side, n_words in ("left", "cut"), ("right", "cut - n_words"):
        part_counts_df = phrases_df.selectExpr(
            "phrase AS part", "lang", f"count AS {side}_count"
        )
        part_expr = f"substring_index(phrase, ' ', {n_words}) AS part"
        splits_df = scratch.write(splits_df).selectExpr("*", part_expr)
        splits_df = salted_join(
            splits_df, part_counts_df, ["part", "lang"], ["phrase"]
        ).drop("part")
    count, left_count, right_count = (
        F.col(f"{prefix}count").cast("decimal(19)")
        for prefix in ("", "left_", "right_")
    )
    score = F.call_function(
        "div", count * count * MAX_SCORE, left_count * right_count
    ).alias("score")
    weakest_split = F.min(F.struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    group_cols = ["phrase", "lang", "count"]
    return (
        splits_df.groupBy(*group_cols)
        .agg(weakest_split)
        .select(*group_cols, "weakest.*")
    )


def _with_phrase_text(
    pairs_df: DataFrame, prefixes_df: DataFrame, words_df: DataFrame
) -> DataFrame:
    """Add ``lang``, ``phrase`` and ``n_words`` to (prefix phrase id, word id) pairs."""
    left_df = prefixes_df.selectExpr(
        "id AS left", "lang", "phrase", "n_words + 1 AS n_words"
    )
    pairs_df = salted_join(pairs_df, left_df, ["left"], ["right"])
    pairs_df = salted_join(
        pairs_df, words_df.selectExpr("id AS right", "word"), ["right"], ["left"]
    )
    return pairs_df.withColumn("phrase", F.concat_ws(" ", "phrase", "word")).drop(
        "word"
    )


def _tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize texts into blocks, each with a local vocabulary kept small by sorting on language."""
    slices = split_batches(batch.sort_by("lang") for batch in batches)
    for block_id, documents in enumerate(slices, TaskContext.get().partitionId() << 32):
        words = split_words(pc.ascii_lower(documents["text"]), _IS_WORD_BYTE)
        languages = documents["lang"].dictionary_encode()
        lang_codes = np.repeat(
            languages.indices.to_numpy().astype(np.int64), words.lengths
        )
        lang_word_keys = pa.array(lang_codes << 32 | words.codes).dictionary_encode()
        lang_codes, word_codes = np.divmod(
            lang_word_keys.dictionary.to_numpy(), 1 << 32
        )
        codes = lang_word_keys.indices.to_numpy()
        vocabulary = pa.record_batch(
            {
                "lang": languages.dictionary.take(lang_codes),
                "word": words.vocabulary.take(word_codes).cast(pa.string()),
                "count": np.bincount(codes),
            }
        ).to_struct_array()
        clause_ends = np.append(
            np.flatnonzero(_IS_CLAUSE_DELIMITER[words.data]), words.offsets
        )
        codes = np.insert(
            codes + 1, np.unique(np.searchsorted(words.starts, clause_ends)), 0
        )
        yield pa.record_batch(
            {
                "block": [block_id],
                "codes": _pack_column(codes),
                "vocabulary": pa.ListArray.from_arrays(
                    [0, len(vocabulary)], vocabulary
                ),
            }
        )


def _with_word_ids(block: pa.Table, known: pa.Table) -> pa.Table:
    codes = _unpack_column(block["codes"])
    code_to_id = np.zeros(codes.max() + 1, np.int64)
    code_to_id[known["code"].to_numpy()] = known["id"].to_numpy()
    word_ids = code_to_id[codes]
    columns = (
        block["block"],
        [len(_find_extensible_positions(word_ids))],
        _pack_column(word_ids),
        pa.nulls(1, pa.binary()),
    )
    return pa.table(list(columns), names=["block", "n_pairs", "words", "phrases"])


def _with_phrase_ids(block: pa.Table, ids: np.ndarray) -> pa.Table:
    """Store the id of each phrase from :func:`_generate_candidates` at its start position."""
    prefix_ids = _get_longest_phrase_ids(block)
    phrase_ids = np.zeros_like(prefix_ids)
    phrase_ids[_find_extensible_positions(prefix_ids)] = ids
    columns = (
        block["block"],
        [len(_find_extensible_positions(phrase_ids))],
        block["words"],
        _pack_column(phrase_ids),
    )
    return pa.table(list(columns), names=block.column_names)


def _generate_candidates(
    block: pa.RecordBatch | pa.Table, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix ids and last-word ids of the candidate phrases of length ``n_words``."""
    prefix_ids = _get_longest_phrase_ids(block)
    word_ids = prefix_ids if n_words == 2 else _unpack_column(block["words"])
    starts = _find_extensible_positions(prefix_ids)
    return prefix_ids[starts], word_ids[starts + n_words - 1]


def _get_longest_phrase_ids(block: pa.RecordBatch | pa.Table) -> np.ndarray:
    return _unpack_column(block["words" if block["phrases"].null_count else "phrases"])


def _find_extensible_positions(phrase_ids: np.ndarray) -> np.ndarray:
    """Return the positions ``i`` where frequent phrases start at both ``i`` and ``i + 1``."""
    return np.flatnonzero((phrase_ids[:-1] > 0) & (phrase_ids[1:] > 0))


def _pack_column(values: np.ndarray) -> list[bytes]:
    return [encode_varints(values)[0].tobytes()]


def _unpack_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return decode_varints(np.frombuffer(column[0].as_buffer(), np.uint8))
