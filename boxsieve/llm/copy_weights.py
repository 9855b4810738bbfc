"""Soft deduplication: weight texts so that each group of exact or near duplicates sums to about 1.

Exact duplicates are counted by a 64-bit hash. The size of each distinct text's near-duplicate group
is estimated from its MinHash signature, in which each value (the ``mark`` column) combines two
min-hashes over all of the text's shingles (Broder, 1997). Texts with Jaccard similarity ``s`` share
a given value with probability ``s ** 2``. Texts are counted per value and never compared pairwise,
so the cost is linear in the group size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxsieve.llm.jaccard import SHINGLE_WORDS
from boxsieve.llm.words import (
    ngram_keys,
    lengths_to_offsets,
    word_positions,
    iter_text_slices,
    split_words,
    sanitize_text,
)
from boxsieve.skew import lookup_join
from boxsieve.storage import ScratchDir, shuffle_cleanup

N_MINHASHES = 32
#: A common line yields fewer shared MinHash values than this; near duplicates share many more.
MIN_SHARED_MINHASHES = 6

_HASH_MULTIPLIERS = np.array(
    [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(2 * N_MINHASHES)],
    np.uint64,
).reshape(N_MINHASHES, 2)


def compute_text_weights(
    documents: DataFrame, trusted_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return each row's ``text``, its ``weight`` in the corpus and its ``trusted_weight``.

    Rows with identical text share a total weight of 1 divided by the size of their near-duplicate
    group. If ``trusted_df`` contains the ``doc_id`` of any of them, they also share a trusted weight
    of 1 divided by the number of trusted texts in the group. Trust does not propagate to near
    duplicates, whose changes may be spam.
    """

    @F.arrow_udf("array<long>")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_minhashes(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    texts_df = documents.select("doc_id", sanitize_text().alias("text"))
    texts_df = texts_df.withColumn("digest", F.xxhash64("text"))
    trusted_ids_df = trusted_df.select(
        "doc_id", F.lit(True).alias("trusted")
    ).distinct()
    with shuffle_cleanup(documents.sparkSession):
        signatures_df = texts_df.select(
            "doc_id", "digest", minhash_udf("text").alias("marks")
        )
        distinct_df = lookup_join(
            signatures_df, trusted_ids_df, ["doc_id"], ["digest"], "left"
        ).groupBy("digest")
        distinct_df = distinct_df.agg(
            F.count("*").alias("n_rows"),
            (F.count("trusted") > 0).alias("trusted"),
            F.first("marks").alias("marks"),
        )
        distinct_df = scratch.write(distinct_df)
        weights_df = distinct_df.join(
            _estimate_duplicate_group_sizes(distinct_df, scratch), "digest", "left"
        ).selectExpr(
            "digest",
            "1 / n_rows / greatest(n_texts, 1) AS weight",
            "int(trusted) / n_rows / greatest(n_trusted, 1) AS trusted_weight",
        )
        weights_df = scratch.write(
            weights_df.filter("weight < 1 OR trusted_weight > 0")
        )
    return lookup_join(texts_df, weights_df, ["digest"], how="left").selectExpr(
        "text", "nvl(weight, 1) AS weight", "nvl(trusted_weight, 0) AS trusted_weight"
    )


def _estimate_duplicate_group_sizes(
    distinct_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Estimate the number of texts and trusted texts in each text's near-duplicate group.

    Each estimate is the k-th largest count among the text's shared MinHash values, where k is
    ``MIN_SHARED_MINHASHES``.
    """

    def kth_largest(count_col: str) -> Column:
        sorted_desc = F.sort_array(F.collect_list(count_col), asc=False)
        return F.get(sorted_desc, MIN_SHARED_MINHASHES - 1).alias(count_col)

    minhashes_df = distinct_df.select(
        "digest", "trusted", F.explode("marks").alias("mark")
    )
    counts_df = minhashes_df.groupBy("mark").agg(
        F.count("*").alias("n_texts"), F.count_if("trusted").alias("n_trusted")
    )
    shared_df = lookup_join(
        minhashes_df,
        scratch.write(counts_df.filter("n_texts > 1")),
        ["mark"],
        ["digest"],
    )
    return shared_df.groupBy("digest").agg(
        kth_largest("n_texts"), kth_largest("n_trusted")
    )


def _compute_minhashes(texts: pa.Array) -> pa.ListArray:
    """Return the MinHash signature of each text, or an empty list for a text without words.

    Shingles that end at a text's first few words are shorter than ``SHINGLE_WORDS``.
    """
    words = split_words(pc.ascii_lower(texts))
    positions = word_positions(words.lengths)
    shingles = np.empty(len(positions), np.uint64)
    for n_preceding, keys in enumerate(ngram_keys(words.hashes(), SHINGLE_WORDS)):
        np.copyto(shingles, keys, where=positions >= n_preceding)
    has_words = words.lengths > 0
    starts = lengths_to_offsets(words.lengths)[:-1][has_words]
    signatures = np.zeros((len(starts), N_MINHASHES), np.uint64)
    for (hash_index, _), multiplier in np.ndenumerate(_HASH_MULTIPLIERS):
        signatures[:, hash_index] += np.minimum.reduceat(shingles * multiplier, starts)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(has_words * N_MINHASHES), signatures.ravel().view(np.int64)
    )
