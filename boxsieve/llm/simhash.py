"""SimHash near-duplicate detection (Charikar, 2002) that finds all pairs within a Hamming radius.

A document's *fingerprint* has 64 bits. Each is the majority vote of that bit in the XXH64 hashes of
the document's word shingles, including duplicates. Words are split on ASCII whitespace, with A-Z
lowercased. Two fingerprints share an *edge* if their Hamming distance is at most ``radius``.

1. Exact duplicates have the same fingerprint, so only distinct fingerprints are compared.
2. If the bits are split into ``radius + 1`` blocks, two fingerprints within the radius match in at
   least one block (Manku et al., 2007), so each is assigned to one *group* per block. Oversized
   groups, such as those from large near-duplicate clusters, are split again in the same way. Whole
   groups are then hash-partitioned into *buckets* of bounded size.
3. Each bucket is sorted by popcount and split into *tiles*. Pairs of tiles are compared exactly
   with XOR and popcount, skipping pairs whose popcounts differ by more than the radius.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import union_all
from boxsieve.llm.components import find_connected_components
from boxsieve.llm.documents import select_id_and_text
from boxsieve.llm.words import runs, sanitize_text
from boxsieve.skew import lookup_join, salted_join, with_group_totals
from boxsieve.storage import ScratchDir, shuffle_cleanup, materialize

HAMMING_RADIUS = 2
SHINGLE_WORDS = 3
HASH_SEED = 42

#: These three settings control partitioning and never affect the results. A bucket holds about
#: ``BUCKET_SIZE`` fingerprints, and groups larger than ``MAX_GROUP_SIZE`` are split again.
BUCKET_SIZE = 2048
MAX_GROUP_SIZE = 4096
TILE_SIZE = 512

_N_BITS = 64
#: Matches a chunk of whole words, small enough that 16-bit vote counts cannot overflow.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``fingerprint`` column (long) with each text's SimHash. Requires no shuffle.

    A tied vote gives a 0 bit. A text with fewer than ``shingle_words`` words is treated as a single
    shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs a word at least, not {shingle_words}")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        hashes = (
            _compute_simhash(text.as_py(), shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.fromiter(hashes, np.int64, len(texts)))

    return documents.withColumn("fingerprint", simhash_udf(sanitize_text()))


def near_duplicate_classes(
    documents: DataFrame,
    radius: int = HAMMING_RADIUS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    ``component_id`` is the smallest id in the row's connected component. Each row is clustered by
    its own text, even if its id is duplicated, and blank texts get no special treatment. Rows with
    a null id are included; their ``component_id`` is null only if the whole component has no id.
    """
    spark = documents.sparkSession
    with ScratchDir(spark) as scratch, shuffle_cleanup(spark):
        hashed = with_fingerprints(select_id_and_text(documents), shingle_words)
        hashed = scratch.write(hashed.drop("text"))
        forest = _find_edges(hashed, radius, scratch, every_link=False)
        roots = find_connected_components(forest, scratch).toDF("fingerprint", "root")
        with_roots = salted_join(hashed, roots, ["fingerprint"], ["doc_id"], "left")
        with_roots = scratch.write(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        clusters = with_group_totals(
            with_roots, ["root"], ["doc_id"], component_id=F.min("doc_id")
        )
        return materialize(clusters.select("doc_id", "fingerprint", "component_id"))


def find_similar_fingerprints(df: DataFrame, radius: int = HAMMING_RADIUS) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within the Hamming radius exactly once.

    The columns are ``fingerprint_a`` (the smaller as a signed long), ``fingerprint_b`` and
    ``distance``. Nulls and duplicates in the input are ignored.
    """
    spark = df.sparkSession
    with ScratchDir(spark) as scratch, shuffle_cleanup(spark):
        edges = _find_edges(df, radius, scratch, every_link=True).selectExpr(
            "least(a, b) AS fingerprint_a",
            "greatest(a, b) AS fingerprint_b",
            "bit_count(a ^ b) AS distance",
        )
        return materialize(edges.distinct())


def _compute_simhash(text: bytes, shingle_words: int) -> np.int64:
    """Compute the SimHash chunk by chunk, so memory use does not grow with text length."""
    votes, n_shingles, words = np.zeros(_N_BITS, np.int64), 0, []
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        n_new = max(len(words) - shingle_words + 1, 0)
        votes += _count_bit_votes(
            zip(*(words[start:] for start in range(shingle_words)))
        )
        n_shingles, words = n_shingles + n_new, words[n_new:]
    if words and not n_shingles:
        votes, n_shingles = _count_bit_votes([words]), 1
    return np.packbits(2 * votes > n_shingles, bitorder="little").view("<i8")[0]


def _count_bit_votes(shingles: Iterable[Iterable[bytes]]) -> np.ndarray:
    """Count the shingle hashes that have each bit set, least significant bit first."""
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8), bitorder="little")
    return bits.reshape(-1, _N_BITS).sum(axis=0, dtype=np.uint16)


def _find_edges(
    df: DataFrame, radius: int, scratch: ScratchDir, every_link: bool
) -> DataFrame:
    """Return edges ``(a, b)`` between fingerprints: all of them, or a spanning forest per bucket."""
    if not 0 <= radius < _N_BITS:
        raise ValueError(f"the radius must be from 0 to {_N_BITS - 1}, not {radius}")

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        fingerprints = np.unique(bucket["fingerprint"].to_numpy()).view(np.uint64)
        fingerprints = fingerprints[
            np.argsort(np.bitwise_count(fingerprints), kind="stable")
        ]
        tile_edges = _iter_tile_edges(fingerprints, radius)
        edges = (
            np.hstack(list(tile_edges))
            if every_link
            else _build_spanning_forest(len(fingerprints), tile_edges)
        )
        return pa.table(list(fingerprints.view(np.int64)[edges]), names=["a", "b"])

    distinct_df = scratch.write(df.select("fingerprint").dropna().distinct())
    buckets = _assign_buckets(distinct_df, radius, scratch).groupBy("bucket")
    return buckets.applyInArrow(find_bucket_edges, "a long, b long")


def _assign_buckets(
    distinct_df: DataFrame, radius: int, scratch: ScratchDir
) -> DataFrame:
    """Return ``(bucket, fingerprint)`` rows such that any pair within the radius shares a bucket."""
    pending = distinct_df.selectExpr("fingerprint", "0L AS mask")
    assigned = []
    n_rows = 0
    for level in count():
        n_rows += pending.count() * (radius + 1)
        masks = F.array(
            *(F.col("mask").bitwiseOR(block) for block in _parts(radius + 1, level))
        )
        keyed = pending.select("fingerprint", F.explode(masks).alias("mask"))
        keyed = keyed.withColumn("group", F.expr("xxhash64(mask, fingerprint & mask)"))
        group_sizes = keyed.groupBy("group").count()
        oversized = scratch.write(group_sizes.filter(F.col("count") > MAX_GROUP_SIZE))
        if not (n_oversized := oversized.count()):
            break
        flagged = lookup_join(
            keyed, oversized, ["group"], ["fingerprint"], "left", 2 * n_oversized
        )
        flagged = scratch.write(flagged)
        assigned.append(flagged.filter("count IS NULL").drop("count"))
        pending = flagged.filter("count IS NOT NULL")
    bucket = F.pmod("group", F.lit(n_rows // BUCKET_SIZE + 1)).alias("bucket")
    return union_all([*assigned, keyed]).select(bucket, "fingerprint")


def _parts(n_parts: int, level: int) -> list[int]:
    """Split the bits into ``n_parts`` disjoint masks, using a permutation seeded by ``level``."""
    shuffled = random.Random(level).sample(range(_N_BITS), _N_BITS)
    bits = np.array([1 << position for position in shuffled], np.uint64)
    return [
        int(bits[offset::n_parts].sum().view(np.int64)) for offset in range(n_parts)
    ]


def iter_tile_pairs(
    fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[slice, slice]]:
    """Split popcount-sorted fingerprints into tiles and yield the tile pairs that may have edges."""
    popcounts = np.bitwise_count(fingerprints).astype(np.int64)
    tiles = list(runs(popcounts << 32 | np.arange(len(fingerprints)) // TILE_SIZE))
    for i, left in enumerate(tiles):
        for right in tiles[i:]:
            if popcounts[right.start] - popcounts[left.start] > radius:
                break
            yield left, right


def _iter_tile_edges(fingerprints: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield the edges of each tile pair as a ``(2, n)`` array of indices."""
    for left, right in iter_tile_pairs(fingerprints, radius):
        rows, columns = np.nonzero(
            np.bitwise_count(fingerprints[left, None] ^ fingerprints[right]) <= radius
        )
        edges = np.stack([rows + left.start, columns + right.start])
        yield edges[:, edges[0] < edges[1]]


def _build_spanning_forest(
    n_nodes: int, edge_batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Use union-find to reduce the edges to one per non-root node, to its component's smallest node."""
    root = np.arange(n_nodes)
    for edges in edge_batches:
        while (edges := edges[:, root[edges[0]] != root[edges[1]]]).size:
            np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
            while (root[root] != root).any():
                root = root[root]
    non_roots = np.flatnonzero(root != np.arange(n_nodes))
    return np.stack([non_roots, root[non_roots]])
