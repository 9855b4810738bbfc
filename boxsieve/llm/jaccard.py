"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering based on it.

A document's *set* holds its distinct shingles of ``shingle_words`` words, after splitting on ASCII
whitespace and lowercasing A-Z. A shorter text is a single shingle, and a text with no words has an
empty set that matches nothing. Two documents match, forming an edge (or *link*), if their Jaccard
similarity is at least ``percent``. Comparing shingles by 64-bit hash is the only approximation.

1. Prefix filter: shingles are ordered by ascending document frequency. Two sets can match only if
   their prefixes in this order overlap (Xiao et al., 2008), and most prefixes overlap no other.
2. Blocking: sets with overlapping prefixes are grouped by *hub* (a representative set) and *band*
   (a size range, chosen so that matches fall in the same or adjacent bands). Each group is
   partitioned into *tiles* of bounded size.
3. Positional and bitmap filters: each set is sent to a tile as a *signature* holding its size, a
   hashed bitmap and its prefix position for each of its hubs. These positions and the Hamming
   distance between two bitmaps give upper bounds on the overlap (Sandes et al., 2020). A pair that
   passes under several hubs is handled only by the smallest hub.
4. Verification: only the sets of the remaining candidate pairs are fetched, and their sorted arrays
   are intersected.

Clustering skips pairs that are already connected, both within and across tiles, so the cost of a
near-duplicate cluster is linear in its size rather than quadratic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boxsieve.llm.components import find_connected_components
from boxsieve.llm.count_tables import Block, Ngrams, write_blocks
from boxsieve.llm.documents import exclude_doc_ids
from boxsieve.llm.packing import LARGE_ROW_WRITE_OPTIONS
from boxsieve.llm.words import (
    ngram_keys,
    lengths_to_offsets,
    word_text_indices,
    word_positions,
    mark_run_starts,
    runs,
)
from boxsieve.skew import salted_join, with_group_totals
from boxsieve.storage import ScratchDir, shuffle_cleanup, materialize

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75

#: Approximate number of shingles, and maximum number of sets, on each side of a tile.
TILE_SHINGLES = 1 << 20
TILE_SETS = 128
#: Multiplier on ``TILE_SETS`` for cross-label tiles, where few pairs pass the filters.
CROSSING_WIDTH = 8
#: Approximate number of sets replicated to every tile of a large group to connect its tiles.
N_PIVOTS = 4
#: Maximum number of tiles in a *portion*, the range of tiles that one task replicates a set to.
PORTION_TILES = 64
#: Minimum bitmap bits per shingle. Rounding up to a power of two can double this.
BITS_PER_SHINGLE = 4

_SET_KEYS = ["fingerprint", "doc_id"]
_GROUP_KEYS = ["hub", "band"]
_TILE_KEYS = [*_GROUP_KEYS, "tile"]
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "band": pa.int64(),
        "band_below": pa.int64(),
        "fingerprint": pa.binary(),
        "n_unique": pa.int64(),
        "shared": pa.binary(),
        "bitmap": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "n_leading": pa.int64(),
    }
)
_CANDIDATE_SCHEMA = """hub long, band long, tile long, portion long, fingerprint binary, doc_id long,
    label long, slot long, partners binary"""
_EDGE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_a", "doc_b", "n_common", "n_union"], pa.int64())
)


@dataclass(frozen=True)
class SimilarPairs:
    """All similar pairs in a corpus, with identical sets collapsed to one representative."""

    #: ``(doc_a, doc_b, n_common, n_union)`` for representatives, with ``doc_a < doc_b``.
    links: DataFrame
    #: ``(doc_id, representative)`` for each document with the same set as a smaller id.
    copies: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``(doc_id, n_links)``, the number of other documents that each document matches.

        Exact duplicates are counted without being expanded into pairs. Documents with no matches
        are omitted.
        """
        duplicate_counts = self.copies.groupBy("representative").count()
        symmetric_edges = self.links.selectExpr("stack(2, doc_a, doc_b, doc_b, doc_a)")
        endpoints = symmetric_edges.toDF("own", "representative")
        neighbors = salted_join(
            endpoints, duplicate_counts, ["representative"], ["own"], "left"
        )
        counts = duplicate_counts.union(
            neighbors.selectExpr("own", "1 + nvl(count, 0)")
        )
        totals = counts.groupBy("representative").agg(F.sum("count").alias("n_links"))
        duplicate_totals = salted_join(
            self.copies, totals, ["representative"], ["doc_id"]
        )
        return duplicate_totals.select("doc_id", "n_links").union(totals)


def cluster_near_duplicates(
    documents: DataFrame,
    percent: int = THRESHOLD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the document's connected component, which may be its own.
    The ``percent`` threshold is inclusive. Rows with the same id belong to the same cluster. A row
    with a null id matches nothing and has a null ``component_id``.
    """
    spark = documents.sparkSession
    with ScratchDir(spark) as scratch, shuffle_cleanup(spark):
        similarity_join = _SimilarityJoin(documents, percent, shingle_words, scratch)
        roots = similarity_join.roots().toDF("doc_id", "root")
        clusters = similarity_join.sets.join(roots, "doc_id", "left").selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(root, doc_id) AS component_id"
        )
        return materialize(clusters)


def drop_near_duplicates(
    documents: DataFrame,
    percent: int = THRESHOLD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster, and rows with null ids."""
    clusters = cluster_near_duplicates(documents, percent, shingle_words)
    return exclude_doc_ids(documents, clusters.where("component_id != doc_id"))


def find_similar_pairs(
    documents: DataFrame,
    percent: int = THRESHOLD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets. Rows with a null id are ignored.

    The output is quadratic in the size of a near-duplicate cluster. Use
    :func:`cluster_near_duplicates` to avoid enumerating every pair.
    """
    spark = documents.sparkSession
    with ScratchDir(spark) as scratch, shuffle_cleanup(spark):
        similarity_join = _SimilarityJoin(documents, percent, shingle_words, scratch)
        tiles = _build_cross_label_tiles(
            similarity_join.members.withColumn("label", F.col("doc_id")), scratch
        )
        edges = similarity_join.compare(tiles, every_link=True)
        return SimilarPairs(materialize(edges), materialize(similarity_join.copies))


class _SimilarityJoin:
    """Intermediate tables of one join: shingle sets, exact duplicates and candidate groups."""

    def __init__(
        self,
        documents: DataFrame,
        percent: int,
        shingle_words: int,
        scratch: ScratchDir,
    ):
        if not 0 < percent <= 100:
            raise ValueError(f"percent must be from 1 to 100, not {percent}")
        self.percent, self.scratch = percent, scratch
        self.sets = _write_shingle_sets(documents, percent, shingle_words, scratch)
        eligible_sets = self.sets.select("fingerprint", "doc_id").dropna()
        representative_map = with_group_totals(
            eligible_sets.distinct(),
            ["fingerprint"],
            ["doc_id"],
            representative=F.min("doc_id"),
        )
        representative_map = scratch.write(representative_map)
        self.copies = representative_map.where("doc_id != representative").select(
            "doc_id", "representative"
        )
        distinct_sets = representative_map.where("doc_id = representative")
        distinct_sets = (
            self.sets.drop("shared")
            .join(distinct_sets, _SET_KEYS, "left_semi")
            .dropDuplicates(_SET_KEYS)
        )
        distinct_sets = scratch.write(distinct_sets.withColumn("rank", _rank()))
        self.members = scratch.write(_assign_candidate_groups(distinct_sets, scratch))
        hubs = self.members.groupBy(*_SET_KEYS).agg(
            F.expr("collect_set(struct(hub, n_rest)) AS hubs")
        )
        self.signatures = distinct_sets.select(
            *_SET_KEYS, "size", "n_unique", "bitmap"
        ).join(hubs, _SET_KEYS)

    def roots(self) -> DataFrame:
        """Find connected components within tiles, then merge them across tiles of large groups."""
        edges = self.compare(_assign_initial_tiles(self.members)).select(
            "doc_a", "doc_b"
        )
        roots = find_connected_components(edges.union(self.copies), self.scratch)
        large_group_members = self.members.where("n_members > capacity")
        if large_group_members.isEmpty():
            return roots
        labelled = large_group_members.join(
            roots.toDF("doc_id", "root"), "doc_id", "left"
        )
        labelled = labelled.withColumn("label", F.coalesce("root", "doc_id"))
        edges = self.compare(_build_cross_label_tiles(labelled, self.scratch)).select(
            "doc_a", "doc_b"
        )
        edges = self.scratch.write(edges)
        return (
            roots
            if edges.isEmpty()
            else find_connected_components(edges.union(roots), self.scratch)
        )

    def screen(self, tiles: DataFrame) -> DataFrame:
        """Filter tile members by signature, keeping those in a cross-label candidate pair."""
        percent = self.percent
        tiles = tiles.select(
            *_TILE_KEYS, "portion", *_SET_KEYS, "label", "leads", "follows"
        )
        by_tile = _join_sets_to_tiles(tiles, self.signatures)
        return by_tile.applyInArrow(
            lambda members: _find_tile_candidates(members, percent), _CANDIDATE_SCHEMA
        )

    def compare(self, tiles: DataFrame, every_link: bool = False) -> DataFrame:
        """Fetch the sets that pass :meth:`screen` and return the edges between different labels."""
        percent = self.percent

        def compare_tile(candidates: pa.Table) -> pa.Table:
            edges = _find_tile_edges(candidates.sort_by("slot"), percent, every_link)
            return pa.table(
                list(np.array(list(edges), np.int64).reshape(-1, 4).T),
                schema=_EDGE_SCHEMA,
            )

        shingle_arrays = (
            self.sets.select(*_SET_KEYS, "size", "shared")
            .dropna()
            .dropDuplicates(_SET_KEYS)
        )
        by_tile = _join_sets_to_tiles(
            self.scratch.write(self.screen(tiles)), shingle_arrays
        )
        return by_tile.applyInArrow(compare_tile, from_arrow_schema(_EDGE_SCHEMA))


def _join_sets_to_tiles(tiles: DataFrame, sets: DataFrame) -> GroupedData:
    """Join set columns to tiles, replicating per portion and then per tile, and group by tile."""
    replicated_sets = (
        tiles.select(*_SET_KEYS, "portion").distinct().join(sets, _SET_KEYS)
    )
    return tiles.join(
        replicated_sets.repartition(*_SET_KEYS, "portion"), [*_SET_KEYS, "portion"]
    ).groupBy(*_TILE_KEYS)


def _write_shingle_sets(
    documents: DataFrame, percent: int, shingle_words: int, scratch: ScratchDir
) -> DataFrame:
    extract_shingles = partial(_shingle_keys, shingle_words=shingle_words)
    summarize = partial(_summarize_sets, percent=percent, shingle_words=shingle_words)
    with ScratchDir(documents.sparkSession) as count_scratch:
        ngrams = Ngrams(
            write_blocks(documents, count_scratch, fold_case=True), extract_shingles, 1
        )
        sets = ngrams.map_with_counts(
            None, summarize, from_arrow_schema(_SET_SCHEMA).toDDL(), count_scratch
        )
        return scratch.write(sets, options=LARGE_ROW_WRITE_OPTIONS)


def _build_shingle_sets(
    block: Block, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the documents' sorted shingle sets, concatenated, and the size of each set."""
    doc_indices = word_text_indices(block.lengths)
    positions = word_positions(block.lengths)
    context_lengths = np.minimum(block.lengths, shingle_words)[doc_indices] - 1
    keys = np.empty_like(block.hashes)
    for n, ngram_hashes in enumerate(ngram_keys(block.hashes, shingle_words)):
        np.copyto(keys, ngram_hashes, where=context_lengths == n)
    keys = keys[positions >= context_lengths]
    doc_indices = doc_indices[positions >= context_lengths]
    for doc_slice in runs(doc_indices):
        keys[doc_slice].sort()
    is_first_occurrence = mark_run_starts(keys, doc_indices)
    return keys[is_first_occurrence], np.bincount(
        doc_indices[is_first_occurrence], minlength=len(block.lengths)
    )


def _shingle_keys(block: Block, shingle_words: int) -> np.ndarray:
    return _build_shingle_sets(block, shingle_words)[0]


def _summarize_sets(
    block: Block, counts: np.ndarray, percent: int, shingle_words: int
) -> pa.Table:
    """Return every set's size, plus the other ``_SET_SCHEMA`` fields for sets that could match.

    Shingles unique to one document sort first in the prefix. They cannot match, so only their count
    is stored. The *leading* part of the prefix (the indexing prefix) is sufficient when the other
    set is at least as large.
    """
    keys, sizes = _build_shingle_sets(block, shingle_words)
    offsets = lengths_to_offsets(sizes)
    n_unique = np.diff(lengths_to_offsets(counts == 0)[offsets])
    n_prefix = sizes * (100 - percent) // 100 + 1 - n_unique
    n_leading = sizes * (100 - percent) // (100 + percent) + 1 - n_unique
    boundaries = _compute_band_boundaries(percent, sizes.max())
    bands = np.searchsorted(boundaries, sizes, side="right") - 1
    rows = [
        {"doc_id": doc_id, "size": n}
        for doc_id, n in zip(block.doc_ids.to_pylist(), sizes.tolist())
    ]
    for i in np.flatnonzero((n_prefix > 0) & (sizes > 0)):
        shingles = keys[offsets[i] : offsets[i + 1]]
        doc_freqs = counts[offsets[i] : offsets[i + 1]]
        rarest_first = shingles[np.argsort(doc_freqs, kind="stable")[n_unique[i] :]]
        rows[i].update(
            band=boundaries[bands[i]],
            band_below=boundaries[bands[i] - 1],
            fingerprint=xxhash.xxh3_128_digest(shingles),
            n_unique=n_unique[i],
            shared=shingles[doc_freqs > 0].tobytes(),
            bitmap=build_bitmap(shingles[doc_freqs > 0]),
            prefix=rarest_first[: n_prefix[i]].view(np.int64),
            n_leading=n_leading[i],
        )
    return pa.Table.from_pylist(rows, _SET_SCHEMA)


def _compute_band_boundaries(percent: int, max_size: int) -> list[int]:
    """Return the minimum set size of each band, which also serves as the band's id."""
    boundaries = [0]
    while boundaries[-1] <= max_size:
        boundaries.append(boundaries[-1] * 100 // percent + 1)
    return boundaries


def _rank() -> Column:
    """Rank sets by their fraction of unique shingles, lowest first, breaking ties by hash."""
    scaled_unique_fraction = (F.col("n_unique") * 255 / F.col("size")).cast("long")
    return F.shiftleft(scaled_unique_fraction, 55) + F.shiftrightunsigned(
        F.xxhash64("fingerprint"), 9
    )


def _assign_candidate_groups(sets: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Group sets so that every matching pair shares a group where the smaller set has ``leads``.

    A prefix shingle's hub is the lowest-ranked set that has it in its leading prefix. The many
    shingles of a near-duplicate cluster therefore map to a few hubs, and its sets are shuffled to
    only a few groups. Each set is also assigned to the band below its own. ``n_rest`` is the number
    of shingles in the set from the first one that maps to that hub onward.
    """
    postings = sets.select(
        "rank", "n_leading", F.posexplode("prefix").alias("place", "shingle")
    )
    postings = postings.selectExpr(
        "shingle", "rank", "place", "place < n_leading AS leads"
    )
    postings = with_group_totals(
        postings,
        ["shingle"],
        ["rank"],
        hub=F.when(F.count("*") > 1, F.min(F.when(F.col("leads"), F.col("rank")))),
    )
    hub_assignments = (
        postings.dropna().groupBy("hub", "rank").agg(F.min("place").alias("place"))
    )
    members = hub_assignments.join(sets, "rank").selectExpr(
        "hub",
        "rank",
        *_SET_KEYS,
        "size - n_unique - place AS n_rest",
        "stack(2, band, place < n_leading, band_below, false) AS (band, leads)",
    )
    members = with_group_totals(
        scratch.write(members),
        _GROUP_KEYS,
        ["fingerprint"],
        n_members=F.count("*"),
        is_led=F.bool_or("leads"),
        best_rank=F.min("rank"),
    )
    return members.where("is_led AND n_members > 1").withColumn(
        "capacity", _tile_capacity(TILE_SETS)
    )


def _tile_capacity(max_sets: int) -> Column:
    return F.least(F.lit(max_sets), F.ceil(TILE_SHINGLES / (F.col("band") + 1)) + 1)


def _chunk_id(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "fingerprint"), n_chunks)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group's members into tiles, replicating its pivots to every tile."""
    n_tiles = F.ceil(F.col("n_members") / F.col("capacity"))
    is_pivot = F.expr(
        f"rank = best_rank OR pmod(hash(fingerprint), n_members) < {N_PIVOTS}"
    )
    first_tile = F.when(is_pivot, 0).otherwise(_chunk_id(n_tiles))
    tiles = _explode_range(
        members, "tile", first_tile, F.when(is_pivot, n_tiles - 1).otherwise(first_tile)
    )
    return tiles.withColumns({"label": F.col("doc_id"), "follows": F.lit(True)})


def _explode_range(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Explode each row over ``first`` to ``last`` inclusive, one ``portion`` per task."""
    portions = F.sequence(*(F.floor(bound / PORTION_TILES) for bound in (first, last)))
    start = F.col("portion") * PORTION_TILES
    values = F.sequence(
        F.greatest(start, first), F.least(start + PORTION_TILES - 1, last)
    )
    repartitioned = df.withColumn("portion", F.explode(portions)).repartition(
        *_SET_KEYS, "portion"
    )
    return repartitioned.withColumn(name, F.explode(values))


def _build_cross_label_tiles(members: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Build tiles pairing each group's ``leads`` members with all its members of other labels.

    A label with many members gets its own bucket (``pile``); the rest share one mixed bucket.
    """
    members = scratch.write(
        members.withColumn("capacity", _tile_capacity(CROSSING_WIDTH * TILE_SETS))
    )
    with_label_counts = with_group_totals(
        members, [*_GROUP_KEYS, "label"], ["fingerprint"], n_alike=F.count("*")
    )
    is_mixed = F.col("n_alike") * 2 <= F.least("capacity", "n_members")
    bucketed = with_label_counts.withColumns(
        {
            "mixed": is_mixed,
            "pile": F.when(is_mixed, 0).otherwise(F.col("label")),
            "as_leader": F.explode(F.array_distinct(F.array("leads", F.lit(False)))),
        }
    )
    bucket_cols = ["as_leader", "mixed", "pile"]
    n_chunks = F.ceil(F.count("*") / F.min("capacity"))
    bucketed = with_group_totals(
        scratch.write(bucketed),
        [*_GROUP_KEYS, *bucket_cols],
        ["fingerprint"],
        n=n_chunks,
    )
    bucketed = scratch.write(bucketed)
    buckets = bucketed.select(
        *_GROUP_KEYS, F.struct(*bucket_cols, "n").alias("other")
    ).distinct()
    paired = salted_join(bucketed, buckets, _GROUP_KEYS, ["fingerprint"]).where(
        "as_leader != other.as_leader AND (mixed OR other.mixed OR pile != other.pile)"
    )
    paired = _explode_range(paired, "chunk", F.lit(0), F.col("other.n") - 1)
    chunk_hash = F.xxhash64(*bucket_cols, _chunk_id(F.col("n")))
    other_chunk_hash = F.xxhash64(*(f"other.{name}" for name in bucket_cols), "chunk")
    role_cols = {"leads": F.col("as_leader"), "follows": ~F.col("as_leader")}
    return paired.withColumns(
        {"tile": chunk_hash.bitwiseXOR(other_chunk_hash), **role_cols}
    )


def _min_required_overlap(
    size: np.ndarray, other_size: np.ndarray, percent: int
) -> np.ndarray:
    return -(percent * (size + other_size) // -(100 + percent))


def _find_tile_candidates(members: pa.Table, percent: int) -> pa.Table:
    """Return the tile members that belong to at least one candidate pair.

    Each ``leads`` member is checked against the larger ``follows`` members. In the output, ``slot``
    is the candidate's row index and ``partners`` is a bitmask of the slots it is paired with.
    """
    members = members.sort_by([("size", "ascending"), ("fingerprint", "ascending")])
    labels, sizes, n_unique, leads, follows = (
        np.array(members[name])
        for name in ("label", "size", "n_unique", "leads", "follows")
    )
    n_shared = sizes - n_unique
    bitmaps = fold_bitmaps(members["bitmap"].to_pylist())
    hub_filter = _HubFilter(members["hubs"].combine_chunks(), members["hub"][0].as_py())
    pair_mask = np.zeros((len(members), len(members)), bool)
    for i in np.flatnonzero(leads):
        min_overlap = _min_required_overlap(sizes[i], sizes, percent)
        is_eligible = (
            follows & (labels != labels[i]) & (hub_filter.bounds_here(i) >= min_overlap)
        )
        partner_indices = i + 1 + np.flatnonzero(is_eligible[i + 1 :])
        hamming_distances = np.bitwise_count(bitmaps[partner_indices] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        partner_indices = partner_indices[
            (n_shared[partner_indices] + n_shared[i] - hamming_distances) // 2
            >= min_overlap[partner_indices]
        ]
        if len(partner_indices):
            pair_mask[i, partner_indices] = (
                hub_filter.bounds_at_smaller(i)[partner_indices]
                < min_overlap[partner_indices]
            )
    candidate_indices = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
    partner_masks = [
        row.tobytes()
        for row in np.packbits(
            pair_mask[np.ix_(candidate_indices, candidate_indices)], axis=1
        )
    ]
    candidates = members.select([*_TILE_KEYS, "portion", *_SET_KEYS, "label"]).take(
        candidate_indices
    )
    candidates = candidates.append_column(
        "slot", pa.array(np.arange(len(candidate_indices)))
    )
    return candidates.append_column("partners", pa.array(partner_masks, pa.binary()))


class _HubFilter:
    """Positional filter that bounds the overlap of a tile's members using their hubs.

    If the first shingle that two sets share maps to a hub, their overlap is at most the smaller of
    their ``n_rest`` values for that hub. Every matching pair therefore passes this bound under at
    least one hub.
    """

    def __init__(self, hub_lists: pa.ListArray, tile_hub: int):
        hubs, n_rest = map(np.array, hub_lists.flatten().flatten())
        self._offsets = lengths_to_offsets(np.array(hub_lists.value_lengths()))
        self._here = n_rest[hubs == tile_hub]
        self._at_smaller = np.where(hubs < tile_hub, n_rest, 0)
        _, self._codes = np.unique(hubs, return_inverse=True)

    def bounds_here(self, member: int) -> np.ndarray:
        """Return upper bounds on the overlap of ``member`` with each member for this tile's hub."""
        return np.minimum(self._here, self._here[member])

    def bounds_at_smaller(self, member: int) -> np.ndarray:
        """Return each member's largest overlap bound over smaller hubs shared with ``member``."""
        n_rest_by_hub = np.zeros_like(self._at_smaller)
        member_slice = slice(*self._offsets[member : member + 2])
        n_rest_by_hub[self._codes[member_slice]] = self._at_smaller[member_slice]
        bounds = np.minimum(n_rest_by_hub[self._codes], self._at_smaller)
        return np.maximum.reduceat(bounds, self._offsets[:-1])


def _find_tile_edges(
    candidates: pa.Table, percent: int, every_link: bool
) -> Iterator[tuple]:
    """Verify candidate pairs and yield the matching ones as edges.

    Unless ``every_link`` is set, only the edges needed to connect the labels are yielded.
    """
    sets = [
        np.frombuffer(shared, np.uint64) for shared in candidates["shared"].to_pylist()
    ]
    ids, labels, sizes = (
        np.array(candidates[name]) for name in ("doc_id", "label", "size")
    )
    for i, partner_mask in enumerate(candidates["partners"].to_pylist()):
        partner_indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(partner_mask, np.uint8))
        )
        partner_indices = partner_indices[labels[partner_indices] != labels[i]]
        for j, min_overlap in zip(
            partner_indices,
            _min_required_overlap(sizes[i], sizes[partner_indices], percent),
        ):
            if (
                labels[j] != labels[i]
                and (n_common := _intersection_size(sets[i], sets[j])) >= min_overlap
            ):
                yield *sorted((ids[i], ids[j])), n_common, sizes[i] + sizes[
                    j
                ] - n_common
                if not every_link:
                    labels = np.where(labels == labels[j], labels[i], labels)


def build_bitmap(keys: np.ndarray) -> bytes:
    """Hash a set of keys into a bitmap, in which each key flips one bit.

    Shared keys cancel under XOR, so the Hamming distance between two bitmaps is a lower bound on
    the size of the sets' symmetric difference.
    """
    n_bits = max(64, 1 << (BITS_PER_SHINGLE * len(keys) - 1).bit_length())
    return np.packbits(
        np.bincount((keys % n_bits).view(np.int64), None, n_bits) & 1
    ).tobytes()


def fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold bitmaps to the width of the narrowest and return them as rows of 64-bit words."""
    n_words = min(map(len, bitmaps)) // 8
    word_arrays = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, n_words) for bitmap in bitmaps
    )
    return np.array([np.bitwise_xor.reduce(words) for words in word_arrays])


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the keys present in both sorted arrays."""
    return np.count_nonzero(left[np.searchsorted(left[:-1], right)] == right)
