"""Per-probe measures. Each row holds all of a probe's values, so scoring needs no shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from boxsieve.frames import broadcast_if_small
from boxsieve.functions.blocks import (
    ClassRanges,
    compute_own_class_membership,
    compute_squared_distances,
)
from boxsieve.functions.means import mean_from_part_sums, split_into_parts
from boxsieve.functions.values import digest
from boxsieve.sources.assay import Samples
from boxsieve.storage import materialize, repartition_small_input

MEASURE_TYPES = {
    "n_positive": "long",
    "relevance": "double",
    "information": "double",
    "signature": "binary",
    "shuffled_counts": ArrayType(LongType()),
}

# Number of (class, probe, sample) entries that a task processes at a time.
CHUNK_ENTRIES = 1 << 18
# Number of salt buckets per group of equivalent probes. Constant probes form a heavily skewed one.
GROUP_SALTS = 1024
N_SHUFFLES = 100
SHUFFLE_SEED = 42


class _ProbeChunk:
    """A chunk of probes as a (probes, samples) matrix; each measure returns one value per probe."""

    def __init__(self, samples: Samples, values: np.ndarray):
        self._samples = samples
        self._values = values
        self._missing = np.isnan(values)
        self._lo = self._per_class(np.fmin, values)
        self._hi = self._per_class(np.fmax, values)
        self._fits = (self._lo <= values) & (values <= self._hi) | self._missing
        self._ambiguous = np.count_nonzero(self._fits, axis=0) > 1

    def n_positive(self) -> np.ndarray:
        return np.count_nonzero(~self._ambiguous, axis=1)

    def relevance(self) -> np.ndarray:
        return self.n_positive() / len(self._samples.own)

    def information(self) -> np.ndarray:
        parts = split_into_parts(np.where(self._missing, 0.0, self._values))
        sums = np.stack([self._per_class(np.add, part) for part in parts])
        counts = self._per_class(np.add, (~self._missing).astype(np.int64))
        centers = np.clip(mean_from_part_sums(sums, counts), self._lo, self._hi)
        sq_distances = compute_squared_distances(
            self._values, ClassRanges(self._lo, self._hi, centers)
        )
        flat_distances = sq_distances.reshape(self._samples.n_classes, -1)
        membership = compute_own_class_membership(
            flat_distances, np.tile(self._samples.own, len(self._values))
        )
        return (membership.reshape(self._values.shape) * self._ambiguous).mean(axis=1)

    def signature(self) -> list[bytes]:
        """Return the class masks of all samples, losslessly bit-packed."""
        flags = self._fits.transpose(1, 0, 2).reshape(len(self._values), -1)
        return [packed.tobytes() for packed in np.packbits(flags, axis=1)]

    def shuffled_counts(self) -> list[np.ndarray]:
        """Count the positive samples under each of ``N_SHUFFLES`` seeded label permutations."""
        sample_nos = (self._samples.places + 1).tolist()
        ranks = np.argsort(np.argsort(sample_nos))
        counts = []
        for shuffle_no in range(1, N_SHUFFLES + 1):
            permutation = np.argsort(
                [digest(SHUFFLE_SEED, shuffle_no, n) for n in sample_nos]
            )
            counts.append(
                _ProbeChunk(
                    self._samples, self._values[:, permutation[ranks]]
                ).n_positive()
            )
        return list(np.column_stack(counts))

    def _per_class(self, ufunc: np.ufunc, matrix: np.ndarray) -> np.ndarray:
        """Reduce each class's samples to an array of shape (classes, probes, 1)."""
        starts = np.searchsorted(self._samples.own, np.arange(self._samples.n_classes))
        return np.ascontiguousarray(ufunc.reduceat(matrix, starts, axis=1).T)[
            :, :, None
        ]


def measure_probes(
    probes: DataFrame, samples: Samples, measures: list[str], keep_cols: list[str]
) -> DataFrame:
    """Return ``keep_cols`` and ``measures`` (see ``MEASURE_TYPES``) for rows that have any value.

    ``keep_cols`` must include probe_id; rows that share it are duplicates. Rows are deduplicated
    only within each Arrow batch, which keeps a heavily duplicated probe from skewing a later
    shuffle. Streaming DataFrames are supported.
    """
    schema = StructType([probes.schema[name] for name in keep_cols])
    for name in measures:
        schema.add(name, MEASURE_TYPES[name])
    chunk_size = max(1, CHUNK_ENTRIES // max(1, samples.n_classes * len(samples.own)))

    def measure_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, unique_idx = np.unique(batch["probe_id"].to_numpy(), return_index=True)
            for start in range(0, len(unique_idx), chunk_size):
                rows = batch.take(unique_idx[start : start + chunk_size])
                values = samples.values(rows["readings"])
                valid_idx = np.flatnonzero(~np.isnan(values).all(axis=1))
                if len(valid_idx):
                    chunk = _ProbeChunk(samples, values[valid_idx])
                    passthrough_cols = {
                        name: rows[name].take(valid_idx) for name in keep_cols
                    }
                    measure_cols = {name: getattr(chunk, name)() for name in measures}
                    yield pa.record_batch(passthrough_cols | measure_cols)

    return probes.select(*dict.fromkeys([*keep_cols, "readings"])).mapInArrow(
        measure_partition, schema
    )


def top_probes(probes: DataFrame, samples: Samples, k: int = 100) -> DataFrame:
    """Return the ``k`` most relevant probes, breaking ties by ascending id.

    Returns probe_id, probe_name, n_positive, relevance and place. Names can be long, so they are
    joined to the top ``k`` rows only.
    """
    order = [F.desc("n_positive"), F.asc("probe_id")]
    scores_df = measure_probes(
        probes, samples, ["n_positive", "relevance"], ["probe_id"]
    ).distinct()
    top_df = scores_df.orderBy(order).limit(k)
    ranked_df = top_df.withColumn("place", F.row_number().over(Window.orderBy(order)))
    names_df = probes.select("probe_id", "probe_name")
    return names_df.join(broadcast_if_small(ranked_df, 4 * k), "probe_id").distinct()


def permutation_test(probes: DataFrame, samples: Samples) -> DataFrame:
    """Run a permutation test per probe: probe_id, n_positive, p_value, false_discovery_rate.

    With few samples and very many probes, some look relevant by chance. ``p_value`` compares a
    probe's count of positive samples with its own counts under permuted labels. The false
    discovery rate is the mean number of probes that reach this count per permutation, divided by
    the number that reach it with the observed labels.
    """
    measures = ["n_positive", "shuffled_counts"]
    counts_df = measure_probes(
        repartition_small_input(probes, N_SHUFFLES), samples, measures, ["probe_id"]
    )
    counts_df = materialize(counts_df.distinct())
    scores_df = counts_df.select(
        F.posexplode(F.array_prepend("shuffled_counts", F.col("n_positive")))
    )
    # One row per possible count, so the size is bounded by the number of samples.
    histogram_df = scores_df.groupBy(F.expr("col AS n_positive")).agg(
        F.expr("count_if(pos > 0) AS n_lucky"), F.expr("count_if(pos = 0) AS n_true")
    )
    n_permuted, n_observed = (
        f"sum({n}) OVER (ORDER BY n_positive DESC)" for n in ("n_lucky", "n_true")
    )
    fdr_df = histogram_df.selectExpr(
        "n_positive", f"try_divide({n_permuted}, {N_SHUFFLES} * {n_observed}) AS rate"
    )
    n_as_extreme = "size(filter(shuffled_counts, count -> count >= n_positive))"
    return counts_df.join(
        broadcast_if_small(fdr_df, 2 * len(samples.own)), "n_positive"
    ).selectExpr(
        "probe_id",
        "n_positive",
        f"(1 + {n_as_extreme}) / {1 + N_SHUFFLES} AS p_value",
        "least(rate, 1D) AS false_discovery_rate",
    )


def equivalent_probes(probes: DataFrame, samples: Samples) -> DataFrame:
    """Group probes with identical class masks on every sample: probe_id, group_id, group_size.

    ``group_id`` is the group's smallest probe_id. Probes without an equivalent are excluded.
    """
    signatures_df = (
        measure_probes(probes, samples, ["signature"], ["probe_id"])
        .distinct()
        .selectExpr("*", f"pmod(xxhash64(probe_id), {GROUP_SALTS}) AS salt")
    )
    groups_df = (
        signatures_df.groupBy("signature", "salt")
        .agg(F.expr("min(probe_id) AS first_id"), F.expr("count(*) AS n_probes"))
        .selectExpr(
            "signature",
            "salt",
            "min(first_id) OVER (PARTITION BY signature) AS group_id",
            "sum(n_probes) OVER (PARTITION BY signature) AS group_size",
        )
        .filter("group_size > 1")
    )
    return signatures_df.join(groups_df, ["signature", "salt"]).select(
        "probe_id", "group_id", "group_size"
    )
