"""High-dimensional assay data: few samples, and one row per feature (probe) with all its readings."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from boxsieve.frames import arrow_bounded
from boxsieve.functions.blocks import arrays_to_matrix

# Each probe row holds one reading per sample. Use the long format for data with more samples.
MAX_SAMPLES = 1_000_000
MAX_ARRAY_LENGTH = 2**31 - 1

PROBE_SCHEMA = "probe_id bigint, probe_name string, arrived_at timestamp_ntz, readings array<float>"


class Samples(NamedTuple):
    """The labelled samples, ordered by class."""

    #: Zero-based index of each sample in a probe's readings array.
    places: np.ndarray
    #: Class index of each sample.
    own: np.ndarray
    n_classes: int

    @property
    def width(self) -> int:
        """Length of the prefix of a readings array that covers all samples."""
        return min(int(self.places.max(initial=0)) + 1, MAX_ARRAY_LENGTH)

    def values(self, readings: pa.Array) -> np.ndarray:
        """Convert arrays of readings to a (probes, samples) matrix, with NaN for missing values."""
        return arrays_to_matrix(readings, self.places)


def read_samples(samples_df: DataFrame) -> Samples:
    """Collect the (sample_no, diagnosis) rows that have a diagnosis. ``sample_no`` is one-based."""
    labelled_df = samples_df.select("diagnosis", "sample_no").dropna()
    arrow_table = arrow_bounded(labelled_df, "samples", MAX_SAMPLES)
    arrow_table = arrow_table.sort_by(
        [("diagnosis", "ascending"), ("sample_no", "ascending")]
    )
    labels = pc.unique(arrow_table["diagnosis"])
    class_indices = pc.index_in(arrow_table["diagnosis"], labels).to_numpy()
    return Samples(arrow_table["sample_no"].to_numpy() - 1, class_indices, len(labels))
