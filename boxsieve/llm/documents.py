"""Document DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import broadcast_if_small
from boxsieve.llm.words import sanitize_text
from boxsieve.storage import materialize


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def exclude_doc_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded``. Rows with a null id are kept.

    The ids are counted first and broadcast if small enough, which avoids shuffling the text.
    """
    ids = materialize(excluded.select("doc_id").distinct())
    ids = broadcast_if_small(ids, ids.count())
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")
