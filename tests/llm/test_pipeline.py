"""Test the five-stage pipeline end to end on a synthetic corpus with a case for each stage."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from boxsieve.llm import queries
from boxsieve.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    make_near_duplicates,
    documents,
    generate_text,
)

CLEAN_TEXTS = {id_: generate_text(id_, 120, 300) for id_ in range(100, 130)}
INSTRUCTION = generate_text(0, 17, 300)
QUESTIONS = {
    id_: f"{INSTRUCTION} {generate_text(id_, 20, 300)}" for id_ in range(1, 20)
}
TEXTS = {
    **dict(enumerate(EDGE_CASE_TEXTS)),
    **CLEAN_TEXTS,
    200: generate_text(200, 120, 300).replace(" ", "$$$ "),
    201: CLEAN_TEXTS[100],
    202: f"{CLEAN_TEXTS[101]} and more",
    203: f"{generate_text(203, 90, 300)} {QUESTIONS[1]}",
    204: f"{generate_text(204, 90, 300)} jo@example.org",
    205: f"{INSTRUCTION} {generate_text(205, 90, 300)}",
}
EXPECTED_TEXTS = CLEAN_TEXTS | {
    204: f"{generate_text(204, 90, 300)} [EMAIL]",
    205: TEXTS[205],
}
DUPLICATE_TEXTS = dict(
    enumerate(
        make_near_duplicates(CLEAN_TEXTS[102], 1000, 0)
        + make_near_duplicates(CLEAN_TEXTS[103], 1000, 1),
        1000,
    )
)


@pytest.mark.parametrize(
    "texts, kept",
    [(TEXTS, EXPECTED_TEXTS), (TEXTS | DUPLICATE_TEXTS, EXPECTED_TEXTS), ({}, {})],
    ids=["cases", "many copies", "empty"],
)
def test_pipeline_applies_every_stage(spark, tmp_path, texts, kept):
    tables = {
        "documents": [{"doc_id": id_, "text": text} for id_, text in texts.items()],
        "labels": [
            {"doc_id": id_, "quality": 1, "toxic": 0} for id_ in range(100, 120)
        ],
        "benchmark": [
            {"item_id": id_, "text": text} for id_, text in QUESTIONS.items()
        ],
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(queries.SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(kept.items())
    for row in rows:
        assert row.round_trips and row.n_tokens == len(row.token_ids) > 0
        assert row.n_chars == len(row.text)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows(spark, given, name):
    high_quality_rows = [
        (None, generate_text(1, 60)),
        *[(-1, generate_text(2, 20_000))] * 2,
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS[:4], 1000), *high_quality_rows]
    df = documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, df, given.folder))
    if name == "tokens":
        assert {"n_tokens", "round_trips", "token_ids"} < set(df.columns)
        assert result_df.columns == df.columns
        assert result_df.where(
            "round_trips AND n_tokens = size(token_ids)"
        ).count() == len(rows)
    else:
        assert result_df.dtypes == df.dtypes
    assert row_multiset(result_df, "doc_id", "text") == Counter(
        high_quality_rows if name == "quality" else rows
    )
