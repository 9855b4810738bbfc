"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of standard tables,
and processes the full output of the previous stage. All stages but the last preserve the input
columns, including any extra ones. Empty input gives empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxsieve.llm import bpe, decontamination, jaccard, pii, quality, queries
from boxsieve.storage import ScratchDir, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too dissimilar to the trusted set.

    Null and empty texts count as too short. Duplicate rows and null ids get no special handling.
    """
    return quality.filter_by_quality(
        docs, quality.fit_log_ratios(docs, queries.read_trusted_ids(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact or near duplicates.

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Rows with null or empty text or a null id are kept. Rows that share an id are kept or dropped
    together.
    """
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    No rows are dropped, and null text stays null.
    """
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the token count, and a flag for whether the ids decode back to the text.

    No rows are dropped, and null or empty text produces no tokens.
    """
    vocabulary = bpe.Vocabulary.load(queries.get_tokenizer_path(queries.BYTE_RANKS))
    encoded_df = bpe.encode_verified(docs, vocabulary)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results to Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    with ScratchDir(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.write(stage(spark, docs, sf_dir))
        _, final_stage = STAGES[-1]
        return materialize(final_stage(spark, docs, sf_dir))
