"""Queries that run the corpus operators with production settings on a directory of standard tables."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxsieve.llm import (
    backoff,
    bpe,
    clustering,
    collocations,
    jaccard,
    pii,
    quality,
    repeats,
    simhash,
    url_rules,
    warc,
)
from boxsieve.llm.decontamination import find_contamination
from boxsieve.llm.token_store import write_token_store
from boxsieve.skew import lookup_join
from boxsieve.storage import (
    ScratchDir,
    materialize,
    new_shared_folder,
    repartition_small_input,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

#: Tokenizer files in the directory set by the ``TOKENIZER_DIR`` environment variable.
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 1

#: Manually maintained allow/block rules for hosts and paths.
URL_LIST = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: PII kinds that the report counts and hashes.
BASE_KINDS = ["email", "ip", "card", "phone"]
SEGMENT_BYTES = 16 << 10
COLLOCATIONS_PER_LANGUAGE = 2000
EMBEDDING_COMPONENTS = 64
#: Approximate processing cost per byte of text, for :func:`~boxsieve.storage.repartition_small_input`.
_TEXT_COST_FACTOR = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "documents"), _TEXT_COST_FACTOR
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label rows of high-quality, non-toxic documents."""
    return read_table(spark, data_dir, "labels").filter("quality = 1 AND toxic = 0")


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return backoff.score_leave_one_out(read_documents(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return record and payload metadata per page."""
    payload_columns = ["payload_bytes", "payload_digest"]
    with ScratchDir(spark) as scratch:
        path = scratch.new_path()
        options = warc.WarcOptions(segment_bytes=SEGMENT_BYTES)
        warc.write_warc(read_table(spark, data_dir, "pages"), path, options)
        records = materialize(warc.read_warc(spark, path).drop("payload"))
    resolved = warc.resolve_revisits(records, payload_columns)
    return resolved.select(
        "page_id", *payload_columns, "record_type", "refers_to", "problem"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, verbatim or with different parameters."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and return each one's position, length and checksum."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        new_shared_folder(spark, "tokens"),
        get_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )

    @F.arrow_udf("long")
    def crc32(token_ids: pa.Array) -> pa.Array:
        return pa.array(map(zlib.crc32, _iter_uint32_arrays(token_ids)), pa.int64())

    return (
        store.documents().withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the static rules, falling back to rules mined from labelled pages.

    A page inherits the label of the document whose id appears in its URL path. It is labelled bad
    if that document is low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract("url", "://[^?#]*?/([0-9]+)", 1).try_cast("long")
    labels = read_table(spark, data_dir, "labels")
    labels = labels.selectExpr("doc_id", "quality = 0 OR toxic = 1 AS is_bad")
    labelled_pages = lookup_join(
        pages.withColumn("doc_id", doc_id), labels, ["doc_id"], ["page_id"]
    )
    static_rules = url_rules.create_static_rules(spark, URL_LIST)
    return url_rules.classify_urls(
        pages, static_rules, url_rules.mine_rules(labelled_pages)
    ).drop("url")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    return jaccard.cluster_near_duplicates(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and pass/fail flags, using the trusted documents as the reference."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    log_ratios = quality.fit_log_ratios(documents, read_trusted_ids(spark, data_dir))
    return quality.assess_quality(documents, log_ratios).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every occurrence of a passage of 50 or more words shared by multiple documents."""
    return repeats.find_repeated_passages(read_documents(spark, data_dir))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path(BYTE_RANKS))
    encoded = bpe.encode(read_documents(spark, data_dir), vocabulary)

    @F.arrow_udf("string")
    def sha256(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(row).hexdigest() for row in _iter_uint32_arrays(token_ids)]
        )

    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked bigram and trigram collocations per language, with their counts."""
    counts = collocations.count_phrases(read_documents(spark, data_dir))
    top_phrases = collocations.rank_collocations(counts).filter(
        F.col("rank") <= COLLOCATIONS_PER_LANGUAGE
    )
    return top_phrases.toDF("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.near_duplicate_classes(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings and return each one's cluster and distance, along with the inertia."""
    vectors = clustering.quantize(
        read_table(spark, data_dir, "embeddings"), EMBEDDING_COMPONENTS
    )
    result = clustering.cluster_vectors(vectors, clustering.init_centroids(vectors))
    clusters = result.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        result.clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
        F.expr(
            "sha2(array_join(cast(centroid AS array<string>), ','), 256) AS centroid_sha256"
        ),
    )
    enriched = lookup_join(result.assignments, clusters, ["cluster"], ["vec_id"])
    return enriched.select("vec_id", "cluster", "distance", *clusters.columns[1:])


def _iter_uint32_arrays(token_ids: pa.Array) -> Iterator[np.ndarray]:
    """Yield each list of token ids as a little-endian uint32 array for checksumming."""
    return (np.asarray(row.values, "<u4") for row in token_ids)
