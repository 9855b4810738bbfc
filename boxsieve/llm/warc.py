"""Read and write web archives (WARC), including revisit records and segmented records.

All I/O uses Spark's own readers and writers, so any file system that Spark supports will work, and
a failed task leaves no partial output.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boxsieve.frames import broadcast_if_small, run_concurrently
from boxsieve.llm import warc_format
from boxsieve.llm.packing import LARGE_ROW_WRITE_OPTIONS
from boxsieve.skew import salted_join, with_group_totals
from boxsieve.storage import StoragePath, ScratchDir, new_shared_folder, write_table

_BATCH_BYTES = 8 << 20
_COPIES_PER_TASK = 500
#: This codec makes Hadoop pass a file's raw bytes, in order, to a single task.
_RAW_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
#: Maps column names to the WARC header fields they are read from. Page-ID is an extension field.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "page-id",
    "refers_to_record": "warc-refers-to",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
}
_SEGMENT_FIELDS = {
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["file", *_HEADER_FIELDS, *_SEGMENT_FIELDS, "problem"], pa.string())
    | {"block": pa.binary()}
)
_RESPONSE_SCHEMA = pa.schema(
    {"status": pa.int32(), "payload": pa.binary(), "problem": pa.string()}
)


@dataclass(frozen=True)
class WarcOptions:
    """Options for serializing pages as WARC records."""

    #: Identical payloads of at least this size are deduplicated using revisit records.
    min_revisit_bytes: int = 1000
    #: Blocks larger than this are split into continuation records.
    segment_bytes: int = 1 << 20
    chunk_bytes: int = 4 << 10
    gzip_level: int = 3
    captured_at: datetime = field(default_factory=partial(datetime.now, timezone.utc))


def write_warc(pages: DataFrame, path: str, options: WarcOptions | None = None) -> None:
    """Write ``(page_id, url, html)`` to a new directory, one ``.warc.gz`` file per partition.

    When pages share a large payload, the one with the highest id is written as a ``response`` and
    the others as ``revisit`` records. Null html becomes an empty payload, and a null URL becomes
    ``about:blank``. A page with a null id is always a response and is never the target of a
    revisit. Each copy of a duplicate row gets its own record and record id, in additional files.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    options = options or WarcOptions()
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    row_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    captures = captures.withColumn("identity", row_hash)
    with ScratchDir(spark) as scratch:
        dedup_lookup = _find_revisits_and_duplicates(
            captures, options.min_revisit_bytes, scratch
        )
        n_lookup_rows, n_duplicated = dedup_lookup.agg(
            F.count("*"), F.count("n_rows")
        ).first()
        joined = captures.join(
            broadcast_if_small(dedup_lookup, 12 * n_lookup_rows), "identity", "left"
        )
        numbered = joined.where("n_rows IS NULL").withColumn("occurrence", F.lit(0))
        if n_duplicated:
            numbered = numbered.unionByName(
                _enumerate_duplicates(joined.where("n_rows > 1"))
            )
        members = numbered.mapInArrow(
            partial(_compress_pages, options=options), "member binary"
        )
        members.select(F.col("member").cast("string")).write.text(path, lineSep="\0")

    def rename_part_file(name: str) -> None:
        StoragePath(spark, f"{path}/{name}").move_to(
            f"{path}/{name.removesuffix('.txt')}.warc.gz"
        )

    part_files = [
        name for name in StoragePath(spark, path).children() if name.endswith(".txt")
    ]
    run_concurrently(spark, *(partial(rename_part_file, name) for name in part_files))


def _find_revisits_and_duplicates(
    captures: DataFrame, min_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Return the row hashes that revisit an ``original`` or are duplicated (``n_rows`` copies)."""
    is_revisit_candidate = F.col("page_id").isNotNull() & (
        F.length("payload") >= min_bytes
    )
    digest = F.when(is_revisit_candidate, F.col("digest")).alias("digest")
    capture_counts = scratch.write(
        captures.groupBy("identity", "page_id", digest).count()
    )
    last_page = F.max(F.struct("page_id", "identity"))
    with_last_page = with_group_totals(
        capture_counts, ["digest"], ["identity"], last=last_page
    )
    revisits = with_last_page.where("page_id != last.page_id")
    revisits = revisits.selectExpr("identity", "last.identity AS original")
    duplicates = capture_counts.where("count > 1").selectExpr(
        "identity", "count AS n_rows"
    )
    return scratch.write(revisits.join(duplicates, "identity", "full"))


def _enumerate_duplicates(duplicates: DataFrame) -> DataFrame:
    """Number duplicate rows from 0 by regenerating them from one copy, in batches across tasks."""
    batch_starts = F.expr(f"explode(sequence(0, n_rows - 1, {_COPIES_PER_TASK}))")
    occurrences = F.expr(
        f"explode(sequence(first, least(first + {_COPIES_PER_TASK}, n_rows) - 1))"
    )
    batched = duplicates.dropDuplicates(["identity"]).withColumn("first", batch_starts)
    return (
        batched.repartition("identity", "first")
        .withColumn("occurrence", occurrences)
        .drop("first")
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files under ``path``, one row per reassembled record.

    Each file is streamed and parsed once, into a table in the shared folder. Segments may be spread
    across files, out of order or duplicated. Only segments are shuffled.

    The columns are ``file``, ``record_id``, ``record_type``, ``url``, ``captured_at``, ``page_id``,
    ``refers_to_record``, the HTTP ``status``, ``payload`` (the de-chunked body of an HTTP response,
    otherwise the block), ``payload_bytes``, ``payload_digest`` (hexadecimal SHA-1) and ``problem``.
    A revisit has no payload; see :func:`resolve_revisits`. Corrupt records are kept: ``problem``
    describes the error, and the payload is null unless the only error is a digest mismatch. A
    truncated or corrupt section of a gzip file produces one such row, and the valid members around
    it are still read.
    """
    raw_records = write_table(
        _scan(spark, path),
        new_shared_folder(spark, "records"),
        options=LARGE_ROW_WRITE_OPTIONS,
    )
    is_segment = F.expr("origin IS NOT NULL AND number IS NOT NULL")
    unsegmented = raw_records.where(~is_segment).drop(*_SEGMENT_FIELDS)
    records = unsegmented.unionByName(
        _reassemble_segments(raw_records.where(is_segment))
    )

    @F.arrow_udf(from_arrow_schema(_RESPONSE_SCHEMA))
    def extract_payloads(blocks: pa.Array, response_mask: pa.Array) -> pa.Array:
        contents = [
            (
                warc_format.parse_response(block)
                if block and is_response
                else (None, block, None)
            )
            for block, is_response in zip(blocks.to_pylist(), response_mask.to_pylist())
        ]
        return pa.array(contents, pa.struct(_RESPONSE_SCHEMA))

    content = extract_payloads(
        F.expr("if(problem IS NULL, block, NULL)"),
        F.expr(
            "record_type IN ('response', 'revisit') AND content_type ILIKE 'application/http%'"
        ),
    )
    records = records.withColumn("content", content)
    payload = F.expr("if(record_type = 'revisit', NULL, content.payload)")
    records = records.withColumn("payload", payload)
    return records.withColumn("payload_digest", F.sha1("payload")).selectExpr(
        "file",
        "record_id",
        "record_type",
        "url",
        "try_cast(captured_at AS timestamp) AS captured_at",
        "try_cast(page_id AS long) AS page_id",
        "refers_to_record",
        "content.status",
        "payload",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        """coalesce(problem, content.problem,
            if(payload_digest != stated_digest, 'wrong digest', NULL)) AS problem""",
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from its original, and set ``refers_to`` to that page id.

    These are null if the original is missing, and ``refers_to`` is null for all other records.
    ``records`` is scanned more than once, so materialize it first with only the required columns.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.dropna(subset="record_id").dropDuplicates(["record_id"])
    originals = originals.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = records.where(is_revisit).drop("refers_to", *columns)
    resolved = salted_join(
        revisits, originals, ["refers_to_record"], ["record_id"], "left"
    )
    return non_revisits.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        resolved
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin id, concatenate them in order, and check that none is missing."""
    segment_number = F.col("number").try_cast("int")
    part = F.struct(
        segment_number.alias("number"), F.col("block").cast("string").alias("block")
    )
    groups = segments.groupBy("origin").agg(
        F.min(F.struct(segment_number.alias("number"), "file", *_HEADER_FIELDS)).alias(
            "first"
        ),
        F.array_sort(F.collect_set(part)).alias("parts"),
        F.max(F.col("total_length").try_cast("long")).alias("total_length"),
        F.min("problem").alias("problem"),
    )
    groups = groups.withColumn("block", F.array_join("parts.block", "").cast("binary"))
    error_sql = """coalesce(problem, CASE
        WHEN total_length IS NULL OR parts.number != sequence(1, size(parts)) THEN 'missing segment'
        WHEN total_length != length(block) THEN 'wrong total length' END) AS problem"""
    records = groups.selectExpr("first.*", "origin", "block", error_sql)
    return records.withColumn("record_id", F.col("origin")).drop("number", "origin")


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """Parse the files into raw records, without reassembling segments.

    Spark would fail on a corrupt gzip file, so it is only used to split the raw bytes into pieces.
    """

    def read_pieces(suffix: str, separator: str) -> DataFrame:
        options = {
            "pathGlobFilter": f"*{suffix}",
            "recursiveFileLookup": True,
            "io.compression.codecs": _RAW_CODEC,
            # The config key depends on how Hadoop was packaged.
            getattr(spark._jvm, _RAW_CODEC).OPT_EXTENSION: suffix[suffix.rindex(".") :],
        }
        lines = spark.read.options(**options).text(path, lineSep=separator)
        piece = F.concat("value", F.lit(separator)).cast("binary")
        return lines.select("_metadata.file_path", "_metadata.file_size", piece)

    pieces = read_pieces(".warc.gz", "\r\n").union(
        read_pieces(".warc", warc_format.BLANK_LINE.decode())
    )
    return pieces.mapInArrow(_parse_files, from_arrow_schema(_RECORD_SCHEMA))


def _iter_file_bytes(pieces: Iterator[tuple], remaining_bytes: int) -> Iterator[bytes]:
    """Yield a file's bytes, trimming any extra separator that was appended to its last piece."""
    for *_, piece in pieces:
        yield piece[:remaining_bytes]
        remaining_bytes -= len(piece)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    rows, buffered_bytes = [], 0
    for (file_path, file_size), file_pieces in groupby(pieces, key=itemgetter(0, 1)):
        parse = (
            warc_format.parse_compressed
            if file_path.endswith(".gz")
            else warc_format.parse_records
        )
        for fields, block, error in parse(_iter_file_bytes(file_pieces, file_size)):
            origin_id = (
                fields.get("warc-segment-origin-id")
                or fields.get("warc-record-id")
                or None
            )
            row = {
                column: fields.get(name)
                for column, name in (_HEADER_FIELDS | _SEGMENT_FIELDS).items()
            }
            row["stated_digest"] = warc_format.parse_digest(row["stated_digest"] or "")
            rows.append(
                row
                | {
                    "file": file_path,
                    "origin": origin_id,
                    "problem": error,
                    "block": block,
                }
            )
            buffered_bytes += len(block) + sum(map(len, fields.values()))
            if buffered_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _compress_pages(
    batches: Iterator[pa.RecordBatch], options: WarcOptions
) -> Iterator[pa.RecordBatch]:
    """Compress each record as a separate gzip member, so that readers can seek to any record.

    Spark's text writer appends a separator to each row. It is set to a zero byte, so each member's
    trailing zero byte is stripped here. Members of records under 16 MiB always end in zero; any
    member that does not is padded with an empty member.
    """
    for batch in batches:
        records = (
            record
            for page in batch.to_pylist()
            for record in _format_page(page, options)
        )
        members = (
            gzip.compress(record, options.gzip_level, mtime=0) for record in records
        )
        zero_terminated = (
            data + gzip.compress(b"", mtime=0) if data[-1] else data for data in members
        )
        yield pa.record_batch(
            {"member": pa.array((data[:-1] for data in zero_terminated), pa.binary())}
        )


def _format_page(page: dict, options: WarcOptions) -> Iterator[bytes]:
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "response" if page["original"] is None else "revisit",
        "WARC-Record-ID": warc_format.record_id(page["identity"], page["occurrence"]),
        "WARC-Date": f"{options.captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": warc_format.format_digest(page["digest"]),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] is None:
        block = _HTTP_RESPONSE_HEADER + warc_format.format_chunks(
            page["payload"], options.chunk_bytes
        )
        yield from warc_format.format_segments(fields, block, options.segment_bytes)
    else:
        fields["WARC-Profile"] = warc_format.IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = warc_format.record_id(page["original"], 0)
        yield warc_format.format_record(fields, _HTTP_RESPONSE_HEADER)
