"""Write pages to WARC archives, and read archives back with segmented records reassembled.

I/O goes through Spark's built-in file writer and reader, so any file system works and task retries leave
no orphaned files. Only segmented records are shuffled, since their segments may span multiple files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    md5,
    sequence,
    sha1,
    sort_array,
    struct,
    to_json,
    when,
)

from reelsmith.llm.batches import chunk_slices, map_texts
from reelsmith.llm.columns import text_or_empty
from reelsmith.llm.lookups import join_lookup_table
from reelsmith.llm.warc_format import (
    HTTP_HEAD,
    build_chunked_response,
    compress_record,
    format_record,
    extract_http_payload,
    parse_records,
)
from reelsmith.runtime import materialize, allow_skew_join
from reelsmith.sources.filesystem import Location

# The WARC standard's profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps output columns to WARC header fields. Page-ID is an extension field that holds the caller's id.
FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
SEGMENT_COLUMNS = {
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total": "warc-segment-total-length",
}
BATCH_BYTES = 1 << 22
RENAMING_THREADS = 16


@dataclass(frozen=True)
class ArchiveOptions:
    """Blocks over ``segment_bytes`` are split. With ``file_records``, this caps file size, as files are read whole."""

    segment_bytes: int = 1 << 14
    chunk_bytes: int = 1 << 12
    file_records: int = 4096
    min_revisit_bytes: int = 1000


def _generate_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _build_page_records(
    page: dict, warc_date: str, options: ArchiveOptions
) -> Iterator[bytes]:
    """Yield a page's revisit record, or its response record followed by any continuation records."""
    record_id = _generate_record_id(page["name"])
    url = page["url"] and re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
    )
    base_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
    }
    fields = base_fields | {
        "Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] not in (None, page["name"]):
        original_id = _generate_record_id(page["original"])
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        yield format_record(fields | revisit_fields, HTTP_HEAD)
        return

    block = build_chunked_response(page["payload"], options.chunk_bytes)
    segment_size = options.segment_bytes
    yield format_record(
        fields | {"WARC-Segment-Number": 1 if len(block) > segment_size else None},
        block[:segment_size],
    )
    for segment_number, start in enumerate(
        range(segment_size, len(block), segment_size), start=2
    ):
        segment_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _generate_record_id(f"{page['name']}/{segment_number}"),
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_size >= len(block) else None
            ),
        }
        yield format_record(
            base_fields | segment_fields, block[start : start + segment_size]
        )


def _rename_archive_files(output_dir: Location) -> None:
    """Rename the part files committed by the text writer from ``.txt`` to ``.warc.gz``."""

    def rename(file_name: str) -> None:
        (output_dir / file_name).move_to(
            output_dir / f"{file_name.removesuffix('.txt')}.warc.gz"
        )

    with ThreadPoolExecutor(RENAMING_THREADS) as pool:
        list(pool.map(rename, output_dir.names("part-*.txt")))


def write_archives(
    pages: DataFrame, path: str, options: ArchiveOptions = ArchiveOptions()
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Each record is compressed separately, as the standard recommends and offset indexes require.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id becomes the response and the rest become revisit records.
    Ties are broken by hash, and null ids sort lowest. Duplicate rows produce identical records. A null id or
    URL omits that field, and spaces and control characters in URLs are percent-encoded. Other columns are ignored.
    """
    warc_date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["payload"], BATCH_BYTES):
                records = [
                    record
                    for page in batch[row_slice].to_pylist()
                    for record in _build_page_records(page, warc_date, options)
                ]
                # The text writer requires a line separator, so let it supply each gzip member's trailing zero byte.
                gzip_members = [compress_record(record)[:-1] for record in records]
                yield pa.record_batch({"record": pa.array(gzip_members, pa.binary())})

    pages = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    pages = pages.withColumn("digest", sha1("payload"))
    pages = pages.withColumn("name", md5(to_json(struct("page_id", "url", "digest"))))
    digest_groups = pages.filter(
        length("payload") >= options.min_revisit_bytes
    ).groupBy("digest")
    originals = digest_groups.agg(
        F.max(struct("page_id", "name"))["name"].alias("original"),
        count("*").alias("load"),
    )
    originals = materialize(originals.filter("load > 1"), "originals")

    records = join_lookup_table(pages, originals, "digest").mapInArrow(
        serialize, "record binary"
    )
    writer = records.select(col("record").cast("string")).write.option(
        "maxRecordsPerFile", options.file_records
    )
    writer.text(path, compression="none", lineSep="\0")
    _rename_archive_files(Location(pages.sparkSession, path))


def _read_raw_records(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """Read either the segmented or the unsegmented records as stored, without reassembly."""
    column_to_field = FIELD_COLUMNS | SEGMENT_COLUMNS
    schema = pa.schema(
        [*((column, pa.string()) for column in column_to_field), ("block", pa.binary())]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for archive in (
            content.as_py() for batch in batches for content in batch["content"]
        ):
            for fields, block in parse_records(archive):
                if (column_to_field["number"] in fields) == segmented:
                    buffer.append((*map(fields.get, column_to_field.values()), block))
                    buffered_bytes += len(block or b"") + sum(map(len, fields.values()))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(list(map(list, zip(*buffer))), schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema)

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("content")
    )
    return files.mapInArrow(
        parse,
        ", ".join(
            [*(f"{column} string" for column in column_to_field), "block binary"]
        ),
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order, and validate the segment numbers and total length."""
    segment_number = col("number").try_cast("int")
    distinct_segments = segments.groupBy(
        coalesce("origin", "record_id").alias("origin"),
        segment_number.alias("number"),
        col("total").try_cast("long").alias("total"),
        when(segment_number == 1, struct(*FIELD_COLUMNS)).alias("head"),
        "block",
    ).count()
    records = distinct_segments.groupBy("origin").agg(
        sort_array(collect_list(struct("number", "total", "block"))).alias("parts"),
        F.max("head").alias("head"),
        expr("nvl(sum(count) FILTER (WHERE number = 1), 1) AS copies"),
    )
    status_expr = """CASE WHEN exists(parts, part -> part.block IS NULL) THEN 'damaged'
                     WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting_segments'
                     WHEN parts.number != sequence(1, size(parts)) OR element_at(parts, -1).total IS NULL
                          THEN 'missing_segment'
                     WHEN element_at(parts, -1).total != length(block) THEN 'wrong_length'
                     ELSE 'ok' END"""
    records = records.withColumn(
        "block", expr("binary(array_join(CAST(parts.block AS array<string>), ''))")
    )
    records = records.selectExpr(
        "*", "head.*", "size(parts) AS segments", f"{status_expr} AS status"
    )
    record_copies = records.withColumn("copy", explode(sequence(lit(1), "copies")))
    return record_copies.withColumn("record_id", col("origin")).select(
        *FIELD_COLUMNS, "block", "segments", "status"
    )


def _decode_messages(messages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_http_payload(message) for message in messages.to_pylist()], pa.binary()
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per logical record under a path: ``FIELD_COLUMNS``, ``segments``, ``status`` and ``payload``.

    Files may be uncompressed, gzipped whole or gzipped per record, and up to 2 GB in size. The payload is
    the dechunked body for HTTP messages, null for revisits, and the raw block for other records. It is also
    null unless ``status`` is ``ok``; the error statuses are ``damaged``, ``missing_segment``,
    ``conflicting_segments``, ``wrong_length`` and ``bad_framing``. Continuation records are deduplicated,
    but a logical record that is stored twice is returned twice.
    """
    unsegmented = _read_raw_records(spark, path, segmented=False)
    unsegmented = unsegmented.selectExpr(
        *FIELD_COLUMNS,
        "block",
        "1 AS segments",
        "if(block IS NULL, 'damaged', 'ok') AS status",
    )
    records = unsegmented.unionByName(
        _reassemble_segments(_read_raw_records(spark, path, segmented=True))
    )

    has_payload = expr("status = 'ok' AND record_type IS DISTINCT FROM 'revisit'")
    is_http = has_payload & lower(text_or_empty("content_type")).startswith(
        "application/http"
    )
    messages = when(is_http, col("block")).otherwise(lit(b""))
    records = records.withColumn(
        "body", map_texts(messages, _decode_messages, "binary")
    )
    return records.withColumns(
        {
            "page_id": col("page_id").try_cast("long"),
            "status": when(is_http & col("body").isNull(), "bad_framing").otherwise(
                col("status")
            ),
            "payload": when(is_http, col("body")).when(has_payload, col("block")),
        }
    ).drop("block", "body")


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced record, and add that record's page id as ``refers_to``.

    These columns are null if the referenced record is missing. The input is scanned three times, so
    materialize it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    originals = non_revisits.groupBy(col("record_id").alias("refers_to_record"))
    originals = originals.agg(
        F.max(struct(*columns, col("page_id").alias("refers_to"))).alias("original")
    )
    revisits = records.filter(is_revisit).alias("revisit")
    revisits = revisits.join(
        allow_skew_join(originals).alias("found"), "refers_to_record", "left"
    )
    inherited_cols = {*columns, "refers_to"}
    select_cols = (
        f"found.original.`{name}`" if name in inherited_cols else f"revisit.`{name}`"
        for name in non_revisits.columns
    )
    return non_revisits.union(revisits.select(*select_cols))
