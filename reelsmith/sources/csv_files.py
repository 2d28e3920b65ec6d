"""Read CSV deliveries, where each file has its own header and may contain quoted multi-line fields.

Small files are parsed by the task that reads them, without a shuffle. Large or compressed files are first
split at record boundaries so that no task holds an entire file in memory. Both paths give the same result.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    is_valid_utf8,
    last,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)

from reelsmith.functions import csv_text
from reelsmith.model import RAW_FEED_COLUMNS
from reelsmith.runtime import materialize, session_settings
from reelsmith.sources.filesystem import Location, escape_glob

MAX_WHOLE_FILE_BYTES = 16 * 2**20
CHUNK_LINES = 20_000

# Maps each feed column to its CSV header name.
HEADERS = {
    **{column: column for column in RAW_FEED_COLUMNS},
    "year_text": "year",
    "one_line": "one-line",
}

_REQUIRED_HEADERS_SQL = "array({})".format(
    ", ".join(f"'{header}'" for header in HEADERS.values())
)

# Spark percent-encodes file names in the scan metadata.
_FILE_NAME_SQL = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

# File extensions that Spark decompresses on read.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_BYTE_ORDER_MARK = "\ufeff"

# Conditions that reject an entire file. The first match determines its status.
_ERROR_CONDITIONS = {
    "missing": "csv_text IS NULL",
    "bad_encoding": "NOT is_valid_utf8(csv_text)",
    "empty": "size(_records) = 0",
    "unclosed_quote": "try_element_at(_records, -1) = ''",
    "bad_header": f"exists({_REQUIRED_HEADERS_SQL}, name -> size(array_remove(_header, name)) != size(_header) - 1)",
    "long_record": "array_max(transform(_rows, cells -> size(cells))) > size(_header)",
}


def _parse_and_validate(files: DataFrame) -> DataFrame:
    error_cases = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition in _ERROR_CONDITIONS.items()
    )
    return (
        files.withColumn("_records", csv_text.split_records("csv_text"))
        .withColumn("_rows", transform("_records", csv_text.split_cells))
        .withColumn("_header", transform(get("_rows", 0), csv_text.column_name))
        .withColumn("status", expr(f"CASE {error_cases} ELSE 'ok' END"))
        .withColumn("record_count", expr("if(status = 'ok', size(_rows) - 1L, NULL)"))
    )


def audit_texts(files: DataFrame) -> DataFrame:
    """Validate each file, replacing ``csv_text`` with ``status`` and ``record_count`` (null unless ``ok``)."""
    return _parse_and_validate(files).drop("csv_text", "_records", "_rows", "_header")


def parse_texts(files: DataFrame) -> DataFrame:
    """Parse each file's ``csv_text`` into records with ``record_no`` and the nine feed columns.

    Every file, valid or rejected, also gets an audit row with ``record_no`` 0.
    """
    passthrough_columns = [
        *(name for name in files.columns if name != "csv_text"),
        "status",
        "record_count",
    ]
    feed_values = expr("transform(_places, place -> get(_cells, place))")
    return (
        _parse_and_validate(files)
        .selectExpr(
            *passthrough_columns,
            "_rows",
            f"transform({_REQUIRED_HEADERS_SQL}, name -> int(array_position(_header, name)) - 1) AS _places",
        )
        .selectExpr(
            *passthrough_columns,
            "_places",
            "posexplode_outer(if(status = 'ok', _rows, NULL)) AS (_number, _cells)",
        )
        .withColumn(
            "_values",
            transform(
                transform(feed_values, csv_text.unquote), csv_text.null_if_missing
            ),
        )
        .selectExpr(
            *passthrough_columns,
            "nvl(_number, 0L) AS record_no",
            *(f"_values[{index}] AS {column}" for index, column in enumerate(HEADERS)),
        )
    )


def _chunk_lines(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Group consecutive lines into chunks. The ``chunk`` column gives their order within a file."""
    return (
        lines.withColumn("line_no", monotonically_increasing_id())
        .groupBy(
            "file_name",
            expr(f"struct(split_start, line_no DIV {chunk_lines} AS run) AS chunk"),
        )
        .agg(
            sort_array(collect_list(struct("line_no", "value"))).alias("lines"),
            F.max("size").alias("size"),
        )
        .select(
            "file_name",
            "chunk",
            "size",
            concat(array_join("lines.value", "\n"), lit("\n")).alias("text"),
        )
        .withColumns(
            {
                "bytes": octet_length("text"),
                "is_utf8": is_valid_utf8("text"),
                "open_after_closed": csv_text.ends_inside_quotes(
                    "text", starts_inside=False
                ),
                "open_after_open": csv_text.ends_inside_quotes(
                    "text", starts_inside=True
                ),
                "carried_length": csv_text.remaining_record_length("text"),
            }
        )
    )


def _compute_quote_states(chunks: DataFrame) -> DataFrame:
    """Determine whether each chunk starts inside quotes, using only one row of metadata per chunk.

    A chunk either preserves the incoming quote state, toggles it, or resets it to a fixed value. The
    starting state is therefore the value of the last reset with all later toggles applied.

    The line reader does not report whether a file ends with a line feed, so this is inferred from its size:
    without one, the file is one byte shorter than its chunks, excluding any three-byte BOM the reader stripped.
    """
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    toggle_count = count_if(expr("open_after_closed AND NOT open_after_open")).over(
        preceding_window
    )
    reset_state = expr(
        "if(open_after_closed = open_after_open, open_after_closed != flipped, NULL)"
    )
    boundary_chunk = expr(
        "if(NOT starts_open OR carried_length IS NOT NULL, chunk, NULL)"
    )
    ends_in_quotes = expr("if(starts_open, open_after_open, open_after_closed)")
    lacks_line_feed = (col("size") - F.sum("bytes").over(file_window)).isin(-1, 2)
    return (
        chunks.drop("text")
        .withColumn("flipped", toggle_count.bitwiseAND(1) == 1)
        .withColumn(
            "starts_open",
            last(reset_state, True).over(preceding_window).eqNullSafe(True)
            != col("flipped"),
        )
        .select(
            "file_name",
            "chunk",
            "starts_open",
            last(boundary_chunk, True).over(preceding_window).alias("open_piece"),
            max_by(ends_in_quotes, "chunk").over(file_window).alias("unclosed"),
            F.min("is_utf8").over(file_window).alias("all_utf8"),
            (
                lacks_line_feed & (col("chunk") == F.max("chunk").over(file_window))
            ).alias("unterminated"),
        )
    )


def _align_chunks_to_records(chunks: DataFrame, quote_states: DataFrame) -> DataFrame:
    """Align chunks to record boundaries by moving the rest of each split record to the chunk where it starts."""
    fragments_sql = """
        stack(2, open_piece, left(text, cut), chunk, substr(text, cut + 1)) AS (piece, fragment)
    """
    # The line feed added during chunking must not turn a trailing carriage return into a line break.
    terminated_text_sql = (
        r"if(unterminated, concat(left(text, length(text) - 1), '\r\n'), text)"
    )
    split_offset_sql = "CASE WHEN NOT starts_open THEN 0 WHEN carried_length < length(text) THEN carried_length END"
    return (
        chunks.join(quote_states.filter("NOT unclosed"), ["file_name", "chunk"])
        .withColumns(
            {
                "text": expr(terminated_text_sql),
                "cut": coalesce(expr(split_offset_sql), length("text") + 1),
            }
        )
        .selectExpr("file_name", "chunk", fragments_sql)
        .filter("fragment != ''")
        .groupBy("file_name", "piece")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(chunk, fragment))).fragment, '') AS text"
            )
        )
    )


def _with_headers(aligned_chunks: DataFrame) -> DataFrame:
    """Prepend the file's header to each aligned chunk so that it can be parsed independently.

    The line reader has already stripped any byte-order mark. One is prepended so the parser won't strip a second.
    """
    bom = lit(_BYTE_ORDER_MARK)
    headers = (
        aligned_chunks.select(
            "file_name",
            "piece",
            csv_text.extract_first_record(concat(bom, "text")).alias("header"),
        )
        .filter("header != ''")
        .groupBy("file_name")
        .agg(
            F.min("piece").alias("header_piece"),
            min_by("header", "piece").alias("header"),
        )
    )
    text = expr(r"if(piece = header_piece, text, concat_ws('\r\n', header, text))")
    chunks_with_headers = aligned_chunks.join(
        materialize(headers, "csv-headers"), "file_name", "left"
    )
    return chunks_with_headers.select(
        "file_name", "piece", concat(bom, text).alias("csv_text")
    )


def _parse_large_files(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Parse files that were read as lines, producing the same output as :func:`parse_texts`."""
    chunks = materialize(_chunk_lines(lines, chunk_lines), "csv-chunks")
    quote_states = materialize(_compute_quote_states(chunks), "csv-states")
    aligned_chunks = materialize(
        _align_chunks_to_records(chunks, quote_states), "csv-pieces"
    )
    parsed = materialize(parse_texts(_with_headers(aligned_chunks)), "csv-records")

    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    status_priority = array_position(lit([*_ERROR_CONDITIONS, "ok"]), col("status"))
    summaries = parsed.filter("record_no = 0").select(
        "file_name",
        "piece",
        min_by("status", status_priority).over(file_window).alias("status"),
        F.sum("record_count").over(file_window).alias("record_count"),
        F.sum("record_count").over(preceding_window).alias("records_before"),
    )
    numbered_records = (
        parsed.drop("status", "record_count")
        .join(summaries, ["file_name", "piece"])
        .filter("record_no > 0 AND status = 'ok'")
        .withColumn("record_no", expr("record_no + nvl(records_before, 0)"))
        .drop("piece", "records_before")
    )
    unclosed_quotes = quote_states.filter("unclosed")
    audits = (
        summaries.selectExpr(
            "file_name",
            "status",
            "if(status = 'ok', record_count, NULL) AS record_count",
        )
        .union(
            unclosed_quotes.selectExpr(
                "file_name", "if(all_utf8, 'unclosed_quote', 'bad_encoding')", "NULL"
            )
        )
        .distinct()
        .selectExpr("*", "0L AS record_no")
    )
    return numbered_records.unionByName(audits, allowMissingColumns=True)


def scanned_file_name() -> Column:
    """Return a ``file_name`` column with the name of each row's source file."""
    return expr(f"{_FILE_NAME_SQL} AS file_name")


def get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that limit file listing to one task per core, avoiding per-file task and reporting overhead."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }


def parse_files(
    spark: SparkSession,
    path: str,
    only: Sequence[str] | None = None,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """Parse a file or folder as :func:`parse_texts` does, optionally restricted to the file names in ``only``."""
    Location(spark, path).require()
    file_name = scanned_file_name()
    paths = [path] if only is None else [escape_glob(f"{path}/{file}") for file in only]
    file_size = when(
        ~col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN),
        col("_metadata.file_size"),
    )
    needs_chunking = coalesce(file_size > whole_file_bytes, lit(True))

    with session_settings(spark, get_listing_settings(spark)):
        small_files = spark.read.text(paths, wholetext=True).filter(~needs_chunking)
        lines = spark.read.text(paths, lineSep="\n").filter(needs_chunking)
    parsed = parse_texts(small_files.select(file_name, col("value").alias("csv_text")))
    if lines.isEmpty():
        return parsed
    lines = lines.select(
        file_name,
        col("_metadata.file_block_start").alias("split_start"),
        file_size.alias("size"),
        "value",
    )
    return parsed.unionByName(_parse_large_files(lines, chunk_lines))


def list_hidden_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``status`` for CSV files that Spark skips due to a leading underscore or dot."""
    names = [
        name
        for name in Location(spark, path).names("[_.]*.[cC][sS][vV]*")
        if not name.endswith(".crc")
    ]
    listing = spark.createDataFrame(
        pa.table({"file_name": pa.array(names, pa.string())})
    )
    return listing.withColumn("status", lit("hidden_name"))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file_name`` with a ``seq_offset`` that orders files by numeric prefix, then by name."""

    def sort_key(name: str) -> tuple:
        prefix_match = re.match(r"-?[0-9]+", name)
        return (0, int(prefix_match.group()), name) if prefix_match else (1, 0, name)

    names = sorted(
        (unquote(uri.rpartition("/")[2]) for uri in spark.read.text(path).inputFiles()),
        key=sort_key,
    )
    stride = 2 ** (63 - len(names).bit_length())
    offsets = pa.array(range(0, stride * len(names), stride), pa.int64())
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(names, pa.string()), "seq_offset": offsets})
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the records from files that passed validation."""
    return parsed.filter("record_no > 0").drop("status", "record_count")


def get_rejected_files(
    parsed: DataFrame, listing: DataFrame | None = None
) -> DataFrame:
    """Return ``file_name`` and ``status`` for rejected files. Detecting zero-byte files requires ``listing``."""
    audits = parsed.filter("record_no = 0").select("file_name", "status")
    if listing is not None:
        audits = (
            listing.select("file_name")
            .join(audits, "file_name", "left")
            .fillna("empty", ["status"])
        )
    return audits.filter("status != 'ok'")


def read_delivery(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the sequenced feed records and rejected files of a CSV file or folder. Each file is parsed once."""
    parsed = materialize(parse_files(spark, path), "parsed")
    listing = list_files(spark, path)
    feed = (
        get_valid_records(parsed)
        .join(listing, "file_name")
        .withColumn("src_seq", expr("seq_offset + record_no"))
    )
    return feed.drop("seq_offset"), get_rejected_files(parsed, listing).union(
        list_hidden_files(spark, path)
    )


def file_number() -> Column:
    """Return the numeric prefix of ``file_name``, or null if there is none."""
    return regexp_extract("file_name", "^-?[0-9]+", 0).try_cast("bigint")


def unpack_files(archive: DataFrame, folder: str) -> None:
    """Write each archived ``csv_text``, byte for byte, to ``<file_no>.csv`` in a shared folder.

    Spark's text writer would append a line break, so tasks write the files directly. Each file is written
    to a temporary path and renamed when complete, which makes task retries idempotent.
    """
    target = Location(archive.sparkSession, folder)
    target.make_folder()
    uri = target.uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed_uri = urlparse(uri)
        fs, base_path = arrow_fs.FileSystem.from_uri(
            parsed_uri._replace(scheme=parsed_uri.scheme.replace("s3a", "s3")).geturl()
        )
        for batch in batches:
            for file_no, text in zip(batch["file_no"], batch["csv_text"]):
                temp_path = f"{base_path}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{base_path}/{file_no}.csv")
            yield batch.select(["file_no"])

    texts = archive.filter("csv_text IS NOT NULL").select("file_no", "csv_text")
    texts.mapInArrow(write_files, "file_no bigint").write.format("noop").mode(
        "append"
    ).save()
