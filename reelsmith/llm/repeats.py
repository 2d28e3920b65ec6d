"""Remove long repeated byte strings from a corpus using run-length indexes.

The corpus does not fit in one index, so identical windows are routed to the same small index. A window's
*anchor* is the minimum hash of its long substrings, and consecutive windows with the same anchor form a
*passage*. Passages with a unique anchor contain no repeats, so their bytes are never shuffled. Identical
passages are deduplicated and indexed with a copy count. A skewed anchor whose passages exceed one block, such
as at the edge of boilerplate, is split by re-anchoring them on longer substrings, and finally on whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    length,
    lit,
    sort_array,
    struct,
)

from reelsmith.llm.batches import (
    GOLDEN_GAMMA,
    chunk_slices,
    factorize,
    expand_counts,
    flatten_text_bytes,
    mix64,
)
from reelsmith.llm.columns import (
    document_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from reelsmith.llm.run_index import RunLengthIndex, sliding_uint64
from reelsmith.runtime import materialize, materialize_result, allow_skew_join

# Target size of an index block. Blocks hold whole anchor groups; larger groups are split.
BLOCK_BYTES = 1 << 17
# Long texts are anchored in overlapping chunks of this many windows.
WINDOWS_PER_CHUNK = 1 << 16
# The anchor never changes in periodic text, so passages are capped at this many windows.
WINDOWS_PER_PASSAGE = 512
MAX_WINDOW_BYTES = 2048
# Each anchor split divides the number of candidate substrings per window by this factor.
NARROWING_FACTOR = 16


def _doubling_steps(span: int, target_span: int) -> Iterator[int]:
    while span < target_span:
        yield min(span, target_span - span)
        span *= 2


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    hashes = sliding_uint64(data) << 8 * max(8 - width, 0)
    for step in _doubling_steps(8, width):
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
        hashes ^= hashes >> 29
    return mix64(hashes)


def _split_into_passages(
    chunks: pa.RecordBatch, window_size: int, num_candidates: int
) -> pa.RecordBatch:
    """Split text chunks into passages. ``recurs`` flags anchors that occur more than once in this batch."""
    data, offsets = flatten_text_bytes(chunks["data"])
    anchors = hashes = _hash_substrings(data, window_size - num_candidates + 1)
    for step in _doubling_steps(1, num_candidates):
        anchors = np.minimum(anchors[:-step], anchors[step:])

    limits = offsets[1:] - window_size + 1
    boundaries = np.union1d(
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, np.r_[offsets[:-1], limits]
    )
    run_idx, part_idx = expand_counts(-(-np.diff(boundaries) // WINDOWS_PER_PASSAGE))
    starts = boundaries[run_idx] + part_idx * WINDOWS_PER_PASSAGE
    ends = (
        np.minimum(starts + WINDOWS_PER_PASSAGE, boundaries[run_idx + 1])
        + window_size
        - 1
    )
    chunk_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < limits[chunk_idx]
    starts, ends, chunk_idx = starts[in_bounds], ends[in_bounds], chunk_idx[in_bounds]

    anchors = anchors[starts]
    anchor_counts = np.bincount(
        pc.index_in(hashes, pc.unique(anchors)).drop_null().to_numpy()
    )
    view = memoryview(data)
    shift = chunks["offset"].to_numpy()[chunk_idx] - offsets[chunk_idx]
    return pa.record_batch(
        {
            "key": chunks["key"].take(chunk_idx),
            "copies": chunks["copies"].take(chunk_idx),
            "start": starts + shift,
            "end": ends + shift,
            "anchor": anchors.view(np.int64),
            "recurs": anchor_counts[factorize(anchors)] > 1,
            "passage": [
                xxhash.xxh3_128_digest(view[a:b])
                for a, b in zip(starts.tolist(), ends.tolist())
            ],
        }
    )


def _find_candidate_locations(
    texts: DataFrame, window_size: int, num_candidates: int
) -> DataFrame:
    """Return the locations of passages whose anchor occurs more than once."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = chunk_slices(batch["data"], WINDOWS_PER_CHUNK)
            yield pa.concat_batches(
                [
                    _split_into_passages(batch[rows], window_size, num_candidates)
                    for rows in slices
                ]
            )

    chunks_sql = f"""transform(sequence(0L, greatest(length(data) - {window_size}, 0), {WINDOWS_PER_CHUNK}), at ->
                 struct(at AS offset, substring(data, at + 1, {WINDOWS_PER_CHUNK + window_size - 1}) AS data))"""
    columns = (
        "copies long, start long, end long, anchor long, recurs boolean, passage binary"
    )
    locations = texts.selectExpr("key", "copies", f"inline({chunks_sql})").filter(
        length("data") >= window_size
    )
    locations = materialize(
        locations.mapInArrow(
            split_batches,
            f"key {texts.schema['key'].dataType.simpleString()}, {columns}",
        ),
        "sites",
    )
    shared_anchors = (
        locations.groupBy("anchor")
        .agg(expr("sum(copies) > 1 OR any(recurs) AS shared"))
        .filter("shared")
    )
    return locations.join(
        allow_skew_join(shared_anchors.select("anchor")), "anchor", "left_semi"
    ).drop("recurs")


def _deduplicate_passages(
    texts: DataFrame, locations: DataFrame, block_bytes: int
) -> DataFrame:
    """Return distinct passages with their ``data`` and ``copies``. ``crowded`` flags anchors that exceed one block."""
    passages = locations.groupBy("anchor", "passage").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("key", "start", "end")).alias("site"),
    )
    skew_flags = passages.groupBy("anchor").agg(
        expr(f"sum(site.end - site.start) > {block_bytes} AS crowded")
    )
    ranges = passages.join(allow_skew_join(skew_flags), "anchor").groupBy(
        col("site.key").alias("key")
    )
    ranges = ranges.agg(
        expr(
            "collect_list(struct(anchor, passage, copies, crowded, site.start, site.end)) AS cuts"
        )
    )
    source_texts = (
        texts.select("key", "data").join(ranges, "key").dropDuplicates(["key"])
    )
    passage_sql = "struct(c.anchor, c.passage, c.copies, c.crowded, substring(data, c.start + 1, c.end - c.start) AS data)"
    extracted = source_texts.selectExpr(f"inline(transform(cuts, c -> {passage_sql}))")
    return extracted.toDF("anchor", "passage", "copies", "crowded", "data")


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch passages into blocks without splitting an anchor group. The input must be sorted by anchor."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        group_starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        block_starts = group_starts[
            np.unique(
                flatten_text_bytes(batch["data"])[1][group_starts] // block_bytes,
                return_index=True,
            )[1]
        ]
        yield from (
            batch[start:stop] for start, stop in zip(block_starts, block_starts[1:])
        )
        pending = [batch[block_starts[-1] :]]
    yield from pending


def _find_long_matches(block: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the byte ranges in a block's passages covered by matches of at least ``window_size`` bytes."""
    index = RunLengthIndex.build(
        *flatten_text_bytes(block["data"]), block["copies"].to_numpy()
    )
    boundaries = np.flatnonzero(
        np.diff(index.matching_statistics() >= window_size, prepend=False)
    )
    starts, stops = boundaries[::2], boundaries[1::2]
    passage_idx = np.searchsorted(index.starts, starts, "right") - 1
    offsets = index.starts[passage_idx]
    return pa.record_batch(
        {
            "passage": block["passage"].take(passage_idx),
            "low": starts - offsets,
            "high": stops + window_size - 1 - offsets,
        }
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges for each key."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    numbered = flagged.withColumn("span", count_if("opens").over(window_spec))
    return (
        numbered.groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _compute_repeated_spans(
    texts: DataFrame, window_size: int, num_candidates: int, block_bytes: int
) -> DataFrame:
    """Return the maximal repeated spans (``start``, ``end``) of texts with ``key``, ``data`` and ``copies`` columns."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_long_matches(block, window_size)
            for block in _group_into_blocks(batches, block_bytes)
        )

    locations = materialize_result(
        texts.sparkSession,
        "sites",
        lambda: _find_candidate_locations(texts, window_size, num_candidates),
    )
    passages = materialize(
        _deduplicate_passages(texts, locations, block_bytes), "passages"
    )
    must_split = col("crowded") & lit(num_candidates > 1)

    blocks = (
        passages.filter(~must_split)
        .drop("crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    matches = blocks.mapInArrow(find_matches, "passage binary, low long, high long")
    skewed = passages.filter(must_split).selectExpr("passage AS key", "data", "copies")
    if not skewed.isEmpty():
        matches = matches.union(
            _compute_repeated_spans(
                skewed,
                window_size,
                max(num_candidates // NARROWING_FACTOR, 1),
                block_bytes,
            )
        )
    ranges = locations.join(matches, "passage").selectExpr(
        "key", "start + low AS start", "start + high AS end"
    )
    return _merge_ranges(ranges)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``removed_spans``, the maximal removed ranges as UTF-8 byte offsets ``start`` and ``end`` (exclusive),
    and ``kept_bytes``, the remaining content, which is binary because a span may end inside a character. All
    occurrences are removed, including overlapping ones and those within one document. Matches never cross
    document boundaries. Null, empty and short texts have nothing removed. A duplicate row counts as another
    occurrence of its text, and ids may be null or non-unique.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW_BYTES}")
    df = stash_columns(docs, key=document_key(), data=text_or_empty().cast("binary"))
    texts = df.select("key", "data", lit(1).cast("long").alias("copies"))

    def aggregate_spans() -> DataFrame:
        repeats = _compute_repeated_spans(
            texts, min_bytes, max(2 * min_bytes // 3, 1), block_bytes
        )
        return repeats.groupBy("key").agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans")
        )

    spans = materialize_result(docs.sparkSession, "spans", aggregate_spans)
    gaps_sql = """zip_with(array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(data))),
                       (low, high) -> string(substring(data, low + 1, high - low)))"""
    df = df.join(spans, "key", "left").withColumns(
        {
            "removed_spans": coalesce("spans", array()),
            "kept_bytes": expr(
                f"if(spans IS NULL, data, binary(array_join({gaps_sql}, '')))"
            ),
        }
    )
    return restore_columns(df, docs, "removed_spans", "kept_bytes")
