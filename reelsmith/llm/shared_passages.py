"""Find long passages shared between documents, with length measured in words.

A byte threshold misses passages of short words and copies with different line wrapping. Here a *window* is a
fixed number of consecutive words, and its *anchor* is the minimum hash of its shorter n-grams. Identical windows
have the same anchor, so only anchors found in multiple documents matter. An anchor with the same windows in all
of them, as inside a long copy, is ``settled``. The others are ``doubtful`` and are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    sort_array,
    struct,
)

from reelsmith.llm.batches import (
    chunk_slices,
    factorize,
    expand_counts,
    hash_ngrams,
    hash_words,
    map_texts,
    mix64,
    split_words,
)
from reelsmith.llm.columns import fingerprint, text_or_empty
from reelsmith.runtime import materialize, materialize_result, allow_skew_join


def _hash_windows(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, anchor and hash of each window, in text order."""
    text_idx, words = split_words(texts)
    words = hash_words(words)
    num_candidates = max(2 * width // 3, 1)
    num_windows = max(len(words) - width + 1, 0)
    _, ngram_hashes = hash_ngrams(
        np.zeros_like(text_idx), words, width - num_candidates + 1
    )
    anchors = reduce(
        np.minimum,
        (ngram_hashes[shift : shift + num_windows] for shift in range(num_candidates)),
    )
    anchors = anchors[text_idx[:num_windows] == text_idx[width - 1 :]]
    text_idx, hashes = hash_ngrams(text_idx, words, width)
    return text_idx, anchors.view(np.int64), hashes.view(np.int64)


def _compute_anchor_digests(texts: pa.Array, width: int) -> pa.Array:
    """Return the distinct anchors of each text, with a digest of each anchor's windows."""
    text_idx, anchors, hashes = _hash_windows(texts, width)
    codes = factorize(anchors ^ mix64(text_idx).view(np.int64))
    first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    digests = np.zeros(len(first), np.int64)
    np.add.at(digests, codes, hashes)
    anchor_digests = pa.StructArray.from_arrays(
        [anchors[first], digests], ["anchor", "digest"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx[first], np.arange(len(texts) + 1)), anchor_digests
    )


def _find_shared_anchors(texts: DataFrame, width: int) -> DataFrame:
    """Return one id, the ``copies`` count and the ``settled`` and ``doubtful`` shared anchors per distinct text."""
    compute_digests = partial(_compute_anchor_digests, width=width)
    with_digests = texts.withColumn(
        "sites",
        map_texts(
            col("text"), compute_digests, "array<struct<anchor: long, digest: long>>"
        ),
    )
    distinct_texts = with_digests.groupBy("print").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        F.first("sites").alias("sites"),
    )
    occurrences = materialize(distinct_texts, "sites").select(
        "doc_id", "print", "copies", inline("sites")
    )
    anchors = occurrences.groupBy("anchor").agg(
        expr("sum(copies) > 1 AS shared"), expr("min(digest) = max(digest) AS settled")
    )
    occurrences = occurrences.join(
        allow_skew_join(anchors.filter("shared").drop("shared")), "anchor"
    )
    return occurrences.groupBy("doc_id", "print", "copies").agg(
        expr("collect_list(if(settled, anchor, NULL)) AS settled"),
        expr("collect_list(if(settled, NULL, anchor)) AS doubtful"),
    )


def _split_into_windows(texts: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Emit a row per ``doubtful`` window and per ``settled`` run. ``recurs`` flags hashes seen earlier in the text."""
    text_idx, anchors, hashes = _hash_windows(texts["text"], width)
    starts = expand_counts(np.bincount(text_idx))[1]
    is_confirmed, is_ambiguous = (
        np.array(pc.is_in(anchors, texts[column].flatten()))
        for column in ("settled", "doubtful")
    )
    continues_run = is_confirmed & np.roll(is_confirmed, 1) & (starts > 0)
    first = np.flatnonzero((is_confirmed | is_ambiguous) & ~continues_run)
    last = np.flatnonzero((is_confirmed | is_ambiguous) & ~np.roll(continues_run, -1))

    text_idx, hashes = text_idx[first], hashes[first]
    order = np.argsort(hashes, kind="stable")
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:]] = (np.diff(hashes[order]) == 0) & (
        np.diff(text_idx[order]) == 0
    )
    return pa.record_batch(
        {
            "print": texts["print"].take(text_idx),
            "copies": texts["copies"].take(text_idx),
            "start": starts[first],
            "end": starts[last] + width,
            "anchor": anchors[first],
            "hash": hashes,
            "settled": is_confirmed[first],
            "recurs": is_duplicate,
        }
    )


def _find_candidate_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return the windows whose anchor occurs in multiple documents, once per distinct text."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_windows(batch[rows], width)
            for batch in batches
            for rows in chunk_slices(batch["text"])
        )

    join_key = struct("doc_id", "print").alias("key")
    anchors = materialize_result(
        texts.sparkSession, "anchors", lambda: _find_shared_anchors(texts, width)
    )
    candidates = texts.select(join_key, "text").join(
        anchors.select(join_key, "copies", "settled", "doubtful"), "key"
    )
    candidates = candidates.dropDuplicates(["key"]).select(
        "key.print", "copies", "settled", "doubtful", "text"
    )
    schema = "print binary, copies long, start long, end long, anchor long, hash long, settled boolean, recurs boolean"
    return candidates.mapInArrow(split_batches, schema)


def list_shared_passages(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """List the texts that share at least ``min_words`` consecutive words with another document.

    Returns one row per such text: its fingerprint ``print``, its number of ``copies``, and ``shared_spans``,
    the maximal shared ranges as word offsets ``start`` and ``end`` (exclusive). Words are split on ASCII
    whitespace, and windows are compared by hash. Repeats within one document do not count. Null, empty and
    short texts never match. A duplicate row counts as a separate document, and ids may be null or non-unique.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select(
        "doc_id",
        fingerprint(text_or_empty()).alias("print"),
        text_or_empty().alias("text"),
    )
    spans_sql = """zip_with(filter(ranges, (r, i) -> nvl(r.start > get(ranges, i - 1).end, true)),
                        filter(ranges, (r, i) -> nvl(get(ranges, i + 1).start > r.end, true)),
                        (low, high) -> named_struct('start', low.start, 'end', high.end))"""

    def aggregate_spans() -> DataFrame:
        windows = materialize(_find_candidate_windows(texts, min_words), "windows")
        grouped = windows.filter("NOT recurs").groupBy("anchor", "hash")
        shared = (
            grouped.agg(expr("any(settled) OR sum(copies) > 1 AS shared"))
            .filter("shared")
            .drop("shared")
        )
        matches = windows.join(
            allow_skew_join(shared), ["anchor", "hash"], "left_semi"
        ).groupBy("print", "copies")
        ranges = matches.agg(
            sort_array(collect_list(struct("start", "end"))).alias("ranges")
        )
        return ranges.selectExpr("print", "copies", f"{spans_sql} AS shared_spans")

    return materialize_result(docs.sparkSession, "shared-spans", aggregate_spans)
