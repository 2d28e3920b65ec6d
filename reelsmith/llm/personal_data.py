"""Finding personal data: validated patterns and labelled fields give seeds, and the words around seeds reveal more.

Everything here is DataFrame code. The bootstrap runs on a graph between *contexts*, such as ``call me
on _``, and the distinct identifiers seen in them. Identifiers travel as hashes, never in the clear.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    explode,
    floor,
    forall,
    get,
    inline,
    left,
    length,
    lit,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from reelsmith.llm.columns import (
    document_key,
    fingerprint,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from reelsmith.runtime import materialize, materialize_result, allow_skew_join

# Regex per seed kind; the order breaks ties between spans with the same start. Lookbehinds and possessive
# quantifiers do not change the matches; they prevent quadratic time and stack overflows on long runs.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Candidate identifiers: eight or more characters of grouped digits, or six or more with a digit or an at sign.
IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\p{N}._%+@/-])(?:[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)++(?<=[ ().0-9-]{8})"
    r"|(?=[\p{L}._%+/-]*+[0-9@])(?=[\p{L}\p{N}._%+@/-]{6})"
    r"[\p{L}\p{N}]++(?:[._%+@/-][\p{L}\p{N}]++)*+)"
)
# Form and configuration field names. An identifier following one of these and a colon or equals sign is a seed.
FIELD_LABELS = {
    "phone": "tel|telephone|phone|phone number|fax",
    "account": "iban|account number",
    "personal_id": "ssn|social security number|passport number",
    "secret": "password|passwd|secret|token|(?:api|access|secret)[ _-]?key",
}
CONTEXT_CHARACTERS = 48
# Z-score for the Wilson lower bound on a context's precision (99% confidence).
WILSON_Z = 2.58
# Down-weight discovered identifiers relative to seeds, so that confidence decays along inference chains.
DAMPING = 0.95


@dataclass(frozen=True)
class BootstrapOptions:
    """Bootstrapping settings. ``min_confidence`` is the minimum score a context needs to label identifiers."""

    iterations: int = 3
    min_confidence: float = 0.5


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling; appending one total at a time would take quadratic time."""

    def add_shifted(totals: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - offset), lit(0))
        )

    return aggregate(
        sequence(lit(0), floor(log2(F.size(numbers)))), numbers, add_shifted
    )


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Extract seed pattern matches and ``IDENTIFIER_PATTERN`` matches (null kind) with offsets and surrounding text."""
    scans = [
        struct(
            lit(kind).cast("string").alias("kind"),
            regexp_extract_all("text", lit(pattern), 0).alias("found"),
            split("text", pattern).alias("gaps"),
        )
        for kind, pattern in [*SEED_PATTERNS.items(), (None, IDENTIFIER_PATTERN)]
    ]
    matches, gaps = col("found"), col("gaps")

    def build_match(end: Column, i: Column) -> Column:
        return struct(
            (end - length(matches[i])).alias("start"),
            end.alias("end"),
            matches[i].alias("value"),
            right(gaps[i], lit(CONTEXT_CHARACTERS)).alias("before"),
            left(gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    end_offsets = _prefix_sums(
        transform(matches, lambda value, i: length(gaps[i]) + length(value))
    )
    scanned = texts.filter(col("text").rlike("[0-9@]")).select(
        "key", inline(array(*scans))
    )
    return scanned.filter(F.size(matches) > 0).select(
        "key", "kind", inline(transform(end_offsets, build_match))
    )


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (position % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_valid_match(kind: Column, value: Column) -> Column:
    """Return whether a match passes validation for its kind, or null for an identifier with no kind."""
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )
    return (
        when(kind == "email", True)
        .when(kind == "ip", has_valid_octets)
        .when(
            kind == "card",
            when(length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False),
        )
        .when(kind == "phone", length(digits).between(10, 15))
    )


def _infer_kind_from_label(before: Column) -> Column:
    """Return the kind indicated by a field label at the end of ``before``, or null if there is none."""
    label_patterns = {
        kind: rf"""(?i)(?<!\p{{L}})(?:{names})[ ."']*+[:=][ "']*+\z"""
        for kind, names in FIELD_LABELS.items()
    }
    return coalesce(
        *(when(before.rlike(pattern), kind) for kind, pattern in label_patterns.items())
    )


def _extract_contexts(before: Column, after: Column) -> Column:
    """Extract the lexical patterns around a match: one word before, two words before, and one word on each side.

    A fourth pattern is the preceding word ignoring punctuation, so that ``tel: _`` and ``tel - _`` share evidence.
    """

    def extract_words(text: Column, pattern: str) -> Column:
        return regexp_substr(regexp_replace(lower(text), r"\s+", " "), lit(pattern))

    left_unigram, left_bigram = (
        extract_words(
            before, rf"(?<!\p{{L}})(?:\p{{L}}++[^\p{{L}}\p{{N}}]*+){{{count}}}\z"
        )
        for count in (1, 2)
    )
    right_unigram = extract_words(after, r"^[^\p{L}\p{N}]*+\p{L}++")
    slot = lit("_")
    loose_context = concat(regexp_substr(left_unigram, lit(r"\p{L}+")), lit(" … _"))
    return array_compact(
        array(
            concat(left_unigram, slot),
            concat(left_bigram, slot),
            concat(left_unigram, slot, right_unigram),
            loose_context,
        )
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return all seed pattern matches, ``valid`` or not, and the identifiers that do not overlap them.

    An identifier with a field ``label`` is dropped only if it overlaps a valid match, since a key may contain a long digit run.
    """

    def overlaps(condition: Column) -> Column:
        doc_window = Window.partitionBy("key")
        max_preceding_end = F.max(when(condition, col("end"))).over(
            doc_window.orderBy("start")
        )
        min_following_start = F.min(when(condition, col("start"))).over(
            doc_window.orderBy(desc("start"))
        )
        return coalesce(
            (max_preceding_end > col("start")) | (min_following_start < col("end")),
            lit(False),
        )

    is_rule_match = col("kind").isNotNull()
    matches = _extract_matches(texts).select(
        "key",
        "kind",
        "start",
        "end",
        _is_valid_match(col("kind"), col("value")).alias("valid"),
        when(~is_rule_match, _infer_kind_from_label(col("before"))).alias("label"),
        fingerprint(lower("value")).alias("instance"),
        _extract_contexts(col("before"), col("after")).alias("contexts"),
    )
    is_suppressed = when(col("label").isNull(), overlaps(is_rule_match)).otherwise(
        overlaps(col("valid"))
    )
    return (
        matches.distinct()
        .withColumn("yields", is_suppressed)
        .filter(is_rule_match | ~col("yields"))
        .drop("yields")
    )


def _score_contexts(
    edges: DataFrame, known: DataFrame, num_instances: int
) -> DataFrame:
    """Score each context and kind as the Wilson lower bound on precision minus the kind's rate outside the context.

    A generic context such as ``the _`` therefore gets no positive score, however common the kind is.
    """
    context_sizes = allow_skew_join(
        edges.groupBy("context").agg(F.count("*").cast("double").alias("size"))
    )
    kind_totals = allow_skew_join(
        known.groupBy("kind").agg(F.sum("confidence").alias("mass"))
    )
    support = (
        edges.join(known, "instance")
        .groupBy("context", "kind")
        .agg(F.sum("confidence").alias("hits"))
    )
    hits = col("hits")
    size = col("size")
    z = WILSON_Z
    precision = (
        hits + z**2 / 2 - z * sqrt(hits * (size - hits) / size + z**2 / 4)
    ) / (size + z**2)
    background_rate = (col("mass") - hits) / (num_instances - size + z**2)
    context_stats = support.join(context_sizes, "context").join(kind_totals, "kind")
    return context_stats.select(
        "context", "kind", F.round(precision - background_rate, 9).alias("score")
    )


def _score_instances(edges: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return each identifier's most likely kind, combining its trusted contexts as independent evidence (noisy-OR)."""
    confidence = F.round(DAMPING * (1 - exp(F.sum(log1p(-col("score"))))), 9)
    kind_scores = (
        edges.join(contexts, "context")
        .groupBy("instance", "kind")
        .agg(confidence.alias("confidence"))
    )
    best = kind_scores.groupBy("instance").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("instance", "best.kind", "best.confidence")


def _bootstrap_instances(
    mentions: DataFrame, user_seeds: DataFrame | None, options: BootstrapOptions
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of every seed or discovered ``instance``."""
    edges = materialize(
        mentions.select("instance", explode("contexts").alias("context")).distinct(),
        "edges",
    )
    num_instances = mentions.select("instance").distinct().count()

    seeds = mentions.filter("valid OR label IS NOT NULL").selectExpr(
        "instance", "nvl(kind, label) AS kind"
    )
    if user_seeds is not None:
        user_seeds = user_seeds.filter("kind IS NOT NULL").select(
            fingerprint(lower("value")).alias("instance"), "kind"
        )
        seeds = seeds.union(user_seeds.join(mentions, "instance", "left_semi"))
    seeds = seeds.groupBy("instance").agg(
        F.min("kind").alias("kind"), lit(1.0).alias("confidence")
    )
    known = seeds = materialize(seeds, "seeds")
    resolved = (
        mentions.filter("NOT valid")
        .select("instance")
        .union(seeds.select("instance"))
        .distinct()
    )

    for _ in range(options.iterations):
        trusted_contexts = _score_contexts(edges, known, num_instances).filter(
            col("score") >= options.min_confidence
        )
        trusted_contexts = materialize(trusted_contexts, "contexts")
        if trusted_contexts.isEmpty():
            break
        discovered = _score_instances(edges, trusted_contexts).join(
            resolved, "instance", "left_anti"
        )
        best = (
            known.union(discovered)
            .groupBy("instance")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
        )
        known = materialize(
            best.select("instance", "best.kind", "best.confidence"), "known"
        )
    return known


def _find_pii_spans(
    texts: DataFrame, seeds: DataFrame | None, options: BootstrapOptions
) -> DataFrame:
    mentions = materialize(_extract_mentions(texts), "mentions")
    rule_spans = mentions.filter("valid").withColumns(
        {"confidence": lit(1.0), "by_rule": lit(True)}
    )
    inferred_spans = (
        mentions.filter("kind IS NULL")
        .drop("kind")
        .join(_bootstrap_instances(mentions, seeds, options), "instance")
    )
    spans = rule_spans.unionByName(inferred_spans.withColumn("by_rule", lit(False)))
    kind_order = array_position(lit(list(SEED_PATTERNS)), col("kind")).alias("order")
    sortable_span = struct(
        "start",
        kind_order,
        struct("kind", "start", "end", "confidence", "by_rule").alias("span"),
    )
    return spans.groupBy("key").agg(
        sort_array(collect_list(sortable_span))["span"].alias("spans")
    )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    options: BootstrapOptions = BootstrapOptions(),
) -> DataFrame:
    """Add ``personal_data``: spans with ``kind``, ``start``, ``end``, ``confidence`` and ``by_rule``, sorted by start.

    Offsets are in code points, and the end is exclusive. ``by_rule`` spans are the leftmost matches of each
    seed pattern that pass validation: IP octets up to 255, 14 to 19 card digits with a valid Luhn checksum, 10 to
    15 phone digits. These matches, the values of ``FIELD_LABELS`` fields and the optional ``seeds`` (``kind``, ``value``)
    seed the bootstrap, which alternately scores contexts by their identifiers and identifiers by their contexts.
    A known identifier is reported wherever it occurs. Unlabelled matches that fail validation serve as
    negative examples and are not reported.

    A null or empty text has no spans. Duplicate texts add no evidence, duplicate rows get identical spans,
    and ids may be null or non-unique. Seeds with a null kind or value are ignored.
    """
    df = stash_columns(docs, key=document_key(), text=text_or_empty())
    spans = materialize_result(
        docs.sparkSession,
        "spans",
        lambda: _find_pii_spans(df.select("key", "text"), seeds, options),
    )
    df = df.join(spans, "key", "left").withColumn(
        "personal_data", coalesce("spans", array())
    )
    return restore_columns(df, docs, "personal_data")
