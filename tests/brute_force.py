"""Brute-force reference implementations for testing job logic that cannot be expressed in SQL."""

from collections import defaultdict

from reelsmith.functions.csv_text import MISSING_MARKERS
from reelsmith.statements import get_statement
from tests.helpers import run_sql

HEADERS = [
    "movies",
    "year",
    "genre",
    "rating",
    "one-line",
    "stars",
    "votes",
    "runtime",
    "gross",
]


def _parse_csv_records(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, character by character. Return ``None`` if a quote is unclosed."""
    records, fields, field = [], [], ""
    position = record_start = field_start = 0
    in_quotes = False
    text = text.removeprefix("\ufeff") + "\r\n"
    while position < len(text):
        lookahead = text[position : position + 2]
        token = (
            lookahead if lookahead == ('""' if in_quotes else "\r\n") else lookahead[0]
        )
        if token == '"' and (in_quotes or position == field_start):
            in_quotes = not in_quotes
        elif in_quotes or token not in (",", "\n", "\r\n"):
            field += token[0]
        else:
            fields = [*fields, field]
            field = ""
            field_start = position + len(token)
            if token != ",":
                records += [fields] if text[record_start:position].strip(" \t") else []
                fields, record_start = [], field_start
        position += len(token)
    return None if in_quotes else records


def read_csv(text: str | None) -> tuple[str, list[tuple]]:
    """Return a CSV file's parse status and, if it is ``ok``, the nine fields of each record."""
    if text is None:
        return "missing", []
    records = _parse_csv_records(text)
    if not records:
        return "unclosed_quote" if records is None else "empty", []
    header = [name.strip().lower().replace(" ", "_") for name in records[0]]
    if any(header.count(name) != 1 for name in HEADERS):
        return "bad_header", []
    if any(len(record) > len(header) for record in records):
        return "long_record", []
    row_dicts = (
        {name: field for name, field in zip(header, r) if field not in MISSING_MARKERS}
        for r in records[1:]
    )
    return "ok", [tuple(map(record.get, HEADERS)) for record in row_dicts]


def read_csv_feed(files: list[dict]) -> list[tuple]:
    """Return sorted ``(file_no, record_no, *fields)`` tuples for all records in the archived files."""
    return sorted(
        (file["file_no"], record_no, *fields)
        for file in files
        for record_no, fields in enumerate(read_csv(file["csv_text"])[1], start=1)
    )


def find_skipped_rows(
    data_dir: str, include_stored: bool
) -> tuple[set[int], dict[str, list[int]]]:
    """Return the sequence numbers ``skip_overlap`` skips, and the applied and skipped row counts per movie."""
    links_by_seq = defaultdict(set)
    seen_links = defaultdict(set)
    for seq, kind, name in run_sql(data_dir, get_statement("feed_links"))[1]:
        links_by_seq[seq].add((kind, name))
    if include_stored:
        matched_sql = get_statement("matched_movies")
        links_sql = get_statement("valid_links")
        sql = f"SELECT movie_key, kind, name FROM ({matched_sql}) JOIN ({links_sql}) ON movie_id = stored_id"
        for movie_key, kind, name in run_sql(data_dir, sql)[1]:
            seen_links[movie_key].add((kind, name))

    skipped = set()
    counts = defaultdict(lambda: [0, 0])
    for seq, movie_key, *_ in sorted(
        run_sql(data_dir, get_statement("accepted_rows"))[1]
    ):
        if links_by_seq[seq] & seen_links[movie_key]:
            skipped.add(seq)
        else:
            seen_links[movie_key] |= links_by_seq[seq]
        counts[movie_key][seq in skipped] += 1
    return skipped, counts


def find_components(edges) -> set[frozenset]:
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = frozenset({a, b}).union(
            component_by_node.get(a, ()), component_by_node.get(b, ())
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def is_one_edit_apart(a: str, b: str) -> bool:
    """Return whether the Levenshtein distance between two strings is exactly 1."""
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
