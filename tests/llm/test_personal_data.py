"""Test seed spans against reference regexes, and context-based PII discovery. All identifiers are synthetic."""

import random
import re

import pyarrow as pa

from reelsmith.llm.personal_data import BootstrapOptions, find_personal_data
from tests.llm.corpus import collect_by_id, make_docs, prose

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def find_non_rule_matches(spark, texts, **kwargs):
    spans_by_doc = collect_by_id(
        find_personal_data(make_docs(spark, texts), **kwargs), "personal_data"
    )
    return {
        (s.kind, text[s.start : s.end])
        for text, spans in zip(texts, spans_by_doc)
        for s in spans
        if not s.by_rule
    }


def test_rule_spans_match_reference_patterns(spark):
    fragments = [
        *(
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "10.0.0.255",
            "256.1.1.1",
            "0001.2.3.4",
            "+1 (555) 010-0199",
        ),
        *(
            "ann@example.org",
            "@b.c",
            "a@b",
            "é",
            "😀",
            " ",
            " ",
            ".",
            "-",
            "+",
            "_",
            "0",
            "18",
            "\n",
            "x",
        ),
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)]
    texts += ["a@b.c_d@e.f", "1.2.3.4@example.org", "+4222222222222220"]
    spans_by_doc = collect_by_id(
        find_personal_data(make_docs(spark, texts)), "personal_data"
    )
    assert [
        [tuple(s)[:3] for s in spans if s.by_rule] for spans in spans_by_doc
    ] == list(map(plain_spans, texts))


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "x@" + "y." * 100_000 + "z",
        "é a@b.co " * 20_000,
    ]
    spans_by_doc = collect_by_id(
        find_personal_data(make_docs(spark, texts)), "personal_data"
    )
    assert list(map(len, spans_by_doc)) == [0, 0, 0, 1, 20_000]
    assert spans_by_doc[-1][-1].end == len(texts[-1]) - 1


def test_bootstrapping_discovers_identifiers_iteratively(spark):
    local_numbers = [f"555-01{n:02}" for n in range(40)]
    texts = [
        f"{prose(n, 9)} ring me at +1 555 010 {n:04}, {prose(-n, 9)}"
        for n in range(1, 400)
    ]
    texts += [
        f"{prose(n, 9)} ring me at {n}, {prose(n, 3)}. Hotline: {n} {prose(n * 2, 3)}"
        for n in local_numbers
    ]
    texts += ["Hotline: 0800-FAKE77 all day"]
    texts += [
        f"{prose(n, 9)} order number AB{n:05} {prose(-n, 9)}" for n in range(1000, 5000)
    ]

    first_iteration_matches = {("phone", number) for number in local_numbers}
    assert (
        find_non_rule_matches(spark, texts, options=BootstrapOptions(iterations=1))
        == first_iteration_matches
    )
    assert find_non_rule_matches(spark, texts) == first_iteration_matches | {
        ("phone", "0800-FAKE77")
    }


def test_custom_seeds_bootstrap_new_identifier_kind(spark):
    texts = [f"{prose(n, 5)} passport no. X{n:07} {prose(-n, 5)}" for n in range(1, 41)]
    seeds = pa.table(
        {
            "kind": ["passport"] * 38 + [None],
            "value": [f"X{n:07}" for n in range(1, 40)],
        }
    )
    actual = find_non_rule_matches(spark, texts, seeds=spark.createDataFrame(seeds))
    assert actual == {("passport", f"X{n:07}") for n in range(1, 41)}


def test_duplicates_and_invalid_values_yield_no_new_matches(spark):
    texts = ["write to ann@example.org"] * 50 + ["write to room101b"]
    texts += [f"host 10.0.0.{n} answers" for n in range(60)] + [
        "host 10.0.0.999 answers"
    ]
    assert find_non_rule_matches(spark, texts) == set()


def test_contexts_learned_from_labelled_fields_detect_unlabelled_values(spark):
    api_keys = [f"fake{n:04}key" for n in range(30)] + ["fake" + "1" * 15 + "key"]
    texts = [
        f'{prose(n, 5)} API_KEY = "{key}" {prose(-n, 5)}'
        for n, key in enumerate(api_keys)
    ]
    texts += [
        "| api_key | fake9999key |",
        f"pasted {api_keys[0]} by mistake",
        "Tel.: 555-0142",
        "hotel: room101b",
    ]
    texts += [f"{prose(n, 5)} order number AB{n:05}" for n in range(200)]

    expected = {("secret", key) for key in [*api_keys, "fake9999key"]} | {
        ("phone", "555-0142")
    }
    assert find_non_rule_matches(spark, texts) == expected
    assert find_non_rule_matches(
        spark, texts, options=BootstrapOptions(iterations=0)
    ) == expected - {("secret", "fake9999key")}
