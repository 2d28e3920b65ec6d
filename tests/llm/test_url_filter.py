"""Test exact membership in the Bloom filter cascade, and URL verdicts against a brute-force reference."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col

from reelsmith.llm.bloom_cascade import BloomCascade
from reelsmith.llm.columns import fingerprint
from reelsmith.llm.url_filter import apply_url_rules
from tests.llm.corpus import PAGE_SCHEMA, make_df

RULE_SCHEMA = pa.schema(
    [("host", pa.string()), ("path", pa.string()), ("verdict", pa.string())]
)


def brute_force_url_match(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (h, p, v)
        for h, p, v in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, "allow")
    )


def test_cascade_is_exact_despite_per_level_false_positives(spark):
    universe_df = spark.range(5000).withColumn(
        "key", fingerprint(col("id").cast("string"))
    )
    cascade = BloomCascade(universe_df.filter("id % 7 = 0"), universe_df, hashes=2)
    members_df = universe_df.filter(cascade.contains(array("key"))[0])
    assert sorted(row.id for row in members_df.collect()) == list(range(0, 5000, 7))
    assert len(cascade.levels) > 4


@pytest.mark.parametrize("options", [{}, {"hashes": 2}, {"max_cascade_rules": 0}])
def test_verdicts_match_brute_force(spark, options):
    rng = random.Random(5)

    def random_host():
        return ".".join(rng.choices(["a", "ba", "c", "test"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(
            f"/{segment}"
            for segment in rng.choices(["", "x", "xy", "É"], k=rng.randint(0, 3))
        )

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(80)
    ]
    urls = [
        f"https://{random_host()}{random_path()}{rng.choice(['', '?u=http://c/x', '#/x'])}"
        for _ in range(800)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "HTTP://É.BA.Test/x",
        "http://a:80/x",
        "http://a?x/y",
        f"http://{'a.' * 9000}c/x",
    ]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("a", "/x", None)]
    result_df = apply_url_rules(
        make_df(spark, PAGE_SCHEMA, enumerate(urls)),
        make_df(spark, RULE_SCHEMA, rules + invalid_rules),
        **options,
    )
    actual = (
        result_df.orderBy("page_id").select("host", "path", "rule", "verdict").collect()
    )
    assert list(map(tuple, actual)) == [
        brute_force_url_match(url, rules) for url in urls
    ]


def test_lookup_avoids_join_and_empty_rules_use_default_verdict(spark, capsys):
    pages = make_df(spark, PAGE_SCHEMA, [(1, "http://a.test/x")])
    apply_url_rules(
        pages, make_df(spark, RULE_SCHEMA, [("test", None, "block")])
    ).explain()
    assert "Join" not in capsys.readouterr().out
    assert (
        apply_url_rules(pages, make_df(spark, RULE_SCHEMA, []), default="block")
        .first()
        .verdict
        == "block"
    )
