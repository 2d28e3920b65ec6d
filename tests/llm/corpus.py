"""Helpers for building small test corpora. All words, names and addresses are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
PAGE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)
ITEM_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
LABEL_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
)

SYLLABLES = "ba de fi go hu ka lé mi no pü ra se ti vo wa zu".split()
VOCABULARY = [a + b + c for c in ["", *SYLLABLES] for b in SYLLABLES for a in SYLLABLES]
FREQUENCIES = [1 / rank for rank in range(5, len(VOCABULARY) + 5)]


def random_words(seed, count: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, FREQUENCIES, k=count)


def prose(seed, count: int) -> str:
    return " ".join(random_words(seed, count))


def replace_random_words(text: str, num_edits: int, seed) -> str:
    """Replace ``num_edits`` randomly chosen words with out-of-vocabulary words."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = "".join(rng.choices("cjqxy", k=12))
    return " ".join(words)


def make_arrow_table(schema: pa.Schema, records) -> pa.Table:
    """Build an Arrow table from tuples of leading column values. Omitted columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def make_df(spark, schema: pa.Schema, records, num_partitions: int = 3):
    return spark.createDataFrame(make_arrow_table(schema, records)).repartition(
        num_partitions
    )


def make_docs(spark, texts, num_partitions: int = 3):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, enumerate(texts), num_partitions)


def collect_by_id(df, column: str) -> list:
    """Collect a column's values, ordered by the DataFrame's first column."""
    return [row[column] for row in df.orderBy(df.columns[0]).select(column).collect()]
