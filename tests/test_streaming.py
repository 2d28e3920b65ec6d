"""Streaming tests: results match batch results regardless of arrival order, and replays are idempotent."""

import os
import re
import time
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from reelsmith.loader import create_catalog
from reelsmith.model import RAW_FEED_COLUMNS
from reelsmith.sources.store import TableStore
from reelsmith.statements import get_statement
from reelsmith.streaming import replays
from reelsmith.streaming.first_seen import STATE_SETTINGS
from reelsmith.streaming.loading import start_csv_staging, start_upserts, unstaged_files
from reelsmith.streaming.monitoring import start_daily_counts, start_director_gross
from reelsmith.streaming.source import read_feed_stream, replay
from tests import brute_force
from tests.awkward import HEADER
from tests.helpers import assert_same_rows, read_folder, rows, run_sql, write_folder


def backdate_file(file: Path, days: int) -> Path:
    os.utime(file, (time.time() - days * 86400,) * 2)
    return file


def count_shuffled_rows(spark, log_dir: Path, action) -> int:
    """Run an action with event logging enabled and return the number of shuffle records written."""
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return sum(
        map(
            int,
            re.findall(
                r'"Shuffle Records Written":(\d+)', (log_dir / "events").read_text()
            ),
        )
    )


class Inbox:
    """A streaming source directory and checkpoint location for feeding test records to a query."""

    def __init__(self, spark, home):
        self.spark = spark
        self.folder = home / "inbox"
        self.checkpoint = home / "checkpoint"
        self.folder.mkdir()
        self.stream = read_feed_stream(spark, str(self.folder))

    def deliver(self, *records, days_old=0):
        """Write the records to a Parquet file and move it into the source directory."""
        staging_dir = self.folder.with_name("packing")
        file = (
            Path(write_folder(staging_dir, movie_feed=records)) / "movie_feed.parquet"
        )
        backdate_file(file, days_old).rename(
            self.folder / f"{records[0]['src_seq']}.parquet"
        )

    def run(self, start_query, store, *records):
        """Deliver the records, start the query, process all available data and stop it."""
        replay(
            partial(start_query, self.stream, store, str(self.checkpoint)),
            [partial(self.deliver, *records)],
        )

    def forget_last_batch(self):
        """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
        last_batch_id = max(
            int(path.name) for path in (self.checkpoint / "commits").glob("[0-9]*")
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (self.checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path)


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_csv_stream_stages_each_record_once(spark, data_dir, tmp_path):
    records = brute_force.read_csv_feed(read_folder(data_dir)["feed_files"])
    feed_dir = write_folder(
        tmp_path,
        movie_feed=[
            (seq, None, None, *record[2:]) for seq, record in enumerate(records)
        ],
    )
    expected = [
        (*records[seq][:2], *cleaned)
        for seq, *cleaned in run_sql(feed_dir, get_statement("clean_feed"))[1]
    ]
    assert_same_rows(rows(replays.stream_csv_folder(spark, data_dir)), expected)


def test_rejected_files_are_reported_without_stopping_stream(spark, inbox, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    files = {
        "broken.csv": f'{HEADER}\n"open',
        "nothing.csv": "",
        "it's ${good} [1].csv": f"{HEADER}\nTide\n",
    }
    start_query = partial(
        start_csv_staging, str(inbox.folder), store, str(inbox.checkpoint)
    )
    replay(
        start_query,
        *(
            [partial((inbox.folder / name).write_text, text)]
            for name, text in files.items()
        ),
    )

    assert rows(store.read("staging"), "file_name", "title") == [
        ("it's ${good} [1].csv", "Tide")
    ]
    rejected = sorted(rows(unstaged_files(str(inbox.folder), store)))
    assert rejected == [("broken.csv", "unclosed_quote"), ("nothing.csv", "empty")]


def test_replay_lists_all_rejected_files(spark, tmp_path):
    files = [(1, "a", f"{HEADER}\nTide\n"), (2, "b", ""), (3, "c", "title\nTide\n")]
    replays.stream_csv_folder(
        spark, write_folder(tmp_path, feed_files=files), f"{tmp_path}/out"
    )
    rejected = rows(TableStore(spark, f"{tmp_path}/out").read("unstaged_files"))
    assert sorted(rejected) == [("2.csv", "empty"), ("3.csv", "bad_header")]


def test_backdated_feed_files_are_counted_once(spark, inbox, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    fresh, old, older = (
        partial(inbox.deliver, {"src_seq": days}, days_old=days)
        for days in (0, 365, 9000)
    )
    replay(
        partial(start_daily_counts, inbox.stream, store, str(inbox.checkpoint)),
        [fresh, old],
        [older],
    )
    assert rows(store.read("load_counts"), "successful") == [(3,)]


def test_backdated_csv_files_are_staged_once(spark, inbox, tmp_path):
    def deliver(days):
        (tmp_path / "next").write_text(f"{HEADER}\nAged {days}\n")
        backdate_file(tmp_path / "next", days).rename(inbox.folder / f"{days}.csv")

    store = TableStore(spark, str(tmp_path / "tables"))
    fresh, old, older = (partial(deliver, days) for days in (0, 365, 9000))
    replay(
        partial(start_csv_staging, str(inbox.folder), store, str(inbox.checkpoint)),
        [fresh, old],
        [older],
    )
    assert sorted(rows(store.read("staging"), "title")) == [
        ("Aged 0",),
        ("Aged 365",),
        ("Aged 9000",),
    ]


@pytest.mark.parametrize("start", [start_upserts, start_director_gross])
def test_small_batch_shuffle_does_not_grow_with_history(spark, inbox, tmp_path, start):
    store = create_catalog(spark, str(tmp_path / "catalog"))

    def make_movies(first_seq, count):
        seqs = range(first_seq, first_seq + count)
        return [
            {
                "src_seq": n,
                "movies": f"Film {n}",
                "stars": f"Director: D{n}",
                "gross": "5",
            }
            for n in seqs
        ]

    def measure_update_shuffle(seq, *history):
        deliveries = [partial(inbox.deliver, *records) for records in history]
        replay(partial(start, inbox.stream, store, str(inbox.checkpoint)), deliveries)
        update = {**make_movies(0, 1)[0], "src_seq": seq, "gross": str(seq)}
        return count_shuffled_rows(
            spark, tmp_path / f"log-{seq}", partial(inbox.run, start, store, update)
        )

    before = measure_update_shuffle(10**6, make_movies(0, 200))
    after = measure_update_shuffle(
        10**7,
        make_movies(200, 9800),
        *(make_movies(10_000 + 900 * n, 900) for n in range(4)),
    )
    assert 0 < after < 1.5 * before


def test_deduplication_emits_each_distinct_record_once(spark, data_dir):
    raw_by_seq = {
        r["src_seq"]: tuple(r[col] for col in RAW_FEED_COLUMNS)
        for r in read_folder(data_dir)["movie_feed"]
    }
    emitted = rows(replays.stream_drop_repeats(spark, data_dir))
    assert_same_rows([row[:-1] for row in emitted], set(raw_by_seq.values()))
    assert all(raw_by_seq[row[-1]] == row[:-1] for row in emitted)
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_each_new_movie_is_emitted_once(spark, data_dir):
    accepted = run_sql(
        data_dir,
        f"SELECT lower(title), year_start, src_seq FROM ({get_statement('accepted_rows')})",
    )[1]
    existing = run_sql(data_dir, "SELECT lower(title), year_start FROM movie")[1]
    emitted = rows(replays.stream_new_movies(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in emitted], {row[:2] for row in accepted} - set(existing)
    )
    assert set(emitted) <= set(accepted)


def test_upserts_follow_sequence_order_and_ignore_replayed_batch(
    spark, inbox, tmp_path
):
    store = create_catalog(spark, str(tmp_path / "catalog"))
    newer = {
        "src_seq": 9,
        "movies": "TIDE",
        "year_text": "(2001–2009)",
        "rating": "9",
        "genre": "Noir",
    }
    older = {
        "src_seq": 1,
        "movies": "Tide",
        "year_text": "(2001–2002)",
        "rating": "1",
        "genre": "Drama",
    }
    inbox.run(start_upserts, store, newer, {"src_seq": 5, "gross": "1e12"})
    original_identity = rows(store.read("movie"), "movie_id", "created_at")
    inbox.forget_last_batch()
    inbox.run(start_upserts, store, older)

    assert rows(store.read("movie"), "title", "year_end", "rating") == [
        ("Tide", 2002, 9.0)
    ]
    assert rows(store.read("movie"), "movie_id", "created_at") == original_identity
    assert store.read("movie_genre").count() == 2
    assert rows(store.read("rejected_rows"), "src_seq") == [(5,)]


def test_latest_gross_applies_to_directors_from_other_rows(spark, inbox, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    inbox.run(
        start_director_gross,
        store,
        {"src_seq": 5, "movies": "Tide", "stars": "Director: A", "gross": "100"},
    )
    assert rows(store.read("director_gross")) == [("A", Decimal(100))]
    inbox.run(
        start_director_gross,
        store,
        {"src_seq": 9, "movies": "tide", "stars": "Director: B", "gross": "30"},
    )
    inbox.forget_last_batch()
    inbox.run(
        start_director_gross,
        store,
        {"src_seq": 1, "movies": "TIDE", "stars": "Director: C", "gross": "7"},
    )
    assert sorted(rows(store.read("director_gross"))) == [
        (name, Decimal(30)) for name in "ABC"
    ]


def test_counts_update_per_batch_and_are_idempotent_on_replay(spark, inbox, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    inbox.run(start_daily_counts, store, {"src_seq": 1})
    assert rows(store.read("load_counts")) == [(None, 1, 0, 0)]
    inbox.forget_last_batch()
    inbox.run(start_daily_counts, store, {"src_seq": 2, "gross": "1e12"})
    assert rows(store.read("load_counts")) == [(None, 1, 1, 0)]
