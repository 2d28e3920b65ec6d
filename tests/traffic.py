"""Helpers for collecting task I/O metrics and generating tables large enough for meaningful measurements."""

import json
import random
import uuid
from datetime import datetime
from pathlib import Path

FEED_ROWS = 6000


def collect_task_metrics(spark, log_dir: Path, action) -> list[dict]:
    """Run an action with event logging enabled and return the metrics for each task."""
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
    with (log_dir / "events").open() as events:
        return [
            json.loads(line)["Task Metrics"]
            for line in events
            if '"Task Metrics"' in line
        ]


def total_io_bytes(task_metrics: list[dict]) -> int:
    """Return the sum of shuffle write, disk spill and output bytes across all tasks."""
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + metrics["Disk Bytes Spilled"]
        + metrics["Output Metrics"]["Bytes Written"]
        for metrics in task_metrics
    )


def make_movie_tables() -> dict[str, list]:
    """Generate a synthetic catalog of 1,000 movies and a feed sampled from those plus 1,000 new movies."""
    rng = random.Random(3)

    def random_word() -> str:
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(4)
        )

    def random_id() -> str:
        return str(uuid.UUID(int=rng.getrandbits(128)))

    sizes = {"genre": (20, 2), "director": (300, 1), "actor": (1500, 5)}
    tables = {
        kind: [(random_id(), f"{random_word()} {random_word()}") for _ in range(n)]
        for kind, (n, _) in sizes.items()
    }
    movies = [
        (
            random_id(),
            f"{random_word()} {random_word()}",
            {kind: rng.sample(tables[kind], k) for kind, (_, k) in sizes.items()},
        )
        for _ in range(2000)
    ]
    existing = movies[:1000]
    vocabulary = [random_word() for _ in range(300)]
    tables["movie"] = [
        {
            "movie_id": movie_id,
            "title": title,
            "year_start": 2001,
            "created_at": datetime(rng.randint(2020, 2024), 1, 1),
        }
        for movie_id, title, _ in existing
    ]
    for kind in sizes:
        tables[f"movie_{kind}"] = [
            (movie_id, entity_id)
            for movie_id, _, links in existing
            for entity_id, _ in links[kind]
        ]
    tables["movie_feed"] = []
    for seq, (_, title, links) in enumerate(rng.choices(movies, k=FEED_ROWS)):
        genres, directors, actors = (
            ", ".join(name for _, name in links[kind]) for kind in sizes
        )
        fields = {
            "genre": genres,
            "stars": f"Director: {directors} | Stars: {actors}",
            "year_text": "(2001)",
        }
        synopsis = " ".join(rng.sample(vocabulary, 18))
        tables["movie_feed"].append(
            {"src_seq": seq, "movies": title, "one_line": synopsis, **fields}
        )
    return tables
