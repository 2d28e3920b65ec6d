"""Generators for small tables of edge-case rows with frequent key collisions.

All data is synthetic, including the deliberately corrupted text and files.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

TITLES = [
    "Tide",
    "TIDE",
    "Tides",
    "Tile",
    "Tied",
    "Ride",
    "Tide ",
    "Été",
    "ÉTÉ",
    "Тихий",
    "🎈",
    "🎈🎈",
    "",
    "nan",
    "a",
]
GENRES = ["Comedy", "comedy", "Drama", "DRAMA", "Unknown", "Sci-Fi", "Noir"]
PEOPLE = [
    *(
        "Marwen Quillory",
        "marwen quillory",
        "Dovrin Haskelmoor",
        "Oswick Tarrowby",
        "OSWICK TARROWBY",
    ),
    *(
        "Bo Reed",
        "Bo Read",
        "Bo Red",
        "Jo Red",
        "Émi Ash",
        "émi ash",
        "Cy Moss",
        "Cy Moss ",
        "O'Hara",
        "Di Park",
    ),
    *(
        f"Extra {word}"
        for word in "one two three four five six seven eight nine ten eleven twelve".split()
    ),
]

CELLS = {
    "movies": [
        *TITLES,
        " tide\n",
        "\u00a0Tide\u3000",
        "\t",
        None,
        'A "B", C\\',
        "CafÃ©",
        "Tide",
        "Tide",
        "Tide",
    ],
    "year_text": [
        *(
            "(2001)",
            "(2001)",
            "(2001)",
            "(2001– )",
            "( 2001 – 20 05)",
            "(1999-2003)",
            "(2001.9)",
            "(2.001e3)",
        ),
        *(
            "(I) (2001)",
            "2001",
            "(\n2001) (1999)",
            "(2001—2003)",
            "(–2003)",
            "(2001â€“2003)",
            "((2001)",
            "()",
            None,
        ),
        *(
            "(2147483647)",
            "(2147483648)",
            "(2001–99999999999)",
            "(99999999999999999999)",
            "(+1999–2000–2001)",
        ),
    ],
    "rating": [
        "7.5",
        "7.5",
        "7.",
        ".5",
        " 8 ",
        "7,5",
        "5f",
        "nan",
        "-1",
        "",
        None,
        None,
    ],
    "one_line": [
        "\nA port\ntown. ",
        'She said "no"\\',
        "Tab\tand\r\nbreak",
        " ",
        "Â",
        None,
    ],
    "votes": [
        "12",
        "21,062",
        "1,234,567",
        ",",
        "7,",
        ",9",
        "2,408 votes",
        "12.7",
        "-3.9",
        "1,99999999999",
        None,
        None,
    ],
    "runtime": [
        "90",
        "90",
        "60.9",
        "-5",
        "95 min",
        "2147483647",
        "-2147483649",
        "1e2",
        None,
        None,
    ],
    "gross": [
        *(
            "500",
            "500",
            "1.005",
            "2.675",
            "-0.005",
            "$75.47M",
            "1.2e3",
            "999999999999.994",
            "999999999999.995",
        ),
        *("-1e12", None, None, None, None),
    ],
}

CREDIT_TEMPLATES = [
    "\n Director:\n{one}\n| \n Stars:\n{cast}\n",
    "Director: {one} | Stars: {cast}",
    "DIRECTOR:{one}|STARS:{cast}",
    "Directors: {one}, {other} | Stars: {cast}",
    "Director: {one} | Star: {other}",
    "Director: {one};\u00a0{other} || stars: {cast}",
    "Stars: {cast} Director: {one}",
    "Director: | Stars:",
    "{cast}",
]

BROKEN_FILES = [
    None,
    "",
    "\ufeff",
    "\n  \r\n ",
    "{header}",
    "\ufeff\n{header}\r\n\r\n",
    '{header}\nA,"never closed\n',
    'movies,"year\n',
    "{header}\nA,,,,,,,,,\n",
    "{header},Movies\nA\n",
    "movies,year\nA,(2001),too many\n",
    '{header}\nsay "hi,(2001)\n""\n,\nN/A,"null", NA\n\t\nbare\rreturn,back\\\n"a\n\n \nb"',
]

HEADER = "movies,year,genre,rating,one-line,stars,votes,runtime,gross"


def _make_record(rng: random.Random) -> dict:
    record = {column: rng.choice(values) for column, values in CELLS.items()}
    genres = rng.choices([*GENRES, "NaN", "", "Sci\n-Fi", "Fresh"], k=rng.randrange(3))
    cast = ", \n".join(
        rng.choices(
            [*PEOPLE, "unknown", "nan", " ", "New Face"], k=rng.choice([1, 1, 2, 3, 24])
        )
    )
    credits = rng.choice(CREDIT_TEMPLATES).format(
        one=rng.choice(PEOPLE), other=rng.choice(PEOPLE), cast=cast
    )
    record["genre"] = rng.choice([", ", ";", " | "]).join(genres) if genres else None
    record["stars"] = rng.choice([credits, credits, credits, None])
    return record


def _make_feed(rng: random.Random) -> list[dict]:
    records = [_make_record(rng) for _ in range(350)]
    records += rng.choices(records, k=50)
    feed = []
    for seq, record in zip(rng.sample(range(-(2**40), 2**40), len(records)), records):
        delivered_at = datetime(2024, 2, rng.randint(1, 4), 6)
        lag = rng.choice(
            [
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(hours=-1),
                None,
            ]
        )
        feed.append(
            {
                "src_seq": seq,
                "delivered_at": delivered_at,
                "captured_at": lag and delivered_at - lag,
                **record,
            }
        )
    return feed


def make_csv_text(rng: random.Random, record_count: int) -> str:
    """Generate valid CSV text with shuffled columns and inconsistent header case and whitespace."""
    header_map = {"year": "year_text", "one-line": "one_line"}
    headers = rng.sample([*HEADER.split(","), "listing page"], 10)
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([0, csv.QUOTE_ALL]),
    )
    writer.writerow(
        rng.choice([name, name.upper(), f" {name.title()} "]) for name in headers
    )
    for record in (_make_record(rng) for _ in range(record_count)):
        writer.writerow(
            [record.get(header_map.get(name, name)) for name in headers][
                : rng.choice([10, 10, 10, 6])
            ]
        )
    return rng.choice(["", "\ufeff"]) + buffer.getvalue()


def _make_files(rng: random.Random) -> list[dict]:
    texts = [make_csv_text(rng, 15) for _ in range(6)] + [
        text and text.format(header=HEADER) for text in BROKEN_FILES
    ]
    texts.append(texts[0])
    numbers = [-20, -3, 9, 10, 2**40, *range(100, 100 + len(texts))]
    return [
        {"file_no": number, "file_name": "listing.csv", "csv_text": text}
        for number, text in zip(numbers, texts)
    ]


def _make_snapshot(rng: random.Random, title: str) -> str | None:
    fields = {
        "movies": rng.choice([title, title.upper(), "Other", 5]),
        "one-line": rng.choice(['A "port" town\n', "", "nan", " Été ", None, 7]),
        "votes": rng.choice([12, -3, 12.5, "12", True, None, 2**40]),
        "start_year": rng.choice([2001, 2001.0, 0, "2001", None]),
        "runtime": rng.choice([90, 0, 90.5, [90]]),
        "rating": rng.choice([7.5, 8, None, "7.5"]),
        "gross": rng.choice([500, 499.995, 500.004, 0.0, 1e60, None]),
        "director": rng.choice(["Unknown", {"name": "Bo Reed"}]),
        "stars": rng.choice(
            [None, " ;, ".join(rng.choices([*PEOPLE, "unknown"], k=25))]
        ),
    }
    text = json.dumps(
        {key: value for key, value in fields.items() if rng.random() < 0.9}
    )
    invalid = rng.choice(
        [
            text[:-5],
            text + " x",
            f"[{text}]",
            json.dumps(json.dumps(text)),
            '"text"',
            "null",
            "",
            None,
        ]
    )
    return rng.choice([text, text, f" \n{text} ", json.dumps(text), invalid])


def _make_catalog(rng: random.Random) -> dict[str, list[dict]]:
    movies = [
        {
            "movie_id": f"m{index}",
            "title": (title := rng.choice(TITLES)),
            "year_start": rng.choice([2001, 2001, 2001, 1999, 1950, 0, -4, None]),
            "year_end": rng.choice([0, 2001, 2003, 1952, 9999, None]),
            "rating": rng.choice([7.5, 7.5, 8.0, 1.0, 75.0, float("nan"), None]),
            "gross": rng.choice(
                [
                    *map(
                        Decimal,
                        ("500.00", "500.00", "0.00", "-3.10", "999999999999.99"),
                    ),
                    None,
                ]
            ),
            "runtime_min": rng.choice([90, 0, -1, 2**31 - 1, None]),
            "description": rng.choice([None, None, "", "A note"]),
            "raw_row": _make_snapshot(rng, title),
            "created_at": rng.choice(
                [
                    datetime(2021, 1, 1),
                    datetime(2022, 3, 27, 2, 30),
                    datetime(2023, 6, 1),
                    None,
                ]
            ),
        }
        for index in range(90)
    ]
    tables = {"movie": movies}
    for kind, link_counts in {
        "genre": [0, 1, 3],
        "director": [0, 1, 2],
        "actor": [0, 4, 9],
    }.items():
        names = GENRES if kind == "genre" else PEOPLE
        # IDs overlap across entity types, and the highest entity and movie IDs in the links are orphaned foreign keys.
        tables[kind] = [
            {f"{kind}_id": f"e{index}", "name": name}
            for index, name in enumerate(names)
        ]
        tables[f"movie_{kind}"] = [
            {
                "movie_id": f"m{movie}",
                f"{kind}_id": f"e{entity}",
                "billing_order": rng.choice([None, None, 2]),
            }
            for movie in range(len(movies) + 4)
            for entity in rng.sample(
                [*range(len(names) - 1), 98, 99], rng.choice(link_counts)
            )
        ]
    return tables


def _make_pending_inserts(rng: random.Random) -> list[dict]:
    targets = [
        "movie",
        "genre",
        "director",
        "actor",
        "movie_genre",
        "movie_director",
        "movie_actor",
        "Movie",
        None,
    ]
    return [
        {
            "insert_no": insert_no,
            "target_table": rng.choice(targets),
            "movie_id": rng.choice([None, *(f"m{n}" for n in range(85, 97))]),
            "title": rng.choice([None, "", "Tide"]),
            "entity_id": rng.choice([None, "e0", "e1", "E1", "e98", "n1", "n2", "n3"]),
            "name": rng.choice([None, "Comedy", "Bo Reed", "Bo Reed ", *"wxyz"]),
        }
        for insert_no in rng.sample(range(-500, 500), 400)
    ]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "movie_feed": _make_feed(rng),
        "feed_files": _make_files(rng),
        **_make_catalog(rng),
        "pending_inserts": _make_pending_inserts(rng),
        "pending_deletes": [
            {"movie_id": movie_id}
            for movie_id in ("m1", "m1", "M2", "m3", "m91", "gone", None)
        ],
    }
