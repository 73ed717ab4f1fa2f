"""Small versions of all input tables, with the dirty data and skew that the jobs must handle.

All data, including the malformed lines, is synthetic. In each table, one hot key accounts for
about a third of the rows.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.building import READINGS_SCHEMA, create_arrow_table

LINES_SCHEMA = "file_name string, line_no bigint, line string"
REVIEWS_SCHEMA = (
    "review_id bigint, product_id string, user_id string, score int, review_time bigint, "
    "summary string, review_text string, load_date date, "
    "helpfulness_numerator int, helpfulness_denominator int"
)
STATIONS_SCHEMA = "station_id bigint, station_name string, longitude double, latitude double, district string"

WORDS = (
    "the the the the the side side SIDE silk silk Signal signal sin it's x_1 12 a b well-made -- "
    "great great great état e\N{COMBINING ACUTE ACCENT}tat слово ΟΔΟΣ İstanbul 𝐀bcd ｚed😀"
).split(" ")
SLOT_VALUES = (
    *(
        "0",
        "0",
        "0",
        "1",
        "2",
        "3",
        "5",
        "8",
        "12",
        "20",
        "3",
        "5",
        "8",
        "12",
        "20",
        "2147483647",
    ),
    *(
        None,
        "",
        "n/a",
        "7x",
        "1e3",
        "4294967295",
        "-1",
        " 7",
        "07",
        "+7",
        "7.0",
        "0.5",
        "-0",
    ),
)
VOTES = (
    (0, 0),
    (1, 1),
    (40, 50),
    (0, 3),
    (5, 2),
    (None, 4),
    (2, None),
    (-1, 3),
    (9, 2**31 - 1),
)

# The two weeks from this date include New York's spring-forward DST transition.
FIRST_DAY = datetime(2024, 2, 28)


def _generate_text(rng: Random, max_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(0, max_words)))


def _choose_skewed_key(rng: Random, hot_key, other_key):
    return hot_key if rng.random() < 1 / 3 else other_key


def _number_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def text_lines(rng: Random) -> list[tuple]:
    rare_words = [f"rare{n}" for n in range(40)]
    return _number_lines(
        {
            "big.txt": [_generate_text(rng, 9) for _ in range(80)]
            + [" ".join(WORDS + rare_words)],
            "blank.txt": ["", "  ", "12 ---"],
            "once.txt": ["every term here occurs once"],
            "other.txt": [_generate_text(rng, 6) for _ in range(60)]
            + [" ".join(rare_words[:12])],
            "ｚ.txt": [_generate_text(rng, 6) for _ in range(40)],
            "😀.txt": [_generate_text(rng, 6) for _ in range(20)] + ["newcomer"],
        }
    )


def reviews(rng: Random) -> list[tuple]:
    users = [f"U{n}" for n in range(45)] + ["u1", "U1 ", "", None]
    products = [f"P{n}" for n in range(28)] + ["p1", "P1 ", "😀", "ｚ", "", None]
    keys = [
        (
            _choose_skewed_key(rng, "P0", rng.choice(products)),
            _choose_skewed_key(rng, "U0", rng.choice(users)),
        )
        for _ in range(420)
    ]
    keys += [
        (f"P{n}", f"R{reviewer}")
        for reviewer in range(6)
        for n in range(reviewer // 2, reviewer // 2 + 7)
    ]
    keys += [(f"Q{n}", user) for user in ("twin", "TWIN") for n in range(5)]
    keys += [("alone", "hermit"), *[("P5", "U5")] * 30]
    review_times = [1_635_000_000 + day * 86_400 for day in range(0, 200, 10)]
    return [
        (
            review_id,
            product,
            user,
            rng.choice([1, 2, 3, 4, 5, 5, 5, 0, 6, None]),
            rng.choice([*review_times, None, -5, 2**62]),
            rng.choice([_generate_text(rng, 3), None]),
            rng.choice(
                [_generate_text(rng, 25), "copied text", "copied text", "", None]
            ),
            rng.choice([date(2021, 11, 1), date(2022, 3, 1), date(2022, 12, 1)]),
            *VOTES[review_id % len(VOTES)],
        )
        for review_id, (product, user) in enumerate(keys)
    ]


def station_readings(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(2_500):
        station = _choose_skewed_key(rng, 7, rng.choice([*range(1, 15), None]))
        day = rng.choice([0, 4, 5, 11, 11, 12])
        second = rng.choice([rng.randrange(5 * 3_600), rng.randrange(24) * 3_600])
        ts = FIRST_DAY + timedelta(days=day, seconds=second + rng.choice([0, 0, 0.25]))
        load_date = (ts + timedelta(days=rng.choice([0, 0, 0, 2]))).date()
        slots = rng.choices(SLOT_VALUES, k=2)
        rows.append((station, *slots, rng.choice([ts] * 40 + [None]), load_date))

    def generate_hourly_readings(
        station: int, start: datetime, hours: int, free_slots: str
    ) -> list[tuple]:
        timestamps = (start + timedelta(hours=hour) for hour in range(hours))
        return [(station, "4", free_slots, ts, ts.date()) for ts in timestamps]

    rows += generate_hourly_readings(
        20, FIRST_DAY, 168, "0"
    ) + generate_hourly_readings(21, datetime(2024, 3, 3, 22), 4, "0")
    rows += generate_hourly_readings(
        22, datetime(1969, 12, 31, 22), 4, "0"
    ) + generate_hourly_readings(23, FIRST_DAY, 30, "6")
    return rows + rng.choices(rows, k=100) + [rows[0]] * 40


def stations(rng: Random) -> list[tuple]:
    def add_jitter(degrees: float) -> float:
        return degrees + rng.uniform(-0.004, 0.004)

    central_stations = [
        (n, f"stop {n}", add_jitter(2.17), add_jitter(41.39), "centre")
        for n in range(1, 9)
    ]
    return [
        *central_stations,
        *[(3, f"alias {n % 4}", 2.17, 41.39, "Centre, east") for n in range(30)],
        central_stations[0],
        (9, "twin of 8", *central_stations[7][2:4], None),
        (10, "west of the date line", 179.999, 0.0, "isle"),
        (11, "east of the date line", -179.999, 0.0, "isle"),
        (12, None, 999.0, 999.0, "isle"),
        (13, "no place", None, float("nan"), ""),
        (20, "at the pole", 0.0, 89.999, "ice"),
        (23, "over the pole", 180.0, 89.999, "ice"),
        (99, "silent", 2.17, 41.39, "centre"),
        (None, "no number", 2.17, 41.39, "centre"),
    ]


def _to_tsv_line(values: tuple) -> str:
    return "\t".join("" if value is None else str(value) for value in values)


def register_tsv_lines(readings: list[tuple]) -> list[tuple]:
    header = "station\tused_slots\tfree_slots\ttimestamp"
    lines = [
        _to_tsv_line((*row[:3], row[3] and f"{row[3]:%F %T}")) for row in readings[:600]
    ]
    malformed_lines = [
        *("", header, "1\t2", " ", "1\t2\t0\t2024-03-10 02:30:00\textra"),
        *(
            "??\t1\t0\t2024-03-01 10:00:00",
            "99999999999999999999\t1\t0\t2024-03-01 10:00:00",
        ),
        *(
            "1\t1\t0\t2024-02-30 10:00:00",
            "1\t1\t0\t2024-03-01 24:00:00",
            "1\t1\t0\t2024-03-01",
        ),
        *('+2\t"1\t0\t2024-03-01 10:00:00', "#3\t1\t0\t2024-03-01 10:00:00"),
    ]
    return _number_lines(
        {
            "a.tsv": [header, *lines[:400]],
            "b.tsv": [header, *malformed_lines, *lines[400:]],
            "typed.tsv": [header, "4294967296\t\t.5\t2024-03-01 10:00:00"],
            "bare.tsv": [header, ""],
        }
    )


def station_tsv_lines(station_rows: list[tuple]) -> list[tuple]:
    header = "id\tname\tlongitude\tlatitude\tdistrict"
    malformed_lines = [
        "",
        header,
        "new-17\tx\t1\t2\ty",
        "14\tshort",
        '4\t"q\t 2.1\tnorth\t"a", b\textra',
    ]
    return _number_lines(
        {"list.tsv": [header, *map(_to_tsv_line, station_rows), *malformed_lines]}
    )


def review_csv_lines(review_rows: list[tuple]) -> list[tuple]:
    header = (
        "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,"
        "Score,Time,Summary,Text"
    )
    lines = [
        f'{n},{p or ""},{u or ""},"A, ""B""",0,1,5,7, hi ,""'
        for n, p, u, *_ in review_rows
    ]
    malformed_lines = [
        *(
            "",
            " ",
            header,
            "9,P1",
            "9,P1,U3",
            "9,X77,U3,Doe, J.,0,1,5,7,s,t",
            ",X77,U4,,,,,,,",
        ),
        *(
            "9,P1,U4,n,many,1,5,7,s,t",
            "9,P1,U4,n,2147483648,1,5,7,s,t",
            "#9,P1,U4,n,0,1,5,7,s,t",
        ),
        *("9,P1,U4,n, 0,1,5,7,s,t", "9,P2,U4,back\\slash,+0,-1,05,7,\\,t"),
        "9,P2,U4,n,0,1,5,7,s,t,",
    ]
    return _number_lines(
        {
            "a.csv": [header, *lines[:300], *malformed_lines],
            "b.csv": [header, *lines[300:]],
        }
    )


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all tables to ``output_dir`` as Parquet, with no rows if ``empty`` is set."""
    rng = Random(1)
    readings = station_readings(rng)
    station_rows = stations(rng)
    review_rows = reviews(rng)
    languages = ["en", "en", "EN", "de", None]
    documents = [(n, rng.choice(languages), _generate_text(rng, 30)) for n in range(40)]
    orders = [
        (n, _choose_skewed_key(rng, 1, rng.choice([*range(20), None])))
        for n in range(90)
    ]
    order_lines = [
        (
            _choose_skewed_key(rng, 5, rng.randrange(100)),
            rng.choice([*range(95, 130), None]),
        )
        for _ in range(400)
    ]
    tables = {
        "text_lines": (LINES_SCHEMA, text_lines(rng)),
        "review_csv_lines": (LINES_SCHEMA, review_csv_lines(review_rows)),
        "register_tsv_lines": (LINES_SCHEMA, register_tsv_lines(readings)),
        "station_tsv_lines": (LINES_SCHEMA, station_tsv_lines(station_rows)),
        "reviews": (REVIEWS_SCHEMA, review_rows),
        "station_readings": (f"{READINGS_SCHEMA}, load_date date", readings),
        "stations": (STATIONS_SCHEMA, station_rows),
        "documents": (
            "doc_id bigint, lang string, text string",
            [*documents, (40, "fr", None)],
        ),
        "orders": ("o_orderkey bigint, o_custkey bigint", orders),
        "lineitem": ("l_orderkey bigint, l_partkey bigint", order_lines),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            create_arrow_table(schema, [] if empty else rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
