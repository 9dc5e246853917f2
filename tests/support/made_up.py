"""Synthetic flight data for tests, including deliberate edge cases and malformed values."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from offblock.operators.ingest import FIELD_POSITIONS
from offblock.sources.tables import SCHEMAS

HEADER = ",".join(f"column_{position}" for position in range(32))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_FLIGHT = {
    "fl_date": "2023-03-05",
    "airline": "AA",
    "origin": "JFK",
    "dest": "LAX",
    "crs_dep_time": 900.0,
    "dep_delay": 0.0,
    "distance": 2475.0,
    "weather": 0.0,
}

# "\uff21" sorts before "\U0001f6eb" by code point, but after it in UTF-16.
_EDGE_CASE_CODES = [
    "",
    None,
    "other",
    "hub",
    "HUB ",
    "\uff21",
    "\U0001f6eb",
    "e\u0301",
    "é",
]
_EDGE_CASE_CODES += ["a,b", 'say "hi"', "it's", "back\\slash", "note " * 400]
_EDGE_CASE_DATES = [
    None,
    "",
    "2023-5-9",
    "2023-02-30",
    "2024-02-29",
    "1900-02-29",
    "1582-10-10",
]
_EDGE_CASE_DATES += [
    "0001-01-01",
    "0000-01-01",
    "9999-12-25",
    "23-05-09",
    " 2023-05-09",
    "2023-05",
]
_EDGE_CASE_DATES += [
    "2023-05-09 00:00:00",
    "\uff12023-05-09",
    "2023-5-29",
    "2023-11-23",
    "2021-7-4",
]
_EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    -130.0,
    14.75,
    15.0,
    40.0,
    599.5,
]
_EDGE_CASE_NUMBERS += [600.0, 1200.0, 1800.0, 2400.0, 2575.0]
_EDGE_CASE_NUMBER_STRINGS = [
    "",
    " ",
    "NA",
    "7:45",
    '"1,204"',
    "0559",
    "+15",
    "15.",
    ".5",
    "1.5e1",
    " 7 ",
]
_EDGE_CASE_NUMBER_STRINGS += [
    "nan",
    "-NaN",
    "INF",
    "-Infinity",
    "1e999",
    "5d",
    "1_000",
    '"22"',
    '"2"2',
]
_EDGE_CASE_SCORES = [
    None,
    math.nan,
    -1.0,
    37.5,
    0.0,
    -0.0,
    1.0,
    0.5,
    0.504,
    0.285,
    0.3,
    0.7,
    1e-9,
]
_EDGE_CASE_SCORES += [math.nextafter(0.9, 0)]


def flight(**overrides) -> dict:
    """Build a flight record from the eight default fields plus any overrides or extra fields."""
    return {**_DEFAULT_FLIGHT, **overrides}


def csv_line(width: int = 32, **overrides) -> str:
    """Build a CSV line with ``width`` fields. Values are written verbatim, without quoting."""
    fields = [""] * max(width, 32)
    for name, value in flight(**overrides).items():
        fields[FIELD_POSITIONS[name]] = "" if value is None else str(value)
    return ",".join(fields[:width])


def add_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table, so streaming readers never see a partial file."""
    columns = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    table_path = data_dir / f"{table}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_path.iterdir())):03d}.parquet"
    temp_path = table_path / f".{name}"
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.rename(table_path / name)


def make_learnable_lines(num_rows: int, airlines: int = 6, seed: int = 1) -> list[str]:
    """Generate a header and valid lines where late hours and odd airline numbers predict delays."""
    rng = random.Random(seed)
    lines = [HEADER]
    for _ in range(num_rows):
        airline = rng.randrange(airlines)
        hour = rng.randrange(24)
        delay_prob = 0.02 + 0.3 * (hour >= 15) + 0.3 * (airline % 2)
        line = csv_line(
            fl_date=f"2023-{rng.randint(1, 12)}-{rng.randint(1, 28)}",
            airline=f"C{airline}",
            origin=f"A{rng.randrange(5)}",
            dest=f"A{rng.randrange(5)}",
            crs_dep_time=hour * 100,
            dep_delay=45 if rng.random() < delay_prob else -3,
            distance=rng.randint(100, 3000),
        )
        lines.append(line)
    return lines


def write_edge_case_tables(data_dir: Path) -> None:
    """Write small tables with ties, duplicates, invalid values and a hot key in a third of rows."""
    rng = random.Random(7)
    ids = [-5, 2**40, 2**62, *range(10, 7000, 7)]
    flights = [_make_edge_case_flight(rng, flight_id=flight_id) for flight_id in ids]
    planned = [
        _make_edge_case_flight(rng, airports=60, flight_id=10**6 + n)
        for n in range(300)
    ]
    tables = {
        "flight_lines": _make_edge_case_lines(rng),
        "flights": flights,
        "planned_flights": planned,
        "flight_feed": _make_edge_case_feed(
            rng, [*ids[:60], *range(2**30, 2**30 + 40), None]
        ),
        "flight_scores": _make_edge_case_scores(rng, [*ids[:150], 10**6]),
        "model_settings": [
            {
                "model_id": model_id,
                "model_family": ("forest", "Forest", "boosted")[model_id % 3],
            }
            for model_id in (1, 2, 3, 4, 5, 7, 9)
        ],
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            add_file(data_dir, table, rows[part::3])


def _make_edge_case_flight(rng: random.Random, airports: int = 45, **extra) -> dict:
    if rng.random() < 1 / 3:
        return flight(
            origin="HUB", dest="A1", dep_delay=rng.choice([-4.0, 30.0]), **extra
        )

    def maybe_edge_case(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    return flight(
        fl_date=maybe_edge_case(
            _EDGE_CASE_DATES,
            str(date(2023, rng.choice([1, 5, 11]), rng.randint(1, 30))),
        ),
        airline=maybe_edge_case(_EDGE_CASE_CODES, f"C{rng.randrange(airports // 2)}"),
        origin=maybe_edge_case(_EDGE_CASE_CODES, f"A{rng.randrange(airports)}"),
        dest=maybe_edge_case(_EDGE_CASE_CODES, f"A{rng.randrange(airports)}"),
        crs_dep_time=maybe_edge_case(
            [*_EDGE_CASE_NUMBERS, 1e15, -1e15], float(rng.randrange(2400))
        ),
        dep_delay=maybe_edge_case(_EDGE_CASE_NUMBERS, float(rng.randint(-10, 25))),
        distance=maybe_edge_case(_EDGE_CASE_NUMBERS, float(rng.randint(100, 3000))),
        weather=maybe_edge_case(_EDGE_CASE_NUMBERS, None),
        **extra,
    )


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    lines = [HEADER]
    for _ in range(700):
        fields = _make_edge_case_flight(rng)
        for name in ("airline", "origin", "dest"):
            if fields[name] is not None and rng.random() < 0.7:
                fields[name] = '"' + fields[name].replace('"', '""') + '"'
        if rng.random() < 0.3:
            numeric_field = rng.choice(
                ["crs_dep_time", "dep_delay", "distance", "weather"]
            )
            fields[numeric_field] = rng.choice(_EDGE_CASE_NUMBER_STRINGS)
        lines.append(
            csv_line(rng.choice([32] * 20 + [1, 12, 13, 26, 27, 28, 29, 40]), **fields)
        )
    lines += [HEADER, HEADER.upper(), "", " ", ",", lines[5], lines[5]]
    badly_quoted = ('"open', 'mid"quote', '"a"b"c', '"slash\\"', '""')
    lines += [csv_line(airline=code) for code in badly_quoted]
    return [{"line_no": 3 * n - 10, "line_text": line} for n, line in enumerate(lines)]


def _make_edge_case_feed(rng: random.Random, ids: list) -> list[dict]:
    start = datetime(2025, 1, 1)
    event_times = [None, *(start + timedelta(hours=hours) for hours in range(4))]
    messages = [
        _make_edge_case_flight(
            rng,
            message_id=message_id,
            received_at=start + timedelta(days=rng.randrange(20)),
            reported_at=rng.choice(event_times),
            flight_id=ids[0] if rng.random() < 1 / 3 else rng.choice(ids),
        )
        for message_id in range(400)
    ]
    return messages + rng.sample(messages, 40)


def _make_edge_case_scores(rng: random.Random, ids: list[int]) -> list[dict]:
    def make_scores(model_id: int, score_fn, flight_ids: list[int] = ids) -> list[dict]:
        return [
            {"flight_id": fid, "model_id": model_id, "score": score_fn()}
            for fid in flight_ids
        ]

    uniform_scores = make_scores(1, rng.random)
    return [
        *uniform_scores,
        *({**row, "model_id": 4} for row in uniform_scores),
        *make_scores(2, lambda: rng.choice(_EDGE_CASE_SCORES)),
        *make_scores(3, lambda: 0.5 + rng.random() / 1e6),
        *make_scores(5, lambda: 0.25, [ids[3]] * 400),
        *make_scores(6, lambda: round(rng.random(), 1)),
        *make_scores(7, lambda: None),
    ]
