"""Small test exports. All people, document numbers, phone numbers and addresses are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<int>": pa.list_(pa.int32()),
}

# Deliberately unusual or malformed strings.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    r"\N",
    "a|b;c,d",
    'say "hi"',
    "back\\slash\\",
    r"\134\t",
    "tab\there",
    "two\r\nlines\n",
    "\x01\x00",
    "\N{BYTE ORDER MARK}marked",
    "ann  lee",
    " ANN LEE",
    "Анна Ли",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "\N{AIRPLANE DEPARTURE}",
]
_CONTACTS = [
    None,
    "",
    "  ",
    "{}",
    "[]",
    '{"phone": "+0 (000) 12"}',
    '{"email": " Ann@Mail.Example ", "phone": "+000012"}',
    '{"phone": "+000034", "note": "a|b"}',
    '{"phone": 12, "email": null}',
    '{"phone": "none", "email": ""}',
    '{"phone": "+0000',
    '{"phone": "+000012"} trailing',
]
_DURATIONS = [
    *["01:05:00", "03:00:00", "03:01:59", "07:30:00", "00:00:59"] * 3,
    *[
        None,
        "",
        "n/a",
        "01:05",
        "01:75:00",
        " 04:00:00.25 ",
        "25:10:00",
        "1 day 02:00:00",
        "-01:05:30",
        "2 days",
    ],
]
_STATUSES = [
    *["Arrived"] * 6,
    *["Cancelled", "Departed"] * 2,
    "Scheduled",
    None,
    "arrived",
    "CANCELLED",
]
# The last two sort differently by UTF-16 code unit than by code point.
_CITIES = [
    "Ёлкино",
    "Яма",
    "яма",
    "Яма ",
    "",
    None,
    "a|b",
    "\N{FULLWIDTH TILDE}",
    "\N{AIRPLANE DEPARTURE}",
]


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Build records containing only the given space-separated columns."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_exports(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all ten tables with their declared schemas. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_export(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables that respect the exports' keys but are otherwise full of edge cases.

    Values come from small pools and timestamps from a coarse grid with microsecond jitter, so ties and boundary
    values are common. Nulls, duplicates, orphaned foreign keys and hot keys appear throughout.
    """
    rng = random.Random(seed)
    pick = rng.choice
    codes = [f"A{i:02}" for i in range(14)]
    city_by_code = dict(
        zip(
            codes,
            ["Москва", "Санкт-Петербург", "Москва", *_CITIES, None, "Яма"],
            strict=True,
        )
    )

    def random_airport() -> str:
        return pick([*codes[:3] * 8, *codes, "???"])

    def random_timestamp() -> datetime:
        day = pick(
            [
                "2016-08-31",
                "2016-09-12",
                "2016-09-12",
                "2016-09-13",
                "2016-09-30",
                "2016-10-10",
            ]
        )
        return parse_utc(f"{day}T21:00") + timedelta(
            minutes=20 * rng.randint(-9, 15), microseconds=pick([0] * 6 + [1, -1])
        )

    def random_actual_time(scheduled_time: datetime) -> datetime | None:
        delay = timedelta(
            minutes=pick([0, 10, 15, 30, -5, 90]), microseconds=pick([0, 0, 1, -1])
        )
        return pick([None, *[scheduled_time + delay] * 5])

    def make_flight(flight_id: int) -> dict:
        departure = random_timestamp()
        arrival = departure + timedelta(
            minutes=pick([20, 40, 60, 60, 120, 180, 0, -20])
        )
        return {
            "flight_id": flight_id,
            "flight_no": f"F{rng.randint(1, 5)}",
            "scheduled_departure": departure,
            "scheduled_arrival": arrival,
            "departure_airport": random_airport(),
            "arrival_airport": random_airport(),
            "status": pick(_STATUSES),
            "aircraft_code": pick(["BIG", "BIG", "SML", "SML", "???", None]),
            "actual_departure": random_actual_time(departure),
            "actual_arrival": random_actual_time(arrival),
        }

    def with_cities(row: dict) -> dict:
        return row | {
            f"{end}_city": city_by_code.get(row[f"{end}_airport"])
            for end in ("departure", "arrival")
        }

    def make_view_row(row: dict) -> dict:
        durations = {
            "scheduled_duration": pick(_DURATIONS),
            "actual_duration": pick(_DURATIONS),
        }
        return (
            with_cities(row if rng.random() < 0.9 else make_flight(row["flight_id"]))
            | durations
        )

    def make_change(change_id: int) -> dict:
        row = pick(
            [
                make_flight(7),
                make_flight(pick([*range(40), 500, -3, 5_000_000])),
                pick(flights),
            ]
        )
        changed_at = random_timestamp()
        return row | {
            "change_id": change_id,
            "change_type": pick(
                ["update"] * 5 + ["insert", "delete", "delete", "DELETE"]
            ),
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(minutes=pick([0, 10, 11, 50_000])),
        }

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    passengers = [
        *[f"P{i}" for i in range(40)],
        "",
        "P1;P2",
        "P1 ",
        *["agency"] * 15,
        *[None] * 4,
    ]
    groups = [rng.sample(passengers, rng.randint(2, 7)) for _ in range(5)]
    parties = [
        pick(
            [
                rng.choices(passengers, k=rng.randint(1, 3)),
                pick(groups),
                [*pick(groups), pick(passengers)],
                [f"S{i}"],
            ]
        )
        for i in range(70)
    ]
    ticket_holders = [
        (f"B{i}", passenger) for i, party in enumerate(parties) for passenger in party
    ]
    tickets = make_records(
        "ticket_no book_ref passenger_id passenger_name contact_data",
        *[
            (f"{i:05}", *holder, pick(EDGE_CASE_STRINGS), pick(_CONTACTS))
            for i, holder in enumerate(ticket_holders)
        ],
    )
    flights = [make_flight(flight_id) for flight_id in range(240)]
    segments = {
        (
            f"{rng.randint(0, len(tickets) + 9):05}",
            pick([3, *rng.sample(range(250), 5)]),
        )
        for _ in range(900)
    }
    segments |= {("00001", flight_id) for flight_id in rng.sample(range(240), 150)}
    amounts = [
        None,
        *map(Decimal, ["0.00", "-5.00", "100.00", "100.00", "4200.50", "99999999.99"]),
    ]
    cabins = ["Economy", "Economy", "Business", "Comfort", None]
    return {
        "tickets": with_duplicates(tickets),
        "ticket_flights": with_duplicates(
            make_records(
                "ticket_no flight_id fare_conditions amount",
                *[
                    (*segment, pick(cabins), pick(amounts))
                    for segment in sorted(segments)
                ],
            )
        ),
        "bookings": make_records(
            "book_ref book_date total_amount",
            *[(f"B{i}", random_timestamp(), pick(amounts)) for i in range(4, 76)],
        ),
        "flights": flights,
        "flights_v": [
            make_view_row(row)
            for row in [*flights[3:], make_flight(240), make_flight(241)]
        ],
        "flight_changes": with_duplicates(
            [make_change(change_id) for change_id in rng.sample(range(1000), 200)]
        ),
        "airports": make_records(
            "airport_code airport_name city longitude latitude",
            *[
                (
                    code,
                    pick(["North", "North", None]),
                    city_by_code[code],
                    pick([None, 30.0, 90.5]),
                    55.0,
                )
                for code in codes
            ],
        ),
        "routes": with_duplicates(
            [
                with_cities(make_flight(0)) | {"days_of_week": [1, None]}
                for _ in range(45)
            ]
        ),
        "aircrafts": make_records(
            "aircraft_code model",
            ("BIG", "Big jet"),
            ("SML", "Small jet"),
            ("OLD", "Old prop"),
        ),
        "seats": make_records(
            "aircraft_code seat_no fare_conditions",
            *[("BIG", f"{i}A", pick(cabins[:4])) for i in range(12)],
            *[("SML", f"{i}a ", "Economy") for i in range(3)],
        ),
    }
