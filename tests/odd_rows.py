"""Generate small source tables with edge cases: nulls, NaN, ties, orphaned keys and hot keys.

All data, including the contact details and password hashes, is synthetic.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta

from tripmart.collected import LISTING_COLUMNS

NAN = float("nan")
TEXTS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "NA",
        "-",
        "#1",
        " padded ",
        "Café",
        "🎒 trip",
        "2024-06-01",
    ),
    *(
        'say "hi", then',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
    ),
]
LATIN_1_TEXTS = [text for text in TEXTS if "🎒" not in (text or "")]
NAMES = [
    "Blue Lagoon",
    " blue lagoon",
    "BLUE LAGOON ",
    "Blue Lagoons",
    "Café Tepi",
    "Cafe Tepi",
    "Ox",
]
# Two towns, plus a location whose points fall on both sides of the antimeridian.
TOWNS = [(-6.2, 106.8), (-6.2, 106.8), (-8.4, 115.2), (-16.8, 179.998)]
BAD_POSITIONS = [
    (0.0, 0.0),
    (106.8, -6.2),
    (None, 106.8),
    (NAN, NAN),
    (-6.2, float("inf")),
]
# The second timestamp falls in New York's daylight saving time (DST) gap.
TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 5, 31, 23, 45),
    datetime(2025, 5, 2, 8, 0, 0, 1),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_ids(count: int) -> list[int]:
        return [-(2**62), 2**62 + 1, *range(count - 2)]

    def make_foreign_key(count: int) -> int | None:
        """Return a random key: a third are the same hot key, and a few are null or orphaned."""
        return rng.choices([1, None, 9999, choice(make_ids(count))], [7, 1, 1, 12])[0]

    def make_timestamp() -> datetime | None:
        offset = timedelta(
            minutes=choice([0, 0, 14, 30, 30, 31, 60, 90]),
            microseconds=choice([0, 0, 1]),
        )
        return choice(TIMESTAMPS) + offset if rng.random() < 0.9 else None

    def make_audit_columns() -> dict:
        deleted_at = make_timestamp() if rng.random() < 0.15 else None
        return {
            "created_at": make_timestamp(),
            "updated_at": make_timestamp(),
            "deleted_at": deleted_at,
        }

    def make_coordinates(prefix: str = "") -> dict:
        latitude, longitude = choice(TOWNS)
        if rng.random() < 0.15:
            latitude, longitude = choice(BAD_POSITIONS)
        elif rng.random() < 0.7:
            latitude += rng.uniform(-0.008, 0.008)
            longitude = (longitude + rng.uniform(-0.008, 0.008) + 180) % 360 - 180
        return {f"{prefix}latitude": latitude, f"{prefix}longitude": longitude}

    def make_destination() -> dict:
        hours = [
            None,
            "08:00",
            "17:00",
            "22:30",
            "02:00",
            "24:00",
            "00:00",
            "8.00",
            "08:00\n",
        ]
        return {
            "category_id": make_foreign_key(5),
            "name": choice(NAMES + NAMES + TEXTS[:5]),
            "description": choice([*TEXTS, "long " * 7000]),
            "open_time": choice(hours),
            "close_time": choice(hours),
            "entry_price": choice([None, NAN, 0.0, -1.0, 2500.5, 2500.5, 1e-7]),
            "visit_count": choice([None, 0, 3, 40, 2**40]),
            **make_coordinates(),
        }

    def make_route_stop() -> dict:
        times = [
            None,
            -90000,
            -3600,
            -1,
            0,
            7200,
            28800,
            30605,
            61200,
            86400,
            90000,
            400000,
        ]
        return {
            "route_id": make_foreign_key(60),
            "destination_id": choice([make_foreign_key(70), 1, 2, 3]),
            "duration": choice([None, -5, 0, 60, 60, 120, 900]),
            "stop_order": choice([None, 0, 1, 1, 2, 3, 2**31 - 1]),
            "visit_start": choice(times),
            "visit_end": choice(times),
            **make_coordinates(),
        }

    def make_user() -> dict:
        suffix = rng.randrange(40)
        return {
            "email": choice(
                [None, " ", f"u{suffix}@example.com", f" U{suffix}@Example.com"]
            ),
            "phone_number": choice(
                [None, "-", "000", "+999 1", f"+999-{rng.randrange(30)}"]
            ),
            "province": choice([None, "", "bali", " BALI ", "Côte", "Nowhere"]),
            "created_at": make_timestamp(),
            **{
                name: choice(TEXTS)
                for name in ("username", "fullname", "gender", "city")
            },
        }

    def make_collected_file(index: int) -> dict:
        header = rng.sample(
            [*LISTING_COLUMNS, "Name", "notes.1"], choice([3, 11, 12, 13])
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        writer.writerow(header)
        for _ in range(choice([0, 8, 40])):
            values = {name: choice(LATIN_1_TEXTS) for name in header}
            values |= {
                "name": choice([*NAMES, "Blu Lagon", "Xo", "N/A"]),
                "category": choice(["Coast", " coast ", "Hills", "Space", ""]),
                "entry_price": choice(
                    ["5000", " 7.5 ", "-1", "free", "1e3", "", "n/a"]
                ),
                **make_coordinates(),
            }
            writer.writerow(
                [values[name] for name in header][: choice([2, 13, 13, 13])]
            )
            buffer.write(choice(["", "", "", "\n"]))
        csv_bytes = buffer.getvalue().encode("latin-1") if index else b""
        return {
            "file_name": f"team, {index}.csv",
            "modified_at": choice(TIMESTAMPS),
            "csv_bytes": csv_bytes,
        }

    def make_table(count: int, row_factory) -> list[dict]:
        rows = [{"id": id_, **row_factory()} for id_ in make_ids(count)]
        rng.shuffle(rows)
        return rows

    destinations = make_table(70, lambda: make_destination() | make_audit_columns())
    extracts = []
    latest_by_id = {row["id"]: row for row in destinations}
    for hour in range(120):
        id_ = make_foreign_key(80) or 0
        latest_by_id[id_] = latest_by_id.get(id_, make_destination()) | choice(
            [{}, {"visit_count": hour}, make_destination()]
        )
        raw_timestamps = [
            None,
            "",
            "0000-00-00",
            "2024-02-30",
            "2024-03-10 02:30:00",
            "2024-01-01 24:00:00",
        ]
        version = latest_by_id[id_] | {
            "id": id_,
            "created_at": choice(
                ["2024-03-10 02:30:00", "0001-01-01", "9999-12-31 23:59:59"]
            ),
            "updated_at": choice(
                [
                    *raw_timestamps,
                    "2024-06-01",
                    "2024-06-01\n",
                    "01/06/2024",
                    "0000-01-01",
                ]
            ),
            "deleted_at": choice(raw_timestamps),
            "extracted_at": datetime(2024, 3, 8, 0, 30, 0, 500) + timedelta(hours=hour),
        }
        extracts += [version] * choice([1, 1, 1, 3])
    rng.shuffle(extracts)

    lookup_names = [None, "Bali", "bali ", "Côte", "Toilet"]
    return {
        "destinations": destinations,
        "categories": make_table(
            6,
            lambda: {
                "name": choice([None, "Coast", "COAST", "Hills"]),
                **make_audit_columns(),
            },
        ),
        "lookups": [
            {
                "id": id_,
                "kind": kind,
                "name": choice(lookup_names),
                "url": choice(TEXTS),
            }
            for kind in ("facility", "province", "city", "subdistrict")
            for id_ in make_ids(7)
        ],
        "admins": make_table(
            3, lambda: {"password_hash": "made-up", "created_at": make_timestamp()}
        ),
        "destination_media": make_table(
            150,
            lambda: {
                "destination_id": make_foreign_key(80),
                "url": choice(TEXTS),
                "type": choice(
                    [None, "", "video", "video", "Video", "video ", "image"]
                ),
                **make_audit_columns(),
            },
        ),
        "destination_facilities": make_table(
            120,
            lambda: {
                "destination_id": make_foreign_key(80),
                "facility_id": make_foreign_key(6),
            },
        ),
        "destination_addresses": make_table(
            60,
            lambda: {
                "destination_id": make_foreign_key(80),
                **{
                    name: make_foreign_key(7)
                    for name in ("province_id", "city_id", "subdistrict_id")
                },
                "street_name": choice(TEXTS),
                "postal_code": choice([None, "04011", "2024", "-"]),
            },
        ),
        "users": make_table(50, make_user),
        "routes": make_table(
            90,
            lambda: {
                "user_id": make_foreign_key(50),
                "name": choice(TEXTS),
                "price": choice([None, NAN, 0.0, -5.0, 0.1, 30000.0]),
                "created_at": make_timestamp(),
                **make_coordinates("start_"),
            },
        ),
        "route_details": make_table(900, make_route_stop),
        "destination_extracts": extracts,
        "collected_files": [make_collected_file(index) for index in range(14)],
    }
