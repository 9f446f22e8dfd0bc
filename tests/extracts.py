"""Tiny hand-made extract folders for semantic tests.

All names, codes, emails and amounts below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from innsight.specs import GUEST_UPDATES, OPERATIONAL

STATUSES = [
    ("PENDING", "Pending", False),
    ("CONFIRMED", "Confirmed", False),
    ("CHECKED_IN", "Checked in", False),
    ("COMPLETED", "Completed", True),
    ("CANCELLED", "Cancelled", True),
    ("NO_SHOW", "No show", True),
]


def base_tables() -> dict[str, list[tuple]]:
    return {
        "countries": [("AA", "Aland"), ("BB", "Bemo")],
        "cities": [("C1", "One City", "AA"), ("C2", "Two City", "BB")],
        "hotel_categories": [("K3", "Three Star", 3), ("KB", "Boutique", None)],
        "hotels": [
            ("H1", "Same Name", "C1", "K3", None, None, None, "14:00", "12:00"),
            ("H2", "Same Name", "C2", "KB", "1 Road", "+1", "h2@example.test", "9:30", "11:00:00"),
        ],
        "room_types": [("SGL", "Single", 1, None), ("DBL", "Double", 2, "Wide bed, one")],
        "rooms": [
            (1, "H1", "101", "SGL", 1, Decimal("50.00"), True),
            (2, "H1", "102", "DBL", 1, Decimal("80.00"), True),
            (3, "H2", "201", "DBL", None, Decimal("90.00"), True),
            (4, "H2", "202", "DBL", 2, Decimal("95.00"), False),
        ],
        "guests": [
            ("G1", "Ann", "Ash", "ann@example.test", None, None, "AA", 600, datetime(2022, 1, 1)),
            ("G2", "Bo", "Birch", "bo@example.test", None, None, None, 4999, datetime(2022, 1, 1)),
            ("G3", "Cy", "Cedar", "cy@example.test", None, None, "BB", 0, datetime(2022, 1, 1)),
        ],
        "booking_statuses": list(STATUSES),
        "bookings": [],
        "payments": [],
        "guest_updates": [],
    }


def booking(code, guest, room, ci, co, price, status="COMPLETED", booked=None, count=1):
    booked = booked or datetime(ci.year, ci.month, 1)
    return (code, guest, room, ci, co, count, Decimal(price), status, booked, None)


def payment(code, booking_code, amount, method="credit_card", when=None, refund=False):
    return (code, booking_code, Decimal(amount), method, when or datetime(2024, 6, 1, 12), refund, None)


def write_extracts(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    specs = {**OPERATIONAL, "guest_updates": GUEST_UPDATES}
    for name, rows in tables.items():
        spark.createDataFrame(rows, specs[name].schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
