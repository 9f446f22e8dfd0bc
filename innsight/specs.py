"""Declared shape of every table: columns, keys, references, value rules and defaults.

The operational layer mirrors the booking system's ten source tables. Each
:class:`TableSpec` carries everything the loader needs to judge a raw row:

* ``required``     columns that may not be NULL,
* ``checks``       value rules (a rule whose inputs include NULL passes),
* ``domains``      closed value lists,
* ``lengths``      maximum lengths in characters,
* ``time_of_day``  string columns that must hold a time of day,
* ``alternate_key`` a second unique key (NULL parts are ignored),
* ``references``   foreign keys to parent tables (a NULL reference passes),
* ``defaults``     values for columns a batch omits.

The warehouse specs describe the dimensional tables built from the operational
layer.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

Predicate = Callable[[], Column]


@dataclass(frozen=True)
class Check:
    """A value rule named after ``column``; ``predicate`` must not be false."""

    column: str
    predicate: Predicate


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    time_of_day: tuple[str, ...] = ()
    alternate_key: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def key(self) -> str:
        """The primary key: always the first column."""
        return self.schema.fields[0].name

    def lengths(self) -> dict[str, int]:
        return {c: MAX_LENGTHS[c] for c in self.columns if c in MAX_LENGTHS}


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, SH, I, L, D, TS, B = (
    T.StringType(),
    T.ShortType(),
    T.IntegerType(),
    T.LongType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.BooleanType(),
)
MONEY10 = T.DecimalType(10, 2)
MONEY12 = T.DecimalType(12, 2)

# Maximum lengths in characters of the character columns, wherever they occur.
MAX_LENGTHS: dict[str, int] = {
    "country_code": 2,
    "city_code": 10,
    "category_code": 10,
    "hotel_code": 10,
    "room_type_code": 10,
    "room_number": 10,
    "guest_code": 20,
    "status_code": 20,
    "booking_code": 20,
    "payment_code": 30,
    "payment_method": 30,
    "phone": 30,
    "category_name": 50,
    "type_name": 50,
    "status_name": 50,
    "first_name": 80,
    "last_name": 80,
    "city_name": 100,
    "country_name": 100,
    "email": 100,
    "hotel_name": 150,
    "address": 255,
}

# The five accepted payment method codes.
PAYMENT_METHODS = ("credit_card", "debit_card", "cash", "bank_transfer", "online_wallet")

# Booking status codes the reports refer to by name.
COMPLETED, CANCELLED, NO_SHOW, CHECKED_IN = "COMPLETED", "CANCELLED", "NO_SHOW", "CHECKED_IN"
NOT_LIVE = (CANCELLED, NO_SHOW)

# A time of day written H:mm, HH:mm or HH:mm:ss with hours 0 to 23.
TIME_OF_DAY_PATTERN = r"^(([01]?[0-9]|2[0-3]):[0-5][0-9]|([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])$"


def _all_but(schema: T.StructType, *optional: str) -> tuple[str, ...]:
    return tuple(f.name for f in schema.fields if f.name not in optional)


_countries = _schema(("country_code", S), ("country_name", S))
_cities = _schema(("city_code", S), ("city_name", S), ("country_code", S))
_categories = _schema(("category_code", S), ("category_name", S), ("stars", SH))
_hotels = _schema(
    ("hotel_code", S),
    ("hotel_name", S),
    ("city_code", S),
    ("category_code", S),
    ("address", S),
    ("phone", S),
    ("email", S),
    ("check_in_time", S),
    ("check_out_time", S),
)
_room_types = _schema(("room_type_code", S), ("type_name", S), ("max_guests", SH), ("description", S))
_rooms = _schema(
    ("room_id", L),
    ("hotel_code", S),
    ("room_number", S),
    ("room_type_code", S),
    ("floor", SH),
    ("price_per_night", MONEY10),
    ("is_active", B),
)
_guests = _schema(
    ("guest_code", S),
    ("first_name", S),
    ("last_name", S),
    ("email", S),
    ("phone", S),
    ("date_of_birth", D),
    ("country_code", S),
    ("loyalty_points", I),
    ("registered_at", TS),
)
_statuses = _schema(("status_code", S), ("status_name", S), ("is_terminal", B))
_bookings = _schema(
    ("booking_code", S),
    ("guest_code", S),
    ("room_id", L),
    ("check_in_date", D),
    ("check_out_date", D),
    ("guests_count", SH),
    ("total_price", MONEY12),
    ("status_code", S),
    ("booked_at", TS),
    ("notes", S),
)
_payments = _schema(
    ("payment_code", S),
    ("booking_code", S),
    ("amount", MONEY12),
    ("payment_method", S),
    ("payment_date", TS),
    ("is_refund", B),
    ("notes", S),
)

OPERATIONAL: dict[str, TableSpec] = {
    "countries": TableSpec(
        "countries", _countries, required=_all_but(_countries), alternate_key=("country_name",)
    ),
    "cities": TableSpec(
        "cities",
        _cities,
        required=_all_but(_cities),
        alternate_key=("city_name", "country_code"),
        references=(Reference("country_code", "countries", "country_code"),),
    ),
    "hotel_categories": TableSpec(
        "hotel_categories",
        _categories,
        required=_all_but(_categories, "stars"),
        checks=(Check("stars", lambda: F.col("stars").between(1, 5)),),
        alternate_key=("category_name",),
    ),
    "hotels": TableSpec(
        "hotels",
        _hotels,
        required=_all_but(_hotels, "address", "phone", "email"),
        time_of_day=("check_in_time", "check_out_time"),
        references=(
            Reference("city_code", "cities", "city_code"),
            Reference("category_code", "hotel_categories", "category_code"),
        ),
        defaults={"check_in_time": "14:00:00", "check_out_time": "12:00:00"},
    ),
    "room_types": TableSpec(
        "room_types",
        _room_types,
        required=_all_but(_room_types, "description"),
        checks=(Check("max_guests", lambda: F.col("max_guests") > 0),),
        alternate_key=("type_name",),
    ),
    "rooms": TableSpec(
        "rooms",
        _rooms,
        required=_all_but(_rooms, "floor"),
        checks=(Check("price_per_night", lambda: F.col("price_per_night") > 0),),
        alternate_key=("hotel_code", "room_number"),
        references=(
            Reference("hotel_code", "hotels", "hotel_code"),
            Reference("room_type_code", "room_types", "room_type_code"),
        ),
        defaults={"is_active": True},
    ),
    "guests": TableSpec(
        "guests",
        _guests,
        required=_all_but(_guests, "phone", "date_of_birth", "country_code"),
        checks=(Check("loyalty_points", lambda: F.col("loyalty_points") >= 0),),
        alternate_key=("email",),
        references=(Reference("country_code", "countries", "country_code"),),
        defaults={"loyalty_points": 0, "registered_at": "now"},
    ),
    "booking_statuses": TableSpec(
        "booking_statuses",
        _statuses,
        required=_all_but(_statuses),
        alternate_key=("status_name",),
        defaults={"is_terminal": False},
    ),
    "bookings": TableSpec(
        "bookings",
        _bookings,
        required=_all_but(_bookings, "notes"),
        checks=(
            Check("guests_count", lambda: F.col("guests_count") > 0),
            Check("total_price", lambda: F.col("total_price") >= 0),
            Check("check_out_date", lambda: F.col("check_out_date") > F.col("check_in_date")),
        ),
        references=(
            Reference("guest_code", "guests", "guest_code"),
            Reference("room_id", "rooms", "room_id"),
            Reference("status_code", "booking_statuses", "status_code"),
        ),
        defaults={"guests_count": 1, "booked_at": "now"},
    ),
    "payments": TableSpec(
        "payments",
        _payments,
        required=_all_but(_payments, "notes"),
        checks=(Check("amount", lambda: F.col("amount") > 0),),
        domains={"payment_method": PAYMENT_METHODS},
        references=(Reference("booking_code", "bookings", "booking_code"),),
        defaults={"payment_date": "now", "is_refund": False},
    ),
}

# Columns each stored part is sorted by within its files, so Parquet min/max
# statistics let date-range queries skip row groups.
FILE_SORT: dict[str, tuple[str, ...]] = {
    "bookings": ("check_in_date",),
    "payments": ("payment_date",),
    "fact_bookings": ("check_in_date_key",),
    "fact_payments": ("payment_date_key",),
}

# Columns the rows of a large table are split into files by. Each file then covers
# a short span of dates, and a query on a date range reads few of them. The code
# comes last, so that a date with very many rows can fill several files.
DATE_RANGES: dict[str, tuple[str, ...]] = {
    "bookings": ("check_in_date", "check_out_date", "booking_code"),
    "payments": ("payment_date", "payment_code"),
    "fact_bookings": ("check_in_date_key", "check_out_date_key", "booking_code"),
    "fact_payments": ("payment_date_key", "payment_code"),
}

# Parents before children: the order in which the operational tables load.
LOAD_ORDER: tuple[str, ...] = (
    "countries",
    "cities",
    "hotel_categories",
    "hotels",
    "room_types",
    "rooms",
    "guests",
    "booking_statuses",
    "bookings",
    "payments",
)

# The same order grouped into levels whose tables depend only on earlier levels.
LOAD_LEVELS: tuple[tuple[str, ...], ...] = (
    ("countries", "hotel_categories", "room_types", "booking_statuses"),
    ("cities", "guests"),
    ("hotels",),
    ("rooms",),
    ("bookings",),
    ("payments",),
)

# The later guest extract has the shape and rules of guests.
GUEST_UPDATES = TableSpec(
    "guest_updates",
    _guests,
    required=OPERATIONAL["guests"].required,
    checks=OPERATIONAL["guests"].checks,
    alternate_key=("email",),
    references=OPERATIONAL["guests"].references,
    defaults=OPERATIONAL["guests"].defaults,
)

RAW_TABLES: dict[str, TableSpec] = {**OPERATIONAL, "guest_updates": GUEST_UPDATES}


# ---------------------------------------------------------------- warehouse
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _schema(
        ("date_key", I),
        ("full_date", D),
        ("day_of_week", SH),
        ("day_name", S),
        ("day_of_month", SH),
        ("day_of_year", SH),
        ("week_of_year", SH),
        ("month_num", SH),
        ("month_name", S),
        ("quarter", SH),
        ("year", SH),
        ("is_weekend", B),
        ("is_holiday", B),
    ),
    "dim_location": _schema(
        ("location_key", L), ("city_code", S), ("city_name", S), ("country_code", S), ("country_name", S)
    ),
    "dim_hotel": _schema(
        ("hotel_key", L),
        ("hotel_code", S),
        ("hotel_name", S),
        ("category_code", S),
        ("category_name", S),
        ("stars", SH),
        ("location_key", L),
    ),
    "dim_room_type": _schema(("room_type_key", L), ("room_type_code", S), ("type_name", S), ("max_guests", SH)),
    "dim_guest": _schema(
        ("guest_key", L),
        ("guest_code", S),
        ("first_name", S),
        ("last_name", S),
        ("email", S),
        ("country_code", S),
        ("country_name", S),
        ("loyalty_tier", S),
        ("loyalty_points", I),
        ("eff_start_date", D),
        ("eff_end_date", D),
        ("is_current", B),
    ),
    "dim_payment_method": _schema(("payment_method_key", L), ("method_code", S), ("method_name", S)),
    "dim_booking_status": _schema(("status_key", L), ("status_code", S), ("status_name", S), ("is_terminal", B)),
    "bridge_booking_guests": _schema(("booking_code", S), ("guest_key", L), ("is_primary", B)),
    "fact_bookings": _schema(
        ("booking_fact_id", L),
        ("booking_code", S),
        ("hotel_key", L),
        ("room_type_key", L),
        ("guest_key", L),
        ("booked_date_key", I),
        ("check_in_date_key", I),
        ("check_out_date_key", I),
        ("status_key", L),
        ("nights", SH),
        ("guests_count", SH),
        ("total_price", MONEY12),
        ("avg_price_per_night", MONEY10),
    ),
    "fact_payments": _schema(
        ("payment_fact_id", L),
        ("payment_code", S),
        ("booking_code", S),
        ("hotel_key", L),
        ("guest_key", L),
        ("payment_date_key", I),
        ("payment_method_key", L),
        ("amount", MONEY12),
        ("is_refund", B),
        ("net_amount", MONEY12),
    ),
}

WAREHOUSE_ORDER: tuple[str, ...] = (
    "dim_date",
    "dim_location",
    "dim_hotel",
    "dim_room_type",
    "dim_guest",
    "dim_booking_status",
    "dim_payment_method",
    "bridge_booking_guests",
    "fact_bookings",
    "fact_payments",
)
