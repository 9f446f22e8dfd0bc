"""The dimensional warehouse built from the operational layer.

Tables: a calendar, six surrogate-keyed dimensions (the guest dimension keeps
type-2 history by loyalty tier), a booking-guest bridge and two facts. Every
build is incremental: a dimension or fact only gains rows for natural keys it
lacks, stored rows are never rewritten (except that the guest dimension
closes versions), and a rerun on unchanged input adds nothing.

Dimensions are written before the facts read them back, so fact rows always
refer to stored keys. Bookings or payments with a date outside the calendar
are quarantined instead of written.

Tables made from bookings or payments remember which stored parts they have
seen. A run reads the parts that came since and compares nothing with stored
facts, as a code is loaded only once. Where the source was rewritten, or the
calendar changed, it reads everything and adds what is missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.functions import (
    date_key,
    iso_day_of_week,
    loyalty_tier,
    method_label,
    nights,
    padded_day_name,
    padded_month_name,
    round_div,
)
from innsight.operators.dedupe import absent_from
from innsight.operators.intervals import date_spine
from innsight.operators.keys import assign_surrogate_keys, assign_unique_keys, max_key
from innsight.operators.lookups import sent_if_few
from innsight.operators.scd2 import scd2_merge
from innsight.plans.levels import run_levels
from innsight.plans.operational import read_operational
from innsight.session import materialize
from innsight.sources.store import TableStore
from innsight.specs import DATE_RANGES, OPERATIONAL, WAREHOUSE_ORDER, WAREHOUSE_SCHEMAS


@dataclass(frozen=True)
class Calendar:
    start: date = date(2023, 1, 1)
    end: date = date(2027, 12, 31)

    def contains(self, d) -> "F.Column":
        return F.to_date(d).between(F.lit(self.start), F.lit(self.end))


DEFAULT_CALENDAR = Calendar()
OUTSIDE_CALENDAR = "facts_outside_calendar"
PAYMENTS_OUTSIDE = "payments_outside_calendar"

# Build order: each level reads only tables written by earlier levels.
BUILD_LEVELS: tuple[tuple[str, ...], ...] = (
    (
        "dim_date",
        "dim_location",
        "dim_room_type",
        "dim_guest",
        "dim_booking_status",
        "dim_payment_method",
        OUTSIDE_CALENDAR,
    ),
    ("dim_hotel", "bridge_booking_guests"),
    ("fact_bookings", "fact_payments"),
)


def read_warehouse(store: TableStore, table: str) -> DataFrame:
    return store.read(table, WAREHOUSE_SCHEMAS[table])


def _existing(store: TableStore, table: str) -> DataFrame | None:
    return read_warehouse(store, table) if store.exists(table) else None


# ---------------------------------------------------------------- dimensions
def dim_date_rows(spark: SparkSession, calendar: Calendar, existing: DataFrame | None) -> DataFrame:
    """One row per calendar day, generated by ``spark.range`` on the executors."""
    days = date_spine(spark, calendar.start, calendar.end)
    sh = T.ShortType()
    rows = days.select(
        date_key("d").alias("date_key"),
        F.col("d").alias("full_date"),
        iso_day_of_week("d").cast(sh).alias("day_of_week"),
        padded_day_name("d").alias("day_name"),
        F.dayofmonth("d").cast(sh).alias("day_of_month"),
        F.dayofyear("d").cast(sh).alias("day_of_year"),
        F.weekofyear("d").cast(sh).alias("week_of_year"),
        F.month("d").cast(sh).alias("month_num"),
        padded_month_name("d").alias("month_name"),
        F.quarter("d").cast(sh).alias("quarter"),
        F.year("d").cast(sh).alias("year"),
        (iso_day_of_week("d") >= 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )
    return absent_from(rows, existing, ["date_key"])


def _keyed_new(rows: DataFrame, natural: str, key: str, existing: DataFrame | None) -> DataFrame:
    return assign_surrogate_keys(absent_from(rows, existing, [natural]), [natural], key, existing)


def dim_location_rows(cities: DataFrame, countries: DataFrame, existing: DataFrame | None) -> DataFrame:
    rows = cities.join(countries.select("country_code", "country_name"), "country_code").select(
        "city_code", "city_name", "country_code", "country_name"
    )
    return _keyed_new(rows, "city_code", "location_key", existing)


def dim_hotel_rows(
    hotels: DataFrame, categories: DataFrame, dim_location: DataFrame, existing: DataFrame | None
) -> DataFrame:
    rows = (
        hotels.select("hotel_code", "hotel_name", "city_code", "category_code")
        .join(categories.select("category_code", "category_name", "stars"), "category_code")
        .join(dim_location.select("city_code", "location_key"), "city_code")
        .select("hotel_code", "hotel_name", "category_code", "category_name", "stars", "location_key")
    )
    return _keyed_new(rows, "hotel_code", "hotel_key", existing)


def dim_room_type_rows(room_types: DataFrame, existing: DataFrame | None) -> DataFrame:
    rows = room_types.select("room_type_code", "type_name", "max_guests")
    return _keyed_new(rows, "room_type_code", "room_type_key", existing)


def dim_booking_status_rows(statuses: DataFrame, existing: DataFrame | None) -> DataFrame:
    rows = statuses.select("status_code", "status_name", "is_terminal")
    return _keyed_new(rows, "status_code", "status_key", existing)


def dim_payment_method_rows(payments: DataFrame, existing: DataFrame | None) -> DataFrame:
    rows = (
        payments.select(F.col("payment_method").alias("method_code"))
        .distinct()
        .select("method_code", method_label("method_code").alias("method_name"))
    )
    return _keyed_new(rows, "method_code", "payment_method_key", existing)


GUEST_ATTRIBUTES = (
    "guest_code",
    "first_name",
    "last_name",
    "email",
    "country_code",
    "country_name",
    "loyalty_tier",
    "loyalty_points",
)


def guest_source(guests: DataFrame, countries: DataFrame) -> DataFrame:
    """Guests as the dimension sees them: country name and recomputed tier."""
    return guests.join(
        F.broadcast(countries.select("country_code", "country_name")), "country_code", "left"
    ).select(
        "guest_code",
        "first_name",
        "last_name",
        "email",
        "country_code",
        "country_name",
        loyalty_tier("loyalty_points").alias("loyalty_tier"),
        "loyalty_points",
    )


def dim_guest_snapshot(
    guests: DataFrame, countries: DataFrame, existing: DataFrame | None, as_of: date | str
) -> DataFrame:
    """Next type-2 snapshot of the guest dimension; only a tier change opens a version."""
    return scd2_merge(
        existing,
        guest_source(guests, countries),
        natural_key="guest_code",
        surrogate_key="guest_key",
        tracked=["loyalty_tier"],
        as_of=as_of,
        columns=GUEST_ATTRIBUTES,
    )


def current_guests(dim_guest: DataFrame) -> DataFrame:
    return dim_guest.filter(F.col("is_current")).select("guest_code", "guest_key")


# ------------------------------------------------------------ bridge, facts
def bridge_rows(bookings: DataFrame, dim_guest: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Each booking linked to its guest's current version, unless that pair is stored."""
    rows = bookings.select("booking_code", "guest_code").join(current_guests(dim_guest), "guest_code").select(
        "booking_code", "guest_key", F.lit(True).alias("is_primary")
    )
    return absent_from(rows, existing, ["booking_code", "guest_key"])


def room_keys(rooms: DataFrame, dim_hotel: DataFrame, dim_room_type: DataFrame) -> DataFrame:
    """room_id -> (hotel_key, room_type_key), resolved once on the rooms side."""
    return (
        rooms.select("room_id", "hotel_code", "room_type_code")
        .join(dim_hotel.select("hotel_code", "hotel_key"), "hotel_code")
        .join(dim_room_type.select("room_type_code", "room_type_key"), "room_type_code")
        .select("room_id", "hotel_key", "room_type_key")
    )


def bookings_in_calendar(bookings: DataFrame, calendar: Calendar) -> DataFrame:
    return bookings.filter(
        calendar.contains(F.col("booked_at")) & calendar.contains("check_in_date") & calendar.contains("check_out_date")
    )


def bookings_outside_calendar(bookings: DataFrame, calendar: Calendar) -> DataFrame:
    inside = (
        calendar.contains(F.col("booked_at")) & calendar.contains("check_in_date") & calendar.contains("check_out_date")
    )
    return bookings.filter(~inside).select(
        "booking_code", F.to_date("booked_at").alias("booked_date"), "check_in_date", "check_out_date"
    )


def booking_fact_values(
    bookings: DataFrame,
    rooms: DataFrame,
    dim_hotel: DataFrame,
    dim_room_type: DataFrame,
    dim_guest: DataFrame,
    dim_status: DataFrame,
) -> DataFrame:
    """Everything a booking's fact holds except its own id, and the guest's code."""
    n = nights()
    return (
        bookings.join(sent_if_few(room_keys(rooms, dim_hotel, dim_room_type)), "room_id")
        .join(current_guests(dim_guest), "guest_code")
        .join(F.broadcast(dim_status.select("status_code", "status_key")), "status_code")
        .select(
            "booking_code",
            "guest_code",
            "hotel_key",
            "room_type_key",
            "guest_key",
            date_key("booked_at").alias("booked_date_key"),
            date_key("check_in_date").alias("check_in_date_key"),
            date_key("check_out_date").alias("check_out_date_key"),
            "status_key",
            n.cast(T.ShortType()).alias("nights"),
            "guests_count",
            "total_price",
            round_div(F.col("total_price"), n.cast(T.DecimalType(10, 0)), 2)
            .cast(T.DecimalType(10, 2))
            .alias("avg_price_per_night"),
        )
    )


def fact_booking_rows(
    bookings: DataFrame,
    rooms: DataFrame,
    dim_hotel: DataFrame,
    dim_room_type: DataFrame,
    dim_guest: DataFrame,
    dim_status: DataFrame,
    existing: DataFrame | None,
    calendar: Calendar = DEFAULT_CALENDAR,
    above: int | None = None,
) -> DataFrame:
    """New booking facts: bookings inside the calendar not yet in the fact table.
    Their ids follow the stored ones, or ``above`` where that is known."""
    new = absent_from(bookings_in_calendar(bookings, calendar), existing, ["booking_code"])
    rows = booking_fact_values(new, rooms, dim_hotel, dim_room_type, dim_guest, dim_status).drop("guest_code")
    return assign_unique_keys(rows.repartitionByRange(*DATE_RANGES["fact_bookings"]), "booking_fact_id", existing, above)


def payments_in_calendar(payments: DataFrame, calendar: Calendar) -> DataFrame:
    return payments.filter(calendar.contains(F.col("payment_date")))


def payments_outside_calendar(payments: DataFrame, calendar: Calendar) -> DataFrame:
    """Loaded payments that can't become facts: dated outside the calendar, or not at all."""
    inside = F.coalesce(calendar.contains(F.col("payment_date")), F.lit(False))
    return payments.filter(~inside).select("payment_code", "booking_code", "payment_date")


def fact_payment_rows(
    payments: DataFrame,
    bookings: DataFrame,
    rooms: DataFrame,
    dim_hotel: DataFrame,
    dim_guest: DataFrame,
    dim_method: DataFrame,
    existing: DataFrame | None,
    calendar: Calendar = DEFAULT_CALENDAR,
    above: int | None = None,
) -> DataFrame:
    """New payment facts: payments in the calendar not yet in the fact table,
    whether or not their booking has a fact. Ids as for bookings."""
    new = absent_from(payments_in_calendar(payments, calendar), existing, ["payment_code"])
    room_hotels = (
        rooms.select("room_id", "hotel_code")
        .join(dim_hotel.select("hotel_code", "hotel_key"), "hotel_code")
        .select("room_id", "hotel_key")
    )
    booking_keys = (
        bookings.select("booking_code", "room_id", "guest_code")
        .join(sent_if_few(room_hotels), "room_id")
        .join(current_guests(dim_guest), "guest_code")
        .select("booking_code", "hotel_key", "guest_key")
    )
    rows = (
        new.join(booking_keys, "booking_code")
        .join(F.broadcast(dim_method.select(F.col("method_code").alias("payment_method"), "payment_method_key")),
              "payment_method")
        .select(
            "payment_code",
            "booking_code",
            "hotel_key",
            "guest_key",
            date_key("payment_date").alias("payment_date_key"),
            "payment_method_key",
            "amount",
            "is_refund",
            F.when(F.col("is_refund"), -F.col("amount")).otherwise(F.col("amount")).alias("net_amount"),
        )
    )
    return assign_unique_keys(rows.repartitionByRange(*DATE_RANGES["fact_payments"]), "payment_fact_id", existing, above)


# ------------------------------------------------------------------- build
class Progress:
    """What a warehouse table has yet to take from a growing operational table.

    ``rows`` are those of the parts it has not seen, and ``stored`` is None, as they
    can't be in it yet; or else ``rows`` are all rows and ``stored`` what the table holds.
    ``last`` is the note left with the newest part of the table."""

    def __init__(self, op: TableStore, wh: TableStore, table: str, source: str, calendar: Calendar):
        self._wh, self._table = wh, table
        now = op.origins(source)
        names = {name for origins in now.values() for name in origins}
        self.state = {"seen": sorted(names), "calendar": str(calendar)}
        self.last = wh.note(table) or {}
        seen = set(self.last.get("seen", ()))
        self.continues = bool(seen) and self.last["calendar"] == str(calendar) and seen <= names
        # A part merged from rows seen and rows not seen can't be told apart: take all rows.
        self.continues &= all(seen.issuperset(origins) or seen.isdisjoint(origins) for origins in now.values())
        new = [p for p, origins in now.items() if not self.continues or seen.isdisjoint(origins)]
        old = [p for p in now if p not in new]
        schema = OPERATIONAL[source].schema
        self.rows, self.before = op.read(source, schema, new), op.read(source, schema, old)
        self.news = bool(new) or not wh.exists(table)
        self.stored = None if self.continues or not wh.exists(table) else wh.read(table)

    def largest(self, key: str) -> int:
        """The largest key issued so far. Keys only grow, so the newest part holds it,
        or the note does if that part is empty."""
        if not self.continues:
            return max_key(self.stored, key)
        newest = self._wh.read(self._table, parts=self._wh.parts(self._table)[-1:])
        return max_key(newest, key) or self.last["above"]

    def commit(self, rows: DataFrame, tag: str, **note: int) -> None:
        """Append ``rows`` and remember the parts they were made from."""
        self._wh.write_note(self._table, tag, self.state | note)
        schema = WAREHOUSE_SCHEMAS.get(self._table)
        self._wh.append(self._table, rows.select(*schema.names) if schema else rows, tag=tag)


def _new_bridge_rows(progress: Progress, dim_guest: DataFrame) -> DataFrame:
    """Bridge rows of new bookings, and of earlier ones whose guests have a new version."""
    rows = bridge_rows(progress.rows, dim_guest, progress.stored)
    if not progress.continues:
        return rows
    closed = dim_guest.filter(~F.col("is_current")).select("guest_code")
    opened = dim_guest.filter(F.col("guest_key") > progress.last["above"]).join(closed, "guest_code", "left_semi")
    return rows if opened.isEmpty() else rows.unionByName(bridge_rows(progress.before, opened, None))


def build_warehouse(
    op: TableStore,
    wh: TableStore,
    as_of: date | str,
    calendar: Calendar = DEFAULT_CALENDAR,
    run_id: str | None = None,
    after_table: Callable[[str], None] | None = None,
) -> DataFrame:
    """Build or refresh the warehouse in ``wh`` from the operational tables in
    ``op`` as of ``as_of``; returns the audit. A restart with the same
    ``run_id`` skips tables that run already committed."""
    spark = op.spark
    run_id = run_id or uuid.uuid4().hex[:12]
    tag = f"run-{run_id}"

    def opr(table: str) -> DataFrame:
        return read_operational(op, table)

    def whr(table: str) -> DataFrame:
        return read_warehouse(wh, table)

    builders: dict[str, Callable[[], DataFrame]] = {
        "dim_date": lambda: dim_date_rows(spark, calendar, _existing(wh, "dim_date")),
        "dim_location": lambda: dim_location_rows(opr("cities"), opr("countries"), _existing(wh, "dim_location")),
        "dim_hotel": lambda: dim_hotel_rows(
            opr("hotels"), opr("hotel_categories"), whr("dim_location"), _existing(wh, "dim_hotel")
        ),
        "dim_room_type": lambda: dim_room_type_rows(opr("room_types"), _existing(wh, "dim_room_type")),
        "dim_booking_status": lambda: dim_booking_status_rows(
            opr("booking_statuses"), _existing(wh, "dim_booking_status")
        ),
    }

    def payment_methods(new: Progress) -> None:
        new.commit(dim_payment_method_rows(new.rows, _existing(wh, "dim_payment_method")), tag)

    def bridge(new: Progress) -> None:
        guests = whr("dim_guest")
        new.commit(_new_bridge_rows(new, guests), tag, above=max_key(guests, "guest_key"))

    def booking_facts(new: Progress) -> None:
        above = new.largest("booking_fact_id")
        dims = (whr(t) for t in ("dim_hotel", "dim_room_type", "dim_guest", "dim_booking_status"))
        new.commit(fact_booking_rows(new.rows, opr("rooms"), *dims, new.stored, calendar, above), tag, above=above)

    def payment_facts(new: Progress) -> None:
        above = new.largest("payment_fact_id")
        dims = (whr(t) for t in ("dim_hotel", "dim_guest", "dim_payment_method"))
        rows = fact_payment_rows(new.rows, opr("bookings"), opr("rooms"), *dims, new.stored, calendar, above)
        new.commit(rows, tag, above=above)

    growing: dict[str, tuple[str, Callable[[Progress], None]]] = {
        "dim_payment_method": ("payments", payment_methods),
        "bridge_booking_guests": ("bookings", bridge),
        "fact_bookings": ("bookings", booking_facts),
        "fact_payments": ("payments", payment_facts),
    }

    def quarantine_outside(table: str, source: str, outside: Callable[[DataFrame, Calendar], DataFrame]) -> None:
        new = Progress(op, wh, table, source, calendar)
        if wh.has_tag(table, tag) or not new.news:
            return
        if new.stored is not None:  # restated as a whole
            wh.write_note(table, tag, new.state)
            wh.replace(table, outside(new.rows, calendar), tag=tag)
        else:
            new.commit(outside(new.rows, calendar), tag)

    def step(table: str) -> None:
        if wh.has_tag(table, tag):
            return
        if table == "dim_guest":
            # Closed versions never change again, so only current ones are merged and rewritten.
            schema, parts = WAREHOUSE_SCHEMAS["dim_guest"], wh.open_parts("dim_guest")
            existing = wh.read("dim_guest", schema, parts) if parts else None
            snapshot = materialize(dim_guest_snapshot(opr("guests"), opr("countries"), existing, as_of).select(*schema.names))
            wh.settle("dim_guest", snapshot, F.col("is_current"), tag)
        elif table == OUTSIDE_CALENDAR:
            quarantine_outside(PAYMENTS_OUTSIDE, "payments", payments_outside_calendar)
            quarantine_outside(OUTSIDE_CALENDAR, "bookings", bookings_outside_calendar)
        elif table in growing:
            source, build = growing[table]
            new = Progress(op, wh, table, source, calendar)
            if new.news or table == "bridge_booking_guests":
                build(new)
        else:
            wh.append(table, builders[table]().select(*WAREHOUSE_SCHEMAS[table].names), tag=tag)

    def done(table: str) -> None:
        if after_table is not None and table != OUTSIDE_CALENDAR:
            after_table(table)

    run_levels(BUILD_LEVELS, step, done)
    return audit_warehouse(wh)


def audit_warehouse(wh: TableStore) -> DataFrame:
    """Row count of each warehouse table plus the current guest versions."""
    frames = [
        read_warehouse(wh, t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in WAREHOUSE_ORDER
    ]
    frames.append(
        read_warehouse(wh, "dim_guest")
        .filter(F.col("is_current"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("dim_guest_current").alias("table_name"), "row_count")
    )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
