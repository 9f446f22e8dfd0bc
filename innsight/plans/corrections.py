"""Bringing stored bookings and their facts up to the last row sent for each.

The load keeps the first valid row of a booking and never updates it, so a later
change of status or price does not reach the reports. This job takes the last valid
row per booking instead and rewrites the bookings and their facts as new snapshots;
a stop part way leaves the old ones in place.

Few bookings change, so only codes and fingerprints are compared between all rows.
The changed bookings alone are judged and valued again, and all others are copied as
they are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators.dedupe import absent_from, last_per_key
from innsight.operators.keys import assign_unique_keys
from innsight.operators.lookups import sent_if_few
from innsight.operators.positions import at_places
from innsight.operators.validation import RULES, explode_rules, judge_candidates, passes_row_rules
from innsight.plans.operational import QUARANTINE, read_extract, read_operational
from innsight.plans.warehouse import (
    DEFAULT_CALENDAR,
    OUTSIDE_CALENDAR,
    Calendar,
    booking_fact_values,
    bookings_in_calendar,
    bookings_outside_calendar,
    read_warehouse,
)
from innsight.session import materialize
from innsight.sources.raw import ORDER
from innsight.sources.store import TableStore
from innsight.specs import OPERATIONAL, WAREHOUSE_SCHEMAS

CORRECTED = "corrected_bookings"
"""The codes of all bookings that a correction changed or inserted."""


def fingerprint(columns: list[str]) -> Column:
    """64 bits that tell two versions of a row apart. A hash passes over NULLs, so
    where they stand counts too."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def changed_bookings(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """The last valid row per booking, with ``_order``, where it is not what is stored."""
    spec = OPERATIONAL["bookings"]
    valid = passes_row_rules(raw, spec)
    last = last_per_key(valid.select(spec.key, ORDER, fingerprint(spec.columns).alias("_sent")), [spec.key])
    held = stored.select(spec.key, fingerprint(spec.columns).alias("_held"))
    places = last.join(held, spec.key, "left").filter(~F.col("_sent").eqNullSafe(F.col("_held"))).select(ORDER)
    return at_places(valid, materialize(places))


def correct_bookings(spark: SparkSession, data_dir: str, op: TableStore, run_id: str) -> DataFrame:
    """Replace each stored booking by its last valid raw row, or insert it if new.
    Rows naming an unknown guest, room or status are quarantined and leave the
    stored booking as it is. Returns the corrected table."""
    spec, tag = OPERATIONAL["bookings"], f"run-{run_id}"
    if op.has_tag("bookings", tag):
        return read_operational(op, "bookings")
    stored = read_operational(op, "bookings")
    latest = changed_bookings(read_extract(spark, data_dir, spec), stored)
    parents = {ref.parent: read_operational(op, ref.parent) for ref in spec.references}
    staging = f"_staging/{run_id}/booking_updates"
    op.replace(staging, judge_candidates(latest, spec, None, parents).drop(ORDER))
    judged = op.read(staging)
    rejected = explode_rules(judged.filter(F.size(RULES) > 0), spec.name, spec.key)
    op.append(f"{QUARANTINE}/booking_updates", rejected.select(F.lit(run_id).alias("run_id"), "*"), tag=tag)
    accepted = judged.filter(F.size(RULES) == 0).select(*spec.columns)
    op.append(CORRECTED, accepted.select(spec.key), tag=tag)
    kept = absent_from(stored, sent_if_few(accepted.select(spec.key)), [spec.key])
    op.replace("bookings", kept.unionByName(accepted), tag=tag)
    return read_operational(op, "bookings")


def correct_booking_facts(op: TableStore, wh: TableStore, run_id: str, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Bring the booking facts up to the stored bookings as they are now: those of
    corrected bookings, and those that are missing or have no booking in the calendar. A
    fact keeps its id, and its guest version unless the booking passed to another guest.
    Bookings whose dates left the calendar lose their fact and are quarantined."""
    tag = f"run-{run_id}"
    if wh.has_tag("fact_bookings", tag):
        return read_warehouse(wh, "fact_bookings")
    bookings, dim_guest = read_operational(op, "bookings"), read_warehouse(wh, "dim_guest")
    stored, inside = read_warehouse(wh, "fact_bookings"), bookings_in_calendar(bookings, calendar)
    unmatched = (
        inside.select("booking_code", F.lit(True).alias("_booking"))
        .join(stored.select("booking_code", F.lit(True).alias("_fact")), "booking_code", "full")
        .filter("_booking IS NULL OR _fact IS NULL")
    )
    # Bookings that were never corrected here may have been rewritten otherwise: take them all.
    corrected = op.read(CORRECTED) if op.exists(CORRECTED) else bookings
    codes = corrected.select("booking_code").unionByName(unmatched.select("booking_code")).distinct()
    touched = sent_if_few(materialize(codes))
    issued = stored.join(touched, "booking_code", "left_semi").join(dim_guest.select("guest_key", F.col("guest_code").alias("_guest")), "guest_key").select(
        "booking_code", "booking_fact_id", F.col("guest_key").alias("_guest_key"), "_guest"
    )
    values = booking_fact_values(
        inside.join(touched, "booking_code", "left_semi"),
        read_operational(op, "rooms"),
        read_warehouse(wh, "dim_hotel"),
        read_warehouse(wh, "dim_room_type"),
        dim_guest,
        read_warehouse(wh, "dim_booking_status"),
    )
    same_guest = F.when(F.col("_guest") == F.col("guest_code"), F.col("_guest_key"))
    staging = f"_staging/{run_id}/booking_facts"
    wh.replace(
        staging,
        values.join(issued, "booking_code", "left").withColumn("guest_key", F.coalesce(same_guest, F.col("guest_key"))),
    )
    rows, columns = wh.read(staging), WAREHOUSE_SCHEMAS["fact_bookings"].names
    new = assign_unique_keys(rows.filter("booking_fact_id IS NULL"), "booking_fact_id", stored)
    wh.replace(OUTSIDE_CALENDAR, bookings_outside_calendar(bookings, calendar), tag=tag)
    known = rows.filter("booking_fact_id IS NOT NULL").select(columns)
    kept = absent_from(stored, touched, ["booking_code"]).select(columns)
    wh.replace("fact_bookings", kept.unionByName(known).unionByName(new.select(columns)), tag=tag)
    return read_warehouse(wh, "fact_bookings")


def booking_facts_with_codes(wh: TableStore) -> DataFrame:
    """The booking facts with guest, hotel, room type and status codes in place of keys."""
    return (
        read_warehouse(wh, "fact_bookings")
        .join(read_warehouse(wh, "dim_guest").select("guest_key", "guest_code"), "guest_key")
        .join(read_warehouse(wh, "dim_hotel").select("hotel_key", "hotel_code"), "hotel_key")
        .join(F.broadcast(read_warehouse(wh, "dim_room_type").select("room_type_key", "room_type_code")), "room_type_key")
        .join(F.broadcast(read_warehouse(wh, "dim_booking_status").select("status_key", "status_code")), "status_key")
        .select(
            "booking_code",
            "guest_code",
            "hotel_code",
            "room_type_code",
            "status_code",
            "booked_date_key",
            "check_in_date_key",
            "check_out_date_key",
            "nights",
            "guests_count",
            "total_price",
            "avg_price_per_night",
        )
    )
