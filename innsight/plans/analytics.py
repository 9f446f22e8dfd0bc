"""Operational analyses beyond the fixed reports: double bookings, capacity,
availability and occupancy by night, guest lifetime value, re-sent and late
raw rows, booking balances, guest identity clusters and approximate
statistics. Each is a DataFrame function over operational or raw tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.functions import as_decimal, loyalty_tier, percent, round_div
from innsight.operators.components import connected_components
from innsight.operators.intervals import coverage_by_night, overlapping_pairs
from innsight.operators.lookups import sent_if_few
from innsight.operators.ranking import rank_desc, running_max_before
from innsight.operators.sketches import frequent_items
from innsight.plans.reports import guest_completed_totals
from innsight.sources.raw import ORDER
from innsight.specs import COMPLETED, NOT_LIVE


def live(bookings: DataFrame) -> DataFrame:
    return bookings.filter(~F.col("status_code").isin(*NOT_LIVE))


def room_double_bookings(bookings: DataFrame) -> DataFrame:
    """Pairs of live bookings holding one room on at least one common night."""
    pairs = overlapping_pairs(live(bookings), "room_id", "booking_code")
    return pairs.select(
        "room_id", F.col("booking_code_a"), F.col("booking_code_b"), "overlap_nights"
    )


def over_capacity_bookings(bookings: DataFrame, rooms: DataFrame, room_types: DataFrame) -> DataFrame:
    """Bookings with more guests than their room type allows (reported, not rejected)."""
    return (
        bookings.select("booking_code", "room_id", "guests_count")
        .join(rooms.select("room_id", "room_type_code"), "room_id")
        .join(F.broadcast(room_types.select("room_type_code", "max_guests")), "room_type_code")
        .filter(F.col("guests_count") > F.col("max_guests"))
        .select("booking_code", "room_id", "room_type_code", "guests_count", "max_guests")
    )


def daily_availability(
    rooms: DataFrame, bookings: DataFrame, start: date | str = "2024-06-01", end: date | str = "2024-06-30"
) -> DataFrame:
    """Active and free rooms per hotel for each night of [start, end] (both included)."""
    s, e = F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))
    active = rooms.filter(F.col("is_active")).select("room_id", "hotel_code")
    per_hotel = active.groupBy("hotel_code").agg(F.count(F.lit(1)).alias("active_rooms"))
    nights = per_hotel.select("hotel_code", "active_rooms", F.explode(F.sequence(s, e)).alias("stay_date"))
    # Clip each live stay to the range: at most (end - start + 1) nights per booking.
    clipped = live(bookings).select(
        "room_id",
        F.greatest(F.col("check_in_date"), s).alias("_from"),
        F.least(F.date_sub(F.col("check_out_date"), 1), e).alias("_to"),
    ).filter(F.col("_from") <= F.col("_to"))
    taken = (
        clipped.join(active, "room_id")
        .select("hotel_code", "room_id", F.explode(F.sequence("_from", "_to")).alias("stay_date"))
        .distinct()
        .groupBy("hotel_code", "stay_date")
        .agg(F.count(F.lit(1)).alias("_taken"))
    )
    return nights.join(taken, ["hotel_code", "stay_date"], "left").select(
        "hotel_code",
        "stay_date",
        F.col("active_rooms").cast("long").alias("active_rooms"),
        (F.col("active_rooms") - F.coalesce("_taken", F.lit(0))).cast("long").alias("free_rooms"),
    )


def nightly_occupancy(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Rooms occupied and live stays per hotel for every night any stay covers."""
    stays = live(bookings).select("room_id", "check_in_date", "check_out_date").join(
        rooms.select("room_id", "hotel_code"), "room_id"
    )
    covered = coverage_by_night(stays, "hotel_code", "room_id")
    return covered.select("hotel_code", "night", F.col("units_covered").alias("rooms_occupied"), "stays")


def guest_lifetime_summary(guests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Completed bookings, spend, last stay and spend rank for every guest."""
    totals = guest_completed_totals(bookings)
    joined = guests.select("guest_code").join(totals, "guest_code", "left").select(
        "guest_code",
        F.coalesce("total_bookings", F.lit(0)).cast("long").alias("completed_bookings"),
        "lifetime_spend",
        "last_stay",
    )
    return rank_desc(joined, "lifetime_spend", "spend_rank").select(
        "guest_code", "completed_bookings", "lifetime_spend", "last_stay", "spend_rank"
    )


def booking_balance(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Each booking's price against its payments and refunds."""
    refund = F.col("is_refund")
    paid = payments.groupBy("booking_code").agg(
        F.sum(F.when(~refund, F.col("amount"))).alias("_paid"),
        F.sum(F.when(refund, F.col("amount"))).alias("_refunded"),
    )
    zero = F.lit(0).cast(T.DecimalType(22, 2))
    out = bookings.select("booking_code", "status_code", "total_price").join(paid, "booking_code", "left").select(
        "booking_code",
        "status_code",
        "total_price",
        F.coalesce(F.col("_paid"), zero).cast(T.DecimalType(22, 2)).alias("paid"),
        F.coalesce(F.col("_refunded"), zero).cast(T.DecimalType(22, 2)).alias("refunded"),
    )
    return out.withColumn(
        "balance", (F.col("total_price") - F.col("paid") + F.col("refunded")).cast(T.DecimalType(24, 2))
    )


# ----------------------------------------------------------- raw-row history
def resent_booking_changes(raw_bookings: DataFrame, columns: list[str]) -> DataFrame:
    """Booking codes sent with two or more distinct rows, with the status of
    the first and the last row in arrival order."""
    return (
        raw_bookings.groupBy("booking_code")
        .agg(
            F.count_distinct(F.struct(*columns)).alias("versions"),
            F.min_by(F.struct("status_code"), F.col(ORDER))["status_code"].alias("first_status"),
            F.max_by(F.struct("status_code"), F.col(ORDER))["status_code"].alias("last_status"),
        )
        .filter(F.col("versions") >= 2)
    )


def late_bookings(raw_bookings: DataFrame, allowance_hours: int = 24) -> DataFrame:
    """Rows booked more than ``allowance_hours`` before the latest booking
    already received, with the gap in whole seconds."""
    rows = raw_bookings.filter(F.col("booked_at").isNotNull()).select("booking_code", "booked_at", ORDER)
    scanned = running_max_before(rows, "booked_at", "_latest_before")
    gap_micros = F.timestamp_diff("MICROSECOND", F.col("booked_at"), F.col("_latest_before"))
    return scanned.filter(gap_micros > F.lit(allowance_hours * 3600 * 1_000_000)).select(
        "booking_code", "booked_at", F.floor(gap_micros / F.lit(1_000_000)).cast("long").alias("lateness_seconds")
    )


def guest_identity_clusters(raw_guests: DataFrame) -> DataFrame:
    """Guest codes linked by a shared email (trimmed, lower case) or phone,
    directly or through others; clusters of two or more codes."""
    email = F.lower(F.trim(F.col("email")))
    links = raw_guests.select("guest_code", F.concat(F.lit("e:"), email).alias("ident")).filter(
        F.col("ident").isNotNull()
    ).unionByName(
        raw_guests.select("guest_code", F.concat(F.lit("p:"), F.col("phone")).alias("ident")).filter(
            F.col("ident").isNotNull()
        )
    )
    # Only identifiers held by two or more codes can link anything.
    shared = links.groupBy("ident").agg(F.count_distinct("guest_code").alias("_codes")).filter(F.col("_codes") >= 2)
    edges = links.join(shared.select("ident"), "ident")
    comps = connected_components(edges, "guest_code", "ident")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        "guest_code", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long")
    )


# ------------------------------------------------------------- approximate
def _hll_distinct(column: str, lg_k: int) -> F.Column:
    """HyperLogLog sketch estimate (Apache DataSketches): exact while a group
    holds few values, relative standard error about 1.04 / sqrt(2^lg_k) beyond.
    Sketches only grow as a group does, and merge across partitions."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_unique_guests_by_tier(fact_bookings: DataFrame, dim_guest: DataFrame, lg_k: int = 16) -> DataFrame:
    """Sketch estimate of distinct guests per tier, with exact booking counts."""
    per_key = fact_bookings.groupBy("guest_key").agg(F.count(F.lit(1)).alias("_n"))
    tiered = per_key.join(dim_guest.select("guest_key", "guest_code", "loyalty_tier"), "guest_key")
    return tiered.groupBy("loyalty_tier").agg(
        _hll_distinct("guest_code", lg_k).alias("est_unique_guests"),
        F.sum("_n").cast("long").alias("total_bookings"),
    )


def approx_distinct_guests_per_hotel_month(bookings: DataFrame, rooms: DataFrame, lg_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct guests per hotel and check-in month."""
    rows = bookings.select("room_id", "guest_code", F.trunc("check_in_date", "month").alias("check_in_month")).join(
        rooms.select("room_id", "hotel_code"), "room_id"
    )
    return rows.groupBy("hotel_code", "check_in_month").agg(
        _hll_distinct("guest_code", lg_k).alias("est_guests"),
        F.count(F.lit(1)).alias("bookings"),
    )


def approx_nightly_rate_quantiles(bookings: DataFrame, rooms: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile nightly rate of completed stays per hotel."""
    rates = (
        bookings.filter(F.col("status_code") == COMPLETED)
        .select(
            "room_id",
            (F.col("total_price").cast("double") / F.datediff("check_out_date", "check_in_date")).alias("rate"),
        )
        .join(rooms.select("room_id", "hotel_code"), "room_id")
    )
    q = rates.groupBy("hotel_code").agg(
        F.count(F.lit(1)).alias("stays"), F.percentile_approx("rate", [0.5, 0.9], accuracy).alias("_q")
    )
    return q.select("hotel_code", "stays", F.col("_q")[0].alias("median_rate"), F.col("_q")[1].alias("p90_rate"))


def approx_frequent_guests(bookings: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Guests holding more than ``support`` of all bookings, with estimated counts."""
    found = frequent_items(bookings.select("guest_code"), "guest_code", support, error)
    return found.select("guest_code", F.col("est_count").alias("est_bookings"), "est_share")


def revpar_by_hotel_month(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Standard hotel KPIs per hotel and calendar month, counting each night of
    each live stay in the month it falls in (a stay over a month end is split)
    and spreading the stay's price over its nights in whole cents.

    available_room_nights = active rooms x days in the month; room_nights_sold
    = stay-nights in the month; revenue = allocated price; occupancy_pct,
    adr (revenue per room-night sold) and revpar (revenue per available
    room-night) follow. A stay touches one row per month it spans, so the work
    grows with months spanned, not with nights."""
    stays = live(bookings).filter(F.col("check_out_date") > F.col("check_in_date")).select(
        "room_id",
        "check_in_date",
        "check_out_date",
        F.col("total_price"),
        F.datediff("check_out_date", "check_in_date").alias("_stay_nights"),
    )
    months = stays.select(
        "*",
        F.explode(
            F.sequence(
                F.trunc("check_in_date", "month"),
                F.trunc(F.date_sub("check_out_date", 1), "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month"),
    )
    # Whole cents per stay-month by cumulative floor, so a stay's months add
    # up exactly to its price: cents * nights_through_month // stay_nights
    # minus the same for the nights before the month.
    before = F.datediff(F.greatest(F.col("check_in_date"), F.col("month")), F.col("check_in_date"))
    through = F.datediff(F.least(F.col("check_out_date"), F.add_months(F.col("month"), 1)), F.col("check_in_date"))
    per_room_month = months.select(
        "room_id",
        "month",
        (through - before).alias("_nights"),
        (F.col("total_price") * 100).cast("long").alias("_cents"),
        before.alias("_before"),
        through.alias("_through"),
        "_stay_nights",
    ).select(
        "room_id",
        "month",
        "_nights",
        (
            F.expr("(_cents * _through) div _stay_nights") - F.expr("(_cents * _before) div _stay_nights")
        ).alias("_alloc_cents"),
    )
    active = rooms.filter(F.col("is_active")).groupBy("hotel_code").agg(F.count(F.lit(1)).alias("_active"))
    sold = (
        per_room_month.join(rooms.select("room_id", "hotel_code"), "room_id")
        .groupBy("hotel_code", "month")
        .agg(F.sum("_nights").alias("room_nights_sold"), F.sum("_alloc_cents").alias("_cents"))
    )
    days = F.datediff(F.add_months(F.col("month"), 1), F.col("month"))
    out = sold.join(active, "hotel_code").select(
        "hotel_code",
        "month",
        (F.col("_active") * days).cast("long").alias("available_room_nights"),
        F.col("room_nights_sold").cast("long").alias("room_nights_sold"),
        (F.col("_cents").cast(T.DecimalType(22, 0)) / 100).cast(T.DecimalType(22, 2)).alias("revenue"),
    )
    return out.select(
        "*",
        percent(as_decimal("room_nights_sold"), as_decimal("available_room_nights"), 1)
        .cast(T.DecimalType(20, 1))
        .alias("occupancy_pct"),
        round_div("revenue", as_decimal("room_nights_sold"), 2).cast(T.DecimalType(20, 2)).alias("adr"),
        round_div("revenue", as_decimal("available_room_nights"), 2).cast(T.DecimalType(20, 2)).alias("revpar"),
    )


# Lead-time buckets of the booking pace report: days from booking to arrival.
PACE_BUCKETS = ((181, "181+"), (91, "91-180"), (31, "31-90"), (8, "8-30"), (0, "0-7"))


def booking_pace(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """How far ahead each hotel's arrivals of a month were booked: live
    bookings and room-nights per lead-time bucket, and the room-nights on the
    books by the end of each bucket (running from the longest lead down)."""
    lead = F.datediff("check_in_date", F.to_date("booked_at"))
    bucket = F.when(lead < 0, F.lit("0-7"))
    rank = F.when(lead < 0, F.lit(len(PACE_BUCKETS)))
    for i, (low, label) in enumerate(PACE_BUCKETS):
        bucket = bucket.when(lead >= low, F.lit(label))
        rank = rank.when(lead >= low, F.lit(i + 1))
    rows = live(bookings).select(
        "room_id",
        F.trunc("check_in_date", "month").alias("arrival_month"),
        bucket.alias("lead_bucket"),
        rank.alias("_rank"),
        F.datediff("check_out_date", "check_in_date").alias("_nights"),
    )
    per_bucket = (
        rows.join(rooms.select("room_id", "hotel_code"), "room_id")
        .groupBy("hotel_code", "arrival_month", "lead_bucket", "_rank")
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("_nights").cast("long").alias("room_nights"))
    )
    # At most five rows per hotel and month reach this window.
    on_books = Window.partitionBy("hotel_code", "arrival_month").orderBy("_rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_bucket.select(
        "hotel_code",
        "arrival_month",
        "lead_bucket",
        "bookings",
        "room_nights",
        F.sum("room_nights").over(on_books).cast("long").alias("room_nights_on_books"),
    )


def guest_repeat_rate(guests: DataFrame, bookings: DataFrame, run_date: date) -> DataFrame:
    """Share of guests who come back within twelve months of their first
    completed stay, by quarter of that stay and loyalty tier. ``complete`` tells
    whether the twelve months have passed for the whole quarter."""
    days = (
        bookings.filter(F.col("status_code") == COMPLETED)
        .groupBy("guest_code")
        .agg(F.sort_array(F.collect_set("check_in_date")).alias("_days"))  # at most one entry per calendar day
    )
    first, second = F.get("_days", F.lit(0)), F.get("_days", F.lit(1))
    visits = days.select("guest_code", first.alias("_first"), F.coalesce(second <= F.add_months(first, 12), F.lit(False)).alias("_again"))
    quarter = F.trunc("_first", "quarter")
    grouped = (
        visits.join(guests.select("guest_code", loyalty_tier("loyalty_points").alias("loyalty_tier")), "guest_code")
        .groupBy(quarter.alias("_quarter"), "loyalty_tier")
        .agg(F.count("*").alias("guests"), F.count(F.when(F.col("_again"), 1)).alias("repeat_guests"))
    )
    last_day = F.date_sub(F.add_months("_quarter", 3), 1)
    return grouped.select(
        F.year("_quarter").cast("smallint").alias("year"),
        F.quarter("_quarter").cast("smallint").alias("quarter"),
        "loyalty_tier",
        "guests",
        "repeat_guests",
        percent(as_decimal("repeat_guests"), as_decimal("guests"), 1).cast("decimal(5,1)").alias("repeat_rate_pct"),
        (F.add_months(last_day, 12) < F.lit(run_date)).alias("complete"),
    )


def refund_lag(payments: DataFrame, bookings: DataFrame, rooms: DataFrame, links: DataFrame) -> DataFrame:
    """Days from the original payment to its refund, per hotel and payment method.

    ``links`` are raw rows with ``_order``. A link counts if it joins a stored
    refund to a stored payment of the same booking; a refund's first such link in
    arrival order names its original."""
    refunds = payments.filter("is_refund").select("payment_code", "booking_code", "payment_method", F.to_date("payment_date").alias("_refunded"))
    originals = payments.filter("NOT is_refund").select(
        F.col("payment_code").alias("original_payment_code"), "booking_code", F.to_date("payment_date").alias("_paid")
    )
    valid = links.join(refunds.select("payment_code", "booking_code"), "payment_code").join(originals, ["original_payment_code", "booking_code"])
    paid = valid.groupBy("payment_code").agg(F.min_by(F.struct("_paid"), ORDER).getField("_paid").alias("_paid"), F.lit(1).alias("_linked"))
    lag = F.datediff("_refunded", "_paid")
    return (
        refunds.join(paid, "payment_code", "left")
        .join(bookings.select("booking_code", "room_id"), "booking_code")
        .join(rooms.select("room_id", "hotel_code"), "room_id")
        .groupBy("hotel_code", "payment_method")
        .agg(
            F.count("*").alias("refunds"),
            F.count("_linked").alias("linked_refunds"),
            round_div(as_decimal(F.sum(lag)), as_decimal(F.count(lag)), 1).cast("decimal(12,1)").alias("avg_lag_days"),
            F.median(lag).cast("decimal(12,1)").alias("median_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def advance_payments_held(payments: DataFrame, bookings: DataFrame, rooms: DataFrame, first: date, last: date) -> DataFrame:
    """Money held per hotel at each month end from ``first`` to ``last`` for stays that
    begin later, and the bookings it belongs to.

    A payment counts from the month end on or after its date until the one on or after
    the day of check-in. Sums change only at those two, so each payment becomes two
    changes instead of a row for every month end between them."""
    start, end = F.greatest(F.last_day("payment_date"), F.lit(first)), F.last_day("check_in_date")
    signed = F.when(F.col("is_refund"), -F.col("amount")).otherwise(F.col("amount"))
    counting = (
        payments.join(bookings.select("booking_code", "room_id", "check_in_date"), "booking_code")
        .filter((start < end) & (start <= F.lit(last)))
        .groupBy("booking_code", "room_id", end.alias("_end"), start.alias("_start"))
        .agg(F.sum(signed).alias("_amount"))
    )
    # One row per booking and month reaches the window; the first brings the booking in.
    earliest = F.min("_start").over(Window.partitionBy("booking_code"))
    new = F.when(F.col("_start") == earliest, 1).otherwise(0)
    changes = F.array(
        F.struct(F.col("_start").alias("month_end"), F.col("_amount").alias("held"), new.alias("bookings")),
        F.struct(F.col("_end").alias("month_end"), (-F.col("_amount")).alias("held"), (-new).alias("bookings")),
    )
    by_month = (
        counting.select("room_id", changes.alias("_changes"))
        .join(rooms.select("room_id", "hotel_code"), "room_id")
        .select("hotel_code", F.inline("_changes"))
        .groupBy("hotel_code", "month_end")
        .agg(F.sum("held").alias("held"), F.sum("bookings").alias("bookings"))
    )
    months = Window.partitionBy("hotel_code").orderBy("month_end")
    after = F.coalesce(F.lead("month_end").over(months), F.last_day(F.add_months(F.lit(last), 1)))
    until = F.least(F.trunc(F.add_months(after, -1), "month"), F.trunc(F.lit(last), "month"))
    return (
        by_month.select(
            "hotel_code",
            F.trunc("month_end", "month").alias("_from"),
            until.alias("_until"),
            F.sum("held").over(months).cast("decimal(22,2)").alias("held"),
            F.sum("bookings").over(months).alias("bookings"),
        )
        .filter((F.col("bookings") > 0) & (F.col("_from") <= F.col("_until")))
        .withColumn("_month", F.explode(F.sequence("_from", "_until", F.expr("INTERVAL 1 MONTH"))))
        .select("hotel_code", F.last_day("_month").alias("month_end"), "held", "bookings")
    )


def agency_versus_direct(bookings: DataFrame, rooms: DataFrame, channels: DataFrame) -> DataFrame:
    """Cancellations, revenue and discount against list price, per travel agency and for
    direct business. ``channels`` are raw rows with ``_order``; a booking's first counts."""
    known = channels.groupBy("booking_code").agg(F.min_by(F.struct("channel", "agency_code"), ORDER).alias("_sold"))
    channel = F.lower(F.trim("_sold.channel"))
    sold_through = F.when(channel.isNull(), "unknown").when(channel == "agency", "agency").otherwise("direct")
    completed = F.col("status_code") == COMPLETED
    list_price = F.col("price_per_night") * F.datediff("check_out_date", "check_in_date")
    # Summed per guest first, so that neither direct business nor a large agency is one task's work.
    per_guest = (
        bookings.join(known, "booking_code", "left")
        .join(sent_if_few(rooms.select("room_id", "price_per_night")), "room_id")
        .groupBy(sold_through.alias("sold_through"), F.when(channel == "agency", F.col("_sold.agency_code")).alias("agency_code"), "guest_code")
        .agg(
            F.count("*").alias("_bookings"),
            F.count_if(F.col("status_code") == "CANCELLED").alias("_cancelled"),
            F.sum(F.when(completed, F.col("total_price"))).alias("_revenue"),
            F.sum(F.when(completed, list_price)).alias("_list"),
        )
    )
    revenue, listed = F.sum("_revenue").cast("decimal(22,2)"), F.sum("_list").cast("decimal(22,2)")
    return per_guest.groupBy("sold_through", "agency_code").agg(
        F.count("guest_code").alias("guest_accounts"),
        F.sum("_bookings").alias("bookings"),
        F.sum("_cancelled").alias("cancelled"),
        percent(as_decimal(F.sum("_cancelled")), as_decimal(F.sum("_bookings")), 1).cast("decimal(4,1)").alias("cancellation_rate_pct"),
        revenue.alias("revenue"),
        percent(listed - revenue, listed, 1).cast("decimal(20,1)").alias("discount_pct"),
    )
