"""The ten business reports: five on the operational layer, five on the warehouse.

Each report is a function from DataFrames to a DataFrame, so it can run on
stored tables or on any DataFrame of the same shape. Money stays decimal
throughout; ratios divide decimals and round half away from zero. Every sort
ends with a unique tie-breaker so results are deterministic.

Plans are shaped for large facts: bounded lookups (statuses, room types,
payment methods, the calendar) are broadcast; facts are aggregated by their
foreign key *before* joining growing dimensions, so a hot key (one agency
guest, one busy hotel) reaches the join as a single pre-aggregated row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.functions import as_decimal, nights, percent, round_div, tier_rank
from innsight.specs import CANCELLED, CHECKED_IN, COMPLETED, NOT_LIVE


def _live(bookings: DataFrame) -> DataFrame:
    return bookings.filter(~F.col("status_code").isin(*NOT_LIVE))


# ------------------------------------------------------------- operational
def monthly_hotel_revenue(bookings: DataFrame, rooms: DataFrame, hotels: DataFrame) -> DataFrame:
    """Bookings, revenue and nights per hotel name and booking month, live bookings only."""
    room_hotels = rooms.select("room_id", "hotel_code").join(hotels.select("hotel_code", "hotel_name"), "hotel_code")
    month = F.trunc(F.to_date("booked_at"), "month").alias("booking_month")
    out = (
        _live(bookings)
        .join(room_hotels, "room_id")
        .groupBy("hotel_name", month)
        .agg(
            F.count(F.lit(1)).alias("total_bookings"),
            F.sum("total_price").cast(T.DecimalType(22, 2)).alias("gross_revenue"),
            F.sum(nights()).cast(T.LongType()).alias("total_nights_sold"),
        )
    )
    return out.select(
        "hotel_name",
        "booking_month",
        "total_bookings",
        "gross_revenue",
        round_div("gross_revenue", as_decimal("total_bookings"), 6).cast(T.DecimalType(16, 6)).alias("avg_booking_value"),
        "total_nights_sold",
    ).orderBy("booking_month", F.desc("gross_revenue"), "hotel_name")


def guest_completed_totals(bookings: DataFrame) -> DataFrame:
    """Per guest: completed bookings, their spend and latest check-in."""
    return (
        bookings.filter(F.col("status_code") == COMPLETED)
        .groupBy("guest_code")
        .agg(
            F.count(F.lit(1)).alias("total_bookings"),
            F.sum("total_price").cast(T.DecimalType(22, 2)).alias("lifetime_spend"),
            F.max("check_in_date").alias("last_stay"),
        )
    )


def top_guests(guests: DataFrame, bookings: DataFrame, countries: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` guests with the highest completed spend (ties by guest code)."""
    totals = guest_completed_totals(bookings)
    joined = guests.join(totals, "guest_code", "left").join(
        F.broadcast(countries.select("country_code", "country_name")), "country_code", "left"
    )
    return (
        joined.select(
            "guest_code",
            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("guest_name"),
            "email",
            "country_name",
            "loyalty_points",
            F.coalesce("total_bookings", F.lit(0)).cast(T.LongType()).alias("total_bookings"),
            "lifetime_spend",
            round_div("lifetime_spend", as_decimal("total_bookings"), 6)
            .cast(T.DecimalType(16, 6))
            .alias("avg_booking_value"),
            "last_stay",
        )
        .orderBy(F.desc_nulls_last("lifetime_spend"), F.asc("guest_code"))
        .limit(n)
    )


def available_rooms(
    rooms: DataFrame,
    hotels: DataFrame,
    room_types: DataFrame,
    bookings: DataFrame,
    start: date | str = "2024-06-01",
    end: date | str = "2024-06-07",
) -> DataFrame:
    """Active rooms with no live booking overlapping [start, end); a stay that
    ends on ``start`` or begins on ``end`` does not block."""
    s, e = F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))
    taken = (
        _live(bookings)
        .filter((F.col("check_in_date") < e) & (F.col("check_out_date") > s))
        .select("room_id")
        .distinct()
    )
    free = rooms.filter(F.col("is_active")).join(taken, "room_id", "left_anti")
    return (
        free.join(hotels.select("hotel_code", "hotel_name"), "hotel_code")
        .join(F.broadcast(room_types.select("room_type_code", F.col("type_name").alias("room_type"))), "room_type_code")
        .orderBy("hotel_name", "price_per_night", "room_id")
        .select("hotel_name", "room_number", "room_type", "price_per_night", "floor")
    )


def cancellation_rates(bookings: DataFrame, rooms: DataFrame, hotels: DataFrame, room_types: DataFrame) -> DataFrame:
    """Cancelled share of all bookings per hotel name and room type."""
    per_room = bookings.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status_code") == CANCELLED).alias("c")
    )
    named = (
        per_room.join(rooms.select("room_id", "hotel_code", "room_type_code"), "room_id")
        .join(hotels.select("hotel_code", "hotel_name"), "hotel_code")
        .join(F.broadcast(room_types.select("room_type_code", F.col("type_name").alias("room_type"))), "room_type_code")
    )
    out = named.groupBy("hotel_name", "room_type").agg(
        F.sum("n").alias("total_bookings"), F.sum("c").alias("cancelled")
    )
    return out.select(
        "hotel_name",
        "room_type",
        "total_bookings",
        "cancelled",
        percent(as_decimal("cancelled"), as_decimal("total_bookings"), 1)
        .cast(T.DecimalType(4, 1))
        .alias("cancellation_rate_pct"),
    ).orderBy(F.desc_nulls_last("cancellation_rate_pct"), "hotel_name", "room_type")


def payment_refund_summary(payments: DataFrame) -> DataFrame:
    """Collections, refunds and refund rate per payment method."""
    refund = F.col("is_refund")
    out = payments.groupBy("payment_method").agg(
        F.count_if(~refund).alias("total_payments"),
        F.sum(F.when(~refund, F.col("amount"))).cast(T.DecimalType(22, 2)).alias("total_collected"),
        F.count_if(refund).alias("total_refunds"),
        F.sum(F.when(refund, F.col("amount"))).cast(T.DecimalType(22, 2)).alias("total_refunded"),
    )
    return out.select(
        "*",
        percent("total_refunded", "total_collected", 2).cast(T.DecimalType(20, 2)).alias("refund_rate_pct"),
    ).orderBy(F.desc_nulls_first("total_collected"), "payment_method")


# ---------------------------------------------------------------- warehouse
def _statuses(dim_status: DataFrame, *codes: str) -> DataFrame:
    return F.broadcast(dim_status.filter(F.col("status_code").isin(*codes)).select("status_key", "is_terminal"))


def _mean_rate(sum_col: str, count_col: str) -> F.Column:
    return round_div(sum_col, as_decimal(count_col), 2).cast(T.DecimalType(14, 2))


def quarterly_revenue(
    fact_bookings: DataFrame,
    dim_date: DataFrame,
    dim_hotel: DataFrame,
    dim_location: DataFrame,
    dim_status: DataFrame,
) -> DataFrame:
    """Completed revenue per check-in year and quarter, hotel country and category."""
    completed = fact_bookings.join(_statuses(dim_status, COMPLETED), "status_key").filter(F.col("is_terminal"))
    dated = completed.join(
        F.broadcast(dim_date.select(F.col("date_key").alias("check_in_date_key"), "year", "quarter")),
        "check_in_date_key",
    )
    per_hotel = dated.groupBy("hotel_key", "year", "quarter").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_price").alias("revenue"),
        F.sum("nights").alias("nights"),
        F.sum("avg_price_per_night").alias("rate_sum"),
        F.count("avg_price_per_night").alias("rate_n"),
    )
    placed = per_hotel.join(dim_hotel.select("hotel_key", "category_name", "location_key"), "hotel_key").join(
        dim_location.select("location_key", "country_name"), "location_key"
    )
    out = placed.groupBy("year", "quarter", "country_name", "category_name").agg(
        F.sum("n").alias("bookings"),
        F.sum("revenue").cast(T.DecimalType(22, 2)).alias("total_revenue"),
        F.sum("nights").cast(T.LongType()).alias("total_nights"),
        F.sum("rate_sum").alias("rate_sum"),
        F.sum("rate_n").alias("rate_n"),
    )
    return out.select(
        "year",
        "quarter",
        "country_name",
        "category_name",
        "bookings",
        "total_revenue",
        "total_nights",
        _mean_rate("rate_sum", "rate_n").alias("avg_nightly_rate"),
    ).orderBy("year", "quarter", F.desc("total_revenue"), "country_name", "category_name")


def loyalty_tier_summary(fact_bookings: DataFrame, dim_guest: DataFrame) -> DataFrame:
    """Guests, bookings and spend per tier of the guest version stored on each fact."""
    per_key = fact_bookings.groupBy("guest_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("revenue")
    )
    tiered = per_key.join(dim_guest.select("guest_key", "guest_code", "loyalty_tier"), "guest_key")
    out = tiered.groupBy("loyalty_tier").agg(
        F.count_distinct("guest_code").alias("unique_guests"),
        F.sum("n").alias("total_bookings"),
        F.sum("revenue").cast(T.DecimalType(22, 2)).alias("total_revenue"),
    )
    return out.select(
        "loyalty_tier",
        "unique_guests",
        "total_bookings",
        round_div(as_decimal("total_bookings"), as_decimal("unique_guests"), 2)
        .cast(T.DecimalType(20, 2))
        .alias("avg_bookings_per_guest"),
        "total_revenue",
        round_div("total_revenue", as_decimal("total_bookings"), 2)
        .cast(T.DecimalType(16, 2))
        .alias("avg_booking_value"),
    ).orderBy(tier_rank("loyalty_tier"), "loyalty_tier")


def payment_trends(fact_payments: DataFrame, dim_date: DataFrame, dim_method: DataFrame) -> DataFrame:
    """Net revenue and refunds per payment month and method label."""
    per_day = fact_payments.groupBy("payment_date_key", "payment_method_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("net_amount").alias("net"),
        F.sum(F.when(F.col("is_refund"), F.col("amount"))).alias("refunded"),
    )
    labelled = per_day.join(
        F.broadcast(dim_date.select(F.col("date_key").alias("payment_date_key"), "year", "month_name", "month_num")),
        "payment_date_key",
    ).join(F.broadcast(dim_method.select("payment_method_key", "method_name")), "payment_method_key")
    out = labelled.groupBy("year", "month_name", "month_num", "method_name").agg(
        F.sum("n").alias("transaction_count"),
        F.sum("net").cast(T.DecimalType(22, 2)).alias("net_revenue"),
        F.sum("refunded").cast(T.DecimalType(22, 2)).alias("refunded"),
    )
    return out.select(
        "year", "month_name", "month_num", "method_name", "transaction_count", "net_revenue", "refunded"
    ).orderBy("year", "month_num", F.desc("net_revenue"), "method_name")


def monthly_occupancy(
    fact_bookings: DataFrame,
    dim_date: DataFrame,
    dim_hotel: DataFrame,
    dim_status: DataFrame,
    rooms: DataFrame,
) -> DataFrame:
    """Nights sold against 30 nights per active room, per hotel and check-in month."""
    sold = fact_bookings.join(_statuses(dim_status, COMPLETED, CHECKED_IN), "status_key").join(
        F.broadcast(
            dim_date.select(F.col("date_key").alias("check_in_date_key"), "year", "month_num", "month_name")
        ),
        "check_in_date_key",
    )
    monthly = sold.groupBy("hotel_key", "year", "month_num", "month_name").agg(
        F.sum("nights").cast(T.LongType()).alias("nights_booked")
    )
    capacity = rooms.filter(F.col("is_active")).groupBy("hotel_code").agg(F.count(F.lit(1)).alias("room_count"))
    joined = monthly.join(dim_hotel.select("hotel_key", "hotel_code", "hotel_name"), "hotel_key").join(
        capacity, "hotel_code"
    )
    return joined.orderBy("hotel_name", "year", "month_num", "hotel_key").select(
        "hotel_name",
        "year",
        "month_name",
        "nights_booked",
        "room_count",
        percent(as_decimal("nights_booked"), as_decimal(F.col("room_count") * 30), 1)
        .cast(T.DecimalType(24, 1))
        .alias("occupancy_rate_pct"),
    )


def room_type_revenue_mix(fact_bookings: DataFrame, dim_room_type: DataFrame) -> DataFrame:
    """Revenue, nights and share of all revenue per room type."""
    per_key = fact_bookings.groupBy("room_type_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("nights").alias("nights"),
        F.sum("total_price").alias("revenue"),
        F.sum("avg_price_per_night").alias("rate_sum"),
        F.count("avg_price_per_night").alias("rate_n"),
    )
    named = per_key.join(F.broadcast(dim_room_type.select("room_type_key", "type_name")), "room_type_key")
    out = named.groupBy("type_name").agg(
        F.sum("n").alias("bookings"),
        F.sum("nights").cast(T.LongType()).alias("total_nights"),
        F.sum("revenue").cast(T.DecimalType(22, 2)).alias("total_revenue"),
        F.sum("rate_sum").alias("rate_sum"),
        F.sum("rate_n").alias("rate_n"),
    )
    # One row per room type reaches this window, so an unpartitioned window is safe.
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return out.select(
        "type_name",
        "bookings",
        "total_nights",
        "total_revenue",
        _mean_rate("rate_sum", "rate_n").alias("avg_nightly_rate"),
        percent("total_revenue", grand, 1).cast(T.DecimalType(5, 1)).alias("revenue_share_pct"),
    ).orderBy(F.desc("total_revenue"), "type_name")
