"""Runnable jobs: each takes a SparkSession and an extract folder and returns
a DataFrame. They build what they need (operational tables, warehouse) in the
session's shared checkpoint folder, reusing a build already made in the same
application, and then run the job on the stored tables.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import loyalty_tier as tier_of
from innsight.plans import analytics as an
from innsight.plans import guests as gu
from innsight.plans import operational as opl
from innsight.plans import corrections, modeling, recovery, refresh, room_moves, sharing
from innsight.plans import reports as rp
from innsight.plans import warehouse as whp
from innsight.plans import warehouse_quality as wc
from innsight.plans.workspace import (
    FIRST_RUN,
    SECOND_RUN,
    built,
    cached,
    extracts_version,
    loaded,
    new_workspace,
    refreshed,
    remember,
    shared_root,
)
from innsight.plans.sql_access import GUESTS_BY_COUNTRY_AND_TIER, query_tables
from innsight.sources.raw import order_column, read_source
from innsight.specs import GUEST_UPDATES, OPERATIONAL
from innsight.streaming import loaders as st

# ------------------------------------------------------------------ helpers


def _op(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    ws = loaded(spark, data_dir)
    return [opl.read_operational(ws.op, t) for t in tables]


def _wh(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    ws = built(spark, data_dir)
    return [whp.read_warehouse(ws.wh, t) for t in tables]


# ------------------------------------------------------- load and checks
def load_operational_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the ten operational tables after loading the extracts."""
    return opl.audit_operational(loaded(spark, data_dir).op)


def audit_operational_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opl.audit_operational(loaded(spark, data_dir).op)


def validate_operational_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule each raw row breaks, as the load judged it (its quarantine)."""
    ws = loaded(spark, data_dir)
    return opl.quarantined(ws.op, ws.runs["load"])


def rejection_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opl.rejection_summary(validate_operational_job(spark, data_dir))


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opl.check_rows(spark, data_dir, ("not_null",))


def check_value_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opl.check_rows(spark, data_dir, ("check",))


def check_lengths_and_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opl.check_rows(spark, data_dir, ("length", "type"))


def check_payment_methods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opl.check_payment_methods(spark, data_dir)


def check_alternate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opl.check_alternate_keys(spark, data_dir)


def check_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opl.check_foreign_keys(spark, data_dir)


def repeated_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opl.repeated_keys(spark, data_dir)


def duplicate_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opl.duplicate_row_counts(spark, data_dir)


def apply_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels delivered without their check-in and check-out times get the defaults."""
    spec = OPERATIONAL["hotels"]
    batch = opl.read_extract(spark, data_dir, spec).drop("check_in_time", "check_out_time", "_order")
    return opl.defaults_for_batch(batch, spec).select("hotel_code", "check_in_time", "check_out_time")


def loyalty_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier of every distinct (guest, points) pair of the raw guests."""
    guests = opl.read_extract(spark, data_dir, OPERATIONAL["guests"])
    return (
        guests.select("guest_code", "loyalty_points")
        .distinct()
        .select("guest_code", "loyalty_points", tier_of("loyalty_points").alias("loyalty_tier"))
    )


# ---------------------------------------------------------------- warehouse
def build_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return whp.audit_warehouse(built(spark, data_dir).wh)


def audit_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return whp.audit_warehouse(built(spark, data_dir).wh)


def dim_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "dim_location")[0]


def dim_hotel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "dim_hotel")[0]


def dim_room_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "dim_room_type")[0]


def dim_booking_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "dim_booking_status")[0]


def dim_payment_method_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "dim_payment_method")[0]


def dim_guest_initial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "dim_guest")[0]


def fact_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "fact_bookings")[0]


def fact_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "fact_payments")[0]


def facts_outside_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return built(spark, data_dir).wh.read(whp.OUTSIDE_CALENDAR)


def bridge_booking_guests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bridge, dim_guest = _wh(spark, data_dir, "bridge_booking_guests", "dim_guest")
    return bridge.join(dim_guest.select("guest_key", "guest_code"), "guest_key").select(
        "booking_code", "guest_key", "guest_code", "is_primary"
    )


# ------------------------------------------------------------------ reports
def monthly_hotel_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.monthly_hotel_revenue(*_op(spark, data_dir, "bookings", "rooms", "hotels"))


def top_guests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_guests(*_op(spark, data_dir, "guests", "bookings", "countries"))


def available_rooms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.available_rooms(*_op(spark, data_dir, "rooms", "hotels", "room_types", "bookings"))


def cancellation_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.cancellation_rates(*_op(spark, data_dir, "bookings", "rooms", "hotels", "room_types"))


def payment_refund_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.payment_refund_summary(*_op(spark, data_dir, "payments"))


def quarterly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.quarterly_revenue(
        *_wh(spark, data_dir, "fact_bookings", "dim_date", "dim_hotel", "dim_location", "dim_booking_status")
    )


def loyalty_tier_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.loyalty_tier_summary(*_wh(spark, data_dir, "fact_bookings", "dim_guest"))


def payment_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.payment_trends(*_wh(spark, data_dir, "fact_payments", "dim_date", "dim_payment_method"))


def monthly_occupancy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, dates, hotels, statuses = _wh(
        spark, data_dir, "fact_bookings", "dim_date", "dim_hotel", "dim_booking_status"
    )
    (rooms,) = _op(spark, data_dir, "rooms")
    return rp.monthly_occupancy(facts, dates, hotels, statuses, rooms)


def room_type_revenue_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.room_type_revenue_mix(*_wh(spark, data_dir, "fact_bookings", "dim_room_type"))


# -------------------------------------------------------- second warehouse run
def dim_guest_scd2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return whp.read_warehouse(refreshed(spark, data_dir).wh, "dim_guest")


def refresh_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return whp.audit_warehouse(refreshed(spark, data_dir).wh)


def bridge_after_tier_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = refreshed(spark, data_dir)
    bridge = whp.read_warehouse(ws.wh, "bridge_booking_guests")
    versions = whp.read_warehouse(ws.wh, "dim_guest").select(
        "guest_key", "guest_code", F.col("eff_start_date").alias("version_start")
    )
    return bridge.join(versions, "guest_key").select(
        "booking_code", "guest_key", "guest_code", "version_start", "is_primary"
    )


def upsert_guest_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opl.read_operational(refreshed(spark, data_dir).op, "guests")


# ------------------------------------------------------------------ analyses
def room_double_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.room_double_bookings(*_op(spark, data_dir, "bookings"))


def over_capacity_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.over_capacity_bookings(*_op(spark, data_dir, "bookings", "rooms", "room_types"))


def daily_availability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.daily_availability(*_op(spark, data_dir, "rooms", "bookings"))


def nightly_occupancy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.nightly_occupancy(*_op(spark, data_dir, "bookings", "rooms"))


def guest_lifetime_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.guest_lifetime_summary(*_op(spark, data_dir, "guests", "bookings"))


def booking_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.booking_balance(*_op(spark, data_dir, "bookings", "payments"))


def resent_booking_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = OPERATIONAL["bookings"]
    return an.resent_booking_changes(opl.read_extract(spark, data_dir, spec), spec.columns)


def late_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.late_bookings(opl.read_extract(spark, data_dir, OPERATIONAL["bookings"]))


def guest_identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.guest_identity_clusters(opl.read_extract(spark, data_dir, OPERATIONAL["guests"]))


def approx_unique_guests_by_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_unique_guests_by_tier(*_wh(spark, data_dir, "fact_bookings", "dim_guest"))


def approx_distinct_guests_per_hotel_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_distinct_guests_per_hotel_month(*_op(spark, data_dir, "bookings", "rooms"))


def approx_nightly_rate_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_nightly_rate_quantiles(*_op(spark, data_dir, "bookings", "rooms"))


def approx_frequent_guests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_frequent_guests(*_op(spark, data_dir, "bookings"))


def resolve_double_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A free room for every upcoming stay, moved out of double-booked and closed rooms."""
    return room_moves.resolve_double_bookings(*_op(spark, data_dir, "bookings", "rooms"), FIRST_RUN)


def deidentified_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the bookings without guest identities, written to a folder of its own."""
    tables = _op(spark, data_dir, "bookings", "guests", "rooms")

    secret = sharing.sharing_secret(spark)

    def run(ws):
        ws.op.replace("deidentified_bookings", sharing.deidentified_bookings(*tables, secret))
        return ws.op.read("deidentified_bookings")

    return _once(spark, data_dir, "deidentified_bookings", run, variant=hashlib.sha256(secret.encode()).hexdigest())


def correct_booking_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking facts after each booking took the last valid row sent for it."""

    def run(ws):
        opl.load_operational(spark, data_dir, ws.op, run_id="load-1")
        whp.build_warehouse(ws.op, ws.wh, FIRST_RUN, run_id="build-1")
        corrections.correct_bookings(spark, data_dir, ws.op, run_id="correct-1")
        corrections.correct_booking_facts(ws.op, ws.wh, run_id="correct-1")
        return corrections.booking_facts_with_codes(ws.wh)

    return _once(spark, data_dir, "correct_booking_facts", run)


# --------------------------------------------------------- warehouse checks
def tier_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wc.tier_transitions(whp.read_warehouse(refreshed(spark, data_dir).wh, "dim_guest"), SECOND_RUN)


def scd2_integrity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wc.scd2_integrity(whp.read_warehouse(refreshed(spark, data_dir).wh, "dim_guest"))


def reconcile_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bookings, payments = _op(spark, data_dir, "bookings", "payments")
    fb, fp = _wh(spark, data_dir, "fact_bookings", "fact_payments")
    return wc.reconcile_warehouse(bookings, payments, fb, fp, whp.DEFAULT_CALENDAR)


def assign_surrogate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    (dim_guest,) = _wh(spark, data_dir, "dim_guest")
    updates = opl.read_extract(spark, data_dir, GUEST_UPDATES)
    return wc.keys_for_new_codes(dim_guest.select("guest_code", "guest_key"), updates, "guest_code", "guest_key")


def insert_if_absent_guests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = cached(spark, data_dir, "insert_if_absent")
    if ws is None:
        ws = new_workspace(spark, "insert-if-absent")
        opl.load_operational(spark, data_dir, ws.op, run_id="load-1")
        remember(spark, data_dir, "insert_if_absent", ws)
    return gu.insert_if_absent_guests(spark, data_dir, ws.op, run_id="insert-1")


# ------------------------------------------------------ drills and nightly run
_RESULTS: dict[tuple[str, ...], DataFrame] = {}


def _once(spark: SparkSession, data_dir: str, name: str, run, variant: str = "") -> DataFrame:
    """Run a drill once per application, extract folder and ``variant``; later calls
    reuse its result."""
    key = (shared_root(spark), extracts_version(spark, data_dir), name, variant)
    if key not in _RESULTS:
        _RESULTS[key] = run(new_workspace(spark, name.replace("_", "-")))
    return _RESULTS[key]


def rerun_load_operational_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load twice on the same extracts: the second run adds no rows."""
    return _once(spark, data_dir, "rerun_load", lambda ws: recovery.rerun_load(spark, data_dir, ws))


def resume_load_operational_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the load while it writes bookings, restart it, and audit the tables."""
    return _once(spark, data_dir, "resume_load", lambda ws: recovery.resume_load(spark, data_dir, ws))


def resume_build_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the warehouse build while it writes booking facts, restart it, and audit it."""
    return _once(
        spark, data_dir, "resume_build", lambda ws: recovery.resume_build(spark, data_dir, ws, FIRST_RUN)
    )


def nightly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, build as of the first run date, publish the ten reports; their row counts."""
    return _once(
        spark,
        data_dir,
        "nightly_refresh",
        lambda ws: refresh.nightly_refresh(spark, data_dir, f"{ws.root}/nightly", FIRST_RUN),
    )


# ---------------------------------------------------------------- streaming
_PARENTS_OF_BOOKINGS = ("countries", "cities", "hotel_categories", "hotels", "room_types", "rooms", "guests",
                        "booking_statuses")


def stream_load_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parents loaded in batch; raw bookings streamed into the operational table."""

    def run(ws):
        opl.load_operational(spark, data_dir, ws.op, run_id="load-1", tables=_PARENTS_OF_BOOKINGS)
        return st.stream_load(spark, data_dir, "bookings", ws.op, f"{ws.root}/_streams/bookings")

    return _once(spark, data_dir, "stream_load_bookings", run)


def stream_load_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and parents loaded in batch; raw payments streamed into the operational table."""

    def run(ws):
        opl.load_operational(spark, data_dir, ws.op, run_id="load-1", tables=(*_PARENTS_OF_BOOKINGS, "bookings"))
        return st.stream_load(spark, data_dir, "payments", ws.op, f"{ws.root}/_streams/payments")

    return _once(spark, data_dir, "stream_load_payments", run)


def stream_fact_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment facts appended batch by batch from the payment stream, with natural keys."""
    base = built(spark, data_dir)

    def run(ws):
        facts = st.stream_payment_facts(spark, data_dir, base.op, base.wh, ws.op, f"{ws.root}/_streams/facts")
        return st.payment_facts_with_natural_keys(
            facts,
            whp.read_warehouse(base.wh, "dim_hotel"),
            whp.read_warehouse(base.wh, "dim_guest"),
            whp.read_warehouse(base.wh, "dim_payment_method"),
        )

    return _once(spark, data_dir, "stream_fact_payments", run)


def stream_monthly_hotel_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per hotel name kept up to date as bookings stream in."""

    def run(ws):
        opl.load_operational(spark, data_dir, ws.op, run_id="load-1", tables=_PARENTS_OF_BOOKINGS)
        rooms, hotels = opl.read_operational(ws.op, "rooms"), opl.read_operational(ws.op, "hotels")

        def fold(delta, epoch):
            partial = st.monthly_revenue_partials(delta, rooms, hotels)
            st.fold_into(ws.wh, "monthly_hotel_revenue", partial, ["hotel_name", "booking_month"], epoch)

        st.stream_load(spark, data_dir, "bookings", ws.op, f"{ws.root}/_streams/bookings", after_commit=fold)
        return st.monthly_revenue_view(ws.wh.read("monthly_hotel_revenue"))

    return _once(spark, data_dir, "stream_monthly_hotel_revenue", run)


def stream_payment_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue and refunds per method kept up to date as payments stream in."""
    base = built(spark, data_dir)
    dim_date = whp.read_warehouse(base.wh, "dim_date")
    dim_method = whp.read_warehouse(base.wh, "dim_payment_method")

    def run(ws):
        def fold(delta, epoch):
            partial = st.payment_trend_partials(delta, dim_date, dim_method)
            st.fold_into(ws.wh, "payment_trends", partial, ["year", "month_name", "month_num", "method_name"], epoch)

        st.stream_payment_facts(
            spark, data_dir, base.op, base.wh, ws.op, f"{ws.root}/_streams/facts", after_facts=fold
        )
        return ws.wh.read("payment_trends").select(
            "year",
            "month_name",
            "month_num",
            "method_name",
            F.col("transaction_count").cast("long").alias("transaction_count"),
            F.col("net_revenue").cast("decimal(22,2)").alias("net_revenue"),
            F.col("refunded").cast("decimal(22,2)").alias("refunded"),
        )

    return _once(spark, data_dir, "stream_payment_trends", run)


def stream_guest_upserts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later guest extract applied as a stream of upserts to the loaded guests."""
    base = loaded(spark, data_dir)

    def run(ws):
        return st.stream_guest_upserts(spark, data_dir, base.op, ws.op, f"{ws.root}/_streams/guests")

    return _once(spark, data_dir, "stream_guest_upserts", run)


def stream_daily_net_revenue_watermarked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net payment revenue per hotel, closing days after a three-day lateness allowance."""
    base = loaded(spark, data_dir)

    def run(ws):
        return st.daily_net_revenue_watermarked(spark, data_dir, base.op, ws.op, f"{ws.root}/_streams/daily")

    return _once(spark, data_dir, "stream_daily_net_revenue", run)


# ----------------------------------------------------------------- modeling
def cancellation_risk_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation probability of bookings made from 2026 on, by a model trained on earlier ones."""
    ws = loaded(spark, data_dir)

    def run(_):
        bookings, rooms = opl.read_operational(ws.op, "bookings"), opl.read_operational(ws.op, "rooms")
        scored, _ = modeling.cancellation_risk(bookings, rooms, model_path=f"{ws.root}/models/cancellation")
        return scored

    return _once(spark, data_dir, "cancellation_risk_model", run)


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights sold per hotel forecast for the three months after the latest booking."""
    return modeling.demand_forecast(*_op(spark, data_dir, "bookings", "rooms"))


def revpar_by_hotel_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy, ADR and RevPAR per hotel and calendar month, nights split across month ends."""
    return an.revpar_by_hotel_month(*_op(spark, data_dir, "bookings", "rooms"))


def booking_pace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live bookings and room-nights per hotel, arrival month and lead-time bucket, with the running pace."""
    return an.booking_pace(*_op(spark, data_dir, "bookings", "rooms"))


# ------------------------------------------------------- guests, refunds, SQL
def guest_repeat_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.guest_repeat_rate(*_op(spark, data_dir, "guests", "bookings"), FIRST_RUN)


def refund_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    links = read_source(spark, data_dir, "refund_links").select("*", order_column())
    return an.refund_lag(*_op(spark, data_dir, "payments", "bookings", "rooms"), links)


def advance_payments_held_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money held at the month ends of 2023 to 2026 for stays not yet begun."""
    tables = _op(spark, data_dir, "payments", "bookings", "rooms")
    return an.advance_payments_held(*tables, date(2023, 1, 31), date(2026, 12, 31))


def agency_versus_direct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    channels = read_source(spark, data_dir, "booking_channels").select("*", order_column())
    return an.agency_versus_direct(*_op(spark, data_dir, "bookings", "rooms"), channels)


def sql_over_stored_tables_job(spark: SparkSession, data_dir: str, text: str = GUESTS_BY_COUNTRY_AND_TIER) -> DataFrame:
    """Any SQL text over the loaded and the warehouse tables; by default guests per country and tier."""
    ws = built(spark, data_dir)
    return query_tables(ws.op, ws.wh, text)
