"""The nightly run: load the extracts, build the warehouse, publish the reports.

Everything lands under one output folder:

* ``operational/`` and ``warehouse/``: the stored tables (incremental across nights);
* ``reports/run-<run date>-<id>/<report>/``: the ten reports of this run, plus
  ``_audit_operational`` and ``_audit_warehouse``;
* ``reports/run-<...>/_PUBLISHED``: written last. Consumers read only runs that
  carry it, so a failure in any step leaves that run's outputs unpublished.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.plans import reports as rp
from innsight.plans.guests import upsert_guest_updates
from innsight.plans.operational import load_operational, read_operational
from innsight.plans.warehouse import build_warehouse, read_warehouse
from innsight.sources.store import TableStore
from innsight.specs import FILE_SORT

REPORTS = (
    "monthly_hotel_revenue",
    "top_guests",
    "available_rooms",
    "cancellation_rates",
    "payment_refund_summary",
    "quarterly_revenue",
    "loyalty_tier_summary",
    "payment_trends",
    "monthly_occupancy",
    "room_type_revenue_mix",
)


def report_builders(op: TableStore, wh: TableStore) -> dict[str, Callable[[], DataFrame]]:
    def o(t: str) -> DataFrame:
        return read_operational(op, t)

    def w(t: str) -> DataFrame:
        return read_warehouse(wh, t)

    return {
        "monthly_hotel_revenue": lambda: rp.monthly_hotel_revenue(o("bookings"), o("rooms"), o("hotels")),
        "top_guests": lambda: rp.top_guests(o("guests"), o("bookings"), o("countries")),
        "available_rooms": lambda: rp.available_rooms(o("rooms"), o("hotels"), o("room_types"), o("bookings")),
        "cancellation_rates": lambda: rp.cancellation_rates(o("bookings"), o("rooms"), o("hotels"), o("room_types")),
        "payment_refund_summary": lambda: rp.payment_refund_summary(o("payments")),
        "quarterly_revenue": lambda: rp.quarterly_revenue(
            w("fact_bookings"), w("dim_date"), w("dim_hotel"), w("dim_location"), w("dim_booking_status")
        ),
        "loyalty_tier_summary": lambda: rp.loyalty_tier_summary(w("fact_bookings"), w("dim_guest")),
        "payment_trends": lambda: rp.payment_trends(w("fact_payments"), w("dim_date"), w("dim_payment_method")),
        "monthly_occupancy": lambda: rp.monthly_occupancy(
            w("fact_bookings"), w("dim_date"), w("dim_hotel"), w("dim_booking_status"), o("rooms")
        ),
        "room_type_revenue_mix": lambda: rp.room_type_revenue_mix(w("fact_bookings"), w("dim_room_type")),
    }


def nightly_refresh(
    spark: SparkSession, data_dir: str, out_dir: str, run_date: date | str, run_id: str | None = None
) -> DataFrame:
    """Run the whole night and return ``(report_name, row_count)`` of the published reports."""
    run_id = run_id or uuid.uuid4().hex[:8]
    out = out_dir.rstrip("/")
    op = TableStore(spark, f"{out}/operational", FILE_SORT)
    wh = TableStore(spark, f"{out}/warehouse", FILE_SORT)
    run_folder = f"run-{run_date}-{run_id}"
    published = TableStore(spark, f"{out}/reports/{run_folder}")

    load_audit, _ = load_operational(spark, data_dir, op, run_id=f"{run_folder}-load")
    build_audit = build_warehouse(op, wh, run_date, run_id=f"{run_folder}-build")
    published.replace("_audit_operational", load_audit)
    published.replace("_audit_warehouse", build_audit)
    for name, build in report_builders(op, wh).items():
        published.replace(name, build())
    published.write_marker("_PUBLISHED", run_folder)

    counts = [
        published.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report_name"), "row_count"
        )
        for name in REPORTS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def load_later_delivery(
    spark: SparkSession,
    updates_dir: str,
    delivery_dir: str,
    op: TableStore,
    wh: TableStore,
    as_of: date | str,
    run_id: str,
) -> DataFrame:
    """Merge the guest updates of ``updates_dir``, add the bookings and payments of
    ``delivery_dir`` that are not stored yet, and refresh the warehouse: new facts
    name the guest versions current by then, stored facts stay. Returns the audit."""
    upsert_guest_updates(spark, updates_dir, op, run_id=f"{run_id}-guests")
    load_operational(spark, delivery_dir, op, run_id=f"{run_id}-load", tables=("bookings", "payments"))
    return build_warehouse(op, wh, as_of, run_id=f"{run_id}-build")


def latest_published(spark: SparkSession, out_dir: str) -> str | None:
    """The newest run folder under ``out_dir/reports`` that carries ``_PUBLISHED``."""
    reports = TableStore(spark, f"{out_dir.rstrip('/')}/reports")
    path = reports._Path(reports.root)
    if not reports._fs.exists(path):
        return None
    runs = sorted(
        (s.getPath().getName() for s in reports._fs.listStatus(path) if s.isDirectory()),
        key=lambda n: reports._fs.getFileStatus(reports._Path(f"{reports.root}/{n}")).getModificationTime(),
    )
    done = [r for r in runs if reports.marker_exists(f"{r}/_PUBLISHED")]
    return f"{reports.root}/{done[-1]}" if done else None
