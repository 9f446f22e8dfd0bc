"""Physical plans of the reports and analyses: no cartesian products or
nested-loop joins, no Python evaluation, and a single-partition exchange only
where the input is bounded (one row per room type)."""

import os

import pytest

from innsight import jobs

JOBS = [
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
    "booking_balance",
    "room_double_bookings",
    "over_capacity_bookings",
    "daily_availability",
    "nightly_occupancy",
    "revpar_by_hotel_month",
    "booking_pace",
    "resent_booking_changes",
    "check_foreign_keys",
    "repeated_keys",
]
# Windows over everything, allowed because one row per room type reaches them.
BOUNDED_SINGLE_PARTITION = {"room_type_revenue_mix"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_root, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, os.path.join(data_root, "sf0.01")))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF"):
        assert banned not in plan, f"{name}: {banned}"
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan, name


def test_report_scans_push_filters_and_prune_columns(spark, data_root):
    plan = _plan(jobs.monthly_hotel_revenue_job(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [Not(In(status_code, [CANCELLED,NO_SHOW]))" in plan
    assert "notes" not in plan and "guest_code" not in plan
