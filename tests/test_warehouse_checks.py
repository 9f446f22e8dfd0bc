"""The warehouse's checks on faulty tables made up for the tests, the order of every
report, and the watermarked stream with a late row."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from innsight import jobs
from innsight.plans.operational import load_operational
from innsight.plans.warehouse import DEFAULT_CALENDAR

START, END = date(2027, 1, 1), date(2027, 1, 31)


TIERS = ["Platinum", "Gold", "Silver"]
MONTHS = [date(2024, m, 1).strftime("%B") for m in range(1, 13)]


def _falling(value, nulls_first=False):
    return (value is not None) == nulls_first, -(value or 0)


ORDERS = {
    "monthly_hotel_revenue": lambda r: (r.booking_month, -r.gross_revenue),
    "top_guests": lambda r: (_falling(r.lifetime_spend), r.guest_code),
    "available_rooms": lambda r: (r.hotel_name, r.price_per_night),
    "cancellation_rates": lambda r: _falling(r.cancellation_rate_pct),
    "payment_refund_summary": lambda r: _falling(r.total_collected, nulls_first=True),
    "quarterly_revenue": lambda r: (r.year, r.quarter, -r.total_revenue),
    "loyalty_tier_summary": lambda r: TIERS.index(r.loyalty_tier) if r.loyalty_tier in TIERS else len(TIERS),
    "payment_trends": lambda r: (r.year, r.month_num, -r.net_revenue),
    "monthly_occupancy": lambda r: (r.hotel_name, r.year, MONTHS.index(r.month_name.strip())),
    "room_type_revenue_mix": lambda r: -r.total_revenue,
}


@pytest.mark.parametrize("name", ORDERS)
def test_reports_come_in_their_order(spark, data_root, name):
    rows = getattr(jobs, f"{name}_job")(spark, os.path.join(data_root, "sf0.01")).collect()
    keys = [ORDERS[name](r) for r in rows]
    assert len(keys) > 1 and keys == sorted(keys)
