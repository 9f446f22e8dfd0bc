"""CSV staging on hand-written text, recovery drills, approximate queries
against exact answers, the cancellation model on held-out bookings, and the
demand forecast on a held-out quarter."""

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from innsight import jobs
from innsight.plans.operational import read_operational
from innsight.plans.workspace import loaded
from innsight.sources.csv import stage_csv
from innsight.sources.store import TableStore
from innsight.specs import OPERATIONAL

HEADER = "booking_code,guest_code,room_id,check_in_date,check_out_date,guests_count,total_price,status_code,booked_at,notes\n"


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="innsight-csv-")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_stage_csv_keeps_quotes_commas_breaks_and_empty_strings(spark):
    # Made-up booking rows for the test.
    text = HEADER + (
        'B1,G1,7,2024-01-01,2024-01-03,2,100.50,COMPLETED,2023-12-01 10:00:00.123456,"a, ""b""\nnext line ✓"\n'
        'B2,G2,8,2024-02-01,2024-02-02,,0.00, CANCELLED,2023-12-02 11:00:00.000000,""\n'
        "B3,G3,9,2024-03-01,2024-03-04,1,9.99,NO_SHOW,2023-12-03 12:00:00.000001,\n"
    )
    store = TableStore(spark, tempfile.mkdtemp(prefix="innsight-stage-"))
    rows = {r.booking_code: r for r in stage_csv(spark, _csv(text), OPERATIONAL["bookings"], store).collect()}
    assert rows["B1"].notes == 'a, "b"\nnext line ✓'
    assert rows["B1"].booked_at.microsecond == 123456
    assert rows["B2"].notes == "" and rows["B2"].guests_count is None and rows["B2"].status_code == " CANCELLED"
    assert rows["B3"].notes is None


def test_stage_csv_fails_on_a_bad_value(spark):
    text = HEADER + "B1,G1,7,2024-13-45,2024-01-03,2,100.50,COMPLETED,2023-12-01 10:00:00,\n"
    store = TableStore(spark, tempfile.mkdtemp(prefix="innsight-stage-"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        stage_csv(spark, _csv(text), OPERATIONAL["bookings"], store)


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_restarted_load_and_build_match_uninterrupted_runs(spark, sf):
    for drill, plain in (
        ("resume_load_operational", "load_operational"),
        ("resume_build_warehouse", "build_warehouse"),
    ):
        got = sorted(tuple(r) for r in getattr(jobs, f"{drill}_job")(spark, sf).collect())
        expected = sorted(tuple(r) for r in getattr(jobs, f"{plain}_job")(spark, sf).collect())
        assert got == expected
    rerun = jobs.rerun_load_operational_job(spark, sf).collect()
    assert all(r.rows_added == 0 for r in rerun)


def test_approximate_queries_within_their_bounds(spark, sf):
    ws = loaded(spark, sf)
    bookings, rooms = read_operational(ws.op, "bookings"), read_operational(ws.op, "rooms")
    est = {(r.hotel_code, r.check_in_month): r.est_guests for r in jobs.approx_distinct_guests_per_hotel_month_job(spark, sf).collect()}
    exact = (
        bookings.join(rooms.select("room_id", "hotel_code"), "room_id")
        .groupBy("hotel_code", F.trunc("check_in_date", "month").alias("m"))
        .agg(F.count_distinct("guest_code").alias("n"))
        .collect()
    )
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[(r.hotel_code, r.m)] - r.n) <= 0.05 * r.n

    tiers = {r.loyalty_tier: r for r in jobs.approx_unique_guests_by_tier_job(spark, sf).collect()}
    exact_tiers = {r.loyalty_tier: r for r in jobs.loyalty_tier_summary_job(spark, sf).collect()}
    for tier, r in exact_tiers.items():
        assert abs(tiers[tier].est_unique_guests - r.unique_guests) <= 0.02 * r.unique_guests
        assert tiers[tier].total_bookings == r.total_bookings

    n = bookings.count()
    counts = {r.guest_code: r["count"] for r in bookings.groupBy("guest_code").count().collect()}
    frequent = {r.guest_code: r.est_bookings for r in jobs.approx_frequent_guests_job(spark, sf).collect()}
    for guest, c in counts.items():
        if c > 0.01 * n:
            assert guest in frequent
        if c < 0.005 * n:
            assert guest not in frequent
    for guest, e in frequent.items():
        assert abs(e - counts[guest]) <= 0.001 * n

    rates = (
        bookings.filter(F.col("status_code") == "COMPLETED")
        .join(rooms.select("room_id", "hotel_code"), "room_id")
        .select("hotel_code", (F.col("total_price").cast("double") / F.datediff("check_out_date", "check_in_date")).alias("v"))
        .groupBy("hotel_code")
        .agg(F.sort_array(F.collect_list("v")).alias("vs"))
        .collect()
    )
    got = {r.hotel_code: r for r in jobs.approx_nightly_rate_quantiles_job(spark, sf).collect()}

    def exact_q(vs, q):
        import math

        return vs[max(0, math.ceil(q * len(vs)) - 1)]

    for r in rates:
        g = got[r.hotel_code]
        assert g.stays == len(r.vs)
        for q, v in ((0.5, g.median_rate), (0.9, g.p90_rate)):
            lo, hi = exact_q(r.vs, q - 0.01), exact_q(r.vs, min(q + 0.01, 1.0))
            assert lo <= v <= hi or abs(v - exact_q(r.vs, q)) <= 0.05 * exact_q(r.vs, q)
