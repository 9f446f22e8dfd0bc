"""Load, warehouse and report semantics on tiny hand-made extracts."""

import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from innsight.functions import loyalty_tier
from innsight.plans import reports as rp
from innsight.plans.operational import load_operational, quarantined, read_operational
from innsight.plans.warehouse import Calendar, build_warehouse, read_warehouse
from innsight.sources.store import TableStore
from tests.extracts import base_tables, booking, payment, write_extracts


def _fresh(spark, tables):
    root = tempfile.mkdtemp(prefix="innsight-sem-")
    write_extracts(spark, f"{root}/in", tables)
    return f"{root}/in", TableStore(spark, f"{root}/op"), TableStore(spark, f"{root}/wh")


def test_loyalty_tier_boundaries(spark):
    points = [0, 499, 500, 1999, 2000, 4999, 5000, None, -3]
    df = spark.createDataFrame([(p,) for p in points], "p int")
    got = [r.t for r in df.select(loyalty_tier("p").alias("t")).collect()]
    assert got == ["Bronze", "Bronze", "Silver", "Silver", "Gold", "Gold", "Platinum", "Platinum", "Bronze"]


def test_load_keeps_first_valid_row_and_rejects_clashes(spark):
    t = base_tables()
    t["guests"] += [
        ("G4", "Dee", None, "dee@example.test", None, None, None, 10, datetime(2022, 1, 1)),  # no last name
        ("G4", "Dee", "Dune", "dee@example.test", None, None, None, 20, datetime(2022, 1, 1)),  # first valid G4
        ("G4", "Dee", "Dune", "dee2@example.test", None, None, None, 30, datetime(2022, 1, 1)),  # skipped
        ("G5", "Eve", "Elm", "dee@example.test", None, None, None, 1, datetime(2022, 1, 1)),  # email clash
        ("G6", "Fay", "Fir", "fay@example.test", None, None, "ZZ", 1, datetime(2022, 1, 1)),  # unknown country
        ("G7", "Gus", "Gum", "ANN@example.test", None, None, None, 1, datetime(2022, 1, 1)),  # case differs: fine
    ]
    src, op, _ = _fresh(spark, t)
    load_operational(spark, src, op, run_id="r1")
    guests = {r.guest_code: r for r in read_operational(op, "guests").collect()}
    assert set(guests) == {"G1", "G2", "G3", "G4", "G7"}
    assert guests["G4"].loyalty_points == 20
    rules = {(r.rule, r.key) for r in quarantined(op, "r1").filter(F.col("table_name") == "guests").collect()}
    assert rules == {("not_null:last_name", "G4"), ("unique:email", "G5"), ("foreign_key:country_code", "G6")}
    hotels = {r.hotel_code: r.check_in_time for r in read_operational(op, "hotels").collect()}
    assert hotels == {"H1": "14:00:00", "H2": "09:30:00"}


def test_rerun_adds_nothing_and_quarantines_the_same(spark):
    t = base_tables()
    t["bookings"] = [
        booking("B1", "G1", 1, date(2024, 1, 10), date(2024, 1, 12), "100.00"),
        booking("B1", "G1", 1, date(2024, 1, 10), date(2024, 1, 12), "999.00", "CANCELLED"),
        booking("B2", "GX", 1, date(2024, 1, 10), date(2024, 1, 12), "100.00"),
    ]
    src, op, _ = _fresh(spark, t)
    load_operational(spark, src, op, run_id="r1")
    _, written = load_operational(spark, src, op, run_id="r2")
    assert all(spark.read.parquet(p).count() == 0 for p in written.values() if p)
    b = read_operational(op, "bookings").collect()
    assert [(r.booking_code, r.total_price) for r in b] == [("B1", Decimal("100.00"))]
    first = sorted(tuple(r) for r in quarantined(op, "r1").collect())
    second = sorted(tuple(r) for r in quarantined(op, "r2").collect())
    assert first == second == [("bookings", "foreign_key:guest_code", "B2")]


def test_uncommitted_part_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="innsight-store-")
    store = TableStore(spark, root)
    store.append("t", spark.createDataFrame([(1,)], "x int"))
    broken = f"{root}/t/part-000099-delta"
    spark.createDataFrame([(2,)], "x int").write.parquet(broken)
    spark.sparkContext._jvm.java.io.File(broken + "/_SUCCESS").delete()
    assert [r.x for r in store.read("t").collect()] == [1]


def _two_run_world(spark):
    t = base_tables()
    t["bookings"] = [
        booking("B1", "G1", 1, date(2024, 1, 30), date(2024, 2, 6), "700.00"),
        booking("B2", "G2", 2, date(2024, 3, 1), date(2024, 3, 2), "100.00", "CANCELLED"),
        booking("B3", "G3", 3, date(2024, 5, 1), date(2024, 5, 4), "100.00"),
        booking("B9", "G3", 3, date(2024, 5, 1), date(2028, 1, 1), "10.00", "CONFIRMED"),  # past the calendar
    ]
    t["payments"] = [payment("P1", "B1", "700.00"), payment("P2", "B2", "50.00", "cash", refund=True)]
    t["guest_updates"] = [
        ("G1", "Ann", "Ash", "ann.new@example.test", None, None, "AA", 700, datetime(2022, 1, 1)),  # same tier
        ("G2", "Bo", "Birch", "bo@example.test", None, None, None, 5000, datetime(2022, 1, 1)),  # Gold -> Platinum
        ("G8", "Hal", "Hay", "hal@example.test", None, None, None, 1, datetime(2023, 1, 1)),  # new guest
    ]
    return _fresh(spark, t)


def test_occupancy_and_nightly_rate(spark):
    src, op, wh = _two_run_world(spark)
    load_operational(spark, src, op, run_id="r1")
    build_warehouse(op, wh, date(2027, 1, 1), run_id="b1")
    occ = rp.monthly_occupancy(
        read_warehouse(wh, "fact_bookings"),
        read_warehouse(wh, "dim_date"),
        read_warehouse(wh, "dim_hotel"),
        read_warehouse(wh, "dim_booking_status"),
        read_operational(op, "rooms"),
    ).collect()
    # H1 has two active rooms; the 7-night stay counts whole in January: 7 / 60.
    h1 = [r for r in occ if r.room_count == 2]
    assert [(r.month_name, r.nights_booked, r.occupancy_rate_pct) for r in h1] == [
        ("January  ", 7, Decimal("11.7"))
    ]
    facts = {r.booking_code: r.avg_price_per_night for r in read_warehouse(wh, "fact_bookings").collect()}
    assert facts["B3"] == Decimal("33.33")


def test_available_rooms_bounds(spark):
    t = base_tables()
    t["bookings"] = [
        booking("B1", "G1", 1, date(2024, 5, 28), date(2024, 6, 1), "1.00"),  # ends on start: free
        booking("B2", "G1", 2, date(2024, 6, 7), date(2024, 6, 9), "1.00"),  # starts on end: free
        booking("B3", "G2", 3, date(2024, 5, 1), date(2024, 7, 1), "1.00"),  # spans: taken
        booking("B4", "G3", 1, date(2024, 6, 2), date(2024, 6, 3), "1.00", "CANCELLED"),  # cancelled: free
    ]
    src, op, _ = _fresh(spark, t)
    load_operational(spark, src, op, run_id="r1")
    rows = rp.available_rooms(
        read_operational(op, "rooms"),
        read_operational(op, "hotels"),
        read_operational(op, "room_types"),
        read_operational(op, "bookings"),
    ).collect()
    assert [(r.hotel_name, r.room_number) for r in rows] == [("Same Name", "101"), ("Same Name", "102")]


def test_refund_summary_nulls_sort_first(spark):
    rows = [
        ("P1", "B", Decimal("10.00"), "cash", datetime(2024, 1, 1), False, None),
        ("P2", "B", Decimal("5.00"), "online_wallet", datetime(2024, 1, 1), True, None),
        ("P3", "B", Decimal("20.00"), "credit_card", datetime(2024, 1, 1), False, None),
        ("P4", "B", Decimal("3.00"), "credit_card", datetime(2024, 1, 1), True, None),
    ]
    from innsight.specs import OPERATIONAL

    df = spark.createDataFrame(rows, OPERATIONAL["payments"].schema)
    out = rp.payment_refund_summary(df).collect()
    assert [r.payment_method for r in out] == ["online_wallet", "credit_card", "cash"]
    assert out[0].total_collected is None and out[0].refund_rate_pct is None
    assert out[2].total_refunded is None and out[2].total_refunds == 0
    assert out[1].refund_rate_pct == Decimal("15.00")


def test_mean_rounds_once_in_decimals(spark):
    values = [Decimal("0.01")] * 10000 + [Decimal("0.00")] * 10001
    df = spark.createDataFrame([(v,) for v in values], "x decimal(10,2)")
    from innsight.functions import as_decimal, round_div

    got = df.agg(F.sum("x").alias("s"), F.count("x").alias("n")).select(
        round_div("s", as_decimal("n"), 2).alias("m")
    ).first().m
    assert got == Decimal("0.00")


@pytest.mark.parametrize("count,expected", [(3, ["B1"])])
def test_top_guests_ranks_spend_then_code(spark, count, expected):
    t = base_tables()
    t["bookings"] = [
        booking("B1", "G2", 1, date(2024, 1, 1), date(2024, 1, 2), "10.00"),
        booking("B2", "G1", 1, date(2024, 1, 3), date(2024, 1, 4), "10.00"),
        booking("B3", "G3", 1, date(2024, 1, 5), date(2024, 1, 6), "10.00", "CANCELLED"),
    ]
    src, op, _ = _fresh(spark, t)
    load_operational(spark, src, op, run_id="r1")
    out = rp.top_guests(
        read_operational(op, "guests"), read_operational(op, "bookings"), read_operational(op, "countries"), count
    ).collect()
    assert [(r.guest_code, r.total_bookings) for r in out] == [("G1", 1), ("G2", 1), ("G3", 0)]
    assert out[2].lifetime_spend is None and out[2].last_stay is None
    assert out[0].guest_name == "Ann Ash" and out[1].country_name is None
    assert expected == ["B1"]


def test_calendar_names_and_iso_parts(spark):
    from innsight.plans.warehouse import dim_date_rows

    cal = Calendar(date(2023, 1, 1), date(2023, 1, 2))
    rows = {r.full_date: r for r in dim_date_rows(spark, cal, None).collect()}
    first = rows[date(2023, 1, 1)]
    assert (first.date_key, first.day_of_week, first.week_of_year, first.year) == (20230101, 7, 52, 2023)
    assert first.is_weekend and not first.is_holiday
    assert first.day_name == "Sunday   " and first.month_name == "January  "
    assert len(first.day_name) == len(first.month_name) == 9
    assert rows[date(2023, 1, 2)].day_of_week == 1 and not rows[date(2023, 1, 2)].is_weekend


def test_stored_bookings_are_split_by_date(spark):
    """Each file covers its own span of check-in dates, so a query on a few nights
    skips most; free text stays with its booking."""
    t = base_tables()
    days = [date(2023, 1, 1) + timedelta(days=i * 37 % 700) for i in range(300)]
    t["bookings"] = [
        (*booking(f"B{i}", "G1", 1 + i % 3, day, day + timedelta(days=2), "50.00")[:-1], f"note {i}") for i, day in enumerate(days)
    ]
    src, op, _ = _fresh(spark, t)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        load_operational(spark, src, op, run_id="r1")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = read_operational(op, "bookings")
    assert {(r.booking_code, r.notes) for r in stored.collect()} == {(f"B{i}", f"note {i}") for i in range(300)}
    spans = stored.groupBy(F.col("_metadata.file_name")).agg(F.min("check_in_date").alias("a"), F.max("check_in_date").alias("b"))
    spans = sorted((r.a, r.b) for r in spans.collect())
    assert len(spans) > 3
    assert all(last <= first for (_, last), (first, _) in zip(spans, spans[1:], strict=False))
