"""Keys of rooms reach the bookings; the bookings are not moved to the rooms."""

from datetime import date

import pytest

from innsight.operators.lookups import sent_if_few
from innsight.plans.warehouse import booking_fact_values, fact_payment_rows
from innsight.specs import OPERATIONAL
from tests.extracts import base_tables, booking, payment


@pytest.fixture
def nothing_small(spark):
    """Spark sends no table by itself, as with large ones."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_are_not_moved_by_room(spark, nothing_small):
    stay = (date(2024, 5, 1), date(2024, 5, 3))
    bookings = spark.createDataFrame([booking("B1", "G1", 1, *stay, "100.00")], OPERATIONAL["bookings"].schema)
    payments = spark.createDataFrame([payment("P1", "B1", "10.00")], OPERATIONAL["payments"].schema)
    rooms = spark.createDataFrame(base_tables()["rooms"], OPERATIONAL["rooms"].schema)
    hotels = spark.createDataFrame([(r.hotel_code, 7) for r in rooms.select("hotel_code").distinct().collect()], "hotel_code string, hotel_key long")
    types = spark.createDataFrame(
        [(r.room_type_code, 8) for r in rooms.select("room_type_code").distinct().collect()], "room_type_code string, room_type_key long"
    )
    guests = spark.createDataFrame([("G1", 9, True)], "guest_code string, guest_key long, is_current boolean")
    statuses = spark.createDataFrame([(bookings.first().status_code, 5)], "status_code string, status_key long")
    methods = spark.createDataFrame([(payments.first().payment_method, 6)], "method_code string, payment_method_key long")

    values = booking_fact_values(bookings, rooms, hotels, types, guests, statuses)
    assert [(r.hotel_key, r.room_type_key, r.guest_key) for r in values.collect()] == [(7, 8, 9)]
    facts = fact_payment_rows(payments, bookings, rooms, hotels, guests, methods, None)
    assert [(r.payment_code, r.hotel_key, r.guest_key) for r in facts.collect()] == [("P1", 7, 9)]
    for rows in (values, facts):
        assert "hashpartitioning(guest_code" in _plan(rows)
        assert "hashpartitioning(room_id" not in _plan(rows)


def test_a_large_lookup_is_left_to_spark(spark, nothing_small):
    rows, lookup = spark.range(6), spark.range(4)
    assert "BroadcastHashJoin" in _plan(rows.join(sent_if_few(lookup, most=4), "id"))
    beyond = rows.join(sent_if_few(lookup, most=3), "id")
    assert "BroadcastHashJoin" not in _plan(beyond)
    assert sorted(r.id for r in beyond.collect()) == [0, 1, 2, 3]
