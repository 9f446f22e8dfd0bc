"""Corrections of stored bookings, room moves, copies without identities and the
load from CSV, on small rows made up for the tests and on a scaled data set."""

import csv
import os
import random
import tempfile
from collections import defaultdict
from datetime import date, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from extracts import base_tables, booking, payment, write_extracts
from innsight import jobs
from innsight.plans import corrections, recovery, sharing
from innsight.plans.operational import load_operational, load_operational_from_csv, read_operational
from innsight.plans.sql_access import query_tables
from innsight.plans.room_moves import resolve_double_bookings
from innsight.plans.warehouse import DEFAULT_CALENDAR, Calendar, Progress, build_warehouse, read_warehouse
from innsight.plans.workspace import new_workspace
from innsight.sources.store import TableStore
from innsight.specs import LOAD_ORDER, NOT_LIVE, OPERATIONAL

STAY = (date(2024, 5, 1), date(2024, 5, 3))
RUN = date(2027, 1, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _write_csv(folder: str, tables: dict) -> str:
    """NULL as an empty unquoted field, every text quoted."""
    os.makedirs(folder)
    for name in LOAD_ORDER:
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(",".join(OPERATIONAL[name].columns) + "\n")
            writer = csv.writer(f, lineterminator="\n", quoting=csv.QUOTE_NOTNULL)
            writer.writerows(tables[name])
    return folder


def test_csv_folder_loads_like_the_same_rows_in_parquet(spark, tmp_path):
    tables = base_tables()
    tables["bookings"] = [
        (*booking("B1", "G1", 1, *STAY, "100.00")[:-1], 'late, "quiet" room\nplease ✓'),
        booking("B1", "G2", 2, *STAY, "999.00"),
        (*booking("B2", "G2", 2, *STAY, "80.00")[:-1], ""),
        booking("B3", "G9", 2, *STAY, "80.00"),
    ]
    tables["payments"] = [payment("P1", "B1", "10.00"), payment("P2", "B3", "20.00")]
    plain, texts = new_workspace(spark, "plain").op, new_workspace(spark, "texts").op
    load_operational(spark, write_extracts(spark, str(tmp_path / "parquet"), tables), plain)
    folder = _write_csv(str(tmp_path / "csv"), tables)
    load_operational_from_csv(spark, folder, texts)
    load_operational_from_csv(spark, folder, texts)
    for table in LOAD_ORDER:
        assert _rows(read_operational(texts, table)) == _rows(read_operational(plain, table)), table
    assert [r[0] for r in _rows(read_operational(texts, "bookings"))] == ["B1", "B2"]


def test_a_malformed_csv_field_leaves_every_table_as_it_was(spark, tmp_path):
    tables = base_tables()
    tables["payments"] = [("P1", "B1", "ten", "cash", "2024-06-01 12:00:00", False, None)]
    op = new_workspace(spark, "malformed").op
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_operational_from_csv(spark, _write_csv(str(tmp_path / "csv"), tables), op)
    assert not any(op.exists(t) for t in LOAD_ORDER)


def test_corrections_take_the_last_valid_row_and_keep_fact_ids(spark, tmp_path):
    tables = base_tables()
    tables["bookings"] = [
        booking("B1", "G1", 1, *STAY, "100.00", status="CONFIRMED"),
        booking("B2", "G2", 2, *STAY, "80.00"),
        booking("B3", "G3", 3, *STAY, "70.00"),
        booking("B4", "G3", 3, *STAY, "60.00", status="lost"),
        booking("B1", "G1", 1, *STAY, "120.00"),
        booking("B1", "G1", 1, *STAY, "-1.00"),  # breaks a rule: never an update
        booking("B2", "G9", 2, *STAY, "1.00"),  # an unknown guest: rejected
        booking("B3", "G3", 3, date(2029, 5, 1), date(2029, 5, 2), "70.00"),  # leaves the calendar
        booking("B4", "G3", 3, *STAY, "60.00"),  # its first row was rejected: new now
    ]
    folder, ws = write_extracts(spark, str(tmp_path), tables), new_workspace(spark, "correct")
    load_operational(spark, folder, ws.op)
    build_warehouse(ws.op, ws.wh, RUN)
    ids = {r.booking_code: r.booking_fact_id for r in read_warehouse(ws.wh, "fact_bookings").collect()}
    corrections.correct_bookings(spark, folder, ws.op, "one")
    found = {r.booking_code: r for r in corrections.correct_booking_facts(ws.op, ws.wh, "one").collect()}
    assert {c: str(r.total_price) for c, r in found.items()} == {"B1": "120.00", "B2": "80.00", "B4": "60.00"}
    assert found["B1"].booking_fact_id == ids["B1"] and found["B2"].booking_fact_id == ids["B2"]
    assert found["B4"].booking_fact_id not in ids.values()
    corrections.correct_bookings(spark, folder, ws.op, "two")
    assert {r.booking_code: r for r in corrections.correct_booking_facts(ws.op, ws.wh, "two").collect()} == found
    assert [r.booking_code for r in ws.wh.read("facts_outside_calendar").collect()] == ["B3"]
    assert _rows(ws.op.read("corrected_bookings")) == [("B1",), ("B3",), ("B4",)]
    refused = ws.op.read("quarantine/booking_updates").filter("run_id = 'one'").select("rule", "key")
    assert _rows(refused) == [("foreign_key:guest_code", "B2")]


def test_only_changed_bookings_are_judged_again(spark, tmp_path):
    tables = base_tables()
    first = [booking(f"B{i}", "G1", 1, *STAY, "100.00") for i in range(1, 5)]
    tables["bookings"] = [*first, first[1], (*first[2][:-1], "late"), booking("B4", "G1", 1, *STAY, "-1.00")]
    folder, ws = write_extracts(spark, str(tmp_path), tables), new_workspace(spark, "changed")
    load_operational(spark, folder, ws.op)
    corrections.correct_bookings(spark, folder, ws.op, "one")
    judged = ws.op.read("_staging/one/booking_updates").select("booking_code", "notes")
    assert _rows(judged) == [("B3", "late")]


def test_guest_references_depend_on_guest_and_secret_alone(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    bookings, guests, rooms = jobs._op(spark, folder, "bookings", "guests", "rooms")
    held = bookings.withColumn("status_code", F.col("guest_code"))  # carries the code through, to compare
    pairs = {tuple(r) for r in sharing.deidentified_bookings(held, guests, rooms, "one").select("status_code", "guest_ref").collect()}
    assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs}) > 1
    copy = sharing.deidentified_bookings(bookings, guests, rooms, "one")
    assert {r.guest_ref for r in copy.collect()} == {p[1] for p in pairs} and copy.count() == bookings.count()
    other = {r.guest_ref for r in sharing.deidentified_bookings(bookings, guests, rooms, "two").collect()}
    assert not other & {p[1] for p in pairs}
    with pytest.raises(ValueError):
        sharing.deidentified_bookings(bookings, guests, rooms, "")


def _check_moves(bookings, rooms, moves):
    """Every law of the room moves, by comparing all stays of a type with each other."""
    room = {r.room_id: r for r in rooms}
    stays = [b for b in bookings if b.status_code not in NOT_LIVE and b.check_out_date > RUN]
    upcoming = {b.booking_code: b for b in stays if b.check_in_date >= RUN}
    assert sorted(m.booking_code for m in moves) == sorted(upcoming)
    new_room = {m.booking_code: m.new_room_id for m in moves}

    def clash(a, b):
        return a.check_in_date < b.check_out_date and b.check_in_date < a.check_out_date

    stored, placed, of_type = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in rooms:
        if r.is_active:
            of_type[r.hotel_code, r.room_type_code].append(r.room_id)
    for b in stays:
        stored[b.room_id].append(b)
        placed[new_room.get(b.booking_code, b.room_id) if b.booking_code in upcoming else b.room_id].append(b)
    for code, b in upcoming.items():
        own, to = room[b.room_id], new_room[code]
        options = of_type[own.hotel_code, own.room_type_code]
        if own.is_active and not any(o is not b and clash(o, b) for o in stored[b.room_id]):
            assert to == b.room_id
        if to is None:
            assert all(any(clash(o, b) for o in placed[r]) for r in options)
        else:
            assert to in options and not any(o is not b and clash(o, b) for o in placed[to])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_room_moves_keep_their_laws(spark, data_root, name):
    folder = os.path.join(data_root, name)
    bookings, rooms = (t.collect() for t in jobs._op(spark, folder, "bookings", "rooms"))
    _check_moves(bookings, rooms, jobs.resolve_double_bookings_job(spark, folder).collect())


def test_room_moves_in_crowded_types(spark):
    """Few rooms, one closed, and far more stays than fit, some already begun."""
    rng = random.Random(4)
    rooms = spark.createDataFrame(
        [(r, f"H{r % 2}", str(r), "DBL", 1, None, r != 3) for r in range(1, 8)], OPERATIONAL["rooms"].schema
    )
    rows = []
    for i in range(300):
        begins = RUN + timedelta(rng.randint(-5, 120))
        status = rng.choice(["CONFIRMED", "CONFIRMED", "CANCELLED"])
        rows.append(booking(f"B{i}", "G1", rng.randint(1, 7), begins, begins + timedelta(rng.randint(1, 6)), "1.00", status))
    bookings = spark.createDataFrame(rows, OPERATIONAL["bookings"].schema)
    moves = resolve_double_bookings(bookings, rooms, RUN).collect()
    assert any(m.new_room_id is None for m in moves) and any(m.new_room_id not in (None, m.room_id) for m in moves)
    _check_moves(bookings.collect(), rooms.collect(), moves)


def test_later_build_reads_only_parts_it_has_not_seen(spark):
    tables = base_tables()
    days = (date(2024, 1, 30), date(2024, 2, 6))
    tables["bookings"] = [booking("B1", "G1", 1, *days, "700.00"), booking("B2", "G2", 2, *days, "70.00")]
    tables["payments"] = [payment("P1", "B1", "700.00")]
    root = tempfile.mkdtemp(prefix="innsight-parts-")
    write_extracts(spark, f"{root}/first", tables)
    tables["bookings"] = [booking("B1", "G1", 1, *days, "1.00"), booking("B3", "G2", 2, *days, "30.00"), booking("B4", "G2", 2, date(2024, 1, 1), date(2028, 2, 2), "9.00")]
    tables["payments"] = [payment("P2", "B1", "5.00"), payment("P3", "B3", "6.00")]
    write_extracts(spark, f"{root}/second", tables)

    op, wh, at_once = (TableStore(spark, f"{root}/{name}") for name in ("op", "wh", "at_once"))
    load_operational(spark, f"{root}/first", op, run_id="1")
    build_warehouse(op, wh, RUN, run_id="1")
    assert not Progress(op, wh, "fact_bookings", "bookings", DEFAULT_CALENDAR).news
    load_operational(spark, f"{root}/second", op, run_id="2")
    for table, source in (("fact_bookings", "bookings"), ("bridge_booking_guests", "bookings"), ("fact_payments", "payments")):
        new = Progress(op, wh, table, source, DEFAULT_CALENDAR)
        assert new.stored is None and all("run-2" in f for f in new.rows.inputFiles())
    assert not Progress(op, wh, "fact_bookings", "bookings", Calendar(date(2020, 1, 1))).continues
    build_warehouse(op, wh, RUN, run_id="2")
    build_warehouse(op, wh, RUN, run_id="3")
    build_warehouse(op, at_once, RUN)
    for table in ("fact_bookings", "fact_payments", "bridge_booking_guests"):
        one, other = (read_warehouse(w, table).drop("booking_fact_id", "payment_fact_id") for w in (wh, at_once))
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))
    ids = [r[0] for r in read_warehouse(wh, "fact_bookings").select("booking_fact_id").collect()]
    assert len(set(ids)) == len(ids) == 3
    assert [r[0] for r in wh.read("facts_outside_calendar").collect()] == ["B4"]


def test_settled_rows_are_written_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="innsight-settled-"))

    def state(rows):
        return spark.createDataFrame(rows, "id int, open boolean")

    is_open = F.col("open")
    store.settle("t", state([(1, True), (2, True)]), is_open, "a")
    store.settle("t", state([(1, False), (2, True), (3, True)]), is_open, "b")
    first = [p for p in store.parts("t") if "settled-b" in p]
    store.settle("t", state([(2, False), (3, True)]), is_open, "c")
    assert _rows(store.read("t")) == [(1, False), (2, False), (3, True)]
    assert _rows(store.read("t", parts=store.open_parts("t"))) == [(3, True)]
    assert len(first) == 1 and first[0] in store.parts("t")

    # Stopped between its two writes, a call changes nothing, and a restart completes it.
    def stop(table, df):
        store.before_write = fail
        return df

    def fail(table, df):
        raise RuntimeError("stopped")

    store.before_write = stop
    with pytest.raises(RuntimeError):
        store.settle("t", state([(3, False), (4, True)]), is_open, "d")
    assert _rows(store.read("t")) == [(1, False), (2, False), (3, True)]
    store.before_write = None
    store.settle("t", state([(3, False), (4, True)]), is_open, "d")
    assert _rows(store.read("t")) == [(1, False), (2, False), (3, False), (4, True)]
    store.replace("t", state([(9, True)]))
    assert _rows(store.read("t")) == [(9, True)]


def test_another_secret_gives_other_references_in_one_session(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = []
    for secret in ("made-up secret one", "made-up secret two"):
        spark.conf.set(sharing.SECRET_SETTING, secret)
        found.append({r[0] for r in jobs.deidentified_bookings_job(spark, folder).select("guest_ref").collect()})
    spark.conf.unset(sharing.SECRET_SETTING)
    assert found[0] and not found[0] & found[1]


def test_a_drill_that_stops_nothing_fails(spark):
    with pytest.raises(RuntimeError, match="never stopped"):
        recovery._interrupted(lambda: None, TableStore(spark, tempfile.mkdtemp(prefix="innsight-drill-")), "bookings")


def test_views_of_others_are_never_replaced(spark):
    empty = TableStore(spark, tempfile.mkdtemp(prefix="innsight-views-"))
    spark.sql("CREATE DATABASE IF NOT EXISTS front_desk")
    spark.sql("CREATE OR REPLACE VIEW front_desk.guests AS SELECT 1 AS theirs")
    with pytest.raises(ValueError, match="front_desk.guests"):
        query_tables(empty, empty, "SELECT 1", schemas=("front_desk", "front_desk_history"))
    assert spark.table("front_desk.guests").columns == ["theirs"]
    for _ in range(2):
        assert query_tables(empty, empty, "SELECT count(*) FROM mine.guests", schemas=("mine", "mine_history")).first()[0] == 0
