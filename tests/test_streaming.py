"""Streaming loads and running reports equal their batch versions whatever
the batch sizes, and a restart on the same checkpoint changes nothing."""

import os
import shutil
import tempfile
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from innsight import jobs
from innsight.plans.operational import load_operational, read_operational
from tests.extracts import base_tables, booking, payment, write_extracts

SPLIT = ("bookings", "payments", "guest_updates")


@pytest.fixture(scope="module")
def split_extracts(data_root):
    """The sf0.001 extracts with the streamed tables cut into three files each."""
    source = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="innsight-split-")
    for name in os.listdir(source):
        table = name[: -len(".parquet")]
        if table in SPLIT:
            rows = pq.read_table(os.path.join(source, name))
            os.makedirs(os.path.join(folder, name))
            cuts = [0, rows.num_rows // 5, rows.num_rows // 2, rows.num_rows]
            for i in range(3):
                file = os.path.join(folder, name, f"f{i}.parquet")
                pq.write_table(rows.slice(cuts[i], cuts[i + 1] - cuts[i]), file)
                os.utime(file, (1_700_000_000 + i,) * 2)
        elif name.endswith(".parquet"):
            shutil.copy(os.path.join(source, name), os.path.join(folder, name))
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "streamed,batch",
    [
        ("stream_load_bookings", None),
        ("stream_load_payments", None),
        ("stream_monthly_hotel_revenue", "monthly_hotel_revenue"),
        ("stream_payment_trends", "payment_trends"),
        ("stream_guest_upserts", "upsert_guest_updates"),
    ],
)
def test_stream_equals_batch(spark, split_extracts, streamed, batch):
    got = getattr(jobs, f"{streamed}_job")(spark, split_extracts)
    if batch is None:
        table = streamed.split("_")[-1]
        expected = jobs._op(spark, split_extracts, table)[0]
    else:
        expected = getattr(jobs, f"{batch}_job")(spark, split_extracts)
    assert _rows(got) == _rows(expected.select(*got.columns))


def test_a_rejected_first_row_decides_across_batches(spark, tmp_path):
    """A code's first valid row is rejected for its reference; a later file brings
    a good row with the same code. Neither load keeps it."""
    tables = base_tables()
    stay = (date(2024, 5, 1), date(2024, 5, 3))
    tables["bookings"] = [
        booking("B1", "G1", 1, *stay, "100.00", status="completed"),
        booking("B2", "G2", 2, *stay, "80.00"),
        booking("B1", "G1", 1, *stay, "100.00"),
    ]
    tables["payments"] = [payment("P1", "B1", "10.00"), payment("P2", "B2", "20.00"), payment("P1", "B2", "30.00")]
    whole = write_extracts(spark, str(tmp_path / "whole"), tables)
    for table in ("bookings", "payments"):
        rows = pq.read_table(f"{whole}/{table}.parquet")
        shutil.move(f"{whole}/{table}.parquet", tmp_path / f"one-{table}")
        os.makedirs(f"{whole}/{table}.parquet")
        for i in range(3):
            pq.write_table(rows.slice(i, 1), f"{whole}/{table}.parquet/f{i}.parquet")
            os.utime(f"{whole}/{table}.parquet/f{i}.parquet", (1_700_000_000 + i,) * 2)
    assert [r[0] for r in _rows(jobs.stream_load_bookings_job(spark, whole))] == ["B2"]
    assert [r[0] for r in _rows(jobs.stream_load_payments_job(spark, whole))] == ["P2"]
    assert _rows(jobs.stream_load_bookings_job(spark, whole)) == _rows(jobs._op(spark, whole, "bookings")[0])


@pytest.fixture(scope="module")
def disordered_extracts(spark, tmp_path_factory):
    """Files written in another order than that of their names. Codes are sent again
    with other values, so the order decides what is stored."""
    tables = base_tables()
    stay = (date(2024, 5, 1), date(2024, 5, 3))
    tables["bookings"] = [
        booking("B1", "G1", 1, *stay, "100.00"),
        booking("B2", "G2", 2, *stay, "80.00"),
        booking("B1", "G1", 1, *stay, "70.00"),
    ]
    tables["payments"] = [
        payment("P1", "B1", "10.00"),
        payment("P2", "B2", "20.00"),
        payment("P1", "B2", "30.00"),
        payment("P3", "B1", "5.00", when=datetime(2024, 6, 20)),
    ]
    ann = tables["guests"][0]
    tables["guest_updates"] = [(*ann[:7], points, ann[8]) for points in (700, 800, 900)]
    folder = write_extracts(spark, str(tmp_path_factory.mktemp("disordered")), tables)
    for table in SPLIT:
        rows = pq.read_table(f"{folder}/{table}.parquet")
        shutil.move(f"{folder}/{table}.parquet", tmp_path_factory.mktemp("whole"))
        os.makedirs(f"{folder}/{table}.parquet")
        for i in range(rows.num_rows):
            file = f"{folder}/{table}.parquet/f{i}.parquet"
            pq.write_table(rows.slice(i, 1), file)
            os.utime(file, (1_700_000_000 - 864_000 * i,) * 2)
    return folder


@pytest.mark.parametrize(
    "streamed,columns,expected",
    [
        ("stream_daily_net_revenue_watermarked", "hotel_code, day, payments", [("H1", date(2024, 6, 1), 2)]),
        ("stream_fact_payments", "payment_code, int(net_amount)", [("P1", 10), ("P2", 20), ("P3", 5)]),
        ("stream_load_bookings", "booking_code, int(total_price)", [("B1", 100), ("B2", 80)]),
        ("stream_load_payments", "payment_code, int(amount)", [("P1", 10), ("P2", 20), ("P3", 5)]),
        ("stream_monthly_hotel_revenue", "total_bookings, int(gross_revenue)", [(2, 180)]),
        ("stream_payment_trends", "transaction_count, int(net_revenue)", [(3, 35)]),
        ("stream_guest_upserts", "guest_code, loyalty_points", [("G1", 900), ("G2", 4999), ("G3", 0)]),
    ],
)
def test_files_written_in_any_order(spark, disordered_extracts, streamed, columns, expected):
    got = getattr(jobs, f"{streamed}_job")(spark, disordered_extracts)
    assert _rows(got.selectExpr(*columns.split(", "))) == expected
