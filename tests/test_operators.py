"""The custom operators against brute-force versions on small hand-made rows,
including odd rows: NULLs, ties, repeated keys, zero-length stays."""

import random
import tempfile
from dataclasses import replace
from datetime import date, timedelta

import pytest

from pyspark.sql import functions as F

from innsight.operators import positions, validation
from innsight.operators.components import connected_components
from innsight.operators.dedupe import first_per_key, insert_if_absent, last_per_key
from innsight.operators.intervals import coverage_by_night, overlapping_pairs
from innsight.operators.keys import assign_surrogate_keys, with_row_index
from innsight.operators.ranking import rank_desc, running_max_before
from innsight.operators.sketches import frequent_items
from innsight.operators.validation import judge_candidates, missing_references, with_reference_rules
from innsight.sources.raw import order_column
from innsight.sources.store import TableStore
from innsight.specs import OPERATIONAL


def _ordered(spark, rows, schema):
    """Rows with an explicit arrival order column shaped like a raw read's."""
    data = [(*r, ("f.parquet", i)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema + ", _order struct<file_name:string,row_index:long>")


def test_first_and_last_per_key_follow_arrival_order(spark):
    df = _ordered(spark, [("a", 1), ("b", 2), ("a", 3), ("a", None), ("b", 5)], "k string, v int")
    first = {r.k: r.v for r in first_per_key(df, ["k"]).collect()}
    last = {r.k: r.v for r in last_per_key(df, ["k"]).collect()}
    assert first == {"a": 1, "b": 2}
    assert last == {"a": None, "b": 5}


def test_insert_if_absent_keeps_stored_rows_and_first_new_row(spark):
    stored = spark.createDataFrame([("a", 10)], "k string, v int")
    batch = _ordered(spark, [("a", 99), ("n", 1), ("n", 2)], "k string, v int")
    new = insert_if_absent(batch, stored, ["k"]).select("k", "v").collect()
    assert [tuple(r) for r in new] == [("n", 1)]


def test_row_index_is_consecutive_in_key_order_and_stable(spark):
    keys = [f"k{random.Random(7).randint(0, 10**6):07d}-{i}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    first = {r.k: r.idx for r in with_row_index(df, ["k"], "idx", 11).collect()}
    again = {r.k: r.idx for r in with_row_index(df.repartition(3), ["k"], "idx", 11).collect()}
    assert first == again
    assert [first[k] for k in sorted(keys)] == list(range(11, 511))


def test_surrogate_keys_start_above_existing(spark):
    existing = spark.createDataFrame([("x", 5), ("y", 40)], "code string, key long")
    new = spark.createDataFrame([("b",), ("a",)], "code string")
    got = {r.code: r.key for r in assign_surrogate_keys(new, ["code"], "key", existing).collect()}
    assert got == {"a": 41, "b": 42}


def test_rank_desc_matches_sql_rank_with_ties_and_nulls(spark):
    values = [5, 3, 5, None, 1, 3, None, 9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.rnk for r in rank_desc(df, "v", "rnk").collect()}
    non_null = [v for v in values if v is not None]
    for i, v in enumerate(values):
        expected = len(non_null) + 1 if v is None else 1 + sum(1 for w in non_null if w > v)
        assert got[i] == expected


def test_running_max_before_matches_a_scan(spark):
    rnd = random.Random(3)
    values = [rnd.choice([None, *range(50)]) for _ in range(300)]
    df = _ordered(spark, [(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.m for r in running_max_before(df, "v", "m", block_rows=16).collect()}
    best = None
    for i, v in enumerate(values):
        assert got[i] == best
        if v is not None:
            best = v if best is None else max(best, v)


def _stays(n, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        start = date(2024, 1, 1) + timedelta(days=rnd.randint(0, 120))
        out.append((f"b{i:03d}", rnd.randint(1, 4), start, start + timedelta(days=rnd.randint(0, 40))))
    return out


def test_overlapping_pairs_match_all_pairs(spark):
    rows = _stays(150, 1)
    df = spark.createDataFrame(rows, "code string, room int, ci date, co date")
    got = {
        (r.code_a, r.code_b): r.overlap_nights
        for r in overlapping_pairs(df, "room", "code", "ci", "co", bucket_days=7).collect()
    }
    expected = {}
    for a in rows:
        for b in rows:
            shared_nights = (min(a[3], b[3]) - max(a[2], b[2])).days
            if a[1] == b[1] and a[0] < b[0] and shared_nights >= 1:
                expected[(a[0], b[0])] = shared_nights
    assert got == expected


def test_coverage_by_night_matches_exploded_nights(spark):
    rows = [(code, f"h{room % 2}", room, ci, co) for code, room, ci, co in _stays(120, 2)]
    df = spark.createDataFrame(rows, "code string, hotel string, room int, ci date, co date")
    covered = coverage_by_night(df, "hotel", "room", "ci", "co").collect()
    got = {(r.hotel, r.night): (r.units_covered, r.stays) for r in covered}
    rooms, stays = {}, {}
    for _, hotel, room, ci, co in rows:
        d = ci
        while d < co:
            rooms.setdefault((hotel, d), set()).add(room)
            stays[(hotel, d)] = stays.get((hotel, d), 0) + 1
            d += timedelta(days=1)
    assert got == {k: (len(rooms[k]), stays[k]) for k in stays}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(f"g{rnd.randint(0, 60):02d}", f"i{rnd.randint(0, 45):02d}") for _ in range(70)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, i in edges:
        a, b = find(g), find(i)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for g, _ in edges:
        members.setdefault(find(g), set()).add(g)
    expected = {g: min(ms) for ms in members.values() for g in ms}
    got = connected_components(spark.createDataFrame(edges, "node string, ident string"), "node", "ident")
    assert {r.node: r.component for r in got.collect()} == expected


def test_frequent_items_bounds(spark):
    rnd = random.Random(9)
    values = ["hot"] * 300 + ["warm"] * 40 + [f"c{rnd.randint(0, 2000)}" for _ in range(2660)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "g string").repartition(6)
    n = len(values)
    got = {r.g: r.est_count for r in frequent_items(df, "g", support=0.01, error=0.001).collect()}
    exact = {v: values.count(v) for v in set(values)}
    for v, c in exact.items():
        if c > 0.01 * n:
            assert v in got
        if c < 0.005 * n:
            assert v not in got
    for v, est in got.items():
        assert abs(est - exact[v]) <= 0.001 * n


@pytest.mark.parametrize("bucket_days", [1, 31])
def test_overlap_ignores_touching_and_empty_stays(spark, bucket_days):
    rows = [
        ("a", 1, date(2024, 6, 1), date(2024, 6, 5)),
        ("b", 1, date(2024, 6, 5), date(2024, 6, 9)),  # starts on a's check-out: no overlap
        ("c", 1, date(2024, 6, 3), date(2024, 6, 3)),  # zero nights
        ("d", 1, date(2024, 6, 4), date(2024, 6, 6)),
    ]
    df = spark.createDataFrame(rows, "code string, room int, ci date, co date")
    got = sorted(tuple(r) for r in overlapping_pairs(df, "room", "code", "ci", "co", bucket_days).collect())
    assert got == [(1, "a", "d", 1), (1, "b", "d", 1)]


def test_row_index_handles_empty_input(spark):
    empty = spark.createDataFrame([], "k string")
    assert with_row_index(empty, ["k"], "idx").count() == 0



def test_defaults_fill_only_omitted_columns(spark):
    from innsight.operators.validation import apply_defaults
    from innsight.specs import OPERATIONAL

    spec = OPERATIONAL["hotels"]
    carried = spark.createDataFrame([("H1", None)], "hotel_code string, check_in_time string")
    rows = apply_defaults(carried, spec).select("hotel_code", "check_in_time", "check_out_time").collect()
    assert [tuple(r) for r in rows] == [("H1", None, "12:00:00")]
    rooms = apply_defaults(spark.createDataFrame([(1,)], "room_id long"), OPERATIONAL["rooms"]).first()
    assert rooms.is_active is True and rooms.floor is None


def test_a_long_chain_of_links_is_one_component(spark):
    links = [(f"g{i:03d}", f"i{i + side:03d}") for i in range(300) for side in (0, 1)]
    got = connected_components(spark.createDataFrame(links, "node string, ident string"), "node", "ident").collect()
    assert len(got) == 300 and {r["component"] for r in got} == {"g000"}


def test_parts_are_read_past_a_million(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for number in (999_999, 1_000_000):
        spark.range(number, number + 1).write.parquet(f"{tmp_path}/t/part-{number:06d}-delta")
    store.append("t", spark.range(1))
    assert sorted(r[0] for r in store.read("t").collect()) == [0, 999_999, 1_000_000]


@pytest.fixture
def splitting(spark):
    """Settings under which Spark splits joins of small tables too."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_spark_can_split_an_email_that_many_guests_share(spark, splitting):
    rows = spark.range(300_000).repartition(8)
    email = F.when(F.col("id") % 3 == 0, "desk@example.test").otherwise(F.concat(F.col("id").cast("string"), F.lit("@example.test")))
    order = F.struct(F.lit("f").alias("file_name"), F.col("id").alias("row_index")).alias("_order")
    guests = rows.select(F.col("id").cast("string").alias("guest_code"), email.alias("email"), order)
    judged = judge_candidates(guests, replace(OPERATIONAL["guests"], references=()), None, {})
    assert len([r for r in judged.collect() if r["_rules"]]) == 99_999
    assert "skew=true" in judged._jdf.queryExecution().executedPlan().toString()


def test_spark_can_split_a_parent_that_many_rows_name(spark, splitting):
    """A third of the rows name one parent: the reference check's join is split."""
    rows = spark.range(300_000).repartition(8)
    hot = F.when(F.col("id") % 3 == 0, "G0").otherwise(F.concat(F.lit("G"), (F.col("id") % 5000).cast("string")))
    bookings = rows.select(F.col("id").cast("string").alias("booking_code"), hot.alias("guest_code"))
    guests = spark.range(4000).select(F.concat(F.lit("G"), F.col("id").cast("string")).alias("guest_code"))
    spec = replace(OPERATIONAL["bookings"], references=[r for r in OPERATIONAL["bookings"].references if r.parent == "guests"])
    missing = missing_references(bookings, spec, {"guests": guests})
    assert len(missing.collect()) == sum(i % 3 != 0 and i % 5000 >= 4000 for i in range(300_000))
    assert "skew=true" in missing._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("most_sent", [1_000_000, 0])
def test_references_are_judged_without_moving_the_rows(spark, monkeypatch, most_sent):
    """Only distinct values meet the parents' keys, so no join needs all rows of one parent together."""
    monkeypatch.setattr(validation, "MOST_SENT", most_sent)
    rows = [("B1", "G1", 1, "PAID"), ("B2", "G9", 1, "PAID"), ("B3", None, 7, "LOST"), ("B4", "G1", None, None), ("B5", "G9", 7, "PAID")]
    bookings = spark.createDataFrame(rows, "booking_code string, guest_code string, room_id long, status_code string")
    parents = {
        "guests": spark.createDataFrame([("G1",), ("7",)], "guest_code string"),
        "rooms": spark.createDataFrame([(1,)], "room_id long"),
        "booking_statuses": spark.createDataFrame([("PAID",)], "status_code string"),
    }
    judged = with_reference_rules(bookings, OPERATIONAL["bookings"], parents)
    assert {r.booking_code: r["_rules"] for r in judged.collect()} == {
        "B1": [],
        "B2": ["foreign_key:guest_code"],
        "B3": ["foreign_key:room_id", "foreign_key:status_code"],
        "B4": [],
        "B5": ["foreign_key:guest_code", "foreign_key:room_id"],
    }
    if most_sent:
        plan = judged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_the_order_of_rows_crosses_the_shuffle_once(spark):
    df = _ordered(spark, [("a", 1), ("b", 2)], "k string, v int")
    plan = first_per_key(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "min_by" not in plan and "partial_min(struct(_order" in plan


def test_rows_are_picked_by_place(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="innsight-places-")
    spark.range(0, 150_000, 1, 2).write.parquet(f"{folder}/t")
    rows = spark.read.parquet(f"{folder}/t").select("id", order_column())
    wanted = rows.filter("id % 7 = 0 OR id IN (1, 32767, 32768, 32769, 74999, 75000, 149999)")
    expected = sorted(r[0] for r in wanted.select("id").collect())
    for most in (positions.SENT_BLOCKS, 1):
        monkeypatch.setattr(positions, "SENT_BLOCKS", most)
        assert sorted(r[0] for r in positions.at_places(rows, wanted.select("_order")).select("id").collect()) == expected
    assert positions.at_places(rows, rows.limit(0).select("_order")).count() == 0
