"""Merging small files keeps every row once, whatever happens meanwhile."""

import os
import tempfile

import pytest

from innsight.plans.operational import load_operational
from innsight.plans.warehouse import build_warehouse, read_warehouse
from innsight.sources.store import TableStore


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _numbers(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id int").coalesce(1)


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="innsight-upkeep-"))


def test_a_merge_counts_once_complete_and_keeps_later_rows(spark):
    store = _store(spark)
    store.append("t", _numbers(spark, 0), tag="old")
    store.replace("t", _numbers(spark, 1, 2), tag="whole")
    store.append("t", _numbers(spark, 3), tag="a")
    store.append("t", _numbers(spark, 3, 4), tag="b")
    before, expected = store.parts("t"), [(1,), (2,), (3,), (3,), (4,)]

    def stop(table, df):
        raise RuntimeError("stopped")

    store.before_write = stop
    with pytest.raises(RuntimeError):
        store.merge("t", store.read("t").coalesce(1), before)
    assert store.parts("t") == before

    def meanwhile(table, df):
        store.before_write = None
        store.append("t", _numbers(spark, 5), tag="c")
        return df

    store.before_write = meanwhile
    reader = store.read("t")
    store.merge("t", store.read("t").coalesce(1), before)
    assert len(store.parts("t")) == 2
    assert _rows(store.read("t")) == [*expected, (5,)]
    assert _rows(reader) == expected  # opened before the merge
    with pytest.raises(ValueError):
        store.merge("t", reader, before)

    # A second merge takes in the first; batches loaded before either stay known.
    store.merge("t", store.read("t").coalesce(1), store.parts("t"))
    assert store.drop_merged("t") == []
    assert _rows(store.read("t")) == [*expected, (5,)] and len(store.parts("t")) == 1
    assert all(store.has_tag("t", tag) for tag in ("old", "whole", "a", "b", "c")) and not store.has_tag("t", "d")
    assert store.append("t", _numbers(spark, 4), tag="b") is None
    store.replace("t", _numbers(spark, 9))
    assert _rows(store.read("t")) == [(9,)]


def test_files_of_others_are_left(spark):
    store = _store(spark)
    for i in range(3):
        store.append("t", _numbers(spark, i))
    other = TableStore(spark, store.root)
    parts = other.parts("t")
    other.merge("t", other.read("t").coalesce(1), parts)
    assert other.drop_merged("t") == parts and all(os.path.isdir(p) for p in parts)
