import gzip

from pyspark.sql import functions as F

from innsight.llm.warc import archive_pages, audit_replicas, read_warc, split_records


def test_archive_files_read_back_as_records(spark, tmp_path):
    pages = [(2, "http://a/x y", "<p>é\r\n\r\nWARC/1.0</p>"), (1, None, None), (3, "http://b", ""), (3, "http://b", ""), (None, "u", "z" * 300_000)]
    frame = spark.createDataFrame([(*p, "k") for p in pages], "page_id int, url string, html string, record string")
    rows = archive_pages(frame, file_bytes=1000).orderBy("file", "offset").collect()
    files = {}
    for r in rows:
        assert r["offset"] == len(files.get(r["file"], b""))
        files[r["file"]] = files.get(r["file"], b"") + bytes(r["record"])
    assert len(rows) == 5 and len(files) > 1
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
        members = b"".join(gzip.compress(record) for _, record in split_records(content))
        assert [r for _, r in split_records(members)] == [r for _, r in split_records(content)]
    back = read_warc(spark, str(tmp_path)).orderBy("file", "offset").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in rows]
    assert archive_pages(frame.limit(0)).count() == 0
    assert list(split_records(b"no record at all")) == [(0, b"no record at all")]


def test_audit_finds_exactly_the_damage(spark):
    rows = [(f"f{i % 3}", i * 700, f"record {i}".encode()) for i in range(900)]
    rows += [("odd", None, b"x"), (None, 5, None), ("twice", 1, b"a"), ("twice", 1, b"a"), ("f0", 1 << 17, b"far")]
    second = [r for i, r in enumerate(rows) if i != 100 and r != ("twice", 1, b"a")]  # damage made up for the test
    second += [("twice", 1, b"a"), ("new", 0, b"n")]
    second[200] = (*second[200][:2], b"changed")
    second[899] = ("odd", None, b"y")
    frames = [spark.createDataFrame(r, "file string, offset bigint, record binary") for r in (rows, second)]
    want = {("f1", 70_000, "missing"), (*rows[201][:2], "changed"), ("odd", -1, "changed"), ("twice", 1, "changed"), ("new", 0, "extra")}
    assert {tuple(r) for r in audit_replicas(*frames, range_bytes=5000, fan_out=4).collect()} == want
    assert audit_replicas(frames[0], frames[0].withColumn("digest", F.lit(1))).count() == 0
    assert audit_replicas(frames[0].limit(0), frames[1].limit(0)).count() == 0
