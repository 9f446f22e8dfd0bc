from collections import Counter, defaultdict

from pyspark.sql import functions as F

from innsight.llm.lines import drop_boilerplate_lines, page_text


def plain(rows, ratio):
    pages, lines = defaultdict(set), defaultdict(Counter)
    for _, host, text in rows:
        if text is not None:
            pages[host].add(tuple(dict.fromkeys(x.strip(" ") for x in text.split("\n") if x.strip(" "))))
    for host, found in pages.items():
        lines[host].update(x for page in found for x in page)
    out = []
    for i, host, text in rows:
        if host and text is not None:
            total = len(pages[host])
            allowed = max(1, ratio * total, min(total / 2, 2 + ratio * total / 2))
            often = {x for x, n in lines[host].items() if n > allowed}
            text = "\n".join(x for x in text.split("\n") if x.strip(" ") not in often)
        out.append((i, host, text))
    return sorted(out, key=str)


def test_lines_go_by_their_share_of_the_site(spark):
    rows = [(i, "a", f"menu \nstory {i} goes on for a while\n\nfooter" + "\nrare" * (i % 7 == 0)) for i in range(40)]
    rows += [(i, "b", f"menu\nother tale number {i}") if i < 43 else (i, "b", f"another tale {i}") for i in range(40, 90)]
    rows += [(90 + i, "a", "menu\nfooter") for i in range(3)]
    rows += [(100, None, "menu\nx"), (101, "a", None), (102, "a", ""), (103, "a", "menu\nmenu\nlast words of the page"), (103, "a", " menu\nq"),
             (104, "a", "long " * 60_000 + "\nfooter")]
    frame = spark.createDataFrame(rows, "page_id bigint, _line string, text string")
    got = drop_boilerplate_lines(frame, F.col("_line"), "text", 0.3)
    assert got.columns == frame.columns
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows, 0.3)
    assert drop_boilerplate_lines(frame.limit(0), F.col("_line")).count() == 0


def test_short_pages_lose_their_boilerplate_and_copies_keep_their_content(spark):
    rows = [(i, "a", f"menu\nfooter of the site\nstory {i}") for i in range(20)]
    rows += [(20, "a", "menu\nfooter of the site\nhi"), (21, "a", "menu\nfooter of the site")]
    rows += [(i, "a", "one text\nthat was\nstored often ") for i in range(30, 60)]
    frame = spark.createDataFrame(rows, "page_id bigint, host string, text string")
    got = {r["page_id"]: r["text"] for r in drop_boilerplate_lines(frame, F.col("host")).collect()}
    assert got == {i: f"story {i}" for i in range(20)} | {20: "hi", 21: ""} | {i: "one text\nthat was\nstored often " for i in range(30, 60)}


def test_small_sites_lose_their_footer(spark):
    rows = [(n, f"{n} pages", f"part {i} of {n}\nfooter" + "\nshared by two" * (i < 2)) for n in (1, 2, 3, 4, 6, 30) for i in range(n)]
    rows += [(40, "40 pages", f"part {i} of 40" + "\non three" * (i < 3) + "\non four" * (i < 4)) for i in range(40)]
    frame = spark.createDataFrame(rows, "n bigint, host string, text string")
    left = {(r["n"], line) for r in drop_boilerplate_lines(frame, F.col("host")).collect() for line in r["text"].split("\n")}
    kept = {(n, line) for n, line in left if not line.startswith("part")}
    assert kept == {(1, "footer"), (1, "shared by two"), (4, "shared by two"), (6, "shared by two"), (30, "shared by two"), (40, "on three")}
    assert len(left - kept) == 1 + 2 + 3 + 4 + 6 + 30 + 40


def test_page_text_reads_what_is_shown(spark):
    html = '<html><style>p{}</style><script>var t="</p>";</script><!-- <b>ad</b> --><h1>Title</h1>\n<p> one<br>two</p></html>'
    frame = spark.createDataFrame([(html,), (None,), ("",)], "html string")
    assert [r[0] for r in frame.select(page_text("html")).collect()] == ["Title\none\ntwo", None, ""]
