"""Removal of a site's boilerplate lines.

A line is boilerplate on its site when it stands on a large share of the
site's pages: the pages that contain it, divided by all pages of the host, where
copies of a page count once. The same line can be boilerplate on one site and
content on another.

Counting needs one narrow row per page and distinct line, combined before the
shuffle, so one very large site or very common line stays cheap. The lines
above a ratio ``r`` number at most the site's average lines per page over
``r``, so each host's list is short and travels to the pages by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.sizes import broadcast_if_small
from innsight.session import materialize

# Tags, and the parts of a page whose text no reader sees.
_MARKUP = r"(?is)<(?:(script|style)\b.*?</\1\s*>|!--.*?-->|[^<>]*>)"


def page_text(html: str) -> Column:
    """Text of a web page: one line per stretch between tags, blank ones left out."""
    lines = F.split(F.regexp_replace(F.col(html), _MARKUP, "\n"), "\n")
    return F.array_join(F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != ""), "\n")


def _line_keys(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def _allowed(total: Column, max_ratio: float) -> Column:
    """Pages of a host of ``total`` pages on which a line may stand and still be content.

    On a small host the ratio alone is reached by chance, or by two versions of
    one article. Boilerplate there is what stands on more than two pages plus half
    the ratio's share, or on more than half of the pages, but never on one only."""
    share = F.lit(max_ratio) * total
    return F.greatest(F.lit(1.0), share, F.least(total / 2, 2 + share / 2))


def boilerplate_lines(pages: DataFrame, host: Column, text_col: str, max_ratio: float) -> DataFrame:
    """``(_host, _frequent)``: per host the hashes of the lines that stand on more
    of its pages than ``_allowed``. Pages with the same lines count once."""
    lines = F.array_distinct(F.array_compact(_line_keys(F.split(text_col, "\n"))))
    keyed = pages.select(host.alias("_host"), lines.alias("_lines")).filter("_host IS NOT NULL").distinct()
    # One null beside each page's lines counts the pages in the same pass.
    line = F.explode(F.concat("_lines", F.array(F.lit(None).cast("bigint")))).alias("_line")
    counts = keyed.select("_host", line).groupBy("_host", "_line").agg(F.count("*").alias("_pages"))
    counts = materialize(counts.filter(F.col("_line").isNull() | (F.col("_pages") > 1)))
    totals = counts.filter("_line IS NULL").select("_host", F.col("_pages").alias("_total"))
    above = counts.filter("_line IS NOT NULL").join(totals, "_host").filter(F.col("_pages") > _allowed(F.col("_total"), max_ratio))
    return materialize(above.groupBy("_host").agg(F.collect_list("_line").alias("_frequent")))


def drop_boilerplate_lines(pages: DataFrame, host: Column, text_col: str = "text", max_ratio: float = 0.05) -> DataFrame:
    """``pages`` with the boilerplate lines taken out of ``text_col``; all other
    columns, rows and the order of lines stay. Boilerplate is what stands on more
    than ``max_ratio`` of a host's pages; hosts with few pages need a higher share.

    Lines compare without surrounding blanks and count once per page. Copies of a
    page count as one page, so their content is not taken for boilerplate. Blank
    lines never go. A page of nothing but boilerplate is left without text. Pages
    without a host and null texts stay as they are."""
    frequent = boilerplate_lines(pages, host, text_col, max_ratio)
    lines = F.split(F.col(f"_page.{text_col}"), "\n")
    rows = pages.select(host.alias("_host"), F.struct("*").alias("_page"))
    joined = rows.join(broadcast_if_small(frequent, F.size("_frequent")), "_host", "left")
    present = F.array_intersect(_line_keys(lines), F.coalesce("_frequent", F.array().cast("array<bigint>")))
    marked = joined.select("_page", present.alias("_present"))
    kept = F.array_join(
        F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains("_present", F.xxhash64(F.trim(line)))), "\n"
    )
    result = F.when(F.size("_present") > 0, kept).otherwise(F.col(f"_page.{text_col}"))
    return marked.select(*[result.alias(c) if c == text_col else F.col(f"_page.`{c}`") for c in pages.columns])
