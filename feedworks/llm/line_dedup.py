"""Removal of boilerplate lines by their frequency within a site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.storage import saved


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _bare(line: Column) -> Column:
    """A line without the white space around it."""
    return F.trim(line, F.lit(" \t\r\f\v"))


def _keys(text: Column) -> Column:
    """Hashes of the distinct lines that are not blank, without the white space around them."""
    return F.array_distinct(F.transform(F.filter(_lines(text), lambda line: _bare(line) != ""), lambda line: F.xxhash64(_bare(line))))


def boilerplate_lines(docs: DataFrame, text: str, site: str, ratio: float, min_pages: int) -> DataFrame:
    """One row per site (named site) with lines, the hashes of its boilerplate lines.

    A line is boilerplate if it is on min_pages pages of the site or more (on all pages of a smaller site, two at
    least), and on more than ratio of them. Copies of a page count as one page, so a page that is published many times does not turn its
    own text into boilerplate: pages with the same set of lines are copies of each other.
    """
    pages = docs.select(F.col(site).alias("site"), _keys(F.col(text)).alias("lines")).where("site is not null and size(lines) > 0")
    pages = pages.select("site", "lines", F.xxhash64(F.array_sort("lines")).alias("page"))
    totals = pages.groupBy("site", "page").count().groupBy("site").agg(F.count("*").alias("total"))
    found = (
        pages.select("site", "page", F.explode("lines").alias("line"))
        .distinct()
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .where("pages >= 2")
    )
    # A site has at most (lines on an average page / ratio) such lines, so each group below is small.
    return (
        found.join(totals, "site")
        .where((F.col("pages") > ratio * F.col("total")) & (F.col("pages") >= F.least(F.lit(min_pages), F.col("total"))))
        .groupBy("site")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", ratio: float = 0.05, min_pages: int = 5) -> DataFrame:
    """docs with the boilerplate lines of each site taken out of text; all columns and rows stay.

    Rows without a site, missing texts and blank lines are left as they are. A text that
    was nothing but boilerplate becomes empty.
    """
    found = saved(boilerplate_lines(docs, text, site, ratio, min_pages), "boilerplate")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(site).alias("site"))
    kept = F.filter(_lines(F.col(f"row.`{text}`")), lambda line: ~F.array_contains("lines", F.xxhash64(_bare(line))))
    cleaned = F.when(F.col("lines").isNull(), F.col(f"row.`{text}`")).otherwise(F.array_join(kept, "\n"))
    joined = rows.join(found, "site", "left").select("row", cleaned.alias("cleaned"))
    return joined.select(*((F.col("cleaned") if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
