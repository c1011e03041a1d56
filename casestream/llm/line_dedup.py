"""Site furniture: lines that too large a share of a site's pages repeat are dropped.

Near copies of a page repeat its content, not furniture. A line therefore counts once for each group
of near copies. Groups are only looked for among pages that would lose a good part of their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.llm.near_duplicates import group_near_duplicates
from casestream.llm.tables import read_table, staged

#: A line on more than this share of a site's pages is boilerplate, if it is on MIN_PAGES pages at least:
#: on a site of a few pages every line exceeds the share, and only a second page shows a repeat.
MAX_RATIO, MIN_PAGES = 0.1, 2
#: Pages that would lose more than this share of their characters may be near copies, which share NEAR_COPY
#: percent of their five-word phrases.
MAX_LOSS, NEAR_COPY = 0.2, 80


def _lines(text_col: str):
    return F.split(F.col(text_col), "\n", -1)


def _line_key(line):
    return F.xxhash64(F.trim(line))


def repeated_lines(docs: DataFrame, site_col: str, text_col: str) -> DataFrame:
    """Lines on two pages of a site or more: ``_site``, ``_key``, ``_on`` pages of the site's ``_pages``.

    Lines are counted once a page and, before any shuffle, once a task.
    """
    pages = docs.select(F.col(site_col).alias("_site"), F.array_distinct(F.transform(_lines(text_col), _line_key)).alias("_keys"))
    totals = docs.groupBy(F.col(site_col).alias("_site")).agg(F.count("*").alias("_pages"))
    counts = pages.select("_site", F.explode("_keys").alias("_key")).groupBy("_site", "_key").agg(F.count("*").alias("_on"))
    same_site = F.col("c._site").eqNullSafe(F.col("t._site"))
    return counts.where("_on > 1").alias("c").join(totals.alias("t"), same_site).select("c._site", "_key", "_on", "_pages")


def _listed(lines: DataFrame) -> DataFrame:
    """One row for each site: ``_site`` and ``_furniture``, its lines' hashes."""
    return lines.groupBy("_site").agg(F.collect_list("_key").alias("_furniture"))


def _with_furniture(docs: DataFrame, lists: DataFrame, site_col: str) -> DataFrame:
    return docs.join(lists, F.col(site_col).eqNullSafe(F.col("_site")), "left")


def surplus_copies(docs: DataFrame, lists: DataFrame, site_col: str, text_col: str) -> DataFrame:
    """How often near copies repeat a line of ``lists``, beyond once for each group: ``_site``, ``_key``, ``_surplus``.

    The row of a null ``_key`` counts the site's surplus pages.
    """
    lines = F.filter(_lines(text_col), lambda line: F.array_contains("_furniture", _line_key(line)))
    lost = F.char_length(F.array_join(lines, "")) > MAX_LOSS * F.char_length(text_col)
    listed = _with_furniture(docs.select(F.col(site_col), F.col(text_col)), lists, site_col)
    pages = listed.where(F.col("_furniture").isNotNull() & lost).select(
        F.monotonically_increasing_id().alias("_row"), "_site", F.col(text_col).alias("_text"),
        F.array_distinct(F.transform(lines, _line_key)).alias("_keys"))
    pages = staged(pages, "copied_pages")
    groups = group_near_duplicates(pages, NEAR_COPY, "_row", "_text").select("_row", "component_id")
    each = pages.join(groups, "_row").select("_site", "component_id", F.explode(F.array_append("_keys", F.lit(None))).alias("_key"))
    shared = each.groupBy("_site", "_key", "component_id").agg((F.count("*") - 1).alias("_more")).where("_more > 0")
    return shared.groupBy("_site", "_key").agg(F.sum("_more").alias("_surplus"))


def boilerplate_lines(
    docs: DataFrame, site_col: str, text_col: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """One row for each site that has boilerplate: ``_site`` and ``_furniture``, its lines' hashes.

    A site's list is short whatever the site's size: the lines above a ratio r number at most the
    mean lines of a page divided by r.
    """
    over = (F.col("_on") >= min_pages) & (F.col("_on") > max_ratio * F.col("_pages"))
    lines = staged(repeated_lines(docs, site_col, text_col), "repeated_lines")
    surplus = staged(surplus_copies(docs, staged(_listed(lines.where(over)), "candidates"), site_col, text_col), "surplus")
    # fewer pages lower the bar for every line, so all repeated lines are judged again
    same_site = F.col("l._site").eqNullSafe(F.col("s._site"))
    lines = lines.alias("l").join(surplus.where("_key is not null").alias("s"), same_site & (F.col("l._key") == F.col("s._key")), "left")
    lines = lines.select("l._site", "l._key", (F.col("_on") - F.coalesce("_surplus", F.lit(0))).alias("_on"), "_pages")
    lines = lines.alias("l").join(surplus.where("_key is null").alias("s"), same_site, "left")
    lines = lines.select("l._site", "l._key", "_on", (F.col("_pages") - F.coalesce("_surplus", F.lit(0))).alias("_pages"))
    return _listed(lines.where(over))


def drop_boilerplate(
    docs: DataFrame, site_col: str = "source", text_col: str = "text",
    max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES,
) -> DataFrame:
    """The documents with their site's boilerplate lines taken out of the text.

    Every row and column stays; blank lines always stay, and lines are compared without outer
    blanks. A page made of nothing but such lines is a copied page, not content with furniture
    around it, and keeps its text. Null texts stay null; rows without a site form one site.
    """
    found = staged(boilerplate_lines(docs, site_col, text_col, max_ratio, min_pages), "boilerplate")
    listed = _with_furniture(docs, found, site_col)

    def stays(line):
        return (F.trim(line) == "") | ~F.array_contains("_furniture", _line_key(line))

    left = F.filter(_lines(text_col), stays)
    has_content = F.exists(left, lambda line: F.trim(line) != "")
    cleaned = F.when(F.col("_furniture").isNotNull() & has_content, F.array_join(left, "\n")).otherwise(F.col(text_col))
    return listed.withColumn(text_col, cleaned).select(*[F.col(f"`{c}`") for c in docs.columns])


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that more than a tenth of their source's pages repeat."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = drop_boilerplate(docs.withColumn("_before", F.col("text")))
    lines = F.coalesce(F.size(F.split("_before", "\n", -1)), F.lit(0))
    left = F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0))
    return cleaned.select("doc_id", "source", lines.alias("n_lines"), (lines - left).alias("n_dropped"), "text")
