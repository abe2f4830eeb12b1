"""Boilerplate lines by site: a line that stands on a large share of a site's pages
(menus, footers, banners) is dropped from all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.layout import checkpoint_result

# Most (site, line) digests sent whole to every task; more are joined by a shuffle.
SMALL_SITES = 200_000
BLOCK_TAGS = "p|div|li|ul|ol|tr|td|th|h[1-6]|br|hr|title|nav|article|section|header|footer|table|body|head"


def host_of(url: Column) -> Column:
    """Host name of a URL in lower case; null if there is none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def html_lines(html: Column) -> Column:
    """Visible text of a page, a line for each block element."""
    bare = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", " ")
    blocks = F.regexp_replace(bare, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*>", "\n")
    return F.regexp_replace(blocks, r"<[^>]*>", "")


def drop_site_lines(pages: DataFrame, id_col: str, host: Column, text: Column,
                    max_share: float = 0.3) -> DataFrame:
    """Each page's id, host, ``n_lines`` (not blank), ``n_dropped`` and its remaining
    ``text``, lines trimmed and in order.

    A line is dropped if more than ``max_share`` of its site's pages, and at least two of
    them, hold it; a line counts once for a page. Lines are compared by 128-bit digest. A site has at most (mean distinct lines of a page) /
    ``max_share`` such lines, however many pages it has, so they are gathered into one
    array for each site; pages themselves are never grouped.

    A page without host keeps all its lines; a null text has none. Rows with equal ids
    are pages of their own."""
    trimmed = F.transform(F.split(F.coalesce(text, F.lit("")), r"[\r\n]+"), lambda line: F.trim(line))
    rows = pages.select(F.col(id_col).alias("__id"), host.alias("host"), F.filter(trimmed, lambda line: line.rlike(r"(?U)\S")).alias("__lines"))
    digests = F.transform("__lines", lambda line: F.unhex(F.md5(line)))
    sited = rows.where("host is not null")
    totals = sited.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    held = sited.select("host", F.explode(F.array_distinct(digests)).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    common = held.join(totals, "host").where(F.col("n") > max_share * F.col("pages"))
    by_site = checkpoint_result(common.groupBy("host").agg(F.collect_list("line").alias("__common")))
    small = by_site.agg(F.coalesce(F.sum(F.size("__common")), F.lit(0))).first()[0] <= SMALL_SITES
    joined = rows.join(F.broadcast(by_site) if small else by_site, "host", "left")
    keep = F.when(F.col("__common").isNull(), F.col("__lines")).otherwise(
        F.filter("__lines", lambda line: ~F.array_contains("__common", F.unhex(F.md5(line)))))
    kept = joined.select("__id", "host", F.size("__lines").alias("n_lines"), keep.alias("__keep"))
    return kept.select(F.col("__id").alias(id_col), "host", "n_lines", (F.col("n_lines") - F.size("__keep")).alias("n_dropped"),
                       F.array_join("__keep", "\n").alias("text"))
