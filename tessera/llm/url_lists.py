"""URL filtering against lists that change: each capture meets the entries active at its time.

A list is a log of dated entries that put a domain in a category or take it out again. The
entries become validity intervals, and every capture is compared with the intervals that
hold at its fetch time for its host and the domains above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PERIOD_SECONDS = 30 * 86_400


def url_host(url: Column) -> Column:
    """Host of an absolute URL in lower case, without user, port and final dots; else null."""
    pattern = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@\\]*@)?([^/?#:\\]+)"
    host = F.regexp_replace(F.regexp_extract(F.lower(F.trim(url)), pattern, 1), r"\.+$", "")
    return F.when(host != "", host)


def domains_of(host: Column) -> Column:
    """The host and the domains above it, down to two labels; an IP address stands alone."""
    labels = F.split(host, r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    return F.when(host.rlike(r"^[0-9.]+$"), F.array(host)).when(host.isNotNull(), above)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """domain, category and the interval [since, until) of each time a domain was listed.

    ``entries`` has domain, category, changed_at and listed (true: put in, false: taken
    out). An entry holds until the next one of its domain and category; ``until`` is null
    for the last. Of entries at one time, one that lists wins. Entries with a null are
    ignored.
    """
    whole = entries.select(F.lower("domain").alias("domain"), "category", "changed_at", "listed").dropna()
    changes = whole.groupBy("domain", "category", "changed_at").agg(F.bool_or("listed").alias("listed"))
    in_time = Window.partitionBy("domain", "category").orderBy("changed_at")
    lasting = changes.withColumn("until", F.lead("changed_at").over(in_time)).where("listed")
    return lasting.select("domain", "category", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Categories in which each captured URL was listed when it was fetched.

    ``captures`` has page_id, url and fetched_at. Returns one row per input row: page_id,
    host, categories (sorted, each once), matched_domain (the longest one listed) and
    blocked. A URL without a host and a capture without a time match nothing. Other columns
    are left out, page text is never read.

    Intervals are cut at the bounds of 30-day periods, for the time that the captures span.
    A capture is so compared with the changes of one period only, however long the history
    of its domain, and the planner can split a domain that many captures share.
    """
    period = lambda time: F.floor(F.unix_timestamp(time) / PERIOD_SECONDS)
    first, last = captures.agg(F.min(period("fetched_at")), F.max(period("fetched_at"))).first()
    seen = captures.select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        url_host(F.col("url")).alias("host"),
        F.col("fetched_at").cast("timestamp"),
        period("fetched_at").alias("period"),
    )
    asked = seen.withColumn("domain", F.explode_outer(domains_of(F.col("host"))))

    start = F.greatest(period("since"), F.lit(first or 0))
    end = F.least(F.coalesce(period("until"), F.lit(last or 0)), F.lit(last or 0))
    held = validity_intervals(entries).where(start <= end)
    held = held.withColumn("period", F.explode(F.sequence(start, end))).withColumnRenamed("domain", "listed_domain")

    active = (
        (asked.domain == held.listed_domain)
        & (asked.period == held.period)
        & (asked.fetched_at >= held.since)
        & (held.until.isNull() | (asked.fetched_at < held.until))
    )
    found = asked.join(held, active, "left").groupBy("row", "page_id", "host").agg(
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.max_by("listed_domain", F.length("listed_domain")).alias("matched_domain"),
    )
    return found.select("page_id", "host", "categories", "matched_domain", (F.size("categories") > 0).alias("blocked"))
