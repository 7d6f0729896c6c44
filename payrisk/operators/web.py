"""Nested session data: flattening hits, page views per shard, heavy hitters.

Hits are read as separate nested field arrays (``hits.type``,
``hits.page.pagePath``), so the Parquet scan prunes the fields nobody uses, and
they are filtered and projected inside the array before ``explode``: only the
page paths of page hits become rows. Counts are partial-aggregated before the
shuffle, so a page that holds a large share of all views costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import ratio

PAGE_HIT_TYPE = "PAGE"
# Pages a customer passes when paying, in order.
PAYMENT_STEPS = ("/payments/new", "/payments/confirm", "/payments/receipt")


def sessions_in_range(sessions: DataFrame, lo: str, hi: str) -> DataFrame:
    """Session rows of the shards with lo <= shard_day <= hi as strings, with ``day``."""
    kept = sessions.where(F.col("shard_day").between(F.lit(lo), F.lit(hi)))
    return kept.select(
        F.col("shard_day").alias("day"), "session_id", "visitor_id", "visit_start", "channel", "hits"
    )


def sessions_per_shard(sessions: DataFrame, lo: str, hi: str) -> DataFrame:
    """Sessions per shard in range, ascending by day; empty and NULL hit arrays count."""
    return (
        sessions_in_range(sessions, lo, hi)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy("day")
    )


def unnest_hits(sessions: DataFrame) -> DataFrame:
    """One row per hit: session, shard, 1-based position, hit number, type, page path.

    An empty or NULL hits array yields no row. Each field is taken as its own
    array (``hits.type`` and so on) and the arrays are combined by position, so
    the scan reads only these nested fields and never the page titles.
    """
    numbers, types, paths = F.col("hits.hitNumber"), F.col("hits.type"), F.col("hits.page.pagePath")
    flat = F.transform(
        types,
        lambda t, i: F.struct(
            (i + 1).cast("long").alias("hit_index"),
            F.get(numbers, i).alias("hit_number"),
            t.alias("hit_type"),
            F.get(paths, i).alias("page_path"),
        ),
    )
    return sessions.select("session_id", "shard_day", F.inline(flat))


def page_views(sessions: DataFrame) -> DataFrame:
    """One row per page hit: ``shard_day`` and ``page`` (the path as stored, NULL kept).

    Only the hit types and page paths are read from storage.
    """
    types, paths = F.col("hits.type"), F.col("hits.page.pagePath")
    marked = F.transform(
        types, lambda t, i: F.struct((t == F.lit(PAGE_HIT_TYPE)).alias("is_page"), F.get(paths, i).alias("page"))
    )
    pages = F.transform(F.filter(marked, lambda h: h["is_page"]), lambda h: h["page"])
    return sessions.select("shard_day", F.explode(pages).alias("page"))


def page_hit_counts(sessions: DataFrame, *by: str) -> DataFrame:
    """Page hits per page (and per the extra keys)."""
    return page_views(sessions).groupBy(*by, "page").agg(F.count(F.lit(1)).alias("hits"))


def top_pages(sessions: DataFrame, k: int = 20) -> DataFrame:
    """The k pages with the most page hits in the given sessions."""
    return (
        page_hit_counts(sessions)
        .orderBy(F.desc("hits"), F.asc_nulls_first("page"))
        .limit(k)
    )


def top_pages_in_shard(sessions: DataFrame, day: str = "20260301", k: int = 20) -> DataFrame:
    """The k most-viewed pages of one daily shard."""
    return top_pages(sessions.where(F.col("shard_day") == F.lit(day)), k)


def top_pages_in_range(sessions: DataFrame, lo: str, hi: str, k: int = 20) -> DataFrame:
    """The k most-viewed pages over a range of daily shards."""
    return top_pages(sessions.where(F.col("shard_day").between(F.lit(lo), F.lit(hi))), k)


def page_hits_by_day(sessions: DataFrame) -> DataFrame:
    """Page hits per (shard day, page) for every shard."""
    return page_hit_counts(sessions, "shard_day").select(
        F.col("shard_day").alias("day"), "page", "hits"
    )


def approx_distinct_visitors_by_day(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per shard (HyperLogLog++)."""
    return sessions.groupBy(F.col("shard_day").alias("day")).agg(
        F.approx_count_distinct("visitor_id", rsd).alias("visitors")
    )


def heavy_hitter_pages(sessions: DataFrame, share: float = 0.01) -> DataFrame:
    """Pages holding at least ``share`` of all page views, with their view counts.

    Counting every page is a partial-aggregated group-by, cheap even with a
    long tail, so the counts reported are exact rather than sketched; the total
    is a scalar subquery, not a join.
    """
    counts = page_hit_counts(sessions)
    total = counts.agg(F.sum("hits")).scalar()
    return counts.where(F.col("page").isNotNull() & (F.col("hits") >= total * F.lit(share))).select(
        "page", "hits"
    )


def payment_funnel(sessions: DataFrame, steps: tuple[str, str, str] = PAYMENT_STEPS) -> DataFrame:
    """Sessions that start, confirm and complete a payment, per shard day and channel.

    A step counts when its page is viewed after a view that reached the step before.
    Query strings and fragments of a page are ignored. A session exported twice counts
    once, and a session without hits counts as a session.
    """
    types, paths = F.col("hits.type"), F.col("hits.page.pagePath")
    views = F.transform(
        types,
        lambda t, i: F.when(
            t == PAGE_HIT_TYPE, F.substring_index(F.substring_index(F.get(paths, i), "?", 1), "#", 1)
        ),
    )
    pages = F.array(*[F.lit(s) for s in steps])
    # Going through the views once, each one that shows the next step's page moves one step on.
    reached = F.aggregate(views, F.lit(0), lambda n, page: F.when(page == F.get(pages, n), n + 1).otherwise(n))
    counted = sessions.select(
        "session_id", "shard_day", "channel", F.coalesce(reached, F.lit(0)).alias("reached")
    ).distinct()
    funnel = counted.groupBy("shard_day", "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(F.col("reached") >= n).alias(c) for n, c in enumerate(("started", "confirmed", "completed"), 1)],
    )
    return funnel.withColumn("completion_rate", ratio(F.col("completed"), F.col("started")))


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions, distinct visitors and page views per shard day; a session without hits counts as one."""
    views = F.array_size(F.filter("hits.type", lambda t: t == PAGE_HIT_TYPE))
    return sessions.groupBy(F.col("shard_day").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.coalesce(F.sum(views), F.lit(0)).cast("long").alias("page_views"),
    )


# DuckDB SQL stating the expected result for the exactly defined session queries.
_PAGE_VIEWS_SQL = """
select shard_day, h.page.pagePath as page
from (select shard_day, unnest(hits) as h from web_sessions) x
where h.type = 'PAGE'
"""

SESSIONS_PER_SHARD_SQL = """
select shard_day as day, count(*) as sessions from web_sessions
where shard_day between '20260301' and '20260307' group by shard_day order by day
"""

SESSIONS_IN_RANGE_SQL = """
select shard_day as day, session_id, visitor_id, visit_start, channel, hits from web_sessions
where shard_day between '20260301' and '20260307'
"""

UNNEST_HITS_SQL = """
select session_id, shard_day, generate_subscripts(hits, 1)::bigint as hit_index,
       unnest(hits).hitNumber as hit_number, unnest(hits).type as hit_type,
       unnest(hits).page.pagePath as page_path
from web_sessions
"""

PAGE_HITS_BY_DAY_SQL = f"""
select shard_day as day, page, count(*) as hits from ({_PAGE_VIEWS_SQL}) v group by shard_day, page
"""

HEAVY_HITTER_PAGES_SQL = f"""
select page, hits from (
  select page, count(*) as hits, sum(count(*)) over () as total from ({_PAGE_VIEWS_SQL}) v group by page) c
where page is not null and hits >= 0.01 * total
"""

PAYMENT_FUNNEL_SQL = """
with s as (select distinct session_id, shard_day, channel, hits from web_sessions),
v as (
  select session_id, i, regexp_extract(hits[i].page.pagePath, '^[^?#]*') as page
  from (select session_id, hits, unnest(range(1, len(hits) + 1)) as i from s) h
  where hits[i].type = 'PAGE' and hits[i].page.pagePath is not null),
a as (select session_id, min(i) as place from v where page = '/payments/new' group by session_id),
b as (select session_id, min(i) as place from v join a using (session_id)
      where page = '/payments/confirm' and i > place group by session_id),
c as (select session_id, min(i) as place from v join b using (session_id)
      where page = '/payments/receipt' and i > place group by session_id)
select shard_day, channel, count(*) as sessions, count(a.place) as started, count(b.place) as confirmed,
       count(c.place) as completed, count(c.place) / nullif(count(a.place), 0) as completion_rate
from s left join a using (session_id) left join b using (session_id) left join c using (session_id)
group by shard_day, channel
"""

DAILY_SESSIONS_SQL = """
select shard_day as day, count(*) as sessions, count(distinct visitor_id) as visitors,
       cast(coalesce(sum(len(list_filter(hits, lambda h: h.type = 'PAGE'))), 0) as bigint) as page_views
from (select distinct on (session_id) * from web_sessions) s group by shard_day
"""
