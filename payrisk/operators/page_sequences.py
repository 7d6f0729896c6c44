"""Page sequences that many sessions share."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.web import PAGE_HIT_TYPE
from payrisk.sources.sinks import checkpointed

#: Patterns may be as long as the sessions that share them.
ANY_LENGTH = 2**31 - 1


def visited_pages(sessions: DataFrame) -> DataFrame:
    """Each session once, with the pages of its page hits in order, without query strings and fragments."""
    types, paths = F.col("hits.type"), F.col("hits.page.pagePath")
    pages = F.transform(types, lambda t, i: F.when(t == PAGE_HIT_TYPE, F.regexp_extract(F.get(paths, i), r"^[^?#]*", 0)))
    known = F.coalesce(F.array_compact(pages), F.array().cast("array<string>"))
    return sessions.select("session_id", known.alias("pages")).distinct()


def page_sequences(sessions: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Sequences of pages that at least ``least_share`` of all sessions visit in that order.

    Other pages may lie between, and a page may come again. Sequences grow page by page
    from shared beginnings; what follows a beginning is searched apart from all others.
    """
    visits = checkpointed(visited_pages(sessions).select(F.transform("pages", lambda page: F.array(page)).alias("sequence")))
    total = visits.count()
    # Slightly less than asked for, so that rounding loses no sequence right at the limit.
    search = PrefixSpan(minSupport=least_share * (1 - 1e-9), maxPatternLength=ANY_LENGTH)
    shared = search.findFrequentSequentialPatterns(visits)
    share = F.try_divide(F.col("freq").cast("double"), F.lit(float(total)))
    return shared.select(F.flatten("sequence").alias("pages"), F.col("freq").alias("sessions"), share.alias("share")).where(
        F.col("share") >= least_share
    )
