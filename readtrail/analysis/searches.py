"""Analysis of user behaviour after a site search."""

from pyspark.sql import DataFrame, SparkSession

from readtrail.events.fields import flatten, only
from readtrail.functions.expressions import named_columns
from readtrail.operators.sequences import match_nearest
from readtrail.sources.tables import read_events
from readtrail.sources.workspace import materialise
from readtrail.vocabulary import (
    IS_DOWNLOAD,
    IS_MODULE_START,
    IS_PAGE_VIEW,
    MODULE_START,
    PAGE_VIEW,
    PDF_DOWNLOAD,
    SITE_SEARCH,
    SESSION_KEYS,
)

_IS_SEARCH = f"(event_name = '{SITE_SEARCH}')"
_UNBOUNDED_WINDOW_US = 2**63 - 1


def _extract_search_steps(events: DataFrame) -> DataFrame:
    """Return each visit's distinct searches, with their ``term``, and candidate follow-up events."""
    relevant_events = only(events, SITE_SEARCH, PAGE_VIEW, MODULE_START, PDF_DOWNLOAD)
    key_columns = [*SESSION_KEYS, "event_timestamp"]
    detail_columns = named_columns(
        term=f"IF({_IS_SEARCH}, lower(trim(search_term)), NULL)",
        page=f"IF({IS_PAGE_VIEW}, page_path, NULL)",
    )
    return (
        flatten(
            relevant_events,
            "event_name",
            "search_term",
            "page_path",
            having=key_columns,
        )
        .select(*key_columns, "event_name", *detail_columns)
        .filter(f"term != '' OR NOT {_IS_SEARCH}")
        .distinct()
    )


def _aggregate_search_follow_ups(steps: DataFrame, searches: DataFrame) -> DataFrame:
    """Aggregate the events after each search timestamp, up to and including the next one."""
    window_starts = searches.selectExpr(
        *SESSION_KEYS, "searched_us", "searched_us + 1 AS event_timestamp"
    )
    timeline = (
        steps.drop("term")
        .unionByName(window_starts, allowMissingColumns=True)
        .distinct()
    )
    return (
        match_nearest(timeline, SESSION_KEYS, "searched_us", _UNBOUNDED_WINDOW_US)
        .filter("searched_us IS NOT NULL")
        .groupBy(*SESSION_KEYS, "searched_us")
        .agg(
            *named_columns(
                again=f"any({_IS_SEARCH})",
                viewed=f"any({IS_PAGE_VIEW})",
                started=f"any({IS_MODULE_START})",
                downloaded=f"any({IS_DOWNLOAD})",
                next_page="min(nvl2(page, struct(event_timestamp, page), NULL)).page",
            )
        )
    )


def site_search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count follow-up searches, exits, module starts and downloads per search term.

    Terms are trimmed and lowercased. Each search is credited with the visit's later events, up to
    the next search. ``top_next_page`` is the most common first page viewed after the search.
    """
    steps = materialise(_extract_search_steps(read_events(spark, data_dir)))
    searches = steps.filter(_IS_SEARCH).selectExpr(
        *SESSION_KEYS, "event_timestamp AS searched_us", "term"
    )
    search_outcomes = materialise(
        searches.join(
            _aggregate_search_follow_ups(steps, searches),
            [*SESSION_KEYS, "searched_us"],
            "left",
        ).fillna(False)
    )
    outcome_aggregates = named_columns(
        searches="count(*)",
        users="count(DISTINCT user_pseudo_id)",
        searched_again="count_if(again)",
        exits="count_if(NOT again AND NOT viewed)",
        led_to_start="count_if(started)",
        led_to_download="count_if(downloaded)",
    )
    next_page_counts = (
        search_outcomes.filter("next_page IS NOT NULL")
        .groupBy("term", "next_page")
        .count()
    )
    top_page_sql = "min(struct(-count, next_page)).next_page"
    top_pages = next_page_counts.groupBy("term").agg(
        *named_columns(top_next_page=top_page_sql)
    )
    return (
        search_outcomes.groupBy("term")
        .agg(*outcome_aggregates)
        .join(top_pages, "term", "left")
    )
