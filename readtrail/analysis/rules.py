"""Category and channel classification driven by site-specific, ordered rule tables."""

from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession

from readtrail.events.fields import flatten, only
from readtrail.events.measures import measure_columns
from readtrail.functions.expressions import named_columns, quote
from readtrail.operators.lookup import join_lookup
from readtrail.sources.tables import read_events, read_table
from readtrail.vocabulary import OTHER, PAGE_VIEW, SESSION_START

# Up to this many category rules are compiled into a CASE expression; larger tables use a join.
MAX_INLINE_RULES = 200


def _with_first_matching_rule(
    df: DataFrame, join_keys_expr: str, rules: DataFrame
) -> DataFrame:
    """Add the smallest ``rule`` whose ``pattern`` is among a row's join keys.

    Rows of ``df`` must be distinct.
    """
    candidates = df.selectExpr(
        "*", f"explode_outer(array_distinct({join_keys_expr})) AS pattern"
    )
    return (
        join_lookup(candidates, rules, ["pattern"], "left")
        .groupBy(*df.columns)
        .agg(*named_columns(rule="min(rule)"))
    )


def _with_rule_label(df: DataFrame, label_column: str) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (rule)",
        "rule.rule_id",
        f"coalesce(rule.label, {quote(OTHER)}) AS {label_column}",
    )


def apply_category_rules(
    pages: DataFrame, rules: DataFrame, max_inline: int = MAX_INLINE_RULES
) -> DataFrame:
    """Add the first matching rule's ``rule_id`` and ``content_category`` to distinct pages.

    To avoid a cross join with a large rule table, each path is exploded into its substrings of
    every fragment length, which turns the substring search into an equi-join.
    """
    first_rules = rules.orderBy("rule_id").take(max_inline + 1)
    if 0 < len(first_rules) <= max_inline:
        when_clauses = " ".join(
            f"WHEN contains(page_path, {quote(rule.path_fragment)}) "
            f"THEN struct({rule.rule_id}L AS rule_id, {quote(rule.content_category)} AS label)"
            for rule in first_rules
        )
        classified = pages.selectExpr("*", f"CASE {when_clauses} END AS rule")
    else:
        (fragment_lengths,) = rules.selectExpr(
            "collect_set(length(path_fragment))"
        ).first()
        substrings_expr = f"""flatten(transform(
            filter(array({", ".join(map(str, [0, *fragment_lengths]))}), n -> n <= length(page_path)),
            n -> transform(sequence(1, length(page_path) - n + 1), at -> substr(page_path, at, n))
        ))"""
        patterns = rules.selectExpr(
            "path_fragment AS pattern",
            "struct(rule_id, content_category AS label) AS rule",
        )
        classified = _with_first_matching_rule(pages, substrings_expr, patterns)
    return _with_rule_label(classified, "content_category")


def apply_channel_rules(traffic_sources: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the first matching rule's ``rule_id`` and ``channel_group`` to distinct traffic sources.

    A null rule field is a wildcard, so only four patterns can match a source and medium pair.
    """

    def build_join_key(source: str, medium: str) -> str:
        return f"to_json(array(string({source}), string({medium})))"

    join_keys = starmap(build_join_key, product(("source", "NULL"), ("medium", "NULL")))
    patterns = rules.selectExpr(
        f"{build_join_key('match_source', 'match_medium')} AS pattern",
        "struct(rule_id, channel_group AS label) AS rule",
    )
    classified = _with_first_matching_rule(
        traffic_sources, f"array({', '.join(join_keys)})", patterns
    )
    return _with_rule_label(classified, "channel_group")


def categories_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each viewed page by the first category rule that matches as a literal substring."""
    views = only(read_events(spark, data_dir), PAGE_VIEW)
    pages = (
        flatten(views, "event_name", "session_id", having=["page_path"])
        .groupBy("page_path")
        .agg(*measure_columns("page_views", "sessions"))
    )
    return apply_category_rules(
        pages, read_table(spark, data_dir, "category_rules")
    ).select("page_path", "rule_id", "content_category", "page_views", "sessions")


def channels_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each source and medium with session starts by the first matching channel rule."""
    session_starts = only(read_events(spark, data_dir), SESSION_START)
    traffic_sources = (
        flatten(session_starts, "source", "medium", "event_name", "session_id")
        .groupBy("source", "medium")
        .agg(*measure_columns("starts", "sessions"))
    )
    return apply_channel_rules(
        traffic_sources, read_table(spark, data_dir, "channel_rules")
    ).select("source", "medium", "rule_id", "channel_group", "starts", "sessions")
