"""Mappings for content categories, traffic channels and domain event names."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from readtrail.functions.expressions import first_match, quote
from readtrail.vocabulary import DOMAIN_EVENT_NAMES, OTHER


class CategoryRule(NamedTuple):
    """Maps page paths that contain the literal substring ``fragment`` to ``category``."""

    fragment: str
    category: str


class ChannelRule(NamedTuple):
    """Maps traffic with a medium in ``media``, and a matching ``source`` if set, to ``channel``."""

    channel: str
    media: tuple[str, ...]
    source: str | None = None


# Site sections. The first matching rule takes precedence.
CATEGORY_RULES = (
    CategoryRule("/journal/", "Clinical Journal"),
    CategoryRule("/cme/", "CME Module"),
    CategoryRule("/symposium/", "Symposium"),
    CategoryRule("/news/", "News & Trials"),
    CategoryRule("/guide/", "Prescribing Guide"),
    CategoryRule("/product/", "Product"),
)

# Standard marketing channels. The first matching rule takes precedence.
CHANNEL_RULES = (
    ChannelRule("Organic Search", ("organic",)),
    ChannelRule("Paid Search", ("cpc", "paid", "ppc")),
    ChannelRule("Email", ("email",)),
    ChannelRule("Referral", ("referral",)),
    ChannelRule("Organic Social", ("social", "social-network")),
    ChannelRule("Direct", ("(none)",), source="(direct)"),
)

CATEGORIES = (*(rule.category for rule in CATEGORY_RULES), OTHER)
CHANNELS = (*(rule.channel for rule in CHANNEL_RULES), OTHER)


def content_category(
    page_col: str = "page_path", rules: Sequence[CategoryRule] = CATEGORY_RULES
) -> Column:
    """Map the page path in ``page_col`` to a content category. Matching is case-sensitive."""
    return first_match(
        (
            (F.expr(f"contains({page_col}, {quote(rule.fragment)})"), rule.category)
            for rule in rules
        ),
        OTHER,
    )


def channel_group(
    source: str = "source",
    medium: str = "medium",
    rules: Sequence[ChannelRule] = CHANNEL_RULES,
) -> Column:
    """Map the ``source`` and ``medium`` columns to a marketing channel. Matching is exact."""

    def build_condition(rule: ChannelRule) -> Column:
        condition = f"{medium} IN ({', '.join(map(quote, rule.media))})"
        if rule.source is not None:
            condition += f" AND {source} = {quote(rule.source)}"
        return F.expr(condition)

    return first_match(((build_condition(rule), rule.channel) for rule in rules), OTHER)


def domain_event(
    name_col: str = "event_name", mapping: Mapping[str, str] = DOMAIN_EVENT_NAMES
) -> Column:
    """Map the raw event name in ``name_col`` to its domain name. Unmapped names pass through."""
    return first_match(
        (
            (F.expr(f"{name_col} = {quote(raw)}"), mapped)
            for raw, mapped in mapping.items()
        ),
        F.col(name_col),
    )
