"""Channel, brand and market-token classification rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, lower, regexp_like, when

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.functions.columns import as_column, reusable
from leadledger.functions.text import or_empty

BRAND = "brand"
NON_BRAND = "non_brand"

_WORD_CHARACTERS = r"\p{L}\p{Nd}"


@reusable
def channel_of(group: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Map a channel group to its channel by exact match, defaulting to the fallback channel."""
    group = as_column(group)
    channel = when(group.isNull(), settings.fallback_channel)
    for group_name, channel_id in settings.channel_by_group.items():
        channel = channel.when(group == group_name, channel_id)
    return channel.otherwise(settings.fallback_channel)


@reusable
def online_leads(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return a fact row's leads, or 0 for the fallback channel, which counts as offline."""
    return when(col("channel") != settings.fallback_channel, col("leads")).otherwise(
        0.0
    )


def is_branded(campaign_name: Column | str) -> Column:
    """Check whether the name contains 'brand', ignoring case. This also matches 'Non-Brand'."""
    return lower(or_empty(campaign_name)).contains("brand")


@reusable
def campaign_type(campaign_name: Column | str) -> Column:
    """Return 'brand' if the name contains 'brand' without negating it, otherwise 'non_brand'."""
    is_negated = lower(campaign_name).rlike("non[- ]?brand")
    return when(is_branded(campaign_name) & ~is_negated, BRAND).otherwise(NON_BRAND)


def has_word(text: Column, token: Column) -> Column:
    """Check whether a lowercase token occurs as a whole word, with no adjacent letter or digit."""
    pattern = concat(
        lit(rf"(?:\A|[^{_WORD_CHARACTERS}])\Q"),
        token,
        lit(rf"\E(?![{_WORD_CHARACTERS}])"),
    )
    return text.contains(token) & regexp_like(text, pattern)
