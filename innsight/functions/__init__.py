"""Column expressions: loyalty tiers, date keys, calendar names, exact ratios."""

from innsight.functions.columns import (
    TIER_ORDER,
    as_decimal,
    date_key,
    iso_day_of_week,
    loyalty_tier,
    method_label,
    nights,
    padded_day_name,
    padded_month_name,
    percent,
    round_div,
    tier_rank,
)

__all__ = [
    "TIER_ORDER",
    "as_decimal",
    "date_key",
    "iso_day_of_week",
    "loyalty_tier",
    "method_label",
    "nights",
    "padded_day_name",
    "padded_month_name",
    "percent",
    "round_div",
    "tier_rank",
]
