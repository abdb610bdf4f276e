"""Column expressions shared by the operators."""

from shelfcast.functions.columns import (
    clip_low,
    iso_parts,
    join_one_row,
    log1p_safe,
    promo_bucket_label,
    promo_bucket_order,
    safe_div,
    week_start,
)

__all__ = [
    "clip_low",
    "iso_parts",
    "join_one_row",
    "log1p_safe",
    "promo_bucket_label",
    "promo_bucket_order",
    "safe_div",
    "week_start",
]
