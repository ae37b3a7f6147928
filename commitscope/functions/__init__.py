"""Column -> Column helpers: predicates, exact ratios, dates and labels."""

from commitscope.functions.columns import (
    MISSING_LABEL,
    UNKNOWN_AUTHOR,
    all_columns_equal,
    as_label,
    commit_day,
    commit_month,
    days_between,
    extract_matches,
    in_half_open_range,
    iso_weekday,
    lines_changed,
    mean_half_up,
    message_contains,
    non_empty,
    normalised_key,
    parse_commit_date,
    ratio,
    ratio_half_up,
    ratio_or_zero,
    row_label,
    status_is,
    trim_space,
    two_decimals,
    with_default,
)

__all__ = [
    "MISSING_LABEL",
    "UNKNOWN_AUTHOR",
    "all_columns_equal",
    "as_label",
    "commit_day",
    "commit_month",
    "days_between",
    "extract_matches",
    "in_half_open_range",
    "iso_weekday",
    "lines_changed",
    "mean_half_up",
    "message_contains",
    "non_empty",
    "normalised_key",
    "parse_commit_date",
    "ratio",
    "ratio_half_up",
    "ratio_or_zero",
    "row_label",
    "status_is",
    "trim_space",
    "two_decimals",
    "with_default",
]
