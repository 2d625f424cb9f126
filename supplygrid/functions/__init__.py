"""Scalar column expressions: keys, dates, period labels and ratios."""

from supplygrid.functions.dates import (
    as_date,
    date_from_file_name,
    day_label,
    month_end,
    month_start,
    month_text,
    mtd_name,
    parse_report_date,
    region_from_file_name,
    tdp_bounds,
    tdp_label,
    tdp_name,
    ten_day_period,
    trend_name,
)
from supplygrid.functions.keys import (
    OVERALL,
    UNSPECIFIED,
    contains_ci,
    is_blank,
    label_unspecified,
    normalize_key,
    strip_spaces,
)
from supplygrid.functions.ratios import complement_ratio, safe_ratio, share

__all__ = [
    "OVERALL", "UNSPECIFIED", "as_date", "complement_ratio", "contains_ci",
    "date_from_file_name", "day_label", "is_blank", "label_unspecified", "month_end",
    "month_start", "month_text", "mtd_name", "normalize_key", "parse_report_date", "region_from_file_name",
    "safe_ratio", "share", "strip_spaces", "tdp_bounds", "tdp_label", "tdp_name",
    "ten_day_period", "trend_name",
]
