"""Column-level parsing and cleansing expressions (all JVM-side, no UDFs)."""

from trainlytics.functions.columns import (
    blank_to_null,
    days_between,
    is_bad_date,
    is_bad_hours,
    is_bad_score,
    normalize_label,
    nulls_last,
    parse_hours,
    parse_iso_date,
    parse_score,
    reconcile_status,
)

__all__ = [
    "blank_to_null",
    "days_between",
    "is_bad_date",
    "is_bad_hours",
    "is_bad_score",
    "normalize_label",
    "nulls_last",
    "parse_hours",
    "parse_iso_date",
    "parse_score",
    "reconcile_status",
]
