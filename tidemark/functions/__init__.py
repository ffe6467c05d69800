"""Column expressions shared by every plan (all JVM-side, no Python UDFs)."""

from tidemark.functions.decode import (
    DEFAULT_AS_OF,
    as_of_micros,
    bucket_start,
    clamp,
    iso_date,
    iso_timestamp,
    mean_half_up,
    mean_half_up_decimal,
    money,
    round_money,
    within_window,
)

__all__ = [
    "DEFAULT_AS_OF",
    "as_of_micros",
    "bucket_start",
    "clamp",
    "iso_date",
    "iso_timestamp",
    "mean_half_up",
    "mean_half_up_decimal",
    "money",
    "round_money",
    "within_window",
]
