"""Scalar column helpers shared by every feature job."""

from featurekiln.functions.scalar import (
    DAY_US,
    HOUR_US,
    clip_lower,
    flag,
    hour_start,
    hours_between,
    micros_between,
    money,
    nan_to_null,
    ntz,
    round_half_even,
    status_band,
    whole_days,
)

__all__ = [
    "DAY_US",
    "HOUR_US",
    "clip_lower",
    "flag",
    "hour_start",
    "hours_between",
    "micros_between",
    "money",
    "nan_to_null",
    "ntz",
    "round_half_even",
    "status_band",
    "whole_days",
]
