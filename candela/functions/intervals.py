"""Bar intervals: parse strings such as ``15m`` or ``4H`` into a fixed step.

An interval is a positive whole number followed by one unit: ``s`` (1 s),
``m`` (60 s), ``h`` (3,600 s) or ``d`` (86,400 s). Upper case is accepted except
for ``M``, which means month and is refused, as are weeks, zero and anything
with extra characters (``15 m``, ``90``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds per unit letter.
UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400}

_PATTERN = re.compile(r"([0-9]+)([smhd])")


def parse_interval(raw: str) -> tuple[str, int]:
    """Return ``(interval, step_sec)`` for an interval string or raise ``ValueError``."""
    if not isinstance(raw, str):
        raise ValueError(f"interval must be a string, got {raw!r}")
    text = raw.strip()
    if text.endswith("M"):
        raise ValueError(f"interval {raw!r} is in months; only s, m, h and d are fixed steps")
    match = _PATTERN.fullmatch(text.lower())
    if not match or int(match.group(1)) <= 0:
        raise ValueError(f"interval {raw!r} is not a positive number followed by s, m, h or d")
    number, unit = int(match.group(1)), match.group(2)
    return f"{number}{unit}", number * UNIT_SECONDS[unit]


def _parts(raw: Column) -> tuple[Column, Column, Column]:
    text = F.trim(raw)
    lowered = F.lower(text)
    number = F.regexp_extract(lowered, r"^([0-9]+)([smhd])\z", 1)
    unit = F.regexp_extract(lowered, r"^([0-9]+)([smhd])\z", 2)
    value = F.when(number != "", number.try_cast("bigint"))
    accepted = (
        raw.isNotNull() & ~text.endswith("M") & (number != "") & F.coalesce(value > 0, F.lit(False))
    )
    return accepted, value, unit


def interval_accepted(raw: Column) -> Column:
    """True when ``raw`` is a valid interval string."""
    return _parts(raw)[0]


def interval_step_sec(raw: Column) -> Column:
    """Step in seconds of an interval string, null when it is rejected."""
    accepted, value, unit = _parts(raw)
    seconds = F.create_map(*[x for k, v in UNIT_SECONDS.items() for x in (F.lit(k), F.lit(v))])
    return F.when(accepted, F.try_multiply(value, seconds[unit]))


def interval_normal(raw: Column) -> Column:
    """Normal form (``4H`` gives ``4h``) of an interval string, null when rejected."""
    accepted, value, unit = _parts(raw)
    return F.when(accepted, F.concat(value.cast("string"), unit))


def step_ms(raw: Column) -> Column:
    """Step in milliseconds of an interval string, null when rejected."""
    return interval_step_sec(raw) * F.lit(1000)


def bars_per_day(raw: Column) -> Column:
    """Whole bars in a UTC day (86,400 / step seconds, integer division); null when rejected."""
    step = interval_step_sec(raw)
    return F.when(step.isNotNull(), F.floor(F.lit(86400) / step).cast("bigint"))
