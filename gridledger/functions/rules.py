"""Siting-rule values: placeholders, ranges, linear setbacks, unit
conversion, sound-limit distances and ban thresholds, as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions.text import trim_all

#: Text values that mean "no value".
PLACEHOLDERS = ["", "tbd", "n/a", "-", "varies"]

FEET_TO_M = 0.3048
MILES_TO_M = 1609.344
#: Turbine tip height (m) used by 'A + b' setbacks: A tip heights plus b feet.
LINEAR_SETBACK_TIP_HEIGHT_M = 151.0

#: Meters per unit by lower-cased unit name. Multipliers use a reference
#: turbine (hub 89 m, tip 151.5 m, rotor diameter 127 m, radius 63.5 m).
UNIT_METERS = {
    "max-tip height multiplier": 151.5,
    "hub-height multiplier": 89.0,
    "rotor-diameter multiplier": 127.0,
    "radius multiplier": 63.5,
    "feet": FEET_TO_M,
    "miles": MILES_TO_M,
    "meters": 1.0,
}
#: Solar arrays: structure-height multiplier (15 ft structures).
SOLAR_UNIT_METERS = {"structure multiplier": 4.572}

#: Sound source level (dB) by energy type.
SOUND_SOURCE_DB = {"wind": 106.0, "solar": 100.0}
#: Bracket searched for the sound-limit distance (meters) and bisection steps.
SOUND_BRACKET = (0.1, 100000.0)
SOUND_STEPS = 60
#: Air absorption (dB per meter).
AIR_ABSORPTION = 0.005

#: Ban thresholds.
WIND_BAN_DISTANCE_M = 1599.344
SOLAR_BAN_DISTANCE_M = 228.6
SOUND_BAN_DBA = 35.0
WIND_BAN_HEIGHT_M = 130.0
SOLAR_BAN_HEIGHT_M = 2.7432
WIND_DISTANCE_EXCEPTIONS = ["water", "appalachian trail"]
SOLAR_DISTANCE_EXCEPTIONS = ["sound", "density", "highways"]
BAN_TYPES = ["total turbines", "banned"]

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)"
LINEAR_PATTERN = rf"^\s*({_NUM})\s*\+\s*({_NUM})\s*$"


def norm(col: Column) -> Column:
    return F.lower(trim_all(col))


def clean_value(col: Column) -> Column:
    """Trimmed text, with placeholders as null."""
    t = trim_all(col)
    return F.when(~F.lower(t).isin(*PLACEHOLDERS), t)


def numeric_value(col: Column) -> Column:
    """The text as a number after removing commas; null if not a number."""
    return F.regexp_replace(clean_value(col), ",", "").try_cast("double")


def worst_case_value(value: Column, units: Column) -> Column:
    """Most restrictive number of ``a/b`` or ``a-b``: the minimum for dBA,
    the maximum otherwise; unreadable parts are skipped."""
    parts = F.split(F.regexp_replace(value, ",", ""), "[/-]")
    nums = F.filter(F.transform(parts, lambda p: trim_all(p).try_cast("double")), lambda x: x.isNotNull())
    dba = norm(units) == "dba"
    return F.when(F.size(nums) > 0, F.when(dba, F.array_min(nums)).otherwise(F.array_max(nums)))


def linear_setback(value: Column, units: Column) -> Column:
    """Meters of an ``A + b`` value: A tip heights plus b feet (b meters when
    the units say meters); null for other values."""
    a = F.regexp_extract(value, LINEAR_PATTERN, 1).try_cast("double")
    b = F.regexp_extract(value, LINEAR_PATTERN, 2).try_cast("double")
    per_b = F.when(norm(units).contains("meters"), F.lit(1.0)).otherwise(F.lit(FEET_TO_M))
    return F.when(value.rlike(LINEAR_PATTERN), a * LINEAR_SETBACK_TIP_HEIGHT_M + b * per_b)


def sound_distance(limit: Column, source_db: Column) -> Column:
    """Distance r (m) where ``source - 10 log10(2 pi r^2) - 0.005 r = limit``.

    The level falls monotonically with distance, so bisection on the bracket
    converges; limits without a root inside the bracket give null.
    """
    lo, hi = SOUND_BRACKET

    def level(r):
        return source_db - F.log10(F.lit(2 * math.pi) * r * r) * 10.0 - F.lit(AIR_ABSORPTION) * r - limit

    init = F.struct(F.lit(lo).alias("a"), F.lit(hi).alias("b"))

    def step(acc, _):
        mid = (acc["a"] + acc["b"]) / 2.0
        return F.when(level(mid) > 0, F.struct(mid.alias("a"), acc["b"].alias("b"))).otherwise(
            F.struct(acc["a"].alias("a"), mid.alias("b")))

    res = F.aggregate(F.sequence(F.lit(1), F.lit(SOUND_STEPS)), init, step)
    has_root = (level(F.lit(lo)) >= 0) & (level(F.lit(hi)) <= 0)
    return F.when(has_root & limit.isNotNull() & source_db.isNotNull(), (res["a"] + res["b"]) / 2.0)


def source_level(energy: Column) -> Column:
    e = norm(energy)
    out = None
    for k, v in SOUND_SOURCE_DB.items():
        out = F.when(e == k, v) if out is None else out.when(e == k, v)
    return out


def to_meters(value: Column, units: Column, energy: Column) -> Column:
    """Meters from a rule value: multipliers, feet, miles and meters are
    converted, dBA limits become the distance where the source falls to the
    limit, other units give null."""
    u = norm(units)
    out = F.when(u == "dba", sound_distance(value, source_level(energy)))
    for k, m in UNIT_METERS.items():
        out = out.when(u == k, value * m)
    for k, m in SOLAR_UNIT_METERS.items():
        out = out.when((u == k) & (norm(energy) == "solar"), value * m)
    return out


def ban_flags(energy: Column, rule_type: Column, units: Column, value: Column, meters: Column) -> Column:
    """Struct (is_ban, is_de_facto_ban) of one rule; unknown values never ban."""
    e, t, u = norm(energy), norm(rule_type), norm(units)
    distance = (u != "dba") & meters.isNotNull()
    wind_far = (e == "wind") & distance & ~t.isin(*WIND_DISTANCE_EXCEPTIONS) & (meters >= WIND_BAN_DISTANCE_M)
    solar_far = (e == "solar") & distance & ~t.isin(*SOLAR_DISTANCE_EXCEPTIONS) & (meters >= SOLAR_BAN_DISTANCE_M)
    quiet = (u == "dba") & (value <= SOUND_BAN_DBA)
    low = (t == "height") & (u != "dba") & (((e == "wind") & (meters <= WIND_BAN_HEIGHT_M))
                                            | ((e == "solar") & (meters <= SOLAR_BAN_HEIGHT_M)))
    typed = t.isin(*BAN_TYPES)
    ban = F.lit(False)
    for cond in (wind_far, solar_far, quiet, low, typed):
        ban = ban | F.coalesce(cond, F.lit(False))
    return F.struct(ban.alias("is_ban"), (ban & (t != "banned")).alias("is_de_facto_ban"))
