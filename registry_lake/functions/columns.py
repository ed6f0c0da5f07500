"""Scalar and aggregate column expressions shared by the warehouse models.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` only, so
the expressions stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL field inside a surrogate key.
KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Last moment of an open validity interval.
END_OF_TIME = "9999-12-31 00:00:00"

# Stand-in for a missing child load time when taking the latest load.
BEGINNING_OF_TIME = "1900-01-01 00:00:00"

# US Census regions by two-letter state code; DC belongs to the South.
CENSUS_REGIONS = {
    "Northeast": "CT MA ME NH NJ NY PA RI VT",
    "Midwest": "IA IL IN KS MI MN MO ND NE OH SD WI",
    "South": "AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV",
    "West": "AK AZ CA CO HI ID MT NM NV OR UT WA WY",
}

# The 50 states, DC and the inhabited territories accepted as a location state.
US_STATE_CODES = sorted(
    [code for codes in CENSUS_REGIONS.values() for code in codes.split()]
    + ["PR", "VI", "GU", "AS", "MP"]
)

# Entity type codes accepted by the registry.
ENTITY_TYPES = ["BL", "CAH", "CHC", "RWC", "DSH"]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from ISO text or a naive datetime."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: str | _dt.date) -> Column:
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def surrogate_key(*cols: Column | str) -> Column:
    """Lowercase hex MD5 of the fields as text joined by ``-``; NULL becomes a sentinel."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(KEY_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def normalize_text(c: Column | str) -> Column:
    """Lowercase, drop only the first ``.`` or ``,``, then trim spaces."""
    return F.trim(F.regexp_replace(F.lower(col_of(c)), r"^([^.,]*)[.,]", "$1"))


def strip_first_non_digit(c: Column | str) -> Column:
    """Remove only the first character that is not an ASCII digit."""
    return F.regexp_replace(col_of(c), r"^([0-9]*)[^0-9]", "$1")


def zip5(std_zip: Column | str) -> Column:
    z = strip_first_non_digit(std_zip)
    return F.when(F.length(z) >= 5, F.substring(z, 1, 5))


def zip9(std_zip: Column | str) -> Column:
    z = strip_first_non_digit(std_zip)
    return F.when(F.length(z) > 5, z)


def state_region(c: Column | str) -> Column:
    """Census region of an exact two-letter state code, else NULL."""
    pairs = []
    for region, codes in CENSUS_REGIONS.items():
        for code in codes.split():
            pairs += [F.lit(code), F.lit(region)]
    return F.try_element_at(F.create_map(*pairs), col_of(c))


def month_start(as_of: str | _dt.date) -> Column:
    return F.trunc(date_lit(as_of), "month")


def midnight(as_of: str | _dt.date) -> Column:
    return date_lit(as_of).cast("timestamp_ntz")


def recent_since(as_of: str | _dt.date, days: int = 90) -> Column:
    """Midnight ``days`` days before ``as_of``; later times count as recent."""
    return F.date_sub(date_lit(as_of), days).cast("timestamp_ntz")


def elapsed_days(start: Column | str, end: Column | str, as_of: str | _dt.date) -> Column:
    """Whole 24-hour periods from start to end (or to ``as_of`` midnight), cut toward zero."""
    return F.timestamp_diff("DAY", col_of(start), F.coalesce(col_of(end), midnight(as_of)))


def safe_percentage(part: Column | str, total: Column | str) -> Column:
    """100 * part / total to two places, half up; 0.00 when total is 0 or NULL."""
    p = col_of(part).cast("decimal(20,0)")
    t = col_of(total).cast("decimal(20,0)")
    pct = F.round(p * F.lit(100) / t, 2)
    return (
        F.when(t.isNull() | (t == 0), F.lit(0)).otherwise(pct).cast("decimal(10,2)")
    )


def rounded_ratio(a: Column | str, b: Column | str, type_: str = "decimal(22,2)") -> Column:
    """Exact quotient a / b rounded half up to two places."""
    q = col_of(a).cast("decimal(20,0)") / col_of(b).cast("decimal(20,0)")
    return F.round(q, 2).cast(type_)


def sorted_list(values: Column, sep: str = ", ") -> Column:
    """Sorted distinct non-NULL values of an array joined by ``sep``; NULL when none."""
    d = F.array_sort(F.array_distinct(F.filter(values, lambda x: x.isNotNull())))
    return F.when(F.size(d) > 0, F.array_join(d, sep))


def distinct_count(values: Column) -> Column:
    """Number of distinct non-NULL elements of an array (0 for an empty array)."""
    return F.size(F.array_distinct(F.filter(values, lambda x: x.isNotNull())))


def sorted_list_agg(c: Column | str, sep: str = ", ") -> Column:
    """Aggregate: sorted distinct non-NULL values joined by ``sep``; NULL when none."""
    s = F.array_sort(F.collect_set(col_of(c)))
    return F.when(F.size(s) > 0, F.array_join(s, sep))


def sorted_set_keep_null(c: Column | str) -> Column:
    """Aggregate: sorted distinct values with one NULL kept last if any value is NULL."""
    wrapped = F.collect_set(F.struct(col_of(c).alias("v")))
    return F.array_sort(F.transform(wrapped, lambda s: s["v"]))


def in_delimited_list(value: Column | str, delimited: Column | str, sep: str = ", ") -> Column:
    """True when value is one of the ``sep``-separated items; false on NULL."""
    items = F.split(F.nullif(col_of(delimited), F.lit("")), sep)
    return F.coalesce(F.array_contains(items, col_of(value)), F.lit(False))


def null_if_end_of_time(c: Column | str) -> Column:
    return F.when(col_of(c) != ts_lit(END_OF_TIME), col_of(c))
