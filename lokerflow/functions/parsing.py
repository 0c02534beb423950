"""Column expressions that parse the free-text fields of a posting.

Every function maps Columns to a Column built from Spark's built-in
expressions, so the whole parse stays inside whole-stage code generation.
Casts use ``try_cast`` so bad text gives NULL under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from .tokens import (
    AGE_UNIT_SECONDS, FALLBACK_AGE_SECONDS, MONEY_PREFIX, NA_TOKENS,
    NOISE_TERMS, PROVINCE_ALIASES, SALARY_RANGE_SEPARATOR,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """NULL when the value equals one of ``tokens`` exactly, else the value."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def age_value(dates) -> Column:
    """The number after 'Posted ' as an int; NULL when absent or too large."""
    return F.regexp_extract(_col(dates), r"Posted (\d+)", 1).try_cast("int")


def age_unit(dates) -> Column:
    """The lower-cased word after the number; '' when absent, NULL for NULL."""
    return F.lower(F.regexp_extract(_col(dates), r"Posted \d+\s+(\w+)", 1))


# A scrape time as written by the extract job: 'yyyy-MM-dd HH:mm:ss'.
SCRAPE_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def scrape_timestamp(scraped_at) -> Column:
    """'yyyy-MM-dd HH:mm:ss' wall-clock text as TIMESTAMP_NTZ; NULL if unreadable.

    Built from the captured fields, so no session time zone (or its
    daylight-saving gaps) can move the time.
    """
    c = _col(scraped_at)
    fields = [F.regexp_extract(c, SCRAPE_TIME_PATTERN, i).try_cast("int") for i in range(1, 7)]
    return F.try_make_timestamp_ntz(*fields)


def age_seconds(value, unit, unit_seconds: Mapping[str, int] = AGE_UNIT_SECONDS,
                fallback: int = FALLBACK_AGE_SECONDS) -> Column:
    """Age in seconds as a long: value times the unit, or the fallback age."""
    value, unit = _col(value), _col(unit)
    expr = None
    for name, secs in unit_seconds.items():
        branch = value.cast("long") * F.lit(secs).cast("long")
        expr = F.when(unit == name, branch) if expr is None else expr.when(unit == name, branch)
    return expr.otherwise(F.lit(fallback).cast("long"))


def posting_date(scraped_at, dates, unit_seconds: Mapping[str, int] = AGE_UNIT_SECONDS,
                 fallback: int = FALLBACK_AGE_SECONDS) -> Column:
    """Date of the scrape time minus the posting's age.

    Works in whole days plus seconds of the day, so neither the session
    time zone nor huge ages can overflow a timestamp.
    """
    ts = scrape_timestamp(scraped_at)
    secs = age_seconds(age_value(dates), age_unit(dates), unit_seconds, fallback)
    second_of_day = (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("long")
    day_shift = F.floor((second_of_day - secs) / F.lit(86400))
    return F.date_add(F.to_date(ts), day_shift.cast("int"))


def split_city(location) -> Column:
    """Text before the first comma (the whole text when there is none)."""
    return F.split_part(_col(location), F.lit(","), F.lit(1))


def split_province(location) -> Column:
    """Text between the first and second comma; '' when there is no comma."""
    return F.split_part(_col(location), F.lit(","), F.lit(2))


def normalize_place(c) -> Column:
    """Trim spaces and upper-case."""
    return F.upper(F.trim(_col(c)))


def alias_province(city, prov, aliases: Mapping[str, str] = PROVINCE_ALIASES) -> Column:
    """Province after aliasing: an alias found in the city or the province wins."""
    city, prov = _col(city), _col(prov)
    expr = None
    for name, target in aliases.items():
        cond = (city == name) | (prov == name)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return prov if expr is None else expr.otherwise(prov)


def location_parts(location) -> tuple[Column, Column]:
    """(city, prov) of a location text, normalised and aliased."""
    city = normalize_place(split_city(location))
    prov = normalize_place(split_province(location))
    return city, alias_province(city, prov)


def extract_category(classification) -> Column:
    """Text inside the first pair of parentheses; '' when there is none."""
    return F.regexp_extract(_col(classification), r"\((.*?)\)", 1)


def _salary_part(salary, part: int, separator: str) -> Column:
    digits = F.regexp_replace(F.split_part(_col(salary), F.lit(separator), F.lit(part)), r"[^0-9]", "")
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def salary_min(salary, separator: str = SALARY_RANGE_SEPARATOR) -> Column:
    """All digits of the part before the first separator, as an int; else 0."""
    return _salary_part(salary, 1, separator)


def salary_max(salary, separator: str = SALARY_RANGE_SEPARATOR) -> Column:
    """All digits of the part after the first separator, as an int; else 0."""
    return _salary_part(salary, 2, separator)


def salary_midpoint(lo, hi) -> Column:
    """Floor of the mean of two ints, added as longs so it cannot overflow."""
    return F.floor((_col(lo).cast("long") + _col(hi).cast("long")) / 2).cast("int")


def letters_only(c) -> Column:
    """Lower-case; every character outside a-z and space becomes a space; trimmed."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), r"[^a-z ]", " "))


def collapse_spaces(c) -> Column:
    """Every whitespace run as one space, trimmed."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def clean_text(c) -> Column:
    """``collapse_spaces(letters_only(c))`` in one regular-expression pass.

    Lower-cases, turns every run of characters outside a-z into one space
    and trims.
    """
    return F.trim(F.regexp_replace(F.lower(_col(c)), r"[^a-z]+", " "))


def noise_pattern(terms: Iterable[str] = NOISE_TERMS) -> str:
    return "(" + "|".join(terms) + ")"


def is_noise(cleaned, terms: Iterable[str] = NOISE_TERMS) -> Column:
    """True when the cleaned text is NULL or contains any noise term."""
    cleaned = _col(cleaned)
    return F.coalesce(cleaned.rlike(noise_pattern(terms)), F.lit(True))


def default_province(prov, unknown: str = "UNKNOWN") -> Column:
    """NULL or '' becomes ``unknown``."""
    return F.coalesce(F.nullif(_col(prov), F.lit("")), F.lit(unknown))


def default_coordinate(c) -> Column:
    """32-bit float coordinate, 0 when missing."""
    return F.coalesce(_col(c).try_cast("float"), F.lit(0.0).cast("float"))


def parse_number(c) -> Column:
    """Text with thousands commas to double."""
    return F.regexp_replace(_col(c).cast("string"), ",", "").try_cast("double")


def parse_date(c) -> Column:
    """ISO 'yyyy-MM-dd' text (or a date) to DATE; NULL when unreadable."""
    return F.try_to_date(_col(c).cast("string"), "yyyy-MM-dd")


def date_label(d) -> Column:
    """Day-month-year label, e.g. 09-07-2025."""
    return F.date_format(_col(d), "dd-MM-yyyy")


def money_label(x, prefix: str = MONEY_PREFIX) -> Column:
    """Prefix plus the value rounded half-to-even with comma thousands."""
    x = _col(x)
    return F.when(x.isNotNull(), F.concat(F.lit(prefix), F.format_number(F.bround(x.cast("double"), 0), 0)))


def marker_radius(job_count, scale: int = 2000) -> Column:
    return _col(job_count).cast("long") * F.lit(scale).cast("long")


def round_half_even_2(x) -> Column:
    """rint(x * 100) / 100: two decimals, halves to the even neighbour."""
    return F.rint(_col(x) * 100) / 100
