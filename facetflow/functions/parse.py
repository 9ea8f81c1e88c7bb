"""Lenient and strict readers for the tracker's text fields.

Lenient readers turn unreadable text into NULL; strict readers fail the job,
through ``raise_error``, so the behaviour does not depend on the session's
ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetflow.functions.text import col_of, nullif_empty, utrim

# Patterns end in \z: in Spark's expressions $ also matches before a final line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Wall-clock text: date with one- or two-digit month and day, space or 'T',
# one- or two-digit hour, then minutes, seconds and an optional fraction.
LOCAL_TIME_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def strict_long(text: Column, what: str) -> Column:
    """Integer text (surrounding white space allowed) to bigint, or fail.

    NULL stays NULL; anything else that is not an integer raises an error
    naming ``what``, which fails the whole job.
    """
    t = utrim(text)
    value = F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
    return F.when(text.isNull(), F.lit(None).cast("bigint")).when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"not an integer in {what}: "), text)).cast("bigint")
    )


def integer_of(t: Column) -> Column:
    """Integer text to bigint, else NULL."""
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def decimal_of(t: Column) -> Column:
    """Plain decimal text (sign, digits, at most one '.') to double, else NULL."""
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def rounded_of(t: Column) -> Column:
    """Plain decimal text rounded half away from zero to bigint, else NULL."""
    return F.round(decimal_of(t), 0).try_cast("bigint")


def wall_time_of(t: Column) -> Column:
    """Trimmed wall-clock text to timestamp_ntz, else NULL."""
    return F.when(t.rlike(LOCAL_TIME_TEXT), t.try_cast("timestamp_ntz"))


def order_number(text: Column | str) -> Column:
    """Trimmed decimal text rounded half away from zero, else NULL ('100.0' is 100)."""
    return rounded_of(utrim(col_of(text)))


def user_number(text: Column | str) -> Column:
    """Trimmed user id: NULL for '', '-' and non-integers."""
    return integer_of(utrim(col_of(text)))


def store_number(text: Column | str) -> Column:
    """Store id text read as an integer, else NULL."""
    return integer_of(col_of(text))


def local_wall_time(text: Column | str) -> Column:
    """Visitor wall-clock text to timestamp_ntz; other shapes and offsets give NULL."""
    return wall_time_of(utrim(col_of(text)))


def storefront(url: Column | str) -> Column:
    """Upper-cased first host-suffix capture of '\\.([a-z]+)/', else NULL."""
    return F.upper(nullif_empty(F.regexp_extract(col_of(url), r"\.([a-z]+)/", 1)))


# Event ids are 12-byte object ids written as 24 hex digits; their first four
# bytes are the insert time in whole seconds since the epoch.
OBJECT_ID_TEXT = r"^[0-9a-fA-F]{24}\z"


def id_arrival_seconds(text: Column | str) -> Column:
    """Insert time (epoch seconds) carried by an object-id event id, else NULL."""
    t = col_of(text)
    return F.when(t.rlike(OBJECT_ID_TEXT), F.conv(F.substring(t, 1, 8), 16, 10).cast("bigint"))


def normalized_price_text(price: Column | str) -> Column:
    """Rewrite a mixed-locale price so that '.' is the only decimal mark.

    The first step that applies wins: missing or blank gives '0'; commas
    without dots become dots; a comma after the first dot means dots group
    thousands; a dot after the first comma (or no comma) means commas group
    thousands; anything else is left as it is.
    """
    p = col_of(price)
    comma = F.instr(p, ",")
    dot = F.instr(p, ".")
    return (
        F.when(p.isNull() | (utrim(p) == ""), F.lit("0"))
        .when((comma > 0) & (dot == 0), F.regexp_replace(p, ",", "."))
        .when((dot > 0) & (comma > dot), F.regexp_replace(F.regexp_replace(p, r"\.", ""), ",", "."))
        .when((dot > 0) & ((comma == 0) | (dot > comma)), F.regexp_replace(p, ",", ""))
        .otherwise(p)
    )


def price_value(price: Column | str) -> Column:
    """Numeric value of a cart price text; NULL when it cannot be read."""
    return decimal_of(normalized_price_text(price))


# Characters removed from currency texts: digits, ',', '.', white space,
# apostrophe and right single quotation mark.
CURRENCY_NOISE = r"[0-9,.\p{IsWhite_Space}'’]+"
# The same without '.', used on the rate sheet (its symbols keep their dots).
RATE_SYMBOL_NOISE = r"[0-9,\p{IsWhite_Space}'’]+"


def cleaned_currency(text: Column | str) -> Column:
    """Remove amount characters from a cart currency text, then trim."""
    return utrim(F.regexp_replace(col_of(text), CURRENCY_NOISE, ""))


def cleaned_rate_symbol(text: Column | str) -> Column:
    """Rate-sheet symbol without digits, commas, spaces and apostrophes, trimmed."""
    return utrim(F.regexp_replace(col_of(text), RATE_SYMBOL_NOISE, ""))


# Storefront-specific symbol rules: (storefronts, cleaned symbols, resolved
# symbol).  A storefront of None means a URL without a storefront suffix.
CURRENCY_RULES: list[tuple[tuple[str | None, ...], tuple[str, ...], str]] = [
    (("MX",), ("MXN$",), "MXN"),
    (("AR",), ("$",), "AR$"),
    (("HK",), ("HKD$", "$"), "HK$"),
    (("NO",), ("kr",), "NOkr"),
    (("SE",), ("kr",), "SEKr"),
    (("DK",), ("kr",), "DKkr"),
    ((None,), ("kr",), "SEKr"),
    (("CN",), ("\uffe5",), "CN\uffe5"),
    (("JP",), ("\uffe5",), "JP\uffe5"),
    (("DE",), ("",), "€"),
    (("AE",), ("",), "AED"),
    (("ZA",), ("",), "ZAR"),
    (("RO",), ("",), "RON"),
    (("EC", "PR"), ("USD$",), "$"),
]


def resolved_currency(front: Column, cleaned: Column, rules=CURRENCY_RULES) -> Column:
    """Disambiguate a cleaned symbol by storefront; unlisted pairs keep it."""
    expr = None
    for fronts, symbols, result in rules:
        named = [f for f in fronts if f is not None]
        cond = None
        if named:
            cond = front.isin(*named)
        if None in fronts:
            cond = front.isNull() if cond is None else (cond | front.isNull())
        cond = cond & cleaned.isin(*symbols)
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return expr.otherwise(cleaned)
