"""Typing of report text: money, business dates and the day key.

Seller data keeps every field as printed text.  These expressions give the
typed values used by reports, and the canonical day key used to decide which
history rows a reload replaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storeledger.functions.text import WHITESPACE_CHARS

MONEY = DecimalType(18, 2)
# A business date as printed in reports: dd/MM/yyyy with ASCII digits.
_BR_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_money(text: Column) -> Column:
    """``R$ 1.234,56`` -> 1234.56 as decimal(18,2), null when not a number.

    Removes ``R$``, all white space and the thousands dots, reads the comma
    as decimal point and rounds half up to cents.
    """
    # The comma becomes a point; dots and white space have no counterpart and go.
    cleaned = F.translate(F.replace(text, F.lit("R$"), F.lit("")), ",." + WHITESPACE_CHARS, ".")
    return F.when(cleaned.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), cleaned.try_cast(MONEY))


def is_valid_br_date(text: Column) -> Column:
    """True for a real calendar date written dd/MM/yyyy, false otherwise, null for null."""
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        text.rlike(_BR_DATE_SHAPE) & F.try_to_date(text, "dd/MM/yyyy").isNotNull()
    )


def br_date(text: Column) -> Column:
    """dd/MM/yyyy text as a date, null when it is not a valid calendar date."""
    return F.when(text.rlike(_BR_DATE_SHAPE), F.try_to_date(text, "dd/MM/yyyy"))


def sale_day_key(text: Column) -> Column:
    """Canonical business-day key of a printed date.

    The ISO day ``yyyy-MM-dd`` when the text is a valid dd/MM/yyyy date, else
    the text itself; null or empty text gives null.  Comparing these keys
    makes a reload replace exactly the days it holds.
    """
    iso_day = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    return (
        F.when(br_date(text).isNotNull(), iso_day)
        .when(text.isNull() | (text == ""), F.lit(None).cast("string"))
        .otherwise(text)
    )


def digits(text: Column) -> Column:
    """Digits-only text without leading zeros, of any length, else null."""
    return F.when(text.rlike(r"^[0-9]+$"), F.regexp_replace(text, r"^0+(?=[0-9])", ""))


def number_text(num: Column) -> Column:
    """Plain decimal text of a number of any size: ``2024`` for 2024.0, ``0.0008`` for 8.0E-4."""
    # Nearly all numbers of a sheet are whole; the others take the long way, bound once by the lambda.
    is_whole = (F.abs(num) < 1e15) & (num == F.floor(num))
    other = F.get(F.transform(F.array(F.abs(num).cast("string")), _plain_digits), F.lit(0))
    finite = ~F.isnan(num) & (F.abs(num) < float("inf"))
    return (
        F.when(is_whole, F.floor(num).cast("string"))
        .when(~finite, num.cast("string"))
        .when(num < 0, F.concat(F.lit("-"), other))
        .otherwise(other)
    )


def _plain_digits(written: Column) -> Column:
    """A positive number's text without exponent: its figures with the point moved to its place."""
    mantissa = F.substring_index(written, "E", 1)
    whole = F.substring_index(mantissa, ".", 1)
    fraction = F.regexp_replace(F.substring_index(mantissa, ".", -1), "^0$", "")
    figures = F.concat(whole, fraction)
    exponent = F.when(F.contains(written, F.lit("E")), F.substring_index(written, "E", -1).try_cast("int")).otherwise(F.lit(0))
    point = F.length(whole) + exponent
    return (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), figures))
        .when(point >= F.length(figures), F.rpad(figures, point, "0"))
        .otherwise(F.concat(F.substring(figures, F.lit(1), point), F.lit("."), F.substring(figures, point + 1, F.length(figures))))
    )
