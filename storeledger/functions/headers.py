"""Workbook header normalisation.

Header cells become snake-case column names: the text is trimmed and
lower-cased, each run of characters outside ``a-z`` and ``0-9`` becomes one
``_`` and outer ``_`` are removed.  Accented letters are not folded but
replaced, so ``Descrição`` gives ``descri_o``.  A blank header at position
``i`` is named ``unnamed_i``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeledger.functions.text import strip_ws
from storeledger.functions.values import number_text


def header_text(cell: Column) -> Column:
    """Text of a header cell: its text, a number's decimal text, or a date-time's text."""
    return F.coalesce(cell.getField("text"), number_text(cell.getField("num")), cell.getField("at").cast("string"))


def header_name(text: Column, position: Column) -> Column:
    """Normalised column name of a header text at a 0-based position."""
    lowered = F.lower(strip_ws(text))
    snake = F.regexp_replace(F.regexp_replace(lowered, r"[^a-z0-9]+", "_"), r"^_+|_+$", "")
    return F.when(text.isNull(), F.concat(F.lit("unnamed_"), position.cast("string"))).otherwise(snake)
