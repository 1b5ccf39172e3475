"""Column functions: branch slugs, object keys, money, dates and header names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storeledger.functions import (
    branch_prefix,
    branch_slug,
    header_name,
    is_valid_br_date,
    object_key,
    parse_money,
    sale_day_key,
)
from storeledger.functions.values import br_date, digits, number_text


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_branch_slug_and_prefix(spark):
    df = one_col(spark, [None, "", "default", "DEFAULT", "Centro", "São Paulo - 2", "001", "CENTRO"])
    rows = df.select("v", branch_slug(F.col("v")).alias("s")).select("v", "s", branch_prefix(F.col("s")).alias("p"))
    got = {r["v"]: (r["s"], r["p"]) for r in rows.collect()}
    assert got[None] == ("default", "") and got[""] == ("default", "")
    assert got["default"] == ("default", "") and got["DEFAULT"] == ("default", "")
    assert got["Centro"] == ("centro", "centro/") and got["CENTRO"] == ("centro", "centro/")
    assert got["São Paulo - 2"] == ("são_paulo___2", "são_paulo___2/")
    assert got["001"] == ("001", "001/")


def test_object_key(spark):
    df = spark.createDataFrame([("centro", dt.date(2024, 3, 5)), ("default", dt.date(2024, 3, 5))], "s string, d date")
    keys = [r[0] for r in df.select(object_key("venda_vendedores", "venda_vendedores", ".pdf", F.col("s"), F.col("d")))
            .collect()]
    assert keys == ["venda_vendedores/centro/venda_vendedores_2024-03-05.pdf",
                    "venda_vendedores/venda_vendedores_2024-03-05.pdf"]


def test_money(spark):
    df = one_col(spark, ["R$ 1.234,56", "R$0,5", "R$ ,.,", None, "R$ 1.234.567,891", "R$ 12,00", "abc"])
    got = [r[0] for r in df.select(parse_money(F.col("v"))).collect()]
    assert got == [Decimal("1234.56"), Decimal("0.50"), None, None, Decimal("1234567.89"), Decimal("12.00"), None]


def test_dates_and_day_key(spark):
    values = ["05/03/2024", "31/02/2024", None, "", " 05/03/2024", "2024-03-05", "5/3/2024"]
    df = one_col(spark, values).select(
        "v", br_date(F.col("v")).alias("d"), sale_day_key(F.col("v")).alias("k"), is_valid_br_date(F.col("v")).alias("ok")
    )
    got = {r["v"]: (r["d"], r["k"], r["ok"]) for r in df.collect()}
    assert got["05/03/2024"] == (dt.date(2024, 3, 5), "2024-03-05", True)
    assert got["31/02/2024"] == (None, "31/02/2024", False)
    assert got[None] == (None, None, None)
    assert got[""] == (None, None, False)
    assert got[" 05/03/2024"] == (None, " 05/03/2024", False)
    assert got["2024-03-05"] == (None, "2024-03-05", False)
    assert got["5/3/2024"] == (None, "5/3/2024", False)


def test_header_names(spark):
    df = spark.createDataFrame(
        [(" Data ", 0), ("Código", 1), ("Última Compra", 2), (None, 3), ("2024", 4), ("Filial", 5), ("%", 6),
         ("Valor %", 7), ("Descrição", 8)],
        "h string, i int",
    )
    got = [r[0] for r in df.select(header_name(F.col("h"), F.col("i"))).collect()]
    assert got == ["data", "c_digo", "ltima_compra", "unnamed_3", "2024", "filial", "", "valor", "descri_o"]


def test_number_text_is_plain_decimal_at_any_size(spark):
    cases = {
        12345678.5: "12345678.5", 0.0008: "0.0008", 1e15: "1" + "0" * 15, 1.5e22: "15" + "0" * 21,
        2024.0: "2024", -2.5: "-2.5", 0.0: "0", 0.5: "0.5", 1234567890123.25: "1234567890123.25",
    }
    got = {r["v"]: r["t"] for r in one_col(spark, list(cases), "v double").select("v", number_text(F.col("v")).alias("t")).collect()}
    assert got == cases


def test_digits_keep_long_sale_numbers(spark):
    rows = one_col(spark, ["0" * 3 + "9" * 25, "000", "12a", None]).select(digits(F.col("v"))).collect()
    assert [r[0] for r in rows] == ["9" * 25, "0", None, None]
