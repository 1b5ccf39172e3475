"""Seller sales for outside readers, with people replaced by stable tokens."""

from __future__ import annotations

import hmac
import os
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.plans.gold import typed_gold

# Environment variable that holds the secret of the registered query.
SECRET_VARIABLE = "STORELEDGER_TOKEN_SECRET"


def name_token(name: Column, role: str, secret: str) -> Column:
    """A token for a name: equal for equal names in the same role, and not to be guessed without the secret.

    A keyed digest (HMAC-SHA-256).  It is computed in Python because Spark writes the
    literals of an expression into query plans and event logs, where the
    secret must not appear.
    """
    key = hmac.digest(secret.encode(), role.encode(), "sha256")

    @F.pandas_udf("string")
    def token(names: pd.Series) -> pd.Series:
        # A missing name differs from every text, the empty one included.
        return names.map(lambda n: hmac.digest(key, b"-" if n is None else b"=" + n.encode(), "sha256").hex())

    return token(name)


def pseudonymous_sales(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Gold seller sales without names: customers and sellers are tokens.

    The secret comes from the caller or from ``STORELEDGER_TOKEN_SECRET``.  With
    neither, a random one is used once: tokens then match within this result only.
    """
    secret = secret or os.environ.get(SECRET_VARIABLE) or secrets.token_hex(32)
    return typed_gold(spark, tables_dir).select(
        "filial", "tipo_venda", "sale_date", "amount", "seller_commission", "supervisor_commission",
        name_token(F.col("cliente"), "customer", secret).alias("customer_token"),
        name_token(F.col("vendedor"), "seller", secret).alias("seller_token"),
    )
