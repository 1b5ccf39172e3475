"""Column expressions shared by the operators and jobs."""

from storeledger.functions.branches import branch_prefix, branch_slug, object_key
from storeledger.functions.headers import header_name, header_text
from storeledger.functions.text import compact_upper, first_column, second_column, strip_ws
from storeledger.functions.values import (
    br_date,
    digits,
    is_valid_br_date,
    parse_money,
    sale_day_key,
)

__all__ = [
    "br_date",
    "branch_prefix",
    "branch_slug",
    "compact_upper",
    "first_column",
    "header_name",
    "header_text",
    "digits",
    "is_valid_br_date",
    "object_key",
    "parse_money",
    "sale_day_key",
    "second_column",
    "strip_ws",
]
