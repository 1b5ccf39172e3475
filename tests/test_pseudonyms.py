"""Tokens stand for names one to one, depend on the secret, and leave no trace of it in the plan."""

from __future__ import annotations

from storeledger.plans import pseudonyms
from tests.test_loads import write_tables


def test_tokens(spark, scratch_dir):
    names = [("ANA", "ANA"), ("ana", "ANA"), ("ANA ", "RUI"), ("", "RUI"), ("ANA", "EVA")]  # made-up sellers and customers
    history = [(seller, customer, "Pix", "05/03/2024", str(i), "R$ 1,00", "R$ 0,10", "R$ 0,01", f"b{i}") for i, (customer, seller) in enumerate(names)]
    tables = write_tables(spark, scratch_dir, seller_history=[*history, (None, None, *history[0][2:8], "b9")], seller_batches=[])

    def tokens(secret):
        df = pseudonyms.pseudonymous_sales(spark, tables, secret)
        assert secret not in df._jdf.queryExecution().toString() and not {"cliente", "vendedor", "numero_venda"} & set(df.columns)
        return {r["filial"]: (r["customer_token"], r["seller_token"]) for r in df.collect()}

    first, other = tokens("a secret made up for the test"), tokens("another one")
    assert first == tokens("a secret made up for the test")
    for place, distinct in ((0, 5), (1, 4)):
        assert len({t[place] for t in first.values()}) == distinct
    assert first["b0"][0] == first["b4"][0] and first["b0"][1] == first["b1"][1]
    assert not {t for pair in first.values() for t in pair} & {t for pair in other.values() for t in pair}
    assert first["b0"][0] != first["b0"][1] and all(t for pair in first.values() for t in pair)
