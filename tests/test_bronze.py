"""Landing of delivered files in the Bronze layer."""

from __future__ import annotations

import os

from storeledger.sources import bronze


def test_files_land_once_under_their_branch_and_day(spark, scratch_dir):
    drop = os.path.join(scratch_dir, "drop")
    # Invented bodies: landing does not look inside.
    files = {
        "venda_vendedores/centro/venda_vendedores_2024-03-05.pdf": b"%PDF one",
        "venda_vendedores/venda_vendedores_2024-03-06.pdf": b"%PDF two",
        "venda_detalhado/centro/venda_detalhada_2024-03-05.xlsx": b"PK three",
        "notes.txt": b"not a report",
    }
    for name, body in files.items():
        os.makedirs(os.path.dirname(os.path.join(drop, name)), exist_ok=True)
        with open(os.path.join(drop, name), "wb") as fh:
            fh.write(body)

    bronze_dir = os.path.join(scratch_dir, "bronze")
    landed = bronze.land_files(spark, drop, bronze_dir)
    assert sorted((r["dataset"], r["filial"], str(r["load_date"])) for r in landed.collect()) == [
        ("venda_detalhado", "centro", "2024-03-05"), ("venda_vendedores", "centro", "2024-03-05"),
        ("venda_vendedores", "default", "2024-03-06")]
    assert [r["path"].endswith("notes.txt") for r in bronze.unrecognised_files(spark, drop).collect()] == [True]
    # Landing again adds nothing.
    bronze.land_files(spark, drop, bronze_dir)
    assert spark.read.parquet(bronze_dir).count() == 3
