"""Refresh of the bank warehouse that builds only what has new raw data behind it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.bank import warehouse as wh
from quarry.sources.sinks import clear_replaced, fingerprint, save_if_changed

CUSTOMERS, ACCOUNTS, TRANSACTIONS = "bank_customers", "bank_accounts", "bank_txns"


def refresh_warehouse(spark: SparkSession, raw: Mapping[str, DataFrame], layer: str) -> list[tuple[str, bool, int]]:
    """Bring the warehouse in ``layer`` up to the raw tables; returns (table, built, rows) for each of its tables.

    A table is built when it is missing or when a raw table behind it holds other rows than at its
    last build; the order of the rows doesn't matter. Replaced versions are removed
    unless someone still reads them.
    """
    known = {name: fingerprint(raw[name]) for name in (CUSTOMERS, ACCOUNTS, TRANSACTIONS)}
    table = lambda name: spark.table(f"`{layer}`.`{name}`")
    plan = {
        "stg_customers": ([CUSTOMERS], lambda: wh.stage_customers(raw[CUSTOMERS])),
        "stg_accounts": ([ACCOUNTS], lambda: wh.stage_accounts(raw[ACCOUNTS])),
        "stg_transactions": ([TRANSACTIONS], lambda: wh.stage_transactions(raw[TRANSACTIONS])),
        "dim_date": ([], lambda: wh.dim_date(spark)),
        "dim_account": ([ACCOUNTS], lambda: wh.dim_account(table("stg_accounts"))),
        "dim_customer": ([CUSTOMERS], lambda: wh.dim_customer_scd2(raw[CUSTOMERS])),
        "fact_transactions": ([CUSTOMERS, ACCOUNTS, TRANSACTIONS], lambda: wh.fact_transactions(
            table("stg_transactions"), table("dim_account"), table("dim_customer"))),
    }
    done = []
    for name, (behind, build) in plan.items():
        done.append((name, *save_if_changed(spark, layer, name, " ".join(known[source] for source in behind), build)))
        clear_replaced(spark, layer, name)
    return done
