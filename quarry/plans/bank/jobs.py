"""Bank jobs: each takes ``(spark, data_dir)`` and reads the raw landing tables there.

Layers: ``raw`` (landing), ``staging`` (one row per key), ``warehouse``
(dimensions) and ``mart`` (facts and reports). Every derived table is replaced
on rerun, never appended to.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.running import in_blocks
from quarry.plans.bank import history, quality, warehouse as wh
from quarry.session import configure
from quarry.sources.sinks import (
    ensure_layer,
    save_table,
    save_table_counted,
)
from quarry.sources.tables import read_table

LAYERS = ["raw", "staging", "warehouse", "mart"]


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row per customer (smallest by name, city, segment within the load), written to staging."""
    staged = wh.stage_customers(_raw(spark, data_dir, "bank_customers"))
    return save_table(staged, "staging", "stg_customers")


def stage_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account, then only 'Active' ones, written to staging."""
    staged = wh.stage_accounts(_raw(spark, data_dir, "bank_accounts"))
    return save_table(staged, "staging", "stg_accounts")


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction, then only 'Completed' ones, written to staging."""
    staged = wh.stage_transactions(_raw(spark, data_dir, "bank_txns"))
    return save_table(staged, "staging", "stg_transactions", bucket_by=["account_number"])


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged accounts with a stable surrogate key, written as the account dimension."""
    dim = wh.dim_account(wh.stage_accounts(_raw(spark, data_dir, "bank_accounts")))
    return save_table(dim, "warehouse", "dim_account")


def dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 customer dimension over all loads, written as the customer dimension."""
    dim = wh.dim_customer_scd2(_raw(spark, data_dir, "bank_customers"))
    return save_table(dim, "warehouse", "dim_customer")


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions with account, active-customer and date keys, written as the fact."""
    fact = wh.fact_transactions(
        wh.stage_transactions(_raw(spark, data_dir, "bank_txns")),
        wh.dim_account(wh.stage_accounts(_raw(spark, data_dir, "bank_accounts"))),
        wh.dim_customer_scd2(_raw(spark, data_dir, "bank_customers")),
    )
    return save_table(fact, "mart", "fact_transactions")


def fact_monthly_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed transactions, amounts and fees per calendar month and customer segment."""
    customers = wh.dim_customer_scd2(_raw(spark, data_dir, "bank_customers"))
    fact = wh.fact_transactions(
        wh.stage_transactions(_raw(spark, data_dir, "bank_txns")),
        wh.dim_account(wh.stage_accounts(_raw(spark, data_dir, "bank_accounts"))),
        customers,
    )
    return wh.fact_monthly_by_segment(fact, wh.dim_date(spark), customers)


def bank_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw -> staging -> dimensions -> fact; each layer is read back from the one written before.

    Returns one row per written table with its row count (observed while
    writing). Reruns replace every derived table, so counts never grow.
    """
    configure(spark)
    for layer in LAYERS:
        ensure_layer(spark, layer)
    counts = {}
    stg_c, counts["stg_customers"] = save_table_counted(
        wh.stage_customers(_raw(spark, data_dir, "bank_customers")), "staging", "stg_customers")
    stg_a, counts["stg_accounts"] = save_table_counted(
        wh.stage_accounts(_raw(spark, data_dir, "bank_accounts")), "staging", "stg_accounts")
    stg_t, counts["stg_transactions"] = save_table_counted(
        wh.stage_transactions(_raw(spark, data_dir, "bank_txns")), "staging", "stg_transactions")
    _, counts["dim_date"] = save_table_counted(wh.dim_date(spark), "warehouse", "dim_date")
    d_acc, counts["dim_account"] = save_table_counted(wh.dim_account(stg_a), "warehouse", "dim_account")
    d_cust, counts["dim_customer"] = save_table_counted(
        wh.dim_customer_scd2(_raw(spark, data_dir, "bank_customers")), "warehouse", "dim_customer")
    _, counts["fact_transactions"] = save_table_counted(
        wh.fact_transactions(stg_t, d_acc, d_cust), "mart", "fact_transactions")
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def scd2_apply_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every customer load that the stored Type 2 dimension has not seen.

    A new store starts with all loads before the newest one. Only buckets with new or changed
    customers are written again; a rerun finds no load left and changes nothing.
    """
    raw = _raw(spark, data_dir, "bank_customers")
    # The dimension's state belongs to one raw source.
    name = f"dim_customer_history_{hashlib.md5(data_dir.encode()).hexdigest()[:10]}"
    if not history.is_stored(spark, "warehouse", name):
        newest = raw.agg(F.max("loaded_at")).first()[0]
        history.apply_loads(raw.where(F.col("loaded_at") < F.lit(newest)), "warehouse", name)
    history.apply_loads(raw, "warehouse", name)
    return history.read_history(spark, "warehouse", name)


def transaction_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension with the completed transactions of each day."""
    return wh.transaction_calendar(wh.dim_date(spark), wh.stage_transactions(_raw(spark, data_dir, "bank_txns")))


def _staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (wh.stage_transactions(_raw(spark, data_dir, "bank_txns")),
            wh.stage_accounts(_raw(spark, data_dir, "bank_accounts")))


def transaction_customer_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed transactions with the customer's name, city and segment as of the transaction."""
    customers = wh.dim_customer_scd2(_raw(spark, data_dir, "bank_customers"))
    return wh.transaction_customer_at_time(*_staged(spark, data_dir), customers)


def account_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement per active account, quiet months included."""
    return wh.account_monthly_statement(*_staged(spark, data_dir))


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer load: customers that appeared for the first time or changed, by attribute."""
    return wh.customer_change_log(wh.dim_customer_scd2(_raw(spark, data_dir, "bank_customers")))


def bank_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, repeated and conflicting keys of the raw bank tables (nine rows)."""
    return quality.bank_constraint_audit(
        *[_raw(spark, data_dir, t) for t in ("bank_customers", "bank_accounts", "bank_txns")]
    )


def bank_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw accounts whose customer never appears and transactions whose account never appears."""
    return quality.bank_orphan_audit(
        *[_raw(spark, data_dir, t) for t in ("bank_customers", "bank_accounts", "bank_txns")]
    )


def transaction_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed transactions numbered in time order, with the running total of their amounts.

    The transactions are written in ranges of that order first, which fixes the ranges' borders.
    """
    staged = wh.stage_transactions(_raw(spark, data_dir, "bank_txns"))
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return wh.transaction_journal(save_table(in_blocks(staged, wh.journal_order(), blocks), "staging", "journal_entries"))
