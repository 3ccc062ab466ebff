"""Bank warehouse builders (pure DataFrame transformations).

Staging keeps one row per business key. "One row per key" is a grouped
``min`` over an ordering struct (see ``quarry.operators.keyed``), so repeated
or hot keys are reduced on the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalars import date_key, stable_key
from quarry.operators.keyed import attach_per_key, first_per_key
from quarry.operators.running import running_totals

OPEN_END = "9999-12-31 23:59:59"
TRACKED = ["full_name", "city", "segment"]
CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "full_name", "city", "segment", "valid_from", "valid_to",
    "is_active",
]


# ---------------------------------------------------------------- staging

def stage_customers(raw: DataFrame) -> DataFrame:
    """Per customer: the row of its latest load; within it the smallest by name, city, segment."""
    keyed = raw.where(F.col("customer_id").isNotNull())
    return first_per_key(keyed, ["customer_id"], [("loaded_at", "desc"), *TRACKED])


def stage_accounts(raw: DataFrame) -> DataFrame:
    """One row per account number, then only accounts whose chosen row is exactly 'Active'."""
    keyed = raw.where(F.col("account_number").isNotNull())
    chosen = first_per_key(keyed, ["account_number"], ["customer_id", "currency", "open_date", "status"])
    return chosen.where(F.col("status") == "Active")


def stage_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction id, then only those whose chosen row is exactly 'Completed'."""
    keyed = raw.where(F.col("transaction_id").isNotNull())
    order = ["account_number", "txn_timestamp", "type", "status", "amount", "fee_amount"]
    chosen = first_per_key(keyed, ["transaction_id"], order)
    return chosen.where(F.col("status") == "Completed")


# ---------------------------------------------------------------- dimensions

def dim_date(spark: SparkSession, start: str = "2020-01-01", end: str = "2030-12-31") -> DataFrame:
    """Calendar dimension, one row per day from ``start`` to ``end`` inclusive.

    Days come from ``spark.range`` (parallel, no single-row explode). Weekdays
    number Sunday as 1; weekends are Saturday and Sunday; no holiday calendar.
    """
    n = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(n + 1).select(d.alias("full_date")).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.dayofmonth("full_date").cast("bigint").alias("day_of_month"),
        F.month("full_date").cast("bigint").alias("month_number"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").cast("bigint").alias("quarter"),
        F.year("full_date").cast("bigint").alias("year"),
        F.dayofweek("full_date").cast("bigint").alias("day_of_week_number"),
        F.date_format("full_date", "EEEE").alias("day_of_week_name"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def transaction_calendar(calendar: DataFrame, staged_txns: DataFrame) -> DataFrame:
    """Every day of the calendar with its completed transactions, amounts and fees (UTC days)."""
    daily = staged_txns.groupBy(F.to_date("txn_timestamp").alias("full_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("decimal(28,2)").alias("amount_sum"),
        F.sum("fee_amount").cast("decimal(28,2)").alias("fee_sum"),
    )
    return calendar.join(daily, "full_date", "left").select(
        *calendar.columns, F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"), "amount_sum", "fee_sum")


def account_key(account_number) -> F.Column:
    return stable_key(F.lit("account"), account_number)


def customer_key(customer_id, valid_from) -> F.Column:
    return stable_key(F.lit("customer"), customer_id, F.unix_micros(valid_from))


def dim_account(staged_accounts: DataFrame) -> DataFrame:
    """Staged accounts with a stable surrogate key; no history."""
    return staged_accounts.select(account_key(F.col("account_number")).alias("account_key"), "*")


def representative_rows(raw_customers: DataFrame) -> DataFrame:
    """Per (customer, load): the smallest row by name, city, segment (NULLs last)."""
    keyed = raw_customers.where(F.col("customer_id").isNotNull())
    return first_per_key(keyed, ["customer_id", "loaded_at"], TRACKED)


def _attrs_equal(prefix_a: str, prefix_b: str) -> F.Column:
    cond = F.lit(True)
    for c in TRACKED:
        cond = cond & F.col(f"{prefix_a}{c}").eqNullSafe(F.col(f"{prefix_b}{c}"))
    return cond


def dim_customer_scd2(raw_customers: DataFrame) -> DataFrame:
    """Type 2 customer dimension over every load.

    Walking each customer's loads in time order, a load opens a new version
    when its tracked attributes differ (null-safely, exactly) from the previous
    load's, which are the open version's. Windows are per customer over one
    row per load, so their size is bounded by the number of loads, not by data
    volume.
    """
    rep = representative_rows(raw_customers)
    by_load = Window.partitionBy("customer_id").orderBy("loaded_at")
    prev = rep.select(
        "*", *[F.lag(c).over(by_load).alias(f"prev_{c}") for c in TRACKED],
        F.row_number().over(by_load).alias("_k"),
    )
    starts = prev.where((F.col("_k") == 1) | ~_attrs_equal("", "prev_"))
    nxt = F.lead("loaded_at").over(by_load)
    return starts.select(
        customer_key(F.col("customer_id"), F.col("loaded_at")).alias("customer_key"),
        "customer_id", *TRACKED,
        F.col("loaded_at").alias("valid_from"),
        F.coalesce(nxt, F.lit(OPEN_END).cast("timestamp")).alias("valid_to"),
        nxt.isNull().alias("is_active"),
    )


def scd2_apply(dim: DataFrame, loads: DataFrame) -> DataFrame:
    """Apply one or more customer loads to a Type 2 dimension, in ``loaded_at`` order.

    Per customer, the active version is the starting state; each later load
    opens a new version when its tracked attributes differ (null-safely) from
    the version open at that time, and that version closes when the next one
    opens. New customers get a first version; absent customers keep theirs.

    Loads not later than a customer's active ``valid_from`` are ignored, so
    replaying a load (or an older one) changes nothing. Untouched versions keep
    their keys. The window per customer spans its active version plus the
    loads in this batch, so its size is bounded by the batch's load count.
    The result is a whole new dimension, which the caller writes to a new
    location.
    """
    rep = representative_rows(loads)
    active = dim.where(F.col("is_active")).select(
        "customer_id", F.col("valid_from").alias("_cur_from"), F.col("customer_key").alias("_cur_key")
    )
    fresh = rep.join(active, "customer_id", "left").where(
        F.col("_cur_from").isNull() | (F.col("loaded_at") > F.col("_cur_from"))
    ).select("customer_id", "loaded_at", *TRACKED, F.lit(False).alias("_seed"))
    seeds = dim.where(F.col("is_active")).select(
        "customer_id", F.col("valid_from").alias("loaded_at"), *TRACKED, F.lit(True).alias("_seed")
    )
    by_time = Window.partitionBy("customer_id").orderBy("loaded_at")
    walked = seeds.unionByName(fresh).select(
        "*", *[F.lag(c).over(by_time).alias(f"prev_{c}") for c in TRACKED],
        F.row_number().over(by_time).alias("_k"),
    )
    starts = walked.where(F.col("_seed") | (F.col("_k") == 1) | ~_attrs_equal("", "prev_"))
    nxt = F.lead("loaded_at").over(by_time)
    chained = starts.select("*", nxt.alias("_next"))
    new_versions = chained.where(~F.col("_seed")).select(
        customer_key(F.col("customer_id"), F.col("loaded_at")).alias("customer_key"),
        "customer_id", *TRACKED,
        F.col("loaded_at").alias("valid_from"),
        F.coalesce(F.col("_next"), F.lit(OPEN_END).cast("timestamp")).alias("valid_to"),
        F.col("_next").isNull().alias("is_active"),
    )
    expired = chained.where(F.col("_seed") & F.col("_next").isNotNull()).select(
        "customer_id", F.col("loaded_at").alias("valid_from"), F.col("_next").alias("_expire_at")
    )
    kept = dim.join(expired, ["customer_id", "valid_from"], "left").select(
        "customer_key", "customer_id", *TRACKED, "valid_from",
        F.coalesce("_expire_at", "valid_to").alias("valid_to"),
        (F.col("is_active") & F.col("_expire_at").isNull()).alias("is_active"),
    )
    return kept.unionByName(new_versions).select(*CUSTOMER_COLUMNS)


def customer_change_log(dim: DataFrame) -> DataFrame:
    """Per load time that opened versions: new customers, changed customers and which
    attributes changed (each compared null-safely with the customer's previous version).

    The window runs per customer over its versions, one per load that changed it.
    """
    by_time = Window.partitionBy("customer_id").orderBy("valid_from")
    prev = dim.select(
        "customer_id", "valid_from", *TRACKED,
        *[F.lag(c).over(by_time).alias(f"prev_{c}") for c in TRACKED],
        (F.row_number().over(by_time) == 1).alias("_first"),
    )

    def changed(c: str) -> F.Column:
        return F.count_if(~F.col("_first") & ~F.col(c).eqNullSafe(F.col(f"prev_{c}")))

    return prev.groupBy(F.col("valid_from").alias("loaded_at")).agg(
        F.count_if("_first").alias("new_customers"),
        F.count_if(~F.col("_first")).alias("changed_customers"),
        changed("full_name").alias("name_changes"),
        changed("city").alias("city_changes"),
        changed("segment").alias("segment_changes"),
    )


# ---------------------------------------------------------------- facts

def fact_transactions(
    staged_txns: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    first_day: str = "2020-01-01",
    last_day: str = "2030-12-31",
) -> DataFrame:
    """One row per staged transaction with account, current-customer and date keys.

    The customer key is that of the *active* version (the filter sits on the
    dimension side of the left join, so unmatched transactions survive). The
    date key is computed from the timestamp and kept only inside the calendar
    range, which is what a join to the date dimension would give.
    """
    acc = accounts.select("account_number", "account_key", F.col("customer_id").alias("_acc_cust"))
    cur = customers.where(F.col("is_active")).select(
        F.col("customer_id").alias("_acc_cust"), "customer_key"
    )
    day = F.to_date("txn_timestamp")
    in_range = day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    # Dimension rows are attached with salted joins: one account or customer may own a
    # large share of all transactions.
    salt = F.col("transaction_id")
    per_account = staged_txns.groupBy("account_number").agg(F.count(F.lit(1)).alias("_n"))
    per_customer = per_account.join(acc, "account_number").groupBy("_acc_cust").agg(F.sum("_n").alias("_n"))
    with_account = attach_per_key(staged_txns, acc, ["account_number"], salt_by=salt, counts=per_account)
    with_customer = attach_per_key(with_account, cur, ["_acc_cust"], salt_by=salt, counts=per_customer)
    return with_customer.select(
        "account_key",
        "customer_key",
        F.when(in_range, date_key("txn_timestamp")).alias("date_key"),
        "transaction_id", "type", "status", "amount", "fee_amount",
    )


def fact_monthly_by_segment(fact: DataFrame, dates: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed transactions per calendar month and linked customer segment.

    Transactions are totalled per month and customer before they meet the customer
    dimension, so a busy customer, or the transactions without one, are a few rows in
    that join. The date dimension has a fixed, small size (one row per calendar day) and is broadcast.
    """
    cal = F.broadcast(dates.select("date_key", "year", "month_number"))
    seg = customers.select("customer_key", "segment")
    month = ["year", "month_number"]
    per_customer = fact.join(cal, "date_key", "left").groupBy(*month, "customer_key").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("amount_sum"), F.sum("fee_amount").alias("fee_sum"))
    total = lambda column: F.sum(column).cast(per_customer.schema[column].dataType).alias(column)
    return per_customer.join(seg, "customer_key", "left").groupBy(*month, "segment").agg(
        total("txn_count"), total("amount_sum"), total("fee_sum"))


# ---------------------------------------------------------------- reports

def transaction_customer_at_time(staged_txns: DataFrame, staged_accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Each completed transaction with its customer as the history had it at that moment.

    A customer's versions, at most one per load, travel as a list with each of its
    accounts, so one salted join attaches them and the version in force is picked from the
    list. Where none was in force, its columns are NULL; later values never fill the gap.
    """
    version = F.struct(*TRACKED, "valid_from", "valid_to")
    history = customers.groupBy("customer_id").agg(F.collect_list(version).alias("versions"))
    owners = staged_accounts.select("account_number", "customer_id").join(history, "customer_id", "left")
    at = F.col("txn_timestamp")
    in_force = F.filter("versions", lambda v: (v["valid_from"] <= at) & (at < v["valid_to"]))
    columns = ["transaction_id", "txn_timestamp", "amount"]
    owned = attach_per_key(
        staged_txns.select(*columns, "account_number"), owners, ["account_number"], salt_by=F.col("transaction_id"))
    return owned.withColumn("version", F.get(in_force, F.lit(0))).select(
        *columns, "customer_id", *[f"version.{c}" for c in TRACKED], "version.valid_from")


def account_monthly_statement(staged_txns: DataFrame, staged_accounts: DataFrame) -> DataFrame:
    """Opening balance, money in and out, fees and closing balance per active account and month.

    Transactions are totalled per account and month first, so the running balance passes
    over a few rows per account. Each month with transactions then also yields the quiet
    months up to the next one. Fees are shown and do not change the balance.
    """
    amount = F.col("amount")
    money = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)")
    active = staged_txns.where("txn_timestamp IS NOT NULL").groupBy(
        "account_number", F.trunc("txn_timestamp", "month").alias("active_month")
    ).agg(
        F.count(F.lit(1)).alias("transactions"), money(F.when(amount > 0, amount)).alias("money_in"),
        money(F.when(amount < 0, amount)).alias("money_out"), money("fee_amount").alias("fees"),
    )
    by_month = Window.partitionBy("account_number").orderBy("active_month")
    moved = F.col("money_in") + F.col("money_out")
    balanced = active.join(staged_accounts.select("account_number", "currency"), "account_number").withColumns({
        "closing_balance": F.sum(moved).over(by_month.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,2)"),
        "until": F.coalesce(F.add_months(F.lead("active_month").over(by_month), -1), "active_month"),
    })
    months = F.sequence("active_month", "until", F.expr("INTERVAL 1 MONTH"))
    quiet = F.col("quiet_months") > 0
    or_none = lambda name, kind: F.when(quiet, F.lit(0)).otherwise(F.col(name)).cast(kind).alias(name)
    return balanced.select("*", F.posexplode(months).alias("quiet_months", "month")).select(
        "account_number", "month", "currency", or_none("transactions", "bigint"),
        (F.col("closing_balance") - F.when(quiet, F.lit(0)).otherwise(moved)).cast("decimal(38,2)").alias("opening_balance"),
        *[or_none(name, "decimal(28,2)") for name in ("money_in", "money_out", "fees")], "closing_balance",
    )


def journal_order() -> list[F.Column]:
    """By time; transactions without one come last."""
    return [F.asc_nulls_last("txn_timestamp"), F.asc("transaction_id")]


def transaction_journal(in_order: DataFrame) -> DataFrame:
    """Journal entries numbered without gaps, with the running total of all amounts.

    ``in_order`` holds staged transactions dealt into ``block``s by ``journal_order``.
    """
    entries = running_totals(in_order, [], "block", journal_order(), {"entry_no": F.lit(1), "running_total": F.col("amount")})
    return entries.select(
        "entry_no", "transaction_id", "account_number", "txn_timestamp", "amount",
        F.coalesce("running_total", F.lit(0)).cast("decimal(38,2)").alias("running_total"))
