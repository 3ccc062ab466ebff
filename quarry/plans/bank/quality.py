"""Raw bank table audits: key rules per table and orphaned references."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.operators.audit import key_rule_counts, orphans, rules_to_rows

RULES = {"null_key": "null_key", "repeated_key": "repeated_key", "conflicting_key": "conflicting_key"}


def bank_constraint_audit(customers: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Nine rows: NULL, repeated and conflicting keys for each raw table.

    Customer keys are checked within each load, since every load repeats the
    customers it carries.
    """
    parts = [
        rules_to_rows(
            key_rule_counts(customers, "customer_id", scope=["loaded_at"], conflicts=True),
            "bank_customers", RULES,
        ),
        rules_to_rows(key_rule_counts(accounts, "account_number", conflicts=True), "bank_accounts", RULES),
        rules_to_rows(key_rule_counts(txns, "transaction_id", conflicts=True), "bank_txns", RULES),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def bank_orphan_audit(customers: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Accounts whose customer never appears; transactions whose account never appears."""
    return orphans(
        accounts, customers, "bank_accounts", "account_number", "customer_id", "customer_id", distinct=True
    ).unionByName(
        orphans(txns, accounts, "bank_txns", "transaction_id", "account_number", "account_number",
                distinct=True)
    )
