"""Data checks on the staged table and the star schema.

A check returns its offending rows and passes when it returns none. The
staging checks are evaluated in a single scan: each row gets the array of
checks it fails, which is exploded for the row-level outputs and counted for
the report. Relationship checks are anti-joins of the fact against each
dimension's keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.operators.staging import STAGED_TRANSACTIONS_SQL
from payrisk.operators.star import (
    DIM_ACCOUNTS_SQL,
    DIM_TIME_SQL,
    DIM_TRANSACTION_TYPES_SQL,
    FACT_COLUMNS,
    FACT_TRANSACTIONS_SQL,
)
from payrisk.schema import FRAUD_LABELS, STAGED_COLUMNS, TRANSACTION_TYPES


@dataclass(frozen=True)
class RowCheck:
    name: str
    model: str
    column: str
    condition: Callable[[], Column]  # true on a row that fails; never NULL

    @property
    def failing(self) -> Column:
        return self.condition()


def not_null_check(column: str, model: str = "stg_transactions") -> RowCheck:
    return RowCheck(f"not_null_{column}", model, column, lambda: F.col(column).isNull())


def accepted_values_check(column: str, values: Sequence, model: str = "stg_transactions") -> RowCheck:
    # NULL passes: only a present value outside the list fails.
    return RowCheck(
        f"accepted_values_{column}",
        model,
        column,
        lambda: F.col(column).isNotNull() & ~F.col(column).isin(*values),
    )


NOT_NULL_CHECKS = (
    not_null_check("amount"),
    not_null_check("transaction_type"),
    not_null_check("origin_account"),
)
ACCEPTED_VALUES_CHECKS = (
    accepted_values_check("transaction_type", TRANSACTION_TYPES),
    accepted_values_check("is_fraud", FRAUD_LABELS),
)
STAGING_CHECKS = NOT_NULL_CHECKS + ACCEPTED_VALUES_CHECKS

# (check name, fact column, dimension key) for the three relationship checks.
RELATIONSHIPS = (
    ("relationships_transaction_type", "transaction_type"),
    ("relationships_origin_account", "origin_account"),
    ("relationships_step_hour", "step_hour"),
)


def failed_checks(checks: Sequence[RowCheck]) -> Column:
    """Array of the names of the checks a row fails, in the order given."""
    return F.filter(
        F.array(*[F.when(c.failing, F.lit(c.name)) for c in checks]), lambda x: x.isNotNull()
    )


def check_rows(stg: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """One row per (failing row, check): ``check_name`` and the 11 staged columns."""
    return stg.select(F.explode(failed_checks(checks)).alias("check_name"), *STAGED_COLUMNS)


def check_not_null(stg: DataFrame) -> DataFrame:
    """Staged rows with a NULL amount, type or origin account, once per failed check."""
    return check_rows(stg, NOT_NULL_CHECKS)


def check_accepted_values(stg: DataFrame) -> DataFrame:
    """Staged rows with a type outside the five, or a label other than 0 and 1."""
    return check_rows(stg, ACCEPTED_VALUES_CHECKS)


def quarantine_staging_rows(stg: DataFrame) -> DataFrame:
    """Every staged row with the staging checks it fails and whether it is rejected."""
    return stg.select(*STAGED_COLUMNS, failed_checks(STAGING_CHECKS).alias("reasons")).withColumn(
        "rejected", F.size("reasons") > 0
    )


def split_staged(stg: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged rows that pass all staging checks, and the others with the checks they fail as ``reasons``."""
    reasons = failed_checks(STAGING_CHECKS)
    return stg.where(F.size(reasons) == 0), stg.where(F.size(reasons) > 0).withColumn("reasons", reasons)


def _orphan_keys(fact: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    # Fact rows per key first (partial aggregation), then the keys the parent
    # lacks: the fact itself is never shuffled to find orphans.
    per_key = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return per_key.join(keys, key, "left_anti")


def _dimensions(type_dim: DataFrame, account_dim: DataFrame, time_dim: DataFrame) -> dict[str, DataFrame]:
    return {"transaction_type": type_dim, "origin_account": account_dim, "step_hour": time_dim}


def check_relationships(fact: DataFrame, type_dim: DataFrame, account_dim: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL type, account or hour is missing from its dimension.

    Orphan keys are found on per-key counts, then their rows are fetched. A healthy
    star has no or few such keys, which adaptive execution finds out before it joins.
    """
    dims = _dimensions(type_dim, account_dim, time_dim)
    failing = [
        fact.join(_orphan_keys(fact, dims[key], key), key, "left_semi").select(
            F.lit(name).alias("check_name"), *FACT_COLUMNS
        )
        for name, key in RELATIONSHIPS
    ]
    return reduce(DataFrame.unionByName, failing)


def staging_check_counts(stg: DataFrame) -> DataFrame:
    """Failing-row count per staging check, from one aggregate over the staged rows."""
    one = stg.agg(*[F.count_if(c.failing).alias(c.name) for c in STAGING_CHECKS])
    rows = F.array(
        *[
            F.struct(
                F.lit(c.model).alias("model"),
                F.lit(c.name).alias("check_name"),
                F.lit(c.column).alias("column_name"),
                F.col(c.name).cast("long").alias("failures"),
            )
            for c in STAGING_CHECKS
        ]
    )
    return one.select(F.inline(rows))


def relationship_check_counts(
    fact: DataFrame, type_dim: DataFrame, account_dim: DataFrame, time_dim: DataFrame
) -> DataFrame:
    """Failing-row count per relationship check, from per-key counts of the fact."""
    dims = _dimensions(type_dim, account_dim, time_dim)
    parts = []
    for name, key in RELATIONSHIPS:
        failures = _orphan_keys(fact, dims[key], key).agg(F.sum("rows").alias("failures"))
        parts.append(
            failures.select(
                F.lit("fct_transactions").alias("model"),
                F.lit(name).alias("check_name"),
                F.lit(key).alias("column_name"),
                F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def quality_report(
    stg: DataFrame, fact: DataFrame, type_dim: DataFrame, account_dim: DataFrame, time_dim: DataFrame
) -> DataFrame:
    """All eight checks: model, check, column, failures and whether it passed."""
    report = staging_check_counts(stg).unionByName(
        relationship_check_counts(fact, type_dim, account_dim, time_dim)
    )
    return report.withColumn("passed", F.col("failures") == 0)


# DuckDB SQL stating the expected result for the checks over the models built from the raw table.
_STAGED_LIST = ", ".join(STAGED_COLUMNS)
_FACT_LIST = ", ".join(FACT_COLUMNS)

CHECK_NOT_NULL_SQL = f"""
select 'not_null_amount' as check_name, {_STAGED_LIST} from ({STAGED_TRANSACTIONS_SQL}) s where amount is null
union all
select 'not_null_transaction_type', {_STAGED_LIST} from ({STAGED_TRANSACTIONS_SQL}) s where transaction_type is null
union all
select 'not_null_origin_account', {_STAGED_LIST} from ({STAGED_TRANSACTIONS_SQL}) s where origin_account is null
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
select 'accepted_values_transaction_type' as check_name, {_STAGED_LIST} from ({STAGED_TRANSACTIONS_SQL}) s
where transaction_type is not null
  and transaction_type not in ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT')
union all
select 'accepted_values_is_fraud', {_STAGED_LIST} from ({STAGED_TRANSACTIONS_SQL}) s
where is_fraud is not null and is_fraud not in (0, 1)
"""

CHECK_RELATIONSHIPS_SQL = f"""
select 'relationships_transaction_type' as check_name, {_FACT_LIST} from ({FACT_TRANSACTIONS_SQL}) f
where transaction_type is not null
  and transaction_type not in (select transaction_type from ({DIM_TRANSACTION_TYPES_SQL}) d
                               where transaction_type is not null)
union all
select 'relationships_origin_account', {_FACT_LIST} from ({FACT_TRANSACTIONS_SQL}) f
where origin_account is not null
  and origin_account not in (select origin_account from ({DIM_ACCOUNTS_SQL}) d where origin_account is not null)
union all
select 'relationships_step_hour', {_FACT_LIST} from ({FACT_TRANSACTIONS_SQL}) f
where step_hour is not null
  and step_hour not in (select step_hour from ({DIM_TIME_SQL}) d where step_hour is not null)
"""

QUALITY_REPORT_SQL = f"""
with nn as ({CHECK_NOT_NULL_SQL}), av as ({CHECK_ACCEPTED_VALUES_SQL}), rel as ({CHECK_RELATIONSHIPS_SQL}),
checks(model, check_name, column_name) as (values
  ('stg_transactions', 'not_null_amount', 'amount'),
  ('stg_transactions', 'not_null_transaction_type', 'transaction_type'),
  ('stg_transactions', 'not_null_origin_account', 'origin_account'),
  ('stg_transactions', 'accepted_values_transaction_type', 'transaction_type'),
  ('stg_transactions', 'accepted_values_is_fraud', 'is_fraud'),
  ('fct_transactions', 'relationships_transaction_type', 'transaction_type'),
  ('fct_transactions', 'relationships_origin_account', 'origin_account'),
  ('fct_transactions', 'relationships_step_hour', 'step_hour')),
fails as (select check_name, count(*) as n from
  (select check_name from nn union all select check_name from av union all select check_name from rel) x
  group by check_name)
select c.model, c.check_name, c.column_name, coalesce(f.n, 0)::bigint as failures,
       coalesce(f.n, 0) = 0 as passed
from checks c left join fails f on c.check_name = f.check_name
"""

QUARANTINE_STAGING_ROWS_SQL = f"""
select *, len(reasons) > 0 as rejected from (
select {_STAGED_LIST},
       list_filter([
         case when amount is null then 'not_null_amount' end,
         case when transaction_type is null then 'not_null_transaction_type' end,
         case when origin_account is null then 'not_null_origin_account' end,
         case when transaction_type is not null and transaction_type not in
              ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT')
              then 'accepted_values_transaction_type' end,
         case when is_fraud is not null and is_fraud not in (0, 1) then 'accepted_values_is_fraud' end
       ], lambda x: x is not null) as reasons
from ({STAGED_TRANSACTIONS_SQL}) s) q
"""
