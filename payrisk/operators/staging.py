"""Staging and feature models.

``stage`` renames without casting or filtering, so every dirty value survives
for the data checks to see. ``transaction_features`` keeps the two
fraud-bearing types and adds the balance-reconciliation errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.schema import FRAUD_BEARING_TYPES, STAGED_NAMES


def stage(raw: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rename the 11 raw columns to their staged names; no cast, no filter. ``keys`` stay in front."""
    return raw.select(*keys, *[F.col(src).alias(dst) for src, dst in STAGED_NAMES])


def keep_types(stg: DataFrame, types: Sequence[str] = FRAUD_BEARING_TYPES) -> DataFrame:
    """Rows whose type equals one of ``types`` exactly; NULL types drop."""
    return stg.where(F.col("transaction_type").isin(*types))


def add_balance_errors(df: DataFrame) -> DataFrame:
    """Signed, unrounded balance errors; NULL when any operand is NULL.

    A payment that reconciles has both errors near zero.
    """
    return df.withColumns(
        {
            "error_balance_orig": F.col("origin_balance_after")
            + F.col("amount")
            - F.col("origin_balance_before"),
            "error_balance_dest": F.col("dest_balance_before")
            + F.col("amount")
            - F.col("dest_balance_after"),
        }
    )


def transaction_features(stg: DataFrame, types: Sequence[str] = FRAUD_BEARING_TYPES) -> DataFrame:
    """The features model: fraud-bearing staged payments with both balance errors."""
    return add_balance_errors(keep_types(stg, types))


# DuckDB SQL stating the expected result for the staged and feature models over the raw table.
STAGED_TRANSACTIONS_SQL = """
select step as step_hour, type as transaction_type, amount,
       nameOrig as origin_account, oldbalanceOrg as origin_balance_before,
       newbalanceOrig as origin_balance_after, nameDest as dest_account,
       oldbalanceDest as dest_balance_before, newbalanceDest as dest_balance_after,
       isFraud as is_fraud, isFlaggedFraud as is_flagged_fraud
from raw_transactions
"""

FRAUD_BEARING_TYPES_SQL = f"""
select * from ({STAGED_TRANSACTIONS_SQL}) stg
where transaction_type in ('TRANSFER', 'CASH_OUT')
"""

TRANSACTION_FEATURES_SQL = f"""
select *,
       origin_balance_after + amount - origin_balance_before as error_balance_orig,
       dest_balance_before + amount - dest_balance_after as error_balance_dest
from ({FRAUD_BEARING_TYPES_SQL}) kept
"""
