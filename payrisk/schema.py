"""Declared schemas, column names and the constants the rules are tuned with.

The raw payments table is never schema-inferred: every reader applies
``RAW_SCHEMA`` so a drifting file fails loudly instead of silently changing
types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw payment columns as delivered, in file order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("step", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.LongType()),
        T.StructField("isFlaggedFraud", T.LongType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

# Raw name -> staged name, in column order.
STAGED_NAMES = (
    ("step", "step_hour"),
    ("type", "transaction_type"),
    ("amount", "amount"),
    ("nameOrig", "origin_account"),
    ("oldbalanceOrg", "origin_balance_before"),
    ("newbalanceOrig", "origin_balance_after"),
    ("nameDest", "dest_account"),
    ("oldbalanceDest", "dest_balance_before"),
    ("newbalanceDest", "dest_balance_after"),
    ("isFraud", "is_fraud"),
    ("isFlaggedFraud", "is_flagged_fraud"),
)
STAGED_COLUMNS = tuple(s for _, s in STAGED_NAMES)

# The five payment types of the source system.
TRANSACTION_TYPES = ("PAYMENT", "TRANSFER", "CASH_OUT", "CASH_IN", "DEBIT")
# The only types in which fraud occurs; the scoring mart keeps just these.
FRAUD_BEARING_TYPES = ("TRANSFER", "CASH_OUT")
# Accepted fraud labels.
FRAUD_LABELS = (0, 1)

# Rule 3 fires at or above this amount; tunable.
LARGE_AMOUNT_MINIMUM = 200000.0
# A payment is suspicious at or above this risk score; 3 is the strict setting.
SUSPICIOUS_THRESHOLD = 2

# Structuring band: transfers just under a reporting limit, both ends included.
STRUCTURING_LOW = 9000.0
STRUCTURING_HIGH = 10000.0
STRUCTURING_MIN_COUNT = 2

# Documented range of the elapsed-hour counter.
FIRST_STEP = 1
LAST_STEP = 743
HOURS_PER_DAY = 24

# Nested session export: only the fields the jobs read are relied on.
HIT_SCHEMA = T.StructType(
    [
        T.StructField("hitNumber", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "page",
            T.StructType(
                [
                    T.StructField("pagePath", T.StringType()),
                    T.StructField("pageTitle", T.StringType()),
                ]
            ),
        ),
    ]
)
SESSION_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("shard_day", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_start", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("hits", T.ArrayType(HIT_SCHEMA)),
    ]
)

# Landed CSV export lines, one row per text line.
FILE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
