"""Rule scoring and the suspicious-activity mart.

A rule is a name, the flag column it fills and a boolean condition. The risk
score is the unweighted sum of the flags, so every point of a score can be
traced back to one readable rule. All of it is row-local: scoring never
shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import flag
from payrisk.operators.staging import TRANSACTION_FEATURES_SQL
from payrisk.schema import LARGE_AMOUNT_MINIMUM, SUSPICIOUS_THRESHOLD


@dataclass(frozen=True)
class Rule:
    name: str
    flag_column: str
    condition: Callable[[], Column]


def zero_dest_balance() -> Column:
    """Money reaches the destination but its balance is 0 before and after."""
    return (F.col("dest_balance_before") == 0) & (F.col("dest_balance_after") == 0)


def origin_emptied() -> Column:
    """The origin ends at exactly 0 after a positive amount; the earlier balance is not checked."""
    return (F.col("origin_balance_after") == 0) & (F.col("amount") > 0)


def large_amount(minimum: float = LARGE_AMOUNT_MINIMUM) -> Column:
    """The amount is at least ``minimum``."""
    return F.col("amount") >= F.lit(float(minimum))


def rules(large_amount_minimum: float = LARGE_AMOUNT_MINIMUM) -> tuple[Rule, ...]:
    """The three scoring rules, in flag-column order."""
    return (
        Rule("zero_dest_balance", "flag_zero_dest_balance", zero_dest_balance),
        Rule("origin_emptied", "flag_origin_emptied", origin_emptied),
        Rule("large_amount", "flag_large_amount", lambda: large_amount(large_amount_minimum)),
    )


def add_rule_flag(df: DataFrame, rule: Rule) -> DataFrame:
    """Append one rule's 0/1 flag; NULL inputs give 0."""
    return df.withColumn(rule.flag_column, flag(rule.condition()))


def score(features: DataFrame, large_amount_minimum: float = LARGE_AMOUNT_MINIMUM) -> DataFrame:
    """Append the three flags and ``risk_score``, their sum (0..3, never NULL)."""
    rs = rules(large_amount_minimum)
    flagged = features.withColumns({r.flag_column: flag(r.condition()) for r in rs})
    total = F.lit(0).cast("long")
    for r in rs:
        total = total + F.col(r.flag_column)
    return flagged.withColumn("risk_score", total)


def flag_suspicious(scored: DataFrame, threshold: int = SUSPICIOUS_THRESHOLD) -> DataFrame:
    """Append ``is_suspicious = risk_score >= threshold``; every row is kept."""
    return scored.withColumn("is_suspicious", F.col("risk_score") >= F.lit(int(threshold)))


def suspicious_activity(
    features: DataFrame,
    large_amount_minimum: float = LARGE_AMOUNT_MINIMUM,
    threshold: int = SUSPICIOUS_THRESHOLD,
) -> DataFrame:
    """The scoring mart: features, three flags, risk score and suspicious flag."""
    return flag_suspicious(score(features, large_amount_minimum), threshold)


# DuckDB SQL stating the expected result for the scored rows and the mart with default parameters.
RISK_SCORE_SQL = f"""
select *,
       cast(flag_zero_dest_balance + flag_origin_emptied + flag_large_amount as bigint) as risk_score
from (
  select *,
         cast(case when dest_balance_before = 0 and dest_balance_after = 0 then 1 else 0 end as bigint)
           as flag_zero_dest_balance,
         cast(case when origin_balance_after = 0 and amount > 0 then 1 else 0 end as bigint)
           as flag_origin_emptied,
         cast(case when amount >= 200000 then 1 else 0 end as bigint) as flag_large_amount
  from ({TRANSACTION_FEATURES_SQL}) feat
) flagged
"""

SUSPICIOUS_ACTIVITY_SQL = f"""
select *, risk_score >= 2 as is_suspicious from ({RISK_SCORE_SQL}) scored
"""

RULE_ZERO_DEST_BALANCE_SQL = f"""
select *,
       cast(case when dest_balance_before = 0 and dest_balance_after = 0 then 1 else 0 end as bigint)
         as flag_zero_dest_balance
from ({TRANSACTION_FEATURES_SQL}) feat
"""

RULE_ORIGIN_EMPTIED_SQL = f"""
select *,
       cast(case when origin_balance_after = 0 and amount > 0 then 1 else 0 end as bigint) as flag_origin_emptied
from ({TRANSACTION_FEATURES_SQL}) feat
"""

RULE_LARGE_AMOUNT_SQL = f"""
select *, cast(case when amount >= 200000 then 1 else 0 end as bigint) as flag_large_amount
from ({TRANSACTION_FEATURES_SQL}) feat
"""
