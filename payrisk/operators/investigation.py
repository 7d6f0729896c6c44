"""What an analyst needs around a suspicious payment: its case, its ring and the account's past.

Payments are counted per account, hour and counterparty before anything is ordered or
joined, so an account with a large share of all payments is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import money_parts, money_total
from payrisk.operators.components import connected_components
from payrisk.operators.staging import STAGED_TRANSACTIONS_SQL
from payrisk.operators.star import FACT_TRANSACTIONS_SQL
from payrisk.sources.sinks import checkpointed

QUIET_HOURS = 24


def investigation_cases(fact: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Each account's suspicious payments, grouped into cases more than ``quiet_hours`` apart.

    Payments without an account or an hour belong to no case. Amounts are summed without
    NULLs, and the sum is NULL when a case has no other amounts.
    """
    payments = fact.where(suspicious_in_time()).groupBy("origin_account", "step_hour", "dest_account").agg(*case_sums())
    return cases_of(payments, quiet_hours)


def suspicious_in_time() -> Column:
    """Payments that belong to a case."""
    return F.col("is_suspicious") & F.col("origin_account").isNotNull() & F.col("step_hour").isNotNull()


def case_sums() -> list[Column]:
    """What cases need to know of the payments of one account, hour and destination."""
    exact, rest = money_parts("amount")
    return [
        F.count(F.lit(1)).alias("payments"),
        F.sum(exact).alias("exact"),
        F.sum(rest).alias("rest"),
        F.max("risk_score").alias("risk_score"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
    ]


def cases_of(payments: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Cases from the sums of ``case_sums`` per account, hour and destination."""
    in_time = Window.partitionBy("origin_account").orderBy("step_hour")
    # The distance is NULL for an account's first hour, and where it exceeds 64 bits.
    quiet = F.try_subtract(F.col("step_hour"), F.lag("step_hour").over(in_time))
    opens = F.when(F.coalesce(quiet > quiet_hours, F.lit(True)), F.col("step_hour"))
    hours = payments.select("origin_account", "step_hour").distinct().withColumn("opens", opens)
    hours = hours.withColumn("first_step", F.max("opens").over(in_time)).drop("opens")
    per_destination = payments.join(hours, ["origin_account", "step_hour"]).groupBy(
        "origin_account", "first_step", "dest_account"
    ).agg(
        F.max("step_hour").alias("last_step"),
        *[F.sum(c).alias(c) for c in ("payments", "exact", "rest", "frauds")],
        F.max("risk_score").alias("risk_score"),
    )
    return per_destination.groupBy("origin_account", "first_step").agg(
        F.max("last_step").alias("last_step"),
        F.sum("payments").alias("payments"),
        money_total(F.sum("exact"), F.sum("rest")).alias("total_amount"),
        F.max("risk_score").alias("max_risk_score"),
        F.count("dest_account").alias("destinations"),
        F.sum("frauds").alias("frauds"),
    )


def fraud_rings(fact: DataFrame) -> DataFrame:
    """Accounts connected by chains of fraud-labelled payments, one row per account.

    A ring is named after its smallest account. Payments without an origin or a
    destination link nothing; an account that only pays itself is a ring of one.
    """
    linking = (F.col("is_fraud") == 1) & F.col("origin_account").isNotNull() & F.col("dest_account").isNotNull()
    exact, rest = money_parts("amount")
    pairs = checkpointed(
        fact.where(linking)
        .groupBy("origin_account", "dest_account")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum(exact).alias("exact"), F.sum(rest).alias("rest"))
    )
    found = connected_components(pairs, "origin_account", "dest_account")
    accounts = pairs.select(F.explode(F.array("origin_account", "dest_account")).alias("account")).distinct()
    members = accounts.join(found.withColumnRenamed("node", "account"), "account", "left").select(
        "account", F.coalesce("component", "account").alias("ring")
    )
    # Every account brings the payments it sent, so one aggregate counts accounts and payments.
    sent = pairs.groupBy(F.col("origin_account").alias("account")).agg(
        *[F.sum(c).alias(c) for c in ("payments", "exact", "rest")]
    )
    rings = members.join(sent, "account", "left").groupBy("ring").agg(
        F.count(F.lit(1)).alias("ring_accounts"),
        F.sum("payments").alias("ring_payments"),
        money_total(F.sum("exact"), F.sum("rest")).alias("ring_amount"),
    )
    # Reading the rings from storage lets adaptive execution split a very large one in the join.
    return members.join(checkpointed(rings), "ring").select(
        "account", "ring", "ring_accounts", "ring_payments", "ring_amount"
    )


def account_history_features(fact: DataFrame, stg: DataFrame) -> DataFrame:
    """Each scored payment with what its origin account had done in earlier hours.

    The history holds staged payments of all types; payments of the same hour are not
    part of it. Payments without an account or an hour are left out.
    """
    key = ("origin_account", "step_hour", "dest_account")
    known = F.col("origin_account").isNotNull() & F.col("step_hour").isNotNull()
    payments = stg.where(known).select(*key, "amount", F.lit(1).alias("staged"), F.lit(0).alias("suspicious"))
    flagged = fact.where(known & F.col("is_suspicious")).select(
        *key, F.lit(None).cast("double").alias("amount"), F.lit(0).alias("staged"), F.lit(1).alias("suspicious")
    )
    exact, rest = money_parts("amount")
    sums = ("staged", "suspicious", "amounts", "exact", "rest")
    hourly = payments.unionAll(flagged).groupBy(*key).agg(
        F.sum("staged").alias("staged"),
        F.sum("suspicious").alias("suspicious"),
        F.count("amount").alias("amounts"),
        F.sum(exact).alias("exact"),
        F.sum(rest).alias("rest"),
    )
    before = Window.partitionBy("origin_account").orderBy("step_hour").rowsBetween(Window.unboundedPreceding, -1)
    per_account = hourly.groupBy("origin_account", "step_hour").agg(*[F.sum(c).alias(c) for c in sums])
    total = {c: F.sum(c).over(before) for c in sums}
    past = per_account.select(
        "origin_account",
        "step_hour",
        F.coalesce(total["staged"], F.lit(0)).alias("prior_payments"),
        F.try_divide(money_total(total["exact"], total["rest"]), total["amounts"]).alias("prior_mean_amount"),
        F.try_subtract(F.col("step_hour"), F.max("step_hour").over(before)).alias("hours_since_last"),
        F.coalesce(total["suspicious"], F.lit(0)).alias("prior_suspicious"),
    )
    first_paid = F.min("step_hour").over(Window.partitionBy("origin_account", "dest_account"))
    known_dest = F.col("dest_account").isNotNull() & (first_paid < F.col("step_hour"))
    features = hourly.select(*key, known_dest.alias("known_dest")).join(past, ["origin_account", "step_hour"])
    rows = fact.where(known)
    same = rows["origin_account"] == features["origin_account"]
    same &= rows["step_hour"] == features["step_hour"]
    same &= rows["dest_account"].eqNullSafe(features["dest_account"])
    return rows.join(features, same).select(
        *[rows[c] for c in (*key, "amount", "is_fraud")],
        "prior_payments",
        "prior_mean_amount",
        "hours_since_last",
        "prior_suspicious",
        "known_dest",
    )


# DuckDB SQL stating the expected results over the raw table.
INVESTIGATION_CASES_SQL = f"""
with s as (
  select * from ({FACT_TRANSACTIONS_SQL}) f
  where is_suspicious and origin_account is not null and step_hour is not null),
marked as (
  select *, case when step_hour - lag(step_hour) over w <= 24 then 0 else 1 end as opens
  from s window w as (partition by origin_account order by step_hour)),
numbered as (
  select *, sum(opens) over (partition by origin_account order by step_hour
                             rows between unbounded preceding and current row) as n
  from marked)
select origin_account, min(step_hour) as first_step, max(step_hour) as last_step, count(*) as payments,
       cast(sum(cast(amount as decimal(26,2))) as double) as total_amount, max(risk_score) as max_risk_score,
       count(distinct dest_account) as destinations, count(*) filter (where is_fraud = 1) as frauds
from numbered group by origin_account, n
"""

FRAUD_RINGS_SQL = f"""
with recursive linking as (
  select origin_account as a, dest_account as b, amount from ({FACT_TRANSACTIONS_SQL}) f
  where is_fraud = 1 and origin_account is not null and dest_account is not null),
links as (select a, b from linking union select b, a from linking),
reached as (
  select a as account, a as other from links
  union
  select r.account, l.b from reached r join links l on r.other = l.a),
rings as (select account, min(other) as ring from reached group by account),
sizes as (select ring, count(*) as ring_accounts from rings group by ring),
totals as (
  select ring, count(*) as ring_payments, cast(sum(cast(amount as decimal(26,2))) as double) as ring_amount
  from linking join rings on a = account group by ring)
select account, ring, ring_accounts, ring_payments, ring_amount
from rings join sizes using (ring) join totals using (ring)
"""

ACCOUNT_HISTORY_FEATURES_SQL = f"""
with stg as (select * from ({STAGED_TRANSACTIONS_SQL}) s where step_hour is not null),
fact as (select * from ({FACT_TRANSACTIONS_SQL}) f where origin_account is not null and step_hour is not null),
keys as (select distinct origin_account, step_hour, dest_account from fact),
history as (
  select k.origin_account, k.step_hour, k.dest_account, count(s.step_hour) as prior_payments,
         cast(sum(cast(s.amount as decimal(26,2))) as double) / count(s.amount) as prior_mean_amount,
         k.step_hour - max(s.step_hour) as hours_since_last,
         coalesce(bool_or(s.dest_account = k.dest_account), false) as known_dest
  from keys k left join stg s on s.origin_account = k.origin_account and s.step_hour < k.step_hour
  group by k.origin_account, k.step_hour, k.dest_account),
flagged as (
  select h.origin_account, h.step_hour, count(s.step_hour) as prior_suspicious
  from (select distinct origin_account, step_hour from keys) h
  left join fact s on s.origin_account = h.origin_account and s.step_hour < h.step_hour and s.is_suspicious
  group by h.origin_account, h.step_hour)
select f.origin_account, f.step_hour, f.dest_account, f.amount, f.is_fraud, h.prior_payments,
       h.prior_mean_amount, h.hours_since_last, g.prior_suspicious, h.known_dest
from fact f
join history h on h.origin_account = f.origin_account and h.step_hour = f.step_hour
              and h.dest_account is not distinct from f.dest_account
join flagged g on g.origin_account = f.origin_account and g.step_hour = f.step_hour
"""
