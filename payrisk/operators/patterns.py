"""Account-level patterns: largest payments, velocity, repeats and structuring.

Payments are long-tailed by account and one bulk-payout account can hold a
large share of all rows, so nothing here sorts an account's raw rows in a
single task:

* per-account maxima are aggregates (``max`` of a struct), merged map-side;
* running counts are built from counts per (account, hour, amount), cut into
  bounded items, with windows over bounded sets (hours of an account, hash
  buckets of an hour), then expanded back to rows;
* the trailing-24-hour count is a range window over those hourly counts,
  joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.columns import count_where, day_number, money_parts, money_total, ratio
from payrisk.operators.staging import STAGED_TRANSACTIONS_SQL, TRANSACTION_FEATURES_SQL
from payrisk.schema import STRUCTURING_HIGH, STRUCTURING_LOW, STRUCTURING_MIN_COUNT, TRANSACTION_TYPES
from payrisk.sources.sinks import checkpoint_dir

APPROX_RSD = 0.01
PERCENTILE_ACCURACY = 10000


def largest_per_account_all(stg: DataFrame) -> DataFrame:
    """Each origin account's largest payment with its type; NULL amounts rank lowest."""
    best = stg.groupBy("origin_account").agg(
        F.max(F.struct(F.col("amount"), F.col("transaction_type"))).alias("best")
    )
    return best.select(
        "origin_account",
        F.col("best.transaction_type").alias("transaction_type"),
        F.col("best.amount").alias("amount"),
    )


def largest_per_account(stg: DataFrame, k: int = 20) -> DataFrame:
    """The k largest of the per-account largest payments."""
    return (
        largest_per_account_all(stg)
        .orderBy(F.desc_nulls_last("amount"), F.asc_nulls_first("origin_account"))
        .limit(k)
    )


def _null_safe_keys(df: DataFrame, *cols: str) -> tuple[DataFrame, list[str]]:
    # NULL is its own account / hour. Encoding each key as (is_null, value)
    # keeps joins plain equi-joins, so a window's hash partitioning on the same
    # columns is reused by the join instead of reshuffling the rows.
    names: list[str] = []
    exprs: dict[str, Column] = {}
    for c in cols:
        default = F.lit("") if isinstance(df.schema[c].dataType, T.StringType) else F.lit(0)
        exprs[f"_{c}_null"] = F.col(c).isNull()
        exprs[f"_{c}_key"] = F.coalesce(F.col(c), default.cast(df.schema[c].dataType))
        names += [f"_{c}_null", f"_{c}_key"]
    return df.withColumns(exprs), names


# Items of one account and hour are spread over this many hash buckets, so a
# very busy (account, hour) is numbered by many tasks.
AMOUNT_BUCKETS = 1024
# A count of equal rows larger than this is cut into items of at most this many
# rows, which land in different buckets and expand in different tasks.
EXPAND_CHUNK = 100000


def split_counts(df: DataFrame, count: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Cut each count into items of at most ``chunk``: adds ``_chunk`` and replaces ``count``."""
    pieces = F.sequence(F.lit(0).cast("long"), F.floor((F.col(count) - 1) / F.lit(chunk)).cast("long"))
    items = df.withColumn("_chunk", F.explode(pieces))
    size = F.least(F.lit(chunk).cast("long"), F.col(count) - F.col("_chunk") * F.lit(chunk))
    return items.withColumn(count, size)


def expand_counts(df: DataFrame, count: str, first: str, out: str) -> DataFrame:
    """One row per unit of ``count``, numbered ``first`` .. ``first + count - 1`` in ``out``."""
    numbers = F.sequence(F.col(first), F.col(first) + F.col(count) - F.lit(1))
    return df.withColumn(out, F.explode(numbers)).drop(count, first)


def running_count(stg: DataFrame, buckets: int = AMOUNT_BUCKETS, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Every staged row with ``txn_number``, its 1-based position in its account by hour.

    Rows of one account and hour take the consecutive numbers of their group.
    Equal (account, hour, amount) rows are indistinguishable in the output, so
    rows are first counted per such triple, map-side, however many copies
    there are; counts above ``chunk`` become several items. An item's first
    number is the sum of three prefixes, each a window over a bounded set:
    earlier hours of the account (one row per hour), earlier buckets of the
    hour (at most ``buckets`` rows) and earlier items of the bucket. Items then
    expand back to rows where they are. The item table is checkpointed once,
    so the windows and the offsets read it instead of recomputing the scan and
    the aggregation. The result does not depend on how the input is
    partitioned.
    """
    counted = stg.groupBy("origin_account", "step_hour", "amount").agg(F.count(F.lit(1)).alias("c"))
    items = split_counts(counted, "c", chunk).withColumn(
        "_bucket", F.pmod(F.xxhash64("amount", "_chunk"), F.lit(buckets))
    )
    checkpoint_dir(stg.sparkSession)
    items = items.checkpoint(eager=True)
    items, keys = _null_safe_keys(items, "origin_account", "step_hour")
    acct_keys = keys[:2]
    step_order = [F.col("_step_hour_null").desc(), F.col("_step_hour_key").asc()]
    earlier = Window.unboundedPreceding

    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(F.asc_nulls_first("amount"), "_chunk")
    placed = items.withColumn("_in_bucket", F.coalesce(F.sum("c").over(in_bucket.rowsBetween(earlier, -1)), F.lit(0)))

    # Bucket and hour offsets live in a table of one row per (account, hour,
    # bucket); the items meet it once, on the partitioning the bucket window
    # already gave them.
    per_bucket = items.groupBy(*keys, "_bucket").agg(F.sum("c").alias("b"))
    before_bucket = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(earlier, -1)
    per_bucket = per_bucket.withColumn("_in_hour", F.coalesce(F.sum("b").over(before_bucket), F.lit(0)))
    per_step = per_bucket.groupBy(*keys).agg(F.sum("b").alias("g"))
    before_step = Window.partitionBy(*acct_keys).orderBy(*step_order).rowsBetween(earlier, -1)
    per_step = per_step.select(*keys, F.coalesce(F.sum("g").over(before_step), F.lit(0)).alias("_in_account"))
    offsets = per_bucket.join(per_step, keys).select(
        *keys, "_bucket", (F.col("_in_account") + F.col("_in_hour")).alias("_before_bucket")
    )

    located = placed.join(offsets, [*keys, "_bucket"]).select(
        "origin_account",
        "step_hour",
        "amount",
        F.col("c").cast("long").alias("c"),
        (F.col("_before_bucket") + F.col("_in_bucket") + F.lit(1)).cast("long").alias("first"),
    )
    return expand_counts(located, "c", "first", "txn_number")


def account_velocity(stg: DataFrame, k: int = 50) -> DataFrame:
    """The first k rows by (account, hour, txn_number) of the running count.

    Only the first k (account, hour) groups can hold those rows, and each
    group's count before it comes from earlier groups of the same account,
    which are among those k too; so only rows of at most k groups are numbered.
    """
    rows, keys = _null_safe_keys(stg.select("origin_account", "step_hour", "amount"), "origin_account", "step_hour")
    order = [
        F.col("_origin_account_null").desc(),
        F.col("_origin_account_key").asc(),
        F.col("_step_hour_null").desc(),
        F.col("_step_hour_key").asc(),
    ]
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("g")).orderBy(*order).limit(k)
    before = Window.partitionBy(*keys[:2]).orderBy(*order[2:]).rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("g").over(before), F.lit(0)))
    # At most k rows by construction, so broadcasting it is bounded.
    picked = rows.join(F.broadcast(groups.select(*keys, "before")), keys)
    within = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("amount"))
    numbered = picked.withColumn("rn", F.row_number().over(within)).where(F.col("rn") <= k)
    return (
        numbered.select(
            "origin_account",
            "step_hour",
            "amount",
            (F.col("before") + F.col("rn")).cast("long").alias("txn_number"),
        )
        .orderBy(F.asc_nulls_first("origin_account"), F.asc_nulls_first("step_hour"), "txn_number")
        .limit(k)
    )


def trailing_count(df: DataFrame, key: str, hours: int = 24, out: str = "payments_24h") -> DataFrame:
    """Each row with the number of rows of its ``key`` in the trailing ``hours`` elapsed hours.

    Rows with a NULL key or hour are left out. The window runs over per-(key,
    hour) counts, at most one row per hour of a key, and the counts are
    joined back to the rows on (key, hour).
    """
    rows = df.where(F.col(key).isNotNull() & F.col("step_hour").isNotNull())
    hourly = rows.groupBy(key, "step_hour").agg(F.count(F.lit(1)).alias("_n"))
    # Decimals have room for the hours before the smallest 64-bit one.
    trailing = Window.partitionBy(key).orderBy(F.col("step_hour").cast("decimal(20,0)")).rangeBetween(-(hours - 1), 0)
    hourly = hourly.withColumn(out, F.sum("_n").over(trailing).cast("long")).drop("_n")
    return rows.join(hourly, [key, "step_hour"])


def velocity_24h(stg: DataFrame, hours: int = 24) -> DataFrame:
    """Each payment with its account's payment count over the trailing ``hours`` elapsed hours."""
    counted = trailing_count(stg.select("origin_account", "step_hour", "amount"), "origin_account", hours)
    return counted.select("origin_account", "step_hour", "amount", "payments_24h")


def destination_velocity_24h(features: DataFrame, hours: int = 24) -> DataFrame:
    """Each fraud-bearing payment with the payments its destination received in the trailing hours.

    The receiving side of velocity: a mule account collects many payments in a
    short time.
    """
    cols = ("dest_account", "step_hour", "origin_account", "amount", "is_fraud")
    counted = trailing_count(features.select(*cols), "dest_account", hours, "received_24h")
    return counted.select(*cols, "received_24h")


def repeat_accounts(stg: DataFrame, k: int = 10) -> DataFrame:
    """The k origin accounts with the most payments among those with more than one."""
    return (
        stg.groupBy("origin_account")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .orderBy(F.desc("n"), F.asc_nulls_first("origin_account"))
        .limit(k)
    )


def _structuring_rows(stg: DataFrame, lo: float, hi: float) -> DataFrame:
    return stg.where(
        (F.col("transaction_type") == F.lit("TRANSFER")) & F.col("amount").between(float(lo), float(hi))
    )


def structuring(
    stg: DataFrame,
    lo: float = STRUCTURING_LOW,
    hi: float = STRUCTURING_HIGH,
    min_count: int = STRUCTURING_MIN_COUNT,
) -> DataFrame:
    """Accounts with at least ``min_count`` transfers in [lo, hi] over all time, most first."""
    return (
        _structuring_rows(stg, lo, hi)
        .groupBy("origin_account")
        .agg(F.count(F.lit(1)).alias("sub_threshold_transfers"))
        .where(F.col("sub_threshold_transfers") >= min_count)
        .orderBy(F.desc("sub_threshold_transfers"), F.asc_nulls_first("origin_account"))
    )


def structuring_alert_steps(
    stg: DataFrame,
    lo: float = STRUCTURING_LOW,
    hi: float = STRUCTURING_HIGH,
    min_count: int = STRUCTURING_MIN_COUNT,
) -> DataFrame:
    """Per account, the first elapsed hour by which it has ``min_count`` transfers in [lo, hi]."""
    return alert_steps(structuring_hours(stg, lo, hi), min_count)


def structuring_hours(stg: DataFrame, lo: float = STRUCTURING_LOW, hi: float = STRUCTURING_HIGH) -> DataFrame:
    """Transfers in [lo, hi] per account and elapsed hour, as ``n``; rows lacking either are left out."""
    rows = _structuring_rows(stg, lo, hi).where(F.col("origin_account").isNotNull() & F.col("step_hour").isNotNull())
    return rows.groupBy("origin_account", "step_hour").agg(F.count(F.lit(1)).alias("n"))


def alert_steps(hourly: DataFrame, min_count: int = STRUCTURING_MIN_COUNT) -> DataFrame:
    """Per account, the first hour by which the counts of ``structuring_hours`` add up to ``min_count``.

    The running sum sees one row per account and hour, so no account's raw rows meet in one task.
    """
    so_far = Window.partitionBy("origin_account").orderBy("step_hour").rowsBetween(Window.unboundedPreceding, 0)
    reached = hourly.withColumn("total", F.sum("n").over(so_far)).where(F.col("total") >= min_count)
    return reached.groupBy("origin_account").agg(F.min("step_hour").alias("alert_step"))


def alert_to_fraud_lag(stg: DataFrame) -> DataFrame:
    """Structuring alerts next to the account's first fraud-labelled payment and the lag in hours.

    Shows whether the alert would have come before the fraud; a negative lag
    means the fraud came first, NULL means no fraud on the account (or a lag beyond 64 bits).
    """
    alerts = structuring_alert_steps(stg)
    first_fraud = stg.where((F.col("is_fraud") == 1) & F.col("step_hour").isNotNull()).groupBy("origin_account").agg(
        F.min("step_hour").alias("first_fraud_step")
    )
    joined = alerts.join(first_fraud, "origin_account", "left")
    return joined.select(
        "origin_account",
        "alert_step",
        "first_fraud_step",
        F.try_subtract("first_fraud_step", "alert_step").alias("lag_hours"),
    )


def structuring_by_day(
    stg: DataFrame,
    lo: float = STRUCTURING_LOW,
    hi: float = STRUCTURING_HIGH,
    min_count: int = STRUCTURING_MIN_COUNT,
) -> DataFrame:
    """(account, day) pairs with at least ``min_count`` transfers in [lo, hi]."""
    return (
        _structuring_rows(stg, lo, hi)
        .groupBy("origin_account", day_number("step_hour").alias("day_number"))
        .agg(F.count(F.lit(1)).alias("sub_threshold_transfers"))
        .where(F.col("sub_threshold_transfers") >= min_count)
    )


def mule_fan_in(features: DataFrame, min_origins: int = 3) -> DataFrame:
    """Destinations that receive fraud-bearing payments from many distinct origins in one day.

    A money mule collects from many victims and cashes out; one row per
    (destination, synthetic day) with at least ``min_origins`` distinct origin
    accounts. Counted in two aggregation steps, (destination, day, origin)
    then (destination, day), so a busy merchant or mule never holds its raw
    rows in one task.
    """
    day = day_number("step_hour").alias("day_number")
    exact, rest = money_parts("amount")
    per_origin = features.where(F.col("dest_account").isNotNull() & F.col("origin_account").isNotNull()).groupBy(
        "dest_account", day, "origin_account"
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(exact).alias("exact"),
        F.sum(rest).alias("rest"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
    )
    return (
        per_origin.groupBy("dest_account", "day_number")
        .agg(
            F.count(F.lit(1)).alias("distinct_origins"),
            F.sum("payments").alias("payments"),
            money_total(F.sum("exact"), F.sum("rest")).alias("amount_received"),
            F.sum("frauds").alias("fraud_payments"),
        )
        .where(F.col("distinct_origins") >= min_origins)
    )


def destination_type_mix(stg: DataFrame) -> DataFrame:
    """Per destination account: payments received by type, other types, and fraud-labelled ones.

    One pass with conditional counts (partial-aggregated), so a merchant that
    receives a large share of all payments costs no more than any other.
    """
    t = F.col("transaction_type")
    counts = [F.count(F.lit(1)).alias("received")]
    counts += [F.count_if(t == F.lit(name)).alias(name.lower()) for name in TRANSACTION_TYPES]
    counts += [
        F.count_if(t.isNull() | ~t.isin(*TRANSACTION_TYPES)).alias("other_types"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
    ]
    return stg.where(F.col("dest_account").isNotNull()).groupBy("dest_account").agg(*counts)


def approx_distinct_accounts_by_day(stg: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct non-NULL origin accounts per synthetic day (HyperLogLog++)."""
    return stg.groupBy(day_number("step_hour").alias("day_number")).agg(
        F.approx_count_distinct("origin_account", rsd).alias("distinct_accounts")
    )


def approx_amount_quantiles_by_type(stg: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amounts per type."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return stg.groupBy("transaction_type").agg(q.alias("q")).select(
        "transaction_type",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def balance_error_summary(features: DataFrame) -> DataFrame:
    """Per (type, label): rows, mean errors, and the share of destination errors above 0.01."""
    dest = F.col("error_balance_dest")
    return features.groupBy("transaction_type", "is_fraud").agg(
        F.count(F.lit(1)).alias("txns"),
        F.avg("error_balance_orig").alias("mean_error_orig"),
        F.avg("error_balance_dest").alias("mean_error_dest"),
        ratio(count_where(F.abs(dest) > 0.01), F.count(dest)).alias("dest_error_share"),
    )


def balance_error_quantiles(features: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Estimated 10th, 50th and 90th percentile of the destination error, per label 0 and 1."""
    q = F.percentile_approx("error_balance_dest", [0.1, 0.5, 0.9], accuracy)
    return (
        features.where(F.col("is_fraud").isin(0, 1))
        .groupBy("is_fraud")
        .agg(F.count("error_balance_dest").alias("rows"), q.alias("q"))
        .select(
            "is_fraud",
            "rows",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
        )
    )


# DuckDB SQL stating the expected result for the exactly defined pattern queries.
LARGEST_PER_ACCOUNT_ALL_SQL = f"""
select origin_account, arg_max(transaction_type, amount) as transaction_type, max(amount) as amount
from ({STAGED_TRANSACTIONS_SQL}) stg group by origin_account
"""

STRUCTURING_SQL = f"""
select origin_account, count(*) as sub_threshold_transfers
from ({STAGED_TRANSACTIONS_SQL}) stg
where transaction_type = 'TRANSFER' and amount between 9000 and 10000
group by origin_account having count(*) >= 2
order by sub_threshold_transfers desc
"""

STRUCTURING_BY_DAY_SQL = f"""
select origin_account, cast(trunc((step_hour - 1) / 24) as bigint) + 1 as day_number,
       count(*) as sub_threshold_transfers
from ({STAGED_TRANSACTIONS_SQL}) stg
where transaction_type = 'TRANSFER' and amount between 9000 and 10000
group by all having count(*) >= 2
"""

VELOCITY_24H_SQL = f"""
select a.origin_account, a.step_hour, a.amount,
       (select count(*) from ({STAGED_TRANSACTIONS_SQL}) b
        where b.origin_account = a.origin_account
          and b.step_hour between a.step_hour - 23 and a.step_hour) as payments_24h
from ({STAGED_TRANSACTIONS_SQL}) a
where a.origin_account is not null and a.step_hour is not null
"""

BALANCE_ERROR_SUMMARY_SQL = f"""
select transaction_type, is_fraud, count(*) as txns,
       avg(error_balance_orig) as mean_error_orig, avg(error_balance_dest) as mean_error_dest,
       case when count(error_balance_dest) = 0 then null
            else count(*) filter (where abs(error_balance_dest) > 0.01) / count(error_balance_dest) end
         as dest_error_share
from ({TRANSACTION_FEATURES_SQL}) f group by transaction_type, is_fraud
"""

MULE_FAN_IN_SQL = f"""
select dest_account, cast(trunc((step_hour - 1) / 24) as bigint) + 1 as day_number,
       count(distinct origin_account) as distinct_origins, count(*) as payments,
       cast(sum(cast(amount as decimal(26,2))) as double) as amount_received,
       count(*) filter (where is_fraud = 1) as fraud_payments
from ({TRANSACTION_FEATURES_SQL}) f
where dest_account is not null and origin_account is not null
group by all having count(distinct origin_account) >= 3
"""

DESTINATION_VELOCITY_24H_SQL = f"""
select a.dest_account, a.step_hour, a.origin_account, a.amount, a.is_fraud,
       (select count(*) from ({TRANSACTION_FEATURES_SQL}) b
        where b.dest_account = a.dest_account
          and b.step_hour between a.step_hour - 23 and a.step_hour) as received_24h
from ({TRANSACTION_FEATURES_SQL}) a
where a.dest_account is not null and a.step_hour is not null
"""

ALERT_TO_FRAUD_LAG_SQL = f"""
with q as (
  select origin_account, step_hour,
         row_number() over (partition by origin_account order by step_hour) as rn
  from ({STAGED_TRANSACTIONS_SQL}) s
  where transaction_type = 'TRANSFER' and amount between 9000 and 10000
    and origin_account is not null and step_hour is not null),
a as (select origin_account, step_hour as alert_step from q where rn = 2),
f as (select origin_account, min(step_hour) as first_fraud_step from ({STAGED_TRANSACTIONS_SQL}) s
      where is_fraud = 1 and step_hour is not null group by origin_account)
select a.origin_account, a.alert_step, f.first_fraud_step, f.first_fraud_step - a.alert_step as lag_hours
from a left join f on a.origin_account = f.origin_account
"""

DESTINATION_TYPE_MIX_SQL = f"""
select dest_account, count(*) as received,
       count(*) filter (where transaction_type = 'PAYMENT') as payment,
       count(*) filter (where transaction_type = 'TRANSFER') as transfer,
       count(*) filter (where transaction_type = 'CASH_OUT') as cash_out,
       count(*) filter (where transaction_type = 'CASH_IN') as cash_in,
       count(*) filter (where transaction_type = 'DEBIT') as debit,
       count(*) filter (where transaction_type is null
                or transaction_type not in ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT')) as other_types,
       count(*) filter (where is_fraud = 1) as frauds
from ({STAGED_TRANSACTIONS_SQL}) s
where dest_account is not null
group by dest_account
"""
