"""How well the rules catch fraud: confusion counts, precision, recall and sweeps.

Every sweep first collapses the scored rows into a small count table keyed by
the values the rules look at (flags, an amount bucket and the label), then
fans that small table out over the parameter grid with ``explode``. The fact
is read once whatever the size of the grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import day_number, flag, money_parts, money_total, ratio
from payrisk.operators.scoring import (
    SUSPICIOUS_ACTIVITY_SQL,
    RISK_SCORE_SQL,
    origin_emptied,
    rules,
    zero_dest_balance,
)
from payrisk.operators.staging import TRANSACTION_FEATURES_SQL
from payrisk.schema import FRAUD_BEARING_TYPES, SUSPICIOUS_THRESHOLD

DEFAULT_THRESHOLDS = (2, 3)
GRID_MINIMA = (50000.0, 100000.0, 200000.0, 500000.0, 1000000.0)
GRID_THRESHOLDS = (1, 2, 3)
# Candidate large-amount minima: 10,000 to 1,000,000 in steps of 10,000.
TUNING_CANDIDATES = tuple(10000.0 * k for k in range(1, 101))


def confusion_cells(predicted: Column, label: Column, weight: Column | None = None) -> list[Column]:
    """tp, fp, fn, tn aggregates; rows whose label is not 0 or 1 count in none."""
    w = weight if weight is not None else F.lit(1)
    pos, neg = label == 1, label == 0
    pred = F.coalesce(predicted, F.lit(False))

    def cell(cond: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("long").alias(name)

    return [
        cell(pred & pos, "tp"),
        cell(pred & neg, "fp"),
        cell(~pred & pos, "fn"),
        cell(~pred & neg, "tn"),
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Append unrounded recall and precision; NULL on a zero denominator."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumns({"recall": ratio(tp, tp + fn), "precision": ratio(tp, tp + fp)})


def confusion_matrix(mart: DataFrame) -> DataFrame:
    """Rows per (is_suspicious, is_fraud) present; odd labels form their own groups."""
    return (
        mart.groupBy("is_suspicious", "is_fraud")
        .agg(F.count(F.lit(1)).alias("txns"))
        .orderBy(F.asc_nulls_first("is_suspicious"), F.asc_nulls_first("is_fraud"))
    )


def precision_recall(mart: DataFrame) -> DataFrame:
    """One row: tp, fp, fn, tn, recall and precision of ``is_suspicious``."""
    return with_rates(mart.agg(*confusion_cells(F.col("is_suspicious"), F.col("is_fraud"))))


def score_label_counts(mart: DataFrame) -> DataFrame:
    """Rows per (risk_score, is_fraud); any threshold's matrix follows from it."""
    return mart.groupBy("risk_score", "is_fraud").agg(F.count(F.lit(1)).alias("txns"))


def _with_empty_count(counts: DataFrame) -> DataFrame:
    """Add a row that counts nothing, so that a sweep has all its rows even without payments."""
    nothing = [F.lit(0 if f.name == "txns" else None).cast(f.dataType).alias(f.name) for f in counts.schema]
    return counts.union(counts.sparkSession.range(1).select(*nothing))


def threshold_sweep(mart: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """tp, fp, fn, tn, recall and precision of ``risk_score >= t`` for each threshold."""
    counts = _with_empty_count(score_label_counts(mart))
    fanned = counts.withColumn(
        "threshold", F.explode(F.array(*[F.lit(int(t)).cast("long") for t in thresholds]))
    )
    swept = fanned.groupBy("threshold").agg(
        *confusion_cells(F.col("risk_score") >= F.col("threshold"), F.col("is_fraud"), F.col("txns"))
    )
    return with_rates(swept).orderBy("threshold")


def rule_hit_rates(mart: DataFrame) -> DataFrame:
    """Per rule: hits, hits on fraud, all frauds, and the rule's own precision and recall."""
    names = [(r.name, r.flag_column) for r in rules()]
    fraud = F.col("is_fraud") == 1
    aggs = [F.count_if(fraud).alias("frauds")]
    for name, col in names:
        aggs.append(F.count_if(F.col(col) == 1).alias(f"{name}__hits"))
        aggs.append(F.count_if((F.col(col) == 1) & fraud).alias(f"{name}__fraud_hits"))
    one = mart.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.col(f"{name}__hits").alias("hits"),
                F.col(f"{name}__fraud_hits").alias("fraud_hits"),
            )
            for name, _ in names
        ]
    )
    long = one.select(F.inline(rows), "frauds")
    return long.select(
        "rule",
        "hits",
        "fraud_hits",
        "frauds",
        ratio(F.col("fraud_hits"), F.col("hits")).alias("hit_precision"),
        ratio(F.col("fraud_hits"), F.col("frauds")).alias("fraud_recall"),
    )


def detector_scoreboard(mart: DataFrame) -> DataFrame:
    """What every score threshold, rule and the legacy flag catch, miss and cost, per payment type.

    All types and detectors have a row, with zeros where nothing counts. Payments
    whose label is neither 0 nor 1 count only as alerts.
    """
    flags = [r.flag_column for r in rules()]
    legacy = F.coalesce(F.col("is_flagged_fraud") == 1, F.lit(False)).alias("legacy")
    exact, rest = money_parts("amount")
    counts = mart.groupBy("transaction_type", "risk_score", *flags, legacy, "is_fraud").agg(
        F.count(F.lit(1)).alias("txns"), F.sum(exact).alias("exact"), F.sum(rest).alias("rest")
    )
    no_payments = counts.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(t) for t in FRAUD_BEARING_TYPES])).alias("transaction_type")
    )
    detectors = [(f"score_{t}", F.col("risk_score") >= t) for t in GRID_THRESHOLDS]
    detectors += [(r.name, F.col(r.flag_column) == 1) for r in rules()]
    detectors += [("legacy_flag", F.col("legacy"))]
    fired = F.array(*[F.struct(F.lit(n).alias("detector"), fires.alias("fires")) for n, fires in detectors])
    fanned = counts.unionByName(no_payments, allowMissingColumns=True).select("*", F.inline(fired))
    fires = F.col("fires")
    caught, missed = fires & (F.col("is_fraud") == 1), ~fires & (F.col("is_fraud") == 1)

    def txns(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("txns"))), F.lit(0))

    def amount(condition: Column) -> Column:
        total = money_total(F.sum(F.when(condition, F.col("exact"))), F.sum(F.when(condition, F.col("rest"))))
        return F.coalesce(total, F.lit(0.0))

    board = fanned.groupBy("transaction_type", "detector").agg(
        txns(fires).alias("alerts"),
        txns(fires & (F.col("is_fraud") == 0)).alias("false_alarms"),
        txns(caught).alias("caught"),
        txns(missed).alias("missed"),
        amount(caught).alias("amount_caught"),
        amount(missed).alias("amount_missed"),
    )
    return board.withColumn("alerts_per_caught", ratio(F.col("alerts"), F.col("caught")))


def legacy_flag_evaluation(mart: DataFrame) -> DataFrame:
    """The legacy system flag and the rule-based flag, scored against the label."""
    label = F.col("is_fraud")
    legacy = F.coalesce(F.col("is_flagged_fraud") == 1, F.lit(False))
    cells = [c.alias(f"legacy_{n}") for c, n in zip(confusion_cells(legacy, label), ("tp", "fp", "fn", "tn"))]
    cells += [
        c.alias(f"rules_{n}")
        for c, n in zip(confusion_cells(F.col("is_suspicious"), label), ("tp", "fp", "fn", "tn"))
    ]
    one = mart.agg(*cells)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("predictor"),
                *[F.col(f"{prefix}_{n}").alias(n) for n in ("tp", "fp", "fn", "tn")],
            )
            for name, prefix in (("legacy_flag", "legacy"), ("risk_rules", "rules"))
        ]
    )
    return with_rates(one.select(F.inline(rows)))


def _amount_rank(minima: Sequence[float]) -> Column:
    # How many of the ascending minima the amount reaches; the large-amount
    # flag for the i-th minimum (1-based) is then rank >= i. Halving the minima
    # takes few comparisons per row. NULL amounts reach none, as in the rule itself.
    def reached(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low).cast("long")
        middle = (low + high) // 2
        return F.when(F.col("amount") >= F.lit(float(minima[middle])), reached(middle + 1, high)).otherwise(
            reached(low, middle)
        )

    return reached(0, len(minima))


def _rank_counts(features: DataFrame, minima: Sequence[float]) -> DataFrame:
    return features.groupBy(
        flag(zero_dest_balance()).alias("z"),
        flag(origin_emptied()).alias("o"),
        _amount_rank(minima).alias("amount_rank"),
        "is_fraud",
    ).agg(F.count(F.lit(1)).alias("txns"))


def rule_grid_sweep(
    features: DataFrame,
    minima: Sequence[float] = GRID_MINIMA,
    thresholds: Sequence[int] = GRID_THRESHOLDS,
) -> DataFrame:
    """Confusion counts, recall and precision for every (minimum, threshold) pair."""
    ordered = sorted(float(m) for m in minima)
    counts = _with_empty_count(_rank_counts(features, ordered))
    grid = F.array(
        *[
            F.struct(
                F.lit(m).alias("large_amount_minimum"),
                F.lit(i + 1).alias("minimum_rank"),
                F.lit(int(t)).cast("long").alias("threshold"),
            )
            for i, m in enumerate(ordered)
            for t in thresholds
        ]
    )
    fanned = counts.select("*", F.inline(grid))
    score = F.col("z") + F.col("o") + flag(F.col("amount_rank") >= F.col("minimum_rank"))
    swept = fanned.groupBy("large_amount_minimum", "threshold").agg(
        *confusion_cells(score >= F.col("threshold"), F.col("is_fraud"), F.col("txns"))
    )
    return with_rates(swept).orderBy("large_amount_minimum", "threshold")


def tune_large_amount_limit(
    features: DataFrame,
    candidates: Sequence[float] = TUNING_CANDIDATES,
    threshold: int = SUSPICIOUS_THRESHOLD,
) -> DataFrame:
    """The candidate minimum with the best F1 at the threshold; ties go to the larger minimum."""
    ordered = sorted(float(m) for m in candidates)
    counts = _with_empty_count(_rank_counts(features, ordered))
    grid = F.array(
        *[
            F.struct(F.lit(m).alias("large_amount_minimum"), F.lit(i + 1).alias("minimum_rank"))
            for i, m in enumerate(ordered)
        ]
    )
    fanned = counts.select("*", F.inline(grid))
    score = F.col("z") + F.col("o") + flag(F.col("amount_rank") >= F.col("minimum_rank"))
    swept = fanned.groupBy("large_amount_minimum").agg(
        *confusion_cells(score >= F.lit(int(threshold)), F.col("is_fraud"), F.col("txns"))
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    scored = swept.withColumn("f1", ratio(tp * 2, tp * 2 + fp + fn))
    return scored.orderBy(F.desc_nulls_last("f1"), F.desc("large_amount_minimum")).limit(1)


def rule_drift_by_day(mart: DataFrame) -> DataFrame:
    """Per synthetic day and rule: hits, hits on fraud, frauds, and the rule's precision and recall.

    Shows whether a rule decays over the period. One aggregate per day, then
    three rows per day from that small result.
    """
    names = [(r.name, r.flag_column) for r in rules()]
    fraud = F.col("is_fraud") == 1
    aggs = [F.count_if(fraud).alias("frauds")]
    for name, col in names:
        aggs.append(F.count_if(F.col(col) == 1).alias(f"{name}__hits"))
        aggs.append(F.count_if((F.col(col) == 1) & fraud).alias(f"{name}__fraud_hits"))
    per_day = mart.groupBy(day_number("step_hour").alias("day_number")).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.col(f"{name}__hits").alias("hits"),
                F.col(f"{name}__fraud_hits").alias("fraud_hits"),
            )
            for name, _ in names
        ]
    )
    long = per_day.select("day_number", F.inline(rows), "frauds")
    return long.select(
        "day_number",
        "rule",
        "hits",
        "fraud_hits",
        "frauds",
        ratio(F.col("fraud_hits"), F.col("hits")).alias("hit_precision"),
        ratio(F.col("fraud_hits"), F.col("frauds")).alias("fraud_recall"),
    )


ERROR_CUTOFFS = (0.01, 1000.0, 10000.0, 100000.0)


def balance_error_rule_candidate(features: DataFrame, cutoffs: Sequence[float] = ERROR_CUTOFFS) -> DataFrame:
    """A candidate rule on its own: predict fraud when ``error_balance_dest >= cutoff``.

    No scoring rule reads the destination balance error although it carries
    the fraud signal; this sweeps cut-offs for such a rule. Rows are counted
    per (how many cut-offs the error reaches, label) once, then fanned out.
    """
    ordered = sorted(float(c) for c in cutoffs)
    reach = F.lit(0)
    for c in ordered:
        reach = reach + flag(F.col("error_balance_dest") >= F.lit(c))
    counts = features.groupBy(reach.cast("long").alias("reach"), "is_fraud").agg(F.count(F.lit(1)).alias("txns"))
    grid = F.array(*[F.struct(F.lit(c).alias("cutoff"), F.lit(i + 1).alias("rank")) for i, c in enumerate(ordered)])
    fanned = _with_empty_count(counts).select("*", F.inline(grid))
    swept = fanned.groupBy("cutoff").agg(
        *confusion_cells(F.col("reach") >= F.col("rank"), F.col("is_fraud"), F.col("txns"))
    )
    return with_rates(swept).orderBy("cutoff")


def rules_with_balance_error(
    features: DataFrame,
    cutoff: float = 0.01,
    large_amount_minimum: float = 200000.0,
    thresholds: Sequence[int] = (1, 2, 3, 4),
) -> DataFrame:
    """Threshold sweeps of the three-rule score and of the score with a fourth rule.

    The fourth rule flags ``error_balance_dest >= cutoff``: money the
    destination never shows. Rows are counted once per (four flags, label);
    both scores and every threshold are read off that small table.
    """
    counts = features.groupBy(
        flag(zero_dest_balance()).alias("z"),
        flag(origin_emptied()).alias("o"),
        flag(F.col("amount") >= F.lit(float(large_amount_minimum))).alias("l"),
        flag(F.col("error_balance_dest") >= F.lit(float(cutoff))).alias("e"),
        "is_fraud",
    ).agg(F.count(F.lit(1)).alias("txns"))
    grid = F.array(
        *[
            F.struct(
                F.lit(name).alias("scoring"),
                F.lit(weight).alias("w"),
                F.lit(int(t)).cast("long").alias("threshold"),
            )
            for name, weight in (("three_rules", 0), ("with_balance_error", 1))
            for t in thresholds
        ]
    )
    fanned = _with_empty_count(counts).select("*", F.inline(grid))
    score = F.col("z") + F.col("o") + F.col("l") + F.col("w") * F.col("e")
    swept = fanned.groupBy("scoring", "threshold").agg(
        *confusion_cells(score >= F.col("threshold"), F.col("is_fraud"), F.col("txns"))
    )
    return with_rates(swept).orderBy("scoring", "threshold")


# DuckDB SQL stating the expected result for the evaluation queries with default parameters.
def _cells_sql(pred: str, label: str = "is_fraud", weight: str = "1") -> str:
    return (
        f"cast(coalesce(sum(case when ({pred}) and {label} = 1 then {weight} end), 0) as bigint) as tp, "
        f"cast(coalesce(sum(case when ({pred}) and {label} = 0 then {weight} end), 0) as bigint) as fp, "
        f"cast(coalesce(sum(case when not ({pred}) and {label} = 1 then {weight} end), 0) as bigint) as fn, "
        f"cast(coalesce(sum(case when not ({pred}) and {label} = 0 then {weight} end), 0) as bigint) as tn"
    )


_RATES_SQL = (
    "case when tp + fn = 0 then null else tp / (tp + fn) end as recall, "
    "case when tp + fp = 0 then null else tp / (tp + fp) end as precision"
)

CONFUSION_MATRIX_SQL = f"""
select is_suspicious, is_fraud, count(*) as txns from ({SUSPICIOUS_ACTIVITY_SQL}) m
group by is_suspicious, is_fraud order by is_suspicious nulls first, is_fraud nulls first
"""

PRECISION_RECALL_SQL = f"""
select tp, fp, fn, tn, {_RATES_SQL}
from (select {_cells_sql("coalesce(is_suspicious, false)")} from ({SUSPICIOUS_ACTIVITY_SQL}) m) c
"""

SCORE_LABEL_COUNTS_SQL = f"""
select risk_score, is_fraud, count(*) as txns from ({RISK_SCORE_SQL}) m group by risk_score, is_fraud
"""

THRESHOLD_SWEEP_SQL = f"""
select threshold, tp, fp, fn, tn, {_RATES_SQL}
from (select t.threshold, {_cells_sql("m.risk_score >= t.threshold", "m.is_fraud")}
      from ({RISK_SCORE_SQL}) m, (select unnest([2, 3])::bigint as threshold) t
      group by t.threshold) c
order by threshold
"""

RULE_HIT_RATES_SQL = f"""
select rule, hits, fraud_hits, frauds,
       case when hits = 0 then null else fraud_hits / hits end as hit_precision,
       case when frauds = 0 then null else fraud_hits / frauds end as fraud_recall
from (
  select 'zero_dest_balance' as rule, count(*) filter (where flag_zero_dest_balance = 1) as hits,
         count(*) filter (where flag_zero_dest_balance = 1 and is_fraud = 1) as fraud_hits,
         count(*) filter (where is_fraud = 1) as frauds from ({RISK_SCORE_SQL}) m
  union all
  select 'origin_emptied', count(*) filter (where flag_origin_emptied = 1),
         count(*) filter (where flag_origin_emptied = 1 and is_fraud = 1), count(*) filter (where is_fraud = 1) from ({RISK_SCORE_SQL}) m
  union all
  select 'large_amount', count(*) filter (where flag_large_amount = 1),
         count(*) filter (where flag_large_amount = 1 and is_fraud = 1), count(*) filter (where is_fraud = 1) from ({RISK_SCORE_SQL}) m
) r
"""

LEGACY_FLAG_EVALUATION_SQL = f"""
select predictor, tp, fp, fn, tn, {_RATES_SQL} from (
  select 'legacy_flag' as predictor, {_cells_sql("coalesce(is_flagged_fraud = 1, false)")}
  from ({SUSPICIOUS_ACTIVITY_SQL}) m
  union all
  select 'risk_rules' as predictor, {_cells_sql("coalesce(is_suspicious, false)")}
  from ({SUSPICIOUS_ACTIVITY_SQL}) m
) c
"""

RULE_GRID_SWEEP_SQL = f"""
select large_amount_minimum, threshold, tp, fp, fn, tn, {_RATES_SQL}
from (
  select g.m as large_amount_minimum, g.t as threshold,
         {_cells_sql(
             "(case when f.dest_balance_before = 0 and f.dest_balance_after = 0 then 1 else 0 end"
             " + case when f.origin_balance_after = 0 and f.amount > 0 then 1 else 0 end"
             " + case when f.amount >= g.m then 1 else 0 end) >= g.t", "f.is_fraud")}
  from ({TRANSACTION_FEATURES_SQL}) f,
       (select m::double as m, t::bigint as t
        from unnest([50000, 100000, 200000, 500000, 1000000]) u(m),
             unnest([1, 2, 3]) v(t)) g
  group by g.m, g.t
) c
order by large_amount_minimum, threshold
"""

TUNE_LARGE_AMOUNT_LIMIT_SQL = f"""
select large_amount_minimum, tp, fp, fn, tn,
       case when 2 * tp + fp + fn = 0 then null else 2 * tp / (2 * tp + fp + fn) end as f1
from (
  select g.m as large_amount_minimum,
         {_cells_sql(
             "(case when f.dest_balance_before = 0 and f.dest_balance_after = 0 then 1 else 0 end"
             " + case when f.origin_balance_after = 0 and f.amount > 0 then 1 else 0 end"
             " + case when f.amount >= g.m then 1 else 0 end) >= 2", "f.is_fraud")}
  from ({TRANSACTION_FEATURES_SQL}) f,
       (select (10000 * k)::double as m from range(1, 101) r(k)) g
  group by g.m
) c
order by f1 desc nulls last, large_amount_minimum desc
limit 1
"""

RULE_DRIFT_BY_DAY_SQL = f"""
with m as (select *, cast(trunc((step_hour - 1) / 24) as bigint) + 1 as day_number from ({RISK_SCORE_SQL}) x),
r as (
  select day_number, 'zero_dest_balance' as rule, count(*) filter (where flag_zero_dest_balance = 1) as hits,
         count(*) filter (where flag_zero_dest_balance = 1 and is_fraud = 1) as fraud_hits, count(*) filter (where is_fraud = 1) as frauds
  from m group by day_number
  union all
  select day_number, 'origin_emptied', count(*) filter (where flag_origin_emptied = 1),
         count(*) filter (where flag_origin_emptied = 1 and is_fraud = 1), count(*) filter (where is_fraud = 1) from m group by day_number
  union all
  select day_number, 'large_amount', count(*) filter (where flag_large_amount = 1),
         count(*) filter (where flag_large_amount = 1 and is_fraud = 1), count(*) filter (where is_fraud = 1) from m group by day_number)
select day_number, rule, hits, fraud_hits, frauds,
       case when hits = 0 then null else fraud_hits / hits end as hit_precision,
       case when frauds = 0 then null else fraud_hits / frauds end as fraud_recall
from r
"""

BALANCE_ERROR_RULE_CANDIDATE_SQL = f"""
select cutoff, tp, fp, fn, tn, {_RATES_SQL}
from (
  select g.c as cutoff, {_cells_sql("coalesce(f.error_balance_dest >= g.c, false)", "f.is_fraud")}
  from ({TRANSACTION_FEATURES_SQL}) f, (select unnest([0.01, 1000.0, 10000.0, 100000.0])::double as c) g
  group by g.c
) c
order by cutoff
"""

RULES_WITH_BALANCE_ERROR_SQL = f"""
select scoring, threshold, tp, fp, fn, tn, {_RATES_SQL}
from (
  select g.scoring, g.t as threshold,
         {_cells_sql(
             "(case when f.dest_balance_before = 0 and f.dest_balance_after = 0 then 1 else 0 end"
             " + case when f.origin_balance_after = 0 and f.amount > 0 then 1 else 0 end"
             " + case when f.amount >= 200000 then 1 else 0 end"
             " + g.w * case when f.error_balance_dest >= 0.01 then 1 else 0 end) >= g.t", "f.is_fraud")}
  from ({TRANSACTION_FEATURES_SQL}) f,
       (select s.scoring, s.w, t::bigint as t
        from (values ('three_rules', 0), ('with_balance_error', 1)) s(scoring, w), unnest([1, 2, 3, 4]) u(t)) g
  group by g.scoring, g.t
) c
order by scoring, threshold
"""

_DETECTORS_SQL = ", ".join(
    f"('{name}', {fires})"
    for name, fires in (
        ("score_1", "risk_score >= 1"),
        ("score_2", "risk_score >= 2"),
        ("score_3", "risk_score >= 3"),
        ("zero_dest_balance", "flag_zero_dest_balance = 1"),
        ("origin_emptied", "flag_origin_emptied = 1"),
        ("large_amount", "flag_large_amount = 1"),
        ("legacy_flag", "coalesce(is_flagged_fraud = 1, false)"),
    )
)

DETECTOR_SCOREBOARD_SQL = f"""
select transaction_type, detector, count(*) filter (where fires) as alerts,
       count(*) filter (where fires and is_fraud = 0) as false_alarms,
       count(*) filter (where fires and is_fraud = 1) as caught,
       count(*) filter (where not fires and is_fraud = 1) as missed,
       coalesce(sum(amount) filter (where fires and is_fraud = 1), 0) as amount_caught,
       coalesce(sum(amount) filter (where not fires and is_fraud = 1), 0) as amount_missed,
       count(*) filter (where fires) / nullif(count(*) filter (where fires and is_fraud = 1), 0) as alerts_per_caught
from ({SUSPICIOUS_ACTIVITY_SQL}) mart, lateral (values {_DETECTORS_SQL}) d(detector, fires)
group by transaction_type, detector
"""
