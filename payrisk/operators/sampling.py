"""Repeatable label-keeping subsamples and what they do to precision.

The keep decision for a non-positive row is a hash of its values and a seed,
mapped to [0, 1) and compared with the fraction. No random generator and no
partitioning is involved, so reruns, retried tasks and equal rows all get the
same decision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import ratio
from payrisk.operators.evaluation import confusion_cells
from payrisk.operators.scoring import suspicious_activity
from payrisk.operators.staging import stage, transaction_features
from payrisk.schema import RAW_COLUMNS, STAGED_COLUMNS

_UNIT_BITS = 53


def unit_hash(seed: int, columns: Sequence[str]) -> Column:
    """A value in [0, 1) determined only by the seed and the row's values."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in columns])
    return h.bitwiseAND(F.lit((1 << _UNIT_BITS) - 1)).cast("double") / F.lit(float(1 << _UNIT_BITS))


def sample_keep_positives(
    df: DataFrame,
    fraction: float = 0.04,
    seed: int = 7,
    label: str = "isFraud",
    columns: Sequence[str] = RAW_COLUMNS,
) -> DataFrame:
    """Every row labelled 1, and each other row with probability ``fraction``."""
    keep = (F.col(label) == 1) | (unit_hash(seed, columns) < F.lit(float(fraction)))
    return df.where(F.coalesce(keep, F.lit(False)))


def prevalence_corrected_precision(raw: DataFrame, fraction: float = 0.04, seed: int = 7) -> DataFrame:
    """Precision estimated from a fraud-keeping subsample, next to the exact full-data value.

    The subsample keeps every fraud but only ``fraction`` of the rest, so its
    false positives are scaled by 1 / fraction. Full data and subsample are
    scored in one pass: the sample is the full mart with a keep flag.
    """
    mart = suspicious_activity(transaction_features(stage(raw)))
    # Staged columns are the raw ones renamed in the same order, so the hash,
    # and with it the keep decision, equals that of sample_keep_positives.
    staged_keep = (F.col("is_fraud") == 1) | (unit_hash(seed, STAGED_COLUMNS) < F.lit(float(fraction)))
    marked = mart.withColumn("_in_sample", F.coalesce(staged_keep, F.lit(False)))
    pred, label = F.col("is_suspicious"), F.col("is_fraud")
    sample_w = F.when(F.col("_in_sample"), F.lit(1)).otherwise(F.lit(0))
    full = confusion_cells(pred, label)
    sample = confusion_cells(pred, label, sample_w)
    one = marked.agg(
        full[0].alias("tp_full"), full[1].alias("fp_full"), sample[0].alias("tp"), sample[1].alias("fp_sample")
    )
    fp_estimate = F.col("fp_sample") / F.lit(float(fraction))
    return one.select(
        "tp",
        "fp_sample",
        fp_estimate.alias("fp_estimate"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp_sample")).alias("precision_sample"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + fp_estimate).alias("precision_estimate"),
        ratio(F.col("tp_full"), F.col("tp_full") + F.col("fp_full")).alias("precision_full"),
    )

