"""Column expressions shared by the models and reports.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.schema import HOURS_PER_DAY

# Money is stored as doubles with two decimals; sums go through this exact type
# so totals do not depend on the order rows are added in.
MONEY_SUM_TYPE = "decimal(26,2)"


def flag(condition: Column) -> Column:
    """1 when the condition is true, else 0; a NULL condition gives 0, never NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("long")


def day_number(step: str | Column) -> Column:
    """Synthetic day of an elapsed hour: (step - 1) / 24 truncated toward zero, plus 1.

    Exact for all 64-bit steps but the smallest, which has no hour before it and gives NULL.
    """
    return F.call_function("div", _hours_before(step), F.lit(HOURS_PER_DAY)) + F.lit(1)


def hour_of_day(step: str | Column) -> Column:
    """Hour within the day: remainder of (step - 1) / 24 with the sign of the dividend."""
    return _hours_before(step) % F.lit(HOURS_PER_DAY)


def _hours_before(step: str | Column) -> Column:
    c = F.col(step) if isinstance(step, str) else step
    return F.try_subtract(c.cast("long"), F.lit(1).cast("long"))


def account_type(account: str | Column) -> Column:
    """'customer' for names starting with upper-case C, 'merchant' for M, else 'unknown'."""
    c = F.col(account) if isinstance(account, str) else account
    return (
        F.when(c.startswith("C"), F.lit("customer"))
        .when(c.startswith("M"), F.lit("merchant"))
        .otherwise(F.lit("unknown"))
    )


def money_parts(amount: str | Column) -> tuple[Column, Column]:
    """The amount as an exact decimal, or else as a double when the decimal type cannot hold it."""
    c = F.col(amount) if isinstance(amount, str) else amount
    exact = c.try_cast(MONEY_SUM_TYPE)
    fits = F.coalesce(exact.cast("double") == c, F.lit(False))
    return F.when(fits, exact), F.when(~fits, c)


def money_total(exact: Column, rest: Column) -> Column:
    """Total of the summed parts as a double; NULL only when both are."""
    return F.coalesce(exact.cast("double") + rest, exact.cast("double"), rest)


def exact_money_sum(amount: str | Column) -> Column:
    """Sum of all non-NULL amounts as a double.

    Two-decimal amounts are added exactly; amounts too large or too fine for that are
    added as doubles, so none is left out or rounded away.
    """
    exact, rest = money_parts(amount)
    return money_total(F.sum(exact), F.sum(rest))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Ratio rounded half away from zero to ``places`` decimals.

    The double quotient is the correctly rounded exact ratio, and Spark's
    ``round`` works on its shortest decimal form, so halves are decided on the
    exact value for any realistic counts.
    """
    return F.round(ratio(numerator, denominator), places)


def count_where(condition: Column) -> Column:
    """Rows for which the condition is true (NULL counts as false)."""
    return F.count_if(condition)


# Whole-text patterns (\z: no trailing line terminator slips through).
STRICT_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
STRICT_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def text_to_long(text: str | Column) -> Column:
    """Optional sign and decimal digits, surrounding spaces allowed, within 64 bits; else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(STRICT_INTEGER_PATTERN), F.trim(c).try_cast("long"))


def text_to_double(text: str | Column) -> Column:
    """Plain or exponent decimal notation, surrounding spaces allowed; else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(STRICT_DECIMAL_PATTERN), F.trim(c).try_cast("double"))
