"""Column expressions for the application and history features.

Every function here returns a ``Column`` built from built-in Spark SQL
functions, so it stays inside whole-stage code generation and can be used
in ``select``/``withColumns`` on batch and streaming frames alike.

Missing-value rules shared by all features:

* a missing value is NULL; a floating NaN is treated as missing on entry;
* comparisons with a missing value are false, so 0/1 indicators are never NULL;
* a ratio with a zero denominator is signed infinity, and NULL for 0/0;
* row-wise statistics skip missing values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel the source system writes into DAYS_EMPLOYED for applicants with
# no employment (pensioners and the unemployed).
DAYS_EMPLOYED_SENTINEL = 365243

# Days per year used to turn day offsets into years.
DAYS_PER_YEAR = 365.25

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_null(c: ColumnOrName) -> Column:
    """Return the column with floating NaN turned into NULL.

    Spark lets one NaN poison ``sum``/``avg``/``max`` and treats ``NaN > x``
    as true; the scoring job treats NaN as a missing value instead.
    Works on any numeric type (non-floating values pass through).
    """
    c = _col(c)
    return F.when(~F.isnan(c), c)


def indicator(predicate: Column) -> Column:
    """0/1 integer flag that is 0 (never NULL) when the predicate is NULL."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("int")


def equals_flag(c: ColumnOrName, value: str) -> Column:
    """1 where the text equals ``value`` exactly (case and spaces matter)."""
    return indicator(_col(c) == F.lit(value))


def positive_flag(c: ColumnOrName) -> Column:
    """1 where the value is strictly positive, 0 for zero, negative or NULL."""
    return indicator(missing_as_null(c) > 0)


def sentinel_flag(c: ColumnOrName, sentinel: int = DAYS_EMPLOYED_SENTINEL) -> Column:
    """1 where the value equals the sentinel exactly, else 0 (NULL gives 0)."""
    return indicator(_col(c) == F.lit(sentinel))


def sentinel_to_null(c: ColumnOrName, sentinel: int = DAYS_EMPLOYED_SENTINEL) -> Column:
    """The value, or NULL where it equals the sentinel."""
    c = _col(c)
    return F.when(c != F.lit(sentinel), c)


def days_to_years(c: ColumnOrName, negate: bool = False, absolute: bool = False) -> Column:
    """Day offset to years in double arithmetic (``-d`` or ``|d|`` if asked)."""
    d = _col(c).cast("double")
    if negate:
        d = -d
    if absolute:
        d = F.abs(d)
    return d / F.lit(DAYS_PER_YEAR)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` in double arithmetic with pandas semantics.

    A NULL operand gives NULL; a zero denominator gives +/-infinity by the
    numerator's sign and NULL when the numerator is 0 too. Spark's own
    division would raise (ANSI) or return NULL instead.
    """
    num = missing_as_null(_col(numerator).cast("double"))
    den = missing_as_null(_col(denominator).cast("double"))
    return (
        F.when(den != 0, num / den)
        .when(den == 0, F.when(num > 0, F.lit(float("inf")))
              .when(num < 0, F.lit(float("-inf"))))
    )


def smoothed_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / (denominator + 1)``; a denominator of -1 gives infinity."""
    return safe_ratio(numerator, _col(denominator).cast("double") + F.lit(1.0))


def difference(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a - b`` after widening to double; NULL when either side is missing."""
    return missing_as_null(_col(a).cast("double")) - missing_as_null(_col(b).cast("double"))


def _present(cols: Sequence[ColumnOrName]) -> list[Column]:
    return [missing_as_null(_col(c).cast("double")) for c in cols]


def row_count_present(cols: Sequence[ColumnOrName]) -> Column:
    """Number of non-missing values among ``cols`` in each row."""
    return sum((x.isNotNull().cast("int") for x in _present(cols)), F.lit(0))


def row_mean(cols: Sequence[ColumnOrName]) -> Column:
    """Mean of the present values among ``cols``; NULL when none is present."""
    xs = _present(cols)
    total = sum((F.coalesce(x, F.lit(0.0)) for x in xs), F.lit(0.0))
    n = row_count_present(cols)
    return F.when(n > 0, total / n)


def row_std(cols: Sequence[ColumnOrName]) -> Column:
    """Sample standard deviation (n - 1) of the present values among ``cols``.

    NULL with fewer than two present values. Computed from deviations around
    the row mean rather than the sum-of-squares shortcut, so equal values give
    exactly 0.
    """
    xs = _present(cols)
    n = row_count_present(cols)
    m = row_mean(cols)
    sq = sum((F.coalesce(F.pow(x - m, 2), F.lit(0.0)) for x in xs), F.lit(0.0))
    return F.when(n > 1, F.sqrt(sq / (n - 1)))


def row_sum_zero_missing(cols: Sequence[ColumnOrName], dtype: str = "long") -> Column:
    """Row sum of ``cols`` with missing values counted as 0; 0 for no columns."""
    if not cols:
        return F.lit(0).cast(dtype)
    return sum((F.coalesce(_col(c).cast(dtype), F.lit(0).cast(dtype)) for c in cols),
               F.lit(0).cast(dtype)).cast(dtype)


def names_containing(columns: Iterable[str], text: str) -> list[str]:
    """Column names that contain ``text`` anywhere (case-sensitive), in order."""
    return [c for c in columns if text in c]
