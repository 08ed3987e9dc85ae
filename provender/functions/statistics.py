"""Statistics for sparse time series, where periods without activity have no row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from provender.functions.columns import ColumnOrName, as_column


def zero_filled_covariance(
    x: ColumnOrName, y: ColumnOrName, num_periods: Column
) -> Column:
    """Aggregate: return the population covariance over ``num_periods``, filling gaps with (0, 0).

    The observed rows and the implicit zeros are pooled as two samples (Chan, Golub and LeVeque,
    1979). This avoids both a dense calendar and catastrophic cancellation in a sum of squares.
    """
    x = as_column(x).cast("double")
    y = as_column(y).cast("double")
    observed_fraction = F.try_divide(F.count(x), num_periods)
    return observed_fraction * (
        F.covar_pop(x, y) + (1 - observed_fraction) * F.avg(x) * F.avg(y)
    )


def zero_filled_has_variance(x: ColumnOrName, num_periods: Column) -> Column:
    """Aggregate: return whether the series is non-constant, treating missing periods as 0."""
    has_gaps = F.count(x) < num_periods
    return (F.min(x) != F.max(x)) | (has_gaps & (F.min(x) != 0))
