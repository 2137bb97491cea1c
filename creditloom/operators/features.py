"""Feature engineering on raw signals: imputation, ratios, min-max scaling and a reliability score.

Fitting and applying are separate steps, so that new and holdout rows can be transformed without
leaking into the fitted statistics.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from creditloom.domain import SCALED_FEATURES
from creditloom.functions import signals as measures
from creditloom.operators.quantiles import approximate_median, exact_median

# Many borrowers pay no rent. Bureau columns are not imputed because their nulls are informative.
IMPUTED_FEATURE = "rent_avg_days_late"


class FeatureScale(NamedTuple):
    """Fitted scaling and imputation statistics for one feature; unfitted values are ``None``."""

    known_values: int
    min_value: float | None
    max_value: float | None
    fill_value: float | None = None

    def apply(self, value: Column) -> Column:
        """Impute ``value`` if a fill value was fitted, then min-max scale it without clipping.

        A feature that was constant is only shifted, so its fitted value becomes 0.
        """
        if self.min_value is None:
            return lit(None).cast("double")
        if self.fill_value is not None:
            value = coalesce(value, lit(self.fill_value))
        return (value - self.min_value) / (self.max_value - self.min_value or 1.0)


FeatureStatistics = Mapping[str, FeatureScale]


def with_derived_signals(signals: DataFrame) -> DataFrame:
    """Add the two ratios, the income stability score and the gig-worker flag, all unscaled."""
    return signals.withColumns(
        {
            "savings_ratio": measures.savings_ratio(),
            "debt_to_income_ratio": measures.debt_to_income_ratio(),
            "income_stability_score": measures.income_stability_score(),
            "is_gig_worker": measures.is_gig_worker(),
        }
    )


def fit_statistics(signals: DataFrame, exact: bool = True) -> FeatureStatistics:
    """Fit the nine scaling ranges and the rent median, which is approximate if ``exact=False``.

    A median lies within its column's range, so the ranges can be computed before imputation.
    """
    stats_df = with_derived_signals(signals).selectExpr(
        *(
            f"(count({name}), double(min({name})), double(max({name})))"
            for name in SCALED_FEATURES
        )
    )
    stats_by_feature = dict(zip(SCALED_FEATURES, stats_df.first()))
    if exact:
        median = exact_median(
            signals, IMPUTED_FEATURE, stats_by_feature[IMPUTED_FEATURE]
        )
    else:
        median = approximate_median(signals, IMPUTED_FEATURE)
    return {
        name: FeatureScale(
            *stats, fill_value=median if name == IMPUTED_FEATURE else None
        )
        for name, stats in stats_by_feature.items()
    }


def apply_statistics(signals: DataFrame, statistics: FeatureStatistics) -> DataFrame:
    """Transform signals into features row by row, scaling in place. Also supports streaming."""
    scaled = {name: scale.apply(col(name)) for name, scale in statistics.items()}
    return (
        with_derived_signals(signals)
        .withColumns(scaled)
        .withColumn("payment_reliability_score", measures.payment_reliability_score())
    )


def build_features(signals: DataFrame) -> DataFrame:
    """Fit feature statistics on ``signals`` and apply them to the same rows."""
    return apply_statistics(signals, fit_statistics(signals))


def impute_median(
    df: DataFrame, column: str = IMPUTED_FEATURE, exact: bool = True
) -> DataFrame:
    """Fill nulls in ``column`` with its median; an all-null column stays null."""
    median = exact_median(df, column) if exact else approximate_median(df, column)
    return df.withColumn(column, coalesce(column, lit(median)))
