"""Imputation, scaling and class weighting of model inputs, using training set statistics only.

Spark's ``Imputer`` uses an approximate median and ``StandardScaler`` the sample standard deviation. This
module computes exact statistics instead and embeds them in a pipeline stage that is saved with the model.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide, when

from tillmark.errors import require_columns
from tillmark.operators.churn import TRAIN, holdout_split, in_split
from tillmark.operators.quantiles import quantile_neighbours
from tillmark.schemas import CHURN_FEATURE_COLUMNS

SCALED_PREFIX = "z_"
IMPUTED_PREFIX = "filled_"


@dataclass(frozen=True)
class InputStatistics:
    """Training class counts, and each input's median and post-imputation mean and standard deviation."""

    medians: Mapping[str, float]
    means: Mapping[str, float]
    deviations: Mapping[str, float]
    active: int
    churned: int

    @property
    def rows(self) -> int:
        """The number of training rows."""
        return self.active + self.churned


def _finite_or_null_sql(name: str) -> str:
    return f"if(abs(double({name})) < double('inf'), double({name}), null)"


def build_impute_sql(name: str, medians: Mapping[str, float]) -> str:
    """Build SQL that casts an input to double and replaces null, NaN or infinite values with its median."""
    return f"coalesce({_finite_or_null_sql(name)}, {medians[name]!r}D)"


def select_churn_inputs(
    dataset: DataFrame, input_cols: Sequence[str] = CHURN_FEATURE_COLUMNS
) -> DataFrame:
    """Select the customer id, the label and the inputs as doubles, with non-finite values set to null."""
    require_columns(
        dataset.columns, ["customer_id", "churn", *input_cols], "the churn data"
    )
    return dataset.selectExpr(
        "customer_id",
        "churn",
        *[f"{_finite_or_null_sql(name)} AS {name}" for name in input_cols],
    )


def compute_input_medians(
    train: DataFrame, input_cols: Sequence[str] = CHURN_FEATURE_COLUMNS
) -> dict[str, float]:
    """Compute the exact median of each input's finite values, defaulting to 0 if there are none."""
    values = select_churn_inputs(train, input_cols).unpivot(
        [], list(input_cols), "input", "value"
    )
    median_bounds = quantile_neighbours(values, ["input"], [0.5]).collect()
    return dict.fromkeys(input_cols, 0.0) | {
        row.input: (row.lower + row.upper) / 2 for row in median_bounds
    }


def compute_input_statistics(
    train: DataFrame, input_cols: Sequence[str] = CHURN_FEATURE_COLUMNS
) -> InputStatistics:
    """Compute imputation, scaling and class weight statistics. Constant columns get a standard deviation of 1."""
    medians = compute_input_medians(train, input_cols)
    imputed = train.selectExpr(
        "churn",
        *[f"{build_impute_sql(name, medians)} AS {name}" for name in input_cols],
    )
    summary = imputed.selectExpr(
        "count_if(churn = 0) AS active",
        "count_if(churn = 1) AS churned",
        *[
            f"if(min({name}) < max({name}), array(avg({name}), stddev_pop({name})),"
            f" array(coalesce(min({name}), 0D), 1D)) AS {name}"
            for name in input_cols
        ],
    ).first()
    means = {name: summary[name][0] for name in input_cols}
    deviations = {name: summary[name][1] for name in input_cols}
    return InputStatistics(medians, means, deviations, summary.active, summary.churned)


def build_column_transformer(expressions: Mapping[str, str]) -> SQLTransformer:
    """Build a pipeline stage that adds one column per SQL expression and can be saved with a model."""
    projections = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *, {projections} FROM __THIS__")


def build_preprocessing_sql(
    statistics: InputStatistics, scale: bool = True
) -> dict[str, str]:
    """Map each output column name to SQL that imputes the input and, if ``scale`` is set, standardises it."""
    imputed = {
        name: build_impute_sql(name, statistics.medians) for name in statistics.medians
    }
    if not scale:
        return {IMPUTED_PREFIX + name: sql for name, sql in imputed.items()}
    return {
        SCALED_PREFIX
        + name: f"({sql} - ({statistics.means[name]!r}D)) / {statistics.deviations[name]!r}D"
        for name, sql in imputed.items()
    }


def balanced_class_weights(statistics: InputStatistics) -> Column:
    """Return row weights that give both classes equal total weight and sum to the row count."""
    class_size = when(col("churn") == 1, statistics.churned).otherwise(
        statistics.active
    )
    return try_divide(lit(statistics.rows / 2), class_size)


def churn_model_inputs(dataset: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Return each customer's split, class weight and standardised inputs; empty if there are no training rows."""
    split = holdout_split(dataset, train_fraction)
    statistics = compute_input_statistics(split.filter(in_split(TRAIN)))
    return split.filter(lit(statistics.rows > 0)).select(
        "customer_id",
        "split_name",
        "churn",
        when(in_split(TRAIN), balanced_class_weights(statistics)).alias("class_weight"),
        *[
            expr(sql).alias(name)
            for name, sql in build_preprocessing_sql(statistics).items()
        ],
    )
