"""Train, compare, save and apply the logistic regression and random forest churn classifiers."""

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asinh, col, greatest, least, lit, rint

from tillmark.errors import (
    MissingInputError,
    InsufficientTrainingDataError,
    require_columns,
)
from tillmark.models import inputs
from tillmark.models.forest import GAIN_TOLERANCE, BinnedForest, grow_trees
from tillmark.models.inputs import InputStatistics, compute_input_statistics
from tillmark.operators import evaluation
from tillmark.operators.churn import TEST, TRAIN, holdout_split, in_split
from tillmark.runtime import materialize, run_concurrently, create_local_df, union_all
from tillmark.schemas import (
    CHURN_FEATURE_COLUMNS,
    FEATURE_IMPORTANCE_SCHEMA,
    MODEL_COMPARISON_SCHEMA,
)
from tillmark.sources import storage

LOGISTIC = "logistic"
RANDOM_FOREST = "random_forest"

_SUCCESS_MARKER = "_SUCCESS"
_MODEL_FILES = "{metadata,stages,_*,.*.crc}"

# Planning between passes takes much of the training time, so the forest is fitted as concurrent subforests.
_NUM_SUBFORESTS = 8
# Spark ML traverses every tree for every row at every level. Above this row count, train on binned counts instead.
_ROWS_FITTED_SINGLY = 50_000
# Up to this row count, there are too few similar rows for a locality sort to save time.
_SMALL_DATASET_ROWS = 20_000

_COLUMN_PARAMS = {
    "featuresCol": "_inputs",
    "labelCol": "churn",
    "weightCol": "class_weight",
}
_LOGISTIC_OUTPUTS = {
    "probabilityCol": "_probabilities",
    "rawPredictionCol": "_margins",
    "predictionCol": "_class",
}

SubForest = RandomForestRegressionModel | BinnedForest
Mean = TypeVar("Mean")


def _build_locality_sort_keys(names: Sequence[str]) -> list[Column]:
    """Build sort keys that group similar customers by feature magnitude, from coarse to fine.

    Adjacent rows then follow the same tree paths, which keeps those nodes in the CPU cache.
    """
    return [
        rint(asinh(name) * resolution) for resolution in (1, 3, 9) for name in names
    ]


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``max_depth`` is the only limit on tree growth, so it bounds model size."""

    trees: int = 250
    max_depth: int = 12
    seed: int = 42


@dataclass(frozen=True)
class ChurnModel:
    """A fitted classifier with its imputation values, scaling and ordered feature names."""

    pipeline: PipelineModel

    @property
    def name(self) -> str:
        """The model type: ``logistic`` or ``random_forest``."""
        return RANDOM_FOREST if self.groves else LOGISTIC

    @property
    def input_names(self) -> list[str]:
        """The feature column names, in the order of the model's coefficients or importances."""
        prefix = inputs.IMPUTED_PREFIX if self.groves else inputs.SCALED_PREFIX
        return [
            name.removeprefix(prefix) for name in self.pipeline.stages[1].getInputCols()
        ]

    @property
    def groves(self) -> list[SubForest]:
        """The pipeline's subforest stages; empty for a logistic model."""
        return [stage for stage in self.pipeline.stages if isinstance(stage, SubForest)]

    @property
    def _logistic(self) -> LogisticRegressionModel:
        return self.pipeline.stages[-1]

    def _mean_of_trees(self, get_mean: Callable[[SubForest], Mean]) -> Mean:
        num_trees = sum(subforest.getNumTrees for subforest in self.groves)
        return (
            sum(
                get_mean(subforest) * subforest.getNumTrees for subforest in self.groves
            )
            / num_trees
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Add ``model``, ``churn_probability`` and ``predicted_churn`` (1 if the probability exceeds 0.5)."""
        require_columns(customers.columns, self.input_names, "the customers to score")
        if self.groves:
            probability = self._mean_of_trees(
                lambda subforest: col(subforest.getPredictionCol())
            )
            if not customers.isStreaming:
                customers = customers.sortWithinPartitions(
                    *_build_locality_sort_keys(self.input_names)
                )
        else:
            probability = vector_to_array(col(self._logistic.getProbabilityCol()))[1]
        # Floating-point error in the weight sums can put a pure leaf's prediction slightly outside [0, 1].
        clipped = least(greatest(probability, lit(0.0)), lit(1.0)).alias(
            "churn_probability"
        )
        return (
            self.pipeline.transform(customers)
            .select(*customers.columns, lit(self.name).alias("model"), clipped)
            .withColumn("predicted_churn", (col("churn_probability") > 0.5).cast("int"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its preprocessing stages, overwriting any existing model."""
        with storage.replacing(spark, path, _MODEL_FILES) as target:
            self.pipeline.save(target)
            storage.write_text(spark, f"{target}/{_SUCCESS_MARKER}", "")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a complete model. Partial writes do not count."""
        return storage.exists(spark, f"{path}/{_SUCCESS_MARKER}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load a saved model from ``path``."""
        if not cls.is_saved(spark, path):
            raise MissingInputError(f"Cannot find a whole churn model at {path}")
        return cls(PipelineModel.load(path))

    def odds_ratios(self, spark: SparkSession) -> DataFrame:
        """Return a logistic model's coefficients and odds ratios per standard deviation of each feature."""
        terms = ["intercept", *self.input_names]
        coefficients = [
            self._logistic.intercept,
            *self._logistic.coefficients.toArray().tolist(),
        ]
        rows = [
            (term, value, math.exp(value)) for term, value in zip(terms, coefficients)
        ]
        return create_local_df(
            spark, rows, "term string, coefficient double, odds_ratio double"
        )

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Rank features by absolute standardised coefficient or by normalised impurity decrease."""
        if self.groves:
            weights = self._mean_of_trees(
                lambda subforest: subforest.featureImportances.toArray()
            )
            weights /= weights.sum() or 1
        else:
            weights = abs(self._logistic.coefficients.toArray())
        importance = dict(zip(self.input_names, weights.tolist()))
        ranked = sorted(importance, key=lambda feature: (-importance[feature], feature))
        rows = [
            (feature, self.name, importance[feature], rank)
            for rank, feature in enumerate(ranked, 1)
        ]
        return create_local_df(spark, rows, FEATURE_IMPORTANCE_SCHEMA)


def _require_both_classes(statistics: InputStatistics) -> InputStatistics:
    if not (statistics.active and statistics.churned):
        raise InsufficientTrainingDataError(
            "A churn model needs both classes, but the training customers are "
            f"{statistics.active} active and {statistics.churned} churned"
        )
    return statistics


def _prepare_training_data(
    train: DataFrame, statistics: InputStatistics, scale: bool
) -> tuple[list[Transformer], DataFrame]:
    """Return the preprocessing stages and the training data with feature vectors and class weights."""
    feature_exprs = inputs.build_preprocessing_sql(statistics, scale)
    assembler = VectorAssembler(
        inputCols=list(feature_exprs), outputCol=_COLUMN_PARAMS["featuresCol"]
    )
    stages = [inputs.build_column_transformer(feature_exprs), assembler]
    features_df = inputs.select_churn_inputs(train, list(statistics.medians))
    weighted_df = features_df.withColumn(
        _COLUMN_PARAMS["weightCol"], inputs.balanced_class_weights(statistics)
    )
    return stages, PipelineModel(stages).transform(weighted_df)


def fit_logistic(
    train: DataFrame, statistics: InputStatistics | None = None
) -> ChurnModel:
    """Fit a class-balanced logistic regression on scaled features, with an L2 penalty of ``0.5 * ||w||^2``."""
    statistics = _require_both_classes(statistics or compute_input_statistics(train))
    stages, prepared_df = _prepare_training_data(train, statistics, scale=True)
    # Spark regularises the mean loss rather than the summed loss, so divide by the row count.
    # A single extreme outlier flattens the loss enough for the default tolerance to stop training too early.
    classifier = LogisticRegression(
        regParam=1 / statistics.rows,
        standardization=False,
        maxIter=2000,
        tol=1e-10,
        **_COLUMN_PARAMS,
        **_LOGISTIC_OUTPUTS,
    )
    return ChurnModel(PipelineModel([*stages, classifier.fit(prepared_df)]))


def _repartition_deterministically(
    rows: DataFrame, statistics: InputStatistics
) -> DataFrame:
    """Sort rows into one partition so seeded bootstrap sampling is reproducible on any cluster."""
    sort_keys = (
        _build_locality_sort_keys(list(statistics.medians))
        if statistics.rows > _SMALL_DATASET_ROWS
        else []
    )
    sorted_df = rows.repartition(1).sortWithinPartitions(*sort_keys, "customer_id")
    return materialize(sorted_df.select(*_COLUMN_PARAMS.values()))


def _fit_binned_forest(
    rows: DataFrame, statistics: InputStatistics, forest: ForestSettings
) -> BinnedForest:
    names = list(inputs.build_preprocessing_sql(statistics, scale=False))
    weights = [
        statistics.rows / 2 / class_count
        for class_count in (statistics.active, statistics.churned)
    ]
    trees = grow_trees(
        rows,
        names,
        _COLUMN_PARAMS["labelCol"],
        weights,
        forest.trees,
        forest.max_depth,
        forest.seed,
    )
    return BinnedForest(trees, inputCols=names, predictionCol="_forest")


def fit_random_forest(
    train: DataFrame,
    statistics: InputStatistics | None = None,
    forest: ForestSettings = ForestSettings(),
) -> ChurnModel:
    """Fit a class-balanced random forest on imputed, unscaled features. Each tree samples from all rows.

    For 0/1 labels, variance is half the Gini impurity and a leaf's mean is its churn rate, so regression trees are
    equivalent to classification trees. Spark broadcasts regression trees but serialises classification trees with
    every task. Large datasets use the equivalent implementation in :mod:`tillmark.models.forest`.
    """
    statistics = _require_both_classes(statistics or compute_input_statistics(train))
    stages, prepared_df = _prepare_training_data(train, statistics, scale=False)
    if statistics.rows > _ROWS_FITTED_SINGLY and forest.max_depth > 0:
        return ChurnModel(
            PipelineModel(
                [*stages, _fit_binned_forest(prepared_df, statistics, forest)]
            )
        )
    sorted_df = _repartition_deterministically(prepared_df, statistics)
    rng, fit_tasks = random.Random(forest.seed), {}
    for subforest_id in range(min(_NUM_SUBFORESTS, forest.trees)):
        regressor = RandomForestRegressor(
            numTrees=len(range(subforest_id, forest.trees, _NUM_SUBFORESTS)),
            maxDepth=forest.max_depth,
            minInfoGain=GAIN_TOLERANCE,
            seed=rng.getrandbits(62),
            featureSubsetStrategy="sqrt",
            predictionCol=f"_grove_{subforest_id}",
            **_COLUMN_PARAMS,
        )
        fit_tasks[regressor.uid] = partial(regressor.fit, sorted_df)
    return ChurnModel(
        PipelineModel(
            [*stages, *run_concurrently(train.sparkSession, fit_tasks).values()]
        )
    )


class ModelComparison(NamedTuple):
    """Holdout ``metrics`` (one row per model), full classification ``reports`` and the best model's name."""

    metrics: DataFrame
    reports: DataFrame
    winner: str


def _get_model_trainers(
    forest: ForestSettings,
) -> dict[str, Callable[[DataFrame, InputStatistics], ChurnModel]]:
    return {
        LOGISTIC: fit_logistic,
        RANDOM_FOREST: partial(fit_random_forest, forest=forest),
    }


def _compute_summary_metrics(
    figures: DataFrame, train_rows: int, best_model_name: str
) -> DataFrame:
    """Compute each model's churn-class metrics from its confusion counts and ROC AUC."""
    report = evaluation.report_from_counts(figures, figures.columns).filter(
        col("label") == "1"
    )
    return report.withColumns(
        {
            "train_rows": lit(train_rows).cast("long"),
            "test_rows": col("churned") + col("active"),
            "test_churners": col("churned"),
            "churn_precision": col("precision_score"),
            "churn_recall": col("recall_score"),
            "churn_f1": col("f1_score"),
            "selected": col("model") == best_model_name,
        }
    ).select(MODEL_COMPARISON_SCHEMA.names)


def held_out(split_df: DataFrame) -> DataFrame:
    """Return the test set repartitioned across all cores, since the split leaves it in the last few partitions."""
    return split_df.filter(in_split(TEST)).repartition(
        split_df.sparkSession.sparkContext.defaultParallelism, "customer_id"
    )


def compare_models(
    split_df: DataFrame, forest: ForestSettings = ForestSettings()
) -> ModelComparison:
    """Fit both models on the training set of ``split_df`` and evaluate them on its test set.

    The model with the higher ROC AUC is selected. If AUC is tied or undefined, the simpler logistic model is used.
    """
    spark = split_df.sparkSession
    train = split_df.filter(in_split(TRAIN))
    test = held_out(split_df).select("churn", *CHURN_FEATURE_COLUMNS)
    statistics = compute_input_statistics(train)
    models = run_concurrently(
        spark,
        {
            name: partial(fit, train, statistics)
            for name, fit in _get_model_trainers(forest).items()
        },
    )
    scored_df = materialize(
        union_all(
            model.score(test).drop(*CHURN_FEATURE_COLUMNS) for model in models.values()
        )
    )

    auc_df = evaluation.roc_auc(scored_df, by=["model"])
    metrics_df = materialize(
        evaluation.confusion_counts(scored_df, ["model"]).join(auc_df, "model")
    )
    auc_by_model = dict(metrics_df.select("model", "roc_auc").collect())
    best_model_name = max(models, key=lambda name: auc_by_model.get(name) or 0)
    reports = evaluation.report_from_counts(metrics_df, ["model"])
    return ModelComparison(
        _compute_summary_metrics(metrics_df, statistics.rows, best_model_name),
        reports,
        best_model_name,
    )


def train_churn(
    dataset: DataFrame,
    forest: ForestSettings = ForestSettings(),
    train_fraction: float = 0.8,
    split_by: str = "customer_id",
) -> tuple[ChurnModel, ModelComparison]:
    """Compare the models on a holdout set, then refit the best model and its preprocessing on the full dataset."""
    results = run_concurrently(
        dataset.sparkSession,
        {
            "comparison": lambda: compare_models(
                holdout_split(dataset, train_fraction, split_by), forest
            ),
            "statistics": lambda: compute_input_statistics(dataset),
        },
    )
    refit = _get_model_trainers(forest)[results["comparison"].winner]
    return refit(dataset, results["statistics"]), results["comparison"]
