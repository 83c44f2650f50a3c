"""MLlib estimators and models that wrap the library's algorithms for use in a ``Pipeline``.

All fitted state is stored in params, so a fitted pipeline can be saved and loaded with MLlib's own persistence. Stages
pass ``features`` downstream as both an array and a vector. Training data needs ``cycle_id`` and ``label`` columns;
scoring data needs neither and may be a streaming DataFrame.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.functions.draws import DEFAULT_SEED
from cyclelens.functions.numeric import constant, flag
from cyclelens.functions.sql_text import double_array
from cyclelens.ml.calibration import sigmoid
from cyclelens.ml.forest import (
    FOREST_OUTPUTS,
    VOTES,
    balanced_weights,
    fit_balanced_forest,
)
from cyclelens.ml.histogram_boosting import HistogramBoosting
from cyclelens.ml.histogram_forest import HistogramForest
from cyclelens.ml.isolation import IsolationForest
from cyclelens.ml.scaling import Scaler
from cyclelens.ml.vectors import VECTOR_COL, training_vectors, with_vector
from cyclelens.operators.metrics import (
    DEFAULT_THRESHOLD,
    best_f1_threshold,
    threshold_sweep,
)
from cyclelens.operators.resampling import oversample_minority, append_synthetic_points
from cyclelens.operators.sampling import class_counts
from cyclelens.operators.statistics import table_stats
from cyclelens.session import run_concurrently
from cyclelens.sources.storage import checkpoint

# Spark config key and default for the maximum row count at which a deep forest is trained with MLlib.
_SMALL_FOREST_ROWS = ("spark.cyclelens.smallForestRows", "50000")
# A histogram forest allocates every possible node, so its size doubles with each level.
_HISTOGRAM_DEPTHS = range(1, 13)
# Spark config key and default for the maximum row count at which boosted trees are trained with MLlib.
_SMALL_BOOSTING_ROWS = ("spark.cyclelens.smallBoostingRows", "500000")
# Histogram boosting evaluates every row against every node, and stores each bin index in one byte.
_BOOSTING_DEPTHS = range(1, 6)
_BOOSTING_BINS = range(2, 257)


def param(name: str, doc: str, converter: Callable | None = None) -> Param:
    """Declare a stage param; each instance gets its own copy."""
    return Param(Params._dummy(), name, doc, converter)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that take params as keyword arguments. Omitted or None params use their defaults."""

    defaults: dict = {}

    def __init__(self, **values):
        super().__init__()
        overrides = {name: value for name, value in values.items() if value is not None}
        for name, value in (self.defaults | overrides).items():
            self.set(self.getParam(name), value)

    def value(self, name: str):
        """Return a param's value, or None if it is undefined."""
        return self.getOrDefault(name) if self.isDefined(name) else None


def _to_labelled_points(dataset: DataFrame) -> DataFrame:
    return dataset.selectExpr("bigint(cycle_id) as id", "label", "features")


class RobustFeatureScalerModel(Model, Stage):
    """Adds ``features``: the training columns, imputed and scaled.

    Training columns missing from the input are treated as null, with a warning. Raises ValueError if all are missing.
    """

    columns = param(
        "columns", "the names of the inputs, in order", TypeConverters.toListString
    )
    centres = param(
        "centres", "each input's fill value and centre", TypeConverters.toListFloat
    )
    scales = param("scales", "each input's scale", TypeConverters.toListFloat)

    @property
    def scaler(self) -> Scaler:
        """The fitted scaler."""
        return Scaler(*map(self.value, ("columns", "centres", "scales")))

    def absent_from(self, dataset: DataFrame) -> list[str]:
        """Return the training columns that are missing from ``dataset``."""
        return [name for name in self.value("columns") if name not in dataset.columns]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        missing_columns = self.absent_from(dataset)
        if len(missing_columns) == len(self.value("columns")):
            raise ValueError(
                "the table has none of the columns that the model was trained on"
            )
        if missing_columns:
            warnings.warn(
                f"scoring without these trained columns: {', '.join(missing_columns)}",
                stacklevel=2,
            )
        aligned_df = dataset.withColumns(
            {name: constant(None) for name in missing_columns}
        )
        return with_vector(
            aligned_df.withColumn("features", self.scaler.scaled())
        ).drop(*missing_columns)


class RobustFeatureScaler(Estimator, Stage):
    """Computes the exact medians and interquartile ranges of the median-imputed columns."""

    columns = param(
        "columns", "the names of the inputs, in order", TypeConverters.toListString
    )

    def _fit(self, dataset: DataFrame) -> RobustFeatureScalerModel:
        return RobustFeatureScalerModel(
            **vars(Scaler.robust(dataset, self.value("columns")))
        )


class IsolationModel(Model, Stage):
    """Adds ``iso_score`` and appends it to ``features``."""

    trees = param("trees", "the fields of an isolation forest")

    @property
    def forest(self) -> IsolationForest:
        """The fitted isolation forest."""
        return IsolationForest(**self.value("trees"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn("iso_score", self.forest.score("features"))
        return with_vector(
            scored_df.withColumn("features", F.concat("features", F.array("iso_score")))
        )


class IsolationScorer(Estimator, Stage):
    """Fits an isolation forest on ``features``."""

    seed = param("seed", "the seed of all random choices", TypeConverters.toInt)
    row_count = param(
        "row_count", "the number of rows, if it is known already", TypeConverters.toInt
    )
    defaults = {"seed": DEFAULT_SEED}

    def _fit(self, dataset: DataFrame) -> IsolationModel:
        forest = IsolationForest.fit(
            _to_labelled_points(dataset),
            seed=self.value("seed"),
            row_count=self.value("row_count"),
        )
        return IsolationModel(trees=vars(forest))


class ConstantClassifierModel(Model, Stage):
    """Fallback for a forest with no training data; always predicts class 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(VOTES, array_to_vector(double_array([1, 0])))


class BalancedForest(Estimator, Stage):
    """Fits MLlib's random forest with balanced class weights. The result is independent of row order."""

    trees = param("trees", "the number of trees", TypeConverters.toInt)
    max_depth = param("max_depth", "the depth of a tree", TypeConverters.toInt)
    seed = param("seed", "the seed of all random choices", TypeConverters.toInt)
    oversample = param(
        "oversample",
        "whether to interpolate minority rows first",
        TypeConverters.toBoolean,
    )
    sizes = param(
        "sizes",
        "the rows of class 0 and 1, if they are known already",
        TypeConverters.toListInt,
    )
    defaults = {"trees": 100, "max_depth": 3, "seed": DEFAULT_SEED, "oversample": False}

    def _fit(self, dataset: DataFrame) -> Transformer:
        points = _to_labelled_points(dataset)
        seed = self.value("seed")
        class_sizes = self.value("sizes")
        if self.value("oversample"):
            points, class_sizes = checkpoint(points), None
            points = checkpoint(
                append_synthetic_points(
                    points, oversample_minority(points, seed=seed)
                ).select(points.columns)
            )
        return (
            fit_balanced_forest(
                points, self.value("trees"), self.value("max_depth"), seed, class_sizes
            )
            or ConstantClassifierModel()
        )


class HistogramForestModel(Model, Stage):
    """Adds the class probabilities predicted by a histogram-based random forest."""

    trees = param("trees", "the fields of a histogram forest")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn(
            VOTES, HistogramForest(**self.value("trees")).vote("features")
        )
        return scored_df.withColumn(
            VOTES, array_to_vector(F.array(1 - F.col(VOTES), F.col(VOTES)))
        )


class DeepForest(BalancedForest):
    """Fits a balanced forest of many deep trees, switching to ``HistogramForest`` for large datasets.

    Both implementations use all rows and the same hyperparameters, but their random sampling differs, and only MLlib's
    model provides feature importances.
    """

    defaults = BalancedForest.defaults | {"trees": 200, "max_depth": 10}

    def uses_histograms(self, spark: SparkSession, class_sizes: Sequence[int]) -> bool:
        """Return whether a dataset with these class sizes is fitted with ``HistogramForest``."""
        is_large = sum(class_sizes) > int(spark.conf.get(*_SMALL_FOREST_ROWS))
        return (
            is_large
            and self.value("max_depth") in _HISTOGRAM_DEPTHS
            and not self.value("oversample")
        )

    def _fit(self, dataset: DataFrame) -> Transformer:
        num_trees, max_depth, seed = map(self.value, ("trees", "max_depth", "seed"))
        class_sizes = self.value("sizes") or class_counts(dataset)
        if not self.uses_histograms(dataset.sparkSession, class_sizes):
            return super()._fit(dataset)
        forest = HistogramForest.fit(
            _to_labelled_points(dataset),
            num_trees,
            max_depth,
            balanced_weights(class_sizes),
            sum(class_sizes),
            seed,
        )
        return HistogramForestModel(trees=vars(forest))


class ThresholdModel(Model, Stage):
    """Converts a forest's votes to ``probability``, ``threshold`` and ``flagged``, and drops intermediate columns."""

    threshold = param(
        "threshold",
        "the probability from which a cycle is flagged",
        TypeConverters.toFloat,
    )
    low_threshold = param(
        "low_threshold",
        "a second threshold that favours recall",
        TypeConverters.toFloat,
    )
    calibration = param(
        "calibration",
        "the slope and intercept of a sigmoid",
        TypeConverters.toListFloat,
    )
    defaults = {"threshold": DEFAULT_THRESHOLD}

    def decide(self, scored_df: DataFrame) -> DataFrame:
        """Calibrate the raw ``probability`` if a calibration is set, and add ``threshold`` and ``flagged``."""
        if calibration := self.value("calibration"):
            scored_df = scored_df.withColumn(
                "probability", sigmoid(F.col("probability"), *calibration)
            )
        threshold = F.lit(self.value("threshold"))
        return scored_df.withColumns(
            {"threshold": threshold, "flagged": flag(F.col("probability") >= threshold)}
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn("probability", vector_to_array(F.col(VOTES))[1])
        return self.decide(scored_df).drop("features", VECTOR_COL, *FOREST_OUTPUTS)


class ThresholdTuner(Estimator, Stage):
    """Finds the thresholds that maximize F1: one over all predicted probabilities, one over a sweep of low values."""

    def _fit(self, dataset: DataFrame) -> ThresholdModel:
        scored_df = checkpoint(
            ThresholdModel()
            .transform(dataset)
            .selectExpr("0 as model", "label", "probability as score")
        )
        sweep_best, best = run_concurrently(
            dataset.sparkSession,
            threshold_sweep(scored_df, ["model"]).filter("is_best").first,
            lambda: best_f1_threshold(scored_df, ["model"]).first(),
        )
        return ThresholdModel(
            threshold=best and best.threshold,
            low_threshold=sweep_best and sweep_best.threshold,
        )


class HistogramBoostingModel(Model, Stage):
    """Adds the ``prediction`` of histogram-based gradient-boosted trees."""

    trees = param("trees", "the fields of the boosted trees")

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the total impurity decrease. Named to match MLlib's tree models."""
        return DenseVector(self.value("trees")["importances"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "prediction", HistogramBoosting(**self.value("trees")).estimate("features")
        )


class BoostedTrees(Estimator, Stage):
    """Fits gradient-boosted regression trees independently of row order. The fitted model adds ``prediction``.

    Uses MLlib's ``GBTRegressor``, or ``HistogramBoosting`` for large datasets. Both implementations use all rows and
    the same training rules, but sample different rows to compute their bin edges.
    """

    trees = param("trees", "the number of trees", TypeConverters.toInt)
    max_depth = param("max_depth", "the depth of a tree", TypeConverters.toInt)
    rate = param("rate", "the weight of each further tree", TypeConverters.toFloat)
    bins = param("bins", "the number of candidate cuts per input", TypeConverters.toInt)
    leaf_rows = param("leaf_rows", "the fewest rows in a leaf", TypeConverters.toInt)
    seed = param("seed", "the seed of all random choices", TypeConverters.toInt)
    defaults = {
        "trees": 100,
        "max_depth": 3,
        "rate": 0.1,
        "bins": 255,
        "leaf_rows": 20,
        "seed": DEFAULT_SEED,
    }

    def _fit(self, dataset: DataFrame) -> Transformer:
        params = {name: self.value(name) for name in self.defaults}
        row_count = dataset.count()
        is_large = row_count > int(dataset.sparkSession.conf.get(*_SMALL_BOOSTING_ROWS))
        is_within_limits = (
            params["max_depth"] in _BOOSTING_DEPTHS and params["bins"] in _BOOSTING_BINS
        )
        if (
            is_large
            and is_within_limits
            and params["trees"] > 0
            and 0 < params["rate"] <= 1
        ):
            return HistogramBoostingModel(
                trees=vars(
                    HistogramBoosting.fit(_to_labelled_points(dataset), **params)
                )
            )
        regressor = GBTRegressor(
            maxIter=self.value("trees"),
            maxDepth=self.value("max_depth"),
            stepSize=self.value("rate"),
            maxBins=self.value("bins"),
            minInstancesPerNode=self.value("leaf_rows"),
            seed=self.value("seed"),
            featuresCol=VECTOR_COL,
        )
        with training_vectors(_to_labelled_points(dataset), row_count) as vectors:
            return regressor.fit(vectors)


class RidgeModel(Model, Stage):
    """Adds ``prediction``, the weighted sum of ``features`` plus the intercept."""

    weights = param("weights", "the weight of each feature", TypeConverters.toListFloat)
    intercept = param(
        "intercept", "the estimate when all features are 0", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = F.zip_with(
            "features",
            double_array(self.value("weights")),
            lambda value, weight: value * weight,
        )
        return dataset.withColumn(
            "prediction",
            F.aggregate(terms, F.lit(self.value("intercept")), lambda a, b: a + b),
        )


class RidgeRegression(Estimator, Stage):
    """Minimizes the sum of squared errors plus ``penalty`` times the sum of squared weights.

    The normal equations are aggregated in one scan and solved exactly.
    """

    penalty = param("penalty", "the cost of a squared weight", TypeConverters.toFloat)
    defaults = {"penalty": 1.0}

    def _fit(self, dataset: DataFrame) -> RidgeModel:
        train_df = checkpoint(dataset.select("label", "features"))
        label_stats = table_stats(
            train_df,
            size=F.count("*"),
            mean=F.avg("label"),
            deviation=F.stddev_pop("label"),
        )
        varying_flags = (
            train_df.select(F.posexplode("features"))
            .groupBy("pos")
            .agg(F.min("col") < F.max("col"))
            .collect()
        )
        # A constant feature would make MLlib's normal equations singular; its weight is 0 anyway.
        varying_indices = sorted(i for i, varies in varying_flags if varies)
        weights = [0.0] * len(varying_flags)
        if not varying_indices or not label_stats.deviation:
            return RidgeModel(weights=weights, intercept=label_stats.mean or 0.0)
        # Rescale the penalty: MLlib uses the mean squared error and divides regParam by the label's standard deviation.
        reg_param = self.value("penalty") * label_stats.deviation / label_stats.size
        regressor = LinearRegression(
            solver="normal",
            standardization=False,
            regParam=reg_param,
            featuresCol=VECTOR_COL,
        )
        varying_features = F.expr(
            f"array({', '.join(f'features[{i}]' for i in varying_indices)})"
        )
        model = regressor.fit(
            with_vector(train_df.withColumn("features", varying_features))
        )
        for i, weight in zip(varying_indices, model.coefficients):
            weights[i] = float(weight)
        return RidgeModel(weights=weights, intercept=model.intercept)
