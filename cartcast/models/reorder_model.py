"""The reorder classifier: median imputation followed by gradient-boosted trees."""

import logging
import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, xxhash64

from cartcast.concurrency import map_concurrently
from cartcast.features.columns import FEATURES
from cartcast.functions.eval_sets import is_train
from cartcast.models.boosted_model import (
    as_mllib_model,
    as_scorer,
    sample_for_thresholds,
    compute_bin_thresholds,
)
from cartcast.models.boosting import ModelSpec, boost
from cartcast.models.coded_rows import KEY_AND_LABEL, ROW_KEY, EncodedRows
from cartcast.models.forest import fit_forest
from cartcast.models.inputs import (
    FEATURES_COL,
    imputed_value,
    fit_medians,
    with_feature_vector,
)
from cartcast.models.logistic import LinearScorer, fit_logistic
from cartcast.models.tree_scoring import TreeScorer
from cartcast.settings import CACHED_FIT_ROWS
from cartcast.sources.filesystem import is_complete
from cartcast.sources.literals import literal_df
from cartcast.sources.tables import write_parquet

logger = logging.getLogger(__name__)

NUM_TREES = 10
MODEL_SEED = 0

_CLASS_PROBABILITIES_COL = "class_chances"
_SLOTS_SCHEMA = (
    "slot int, feature string, median_value double, trees_id string, fit_rows long"
)
# Declaring both classes keeps the model binary even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_SMALL_TASK_ROWS = 50_000
_MOST_ROWS_PER_TASK = 500_000
_NO_TRAIN_ROWS_MESSAGE = "There are rows to score, but no train rows to fit a model on."
# A large fit saturates every core, so concurrent fits would only compete for memory.
_large_fit_lock = threading.Lock()

# A classifier, and the features to fit it on.
FitSpec = tuple[ProbabilisticClassifier, Sequence[str]]


class TreeParameters(NamedTuple):
    """Tunable hyperparameters of the gradient-boosted trees."""

    min_leaf_rows: int = 10
    max_depth: int = 5
    step_size: float = 0.1

    @classmethod
    def of(cls, gbt: GBTClassifier | GBTClassificationModel) -> Self:
        return cls(gbt.getMinInstancesPerNode(), gbt.getMaxDepth(), gbt.getStepSize())

    def classifier(self) -> GBTClassifier:
        return GBTClassifier(
            maxIter=NUM_TREES,
            seed=MODEL_SEED,
            minInstancesPerNode=self.min_leaf_rows,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
        )


@dataclass(frozen=True)
class ReorderModel:
    """A fitted classifier and the medians used to impute its features, in vector order.

    A GBT model fitted on a large training set also has a ``scorer`` that returns the same
    probabilities. A random forest or logistic regression fitted on such a set has only the scorer.
    """

    medians: dict[str, float]
    classifier: ProbabilisticClassificationModel | None
    fit_rows: int
    scorer: TreeScorer | LinearScorer | None = None

    @property
    def parameters(self) -> TreeParameters:
        return TreeParameters.of(self.classifier)

    def score(self, rows: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add each candidate's reorder probability. Also supports streaming DataFrames.

        A model fitted on an empty training set raises an error on the first row it scores.
        """
        if self.scorer:
            feature_cols = [
                imputed_value(feature, self.medians) for feature in self.medians
            ]
            return rows.withColumn(output_col, self.scorer.chance(feature_cols))
        scored_df = self.classifier.transform(with_feature_vector(rows, self.medians))
        probability = vector_to_array(_CLASS_PROBABILITIES_COL)[1]
        if not self.fit_rows:
            probability = raise_error(_NO_TRAIN_ROWS_MESSAGE).cast("double")
        return scored_df.withColumn(output_col, probability).drop(
            FEATURES_COL, _CLASS_PROBABILITIES_COL
        )

    def chances(
        self, rows: DataFrame, encoded_rows: EncodedRows | None = None
    ) -> DataFrame:
        """Return key, label and ``probability``, using ``encoded_rows`` to avoid a rescan."""
        if encoded_rows and isinstance(self.scorer, TreeScorer):
            return encoded_rows.chances(self.medians, self.scorer)
        return self.score(rows).select(*KEY_AND_LABEL, "probability")

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Overwrite the GBT model at ``path`` and return its saved features and medians."""
        entries = enumerate(self.medians.items(), start=1)
        metadata = [
            (index, *entry, self.classifier.uid, self.fit_rows)
            for index, entry in entries
        ]
        self.classifier.write().overwrite().save(f"{path}/trees")
        return write_parquet(
            literal_df(spark, metadata, _SLOTS_SCHEMA).coalesce(1), f"{path}/slots"
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return is_complete(spark, f"{path}/slots")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = sorted(
            spark.read.schema(_SLOTS_SCHEMA).parquet(f"{path}/slots").collect()
        )
        gbt = GBTClassificationModel.load(f"{path}/trees")
        if {row.trees_id for row in metadata} != {gbt.uid}:
            raise OSError(f"The model at {path} was not saved completely.")
        fit_rows, scorer = metadata[0].fit_rows, None
        if fit_rows > CACHED_FIT_ROWS.of(spark):
            nodes_df = spark.read.parquet(f"{path}/trees/data").select(
                "treeID", "nodeData"
            )
            scorer = TreeScorer(nodes_df.collect(), gbt.treeWeights)
        return cls(
            {row.feature: row.median_value for row in metadata}, gbt, fit_rows, scorer
        )


class TrainingSet:
    """Labelled model table rows that can be reused to fit multiple models.

    Use it as a context manager to release the cache on exit. MLlib derives split thresholds from a
    sample that depends on row order. Partitioning and sorting therefore depend only on the row key
    and row count, so the same data gives the same model on any cluster, even after executor loss.

    Only small datasets are cached as vectors. Large ones train trees on histograms and logistic
    regression on packed rows. Pass ``encoded_rows`` to reuse an existing encoding of the same data.
    """

    def __init__(
        self, materialized_df: DataFrame, encoded_rows: EncodedRows | None = None
    ):
        self.row_count = materialized_df.count()
        if self.row_count == 0:
            logger.warning(
                "There are no rows to learn from, so the model can score none."
            )
            materialized_df = _placeholder_example(materialized_df.sparkSession)
        self._rows = materialized_df
        self._spark = materialized_df.sparkSession
        self._is_large = self.row_count > CACHED_FIT_ROWS.of(self._spark)
        if self._is_large:
            self._coded = encoded_rows or EncodedRows.of(
                materialized_df, self.row_count
            )
        self.medians = (
            self._coded.medians() if self._is_large else fit_medians(materialized_df)
        )
        label = (
            col("reordered")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        self.examples = with_feature_vector(
            self._laid_out(materialized_df), self.medians
        ).select(label, FEATURES_COL)

    def __enter__(self) -> Self:
        if not self._is_large:
            self.examples.persist()
        return self

    def __exit__(self, *_) -> None:
        self.examples.unpersist()

    def fit(
        self, classifier: ProbabilisticClassifier, features: Sequence[str] = FEATURES
    ) -> ReorderModel:
        """Fit the classifier on the given features (all features by default)."""
        return self.fit_all([(classifier, features)])[0]

    def fit_all(
        self, specs: Sequence[FitSpec], scorer_only: bool = False
    ) -> list[ReorderModel]:
        """Fit each classifier on its features. GBT models share passes over a large dataset.

        With ``scorer_only``, those models are not converted to MLlib models and cannot be saved.
        """
        if not self._is_large:
            fitted = map_concurrently(self._spark, self._fit_on_vectors, specs)
        else:
            with _large_fit_lock:
                gbt_specs = [spec for spec in specs if _is_plain_boosting(spec[0])]
                gbt_results = iter(self._boost(gbt_specs, scorer_only))
                fitted = [
                    (
                        next(gbt_results)
                        if _is_plain_boosting(spec[0])
                        else self._fit_uncached(spec)
                    )
                    for spec in specs
                ]
        models = []
        for (model, scorer), (_, features) in zip(fitted, specs):
            if model is not None:
                model.setProbabilityCol(_CLASS_PROBABILITIES_COL).setRawPredictionCol(
                    ""
                ).setPredictionCol("")
            medians = {name: self.medians[name] for name in features}
            models.append(ReorderModel(medians, model, self.row_count, scorer))
        return models

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        num_partitions = _tasks_per_fit(self.row_count)
        return rows.repartition(num_partitions, *ROW_KEY).sortWithinPartitions(*ROW_KEY)

    def _fit_on_vectors(
        self, spec: FitSpec
    ) -> tuple[ProbabilisticClassificationModel, None]:
        (classifier, features), train_df = spec, self.examples
        if tuple(features) != FEATURES:
            slicer = VectorSlicer(
                inputCol=FEATURES_COL,
                outputCol="kept",
                indices=_feature_indices(features),
            )
            train_df = slicer.transform(train_df).select(
                "label", col("kept").alias(FEATURES_COL)
            )
        return classifier.fit(train_df), None

    def _values(self) -> list[Column]:
        return [imputed_value(name, self.medians).alias(name) for name in FEATURES]

    @cached_property
    def _thresholds(self) -> list[np.ndarray]:
        keys = self._laid_out(self._rows.select(*ROW_KEY))
        sampled_keys = sample_for_thresholds(keys, self.row_count, MODEL_SEED)
        sample = self._coded.values_at(sampled_keys, self.medians)
        return [compute_bin_thresholds(values, self.row_count) for values in sample]

    def _fit_uncached(
        self, spec: FitSpec
    ) -> tuple[
        ProbabilisticClassificationModel | None, TreeScorer | LinearScorer | None
    ]:
        classifier, features = spec
        columns = [*self._values(), "reordered"]
        if tuple(features) != FEATURES:
            return self._fit_on_vectors(spec)
        if _differs_only_in(
            classifier, LogisticRegression(), "regParam", "tol", "maxIter"
        ):
            train_df = self._rows.select(columns)
            centres = list(self.medians.values())
            return None, fit_logistic(classifier, train_df, self.row_count, centres)
        forest_params = "numTrees", "maxDepth", "minInstancesPerNode", "seed"
        is_forest = _differs_only_in(
            classifier, RandomForestClassifier(), *forest_params
        )
        if is_forest and classifier.getMaxDepth():
            seed = xxhash64(lit(classifier.getSeed()), *ROW_KEY)
            train_df = self._rows.select(*columns, seed)
            return None, fit_forest(
                classifier, train_df, self.row_count, self._thresholds
            )
        return self._fit_on_vectors(spec)

    def _boost(
        self, specs: Sequence[FitSpec], scorer_only: bool
    ) -> list[tuple[GBTClassificationModel | None, TreeScorer]]:
        if not specs:
            return []
        model_specs = [
            ModelSpec(_feature_indices(features), *TreeParameters.of(gbt))
            for gbt, features in specs
        ]
        thresholds = self._thresholds
        blocks = self._coded.binned(self.medians, thresholds)
        ensembles = boost(blocks, self.row_count, thresholds, model_specs, NUM_TREES)
        if scorer_only:
            return [
                (None, as_scorer(*args, thresholds))
                for args in zip(model_specs, ensembles)
            ]
        return map_concurrently(
            self._spark,
            lambda args: as_mllib_model(self._spark, *args, thresholds),
            zip([classifier for classifier, _ in specs], model_specs, ensembles),
        )


def _feature_indices(features: Sequence[str]) -> list[int]:
    return [FEATURES.index(name) for name in features]


def _is_plain_boosting(classifier: ProbabilisticClassifier) -> bool:
    """Return whether this is a GBT classifier with only the settings ``TreeParameters`` applies."""
    if not isinstance(classifier, GBTClassifier) or not classifier.getMaxDepth():
        return False
    return _differs_only_in(classifier, TreeParameters.of(classifier).classifier())


def _differs_only_in(
    classifier: ProbabilisticClassifier,
    reference: ProbabilisticClassifier,
    *ignored: str,
) -> bool:
    actual_params, reference_params = (
        {
            key.name: value
            for key, value in clf.extractParamMap().items()
            if key.name not in ignored
        }
        for clf in (classifier, reference)
    )
    return isinstance(classifier, type(reference)) and actual_params == reference_params


def _placeholder_example(spark: SparkSession) -> DataFrame:
    """Return a dummy row, as MLlib cannot fit on empty data. Its model never scores a row."""
    return spark.range(1).withColumns(
        dict.fromkeys((*ROW_KEY, *FEATURES, "reordered"), lit(0))
    )


def _tasks_per_fit(row_count: int) -> int:
    """Scale the task count sublinearly at first, as each task adds overhead at every tree level."""
    sqrt_tasks = math.isqrt(row_count // _SMALL_TASK_ROWS)
    return max(sqrt_tasks, math.ceil(row_count / _MOST_ROWS_PER_TASK), 1)


def fit_reorder_model(
    materialized_df: DataFrame,
    parameters: TreeParameters = TreeParameters(),
    encoded_rows: EncodedRows | None = None,
) -> ReorderModel:
    """Fit imputation medians and gradient-boosted trees on labelled model table rows."""
    with TrainingSet(materialized_df, encoded_rows) as training_set:
        return training_set.fit(parameters.classifier())


def fit_final_model(
    materialized_df: DataFrame,
    parameters: TreeParameters = TreeParameters(),
    encoded_train_rows: EncodedRows | None = None,
) -> ReorderModel:
    """Fit on all train rows of a model table. Raise ``ValueError`` if it has only test rows."""
    train_df = materialized_df.filter(is_train())
    if train_df.isEmpty() and not materialized_df.isEmpty():
        raise ValueError(_NO_TRAIN_ROWS_MESSAGE)
    return fit_reorder_model(train_df, parameters, encoded_train_rows)
