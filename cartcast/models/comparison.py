"""Feature importance, feature ablation and classifier comparison for the reorder model."""

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession

from cartcast.features.candidates import stored_train_rows
from cartcast.features.columns import FEATURE_GROUPS, FEATURES
from cartcast.models.reorder_model import (
    MODEL_SEED,
    ReorderModel,
    TrainingSet,
    TreeParameters,
    fit_reorder_model,
)
from cartcast.models.splits import split_by_user, user_split
from cartcast.models.tuning import auc_of_models
from cartcast.models.validation import labelled_keys
from cartcast.sources.literals import literal_df
from cartcast.sources.tables import Tables


def importance_table(spark: SparkSession, model: ReorderModel) -> DataFrame:
    """Rank features by their share of split gain, breaking ties by feature slot."""
    importances = model.classifier.featureImportances.toArray().tolist()
    entries = [
        (name, slot + 1, importances[slot]) for slot, name in enumerate(model.medians)
    ]
    ranked = sorted(entries, key=lambda entry: entry[2], reverse=True)
    return literal_df(
        spark,
        [(*entry, rank) for rank, entry in enumerate(ranked, start=1)],
        "feature string, slot int, importance double, importance_rank int",
    )


def ablation_table(train_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Return validation AUC for the full model and for a model without each feature group."""
    spark = train_df.sparkSession
    feature_subsets = {
        group: [name for name in FEATURES if name not in dropped]
        for group, dropped in {"none": (), **FEATURE_GROUPS}.items()
    }
    with TrainingSet(train_df) as training_set:
        models = training_set.fit_all(
            [
                (TreeParameters().classifier(), names)
                for names in feature_subsets.values()
            ]
        )
    auc_by_group = dict(zip(feature_subsets, auc_of_models(models, validation_df)))
    rows = [
        (
            group,
            len(feature_subsets[group]),
            auc,
            None if auc is None else auc_by_group["none"] - auc,
        )
        for group, auc in auc_by_group.items()
    ]
    schema = "dropped_group string, num_features int, auc double, auc_loss double"
    return literal_df(spark, rows, schema)


def fit_comparison_models(train_df: DataFrame) -> dict[str, ReorderModel]:
    """Fit boosted trees, a random forest and a logistic regression on the same training data."""
    classifiers = {
        "p_boosted": TreeParameters().classifier(),
        "p_forest": RandomForestClassifier(
            maxDepth=7, minInstancesPerNode=25, seed=MODEL_SEED
        ),
        "p_logistic": LogisticRegression(regParam=0.001, tol=1e-4),
    }
    with TrainingSet(train_df) as training_set:
        models = training_set.fit_all(
            [(classifier, FEATURES) for classifier in classifiers.values()]
        )
    return dict(zip(classifiers, models))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on all training rows and rank its features by importance."""
    return importance_table(
        spark, fit_reorder_model(stored_train_rows(Tables(spark, data_dir)))
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in validation AUC when each feature group is excluded."""
    return ablation_table(*split_by_user(stored_train_rows(Tables(spark, data_dir))))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all training candidates with three classifiers to check if a cheaper one suffices."""
    df = stored_train_rows(Tables(spark, data_dir))
    train_df, _ = split_by_user(df)
    models = fit_comparison_models(train_df)
    for name, model in models.items():
        df = model.score(df, name)
    return df.select(*labelled_keys(), user_split().alias("side"), *models)
