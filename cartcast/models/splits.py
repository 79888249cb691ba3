"""Split the train rows by user, so that no model is evaluated on a user it was trained on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, when

from cartcast.features.candidates import model_rows
from cartcast.functions.draws import uniform
from cartcast.functions.eval_sets import is_train
from cartcast.sources.tables import Tables, write_table
from cartcast.workspace import output_folder, scratch_scope

HOLDOUT_SPLIT = "holdout_split"
FIT, VALIDATE = "fit", "validate"
FIT_FRACTION = 0.8
SPLIT_SEED = 1
NUM_FOLDS = 3


def user_split(seed: int = SPLIT_SEED) -> Column:
    """Assign 80% of users to ``'fit'`` and the rest to ``'validate'``, with no join or shuffle."""
    return when(uniform("side", seed, "user_id") < FIT_FRACTION, FIT).otherwise(
        VALIDATE
    )


def user_fold(num_folds: int = NUM_FOLDS, seed: int = SPLIT_SEED) -> Column:
    """Assign each user a 0-based cross-validation fold, independent of their holdout split."""
    return floor(uniform("fold", seed, "user_id") * num_folds).cast("int")


def split_by_user(train_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows by user into disjoint fit and validation sets that cover the input."""
    return train_df.filter(user_split() == FIT), train_df.filter(
        user_split() == VALIDATE
    )


def user_holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train rows partitioned by split, and return each user's split and row counts."""
    output_path = output_folder(spark, output_dir)
    with scratch_scope(spark):
        train_df = (
            model_rows(Tables(spark, data_dir))
            .filter(is_train())
            .withColumn("side", user_split())
        )
        written_df = write_table(
            train_df, output_path, HOLDOUT_SPLIT, partition_by=["side"]
        )
    return written_df.groupBy("user_id", "side").agg(
        count("*").alias("num_rows"), F.sum("reordered").alias("positives")
    )
