"""Application settings, read from the Spark session config so they can be set with ``--conf``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Row count above which a group may be sorted across multiple tasks.
HOT_GROUP_ROWS = Setting("spark.cartcast.hotGroupRows", 20_000)

# Fan-out above which a join key is distributed across multiple tasks.
FAN_OUT_ROWS = Setting("spark.cartcast.fanOutRows", 128)

# Maximum row count for broadcasting a narrow table of known size.
BROADCAST_ROWS = Setting("spark.cartcast.broadcastRows", 1_000_000)

# Approximate maximum rows per bucket of an upserted table. A key lookup reads one bucket.
BUCKET_ROWS = Setting("spark.cartcast.bucketRows", 2_000_000)

# Approximate maximum rows per aggregation or sort task, for steps sized by row count.
TASK_ROWS = Setting("spark.cartcast.taskRows", 1_500_000)

# Maximum number of array elements that a NumPy step processes at once.
BUFFER_ITEMS = Setting("spark.cartcast.bufferItems", 4_000_000)

# Maximum row count for caching a training set as vectors and running its fits concurrently.
CACHED_FIT_ROWS = Setting("spark.cartcast.cachedFitRows", 500_000)

# Number of independent writes or model fits submitted concurrently.
CONCURRENT_JOBS = Setting("spark.cartcast.concurrentJobs", 8)

# Directory of a prebuilt model table. Jobs that only read the table use it instead of rebuilding.
MODEL_TABLE_DIR = "spark.cartcast.modelTableDir"


def task_count(spark: SparkSession) -> int:
    """Return the shuffle task count: the larger of shuffle partitions and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
