"""Helpers for broadcasting models and checkpointing between the steps of a long job."""

from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tripclock.operators.frames import checkpoint_frame
from tripclock.session import temporary_options

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class CachedBroadcast:
    """A broadcast object of bounded size, deserialised once per Python worker and then cached.

    Any state the object caches is therefore reused by all later tasks on that worker.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        """Destroy all copies of the broadcast. Call only once no job can need it again."""
        self._broadcast.destroy()


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and let Spark clean up its shuffle files.

    A multi-step job then needs disk space only for its largest step, not for all steps combined.
    """
    with temporary_options(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return checkpoint_frame(df.select("*"))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join a DataFrame to a lookup table of any size that has one row per join key.

    Adaptive query execution splits a skewed partition only if both sides read directly from a
    shuffle. An aggregate does not, so the lookup table is checkpointed first.
    """
    return df.join(checkpoint_and_free_shuffles(lookup_df), join_key, how)
