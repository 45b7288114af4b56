"""Detect hot keys, which have too many rows for one task, and process them separately."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.revtally.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_MAX_LISTED_KEYS = 1000
_STORED_BYTES_PER_ROW = 16

Transform = Callable[[DataFrame], DataFrame]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is too large for one task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes. No data is read."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


class HotKeys:
    """The keys of `source` whose estimated row count exceeds `spark.revtally.hotKeyRows`.

    Counts are estimated from a small sample of the key columns. Sampling is skipped if the whole
    source is roughly within the threshold. The estimate only selects between two equivalent plans,
    so a wrong estimate affects performance but never the result.
    """

    def __init__(self, source: DataFrame, key: list[str]):
        threshold = get_hot_key_threshold(source.sparkSession)
        typed_key = [F.col(name).try_cast(source.schema[name].dataType) for name in key]
        self.hash = F.xxhash64(*typed_key)
        self._hashes = []
        if estimate_size_bytes(source) > threshold * _STORED_BYTES_PER_ROW:
            fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
            sample_df = source.select(self.hash.alias("hash")).sample(fraction, seed=0)
            hot_keys_df = (
                sample_df.groupBy("hash")
                .count()
                .filter(F.col("count") > threshold * fraction)
            )
            self._table = hot_keys_df.select("hash")
            hash_rows = self._table.orderBy("hash").take(_MAX_LISTED_KEYS + 1)
            self._hashes = [row.hash for row in hash_rows]

    def __bool__(self) -> bool:
        return bool(self._hashes)

    def unlisted(self) -> DataFrame | None:
        """Return the `hash` of every hot key if there are too many for an IN list, else None."""
        return self._table if len(self._hashes) > _MAX_LISTED_KEYS else None

    def is_listed(self) -> Column:
        """Return a predicate matching the hot keys. Only valid if they all fit in an IN list."""
        return self.hash.isin(self._hashes)

    def apply(self, rows: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply `hot` to the rows of hot keys and `ordinary` to the rest.

        If there are too many hot keys for an IN list, all rows go through `hot`.
        """
        if not self._hashes:
            return ordinary(rows)
        if self.unlisted() is not None:
            return hot(rows)
        is_hot = self.is_listed()
        return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))
