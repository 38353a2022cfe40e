"""Split rows into task-sized partitions, even when the data is skewed toward a single key or null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import materialize, hash_partition_id
from tillhouse.operators.joins import join_null_safe, anti_join_null_safe

# A key is hot if it has multiple rows whose total weight exceeds this fraction of the target partition weight.
_HOT_KEY_FRACTION = 1 / 8


class WeightedPartitioner:
    """Partitions ``rows`` by ``key``, aiming for ``target_weight`` per partition. ``total`` is the sum of ``weight``.

    Computing the weights takes one scan and shuffles only keys and weights.
    """

    def __init__(self, rows: DataFrame, key: str, weight: Column, target_weight: int):
        self._rows, self._key = rows, key
        is_hot = (F.count("*") > 1) & (
            F.sum(weight) > target_weight * _HOT_KEY_FRACTION
        )
        self._per_key = rows.groupBy(key).agg(
            F.sum(weight).alias("weight"), is_hot.alias("is_hot")
        )
        self.total, self.hot_keys = self._per_key.selectExpr(
            "coalesce(sum(weight), 0)", "count_if(is_hot)"
        ).first()

    def dealt(self, output_col: str, num_partitions: int) -> DataFrame:
        """Add ``output_col``, a partition ID below ``num_partitions``. Rows with the same non-hot key share an ID."""
        partition_by_key = hash_partition_id(F.col(self._key), num_partitions)
        if not self.hot_keys:
            return self._rows.withColumn(output_col, partition_by_key)
        hot_keys_df = materialize(
            self._per_key.where("is_hot").select(self._key), "hot-keys"
        )
        # Duplicate rows differ only by position, which can change on task retry, so materialize the assignment.
        partition_by_row = hash_partition_id(
            F.monotonically_increasing_id(), num_partitions
        )
        hot_df = join_null_safe(
            self._rows, hot_keys_df, self._key, "left_semi"
        ).withColumn(output_col, partition_by_row)
        non_hot_df = anti_join_null_safe(self._rows, hot_keys_df, self._key).withColumn(
            output_col, partition_by_key
        )
        return non_hot_df.unionByName(materialize(hot_df, "hot-rows"))
