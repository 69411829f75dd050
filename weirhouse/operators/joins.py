"""Skew-resistant joins for when a few hot keys dominate the left side."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.ordered import assign_balanced_blocks, highest
from weirhouse.sinks.location import Workspace

_SALT = "_salt"
# Salts hash to arbitrary tasks, so an even spread needs many more salts than target tasks.
_SALTS_PER_TASK = 32
_TRACKED_PER_TASK = 16
_FEWEST_TRACKED = 1_000
_MOST_TRACKED = 1_000_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def compute_salt_counts(df: DataFrame, join_keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to the number of salts it needs.

    A key is hot if it has over half the rows of an average task, and its salt count scales with
    its row count. The top-k sketch that detects hot keys grows with the number of shuffle
    partitions, not with the data.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_tracked = min(
        max(_TRACKED_PER_TASK * num_partitions, _FEWEST_TRACKED), _MOST_TRACKED
    )
    sketch_args = F.lit(min(2 * num_partitions, max_tracked)), F.lit(max_tracked)
    sketch = F.call_function("approx_top_k", F.xxhash64(*join_keys), *sketch_args)
    top_keys, total_rows = df.agg(sketch, F.count("*")).first()
    key_loads = (
        (key, count * num_partitions / total_rows)
        for key, count in top_keys
        if count > 1
    )
    # Round up to a power of four to limit the CASE branches evaluated per row.
    return {
        key: 4 ** math.ceil(math.log(_SALTS_PER_TASK * load, 4))
        for key, load in key_loads
        if load > 0.5
    }


def salt_hot_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a join and the join keys, salted if ``left_df`` has hot keys.

    Each hot key's rows are distributed across many tasks, and only the hot-key rows of
    ``right_df`` are replicated for every salt. The salt is derived from the ``salt_by`` columns
    and the Spark partition ID, so even identical rows are distributed and a retried task produces
    the same salts.

    Detecting hot keys scans ``left_df``, so cache it if it is expensive to compute.
    """
    salt_counts = compute_salt_counts(left_df, join_keys)
    if not salt_counts:
        return left_df, right_df, list(join_keys)
    num_salts = F.lit(1)
    for count in set(salt_counts.values()):
        is_hot = F.xxhash64(*join_keys).isin(
            [key for key in salt_counts if salt_counts[key] == count]
        )
        num_salts = F.when(is_hot, count).otherwise(num_salts)
    salted_df = left_df.withColumn(
        _SALT, F.pmod(F.hash(F.spark_partition_id(), *salt_by), num_salts)
    )
    key_casts = {
        key: F.col(key).cast(left_df.schema[key].dataType.simpleString())
        for key in join_keys
    }
    replicated_df = right_df.withColumns(key_casts).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df, replicated_df, [*join_keys, _SALT]


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join a possibly skewed ``left_df`` to a ``right_df`` that has few rows per key.

    Supports inner, left, semi and anti joins. If one side is small, Spark broadcasts it and avoids
    a shuffle. Otherwise hot keys are salted; see ``salt_hot_keys``.
    """
    if fits_broadcast(right_df) or (how == "inner" and fits_broadcast(left_df)):
        return left_df.join(right_df, list(join_keys), how)
    salted_df, replicated_df, salted_keys = salt_hot_keys(
        left_df, right_df, join_keys, salt_by
    )
    return salted_df.join(replicated_df, salted_keys, how).drop(_SALT)


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    join_key: str,
    time_column: str,
    workspace: Workspace,
) -> DataFrame:
    """Left-join each row to the latest version of its key at or before its ``time_column``.

    ``versions_df`` must have at most one row per key and timestamp. Lookup timestamps are sorted
    together with the versions, block by block, so a row never matches more than one version.
    """
    value_columns = [
        name for name in versions_df.columns if name not in (join_key, time_column)
    ]
    packed_df = versions_df.select(
        join_key, time_column, F.struct(time_column, *value_columns).alias("_version")
    )
    timeline_df = packed_df.unionByName(
        df.select(join_key, time_column).distinct(), allowMissingColumns=True
    )
    timeline_df = timeline_df.withColumn("_asks", F.col("_version").isNull())
    blocked_df, block_spec = assign_balanced_blocks(
        timeline_df, [join_key], [time_column, "_asks"], workspace
    )
    scanned_df = block_spec.scan(blocked_df, earlier={"_newest": highest("_version")})
    matches_df = scanned_df.filter("_asks AND _newest IS NOT NULL").select(
        join_key,
        time_column,
        *(F.col("_newest")[name].alias(name) for name in value_columns),
    )
    return skew_join(df, matches_df, [join_key, time_column], "left")
