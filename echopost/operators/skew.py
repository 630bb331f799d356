"""Running aggregates, joins and quantiles that stay parallel under key skew."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    element_at,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from echopost.functions.timing import floor_to
from echopost.session import shuffle_partitions
from echopost.sources.scratch import materialize

# Block widths for `with_running_aggregates`: for one row per millisecond, and one row per offset or change number.
TIME_BLOCK = 60_000
ID_BLOCK = 8192

# Hot key detection samples this fraction of a join's rows and requires this many occurrences in the sample.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 10
_SPLITS_PER_TASK = 8

AggregateSpec = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_width: int,
    aggregates: Mapping[str, AggregateSpec],
    ties: Sequence[Column | str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per key, like a window function, without sending all of a key's rows to one task.

    Rows are bucketed into blocks by ``position``. Each block is pre-aggregated before the shuffle, a
    window over those partial aggregates computes each block's prefix, and the prefix is prepended to the
    block as an extra row. ``df`` is read twice, so materialize it if it is expensive to compute.

    Args:
        position: A non-null integer that orders the rows within a key. Negate it for descending order.
        aggregates: Maps each output column to an associative aggregate, such as ``F.sum``, and its input.
        ties: Tie-breaker columns for rows with the same position.
        inclusive: Whether the aggregates include the current row.
    """
    bucketed = df.withColumns(
        {"_position": position, "_block": floor_to(position, block_width)}
        | {name: value for name, (_, value) in aggregates.items()}
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        bucketed.groupBy(*keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(
            {"_earlier": F.count("*").over(preceding_blocks)}
            | {
                name: agg_fn(name).over(preceding_blocks)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        .where(col("_earlier") > 0)
        .drop("_earlier")
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(col("_position").asc_nulls_first(), *ties)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        bucketed.unionByName(block_prefixes, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(block_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        .where(col("_position").isNotNull())
        .drop("_position", "_block")
    )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "left",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    A lookup table that Spark estimates is small enough to broadcast is joined directly. Otherwise hot
    keys are salted with a hash of ``salt_col``, and only their lookup rows are replicated. Detecting hot
    keys takes an extra scan of ``df``. The result always equals that of a regular join.
    """
    key_hash = xxhash64(*keys)
    hot_key_splits = (
        {} if _will_be_broadcast(lookup) else _hot_key_split_counts(df, key_hash)
    )
    if not hot_key_splits:
        return df.join(lookup, list(keys), how)
    splits_by_hash = map_from_arrays(
        lit(list(hot_key_splits)).cast("array<bigint>"),
        lit(list(hot_key_splits.values())),
    )
    num_splits = when(
        key_hash.isin(*hot_key_splits), element_at(splits_by_hash, key_hash)
    ).otherwise(1)
    salted = df.withColumn("_way", pmod(F.hash(salt_col), num_splits))
    replicated = lookup.withColumn("_way", explode(sequence(lit(0), num_splits - 1)))
    return salted.join(replicated, [*keys, "_way"], how).drop("_way")


def filter_duplicate_keys(
    df: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Materialize and return the rows with duplicate keys, so that more expensive steps can skip the rest."""
    duplicate_keys = materialize(
        df.groupBy(*keys).count().where(col("count") > 1).select(*keys)
    )
    return materialize(skew_join(df, duplicate_keys, keys, salt_col, "left_semi"))


def _hot_key_split_counts(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Estimate the split count for each key that needs more than one split. The task count bounds the total."""
    target_splits = shuffle_partitions(df.sparkSession) * _SPLITS_PER_TASK
    sample_counts = (
        df.sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash.alias("key")).count()
    )
    count = col("count")
    num_splits = ceil(count * target_splits / sample_counts.agg(F.sum(count)).scalar())
    hot_keys = (
        sample_counts.where(count >= _MIN_SAMPLE_COUNT)
        .select("key", num_splits.alias("ways"))
        .where(col("ways") > 1)
    )
    return dict(hot_keys.collect())


def _will_be_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def value_distribution(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each group's distinct integer values with their ``count`` and rank, for exact percentiles.

    ``at_or_below`` is the cumulative row count up to the value and ``total`` is the group's row count.
    Group the result by the same keys and aggregate with :func:`percentile`.
    """
    counts = df.groupBy(*keys, value.alias("value")).count()
    bucketed = counts.withColumn("_block", floor_to(col("value"), ID_BLOCK))
    group_window = Window.partitionBy(*keys)
    block_prefixes = (
        bucketed.groupBy(*keys, "_block")
        .agg(F.sum("count").alias("size"))
        .select(
            *keys,
            "_block",
            (F.sum("size").over(group_window.orderBy("_block")) - col("size")).alias(
                "count"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        col("value").asc_nulls_first()
    )
    return (
        bucketed.unionByName(block_prefixes, allowMissingColumns=True)
        .withColumns(
            {
                "at_or_below": F.sum("count").over(block_window),
                "total": F.max("total").over(block_window),
            }
        )
        .where(col("value").isNotNull())
        .drop("_block")
    )


def percentile(percent: int) -> Column:
    """Aggregate a :func:`value_distribution` to the value at ascending rank ceil(percent / 100 * total)."""
    return F.min(when(col("at_or_below") * 100 >= col("total") * percent, col("value")))
