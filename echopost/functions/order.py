"""Column expressions that define the send order of records from the same input partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from echopost.functions import envelope, timing


def is_second(df: DataFrame) -> Column:
    """Check whether a row is labelled as a delayed copy (any non-immediate emission). Never null."""
    if "emission" not in df.columns:
        return lit(False)
    return coalesce(col("emission") != envelope.IMMEDIATE, lit(False))


def send_time_ms(df: DataFrame) -> Column:
    """Return the send time: scheduling time for immediate copies, release time for delayed ones, null for plain records."""
    if "scheduled_ms" not in df.columns:
        return lit(None).cast("bigint")
    return when(is_second(df), timing.record_ms()).otherwise(col("scheduled_ms"))


def send_order_columns(df: DataFrame) -> list[Column]:
    """Return the sort keys: send time, then immediate before delayed copies, then position within the partition."""
    position_cols = (
        col(name)
        for name in ("log_offset", "record_id", "item_no")
        if name in df.columns
    )
    return [send_time_ms(df).asc_nulls_last(), is_second(df), *position_cols]
