"""Reconciliation of input records against the service's output, quarantine and pending state."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from echopost.functions.envelope import IMMEDIATE

_LOCATIONS = ("input", "first", "second", "pending", "quarantine")

# Expected occurrence counts for a correctly processed record, in _LOCATIONS order.
_EXPECTED_COUNTS = {
    "delivered": [1, 1, 1, 0, 0],
    "pending": [1, 1, 0, 1, 0],
    "quarantined": [1, 0, 0, 0, 1],
}


def classify_record_outcomes(
    records: DataFrame, copies: DataFrame, rejects: DataFrame, pending: DataFrame
) -> DataFrame:
    """Return each ``record_id`` with its outcome (``fate``), assuming second copies are not coalesced.

    Correctly processed records are ``delivered``, ``pending`` or ``quarantined``. Otherwise a record is ``lost``
    if an expected row is missing, ``repeated`` if it has extra rows, or ``foreign`` if it is not in the input.
    Payloads recovered from a rejected record are ignored, so that record remains ``quarantined``.
    """
    is_first_copy = col("emission") == IMMEDIATE
    location_dfs = (
        records,
        copies.where(is_first_copy),
        copies.where(~is_first_copy),
        pending,
        rejects,
    )
    named_dfs = zip(
        _LOCATIONS,
        (
            df.where("item_no IS NULL") if "item_no" in df.columns else df
            for df in location_dfs
        ),
    )
    tagged_dfs = (
        df.select("record_id", "partition_no", lit(location).alias("place"))
        for location, df in named_dfs
    )
    count_exprs = (
        count_if(col("place") == location).alias(location) for location in _LOCATIONS
    )

    quarantine_count = col("quarantine")
    second_copy_count = col("second") + col("pending")
    valid_outcomes = (
        when(array(*_LOCATIONS) == lit(counts), outcome)
        for outcome, counts in _EXPECTED_COUNTS.items()
    )
    error_outcome = (
        when(col("input") == 0, "foreign")
        .when(greatest("first", second_copy_count) + quarantine_count > 1, "repeated")
        .otherwise("lost")
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("record_id", "partition_no")
        .agg(*count_exprs)
        .select(
            "record_id",
            "partition_no",
            coalesce(*valid_outcomes, error_outcome).alias("fate"),
        )
    )


def count_outcomes_by_partition(outcomes: DataFrame) -> DataFrame:
    """Count records per partition and outcome, including the lowest ``record_id`` as an example."""
    return outcomes.groupBy("partition_no", "fate").agg(
        count("*").alias("records"), F.min("record_id").alias("first_record_id")
    )
