"""Trace each record through its ``caused-by`` headers to the root of its causation chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from echopost.functions import envelope
from echopost.operators.forest import with_roots
from echopost.operators.payloads import string_at, filter_valid_records
from echopost.operators.skew import skew_join
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.sources.scratch import leaving_only_result, materialize


@leaving_only_result
def causation_chains(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each valid record's parent, root and depth. Root and depth are null if its chain has a cycle.

    The parent is the record with the lowest id whose ``correlationId`` matches the ``caused-by`` header.
    """
    nodes = materialize(
        filter_valid_records(records, policy).select(
            "record_id",
            string_at("correlationId").alias("name"),
            envelope.get_header("caused-by").alias("cause"),
        )
    )
    has_cause = col("cause").isNotNull()
    parent_lookup = nodes.groupBy(col("name").alias("cause")).agg(
        F.min("record_id").alias("parent_record_id")
    )
    child_nodes = skew_join(
        nodes.where(has_cause), parent_lookup, ["cause"], "record_id"
    )
    edges = child_nodes.unionByName(
        nodes.where(~has_cause), allowMissingColumns=True
    ).drop("name", "cause")
    return with_roots(edges, "record_id", "parent_record_id").withColumnRenamed(
        "root", "root_record_id"
    )
