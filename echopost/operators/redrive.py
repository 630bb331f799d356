"""Recover payloads that were rejected only for being batched in an array or double-encoded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    struct,
    transform,
    when,
)

from echopost.functions import documents
from echopost.operators.payloads import with_reject_reason
from echopost.policy import DEFAULT_POLICY, Policy


def unwrap_rejects(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Extract the valid payloads nested in each rejected record; records that are already valid are dropped.

    Arrays are exploded into their elements (``repair`` is ``unbatched``) and strings are parsed again
    as JSON (``unquoted``). A recovered payload keeps its original envelope, with its index as
    ``item_no``. A reject with no recoverable payload is returned unchanged, with its ``reject_reason``.
    """
    document, item = col("document"), col("_item")
    candidates = coalesce(
        documents.as_array(document),
        array(documents.parse(documents.as_string(document))),
    )

    def is_valid(candidate: Column) -> Column:
        return documents.is_object(candidate["payload"]) & ~documents.has_path_conflict(
            candidate["payload"], policy.pointer
        )

    indexed = transform(
        candidates,
        lambda payload, index: struct(payload.alias("payload"), index.alias("number")),
    )
    is_recovered = item.isNotNull()
    repair_type = when(documents.as_array(document).isNull(), "unquoted").otherwise(
        "unbatched"
    )
    return (
        with_reject_reason(records, policy, faithful=True)
        .where(col("reject_reason").isNotNull())
        .withColumn("_item", explode_outer(F.filter(indexed, is_valid)))
        .withColumns(
            {
                "record_value": coalesce(
                    documents.to_canonical_json(item["payload"]).cast("binary"),
                    "record_value",
                ),
                "reject_reason": when(~is_recovered, col("reject_reason")),
                "item_no": coalesce(
                    item["number"], *({"item_no"} & set(records.columns))
                ),
                "repair": when(is_recovered, repair_type),
            }
        )
        .drop("document", "_item")
    )
