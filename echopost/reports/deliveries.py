"""Delivery audits for an output topic that does not label first and second copies.

A second copy is identified by a key that matches ``key_pattern``. Payloads are compared by
fingerprint, so payload text is only shuffled when the result needs it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)

from echopost.functions import documents, envelope, timing
from echopost.functions.envelope import DECIMAL_KEY
from echopost.operators.changelog import ENTRY_KEY
from echopost.operators.payloads import (
    filter_json_objects,
    payload_fingerprint,
    stamp,
    with_document,
)
from echopost.operators.skew import skew_join
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.sources.scratch import leaving_only_result, materialize

_SAMPLE_BUCKETS = 1_000_000


def pair_sent_copies(sent: DataFrame, key_pattern: str = DECIMAL_KEY) -> DataFrame:
    """Count each payload's first and second copies and measure the gap between the earliest of each.

    Rows with the same key and timestamp count as one delivery; duplicates are reported as ``repeats``.
    """
    deliveries = (
        filter_json_objects(sent)
        .groupBy(
            payload_fingerprint().alias("payload"),
            "record_key",
            timing.record_ms().alias("sent_ms"),
        )
        .agg(F.min("sent_id").alias("sent_id"), count("*").alias("rows"))
    )
    is_second = envelope.is_second_copy(key_pattern)
    sent_ms = col("sent_ms")
    first_count = col("first_copies")
    second_count = col("second_copies")
    status = (
        when(second_count == 0, "first_only")
        .when(first_count == 0, "second_only")
        .when(first_count == second_count, "paired")
        .otherwise("uneven")
    )
    return (
        deliveries.groupBy("payload")
        .agg(
            F.min("sent_id").alias("first_sent_id"),
            count_if(~is_second).alias("first_copies"),
            count_if(is_second).alias("second_copies"),
            F.sum(col("rows") - 1).alias("repeats"),
            (F.min(when(is_second, sent_ms)) - F.min(when(~is_second, sent_ms))).alias(
                "gap_ms"
            ),
        )
        .withColumn("status", status)
        .drop("payload")
    )


def reconcile_deliveries(
    payload_changes: DataFrame, sent: DataFrame, key_pattern: str = DECIMAL_KEY
) -> DataFrame:
    """Reconcile the releases recorded by the store with the second copies actually sent, per store key."""
    is_put = col("store_value").isNotNull()
    store_counts = payload_changes.groupBy(*ENTRY_KEY).agg(
        count_if(is_put).alias("puts"),
        count_if(~is_put).alias("deletes"),
        max_by(is_put, "change_id").cast("int").alias("pending"),
    )
    second_copies = (
        sent.where(envelope.is_second_copy(key_pattern))
        .select(
            envelope.key_text().alias("store_key"),
            timing.record_ms().alias("sent_ms"),
            lit(1).alias("sent"),
        )
        .distinct()
    )
    excess_deletes = col("deletes") - col("sent")
    return (
        store_counts.unionByName(second_copies, allowMissingColumns=True)
        .groupBy("store_key")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("puts", "deletes", "pending", "sent")
            )
        )
        .withColumn(
            "status",
            when(excess_deletes > 0, "unsent")
            .when(excess_deletes < 0, "undeleted")
            .otherwise("balanced"),
        )
    )


def missing_copies(
    sent: DataFrame, payload_changes: DataFrame, key_pattern: str = DECIMAL_KEY
) -> DataFrame:
    """Return copies to resume for payloads sent only as first copies and no longer pending in the store.

    Each result has the id, value and timestamp of the payload's earliest row, and its last store key, if any.
    """
    sent_payloads = filter_json_objects(sent).select(
        payload_fingerprint().alias("payload"),
        "sent_id",
        envelope.is_second_copy(key_pattern).alias("settled"),
    )
    parsed_changes = with_document(payload_changes, "store_value")
    changes = materialize(
        parsed_changes.select(
            *ENTRY_KEY, "change_id", payload_fingerprint().alias("payload")
        )
    )
    pending_entries = changes.groupBy(*ENTRY_KEY).agg(
        max_by("payload", "change_id").alias("payload")
    )
    missing_payloads = (
        sent_payloads.unionByName(
            changes.select("payload", "store_key", "change_id"),
            allowMissingColumns=True,
        )
        .unionByName(
            pending_entries.select("payload", lit(True).alias("settled")),
            allowMissingColumns=True,
        )
        .groupBy("payload")
        .agg(
            F.min("sent_id").alias("sent_id"),
            bool_or("settled").alias("settled"),
            max_by("store_key", "change_id").alias("content_key"),
        )
        .where(~col("settled"))
    )
    return sent.join(missing_payloads, "sent_id").select(
        col("sent_id").alias("record_id"),
        "content_key",
        col("record_value").cast("string").alias("value"),
        timing.record_ms().alias("record_ms"),
    )


@leaving_only_result
def takeover_overlap(
    records: DataFrame,
    sent: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    key_pattern: str = DECIMAL_KEY,
) -> DataFrame:
    """Find new records whose first copy a previous service already sent, and flag whether it sent the second."""
    # Null-safe join key: the sentinel "null" cannot collide with a hex-encoded key.
    envelope_columns = {
        "key": coalesce(F.hex("record_key"), lit("null")),
        "record_ms": timing.record_ms(),
    }
    copies = materialize(
        filter_json_objects(sent)
        .withColumns(
            {
                "payload": payload_fingerprint(),
                "second": envelope.is_second_copy(key_pattern),
            }
        )
        .withColumns(envelope_columns)
        .groupBy("payload", *envelope_columns, "second")
        .agg(F.min("sent_id").alias("first_sent_id"))
    )
    first_copies = copies.where(~col("second")).drop("second")
    second_copies = (
        copies.where("second")
        .groupBy("payload")
        .agg(F.max("record_ms").alias("last_second_ms"))
    )

    # Semi-join first so that only the few records matching a first copy's key and timestamp are parsed.
    sent_envelopes = first_copies.select(*envelope_columns).distinct()
    keyed_records = records.withColumns(envelope_columns)
    candidates = stamp(
        skew_join(
            keyed_records, sent_envelopes, [*envelope_columns], "record_id", "left_semi"
        ),
        policy,
    )
    stamped = candidates.select(
        "record_id",
        *envelope_columns,
        documents.fingerprint(col("value")).alias("payload"),
    )
    already_sent = skew_join(
        materialize(stamped),
        first_copies,
        ["payload", *envelope_columns],
        "record_id",
        "inner",
    )
    second_sent = coalesce(
        col("last_second_ms") >= col("record_ms") + policy.wait_ms, lit(False)
    )
    return skew_join(already_sent, second_copies, ["payload"], "record_id").select(
        "record_id", "first_sent_id", second_sent.alias("second_sent")
    )


def audit_sample(
    sent: DataFrame, fraction: float = 0.1, key_pattern: str = DECIMAL_KEY
) -> DataFrame:
    """Sample a fraction of the payloads by content hash and return all their copies, without a shuffle."""
    bucket = pmod(
        xxhash64(documents.to_canonical_json(col("document"))), lit(_SAMPLE_BUCKETS)
    )
    sampled = filter_json_objects(sent).where(bucket < fraction * _SAMPLE_BUCKETS)
    return sampled.select(
        "sent_id",
        envelope.emission(key_pattern).alias("emission"),
        col("record_value").cast("string").alias("value"),
    )
