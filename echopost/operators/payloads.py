"""Parse, validate, hash and update the JSON payloads of records."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, when

from echopost.functions import documents, envelope, timing
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.session import configure


def prevent_inlining(expr: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into every filter that depends on it."""
    return explode(array(expr))


def with_document(
    df: DataFrame, column: str = "record_value", faithful: bool = True
) -> DataFrame:
    """Add ``document``: the column parsed as a variant, or null for invalid JSON; see ``documents.parse``."""
    configure(df.sparkSession)
    return df.withColumn(
        "document", prevent_inlining(documents.parse(col(column), faithful))
    )


def filter_json_objects(df: DataFrame, column: str = "record_value") -> DataFrame:
    """Return the rows where ``column`` is a JSON object, with the parsed ``document``."""
    return with_document(df, column).where(documents.is_object(col("document")))


def payload_fingerprint() -> Column:
    """Return a digest of ``document`` that matches if and only if the payloads are equal as JSON."""
    return documents.fingerprint(documents.to_canonical_json(col("document")))


def payload_key() -> Column:
    """Return the content key of ``document``."""
    return documents.content_key(documents.to_canonical_json(col("document")))


def with_reject_reason(
    records: DataFrame, policy: Policy = DEFAULT_POLICY, faithful: bool = False
) -> DataFrame:
    """Add ``document`` and ``reject_reason``, which is null for records that can be stamped.

    An existing reject reason from the source takes precedence.
    """
    document = col("document")
    reason = (
        when(col("record_value").isNull(), "null_value")
        .when(document.isNull(), "malformed_json")
        .when(~documents.is_object(document), "root_not_object")
        .when(
            documents.has_path_conflict(document, policy.pointer), "parent_not_object"
        )
    )
    if "reject_reason" in records.columns:
        reason = coalesce("reject_reason", reason)
    return with_document(records, faithful=faithful).withColumn("reject_reason", reason)


def filter_valid_records(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the records that the service can process, with the parsed ``document``."""
    return filter_json_objects(records).where(
        ~documents.has_path_conflict(col("document"), policy.pointer)
    )


def split_invalid(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid records and invalid records with a ``reject_reason``. No rows are dropped."""
    validated = with_reject_reason(records, policy).drop("document")
    is_valid = col("reject_reason").isNull()
    return validated.where(is_valid).drop("reject_reason"), validated.where(~is_valid)


def stamp(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``reject_reason`` and, for valid records, the stamped ``value`` and the ``content_key``.

    The key is computed before stamping, so payloads that differ only in the stamped field keep
    different keys.
    """
    document = col("document")
    canonical_json = col("_canonical")
    is_valid = col("reject_reason").isNull()
    stamped = documents.canonical_with_member(
        document, canonical_json, policy.pointer, policy.value
    )
    return (
        documents.with_canonical_json(
            with_reject_reason(records, policy),
            "record_value",
            "document",
            "_canonical",
        )
        .withColumns(
            {
                "content_key": when(is_valid, documents.content_key(canonical_json)),
                "value": when(is_valid, stamped),
            }
        )
        .drop("document", "_canonical")
    )


def with_content_key(records: DataFrame) -> DataFrame:
    """Add ``canonical`` and ``content_key`` for a value of any JSON type; both are null for invalid JSON."""
    return (
        documents.with_canonical_json(
            with_document(records, faithful=False),
            "record_value",
            "document",
            "canonical",
        )
        .withColumn("content_key", documents.content_key(col("canonical")))
        .drop("document")
    )


def set_json_field(records: DataFrame, pointer: str, value: Any) -> DataFrame:
    """Add ``value``, the payload with one nested field set, and a ``status``.

    The status is ``set``, ``not_object``, or ``blocked`` if a parent is neither null nor an object.
    The ``value`` column is null unless the status is ``set``.
    """
    document = col("document")
    can_be_set = col("status") == "set"
    status = (
        when(~documents.is_object(document), "not_object")
        .when(documents.has_path_conflict(document, pointer), "blocked")
        .otherwise("set")
    )
    return (
        with_document(records)
        .withColumn("status", status)
        .withColumn(
            "value",
            when(
                can_be_set,
                documents.to_canonical_json(
                    documents.with_member(document, pointer, value)
                ),
            ),
        )
        .drop("document")
    )


def string_at(*path: str) -> Column:
    """Extract the JSON string at a path in ``document``, or null if it is missing or has another type."""
    return documents.as_string(documents.get_member(col("document"), *path))


def integer_at(*path: str) -> Column:
    """Extract the JSON integer at a path in ``document``, or null if it is missing or has another type."""
    return documents.as_integer(documents.get_member(col("document"), *path))


def decode_records(records: DataFrame) -> DataFrame:
    """Decode the standard payload into typed columns. A type mismatch nulls only the affected column."""
    return with_document(records, faithful=False).select(
        "record_id",
        envelope.key_text().alias("key_text"),
        timing.record_ms().alias("record_ms"),
        documents.is_object(col("document")).alias("is_object"),
        integer_at("version").alias("version"),
        string_at("correlationId").alias("correlation_id"),
        string_at("clientTimeZone").alias("client_time_zone"),
        integer_at("inputs", "id").alias("subscription_id"),
        string_at("inputs", "starttime").alias("starttime"),
        string_at("inputs", "opcode").alias("opcode"),
        string_at("inputs", "msisdn").alias("msisdn"),
        string_at("inputs", "customer_id").alias("customer_id"),
        string_at("inputs", "second").alias("second_flag"),
    )


def with_typed_payload(records: DataFrame, schema: str) -> DataFrame:
    """Add ``payload``, the document cast to the given struct schema; values that fail the cast are null."""
    parsed = with_document(records, faithful=False)
    return parsed.withColumn("payload", col("document").try_cast(schema)).drop(
        "document"
    )
