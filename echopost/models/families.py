"""Cluster payloads, including malformed ones, into families of similar shape.

A payload's shape is its ``form`` (object, truncated JSON, plain text, ...) and its set of traits: its
JSON member names with their value types, or its constant words if it has no members. Traits are
extracted from the raw text, so they are available even when parsing fails.

Two shapes are neighbours if they differ by one added, removed or changed trait. Each shape is linked
to its most frequent neighbour, and a shape more frequent than all its neighbours becomes the root of a
family. Each family is therefore a local frequency maximum plus its variants, and the number of clusters
does not need to be specified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    is_valid_utf8,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_extract_all,
    right,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from echopost.functions import documents, envelope, timing
from echopost.operators.forest import with_roots
from echopost.operators.payloads import with_reject_reason
from echopost.operators.skew import skew_join
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.sources.scratch import leaving_only_result, materialize

# A word is treated as variable if it is at least this many times rarer than the message's most frequent word.
_VARIABLE_WORD_RATIO = 5

# Matches a name in single, double or escaped quotes, plus the first character of its value unless numeric.
_MEMBER_PATTERN = r"""["']([^"'\\]*+\\*+["']\s*+:\s*+\\*+[\[{"'tfn]?)"""
_WORD_PATTERN = r"\b\p{L}{2,}+\b"
_VALUE_KINDS = {
    "{": "object",
    "[": "array",
    '"': "string",
    "'": "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_SIGNATURE_COLUMNS = ["form", "tokens"]


@leaving_only_result
def payload_families(
    records: DataFrame, min_shared: int = 3, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per family, with its root shape's traits and its top producer by record count.

    The family ID is the lowest ``record_id`` with the root shape, so it also identifies a sample record.
    ``min_shared`` is the number of traits that neighbours must have in common.
    """
    occurrences = materialize(
        _with_tokens(records, policy)
        .groupBy(*_SIGNATURE_COLUMNS, envelope.producer().alias("producer"))
        .agg(
            count("*").alias("records"),
            count("reject_reason").alias("rejected"),
            F.min("record_id").alias("record_id"),
            F.min(timing.arrival_ms()).alias("first_ms"),
            F.max(timing.arrival_ms()).alias("last_ms"),
        )
    )
    record_id = col("record_id")
    first_occurrence_columns = {
        "shapes": (record_id == col("shape_id")).cast("bigint"),
        "traits": when(record_id == col("family_id"), array_join("traits", " ")),
    }
    aggregates = (
        *(F.sum(name).alias(name) for name in ("records", "rejected", "shapes")),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.max("traits").alias("traits"),
    )
    return (
        skew_join(
            occurrences,
            _assign_families(occurrences, min_shared),
            _SIGNATURE_COLUMNS,
            "record_id",
        )
        .withColumns(first_occurrence_columns)
        .groupBy("family_id", "form", "producer")
        .agg(*aggregates)
        .groupBy("family_id", "form")
        .agg(
            *aggregates,
            count("*").alias("producers"),
            F.max(struct("records", "producer"))["producer"].alias("top_producer"),
            (F.max("records") / F.sum("records")).alias("top_producer_share"),
        )
    )


@leaving_only_result
def assign_families(
    records: DataFrame, min_shared: int = 3, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Map each ``record_id`` to its ``form`` and the ``family_id`` used by :func:`payload_families`."""
    tokenized = materialize(
        _with_tokens(records, policy).select("record_id", *_SIGNATURE_COLUMNS)
    )
    families = _assign_families(tokenized.withColumn("records", lit(1)), min_shared)
    return skew_join(tokenized, families, _SIGNATURE_COLUMNS, "record_id").select(
        "record_id", "form", "family_id"
    )


def _with_tokens(records: DataFrame, policy: Policy) -> DataFrame:
    """Add ``form`` and the raw ``tokens`` used to derive traits. No words are extracted from invalid UTF-8."""
    raw = col("record_value")
    text = col("_text")
    members = col("_members")
    is_utf8 = is_valid_utf8(raw.cast("string"))
    form = (
        when(col("reject_reason") == "parent_not_object", "blocked_object")
        .when(col("document").isNotNull(), documents.json_type(col("document")))
        .when(raw.isNull(), "missing")
        .when(~is_utf8, "not_utf8")
        .when(text.rlike(r"\A\s*+[\[{]"), "broken_json")
        .otherwise("text")
    )
    words = when(is_utf8, regexp_extract_all(text, lit(_WORD_PATTERN), 0)).otherwise(
        array()
    )
    return (
        with_reject_reason(records, policy)
        .withColumn("_text", coalesce(envelope.as_text(raw), lit("")))
        .withColumn("_members", regexp_extract_all(text, lit(_MEMBER_PATTERN), 1))
        .withColumns(
            {
                "form": form,
                "tokens": array_distinct(
                    when(size(members) > 0, members).otherwise(words)
                ),
            }
        )
    )


def _assign_families(occurrences: DataFrame, min_shared: int) -> DataFrame:
    """Map each distinct signature (form and tokens) to its ``traits``, ``shape_id`` and ``family_id``."""
    aggregates = F.sum("records").alias("records"), F.min("record_id").alias(
        "record_id"
    )
    signatures = materialize(
        _with_traits(
            materialize(occurrences.groupBy(*_SIGNATURE_COLUMNS).agg(*aggregates))
        )
    )
    shapes = (
        signatures.groupBy("form", "traits")
        .agg(*aggregates)
        .withColumnRenamed("record_id", "shape_id")
    )
    shape_roots = with_roots(
        _link_similar_shapes(shapes, min_shared), "shape_id", "parent_id"
    )
    families = shapes.join(shape_roots, "shape_id").select(
        "form", "traits", "shape_id", col("root").alias("family_id")
    )
    return materialize(
        skew_join(signatures, families, ["form", "traits"], "record_id").drop(
            "records", "record_id"
        )
    )


def _with_traits(signatures: DataFrame) -> DataFrame:
    """Add ``traits``: the sorted, distinct members (as ``name:type``) or words.

    Excludes variable words and members that occur in only one record, such as IDs used as keys.
    """
    tokens = signatures.select(
        "record_id", "form", "records", explode("tokens").alias("token")
    )
    support = tokens.groupBy("form", "token").agg(F.sum("records").alias("support"))
    token = col("token")
    is_member = col("token").contains(":")
    type_lookup = map_from_arrays(
        lit(list(_VALUE_KINDS)), lit(list(_VALUE_KINDS.values()))
    )
    value_type = coalesce(
        try_element_at(type_lookup, right(token, lit(1))), lit("number")
    )
    trait = when(
        is_member,
        concat_ws(":", regexp_extract(token, r"""\A[^"'\\]*""", 0), value_type),
    ).otherwise(token)

    def has_min_support(candidate: Column) -> Column:
        return candidate["support"] > when(candidate["is_member"], 1).otherwise(
            col("commonest") / _VARIABLE_WORD_RATIO
        )

    traits = (
        skew_join(tokens, support, ["form", "token"], "record_id")
        .groupBy("record_id")
        .agg(
            collect_list(
                struct(trait.alias("trait"), is_member.alias("is_member"), "support")
            ).alias("uses"),
            F.max("support").alias("commonest"),
        )
        .select(
            "record_id",
            array_sort(
                array_distinct(F.filter("uses", has_min_support)["trait"])
            ).alias("traits"),
        )
    )
    return signatures.join(traits, "record_id", "left").withColumn(
        "traits", coalesce("traits", array())
    )


def _link_similar_shapes(shapes: DataFrame, min_shared: int) -> DataFrame:
    """Map each ``shape_id`` to its most frequent neighbour as ``parent_id``, or null if it is a local maximum.

    A shape's cores are its full trait set and each leave-one-out subset. Shapes are neighbours if and only
    if they share a core, so a max per core finds all links without a pairwise self-join.
    """
    zero = lit(0).cast("bigint")
    hashes = transform("traits", lambda trait: xxhash64(trait))
    omitted_hashes = array_append(
        when(size("traits") > min_shared, hashes).otherwise(array()), zero
    )
    cores = (
        shapes.withColumn(
            "whole", aggregate(hashes, zero, lambda acc, x: acc.bitwiseXOR(x))
        )
        .withColumn("left_out", explode(omitted_hashes))
        .select(
            "shape_id",
            "form",
            "records",
            col("whole").bitwiseXOR(col("left_out")).alias("core"),
        )
    )
    most_frequent = cores.groupBy("form", "core").agg(
        F.max(struct("records", "shape_id")).alias("commonest")
    )
    return (
        skew_join(cores, most_frequent, ["form", "core"], "shape_id")
        .groupBy("shape_id")
        .agg(nullif(F.max("commonest")["shape_id"], col("shape_id")).alias("parent_id"))
    )
