"""Column expressions for reading record keys and headers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    reverse,
    try_element_at,
    when,
)

IMMEDIATE = "immediate"
DELAYED = "delayed"
RESUMED = "resumed"

# Key patterns for delayed copies: a legacy service's decimal hash, or this library's content key.
DECIMAL_KEY = r"\A-?[0-9]+\z"
CONTENT_KEY = r"\A[0-9a-f]{64}\z"


def as_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid bytes with U+FFFD and preserving nulls."""
    return make_valid_utf8(raw.cast("string"))


def key_text() -> Column:
    """Return the record key as a string."""
    return as_text(col("record_key"))


def get_header(name: str) -> Column:
    """Return the string value of the last header with this name, even if that value is null."""
    # Searching the reversed keys avoids a lambda, which would break whole-stage code generation.
    position_from_end = nullif(
        array_position(reverse("headers.key"), name), lit(0)
    ).cast("int")
    return as_text(try_element_at("headers.value", -position_from_end))


def producer() -> Column:
    """Return the value of the record's ``producer`` header."""
    return get_header("producer")


def header_count() -> Column:
    """Return the number of headers, or 0 if ``headers`` is null."""
    return coalesce(array_size("headers"), lit(0))


def is_second_copy(key_pattern: str = DECIMAL_KEY) -> Column:
    """Check whether an unlabelled output record is a delayed copy, identified by its hash key. Never null."""
    return coalesce(key_text().rlike(key_pattern), lit(False))


def emission(key_pattern: str = DECIMAL_KEY) -> Column:
    """Infer the emission label (immediate or delayed) of an unlabelled output record from its key."""
    return when(is_second_copy(key_pattern), DELAYED).otherwise(IMMEDIATE)
