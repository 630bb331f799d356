"""Parse worker logs for scheduling, release, resume and state change events, and report outages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    lit,
    split,
    struct,
    substr,
    unix_millis,
    when,
)

from echopost.functions import timing
from echopost.operators.skew import with_running_aggregates
from echopost.sources.scratch import materialize

OTHER = "other"

_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"
)
_NUMBER_PATTERN = r"-?[0-9]{1,18}"


def parse_lines(
    lines: DataFrame, key: str = _NUMBER_PATTERN, state: str = "[A-Z_]+"
) -> DataFrame:
    """Add each line's ``kind``, ``logged_ms``, ``store_key``, ``lag_s``, ``from_state`` and ``to_state``.

    A line must fully match a known format and have a valid timestamp; otherwise its kind is ``other``.
    ``key`` and ``state`` are the regex patterns for those fields and must not match whitespace.
    """
    patterns = (
        f"lag key={key} seconds={_NUMBER_PATTERN}",
        f"sent key={key}",
        f"resume key={key}",
        f"state from={state} to={state}",
    )
    line, kind = col("line_text"), col("kind")

    def extract_field(token_index: int, name: str) -> Column:
        return substr(get("_words", token_index), lit(len(f"{name}=") + 1))

    return (
        lines.withColumn(
            "_words",
            when(
                line.rlike(rf"{_TIMESTAMP_PATTERN} (?:{'|'.join(patterns)})\z"),
                split(line, " "),
            ),
        )
        .withColumn(
            "logged_ms", unix_millis(get("_words", 0).try_cast("timestamp_ltz"))
        )
        .withColumn(
            "kind",
            when(col("logged_ms").isNotNull(), get("_words", 1)).otherwise(OTHER),
        )
        .withColumns(
            {
                "store_key": when(
                    kind.isin("lag", "sent", "resume"), extract_field(2, "key")
                ),
                "lag_s": when(
                    kind == "lag", extract_field(3, "seconds").cast("bigint")
                ),
                "from_state": when(kind == "state", extract_field(2, "from")),
                "to_state": when(kind == "state", extract_field(3, "to")),
            }
        )
        .drop("_words")
    )


def worker_outages(lines: DataFrame, healthy_state: str = "RUNNING") -> DataFrame:
    """Return each worker transition out of ``healthy_state``, with its recovery time and resumed entry count.

    Keys and states may have any format, so that an unknown state is still reported as an outage.
    """
    line = col("line_text")
    is_state_change = col("kind") == "state"
    candidates = lines.where(
        line.contains(" state from=") | line.contains(" resume key=")
    ).dropDuplicates(["log_id"])
    events = parse_lines(candidates, key=r"\S+", state=r"\S+").where(
        col("kind") != OTHER
    )
    events = materialize(
        events.select("log_id", "worker", "kind", "logged_ms", "from_state", "to_state")
    )

    logged_ms = col("logged_ms")
    log_id = col("log_id")
    latest_state_agg = {
        "state": (
            F.max,
            when(is_state_change, struct(logged_ms, log_id, "from_state", "to_state")),
        )
    }
    transitions = (
        with_running_aggregates(
            events,
            ["worker"],
            logged_ms,
            timing.SECOND_MS,
            latest_state_agg,
            ties=[log_id],
        )
        .where(col("state").isNotNull())
        .groupBy("worker", "state")
        .agg(count_if(~is_state_change).alias("resumed"))
        .select("worker", "state.*", "resumed")
    )
    next_recovery_agg = {
        "up": (
            F.min,
            when(
                col("to_state") == healthy_state, struct(logged_ms, log_id, "resumed")
            ),
        )
    }
    return (
        with_running_aggregates(
            transitions,
            ["worker"],
            -logged_ms,
            timing.HOUR_MS,
            next_recovery_agg,
            ties=[log_id.desc()],
        )
        .where(
            (col("from_state") == healthy_state) & (col("to_state") != healthy_state)
        )
        .select(
            "log_id",
            "worker",
            "to_state",
            logged_ms.alias("down_ms"),
            col("up.logged_ms").alias("up_ms"),
            (col("up.logged_ms") - logged_ms).alias("downtime_ms"),
            coalesce("up.resumed", lit(0)).alias("resumed"),
        )
    )
