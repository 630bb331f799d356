"""Reports, monitors and models for the input topic."""

from pyspark.sql import DataFrame, SparkSession

from echopost.models import anomalies, families, forecast, overdue_risk
from echopost.policy import epoch_ms
from echopost.queries.dataset import Dataset, Workspace
from echopost.reports import capacity, causation, duplicates, lag, overtaking
from echopost.streaming import monitors
from echopost.streaming.replay import Replay

RISK_CUTOFF_MS = epoch_ms("2024-05-15T01:00")
FORECAST_FROM_MS = epoch_ms("2024-05-15T02:00")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("input_records", parsed=True)


def _read_input_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("input_records")


def backlog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals, releases and pending records per minute.

    Minutes with no arrivals or releases are omitted. ``pending`` is the backlog at the end of the minute.
    """
    return capacity.backlog_timeline(_records(spark, data_dir))


def peak_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's peak backlog in records and bytes.

    Both peaks are exact at millisecond resolution and determine the state capacity the service needs.
    """
    return capacity.peak_backlog(_records(spark, data_dir))


def compare_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate wait times by overdue records, hold time and peak backlog.

    A longer wait leaves fewer records overdue but needs more state. Candidates range from ten seconds
    to one day.
    """
    return capacity.compare_waits(_records(spark, data_dir))


def output_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of copies sent and the peak per-second throughput for each hour."""
    return capacity.output_rates(_records(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 keys by record count.

    ``share`` is the key's share of all valid records, and ``held_ms`` is the total hold time of its records.
    """
    return capacity.hot_keys(_records(spark, data_dir))


def producer_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact lag percentiles for each producer.

    Producer latency shortens hold times, while a producer clock that runs ahead lengthens them.
    """
    return lag.producer_lag_profile(_read_input_records(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lag quantiles per hour and overall.

    ``hour_ms`` is null in the overall row. The rank error is at most 0.05% of the record count.
    """
    return lag.approx_lag_quantiles(_read_input_records(spark, data_dir))


def overdue_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive overdue records in each partition.

    The wait time has no effect on these records. A run ends at the next on-time record; offset gaps do
    not end it.
    """
    return lag.overdue_episodes(_read_input_records(spark, data_dir))


def partition_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, out-of-order record timestamps and idle periods for each partition.

    Use this to check that a stored topic is complete before replaying it.
    """
    return lag.partition_log_health(_read_input_records(spark, data_dir))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payloads and count how often their copies were pending concurrently.

    These are the copies that coalescing would merge, either across the topic or within a partition.
    """
    return duplicates.duplicate_payloads(_records(spark, data_dir))


def timer_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timers that duplicates would orphan or cause to fire early in a store-based service.

    This shows how badly the traffic would affect such a service, and whether it needs replacing.
    """
    return duplicates.timer_faults(_records(spark, data_dir))


def looped_back_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find output records that were fed back into the input and trace each to its source record.

    Returns one row per record that arrived already stamped after an unstamped version, with the latest such
    version as its source.
    """
    return duplicates.looped_back_records(_records(spark, data_dir))


def approx_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct payload counts.

    Compare with the exact ``records`` count to get the duplicate rate. Estimates are accurate to about 1%.
    """
    return duplicates.approx_distinct_payloads(_records(spark, data_dir))


def stale_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find second copies that are sent after a newer operation on the same subscription.

    A consumer that applies copies in arrival order would overwrite the newer operation with stale data.
    """
    return overtaking.stale_redeliveries(_records(spark, data_dir))


def causation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's parent, root and depth in its causation chain.

    A record's ``caused-by`` header references its parent's ``correlationId``. Cyclic chains have no
    root.
    """
    return causation.causation_chains(_records(spark, data_dir))


def lag_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of lag metrics per partition and minute.

    All records are counted, including invalid and arbitrarily late ones.
    """
    workspace = Workspace(spark, "lag-monitor")
    records = Dataset(spark, data_dir).stream("input_records")
    monitors.start_lag_monitor(
        records, workspace.table, workspace.checkpoint
    ).awaitTermination()
    return monitors.read_lag_metrics(spark, workspace.table)


def reject_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and alert on producers with a high reject rate.

    An alert requires at least two rejects and a reject rate of at least 20% for the producer, within a
    ten-minute window that slides every five minutes.
    """
    workspace = Workspace(spark, "reject-alerts")
    replay = Replay(
        _records(spark, data_dir).select("record_value", "headers", "arrival_ts"),
        workspace.path("replay"),
    )
    replay.play(
        monitors.start_reject_alerts(
            replay.feed(), workspace.output, workspace.checkpoint
        )
    )
    return workspace.output.read(spark, monitors.REJECT_ALERT_SCHEMA)


def resend_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and detect bursts of duplicate payloads.

    A burst has at least three copies, each within a minute of the previous one, and suggests a retry storm.
    """
    workspace = Workspace(spark, "bursts")
    replay = Replay(
        _records(spark, data_dir).select("record_value", "arrival_ts"),
        workspace.path("replay"),
    )
    replay.play(
        monitors.start_burst_watch(
            replay.feed(), workspace.output, workspace.checkpoint
        )
    )
    return workspace.output.read(spark, monitors.BURST_SCHEMA)


def approx_heavy_payloads_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through a fixed-size sketch to find the most frequent payloads (heavy hitters).

    The result includes every payload that accounts for at least 0.5% of valid records. Their content keys
    are hot keys in the output.
    """
    workspace = Workspace(spark, "heavy-payloads")
    records = Dataset(spark, data_dir).stream("input_records", parsed=True)
    monitors.start_heavy_payload_monitor(
        records, workspace.table, workspace.checkpoint
    ).awaitTermination()
    return monitors.read_heavy_payloads(spark, workspace.table)


def overdue_risk_model(
    spark: SparkSession, data_dir: str, cutoff_ms: int = RISK_CUTOFF_MS
) -> DataFrame:
    """Train an overdue risk model on arrivals before ``cutoff_ms`` and score the held-out records.

    Returns one row per record at or after the cutoff, with its predicted ``risk`` and actual ``overdue`` label.
    """
    return overdue_risk.held_out_risk(_read_input_records(spark, data_dir), cutoff_ms)


def arrival_forecast(
    spark: SparkSession, data_dir: str, from_ms: int = FORECAST_FROM_MS
) -> DataFrame:
    """Forecast arrivals per partition and minute for the hour starting at ``from_ms``, alongside actual counts.

    Only arrivals before that hour are used for training.
    """
    return forecast.forecast_arrivals(_read_input_records(spark, data_dir), from_ms)


def lag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lag anomalies and attribute them to a stalled consumer, clock drift or an offline producer.

    Returns one row per episode with its ``cause``. Persistent clock skew and recurring offline periods are
    also reported.
    """
    return anomalies.lag_anomalies(_read_input_records(spark, data_dir))


def payload_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster payloads, including malformed ones, into families by structure and report their producers.

    Returns one row per family. For a family with many ``rejected`` records, a dominant ``top_producer``
    identifies the source of the invalid data.
    """
    return families.payload_families(_records(spark, data_dir))


def payload_family_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to its payload family, to help find the records that use an unknown format."""
    return families.assign_families(_records(spark, data_dir))
