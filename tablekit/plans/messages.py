"""Device messaging and request-log jobs over the message, registry, attempts and log
tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.network import ipv4_to_long, is_ipv4
from tablekit.operators import logs, messaging
from tablekit.session import configure_session, job_dir
from tablekit.sources.documents import scan_documents
from tablekit.sources.storage import write_once
from tablekit.sources.tables import read_table, table_path

# Zone the web servers' local log times are in.
LOG_ZONE = "America/Ensenada"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, root, name)


def scan_payload_documents(spark: SparkSession, root: str) -> DataFrame:
    """Message payloads read as JSON documents under the declared payload schema."""
    return scan_documents(
        _t(spark, root, "device_messages"), "payload", messaging.PAYLOAD_SCHEMA,
        ["device", "ts", "received_at"],
    )


def publish_messages(spark: SparkSession, root: str, topic: str = "relay") -> DataFrame:
    return messaging.publish_messages(_t(spark, root, "device_messages"), topic)


def device_registry(spark: SparkSession, root: str) -> DataFrame:
    return messaging.device_registry(_t(spark, root, "registry_changes"))


def delivery_fallback(spark: SparkSession, root: str) -> DataFrame:
    return messaging.delivery_fallback(_t(spark, root, "delivery_attempts"))


def delivery_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Messages per month and first channel that arrived at once, by fallback, or never."""
    return messaging.delivery_outcomes(_t(spark, root, "delivery_attempts"))


def sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    deduped = messaging.dedupe_deliveries(_t(spark, root, "device_messages"))
    return messaging.sequence_gaps(deduped)


def latest_per_device(spark: SparkSession, root: str, n: int = 90) -> DataFrame:
    return messaging.latest_per_device(_t(spark, root, "device_messages"), n)


def device_activity_report(spark: SparkSession, root: str) -> DataFrame:
    registry = messaging.device_registry(_t(spark, root, "registry_changes"))
    return messaging.device_activity(_t(spark, root, "device_messages"), registry)


def normalize_ipv4(spark: SparkSession, root: str) -> DataFrame:
    """Registry addresses as integers; invalid ones are also written to a reject table."""
    ws = job_dir(spark, "normalize_ipv4", tables=[table_path(root, "registry_changes")])
    rows = _t(spark, root, "registry_changes").where(F.col("ip").isNotNull())
    out = rows.select(
        "change_id", "ip", ipv4_to_long(F.col("ip")).alias("ip_num"), is_ipv4(F.col("ip")).alias("valid")
    )
    write_once(out.where(~F.col("valid")).select("change_id", "ip"), f"{ws}/rejected")
    return out


def normalize_log_timezones(spark: SparkSession, root: str, zone: str = LOG_ZONE) -> DataFrame:
    return logs.normalize_log_timezones(_t(spark, root, "request_logs"), zone)


def parse_request_logs(spark: SparkSession, root: str) -> DataFrame:
    return logs.parse_request_logs(_t(spark, root, "request_logs"))


def request_stats(spark: SparkSession, root: str) -> DataFrame:
    return logs.request_stats(logs.parse_request_logs(_t(spark, root, "request_logs")))


def request_stats_by_process(spark: SparkSession, root: str) -> DataFrame:
    return logs.request_stats_by_process(logs.parse_request_logs(_t(spark, root, "request_logs")))


def request_error_traces(spark: SparkSession, root: str) -> DataFrame:
    return logs.request_error_traces(_t(spark, root, "request_logs"))
