"""API request-log lines (one JSON object per line) turned into ``api_events`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.functions import jsontext as J
from pitchlens.functions.ids import name_uuid
from pitchlens.functions.times import parse_rfc3339

COMPLETED = "request completed"
# Namespace of the ids minted for request-log rows (stable across runs).
LOG_ID_NAMESPACE = "api-request-log"


def client_ip(remote_addr: Column) -> Column:
    """``remote_addr`` without its port: ``[v6]:port`` -> ``v6``, ``v4:port`` -> ``v4``."""
    bracketed = F.regexp_extract(remote_addr, r"\A\[([^\]]*)\](?::\d+)?\z", 1)
    v4 = F.regexp_extract(remote_addr, r"\A([^:]*):\d+\z", 1)
    return (F.when(remote_addr.startswith("["), bracketed)
            .when(v4 != "", v4)
            .otherwise(remote_addr))


def parse_request_log(log: DataFrame) -> DataFrame:
    """Each line with its parse outcome: ``reject_reason`` null for completed-request records."""
    parsed = J.settle(log.select("log_id", "line", J.parse_object(F.col("line")).alias("_o")))
    o = F.col("_o")

    def s(name: str) -> Column:
        return F.try_variant_get(o, f"$.{name}", "string")

    reason = (F.when(o.isNull(), F.lit("not a JSON object"))
              .when(F.coalesce(s("msg"), F.lit("")) != COMPLETED, F.lit("not a completed request")))
    return parsed.select(
        "log_id", "line", reason.alias("reject_reason"),
        s("time").alias("_time"), s("path").alias("endpoint"), s("method").alias("method"),
        F.try_variant_get(o, "$.status", "int").alias("status_code"),
        F.try_variant_get(o, "$.duration", "bigint").alias("_duration"),
        F.coalesce(s("user_agent"), F.lit("")).alias("user_agent"),
        s("remote_addr").alias("_remote"))


def request_log_to_api_events(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split request-log lines into ``api_events`` rows and rejected lines.

    Times are UTC instants truncated to the second; durations are
    nanoseconds turned into whole milliseconds (rounded down). Sizes are 0
    and user, session and extra are empty: the log does not carry them.
    """
    parsed = parse_request_log(log)
    ok = parsed.where(F.col("reject_reason").isNull())
    rows = ok.select(
        "log_id", name_uuid(LOG_ID_NAMESPACE, F.col("log_id")).alias("event_id"),
        F.date_trunc("second", parse_rfc3339(F.col("_time"))).alias("timestamp"),
        "endpoint", "method", "status_code",
        F.floor(F.col("_duration") / F.lit(1_000_000)).cast("bigint").alias("response_time_ms"),
        F.lit(0).cast("bigint").alias("request_size_bytes"), F.lit(0).cast("bigint").alias("response_size_bytes"),
        "user_agent", client_ip(F.col("_remote")).alias("ip_address"),
        F.lit("").alias("user_id"), F.lit("").alias("session_id"),
        F.create_map().cast("map<string,string>").alias("extra"))
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select("log_id", "line", "reject_reason")
    return rows, rejects
