"""API traffic: the hourly rollup, trailing-hour views and the latency histogram.

An error is ``status_code >= 400``. Exact percentiles interpolate linearly at
index ``p * (n - 1)``; Spark's ``percentile`` keeps a count per distinct value,
which is small for whole-millisecond latencies, and merges partial states,
so a hot endpoint does not gather its raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.functions.stats import percentiles, ratio
from pitchlens.functions.times import trailing_window
from pitchlens.functions.vocab import LATENCY_BUCKETS

HOUR_KEY = ["hour", "endpoint", "method"]
P3 = (0.5, 0.95, 0.99)


def _hourly_select(df: DataFrame) -> DataFrame:
    return df.select(
        *HOUR_KEY, "request_count", "error_count", "avg_response_time",
        F.col("_p")[0].alias("p50_response_time"), F.col("_p")[1].alias("p95_response_time"),
        F.col("_p")[2].alias("p99_response_time"), "max_response_time", "total_request_bytes",
        "total_response_bytes")


def api_events_hourly(api: DataFrame) -> DataFrame:
    """Per UTC hour, endpoint and method: counts, true latency mean, percentiles and max, byte totals."""
    rt = F.col("response_time_ms")
    agg = api.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "endpoint", "method").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(F.col("status_code") >= 400).alias("error_count"),
        F.avg(rt).alias("avg_response_time"),
        percentiles(rt, P3).alias("_p"),
        F.max(rt).alias("max_response_time"),
        F.sum("request_size_bytes").cast("bigint").alias("total_request_bytes"),
        F.sum("response_size_bytes").cast("bigint").alias("total_response_bytes"))
    return _hourly_select(agg)


API_EVENTS_HOURLY_SQL = """
SELECT date_trunc('hour', timestamp) AS hour, endpoint, method, count(*)::BIGINT AS request_count,
       count_if(status_code >= 400)::BIGINT AS error_count, avg(response_time_ms) AS avg_response_time,
       quantile_cont(response_time_ms, 0.5) AS p50_response_time, quantile_cont(response_time_ms, 0.95) AS p95_response_time,
       quantile_cont(response_time_ms, 0.99) AS p99_response_time, max(response_time_ms) AS max_response_time,
       sum(request_size_bytes)::BIGINT AS total_request_bytes, sum(response_size_bytes)::BIGINT AS total_response_bytes
FROM api_events GROUP BY 1, 2, 3
"""


def api_hourly_partials(api: DataFrame) -> DataFrame:
    """Mergeable partial state of the hourly rollup.

    One row per (hour, endpoint, method, latency) with its request count and
    sums. Partials of disjoint row sets union and merge (``merge_api_hourly``)
    to exactly the rollup of all rows: counts and sums add, the mean is sum
    over count, and percentiles weight each latency by its count.
    """
    return api.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "endpoint", "method",
                       "response_time_ms").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.sum("request_size_bytes").cast("bigint").alias("req_bytes"),
        F.sum("response_size_bytes").cast("bigint").alias("resp_bytes"))


def merge_api_hourly(partials: DataFrame) -> DataFrame:
    """Fold partial states (from any number of batches) into the hourly rollup."""
    rt = F.col("response_time_ms")
    folded = partials.groupBy(*HOUR_KEY, "response_time_ms").agg(
        F.sum("n").alias("n"), F.sum("errors").alias("errors"),
        F.sum("req_bytes").alias("req_bytes"), F.sum("resp_bytes").alias("resp_bytes"))
    agg = folded.groupBy(*HOUR_KEY).agg(
        F.sum("n").cast("bigint").alias("request_count"),
        F.sum("errors").cast("bigint").alias("error_count"),
        (F.sum(rt * F.col("n")) / F.sum("n")).alias("avg_response_time"),
        percentiles(rt, P3, F.col("n")).alias("_p"),
        F.max(rt).alias("max_response_time"),
        F.sum("req_bytes").cast("bigint").alias("total_request_bytes"),
        F.sum("resp_bytes").cast("bigint").alias("total_response_bytes"))
    return _hourly_select(agg)


def api_events_hourly_approx(api: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The hourly rollup with approximate percentiles from a bounded-size summary.

    ``percentile_approx`` returns observed values whose rank error is at
    most 1/accuracy of the group, and its state does not grow with the rows.
    """
    rt = F.col("response_time_ms")
    agg = api.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "endpoint", "method").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(F.col("status_code") >= 400).alias("error_count"),
        F.avg(rt).alias("avg_response_time"),
        F.percentile_approx(rt, [float(p) for p in P3], accuracy).cast("array<double>").alias("_p"),
        F.max(rt).alias("max_response_time"),
        F.sum("request_size_bytes").cast("bigint").alias("total_request_bytes"),
        F.sum("response_size_bytes").cast("bigint").alias("total_response_bytes"))
    return _hourly_select(agg)


def _last_hour(api: DataFrame, as_of: str) -> DataFrame:
    return api.where(trailing_window(F.col("timestamp"), as_of, 3600))


def request_rate(api: DataFrame, as_of: str) -> DataFrame:
    """Per endpoint, requests in the hour before ``as_of`` and the mean rate per second."""
    agg = _last_hour(api, as_of).groupBy("endpoint").agg(F.count(F.lit(1)).alias("total_requests"))
    return agg.withColumn("requests_per_second", F.col("total_requests") / 3600.0)


_LAST_HOUR = ("timestamp > TIMESTAMPTZ '2026-03-14 21:30:00+00' - INTERVAL 1 HOUR "
              "AND timestamp <= TIMESTAMPTZ '2026-03-14 21:30:00+00'")

REQUEST_RATE_SQL = f"""
SELECT endpoint, count(*)::BIGINT AS total_requests, count(*) / 3600.0::DOUBLE AS requests_per_second
FROM api_events WHERE {_LAST_HOUR} GROUP BY endpoint
"""


def error_rate(api: DataFrame, as_of: str) -> DataFrame:
    """Per endpoint, requests, errors and error percentage in the hour before ``as_of``."""
    agg = _last_hour(api, as_of).groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("total_requests"), F.count_if(F.col("status_code") >= 400).alias("error_count"))
    return agg.withColumn("error_rate_percent", F.col("error_count") * 100.0 / F.col("total_requests"))


ERROR_RATE_SQL = f"""
SELECT endpoint, count(*)::BIGINT AS total_requests, count_if(status_code >= 400)::BIGINT AS error_count,
       count_if(status_code >= 400) * 100.0::DOUBLE / count(*) AS error_rate_percent
FROM api_events WHERE {_LAST_HOUR} GROUP BY endpoint
"""


def response_times(api: DataFrame, as_of: str) -> DataFrame:
    """Per endpoint, request count and latency mean, exact percentiles and max in the last hour."""
    rt = F.col("response_time_ms")
    agg = _last_hour(api, as_of).groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("total_requests"), F.avg(rt).alias("avg_ms"),
        percentiles(rt, P3).alias("_p"), F.max(rt).alias("max_ms"))
    return agg.select("endpoint", "total_requests", "avg_ms", F.col("_p")[0].alias("p50_ms"),
                      F.col("_p")[1].alias("p95_ms"), F.col("_p")[2].alias("p99_ms"), "max_ms")


RESPONSE_TIMES_SQL = f"""
SELECT endpoint, count(*)::BIGINT AS total_requests, avg(response_time_ms) AS avg_ms,
       quantile_cont(response_time_ms, 0.5) AS p50_ms, quantile_cont(response_time_ms, 0.95) AS p95_ms,
       quantile_cont(response_time_ms, 0.99) AS p99_ms, max(response_time_ms) AS max_ms
FROM api_events WHERE {_LAST_HOUR} GROUP BY endpoint
"""


def api_health(api: DataFrame, as_of: str) -> DataFrame:
    """One row for the last hour: status classes, error percentage, mean and p95 latency.

    A global aggregate always yields one row; with no requests the counts
    are 0 and the ratios null.
    """
    s = F.col("status_code")
    rt = F.col("response_time_ms")
    agg = _last_hour(api, as_of).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if((s >= 200) & (s <= 299)).alias("success_2xx"),
        F.count_if((s >= 300) & (s <= 399)).alias("redirect_3xx"),
        F.count_if((s >= 400) & (s <= 499)).alias("client_error_4xx"),
        F.count_if(s >= 500).alias("server_error_5xx"),
        F.count_if(s >= 400).alias("_errors"),
        F.avg(rt).alias("avg_response_ms"),
        F.percentile(rt, F.lit(0.95)).alias("p95_response_ms"))
    return agg.select("total_requests", "success_2xx", "redirect_3xx", "client_error_4xx", "server_error_5xx",
                      (ratio(F.col("_errors"), F.col("total_requests")) * 100.0).alias("error_rate_percent"),
                      "avg_response_ms", "p95_response_ms")


API_HEALTH_SQL = f"""
SELECT count(*)::BIGINT AS total_requests,
       count_if(status_code BETWEEN 200 AND 299)::BIGINT AS success_2xx,
       count_if(status_code BETWEEN 300 AND 399)::BIGINT AS redirect_3xx,
       count_if(status_code BETWEEN 400 AND 499)::BIGINT AS client_error_4xx,
       count_if(status_code >= 500)::BIGINT AS server_error_5xx,
       CASE WHEN count(*) > 0 THEN count_if(status_code >= 400)::DOUBLE / count(*) * 100.0 END AS error_rate_percent,
       avg(response_time_ms) AS avg_response_ms, quantile_cont(response_time_ms, 0.95) AS p95_response_ms
FROM api_events WHERE {_LAST_HOUR}
"""


def api_error_budget(api: DataFrame) -> DataFrame:
    """Per endpoint and UTC day: availability against a 99% objective and the share of the error budget used.

    Only server errors (status 500 and above) use up the budget, which is 1% of the day's requests.
    """
    requests, failed = F.col("requests"), F.col("failed_requests")
    days = api.groupBy("endpoint", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") >= 500).alias("failed_requests"))
    return days.select("endpoint", "day", "requests", "failed_requests",
                       (100 * (requests - failed) / requests).alias("availability_pct"),
                       (100 * 100 * failed / requests).alias("budget_used_pct"),
                       (100 * failed <= requests).alias("objective_met"))


API_ERROR_BUDGET_SQL = """
WITH d AS (SELECT endpoint, timestamp::DATE AS day, count(*)::BIGINT AS requests,
                  count_if(status_code >= 500)::BIGINT AS failed_requests FROM api_events GROUP BY 1, 2)
SELECT endpoint, day, requests, failed_requests, 100.0::DOUBLE * (requests - failed_requests) / requests AS availability_pct,
       100.0::DOUBLE * failed_requests / (0.01::DOUBLE * requests) AS budget_used_pct,
       100 * failed_requests <= requests AS objective_met
FROM d
"""


def slow_endpoints(api: DataFrame, as_of: str, k: int = 10) -> DataFrame:
    """The ``k`` (endpoint, method) pairs with the highest mean latency in the last hour.

    The pairs are aggregated first; the top-k then runs on one row per pair
    (a bounded ``TakeOrderedAndProject``), ties broken by endpoint and method.
    """
    rt = F.col("response_time_ms")
    agg = _last_hour(api, as_of).groupBy("endpoint", "method").agg(
        F.count(F.lit(1)).alias("request_count"), F.avg(rt).alias("avg_ms"), F.max(rt).alias("max_ms"))
    top = agg.orderBy(F.desc("avg_ms"), "endpoint", "method").limit(k)
    # The ranks are numbered within the k kept rows only (a single small partition).
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("avg_ms"), "endpoint", "method")))
    return ranked.select(F.col("rank").cast("int"), "endpoint", "method", "request_count", "avg_ms", "max_ms")


SLOW_ENDPOINTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg(response_time_ms) DESC, endpoint, method))::INT AS rank, endpoint, method,
       count(*)::BIGINT AS request_count, avg(response_time_ms) AS avg_ms, max(response_time_ms) AS max_ms
FROM api_events WHERE {_LAST_HOUR} GROUP BY endpoint, method
ORDER BY rank LIMIT 10
"""


def histogram_buckets(api: DataFrame, bounds: tuple[str, ...] = LATENCY_BUCKETS) -> DataFrame:
    """Cumulative latency histogram per (method, endpoint): one row per bound ``le``.

    All bounds are counted in a single aggregate (one conditional count per
    bound), then unpivoted; counts never fall as ``le`` grows.
    """
    secs = F.col("response_time_ms") / 1000.0
    counts = [F.count_if(secs <= F.lit(b).cast("double")).alias(f"_b{i}") for i, b in enumerate(bounds)]
    agg = api.groupBy("method", "endpoint").agg(F.sum(secs).alias("sum_seconds"),
                                                F.count(F.lit(1)).alias("count"), *counts)
    entries = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"_b{i}").alias("bucket_count"))
                        for i, b in enumerate(bounds)])
    return (agg.select("method", "endpoint", "sum_seconds", "count", F.inline(entries))
            .select("method", "endpoint", "le", "bucket_count", "sum_seconds", "count"))


def _histogram_sql() -> str:
    bounds = ", ".join(f"('{b}', {('1e308' if b == '+Inf' else b)}::DOUBLE)" for b in LATENCY_BUCKETS)
    return f"""
WITH b(le, v) AS (VALUES {bounds}),
g AS (SELECT method, endpoint, sum(response_time_ms / 1000.0) AS sum_seconds, count(*)::BIGINT AS count
      FROM api_events GROUP BY 1, 2)
SELECT g.method, g.endpoint, b.le,
       (SELECT count(*) FROM api_events a WHERE a.method = g.method AND a.endpoint = g.endpoint
          AND a.response_time_ms / 1000.0 <= b.v)::BIGINT AS bucket_count,
       g.sum_seconds, g.count
FROM g, b
"""


HISTOGRAM_BUCKETS_SQL = _histogram_sql()
