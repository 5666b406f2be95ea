"""Download host traffic reports for network capacity planning and verifying bandwidth bills."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.measures import coalesce_zero, sums
from streamlens.functions.times import DAY_MS, MINUTE_MS, period_start, utc_date
from streamlens.operators.access_log import readable_requests
from streamlens.operators.windows import aggregate_tumbling_windows
from streamlens.sources.tables import ACCESS_LINES

SLOT_MS = 5 * MINUTE_MS
SLOTS_PER_DAY = DAY_MS // SLOT_MS
# Number of highest-traffic slots per day that 95th-percentile billing excludes.
EXCLUDED_PEAK_SLOTS = SLOTS_PER_DAY - math.ceil(0.95 * SLOTS_PER_DAY)


def host_bandwidth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes served per host and day, with peak and 95th-percentile five-minute traffic.

    All parseable lines are included regardless of status. Null sizes and empty slots count as 0 bytes.
    Ties for the peak resolve to the earliest slot, which is midnight on a day with no bytes served.
    """
    # Summing adds ten digits of decimal precision, so totals beyond 64 bits stay exact.
    body_bytes = coalesce_zero("body_bytes").cast("decimal(28,0)")
    traffic_aggs = F.count("*").alias("requests"), F.sum(body_bytes).alias("bytes")
    requests = readable_requests(ACCESS_LINES.read(spark, data_dir))
    slots = aggregate_tumbling_windows(
        requests, ["edge_host"], "arrival_ts", SLOT_MS, *traffic_aggs
    )

    peak_bytes = F.max("bytes")
    day_start = period_start(F.min("window_start"), DAY_MS)
    peak_start = F.max_by(
        "window_start", F.struct("bytes", -F.unix_millis("window_start"))
    )
    return slots.groupBy(
        "edge_host", utc_date("window_start").alias("report_date")
    ).agg(
        *sums("requests"),
        F.sum("bytes").alias("total_bytes"),
        F.when(peak_bytes > 0, peak_start).otherwise(day_start).alias("peak_start"),
        peak_bytes.alias("peak_bytes"),
        coalesce_zero(
            F.get(F.sort_array(F.collect_list("bytes"), asc=False), EXCLUDED_PEAK_SLOTS)
        ).alias("p95_bytes"),
    )
