"""Tests for daily bandwidth per host, using hand-computed expected values."""

from datetime import date

from streamlens.functions.times import DAY_MS
from streamlens.plans.downloads.bandwidth import SLOT_MS, host_bandwidth_daily
from streamlens.sources.tables import ACCESS_LINES
from tests.support import make_log_line, collect_rows, store

HUGE_BYTE_COUNT = 10**18 - 1


def test_peaks_and_percentiles_include_empty_slots(spark, tmp_path):
    responses = [("fifteen", slot * SLOT_MS, slot) for slot in range(1, 16)]
    responses += [("fourteen", slot * SLOT_MS, 7) for slot in range(1, 15)]
    responses += [
        ("edges", SLOT_MS - 1, 3),
        ("edges", SLOT_MS, 2),
        ("edges", 2 * SLOT_MS - 1, 2),
        ("edges", -1, 9),
    ]
    responses += [
        ("sizeless", DAY_MS + 5 * SLOT_MS, "-"),
        *[(None, 0, HUGE_BYTE_COUNT)] * 20,
    ]
    lines = [
        (seq, time_ms, host, make_log_line(status=404).replace(" 512 ", f" {size} "))
        for seq, (host, time_ms, size) in enumerate(responses)
    ]
    data_dir = store(
        tmp_path, ACCESS_LINES, [*lines, (-1, 0, "unreadable", "no log line")]
    )
    assert collect_rows(host_bandwidth_daily(spark, data_dir)) == [
        (None, date(1970, 1, 1), 20, 20 * HUGE_BYTE_COUNT, 0, 20 * HUGE_BYTE_COUNT, 0),
        ("edges", date(1969, 12, 31), 1, 9, -SLOT_MS, 9, 0),
        ("edges", date(1970, 1, 1), 3, 7, SLOT_MS, 4, 0),
        ("fifteen", date(1970, 1, 1), 15, 120, 15 * SLOT_MS, 15, 1),
        ("fourteen", date(1970, 1, 1), 14, 98, SLOT_MS, 7, 0),
        ("sizeless", date(1970, 1, 2), 1, 0, DAY_MS, 0, 0),
    ]
