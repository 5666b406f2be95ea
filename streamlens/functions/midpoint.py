"""Exact two-phase aggregation of the running midpoint ``m = (m + t) // 2`` of a window's timestamps.

Folding ``k`` timestamps into an initial value ``x`` gives ``(x + S) // 2**k``, where ``S`` depends
only on those timestamps. This is a step function of ``x``: it starts at ``level``, first increments
at ``rise`` and increments again every ``stride``. Since ``x`` lies inside the window, the last two
can be capped at the window length. Three small numbers therefore summarize any chunk of consecutive
log lines, and applying the summaries in order gives the same result as folding line by line.

Timestamps are represented as distances from the window boundary closer to the epoch, so division
truncates towards zero both before and after the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.times import integer_divide

# A chunk spans 2**CHUNK_BITS sequence numbers, so it contains at most that many lines.
CHUNK_BITS = 20
DISTANCE_BITS = 40


def chunk_number(seq: Column) -> Column:
    return F.shiftright(seq, CHUNK_BITS)


def pack_time(seq: Column, time_ms: Column, length_ms: int) -> Column:
    """Pack a line's position in its chunk and its time into one long that sorts by position."""
    offset = F.pmod(time_ms, F.lit(length_ms))
    distance = F.when(time_ms >= 0, offset).otherwise(length_ms - offset)
    return (
        F.shiftleft(seq.cast("long").bitwiseAND(2**CHUNK_BITS - 1), DISTANCE_BITS)
        + distance
    )


def summarize_chunk(chunk: Column, packed_times: Column, length_ms: int) -> Column:
    """Summarize a chunk as its first time and its step function. Summaries sort by chunk number."""
    upper_bound = F.lit(length_ms + 1)

    def accumulate(acc: Column, packed: Column) -> Column:
        total = acc["level"] + _unpack_distance(packed)
        rise = acc["rise"] + F.when(total.bitwiseAND(1) == 0, acc["stride"]).otherwise(
            0
        )
        stride = acc["stride"] * 2
        return _staircase_struct(
            F.shiftright(total, 1),
            F.least(rise, upper_bound),
            F.least(stride, upper_bound),
        )

    identity = _staircase_struct(F.lit(0), F.lit(1), F.lit(1))
    return F.struct(
        chunk.alias("chunk"),
        _unpack_distance(F.array_min(packed_times)).alias("first"),
        F.aggregate(F.sort_array(packed_times), identity, accumulate).alias("stairs"),
    )


def first_and_midpoint(
    summaries: Column, start_ms: Column, length_ms: int
) -> tuple[Column, Column]:
    """Merge chunk summaries into the window's first timestamp and midpoint, in epoch milliseconds."""

    def apply_summary(acc: Column, summary: Column) -> Column:
        step_function = summary["stairs"]
        offset = acc - step_function["rise"]
        steps = F.when(offset < 0, 0).otherwise(
            integer_divide(offset, step_function["stride"]) + 1
        )
        return step_function["level"] + steps

    def to_epoch_ms(distance: Column) -> Column:
        return F.when(start_ms >= 0, start_ms + distance).otherwise(
            start_ms + length_ms - distance
        )

    first_distance = F.array_min(summaries)["first"]
    return to_epoch_ms(first_distance), to_epoch_ms(
        F.aggregate(F.sort_array(summaries), first_distance, apply_summary)
    )


def _unpack_distance(packed: Column) -> Column:
    return packed.bitwiseAND(2**DISTANCE_BITS - 1)


def _staircase_struct(level: Column, rise: Column, stride: Column) -> Column:
    return F.struct(level, rise, stride).cast(
        "struct<level: bigint, rise: bigint, stride: bigint>"
    )
