"""Edge-case rows for every input table: hot keys, tied timestamps, duplicates, nulls and window boundaries.

All data, including the deliberately corrupted lines, is synthetic.
"""

import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from streamlens.sources import tables
from tests.support import make_arrow_table, make_log_line

MIDNIGHT_MS = int(datetime(2024, 3, 1, tzinfo=UTC).timestamp()) * 1000
FIRST_SEQ = 13_089_000_000

PACKAGES = [
    "",
    "Illegal_MSG",
    "a|b\\",
    "\\N",
    "\tpad\t",
    "cr\rlf\r\nx",
    "é-1.0.0.apk",
    "é-1.0.0.apk",
    "😀",
    "￮",
]
RELEASES = [
    "app-3.9.1.apk",
    "app-3.09.1.apk?x=1",
    "app-3.10.0.apk",
    "app-3.10.0.APK",
    "a-b-0.0.1.apk",
    "-1.2.3.apk",
]
MALFORMED_LINES = [
    None,
    "",
    "junk",
    '"""',
    'h [t] "GET / x" 200 1 "-"',
    'h "GET /a x" 200 1 "-"',
    'h [t] "-" 400 0 "-"',
]
TOKENS = [
    "a 1",
    "a -07",
    "a +3 ",
    "b 2",
    "b 2147483647",
    "c 0",
    "A 1",
    " 4",
    "error 5",
    "a  1",
    "b 1\r",
    "",
    None,
]
USERS = [
    "Bot",
    "Bot",
    "Bot",
    "bot",
    "Bot ",
    "Lumo, Jr",
    "(x)",
    "null",
    "",
    "😀",
    "￮",
    None,
]
BYTE_DIFFS = [0, 7, -7, 7, -7, -1000, -999, 1000, 2**31 - 1, -(2**31), None]


def write_tables_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    generators = {
        tables.ACCESS_LINES: _generate_access_lines,
        tables.TOKEN_LINES: _generate_token_lines,
        tables.EDIT_EVENTS: _generate_edit_events,
        tables.EDIT_FEED_LINES: _generate_edit_feed_lines,
        tables.TOPIC_RECORDS: _generate_topic_records,
        tables.GROUP_COMMITS: _generate_group_commits,
        tables.USER_EVENTS: _generate_user_events,
    }
    for table, generate_rows in generators.items():
        existing = pq.read_table(table.location(str(source_dir)))
        chance = random.Random(table.name)
        edge_cases = make_arrow_table(
            table.schema,
            generate_rows(
                chance, _generate_arrivals(chance, set(existing.column(0).to_pylist()))
            ),
        )
        existing = existing.select(edge_cases.column_names)
        pq.write_table(
            pa.concat_tables([existing, edge_cases.cast(existing.schema)]),
            table.location(str(target_dir)),
        )


def _generate_arrivals(chance: random.Random, used_seqs: set) -> list[tuple[int, int]]:
    """Return unused ``seq`` values with timestamps around midnight, slightly out of order and often tied."""
    arrivals = []
    seq = FIRST_SEQ
    time_ms = MIDNIGHT_MS - 1_800_000
    while len(arrivals) < 1_500:
        seq += chance.choice([1, 1, 5, 400_000])
        time_ms += chance.choices(
            [0, 500, 5_000, 60_000, 300_000], [500, 400, 60, 10, 6]
        )[0]
        if seq not in used_seqs:
            arrivals.append(
                (
                    seq,
                    time_ms
                    - chance.choices([0, 1, 1_000, 1_001, 9_000], [80, 8, 4, 4, 4])[0],
                )
            )
    return arrivals


def _generate_access_line(chance: random.Random, time_ms: int) -> str | None:
    if chance.random() < 0.05:
        return chance.choice(MALFORMED_LINES)
    logged_at = datetime.fromtimestamp(
        time_ms // 1000 - chance.choice([0, 0, 0, 2, -3, 15, 700]), UTC
    )
    time = chance.choices(
        [f"{logged_at:%d/%b/%Y:%H:%M:%S} UTC", "30/Feb/2024:00:00:00 GMT", "soon"],
        [95, 3, 2],
    )[0]
    package = chance.choice(
        chance.choice([["hot-1.0.0.apk"], ["twin-1", "twin-2"], PACKAGES, RELEASES])
    )
    status = chance.choice([200, "+200", 206, 304, 404, 503, -1])
    line = make_log_line(
        package,
        status,
        time,
        chance.choice(["192.0.2.1", "192.0.2.1", "192.0.2.2", "2001:db8::1"]),
    )
    return line if package else line.replace("/dl/", "")


def _generate_access_lines(chance, arrivals):
    rows = []
    for seq, time_ms in arrivals:
        host_and_line = chance.choice(
            ["busy", "busy", "Busy", "", None]
        ), _generate_access_line(chance, time_ms)
        rows.append(
            (
                seq,
                time_ms,
                *(rows[-1][2:] if rows and chance.random() < 0.1 else host_and_line),
            )
        )
    return rows


def _generate_token_line(chance: random.Random) -> str | None:
    return chance.choice(chance.choice([TOKENS[:5], TOKENS]))


def _generate_token_lines(chance, arrivals):
    return [
        (
            seq,
            time_ms,
            chance.choice([-1, -1, 0, 2**40, None]),
            _generate_token_line(chance),
        )
        for seq, time_ms in arrivals
    ]


def _generate_edit_events(chance, arrivals):
    edits = [
        {
            "seq": seq,
            "arrival_ts": time_ms,
            "edit_ts": chance.choice([time_ms, time_ms, time_ms - 3_000, None]),
            "channel": chance.choice(["#a", "#a", "#A", None]),
            "title": chance.choice(["Page", "Page", "Page ", None]),
            "user_name": chance.choice(USERS),
            "byte_diff": chance.choice(BYTE_DIFFS),
        }
        for seq, time_ms in arrivals
    ]
    return edits + chance.choices(edits, k=100) + edits[:1] * 700


def _generate_edit_feed_lines(chance, arrivals):
    def generate_line(time_ms: int) -> str:
        edit = {
            "user": chance.choice([*USERS, 12, "two\nlines"]),
            "byteDiff": chance.choice([*BYTE_DIFFS, 2**31, 1.0, "3"]),
            "timestamp": chance.choice([time_ms, 0, -1, 10**18, 1.5, "soon"]),
            "channel": chance.choice(["#a", "", 4, None]),
            "title": chance.choice(['a "quoted" \\ title', {"user": "inner"}]),
            "bot": chance.choice([True, False, "true", 1]),
        }
        text = json.dumps(edit)
        variants = [text, f" {text}\r\n", text[:-1], f"[{text}]", f"{text} x", text * 2]
        return chance.choices(variants, [40, 2, 1, 1, 1, 1])[0]

    return [(seq, time_ms, generate_line(time_ms)) for seq, time_ms in arrivals]


def _generate_topic_records(chance, arrivals):
    records = []
    for seq, time_ms in arrivals:
        topic = chance.choice(["access", "access", "tokens", "tokens", "Access"])
        line = (
            _generate_token_line(chance)
            if topic == "tokens"
            else _generate_access_line(chance, time_ms)
        )
        invalid_utf8 = chance.choices(
            [b"", b"\xff", b"\xe9\x9b", b"\xed\xa0\x80"], [50, 1, 1, 1]
        )[0]
        payload = None if line is None else line.encode() + invalid_utf8
        key = chance.choice([b"1", b"1", b"", b"\xff", b"\xfe", None])
        records.append(
            (
                topic,
                chance.choice([90, 90, 91, 92]),
                seq,
                None if seq % 40 == 0 else time_ms,
                key,
                payload,
            )
        )
    return records + chance.choices(records, k=200)


def _generate_group_commits(chance, arrivals):
    middle_offset = arrivals[len(arrivals) // 2][0]
    last_offset = arrivals[-1][0]
    offsets = {
        90: [last_offset, middle_offset],
        91: [middle_offset, None],
        92: [middle_offset, 3],
        93: [5],
    }
    commits = [
        (group, topic, partition, last_offset + 9 if group == "ahead" else offset)
        for group in ("monitor", "Monitor", "ahead")
        for topic in ("access", "tokens")
        for partition, history in offsets.items()
        for offset in history
    ]
    return [(seq, MIDNIGHT_MS, *commit) for (seq, _), commit in zip(arrivals, commits)]


def _generate_user_events(chance, arrivals):
    event_types = ["view", "view", "click", "click", "View", "click ", None]
    events = [
        (
            seq // 4,
            chance.choices([time_ms, None], [20, 1])[0],
            chance.choice([1, 1, -2, None]),
            chance.choice(event_types),
        )
        for seq, time_ms in arrivals
    ]
    return events + chance.choices(events, k=200)
