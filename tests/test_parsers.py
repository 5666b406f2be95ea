"""Reading raw lines. The lines, including the corrupted ones, are made up for the tests."""

import json
import random
import re
from datetime import datetime

from streamlens.operators.access_log import parse_access_lines, with_log_time
from streamlens.operators.edit_feed import parse_edit_feed
from streamlens.operators.tokens import parse_token_lines
from streamlens.plans.equivalent_sql import equivalent_sql
from streamlens.plans.ingest.access_logs import (
    access_log_table,
    access_request_archive,
    log_event_time,
)
from streamlens.session import scoped_settings
from streamlens.sources.tables import ACCESS_LINES
from tests.support import (
    assert_same_table,
    make_df,
    make_log_line,
    collect_rows,
    run_sql,
    store,
)

LOG_PREFIX = "192.0.2.1 - - [20/Jun/2017:15:30:00 +0800]"
BAD_LINE_FIELDS = ("Illegal_MSG", 0, 0)


def parse_lines(spark, parse, lines, *names):
    result = parse(make_df(spark, "raw_line string", [(line,) for line in lines]))
    return {
        line: tuple(fields)
        for line, *fields in collect_rows(result, "raw_line", *names)
    }


def test_access_lines_give_package_and_outcome(spark):
    expected = {
        f'{LOG_PREFIX} "GET /dl/app-1.apk HTTP/1.1" 200 512 "-" "ua"': (
            "app-1.apk",
            1,
            0,
            "ok",
            None,
        ),
        f'{LOG_PREFIX} "GET /dl/app-1.apk HTTP/1.1" 404 0 "-" "ua"': (
            "app-1.apk",
            0,
            1,
            "ok",
            None,
        ),
        f'{LOG_PREFIX} "GET /dl/app-1.apk HTTP/1.1" 206 64 "-" "ua"': (
            "app-1.apk",
            0,
            1,
            "ok",
            None,
        ),
        f'{LOG_PREFIX} "GET /dl/app-1.apk?ch=7 HTTP/1.1" +0200 512 "-" "ua"': (
            "app-1.apk?ch=7",
            1,
            0,
            "ok",
            None,
        ),
        f'{LOG_PREFIX} "HEAD /dl/beta// HTTP/1.1" 200 0 "-" "ua"': (
            "beta",
            1,
            0,
            "ok",
            None,
        ),
        f'{LOG_PREFIX} "GET  /a.apk" 200 0 "-" "ua"': ("", 1, 0, "ok", None),
        f'\t{LOG_PREFIX}\t"\tGET /雾.apk\r"\t200\t"-"': ("雾.apk", 1, 0, "ok", None),
        'h [junk] "GET /a.apk HTTP/1.1" 200 1 "-" "ua"': ("a.apk", 1, 0, "ok", None),
        f'{LOG_PREFIX} "GET /a.apk HTTP/1.1" 200 512 "" ""': (
            "a.apk",
            1,
            0,
            "ok",
            None,
        ),
        f'{LOG_PREFIX} "GET /a.apk HTTP/1.1" 200 512': (
            *BAD_LINE_FIELDS,
            "malformed",
            "few_segments",
        ),
        f'{LOG_PREFIX} "GET /a.apk HTTP/1.1" 200 512 ""': (
            *BAD_LINE_FIELDS,
            "malformed",
            "few_segments",
        ),
        "garbage": (*BAD_LINE_FIELDS, "malformed", "few_segments"),
        "": (*BAD_LINE_FIELDS, "malformed", "few_segments"),
        None: (*BAD_LINE_FIELDS, "malformed", "null_line"),
        f'{LOG_PREFIX} "GET // HTTP/1.1" 200 512 "-" "ua"': (
            *BAD_LINE_FIELDS,
            "invalid",
            "no_package",
        ),
        f'{LOG_PREFIX} "-" 400 0 "-" "ua"': (*BAD_LINE_FIELDS, "invalid", "no_path"),
        f'{LOG_PREFIX} "GET /a.apk HTTP/1.1" abc 0 "-" "ua"': (
            *BAD_LINE_FIELDS,
            "invalid",
            "bad_status",
        ),
        f'{LOG_PREFIX} "GET /a.apk HTTP/1.1" ２００ 0 "-" "ua"': (
            *BAD_LINE_FIELDS,
            "invalid",
            "bad_status",
        ),
        f'{LOG_PREFIX} "GET /a.apk HTTP/1.1" 2147483648 0 "-" "ua"': (
            *BAD_LINE_FIELDS,
            "invalid",
            "bad_status",
        ),
        'h "GET /a.apk HTTP/1.1" 200 1 "-" "ua"': (
            *BAD_LINE_FIELDS,
            "invalid",
            "no_time",
        ),
        'h [[t] "-" abc 1 "-" "ua"': (*BAD_LINE_FIELDS, "invalid", "no_time"),
    }
    columns = ["package", "success", "failure", "parse_status", "reason"]
    for ansi in ("true", "false"):
        with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
            assert (
                parse_lines(spark, parse_access_lines, expected, *columns) == expected
            )


def test_randomly_damaged_access_lines_are_read_as_in_sql(spark, tmp_path):
    chance = random.Random(1)

    def damaged() -> str:
        characters = list(make_log_line())
        for _ in range(chance.randrange(5)):
            at = chance.randrange(len(characters) + 1)
            characters[at : at + chance.choice([0, 0, 1, 9, 99])] = chance.choice(
                [*'" \t[/é-', ""]
            )
        return "".join(characters)

    data = store(
        tmp_path, ACCESS_LINES, [(seq, seq, None, damaged()) for seq in range(20_000)]
    )
    for query in (access_log_table, access_request_archive, log_event_time):
        assert_same_table(
            query(spark, data).toArrow(), run_sql(data, equivalent_sql(query.__name__))
        )


def test_log_time_must_be_well_formed_and_real(spark):
    valid = {
        "20/Jun/2017:15:30:00 +0800": "2017-06-20T07:30:00Z",
        "20/Jun/2017:12:30:00 +0800": "2017-06-20T04:30:00Z",
        "29/FEB/2024:23:59:59 -0330": "2024-03-01T03:29:59Z",
        "01/jan/1970:00:00:00 +1800": "1969-12-31T06:00:00Z",
        "10/Oct/1582:00:00:00 GMT": "1582-10-10T00:00:00Z",
        "31/Dec/9999:00:00:00 UTC": "9999-12-31T00:00:00Z",
    }
    invalid = [
        *(
            f"{date}:00:00:00 GMT"
            for date in (
                "29/Feb/2023",
                "00/Jan/2024",
                "01/Foo/2024",
                "1/Jan/2024",
                "01/Jan/24",
            )
        ),
        *(
            f"01/Jan/2024:{time} GMT"
            for time in ("24:00:00", "00:60:00", "00:00:60", "00:00:00 ")
        ),
        *(
            f"01/Jan/2024:00:00:00 {zone}"
            for zone in ("+1801", "+0060", "+08:00", "gmt", "CST", "Z", "GMT\n", "")
        ),
    ]
    expected = {make_log_line(time=text): (None,) for text in invalid} | {
        make_log_line(time=text): (datetime.fromisoformat(instant).timestamp() * 1000,)
        for text, instant in valid.items()
    }
    assert (
        parse_lines(
            spark,
            lambda lines: with_log_time(parse_access_lines(lines)),
            expected,
            "log_ts",
        )
        == expected
    )


def test_token_lines(spark):
    expected = {
        "a 1": ("a", 1, "ok"),
        "b -3": ("b", -3, "ok"),
        "a +010  ": ("a", 10, "ok"),
        " 1": ("", 1, "ok"),
        "error 7": ("error", 7, "ok"),
        **dict.fromkeys(
            ["a  1", " a 1", "a", "a\t1", "", "  ", None, "a 1 2 3 4"],
            ("error", 0, "malformed"),
        ),
        **dict.fromkeys(
            ["a x", "a 2147483648", "a 1\r", "a 1\n", "a 1.0", "a -"],
            ("error", 0, "invalid"),
        ),
    }
    assert (
        parse_lines(
            spark,
            parse_token_lines,
            expected,
            "event_type",
            "event_value",
            "parse_status",
        )
        == expected
    )


def test_edit_feed_lines_must_be_one_object_with_user_and_difference(spark):
    good = '{"user":"u","byteDiff":-3}'
    expected = {
        good: ("ok", "u", -3),
        f" \t{good}\r\n": ("ok", "u", -3),
        '{"byteDiff":1,"x":{"user":"inner"},"\\u0075ser":" \\u00e9\\n"}': (
            "ok",
            " é\n",
            1,
        ),
        '{"user":1,"byteDiff":"x","user":"last","byteDiff":2}': ("ok", "last", 2),
        '{"user":"u","byteDiff":2,"_seal":[1],"title":{"a":1,"a":2}}': ("ok", "u", 2),
        '{"user":"u","byteDiff":2,"user":null}': ("invalid", None, None),
        '{"User":"u","byteDiff":2}': ("invalid", None, None),
        "{}": ("invalid", None, None),
    }
    for unfit in ('"3"', "1.0", "1e2", "2147483648", "1" * 30, "true", "null", "[1]"):
        expected[f'{{"user":"u","byteDiff":{unfit}}}'] = ("invalid", None, None)
    for unfit in ('""', "12", "true", '["u"]'):
        expected[f'{{"user":{unfit},"byteDiff":1}}'] = ("invalid", None, None)
    not_objects = [
        None,
        "",
        "null",
        "17",
        '"text"',
        f"[{good}]",
        good[:-1],
        good.replace('"', "'"),
        '{"x":NaN}',
    ]
    with_more = [
        good + more for more in (" x", good, f",{good}", "]", ',{"_seal":"1"}]', "}")
    ]
    expected |= dict.fromkeys(not_objects + with_more, ("malformed", None, None))
    assert (
        parse_lines(
            spark, parse_edit_feed, expected, "parse_status", "user_name", "byte_diff"
        )
        == expected
    )


def test_edit_feed_lines_beyond_the_limits_of_sparks_parser(spark):
    good = '{"user":"u","byteDiff":1,"other":%s}'
    deep = "[" * 20_000 + "%s" + "]" * 20_000
    expected = {
        '{"user":"u","user":{"a":1,"a":2},"byteDiff":1}': "invalid",
        '{"user":{"a":1,"a":2},"user":"u","byteDiff":1}': "ok",
        '{"user":"u","byteDiff":%s}' % ("1" * 5_000): "invalid",
        good % ("9" * 5_000): "ok",
        good % (deep % '"]\\"}"'): "ok",
        good % (deep % "1,"): "malformed",
        good % (deep % "NaN"): "malformed",
        good % "{}" + "{}": "malformed",
        deep % (good % 1): "malformed",
    }
    statuses = parse_lines(spark, parse_edit_feed, expected, "parse_status")
    assert [statuses[line][0] for line in expected] == list(expected.values())


def test_randomly_damaged_json_is_judged_as_by_a_strict_parser(spark):
    def status(line: str) -> str:
        try:
            edit = json.loads(line)
        except ValueError:
            return "malformed"
        if not isinstance(edit, dict):
            return "malformed"
        user = edit.get("user")
        difference = edit.get("byteDiff")
        return (
            "ok"
            if isinstance(user, str) and user and type(difference) is int
            else "invalid"
        )

    chance = random.Random(2)
    tokens = re.findall(
        r'"\w+"|.', '{"user":"u","tags":[1,{"a":2}],"title":{"b":[3]},"byteDiff":4}'
    )
    lines = set()
    while len(lines) < 5_000:
        damaged = list(tokens)
        for _ in range(chance.randint(1, 3)):
            at = chance.randrange(len(damaged) + 1)
            damaged[at : at + chance.randrange(3)] = chance.choices(
                [*tokens, " ", "\\", '"'], k=chance.randrange(3)
            )
        lines.add("".join(damaged))
    assert parse_lines(spark, parse_edit_feed, lines, "parse_status") == {
        line: (status(line),) for line in lines
    }
