"""Tests for access log parsing. All malformed lines in this file are synthetic."""

import datetime as dt
import hashlib
import random
import re
import time
from collections import Counter

from logkiln import schemas
from logkiln.functions.line_format import MAX_LINE_BYTES
from logkiln.operators import parsing
from logkiln.operators.expected_sql import FIELD_PATTERNS
from logkiln.runtime import session_settings, create_small_df
from tests.support import march_ts, bag, make_log_line, make_lines_df, march

LINE_PREFIX = "1.2.3.4 - - [08/Mar/2026:02:30:00 +0000]"

TIMESTAMP_CASES = {
    "08/Mar/2026:02:30:00 +0000": march_ts(8, 2, 30),
    "8/mAR/2026:2:3:4 +0000": march_ts(8, 2, 3, 4),
    "08/Mar/2026:00:10:00 +0530": march_ts(7, 18, 40),
    "08/Mar/2026:23:10:00 -0330": march_ts(9, 2, 40),
    "08/Mar/2026:12:00:00 -0030": march_ts(8, 12, 30),
    "29/Feb/2024:00:00:00 -0000": dt.datetime(2024, 2, 29),
    "31/Dec/1969:23:59:59 +0000": dt.datetime(1969, 12, 31, 23, 59, 59),
    "29/Feb/2026:00:00:00 +0000": None,
    "00/Mar/2026:00:00:00 +0000": None,
    "08/Mar/2026:24:00:00 +0000": None,
    "08/Mar/2026:00:60:00 +0000": None,
    "08/Mar/2026:00:00:60 +0000": None,
    "08/Mar/2026:00:00:00 +0060": None,
    "08/Mar/2026:00:00:00 +02:00": None,
    "08/Mar/2026:00:00:00 Z": None,
    "08/Mar/2026:00:00:00": None,
    "08/Mar/2026:00:00:00 +0000\r": None,
    " 8/Mar/2026:00:00:00 +0000": None,
    "008/Mar/2026:0:00:00 +0000": None,
    "08/Mär/2026:00:00:00 +0000": None,
    "08/Foo/2026:00:00:00 +0000": None,
    "08/March/2026:0:0:00 +0000": None,
    "08/Mar/26:00:00:00 +0000": None,
}


def reference_parse_fields(line):
    """Extract request fields using only the reference regexes, without the parser's fast paths."""

    def extract_field(name):
        match = re.search(FIELD_PATTERNS[name], line, re.ASCII)
        return match[1] if match else ""

    def extract_int(name):
        return (
            int(extract_field(name))
            if extract_field(name) and int(extract_field(name)) < 2**63
            else None
        )

    string_fields = map(extract_field, ("remote_ip", "method", "path"))
    return (
        *string_fields,
        extract_int("status"),
        extract_int("bytes"),
        extract_field("user_agent") or None,
    )


def reference_parse_timestamp(line):
    """Parse the timestamp with `strptime`, accepting only the field widths that servers write."""
    timestamp_match = re.search(FIELD_PATTERNS["time"], line)
    format_pattern = r"\d\d?/\w+/\d{4}(:\d\d?){3} [+-]\d{4}"
    if not (
        timestamp_match and re.fullmatch(format_pattern, timestamp_match[1], re.ASCII)
    ):
        return None
    try:
        local_ts = dt.datetime.strptime(timestamp_match[1], "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    return local_ts.astimezone(dt.UTC).replace(tzinfo=None)


def parsed_fields(spark, lines):
    parsed_df = parsing.parse(make_lines_df(spark, lines), "line_id").orderBy("line_id")
    return [tuple(row) for row in parsed_df.select(*schemas.REQUEST_FIELDS).collect()]


def test_parses_fields_from_valid_and_malformed_lines(spark):
    expected = {
        '"GET /a?x=1 HTTP/1.1" 200 12 "-" "A (b, c)"': (
            "GET",
            "/a?x=1",
            200,
            12,
            "A (b, c)",
        ),
        r'"\x16\x03" 400 157 "-" "-"': ("", "", 400, 157, "-"),
        '"" 499 0 "-" ""': ("", "", 499, 0, None),
        '"GET /b HTTP/1.1" 304 - "-" "x"': ("GET", "/b", 304, None, "x"),
        '"GET /é HTTP/1.1" 200 99999999999999999999 "-" "x"\r': (
            "GET",
            "/é",
            200,
            None,
            "x",
        ),
        '"-" 408 0 "-" "SWEEP all 3"': ("SWEEP", "all", 408, 0, "SWEEP all 3"),
        '"GET /c" 009 1 "-" "x" rt=1': ("GET", '/c"', 9, 1, None),
        "": ("", "", None, None, None),
    }
    actual = parsed_fields(spark, [f"{LINE_PREFIX} {suffix}" for suffix in expected])
    assert actual == [("1.2.3.4", *fields) for fields in expected.values()]


def test_fast_paths_match_reference_parser_on_fuzzed_lines(spark):
    tokens = [
        '"',
        '"',
        '"',
        " ",
        " ",
        "GET ",
        "A",
        "/é",
        " 200 ",
        " 404 7",
        "12",
        "\t",
        "\r",
        " ",
    ]
    rng = random.Random(3)
    lines = [
        "".join(rng.choices(tokens, k=rng.randrange(3)))
        + LINE_PREFIX[12:]
        + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(5_000)
    ]
    assert parsed_fields(spark, lines) == [
        reference_parse_fields(line) for line in lines
    ]


def test_fast_paths_match_reference_parser_on_single_character_mutations(spark):
    base_line = f'{LINE_PREFIX} "GET /a HTTP/1.1" 200 512 "-" "PUT b" 404 7 "c"'
    mutations = ["", *'"[] \t\v\f\r\x00+-.:0TZé٣']
    lines = [
        base_line[:position] + mutation + base_line[position + replaced_chars :]
        for position in range(len(base_line) + 1)
        for mutation in mutations
        for replaced_chars in (0, 1)
    ]
    parsed_df = parsing.with_request_fields(
        parsing.extract_timestamps(make_lines_df(spark, lines))
    )
    expected = Counter(
        (line, reference_parse_timestamp(line), *reference_parse_fields(line))
        for line in lines
    )
    assert bag(parsed_df, "line", "ts", *schemas.REQUEST_FIELDS) == expected


def test_parses_only_valid_timestamps_regardless_of_session_config(spark):
    lines_df = make_lines_df(
        spark, [f"host [{raw_ts}] x" for raw_ts in TIMESTAMP_CASES]
    )
    lenient_settings = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
    }
    for settings in (
        {},
        lenient_settings | {"spark.sql.session.timeZone": "Asia/Kolkata"},
    ):
        with session_settings(spark, settings):
            actual = [
                row.ts
                for row in parsing.extract_timestamps(lines_df)
                .orderBy("line_id")
                .collect()
            ]
        assert dict(zip(TIMESTAMP_CASES, actual, strict=True)) == TIMESTAMP_CASES


def test_hash_covers_the_whole_line(spark):
    line = make_log_line(march_ts(8), "/é") + "\r"
    row = parsing.parse(make_lines_df(spark, [line])).first()
    assert row.line_hash == hashlib.md5(line.encode()).hexdigest()


def test_accepts_only_rotated_file_names_with_valid_dates(spark):
    valid_names = ["access.log-20260308", "access.log-20260308.gz"]
    invalid_names = [
        "access.log",
        "access.log-20260332",
        "access.log-20260308.bak",
        "accessxlog-20260308",
    ]
    invalid_names += [
        "error.log-20260308",
        "access.log-202603081",
        "access.log-20260308\n",
    ]
    files_df = create_small_df(
        spark,
        ({"file_name": name} for name in valid_names + invalid_names),
        schemas.LINES_SCHEMA,
    )
    actual = bag(parsing.extract_log_dates(files_df), "file_name", "log_date")
    assert set(actual) == {(name, march(8)) for name in valid_names}


def test_min_length_counts_characters_and_max_length_counts_bytes(spark):
    max_length_line = "é" * (MAX_LINE_BYTES // 2)
    lines = [None, "", "🌿" * 10, "a" * 11, max_length_line, max_length_line + "a"]
    timestamped_df = parsing.extract_timestamps(make_lines_df(spark, lines))
    assert set(bag(timestamped_df.filter("counted"), "line_id")) == {(3,), (4,)}


def test_unparsed_lines_report_failure_reason(spark):
    lines = [
        "nothing bracketed",
        "empty [] brackets",
        f"[::1] {LINE_PREFIX}",
        f"[] {LINE_PREFIX}",
        "short",
    ]
    unparsed_df = parsing.unparsed(make_lines_df(spark, lines), "line_id")
    reasons = set(bag(unparsed_df, "line_id", "reason"))
    assert reasons == {(0, "no_time"), (1, "no_time"), (2, "bad_time")}


def test_pathological_long_lines_parse_in_linear_time(spark):
    payloads = [token * 400_000 for token in ("[", "[]", '"', '" ', '"A', " ")]
    lines = [
        *payloads,
        *(LINE_PREFIX + payload for payload in payloads),
        "x" * 400_000 + LINE_PREFIX,
    ]
    start_time = time.monotonic()
    assert (
        len(parsing.parse(make_lines_df(spark, lines)).collect()) == len(payloads) + 1
    )
    assert time.monotonic() - start_time < 30
