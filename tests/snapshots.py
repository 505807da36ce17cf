"""Snapshots for comparing queries with their reference SQL. All edge-case values are synthetic."""

import datetime as dt
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from logkiln import schemas
from tests.support import march_ts, march, make_request

SCHEMAS = {
    "access_lines": schemas.LINES_SCHEMA,
    "staged_rows": schemas.STAGED_SCHEMA,
    "stg_access_log": schemas.STORED_SCHEMA,
    "run_audit": schemas.AUDIT_SCHEMA,
    "ip_labels": schemas.LABELS_SCHEMA,
}

_ADDRESSES = ["10.0.0.1"] * 4 + ["", "10.0.0.2", "10.0.0.2 ", "::1", "🌿" * 45, "ｚ"]
_PATHS = [
    "/",
    "/",
    "/a",
    "/a",
    "/a?x=1",
    "/A",
    "/b/",
    "/b/12/7/c3",
    "/b/9/1/c3?z",
    "12",
    "",
    "?q",
    "/x.css",
    "/Café",
    "/CAFE",
    "/café",
    "/a b",
    "/a b",
    "/🌿",
    "/ｚ",
    "/a\n",
]
_STATUSES = [
    None,
    0,
    9,
    200,
    200,
    200,
    200,
    304,
    399,
    400,
    404,
    410,
    499,
    500,
    503,
    599,
    600,
    999,
]
_AGENTS = [
    None,
    "-",
    "-/1",
    " - x",
    "  Tool/1",
    "tool 2",
    "ÉCLAIR/3",
    "/",
    " ",
    "\tTab/1",
    "--",
]
# Gaps between requests, in seconds, chosen around each time threshold the queries use.
_TIME_DELTAS_SECONDS = [
    0,
    0,
    0,
    1,
    1,
    2,
    30,
    59,
    60,
    299,
    300,
    599,
    600,
    601,
    1799,
    1800,
    1801,
    3600,
    3601,
]


def _generate_requests(choice, prefix, start, count):
    ts, address = start, ""
    for index in range(count):
        ts += dt.timedelta(seconds=choice(_TIME_DELTAS_SECONDS))
        address = choice([address, address, choice(_ADDRESSES)])
        yield make_request(
            f"{prefix}{index}",
            ts,
            remote_ip=address,
            method=choice(["GET"] * 6 + ["POST", "", "get"]),
            path=choice(_PATHS),
            status=choice(_STATUSES),
            bytes=choice([None, 0, 1, 1000, 1001, 1002, 2**40, 2**40 + 1]),
            user_agent=choice(_AGENTS),
        )


def _generate_stored_rows(choice):
    starts = [dt.datetime(1969, 12, 31, 22), dt.datetime(2026, 2, 17, 22)]
    starts += [march_ts(day, 22) for day in (3, 4, 7, 8, 9, 10, 16, 17)]
    rows = [
        row
        for start in starts
        for row in _generate_requests(choice, f"{start}", start, 120)
    ]
    for row in rows:
        row.update(choice([{}] * 12 + [{"path": None}, {"method": None}]))
    for day in (4, 5, 8, 9):
        rows.append(make_request("midnight", march_ts(day, 0)))
    for edge in range(12):
        for address in (f"scan{edge * 5 % 13}", f"scan{(edge + 1) * 5 % 13}"):
            probe = {"remote_ip": address, "path": f"/probe{edge}", "status": 404}
            rows.append(make_request(f"{address}/{edge}", march_ts(5), **probe))
    for delay in (0, 1, 599, 600, 601):
        attempts = (
            (500, march_ts(6, 1, 9, 59)),
            (200, march_ts(6, 1, 9, 59) + dt.timedelta(seconds=delay)),
        )
        rows += [
            make_request(f"{delay}/{code}", ts, path=f"/r{delay}", status=code)
            for code, ts in attempts
        ]
    return rows


def _generate_staged_rows(choice, stored_rows):
    too_long = [
        {"remote_ip": "x" * 46},
        {"method": "M" * 11},
        {"user_agent": "é" * 32_768},
    ]
    overrides = [{}] * 30 + [{"bytes": None}, {"status": 201, "path": ""}, *too_long]
    candidates = [
        row for row in stored_rows if march(7) <= row["ts"].date() <= march(11)
    ]
    candidates += _generate_requests(choice, "new", march_ts(8, 0), 400)
    rows = {}
    for day in (8, 9, 11, 12):
        for _ in range(250):
            row = choice(candidates) | choice(overrides) | {"log_date": march(day)}
            row |= {name: row[name] or "" for name in ("method", "path")}
            rows[day, row["line_hash"]] = row
    return [*rows.values(), *list(rows.values())[::7]]


def _generate_lines(choice):
    def format_line(row):
        offset = choice(["+0000", "+0000", "+0530", "-0330"])
        referer = choice(
            ["-", "", "?x", "-?x", "https://a.example/?q", "https://a.example/"]
        )
        return (
            f'{row["remote_ip"]} - - [{row["ts"]:%d/%b/%Y:%H:%M:%S} {offset}] '
            f'"{choice(["GET", "GET", "LONGERMETHOD"])} {row["path"].strip()} HTTP/1.1" '
            f'{row["status"]} {row["bytes"]} "{referer}" "{row["user_agent"] or ""}"'
        ) + choice(["", "", "\r", " extra"])

    files = {"access.log-20260309": [None, "short"]}
    file_specs = (
        (8, ""),
        (10, ".gz"),
        (16, ""),
        (17, ""),
        (17, ".gz"),
        (18, ""),
        (18, ".bak"),
    )
    for day, suffix in file_specs:
        texts = [
            format_line(row)
            for row in _generate_requests(
                choice, f"{day}{suffix}", march_ts(day - 1, 20), 150
            )
        ]
        files[f"access.log-202603{day:02}{suffix}"] = [
            *texts,
            *texts[:5],
            None,
            "",
            "0123456789",
        ]
    files["access.log-20260318"] += files["access.log-20260317"][-40:]
    files["access.log-20260310.gz"] += [
        "no time in this line",
        "[31/Feb/2026:00:00:00 +0000]",
    ]
    files["access.log-20260230"] = files["access.log"] = files["access.log-20260308"]
    file_lines = ((name, line) for name, lines in files.items() for line in lines)
    return [
        {"line_id": n, "file_name": name, "line": line}
        for n, (name, line) in enumerate(file_lines)
    ]


def _generate_audit_rows(choice):
    steps = ["parse", "dq", "gcs", "mysql", "dbt", "DBT"]
    statuses = ["success", "failed", "Success"]
    runs = [(choice(range(1, 25)), choice(steps), choice(statuses)) for _ in range(150)]
    runs += [
        (8, "dbt", "success"),
        (9, "gcs", "failed"),
        (11, "dq", "success"),
        (12, "dbt", "x"),
    ]
    return [
        {
            "id": 3 * index,
            "log_date": march(day),
            "filename": f"access.log-202603{day:02}",
            "step": step,
            "status": status,
            "parsed_lines": choice([None, 0, 0, 10]),
            "mysql_rows": choice([None, 0, 0, 10]),
            "started_at": march_ts(8, choice([1, 2, 3])),
        }
        for index, (day, step, status) in enumerate(runs)
    ]


def generate_edge_case_tables(seed=1):
    """Generate small tables with many nulls, ties, duplicates and boundary values."""
    choice = random.Random(seed).choice
    stored_rows = _generate_stored_rows(choice)
    return {
        "stg_access_log": stored_rows,
        "staged_rows": _generate_staged_rows(choice, stored_rows),
        "access_lines": _generate_lines(choice),
        "run_audit": _generate_audit_rows(choice),
        "ip_labels": [
            {
                "remote_ip": address,
                "is_bot": choice([True, False, None]),
                "labelled_on": march(1),
            }
            for address in _ADDRESSES
        ],
    }


def write(directory, tables):
    """Write a snapshot as Parquet files. Tables that aren't provided are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def connect(data_dir):
    """Return a DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` and the SQL result have the same ordered schema and multiset of rows."""
    connection = connect(data_dir)
    connection.register("actual", df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")

    def get_schema(table):
        return [row[:2] for row in connection.execute(f"DESCRIBE {table}").fetchall()]

    assert get_schema("actual") == get_schema("expected")
    extra = connection.execute("FROM actual EXCEPT ALL FROM expected").fetchmany(5)
    missing = connection.execute("FROM expected EXCEPT ALL FROM actual").fetchmany(5)
    assert not extra and not missing, f"extra: {extra}, missing: {missing}"
