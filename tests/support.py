"""Helpers for building small test inputs and inspecting results."""

import datetime as dt
import gzip
import hashlib
import io
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pytest

from logkiln import schemas
from logkiln.functions.clock import event_date
from logkiln.plans.staging import stage_rows
from logkiln.runtime import create_small_df
from logkiln.sources.audit_trail import AuditTrail
from logkiln.sources.tables import Table


def march(day):
    return dt.date(2026, 3, day)


def march_ts(day, hour=12, minute=0, second=0):
    return dt.datetime(2026, 3, day, hour, minute, second)


def make_log_line(ts, path="/", status=200, ip="10.0.0.1"):
    return f'{ip} - - [{ts:%d/%b/%Y:%H:%M:%S} +0000] "GET {path} HTTP/1.1" {status} 10 "-" "tool/1"'


def make_request(name, ts, **overrides):
    """Build a stored or staged row with its key and path derived from ``name``."""
    defaults = {
        "line_hash": hashlib.md5(name.encode()).hexdigest(),
        "remote_ip": "10.0.0.1",
        "ts": ts,
        "method": "GET",
        "path": f"/{name}",
        "status": 200,
        "bytes": 10,
        "user_agent": "tool/1",
        "log_date": ts.date(),
    }
    return defaults | overrides


def make_lines_df(spark, lines, file_name="access.log-20260308"):
    rows = (
        {"line_id": n, "file_name": file_name, "line": line}
        for n, line in enumerate(lines)
    )
    return create_small_df(spark, rows, schemas.LINES_SCHEMA)


def make_requests_df(spark, rows):
    return create_small_df(spark, rows, schemas.STORED_SCHEMA)


def make_staged_df(spark, rows):
    return create_small_df(spark, rows, schemas.STAGED_SCHEMA)


def write_log(directory, name, lines):
    content = "".join(f"{line}\n" for line in lines).encode()
    directory.mkdir(exist_ok=True)
    (directory / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )


def stage_requests(warehouse, rows):
    stage_rows(
        warehouse,
        make_staged_df(warehouse.spark, rows),
        {row["log_date"] for row in rows},
    )


def store_requests(warehouse, rows):
    warehouse.requests.append(
        make_requests_df(warehouse.spark, rows).select("*", event_date())
    )


def record_audit_step(warehouse, date, step, status="success"):
    with AuditTrail(warehouse).step(step, [date]) as entries:
        entries[date].status = status


def bag(frame, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, frame.select(*columns or ["*"]).collect()))


def collect_paths(frame):
    return sorted(row.path for row in frame.collect())


def audit_steps(warehouse):
    rows = AuditTrail(warehouse).read().orderBy("id").collect()
    return [(row.log_date.day, row.step, row.status) for row in rows]


def data_files(directory):
    """Map the relative path of each Parquet file under ``directory`` to its modification time."""
    paths = Path(directory).rglob("*.parquet")
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def table_files(warehouse, table):
    return data_files(Path(warehouse.settings.warehouse_dir, table))


def rewritten_partitions(before, after):
    """Return the top-level partition directories that differ between two ``data_files`` results."""
    return {name.split("/")[0] for name, _ in before.items() ^ after.items()}


def physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(frame):
    """Execute a DataFrame and return its total uncompressed shuffle size in bytes."""
    frame.collect()
    with redirect_stdout(io.StringIO()) as plan:
        frame.explain("formatted")
    sizes = re.findall(
        r"ShuffleQueryStage.*Bytes=([\d.]+) (\w+).*\n.*- Exchange", plan.getvalue()
    )
    return sum(
        float(size) * 1024 ** ("B", "KiB", "MiB").index(unit) for size, unit in sizes
    )


class SimulatedFailure(Exception):
    """Raised to simulate a job failing partway through."""


@contextmanager
def stopping_after_write_to(table_name):
    """Raise ``SimulatedFailure`` immediately after a job writes to the named table."""
    original_insert = Table._insert

    def insert_then_fail(table, *args, **kwargs):
        original_insert(table, *args, **kwargs)
        if table.spec.name == table_name:
            raise SimulatedFailure(table_name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_insert", insert_then_fail)
        yield
