import random

import pytest

from logkiln.sources import log_files
from tests.support import bag, march, write_log


def test_finds_dated_files_in_root_and_host_directories(spark, log_dir):
    for name in (
        "access.log-20260309",
        "access.log-20260332",
        "access.log-20260309.bak",
        "x",
    ):
        write_log(log_dir, name, [])
    write_log(log_dir / "web-1", "access.log-20260308.gz", [])
    write_log(log_dir / "_uploading", "access.log-20260307", [])

    def find_file_names(*date_range):
        return [
            file.name
            for file in log_files.find_log_files(spark, str(log_dir), *date_range)
        ]

    assert find_file_names() == ["access.log-20260308.gz", "access.log-20260309"]
    assert (
        find_file_names(march(9), march(9))
        == find_file_names(march(9), march(20))
        == ["access.log-20260309"]
    )


def test_line_feed_is_the_only_line_separator(spark, log_dir):
    lines = ['a, "quoted"\rline é', "", "ends in a return\r"]
    write_log(log_dir, "access.log-20260308", lines)
    write_log(log_dir, "access.log-20260308.gz", lines)
    write_log(log_dir, "access.log-20260309", [])
    files = log_files.find_log_files(spark, str(log_dir))

    assert bag(log_files.read_log_files(spark, files), "line") == {
        (line,): 2 for line in lines
    }
    assert set(bag(log_files.measure_log_files(spark, files))) == {
        ("access.log-20260308", march(8), 3, 2, 36),
        ("access.log-20260308.gz", march(8), 3, 2, 36),
        ("access.log-20260309", march(9), 0, 0, 0),
    }


def test_large_gzip_file_is_read_into_multiple_partitions(spark, log_dir):
    rng = random.Random(1)
    write_log(
        log_dir,
        "access.log-20260308.gz",
        (rng.randbytes(99).hex() for _ in range(20_000)),
    )
    lines_df = log_files.read_log_files(
        spark, log_files.find_log_files(spark, str(log_dir))
    )
    assert lines_df.rdd.getNumPartitions() > 1
    assert lines_df.count() == 20_000


def test_polls_for_late_file_until_timeout(spark, log_dir, monkeypatch):
    with pytest.raises(log_files.MissingLogError, match="2026-03-08"):
        log_files.await_log_files(
            spark, str(log_dir), march(8), 0.05, poll_seconds=0.01
        )

    monkeypatch.setattr(
        "time.sleep", lambda _: write_log(log_dir, "access.log-20260308.gz", [])
    )
    assert (
        len(log_files.await_log_files(spark, str(log_dir), march(8), wait_seconds=600))
        == 1
    )
