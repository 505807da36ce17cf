from logkiln.operators import quality
from logkiln.runtime import create_small_df
from logkiln.schemas import schema_of
from tests.support import (
    march_ts,
    bag,
    march,
    collect_paths,
    make_request,
    make_requests_df,
    make_staged_df,
)


def collect_gate_results(spark, counts, *threshold_args):
    rows = ({"raw_lines": raw, "parsed_lines": parsed} for raw, parsed in counts)
    counts_df = create_small_df(spark, rows, schema_of("raw_lines", "parsed_lines"))
    return [
        row.passed
        for row in quality.check_parse_loss(counts_df, *threshold_args).collect()
    ]


def test_parse_loss_equal_to_threshold_passes(spark):
    counts = [(0, 0), (1000, 999), (999, 998), (10**15, 10**15 - 10**12 - 1)]
    assert collect_gate_results(spark, counts) == [True, True, False, False]


def test_threshold_is_unaffected_by_floating_point_error(spark):
    assert collect_gate_results(spark, [(10_000, 9_943), (10_000, 9_942)], 0.57) == [
        True,
        False,
    ]


def test_rejected_rows_report_first_length_violation(spark):
    rows = [
        make_request(
            "at-limit",
            march_ts(8),
            remote_ip="🌿" * 45,
            method="M" * 10,
            user_agent="a" * 65_535,
        ),
        make_request("nulls", march_ts(8), method=None, user_agent=None),
        make_request("two", march_ts(8), remote_ip="x" * 46, method="M" * 11),
        make_request("bytes", march_ts(8), user_agent="é" * 32_768),
    ]
    staged_df = make_staged_df(spark, rows)
    accepted_df, rejected_df = quality.split_by_length_limits(staged_df)
    assert (collect_paths(accepted_df), accepted_df.columns) == (
        ["/at-limit", "/nulls"],
        staged_df.columns,
    )
    reasons = bag(rejected_df, "path", "bad_column", "found_length")
    assert set(reasons) == {("/two", "remote_ip", 46), ("/bytes", "user_agent", 65_536)}


def test_table_violations_are_counted_per_day(spark):
    rows = [make_request("a", march_ts(8))] * 3 + [make_request("a", march_ts(9))]
    rows += [
        make_request("b", march_ts(8), remote_ip=None),
        make_request("c", march_ts(8), method="M" * 11),
    ]
    actual = bag(quality.table_violations(make_requests_df(spark, rows)))
    assert set(actual) == {(march(8), 5, 2, 1, 1, False), (march(9), 1, 0, 0, 0, True)}


def test_checksums_compare_source_and_target_by_content(spark):
    shared_rows = [
        make_request("a", march_ts(8)),
        make_request("b", march_ts(8), status=None),
    ]
    source_rows = [
        *shared_rows,
        make_request("c", march_ts(9), method="x", path=None),
        make_request("d", march_ts(10)),
    ]
    target_rows = [
        *reversed(shared_rows),
        make_request("c", march_ts(9), method=None, path="x"),
    ]
    comparison_df = quality.compare_checksums(
        make_staged_df(spark, source_rows), make_staged_df(spark, target_rows)
    )
    expected = {
        (march(8), 2, 2, True),
        (march(9), 1, 1, False),
        (march(10), 1, 0, False),
    }
    assert set(bag(comparison_df)) == expected
