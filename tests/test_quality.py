"""Tests for configurable data quality checks, their actions, and invariants on stored records."""

import json
import math

import pytest

from barloom.errors import ConfigError, QualityGateError
from barloom.plans import gates
from barloom.plans.run import Run
from barloom.quality import actions
from barloom.quality.checks import UniqueCheck, checks_from_config
from barloom.quality.evaluation import evaluate_checks
from barloom.quality.invariants import RESULT_RULES, count_violations, enforce_rules
from barloom.quality.profiles import profile_numeric_fields
from barloom.queries import validation, validation_sql
from barloom.queries.common_sql import IS_CONSISTENT_BAR, HISTORY_CTES
from tests.builders import HISTORY_HEADER, make_df, make_history_line, write_csv
from tests.support import get_physical_plan, collect_records, run_sql, collect_tuples


def make_range_check(name: str, **options) -> dict:
    return {"check": "value_range", "name": name, "column": "v", **options}


def test_range_check_handles_bounds_nulls_filters_and_tolerance(spark):
    df = make_df(
        spark,
        "kind string, v int",
        [("a", 0), ("a", 5), ("b", 10), ("b", None), (None, -1)],
    )
    config = [
        make_range_check("closed", at_least=0, at_most=10, mostly=0.6),
        make_range_check("open", above=0, below=10, mostly=0.21),
        make_range_check("lenient", at_least=-1, allow_null=True),
        make_range_check("conditional", above=0, where="kind = 'a'", mostly=0.5),
        make_range_check("vacuous", above=0, where="kind = 'c'"),
        {"check": "not yet invented", "enabled": False},
    ]
    assert collect_tuples(
        evaluate_checks(df, checks_from_config(config)),
        "check_name",
        "row_count",
        "invalid_count",
        "status",
    ) == [
        ("closed", 5, 2, "WARN"),
        ("conditional", 2, 1, "WARN"),
        ("lenient", 5, 0, "PASS"),
        ("open", 5, 4, "FAIL"),
        ("vacuous", 0, 0, "PASS"),
    ]


def test_row_checks_share_one_scan_with_per_check_sampling(spark):
    config = [
        make_range_check(f"p{percent}", above=0, sample_percent=percent)
        for percent in (10, 50, 100)
    ]
    results_df = evaluate_checks(
        spark.range(10_000).toDF("v"), checks_from_config(config)
    )
    assert get_physical_plan(results_df).count(") Range") == 1
    assert dict(collect_tuples(results_df, "check_name", "row_count")) == pytest.approx(
        {"p10": 1000, "p50": 5000, "p100": 10_000}, rel=0.1
    )


@pytest.mark.parametrize(
    "config",
    [
        [{"check": "spelling"}],
        [make_range_check("unbounded")],
        [make_range_check("typo", above=0, mostley=1)],
        [make_range_check("share", above=0, mostly=98)],
        [make_range_check("clean", above=0, on_warn="CLEAN")],
        [make_range_check("twice", above=0)] * 2,
    ],
)
def test_invalid_config_raises_config_error(config):
    with pytest.raises(ConfigError):
        checks_from_config(config)


@pytest.mark.parametrize(
    ("severity", "configured", "expected"),
    [
        ("WARN", "NONE", ["OBSERVE", "OBSERVE", "QUARANTINE"]),
        ("WARN", "CLEAN", ["OBSERVE", "CLEAN", "CLEAN"]),
        ("FAIL", "OBSERVE", ["OBSERVE", "QUARANTINE", "BLOCK"]),
        ("FAIL", "CLEAN", ["OBSERVE", "CLEAN", "BLOCK"]),
    ],
)
def test_uses_stricter_of_policy_and_configured_action(severity, configured, expected):
    check = UniqueCheck(
        name="key",
        columns=("k",),
        severity=severity,
        on_warn=configured,
        on_fail=configured,
    )
    assert [check.action_for(status) for status in ("PASS", "WARN", "FAIL")] == expected


def test_clean_action_deduplicates_keeping_first_row_per_key(spark):
    df = make_df(spark, "line int, k string", [(3, None), (2, None), (4, "a")])
    checks = checks_from_config(
        [{"check": "uniqueness", "columns": ["k"], "mostly": 0.5, "on_warn": "CLEAN"}]
    )
    assert collect_tuples(
        actions.apply_clean_actions(
            df, checks, evaluate_checks(df, checks).collect(), ["line"]
        )
    ) == [(2, None), (4, "a")]


def test_quality_report_emits_metrics(spark, warehouse):
    checks = checks_from_config(
        [make_range_check("fine", at_least=0), make_range_check("broken", above=0)]
    )
    gates.report_quality(warehouse, Run(), "numbers", spark.range(3).toDF("v"), checks)
    metrics = collect_tuples(
        warehouse.read("metrics"), "table_name", "metric_name", "metric_value"
    )
    assert metrics == [
        ("numbers", "job.checks_failed", 1),
        ("numbers", "job.checks_run", 2),
    ]


def test_block_action_rejects_entire_file(warehouse, tmp_path):
    write_csv(
        tmp_path / "in" / "A.NS.csv.gz", HISTORY_HEADER, make_history_line("2020-01-01")
    )
    write_csv(
        tmp_path / "in" / "B.NS.csv.gz",
        HISTORY_HEADER,
        make_history_line("2020-01-01"),
        make_history_line("2020-01-02", high=5),
    )
    result = gates.gate_history_files(warehouse, str(tmp_path / "in"))
    assert collect_tuples(result.findings) == [
        ("BLOCKED_FILE", "B.NS.csv.gz", "ohlc_invariant")
    ]
    assert collect_tuples(warehouse.read("gated_history"), "symbol") == [("A.NS",)]


def test_strict_profiling_reports_failing_columns(spark):
    raw_df = make_df(
        spark, "feed string, a string, b string, c string", [("f", "0", "-", "-2")]
    )
    with pytest.raises(
        QualityGateError, match='"b".*"unreadable_count":1.*"c".*"negative_count":1'
    ):
        profile_numeric_fields(
            raw_df, "feed", dict.fromkeys("abc", "number"), strict=True
        )
    assert (
        profile_numeric_fields(raw_df, "feed", {"a": "number"}, strict=True)
        .first()
        .passes
    )


def test_enforce_rules_raises_on_violation(spark):
    assert enforce_rules(spark.range(3), {"small": "id < 3"}).count() == 3
    with pytest.raises(Exception, match="a record breaks small"):
        enforce_rules(
            spark.range(4), {"known": "id IS NOT NULL", "small": "id < 3"}
        ).count()


def test_all_reports_satisfy_invariants(spark, odd_dir):
    audit_records = collect_records(
        validation.result_invariant_audit(spark, str(odd_dir))
    )
    assert len(audit_records) == sum(map(len, RESULT_RULES.values()))
    assert all(
        row["row_count"] > 0 and row["violation_count"] == 0 for row in audit_records
    )


def test_every_result_rule_detects_violations(spark):
    """Use one synthetic row that has the columns of every report and violates every rule."""
    invalid_df = spark.sql(
        """SELECT DATE '2024-01-05' AS price_date, DATE '2024-01-04' AS as_of_date, 2 AS score, -1 AS reference_price,
            'WAIT' AS action, 0 AS rank_no, 'PENDING' AS status, DATE '2024-01-03' AS future_price_date,
            -2e12 AS future_close_price, 20 AS future_observations_found, 0.1 AS forward_return,
            DATE '2024-01-02' AS evaluation_as_of_date, 2 AS directional_hit_rate, 3 AS directional_correct_count,
            2 AS completed_count, 9 AS rank_start, 1 AS rank_end, 2 AS positive_return_rate,
            1 AS top_average_forward_return, 1 AS bottom_average_forward_return, 1 AS rank_spread,
            1 AS positive_rank_spread_count, 0 AS completed_ranking_date_count, 0 AS attempted_ranking_date_count,
            1 AS average_rank_spread, 1 AS median_rank_spread, 1 AS rank_spread_hit_rate, 0 AS quantity,
            1 AS market_value, DATE '2024-01-02' AS first_trade_date, DATE '2024-01-01' AS last_trade_date,
            2 AS distinct_symbols, 1 AS total_rows, 0 AS duplicate_business_key_count, NULL AS actual_age_days,
            'FAILED' AS latest_run_status, 0 AS completed_with_warnings_count, 0 AS failed_count, 1 AS total_refreshes,
            1 AS success_rate, NULL AS latest_successful_finished_at, 0 AS consecutive_failure_count,
            'FAILED' AS latest_refresh_status"""
    )
    audit_df = count_violations(dict.fromkeys(RESULT_RULES, invalid_df), RESULT_RULES)
    expected = sorted(
        (table, rule, 1) for table, rules in RESULT_RULES.items() for rule in rules
    )
    assert (
        collect_tuples(audit_df, "table_name", "rule_name", "violation_count")
        == expected
    )


def test_quarantine_records_count_and_sample_affected_rows(spark, data_dir):
    rows = run_sql(
        f"""WITH {HISTORY_CTES} SELECT source_file, line_number, symbol, trade_date, NOT {IS_CONSISTENT_BAR} AS ohlc_invariant,
            count(*) OVER (PARTITION BY symbol, trade_date) > 1 AS uniqueness FROM history""",
        data_dir,
    )
    is_within_tolerance = {
        "ohlc_invariant": sum(row["ohlc_invariant"] for row in rows) * 200 <= len(rows),
        "uniqueness": len({(row["symbol"], row["trade_date"]) for row in rows}) * 5
        >= len(rows) * 4,
    }
    actual = collect_records(validation.quarantine_records(spark, str(data_dir)))
    assert {record["check_name"] for record in actual} == set(is_within_tolerance)
    for record in actual:
        affected_keys = {
            (row["source_file"], row["line_number"])
            for row in rows
            if row[record["check_name"]]
        }
        sample_keys = {
            (sample["source_file"], sample["line_number"])
            for sample in map(json.loads, record["sample_rows"])
        }
        assert record["row_count"] == len(affected_keys)
        assert sample_keys <= affected_keys and len(sample_keys) == record[
            "sample_count"
        ] == min(5, len(affected_keys))
        expected = (
            ("WARN", "QUARANTINE")
            if is_within_tolerance[record["check_name"]]
            else ("FAIL", "BLOCK")
        )
        assert (record["dq_status"], record["dq_action"]) == expected


def test_sampled_checks_are_deterministic_and_approximate_full_results(spark, data_dir):
    full_results = {
        row["check_name"]: row
        for row in run_sql(validation_sql.QUALITY_REPORT_EXCHANGE, data_dir)
    }
    sampled_results = collect_tuples(
        validation.quality_sampled_checks(spark, str(data_dir))
    )
    assert (
        sampled_results
        == collect_tuples(validation.quality_sampled_checks(spark, str(data_dir)))
        and len(sampled_results) == 2
    )
    for name, _, sample_size, sample_ratio in sampled_results:
        total_rows = full_results[name]["row_count"]
        full_ratio = full_results[name]["valid_ratio"]
        assert abs(sample_size - total_rows / 10) <= 1.5 * math.sqrt(total_rows) + 1
        assert (
            abs(sample_ratio - full_ratio)
            <= 5 * math.sqrt(full_ratio * (1 - full_ratio) / sample_size)
            + 5 / sample_size
        )
