"""Invariants for stored records and computed results, defined as SQL predicates that must be true for every row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, concat, lit

from barloom.functions.rules import first_match
from barloom.momentum.strategy import BASELINE_STRATEGY
from barloom.operators.keys import union_all

Rules = Mapping[str, str]

_SIGNAL_RULES = {
    "price_date_order": "price_date <= as_of_date",
    "score_range": "score BETWEEN 0 AND 1",
    "positive_price": "reference_price > 0",
    "known_action": "action IN ('BUY', 'HOLD', 'SELL')",
}
_RUN_RULES = {
    "time_order": "finished_at IS NULL OR finished_at >= started_at",
    "error_text": "if(status = 'FAILED', error_message != '', error_message IS NULL)",
}

LEDGER_RULES: dict[str, Rules] = {
    "recommendations": _SIGNAL_RULES,
    "ranking_runs": {
        "hash_format": "length(universe_hash) = 64 AND NOT universe_hash RLIKE '[^0-9a-f]'"
    },
    "ranking_candidates": _SIGNAL_RULES,
    "run_events": {
        **_RUN_RULES,
        "finish_state": "(finished_at IS NULL) = (status = 'RUNNING')",
    },
    "refresh_results": {
        **_RUN_RULES,
        "file_counts": "try_add(files_processed, files_failed) <= files_discovered",
    },
}

OUTCOME_RULES: Rules = {
    "outcome_fields": "(status = 'COMPLETED') = (future_price_date IS NOT NULL AND future_close_price IS NOT NULL)",
    "enough_observations": f"(status = 'COMPLETED') = (future_observations_found >= {BASELINE_STRATEGY.horizon})",
    # A completed outcome may have a null return only if the value overflows the column type.
    "has_return": "(status = 'COMPLETED') = (forward_return IS NOT NULL)"
    " OR future_close_price >= 1e12 * reference_price",
    "future_date_order": "future_price_date IS NULL OR future_price_date <= evaluation_as_of_date",
    "positive_future_price": "future_close_price IS NULL OR future_close_price > 0",
}

_HIT_RATE_RULES = {
    "hit_rate_range": "directional_hit_rate IS NULL OR directional_hit_rate BETWEEN 0 AND 1",
    "hit_rate_needs_direction": "(directional_hit_rate IS NOT NULL) = (action IN ('BUY', 'SELL'))",
}

RESULT_RULES: dict[str, Rules] = {
    "ranking": {**_SIGNAL_RULES, "rank_from_one": "rank_no >= 1"},
    "outcomes": {
        **OUTCOME_RULES,
        "future_after_signal": "future_price_date IS NULL OR future_price_date > price_date",
    },
    "backtest": {
        **{
            name: rule
            for name, rule in _SIGNAL_RULES.items()
            if name != "price_date_order"
        },
        "future_after_signal": "future_price_date > as_of_date",
        "positive_future_price": "future_close_price > 0",
    },
    "action_summary": {
        **_HIT_RATE_RULES,
        "counts": "coalesce(directional_correct_count, 0) <= completed_count",
    },
    "bucket_summary": {
        "rank_order": "rank_start <= rank_end",
        "positive_rate_range": "positive_return_rate BETWEEN 0 AND 1",
    },
    "ranking_backtest": {
        "spread": "abs(top_average_forward_return - bottom_average_forward_return - rank_spread)"
        " <= 1e-9 * (1 + abs(top_average_forward_return))"
    },
    "ranking_backtest_summary": {
        "date_counts": "positive_rank_spread_count <= completed_ranking_date_count"
        " AND completed_ranking_date_count <= attempted_ranking_date_count",
        "spreads_need_dates": "if(completed_ranking_date_count > 0,"
        " average_rank_spread + median_rank_spread IS NOT NULL,"
        " coalesce(average_rank_spread, median_rank_spread) IS NULL)",
        "hit_rate_fits_counts": "rank_spread_hit_rate"
        " <=> try_divide(positive_rank_spread_count, completed_ranking_date_count)",
    },
    "valuation": {
        "positive_quantity": "quantity > 0",
        "value_needs_price": "if(status = 'VALUED', market_value > 0, market_value IS NULL)",
    },
    "coverage": {
        "date_order": "first_trade_date <= last_trade_date",
        "counts": "distinct_symbols <= total_rows AND 2 * duplicate_business_key_count <= total_rows",
    },
    "freshness": {
        "status_fits_age": "(status = 'MISSING') = (actual_age_days IS NULL)"
    },
    "run_quality": {
        "failure_is_critical": "latest_run_status != 'FAILED' OR status = 'CRITICAL'"
    },
    "refresh_reliability": {
        "counts": "completed_count + completed_with_warnings_count + failed_count <= total_refreshes",
        "success_has_time": "(success_rate > 0) = (latest_successful_finished_at IS NOT NULL)",
    },
    "refresh_health": {
        "streak_fits_status": "(consecutive_failure_count > 0) = (latest_refresh_status = 'FAILED')"
    },
}


def _violation_condition(rule: str) -> str:
    return f"({rule}) IS NOT TRUE"


def count_violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Rules] = LEDGER_RULES
) -> DataFrame:
    """Return ``row_count`` and ``violation_count`` per table and rule, scanning each table once."""

    def audit_table(name: str, df: DataFrame) -> DataFrame:
        count_exprs = [
            f"count_if({_violation_condition(rule)}) AS {rule_name}"
            for rule_name, rule in rules[name].items()
        ]
        counts = df.selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count", *count_exprs
        )
        return counts.unpivot(
            ["table_name", "row_count"],
            list(rules[name]),
            "rule_name",
            "violation_count",
        )

    audits = union_all(*[audit_table(name, df) for name, df in tables.items()])
    return audits.select("table_name", "rule_name", "row_count", "violation_count")


def enforce_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a lazy assertion that fails on any row violating a rule. This validates a write without an extra pass."""
    violated_rule = first_match(
        {name: _violation_condition(rule) for name, rule in rules.items()}
    )
    return df.filter(
        assert_true(
            violated_rule.isNull(), concat(lit("a record breaks "), violated_rule)
        ).isNull()
    )
