"""Jobs that maintain the append-only ledgers of recommendations and their outcomes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, year

from barloom.momentum import outcomes
from barloom.momentum.recommendations import generate_recommendations
from barloom.momentum.strategy import BASELINE_STRATEGY, MomentumStrategy
from barloom.operators.checkpoints import checkpoint, checkpoint_and_measure
from barloom.operators.columns import with_constants
from barloom.operators.findings import as_findings, raise_on_findings
from barloom.plans.run import Result, Run, record_findings, run_concurrently
from barloom.prices.closes import (
    MAIN_PRICES,
    MAX_PRICE_AGE_DAYS,
    PriceDataset,
    closes,
    find_duplicate_dates,
    filter_as_of,
)
from barloom.quality.invariants import LEDGER_RULES, OUTCOME_RULES, enforce_rules
from barloom.schemas import CURRENCY, RECOMMENDATIONS
from barloom.sources.warehouse import Warehouse


def import_recommendations(warehouse: Warehouse, recommendations_df: DataFrame) -> int:
    """Import external recommendations into the ledger unchanged and return the number of new records."""
    ledger = warehouse.table("recommendations")
    return ledger.append_unrecorded(
        recommendations_df.withColumn("as_of_year", year("as_of_date"))
    )["rows"]


def record_recommendations(
    warehouse: Warehouse,
    run: Run,
    requests_df: DataFrame,
    prices_df: DataFrame,
    as_of: date,
    dataset: PriceDataset = MAIN_PRICES,
    max_age_days: int = MAX_PRICE_AGE_DAYS,
    strategy: MomentumStrategy = BASELINE_STRATEGY,
    strict: bool = False,
) -> Result:
    """Record a recommendation for each requested ``account_id`` and ``symbol`` and return the new records.

    Record IDs include the run ID, so a rerun writes only the missing records. Existing IDs and requests with
    insufficient or stale history are reported as findings; in strict mode they fail the run before any write.
    """
    ledger = warehouse.table("recommendations")
    bars_df = dataset.bars(prices_df, until=as_of)
    unique_requests_df = with_constants(
        requests_df.select("account_id", "symbol").distinct(), as_of_date=as_of
    )
    recommendations_df = with_constants(
        generate_recommendations(
            unique_requests_df,
            closes(bars_df),
            max_age_days,
            strategy,
            days=with_constants(bars_df, as_of_date=as_of),
        ),
        exchange=dataset.exchange,
        currency=CURRENCY,
        strategy_name=strategy.name,
        strategy_version=strategy.version,
        created_at=run.started_at,
        run_id=run.run_id,
        input_dataset_version=dataset.version,
        as_of_year=as_of.year,
    )
    id_cols = (
        "strategy_name",
        "strategy_version",
        "account_id",
        "exchange",
        "symbol",
        "as_of_date",
        "run_id",
    )
    existing_df = ledger.read().selectExpr(
        "recommendation_id", "'ALREADY_RECORDED' AS stored"
    )
    recommendations_df = checkpoint(
        recommendations_df.withColumn("recommendation_id", concat_ws(":", *id_cols))
        .join(existing_df, "recommendation_id", "left")
        .withColumn("status", coalesce("stored", "status"))
    )
    findings_df = as_findings(
        recommendations_df.filter("status != 'OK'"),
        "NOT_RECORDED",
        col("recommendation_id"),
        col("status"),
    )
    if strict:
        raise_on_findings(findings_df)
    new_df = recommendations_df.filter("status = 'OK'").withColumn(
        "rationale", strategy.rationale(col("momentum_return"))
    )
    write_metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: ledger.append(enforce_rules(new_df, LEDGER_RULES["recommendations"])),
        lambda: record_findings(warehouse, run, "record_recommendations", findings_df),
    )
    return Result(
        new_df.select(*RECOMMENDATIONS.names),
        findings_df,
        {"recorded": write_metrics["rows"]},
    )


def evaluate_recommendations(
    warehouse: Warehouse,
    run: Run,
    recommendations_df: DataFrame,
    prices_df: DataFrame,
    as_of: date,
    strict: bool = False,
) -> Result:
    """Evaluate recommendations as of a date and append the completed outcomes not yet in the ledger.

    Duplicate price dates are reported as findings; in strict mode they fail the run before any write.
    """
    evaluated_df = outcomes.evaluate_recommendations(
        recommendations_df, prices_df, as_of
    )
    return record_outcomes(
        warehouse,
        run,
        "recommendation_evaluations",
        evaluated_df.withColumn("evaluation_year", year("future_price_date")),
        find_duplicate_dates_for_signals(recommendations_df, prices_df, as_of),
        strict,
    )


def read_recorded_outcomes(
    warehouse: Warehouse, recommendations_df: DataFrame
) -> DataFrame:
    """Return recorded outcomes joined to their recommendations. Invalid records raise an error."""
    outcomes_df = warehouse.read("recommendation_evaluations")
    return enforce_rules(
        outcomes_df.join(recommendations_df, "recommendation_id"), OUTCOME_RULES
    )


def find_duplicate_dates_for_signals(
    signals_df: DataFrame, prices_df: DataFrame, as_of: date
) -> DataFrame:
    """Return a finding for each duplicate date up to ``as_of`` in the price series used by the signals."""
    series_df = signals_df.selectExpr(
        "exchange", "input_dataset_version AS dataset_version", "symbol"
    ).distinct()
    return find_duplicate_dates(filter_as_of(prices_df, as_of), series_df)


def record_outcomes(
    warehouse: Warehouse,
    run: Run,
    ledger_name: str,
    evaluated_df: DataFrame,
    findings_df: DataFrame,
    strict: bool,
) -> Result:
    """Append the COMPLETED outcomes that are not in the ledger yet. PENDING ones are only counted and returned."""
    if strict:
        raise_on_findings(findings_df)
    ledger = warehouse.table(ledger_name)

    def append_outcomes() -> Result:
        checkpointed = checkpoint_and_measure(
            enforce_rules(evaluated_df, OUTCOME_RULES).select(
                *ledger.layout.schema.names
            ),
            completed=expr("count_if(status = 'COMPLETED')"),
            pending=expr("count_if(status = 'PENDING')"),
        )
        write_metrics = ledger.append_unrecorded(outcomes.completed(checkpointed.rows))
        return Result(
            checkpointed.rows.drop("evaluation_year"),
            findings_df,
            {**checkpointed.measures, "recorded": write_metrics["rows"]},
        )

    return run_concurrently(
        warehouse.spark,
        append_outcomes,
        lambda: record_findings(warehouse, run, ledger_name, findings_df),
    )[0]
