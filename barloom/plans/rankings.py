"""Jobs that maintain the write-once ledgers of rankings and their outcomes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, format_string, lit

from barloom.ingest import universes
from barloom.momentum import outcomes, snapshots
from barloom.momentum.ranking import get_eligible_signals, rank_universes
from barloom.momentum.snapshots import RUN_ID_COLUMN
from barloom.momentum.strategy import BASELINE_STRATEGY, MomentumStrategy
from barloom.operators.checkpoints import checkpoint
from barloom.operators.columns import with_constants
from barloom.operators.findings import as_findings, raise_on_findings
from barloom.operators.keys import join_by_key, union_all
from barloom.operators.ordered import rank_within_groups
from barloom.plans.advice import record_outcomes, find_duplicate_dates_for_signals
from barloom.plans.reports import resolve_allowlists
from barloom.plans.run import Result, Run, Source, record_findings, run_concurrently
from barloom.prices.closes import MAIN_PRICES, MAX_PRICE_AGE_DAYS, PriceDataset, closes
from barloom.quality.invariants import LEDGER_RULES, OUTCOME_RULES, enforce_rules
from barloom.sources.warehouse import Warehouse


def record_rankings(
    warehouse: Warehouse,
    run: Run,
    allowlists: Source | None,
    prices: DataFrame,
    as_of: date,
    dataset: PriceDataset = MAIN_PRICES,
    max_age_days: int = MAX_PRICE_AGE_DAYS,
    strategy: MomentumStrategy = BASELINE_STRATEGY,
) -> Result:
    """Rank each universe, store it as one run row plus its candidates, and return the candidates joined to their run.

    Without allowlists, the whole market is treated as one universe named after the run. If any ranking id already
    exists, no rankings are written. Run rows are written last and together, so each snapshot is committed atomically.
    """
    bars = dataset.bars(prices, until=as_of)
    raw_allowlists = resolve_allowlists(allowlists, bars, run.run_id)
    members = checkpoint(universes.members(raw_allowlists))
    signals = get_eligible_signals(closes(bars), as_of, max_age_days, strategy)
    ranking_run_id = concat(
        lit(f"{strategy.name}:{strategy.version}:{dataset.exchange}:{as_of}:"),
        "universe_file",
    )
    ranking = checkpoint(
        rank_universes(signals, members).withColumn(RUN_ID_COLUMN, ranking_run_id)
    )
    hashes = universes.compute_universe_hashes(
        ranking, RUN_ID_COLUMN
    ).withColumnRenamed("line_count", "eligible_candidate_count")
    hashes = checkpoint(hashes)

    def with_run_metadata(df: DataFrame) -> DataFrame:
        return with_constants(
            df,
            exchange=dataset.exchange,
            input_dataset_version=dataset.version,
            as_of_date=as_of,
            as_of_year=as_of.year,
            strategy_name=strategy.name,
            strategy_version=strategy.version,
            max_price_age_days=lit(max_age_days).cast("long"),
            created_at=run.started_at,
        )

    findings = union_all(
        universes.find_skipped_universes(raw_allowlists),
        _empty_ranking_findings(members, ranking),
    )
    run_concurrently(
        warehouse.spark,
        lambda: store_snapshots(
            warehouse, with_run_metadata(hashes), with_run_metadata(ranking)
        ),
        lambda: record_findings(warehouse, run, "record_rankings", findings),
    )
    return Result(
        join_by_key(
            ranking.drop("universe_file", "ranked_count"), hashes, [RUN_ID_COLUMN]
        ),
        findings,
    )


def _empty_ranking_findings(members: DataFrame, ranking: DataFrame) -> DataFrame:
    unranked_universes = (
        members.select("universe_file")
        .distinct()
        .subtract(ranking.select("universe_file").distinct())
    )
    return as_findings(
        unranked_universes,
        "EMPTY_RANKING",
        col("universe_file"),
        lit("no symbol is eligible"),
    )


def store_snapshots(
    warehouse: Warehouse, runs: DataFrame, candidates: DataFrame
) -> None:
    """Append snapshots to the run and candidate ledgers. Raises if any snapshot already exists or is malformed."""
    run_ledger = warehouse.table("ranking_runs")
    run_ledger.refuse_recorded(runs)
    invalid_snapshots = snapshots.check_structure(runs, candidates).filter(
        "defect IS NOT NULL"
    )
    raise_on_findings(
        as_findings(
            invalid_snapshots, "BROKEN_SNAPSHOT", col(RUN_ID_COLUMN), col("defect")
        )
    )
    warehouse.table("ranking_candidates").upsert(
        enforce_rules(candidates, LEDGER_RULES["ranking_candidates"])
    )
    run_ledger.append(enforce_rules(runs, LEDGER_RULES["ranking_runs"]))


def evaluate_rankings(
    warehouse: Warehouse,
    run: Run,
    runs: DataFrame,
    candidates: DataFrame,
    prices: DataFrame,
    as_of: date,
    strict: bool = False,
) -> Result:
    """Evaluate the candidates of each complete ranking and record completed outcomes not yet in the ledger.

    Candidate count mismatches and duplicate price dates are reported as findings; in strict mode they fail the run.
    """
    eligible_runs = runs.filter(col("as_of_date") <= as_of)
    mismatched_runs = snapshots.with_candidate_counts(eligible_runs, candidates).filter(
        "NOT is_whole"
    )
    detail = format_string(
        "has %d of %d candidates", "candidate_count", "eligible_candidate_count"
    )
    findings = union_all(
        as_findings(mismatched_runs, "COUNT_MISMATCH", col(RUN_ID_COLUMN), detail),
        find_duplicate_dates_for_signals(candidates, prices, as_of),
    )
    evaluations = with_constants(
        outcomes.evaluate_rankings(runs, candidates, prices, as_of),
        evaluation_year=as_of.year,
    )
    return record_outcomes(
        warehouse, run, "ranking_evaluations", evaluations, findings, strict
    )


def recorded_outcomes(
    warehouse: Warehouse, ranking_run_id: str | None = None
) -> DataFrame:
    """Read the completed outcomes of one ranking or all rankings, ordered by rank and numbered by ``list_position``.

    An unknown id returns no rows. An invalid record raises an error.
    """
    completed_outcomes = warehouse.read("ranking_evaluations").filter(
        "status = 'COMPLETED'"
    )
    if ranking_run_id is not None:
        completed_outcomes = completed_outcomes.filter(
            col(RUN_ID_COLUMN) == ranking_run_id
        )
    ranked_outcomes = rank_within_groups(
        enforce_rules(completed_outcomes, OUTCOME_RULES), [RUN_ID_COLUMN], ["rank_no"]
    ).withColumnRenamed("position", "list_position")
    return ranked_outcomes.drop("group_size", "evaluation_year").orderBy(
        RUN_ID_COLUMN, "rank_no"
    )
