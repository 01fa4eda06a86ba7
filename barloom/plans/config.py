"""Configuration for the bronze and silver jobs. Any setting can be overridden in a TOML file."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from datetime import date
from pathlib import Path
from typing import Any

from barloom.errors import ConfigError, require
from barloom.ingest import exchange, history
from barloom.operators.columns import Casts
from barloom.quality import suites

# The first trading session sourced from exchange files instead of vendor history.
SOURCE_CUTOVER = date(2023, 10, 30)


@dataclass(frozen=True, kw_only=True)
class JobConfig:
    """Settings for a job that builds ``output_table``. If ``enforce_checks`` is false, ``checks`` are report-only."""

    job_name: str
    output_table: str
    job_version: str = "v1"
    checks: Sequence[Mapping[str, Any]] = ()
    enforce_checks: bool = True


@dataclass(frozen=True, kw_only=True)
class BronzeConfig(JobConfig):
    """Bronze job settings. With ``strict_headers``, header drift fails the load; otherwise missing columns are null."""

    casts: Casts
    static_columns: Mapping[str, str]
    strict_headers: bool = False
    min_files: int = 1
    min_rows: int = 1


@dataclass(frozen=True, kw_only=True)
class SilverConfig(JobConfig):
    """Settings for a silver job, which filters a bronze table by the ``cutover`` date."""

    input_table: str
    cutover: date = SOURCE_CUTOVER


@dataclass(frozen=True, kw_only=True)
class MergeConfig(JobConfig):
    """Settings for the job that unions the two silver tables."""

    history_table: str = "silver_history"
    exchange_table: str = "silver_exchange"


@dataclass(frozen=True)
class LakehouseConfig:
    """Settings for all five jobs."""

    bronze_history: BronzeConfig = BronzeConfig(
        job_name="bronze_history",
        output_table="bronze_history",
        casts=history.CASTS,
        static_columns={"exchange": "MAIN", "data_src": "history"},
    )
    bronze_exchange: BronzeConfig = BronzeConfig(
        job_name="bronze_exchange",
        output_table="bronze_exchange",
        casts=exchange.CASTS,
        static_columns={"exchange": "MAIN", "data_src": "daily"},
    )
    silver_history: SilverConfig = SilverConfig(
        job_name="silver_history",
        input_table="bronze_history",
        output_table="silver_history",
        checks=suites.HISTORY_CHECKS,
    )
    silver_exchange: SilverConfig = SilverConfig(
        job_name="silver_exchange",
        input_table="bronze_exchange",
        output_table="silver_exchange",
        checks=suites.EXCHANGE_CHECKS,
    )
    equity_merge: MergeConfig = MergeConfig(
        job_name="equity_merge", output_table="silver_equity"
    )

    @classmethod
    def from_toml(cls, path: str) -> "LakehouseConfig":
        """Load a TOML file in which each section overrides the defaults for one job."""
        try:
            sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"{path}: {error}") from error
        _reject_unknown_settings(cls, sections)
        for name, settings in sections.items():
            _reject_unknown_settings(getattr(cls, name), settings)
        return cls(
            **{
                name: replace(getattr(cls, name), **settings)
                for name, settings in sections.items()
            }
        )


DEFAULTS = LakehouseConfig()


def _reject_unknown_settings(config: Any, settings: Mapping[str, Any]) -> None:
    unknown_keys = settings.keys() - {field.name for field in fields(config)}
    require(not unknown_keys, f"unknown settings {sorted(unknown_keys)}")
