"""Result type and summary helper for fitted models."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import MapType

from barloom.schemas import DOUBLE, TEXT, schema
from barloom.sources.datasets import create_local_df

_MODEL_SCHEMA = schema(
    subject=TEXT, parameters=MapType(TEXT, DOUBLE), metrics=MapType(TEXT, DOUBLE)
)


@dataclass(frozen=True)
class FitResult:
    """Output of a model fit: scored ``rows``, and ``models`` with ``parameters`` and ``metrics`` per ``subject``."""

    name: str
    rows: DataFrame
    models: DataFrame


def build_market_model_summary(
    spark: SparkSession,
    parameters: Mapping[str, float | None],
    metrics: Mapping[str, float | None],
) -> DataFrame:
    """Build a single-row DataFrame with the parameters and metrics of a market-wide model."""
    return create_local_df(
        spark,
        [{"subject": "market", "parameters": parameters, "metrics": metrics}],
        _MODEL_SCHEMA,
    )
