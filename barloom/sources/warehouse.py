"""The warehouse directory where jobs store their tables, reports and streaming checkpoints."""

import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from barloom.errors import require
from barloom.operators.checkpoints import new_checkpoint_path
from barloom.operators.keys import union_all
from barloom.schemas import DAILY_PRICES
from barloom.sources.layouts import LAYOUTS
from barloom.sources.tables import CatalogTable, Table

PRICE_VIEW = "daily_prices"
_PRICE_TABLES = ("staged_prices", "uploaded_prices", "corrected_prices")


@dataclass(frozen=True)
class Warehouse:
    """Named tables under one root directory, which must be accessible to every executor.

    Tables are plain Parquet directories or, if ``database`` is set, session catalog tables that use ``provider``.
    """

    spark: SparkSession
    root: str
    database: str | None = None
    provider: str = "parquet"
    stand_ins: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require(bool(self.root.strip("/ ")), "a warehouse needs a folder of its own")
        require(
            self.database is not None or self.provider == "parquet",
            "another provider needs a database",
        )

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> "Warehouse":
        """Create an empty warehouse for temporary tables in the shared checkpoint directory."""
        return cls(
            spark,
            new_checkpoint_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex}" if in_catalog else None,
        )

    def reading(self, **stand_ins: DataFrame) -> "Warehouse":
        """Return a copy of this warehouse in which the given DataFrames override reads of the named tables."""
        return replace(self, stand_ins={**self.stand_ins, **stand_ins})

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def table(self, name: str, like: str | None = None) -> Table:
        """Return a standard table, or a custom table that uses the layout of the standard table ``like``."""
        require((like or name) in LAYOUTS, f"unknown table {like or name}")
        require(bool(re.fullmatch(r"[A-Za-z]\w*", name)), f"{name!r} is no table name")
        table_args = self.spark, self.path(name), LAYOUTS[like or name]
        return (
            CatalogTable(*table_args, f"{self.database}.{name}", self.provider)
            if self.database
            else Table(*table_args)
        )

    def read(self, name: str, like: str | None = None) -> DataFrame:
        """Return a table's current rows. Qualified names are resolved in the session catalog."""
        if name in self.stand_ins:
            return self.stand_ins[name]
        if "." in name:
            return self.spark.read.table(name)
        return self.prices() if name == PRICE_VIEW else self.table(name, like).read()

    def prices(self) -> DataFrame:
        """Union the canonical daily prices from all sources: staged exchange files, uploads and corrected versions."""
        return union_all(
            *[
                self.table(name).read().select(*DAILY_PRICES.names, "trade_year")
                for name in _PRICE_TABLES
            ]
        )

    def create_tables(self, names: Iterable[str] = LAYOUTS) -> None:
        """Create any tables that do not exist."""
        for name in names:
            self.table(name).create()

    def register_views(self, names: Iterable[str] = (*LAYOUTS, PRICE_VIEW)) -> None:
        """Register each table's current contents as a temp view. Tables never written to become empty, typed views."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)
