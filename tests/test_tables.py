"""Tests for path-based and catalog warehouse tables: overwrites, upserts, append-only writes and views."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, year

from barloom.errors import AlreadyRecordedError, ConfigError, SchemaError
from barloom.prices.closes import PriceDataset, get_stored_closes
from barloom.schemas import INT, TEXT, schema
from barloom.sources.datasets import register_price_folder
from barloom.sources.tables import CatalogTable, TableLayout, Table
from tests.builders import make_bar, make_df, prices
from tests.support import counting_work, get_physical_plan, collect_tuples

COLUMNS = schema(id=TEXT, value=TEXT, year=INT)


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, "id string, value string, year int", records)


@pytest.fixture(params=["folder", "catalog"])
def make_table(request, spark, tmp_path):
    def create_table(**options) -> Table:
        table_args = (
            spark,
            str(tmp_path / "my table"),
            TableLayout(COLUMNS, ["year"], **options),
        )
        return (
            Table(*table_args)
            if request.param == "folder"
            else CatalogTable(*table_args, f"db_{uuid.uuid4().hex}.t")
        )

    return create_table


def read_raw_rows(table: Table) -> list[tuple]:
    """Read rows directly from the table's Parquet directory, bypassing the Table API."""
    return collect_tuples(table.spark.read.parquet(table.path))


def simulate_failed_write(table: Table) -> None:
    failing_df = table.spark.range(0, 8, 1, 8).selectExpr(
        "string(id)", "if(id = 7, raise_error('lost'), '') AS value", "1 AS year"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)


def test_unwritten_table_is_empty_with_declared_schema(make_table):
    assert make_table().read().schema == COLUMNS and make_table().read().isEmpty()


def test_replace_is_atomic(make_table, rows):
    table = make_table()
    table.replace(rows(("a", "old", 2023)))
    write_metrics = table.replace(
        rows(("b", "new", 2024), ("c", "undated", None)), top=F.max("year")
    )
    assert write_metrics == {"rows": 2, "top": 2024}
    simulate_failed_write(table)
    table.replace(rows())
    assert (
        collect_tuples(table.read())
        == read_raw_rows(table)
        == [("b", "new", 2024), ("c", "undated", None)]
    )
    table.replace(rows(("d", "last", 2024)))
    assert (
        collect_tuples(make_table().read())
        == read_raw_rows(table)
        == [("d", "last", 2024)]
    )


def test_replace_does_not_scan_overwritten_rows(spark, make_table, rows):
    table = make_table()
    table.replace(rows(("a", "old", 2023), ("b", "old", None)))
    with counting_work(spark) as metrics:
        table.replace(rows(("a", "new", 2023), ("a", "new", 2023), (None, None, None)))
    assert metrics["read"] == 0 and collect_tuples(table.read()) == [
        (None, None, None),
        ("a", "new", 2023),
        ("a", "new", 2023),
    ]
    table.replace(rows(("c", "undated", None)))
    assert collect_tuples(table.read()) == [("c", "undated", None)]


def test_replace_drops_stale_partitions_by_composite_partition_key(
    spark, tmp_path, rows
):
    table = Table(
        spark, str(tmp_path / "pairs"), TableLayout(COLUMNS, ["value", "year"])
    )
    table.replace(rows(("a", "x", 2024), ("b", "", 2024)))
    table.replace(rows(("c", "x", 2023), ("d", "", 2024)))
    assert collect_tuples(table.read()) == [("c", "x", 2023), ("d", None, 2024)]


def test_column_type_mismatch_raises_schema_error(make_table, rows):
    with pytest.raises(SchemaError, match="value"):
        make_table().append(rows().withColumn("value", lit(1)))


def test_upsert_replaces_all_rows_for_key_across_partitions(make_table, rows):
    table = make_table(upsert_keys=[["id"]])
    table.upsert(
        rows(("a", "1", 2023), ("a", "2", 2024), (None, "3", 2023), ("b", "4", 2023))
    )
    for _ in range(2):
        table.upsert(rows(("a", "5", 2025), (None, "6", 2023)))
    expected = [(None, "6", 2023), ("a", "5", 2025), ("b", "4", 2023)]
    assert collect_tuples(table.read()) == read_raw_rows(table) == expected
    assert "Join" not in get_physical_plan(table.read())
    with pytest.raises(ConfigError):
        table.append(rows())


@pytest.mark.parametrize("ids", [("a", "b"), ("c", "c")])
def test_append_once_rejects_entire_batch_with_existing_or_duplicate_ids(
    make_table, rows, ids
):
    table = make_table(record_id=["id"])
    table.append_once(rows(("a", "first", 2024)))
    with pytest.raises(AlreadyRecordedError):
        table.append_once(rows(*[(record_id, "again", 2024) for record_id in ids]))
    assert collect_tuples(table.read()) == [("a", "first", 2024)]


def test_upsert_skips_unaffected_partitions_and_can_delete_keys(make_table, rows):
    table = make_table(upsert_keys=[["id"]])
    table.upsert(rows(("a", "1", 2023), ("b", "2", 2024), ("c", "3", 2025)))
    unaffected_files = set(Path(table.path).glob("year=2023/*"))
    table.upsert(rows(("b", "4", 2024)), replacing=rows(("b", "", 0), ("c", "", 0)))
    assert read_raw_rows(table) == [("a", "1", 2023), ("b", "4", 2024)]
    assert set(Path(table.path).glob("year=2023/*")) == unaffected_files


def test_concurrent_appends_with_same_id_store_one_record(make_table, rows):
    table = make_table(record_id=["id"])
    with ThreadPoolExecutor(2) as pool:
        futures = [
            pool.submit(table.append_once, rows(("a", "x", 2024))) for _ in range(2)
        ]
    assert sorted(
        isinstance(future.exception(), AlreadyRecordedError) for future in futures
    ) == [False, True]
    assert read_raw_rows(table) == [("a", "x", 2024)]


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_table_name_validation_prevents_path_traversal(warehouse, name):
    with pytest.raises(ConfigError):
        warehouse.table(name, like="bronze_history")


def test_register_views_includes_empty_tables(spark, warehouse):
    warehouse.register_views()
    assert spark.sql(
        "SELECT trade_year FROM daily_prices JOIN recommendations USING (symbol)"
    ).isEmpty()


def test_reads_qualified_table_name_from_catalog(spark, warehouse):
    spark.range(3).createOrReplaceGlobalTempView("elsewhere")
    assert warehouse.read("global_temp.elsewhere").count() == 3


def test_price_folder_view_supports_partition_pruning_by_year(spark, tmp_path):
    prices_dir = str(tmp_path / "prices")
    assert (
        dict(register_price_folder(spark, prices_dir, "bars").dtypes)["trade_year"]
        == "int"
    )
    assert spark.table("bars").isEmpty()
    prices_df = prices(spark, make_bar("A", date(2025, 1, 1), 3), B=[1], A=[2])
    prices_df.withColumn("trade_year", year("trade_date")).write.partitionBy(
        "trade_year"
    ).parquet(prices_dir)
    view_df = register_price_folder(spark, prices_dir, "bars")
    ordered_keys = [
        (row.symbol, row.trade_year) for row in get_stored_closes(view_df).collect()
    ]
    assert ordered_keys == [("A", 2024), ("A", 2025), ("B", 2024)]
    plan = get_physical_plan(PriceDataset().bars(view_df, until=date(2024, 6, 1)))
    assert "<= 2024" in plan.partition("PartitionFilters:")[2].splitlines()[0]
