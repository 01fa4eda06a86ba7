"""Read externally produced Parquet datasets with explicit schemas."""

import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom import schemas
from barloom.schemas import DAILY_PRICES, INPUT_SCHEMAS, INT
from barloom.sources.folders import Folder


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input dataset from the file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input dataset as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file when it is given as a glob pattern.
    escaped_dir = re.sub(r"([\[\]{}*?])", r"\\\1", data_dir)
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset with its partition columns, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if Folder(spark, path).exists()
        else create_local_df(spark, [], schema)
    )


def register_price_folder(spark: SparkSession, path: str, view_name: str) -> DataFrame:
    """Register a directory of canonical prices as a temporary view and return it.

    Year partitions are exposed as ``trade_year`` for partition pruning.
    """
    is_partitioned = Folder(spark, f"{path}/trade_year=*").exists()
    prices_df = read_or_empty(spark, path, schemas.schema(DAILY_PRICES, trade_year=INT))
    (
        prices_df
        if is_partitioned
        else prices_df.withColumn("trade_year", year("trade_date"))
    ).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as an audit entry, without using a Python worker."""
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    df = spark.createDataFrame(arrow_table, schema)
    return df.coalesce(1) if len(arrow_table) > 1 else df


def create_values_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one string column of deduplicated values, such as symbols or job names."""
    return create_local_df(
        spark,
        [{column: value} for value in dict.fromkeys(values)],
        StructType().add(column, "string"),
    )
