"""Tests for the generic operators, compared with simple in-memory reference implementations."""

import hashlib
import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr, spark_partition_id
from pyspark.sql.types import StructType

from barloom.errors import InvalidDataError, SchemaError
from barloom.operators import checkpoints, columns, joins, keys, ordered
from barloom.operators.components import find_connected_components
from barloom.operators.digests import sha256_of_lines
from barloom.operators.ordered import OrderedGroups
from tests.builders import make_df
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_physical_plan,
    collect_records,
    settings,
    collect_tuples,
)


def test_cast_and_rename_handles_scalar_nested_and_missing_columns(spark):
    cases = {
        "int": ("7", 7),
        "bigint": ("seven", None),
        "boolean": ("true", True),
        "decimal(10,2)": ("1234.56", Decimal("1234.56")),
        "array<string>": ('["a","b"]', ["a", "b"]),
        "map<string,int>": ('{"x":1}', {"x": 1}),
        "struct<inner:string>": ('{"inner":"y"}', {"inner": "y"}),
    }
    df = make_df(
        spark,
        ", ".join(f"in{i} string" for i in range(len(cases))),
        [[text for text, _ in cases.values()]],
    )
    casts = {f"in{i}": (f"out{i}", dtype) for i, dtype in enumerate(cases)}
    typed_df = columns.cast_and_rename(df, {**casts, "absent": ("other", "int")})
    assert collect_records(typed_df) == [
        {f"out{i}": value for i, (_, value) in enumerate(cases.values())}
    ]
    recast_df = columns.cast_and_rename(
        typed_df, {name: (name, dtype) for name, dtype in casts.values()}
    )
    assert collect_records(recast_df) == collect_records(typed_df)


def test_schema_enforcement(spark):
    df = make_df(spark, "extra int, b int", [(1, 2)])
    expected_schema = StructType.fromDDL("a date, b int")
    with pytest.raises(
        SchemaError, match=r"missing columns \['a'\]; extra columns \['extra'\]"
    ):
        columns.enforce_schema(df, expected_schema)
    conformed_df = columns.enforce_schema(df, expected_schema, strict=False)
    assert conformed_df.dtypes == [("a", "date"), ("b", "int")] and collect_tuples(
        conformed_df
    ) == [(None, 2)]
    with pytest.raises(SchemaError, match="mistyped"):
        columns.enforce_schema(df, StructType.fromDDL("b string"), strict=False)


def test_deduplication_is_null_safe_and_preserves_whole_rows(spark):
    df = make_df(
        spark,
        "k string, n int, v string",
        [(None, 2, "late"), (None, 1, None), ("a", 3, "only")],
    )
    assert collect_tuples(keys.first_per_key(df, ["k"], ["n"])) == [
        (None, 1, None),
        ("a", 3, "only"),
    ]
    assert collect_tuples(keys.last_per_key(df, ["k"], ["n"]), "v") == [
        ("late",),
        ("only",),
    ]
    assert collect_tuples(
        joins.flag_duplicates(df, ["k"], "n", "again"), "n", "again"
    ) == [(1, False), (2, True), (3, False)]


def test_join_with_aggregate_splits_skewed_key_across_tasks(spark):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 2 = 0, -1, id % 999) AS k", "md5(string(id)) AS payload"
    )
    with settings(spark, {**LARGE_DATA_SETTINGS, **skew_conf}):
        joined_df = keys.join_by_key(df, keys.find_duplicate_keys(df, ["k"]), ["k"])
        assert len(joined_df.toArrow()) == 100_000 and "skew=true" in get_physical_plan(
            joined_df
        )


def test_find_one(spark):
    df = make_df(spark, "id string", [("once",), ("twice",), ("twice",)])
    assert keys.find_one(df, id="once").id == "once"
    assert keys.find_one(df, id="never") is None
    with pytest.raises(InvalidDataError):
        keys.find_one(df, id="twice")


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(-5, 5)
        ),
        max_size=80,
    )
)
def test_sliced_window_aggregates_match_reference_implementation(spark, entries):
    data = [
        (key, step, Decimal(amount) / 10**8)
        for step, (key, amount) in enumerate(entries)
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        groups = OrderedGroups.of(
            make_df(spark, "k string, step int, v decimal(20,8)", data),
            ["k"],
            [desc("step")],
        )
        totals = groups.with_totals(
            n=ordered.position(),
            size=ordered.group_size(),
            so_far=ordered.running_sum("v"),
            top=ordered.max_before("v"),
        )
        actual = collect_tuples(totals.rows, "step", "n", "size", "so_far", "top")
    expected = []
    for key, step, value in data:
        preceding = [v for k, s, v in data if k == key and s > step]
        size = sum(k == key for k, _, _ in data)
        expected.append(
            (
                step,
                len(preceding) + 1,
                size,
                sum(preceding) + value,
                max(preceding, default=None),
            )
        )
    assert actual == expected


@pytest.mark.parametrize("order", ["id", "constant"])
def test_only_skewed_groups_are_split_into_bounded_slices(spark, order):
    uniform_df = spark.range(30_000).selectExpr(
        "id", "id % 100 AS k", "int(id < 0) AS constant"
    )
    skewed_df = uniform_df.withColumn("k", expr("if(id % 3 = 0, -1, k)"))
    with settings(spark, {ordered.LARGE_GROUP_SETTING: "1000"}):
        assert not OrderedGroups.of(uniform_df, ["k"], [order]).sliced
        groups = OrderedGroups.of(skewed_df.select("k", order), ["k"], [order])
    assert (
        max(
            size
            for _, size in collect_tuples(
                groups.laid_out.filter("k = -1").groupBy("_slice").count()
            )
        )
        < 1000
    )
    numbered_df = groups.with_totals(n=ordered.position()).rows.filter("k = -1")
    assert collect_tuples(numbered_df, "n") == list(zip(range(1, 10_001)))


def test_global_ranking_is_contiguous_across_slices(spark):
    df = spark.range(5000).selectExpr("id", "id % 7 AS score")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        global_group = OrderedGroups.of(df, [], [desc("score"), "id"])
    assert global_group.laid_out.select("_slice").distinct().count() == 8
    expected_ids = sorted(range(5000), key=lambda row_id: (-(row_id % 7), row_id))
    assert collect_tuples(
        global_group.with_totals(n=ordered.position()).rows, "n", "id"
    ) == list(enumerate(expected_ids, 1))


def test_skew_aware_sort_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 9000, 1, 4).selectExpr("if(id % 3 = 0, 4000, id) AS k")
    with settings(
        spark,
        {
            **LARGE_DATA_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        actual = collect_records(
            ordered.skew_aware_sort(df, "k").withColumn("task", spark_partition_id())
        )
    assert [row["k"] for row in actual] == sorted(
        row["k"] for row in collect_records(df)
    )
    assert max(Counter(row["task"] for row in actual).values()) < 2000


def test_exact_median(spark, both_plans):
    rng = random.Random(0)
    values = {size: [rng.randrange(9) for _ in range(size)] for size in (1, 2, 7, 50)}
    df = make_df(
        spark,
        "k int, id int, v int",
        [(k, i, v) for k, group in values.items() for i, v in enumerate(group)],
    )
    medians_df = (
        ordered.rank_within_groups(df, ["k"], ["v", "id"])
        .groupBy("k")
        .agg(ordered.median_of_ranked("v").alias("median"))
    )
    assert dict(collect_tuples(medians_df)) == {
        k: statistics.median(group) for k, group in values.items()
    }


@pytest.mark.parametrize("batch_size", ["1", "7", "10000"])
def test_sha256_of_lines_is_independent_of_arrow_batch_size(
    spark, batch_size, both_plans
):
    rng = random.Random(0)
    data = [
        (
            rng.choice("aaaabcdefghijk"),
            rng.randrange(2),
            rng.choice(["", "x", "é", "y\n"]),
        )
        for _ in range(200)
    ]
    data += [("hot", 0, str(index % 700)) for index in range(2500)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        df = make_df(spark, "a string, b int, line string", data)
        actual = collect_tuples(sha256_of_lines(df, ["a", "b"], "line", ["line"], "h"))
    groups = [
        (key, [row[2] for row in rows])
        for key, rows in groupby(sorted(data), key=lambda row: row[:2])
    ]
    assert actual == [
        (*key, len(lines), hashlib.sha256("\n".join(lines).encode()).hexdigest())
        for key, lines in groups
    ]


def test_connected_components_resolve_long_chains_per_group(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [("x", *pair) for pair in zip(chain, chain[1:])] + [
        ("y", 1, 2),
        ("y", 5, 9),
        ("y", 7, 9),
        ("y", 3, 3),
    ]
    edges_df = make_df(
        spark,
        "g string, node int, root int",
        [(g, max(a, b), min(a, b)) for g, a, b in edges],
    )
    actual = collect_tuples(find_connected_components(edges_df, "g"))
    assert actual == [("x", node, 0) for node in range(1, 40)] + [
        ("y", 2, 1),
        ("y", 7, 5),
        ("y", 9, 5),
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [("100000", True), ("1000", False)])
def test_lookup_table_is_broadcast_only_within_size_limit(spark, limit, is_broadcast):
    with settings(
        spark, {**LARGE_DATA_SETTINGS, checkpoints.BROADCAST_LIMIT_SETTING: limit}
    ):
        lookup_df = checkpoints.prepare_lookup_table(
            spark.range(3).selectExpr("id", "repeat('x', 1000) AS wide")
        )
        assert (
            "BroadcastHashJoin"
            in get_physical_plan(spark.range(10).join(lookup_df, "id"))
        ) == is_broadcast


def test_checkpoint_paths_are_unique_and_under_session_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {checkpoints.CHECKPOINT_DIR_SETTING: str(tmp_path)}):
            paths = [checkpoints.new_checkpoint_path(spark, "job") for _ in range(2)]
    assert (
        all(path.startswith(f"{tmp_path}/job-") for path in paths)
        and max(Counter(paths).values()) == 1
    )
