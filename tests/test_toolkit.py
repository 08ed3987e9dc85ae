"""Tests that the skew-safe operators match their single-task equivalents."""

import statistics
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from provender.toolkit import combine, ordered
from provender.toolkit.components import connected_components
from tests.support import assert_rows, settings

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    rng = Random(1)
    keys = [0] * 200 + [None] * 100 + [rng.randrange(40) for _ in range(200)]
    rows = [
        (key, position, rng.choice([None, -3, 1, 8]))
        for position, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key int, place int, amount int")


@pytest.mark.parametrize("within", [[], ["key"]])
def test_running_totals_match_window_sum(skewed, within):
    window = Window.partitionBy(*within).orderBy(F.desc("place"))
    expected = skewed.withColumn(
        "so_far", F.coalesce(F.sum("amount").over(window), F.lit(0))
    )
    actual = ordered.running_totals(
        skewed, [F.desc("place")], {"so_far": "amount"}, within
    )
    assert_rows(actual, expected.collect())


@pytest.mark.parametrize("size", [0, 1, 3, 4, 30, 31])
def test_with_ntile_matches_builtin_ntile(spark, size):
    df = spark.range(size)
    expected = df.withColumn("tile", F.ntile(4).over(Window.orderBy("id")))
    assert_rows(ordered.with_ntile(df, ["id"], 4, "tile"), expected.collect())


@pytest.mark.parametrize(
    "values", [[5], [1, 2], [1, 1, 1, 9], [3, 1, 2, 2, 8, 9], list(range(200))]
)
def test_exact_quantiles(spark, values):
    df = spark.createDataFrame(
        [(float(value),) for value in values] + [(None,)], "x double"
    )
    actual = spark.range(1).select(
        ordered.exact_median(df, "x"), ordered.exact_percentile(df, "x", 99)
    )
    p99 = min(
        x for x in values if 100 * sum(y <= x for y in values) >= 99 * len(values)
    )
    assert tuple(actual.first()) == (statistics.median(values), p99)


def test_top_n_gives_ties_equal_rank_and_limits_to_n_rows(spark):
    df = spark.createDataFrame(
        [("d", 5), ("a", 9), ("c", 5), ("b", 5)], "name string, score int"
    )
    top_df = ordered.top_n_with_rank(df, 3, F.desc("score"), ["name"], "rank")
    assert list(map(tuple, top_df.collect())) == [("a", 9, 1), ("b", 5, 2), ("c", 5, 2)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("exceeded", [None, "BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_broadcast_or_salted_join_matches_plain_join(
    spark, skewed, monkeypatch, capsys, how, exceeded
):
    if exceeded:
        monkeypatch.setattr(combine, exceeded, 19)
    df = skewed.select(*skewed.drop("key").columns, "key")
    lookup_df = spark.range(20).selectExpr("int(id) AS key", "id * 10 AS label")
    joined_df = combine.broadcast_or_salted_join(df, lookup_df, ["key"], ["place"], how)
    assert joined_df.columns == df.columns + ["label"] * (how in ("inner", "left"))
    assert_rows(
        joined_df, df.join(lookup_df, "key", how).select(joined_df.columns).collect()
    )
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == bool(exceeded)


def test_salted_left_join_keeps_rows_failing_extra_condition(spark, skewed):
    lookup_df = spark.range(20).selectExpr("int(id) AS key", "100 AS since")
    condition = F.col("place") >= F.col("since")
    expected = skewed.join(lookup_df, "key", "left").withColumn(
        "since", F.when(condition, 100)
    )
    assert_rows(
        combine.salted_join(skewed, lookup_df, ["key"], ["place"], where=condition),
        expected.collect(),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    joined_df = combine.salted_join(
        skewed, spark.range(1).toDF("key"), ["key"], ["place"], "inner"
    )
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < joined_df.count() / 2


def test_aqe_splits_partitions_still_skewed_after_salting(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    key_counts = df.groupBy("key").count()
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, low_threshold_conf):
        joined_df = combine.salted_join(
            df, key_counts, ["key"], ["id"], "inner", salts=2
        )
        partition_stats = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("id"), F.max("count")
        )
        assert max(row[1] for row in partition_stats.collect()) < 15_000


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        combine.salted_join(skewed, skewed, ["key"], ["place"], "full")


def test_cross_join_single_rows_preserves_nulls_and_booleans(spark):
    single_row_df = spark.range(1)
    joined_df = combine.cross_join_single_rows(
        single_row_df.selectExpr("false AS a", "int(null) AS b"),
        single_row_df.selectExpr("2 AS c"),
    )
    assert joined_df.first().asDict() == {"a": False, "b": None, "c": 2}


def test_connected_components_match_naive_union_find(spark):
    rng = Random(5)
    chain = rng.sample(range(-50, 250), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1_999, leaf) for leaf in range(1_000, 1_100)),
        *((rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)),
        (9_000, 9_000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert_rows(actual, expected)
