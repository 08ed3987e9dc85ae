"""Physical plan tests that catch performance problems not visible in timings on small tables."""

import re

import pytest
from pyspark.sql import functions as F

from provender.analyses.costing import moving_average_cost
from provender.analyses.dashboard import sales_cube
from provender.analyses.unsold import unsold_skus
from provender.plans.mart import Mart
from provender.queries import JOBS
from provender.sources.tables import Sources
from provender.toolkit import combine
from tests.support import assert_rows


@pytest.fixture
def explain(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def get_scanned_columns(plan):
    return {
        name
        for line in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", line)
    }


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "table", ["vendor_summary", "vendor_otif", "vendor_sales_monthly"]
)
def test_output_plans_avoid_single_partition_and_forced_broadcast(
    spark, typical_dir, explain, table
):
    plan = explain(getattr(Mart.in_folder(spark, typical_dir), table))
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python", plan)


def test_validation_plan_has_no_cross_join(spark, typical_dir, explain):
    plan = explain(Mart.in_folder(spark, typical_dir).validation_figures)
    assert not re.search("NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    "name", ["portfolio_margin", "freight_allocation", "sales_below_cost"]
)
def test_unused_string_columns_are_pruned(spark, typical_dir, explain, name):
    scanned = get_scanned_columns(explain(JOBS[name](spark, typical_dir)))
    assert scanned and not scanned & {"description", "vendor_name", "inventory_id"}


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("monthly_purchase_trend", "GreaterThan(purchase_price,0.0000)"),
        ("closing_stock_age", "LessThanOrEqual(receiving_date,2024-12-31)"),
        ("stockout_spells", "GreaterThanOrEqual(sales_date,2024-01-01)"),
    ],
)
def test_filters_are_pushed_down(spark, typical_dir, explain, name, pushed):
    plan = explain(JOBS[name](spark, typical_dir))
    assert any(pushed in line for line in re.findall(r"PushedFilters: .*", plan))


def test_top_skus_apply_limit_before_ranking(spark, typical_dir, explain):
    plan = explain(unsold_skus(Mart.in_folder(spark, typical_dir).unnamed_sku_profit))
    assert "TakeOrderedAndProject" in plan and "SinglePartition" not in plan
    assert not get_scanned_columns(plan) & {"description", "vendor_name"}


@pytest.mark.parametrize("name", ["unsold_skus", "loss_making_skus", "top_profit_skus"])
def test_sku_lists_do_not_read_sales_description(spark, typical_dir, monkeypatch, name):
    tables = Sources.in_folder(spark, typical_dir).available()
    raise_on_read = F.raise_error("description").cast("string")
    tables["store_sales"] = tables["store_sales"].withColumn(
        "description", raise_on_read
    )
    monkeypatch.setattr(
        Sources, "in_folder", lambda *_: Sources.from_frames(spark, **tables)
    )
    assert all(row.description for row in JOBS[name](spark, typical_dir).collect())


@pytest.mark.parametrize(
    ("name", "most"),
    [("validation_metrics", 3), ("integrity_checks", 4), ("vendor_summary", 2)],
)
def test_shared_aggregates_limit_source_scans(
    spark, untidy_dir, monkeypatch, name, most
):
    def with_row_counter(df, counter):
        count_row = F.udf(lambda _: counter.add(1) or True, "boolean", useArrow=False)
        return df.filter(count_row.asNondeterministic()("row_no"))

    tables = Sources.in_folder(spark, untidy_dir).available()
    counters = {table: spark.sparkContext.accumulator(0) for table in tables}
    instrumented = {
        table: with_row_counter(df, counters[table]) for table, df in tables.items()
    }
    monkeypatch.setattr(
        Sources, "in_folder", lambda *_: Sources.from_frames(spark, **instrumented)
    )
    JOBS[name](spark, untidy_dir).collect()
    scans = {table: counters[table].value / df.count() for table, df in tables.items()}
    assert min(scans.values()) >= 1 and max(scans.values()) <= most, scans


def test_moving_average_cost_scales_partitions_with_row_count(
    spark, table, explain, monkeypatch
):
    monkeypatch.setattr(combine, "ROWS_PER_TASK", 3)
    brands = range(2 * spark.sparkContext.defaultParallelism)
    sales = [(1, brand, "2024-01-02", 1) for brand in brands]
    costs = moving_average_cost(
        table("store_sales", "store brand sales_date sales_quantity", *sales, *sales),
        table(
            "purchases",
            "store brand receiving_date quantity purchase_price",
            *((1, brand, "2024-01-01", 5, 4) for brand in brands),
        ),
        table("begin_inventory", "store brand on_hand"),
    )
    assert (
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", explain(costs))
        == [str(len(brands))] * 2
    )
    assert "ENSURE_REQUIREMENTS" not in explain(costs)
    assert_rows(costs, [(1, brand, 3.0, 4.0, 8.0) for brand in brands])


def test_sales_cube_scales_brand_partitions_with_row_count(
    spark, table, explain, monkeypatch
):
    monkeypatch.setattr(combine, "ROWS_PER_TASK", 2)
    num_brands = 2 * spark.sparkContext.defaultParallelism
    sales = [(store, brand) for store in (1, None) for brand in range(num_brands)]
    cube = sales_cube(table("store_sales", "store brand", *sales, (2, None)))
    partition_counts = re.findall(
        r"hashpartitioning\(.*brand#\w+.*, (\d+)\)", explain(cube)
    )
    assert partition_counts == [str(num_brands)] * 2
    brand_counts = {1: num_brands, None: num_brands, 2: 0}
    assert_rows(
        cube.select("total_level", "store", "brand_count"),
        [(level, *entry) for level in (0, 1, 4, 5) for entry in brand_counts.items()]
        + [(level, None, num_brands) for level in (2, 3, 6, 7)],
    )
