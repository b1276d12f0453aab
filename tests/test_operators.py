"""Test generic operators against window functions and brute-force references, including on skewed keys."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gleanery.operators import batches, joins, ordering, reachability
from gleanery.session import changed_settings
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.frames import column, final_plan, frame
from tests.support.models import compute_bfs_depths

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for half the rows."""
    return spark.range(6_000, numPartitions=6).selectExpr(
        "id",
        "if(id % 2 = 0, 7, id % 101) as key",
        "hash(id) % 50 as time",
        "if(id % 3 = 0, null, hash(id, 1) % 99) as value",
    )


def test_global_row_number_matches_unpartitioned_window(skewed):
    order_by = [F.desc_nulls_last("value"), "id"]
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )
    assert_same_rows(
        ordering.add_global_row_number(skewed, order_by), collect_dicts(expected_df)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_over_preceding_rows(skewed, keys):
    order_by = ["time", "id"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {
            "total": F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
            "least": F.min("value").over(preceding_window),
            "previous": F.lag(F.struct(*order_by, "value")).over(
                Window.partitionBy(*keys).orderBy(*order_by)
            ),
        }
    )
    aggregates = {
        "total": ordering.total("value"),
        "least": ordering.least("value"),
        "previous": ordering.running_max(F.struct(*order_by, "value")),
    }
    assert sorted(
        ordering.add_running_aggregates(skewed, keys, order_by, **aggregates).collect()
    ) == sorted(expected_df.collect())


def test_running_aggregates_split_hot_key_across_partitions(skewed):
    result_df = ordering.add_running_aggregates(
        skewed, ["key"], ["time", "id"], total=ordering.total("value")
    )
    rows = collect_dicts(result_df.withColumn("task", F.spark_partition_id()))
    assert len({row["task"] for row in rows if row["key"] == 7}) > 1


def test_ordering_operators_handle_empty_input(skewed):
    empty_df = skewed.filter("id < 0")
    assert ordering.add_global_row_number(empty_df, ["id"]).count() == 0
    assert (
        ordering.add_running_aggregates(
            empty_df, ["key"], ["id"], total=ordering.total("value")
        ).count()
        == 0
    )


def test_top_n_per_key_limits_rows_before_shuffle(skewed):
    plan = final_plan(ordering.top_n_per_key(skewed, ["key"], ["id"], 100))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_skew_safe_join_lets_aqe_split_skewed_partition_between_aggregations(
    spark, skewed
):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    latest_df = skewed.groupBy("key").agg(F.max("id").alias("latest"))

    def sum_ages(joined_df):
        return joined_df.groupBy("key").agg(F.expr("sum(latest - id) as age"))

    with changed_settings(spark, skew_conf):
        baseline_df = sum_ages(skewed.join(latest_df, "key", "left"))
        skew_safe_df = sum_ages(joins.skew_safe_join(skewed, latest_df, ["key"]))
        assert "skew=true" not in final_plan(baseline_df)
        assert "skew=true" in final_plan(skew_safe_df)
        assert_same_rows(skew_safe_df, collect_dicts(baseline_df))


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_keys_are_broadcast_only_within_threshold(
    skewed, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    keys_df = skewed.filter("id < 10").select("id")
    joined_df = joins.skew_safe_join(
        skewed, joins.broadcast_if_small(keys_df), ["id"], "left_semi"
    )
    filtered_df = joins.KeyedBatch(keys_df, "id").narrow(skewed)
    assert (
        ("Broadcast" in final_plan(joined_df))
        == ("Broadcast" in final_plan(filtered_df))
        == is_broadcast
    )
    assert column(joined_df, "id") == column(filtered_df, "id")[:10] == list(range(10))


def test_wide_rows_are_not_broadcast_despite_low_row_count(skewed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    wide_df = skewed.filter("id < 10").select(
        "id", F.repeat(F.lit("x"), 5_000).alias("note")
    )
    assert "Broadcast" not in final_plan(
        joins.skew_safe_join(skewed, joins.broadcast_if_small(wide_df), ["id"])
    )


def simulate_failures_sequentially(keys_by_batch):
    inserted_keys, failed_batches = set(), []
    for batch_no, keys in enumerate(keys_by_batch):
        if len(set(keys)) < len(keys) or inserted_keys & set(keys):
            failed_batches.append(batch_no)
        else:
            inserted_keys.update(keys)
    return failed_batches


@pytest.mark.parametrize(
    ("keys_by_batch", "block_keys"),
    [
        ([Random(batch_no).choices(range(150), k=3) for batch_no in range(80)], 12),
        ([[batch_no, batch_no + 1] for batch_no in range(3_000)], 3_003),
        ([[0, batch_no + 1] for batch_no in range(30)], 3),
        ([[1], [2], [3]], 100),
    ],
    ids=["random", "chain", "hot key", "no rivals"],
)
def test_failed_batches_match_sequential_inserts(spark, keys_by_batch, block_keys):
    batch_keys_df = frame(
        spark,
        [
            {"batch_no": batch_no, "key": key}
            for batch_no, keys in enumerate(keys_by_batch)
            for key in keys
        ],
    )
    assert column(
        batches.find_failed_batches(batch_keys_df, 3, block_keys), "batch_no"
    ) == simulate_failures_sequentially(keys_by_batch)


def make_edges_df(spark, links):
    return frame(
        spark,
        [
            {"url": url, "target": target}
            for url, targets in links.items()
            for target in targets
        ],
    )


def test_link_depths_converge_quickly_on_long_cursor_pagination_chain(
    spark, monkeypatch
):
    chain = [f"/list/{cursor:x}" for cursor in Random(1).sample(range(10**9), 600)]
    links = {url: {"/", f"/city{index}/"} for index, url in enumerate(chain)}
    for prev_url, next_url in pairwise(chain):
        links[prev_url].add(next_url)
        links[next_url].add(prev_url)
    links |= {"/": {chain[0]}, "/unreached/": {"/"}}
    iterations = []
    original_fn = reachability._improvements
    monkeypatch.setattr(
        reachability,
        "_improvements",
        lambda *dfs: iterations.append(1) or original_fn(*dfs),
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)

    assert dict(
        reachability.compute_link_depths(make_edges_df(spark, links), "/").collect()
    ) == compute_bfs_depths(links, "/")
    assert len(iterations) < 16


def test_link_depths_match_bfs_on_random_graph(spark):
    rng = Random(2)
    links = {
        f"/{page}": {f"/{page + 1}", f"/{rng.choice([page, rng.randrange(90)])}"}
        for page in range(80)
    }
    assert dict(
        reachability.compute_link_depths(make_edges_df(spark, links), "/0").collect()
    ) == compute_bfs_depths(links, "/0")
