"""Tests for the large-lookup and hot-key code paths, forced by very low thresholds."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from tablevet.operators import key_search, lookup
from tablevet.operators.clusters import duplicate_clusters
from tablevet.operators.lookup import repartition_with_salt, join_lookup
from tablevet.operators.quantiles import exact_quantiles
from tablevet.operators.sketches import (
    approx_hot_keys,
    approx_key_density,
    approx_quantiles,
)
from tablevet.plans.suggest import suggest_configs
from tests.support import assert_rows, executed_plan, rows_moved, task_memory


@pytest.fixture
def many_tasks(setting):
    """Disable automatic broadcast joins and AQE partition coalescing for small test tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows are exact duplicates with a null key."""
    return spark.range(0, 2000, 1, 32).selectExpr(
        "IF(id % 2 = 0, NULL, id div 3) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(skewed, many_tasks, how):
    duplicate_keys_df = skewed.groupBy("key").count().where("count > 1")
    broadcast_df = join_lookup(skewed, duplicate_keys_df, ["key"], "count", how)
    salted_df = join_lookup(
        skewed, duplicate_keys_df, ["key"], "count", how, 0, rows_per_lane=30
    )
    assert "SortMergeJoin" in executed_plan(
        salted_df
    ) and "SortMergeJoin" not in executed_plan(broadcast_df)
    assert_rows(salted_df, broadcast_df.collect())


def test_salted_join_distributes_hot_key_across_tasks(skewed, many_tasks):
    joined_df = join_lookup(
        skewed, skewed.groupBy("key").count(), ["key"], "count", "left", 0, 30
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    rows_per_task = Counter(row.task for row in rows if row.key is None)
    assert rows_per_task.total() == 1000 and max(rows_per_task.values()) < 400


def test_salt_bucket_size_grows_so_all_hot_keys_are_salted(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(lookup, "_MOST_LANES", 40)
    df = spark.range(0, 4000, 1, 32).selectExpr(
        "IF(id % 2 = 0, id % 4, id % 800) AS key"
    )
    joined_df = join_lookup(
        df, df.groupBy("key").count(), ["key"], "count", "left", 0, 1
    )
    tasks_per_key = Counter(
        key for key, _ in set(joined_df.select("key", spark_partition_id()).collect())
    )
    assert min(tasks_per_key.pop(0), tasks_per_key.pop(2)) > 3 and set(
        tasks_per_key.values()
    ) == {1}


def test_repartition_with_salt_splits_only_hot_key(skewed, many_tasks):
    rows = (
        repartition_with_salt(skewed, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    tasks_per_key = Counter(key for key, _ in set(rows))
    assert len(rows) == 2000
    assert tasks_per_key.pop(None) > 3 and set(tasks_per_key.values()) == {1}


def test_quantiles_are_exact_across_partitions(frame, many_tasks):
    rng = random.Random(1)
    groups = {
        "spread": [rng.random() for _ in range(999)],
        "lumpy": [0.0] * 400 + [float(n) for n in range(40)],
        None: [7.0],
    }
    quantiles = {f"p{percent}": Fraction(percent, 100) for percent in (0, 5, 95, 100)}
    df = frame("name string, value double", [(g, v) for g in groups for v in groups[g]])
    expected = [
        (
            name,
            *[
                sorted(xs)[max(math.ceil(q * len(xs)), 1) - 1]
                for q in quantiles.values()
            ],
            len(xs),
        )
        for name, xs in groups.items()
    ]
    assert_rows(exact_quantiles(df, ["name"], quantiles), expected)


@pytest.mark.parametrize("hub_degree", [1_000_000, 20, 1])
def test_duplicate_clusters_finds_chain_and_star_components(frame, hub_degree):
    chain_rows = [(i, f"e{i // 2}", f"p{(i + 1) // 2}") for i in range(64)]
    star_rows = [(100 + i, None, "shared") for i in range(50)]
    unmatched_rows = [(200, "", ""), (201, "", None), (202, "shared", "e1")]
    df = frame(
        "id int, email string, phone string", chain_rows + star_rows + unmatched_rows
    )
    expected = [(i, 0, 64) for i, *_ in chain_rows] + [
        (i, 100, 50) for i, *_ in star_rows
    ]
    assert_rows(duplicate_clusters(df, "id", ["email", "phone"], hub_degree), expected)


@pytest.mark.parametrize("guess", [[], [frozenset([i]) for i in range(4)]])
def test_key_search_is_exact_despite_wrong_sketch_predictions(
    spark, monkeypatch, guess
):
    df = spark.range(20).selectExpr(
        "id % 4 AS a", "id % 5 AS b", "least(id, 18) AS c", "0 AS d"
    )
    monkeypatch.setattr(key_search, "_predict", lambda *_: guess)
    assert_rows(
        key_search.candidate_keys(df, df.columns),
        [(["a", "b"], 20, 20), (["c"], 19, 20)],
    )


def test_key_search_matches_brute_force(frame, many_tasks):
    rng = random.Random(2)
    edge_values = [None, 0.0, -0.0, math.nan, -math.nan]
    cardinalities = [2, 3, 5, 9, 40, 90]
    rows = [
        tuple(
            rng.choice(edge_values) if rng.random() < 0.3 else float(rng.randrange(n))
            for n in cardinalities
        )
        for _ in range(300)
    ]
    normalised_rows = [[value and repr(value) for value in row] for row in rows]
    distinct_counts = {
        col_indices: len(
            {tuple(row[i] for i in col_indices) for row in normalised_rows}
        )
        for size in range(1, 7)
        for col_indices in combinations(range(6), size)
    }
    keys = [
        col_indices
        for col_indices in distinct_counts
        if distinct_counts[col_indices] >= 0.9 * 300
    ]
    minimal_keys = [
        key for key in keys if not any(set(other) < set(key) for other in keys)
    ]
    df = frame(", ".join(f"c{i} double" for i in range(6)), rows)
    expected = [
        ([f"c{i}" for i in key], distinct_counts[key], 300) for key in minimal_keys
    ]
    assert len(expected) > 3
    assert_rows(key_search.candidate_keys(df, df.columns, 0.9), expected)


def test_key_search_finds_wide_composite_key_without_enumerating_all_subsets(spark):
    bit_exprs = [f"shiftright(id, {i}) % 2 AS bit{i}" for i in range(11)]
    df = spark.range(0, 2048, 1, 1).selectExpr(
        *bit_exprs, *[f"0 AS same{i}" for i in range(13)]
    )
    with rows_moved(spark) as io_metrics:
        assert_rows(
            key_search.candidate_keys(df, df.columns), [(df.columns[:11], 2048, 2048)]
        )
    assert io_metrics.read < 40 * 2048


@pytest.mark.parametrize(
    "partitions", ["8", "200"], ids=["no value is hot", "all values are hot"]
)
def test_key_search_bounds_peak_task_memory(spark, setting, monkeypatch, partitions):
    setting("spark.sql.shuffle.partitions", partitions)
    monkeypatch.setattr(key_search, "_VALUES_PER_TASK", 50_000)
    # The modulus is prime, so any two of these columns uniquely identify a row.
    modulus, num_rows = 499, 499**2
    col_exprs = [
        f"(id + {i} * (id div {modulus})) % {modulus} AS c{i}" for i in range(4)
    ]
    df = spark.range(0, num_rows, 1, 1).selectExpr(*col_exprs)
    expected = [
        (list(pair), num_rows, num_rows) for pair in combinations(df.columns, 2)
    ]
    with task_memory(spark) as peak_bytes:
        assert_rows(key_search.candidate_keys(df, df.columns), expected)
    assert max(peak_bytes) < 50 * 2**20


def test_suggested_config_is_unaffected_by_long_value_or_many_partitions(spark, frame):
    def make_orders_df(first_code_length, num_shops):
        code_expr = f"IF(id = 0, repeat('x', {first_code_length}), concat('o', id)) AS order_code"
        dirty_rate_expr = "IF(id % 4 = 0, concat('n/a ', id % 160), '19') AS tax_rate"
        return spark.range(2000).selectExpr(
            code_expr, dirty_rate_expr, f"concat('s', id % {num_shops}) AS shop"
        )

    tables = {
        "plain": make_orders_df(1, 100),
        "long": make_orders_df(5000, 100),
        "many": make_orders_df(1, 300),
    }
    suggestions_df = suggest_configs(tables, frame("table_name string", []))
    assert_rows(
        suggestions_df.select("key_columns", "partition_column"),
        [(["order_code"], "shop")] * 3,
    )


def test_suggest_configs_finds_key_despite_many_exact_duplicates(spark, frame):
    base_df = spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS n")
    orders_df = base_df.selectExpr(
        "n div 4 AS order_no", "n % 4 AS line_no", "n * 7 AS cents"
    )
    [suggestion] = suggest_configs(
        {"orders": orders_df}, frame("table_name string", [])
    ).collect()
    assert (suggestion.configured, suggestion.key_columns) == (
        False,
        ["order_no", "line_no"],
    )


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    num_rows = 600_000
    df = spark.range(0, num_rows, 1, 6).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 60 = 1 THEN -1 WHEN id % 210 = 2 THEN -2"
        " ELSE id END AS key",
    )
    hot_key_counts = {
        row.value_text: row.count_estimate
        for row in approx_hot_keys(df, ["key"]).collect()
    }
    assert hot_key_counts == pytest.approx(
        {None: num_rows / 3, "-1": num_rows / 60}, abs=num_rows * 0.002
    )
    for row in approx_key_density(df, ["id"]).collect():
        assert row.distinct_estimate == pytest.approx(num_rows, rel=0.05)
    for row in approx_quantiles(df, ["id"]).collect():
        assert row.estimate == pytest.approx(
            num_rows * row.percentile / 100, abs=num_rows * 0.001
        )
