"""Tests that the generic operators match their naive equivalents and avoid partition skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    read_stored_table,
)
from tripcadence.operators import concordance, encoding, keys, sampling
from tripcadence.operators.components import connected_components
from tripcadence.operators.history import with_history
from tripcadence.operators.skew import skew_aware_join


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and `moment` value, and 10% have a null key."""
    return spark.range(6000, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 <> 1 THEN CAST(id % 997 AS string) END AS key",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 9 <> 0 THEN pmod(hash(id), 50) END AS moment",
        "CASE WHEN id % 7 <> 0 THEN id % 13 END AS value",
    )


def largest_task_share(spark, df):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = Counter(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(("key", "column"), [(["key"], "value"), ([], "moment")])
def test_with_history_matches_plain_window_without_skew(
    spark, skewed, as_if_huge, key, column
):
    window = Window.partitionBy(*key).orderBy("moment", "id")
    preceding_sum = F.sum("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lag_lead_columns = {
        "before": F.lag(column).over(window),
        "after": F.lead(column).over(window),
    }
    expected = skewed.withColumns(
        {**lag_lead_columns, "sum": F.coalesce(preceding_sum, F.lit(0))}
    )
    actual = with_history(
        skewed,
        key,
        ["moment", "id"],
        previous={"before": column},
        following={"after": column},
        earlier_sums={"sum": F.col("value")},
    )
    assert_same_rows(actual, expected)
    assert largest_task_share(spark, expected) >= 0.5
    assert largest_task_share(spark, actual) < 0.3


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_huge, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("5", 3), (None, 4)], "key string, found int"
    )
    actual = skew_aware_join(skewed, lookup_df, ["key"], how, spread_by="id")
    assert "Broadcast" not in get_physical_plan(actual)
    assert_same_rows(actual, skewed.join(lookup_df, "key", how))


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, skewed, as_if_huge):
    lookup_df = skewed.groupBy("key").count()
    assert (
        largest_task_share(
            spark, skew_aware_join(skewed, lookup_df, ["key"], spread_by="id")
        )
        < 0.3
    )


def test_skew_aware_join_broadcasts_only_tables_known_to_be_small(spark, skewed):
    def get_join_plan(num_rows):
        return get_physical_plan(
            skew_aware_join(skewed, spark.range(num_rows), ["id"], spread_by="id")
        )

    assert "BroadcastHashJoin" in get_join_plan(100)
    assert "Broadcast" not in get_join_plan(10**9)


def test_skew_aware_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same types"):
        skew_aware_join(
            skewed, spark.range(3).selectExpr("CAST(id AS int)"), ["id"], spread_by="id"
        )


def test_number_duplicates_splits_large_group_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(keys, "COPIES_PER_RUN", 50)
    row_counts = {"many": 3001, "exactly one run": 50, "one": 1, None: 2}
    df = spark.createDataFrame(
        [(text,) for text in Counter(row_counts).elements()], "text string"
    )
    numbered_df = keys.number_duplicates(df, "copy")
    assert_same_rows(
        numbered_df,
        [
            {"text": text, "copy": n + 1}
            for text, count in row_counts.items()
            for n in range(count)
        ],
    )
    assert largest_task_share(spark, numbered_df) < 0.3


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_number_duplicates_skips_shuffle_for_unique_rows_and_handles_hash_collisions(
    spark, threshold
):
    # Spark's hash function skips nulls, so the first two rows collide.
    row_counts = {
        ("a", None): 1,
        (None, "a"): 1,
        (None, None): 2,
        ("b", "b"): 3,
        ("c", "d"): 1,
    }
    df = spark.createDataFrame(
        list(Counter(row_counts).elements()), "left string, right string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        numbered_df = keys.number_duplicates(df, "copy")
        assert ("LeftAnti" in get_physical_plan(numbered_df)) == (threshold != "-1")
        assert Counter(numbered_df.collect()) == {
            (*row, n + 1): 1 for row, count in row_counts.items() for n in range(count)
        }


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    nodes = [f"n{n}" for n in random.Random(1).sample(range(1500), 1500)]
    chain = nodes[:1000]
    star = nodes[1000:1400]
    ring = nodes[1400:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], node) for node in star),
        *zip(ring, ring[1:] + ring[:1], strict=True),
    ]
    labelled_nodes = connected_components(
        spark.createDataFrame(edges + edges[:50], "a string, b string"), chunk_edges=100
    ).collect()
    components = brute_force.group_rows(labelled_nodes, lambda row: row.component)
    assert sorted(
        sorted(row.node for row in rows) for rows in components.values()
    ) == sorted(map(sorted, (chain, star, ring)))


@pytest.mark.parametrize("points_per_task", [60, 10**6])
def test_concordance_with_tied_scores_and_durations(
    spark, monkeypatch, points_per_task
):
    monkeypatch.setattr(concordance, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(concordance, "FEWEST_POINTS", points_per_task)
    rng = random.Random(2)
    rows = [
        (rng.choice((0.0, rng.randrange(40) / 7)), rng.randrange(300), rng.randrange(2))
        for _ in range(900)
    ]
    num_pairs, c_index = brute_force.concordance(*zip(*rows, strict=True))
    outcome = concordance.outcome_code(F.col("duration"), F.col("event"))
    df = spark.createDataFrame(rows, "score double, duration long, event int")
    actual = concordance.concordance(df, F.col("score"), outcome).first()
    assert (actual.rows, actual.comparable_pairs, actual.concordance) == (
        900,
        num_pairs,
        pytest.approx(c_index, rel=1e-12),
    )


def test_auc_is_null_without_both_classes(spark):
    assert concordance.area_under_curve(
        spark.range(5), F.col("id"), F.lit(True)
    ).collect() == [(5, 5, None)]
    assert concordance.area_under_curve(
        spark.range(0), F.col("id"), F.lit(True)
    ).collect() == [(0, 0, None)]


@pytest.mark.parametrize(
    ("population", "fraction", "size"),
    [(150, 0.1, 150), (1500, 0.1, 500), (1500, 0.5, 750), (0, 1, 0)],
)
def test_sample_keys_returns_exact_sample_size(spark, population, fraction, size):
    emails_df = spark.range(population).selectExpr("CAST(id AS string) AS email")
    sample = sampling.sample_keys(emails_df, fraction, minimum=500)
    assert (sample.population, sample.size) == (population, size)
    assert emails_df.filter(sample.includes(F.col("email"))).count() == size


def test_histogram_sampling_matches_sort_based_sampling(spark, monkeypatch):
    emails_df = spark.range(30_000).selectExpr("CAST(id AS string)")
    sort_based_sample = sampling.sample_keys(emails_df, 0.37, minimum=1)
    monkeypatch.setattr(sampling, "_SORTABLE_KEYS", 2)
    assert (
        sampling.sample_keys(emails_df.repartition(5), 0.37, minimum=1)
        == sort_based_sample
    )
    assert (
        sampling.sample_keys(emails_df, 0.37, minimum=1, seed=43).last_drawn
        != sort_based_sample.last_drawn
    )


def test_large_vocabulary_is_persisted_and_encodes_new_data(spark, output):
    levels_df = spark.range(12_000).selectExpr(
        "id", "format_string('%05d', id) AS level"
    )
    encoding.Vocabulary.learn(levels_df, ["level"], output, "levels")
    vocabulary = encoding.Vocabulary.of(
        read_stored_table(spark, output, "levels"), ["level"]
    )
    new_df = spark.createDataFrame(
        list(enumerate(["00000", "00001", "11999", "new", None])),
        "id long, level string",
    )
    encoded = vocabulary.encode(new_df, spread_by="id").orderBy("id").collect()
    assert {len(row.flags) for row in encoded} == {11_999}
    assert [[i for i, flag in enumerate(row.flags) if flag] for row in encoded] == [
        [],
        [0],
        [11_998],
        [],
        [],
    ]
    assert [row.active_names for row in encoded] == [
        [],
        ["level_00001"],
        ["level_11999"],
        [],
        [],
    ]
