"""Tests that duplicate orders are detected exactly, without shuffling unique orders."""

import datetime

import pytest

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    get_shuffle_row_counts,
    run_sql_statement,
    write_tables,
)
from tripcadence.operators import keys
from tripcadence.plans.quality.extracts import repeated_orders

UNIQUE_ORDERS = [
    {"nk_ota_localizer_id": f"single {n}", "fk_contact": "c"} for n in range(500)
]
DUPLICATE_ORDERS = [
    {
        "nk_ota_localizer_id": order_id,
        "received_on": datetime.date(2025, 1, day),
        **fields,
    }
    for order_id in ("a", "A", "a ", "", None)
    for day, fields in enumerate(
        [
            {},
            {},
            {"fk_contact": ""},
            {"fk_contact": "x"},
            {"date_purchase": "x"},
            {"order_note": "x"},
        ],
        1,
    )
]


@pytest.fixture(params=["10m", "-1"])
def any_broadcast_limit(request, spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def test_unique_orders_are_filtered_before_full_rows_are_shuffled(
    spark, tmp_path, any_broadcast_limit
):
    duplicates_df = repeated_orders(
        spark, write_tables(tmp_path, raw_purchases=UNIQUE_ORDERS + DUPLICATE_ORDERS)
    )
    assert 0 < max(get_shuffle_row_counts(duplicates_df)) <= len(DUPLICATE_ORDERS)


@pytest.mark.parametrize(
    "purchases",
    [[], [{}, {}], UNIQUE_ORDERS, UNIQUE_ORDERS * 2, UNIQUE_ORDERS + DUPLICATE_ORDERS],
    ids=["empty", "null", "once", "twice", "odd"],
)
def test_null_empty_and_duplicate_values_are_compared_exactly(
    spark, tmp_path, any_broadcast_limit, purchases
):
    source = write_tables(tmp_path, raw_purchases=purchases)
    assert_same_rows(
        repeated_orders(spark, source), run_sql_statement(source, "repeated_orders")
    )


def test_hash_bucket_collisions_do_not_merge_orders(
    spark, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(keys, "HASH_BUCKETS", 1)
    source = write_tables(tmp_path, raw_purchases=UNIQUE_ORDERS + DUPLICATE_ORDERS)
    assert_same_rows(
        repeated_orders(spark, source), run_sql_statement(source, "repeated_orders")
    )


def test_fully_duplicated_extract_skips_prefilter_join(spark, tmp_path, as_if_huge):
    assert "Join" not in get_physical_plan(
        repeated_orders(spark, write_tables(tmp_path, raw_purchases=UNIQUE_ORDERS * 2))
    )
