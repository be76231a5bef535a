"""Tests for the guarantees of jobs that return sampled or approximate results."""

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_stored_table,
    read_table_rows,
    write_tables,
)
from tripcadence.plans.reports.retention import approx_active_customers
from tripcadence.plans.repurchase.sampling import sample_customers


def test_sample_has_exact_size_and_full_histories_and_ignores_order_and_duplicates(
    spark, sample, tmp_path, output
):
    rows = read_table_rows(sample, "travel_export")
    purchases_by_email = brute_force.group_rows(rows, lambda row: row["email_cliente"])
    purchases_by_email.pop(None)
    result = sample_customers(spark, sample, output).collect()
    sampled_emails = {row.email_cliente for row in result if row.sampled}
    expected_size = max(500, len(purchases_by_email) // 4)
    assert len(sampled_emails) == expected_size
    assert sorted(row[:4] for row in result) == sorted(
        (email, len(purchases), len(purchases_by_email), expected_size)
        for email, purchases in purchases_by_email.items()
    )
    assert_same_rows(
        read_stored_table(spark, output, "sampled_purchases"),
        [row for row in rows if row["email_cliente"] in sampled_emails],
    )

    deduplicated_source = write_tables(
        tmp_path,
        travel_export=[
            purchases[0] for purchases in reversed(purchases_by_email.values())
        ],
    )
    assert {
        row.email_cliente
        for row in sample_customers(spark, deduplicated_source)
        .filter("sampled")
        .collect()
    } == sampled_emails


@pytest.fixture
def busy(tmp_path):
    """Write an export with far more monthly customers than a sketch counts exactly, plus an empty month."""
    months = ("2023-01", "2023-02", "2023-12", "2024-01", "2024-03")
    rows = [
        {
            "row_seq": n,
            "email_cliente": str(n % 70_001),
            "estado_ida_origem": "SP",
            "data_compra": f"{months[n % 5]}-15",
        }
        for n in range(100_000)
    ]
    return write_tables(tmp_path, travel_export=rows)
