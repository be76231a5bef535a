"""Tests that incremental jobs match the batch result regardless of arrival order, batching and restarts."""

import random
import shutil
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_arrow_table,
    assert_same_rows,
    run_sql_statement,
    read_stored_table,
    read_table_rows,
    write_as_csv,
)
from tripcadence.jobs import JOBS
from tripcadence.schemas import PURCHASE_FIELDS
from tripcadence.sources.tables import read_table


@contextmanager
def unreadable(paths):
    original_contents = {file: file.read_bytes() for file in paths}
    for file in original_contents:
        file.write_bytes(b"made unreadable for the test")
    yield list(original_contents)
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_streaming_load_accepts_csv_extracts(spark, sample, tmp_path):
    write_as_csv(
        tmp_path / "extract.csv",
        "raw_purchases",
        read_table_rows(sample, "raw_purchases"),
    )
    result_df = JOBS["stream_load_purchases"](
        spark, {"*": sample, "raw_purchases": str(tmp_path / "extract.csv")}
    )
    assert_same_rows(result_df, run_sql_statement(sample, "additions_by_day"))


def test_in_order_batch_reads_only_open_gaps(spark, tmp_path, output):
    def ingest_batch(months):
        purchase = {"email_cliente": "a", "hora_compra": "10:00:00"}
        rows = [
            {"row_seq": month, "data_compra": f"2024-{month:02d}-01", **purchase}
            for month in months
        ]
        pq.write_table(
            to_arrow_table("travel_export", rows), input_dir / f"{months[0]}.parquet"
        )
        return JOBS["stream_purchase_gaps"](
            spark, {"travel_export": str(input_dir)}, output
        )

    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    ingest_batch(range(1, 12))
    with unreadable(
        Path(output).glob("purchase_gaps/*/end_month=2024*/*.parquet")
    ) as closed_gap_files:
        assert len(closed_gap_files) == 10
        ingest_batch([12])
    next_seq_df = (
        read_stored_table(spark, output, "purchase_gaps")
        .orderBy("row_seq")
        .select("next_seq")
    )
    assert [row.next_seq for row in next_seq_df.collect()] == [*range(2, 13), None]
