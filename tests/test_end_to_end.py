"""End-to-end tests for the daily run, the raw extract pipeline and the CLI."""

import json
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.brute_force import most_likely_routes, mean_probabilities
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    read_published_csv,
    to_records,
    run_sql_statement,
    stopped_at,
    read_stored_table,
    read_table_rows,
    write_tables,
)
from tripcadence import cli, schemas
from tripcadence.jobs import JOBS
from tripcadence.plans.daily import daily_scoring_run, raw_extract_to_predictions

PREDICTION_TABLES = ("customer_repurchase", "route_repurchase", "event_interest")


def expected_sheet(folder, scratch_dir):
    tiers = {
        row["id_cliente"]: row["id_categoria"]
        for row in to_records(run_sql_statement(folder, "refreshed_tiers"))
    }
    tables = {name: read_table_rows(folder, name) for name in schemas.STAR}
    tables["dim_cliente"] = [
        {**row, "id_categoria": tiers[row["id_cliente"]]}
        for row in tables["dim_cliente"]
    ]
    export_rows = [
        {
            "row_seq": row["id_compra"],
            **{
                name: None if value is None else str(value)
                for name, value in row.items()
            },
        }
        for row in to_records(
            run_sql_statement(write_tables(scratch_dir, **tables), "flattened_star")
        )
    ]
    customer_rows = brute_force.build_customer_rows(brute_force.purchases(export_rows))
    route_rows = brute_force.build_route_rows(
        brute_force.purchases(export_rows, midnight=True)
    )
    brute_force.fit_cox(customer_rows)
    brute_force.fit_cox(route_rows, penalty=0.3)
    scores = {
        row["email_cliente"]: row["prob_30dias"]
        for row in mean_probabilities(customer_rows)
    }
    routes = {row["email_cliente"]: row for row in most_likely_routes(route_rows)}
    event_counts_by_state = Counter(
        event["estado"] for event in read_table_rows(folder, "event_calendar")
    )

    score_rows = []
    for email, rows in brute_force.group_rows(
        export_rows, lambda row: row["email_cliente"]
    ).items():
        states = {
            row[column] for row in rows for column in brute_force.STATE_COLUMNS
        } - {None}
        event_count = sum(event_counts_by_state[state] for state in states)
        route = routes.get(email, {})
        score_rows.append(
            {
                "email_cliente": email,
                "purchases": len(rows),
                "states": len(states),
                "events": event_count,
                "probabilidade_evento": 1 / len(states) if event_count else None,
                "prob_30dias": scores.get(email),
                "origem": route.get("origem"),
                "destino": route.get("destino"),
                "route_prob_30dias": route.get("prob_30dias"),
            }
        )
    return [row for row in score_rows if row["email_cliente"] is not None]


def test_daily_run_rescores_only_when_inputs_change(spark, sample, tmp_path):
    folder = str(
        shutil.copytree(sample, tmp_path / "tables", copy_function=shutil.copyfile)
    )
    Path(folder).chmod(0o755)

    def run_and_count_purchases():
        return sum(
            row.purchases for row in daily_scoring_run(spark, folder, folder).collect()
        )

    initial_count = run_and_count_purchases()
    assert (
        run_and_count_purchases() == initial_count
        and len(list(Path(folder).glob("score_sheet/commit=*"))) == 1
    )
    JOBS["append_purchase_extract"](spark, folder, folder)
    assert run_and_count_purchases() > initial_count


def test_shared_warehouse_stays_consistent_across_batches_and_failures(
    spark, sample, tmp_path, output
):
    null_update = {
        "row_seq": 10**9,
        "id_cliente": read_table_rows(sample, "fato_compra")[0]["id_cliente"],
    }
    input_rows = {
        name: read_table_rows(sample, name)
        for name in ("raw_purchases", "customer_updates")
    }
    input_rows["customer_updates"].insert(
        0, dict.fromkeys(schemas.CUSTOMERS.names) | null_update
    )
    source_paths = {"*": sample, **{name: str(tmp_path / name) for name in input_rows}}

    def write_batch_and_run(batch_index):
        for name, rows in input_rows.items():
            Path(source_paths[name]).mkdir(exist_ok=True)
            pq.write_table(
                to_arrow_table(name, rows[batch_index::2]),
                Path(source_paths[name], f"{batch_index}.parquet"),
            )
        return JOBS["shared_warehouse_run"](spark, source_paths, output)

    with stopped_at("purchase_counts"):
        write_batch_and_run(0)
    rows = {row["id_cliente"]: row for row in to_records(write_batch_and_run(1))}

    initial_customers = {
        row["id_cliente"]: row for row in read_table_rows(sample, "dim_cliente")
    }
    updates = sorted(input_rows["customer_updates"], key=lambda row: row["row_seq"])
    latest_updates = {
        row["id_cliente"]: row
        for row in updates
        if row["id_categoria"] in (None, 1, 2, 3)
    }
    streamed_counts = Counter(
        row["id_cliente"]
        for row in to_records(run_sql_statement(sample, "loaded_facts"))
    )
    purchase_counts = streamed_counts + Counter(
        row["id_cliente"] for row in read_table_rows(sample, "fato_compra")
    )
    assert rows.keys() == purchase_counts.keys() & {
        *initial_customers,
        *streamed_counts,
        *latest_updates,
    } - {None}
    scores_by_email = {
        row["email_cliente"]: row
        for row in to_records(read_stored_table(spark, output, "score_sheet"))
    }
    for customer_id, row in rows.items():
        assert (row["purchases"], row["streamed_purchases"]) == (
            purchase_counts[customer_id],
            streamed_counts[customer_id],
        )
        assert row["id_categoria"] == 1 + (purchase_counts[customer_id] > 10) + (
            purchase_counts[customer_id] > 100
        )
        customers_by_source = {
            "dim_cliente": initial_customers,
            "raw_purchases": streamed_counts,
            "customer_updates": latest_updates,
        }
        assert row["first_source"] == next(
            name
            for name, customer_ids in customers_by_source.items()
            if customer_id in customer_ids
        )
        has_attributes = any(
            initial_customers.get(customer_id, {}).get(name) is not None
            for name in schemas.CUSTOMERS.names[1:-1]
        )
        if customer_id in latest_updates or has_attributes:
            expected_source = (
                ("update", latest_updates[customer_id])
                if customer_id in latest_updates
                else ("given", initial_customers[customer_id])
            )
            assert (row["attributes_from"], row["email_cliente"]) == (
                expected_source[0],
                expected_source[1]["email_cliente"],
            )
        else:
            assert (
                row["attributes_from"] == "invented"
                and row["email_cliente"] in scores_by_email
            )
        assert row["prob_30dias"] == scores_by_email.get(row["email_cliente"], {}).get(
            "prob_30dias"
        )
    assert any(
        row["prob_30dias"]
        for row in rows.values()
        if row["first_source"] == "raw_purchases"
    )
    assert (
        read_stored_table(spark, output, "fato_compra")
        .select("id_compra")
        .distinct()
        .count()
        == purchase_counts.total()
    )


def test_raw_extract_produces_warehouse_and_three_prediction_files(
    spark, sample, tmp_path, output
):
    with stopped_at("flat_purchases"):
        raw_extract_to_predictions(spark, sample, output)
    scores_df = raw_extract_to_predictions(spark, sample, output)

    assert_same_rows(
        read_stored_table(spark, output, "fato_compra").drop("id_compra"),
        run_sql_statement(sample, "loaded_facts"),
    )
    tables = {
        name: to_records(read_stored_table(spark, output, name))
        for name in schemas.STAR
    }
    snapshot_dir = write_tables(
        tmp_path / "copy",
        event_calendar=read_table_rows(sample, "event_calendar"),
        **tables,
    )
    assert_same_rows(scores_df, expected_sheet(snapshot_dir, tmp_path / "refreshed"))
    assert all(read_published_csv(output, name) for name in PREDICTION_TABLES)


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_a_command_and_is_documented(job):
    assert f"| `{job}` |" in Path(__file__).parents[1].joinpath("README.md").read_text(
        "utf-8"
    )
    assert (
        cli.build_parser().parse_args([job, "--input", "in", "--output", "out"]).job
        == job
    )
