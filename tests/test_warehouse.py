"""Tests for the stored output of the warehouse jobs, including interrupted runs and reruns."""

import datetime
import re
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    read_gzipped_csv,
    read_published_csv,
    to_records,
    read_job_report,
    settings,
    get_shuffle_inputs,
    run_sql_statement,
    read_stored_table,
    read_table_rows,
    write_as_csv,
    write_tables,
    written_plans,
)
from tripcadence import schemas
from tripcadence.plans.quality.integrity import (
    column_width_audit,
    foreign_key_violations,
    primary_key_audit,
)
from tripcadence.plans.warehouse import enrichment, loading
from tripcadence.plans.warehouse.export import build_travel_export, write_export
from tripcadence.plans.warehouse.star import Warehouse, create_warehouse
from tripcadence.plans.warehouse.tiers import refresh_customer_tiers
from tripcadence.plans.warehouse.updates import update_customers_by_key
from tripcadence.sources.tables import read_table

LOAD_INPUTS = ("raw_purchases", "estados", "municipios")


def assert_roughly_uniform(values, num_categories):
    counts = Counter(values)
    expected = counts.total() / num_categories
    assert len(counts) == num_categories
    assert all(abs(count - expected) < 5 * expected**0.5 for count in counts.values())


def test_load_from_csv_reports_row_counts(spark, sample, tmp_path, output):
    for name in LOAD_INPUTS:
        write_as_csv(tmp_path / f"{name}.csv", name, read_table_rows(sample, name))
    assert_same_rows(
        loading.load_warehouse(spark, str(tmp_path), output).drop("id_compra"),
        run_sql_statement(sample, "loaded_facts"),
    )
    assert foreign_key_violations(spark, output).count() == 0
    report = read_job_report(output, "load")
    assert report["rows_inserted"] == {
        name: read_stored_table(spark, output, name).count()
        for name in report["rows_inserted"]
    }
    assert report["rows_enriched"] == {
        name: report["rows_inserted"][name] for name in schemas.FACT_DIMENSIONS
    }


@pytest.mark.parametrize("buyers", [[], ["once", "once", "twice", "unknown", "", None]])
def test_export_keeps_facts_with_null_unmatched_and_duplicate_keys(
    spark, tmp_path, output, as_if_huge, buyers
):
    source = write_tables(
        tmp_path,
        fato_compra=[
            {"id_compra": key, "id_cliente": key, "id_localidade_ida_origem": key}
            for key in buyers
        ],
        dim_cliente=[
            {"id_cliente": key, "genero": key, "id_categoria": 1}
            for key in ("once", "twice", "twice", None)
        ],
        dim_localidade=[{"id_localidade": key, "cidade": ""} for key in ("", None)],
        dim_categoria_cliente=[{"id_categoria": 1, "nome_categoria": "Novo"}],
    )
    export_rows = to_records(build_travel_export(spark, source, output))
    assert_same_rows(export_rows, run_sql_statement(source, "flattened_star"))
    assert len(read_published_csv(output, "travel_export")) == len(export_rows)


def test_synthetic_customers_are_valid_and_deterministic_per_id(
    spark, tmp_path, output
):
    source = write_tables(
        tmp_path,
        dim_cliente=[{"id_cliente": str(n), "telefone": "0"} for n in range(12_000)],
    )
    rows = enrichment.enrich_customers(spark, source, output).collect()
    assert read_job_report(output, "enrich_dim_cliente") == {"rows_enriched": 12_000}

    def years_since(date):
        return 2025 - date.year - ((date.month, date.day) > (7, 1))

    email_matches = [
        re.fullmatch(
            re.sub("[^a-z]", "", row.nome_cliente.lower()) + r"([1-9]\d?)@(.+)",
            row.email_cliente,
        )
        for row in rows
    ]
    assert all(
        len(row.nome_cliente.split()) >= 2 and row.telefone is None for row in rows
    )
    assert {years_since(row.data_nascimento) for row in rows} == set(range(18, 81))
    assert {years_since(row.data_cadastro) for row in rows} == set(range(12))
    assert_roughly_uniform((years_since(row.data_nascimento) for row in rows), 63)
    assert_roughly_uniform((match[1] for match in email_matches), 99)
    assert_roughly_uniform(
        (
            (row.genero, row.id_categoria, match[2])
            for row, match in zip(rows, email_matches, strict=True)
        ),
        45,
    )

    subset_df = spark.createDataFrame([("7",), ("3",)], "id_cliente string")
    assert set(enrichment.invent_customers(subset_df).collect()) < set(rows)
    assert set(
        enrichment.invent_customers(
            subset_df, seed=1, today=datetime.date(2024, 2, 29)
        ).collect()
    ).isdisjoint(rows)


def test_locations_default_to_unknown_without_municipalities(spark, tmp_path):
    source = write_tables(
        tmp_path,
        dim_localidade=[{"id_localidade": "p", "cidade": "old"}],
        estados=[],
        municipios=[],
    )
    (row,) = enrichment.enrich_locations(spark, source).collect()
    assert row.nome_localidade and row[2:] == (None, "Desconhecida", "Desconhecida")


def test_carrier_name_parts_are_sampled_independently(spark, tmp_path):
    source = write_tables(
        tmp_path, dim_viacao=[{"id_viacao": str(n)} for n in range(12_000)]
    )
    names = [
        row.nome_viacao for row in enrichment.enrich_carriers(spark, source).collect()
    ]
    assert_roughly_uniform(names, 100)
    assert "Atlas Amazônia" in names


def test_synthetic_emails_are_unique_per_customer(spark):
    customers_df = enrichment.invent_customers(
        spark.range(300_000).selectExpr("string(id) AS id_cliente")
    )
    assert customers_df.select("email_cliente").distinct().count() == 300_000


def test_column_width_audit_stores_overlong_values_with_row_key(
    spark, tmp_path, output
):
    updates = [
        {"row_seq": 7, "nome_cliente": "é" * 150, "email_cliente": "x" * 150 + " "}
    ]
    source = write_tables(
        tmp_path, **dict.fromkeys(schemas.STAR, []), customer_updates=updates
    )
    assert column_width_audit(spark, source, output).count() == 28
    expected = ("customer_updates", "7", "email_cliente", updates[0]["email_cliente"])
    assert read_stored_table(spark, output, "overlong_values").collect() == [expected]


def test_large_export_is_gzipped_and_does_not_shuffle_location_names(
    spark, tmp_path, output
):
    location_ids = ("a", "b", "unknown", None)
    trips = [
        {"id_localidade_ida_origem": a, "id_localidade_retorno_destino": b}
        for a in location_ids
        for b in location_ids
    ]
    source = write_tables(
        tmp_path,
        fato_compra=[
            {"id_compra": str(n), "id_cliente": str(n), **trip}
            for n, trip in enumerate(trips)
        ],
        dim_cliente=[
            {"id_cliente": str(n), "email_cliente": f"{n}@mail.example"}
            for n in range(1, 10_000)
        ],
        dim_localidade=[
            {"id_localidade": key, "cidade": f"{key}{n}", "estado": str(n)}
            for n, key in enumerate("abb")
        ],
        dim_categoria_cliente=[],
    )
    large_export_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "8k",
        "spark.tripcadence.plainCsvRows": "10",
    }
    with settings(spark, large_export_conf), written_plans() as plans:
        export_rows = to_records(build_travel_export(spark, source, output))
    assert_same_rows(export_rows, run_sql_statement(source, "flattened_star"))
    shuffle_inputs = get_shuffle_inputs(plans, "hashpartitioning(id_cliente")
    assert shuffle_inputs and not any("cidade" in columns for columns in shuffle_inputs)
    published_counts = Counter(
        (row["ID_COMPRA"], row["CIDADE_IDA_ORIGEM"])
        for row in read_gzipped_csv(output, "travel_export")
    )
    assert published_counts == Counter(
        (row["id_compra"], row["cidade_ida_origem"] or "") for row in export_rows
    )
    assert read_table(spark, output, "travel_export").count() == len(export_rows)


def test_large_export_has_same_rows_at_lower_compression_level(spark, sample, tmp_path):
    light_dir = tmp_path / "light"
    full_dir = tmp_path / "full"
    with settings(spark, {"spark.tripcadence.plainCsvRows": "10"}):
        export_df = build_travel_export(spark, sample, str(light_dir))
        write_export(export_df, str(full_dir), export_df.count())
    assert_same_rows(
        read_gzipped_csv(light_dir, "travel_export"),
        read_gzipped_csv(full_dir, "travel_export"),
    )
    sizes = {
        folder: sum(part.stat().st_size for part in folder.rglob("part-*"))
        for folder in (light_dir, full_dir)
    }
    assert sizes[full_dir] < sizes[light_dir] < 1.3 * sizes[full_dir]


def test_stored_tables_use_zstd_to_compress_hex_ids(spark, output):
    Warehouse(spark, output).create()
    footers = [pq.read_metadata(part) for part in Path(output).rglob("part-*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
