"""Tests for input readers, CSV output and stored tables."""

import gzip
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_same_rows,
    read_published_csv,
    settings,
    read_stored_table,
    read_table_rows,
    write_as_csv,
    written_plans,
)
from tripcadence.schemas import BIGINT, TEXT, schema_of
from tripcadence.sources import files
from tripcadence.sources import stored as stored_tables
from tripcadence.sources.csv_files import read_csv, write_csv
from tripcadence.sources.scratch import (
    drop_materialized,
    materialize,
    create_scratch_folder,
    create_local_dataframe,
)
from tripcadence.sources.stored import StoredTable
from tripcadence.sources.tables import read_table

KEY_VALUE_SCHEMA = schema_of(key=BIGINT, value=TEXT)


def make_key_value_df(spark, *rows):
    return create_local_dataframe(spark, rows, KEY_VALUE_SCHEMA)


def test_csv_files_with_different_headers_are_read_by_column_name_in_file_order(
    spark, tmp_path
):
    (tmp_path / "a b+%[1].csv").write_text(
        '﻿COD UF,EXTRA,NOME\r\n35,x,"Vila, ""Alta"""\r\nNA,y,NULL\r\n', "utf-8"
    )
    (tmp_path / "b.csv").write_text(
        'NOME,COD UF\n"two\nlines",33.0\n\nshort\n', "utf-8"
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress("NOME,COD UF\n São \\ ,1,surplus\n".encode())
    )
    assert sorted(
        read_table(spark, {"municipios": str(tmp_path)}, "municipios").collect()
    ) == [
        (1, 'Vila, "Alta"', 35),
        (2, None, None),
        (3, "two\nlines", 33),
        (4, "short", None),
        (5, " São \\ ", 1),
    ]


def test_row_order_is_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "estados.csv").write_text(
        "COD,SIGLA\n" + "".join(f"{n},SP\n" for n in range(1, 3001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rows = read_table(spark, str(tmp_path), "estados").collect()
    assert sorted((row.row_seq, row.cod) for row in rows) == [
        (n, n) for n in range(1, 3001)
    ]


def test_read_table_raises_on_missing_file_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="estados"):
        read_table(spark, str(tmp_path), "estados")
    (tmp_path / "estados.csv").write_text("COD,NOME\n1,x\n")
    with pytest.raises(ValueError, match="lacks the columns SIGLA"):
        read_table(spark, str(tmp_path), "estados")
    make_key_value_df(spark).write.parquet(str(tmp_path / "dim_viacao"))
    with pytest.raises(ValueError, match="lacks the columns id_viacao"):
        read_table(spark, str(tmp_path), "dim_viacao")


@pytest.mark.parametrize("lines", ['1,"SP\n2,RJ\n3,MG\n', '1,"SP\n2,RJ\n3,"MG\n4,BA\n'])
def test_unclosed_quotes_raise_instead_of_dropping_rows(spark, tmp_path, lines):
    (tmp_path / "estados.csv").write_text("COD,SIGLA\n" + lines)
    with pytest.raises(Exception, match="(?i)unclosed quote|unescaped quote"):
        read_table(spark, str(tmp_path), "estados")


def test_typed_tables_round_trip_through_csv(spark, sample, tmp_path):
    rows = read_table_rows(sample, "fato_compra")
    write_as_csv(tmp_path / "fato_compra.csv", "fato_compra", rows)
    assert_same_rows(read_table(spark, str(tmp_path), "fato_compra"), rows)


def test_write_csv_round_trips_and_overwrites_previous_output(spark, output):
    write_csv(make_key_value_df(spark, (0, "earlier")).repartition(3), output, "result")
    texts = [
        'a,"b"',
        " padded ",
        "Amazônia \U0001f68c",
        "back\\slash\\",
        "two\nlines",
        None,
    ]
    write_csv(
        make_key_value_df(spark, *enumerate(texts)),
        output,
        "result",
        {"key": "KEY", "value": "VALUE"},
    )
    reloaded_df = read_csv(
        spark, f"{output}/result.csv", {"key": "KEY", "value": "VALUE"}
    )
    assert [row.value for row in sorted(reloaded_df.collect())] == texts


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "result.csv" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(make_key_value_df(spark), str(tmp_path), "result")
    assert unrelated_file.exists()


def test_only_published_commits_are_visible_and_appends_are_idempotent_per_label(
    spark, output
):
    table = StoredTable(spark, f"{output}/pairs", KEY_VALUE_SCHEMA).create()
    table.stage(make_key_value_df(spark, (9, "abandoned")), "first")
    assert table.read().collect() == []
    assert table.append(make_key_value_df(spark, (1, "a")), "first").rows == 1
    assert table.append(make_key_value_df(spark, (1, "a")), "first") is None

    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("key + 1 AS key", "value"), "shifted")
    assert table.append(make_key_value_df(spark, (1, "a")), "first") is None
    assert (
        snapshot_df.collect(),
        read_stored_table(spark, output, "pairs").collect(),
    ) == ([(1, "a")], [(2, "a")])
    (pattern,) = table.superseded_files()
    assert [Path(file).name for file in files.glob(spark, pattern)] == [
        Path(snapshot_df.inputFiles()[0]).name
    ]


def test_keyed_table_keeps_latest_row_per_key_after_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stored_tables, "COMPACT_AFTER", 2)
    table = StoredTable(
        spark, f"{output}/pairs", KEY_VALUE_SCHEMA, key=["key"]
    ).create()
    for batch_id, batch in enumerate(
        [[(1, "z"), (2, "b")], [(1, "a")], [(3, "c")], [(2, None)]]
    ):
        table.append(make_key_value_df(spark, *batch), f"batch-{batch_id}")
    assert sorted(read_stored_table(spark, output, "pairs").collect()) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]
    assert [commit.label for commit in table.live_commits()] == ["compacted", "batch-3"]


def test_create_table_rejects_schema_mismatch(spark, output):
    StoredTable(spark, output, KEY_VALUE_SCHEMA).create().append(
        make_key_value_df(spark), "first"
    )
    with pytest.raises(ValueError, match="different definition"):
        StoredTable(spark, output, schema_of(key=TEXT)).create()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(make_key_value_df(spark, (1, "a")).coalesce(1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def test_multiline_values_spanning_splits_are_read_in_parallel(spark, tmp_path):
    rng = random.Random(0)
    names = [
        "x"
        + "".join(rng.choices(['"', ",", "\n", "a", '""', "\n\n"], k=rng.randrange(9)))
        for _ in range(1500)
    ]
    names[700] = 'long,"\n' * 1000
    rows = [
        {"row_seq": i, "nome": name, "cod_uf": i} for i, name in enumerate(names, 1)
    ]
    write_as_csv(tmp_path / "municipios.csv", "municipios", rows)
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "2000"}
    ), written_plans() as plans:
        assert_same_rows(read_table(spark, str(tmp_path), "municipios"), rows)
    assert "FileScan text" in plans[0] and "FileScan csv" not in "".join(plans)


def test_quote_inside_unquoted_value_is_read_literally(spark, tmp_path):
    (tmp_path / "a.csv").write_text('NOME,COD UF\nmala de 28",1\nnext,2\n')
    (tmp_path / "b.csv").write_text('NOME,COD UF\nmala de 30",3\n"two\nlines",4\n')
    names = [
        row.nome
        for row in sorted(
            read_table(spark, {"municipios": str(tmp_path)}, "municipios").collect()
        )
    ]
    assert names == ['mala de 28"', "next", 'mala de 30"', "two\nlines"]


def test_failed_write_preserves_previous_output(spark, output):
    write_csv(make_key_value_df(spark, (1, "good")), output, "result")
    with pytest.raises(Exception, match="no result"):
        write_csv(
            spark.range(1).selectExpr("string(raise_error('no result')) AS value"),
            output,
            "result",
        )
    assert read_published_csv(output, "result") == [{"key": "1", "value": "good"}]


def test_cleanup_deletes_only_scratch_tables(spark, tmp_path):
    materialized_df = materialize(make_key_value_df(spark, (1, "a")))
    drop_materialized(materialized_df)
    assert not files.exists(spark, materialized_df.inputFiles()[0])
    files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()
