"""Test file parsing, lossless writes, selective partition rewrites and temporary storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ordermill.operators.validation import ROW_ID
from ordermill.plans import sql
from ordermill.plans.feeds import ORDERS, read_order_archive
from ordermill.plans.queries import csv_raw_scan, csv_typed_scan, csv_validated_ingest
from ordermill.sources.csv import read_text, read_typed, read_output_csv, write_csv
from ordermill.sources.files import DeliveredFiles, restore_files
from ordermill.sources.partitioned import PartitionedTable
from ordermill.sources.workspace import (
    materialize,
    scratch_folder,
    get_checkpoint_root,
    successive_tables,
)
from tests.awkward import EDGE_CASE_TEXT
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    rows_of,
    write_tables,
)


@pytest.fixture
def ragged_file(tmp_path) -> str:
    lines = ["b,a,c", "O1,C1", "", 'O2,"",2024-01-05," a, \\"b\\"",$5, 7 ,extra']
    (tmp_path / "orders.csv").write_text("\r\n".join(lines))
    return str(tmp_path / "orders.csv")


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    schema = "id string, year int, month int"
    table = PartitionedTable(spark, str(tmp_path), schema, ["year", "month"])
    rows = [
        ("a", 2024, 1),
        ("b", 2024, 1),
        ("c", 2024, 2),
        ("d", None, None),
        ("e", 2025, 1),
    ]
    table.write(spark.createDataFrame(rows, table.schema))
    return table


def test_fields_map_to_columns_by_position(spark, ragged_file):
    assert rows_of(read_text(spark, ragged_file, ORDERS)) == [
        ("O1", "C1", None, None, None, None),
        ("O2", None, "2024-01-05", ' a, "b"', "$5", " 7 "),
    ]


@pytest.mark.parametrize("query", [csv_raw_scan, csv_typed_scan, csv_validated_ingest])
def test_wide_record_drops_only_extra_fields(spark, tmp_path, query):
    def run_query(name: str, record: str) -> list[tuple]:
        lines = [
            ("a.csv", 1, "header"),
            ("a.csv", 2, record),
            ("a.csv", 3, "O2,C1,,paid,6,"),
        ]
        return rows_of(
            query(spark, write_tables(tmp_path / name, order_file_lines=lines))
        )

    record = "O1,C1,2024-01-05,paid,5,0"
    assert run_query("wide", record + ",x" * 21_000) == run_query("plain", record) != []


def test_malformed_number_nulls_only_that_field(spark, ragged_file):
    typed_rows = rows_of(read_typed(spark, ragged_file, ORDERS))
    assert typed_rows[1] == ("O2", None, "2024-01-05", ' a, "b"', None, 7.0)


def test_row_id_matches_record_position_in_small_file(spark, ragged_file):
    files = DeliveredFiles(spark, ragged_file)
    assert rows_of(files.records(ORDERS), "order_id", ROW_ID) == [("O1", 0), ("O2", 1)]
    assert rows_of(files.names()) == rows_of(
        files.records(ORDERS).select("file_name").distinct()
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXT,
        "#remark",
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\n",
        "\r\n",
        "a\x00b",
    ]
    texts.append("x" * 50_000)
    rows = [(first, second) for first in texts for second in texts]
    schema = "a string, b string"
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path))
    assert_same_rows(read_output_csv(spark, str(tmp_path), schema).collect(), rows)


def test_long_files_are_restored_in_parts(spark, awkward_tables, tmp_path):
    archive = read_order_archive(spark, awkward_tables)
    files = restore_files(archive, str(tmp_path), lines_per_part=20)
    assert len(get_file_mtimes(tmp_path)) > 2 * files.names().count()
    assert_matches_sql(files.records(ORDERS), awkward_tables, sql.ORDER_FILE_RECORDS)


def test_read_prunes_unselected_partitions(table):
    for parquet_file in Path(table.path).glob("year=2024/month=1/*.parquet"):
        # Corrupt the file so that the read fails if this partition is scanned.
        parquet_file.write_bytes(b"not Parquet")
    assert rows_of(table.read([(2024, 2), (None, None)]), "id") == [("c",), ("d",)]
    assert table.read([]).isEmpty()


def test_replace_keys_rewrites_only_affected_partitions(spark, table):
    mtimes_before = get_file_mtimes(f"{table.path}/year=2025")
    keys_df = spark.createDataFrame([("a",), ("c",), ("d",), ("new",)], "id string")
    updates_df = spark.createDataFrame([("c", 2024, 3), ("new", 2024, 1)], table.schema)

    assert table.replace_keys("id", keys_df, updates_df) == {
        (2024, 1),
        (2024, 2),
        (2024, 3),
        (None, None),
    }
    table.replace_keys("id", keys_df, updates_df)

    stored_rows = rows_of(table.read())
    assert stored_rows == [
        ("b", 2024, 1),
        ("c", 2024, 3),
        ("e", 2025, 1),
        ("new", 2024, 1),
    ]
    assert get_file_mtimes(f"{table.path}/year=2025") == mtimes_before
    assert len(list(Path(table.path).glob("year=*/month=*"))) == 3


def test_scratch_folder_is_under_checkpoint_dir_and_removed_on_exit(spark):
    with scratch_folder(spark, "test") as scratch_dir:
        assert Path(scratch_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert materialize(spark.range(5), scratch_dir).count() == 5
    assert not Path(scratch_dir).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_successive_tables_retains_only_latest_checkpoint(spark):
    def count_checkpoints() -> int:
        return len(list(Path(get_checkpoint_root(spark)).glob("passes-*")))

    with successive_tables(spark, "passes") as checkpoint:
        df = checkpoint(
            checkpoint(checkpoint(spark.range(5)).filter("id > 0")).filter("id > 2")
        )
        assert rows_of(df) == [(3,), (4,)] and count_checkpoints() == 1
    assert count_checkpoints() == 0
