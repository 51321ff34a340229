"""Test compression of quarantine outputs, which fill with orphaned lines when orders are missing."""

import gzip
from pathlib import Path

from ordermill.__main__ import main
from ordermill.plans.outputs import ORPHANS, QUARANTINES
from tests.support import customer, write_feeds, order, rows_of


def list_data_files(output_dir: str, *outputs) -> list[Path]:
    return [
        file
        for output in outputs
        for file in Path(output.path(output_dir)).glob("part-*")
    ]


def test_gzipped_quarantines_overwrite_uncompressed_output(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    command = ["etl", "--input", write_feeds(tmp_path / "in"), "--output", output_dir]
    assert main(command) == 0
    assert {file.suffix for file in list_data_files(output_dir, *QUARANTINES)} == {
        ".csv"
    }
    expected = [rows_of(output.read(spark, output_dir)) for output in QUARANTINES]
    assert main([*command, "--gzip-quarantines"]) == 0
    assert {file.suffix for file in list_data_files(output_dir, *QUARANTINES)} == {
        ".gz"
    }
    assert [
        rows_of(output.read(spark, output_dir)) for output in QUARANTINES
    ] == expected
