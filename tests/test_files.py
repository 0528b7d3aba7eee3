"""Raw extract files read back as numbered lines equal the lines written."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import duckdb

from tests.conftest import data_dir
from tierhouse.sources import read_extract_files


def _write_files(lines) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    by_file = defaultdict(list)
    for source_file, line_no, line in lines:
        by_file[source_file].append((line_no, line))
    for source_file, rows in by_file.items():
        path = os.path.join(root, "landing", source_file)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(line for _, line in sorted(rows)) + "\n")
    return os.path.join(root, "landing")


def test_files_round_trip(spark):
    folder = data_dir("sf0.001")
    lines = duckdb.sql(f"SELECT source_file, line_no, line FROM '{folder}/extract_lines.parquet'").fetchall()
    root = _write_files(lines)
    got = sorted(tuple(r) for r in read_extract_files(spark, root).collect())
    assert got == sorted(lines)


def test_split_files_keep_line_order(spark):
    # Made-up file large enough to be read in several splits.
    lines = [("source_crm/sales_details/extract_000.csv", i, f"SO{i},K{i % 7},{i},20200101,,,1,1,1") for i in range(1, 40001)]
    root = _write_files(lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_extract_files(spark, root)
        assert df.rdd.getNumPartitions() > 1
        assert sorted(tuple(r) for r in df.collect()) == lines
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
