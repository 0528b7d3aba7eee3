"""The work list for the source systems is sorted across its files."""

from __future__ import annotations

import pyarrow.parquet as pq

from tests.conftest import data_dir
from tierhouse.plans.source_review import source_faults


def test_files_in_order_give_sorted_rows(spark):
    listed = source_faults(spark, data_dir("sf0.01"))
    files = sorted(f.removeprefix("file://") for f in listed.inputFiles())
    rows = [tuple(r.values()) for f in files for r in pq.read_table(f).to_pylist()]
    assert len(files) > 1 and [r[0] for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (r[1], r[2] is not None, r[2] or "", r[3])) and len(rows) == listed.count()
