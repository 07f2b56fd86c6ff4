"""Text files are read as numbered lines, however they are split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans.jobs import popularity_job
from tessera.sources.text_files import load_folders, numbered_lines


@pytest.mark.parametrize("block", ["64m", "700"])
def test_lines_keep_text_and_number(spark, tmp_path, block):
    long = [f"  row {i}, \"é\" " if i % 7 else "" for i in range(500)]
    (tmp_path / "a + b%20.csv").write_bytes("\n".join(long).encode() + b"\n")
    (tmp_path / "ends.txt").write_bytes(b"x\r\ny\rz\n\nlast")
    (tmp_path / "empty.txt").write_bytes(b"")
    inner = tmp_path / "file_name=named.csv"
    inner.mkdir()
    (inner / "part-0.txt").write_bytes(b"one\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = {(r.file_name, r.line_no): r.line for r in numbered_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {("a + b%20.csv", i + 1): line for i, line in enumerate(long)}
    want |= {("ends.txt", i + 1): line for i, line in enumerate(["x", "y", "z", "", "last"])}
    assert got == want | {("named.csv", 1): "one"}


def test_folders_name_their_data_set(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "f.txt").write_text(f"{name}\n")
    rows = load_folders(spark, {name: str(tmp_path / name) for name in ("a", "b")}).collect()
    assert sorted(map(tuple, rows)) == [("a", "f.txt", 1, "a"), ("b", "f.txt", 1, "b")]


EXPORT = """T1,P10,mug,2,2024-01-01,2.5,1,Italy
T2,P10,mug,5,2024-01-02,2.5,1,Italy
T3,P10,mug,1,2024-01-02,2.5,2,France
T4,P2,lamp,3,2024-01-03,9.0,1,Italy
T5,P2,lamp,-1,2024-01-04,9.0,3,Italy
T6,P3,"pot,0,2024-01-04,4.0,2,France
T7,P2,lamp,4,2024-01-05,9.0,,United Kingdom
T8,P9,pen,1,2024-01-06,1.0,7,Italy
T9,P9,pen,1,2024-01-06,1.0,007,Italy
T10,P10,mug,1,2024-01-07,2.5,4,italy
"""


@pytest.mark.parametrize(
    ("country", "pairs", "everything", "best"),
    [("all", 7, {"P10": 3, "P2": 2, "P9": 2}, ["P10", "P2"]), ("Italy", 4, {"P10": 1, "P2": 1, "P9": 2}, ["P9", "P10"]), ("Spain", 0, {}, [])],
)
def test_popularity_of_an_export_file(spark, tmp_path, country, pairs, everything, best):
    """Repeat purchases, returns, a stray quote, a blank customer, a padded id and a country in other case; made up."""
    (tmp_path / "export.csv").write_text(EXPORT)
    full = popularity_job(numbered_lines(spark, str(tmp_path)), 0, country)
    assert (full.lines, full.pairs) == (10, pairs)
    assert {r.product_id: r.popularity for r in full.table.collect()} == everything
    top = popularity_job(numbered_lines(spark, str(tmp_path)), 2, country).table
    assert [r.product_id for r in top.orderBy(F.desc("popularity"), "product_id").collect()] == best
