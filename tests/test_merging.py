"""Merging exports with different columns."""

from __future__ import annotations

import pytest

from cinerank.sources.merging import merge_exports
from cinerank.sources.records import read_records
from tests.helpers import spark_rows


def test_columns_go_by_name_and_have_one_type(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a 1+.csv").write_text('﻿id,score,code\n1,4,07\n1,4,07\n2,,\n\n')
    (folder / "b.csv").write_text('note,code,score,id\r\n"two\nlines, ""quoted""",x,4.5,3\r\n,,,4\r\n')
    (folder / "c.csv").write_text("id\n5")
    (folder / "d.csv").write_text("id,empty\n")
    got = merge_exports(spark, str(folder), str(tmp_path / "out.parquet"))
    assert got.dtypes == [
        ("id", "bigint"), ("score", "double"), ("code", "string"), ("note", "string"), ("empty", "string"), ("file", "string")
    ]
    assert sorted(spark_rows(got), key=str) == sorted([
        (1, 4.0, "07", None, None, "a 1+.csv"), (1, 4.0, "07", None, None, "a 1+.csv"), (2, None, None, None, None, "a 1+.csv"),
        (3, 4.5, "x", 'two\nlines, "quoted"', None, "b.csv"), (4, None, None, None, None, "b.csv"), (5, None, None, None, None, "c.csv"),
    ], key=str)
    with pytest.raises(Exception, match="(?i)exists"):
        merge_exports(spark, str(folder), str(tmp_path / "out.parquet"))


def test_lines_of_files_without_quotes_are_not_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n2,y\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_records(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Only the pieces of records that span lines are joined by a sort.
    assert plan.count("SortMergeJoin") == 1
