"""CSV exports with bad lines, made up for the test: every good line is loaded, every bad one kept as text."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from cartcast.sources.actions import SchemaMismatchError, read_clean_log
from cartcast.sources.csv_exports import load_csv_exports

GOOD = ["1.0,10,2016-02-03 04:05:06,1,8", "2.00123E5,,2016-02-03 00:00:00,2,8", "2.00123E5,,2016-02-03 00:00:00,2,8", '"7",11,2016-01-31 23:59:59,4,5']
BAD = ["unknown,10,2016-02-03 04:05:06,1,8", "1.5,10,2016-02-03 04:05:06,1,8", "3,10,,1,8", "3,10,yesterday,1,8", "3,10", "3,10,2016-02-03 04:05:06,1,8,9,9", "3,ten,2016-02-03 04:05:06,1,8", 'oh "no', ",,,,"]


def write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


def test_bad_lines_are_kept_and_never_stop_the_load(spark, scratch_dir):
    header = "user_id,sku_id,time,type,cate"
    write(f"{scratch_dir}/feb", "a", [header, *GOOD[:2], "", *BAD])
    write(f"{scratch_dir}/feb", "b", [header, *GOOD[2:]])
    write(f"{scratch_dir}/apr", "a", ["note,cate,type,time,sku_id,user_id", "x,8,4,2016-04-01 00:00:00,12,9"])
    rows = load_csv_exports(spark, {"feb": f"{scratch_dir}/feb", "apr": f"{scratch_dir}/apr"}, f"{scratch_dir}/log", f"{scratch_dir}/bad").collect()
    assert len(rows) == len(GOOD) + len(BAD) + 1 and sum(r.rejected for r in rows) == len(BAD)
    log = {(r.user_id, r.sku_id, r.time, r.type, r.cate) for r in read_clean_log(spark, f"{scratch_dir}/log").collect()}
    assert log == {(1, 10, datetime(2016, 2, 3, 4, 5, 6), 1, 8), (200123, None, datetime(2016, 2, 3), 2, 8), (7, 11, datetime(2016, 1, 31, 23, 59, 59), 4, 5), (9, 12, datetime(2016, 4, 1), 4, 8)}
    assert sorted(r.line for r in spark.read.parquet(f"{scratch_dir}/bad").collect()) == sorted(BAD)


def test_an_export_without_a_column_or_header_is_refused(spark, scratch_dir):
    for i, lines in enumerate((["user_id,time", "1,2016-02-03 04:05:06"], [""])):
        write(f"{scratch_dir}/{i}", "a", lines)
        with pytest.raises(SchemaMismatchError):
            load_csv_exports(spark, {"feb": f"{scratch_dir}/{i}"}, f"{scratch_dir}/log", f"{scratch_dir}/bad")


def test_the_result_comes_from_the_stored_tables(spark, scratch_dir):
    write(f"{scratch_dir}/feb", "a", ["user_id,sku_id,time,type,cate", *GOOD, *BAD])
    rows = load_csv_exports(spark, {"feb": f"{scratch_dir}/feb"}, f"{scratch_dir}/log", f"{scratch_dir}/bad")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "from_csv" not in plan and "FileScan text" not in plan
    assert rows.where("source = 'feb'").count() == len(GOOD) + len(BAD)
