"""The cleaner on a small hand-checked table, with odd rows."""

from __future__ import annotations

import os

from tablelab.functions import ranking
from tablelab.operators import cleaning
from tablelab.operators.cleaning import clean, cleaning_report
from tablelab.plans.cleaning_jobs import normalize_dataset


def test_worked_example(spark):
    rows = [
        (1, 17.0, "Paris", True, "a"),
        (1, 17.0, "Paris", True, "a"),     # an exact copy, removed
        (1, 22.0, " Paris ", False, "b"),  # padding is stripped
        (1, None, "lyon", True, "a"),      # missing number becomes the median
        (1, 24.0, None, False, "b"),       # missing text becomes 'Unknown'
        (1, 26.0, "Berlin", True, None),   # the target stays null
        (1, 200.0, "Berlin", False, "a"),  # an outlier becomes the median
    ]
    df = spark.createDataFrame(rows, "g long, age double, city string, member boolean, class string")
    out, model = clean(df, "g", "class", keep=())
    got = sorted(tuple(r) for r in out.select("age", "city", "member", "class").collect())
    want = sorted([(24.0, 1, 1, "a"), (22.0, 1, 0, "b"), (24.0, 3, 1, "a"), (24.0, 2, 0, "b"),
                   (26.0, 0, 1, None), (24.0, 0, 0, "a")], key=lambda t: tuple(str(x) for x in t))
    assert sorted(got, key=lambda t: tuple(str(x) for x in t)) == want
    report = {(r["column_name"], r["action"]): r["count"] for r in cleaning_report(df, model).collect()}
    assert report[("*", "rows_removed")] == 1
    assert report[("age", "outliers_replaced")] == 2
    assert report[("city", "encoded")] == 4


def test_unseen_category_gets_next_code(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y")], "g long, city string")
    _, model = clean(df, "g", None, keep=())
    new = spark.createDataFrame([(1, "z"), (1, " y")], "g long, city string")
    got = sorted(r["city"] for r in model.transform(new).collect())
    assert got == [1, 2]


def test_long_and_short_dictionaries_give_the_same_codes(spark, monkeypatch):
    rows = [(g, f"word {i % (3 + 4 * g)}", None if i % 5 == 0 else "ab"[i % 2]) for g in (0, 1, 2) for i in range(40)]
    df = spark.createDataFrame(rows, "g long, word string, letter string")
    new = spark.createDataFrame([(1, "word 0", "z"), (2, "?", None), (9, "word 0", "a"), (None, "word 0", "a")], df.schema)
    found = []
    for most in (0, 5, 500):
        monkeypatch.setattr(cleaning, "LOOKUP", most)
        out, model = clean(df, "g", None, keep=())
        found.append([sorted(map(str, d.collect())) for d in (out, model.transform(new), model.transform(new, unseen="null"))])
    assert found[0] == found[1] == found[2]
    assert "Row(g=2, word=11, letter=0)" in found[0][1] and "Row(g=2, word=None, letter=0)" in found[0][2]


def test_small_datasets_share_the_files_of_the_normalized_table(spark, tmp_path):
    rows = [(i, i // 4, float(i % 4), 30.0 + i % 3, i % 50, "Norwick", "pro", True, "2022-01-01", None, f"note {i}", 9.5, "no")
            for i in range(400)]
    schema = ("obs_id long, dataset_id long, age double, income double, tenure_months long, city string, plan string, is_member boolean, "
              "signup_date string, last_active timestamp_ntz, comment string, monthly_spend double, churned string")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_path, "observations.parquet"))
    spark.createDataFrame([(1, 1, "x")], "log_id long, dataset_id long, action string").write.parquet(os.path.join(tmp_path, "prep_log.parquet"))
    written = normalize_dataset(spark, str(tmp_path))
    assert written.count() == 400 and len(written.inputFiles()) < 100


def test_rows_are_read_once_and_both_ways_to_fit_agree(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(i % 3, None if i % 5 == 0 else float(i * i % 37), None if i % 7 == 0 else f" t{i % 11}", i) for i in range(200)]
    rows += [(3, None, None, 1), (3, None, "x", 2)]
    df = spark.createDataFrame(rows, "g long, x double, city string, id long").mapInPandas(counted, "g long, x double, city string, id long")

    def results():
        out, model = clean(df, "g", None, keep=("id",))
        return [{tuple(r) for r in part.select(sorted(part.columns)).collect()} for part in (out, model.fences, model.dictionary)]

    gathered = results()
    assert read.value == len(rows)
    monkeypatch.setattr(ranking, "SMALL_GROUP", 10)
    assert results() == gathered
