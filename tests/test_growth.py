"""Jobs whose cost per row must not grow with the table: what they move, hold back and go through again."""

import datetime as dt

from pyspark.sql import functions as F

from tabprep import session
from tabprep.operators.entity import drop_copies
from tabprep.operators.timeline import over_other_rows
from tabprep.plans import history, labels, monitoring, records
from tabprep.sources.tables import ALLERGY_TERMS_SCHEMA, RECORDS_SCHEMA

START = dt.datetime(2024, 3, 1, 9)
SCAN_LIMIT = "spark.sql.files.maxPartitionBytes"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def record(file, row, patient=1, chronic=None, allergy=None, department="fizik"):
    return (file, row, patient, START, 30, "Kadın", "A Rh+", "Türkiye", chronic, department, allergy, "bel", "masaj", "5 Seans", "bel", "20 Dakika")


def clinic(spark, tmp_path, rows):
    spark.createDataFrame(rows, RECORDS_SCHEMA).write.parquet(f"{tmp_path}/treatment_records.parquet")
    return str(tmp_path)


def test_later_rows_are_not_summed_anew_for_every_row(spark):
    df = spark.createDataFrame([(1, START, 5)], "k long, at timestamp, v long")
    assert "unboundedfollowing" not in plan(over_other_rows(df, ["k"], ["at"], {"total": ("sum", F.col("v"))}, later=True)).lower()


def test_repeated_content_is_found_by_its_digest(spark, tmp_path):
    # Records 2 and 3 have the same text, but not in the same columns; record 4 has an empty text in place of a null.
    root = clinic(spark, tmp_path, [record(1, 1, chronic="a"), record(2, 1, chronic="a"), record(2, 2, allergy="a"), record(2, 3, chronic="a", allergy=""),
                                    record(2, 1, chronic="a"), record(3, 1, allergy="a")])
    overlap = records.reexport_overlap(spark, root)
    assert "hashpartitioning(patient_id" not in plan(overlap)
    assert sorted(map(tuple, overlap.collect())) == [(1, 1, 0), (2, 3, 1), (3, 1, 1)]


def test_copies_are_counted_by_their_digest(spark, tmp_path):
    root = clinic(spark, tmp_path, [record(1, 1, chronic="a"), record(2, 1, chronic="a"), record(2, 2, allergy="a"), record(2, 2, allergy="a")])
    copies = records.dedupe_reexported_rows(spark, root)
    assert "hashpartitioning(patient_id" not in plan(copies)
    assert sorted(map(tuple, copies.collect())) == [(1, 1, 2), (2, 2, 2)]


def test_only_repeated_records_are_shuffled_whole(spark):
    rows = [record(1, 1), record(1, 2), record(1, 2), record(None, 1), record(None, 1), record(None, 2)]
    kept = drop_copies(spark.createDataFrame(rows, RECORDS_SCHEMA), ["file_id", "row_num"])
    assert "LeftAnti" in plan(kept) and "SortMergeJoin" not in plan(kept)
    assert sorted(((r.file_id, r.row_num) for r in kept.collect()), key=str) == [(1, 1), (1, 2), (None, 1), (None, 2)]


def test_history_is_the_same_for_short_and_long_timelines(spark, tmp_path, monkeypatch):
    def visit(row, hours, treatment, sessions, patient=1):
        r = list(record(1, row, patient))
        r[3], r[12], r[13] = START + dt.timedelta(hours=hours), treatment, sessions
        return tuple(r)

    # Records 2 and 3 are at the same moment, 5 repeats 4.
    root = clinic(spark, tmp_path, [visit(1, 0, "masaj", "5 Seans"), visit(2, 30, "masaj", "9 Seans"), visit(3, 30, "egzersiz", "10 Seans"),
                                    visit(4, 90, "egzersiz", "2 Seans"), visit(5, 90, "egzersiz", "2 Seans"), visit(6, 1, "masaj", "1 Seans", patient=2)])
    expected = [(1, 1, 1, 0, 0, 0, None, None), (1, 2, 1, 1, 1, 1, 1, "5 Seans"), (1, 3, 1, 1, 0, 1, 1, "5 Seans"),
                (1, 4, 1, 3, 1, 2, 2, "10 Seans"), (1, 6, 2, 0, 0, 0, None, None)]
    for longest in (100, 2, 0):
        monkeypatch.setattr(history, "LONG_TIMELINE", longest)
        assert sorted(map(tuple, history.patient_history_features(spark, root).collect())) == expected


def test_records_are_not_gathered_by_allergy(spark, tmp_path):
    root = clinic(spark, tmp_path, [record(1, 1), record(1, 2, patient=2, allergy="Polen"), record(1, 3, patient=2, allergy="polenn")])
    spark.createDataFrame([(0, "polen")], ALLERGY_TERMS_SCHEMA).write.parquet(f"{root}/allergy_terms.parquet")
    prevalence = labels.allergy_prevalence(spark, root)
    assert "hashpartitioning(allergy" not in plan(prevalence)
    assert sorted(map(tuple, prevalence.collect())) == [("polen", 1), ("yok", 1)]


def test_a_backtest_shuffles_whole_records_only_if_repeated(spark, tmp_path, monkeypatch):
    root = clinic(spark, tmp_path, [record(1, 1), record(1, 1), record(1, 2, patient=2)])
    written, write = [], monitoring.write_through
    monkeypatch.setattr(monitoring, "write_through", lambda df, job: written.append(plan(df)) or write(df, job))
    assert sorted(map(tuple, monitoring.imputation_backtest(spark, root).collect())) == [
        ("department", "masaj", 2, 2, 2), ("diagnosis", "masaj", 2, 2, 2), ("sites", "masaj", 2, 2, 2)]
    assert "LeftAnti" in written[0]


def test_distinct_rows_are_grouped_in_short_tasks(spark, tmp_path, monkeypatch):
    root = clinic(spark, tmp_path, [record(1, 2), record(1, 1, patient=2), record(1, 3, chronic="a")])
    limits, usual = [], spark.conf.get(SCAN_LIMIT)
    write = session.write_through
    monkeypatch.setattr(records, "write_through", lambda df, job: limits.append(spark.conf.get(SCAN_LIMIT)) or write(df, job), raising=False)
    assert sorted((r.first_file_id, r.first_row_num) for r in records.distinct_rows(spark, root).collect()) == [(1, 1), (1, 3)]
    assert limits == ["16m"] and spark.conf.get(SCAN_LIMIT) == usual
