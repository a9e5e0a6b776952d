"""Hand-worked cases for the operators, on small rows built here (odd rows included)."""

import math

import pytest
from pyspark.sql import functions as F

from tabprep.functions.text import clean_text, is_unit_number, normalize_text, parse_unit_int, split_labels, strip_unit_to_int
from tabprep.operators import missing as M
from tabprep.operators import profile as P
from tabprep.operators.entity import entity_first_non_null, entity_value_union, first_row_per_key, group_concat
from tabprep.operators.labels import replace_values

TERMS = ["polen", "toz", "arveles", "coraspin", "sucuk", "novalgin", "yer fistigi", "voltaren", "gripin"]
BASELINES = "column_name string, baseline string"


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def vocabulary(spark, terms):
    return one_col(spark, terms).toDF("term_pos", "term")


def test_normalize_text_cases(spark):
    df = one_col(spark, ["Yer Fıstığı", "İ", "ﬁ", None, " ​x ", "ĞÜŞ"])
    got = [r.n for r in df.orderBy("i").select(normalize_text(F.col("v")).alias("n")).collect()]
    assert got == ["yer fıstıgı", "i", "fi", None, "​x", "gus"]


def test_clean_text_and_lists(spark):
    df = one_col(spark, ["İzole, eksik_tanı (L4-L5)", None, "\tA,,  b​ "])
    got = [r.c for r in df.orderBy("i").select(clean_text(F.col("v")).alias("c")).collect()]
    assert got == ["i zole eksik_tanı l4 l5", "", "a b"]
    labels = one_col(spark, ["A, b,,a", None, "x,​"]).orderBy("i").select(split_labels(F.col("v")).alias("l")).collect()
    assert [r.l for r in labels] == [["a", "b", "a"], [], ["x", "​"]]


def test_minutes_parsing(spark):
    df = one_col(spark, ["20 Dakika", "15  Dakika ", "30 DAKİKA", "20 dk", "", "Dakika", None, "45 Dakika."])
    got = [r.m for r in df.orderBy("i").select(parse_unit_int(F.col("v")).alias("m")).collect()]
    assert got == [20, 15, None, None, None, None, None, None]
    # Digits too large for an int are a number all the same.
    large = one_col(spark, ["99999999999 Dakika", "5\n", "5a"]).orderBy("i")
    assert [r.m for r in large.select(parse_unit_int(F.col("v")).alias("m")).collect()] == [None, 5, None]
    assert [r.m for r in large.select(is_unit_number(F.col("v")).alias("m")).collect()] == [True, True, False]
    with pytest.raises(Exception):
        one_col(spark, ["x Dakika"]).select(strip_unit_to_int(F.col("v"))).collect()


def test_replace_values_is_whole_cell_one_pass(spark):
    df = one_col(spark, ["sag", "sag,sol", "diger", "x"])
    fixes = spark.createDataFrame([("sag", "sağ"), ("diger", "diğer"), ("diğer", "other")], "source string, target string")
    got = [r.v for r in replace_values(df, "v", fixes).orderBy("i").collect()]
    assert got == ["sağ", "sag,sol", "diğer", "x"]


def test_entity_value_union_and_first_values(spark):
    rows = [(1, 1, 7, "b"), (1, 2, 7, None), (1, 3, 7, "a,b"), (2, 1, 7, "b"), (1, 1, 8, None), (2, 1, 8, None)]
    df = spark.createDataFrame(rows, "file_id long, row_num long, pid long, c string")
    union = {r.pid: r.c for r in entity_value_union(df, "pid", ["c"]).collect()}
    assert union == {7: "b,a,b", 8: None}
    ordered = spark.createDataFrame([(1, 1, 5, None), (1, 2, 5, "b"), (2, 1, 5, "a")], "file_id long, row_num long, pid long, c string")
    assert entity_first_non_null(ordered, "pid", ["c"]).first().c == "b"
    assert first_row_per_key(ordered, "pid", ["c"]).first().c is None


def test_group_concat_keeps_order_and_repeats_across_blocks(spark):
    rows = [(f, r, 1, "M", None if r % 5 == 0 else f"v{r}") for f in (2, 1) for r in range(1, 30)]
    df = spark.createDataFrame(rows, "file_id long, row_num long, pid long, sex string, c string")
    got = group_concat(df, ["pid", "sex"], "c", null_as="yok", block_rows=7).first()
    expected = ",".join("yok" if r % 5 == 0 else f"v{r}" for f in (1, 2) for r in range(1, 30))
    assert got.joined == expected and got.n_rows == 58


def test_value_share_and_missing_ratio(spark):
    df = one_col(spark, ["a", "a", "b", None])
    counts = P.stack(df, ["v"]).groupBy("column_name", "value").count().withColumnRenamed("count", "n")
    got = {r.value: (r.n, r.pct) for r in P.share_of_total(counts, ["column_name"]).where("value is not null").collect()}
    assert got == {"a": (2, 50.0), "b": (1, 25.0)}
    df32 = one_col(spark, [None] + ["x"] * 31)
    assert M.missing_table(df32.select("v")).first().ratio == 3.12


def test_fences_and_outliers(spark):
    counts = one_col(spark, [1.0, 2.0, 3.0, 4.0, 100.0], "double").groupBy(F.col("v")).agg(F.count(F.lit(1)).alias("n"))
    q = P.exact_quantiles(counts, [0.25, 0.75, 0.15, 0.85]).first().q
    lo, hi = P.iqr_fences(F.lit(q[0]), F.lit(q[1]))
    lo2, hi2 = P.iqr_fences(F.lit(q[2]), F.lit(q[3]))
    row = spark.range(1).select(lo.alias("a"), hi.alias("b"), lo2.alias("c"), hi2.alias("d")).first()
    assert (row.a, row.b) == (-1.0, 7.0)
    assert (round(row.c, 4), round(row.d, 4)) == (-59.6, 103.6)


def test_chi2_with_yates(spark):
    rows = [("x", None)] * 10 + [("y", None)] * 20 + [("x", "p")] * 20 + [("y", "p")] * 10
    df = spark.createDataFrame(rows, "o string, c string")
    r = M.missing_chi2(df, others=["o"]).where("column_name = 'c'").first()
    assert (round(r.statistic, 4), r.dof, round(r.p_value, 4)) == (5.4, 1, 0.0201)


def test_welch(spark):
    rows = [(v, None) for v in (1, 2, 3)] + [(v, "p") for v in (2, 4, 6, 8)]
    df = spark.createDataFrame(rows, "o long, c string")
    r = M.missing_welch(df, others=["o"]).where("column_name = 'c'").first()
    assert (round(r.t, 4), round(r.dof, 4), round(r.p_value, 4)) == (-2.1213, 4.0755, 0.0999)


def test_histogram_constant_column(spark):
    df = one_col(spark, [5, 5, 5], "long")
    bins = P.histogram(df, "v", 20).orderBy("bin").collect()
    assert len(bins) == 20 and sum(b.n for b in bins) == 3
    assert math.isclose(bins[0].bin_lo, 4.5) and math.isclose(bins[-1].bin_hi, 5.5)


def test_welch_keeps_precision_for_large_offsets(spark):
    from fractions import Fraction

    base = 7_300_000_000
    null_side = [base + v for v in (0, 1, 1, 2, 0, 2)]
    present = [base + v for v in (0, 0, 1, 0, 2, 1, 0)]
    rows = [(v, None) for v in null_side] + [(v, "p") for v in present]
    df = spark.createDataFrame(rows, "o long, c string")

    def moments(vals):
        m = Fraction(sum(vals), len(vals))
        return len(vals), m, sum((Fraction(v) - m) ** 2 for v in vals) / (len(vals) - 1)

    n1, m1, v1 = moments(null_side)
    n0, m0, v0 = moments(present)
    exact_t = float(m1 - m0) / math.sqrt(float(v1 / n1 + v0 / n0))
    r = M.missing_welch(df, others=["o"]).where("column_name = 'c'").first()
    assert math.isclose(r.t, exact_t, rel_tol=1e-12)
