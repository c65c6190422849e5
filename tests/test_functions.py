"""Distributed ranking and running totals equal their single-partition window forms."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from boxoffice.functions.ordered import running_total
from boxoffice.functions.ranking import global_rank
from boxoffice.operators.catalog import parse_perks


def test_global_rank_equals_row_number(spark):
    df = spark.range(0, 20000, numPartitions=13).select(
        F.col("id"), (F.col("id") * 7919 % 101).alias("k"))
    got = global_rank(df, [F.col("k").desc(), F.col("id").asc()]).select("id", "rank")
    want = df.select("id", F.row_number().over(Window.orderBy(F.col("k").desc(), F.col("id"))).alias("rank"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_total_equals_window(spark):
    # One hot key holding most rows, several small ones, sparse and large seq values.
    df = spark.range(0, 30000, numPartitions=7).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 5).alias("key"),
        (F.col("id") * 1000003 + 178822324495969000).alias("seq"),
        (F.col("id") % 4 + 1).alias("q"))
    got = running_total(df, ["key"], "seq", F.col("q"), "cum", n_buckets=64)
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("cum", F.sum("q").over(w))
    assert got.select(*want.columns).exceptAll(want).count() == 0
    before = running_total(df, ["key"], "seq", F.col("q"), "cum", n_buckets=64, inclusive=False)
    assert before.filter(F.col("cum") != F.coalesce(F.col("cum"), F.lit(0))).count() == 0
    joined = before.join(got.withColumnRenamed("cum", "incl"), ["key", "seq", "q"])
    assert joined.filter(F.col("incl") - F.col("q") != F.col("cum")).count() == 0


def test_global_rank_of_wide_rows(spark):
    rows = spark.range(0, 200_000, 1, 8).select(
        F.xxhash64("id").alias("score"), "id", F.repeat(F.lit("x"), F.col("id").cast("int") % 200).alias("payload"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranks = global_rank(rows, [F.desc("score"), F.asc("id")]).agg(
            F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tuple(ranks) == (200_000, 1, 200_000)


def test_perks_must_be_one_json_array(spark):
    cases = {'["a","b"]': ["a", "b"], '\n ["a"] ': ["a"], "['a','b']": [], '["a"] junk': [], '["a"],["b"]': [],
             '{"a":1}': [], "[]": [], "": None, None: None}
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(cases)], "i int, perks string")
    got = {r.i: r.p for r in rows.select("i", parse_perks(F.col("perks")).alias("p")).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
