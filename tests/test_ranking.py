"""The spread-out rank and scalar total equal their single-task window forms."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from paystar.operators.ranking import column_total, rank_desc


def _members(spark):
    # Made-up member totals: a third share the value 0, ties elsewhere, two NULLs,
    # and more rows than the session has shuffle partitions.
    rows = [(f"m{i}", 0.0) for i in range(40)]
    rows += [(f"t{i}", float(i % 17)) for i in range(70)]
    rows += [("n1", None), ("n2", None), ("big", 1e9), ("neg", -5.5)]
    return spark.createDataFrame(rows, "member string, v double")


def test_rank_desc_equals_sql_rank(spark):
    df = _members(spark)
    got = {r["member"]: r["r"] for r in rank_desc(df, "v", "r").collect()}
    want = {
        r["member"]: r["r"]
        for r in df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()
    }
    assert got == want
    assert len(got) == df.count()


def test_rank_desc_single_value_and_empty(spark):
    same = spark.createDataFrame([(f"m{i}", 3.0) for i in range(25)], "member string, v double")
    assert {r["r"] for r in rank_desc(same, "v", "r").collect()} == {1}
    empty = spark.createDataFrame([], "member string, v double")
    assert rank_desc(empty, "v", "r").count() == 0


def test_column_total_is_the_sum(spark):
    df = _members(spark)
    total = df.select(F.sum("v")).first()[0]
    got = df.select(column_total(df, "v").alias("t")).distinct().collect()
    assert [r["t"] for r in got] == [total]
