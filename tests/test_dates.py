"""Clock times in both exported spellings read into one hour of day."""

from pyspark.sql import functions as F

from paystar.functions.dates import hour_of_day


def test_hour_of_day_reads_both_spellings(spark):
    cases = {
        "00:16:23": 0,
        "23:59:59": 23,
        "14:00:00": 14,
        "12:05 AM": 0,
        "12:05 PM": 12,
        "1:30 PM": 13,
        "09:15 am": 9,
        "11:59 PM": 23,
        "24:00:00": None,
        "13:30 PM": None,
        "7:60 AM": None,
        "noon": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["h"] for r in df.select("t", hour_of_day(F.col("t")).alias("h")).collect()}
    assert got == cases
