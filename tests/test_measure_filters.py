"""Conditions added to measures, and values that don't fit, on hand-worked rows."""

import pytest
from pyspark.sql import functions as F

from paystar.functions.money import to_money
from paystar.operators import measures as ms
from paystar.operators.evaluation import evaluate_measures
from paystar.plans.star import Star


@pytest.fixture(scope="module")
def star(spark):
    rows = [("Success", "Transfer", 100), ("Success", "Payment", 40), ("Failed", "Transfer", 600)]
    fact = spark.createDataFrame([(20240101, *r) for r in rows], "date_id int, status string, transaction_type string, amount long")
    return Star(fact, None, None)


def test_own_condition_wins_over_an_added_one(star):
    failed = ms.with_filter(ms.TOTAL_TRANSACTION_VALUE, "status", lambda: F.col("status") == "Failed", "kept")
    transfers = ms.with_filter(ms.TOTAL_TRANSACTION_VALUE, "transaction_type", lambda: F.col("transaction_type") == "Transfer", "transfers")
    row = evaluate_measures(star, [failed, transfers]).first()
    assert (row.kept, row.transfers) == (140, 100)


def test_different_measures_of_one_name_are_refused(star):
    a, b = (ms.with_filter(ms.TOTAL_TRANSACTION_VALUE, "transaction_type", lambda t=t: F.col("transaction_type") == t) for t in ("Transfer", "Payment"))
    with pytest.raises(ValueError, match="two different measures"):
        evaluate_measures(star, [a, b])


def test_amount_beyond_the_type_is_null(spark):
    found = spark.createDataFrame([(1e17,), (1.005e3,), (None,)], "v double").select(to_money("v").alias("m")).collect()
    assert [r.m is None for r in found] == [True, False, True]
