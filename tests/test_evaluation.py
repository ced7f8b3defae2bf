"""Measures of every kind side by side, under slices, on hand-worked payments."""

import datetime

import pytest
from pyspark.sql import functions as F

from paystar.operators import evaluation as ev
from paystar.operators.measures import SUCCESS_RATE
from paystar.plans.reports import report
from paystar.plans.star import Star, build_calendar_for

# date_id, amount, status, purpose, merchant, city, sending bank, receiving bank
PAYMENTS = [
    (20230210, 40, "Success", "Food", "Ann", "Pune", 1, 2),
    (20240115, 100, "Success", "Food", "Ann", "Pune", 1, 2),
    (20240220, 50, "Success", "Travel", "Bob", "Pune", 1, 1),
    (20240225, 10, "Success", "Food", "Cid", "Delhi", 2, 1),
    (20240229, 30, "Failed", "Travel", "Bob", "Delhi", 2, 1),
    (20240303, 20, "Success", "Food", "Bob", "Delhi", 2, None),
    (20240510, 60, "Success", None, None, "Pune", None, 2),
]


@pytest.fixture(scope="module")
def star(spark):
    kind = "date_id int, amount int, status string, purpose string, merchant_name string, city string, sent_bank_id int, received_bank_id int"
    fact = spark.createDataFrame(PAYMENTS, kind).withColumns(
        {
            "amount": F.col("amount").cast("decimal(18,2)"),
            "transaction_type": F.lit("Transfer"),
            "currency": F.lit("INR"),
            "amount_exceeds_balance": F.lit(0),
        }
    )
    banks = spark.createDataFrame([(1, "Axis"), (2, "Birla")], "bank_id int, bank_name string")
    return Star(fact, banks, build_calendar_for(fact))


def rows(df, keys):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in df.collect()}


def test_every_measure_in_one_call(star):
    names = [n for n in ev.NAMES if n not in ("city_rank", "transfer_value")]
    assert len(names) == 24
    found = ev.evaluate_measures(star, names, ["merchant_name", "bank_name", "year", "month"])
    assert found.columns == ["merchant_name", "bank_name", "year", "month", *names]
    everyone = ev.evaluate_measures(star, [*names, "city_rank"], ["merchant_name", "city"], {"year": [2024]})
    assert everyone.where("merchant_name = 'Bob' and city = 'Delhi'").first().city_rank is not None
    with pytest.raises(KeyError, match="no measure is named profit"):
        ev.evaluate_measures(star, ["profit"])


def test_a_slice_on_dates_keeps_what_lies_outside_it(star):
    march = {"year": [2024], "month": [3]}
    names = ["total_transaction_value", "previous_month_value", "mom_growth", "qtd_value"]
    assert rows(ev.evaluate_measures(star, names, ["year", "month"], march), ["year", "month"]) == {(2024, 3): (20, 60, -2 / 3, 180)}
    assert rows(report(star, "flow_mtd_vs_previous", march), ["year", "month"]) == {(2024, 3): (20, 60)}
    growth = rows(ev.evaluate_measures(star, ["yoy_growth"], ["year", "month"], {"year": [2024]}), ["year", "month"])
    assert growth == {(2024, 2): (0.5,)}


def test_growth_by_quarter_year_and_range(star):
    quarters = ev.evaluate_measures(star, ["yoy_growth", "qtd_value"], ["year", "quarter"])
    assert rows(quarters, ["year", "quarter"])[2024, 1] == (3.5, 180)
    years = ev.evaluate_measures(star, ["yoy_growth", "previous_month_value"], ["year"])
    assert rows(years, ["year"]) == {(2024,): (5.0, None)}
    week = [datetime.date(2024, 2, d) for d in range(19, 26)]
    (found,) = ev.evaluate_measures(star, ["moving_average_7d", "mtd_value", "previous_month_value"], (), {"full_date": week}).collect()
    assert tuple(found) == (30, 60, 100)
    with pytest.raises(ValueError, match="without gaps"):
        ev.evaluate_measures(star, ["mtd_value"], (), {"month": [1]})


def test_leap_day_compares_with_the_day_before(star, spark):
    fact = star.fact.where("date_id = 20240115").drop("date_id").crossJoin(spark.createDataFrame([(20230228,), (20240229,)], "date_id int"))
    days = ev.evaluate_measures(Star(fact, None, build_calendar_for(fact)), ["yoy_growth"], ["full_date"])
    assert {str(k[0]): v for k, v in rows(days, ["full_date"]).items()} == {"2024-02-28": (-1.0,), "2024-02-29": (0.0,)}


def test_ranks_among_all_members(star):
    """Values: Ann 140, Bob 70, no name 60, Cid 10."""
    everyone = rows(ev.evaluate_measures(star, ["merchant_rank"], ["merchant_name"]), ["merchant_name"])
    assert everyone == {("Ann",): (1,), ("Bob",): (2,), (None,): (3,), ("Cid",): (4,)}
    one = ev.evaluate_measures(star, ["merchant_rank", "total_transactions"], ["merchant_name"], {"merchant_name": ["Cid"]})
    assert rows(one, ["merchant_name"]) == {("Cid",): (4, 1)}
    assert rows(report(star, "spending_merchant_table", {"merchant_name": ["Bob"]}), ["merchant_name"]) == {("Bob",): (2, 70, 35, 2)}
    in_delhi = ev.evaluate_measures(star, ["merchant_rank"], ["merchant_name"], {"city": ["Delhi"], "status": ["Failed"]})
    assert rows(in_delhi, ["merchant_name"]) == {("Bob",): (1,), ("Cid",): (2,)}
    with pytest.raises(ValueError, match="needs city"):
        ev.evaluate_measures(star, ["city_rank"], ["year"])


def test_banks_in_both_roles(star):
    names = ["value_sent_by_bank", "value_received_by_bank", "bank_net_flow", ev.via_role(SUCCESS_RATE, "receiver", "received_rate")]
    found = rows(ev.evaluate_measures(star, names, ["bank_name"]), ["bank_name"])
    assert found == {("Axis",): (190, 60, -130, 2 / 3), ("Birla",): (30, 200, 170, 1.0)}
    sliced = ev.evaluate_measures(star, ["bank_net_flow"], ["purpose"], {"bank_name": ["Axis"]})
    assert rows(sliced, ["purpose"]) == {("Food",): (-130,), ("Travel",): (0,)}


def test_the_leading_purpose_ignores_a_slice_on_purpose(star):
    travel = {"purpose": ["Travel"], "year": [2024]}
    found = ev.evaluate_measures(star, ["total_transaction_value", "top_purpose_value"], ["purpose"], travel)
    assert rows(found, ["purpose"]) == {("Travel",): (50, 130)}
    top_two = ev.LeadersOf("two", "purpose", 2)
    assert ev.evaluate_measures(star, [top_two], (), travel).collect() == [(190,)]


def test_any_measure_of_leading_members(star):
    """Food (170) and the payment without a purpose (60) lead; a slice on the purpose doesn't change who does."""
    marked = ev.with_leaders(star, "purpose", 2, others=["city"])
    rates = ev.evaluate_measures(marked, ["success_rate", "total_transactions"], ["is_leader"])
    assert rows(rates, ["is_leader"]) == {(True,): (1.0, 5), (False,): (0.5, 1)}
    travel = ev.evaluate_measures(marked, ["total_transaction_value"], ["is_leader"], {"purpose": ["Travel"]})
    assert rows(travel, ["is_leader"]) == {(False,): (50,)}
