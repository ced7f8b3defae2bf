"""Tables that set many measures side by side: by calendar level, by bank role, and by leading merchants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.dates import id_month, id_year
from paystar.operators.evaluation import evaluate_measures, settled_star, via_role, with_leaders
from paystar.operators.joins import null_safe_join
from paystar.operators.ranking import rank_desc
from paystar.plans.star import Star, load_star
from paystar.session import ensure_checkpoint_dir

DRILLED = (
    "total_transaction_value", "total_transactions", "average_ticket_size", "success_rate", "failure_rate",
    "total_failed_value", "mtd_value", "previous_month_value", "mom_growth", "qtd_value", "yoy_growth",
    "moving_average_7d", "weekend_spend", "weekday_spend", "top_purpose_value", "transfer_share",
    "exceeds_balance_count", "exceeds_balance_rate", "foreign_currency_value", "foreign_currency_share",
)

# Each calendar level with its date parts and the first day of a period.
LEVELS = {
    "day": (["full_date"], lambda: F.col("full_date")),
    "month": (["year", "month"], lambda: F.make_date("year", "month", F.lit(1))),
    "quarter": (["year", "quarter"], lambda: F.make_date("year", F.col("quarter") * 3 - 2, F.lit(1))),
    "year": (["year"], lambda: F.make_date("year", F.lit(1), F.lit(1))),
}


def drill_down(star: Star, column: str = "purpose") -> DataFrame:
    """All measures of each member of ``column`` for every day, month, quarter and year."""
    star = settled_star(star, column, "purpose")
    levels = []
    for level, (parts, first_day) in LEVELS.items():
        found = evaluate_measures(star, DRILLED, [column, *parts])
        levels.append(found.select(F.lit(level).alias("level"), first_day().alias("period_start"), column, *DRILLED))
    return reduce(DataFrame.unionByName, levels)


def measure_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """The measures per purpose at every calendar level, as a report matrix shows them when drilled into."""
    return drill_down(load_star(spark, folder))


def bank_purpose_flow(spark: SparkSession, folder: str) -> DataFrame:
    """What each bank sent and received side by side per purpose, with success rates and failed value in both roles."""
    measures = [
        "value_sent_by_bank", "value_received_by_bank", "bank_net_flow",
        via_role("success_rate", "sender", "sent_success_rate"),
        via_role("success_rate", "receiver", "received_success_rate"),
        via_role("total_failed_value", "sender", "failed_value_sent"),
        via_role("total_failed_value", "receiver", "failed_value_received"),
    ]
    names = {"value_sent_by_bank": "value_sent", "value_received_by_bank": "value_received", "bank_net_flow": "net_flow"}
    return evaluate_measures(load_star(spark, folder), measures, ["bank_name", "purpose"]).withColumnsRenamed(names)


def league_table(star: Star) -> DataFrame:
    """Every month's merchants by successful value: rank, the month before's rank, and the share that the leaders hold together."""
    month = [id_year(F.col("date_id")).alias("year"), id_month(F.col("date_id")).alias("month")]
    ensure_checkpoint_dir(star.payments.sparkSession)
    paid = star.payments.where("status = 'Success'")
    totals = paid.groupBy(*month, "merchant_name").agg(F.sum("amount").alias("_value")).checkpoint()  # read several times below
    ranked = rank_desc(totals, "_value", "merchant_rank", ["year", "month"], running="_leaders")
    whole = totals.groupBy("year", "month").agg(F.sum("_value").alias("_month_value"))
    number = F.col("year") * 12 + F.col("month")
    before = Window.partitionBy("merchant_name").orderBy(number)  # one row a month
    return ranked.join(whole, ["year", "month"]).select(
        "year",
        "month",
        "merchant_name",
        F.col("_value").cast("double").alias("total_transaction_value"),
        "merchant_rank",
        F.when(F.lag(number).over(before) == number - 1, F.lag("merchant_rank").over(before)).alias("previous_rank"),
        F.try_divide(F.col("_leaders").cast("double"), F.col("_month_value").cast("double")).alias("cumulative_share"),
    )


def merchant_league_table(spark: SparkSession, folder: str) -> DataFrame:
    return league_table(load_star(spark, folder))


def compare_leaders(star: Star, n: int = 3) -> DataFrame:
    """Each city's ``n`` leading merchants, ties included, beside all its others."""
    star = with_leaders(star, "merchant_name", n, ["city"])
    group = ["city", "is_leader"]
    measures = ["total_transaction_value", "total_transactions", "average_ticket_size", "success_rate", "total_failed_value"]
    found = evaluate_measures(star, measures, group, keep_empty=True)
    merchants = star.fact.select(*group, "merchant_name").distinct().groupBy(*group).agg(F.count(F.lit(1)).alias("merchants"))
    value = F.coalesce(F.col("total_transaction_value"), F.lit(0.0))
    city = F.sum("total_transaction_value").over(Window.partitionBy("city"))  # two rows a city
    return null_safe_join(found, merchants, group).select(
        "city",
        F.when(F.col("is_leader"), "leading").otherwise("others").alias("merchant_group"),
        "merchants",
        *measures,
        F.try_divide(value, city).alias("value_share"),
    )


def leading_merchants_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """How far each city's value and failures depend on its three leading merchants."""
    return compare_leaders(load_star(spark, folder))
