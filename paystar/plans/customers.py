"""Jobs that follow customers: spending by the segment of the day, and failed payments made good soon after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.dates import id_month, id_to_date, id_year, is_weekend, second_of_day
from paystar.plans.star import Star, load_star
from paystar.sources.tables import read_table

DAY = 86_400


def segment_periods(changes: DataFrame) -> DataFrame:
    """From dated changes of segment, the days from ``_from`` until before ``_until`` on which each one holds.

    Of several changes on one day the smallest segment by code point counts.
    """
    days = changes.groupBy("CustomerAccountNumber", "ValidFrom").agg(F.min("Segment").alias("segment"))
    following = F.lead("ValidFrom").over(Window.partitionBy("CustomerAccountNumber").orderBy("ValidFrom"))
    return days.select(
        F.col("CustomerAccountNumber").alias("_account"), "segment", F.col("ValidFrom").alias("_from"), following.alias("_until")
    )


def spending_by_segment(star: Star, changes: DataFrame) -> DataFrame:
    """Successful payments per segment and purpose, each in the segment that its customer had on that day.

    Payments are summed by account, day and purpose before they meet the segments, so a very busy account is few rows.
    """
    day = id_to_date(F.col("date_id"))
    paid = star.payments.where("status = 'Success'").groupBy("customer_account_number", "date_id", "purpose").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_value")
    )
    periods = segment_periods(changes)
    holds = (F.col("_account") == F.col("customer_account_number")) & (F.col("_from") <= day) & (
        F.col("_until").isNull() | (F.col("_until") > day)
    )
    accounts = paid.join(periods, holds, "left").groupBy("segment", "purpose", "customer_account_number").agg(
        F.sum("_n").alias("_n"), F.sum("_value").alias("_value"), F.sum(F.when(is_weekend(day) == 1, F.col("_value"))).alias("_weekend")
    )
    return accounts.groupBy("segment", "purpose").agg(
        F.count("customer_account_number").alias("active_accounts"),
        F.sum("_n").alias("total_transactions"),
        F.sum("_value").cast("double").alias("total_transaction_value"),
        (F.sum("_value").cast("double") / F.sum("_n")).alias("average_ticket_size"),
        F.sum("_weekend").cast("double").alias("weekend_spend"),
    )


def segment_spending(spark: SparkSession, folder: str) -> DataFrame:
    return spending_by_segment(load_star(spark, folder), read_table(spark, folder, "customer_segments"))


def recovered_value(star: Star, days: int = 7) -> DataFrame:
    """Failed value per month, and how much of it the same customer paid to the same merchant within ``days`` days.

    Time is cut into stretches of that many days.  A later success in the failure's own stretch is always near enough,
    and one in the next stretch if the earliest there is.  So the first and last success of each stretch decide, and
    no failure is compared with every success of a busy customer.
    """
    span = days * DAY
    moment = F.unix_date(id_to_date(F.col("date_id"))).cast("long") * DAY + second_of_day(F.col("txn_time"))
    pair = ["customer_account_number", "merchant_name"]
    payments = star.payments.select("date_id", "amount", "status", *pair, moment.alias("_moment")).withColumn("_stretch", F.floor(F.col("_moment") / span))
    paid = payments.where("status = 'Success' and _moment is not null").dropna(subset=pair)
    ends = paid.groupBy(*pair, "_stretch").agg(F.min("_moment").alias("_first"), F.max("_moment").alias("_last"))
    nothing = F.lit(None).cast("long")
    own = F.struct(F.col("_stretch"), F.col("_last"), nothing.alias("_next"))
    before = F.struct((F.col("_stretch") - 1).alias("_stretch"), nothing.alias("_last"), F.col("_first").alias("_next"))
    seen = (
        ends.select(*pair, F.inline(F.array(own, before)))
        .groupBy(*pair, "_stretch")
        .agg(F.max("_last").alias("_last"), F.min("_next").alias("_next"))
    )
    failed = payments.where("status = 'Failed'").groupBy(
        id_year(F.col("date_id")).alias("year"), id_month(F.col("date_id")).alias("month"), *pair, "_stretch", "_moment"
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_value"))
    good = F.coalesce((F.col("_last") > F.col("_moment")) | (F.col("_next") <= F.col("_moment") + span), F.lit(False))
    recovered = F.coalesce(F.sum(F.when(good, F.col("_value"))), F.lit(0))
    return failed.join(seen, [*pair, "_stretch"], "left").groupBy("year", "month").agg(
        F.sum("_n").alias("failed_transactions"),
        F.sum("_value").cast("decimal(28,2)").alias("failed_value"),
        F.coalesce(F.sum(F.when(good, F.col("_n"))), F.lit(0)).alias("recovered_transactions"),
        recovered.cast("decimal(28,2)").alias("recovered_value"),
        F.try_divide(recovered.cast("double"), F.sum("_value").cast("double")).alias("recovery_rate"),
    )


def failed_value_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return recovered_value(load_star(spark, folder))
