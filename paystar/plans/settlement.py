"""What banks owe each other: daily flows per currency with the running position of the month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.dates import id_to_date
from paystar.operators.joins import checked_broadcast
from paystar.plans.star import load_star

MONEY_SUM = "decimal(28,2)"


def bank_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts each bank sent and received per day and currency, and its net position since the month began.

    A bank has a row for every day from its first payment of the month in that currency to the month's end.
    """
    star = load_star(spark, folder)
    nothing = F.lit(None).cast("decimal(18,2)")
    legs = F.inline(
        F.array(
            F.struct(F.col("sent_bank_id").alias("bank_id"), F.col("amount").alias("sent"), nothing.alias("received")),
            F.struct(F.col("received_bank_id").alias("bank_id"), nothing.alias("sent"), F.col("amount").alias("received")),
        )
    )
    days = (
        star.fact.where("status = 'Success'")
        .select("date_id", "currency", legs)
        .where("bank_id is not null")
        .groupBy(id_to_date(F.col("date_id")).alias("full_date"), "currency", "bank_id")
        .agg(F.sum("sent").alias("value_sent"), F.sum("received").alias("value_received"))
    )
    # Quiet days carry the position forward, so each gets an empty row.
    month = F.trunc("full_date", "month")
    quiet = days.groupBy("currency", "bank_id", month.alias("month")).agg(F.min("full_date").alias("first")).select(
        F.explode(F.sequence("first", F.last_day("first"))).alias("full_date"),
        "currency",
        "bank_id",
        F.lit(None).cast(MONEY_SUM).alias("value_sent"),
        F.lit(None).cast(MONEY_SUM).alias("value_received"),
    )
    flows = days.unionByName(quiet).groupBy("full_date", "currency", "bank_id").agg(
        F.max("value_sent").alias("value_sent"), F.max("value_received").alias("value_received")
    )
    zero = F.lit(0).cast(MONEY_SUM)
    net = F.when(
        F.coalesce("value_sent", "value_received").isNotNull(),
        F.coalesce("value_received", zero) - F.coalesce("value_sent", zero),
    )
    so_far = Window.partitionBy("currency", "bank_id", month).orderBy("full_date")
    return (
        flows.withColumn("net_flow", net.cast(MONEY_SUM))
        .withColumn("mtd_net_flow", F.sum("net_flow").over(so_far).cast(MONEY_SUM))
        .join(checked_broadcast(star.dim_bank), "bank_id")
        .select("full_date", "currency", "bank_name", "value_sent", "value_received", "net_flow", "mtd_net_flow")
    )
