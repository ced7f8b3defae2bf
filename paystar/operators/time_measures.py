"""Time-intelligence measures over the gap-free calendar.

These look outside the period in scope: month- and quarter-to-date totals, the previous calendar month, the same
period a year earlier and an average of seven calendar days.  The fact is aggregated to one row per member and day
first; running totals over these rows then give the value of any range of days.  No window runs over the fact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.dates import id_month, id_to_date, id_year
from paystar.operators.joins import null_safe_join
from paystar.operators.measures import SlicedStar, modelled_fact, slice_rows
from paystar.operators.ranking import rank_desc
from paystar.plans.star import RawStar, Star, build_calendar_for, calendar_columns
from paystar.session import ensure_checkpoint_dir


def _ok():
    return F.col("status") == F.lit("Success")


def daily_calendar(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """One row per calendar day (and member of ``by``) with the day's successful value (NULL when none)."""
    daily = star.payments.where(_ok()).groupBy(*by, "date_id").agg(F.sum("amount").alias("day_value"))
    if not by:
        return star.dim_date.join(daily, "date_id", "left")
    paid = daily.withColumn("full_date", id_to_date(F.col("date_id"))).drop("date_id")
    last = star.dim_date.select(F.max("full_date")).scalar()
    quiet = paid.groupBy(*by).agg(F.min("full_date").alias("first")).select(
        *by, F.lit(None).cast("decimal(28,2)").alias("day_value"), F.explode(F.sequence("first", last)).alias("full_date")
    )
    days = paid.unionByName(quiet).groupBy(*by, "full_date").agg(F.max("day_value").alias("day_value"))
    return calendar_columns(days, *by, "day_value")


#: The stretches of days that time measures look at, from the first and last day in scope.
RANGES = ("value", "month", "quarter", "previous", "prior", "week")


def _range(name: str) -> tuple[Column, Column]:
    first, last = F.col("_first"), F.col("_last")
    if name == "value":
        return first, last
    if name == "month":
        return F.trunc(last, "month"), last
    if name == "quarter":
        return F.trunc(last, "quarter"), last
    if name == "previous":
        return F.add_months(F.trunc(first, "month"), -1), F.date_sub(F.trunc(first, "month"), 1)
    if name == "week":
        return F.date_sub(last, 6), last
    # whole months compare with whole months, so February with all days of February
    whole = (first == F.trunc(first, "month")) & (last == F.last_day(last))
    a_year_before = F.add_months(last, -12)
    return F.add_months(first, -12), F.when(whole, F.last_day(a_year_before)).otherwise(a_year_before)


def growth(current, base):
    """Change against ``base`` as a fraction; an empty ``current`` counts as 0."""
    return F.try_divide(
        (F.coalesce(current, F.lit(0)) - base).cast("double"), F.nullif(base, F.lit(0)).cast("double")
    )


#: Each time measure: the ranges it needs, and its value from their totals.
TIME_MEASURES: dict[str, tuple[tuple[str, ...], Callable[[], Column]]] = {
    "mtd_value": (("month",), lambda: F.col("_month").cast("double")),
    "qtd_value": (("quarter",), lambda: F.col("_quarter").cast("double")),
    "previous_month_value": (("previous",), lambda: F.col("_previous").cast("double")),
    "mom_growth": (("value", "previous"), lambda: growth(F.col("_value"), F.col("_previous"))),
    "yoy_growth": (("value", "prior"), lambda: growth(F.col("_value"), F.col("_prior"))),
    "moving_average_7d": (("week",), lambda: F.try_divide(F.col("_week").cast("double"), F.col("_week_days").cast("double"))),
}

DATE_COLUMNS = ("year", "quarter", "month", "full_date", "is_weekend", "day_type", "date_id")


def periods_in_scope(days: DataFrame, by: Sequence[str], filters: Mapping[str, Sequence]) -> DataFrame:
    """First and last day of every period that ``by`` makes of the days that a slice shows.

    The days of a period must follow each other: "until the last day in scope" has no meaning for Mondays only.
    """
    day_type = F.when(F.col("is_weekend") == 1, "Weekend").otherwise("Weekday")
    shown = slice_rows(days.withColumn("day_type", day_type), filters)
    periods = shown.groupBy(*by).agg(
        F.min("full_date").alias("_first"), F.max("full_date").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    if not periods.where(F.col("_n") <= F.datediff("_last", "_first")).isEmpty():
        raise ValueError("time measures need periods without gaps: group or slice by whole days, months, quarters or years")
    return periods.where(F.col("_first").isNotNull()).drop("_n")


def range_totals(daily: DataFrame, members: Sequence[str], periods: DataFrame, ranges: Sequence[str]) -> DataFrame:
    """Totals of each member over ranges of days that follow from each period.

    ``daily`` has one row per member and day with ``day_value``.  Running totals are read at the days where a range
    begins or ends, so a range of any length is the difference of two look-ups: ``_name`` is its value (NULL without
    a day that has one) and ``_name_days`` the number of such days.  Rows are members times look-up days, not times
    the days of their ranges.
    """
    period = [c for c in periods.columns if c not in ("_first", "_last")]
    edges = []
    for name in ranges:
        first, last = _range(name)
        edges += [F.struct(F.lit(name).alias("range"), F.lit(-1).alias("sign"), F.date_sub(first, 1).alias("day"))]
        edges += [F.struct(F.lit(name).alias("range"), F.lit(1).alias("sign"), last.alias("day"))]
    edges = periods.select(*period, F.explode(F.array(*edges)).alias("_edge")).select(*period, "_edge.*")
    days = edges.agg(F.sort_array(F.collect_set("day"))).scalar()
    begins = daily.groupBy(*members).agg(F.min("full_date").alias("_begin"))
    looks = begins.select(*members, "_begin", F.explode(days).alias("day")).where("day >= _begin").drop("_begin")
    nothing = F.lit(None)
    points = daily.select(*members, F.col("full_date").alias("day"), "day_value", F.lit(1).alias("_one"), F.lit(False).alias("_look")).union(
        looks.select(*members, "day", nothing.cast(daily.schema["day_value"].dataType), nothing.cast("int"), F.lit(True))
    )
    so_far = Window.partitionBy(*members).orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    totals = points.withColumns({"_total": F.sum("day_value").over(so_far), "_days": F.sum("_one").over(so_far)}).where("_look")
    # a few rows for each day of the calendar, however much data there is
    met = totals.join(F.broadcast(edges), "day")

    def part(name: str, column: str) -> Column:
        return F.sum(F.when(F.col("range") == name, F.col("sign") * F.col(column)))

    sums = met.groupBy(*members, *period).agg(
        *[part(n, "_total").alias(f"_{n}") for n in ranges], *[part(n, "_days").alias(f"_{n}_days") for n in ranges]
    )
    return sums.withColumns({f"_{n}": F.when(F.col(f"_{n}_days") > 0, F.col(f"_{n}")) for n in ranges})


def evaluate_time_measures(
    star: Star, names: Sequence[str], by: Sequence[str] = (), filters: Mapping[str, Sequence] | None = None, role: str = "sender"
) -> DataFrame:
    """Time measures under any grouping and slice.

    A slice on dates chooses the periods that are shown; all other slices choose the payments that count.  So March
    alone still shows February's value.  Groups without a value have no row.
    """
    if isinstance(star, SlicedStar):
        star, filters, role = star.star, {**star.filters, **(filters or {})}, star.role
    filters = {c: v for c, v in (filters or {}).items() if c != "status"}
    members = [c for c in by if c not in DATE_COLUMNS]
    others = {c: v for c, v in filters.items() if c not in DATE_COLUMNS}
    fact = modelled_fact(star, {*members, *others}, role)
    # every day of the fact is there, so the calendar needs no second look at it
    ensure_checkpoint_dir(star.payments.sparkSession)
    daily = fact.groupBy(*dict.fromkeys([*members, *others]), "date_id").agg(F.sum(F.when(_ok(), F.col("amount"))).alias("day_value")).checkpoint()
    days = build_calendar_for(daily) if isinstance(star, RawStar) else star.dim_date
    periods = periods_in_scope(days, [c for c in by if c in DATE_COLUMNS], {c: v for c, v in filters.items() if c in DATE_COLUMNS})
    paid = slice_rows(daily, others).where("day_value is not null")
    if "bank_name" in members:
        paid = paid.where("bank_name is not null")
    paid = paid.groupBy(*members, id_to_date(F.col("date_id")).alias("full_date")).agg(
        F.sum("day_value").alias("day_value")
    )
    needed = [r for r in RANGES if any(r in TIME_MEASURES[n][0] for n in names)]
    found = range_totals(paid, members, periods, needed).select(*by, *[TIME_MEASURES[n][1]().alias(n) for n in names])
    return found.where(F.coalesce(*names).isNotNull())


def mtd_value(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Successful value from the first of the month to each calendar day."""
    return evaluate_time_measures(star, ["mtd_value"], [*by, "full_date"])


def qtd_value(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Successful value from the first day of the quarter to each calendar day."""
    return evaluate_time_measures(star, ["qtd_value"], [*by, "full_date"])


def moving_average_7d(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Mean daily successful value over the seven calendar days ending at each day; days without one are skipped."""
    return evaluate_time_measures(star, ["moving_average_7d"], [*by, "full_date"])


def previous_month_value(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Successful value of the whole preceding calendar month, per calendar month."""
    return evaluate_time_measures(star, ["previous_month_value"], [*by, "year", "month"])


def mom_growth(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Month-over-month growth of successful value, as a fraction; an empty month after an active one is -1."""
    return evaluate_time_measures(star, ["mom_growth"], [*by, "year", "month"])


def yoy_growth(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Growth of each month's successful value against the same month a year earlier."""
    return evaluate_time_measures(star, ["yoy_growth"], [*by, "year", "month"])


def monthly_city_scorecard(star: Star) -> DataFrame:
    """Every month of every city: value, growth, running quarter, last week's average, leading purpose and rank.

    The quarter and the week end with the month.  Cities without a successful payment have no row.
    """
    city = ["city"]
    # All columns come from these few totals, so the payments are read once.
    ensure_checkpoint_dir(star.payments.sparkSession)
    totals = star.payments.groupBy("city", "purpose", "status", "date_id").agg(F.sum("amount").alias("amount")).checkpoint()
    star = Star(totals, None, build_calendar_for(totals) if isinstance(star, RawStar) else star.dim_date)
    days = daily_calendar(star, city)
    months = days.groupBy("city", "year", "quarter", "month").agg(
        F.sum("day_value").alias("value"),
        F.avg(F.when(F.datediff(F.last_day("full_date"), "full_date") < 7, F.col("day_value").cast("double"))).alias(
            "moving_average_7d"
        ),
    )
    order = Window.partitionBy("city").orderBy("year", "month")
    quarter = Window.partitionBy("city", "year", "quarter").orderBy("month")
    leaders = (
        star.payments.where(_ok())
        .groupBy("city", id_year(F.col("date_id")).alias("year"), id_month(F.col("date_id")).alias("month"), "purpose")
        .agg(F.sum("amount").alias("_v"))
        .withColumn("_r", F.rank().over(Window.partitionBy("city", "year", "month").orderBy(F.desc("_v"))))
        .where("_r = 1")
        .groupBy("city", "year", "month")
        .agg(F.sum("_v").cast("double").alias("top_purpose_value"))
    )
    measures = null_safe_join(
        months.withColumn("_previous", F.lag("value").over(order))
        .withColumn("_prior", F.lag("value", 12).over(order))
        .withColumn("_quarter", F.sum("value").over(quarter)),
        leaders,
        ["city", "year", "month"],
    ).select(
        "year",
        "month",
        "city",
        F.col("value").cast("double").alias("total_transaction_value"),
        F.col("_previous").cast("double").alias("previous_month_value"),
        growth(F.col("value"), F.col("_previous")).alias("mom_growth"),
        growth(F.col("value"), F.col("_prior")).alias("yoy_growth"),
        F.col("_quarter").cast("double").alias("qtd_value"),
        "moving_average_7d",
        "top_purpose_value",
        F.coalesce("value", F.lit(0)).alias("_value"),
    )
    shown = measures.where(F.coalesce(*measures.columns[3:-1]).isNotNull())
    return rank_desc(shown.checkpoint(), "_value", "city_rank", ["year", "month"]).drop("_value")
