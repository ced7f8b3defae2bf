"""All measures side by side, under any grouping and slice.

Measures differ in what they look at: the rows in scope, ranges of days outside it, all members of a column, or
the other bank of a payment.  :func:`evaluate_measures` works each kind out in its own way and lays the results onto one
grid of groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.operators.joins import checked_broadcast, null_safe_join
from paystar.operators.measures import (
    MEASURES,
    ROLE_KEYS,
    TOTAL_TRANSACTION_VALUE,
    Derived,
    Measure,
    SlicedStar,
    evaluate_row_measures,
    modelled_fact,
    slice_rows,
)
from paystar.operators.ranking import rank_desc
from paystar.operators.time_measures import TIME_MEASURES, evaluate_time_measures
from paystar.plans.star import RawStar, Star, build_calendar_for
from paystar.session import ensure_checkpoint_dir

Filters = Mapping[str, Sequence]


@dataclass(frozen=True)
class InRole:
    """A measure seen through one role of the bank dimension, whatever role the others have."""

    name: str
    measure: Measure | Derived
    role: str


@dataclass(frozen=True)
class RankOf:
    """Rank of a member by successful value among all members of its column, also those that a slice hides."""

    name: str
    column: str


@dataclass(frozen=True)
class LeadersOf:
    """Successful value of the ``n`` leading members of a column, ties included; a slice on the column is ignored."""

    name: str
    column: str
    n: int = 1


def via_role(measure: Measure | Derived | str, role: str, name: str | None = None) -> InRole:
    """The measure with ``bank_name`` meaning the bank in ``role`` (``sender`` or ``receiver``)."""
    measure = MEASURES[measure] if isinstance(measure, str) else measure
    return InRole(name or f"{measure.name}_{role}", measure, role)


SPECIAL = {
    m.name: m
    for m in (
        via_role(TOTAL_TRANSACTION_VALUE, "sender", "value_sent_by_bank"),
        via_role(TOTAL_TRANSACTION_VALUE, "receiver", "value_received_by_bank"),
        RankOf("merchant_rank", "merchant_name"),
        RankOf("city_rank", "city"),
        LeadersOf("top_purpose_value", "purpose"),
    )
}
NET_FLOW = "bank_net_flow"
NAMES = (*MEASURES, *TIME_MEASURES, *SPECIAL, NET_FLOW)

AnyMeasure = Measure | Derived | InRole | RankOf | LeadersOf | str


class SettledStar(Star):
    """The columns of a star's fact that several measures need, computed once and stored."""

    def __init__(self, star: Star, columns: set[str]):
        self.star = star
        source = star.fact if columns & set(ROLE_KEYS.values()) else star.payments
        ensure_checkpoint_dir(source.sparkSession)
        self.fact = source.select(*sorted(columns & set(source.columns))).checkpoint()

    @property
    def dim_bank(self) -> DataFrame:
        return self.star.dim_bank

    @property
    def dim_date(self) -> DataFrame:
        return build_calendar_for(self.fact) if isinstance(self.star, RawStar) else self.star.dim_date


#: Columns that the measures' own conditions read.
MEASURED = {"date_id", "amount", "status", "transaction_type", "currency", "amount_exceeds_balance"}


def settled_star(star: Star, *columns: str) -> Star:
    """A star for several evaluations that group or slice by ``columns``; the export is read for it once."""
    keys = set(ROLE_KEYS.values()) if "bank_name" in columns else set()
    return SettledStar(star, {*MEASURED, *columns, *keys})


def evaluate_measures(
    star: Star,
    measures: Sequence[AnyMeasure],
    by: Sequence[str] = (),
    filters: Filters | None = None,
    role: str = "sender",
    keep_empty: bool = False,
) -> DataFrame:
    """Evaluate measures, given by name or as objects, under a grouping and a slice.

    ``by`` and ``filters`` (column -> allowed values) take the fact's columns, ``bank_name`` and the date parts
    ``year``, ``quarter``, ``month``, ``full_date`` and ``day_type``.  ``role`` says which bank ``bank_name`` means for measures
    without a role of their own.  Returns one row for each group in which a measure has a value, and with ``keep_empty``
    also those with payments but no value.  What only ignores a grouping column, such as the value of the leading purpose beside each
    purpose, fills rows but makes none.
    """
    if isinstance(star, SlicedStar):
        star, filters, role = star.star, {**star.filters, **(filters or {})}, star.role
    by, filters = list(by), dict(filters or {})
    names = [m if isinstance(m, str) else m.name for m in measures]
    wanted = [SPECIAL.get(m, MEASURES.get(m, m)) if isinstance(m, str) else m for m in measures]
    unknown = [m for m in wanted if isinstance(m, str) and m not in (*TIME_MEASURES, NET_FLOW)]
    if unknown:
        raise KeyError(f"no measure is named {', '.join(unknown)}; there are {', '.join(NAMES)}")
    if NET_FLOW in wanted:
        wanted += [SPECIAL[n] for n in ("value_sent_by_bank", "value_received_by_bank") if n not in names]
    plain = [m for m in wanted if isinstance(m, Measure | Derived)]
    if len(plain) == len(wanted):
        return evaluate_row_measures(star, plain, by, filters, role, keep_empty)
    needed = {*by, *filters, *(m.column for m in wanted if isinstance(m, RankOf | LeadersOf))}
    if not isinstance(star, SettledStar):
        star = settled_star(star, *needed, *(["bank_name"] if any(isinstance(m, InRole) for m in wanted) else []))

    parts, beside = [], []
    if plain:
        parts.append(evaluate_row_measures(star, plain, by, filters, role, keep_empty))
    for one_role in ROLE_KEYS:
        seen = [m for m in wanted if isinstance(m, InRole) and m.role == one_role]
        if seen:
            found = evaluate_row_measures(star, list(dict.fromkeys(m.measure for m in seen)), by, filters, one_role)
            parts.append(found.select(*by, *[F.col(m.measure.name).alias(m.name) for m in seen]))
    timed = [m for m in wanted if isinstance(m, str) and m in TIME_MEASURES]
    if timed:
        parts.append(evaluate_time_measures(star, timed, by, filters, role))
    parts += [ranks(star, m, by, filters, role) for m in wanted if isinstance(m, RankOf)]
    for m in wanted:
        if isinstance(m, LeadersOf):
            (beside if m.column in by else parts).append(leading_value(star, m, by, filters, role))

    grid = _laid_together(parts, by) if parts else modelled_fact(star, {*by, *filters}, role).select(*by).distinct()
    for part in beside:
        keys = [c for c in part.columns if c in by]
        grid = null_safe_join(grid, part, keys) if keys else grid.join(F.broadcast(part), how="left")  # one row without keys
    if NET_FLOW in wanted:
        grid = grid.withColumn(NET_FLOW, difference(F.col("value_received_by_bank"), F.col("value_sent_by_bank")))
    return grid.select(*by, *names)


def difference(a: Column, b: Column) -> Column:
    """``a`` minus ``b`` to the cent, where a missing side counts as 0; NULL if both are missing."""
    exact = F.coalesce(a.cast("decimal(38,2)"), F.lit(0)) - F.coalesce(b.cast("decimal(38,2)"), F.lit(0))
    return F.when(a.isNotNull() | b.isNotNull(), exact.cast("double"))


def _laid_together(parts: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """One row for each group of any part, with the columns of all; one shuffle for all parts."""
    if len(parts) == 1:
        return parts[0]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy(*by).agg(*[F.max(c).alias(c) for c in rows.columns if c not in by])


def _seen(star: Star, column: str, by: Sequence[str], filters: Filters, role: str) -> DataFrame:
    """The fact's rows under a slice, but for what the slice says of ``column`` and of the status."""
    rows = slice_rows(modelled_fact(star, {*by, *filters, column}, role), {c: v for c, v in filters.items() if c not in (column, "status")})
    return rows.where(F.col("bank_name").isNotNull()) if "bank_name" in by else rows


def _ok_value() -> Column:
    return F.sum(F.when(F.col("status") == "Success", F.col("amount")))


def ranks(star: Star, measure: RankOf, by: Sequence[str], filters: Filters, role: str = "sender") -> DataFrame:
    """Rank of each member among all, within the other grouping columns; one without successful payments ranks as 0."""
    if measure.column not in by:
        raise ValueError(f"{measure.name} needs {measure.column} among the grouping columns")
    totals = _seen(star, measure.column, by, filters, role).groupBy(*by).agg(F.coalesce(_ok_value(), F.lit(0)).alias("_value"))
    ranked = rank_desc(totals, "_value", measure.name, [c for c in by if c != measure.column])
    return slice_rows(ranked, {c: v for c, v in filters.items() if c == measure.column}).select(*by, measure.name)


def leaders(rows: DataFrame, column: str, n: int, within: Sequence[str]) -> DataFrame:
    """The ``n`` members of ``column`` with most successful value, and that ``_value``, for each group of ``within``; ties stay.

    The ranking sees one row a member, and of these only the best of each task.
    """
    members = rows.groupBy(*within, column).agg(_ok_value().alias("_value")).where("_value is not null")
    place = F.rank().over(Window.partitionBy(*within).orderBy(F.desc("_value")))
    return members.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def leading_value(star: Star, measure: LeadersOf, by: Sequence[str], filters: Filters, role: str = "sender") -> DataFrame:
    within = [c for c in by if c != measure.column]
    best = leaders(_seen(star, measure.column, by, filters, role), measure.column, measure.n, within)
    return best.groupBy(*within).agg(F.sum("_value").cast("double").alias(measure.name))


def with_leaders(star: Star, column: str, n: int, within: Sequence[str] = (), others: Sequence[str] = ()) -> Star:
    """A star for measures of leading members: ``is_leader`` tells payments of the ``n`` leading members of ``column``.

    Members lead by successful value within each group of ``within``; ties stay.  Any measure can be grouped or sliced by
    ``is_leader``, and by ``column``, ``within`` and ``others``.  Leaders are those of the whole star, whatever a slice hides.
    """
    settled = settled_star(star, column, *within, *others)
    best = leaders(settled.fact, column, n, within).select(*within, column, F.lit(True).alias("is_leader")).checkpoint()
    marked = null_safe_join(settled.fact, checked_broadcast(best), [*within, column])
    settled.fact = marked.withColumn("is_leader", F.coalesce("is_leader", F.lit(False)))
    return settled
