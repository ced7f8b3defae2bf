"""Named measures, evaluated under any grouping and slice.

A *measure* is a named aggregate that can be reused under any grouping (``by``)
and any slice (``filters``: column -> allowed values).  Like the measures of a BI
model, a measure may carry its own condition on a column, and that condition
**replaces** whatever slice or grouping the caller puts on the same column:
the successful total sliced to failed rows is still the successful total.  A
measure may also **ignore** a column altogether (the grand total of a city beside
its per-purpose values).  Derived measures combine other measures after
aggregation (ratios, differences, growth).

Evaluation plan: measures are grouped by the context they actually see (the
``by`` and ``filters`` left after removing the columns they replace or ignore);
each distinct context is one ``groupBy().agg()`` over the fact with partial
aggregation; coarser contexts are joined back onto the grid of groups present,
null-safely, on their remaining keys.  Only the dimensions that a grouping
needs are joined, after their size has been checked.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.dates import id_month, id_to_date, id_year, is_weekend
from paystar.operators.joins import checked_broadcast, null_safe_join
from paystar.operators.ranking import rank_desc
from paystar.plans.star import Star
from paystar.session import ensure_checkpoint_dir

HOME_CURRENCY = "INR"


def _ok() -> Column:
    return F.col("status") == F.lit("Success")


def _failed() -> Column:
    return F.col("status") == F.lit("Failed")


def _value(cond: Column | None = None) -> Column:
    """Exact decimal sum of amount over rows meeting ``cond``, as a double."""
    amt = F.col("amount") if cond is None else F.when(cond, F.col("amount"))
    return F.sum(amt).cast("double")


@dataclass(frozen=True)
class Measure:
    """A base measure: a sum of amount, or a row count, over rows meeting a condition.

    ``replaces`` lists columns whose slice and grouping the measure's own
    condition overrides; ``ignores`` lists columns it is evaluated without.  A
    count of no rows is NULL (blank) unless ``zero_is_null`` is off.
    """

    name: str
    kind: str = "sum"
    condition: Callable[[], Column] | None = None
    replaces: frozenset[str] = frozenset()
    ignores: frozenset[str] = frozenset()
    zero_is_null: bool = True

    def aggregate(self) -> Column:
        cond = self.condition() if self.condition is not None else None
        if self.kind == "sum":
            return _value(cond)
        n = F.count(F.lit(1)) if cond is None else F.count_if(cond)
        return F.nullif(n, F.lit(0)) if self.zero_is_null else n

    @property
    def inputs(self) -> tuple["Measure", ...]:
        return (self,)


@dataclass(frozen=True)
class Derived:
    """A measure computed from other measures after aggregation."""

    name: str
    formula: Callable[..., Column]
    parts: tuple["Measure | Derived", ...] = field(default_factory=tuple)

    @property
    def inputs(self) -> tuple[Measure, ...]:
        seen: dict[str, Measure] = {}
        for p in self.parts:
            for m in p.inputs:
                seen.setdefault(m.name, m)
        return tuple(seen.values())


def with_filter(
    measure: Measure, column: str, predicate: Callable[[], Column], name: str | None = None
) -> Measure:
    """The measure restricted by a condition on ``column`` that replaces any slice on it.

    If the measure has a condition of its own on that column, the measure's own one holds.
    """
    inner = measure.condition
    if column in measure.replaces:
        predicate = inner

    def both() -> Column:
        return predicate() if inner in (None, predicate) else inner() & predicate()

    return Measure(
        name or f"{measure.name}_{column}",
        measure.kind,
        both,
        measure.replaces | frozenset({column}),
        measure.ignores,
        measure.zero_is_null,
    )


def ignoring(measure: Measure, *columns: str, name: str | None = None) -> Measure:
    """The same aggregate, evaluated without the slice and grouping on ``columns``."""
    return Measure(
        name or f"{measure.name}_all",
        measure.kind,
        measure.condition,
        measure.replaces,
        measure.ignores | frozenset(columns),
        measure.zero_is_null,
    )


def derived_measure(name: str, formula: Callable[..., Column], *parts: "Measure | Derived") -> Derived:
    """Define a measure as a formula over other measures' columns (in ``parts`` order)."""
    return Derived(name, formula, tuple(parts))


# ----------------------------------------------------------------- catalogue

_STATUS = frozenset({"status"})

TOTAL_TRANSACTION_VALUE = Measure("total_transaction_value", "sum", _ok, _STATUS)
TOTAL_TRANSACTIONS = Measure("total_transactions", "count", _ok, _STATUS)
OK_ROWS = Measure("_ok_rows", "count", _ok, _STATUS, zero_is_null=False)
FAILED_ROWS = Measure("_failed_rows", "count", _failed, _STATUS, zero_is_null=False)
ROWS = Measure("_rows", "count", zero_is_null=False)
ALL_VALUE = Measure("_all_value", "sum")
TOTAL_FAILED_VALUE = Measure("total_failed_value", "sum", _failed, _STATUS)
TRANSFER_VALUE = with_filter(
    TOTAL_TRANSACTION_VALUE,
    "transaction_type",
    lambda: F.col("transaction_type") == F.lit("Transfer"),
    "transfer_value",
)
WEEKEND_SPEND = Measure(
    "weekend_spend",
    "sum",
    lambda: _ok() & (F.col("is_weekend") == 1),
    frozenset({"status", "is_weekend", "day_type"}),
)
WEEKDAY_SPEND = Measure(
    "weekday_spend",
    "sum",
    lambda: _ok() & (F.col("is_weekend") == 0),
    frozenset({"status", "is_weekend", "day_type"}),
)
EXCEEDS_BALANCE_COUNT = Measure(
    "exceeds_balance_count",
    "count",
    lambda: F.col("amount_exceeds_balance") == 1,
    frozenset({"amount_exceeds_balance"}),
)
FOREIGN_CURRENCY_VALUE = Measure(
    "foreign_currency_value",
    "sum",
    lambda: ~F.col("currency").eqNullSafe(F.lit(HOME_CURRENCY)),
    frozenset({"currency"}),
)


def _ratio(a: str, b: str) -> Callable[..., Column]:
    return lambda: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))


AVERAGE_TICKET_SIZE = derived_measure(
    "average_ticket_size",
    lambda: F.try_divide(F.col("total_transaction_value"), F.col("total_transactions").cast("double")),
    TOTAL_TRANSACTION_VALUE,
    TOTAL_TRANSACTIONS,
)
SUCCESS_RATE = derived_measure("success_rate", _ratio("_ok_rows", "_rows"), OK_ROWS, ROWS)
FAILURE_RATE = derived_measure("failure_rate", _ratio("_failed_rows", "_rows"), FAILED_ROWS, ROWS)
TRANSFER_SHARE = derived_measure(
    "transfer_share",
    lambda: F.try_divide(
        F.when(F.col("total_transaction_value").isNotNull(), F.coalesce(F.col("transfer_value"), F.lit(0.0))),
        F.col("total_transaction_value"),
    ),
    TRANSFER_VALUE,
    TOTAL_TRANSACTION_VALUE,
)
EXCEEDS_BALANCE_RATE = derived_measure(
    "exceeds_balance_rate", _ratio("exceeds_balance_count", "_rows"), EXCEEDS_BALANCE_COUNT, ROWS
)
FOREIGN_CURRENCY_SHARE = derived_measure(
    "foreign_currency_share",
    lambda: F.try_divide(
        F.when(F.col("_all_value").isNotNull(), F.coalesce(F.col("foreign_currency_value"), F.lit(0.0))),
        F.nullif(F.col("_all_value"), F.lit(0.0)),
    ),
    FOREIGN_CURRENCY_VALUE,
    ALL_VALUE,
)

MEASURES: dict[str, Measure | Derived] = {
    m.name: m
    for m in (
        TOTAL_TRANSACTION_VALUE,
        TOTAL_TRANSACTIONS,
        AVERAGE_TICKET_SIZE,
        SUCCESS_RATE,
        FAILURE_RATE,
        TOTAL_FAILED_VALUE,
        WEEKEND_SPEND,
        WEEKDAY_SPEND,
        TRANSFER_SHARE,
        TRANSFER_VALUE,
        EXCEEDS_BALANCE_COUNT,
        EXCEEDS_BALANCE_RATE,
        FOREIGN_CURRENCY_VALUE,
        FOREIGN_CURRENCY_SHARE,
    )
}


# ----------------------------------------------------------------- evaluation

# Attributes that can be grouped or sliced on besides the fact's own columns.
_DATE_ATTRIBUTES = {
    "full_date": lambda: id_to_date(F.col("date_id")),
    "year": lambda: id_year(F.col("date_id")),
    "quarter": lambda: ((id_month(F.col("date_id")) - 1) / 3 + 1).cast("int"),
    "month": lambda: id_month(F.col("date_id")),
    "is_weekend": lambda: is_weekend(id_to_date(F.col("date_id"))),
    "day_type": lambda: F.when(is_weekend(id_to_date(F.col("date_id"))) == 1, "Weekend").otherwise("Weekday"),
}

ROLE_KEYS = {"sender": "sent_bank_id", "receiver": "received_bank_id"}


def modelled_fact(star: Star, columns: set[str], role: str = "sender") -> DataFrame:
    """The fact plus the requested date attributes and, if asked, the bank name of ``role``."""
    df = star.fact if columns & {"bank_name", *ROLE_KEYS.values()} else star.payments
    for name in sorted(columns | {"is_weekend"}):
        if name in _DATE_ATTRIBUTES and name not in df.columns:
            df = df.withColumn(name, _DATE_ATTRIBUTES[name]())
    if "bank_name" in columns:
        key = ROLE_KEYS[role]
        dim = checked_broadcast(star.dim_bank.withColumnRenamed("bank_id", key))
        df = df.join(dim, key, "left")
    return df


def slice_rows(df: DataFrame, filters: Mapping[str, Sequence]) -> DataFrame:
    for col, values in filters.items():
        vals = [v for v in values if v is not None]
        cond = F.col(col).isin(vals) if vals else F.lit(False)
        if len(vals) != len(values):
            cond = cond | F.col(col).isNull()
        df = df.where(cond)
    return df


class SlicedStar(Star):
    """A star over the fact rows that a slice keeps; its banks and calendar stay whole."""

    def __init__(self, star: Star, filters: Mapping[str, Sequence], role: str = "sender"):
        self.star, self.filters, self.role = star, dict(filters), role

    def _rows(self, *columns: str) -> DataFrame:
        return slice_rows(modelled_fact(self.star, {*self.filters, *columns}, self.role), self.filters)

    @property
    def payments(self) -> DataFrame:
        return self._rows()

    @property
    def fact(self) -> DataFrame:
        return self._rows("sent_bank_id")

    @property
    def dim_bank(self) -> DataFrame:
        return self.star.dim_bank

    @property
    def dim_date(self) -> DataFrame:
        return self.star.dim_date


def slice_star(star: Star, filters: Mapping[str, Sequence], role: str = "sender") -> Star:
    """The star that measures of successful payments see under a slice (column -> allowed values).

    They fix the status themselves, so a slice on it is left out.
    """
    kept = {column: values for column, values in filters.items() if column != "status"}
    return SlicedStar(star, kept, role) if kept else star


def _beside(groups: DataFrame, part: DataFrame, keys: list[str]) -> DataFrame:
    """``groups`` with the columns of ``part``, which has one row per ``keys`` (one row if there are none)."""
    if keys:
        return null_safe_join(groups, part, keys)
    one = F.lit(1)
    return groups.withColumn("_one", one).join(part.withColumn("_one", one), "_one", "left").drop("_one")


def evaluate_row_measures(
    star: Star,
    measures: Sequence[Measure | Derived | str],
    by: Sequence[str] = (),
    filters: Mapping[str, Sequence] | None = None,
    role: str = "sender",
    keep_empty: bool = False,
) -> DataFrame:
    """Evaluate measures that are aggregates of the fact's rows, under a grouping and a slice.

    Returns one row per group of ``by`` present in the sliced fact, with one
    column per requested measure.  Groups where every requested measure is NULL
    are dropped unless ``keep_empty``.  ``role`` chooses whether ``bank_name``
    means the sending or the receiving bank.
    """
    filters = dict(filters or {})
    by = list(by)
    wanted = [MEASURES[m] if isinstance(m, str) else m for m in measures]
    base: dict[str, Measure] = {}
    for m in wanted:
        for b in m.inputs:
            if base.setdefault(b.name, b) != b:
                raise ValueError(f"two different measures are named {b.name}; give one another name")
    needed = set(by) | set(filters)
    fact = modelled_fact(star, needed, role)
    if "bank_name" in by:
        fact = fact.where(F.col(ROLE_KEYS[role]).isNotNull())

    contexts: dict[tuple, list[Measure]] = {}
    for b in base.values():
        dropped = b.replaces | b.ignores
        ctx_by = tuple(c for c in by if c not in dropped)
        ctx_filters = tuple(sorted((c, tuple(v)) for c, v in filters.items() if c not in dropped))
        contexts.setdefault((ctx_by, ctx_filters), []).append(b)

    full_key = (tuple(by), tuple(sorted((c, tuple(v)) for c, v in filters.items())))
    grid = slice_rows(fact, filters).groupBy(*by).agg(
        F.count(F.lit(1)).alias("_grid_rows"),
        *[b.aggregate().alias(b.name) for b in contexts.pop(full_key, [])],
    )
    for (ctx_by, ctx_filters), ms in contexts.items():
        part = slice_rows(fact, dict(ctx_filters)).groupBy(*ctx_by).agg(
            *[b.aggregate().alias(b.name) for b in ms]
        )
        if not ctx_by:
            part = F.broadcast(part)  # one row
        grid = _beside(grid, part, list(ctx_by))

    done: set[str] = set()
    for m in wanted:
        grid = _add_derived(grid, m, done)
    result = grid.select(*by, *[m.name for m in wanted])
    if not keep_empty and wanted:
        any_value = None
        for m in wanted:
            c = F.col(m.name).isNotNull()
            any_value = c if any_value is None else any_value | c
        result = result.where(any_value)
    return result


def _add_derived(df: DataFrame, m: Measure | Derived, done: set[str]) -> DataFrame:
    """Add a derived measure's column after the derived measures it is built from."""
    if isinstance(m, Derived):
        for p in m.parts:
            df = _add_derived(df, p, done)
        if m.name not in done:
            df = df.withColumn(m.name, m.formula())
            done.add(m.name)
    return df


# ------------------------------------------------------------ special measures


def bank_flows(star: Star, within: Sequence[str] = ()) -> DataFrame:
    """Successful value sent, received and net per bank (and group of ``within``), in one pass over the fact.

    Each transaction contributes a sending leg and a receiving leg; the legs are
    aggregated by bank id (partial aggregation absorbs the few hot banks) and only
    then named.  A missing side is NULL in its own column and counts as 0 in the
    net flow.
    """
    legs = (
        star.fact.where(_ok())
        .select(
            *within,
            F.inline(
                F.array(
                    F.struct(F.col("sent_bank_id").alias("bank_id"), F.lit(True).alias("sent"), F.col("amount")),
                    F.struct(F.col("received_bank_id").alias("bank_id"), F.lit(False).alias("sent"), F.col("amount")),
                )
            )
        )
        .where(F.col("bank_id").isNotNull())
    )
    flows = legs.groupBy(*within, "bank_id").agg(
        F.sum(F.when(F.col("sent"), F.col("amount"))).alias("_sent"),
        F.sum(F.when(~F.col("sent"), F.col("amount"))).alias("_received"),
    )
    named = flows.join(checked_broadcast(star.dim_bank), "bank_id")
    return named.select(
        *within,
        "bank_name",
        F.col("_sent").cast("double").alias("value_sent"),
        F.col("_received").cast("double").alias("value_received"),
        (F.coalesce(F.col("_received"), F.lit(0)) - F.coalesce(F.col("_sent"), F.lit(0)))
        .cast("double")
        .alias("net_flow"),
    )


def value_sent_by_bank(star: Star) -> DataFrame:
    """Successful value sent per bank (sender role)."""
    return bank_flows(star).where(F.col("value_sent").isNotNull()).select("bank_name", "value_sent")


def value_received_by_bank(star: Star) -> DataFrame:
    """Successful value received per bank (receiver role)."""
    return bank_flows(star).where(F.col("value_received").isNotNull()).select("bank_name", "value_received")


def bank_net_flow(star: Star) -> DataFrame:
    """Value received minus value sent per bank; sums to zero over complete transactions."""
    return bank_flows(star).select("bank_name", "net_flow")


def bank_pair_matrix(star: Star) -> DataFrame:
    """Successful count and value per (sending bank, receiving bank) pair.

    The cross-tabulation behind the bank-flow page.  Pairs are aggregated on the
    two bank ids first (partial aggregation absorbs a hot pair before the
    shuffle) and only then named; a missing side keeps a NULL name.
    """
    pairs = (
        star.fact.where(_ok())
        .groupBy("sent_bank_id", "received_bank_id")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("_v"))
    )
    names = checked_broadcast(star.dim_bank)
    sent = names.select(F.col("bank_id").alias("sent_bank_id"), F.col("bank_name").alias("sending_bank"))
    received = names.select(
        F.col("bank_id").alias("received_bank_id"), F.col("bank_name").alias("receiving_bank")
    )
    return (
        pairs.join(sent, "sent_bank_id", "left")
        .join(received, "received_bank_id", "left")
        .select(
            "sending_bank",
            "receiving_bank",
            "txn_count",
            F.col("_v").cast("double").alias("total_transaction_value"),
        )
    )


def top_purpose_value(star: Star, by: Sequence[str] = ("year",)) -> DataFrame:
    """Successful value of the leading purpose per group; tied leaders are added.

    Any purpose slice is ignored.  The ranking window runs over (group, purpose)
    totals, never over the fact.
    """
    by = list(by)
    fact = modelled_fact(star, set(by))
    per_purpose = fact.where(_ok()).groupBy(*by, "purpose").agg(F.sum("amount").alias("_v"))
    if by:
        leaders = per_purpose.withColumn(
            "_r", F.rank().over(Window.partitionBy(*by).orderBy(F.desc("_v")))
        ).where(F.col("_r") == 1)
    else:
        leaders = per_purpose.where(F.col("_v") == per_purpose.select(F.max("_v")).scalar())
    return leaders.groupBy(*by).agg(F.sum("_v").cast("double").alias("top_purpose_value"))


def member_rank(star: Star, column: str, rank_name: str) -> DataFrame:
    """Rank every member of ``column`` by successful value, highest first; ties share a rank.

    Members without successful rows rank with value 0.  The rank is computed over
    the member totals, never over the fact, and spread over range partitions.
    """
    ensure_checkpoint_dir(star.payments.sparkSession)
    totals = star.payments.groupBy(column).agg(
        F.coalesce(F.sum(F.when(_ok(), F.col("amount"))), F.lit(0)).cast("double").alias("total_transaction_value")
    ).checkpoint()  # ranking reads them more than once
    return rank_desc(totals, "total_transaction_value", rank_name)


def merchant_ranks_by_device(star: Star) -> DataFrame:
    """Successful value per device type and merchant, with the merchant's rank on the device and over all devices."""
    paid = star.payments.where(_ok())
    ensure_checkpoint_dir(paid.sparkSession)
    pairs = paid.groupBy("device_type", "merchant_name").agg(F.sum("amount").alias("_value")).checkpoint()  # both ranks read them
    merchants = pairs.groupBy("merchant_name").agg(F.sum("_value").alias("_all"))
    overall = rank_desc(merchants, "_all", "overall_rank").drop("_all")
    return null_safe_join(rank_desc(pairs, "_value", "device_rank", ["device_type"]), overall, ["merchant_name"]).select(
        "device_type",
        "merchant_name",
        F.col("_value").cast("double").alias("total_transaction_value"),
        "device_rank",
        "overall_rank",
    )


def merchant_rank(star: Star) -> DataFrame:
    return member_rank(star, "merchant_name", "merchant_rank")


def city_rank(star: Star) -> DataFrame:
    return member_rank(star, "city", "city_rank")
