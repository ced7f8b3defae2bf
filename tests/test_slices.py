"""Slices of time measures and reports, CSV exchange and the publishing gate, on hand-worked rows."""

import pytest

from golden import BASE_TIME, CORE, export_row, golden_export_rows, write_delivery
from paystar.operators import time_measures as tm
from paystar.operators.measures import slice_star
from paystar.plans import exchange, publish, quality
from paystar.plans.reports import REPORTS, report
from paystar.plans.star import load_star
from paystar.sources.schemas import CALENDAR_DAYS_SCHEMA


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_delivery(spark, str(tmp_path_factory.mktemp("delivery")), golden_export_rows())


def values(df, *columns):
    return {tuple(r[c] for c in columns[:-1]): r[columns[-1]] for r in df.collect()}


def test_month_to_date_by_city(spark, folder):
    found = values(tm.mtd_value(load_star(spark, folder), ["city"]).where("year(full_date) = 2024"), "city", "full_date", "mtd_value")
    by_day = {(city, str(day)): v for (city, day), v in found.items()}
    assert (by_day["North", "2024-01-01"], by_day["North", "2024-01-09"], by_day["North", "2024-01-10"]) == (10, 10, 100)
    assert by_day["South", "2024-01-31"] == 20 and ("South", "2024-01-01") not in by_day


def test_reports_follow_a_slice(spark, folder):
    star = load_star(spark, folder)
    north = {"city": ["North"], "status": ["Failed"]}
    assert values(report(star, "spending_by_purpose", north), "purpose", "total_transaction_value") == {("Food",): 200, ("Others",): 30}
    cards = report(star, "overview_kpis", north).first()
    assert (cards.total_transaction_value, cards.total_failed_value) == (230, 400)
    assert [r.transaction_id for r in report(star, "quality_breach_table", north).collect()] == ["T5"]
    flows = values(report(star, "flow_by_bank", north), "bank_name", "net_flow")
    assert sum(flows.values()) == 0
    for name in REPORTS:
        assert report(star, name, north).columns == report(star, name).columns


def test_previous_month_in_a_slice(spark, folder):
    sliced = slice_star(load_star(spark, folder), {"city": ["South"]})
    assert values(tm.previous_month_value(sliced), "year", "month", "previous_month_value") == {(2024, 1): 200, (2024, 2): 20, (2024, 3): 150}


def test_csv_keeps_odd_texts_and_reports_misfits(spark, tmp_path):
    # Made-up texts that a careless CSV file would change.
    odd = ['a,"b"', "back\\slash", "null", "007", '"', "\\", "é😀", "#x", None]
    rows = [export_row(spec, BASE_TIME, City=city) for spec, city in zip(CORE, odd)]
    folder = write_delivery(spark, str(tmp_path / "in"), rows, bank_names=("Two\nlines", " spaced "))
    star, target = load_star(spark, folder), str(tmp_path / "out")
    assert exchange.exchange_star_csv(spark, folder, target).exceptAll(star.fact).count() == 0
    exchange.write_star_csv(star, target)
    loaded = exchange.read_star_csv(spark, target)
    for part in ("fact", "dim_bank", "dim_date"):
        assert sorted(map(str, getattr(loaded, part).collect())) == sorted(map(str, getattr(star, part).collect()))
    (tmp_path / "out/dim_bank/more.csv").write_text("bank_id,bank_name\nseven,X\n")
    (found,) = exchange.misfits(spark, target).collect()
    assert (found.table_name, found.misfit.strip()) == ("dim_bank", "seven,X")
    banks = exchange.read_star_csv(spark, target).dim_bank
    assert banks.count() == len(banks.collect()) == banks.select("bank_name").distinct().count() == star.dim_bank.count()


def test_a_failed_check_stops_publishing(spark, folder, tmp_path):
    with pytest.raises(RuntimeError, match="quarantine_rows"):
        publish.publish_star(spark, folder, str(tmp_path / "star"), must_pass=["quarantine_rows"])
    assert not (tmp_path / "star").exists()
    quality.quality_gate(spark, folder, str(tmp_path / "findings"))
    assert spark.read.parquet(str(tmp_path / "findings/quarantine_rows")).count() == 5


def test_fact_is_stored_by_month_with_its_quarantine(spark, folder, tmp_path):
    assert publish.store_export_fact(spark, folder, str(tmp_path)).count() == 9
    assert (tmp_path / "fact/year_month=202302").exists()
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 5


def test_equal_numbers_are_one_value(spark):
    row = quality.profile_columns_of(spark.createDataFrame([(0.0,), (-0.0,)], "x double")).first()
    assert (row["distinct"], row.is_unique) == (1, False)


def test_calendar_rows_that_contradict_themselves_are_written(spark, tmp_path):
    # Made up: the second day carries the wrong month name.
    days = [(20240101, "2024-01-01 00:00:00", 2024, 1, 1, "Jan", 1, "Mon", 0), (20240102, "2024-01-02 00:00:00", 2024, 1, 1, "Feb", 2, "Tue", 0)]
    spark.createDataFrame(days, CALENDAR_DAYS_SCHEMA).write.parquet(str(tmp_path / "calendar_days.parquet"))
    assert quality.read_calendar_dimension(spark, str(tmp_path), str(tmp_path / "misfits")).count() == 2
    assert [r.date_id for r in spark.read.parquet(str(tmp_path / "misfits")).collect()] == [20240102]
