"""Physical plans have the shape we want at scale."""

import os
import re
from datetime import UTC, datetime

import pytest

from paystar import jobs
from paystar.functions.dates import ISO_DAY
from paystar.plans import analyses as an
from paystar.plans import customers, drilldown, publish, quality
from paystar.plans.incremental import BatchStore
from paystar.plans.spellings import spelling_variants
from paystar.plans.star import build_star, conform, judged_versions, load_star, naming_new_banks, valid_versions
from paystar.sources.schemas import EXPORT_SCHEMA
from paystar.sources.tables import Inputs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_joins_are_broadcast_and_no_python_runs(spark, data_dir):
    star = load_star(spark, os.path.join(data_dir, "sf0.001"))
    fact_plan = plan_of(star.fact)
    assert "BroadcastHashJoin" in fact_plan and "SortMergeJoin" not in fact_plan
    for df in (an.bank_failure_rate(star), an.zscore_outliers(star), an.spend_by_purpose(star)):
        p = plan_of(df)
        assert "SortMergeJoin" not in p
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_top_k_avoids_a_full_sort(spark, data_dir):
    star = load_star(spark, os.path.join(data_dir, "sf0.001"))
    assert "TakeOrderedAndProject" in plan_of(an.top_failed_transactions(star))


def test_filters_reach_the_parquet_scan(spark, data_dir, tmp_path):
    from paystar.plans.publish import read_star, write_star

    star = load_star(spark, os.path.join(data_dir, "sf0.001"))
    write_star(star, str(tmp_path / "s"))
    stored = read_star(spark, str(tmp_path / "s"), register=False)
    q = stored.fact.where("year_month = 202401 AND purpose = 'Food'").select("amount")
    p = plan_of(q)
    assert "PartitionFilters" in p and "PushedFilters" in p and "purpose" in p


def logical_plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "job, reads", [(jobs.weekday_spend, 1), (customers.failed_value_recovery, 2), (quality.quarantine_rows_of, 1)]
)
def test_dates_are_parsed_once_a_read(spark, data_dir, job, reads):
    folder = os.path.join(data_dir, "sf0.001")
    df = job(Inputs.load(spark, folder)) if job is quality.quarantine_rows_of else job(spark, folder)
    assert logical_plan_of(df).count(ISO_DAY) == reads


def test_orphan_keys_read_the_fact_once(spark, data_dir):
    assert logical_plan_of(quality.orphan_keys(spark, os.path.join(data_dir, "sf0.001"))).count("Window [") == 1


@pytest.mark.parametrize(
    "job",
    [jobs.monthly_city_scorecard, jobs.merchant_ranks_by_device, drilldown.merchant_league_table, jobs.zscore_outliers],
)
def test_ranked_totals_do_not_read_the_export_again(spark, data_dir, job):
    assert "TransactionDate" not in logical_plan_of(job(spark, os.path.join(data_dir, "sf0.001")))


def test_spellings_are_counted_without_multiplying_rows(spark, data_dir):
    assert "Generate" not in logical_plan_of(spelling_variants(spark, os.path.join(data_dir, "sf0.001")))


def test_daily_totals_need_no_banks(spark, data_dir, tmp_path):
    inputs = Inputs.load(spark, os.path.join(data_dir, "sf0.001"))
    store = BatchStore(spark, str(tmp_path), inputs.bank_list, inputs.value_domains)
    assert "bank_id" not in logical_plan_of(store.daily_totals())


def test_only_transactions_that_name_a_new_bank_are_compared_for_the_banks(spark):
    def row(transaction, bank, hour):
        values = {"TransactionID": transaction, "BankNameSent": bank, "ExportedAt": datetime(2024, 1, 2, hour, tzinfo=UTC)}
        paid = {"TransactionDate": "2024-01-01", "Amount": 5.0, "Status": "Success"}
        return tuple((values | paid).get(name) for name in EXPORT_SCHEMA.names)

    # payments made up for the test: the second one's newest version names a published bank
    rows = [row("a", "Arka Bank", 1), row("b", "Old Bank", 1), row(" b", "arka  bank", 2), row("c", "New Bank", 1), row("d", None, 1)]
    banks = spark.createDataFrame([(7, "Arka Bank")], "bank_id int, bank_name string")
    domains = spark.createDataFrame([], "column_name string, allowed_value string")
    inputs = Inputs(spark.createDataFrame(rows, EXPORT_SCHEMA), banks, domains)
    assert sorted(r[0] for r in naming_new_banks(inputs).export.select("TransactionID").collect()) == [" b", "b", "c"]
    assert sorted(map(tuple, build_star(inputs).dim_bank.collect())) == [(7, "Arka Bank"), (8, "New Bank")]


def test_cleaning_all_columns_is_short_enough_to_be_compiled(spark, data_dir, capsys):
    """The JVM interprets methods of more than 8,000 bytes, which makes them many times slower."""
    conform(Inputs.load(spark, os.path.join(data_dir, "sf0.001")).export).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_transfer_value_reads_the_export_once(spark, data_dir):
    plan = plan_of(jobs.transfer_value_by_type_slice(spark, os.path.join(data_dir, "sf0.001")))
    assert "FileScan" not in plan  # both passes read what was stored


def test_comparing_cleaned_versions_is_short_enough_to_be_compiled(spark, data_dir, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows no code before it runs
    try:
        valid_versions(Inputs.load(spark, os.path.join(data_dir, "sf0.001"))).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_versions_are_judged_in_one_shuffle(spark, data_dir):
    judged = judged_versions(Inputs.load(spark, os.path.join(data_dir, "sf0.001")))
    assert plan_of(judged).count("Exchange hashpartitioning") == 1


def test_a_micro_batch_is_stored_without_a_shuffle_of_its_rows(spark, data_dir, tmp_path, monkeypatch):
    inputs = Inputs.load(spark, os.path.join(data_dir, "sf0.001"))
    store = BatchStore(spark, str(tmp_path), inputs.bank_list, inputs.value_domains)
    plans, typed = [], store._typed
    monkeypatch.setattr(store, "_typed", lambda rows: plans.append(plan_of(rows)) or typed(rows))
    assert store.load_epoch(inputs.export, "feed", 0) and not store.load_epoch(inputs.export, "feed", 0)
    assert plans and not any("Exchange" in plan for plan in plans)


def test_payments_are_worked_out_once_for_the_bank_extracts(spark, data_dir, tmp_path, monkeypatch):
    """Ranges would need a second pass over all payments to find their bounds."""
    monkeypatch.setattr(type(spark.range(0)), "repartitionByRange", None)
    assert publish.bank_extracts(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "extracts")).count() > 0
