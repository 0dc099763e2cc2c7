"""Reports from stored sums equal reports over all records."""

from pyspark.sql import functions as F

from tallyhouse.plans import jobs
from tallyhouse.plans.incremental import report_due_runs
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versions import VersionedTable
from tests.conftest import data_root


def _by_run(rows):
    return {r.run_id: [round(v, 1) for v in r[1:]] for r in rows}


def test_later_runs_need_only_new_records(spark, scratch):
    data_dir = f"{data_root()}/sf0.001"
    at_once = _by_run(jobs.incremental_hourly_report(spark, data_dir, warehouse=f"{scratch}/once").collect())
    records, runs, products = (read_table(spark, data_dir, name) for name in ("order_messages", "report_runs", "products"))
    tables = [VersionedTable(spark, f"{scratch}/parts/{name}") for name in ("sums", "run_reports", "report")]
    middle = runs.agg(F.percentile("run_id", 0.5).cast("bigint")).first()[0]
    first = runs.where(F.col("run_id") <= middle)
    last = first.where("state = 'success'").agg(F.max("started_at")).first()[0]

    report_due_runs(records, first, products, *tables)
    # The sums are lost after the report rows are written, as by a crash: nothing is appended twice.
    again = VersionedTable(spark, f"{scratch}/parts/sums_again")
    report_due_runs(records, first, products, again, *tables[1:])
    rows = report_due_runs(records.where(F.col("timestamp") > last), runs, products, again, *tables[1:]).collect()
    assert len(rows) == len(at_once) and _by_run(rows) == at_once
    assert tables[2].read().count() == len(rows)

    version = tables[2].version()
    assert len(report_due_runs(records, runs, products, again, *tables[1:]).collect()) == len(rows)
    assert tables[2].version() == version
