"""Every query that has a reference statement returns exactly the rows of that statement."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, duck

from corpusflow.plans import campaign_harvest, catalog, harvest, layout, plugins, reports, streams, text

CASES = {
    "scan_job_outputs": (harvest.scan_job_outputs, harvest.SCAN_JOB_OUTPUTS_SQL),
    "scan_job_events": (harvest.scan_job_events, harvest.SCAN_JOB_EVENTS_SQL),
    "event_usage": (harvest.event_usage, harvest.EVENT_USAGE_SQL),
    "attempt_runtimes": (harvest.attempt_runtimes, harvest.ATTEMPT_RUNTIMES_SQL),
    "job_reports": (harvest.job_reports, harvest.JOB_REPORTS_SQL),
    "job_outcome": (harvest.job_outcome, harvest.JOB_OUTCOME_SQL),
    "match_jobs": (harvest.match_jobs, harvest.MATCH_JOBS_SQL),
    "unharvested_jobs": (harvest.unharvested_jobs, harvest.UNHARVESTED_JOBS_SQL),
    "recent_batches": (harvest.recent_batches, harvest.RECENT_BATCHES_SQL),
    "collect_outputs": (harvest.collect_outputs, harvest.COLLECT_OUTPUTS_SQL),
    "journal_run_report": (harvest.journal_run_report, harvest.JOURNAL_RUN_REPORT_SQL),
    "harvest_status": (harvest.harvest_status, harvest.HARVEST_STATUS_SQL),
    "compound_outcome": (harvest.compound_outcome, harvest.COMPOUND_OUTCOME_SQL),
    "harvest_recent_batches": (harvest.harvest_recent_batches, harvest.HARVEST_RECENT_BATCHES_SQL),
    "publication_totals": (harvest.publication_totals, harvest.PUBLICATION_TOTALS_SQL),
    "upsert_stage_state": (harvest.upsert_stage_state, harvest.UPSERT_STAGE_STATE_SQL),
    "preview_harvest": (harvest.preview_harvest, harvest.PREVIEW_HARVEST_SQL),
    "accumulate_totals": (harvest.accumulate_totals, harvest.ACCUMULATE_TOTALS_SQL),
    "harvest_finished_jobs": (harvest.harvest_finished_jobs, harvest.HARVEST_FINISHED_JOBS_SQL),
}
for module in (campaign_harvest, catalog, layout, plugins, reports, streams, text):
    CASES.update(module.REFERENCE_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    fn, sql = CASES[name]
    tables = os.path.join(data_dir, scale)
    df = fn(spark, tables)
    expected = duck(tables).execute(sql).fetchall()
    assert_same_rows(df.collect(), expected, df.columns)
