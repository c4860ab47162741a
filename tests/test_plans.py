"""Physical-plan properties the jobs rely on at scale."""

import os

from sitelens.plans import pages, viewport


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_band_filter_reaches_the_scan(spark, data_root):
    plan = _plan(viewport.filter_width_band(spark, os.path.join(data_root, "sf0.01")))
    assert "LessThanOrEqual(width,980.0)" in plan


def test_link_extraction_reads_only_ids_and_html(spark, data_root):
    plan = _plan(pages.nav_links_shared_pages(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<page_id:bigint,html:string>" in plan


def test_band_labels_need_no_join(spark, data_root):
    plan = _plan(viewport.assign_width_bands(spark, os.path.join(data_root, "sf0.01")))
    assert "Join" not in plan and "BroadcastExchange" not in plan


def test_sequential_job_shuffles_rows_once(spark, data_root):
    plan = _plan(viewport.band_transitions(spark, os.path.join(data_root, "sf0.01")))
    initial = plan.split("Initial Plan")[-1]
    # Rows move once, by (session, hour); copies are dropped inside that
    # partitioning, so there is no separate shuffle by event id.
    assert initial.count("REPARTITION_BY_COL") == 1
    assert "hashpartitioning(event_id" not in initial
