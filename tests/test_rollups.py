"""Stored results that late, repeated and reordered batches keep up to date."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck, rows_of_spark
from sitelens.plans import contacts, history, pages
from sitelens.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_contact_directory_matches_reference_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(contacts.contact_directory(spark, d), duck(d), contacts.CONTACT_DIRECTORY_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_link_history_matches_a_loop_over_fetches(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    hrefs, fetches, want = {}, {}, []
    for r in pages.extract_nav_links_job(spark, d).filter("href <> ''").collect():
        hrefs.setdefault(r.page_id, set()).add(r.href)
    for r in pages.accepted_pages(spark, d).filter("norm_url is not null").drop("html").collect():
        fetches.setdefault(r.norm_url, []).append((r.crawled_at, r.page_id))
    for url, seen in fetches.items():
        seen.sort()
        running = {}
        for at, page in seen:
            now = hrefs.get(page, set())
            for href in set(running) - now:
                want.append((url, href, *running.pop(href), at))
            for href in now:
                first = running.get(href, (page, at, at, 0))
                running[href] = (first[0], first[1], at, first[3] + 1)
        want += [(url, href, *run, None) for href, run in running.items()]
    got = [tuple(r) for r in history.nav_link_history(spark, d).select(
        "norm_url", "href", "first_page_id", "first_seen", "last_seen", "fetches", "removed_at").collect()]
    assert len(got) == len(want) and set(got) == set(want) and want


@pytest.mark.parametrize("table,fact_id,rollup,facts", [
    ("form_posts", "post_id", contacts.contacts, contacts.addressed_posts),
    ("web_pages", "page_id", history.link_history, history.fetched_links),
])
def test_batches_in_any_order_give_the_table_of_one_load(spark, sf01, tmp_path, table, fact_id, rollup, facts):
    rows = facts(read_table(spark, sf01, table)).persist()
    whole = rollup(str(tmp_path / "whole"))
    whole.add(rows, 0)
    part = F.pmod(F.xxhash64(fact_id), F.lit(3))
    split = rollup(str(tmp_path / "split"))
    for batch_id, chosen in enumerate([part == 2, part == 0, part < 2, part == 2]):  # the last two repeat rows
        split.add(rows.filter(chosen), batch_id)
        if batch_id == 1:
            rollup(str(tmp_path / "split")).add(rows.filter(chosen), batch_id)  # runs again after a restart
    want = whole.read(spark)
    assert rows_of_spark(split.read(spark).select(*want.columns)) == rows_of_spark(want)
    rows.unpersist()
