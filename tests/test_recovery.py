"""Markup, white space, JSON and repeated ingests that simple rules get wrong."""

import pytest
from pyspark.sql import functions as F

from sitelens.functions.jsonpath import json_status
from sitelens.functions.navparse import extract_links
from sitelens.functions.text import is_blank, trimmed
from sitelens.sources import ingest
from sitelens.sources.tables import read_table


@pytest.mark.parametrize("html,want", [
    ("<a href=/logo>Logo<nav><ul><li><a href=/x>X</a></li></ul></nav>", [(0, 0, "/x", None, "X")]),
    ("<li><nav><li><a href=/x>X</a></nav>", [(0, 1, "/x", None, "X")]),
    ("<nav><ul><li><ul></li><li><a href=/x>X</a></ul></ul></nav>", [(0, 1, "/x", None, "X")]),
    ("<nav/><a href=/x />X</a>", [(0, 0, "/x", None, "X")]),
])
def test_unclosed_and_stray_tags(html, want):
    assert extract_links(html) == want


def test_white_space_and_stray_brackets(spark):
    rows = [(" \t\r\n",), ("\ttoggle\n",), (None,), ('{"a":1}]',), ('{"a":1}}',), (' {"a":1} ',), ("[1]",)]
    got = spark.createDataFrame(rows, "v string").select(
        is_blank(F.col("v")), trimmed(F.col("v")), json_status(F.col("v"))).collect()
    assert [r[0] for r in got] == [True, False, None, False, False, False, False]
    assert got[1][1] == "toggle"
    assert [r[2] for r in got[2:]] == ["null", "unparseable", "unparseable", "ok", "not_object"]


@pytest.mark.parametrize("log", list(ingest.LOGS))
def test_ingest_in_parts_equals_ingest_at_once(spark, sf001, tmp_path, log):
    raw = read_table(spark, sf001, log)
    half = F.pmod(F.col("event_id"), F.lit(2)) == 0
    at_once = ingest.ingest_log(raw, log, str(tmp_path / "once"))
    for part in (raw.filter(half), raw.filter(~half), raw):
        in_parts = ingest.ingest_log(part, log, str(tmp_path / "parts"))
    for table in ("clean", "quarantine"):
        once, parts = (spark.read.parquet(p[table]) for p in (at_once, in_parts))
        assert once.count() == parts.count()
        assert once.exceptAll(parts).isEmpty()
