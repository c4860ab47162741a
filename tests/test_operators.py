"""Hand-built edge cases for each operator, and sequential reference loops.

All pages, events, documents and form values below are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sitelens.functions.bands import Band
from sitelens.functions.navparse import extract_links
from sitelens.functions.text import SVG_URL_RULES
from sitelens.operators import bands as bops
from sitelens.operators import sequences as seq
from sitelens.operators.cleaning import (fill_placeholders, project_paths, rewrite_text,
                                         strip_placeholders)
from sitelens.operators.links import classify_links, extract_nav_links, render_nav_list
from sitelens.operators.scan import hour_chunk

DEFAULT = [Band("default", "xxsmall", None, 360), Band("default", "xsmall", 361, 480),
           Band("default", "small", 481, 736), Band("default", "medium", 737, 980),
           Band("default", "large", 981, 1280), Band("default", "xlarge", 1281, 1680),
           Band("default", "default", 1681, None)]
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _order():
    return [F.col("ts"), F.col("seq"), F.col("event_id")]


def _events(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def _ts(i, spacing_minutes=1):
    return T0 + dt.timedelta(minutes=i * spacing_minutes)


# --- links ---------------------------------------------------------------------

def test_parser_nested_lists_entities_and_targets():
    html = ('<nav><ul><li><a href=/a>A</a><ul><li><a href="/b" target="_blank">'
            '<b>B</b> &amp; C</a></li></ul></li></ul></nav>')
    assert extract_links(html) == [(0, 0, "/a", None, "A"), (1, 1, "/b", "_blank", "B & C")]


def test_parser_unclosed_items_and_missing_href():
    assert extract_links("<nav><ul><li><a>X</a><li><a>Y</a></ul></nav>") == [
        (0, 0, None, None, "X"), (1, 0, None, None, "Y")]


def test_parser_ignores_comments_scripts_and_outside_links():
    html = ('<!-- <nav><a href=/c>c</a></nav> --><script>var s = "<nav><a href=/s>s</a></nav>";'
            '</script><a href=/out>out</a><nav></nav>')
    assert extract_links(html) == []
    assert extract_links(None) == []
    assert extract_links("") == []


def test_parser_case_attributes_stray_tags_and_second_nav():
    html = ('<NAV><UL><LI><A HREF=/x>x</A></UL></NAV></div></li>'
            '<nav><a href>e</a><a href="">f<a href=/g>g</nav><li><ul><li><nav><a href=/h>h</a>')
    assert extract_links(html) == [(0, 0, "/x", None, "x"), (1, 0, "", None, "e"),
                                   (2, 0, "", None, "f"), (3, 0, "/g", None, "g"),
                                   (4, 1, "/h", None, "h")]


def test_extract_nav_links_on_spark(spark):
    pages = spark.createDataFrame(
        [(1, "<nav><a href=/a>A</a><a href='#navPanel'>P</a></nav>"), (2, None), (3, "<p>x</p>")],
        "page_id long, html string")
    rows = extract_nav_links(pages).orderBy("page_id", "pos").collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0, "/a", None, "A"),
                                        (1, 1, 0, "#navPanel", None, "P")]


def test_classify_links(spark):
    links = spark.createDataFrame(
        [(1, 0, 0, None, None, ""), (1, 1, 0, "", None, ""), (1, 2, 0, "#", None, ""),
         (1, 3, 0, "#navPanel", None, ""), (1, 4, 0, "#top", None, ""),
         (1, 5, 0, "/a", "_blank", ""), (1, 6, 0, "#", "_blank", ""),
         (1, 7, 0, "#NavPanel", None, ""), (1, 8, 0, " # ", None, "")],
        "page_id long, pos int, depth int, href string, target string, text string")
    got = {r.pos: (r.kind, r.navigable) for r in classify_links(links, "navPanel").collect()}
    assert got == {0: ("inert", False), 1: ("inert", False), 2: ("inert", False),
                   3: ("panel", False), 4: ("same_window", True), 5: ("new_window", True),
                   6: ("inert", False), 7: ("same_window", True), 8: ("same_window", True)}


def test_render_menu_escapes_and_skips_empty_attributes(spark):
    links = spark.createDataFrame(
        [(1, 1, 1, "/b", "", "B & C"), (1, 0, 0, '/q?a="1"&b', "_blank", None)],
        "page_id long, pos int, depth int, href string, target string, text string")
    r = render_nav_list(links).first()
    assert r.menu == ('<a class="link depth-0" target="_blank" href="/q?a=&quot;1&quot;&amp;b">'
                      '<span class="indent-0"></span></a>'
                      '<a class="link depth-1" href="/b"><span class="indent-1"></span>'
                      'B &amp; C</a>')
    assert r.link_count == 2


# --- bands -----------------------------------------------------------------------

def test_assign_bands_edges(spark):
    df = spark.createDataFrame([(v,) for v in (360.0, 361.0, 736.0, 736.5, 737.0, 1681.0, None)],
                               "width double")
    got = [r.band for r in bops.assign_bands(df, "width", DEFAULT).collect()]
    assert got == ["xxsmall", "xsmall", "small", None, "medium", "default", None]


def test_overlapping_bands_give_a_row_per_match(spark):
    bands = [Band("legacy", "tab", 768, 1199), Band("legacy", "tab_wide", 1000, 1300),
             Band("legacy", "mob", None, 760)]
    df = spark.createDataFrame([(1, 1100.0), (2, 765.0)], "id long, width double")
    got = sorted((r.id, r.band) for r in bops.assign_bands(df, "width", bands, "legacy").collect())
    assert got == [(1, "tab"), (1, "tab_wide"), (2, None)]


FILTER_CASES = [
    # op, band, expected kept values among 736, 737, 980, 981, -5, 5000
    ("=", "medium", [737, 980]), ("!", "medium", [736, 981, -5, 5000]),
    (">", "medium", [981, 5000]), ("<", "medium", [736, -5]),
    (">=", "medium", [737, 980, 981, 5000]), ("<=", "medium", [736, 737, 980, -5]),
    ("=", "xxsmall", [-5]), ("!", "xxsmall", [736, 737, 980, 981, 5000]),
    (">", "xxsmall", [736, 737, 980, 981, 5000]), ("<", "xxsmall", []),
    (">=", "xxsmall", [736, 737, 980, 981, -5, 5000]), ("<=", "xxsmall", [-5]),
    ("=", "default", [5000]), ("!", "default", [736, 737, 980, 981, -5]),
    (">", "default", []), ("<", "default", [736, 737, 980, 981, -5]),
    (">=", "default", [5000]), ("<=", "default", [736, 737, 980, 981, -5, 5000]),
]


@pytest.mark.parametrize("op,band,kept", FILTER_CASES)
def test_filter_band_all_cells(spark, op, band, kept):
    values = [736, 737, 980, 981, -5, 5000]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "width double")
    got = sorted(int(r.width) for r in bops.filter_band(df, "width", DEFAULT, op, band).collect())
    assert got == sorted(kept)


def test_filter_band_is_pushed_to_the_scan(spark, tmp_path):
    path = str(tmp_path / "w")
    spark.createDataFrame([(1.0,), (2000.0,)], "width double").write.parquet(path)
    plan = bops.filter_band(spark.read.parquet(path), "width", DEFAULT, "<=", "medium") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(width), LessThanOrEqual(width,980.0)]" in plan


def test_unknown_band_raises(spark):
    df = spark.createDataFrame([(1.0,)], "width double")
    with pytest.raises(ValueError):
        bops.filter_band(df, "width", DEFAULT, "<=", "huge")
    with pytest.raises(ValueError):
        bops.filter_band(df, "width", DEFAULT, "~", "medium")


def test_band_transitions_example(spark):
    widths = [900.0, 950.0, 1000.0, None, 1100.0, 980.0]
    df = _events(spark, [(i, 1, _ts(i, 50), i, w) for i, w in enumerate(widths)],
                 "event_id long, session_id long, ts timestamp, seq long, width double")
    out = bops.band_transitions(df, ["session_id"], _order(), hour_chunk("ts"), "width", DEFAULT,
                                "<=", "medium")
    got = sorted((r.event_id, r.transition) for r in out.collect())
    assert got == [(0, "enter"), (2, "leave"), (5, "enter")]


def test_band_audit(spark):
    bands = spark.createDataFrame(
        [("legacy", "desk", 1200, None), ("legacy", "tab", 768, 1199),
         ("legacy", "tab_wide", 1000, 1300), ("legacy", "mob", None, 760),
         ("default", "a", None, 10), ("default", "b", 11, None), ("odd", "bad", 50, 40),
         ("odd", "x", 0, 100000)],
        "scheme string, band string, lo long, hi long")
    got = sorted(tuple(r) for r in bops.band_audit(bands).collect())
    assert got == [("legacy", "gap", 761, 767, []),
                   ("legacy", "overlap", 1000, 1199, ["tab", "tab_wide"]),
                   ("legacy", "overlap", 1200, 1300, ["desk", "tab_wide"])]


# --- sequences -------------------------------------------------------------------

TOUCH_SCHEMA = ("event_id long, session_id long, ts timestamp, seq long, phase string, "
                "x double, y double")


def _swipes(spark, rows, sides=("right",)):
    df = _events(spark, rows, TOUCH_SCHEMA)
    return seq.detect_swipes(df, ["session_id"], _order(), hour_chunk("ts"),
                             F.col("phase") == "start", F.col("phase") == "move",
                             F.col("x"), F.col("y"), sides)


def test_swipe_example(spark):
    pts = [("start", 0, 0), ("move", 50, 0), ("move", 51, 20), ("move", 51, 19), ("move", 90, 0)]
    rows = [(i, 1, _ts(i), i, p, float(x), float(y)) for i, (p, x, y) in enumerate(pts)]
    got = [(r.event_id, r.dx, r.dy) for r in _swipes(spark, rows).collect()]
    assert got == [(3, -51.0, -19.0)]


def test_swipe_needs_a_start_and_restarts(spark):
    pts = [("move", 99, 0), ("start", 0, 0), ("start", 40, 0), ("move", 60, 0)]
    rows = [(i, 1, _ts(i), i, p, float(x), float(y)) for i, (p, x, y) in enumerate(pts)]
    assert _swipes(spark, rows).count() == 0


def test_toggle_example(spark):
    acts = ["hide", "toggle", "toggle", "toggle", "hide", "hide", "toggle"]
    df = _events(spark, [(i, 1, _ts(i, 37), i, a) for i, a in enumerate(acts)],
                 "event_id long, session_id long, ts timestamp, seq long, effect string")
    out = seq.toggle_state(df, ["session_id"], _order(), hour_chunk("ts"), F.col("effect"))
    got = [(r.is_on, r.changed) for r in out.orderBy("event_id").collect()]
    assert [g[0] for g in got] == [False, True, False, True, False, False, True]
    assert [g[1] for g in got] == [False, True, True, True, True, False, True]


def test_pin_rows_example(spark):
    df = spark.createDataFrame([(1, "a", 0, False), (1, "b", 1, True), (1, "c", 2, None),
                                (1, "d", 3, True)], "k long, label string, pos int, p boolean")
    for mode, want in (("last_first", "dbac"), ("stable", "bdac")):
        out = seq.pin_rows(df, ["k"], [F.col("pos")], F.lit(0), F.col("p"), mode)
        assert "".join(r.label for r in out.orderBy("new_pos").collect()) == want


def _sequential_swipes(rows, side):
    out, anchor = [], {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[3], r[0])):
        eid, sid, ts, sq, phase, x, y = r
        if phase == "start":
            anchor[sid] = (x, y)
        elif phase == "move" and anchor.get(sid) is not None:
            ax, ay = anchor[sid]
            if None in (ax, ay, x, y):
                continue
            dx, dy = ax - x, ay - y
            hit = {"left": abs(dy) < 20 and dx > 50, "right": abs(dy) < 20 and dx < -50,
                   "top": abs(dx) < 20 and dy > 50, "bottom": abs(dx) < 20 and dy < -50}[side]
            if hit:
                out.append((side, eid))
                anchor[sid] = None
    return out


def _sequential_toggles(rows):
    state, out = {}, {}
    for eid, sid, ts, sq, eff in sorted(rows, key=lambda r: (r[1], r[2], r[3], r[0])):
        before = state.get(sid, False)
        after = (not before) if eff == "toggle" else (False if eff == "hide" else before)
        state[sid] = after
        out[eid] = (after, after != before)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_random_sequences_match_sequential_loops(spark, seed):
    rnd = random.Random(seed)
    touch_rows, panel_rows = [], []
    eid = 0
    for sid in range(6):
        t = T0
        for _ in range(rnd.randint(20, 300)):
            # Gaps up to three hours so sequences cross many hour chunks.
            t += dt.timedelta(seconds=rnd.choice([0, 1, 5, 600, 3600, 10800]))
            eid += 1
            phase = rnd.choice(["start", "move", "move", "move", "end", "cancel", None])
            x = None if rnd.random() < 0.05 else float(rnd.randint(-200, 200))
            y = None if rnd.random() < 0.05 else float(rnd.randint(-60, 60))
            touch_rows.append((eid, sid, t, rnd.randint(0, 3), phase, x, y))
            panel_rows.append((eid, sid, t, rnd.randint(0, 3),
                               rnd.choice(["toggle", "toggle", "hide", "none", None])))
    got = sorted((r.side, r.event_id) for r in _swipes(spark, touch_rows, seq.SIDES).collect())
    want = sorted(x for s in seq.SIDES for x in _sequential_swipes(touch_rows, s))
    assert got == want
    df = _events(spark, panel_rows,
                 "event_id long, session_id long, ts timestamp, seq long, effect string")
    out = seq.toggle_state(df, ["session_id"], _order(), hour_chunk("ts"), F.col("effect"))
    assert {r.event_id: (r.is_on, r.changed) for r in out.collect()} == \
        _sequential_toggles(panel_rows)


def test_asof_value(spark):
    facts = _events(spark, [(1, 1, _ts(0), 0, "a"), (2, 1, _ts(5), 0, "b"), (3, 1, _ts(5), 1, "c")],
                    "event_id long, session_id long, ts timestamp, seq long, band string")
    probes = _events(spark, [(10, 1, _ts(-1), 0), (11, 1, _ts(5), 0), (12, 1, _ts(99), 0)],
                     "event_id long, session_id long, ts timestamp, seq long")
    out = seq.asof_value(probes, facts, ["session_id"], "ts", ["seq", "event_id"],
                         ["seq", "event_id"], "band", "band")
    assert sorted((r.event_id, r.band) for r in out.collect()) == [
        (10, None), (11, "c"), (12, "c")]


# --- cleaning ----------------------------------------------------------------------

def test_fill_and_strip_placeholders(spark):
    df = spark.createDataFrame([(v,) for v in ("", None, "Name", " ", "Kim")], "name string")
    out = fill_placeholders(df, {"name": "Name"}).collect()
    assert [r.name for r in out] == ["Name", "Name", "Name", " ", "Kim"]
    assert [r.name_is_placeholder for r in out] == [True, True, True, False, False]
    df2 = spark.createDataFrame([(v,) for v in ("Name", "name", None, " Name ")], "name string")
    assert [r.name for r in strip_placeholders(df2, {"name": "Name"}).collect()] == [
        "", "name", None, " Name "]


def test_rewrite_text(spark):
    df = spark.createDataFrame([('<g f="#1%"/>', ["a", "aa", None]), (None, None), ("x", [])],
                               "s string, l array<string>")
    out = rewrite_text(df, ["s"], SVG_URL_RULES)
    out = rewrite_text(out, ["l"], [("a", "aa")]).collect()
    assert out[0].s == "%3Cg f='%231%25'/%3E" and out[0].l == ["aa", "aaaa", None]
    assert out[1].s is None and out[1].l is None
    assert out[2].l == []
    with pytest.raises(ValueError):
        rewrite_text(df, ["s"], [("", "x")])


def test_project_paths_scopes(spark):
    doc = '{"bg":"w","fg":"k","alt":{"bg":"g"},"n":16,"t":true,"o":{"a":[1, 2]},"z":null}'
    df = spark.createDataFrame(
        [(1, doc, None), (2, doc, "alt"), (3, doc, "zzz"), (4, doc, "bg"), (5, "[1]", None),
         (6, '{"bg": 1', None), (7, None, None), (8, '{"": {"bg": "e"}}', ""),
         (9, '{"alt": "{\\"bg\\": \\"s\\"}", "bg": "{\\"x\\": 1}"}', "alt"),
         (10, '{"alt": "{\\"bg\\": \\"s\\"}", "bg": "{\\"x\\": 1}"}', None)],
        "id long, doc string, scope string")
    out = project_paths(df, "doc", {"bg": "bg", "fg": "fg", "n": "n", "t": "t", "o": "o",
                                    "z": "z", "a": "o.a"}, scope="scope")
    got = {r.id: (r.bg, r.fg, r.n, r.t, r.o, r.z, r.a) for r in out.collect()}
    assert got[1] == ("w", "k", "16", "true", '{"a":[1,2]}', None, "[1,2]")
    assert got[2][:2] == ("g", None)
    assert got[3][:2] == (None, None)
    assert got[4][:2] == (None, None)
    assert got[5][:2] == (None, None) and got[6][:2] == (None, None)
    assert got[7][:2] == (None, None)
    assert got[8][0] == "e"
    # A string that looks like an object is a string, not a scope.
    assert got[9][:2] == (None, None)
    assert got[10][0] == '{"x": 1}'

