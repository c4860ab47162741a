import pytest

from sitelens.plans.themes import text_contrasts

CASES = [  # background, text, contrast, status
    ("#fff", "#777", 4.478, "low"),
    ("white", " #000000 ", 21.0, "ok"),
    ("transparent", "RGB( 0 ,0,0)", 21.0, "ok"),
    ("rgba(0,0,0,0)", "rgba(0,0,0,.5)", 3.9767, "low"),  # 127.5 of 255 on white
    ("Black", "transparent", 1.0, "low"),
    ("rgba(0,0,0,1.0)", "yellow", 19.556, "ok"),
    (None, "xenon", None, "missing"),
    ("#fff", None, None, "missing"),
    ("#fff", "rgb(256,0,0)", None, "invalid"),
    ("#fff", "rgba(1,2,3,1.5)", None, "invalid"),
    ("#fff", "rgba(1,2,3)", None, "invalid"),
    ("#fffff", "#000", None, "invalid"),
    ("", "#000", None, "invalid"),
]


def test_contrast_and_status_of_text_colors(spark):
    rows = [(i, 1, bg, fg, fg, None) for i, (bg, fg, _, _) in enumerate(CASES)]
    palettes = spark.createDataFrame(
        rows, "doc_id long, site_id long, bg string, fg string, fg_bold string, fg_light string")
    got = {(r.doc_id, r.role): r for r in text_contrasts(palettes).collect()}
    assert len(got) == 3 * len(CASES)
    for i, (_, _, ratio, status) in enumerate(CASES):
        for role in ("fg", "fg_bold"):
            r = got[i, role]
            assert (r.status, r.contrast) == (status, ratio and pytest.approx(ratio, abs=1e-3)), CASES[i]
        assert got[i, "fg_light"].status == "missing"
