import pytest

from helpers import assert_same, duck
from sitelens.plans import viewport as V

CASES = [
    ("assign_width_bands", V.ASSIGN_WIDTH_BANDS_SQL),
    ("band_usage_summary", V.BAND_USAGE_SUMMARY_SQL),
    ("filter_width_band", V.FILTER_WIDTH_BAND_SQL),
    ("band_filter_matrix", V.BAND_FILTER_MATRIX_SQL),
    ("band_transitions", V.BAND_TRANSITIONS_SQL),
    ("band_change_events", V.BAND_CHANGE_EVENTS_SQL),
    ("session_band_path", V.SESSION_BAND_PATH_SQL),
    ("band_dwell_time", V.BAND_DWELL_TIME_SQL),
    ("assign_bands_all_schemes", V.ASSIGN_BANDS_ALL_SCHEMES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_same(getattr(V, name)(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name, sql):
    import os
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table copy")
    assert_same(getattr(V, name)(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_band_set_audit_matches_width_by_width_sweep(spark, data_root, folder):
    import os
    d = os.path.join(data_root, folder)
    bands = {(r.scheme, r.band, r.lo, r.hi) for r in
             spark.read.parquet(os.path.join(d, "band_sets.parquet")).collect()}
    want = []
    for scheme in sorted({b[0] for b in bands}):
        members = [b for b in bands if b[0] == scheme]
        run = None
        for w in range(0, 100_001):
            cover = tuple(sorted(b[1] for b in members
                                 if (b[2] is None or b[2] <= w) and (b[3] is None or w <= b[3])))
            if run and run[3] == cover:
                run[2] = w
                continue
            if run and len(run[3]) != 1:
                want.append(run)
            run = [scheme, w, w, cover]
        if run and len(run[3]) != 1:
            want.append(run)
    want = sorted((s, "gap" if not c else "overlap", lo, hi, list(c)) for s, lo, hi, c in want)
    got = sorted(tuple(r) for r in V.band_set_audit(spark, d).collect())
    assert [tuple(w) for w in want] == got
