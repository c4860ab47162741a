import os

import pytest

from helpers import assert_same, duck
from sitelens.plans import panel as P
from sitelens.plans import touch as T

CASES = [
    (T, "detect_swipes", T.DETECT_SWIPES_SQL),
    (T, "detect_swipes_all_sides", T.DETECT_SWIPES_ALL_SIDES_SQL),
    (T, "gesture_summary", T.GESTURE_SUMMARY_SQL),
    (T, "swipe_rate_by_device", T.SWIPE_RATE_BY_DEVICE_SQL),
    (P, "panel_state", P.PANEL_STATE_SQL),
    (P, "panel_open_intervals", P.PANEL_OPEN_INTERVALS_SQL),
    (P, "panel_link_click_kinds", P.PANEL_LINK_CLICK_KINDS_SQL),
    (T, "swipe_counts_by_band", T.SWIPE_COUNTS_BY_BAND_SQL),
    (P, "panel_opens_by_band", P.PANEL_OPENS_BY_BAND_SQL),
    (P, "panel_state_with_swipes", P.PANEL_STATE_WITH_SWIPES_SQL),
    (P, "panel_close_causes", P.PANEL_CLOSE_CAUSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, mod, name, sql):
    d = os.path.join(data_root, folder)
    assert_same(getattr(mod, name)(spark, d), duck(d), sql)
