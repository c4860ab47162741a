import os

import pytest

from helpers import assert_same, duck
from sitelens.plans import logs

CASES = [
    ("viewport_log_ingest", logs.VIEWPORT_LOG_INGEST_SQL),
    ("touch_log_ingest", logs.TOUCH_LOG_INGEST_SQL),
    ("panel_log_ingest", logs.PANEL_LOG_INGEST_SQL),
    ("late_arrival_report", logs.LATE_ARRIVAL_REPORT_SQL),
    ("duplicate_delivery_report", logs.DUPLICATE_DELIVERY_REPORT_SQL),
    ("session_timeline", logs.SESSION_TIMELINE_SQL),
    ("session_summary", logs.SESSION_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    assert_same(getattr(logs, name)(spark, d), duck(d), sql)
