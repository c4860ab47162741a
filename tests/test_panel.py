import os
import statistics

import pytest

from helpers import assert_same, duck
from sitelens.operators.medians import exact_medians
from sitelens.plans import panel

CASES = [
    ("panel_open_rate_by_device", panel.PANEL_OPEN_RATE_BY_DEVICE_SQL),
    ("swipe_to_close_latency", panel.SWIPE_TO_CLOSE_LATENCY_SQL),
    ("panel_state_with_swipes", panel.PANEL_STATE_WITH_SWIPES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    assert_same(getattr(panel, name)(spark, d), duck(d), sql)


def test_medians_of_even_odd_and_repeated_values(spark):
    groups = {"even": [1, 2, 30, 40], "odd": [5, -7, 900], "same": [3] * 5 + [99],
              "apart": [1, 1, 1000, 1000], None: [8], "unknown": [None]}
    rows = [(k, v, values.count(v)) for k, values in groups.items() for v in set(values)]
    counts = spark.createDataFrame(rows, "kind string, value long, n long")
    got = {r["kind"]: r["median"] for r in exact_medians(counts, ["kind"], "value", "n", 10).collect()}
    del groups["unknown"]
    assert got == {k: statistics.median(v) for k, v in groups.items()}
