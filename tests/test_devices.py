import os

from pyspark.sql import functions as F

from sitelens.plans.devices import device_kind_classifier
from sitelens.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    pred = device_kind_classifier(spark, d)
    s = read_table(spark, d, "sessions")
    active = (read_table(spark, d, "viewport_log").select("session_id")
              .unionByName(read_table(spark, d, "touch_log").select("session_id")).distinct()
              .join(s.select("session_id"), "session_id"))
    assert pred.count() == active.count()
    assert pred.select("session_id").distinct().count() == pred.count()
    readings = read_table(spark, d, "viewport_log").dropDuplicates(["event_id"]) \
        .groupBy("session_id").count().filter("count >= 3")
    held = (s.filter((F.col("session_id") % 5 == 0) & F.col("device_kind").isNotNull())
            .join(readings, "session_id").join(pred, "session_id"))
    acc = held.agg(F.avg((F.col("predicted") == F.col("device_kind")).cast("double"))).first()[0]
    assert held.count() > 10
    assert acc >= 0.85
