"""Device-kind classifier learned from viewport and touch behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import read_table
from .common import touches, viewport

FEATURES = ["readings", "w_min", "w_max", "w_mean", "w_med", "w_std", "h_mean", "h_max",
            "aspect", "touch_rows", "touch_starts", "touch_moves", "has_touch",
            "touch_per_reading", "x_max", "y_max"]


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per session with viewport or touch rows.

    Features come only from the session's own readings and touches (width
    and height statistics, touch volume and reach), never from the user
    agent, pixel ratio, landing URL or id.
    """
    v = viewport(spark, data_dir)
    vw = F.when((F.col("width") > 0) & (F.col("width") <= 10_000), F.col("width"))
    vh = F.when((F.col("height") > 0) & (F.col("height") <= 10_000), F.col("height"))
    vf = v.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min(vw).alias("w_min"), F.max(vw).alias("w_max"),
        F.avg(vw).alias("w_mean"), F.percentile_approx(vw, 0.5, 1000).alias("w_med"),
        F.stddev_pop(vw).alias("w_std"), F.avg(vh).alias("h_mean"), F.max(vh).alias("h_max"))
    t = touches(spark, data_dir)
    tf = t.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("touch_rows"),
        F.count_if(F.col("phase") == "start").alias("touch_starts"),
        F.count_if(F.col("phase") == "move").alias("touch_moves"),
        F.max(F.abs("x")).alias("x_max"), F.max(F.abs("y")).alias("y_max"))
    f = vf.join(tf, "session_id", "full")
    f = f.withColumns({
        "readings": F.coalesce("readings", F.lit(0)),
        "touch_rows": F.coalesce("touch_rows", F.lit(0)),
        "touch_starts": F.coalesce("touch_starts", F.lit(0)),
        "touch_moves": F.coalesce("touch_moves", F.lit(0)),
    })
    f = f.withColumns({
        "has_touch": (F.col("touch_rows") > 0).cast("double"),
        "aspect": F.col("w_mean") / F.col("h_mean"),
        "touch_per_reading": F.col("touch_rows") / (F.col("readings") + F.lit(1)),
    })
    return f.fillna(-1.0, subset=[c for c in FEATURES if c not in
                                  ("readings", "touch_rows", "touch_starts", "touch_moves")])


def train_device_model(features: DataFrame, labels: DataFrame, seed: int = 7):
    """Fit a random forest on labelled sessions; returns the fitted pipeline."""
    train = features.join(labels, "session_id")
    indexer = StringIndexer(inputCol="device_kind", outputCol="label").fit(train)
    pipe = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(numTrees=40, maxDepth=6, seed=seed, labelCol="label"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
    ])
    return pipe.fit(train)


def device_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted device kind of every session with viewport or touch rows.

    Trained on labelled sessions whose id is not divisible by 5; the others
    are held out to measure accuracy.
    """
    s = read_table(spark, data_dir, "sessions").select("session_id", "device_kind")
    feats = session_features(spark, data_dir).join(s.select("session_id"), "session_id")
    # Features feed both training and scoring; write them once.
    path = work_path(spark, "device_features")
    feats.write.mode("overwrite").parquet(path)
    feats = spark.read.parquet(path)
    labels = s.filter(F.col("device_kind").isNotNull() & (F.col("session_id") % 5 != 0))
    model = train_device_model(feats, labels)
    scored = model.transform(feats.withColumn("device_kind", F.lit(None).cast("string")))
    return scored.select("session_id", "predicted")
