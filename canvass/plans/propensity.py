"""Reach propensity: the probability that a late-campaign text or call reaches the person.

A logistic regression (Spark ML, trained with distributed L-BFGS) learns
from contacts dated before the split day and scores every contact dated on
or after it. Features are known when the contact is made: channel, hour of
day, day of week, the contact's state and the target's segment; never the
contact's own result or anything entered later.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.config import DEFAULT_CONFIG, OutreachConfig
from canvass.functions.expressions import ntz
from canvass.plans import voter as voter_jobs
from canvass.sources import OutreachTables
from canvass.sources.storage import stage

SPLIT_DAY = date(2020, 10, 15)
CATEGORICAL = ["channel", "hour", "weekday", "state_key", "segment_key"]


def contact_features(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    """One row per distinct in-window voter text or call: features and the reached label."""
    texts = voter_jobs.voter_texts_logged(t, cfg).withColumn("channel", F.lit(cfg.text_channel))
    calls = voter_jobs.voter_calls_logged(t, cfg).withColumn("channel", F.lit(cfg.call_channel))
    contacts = texts.unionByName(calls).groupBy("contact_id").agg(
        F.first("person_id").alias("person_id"),
        F.first("state").alias("state"),
        F.first("contacted_at").alias("contacted_at"),
        F.first("channel").alias("channel"),
        F.bool_or(F.col("result") == F.lit(cfg.reached_result)).alias("reached"),
    )
    # One segment per voter record; a record listed under several segments takes the smallest.
    segments = t.target_voters.groupBy("person_id", "state").agg(F.min("segment").alias("segment"))
    out = contacts.join(segments, ["person_id", "state"], "left")
    return out.select(
        "contact_id",
        "contacted_at",
        "channel",
        F.hour("contacted_at").cast("string").alias("hour"),
        F.dayofweek("contacted_at").cast("string").alias("weekday"),
        F.coalesce(F.upper(F.trim("state")), F.lit("?")).alias("state_key"),
        F.coalesce("segment", F.lit("?")).alias("segment_key"),
        F.coalesce("reached", F.lit(False)).cast("double").alias("label"),
    )


def featurizer(categorical: list[str]) -> Pipeline:
    """One-hot encoding of the categorical features (one indexing pass for all columns)."""
    indexed = [f"{c}_i" for c in categorical]
    encoded = [f"{c}_v" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded, outputCol="features"),
        ]
    )


def reach_propensity(
    spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG, split_day: date = SPLIT_DAY
) -> DataFrame:
    """``(contact_id, score)`` for every contact dated on or after ``split_day``.

    The encoded training rows are staged once in the shared folder, since
    L-BFGS passes over them once per iteration; each pass is then a scan of
    slim vectors rather than a re-run of the contact joins.
    """
    feats = stage(contact_features(OutreachTables(spark, data_dir), cfg), "reach_features")
    early = feats.where(F.col("contacted_at") < ntz(split_day))
    late = feats.where(F.col("contacted_at") >= ntz(split_day))
    encoding = featurizer(CATEGORICAL).fit(early)
    train = stage(encoding.transform(early).select("features", "label"), "reach_training")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(train)
    scored = lr.transform(encoding.transform(late))
    return scored.select("contact_id", vector_to_array("probability")[1].alias("score"))
