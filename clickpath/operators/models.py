"""Session models: payment propensity from early behaviour, and behaviour segments.

Features are grouped aggregates per session (partial aggregation absorbs the
crawler session); the models are Spark MLlib estimators, trained distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.actions import action_type, has_search

EARLY_STEPS = 5
PROPENSITY_FEATURES = [
    "early_clicks", "early_orders", "early_searches", "early_views", "early_pages",
    "early_path_rows",
]
SEGMENT_FEATURES = [
    "log_actions", "click_share", "order_share", "pay_share", "search_share", "view_share", "page_spread",
]


def _split_of(session: str, holdout_pct: int) -> F.Column:
    bucket = F.pmod(F.xxhash64(F.lit("split"), F.col(session)), F.lit(100))
    return F.when(bucket < holdout_pct, F.lit("test")).otherwise(F.lit("train"))


def early_features(actions: DataFrame, steps: int = EARLY_STEPS, path_pages=(1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Per session: what its first ``steps`` rows (session order) did, whether it went on, and whether it paid after them.

    Sessions that pay within their first rows are left out: their outcome is no longer open,
    and the counts of their other rows would give it away.
    """
    kind = action_type()
    typed = actions.select(
        "session_id", "action_time", "seq", "page_id",
        kind.alias("kind"), has_search().alias("is_search"),
    )
    # Spark drops rows past the limit before the shuffle, so no session is ordered whole.
    place = F.row_number().over(Window.partitionBy("session_id").orderBy("action_time", "seq"))
    early = typed.withColumn("step", place).where(F.col("step") <= steps)
    feats = early.groupBy("session_id").agg(
        F.count("*").cast("double").alias("early_actions"),
        F.count_if(F.col("kind") == "click").cast("double").alias("early_clicks"),
        F.count_if(F.col("kind") == "order").cast("double").alias("early_orders"),
        F.count_if(F.col("kind").isNull() & F.col("is_search")).cast("double").alias("early_searches"),
        F.count_if(F.col("kind").isNull() & ~F.col("is_search")).cast("double").alias("early_views"),
        F.count_distinct("page_id").cast("double").alias("early_pages"),
        F.count_if(F.col("page_id").isin(list(path_pages))).cast("double").alias("early_path_rows"),
        F.count_if(F.col("kind") == "pay").alias("early_pays"),
    ).where("early_pays = 0").drop("early_pays")
    outcome = actions.groupBy("session_id").agg(
        (F.count_if(kind == "pay") > 0).cast("double").alias("paid"),
        F.max("action_time").alias("last_action_time"),
        (F.count("*") > steps).alias("went_on"),
    )
    return feats.join(outcome, "session_id")


def session_pay_propensity(actions: DataFrame, holdout_pct: int = 20, quiet_hours: int = 24) -> DataFrame:
    """Probability that a session pays, from its first rows; one row per session.

    A session's outcome counts as known once it has been quiet for
    ``quiet_hours`` before the end of the log; only those sessions train the
    model (``holdout_pct`` percent of them, by a hash of the id, are held out
    as ``test``). Sessions still open are scored with ``paid`` NULL. So are sessions that ended within their first rows, as
    ``short``: they can't have paid afterwards, and a model that saw them would learn to tell the length of a session.
    """
    feats = early_features(actions)
    log_end = actions.select(F.max("action_time")).scalar()
    cutoff = F.date_format(
        F.try_to_timestamp(F.regexp_replace(log_end, "T", " "), F.lit("yyyy-MM-dd H:mm:ss"))
        - F.expr(f"INTERVAL {quiet_hours} HOURS"),
        "yyyy-MM-dd HH:mm:ss",
    )
    known = F.col("last_action_time") < cutoff
    data = feats.withColumn("split", F.when(known & F.col("went_on"), _split_of("session_id", holdout_pct)).when(known, F.lit("short")).otherwise(F.lit("open")))
    assembler = VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="features")
    model = Pipeline(
        stages=[assembler, LogisticRegression(featuresCol="features", labelCol="paid", maxIter=50, regParam=0.01)]
    ).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "session_id",
        vector_to_array("probability")[1].alias("pay_probability"),
        F.when(F.col("split").isin("train", "test"), F.col("paid")).alias("paid"),
        "split",
    )


def segment_features(actions: DataFrame) -> DataFrame:
    """Per session: size (log scale), shares of each action kind, and page spread."""
    kind = action_type()
    untyped = kind.isNull()
    counts = actions.groupBy("session_id").agg(
        F.count("*").alias("n"),
        F.count_if(kind == "click").alias("c"),
        F.count_if(kind == "order").alias("o"),
        F.count_if(kind == "pay").alias("p"),
        F.count_if(untyped & has_search()).alias("s"),
        F.count_if(untyped & ~has_search()).alias("v"),
        F.count_distinct("page_id").alias("pages"),
    )
    n = F.col("n").cast("double")
    return counts.select(
        "session_id",
        F.col("n").alias("actions"),
        F.log1p(n).alias("log_actions"),
        (F.col("c") / n).alias("click_share"),
        (F.col("o") / n).alias("order_share"),
        (F.col("p") / n).alias("pay_share"),
        (F.col("s") / n).alias("search_share"),
        (F.col("v") / n).alias("view_share"),
        (F.col("pages") / n).alias("page_spread"),
    )


def session_clusters(actions: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Behaviour segments: k-means on standardised session features; one row per session."""
    feats = segment_features(actions)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=40),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "session_id", F.col("cluster").cast("long").alias("cluster"), "actions", *SEGMENT_FEATURES
    )
