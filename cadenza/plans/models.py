"""Models learnt from listening activity: churn risk and song recommendations.

Churn: a listener churns when they confirm a cancellation.  One cutoff day
parts the log for everybody: features come only from activity before it,
labels only from cancellations on or after it, and listeners who are new
after it or cancelled before it are left out.  So churners and others are
observed equally long.  A logistic regression, with classes weighted to
balance, is trained on a deterministic 80% of listeners (by a hash of the id)
and scores everyone; the held-out 20% measure it.

Recommendations: implicit-feedback ALS on matched play counts per
(listener, song id).  Ids are mapped to dense integers with the library's
distributed numbering (no driver-side index).  Each listener gets the k best
songs they have not played.  Scores are products of factors, so songs with
large factors win for nearly everybody: those are scored first, and all songs
only for listeners to whom another song could still mean more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.numbering import number_rows
from cadenza.plans import star
from cadenza.schemas import CANCELLATION_CONFIRMATION, NEXT_SONG
from cadenza.storage import checkpointed, read_source

# Pages counted as churn features.
FEATURE_PAGES = [
    "NextSong",
    "Thumbs Up",
    "Thumbs Down",
    "Add to Playlist",
    "Add Friend",
    "Roll Advert",
    "Error",
    "Help",
    "Settings",
    "Save Settings",
    "Home",
    "About",
    "Logout",
    "Upgrade",
    "Submit Upgrade",
    "Downgrade",
    "Submit Downgrade",
]
DAY_MS = 86_400_000
TEST_SHARE_BUCKETS = 5
# Songs that one task holds and scores at a time, and listeners that it takes for them.
SCORED_SONGS = 50_000
SCORED_LISTENERS = 20_000


def churn_cutoff(play_log: DataFrame, observed_share: float = 0.5) -> int:
    """Start (epoch ms) of the day by which about ``observed_share`` of all actions had happened."""
    found = play_log.filter("user_id IS NOT NULL").agg(F.percentile_approx(F.col("ts").cast("long"), observed_share).alias("ms")).first()
    return (found.ms or 0) // DAY_MS * DAY_MS


def churn_features(play_log: DataFrame, cutoff: int) -> DataFrame:
    """One row per listener who was active before ``cutoff`` (epoch ms) and had not cancelled by then:
    features of that activity, and label 1 if a confirmed cancellation followed."""
    rows = play_log.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withColumn("ms", F.col("ts").cast("long"))
    early, cancelled = F.col("ms") < cutoff, F.col("page") == CANCELLATION_CONFIRMATION
    before = lambda value: F.when(early, value)
    active_days = rows.filter(early).groupBy("user_id", F.floor(F.col("ms") / DAY_MS).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    active_days = active_days.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("active_days"))
    sessions = rows.filter(early).select("user_id", "session_id").distinct().groupBy("user_id").agg(F.count("session_id").cast("double").alias("sessions"))
    per_page = [F.log1p(F.count_if(early & (F.col("page") == p)).cast("double")).alias(f"page_{i}") for i, p in enumerate(FEATURE_PAGES)]
    feats = rows.groupBy("user_id").agg(
        F.coalesce(F.max((cancelled & ~early).cast("double")), F.lit(0.0)).alias("label"),
        F.count_if(early & cancelled).alias("_gone"),
        F.log1p(F.count_if(early).cast("double")).alias("actions"),
        F.avg(before((F.col("level") == "paid").cast("double"))).alias("paid_share"),
        F.log1p(F.coalesce(F.sum(before(F.when(F.col("page") == NEXT_SONG, F.col("length")))), F.lit(0.0))).alias("listened_seconds"),
        ((F.lit(cutoff) - F.min(before(F.col("registration").cast("long")))) / float(DAY_MS)).alias("tenure_days"),
        ((F.max(before(F.col("ms"))) - F.min(before(F.col("ms")))) / float(DAY_MS)).alias("span_days"),
        ((F.lit(cutoff) - F.max(before(F.col("ms")))) / float(DAY_MS)).alias("idle_days"),
        *per_page,
    )
    # Only listeners with activity before the cutoff have active days.
    feats = feats.filter("_gone = 0").drop("_gone").join(active_days, "user_id").join(sessions, "user_id")
    return feats.na.fill(0.0)


FEATURE_COLUMNS = ["actions", "sessions", "active_days", "paid_share", "listened_seconds", "tenure_days", "span_days", "idle_days"] + [
    f"page_{i}" for i in range(len(FEATURE_PAGES))
]


def _split(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "split",
        F.when(F.pmod(F.xxhash64("user_id"), F.lit(TEST_SHARE_BUCKETS)) == 0, F.lit("test")).otherwise(F.lit("train")),
    )


def listener_churn_model(play_log: DataFrame) -> DataFrame:
    """Churn risk per listener at the cutoff: user_id, label, split ('train' or 'test'), churn_probability.

    Compare ``churn_auc`` with that of single features before relying on it: on the one small log measured, 97
    held-out listeners, the number of sessions alone told churners better (0.82) than the model does (0.76).
    """
    data = checkpointed(_split(churn_features(play_log, churn_cutoff(play_log))))
    train = data.filter(F.col("split") == "train")
    counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    total = sum(counts.values()) or 1
    weights = {lab: total / (2.0 * c) for lab, c in counts.items() if c}
    weight = F.lit(1.0)
    for lab, w in weights.items():
        weight = F.when(F.col("label") == lab, F.lit(w)).otherwise(weight)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", regParam=0.05, maxIter=100),
        ]
    )
    model = pipeline.fit(train.withColumn("w", weight))
    scored = model.transform(data.withColumn("w", F.lit(1.0)))
    return scored.select(
        "user_id",
        F.col("label").cast("int").alias("label"),
        "split",
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def churn_auc(scores: DataFrame, split: str = "test") -> float:
    """Area under the ROC curve of the churn scores on one split."""
    part = scores.filter(F.col("split") == split).select(
        F.col("label").cast("double").alias("label"), F.col("churn_probability").alias("score")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(part)


def listener_churn_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return listener_churn_model(read_source(spark, source_dir, "play_log"))


def play_counts(play_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched plays per (user_id, song_id): the fact counted without building it."""
    return star.fact_counts(play_log, catalog, play_keys=["user_id"], catalog_keys=["song_id"], count_col="plays")


def _best_unplayed(listeners: pd.DataFrame, songs: np.ndarray, factors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each listener's ``k`` best of ``songs`` (ascending ids) that they have not played, best first: u, ids, scores."""
    for start in range(0, len(listeners), 256):
        some = listeners.iloc[start : start + 256]
        for u, played, scores in zip(some["u"], some["played"], np.stack(some["features"]).astype("float32") @ factors.T):
            place = np.minimum(np.searchsorted(songs, played), len(songs) - 1)
            scores[place[songs[place] == played]] = -np.inf
            least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            found = np.flatnonzero((scores >= least) & (scores > -np.inf))
            found = found[np.argsort(-scores[found], kind="stable")[:k]]
            yield u, songs[found], scores[found]


def best_unplayed(listeners: DataFrame, songs: DataFrame, k: int) -> DataFrame:
    """The ``k`` songs with the highest scores that each listener has not played: u, s, score, rank.

    ``listeners`` holds u, features and the played songs, ``songs`` holds id and features, none negative.  The
    songs with the largest factors are scored for everybody.  No other song scores higher than the greatest
    value of every factor among them would; where that could change the list, all songs are scored.
    """
    size = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    songs = songs.withColumn("size", size)
    head = songs.orderBy(F.desc("size"), "id").limit(SCORED_SONGS).toPandas()
    if head.empty:
        return listeners.sparkSession.createDataFrame([], "u int, s int, score float, rank int")
    last = head.iloc[-1]
    others = songs.where((F.col("size") < float(last["size"])) | ((F.col("size") == float(last["size"])) & (F.col("id") > int(last["id"]))))
    rank = len(last["features"])
    most = others.agg(F.count("*"), *[F.max(F.col("features")[i]) for i in range(rank)]).first()
    bound = np.array(most[1:], dtype="float64") if most[0] else None
    head = head.sort_values("id")
    ids, factors = head["id"].to_numpy(), np.stack(head["features"]).astype("float32")

    def score_head(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for features, (u, found, scores) in zip(batch["features"], _best_unplayed(batch, ids, factors, k)):
                # The margin covers rounding.
                final = bound is None or (len(found) == k and float(np.dot(features, bound)) * 1.0001 < scores[-1])
                rows.append((u, found, scores, final))
            yield pd.DataFrame(rows, columns=["u", "s", "score", "final"])

    first = checkpointed(listeners.mapInPandas(score_head, "u int, s array<int>, score array<float>, final boolean"))
    best = first.where("final").select("u", F.posexplode(F.arrays_zip("s", "score")).alias("place", "r"))
    best = best.select("u", "r.s", "r.score", (F.col("place") + 1).alias("rank"))
    open_listeners = first.where("NOT final").select("u")
    left = open_listeners.count()
    if not left:
        return best

    def score_block(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(some) and len(block):
            block = block.sort_values("id")
            for u, found, scores in _best_unplayed(some, block["id"].to_numpy(), np.stack(block["features"]).astype("float32"), k):
                rows.extend((u, s, score) for s, score in zip(found, scores))
        return pd.DataFrame(rows, columns=["u", "s", "score"])

    # Every group of listeners meets every block of songs in a task of its own.
    parts, blocks = -(-left // SCORED_LISTENERS), -(-(len(head) + most[0]) // SCORED_SONGS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    some = listeners.join(open_listeners, "u", "left_semi").select("*", dealt("u", parts).alias("part"), every(blocks).alias("block"))
    block = songs.select("id", "features", dealt("id", blocks).alias("block"), every(parts).alias("part"))
    scored = some.groupBy("part", "block").cogroup(block.groupBy("part", "block")).applyInPandas(score_block, "u int, s int, score float")
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("u").orderBy(F.desc("score"), "s")))
    return best.unionByName(ranked.where(F.col("rank") <= k))


def song_recommendations(play_log: DataFrame, catalog: DataFrame, k: int = 10, rank: int = 10, seed: int = 7) -> DataFrame:
    """Top-k unplayed songs per listener: user_id, rank, song_id, score."""
    counts = checkpointed(play_counts(play_log, catalog))
    users = checkpointed(number_rows(counts.select("user_id").distinct(), ["user_id"], "u", distinct=True))
    songs = checkpointed(number_rows(counts.select("song_id").distinct(), ["song_id"], "s", distinct=True))
    ratings = (
        counts.join(users, "user_id")
        .join(songs, "song_id")
        .select(F.col("u").cast("int").alias("u"), F.col("s").cast("int").alias("s"), F.col("plays").cast("float").alias("plays"))
    )
    als = ALS(
        userCol="u", itemCol="s", ratingCol="plays", implicitPrefs=True, rank=rank, maxIter=10, regParam=0.1,
        alpha=1.0, seed=seed, coldStartStrategy="drop", nonnegative=True,
    )
    model = als.fit(ratings)
    played = ratings.groupBy("u").agg(F.collect_list("s").alias("played"))
    listeners = checkpointed(model.userFactors.withColumnRenamed("id", "u").join(played, "u"))
    return (
        best_unplayed(listeners, model.itemFactors, k)
        .join(users.select(F.col("u").cast("int").alias("u"), "user_id"), "u")
        .join(songs.select(F.col("s").cast("int").alias("s"), "song_id"), "s")
        .select("user_id", F.col("rank").cast("int").alias("rank"), "song_id", F.col("score").cast("double").alias("score"))
    )


def song_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return song_recommendations(read_source(spark, source_dir, "play_log"), read_source(spark, source_dir, "song_catalog"))
