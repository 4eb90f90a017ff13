"""Operators over delivered observations and the prediction log.

Observations arrive more than once (redeliveries) and late. Most jobs first
reduce them to one row per `obs_id`, keeping the earliest-received delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalflow import FEATURES
from petalflow.functions.ordering import first_per_key, micros

OBSERVATION_COLUMNS = ("obs_id", "station", "observed_at", "received_at", *FEATURES)


def delivery_order() -> list[Column]:
    """Which delivery of an observation counts: earliest received, then station, then features."""
    return [F.col("received_at"), F.col("station"), *[F.col(f) for f in FEATURES]]


def dedupe_observations(observations: DataFrame) -> DataFrame:
    """One row per obs_id: the first delivery's eight columns and the delivery count."""
    carry = [c for c in OBSERVATION_COLUMNS if c != "obs_id"]
    return first_per_key(observations, ["obs_id"], delivery_order(), carry,
                         [F.count(F.lit(1)).alias("deliveries")])


def is_finite(c: Column) -> Column:
    """Not null, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def features_long(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot the four features to (keep..., feature, value), finite values only."""
    long = df.select(*keep, *FEATURES).unpivot(list(keep), list(FEATURES), "feature", "value")
    return long.where(is_finite(F.col("value")))


def observation_lateness(observations: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per station and day of observation: rows, rows that arrived over an hour late, worst lateness."""
    first = dedupe_observations(observations)
    lateness_s = (micros("received_at") - micros("observed_at")) / F.lit(1_000_000.0)
    return (first.withColumn("lateness_s", lateness_s)
            .groupBy("station", F.to_date("observed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lateness_s") > late_after_s).alias("late_rows"),
                 F.max("lateness_s").alias("max_lateness_s")))


def feature_histogram(observations: DataFrame, width: float = 0.5) -> DataFrame:
    """Counts per feature in fixed-width bins of the first delivery's finite values."""
    long = features_long(dedupe_observations(observations).select(*FEATURES))
    return (long.withColumn("bin_start", F.floor(F.col("value") / F.lit(width)) * F.lit(width))
            .groupBy("feature", "bin_start").agg(F.count(F.lit(1)).alias("n")))


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_feature_quantiles(observations: DataFrame, quantiles=QUANTILES,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate feature percentiles; rank error is at most n / accuracy.

    `percentile_approx` keeps a mergeable sketch per feature, so each task
    summarises its rows and only the sketches are shuffled.
    """
    long = features_long(dedupe_observations(observations).select(*FEATURES))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_feature = long.groupBy("feature").agg(
        F.percentile_approx("value", qs, accuracy).alias("values"))
    return per_feature.select(
        "feature", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))))


def distinct_observations(observations: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated number of distinct observations per station and day, redeliveries included.

    One sketch per group is all that is shuffled. Small groups are counted
    exactly; with 2**14 registers the standard error of large ones is 0.8%.
    """
    sketch = F.hll_sketch_agg("obs_id", F.lit(precision))
    return (observations.groupBy("station", F.to_date("received_at").alias("day"))
            .agg(F.hll_sketch_estimate(sketch).alias("approx_obs")))


def station_sessions(observations: DataFrame, gap_s: int = 1800,
                     bucket_s: int = 3600) -> DataFrame:
    """Activity sessions per station: a gap of more than `gap_s` seconds starts a new one.

    Built to survive a station holding a large share of all rows. Sessions are
    first cut inside (station, time bucket) groups; a small per-bucket summary
    (first and last time) then decides which fragments continue a session of an
    earlier bucket, and fragments are folded into sessions keyed by their start.
    No step sends all of one station's rows to a single task.
    """
    first = (dedupe_observations(observations)
             .where(F.col("station").isNotNull())
             .select("station", "observed_at", micros("observed_at").alias("t")))
    gap = gap_s * 1_000_000
    bucketed = first.withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_s * 1_000_000)))
    w = Window.partitionBy("station", "bucket").orderBy("t")
    local = (bucketed
             .withColumn("new", (F.lag("t").over(w).isNull() |
                                 ((F.col("t") - F.lag("t").over(w)) > gap)).cast("int"))
             .withColumn("frag", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    fragments = local.groupBy("station", "bucket", "frag").agg(
        F.min("t").alias("start_t"), F.max("t").alias("end_t"),
        F.min("observed_at").alias("start_at"), F.max("observed_at").alias("end_at"),
        F.count(F.lit(1)).alias("observations"))
    # One row per (station, bucket): small however the rows are spread.
    summary = fragments.groupBy("station", "bucket").agg(
        F.count(F.lit(1)).alias("n_frags"), F.min("start_t").alias("first_t"),
        F.max("end_t").alias("last_t"), F.max_by("start_t", "end_t").alias("last_frag_start"))
    ws = Window.partitionBy("station").orderBy("bucket")
    summary = summary.withColumn(
        "continues", F.coalesce((F.col("first_t") - F.lag("last_t").over(ws)) <= gap, F.lit(False)))
    # The session start of each bucket's last fragment: its own start, unless the
    # bucket is a single fragment continuing the previous bucket's last session.
    chained = (F.col("n_frags") == 1) & F.col("continues")
    summary = summary.withColumn(
        "last_session_t", F.last(F.when(~chained, F.col("last_frag_start")), ignorenulls=True)
        .over(ws.rowsBetween(Window.unboundedPreceding, 0)))
    summary = summary.withColumn("prev_session_t", F.lag("last_session_t").over(ws))
    tagged = fragments.join(summary.select("station", "bucket", "continues", "prev_session_t"),
                            ["station", "bucket"])
    session_t = F.when((F.col("frag") == 1) & F.col("continues"), F.col("prev_session_t")) \
        .otherwise(F.col("start_t"))
    return (tagged.withColumn("session_t", session_t)
            .groupBy("station", "session_t")
            .agg(F.min("start_at").alias("session_start"), F.max("end_at").alias("session_end"),
                 F.sum("observations").alias("observations"))
            .select("station", "session_start", "session_end",
                    F.col("observations").cast("long").alias("observations")))


def training_feature_profile(clean_specimens: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each feature over clean training rows."""
    return (features_long(clean_specimens.select(*FEATURES))
            .groupBy("feature").agg(F.avg("value").alias("train_mean"),
                                    F.stddev_samp("value").alias("train_stddev")))


def feature_drift_weekly(observations: DataFrame, clean_specimens: DataFrame) -> DataFrame:
    """Weekly feature means of the scoring input against the training data, as z-scores."""
    first = dedupe_observations(observations).withColumn(
        "week", F.to_date(F.date_trunc("week", "observed_at")))
    weekly = (features_long(first.select("week", *FEATURES), ("week",))
              .groupBy("week", "feature")
              .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                   F.stddev_samp("value").alias("stddev")))
    # Four rows, one per feature: safe to broadcast.
    profile = F.broadcast(training_feature_profile(clean_specimens))
    return (weekly.join(profile, "feature", "left")
            .withColumn("z", F.try_divide(F.col("mean") - F.col("train_mean"),
                                          F.col("train_stddev")))
            .select("week", "feature", "n", "mean", "stddev", "train_mean", "train_stddev", "z"))


def logged_predictions(served_predictions: DataFrame) -> DataFrame:
    """The prediction log with repeated log rows (same pred_id) counted once."""
    return served_predictions.dropDuplicates(["pred_id"])


def prediction_mix_weekly(served_predictions: DataFrame) -> DataFrame:
    """Share of each predicted class per model and week (weeks start on Monday)."""
    rows = (logged_predictions(served_predictions).where(F.col("predicted").isNotNull())
            .withColumn("week", F.to_date(F.date_trunc("week", "scored_at"))))
    counts = rows.groupBy("run_id", "week", "predicted").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("run_id", "week"))
    return counts.withColumn("share", F.col("n") / total)


def model_agreement(latest: DataFrame) -> DataFrame:
    """How often each pair of models gives the same label to an observation.

    `latest` holds one prediction per (run_id, obs_id), so an observation
    contributes at most one row per model and at most models^2/2 pairs.
    """
    a = latest.select(F.col("obs_id"), F.col("run_id").alias("run_a"),
                      F.col("predicted").alias("pred_a"))
    b = latest.select(F.col("obs_id"), F.col("run_id").alias("run_b"),
                      F.col("predicted").alias("pred_b"))
    return (a.join(b, "obs_id").where(F.col("run_a") < F.col("run_b"))
            .groupBy("run_a", "run_b")
            .agg(F.count(F.lit(1)).alias("common"),
                 F.count_if(F.col("pred_a") == F.col("pred_b")).alias("agree"))
            .withColumn("agreement", F.col("agree") / F.col("common")))


def prediction_reference_check(served_predictions: DataFrame, observations: DataFrame,
                               tracking_log: DataFrame) -> DataFrame:
    """Per model: predictions, ones pointing at unknown observations, null ones, and whether the run is tracked."""
    preds = logged_predictions(served_predictions).select("pred_id", "run_id", "obs_id", "predicted")
    known_obs = observations.select("obs_id").distinct().withColumn("obs_known", F.lit(True))
    runs = tracking_log.select("run_id").distinct().withColumn("known_run", F.lit(True))
    per_run = (preds.join(known_obs, "obs_id", "left")
               .groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("predictions"),
                    F.count_if(F.col("obs_known").isNull()).alias("missing_obs"),
                    F.count_if(F.col("predicted").isNull()).alias("null_predicted")))
    return (per_run.join(runs, "run_id", "left")
            .select("run_id", "predictions", "missing_obs", "null_predicted",
                    F.coalesce(F.col("known_run"), F.lit(False)).alias("known_run")))


def label_latency_weekly(observations: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """How fast ground truth arrives, per week of observation (weeks start on Monday).

    Each observation's first delivery gives observed_at; its first label is
    the earliest labelled_at among rows with a non-null species. Per week:
    observations, labelled ones, those labelled within one day and within
    seven days, and the mean delay in hours over labelled observations.
    """
    first = dedupe_observations(observations).select("obs_id", "observed_at")
    labels = (ground_truth.where(F.col("species").isNotNull())
              .groupBy("obs_id").agg(F.min("labelled_at").alias("first_label")))
    delay_h = (micros("first_label") - micros("observed_at")) / F.lit(3_600_000_000.0)
    rows = (first.join(labels, "obs_id", "left")
            .withColumn("week", F.to_date(F.date_trunc("week", "observed_at")))
            .withColumn("delay_h", delay_h))
    return rows.groupBy("week").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("first_label").alias("labelled"),
        F.count_if(F.col("delay_h") <= 24).alias("within_1d"),
        F.count_if(F.col("delay_h") <= 24 * 7).alias("within_7d"),
        F.avg("delay_h").alias("mean_delay_h"))
