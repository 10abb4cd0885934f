"""Predictive jobs: delay regression, delay and cancellation risk, airport
congestion clusters and a short-range delay forecast.

Models are Spark ML estimators and grouped aggregates trained on the
cluster; features come only
from schedule facts known before departure (carrier, airports, date,
weekday, scheduled departure hour, scheduled time, distance).  Evaluation
runs on held-out months of the main year (the year with the most flights).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolytics.functions import iso_weekday
from aerolytics.plans.common import dep_clock, dep_delay, flight_date, operated
from aerolytics.session import stored

CATEGORICAL = ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]
# Numeric features.  Month and day of year are left out on purpose: the
# evaluation months lie outside the training months, and a learned seasonal
# trend would only be extrapolated.
NUMERIC = ["f_weekday", "f_dep_hour", "f_scheduled_time", "f_distance"]


def schedule_features(flights: DataFrame, label: Column) -> DataFrame:
    """The categories, numeric schedule features and ``label`` of flights with a
    valid date; no other column, so that stored examples stay small."""
    dated = flights.withColumn("date", flight_date()).where(F.col("date").isNotNull())
    clock = dep_clock()
    return dated.select(
        "date",
        *CATEGORICAL,
        label.cast("double").alias("label"),
        iso_weekday("date").cast("double").alias("f_weekday"),
        F.floor(clock / 60).cast("double").alias("f_dep_hour"),
        F.col("SCHEDULED_TIME").cast("double").alias("f_scheduled_time"),
        F.col("DISTANCE").cast("double").alias("f_distance"),
    )


def main_year(flights: DataFrame) -> int | None:
    """The year with the most flights rows (ties to the later year); None
    when no row has a year."""
    row = flights.where(F.col("YEAR").isNotNull()).groupBy("YEAR").count().orderBy(F.col("count").desc(), F.col("YEAR").desc()).first()
    return None if row is None else int(row["YEAR"])


def _empty_report(spark, columns: dict):
    """One row with the given values, for inputs with nothing to learn from."""
    schema = ", ".join(f"{name} {kind}" for name, (kind, _) in columns.items())
    return spark.createDataFrame([tuple(v for _, v in columns.values())], schema)


def target_encode(train: DataFrame, test: DataFrame, columns: list[str], prior_weight: float = 20.0):
    """Replace each categorical column by the smoothed mean label of its
    value in the training rows, (sum + w * mean) / (n + w); unseen values get
    the training mean.  One grouped aggregate per column is stored and joined
    back on the value, so no category list ever reaches the driver."""
    examples, mean = train, train.agg(F.avg("label")).scalar()
    for c in columns:
        stats = examples.groupBy(c).agg(F.sum("label").alias("_s"), F.count(F.lit(1)).alias("_n"))
        enc = stats.select(
            F.col(c).alias(f"_{c}_value"),
            ((F.col("_s") + F.lit(prior_weight) * mean) / (F.col("_n") + F.lit(prior_weight))).alias(f"te_{c}"),
        )
        enc = stored(enc, "encoding")

        def attach(df: DataFrame) -> DataFrame:
            joined = df.join(enc, df[c].eqNullSafe(enc[f"_{c}_value"]), "left").drop(f"_{c}_value")
            return joined.withColumn(f"te_{c}", F.coalesce(F.col(f"te_{c}"), mean))

        train, test = attach(train), attach(test)
    return train, test


def _with_route(df: DataFrame) -> DataFrame:
    return df.withColumn("route", F.concat_ws(">", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"))


def _fit_features(train: DataFrame, test: DataFrame):
    """Target-encoded categories (carrier, airports, route, scheduled hour)
    plus imputed numeric schedule features, assembled into ``features``."""
    cats = CATEGORICAL + ["route", "f_dep_hour"]
    train, test = target_encode(_with_route(train), _with_route(test), cats)
    filled = [f"{c}_filled" for c in NUMERIC]
    imputer = Imputer(inputCols=NUMERIC, outputCols=filled, strategy="median").fit(train)
    assembler = VectorAssembler(inputCols=[f"te_{c}" for c in cats] + filled, outputCol="features", handleInvalid="keep")
    return assembler.transform(imputer.transform(train)), assembler.transform(imputer.transform(test))


# Segments of the delay model, coarsest first.
DELAY_SEGMENTS = [
    ["f_dep_hour"],
    ["AIRLINE", "f_dep_hour"],
    ["ORIGIN_AIRPORT", "f_dep_hour"],
    ["AIRLINE", "ORIGIN_AIRPORT", "f_dep_hour"],
]
# How many training rows the coarser prediction counts for in a segment.
SEGMENT_PRIOR_ROWS = 50.0


def fit_segment_medians(train: DataFrame, segments=DELAY_SEGMENTS):
    """The median label and row count of each schedule segment (quantile
    sketches, one stored grouped aggregate per level), and the overall median."""
    median = F.percentile_approx("label", 0.5, 10_000).cast("double")
    levels = []
    for keys in segments:
        stats = train.groupBy(*keys).agg(median.alias("_median"), F.count(F.lit(1)).alias("_rows"))
        levels.append((keys, stored(stats, "segment-medians")))
    return levels, train.agg(median).scalar()


def predict_segment_medians(df: DataFrame, model, prior_rows: float = SEGMENT_PRIOR_ROWS) -> DataFrame:
    """Add ``prediction``: from the overall median on, each finer segment draws
    it towards its own median, the more the more training rows it has."""
    levels, overall = model
    out = df.withColumn("prediction", overall)
    for keys, table in levels:
        table = table.withColumnsRenamed({k: f"_{k}" for k in keys})
        same = [out[k].eqNullSafe(table[f"_{k}"]) for k in keys]
        drawn = (F.col("_rows") * F.col("_median") + prior_rows * F.col("prediction")) / (F.col("_rows") + prior_rows)
        out = out.join(table, same, "left").withColumn("prediction", F.coalesce(drawn, "prediction"))
        out = out.drop("_median", "_rows", *(f"_{k}" for k in keys))
    return out


def arrival_delay_regression(flights: DataFrame) -> DataFrame:
    """Predict the arrival delay by the median delay of the flight's
    schedule segment (carrier, origin, scheduled hour, drawn towards coarser
    segments); train before November 1 of the main year, test on
    November and December.  The median minimises absolute error, so the
    test MAE is set beside a per-carrier mean baseline."""
    year = main_year(flights)
    if year is None:
        return _empty_report(
            flights.sparkSession,
            {"n_train": ("bigint", 0), "n_test": ("bigint", 0), "mae": ("double", None), "baseline_mae": ("double", None)},
        )
    examples = schedule_features(operated(flights).where(F.col("ARRIVAL_DELAY").isNotNull()), F.col("ARRIVAL_DELAY"))
    cut = F.make_date(F.lit(year), F.lit(11), F.lit(1))
    train = examples.where(F.col("date") < cut).cache()
    test = examples.where((F.col("date") >= cut) & (F.year("date") == year)).cache()
    scored = predict_segment_medians(test, fit_segment_medians(train))
    overall = train.agg(F.avg("label")).scalar()
    per_airline = stored(train.groupBy(F.col("AIRLINE").alias("_baseline_airline")).agg(F.avg("label").alias("baseline")), "baseline")
    with_base = scored.join(per_airline, scored["AIRLINE"].eqNullSafe(per_airline["_baseline_airline"]), "left").select(
        "label", "prediction", F.coalesce("baseline", F.lit(overall)).alias("baseline")
    )
    result = with_base.agg(
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.col("baseline") - F.col("label"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("n_test"),
    )
    return _release(
        result.select(F.lit(train.count()).cast("bigint").alias("n_train"), "n_test", "mae", "baseline_mae"), train, test
    )


def _release(report: DataFrame, *cached: DataFrame) -> DataFrame:
    """Compute a one-row report, drop the cached training and test rows, and
    return the report as a small table."""
    row = report.first()
    for df in cached:
        df.unpersist()
    return report.sparkSession.createDataFrame([tuple(row)], report.schema)


def _classifier_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit a regularised logistic regression on the training rows and report
    test size, positive rate and exact ROC AUC (ties count half).  The AUC is
    NULL when training or test rows lack one of the two classes."""
    stats = test.agg(F.count(F.lit(1)).alias("n_test"), F.avg("label").alias("positive_rate"))
    classes = train.agg(F.min("label"), F.max("label")).first()
    test_classes = test.agg(F.min("label"), F.max("label")).first()
    if classes[0] is None or classes[0] == classes[1] or test_classes[0] is None or test_classes[0] == test_classes[1]:
        return stats.select("n_test", "positive_rate", F.lit(None).cast("double").alias("auc"))
    train_f, test_f = _fit_features(train, test)
    train_f = train_f.select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = LogisticRegression(maxIter=100, regParam=1e-4, standardization=True).fit(train_f)
    finally:
        train_f.unpersist()
    scored = model.transform(test_f).withColumn("score", vector_to_array("probability")[1])
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0)
    auc = evaluator.evaluate(scored)
    return stats.select("n_test", "positive_rate", F.lit(float(auc)).alias("auc"))


def _empty_classifier_report(flights: DataFrame) -> DataFrame:
    return _empty_report(
        flights.sparkSession, {"n_test": ("bigint", 0), "positive_rate": ("double", None), "auc": ("double", None)}
    )


def delay_risk_classifier(flights: DataFrame, threshold: int = 15) -> DataFrame:
    """Risk that an operated flight arrives ``threshold``+ minutes late;
    trained before November 1 of the main year, evaluated (AUC) on
    November and December."""
    year = main_year(flights)
    if year is None:
        return _empty_classifier_report(flights)
    late = F.col("ARRIVAL_DELAY") >= threshold
    examples = schedule_features(operated(flights).where(F.col("ARRIVAL_DELAY").isNotNull()), late)
    cut = F.make_date(F.lit(year), F.lit(11), F.lit(1))
    train = examples.where(F.col("date") < cut).cache()
    test = examples.where((F.col("date") >= cut) & (F.year("date") == year)).cache()
    return _release(_classifier_report(train, test), train, test)


def cancellation_risk_classifier(flights: DataFrame) -> DataFrame:
    """Risk that a scheduled flight is cancelled; trained on January to
    September of the main year, evaluated on October to December."""
    year = main_year(flights)
    if year is None:
        return _empty_classifier_report(flights)
    examples = schedule_features(flights.where(F.col("CANCELLED").isin(0, 1)), F.col("CANCELLED")).where(F.year("date") == year)
    train = examples.where(F.month("date") <= 9).cache()
    test = examples.where(F.month("date") >= 10).cache()
    return _release(_classifier_report(train, test), train, test)


def airport_delay_profiles(flights: DataFrame, min_rows: int = 500) -> DataFrame:
    """Per origin with at least ``min_rows`` usable departures: the mean
    departure delay for each of the 24 scheduled hours (0 where none)."""
    rows = operated(flights).select(
        F.col("ORIGIN_AIRPORT").alias("airport"), dep_clock().alias("clock"), dep_delay().alias("d")
    ).where(F.col("airport").isNotNull() & F.col("clock").isNotNull() & F.col("d").isNotNull())
    rows = rows.withColumn("hour", (F.floor(F.col("clock") / 60) % 24).cast("int"))
    per_hour = rows.groupBy("airport").agg(
        F.count(F.lit(1)).alias("flights"),
        *[F.coalesce(F.avg(F.when(F.col("hour") == h, F.col("d"))), F.lit(0.0)).alias(f"h{h:02d}") for h in range(24)],
    )
    return per_hour.where(F.col("flights") >= min_rows)


def airport_delay_clusters(flights: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Airports clustered by hourly departure-delay profile with k-means
    (Lloyd iterations run to convergence, so every airport is nearest its
    own cluster's mean).

    The profiles are stored first: each iteration then runs as few tasks as their
    small size calls for, not one for every partition of the shuffle before.
    """
    profiles = stored(airport_delay_profiles(flights), "delay-profiles").cache()
    hours = [f"h{h:02d}" for h in range(24)]
    vectors = VectorAssembler(inputCols=hours, outputCol="features").transform(profiles)
    n = profiles.count()
    if n == 0:
        return profiles.select("airport", "flights", F.lit(0).alias("cluster"))
    model = KMeans(k=min(k, n), seed=seed, maxIter=500, tol=0.0, initMode="k-means||").fit(vectors)
    return model.transform(vectors).select("airport", "flights", F.col("prediction").cast("int").alias("cluster"))


def daily_delay_forecast(flights: DataFrame, airports_n: int = 10, horizon: int = 7, recent_days: int = 28) -> DataFrame:
    """Forecast the last ``horizon`` dates' mean arrival delay at the
    ``airports_n`` busiest origins from the days before them.

    Forecast: the airport's mean daily delay over the ``recent_days`` before
    the cut-off plus the weekday's average deviation from the airport's
    mean, both learned before the cut-off.  ``naive`` is the value seven
    days earlier.
    """
    rows = operated(flights).where(F.col("ARRIVAL_DELAY").isNotNull() & F.col("ORIGIN_AIRPORT").isNotNull())
    rows = rows.select(F.col("ORIGIN_AIRPORT").alias("airport"), flight_date().alias("date"), "ARRIVAL_DELAY").where(
        F.col("date").isNotNull()
    )
    daily = rows.groupBy("airport", "date").agg(F.count(F.lit(1)).alias("n"), F.avg("ARRIVAL_DELAY").alias("actual")).cache()
    busiest = (
        daily.groupBy("airport").agg(F.sum("n").alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("airport").asc())
        .limit(airports_n)
        .select("airport")
    )
    last_dates = daily.select("date").distinct().orderBy(F.col("date").desc()).limit(horizon)
    cutoff = last_dates.select(F.min("date")).scalar()
    history = daily.join(busiest, "airport").where(F.col("date") < cutoff)
    level = history.where(F.col("date") >= F.date_sub(cutoff, recent_days)).groupBy("airport").agg(
        F.avg("actual").alias("level")
    )
    long_mean = history.groupBy("airport").agg(F.avg("actual").alias("mean_all"))
    weekday = (
        history.join(long_mean, "airport")
        .groupBy("airport", F.weekday("date").alias("wd"))
        .agg(F.avg(F.col("actual") - F.col("mean_all")).alias("wd_effect"))
    )
    last = last_dates.select(F.max("date")).scalar()
    grid = busiest.select("airport", F.explode(F.sequence(cutoff, last)).alias("date")).join(
        last_dates, "date", "left_semi"
    )
    actual = daily.select("airport", "date", "actual")
    naive = daily.select("airport", F.date_add("date", 7).alias("date"), F.col("actual").alias("naive"))
    out = (
        grid.withColumn("wd", F.weekday("date"))
        .join(actual, ["airport", "date"], "left")
        .join(naive, ["airport", "date"], "left")
        .join(level, "airport", "left")
        .join(weekday, ["airport", "wd"], "left")
    )
    forecast = F.col("level") + F.coalesce("wd_effect", F.lit(0.0))
    return out.select("airport", "date", "actual", forecast.alias("forecast"), "naive")
