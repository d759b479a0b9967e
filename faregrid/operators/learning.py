"""Models over offers: a breakfast classifier and hotel price-profile clusters.

Both train with Spark ML estimators, which run distributed over the offer table; features are
built with DataFrame expressions and aggregations, never on the driver. Feature tables are
persisted while a model is fitted, since fitting, scoring and counting each pass over them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators.quality import hotel_medians
from faregrid.schema import DAY, UNIX_TIME, USERID


HASHED_FEATURES = 1 << 14


def _holdout_flag(test_percent: int) -> F.Column:
    """Deterministic split by search key, so all offers of one search fall on the same side."""
    return F.pmod(F.xxhash64(USERID, UNIX_TIME), F.lit(100)) < test_percent


def breakfast_training_set(flat: DataFrame) -> DataFrame:
    """Offers with a known price and flag, with features: advertiser, hotel, price level.

    ``price_ratio`` is the price over the hotel's median price, which uses prices only, not flags.
    """
    labelled = flat.where(F.col("eurocents").isNotNull() & F.col("breakfast").isNotNull())
    medians = hotel_medians(labelled)
    with_median = labelled.join(medians, on="hotelid", how="inner")
    return with_median.select(
        USERID,
        UNIX_TIME,
        "advertiser",
        "hotelid",
        F.log1p(F.col("eurocents").cast("double")).alias("log_price"),
        (F.col("eurocents") / F.greatest(F.col("hotel_median"), F.lit(1))).alias("price_ratio"),
        F.col("breakfast").cast("double").alias("label"),
    )


def breakfast_offer_model(flat: DataFrame, test_percent: int = 20):
    """Fit a logistic model of the breakfast flag; returns the fitted pipeline and a metrics table.

    Advertiser and hotel are hashed to features of their own. Equal offers are counted first and
    enter once, weighted by their number, which gives the same model from far fewer rows.

    Metrics (one row each): training and held-out offers, held-out area under the ROC curve,
    held-out accuracy, and the accuracy of always guessing the majority class.
    """
    data = (
        breakfast_training_set(flat)
        .groupBy("advertiser", "hotelid", "log_price", "price_ratio", "label",
                 _holdout_flag(test_percent).alias("_test"))
        .agg(F.count(F.lit(1)).cast("double").alias("offers"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        train = data.where(~F.col("_test"))
        test = data.where(F.col("_test"))
        pipeline = Pipeline(
            stages=[
                FeatureHasher(
                    inputCols=["advertiser", "hotelid", "log_price", "price_ratio"],
                    categoricalCols=["hotelid"], numFeatures=HASHED_FEATURES, outputCol="features",
                ),
                LogisticRegression(
                    featuresCol="features", labelCol="label", weightCol="offers", maxIter=30, regParam=0.01
                ),
            ]
        )
        model = pipeline.fit(train)
        scored = model.transform(test)
        auc = BinaryClassificationEvaluator(
            labelCol="label", metricName="areaUnderROC", weightCol="offers"
        ).evaluate(scored)
        right = (F.col("prediction") == F.col("label")).cast("double")
        stats = scored.agg(
            F.sum("offers").alias("n"),
            (F.sum(right * F.col("offers")) / F.sum("offers")).alias("accuracy"),
            (F.sum(F.col("label") * F.col("offers")) / F.sum("offers")).alias("positive_rate"),
        ).first()
        train_offers = train.agg(F.sum("offers")).first()[0]
    finally:
        data.unpersist()
    spark: SparkSession = flat.sparkSession
    positive = stats["positive_rate"] or 0.0
    metrics = spark.createDataFrame(
        [
            ("train_offers", float(train_offers)),
            ("test_offers", float(stats["n"])),
            ("test_auc", float(auc)),
            ("test_accuracy", float(stats["accuracy"] or 0.0)),
            ("majority_accuracy", float(max(positive, 1.0 - positive))),
        ],
        "metric string, value double",
    )
    return model, metrics


def hotel_price_profiles(flat: DataFrame) -> DataFrame:
    """Per hotel, price-level and competition features across advertisers and days."""
    priced = flat.where(F.col("eurocents").isNotNull())
    per_day = priced.groupBy("hotelid", DAY).agg(F.min("eurocents").alias("day_min"))
    daily = per_day.groupBy("hotelid").agg(
        F.stddev_pop(F.log1p("day_min")).alias("day_volatility"), F.count(F.lit(1)).alias("days")
    )
    levels = priced.groupBy("hotelid").agg(
        F.avg(F.log1p("eurocents")).alias("log_mean_price"),
        F.expr("percentile_approx(eurocents, 0.5, 1000)").alias("_median"),
        F.min("eurocents").alias("_min"),
        F.max("eurocents").alias("_max"),
        F.countDistinct("advertiser").alias("advertisers"),
        F.avg(F.col("breakfast").cast("double")).alias("breakfast_rate"),
    )
    profiles = levels.join(daily, on="hotelid", how="inner")
    return profiles.select(
        "hotelid",
        "log_mean_price",
        F.log((F.col("_max") + 1) / (F.col("_min") + 1)).alias("log_price_range"),
        F.log1p(F.col("advertisers").cast("double")).alias("log_advertisers"),
        F.coalesce(F.col("breakfast_rate"), F.lit(0.0)).alias("breakfast_rate"),
        F.coalesce(F.col("day_volatility"), F.lit(0.0)).alias("day_volatility"),
        F.col("_median").alias("median_price"),
    )


def hotel_price_clusters(flat: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """Cluster hotels by standardised price profile with k-means; one row per hotel."""
    profiles = hotel_price_profiles(flat).persist(StorageLevel.MEMORY_AND_DISK)
    features = ["log_mean_price", "log_price_range", "log_advertisers", "breakfast_rate",
                "day_volatility"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    try:
        model = pipeline.fit(profiles)
        clustered = model.transform(profiles).select(
            "hotelid", F.col("cluster").cast("int").alias("cluster"), "median_price", *features
        ).checkpoint()
    finally:
        profiles.unpersist()
    return clustered
