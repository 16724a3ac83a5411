"""Cluster drivers by driving style for coaching."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.driving import is_hard_brake, is_standing
from tripwright.operators.contract import deduplicate_events, read_valid_pings
from tripwright.rules import TOP_SPEED_KPH
from tripwright.storage import materialize, replace_table, scratch_path

NUM_STYLES = 4
MIN_MOVING_PINGS = 20

_FEATURES = ("mean_kph", "brake_share", "stop_share")
# k-means only finds a local optimum, so run it with several seeds and keep the lowest-cost model.
_KMEANS_RUNS = 3


def driver_traits(pings: DataFrame) -> DataFrame:
    """Compute mean moving speed, hard-brake rate and stop rate for drivers with enough moving pings."""
    usable_pings = pings.where(
        F.isnotnull("g_force") & F.col("speed").between(0, TOP_SPEED_KPH)
    )
    moving_speed = F.when(~is_standing(), F.col("speed"))
    driver_features = (
        deduplicate_events(usable_pings, "driver_id", "speed", "g_force")
        .groupBy("driver_id")
        .agg(
            F.count(moving_speed).alias("moving"),
            F.avg(moving_speed).alias("mean_kph"),
            F.avg(is_hard_brake().cast("int")).alias("brake_share"),
            F.avg(is_standing().cast("int")).alias("stop_share"),
        )
    )
    return driver_features.where(F.col("moving") >= MIN_MOVING_PINGS).drop("moving")


def _mean_and_stddev(trait: str) -> Column:
    # Floating-point error can give a constant feature a tiny nonzero stddev, which scaling would amplify.
    stddev = F.when(F.min(trait) < F.max(trait), F.stddev_pop(trait)).otherwise(0.0)
    return F.struct(F.avg(trait).alias("mean"), stddev.alias("deviation")).alias(trait)


def _standardise(trait: str, mean: float, stddev: float) -> Column:
    return (F.col(trait) - mean) / stddev if stddev else F.lit(0.0)


def cluster_driving_styles(
    pings: DataFrame, output: str, num_styles: int = NUM_STYLES
) -> DataFrame:
    """Return each driver's features and `style` cluster, using k-means on the standardised features.

    Writes each feature's mean and standard deviation to `output/scaling`, and each cluster's
    feature means to `output/styles`.
    """
    driver_features = materialize(driver_traits(pings))
    scaling = replace_table(
        driver_features.agg(*map(_mean_and_stddev, _FEATURES)), f"{output}/scaling"
    ).first()

    clustered = driver_features.withColumn("style", F.lit(0))
    if driver_features.count() > 1:
        scaled = F.array(*(_standardise(name, *scaling[name]) for name in _FEATURES))
        vectors = driver_features.withColumn("features", array_to_vector(scaled))
        kmeans = KMeans(k=num_styles, predictionCol="style", maxIter=50, tol=1e-2)
        models = (kmeans.setSeed(seed).fit(vectors) for seed in range(_KMEANS_RUNS))
        clustered = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(vectors)
            .drop("features")
        )

    means = clustered.groupBy("style").agg(
        F.count("*").alias("drivers"), *(F.avg(name).alias(name) for name in _FEATURES)
    )
    replace_table(means, f"{output}/styles")
    return clustered


def driver_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each driver with enough readings to one of four driving styles."""
    return cluster_driving_styles(
        read_valid_pings(spark, data_dir), scratch_path(spark, "styles")
    )
