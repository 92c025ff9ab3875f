"""K-means user segmentation on view, cart, favourite and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.plans.activity import BUY, CART, FAVOUR, VIEW, behavior_is
from eventlens.storage.scratch import materialize, materialize_measured
from eventlens.storage.sinks import publish
from eventlens.storage.tables import read_table

_BEHAVIOR_BY_COUNT_COLUMN = {"views": VIEW, "carts": CART, "favs": FAVOUR, "buys": BUY}
_SEEDS = range(5)


def count_user_activity(behavior_log: DataFrame) -> DataFrame:
    """Count each user's views, cart events, favourites and purchases."""
    counts = (
        F.count_if(behavior_is(behavior)).alias(name)
        for name, behavior in _BEHAVIOR_BY_COUNT_COLUMN.items()
    )
    return behavior_log.filter(all_not_null("user_id")).groupBy("user_id").agg(*counts)


def fit_centroids(user_activity: DataFrame, segments: int) -> DataFrame:
    """Fit k-means on ``log(1 + count)`` and return ``segment`` and ``centre``, numbered by ascending activity.

    Users with identical counts collapse into one weighted point, so training runs on far fewer rows than users.
    """
    points, point_count = materialize_measured(
        user_activity.groupBy(*_BEHAVIOR_BY_COUNT_COLUMN).count(), F.count("*")
    )
    points = points.select(
        array_to_vector(F.array(*map(F.log1p, _BEHAVIOR_BY_COUNT_COLUMN))).alias(
            "features"
        ),
        "count",
    )
    if point_count <= segments:
        centroids = [row.features for row in points.collect()]
    else:
        centroids = _fit_kmeans(points, segments)
    sorted_centroids = sorted(
        (list(map(float, centroid)) for centroid in centroids), key=sum
    )
    centroid_columns = F.posexplode(
        F.lit(sorted_centroids).cast("array<array<double>>")
    ).alias("segment", "centre")
    return user_activity.sparkSession.range(1, numPartitions=1).select(centroid_columns)


def assign_segments(user_activity: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the nearest centroid's ``segment`` to the output of `count_user_activity`, for known or new users."""
    squared_distances = [
        F.struct(
            sum(
                (F.log1p(name) - coordinate) ** 2
                for name, coordinate in zip(_BEHAVIOR_BY_COUNT_COLUMN, centroid)
            ),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in centres.collect()
    ]
    nearest_segment = (
        F.array_min(F.array(*squared_distances))["segment"]
        if squared_distances
        else F.lit(None).cast("int")
    )
    return user_activity.withColumn("segment", nearest_segment)


def segment_visitors(
    behavior_log: DataFrame, output: str, *, segments: int = 5
) -> DataFrame:
    """Cluster users, write ``centres`` and ``segments`` under ``output``, and return each user's segment."""
    user_activity = materialize(count_user_activity(behavior_log))
    centroids = publish(fit_centroids(user_activity, segments), f"{output}/centres")
    return publish(assign_segments(user_activity, centroids), f"{output}/segments")


def apply_segments(behavior_log: DataFrame, *, centres: str) -> DataFrame:
    """Assign the users in a new log to segments using the centroid table saved at ``centres``."""
    return assign_segments(
        count_user_activity(behavior_log),
        read_table(behavior_log.sparkSession, centres),
    )


def _fit_kmeans(points: DataFrame, segments: int) -> list:
    """Fit k-means and return the centroids, retrying with another seed if any cluster is empty.

    Five initialisation steps plus the retries find enough initial centroids even on very small inputs.
    """
    for seed in _SEEDS:
        model = KMeans(
            k=segments, initSteps=5, weightCol="count", maxIter=100, tol=2e-3, seed=seed
        ).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model.clusterCenters()
