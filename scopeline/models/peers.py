"""K-means clustering of companies into peer groups with similar ESG profiles."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.analytics.scores import latest_profiles
from scopeline.functions.scoring import PILLARS
from scopeline.scratch import materialize

type Centre = list[float]

_CENTROID_COLUMNS = ("centre_e", "centre_s", "centre_g")

# A centroid has converged once it is within this many score points of its cluster's mean.
_CONVERGENCE_TOLERANCE = 0.25


def peer_clusters(scores: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return each ticker's latest pillar scores with its k-means ``peer_group`` and centroid.

    Clusters are numbered in ascending order of total centroid score. No cluster is empty unless
    there are fewer than ``k`` distinct profiles.
    """
    profiles = materialize(latest_profiles(scores))
    centroids = [list(row) for row in profiles.select(*PILLARS).distinct().take(k + 1)]
    if len(centroids) > k:
        features_df = VectorAssembler(
            inputCols=list(PILLARS), outputCol="features"
        ).transform(profiles)
        model = KMeans(k=k, seed=seed, maxIter=100, tol=_CONVERGENCE_TOLERANCE / 2).fit(
            features_df
        )
        centroids = _refine_centroids(
            profiles, [centroid.tolist() for centroid in model.clusterCenters()], k
        )
    nearest = _nearest_centroid(sorted(centroids, key=sum) or [[0.0] * len(PILLARS)])
    return (
        profiles.withColumn("nearest", nearest)
        .select(*profiles.columns, "nearest.*")
        .drop("distance")
    )


def _nearest_centroid(centroids: list[Centre]) -> Column:
    """Return a struct with the squared ``distance``, index and coordinates of each row's nearest centroid."""

    def build_candidate(index: int, centroid: Centre) -> Column:
        distance = sum(
            (F.col(pillar) - value) ** 2
            for pillar, value in zip(PILLARS, centroid, strict=True)
        )
        coordinates = (
            F.lit(value).alias(name)
            for name, value in zip(_CENTROID_COLUMNS, centroid, strict=True)
        )
        return F.struct(
            distance.alias("distance"), F.lit(index).alias("peer_group"), *coordinates
        )

    return F.array_min(
        F.array(
            *(
                build_candidate(index, centroid)
                for index, centroid in enumerate(centroids)
            )
        )
    )


def _refine_centroids(
    profiles: DataFrame, centroids: list[Centre], k: int
) -> list[Centre]:
    """Iterate k-means until it converges with no empty clusters, which ``KMeans.fit`` does not guarantee."""
    while True:
        # Ties go to the lower index, so the centroids must already be in their final order.
        centroids = sorted(centroids, key=sum)
        assigned = profiles.withColumn("nearest", _nearest_centroid(centroids))
        means = dict(
            assigned.groupBy("nearest.peer_group")
            .agg(F.array(*map(F.avg, PILLARS)))
            .collect()
        )
        if len(means) < k:
            farthest = assigned.agg(
                F.max_by(F.array(*PILLARS), "nearest.distance")
            ).first()[0]
            centroids = [*(centroids[index] for index in sorted(means)), farthest]
        elif all(
            math.dist(centroids[index], mean) <= _CONVERGENCE_TOLERANCE
            for index, mean in means.items()
        ):
            return centroids
        else:
            centroids = [means[index] for index in range(k)]
