"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import truncate_to_day
from tillflow.functions.lines import amount
from tillflow.models.storage import JsonModel
from tillflow.operators.lines import filter_customer_sales

MEASURES = ("recency_days", "purchase_days", "spend")

_MIN_STDDEV = 1e-12


def compute_rfm_features(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute per-customer `recency_days`, `purchase_days` and `spend` for sales before `as_of`."""
    daily_spend = (
        filter_customer_sales(lines)
        .groupBy("customer_id", truncate_to_day("invoice_time").alias("day"))
        .agg(F.sum(amount()).alias("spend"))
        .filter(F.col("day") < F.lit(as_of))
    )
    return daily_spend.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("day")).alias("recency_days"),
        F.count("*").alias("purchase_days"),
        F.sum("spend").alias("spend"),
    )


@dataclass(frozen=True)
class SegmentModel(JsonModel):
    """K-means model over standardised log `MEASURES`, with centroids by ascending mean spend."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, customers: DataFrame, num_segments: int = 5, seed: int = 0
    ) -> "SegmentModel":
        """Fit `num_segments` non-empty clusters, or one per distinct point if there are fewer."""
        log_features = [F.log1p(name) for name in MEASURES]
        count, means, stddevs = customers.agg(
            F.count("*"),
            F.array(*map(F.avg, log_features)),
            F.array(*map(F.stddev_pop, log_features)),
        ).first()
        # MLlib's k-means requires at least two distinct points.
        if not count or max(stddevs) <= _MIN_STDDEV:
            origin = [0.0] * len(MEASURES)
            return cls(origin, origin, [origin])

        scaler = cls(means, stddevs, [])
        features = customers.select(
            array_to_vector(F.array(*scaler._point())).alias("features")
        )
        kmeans = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(features)
        model = replace(
            scaler, centres=[centroid.tolist() for centroid in kmeans.clusterCenters()]
        )
        return model._filled_and_ordered(customers, num_segments)

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add `segment`, the 1-based index of the nearest centroid."""
        return customers.withColumn("segment", self._nearest()["index"] + 1)

    def _point(self) -> list[Column]:
        return [
            (F.log1p(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
            for name, mean, stddev in zip(
                MEASURES, self.means, self.deviations, strict=True
            )
        ]

    def _nearest(self) -> Column:
        point = self._point()
        candidates = []
        for index, centroid in enumerate(self.centres):
            deltas = [
                value - coord for value, coord in zip(point, centroid, strict=True)
            ]
            sq_distance = sum(delta * delta for delta in deltas)
            candidates.append(
                F.struct(sq_distance.alias("distance"), F.lit(index).alias("index"))
            )
        return F.array_min(F.array(*candidates))

    def _filled_and_ordered(
        self, customers: DataFrame, num_segments: int
    ) -> "SegmentModel":
        """Drop empty clusters, add missing ones and sort the centroids by mean spend.

        K-means can return too few clusters. Each missing one is seeded with the customer farthest
        from their nearest centroid.
        """
        assignments = customers.select(
            "spend",
            self._nearest().alias("nearest"),
            F.array(*self._point()).alias("point"),
        )
        cluster_stats = assignments.groupBy(F.col("nearest.index").alias("centre")).agg(
            F.avg("spend").alias("spend"),
            F.max(F.struct("nearest.distance", "point")).alias("worst"),
        )
        clusters = sorted(
            cluster_stats.collect(), key=lambda row: (row.spend, row.centre)
        )
        centroids = [self.centres[cluster.centre] for cluster in clusters]
        farthest = max(cluster.worst for cluster in clusters)
        if len(centroids) == num_segments or farthest.distance <= _MIN_STDDEV**2:
            return replace(self, centres=centroids)
        expanded_model = replace(self, centres=[*centroids, farthest.point])
        return expanded_model._filled_and_ordered(customers, num_segments)
