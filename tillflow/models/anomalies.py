"""Detect anomalous invoices using Mahalanobis distance."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.lines import amount, is_known, is_sale
from tillflow.models.storage import JsonModel

MEASURES = ("line_count", "units", "sales_amount")

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27

_SINGULARITY_TOLERANCE = 1e-12


def compute_invoice_features(lines: DataFrame) -> DataFrame:
    """Aggregate sales lines into `MEASURES` for each known invoice number."""
    return (
        lines.filter(is_sale() & is_known("invoice_no"))
        .groupBy("invoice_no")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(amount()).alias("sales_amount"),
        )
    )


@dataclass(frozen=True)
class ShapeModel(JsonModel):
    """The mean and population covariance of the log-transformed `MEASURES`."""

    mean: list[float]
    covariance: list[list[float]]

    @classmethod
    def fit(cls, invoices: DataFrame) -> "ShapeModel":
        """Fit the model in a single aggregation."""
        features = [F.log(name) for name in MEASURES]
        covariance = F.array(
            *(F.array(*(F.covar_pop(a, b) for b in features)) for a in features)
        )
        count, *moments = invoices.agg(
            F.count("*"), F.array(*map(F.avg, features)), covariance
        ).first()
        if not count:
            return cls(
                [0.0] * len(features), np.zeros((len(features), len(features))).tolist()
            )
        return cls(*moments)

    def score(self, invoices: DataFrame) -> DataFrame:
        """Add `score`, the squared Mahalanobis distance, and the anomaly flag `unusual`.

        The score is null if the covariance matrix is singular or nearly singular.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariance)
        score = F.lit(None).cast("double")
        if eigenvalues.min() > _SINGULARITY_TOLERANCE * max(
            eigenvalues.max(), _SINGULARITY_TOLERANCE
        ):
            centred = [
                F.log(name) - mean
                for name, mean in zip(MEASURES, self.mean, strict=True)
            ]
            whitened = [
                sum(
                    value * weight
                    for value, weight in zip(centred, weights, strict=True)
                )
                for weights in (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
            ]
            score = sum(value * value for value in whitened)
        is_anomaly = F.coalesce(F.col("score") > ANOMALY_THRESHOLD, F.lit(False))
        return invoices.withColumn("score", score).withColumn("unusual", is_anomaly)
