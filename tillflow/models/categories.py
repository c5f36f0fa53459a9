"""Cluster products into categories by description, since the schema has no category field."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    ElementwiseProduct,
    Normalizer,
    RegexTokenizer,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNCATEGORISED = "uncategorised"
DEFAULT_CATEGORIES = 50

_MAX_VOCAB_SIZE = 2**31 - 1
_LABEL_WORDS = 3


@dataclass(frozen=True)
class CategoryModel:
    """K-means on TF-IDF description vectors. `stages` is None if no shared term has a nonzero IDF."""

    stages: PipelineModel | None

    @classmethod
    def fit(
        cls,
        products: DataFrame,
        categories: int = DEFAULT_CATEGORIES,
        seed: int = 0,
    ) -> "CategoryModel":
        """Fit up to `categories` clusters from one `description` per product.

        The vocabulary includes every term shared by at least two products. Terms are weighted by
        IDF times log document frequency, which downweights product model names and typos.
        """
        tokenizer = RegexTokenizer(
            inputCol="description",
            outputCol="words",
            pattern=r"[\p{L}\p{M}]{2,}",
            gaps=False,
        )
        tokens = tokenizer.transform(products.filter(F.col("description").isNotNull()))
        vectorizer = CountVectorizer(
            inputCol="words",
            outputCol="counts",
            binary=True,
            vocabSize=_MAX_VOCAB_SIZE,
            minDF=2,
        ).fit(tokens)
        if not vectorizer.vocabulary:
            return cls(None)

        counts = vectorizer.transform(tokens)
        idf_model = IDF(inputCol="counts", outputCol="weighted").fit(counts)
        if not idf_model.idf.numNonzeros():
            return cls(None)
        term_weights = idf_model.idf.toArray() * np.log(idf_model.docFreq)
        scaler = ElementwiseProduct(
            scalingVec=term_weights, inputCol="counts", outputCol="weighted"
        )
        normalizer = Normalizer(inputCol="weighted", outputCol="features")
        vectors = normalizer.transform(scaler.transform(counts)).select("features")
        kmeans_model = KMeans(k=categories, seed=seed).fit(vectors)
        return cls(
            PipelineModel([tokenizer, vectorizer, scaler, normalizer, kmeans_model])
        )

    def assign(self, products: DataFrame) -> DataFrame:
        """Add `category_id` and a `category_name` built from the cluster's top terms.

        Products with no in-vocabulary terms get a null ID and the name `uncategorised`.
        """
        category_id = F.lit(None).cast("int")
        name = F.lit(None)
        scored_df = products
        if self.stages:
            scored_df = self.stages.transform(
                products.select(
                    F.struct("*").alias("product"),
                    F.coalesce("description", F.lit("")).alias("description"),
                )
            )
            has_terms = F.array_max(F.unwrap_udt("counts")["values"]) > 0
            scored_df = scored_df.select(
                "product.*", F.when(has_terms, F.col("prediction")).alias("_id")
            )
            category_id = F.col("_id") + 1
            name = F.get(F.lit(self._names()), "_id")
        return scored_df.select(
            *products.columns,
            category_id.alias("category_id"),
            F.coalesce(name, F.lit(UNCATEGORISED)).alias("category_name"),
        )

    def _names(self) -> list[str]:
        _, vectorizer, *_, kmeans_model = self.stages.stages
        vocabulary = vectorizer.vocabulary
        names = []
        for centroid in kmeans_model.clusterCenters():
            top_indices = np.argsort(-centroid, kind="stable")[:_LABEL_WORDS]
            names.append(
                " ".join(
                    vocabulary[i]
                    for i in top_indices
                    if 2 * centroid[i] >= centroid.max()
                )
            )
        return names
