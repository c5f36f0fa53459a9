"""JSON persistence for models with a small number of parameters."""

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from tillflow.sources import files


class JsonModel:
    """Mixin that persists a dataclass of JSON-serialisable fields as one portable JSON file."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a model written by `save`."""
        return cls(**json.loads(files.read_text(spark, path)))
