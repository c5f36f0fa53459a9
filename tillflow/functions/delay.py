"""A SQL UDF that adds artificial latency, for testing how a consumer handles backlog."""

import time

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def register_delay_function(spark: SparkSession) -> None:
    """Register `delay_string(text, seconds)`, which sleeps `seconds` per row and returns `text`."""

    @F.arrow_udf("string")
    def delay_string(text: pa.Array, seconds: pa.Array) -> pa.Array:
        delays = seconds.filter(pc.greater(seconds, 0))
        time.sleep(float(pc.sum(delays, min_count=0).as_py()))
        return text

    spark.udf.register("delay_string", delay_string)
