"""Build a global index of web archive captures, sorted by URL and capture time.

Uses an external merge sort. Each task that reads archives sorts its captures into a run. The runs
are range-partitioned into partitions of bounded size, so one URL's captures may span partitions.
Each task then merges its partition's run segments with a loser tree (Knuth, volume 3, 5.4.1).
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.llm.batches import iter_runs
from tillflow.llm.tables import pack_passthrough_columns, materialize_document_scan
from tillflow.llm.urls import extract_host, extract_path
from tillflow.operators.running import row_count, with_running_aggregates
from tillflow.operators.staging import materialize

_SORT_COLUMNS = ["url_key", "time", "tie"]
_INT64_MIN = -(1 << 63)


def url_key(url: Column | str) -> Column:
    """A URL as archives sort it: `https://www.Example.org/a?b#c` becomes `org,example)/a?b`."""
    labels = F.split(F.regexp_replace(extract_host(url), r"^www\.", ""), r"\.")
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    query = F.coalesce(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), F.lit(""))
    return F.concat(F.array_join(F.reverse(labels), ","), F.lit(")"), path, query)


def build_capture_index(
    records_df: DataFrame, *, captures_per_range: int = 200_000
) -> DataFrame:
    """Add `url_key`, `position` and `capture_no` to records with `url`, `captured_at`, `page_id`.

    `position` is the zero-based global row number, ordered by URL key, time and page ID.
    `capture_no` is the row number within a URL key. Null times and IDs sort first, and a null URL
    has the key `)/`. Duplicate records get consecutive numbers. Other columns are preserved unless
    their names collide with the new ones. Each task loads a whole range partition into memory, so
    exclude payload columns. Empty input returns no rows.
    """
    keyed_df = records_df.select(
        pack_passthrough_columns(records_df, "url_key", "position", "capture_no"),
        url_key("url").alias("url_key"),
        F.coalesce(F.unix_micros("captured_at"), F.lit(_INT64_MIN)).alias("time"),
        F.coalesce("page_id", F.lit(_INT64_MIN)).alias("tie"),
    )
    run_columns = {
        "run": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    runs_df = materialize_document_scan(
        keyed_df.sortWithinPartitions(*_SORT_COLUMNS).withColumns(run_columns), "runs"
    )

    parallelism = records_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, runs_df.count() // captures_per_range + 1)
    partitioned_df = runs_df.repartitionByRange(
        num_partitions, *_SORT_COLUMNS, "place"
    ).sortWithinPartitions("place")
    ranked_schema = StructType(list(partitioned_df.schema)).add("rank", "long")
    ranked_df = partitioned_df.mapInArrow(_merge_range, ranked_schema).withColumn(
        "range", F.spark_partition_id()
    )
    merged_df = materialize(
        ranked_df.select("row", "url_key", "range", "rank"), "index"
    )

    window_args = {"order": ["rank"], "block": F.col("range")}
    numbered_df = with_running_aggregates(
        merged_df, by=[], **window_args, position=row_count()
    )
    indexed_df = with_running_aggregates(
        numbered_df, by=["url_key"], **window_args, capture_no=row_count()
    )
    return indexed_df.select("row.*", "url_key", "position", "capture_no")


def merge_runs(sorted_runs: Sequence[Iterable]) -> Iterator:
    """Merge k sorted runs with about log2(k) comparisons per item.

    Uses a loser tree: each leaf is a run, and each internal node stores the loser of its
    comparison. When the winning run advances, only the nodes on its path to the root are updated.
    """
    iterators = [((False, item) for item in run) for run in sorted_runs]
    sentinel, num_runs = (True,), len(iterators)
    heads = [next(iterator, sentinel) for iterator in iterators]
    winners = [*[0] * num_runs, *range(num_runs)]
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        child_winners = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = sorted(child_winners, key=heads.__getitem__)

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not sentinel:
        yield heads[winner][1]
        heads[winner] = next(iterators[winner], sentinel)
        node = num_runs + winner
        while node := node // 2:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (buffered_batches := list(batches)):
        return
    captures = pa.Table.from_batches(buffered_batches)
    columns = (captures[name].to_pylist() for name in _SORT_COLUMNS)
    sort_keys = list(zip(*columns, range(len(captures)), strict=True))
    runs = [
        sort_keys[start:end] for start, end in iter_runs(captures["run"].to_numpy())
    ]
    merged = captures.take([key[-1] for key in merge_runs(runs)])
    yield from merged.append_column("rank", [np.arange(len(merged))]).to_batches(10_000)
