"""Setting apart the lines that arrive far behind the rest of their partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import minutes_between
from tillflow.ingest.messages import decode_messages
from tillflow.operators.lines import filter_valid_dates
from tillflow.operators.lookup import LookupTable
from tillflow.operators.running import (
    integer_block,
    running_max,
    with_running_aggregates,
)
from tillflow.operators.staging import materialize
from tillflow.schema import FIELDS, POSITION_COLUMNS
from tillflow.sources.versioned_table import BatchId
from tillflow.streaming.live_table import LiveTable

_EVENT_TIME_COLUMNS = [*POSITION_COLUMNS, "invoice_time"]


class LateLines(LiveTable):
    """Dated lines, split by how far they lie behind their partition's high mark.

    The mark is the greatest invoice time at lower offsets. Unlike a watermark it moves with every
    message, so the result depends neither on where batches are cut nor on their order. Marks are
    stored per block of offsets. A batch that fills a gap among stored offsets has the lines from
    its block on judged again.
    """

    name = "late_lines"
    TOLERANCE_MINUTES = 120

    def read(self) -> DataFrame:
        """The late lines, with `high_mark` and `minutes_behind`."""
        return self._rows_of(self._late)

    def read_on_time(self) -> DataFrame:
        """All other dated lines."""
        return self._rows_of(self._on_time).drop(self._period_column)

    def _declare_tables(self) -> None:
        self._late = self._table("late", None)
        self._on_time = self._table_by_period("on_time")
        self._marks = self._table("marks", None, _get_block_high_water_marks)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_dates(decode_messages(stream)).select(
            *POSITION_COLUMNS, *FIELDS, "invoice_time"
        )

    def _apply(self, rows: DataFrame, batch: BatchId) -> None:
        lines = rows
        times = rows.select(_EVENT_TIME_COLUMNS)
        if self._marks.exists():
            # A stored mark takes part as one more line, at the last offset of its block.
            lines, marks = self._with_overtaken(rows)
            times = lines.select(_EVENT_TIME_COLUMNS).unionByName(marks)

        late = LookupTable(self._behind_their_mark(times), *POSITION_COLUMNS)
        on_time = self._with_period(late.join(rows, "left_anti"), "invoice_time")
        for table, judged in (self._late, late.join(lines)), (self._on_time, on_time):
            if lines is rows:
                table.commit(judged, batch=batch)
            else:
                table.replace(late, judged, batch=batch)
        self._marks.commit(_get_block_high_water_marks(rows), batch=batch)

    def _with_overtaken(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """`rows` with the stored lines that they may precede, and the marks of all other lines."""
        starts = rows.groupBy("partition_id").agg(F.min("msg_offset").alias("start"))
        ahead = (
            self._marks.read()
            .join(starts, "partition_id")
            .filter("msg_offset >= start")
        )
        gaps = LookupTable(
            ahead.select("partition_id", "start").distinct(), "partition_id"
        )
        if not gaps.row_count:
            return rows, self._marks.read()

        reopened = F.coalesce(
            integer_block("msg_offset") >= integer_block("start"), F.lit(False)
        )
        late, on_time = (
            table.read().select(rows.columns) for table in (self._late, self._on_time)
        )
        stored = late.union(on_time)
        again = gaps.join(stored).filter(reopened).select(rows.columns)
        # After a crash between the commits, a line may be stored twice or be in the batch as well.
        lines = materialize(
            rows.union(again).dropDuplicates(list(POSITION_COLUMNS)), "lines"
        )
        return lines, gaps.join(self._marks.read(), "left").filter(~reopened).select(
            _EVENT_TIME_COLUMNS
        )

    def _behind_their_mark(self, times: DataFrame) -> DataFrame:
        marked = with_running_aggregates(
            times,
            by=["partition_id"],
            order=["msg_offset"],
            block=integer_block("msg_offset"),
            high_mark=running_max("invoice_time"),
        )
        behind = marked.withColumn(
            "minutes_behind", minutes_between("invoice_time", "high_mark")
        )
        return behind.filter(F.col("minutes_behind") > self.TOLERANCE_MINUTES).drop(
            "invoice_time"
        )


def _get_block_high_water_marks(lines: DataFrame) -> DataFrame:
    highest = (F.max(name).alias(name) for name in ("msg_offset", "invoice_time"))
    return (
        lines.groupBy("partition_id", integer_block("msg_offset"))
        .agg(*highest)
        .select(_EVENT_TIME_COLUMNS)
    )
