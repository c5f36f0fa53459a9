"""Bin packing of document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver. The resulting plan maps each length and rank
to a sequence and offset, so a piece is assigned by its row number among pieces of the same length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.packing_plan import SequenceLayout, plan_sequences
from tillflow.llm.tables import (
    pack_passthrough_columns,
    with_group_row_number,
    materialize_document_scan,
)

_SLOT_COLUMNS = ["length", "first", "end", "copies", "sequence_id", "offset"]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have `doc_id`, `piece` and `length`.

    Each sequence holds at most `capacity` tokens, with its pieces contiguous from offset 0.
    Sequence IDs are consecutive from 0. Every row gets its own position, including duplicates and
    rows with a null ID. Rows whose length is null, below 1 or above `capacity` cannot be packed and
    get nulls. Existing `sequence_id` and `offset` columns are replaced; other columns are
    preserved. Empty input returns no rows.
    """
    length = F.col("length").cast("long")
    keyed = pieces.select(
        pack_passthrough_columns(pieces, "sequence_id", "offset"),
        F.when(length.between(1, capacity), length).otherwise(0).alias("length"),
        F.xxhash64("doc_id", "piece").alias("key"),
    )
    materialized = materialize_document_scan(keyed, "pieces")
    histogram = dict(
        materialized.filter("length > 0").groupBy("length").count().collect()
    )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )

    ranked = with_group_row_number(
        materialized, "rank", by=["length"], key=F.col("key")
    ).alias("piece")
    join_condition = F.expr(
        "piece.length = slot.length AND rank >= first AND rank < end"
    )
    return ranked.join(
        F.broadcast(slots.alias("slot")), join_condition, "left"
    ).selectExpr(
        "row.*",
        "sequence_id + (rank - first) DIV copies AS sequence_id",
        "offset + (rank - first) % copies * slot.length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per sequence: `sequence_id`, `ids`, `doc_ids`, `offsets`.

    `offsets` marks the start of each piece, so attention can be masked at document boundaries.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _build_slot_table(layouts: list[SequenceLayout]) -> pa.Table:
    """Build a lookup table of the range of piece ranks assigned to each length in each layout.

    Every layout exhausts a length or a configuration, so the capacity bounds the table size.
    """
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for piece_counts, num_sequences in layouts:
        offset = 0
        for length, copies in piece_counts.items():
            end_rank = assigned_counts[length] + copies * num_sequences
            rows.append(
                (length, assigned_counts[length], end_rank, copies, sequence_id, offset)
            )
            assigned_counts[length] = end_rank
            offset += copies * length
        sequence_id += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
