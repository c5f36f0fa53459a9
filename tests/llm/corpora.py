"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    row key rank length first end node shard slot digest fingerprint component component_id keep_id
    kept line place anchor window start text_key removed repeats score shares host path rule verdict
    position run range time tie offset sequence_id item_id _block _salt a.b
""".split()


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII and very long texts, with null, duplicate and extreme ids."""
    duplicate_row = (9004, generate_text(9004, 70))
    long_text = generate_text(9008, 200_000)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\v\f "),
        (None, generate_text(9003, 70)),
        duplicate_row,
        duplicate_row,
        (9005, generate_text(9005, 70)),
        (9005, generate_text(9006, 70)),
        (9007, "Ärger İ ẞ 漢字\u00a0😀 \x00 <|endoftext|> it's ~ e\u0301"),
        (9008, long_text),
        (-(2**63), "a"),
        (2**63 - 1, "A"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Create a multi-partition (`doc_id`, `text`) DataFrame, plus `CONFLICTING_COLUMNS` if `clashing`."""
    records = [dict(zip(("doc_id", "text"), row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(
        records, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    docs = spark.createDataFrame(table).repartition(3)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS` that `df` does not already have."""
    missing_columns = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.select("*", *(F.lit(name).alias(name) for name in missing_columns))


def to_sorted_tuples(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components
