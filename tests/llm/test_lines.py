import random
import re
from itertools import combinations
from string import ascii_lowercase

from tests.llm.corpora import (
    find_connected_components,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.plans import get_explain_output
from tillflow.llm.lines import LineSimilarity, remove_similar_lines
from tillflow.llm.tables import settle


def jaccard(a: set, b: set) -> float:
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size)


def shingles(line: str, size: int = 8) -> set[str]:
    return {line[n : n + size] for n in range(max(len(line) - size + 1, 1))}


def brute_force_line_dedup(rows, rule: LineSimilarity) -> list[tuple]:
    positions = {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        for line_number, line in enumerate(text.split("\n")):
            positions.setdefault(line, (doc_id, line_number))
    shingle_sets = {line: shingles(line, rule.shingle_chars) for line in positions}
    edges = (
        p
        for p in combinations(positions, 2)
        if jaccard(*map(shingle_sets.get, p)) >= rule.threshold
    )
    first_positions = {
        line: min(map(positions.get, component))
        for line, component in find_connected_components(positions, edges).items()
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_number, line in enumerate(lines)
            if doc_id is None
            or not line.strip()
            or first_positions[line] == (doc_id, line_number)
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return to_sorted_tuples(results)


def test_dedup_of_chained_and_clustered_lines_matches_brute_force(spark):
    rng, lines = random.Random(1), []
    for cluster_id in range(4):
        variants = [generate_text(cluster_id, 14, "abcdé漢")]
        for _ in range(150 if cluster_id == 0 else 15):
            line = rng.choice(variants[: 1 if cluster_id == 0 else None])
            pos = rng.randrange(len(line))
            variants.append(line[:pos] + generate_text(pos, 1, "xyz") + line[pos + 1 :])
        lines += variants
    lines += ["ok", " ok\r", "OK", "", " "] * 3
    rng.shuffle(lines)
    rows = [*((n, "\n".join(lines[n::40])) for n in range(40)), *make_edge_case_rows()]
    rule = LineSimilarity(bands=20, band_rows=2)
    assert to_sorted_tuples(
        remove_similar_lines(create_documents_df(spark, rows), rule)
    ) == brute_force_line_dedup(rows, rule)


def test_default_bands_find_pairs_just_above_threshold(spark, nothing_is_small):
    pairs = [
        (
            generate_text(n, 18),
            f"{generate_text(n, 18)} {generate_text(-n, 4, 'stuvwxyz')}",
        )
        for n in range(1, 1200)
    ]
    docs = create_documents_df(spark, enumerate(map("\n".join, pairs)))
    removed_counts = dict(
        remove_similar_lines(docs).select("doc_id", "n_removed").collect()
    )
    expected_ids = {
        n for n, pair in enumerate(pairs) if jaccard(*map(shingles, pair)) >= 0.8
    }
    detected_ids = {n for n, count in removed_counts.items() if count}
    assert 300 < len(expected_ids) < 1000
    assert detected_ids <= expected_ids and len(detected_ids) >= 0.985 * len(
        expected_ids
    )


def test_default_bands_maintain_recall_on_short_lines(spark):
    rng, pairs = random.Random(2), []
    for num_shared, num_left_only, num_right_only in [
        (4, 0, 1),
        (9, 0, 1),
        (8, 1, 1),
        (16, 2, 2),
    ] * 1000:
        text = "".join(
            rng.choices(
                ascii_lowercase, k=num_left_only + num_shared + num_right_only + 7
            )
        )
        pairs.append((text[:-num_right_only], text[num_left_only:]))
    assert all(jaccard(*map(shingles, pair)) >= 0.8 for pair in pairs)
    deduped_df = remove_similar_lines(
        create_documents_df(spark, enumerate(map("\n".join, pairs)))
    )
    removed_by_case = (
        deduped_df.groupBy(deduped_df["doc_id"] % 4).sum("n_removed").collect()
    )
    assert min(num_removed for _, num_removed in removed_by_case) >= 980


def test_minhash_aggregates_filter_shingles_by_hash_threshold(
    spark, configure, monkeypatch
):
    configure("spark.sql.debug.maxToStringFields", 1000)
    plans = []

    def settle_spy(df, label):
        plans.append(get_explain_output(df))
        return settle(df, label)

    monkeypatch.setattr("tillflow.llm.lines.settle", settle_spy)
    line = generate_text(1, 300)
    deduped_df = remove_similar_lines(
        create_documents_df(spark, [(1, f"{line}\n{line}.")])
    )
    assert to_sorted_tuples(deduped_df) == [(1, line, 2, 1)]
    filtered_aggregates = re.findall(
        r"partial_min\((\(hash#\w+ \^ \d+\))\) FILTER \(WHERE \(\1 <", plans[0]
    )
    assert len(filtered_aggregates) == 36
    assert plans[0].count("HashAggregate") == 2


def test_shingle_pruning_does_not_affect_results(spark, nothing_is_small, monkeypatch):
    """A single band has low recall, so any change to a MinHash value affects the detected pairs."""
    lines = [generate_text(n, 10 + n) * (1 if n % 2 else 30) for n in range(200)]
    pairs = (
        f"{line}\n{line} {generate_text(-n, n // 8, 'stuvwxyz')}"
        for n, line in enumerate(lines)
    )
    docs = create_documents_df(spark, enumerate(pairs))
    rule = LineSimilarity(bands=1, band_rows=5)
    deduped_rows = to_sorted_tuples(remove_similar_lines(docs, rule))
    assert 50 < sum(num_removed for *_, num_removed in deduped_rows) < 170
    monkeypatch.setattr("tillflow.llm.lines._CONTENDERS", float("inf"))
    assert deduped_rows == to_sorted_tuples(remove_similar_lines(docs, rule))
