import random

from pyspark.sql import functions as F

from tests.llm.corpora import to_sorted_tuples, with_conflicting_columns
from tillflow.llm.urls import BlockedBloomFilter, classify_urls

RULE_SCHEMA = "host string, path string, verdict string"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("com", "/", "allow"),
        ("Example.com", "/en/", "block"),
        ("www.example.com", "/en/", "allow"),
        ("org", None, "allow"),
        ("org", None, "block"),
        *[("", "", "block"), (None, "/", "block"), ("net", "/", None)],
    ]
    expected = [
        (
            "http://EXAMPLE.com/en/a?b#c",
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "review"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "review"),
        ("http://Ä.org#x://b.com/", "Ä.org", "", "org", "block"),
        (
            "http://a.net/" + "b/" * 100_000,
            "a.net",
            "/" + "b/" * 100_000,
            None,
            "review",
        ),
        *((url, "", "", None, "review") for url in ("example.com/en/", "", None, None)),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([e[:1] for e in expected], "url string")
    )
    classified_df = classify_urls(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), default="review"
    )
    assert to_sorted_tuples(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == to_sorted_tuples(expected)
    assert sorted(classified_df.columns) == sorted(pages_df.columns)


def test_saturated_bloom_filter_does_not_change_verdicts(spark, nothing_is_small):
    rng = random.Random(1)
    id_pairs = (rng.choices(range(60), k=2) for _ in range(3000))
    sites = [
        (f"site{host_id}.example", f"/{path_id}/") for host_id, path_id in id_pairs
    ]
    rules_df = spark.createDataFrame(
        [(*site, "block") for site in sites[:1000]], RULE_SCHEMA
    )
    pages_df = spark.createDataFrame(
        [(f"http://{h}{p}x",) for h, p in sites], "url string"
    )
    blocked_df = classify_urls(pages_df, rules_df, max_blocks=1).filter(
        "verdict = 'block'"
    )
    assert to_sorted_tuples(blocked_df, "rule") == to_sorted_tuples(
        (h + p,) for h, p in sites if (h, p) in sites[:1000]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter(spark.range(10_000), ["id"], 10_000, 1 << 19)
    hits_df = bloom.possible_hits(spark.range(110_000))
    true_positives, false_positives = hits_df.agg(
        F.count_if(F.col("id") < 10_000), F.count("*") - 10_000
    ).first()
    assert true_positives == 10_000 and false_positives < 300


def test_uses_default_verdict_when_rules_are_empty(spark):
    pages_df = spark.createDataFrame([("http://a.example/",)], "url string")
    assert to_sorted_tuples(
        classify_urls(pages_df, spark.createDataFrame([], RULE_SCHEMA)), "verdict"
    ) == [("allow",)]
