"""Language identification with support for multilingual texts.

Each text is split into short spans that are assumed to be monolingual. Byte n-grams give each
span's likelihood under each language. Expectation-maximization (EM) then estimates the mixture
weights, and languages are added greedily while the log-likelihood gain exceeds a penalty. A uniform
background model represents "unknown" and accounts for spans that fit no language.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import (
    lengths_to_offsets,
    rebatch_by_size,
    concat_ranges,
    concat_text_bytes,
)
from tillflow.llm.tables import (
    IdSet,
    select_utf8_texts,
    materialize_document_scan,
    broadcast_with_code,
)

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING = 0.1
_SPAN_BYTES = 32
_EM_STEPS = 12

# Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_PREDICTION_SCHEMA = (
    "doc_id long, lang_pred string, score double, shares map<string, double>"
)


class LanguageModel(NamedTuple):
    """Per-language log-likelihood ratios of hashed n-grams relative to the uniform model."""

    languages: list[str]
    log_ratios: np.ndarray


def train_language_model(docs: DataFrame, *, max_languages: int = 256) -> LanguageModel:
    """Train an n-gram model on all texts whose `lang` is neither null nor `und`.

    The model uses 512 kB per language regardless of corpus size. Raises `ValueError` for more than
    `max_languages` labels. If no labeled text contains a letter, the model has no languages.
    """
    labeled_df = select_utf8_texts(docs, F.col("lang").cast("string"))
    labeled_df = labeled_df.filter(F.col("lang") != UNDETERMINED)
    partial_counts_df = labeled_df.select("text", "lang").mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    counts_df = materialize_document_scan(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("count").alias("n")),
        "ngrams",
    )
    if counts_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    aggregations = F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias(
        "counts"
    )
    profiles = counts_df.groupBy("lang").agg(*aggregations).toArrow().sort_by("lang")
    log_ratios = np.empty((len(profiles), _BUCKETS), np.float32)
    for row, buckets, counts in zip(
        log_ratios, profiles["buckets"], profiles["counts"], strict=True
    ):
        smoothed = np.bincount(buckets.values, counts.values, _BUCKETS) + _SMOOTHING
        row[:] = np.log(smoothed / smoothed.mean())
    return LanguageModel(profiles["lang"].to_pylist(), log_ratios)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, penalty: float = 8.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `shares` for each row, based only on its text.

    `shares` maps each detected language to its fraction of the text; the remainder is unknown.
    `lang_pred` is the language with the largest share, and `score` is that share. Each additional
    language must improve the log-likelihood by `penalty` plus half the log of the span count. A
    fully unknown text gets its most likely language with score 0. Ties go to the language that
    sorts first.

    The prediction is `und` with score 0 if the text is null or has no letters, or if the model has
    no languages. IDs are passed through, including nulls and duplicates. Other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    predictions_df = select_utf8_texts(docs).mapInArrow(
        partial(_predict, broadcast_model, penalty), _PREDICTION_SCHEMA
    )
    return materialize_document_scan(predictions_df, "languages")


def drop_unknown_languages(
    docs: DataFrame, model: LanguageModel, *, min_share: float = 0.5
) -> DataFrame:
    """Drop rows whose total known-language share is below `min_share`, leaving others unchanged.

    Rows with the same ID (including null) are all kept if any of them meets the threshold.
    """
    known_share = F.expr(
        "max(aggregate(map_values(shares), 0D, (sum, share) -> sum + share)) AS known"
    )
    known_shares_df = identify_languages(docs, model).groupBy("doc_id").agg(known_share)
    return IdSet(known_shares_df.filter(F.col("known") < min_share)).outside(docs)


def _has_letter(batch: pa.RecordBatch) -> pa.Array:
    return pc.match_substring_regex(batch["text"], r"\pL")


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket of the n-gram ending at each byte, per order, and the text offsets.

    Texts are lowercased, and each run of ASCII non-letters is collapsed to one separator.
    """
    data, offsets = concat_text_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    offsets = np.searchsorted(keep_indices, offsets)
    letters = np.where(is_letter, data, 0)[keep_indices].astype(np.uint32)

    ngrams, buckets = letters, []
    for order in range(2, max(_NGRAM_ORDERS) + 1):
        prefixes = np.roll(ngrams, 1)
        prefixes[offsets[:-1][np.diff(offsets) > 0]] = 0
        ngrams = prefixes << 8 | letters
        if order in _NGRAM_ORDERS:
            hashes = (ngrams + (order << 28)) * _HASH_MULTIPLIER
            buckets.append((hashes >> 32 - _BUCKET_BITS).astype(np.intp))
    return buckets, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = {}
    for batch in rebatch_by_size(batches):
        batch = batch.filter(_has_letter(batch))
        for lang in pc.unique(batch["lang"]).to_pylist():
            for buckets in _hash_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )[0]:
                counts_by_lang[lang] = counts_by_lang.get(lang, 0) + np.bincount(
                    buckets, minlength=_BUCKETS
                )
    for lang, counts in counts_by_lang.items():
        nonzero_buckets = np.flatnonzero(counts)
        columns = {
            "lang": pa.repeat(lang, len(nonzero_buckets)),
            "bucket": nonzero_buckets,
            "count": counts[nonzero_buckets],
        }
        yield pa.record_batch(columns)


def _predict(
    shared: Broadcast, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model: LanguageModel = shared.value
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in rebatch_by_size(batches):
        shares = np.zeros((len(batch), len(labels)))
        predictions = np.full(len(batch), len(model.languages))
        has_letter = np.asarray(_has_letter(batch))
        if model.languages and has_letter.any():
            log_likelihoods, span_counts = _compute_span_log_likelihoods(
                model, batch["text"].filter(has_letter)
            )
            weights, monolingual_scores = _select_best_mixture(
                log_likelihoods, span_counts, penalty
            )
            shares[has_letter, :-1] = weights[:-1].T
            is_unknown = ~weights[:-1].any(axis=0)
            predictions[has_letter] = np.where(
                is_unknown, monolingual_scores[:-1], weights[:-1]
            ).argmax(axis=0)
        row_indices, lang_indices = np.nonzero(shares)
        map_offsets = lengths_to_offsets(
            np.bincount(row_indices, minlength=len(batch))
        ).astype(np.int32)
        columns = {
            "doc_id": batch["doc_id"],
            "lang_pred": labels.take(predictions),
            "score": shares.max(axis=1),
            "shares": pa.MapArray.from_arrays(
                map_offsets,
                labels.take(lang_indices),
                shares[row_indices, lang_indices],
            ),
        }
        yield pa.record_batch(columns)


def _compute_span_log_likelihoods(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return span log-likelihoods per language (unknown last) and the span count per text."""
    buckets, offsets = _hash_ngrams(texts)
    span_counts = -(-np.diff(offsets) // _SPAN_BYTES)
    starts = np.repeat(offsets[:-1], span_counts) + _SPAN_BYTES * concat_ranges(
        np.zeros_like(span_counts), span_counts
    )
    span_scores = np.zeros((len(model.languages) + 1, len(starts)))
    for row, log_ratios in zip(span_scores, model.log_ratios, strict=False):
        row[:] = np.add.reduceat(
            sum(log_ratios.take(order_buckets) for order_buckets in buckets), starts
        )
    # Divide by the number of n-grams covering each byte to avoid overcounting its evidence.
    return span_scores / sum(_NGRAM_ORDERS), span_counts


def _select_best_mixture(
    log_likelihoods: np.ndarray, span_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best mixture weights and monolingual log-likelihoods, by language and text."""
    shifted_log_likelihoods = log_likelihoods - log_likelihoods.max(axis=0)
    likelihoods = np.exp(shifted_log_likelihoods)
    monolingual_scores = np.add.reduceat(
        shifted_log_likelihoods, lengths_to_offsets(span_counts)[:-1], axis=1
    )
    best_weights = np.eye(len(monolingual_scores))[:, monolingual_scores.argmax(axis=0)]
    best_scores = monolingual_scores.max(axis=0)

    full_weights, _ = _fit_mixture_weights(
        likelihoods, span_counts, np.ones_like(monolingual_scores)
    )
    ranks = (-full_weights).argsort(axis=0, kind="stable").argsort(axis=0)
    min_gain = penalty + np.log(span_counts) / 2
    is_active = np.ones(len(span_counts), bool)
    for num_components in range(2, len(monolingual_scores) + 1):
        active_indices = np.flatnonzero(is_active)
        if not len(active_indices):
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(is_active, span_counts), axis=1
        )
        weights, scores = _fit_mixture_weights(
            active_likelihoods,
            span_counts[active_indices],
            ranks[:, active_indices] < num_components,
        )
        is_active[active_indices] = improved = (
            scores > best_scores[active_indices] + min_gain[active_indices]
        )
        best_weights[:, is_active], best_scores[is_active] = (
            weights[:, improved],
            scores[improved],
        )
    return best_weights, monolingual_scores


def _fit_mixture_weights(
    likelihoods: np.ndarray, span_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages and return mixture weights and log-likelihoods."""
    starts = lengths_to_offsets(span_counts)[:-1]
    weights = language_mask / language_mask.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = np.repeat(weights, span_counts, axis=1)
        joint *= likelihoods
        evidence = joint.sum(axis=0)
        joint /= evidence
        weights = np.add.reduceat(joint, starts, axis=1) / span_counts
    return weights, np.add.reduceat(np.log(evidence), starts)
