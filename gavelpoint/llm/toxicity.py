"""Toxic span tagging with a conditional random field (CRF), and document scoring from its marginals.

The CRF is trained on labelled tokens. Where a document has annotated toxic spans, they provide its
token labels. Usually only a document-level label is available, so training infers which tokens are
toxic:

1. Spark counts how often each token feature occurs in toxic and in clean documents. Features that
   are overrepresented in toxic documents are *cues*, with no minimum frequency.
2. A noisy-or model, in which any one token can make a document toxic, is fitted to the document
   labels. It discounts cues that merely co-occur with toxic tokens, and regularizes cues with less
   evidence more strongly. Tokens to which it attributes toxicity are labelled toxic.
3. The CRF is fitted to short windows of labelled tokens: all windows with a cue or an annotation,
   and a sample of the others.
4. A logistic calibration curve is fitted from a document's marginals to its label.

Scores depend only on the text, never on ids, labels or other columns.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    log,
    struct,
    xxhash64,
    zeroifnull,
)

from gavelpoint.llm.arrays import (
    lengths_to_bounds,
    find_run_bounds,
    bounds_to_run_ids,
    concat_ranges,
    reduce_runs,
    mix64,
    sigmoid,
)
from gavelpoint.llm.chain_crf import ChainCrf, fit_chain_crf
from gavelpoint.llm.frames import labelled_sample, broadcast_value, with_struct_fields
from gavelpoint.llm.optimize import minimize
from gavelpoint.llm.texts import Tokens, chunks, map_texts, text_bytes
from gavelpoint.session import checkpoint

# A token's features are case-insensitive hashes of the whole word and of its prefixes.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
FEATURES_PER_TOKEN = len(PREFIX_LENGTHS) + 1
FEATURE_BITS = 22
# A cue must be at least this many times as frequent in toxic documents as in clean ones.
MIN_CUE_LIFT = 6
# Cue strength grows linearly with the log-likelihood ratio and saturates at 1 at this value.
FULL_EVIDENCE = 10.0
# Prior log odds that a token is toxic, probability threshold for a toxic label, and L2 penalty.
INNOCENT_LOGIT = -6.0
MIN_BLAME = 0.03
BLAME_PENALTY = 0.1
# Windows without a cue are sampled at a rate of 1 / stride and upweighted by the stride.
WINDOW_TOKENS, PLAIN_WINDOW_STRIDE = 4, 64
CURVE_PENALTY = 1.0
MARKS_SCHEMA = "array<struct<start: long, end: long>>"
SPANS_SCHEMA = "array<struct<start: long, end: long, probability: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the coefficients of the logistic calibration curve over its marginals."""

    tagger: ChainCrf
    curve: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 12_000,
    max_windows: int | None = None,
    spans: DataFrame | None = None,
) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` documents whose ``doc_id`` has a 0 or 1 in ``labels``.

    Texts stay on the executors. Four-token windows are collected from all sampled documents or, if
    ``max_windows`` is set, document by document in random order up to that limit. Null labels are
    ignored. With no toxic examples, or no rows at all, the model flags nothing as toxic.

    ``spans`` has a ``doc_id``, ``start`` and exclusive ``end`` in code points for each annotated
    span. In an annotated document, exactly the tokens that overlap a span are toxic. Spans may
    overlap each other or extend past the text; those that are empty or contain a null are ignored.
    """
    sample = _with_marks(labelled_sample(docs, labels, label_col, max_rows), spans)
    columns = (
        text_bytes("text").alias("text"),
        "label",
        "weight",
        xxhash64("doc_id").alias("doc"),
    )
    sample = checkpoint(sample.select(*columns, "marks"))
    strengths = _cue_strengths(sample)
    windows = _sample_training_windows(sample, strengths > 0)
    if max_windows is not None:
        windows = windows.orderBy("doc", "start").limit(max_windows)
    windows = windows.toArrow().sort_by([("doc", "ascending"), ("start", "ascending")])

    feature_lists = windows["features"].combine_chunks()
    features = (
        feature_lists.flatten().to_numpy().reshape(-1, FEATURES_PER_TOKEN).T.copy()
    )
    bounds = lengths_to_bounds(
        feature_lists.value_lengths().to_numpy() // FEATURES_PER_TOKEN
    )
    doc_runs = find_run_bounds(windows["doc"].to_numpy())
    doc_labels, weights, lengths, has_annotations = (
        windows[name].to_numpy()[doc_runs[:-1]]
        for name in ("label", "weight", "tokens", "has_marks")
    )
    token_labels = np.where(
        has_annotations[bounds_to_run_ids(bounds[doc_runs])],
        np.asarray(windows["is_marked"].combine_chunks().flatten()),
        _infer_token_labels(features, strengths, bounds[doc_runs], doc_labels, weights),
    )
    chain_weights = windows["weight"].to_numpy() * windows["stride"].to_numpy()
    tagger = fit_chain_crf(
        features, token_labels, bounds, chain_weights, len(strengths)
    )
    evidence = _aggregate_evidence(
        tagger.marginals(features, bounds), bounds[doc_runs], lengths
    )
    return ToxicityModel(tagger, _fit_calibration_curve(evidence, doc_labels, weights))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and a ``toxic_spans`` column, without a shuffle.

    A span is a run of tokens that each have a toxic probability above 0.5, with its ``start`` and
    exclusive ``end`` in code points and its maximum ``probability``. Each text is tagged as a
    single sequence regardless of length. Null or empty texts get no spans and a low score.
    Duplicate rows get the same score.
    """
    get_model = broadcast_value(docs.sparkSession, model)

    def score_texts(texts: list[bytes]) -> pa.Array:
        tokens = Tokens.of(texts)
        marginals = get_model().tagger.marginals(
            _extract_features(tokens), tokens.bounds
        )
        evidence = _aggregate_evidence(marginals, tokens.bounds, np.diff(tokens.bounds))
        # Round because the last digits depend on the text's position within its chunk.
        scores = sigmoid(evidence @ get_model().curve).round(9)
        spans = _extract_spans(tokens, marginals)
        return pa.StructArray.from_arrays([scores, spans], ["toxicity", "toxic_spans"])

    return with_struct_fields(
        docs,
        map_texts(score_texts, f"toxicity double, toxic_spans {SPANS_SCHEMA}", "text"),
    )


def _with_marks(sample: DataFrame, spans: DataFrame | None) -> DataFrame:
    """Add ``marks``: each document's distinct annotated spans, or null if it has none."""
    if spans is None:
        return sample.withColumn("marks", lit(None).cast(MARKS_SCHEMA))
    annotations = (
        spans.filter(col("start") < col("end"))
        .groupBy("doc_id")
        .agg(collect_set(struct("start", "end")).cast(MARKS_SCHEMA).alias("marks"))
    )
    return sample.join(annotations, "doc_id", "left")


def _marked_tokens(tokens: Tokens, annotations: pa.ListArray) -> np.ndarray:
    """Return a mask of the tokens that overlap an annotated span in their document."""
    doc_idx = annotations.value_parent_indices().to_numpy()
    doc_offsets = tokens.point_bounds[doc_idx]
    doc_lengths = np.diff(tokens.point_bounds)[doc_idx]
    starts, ends = (
        doc_offsets + bound.to_numpy().clip(0, doc_lengths)
        for bound in annotations.flatten().flatten()
    )
    deltas = np.zeros(len(tokens.starts) + 1, np.int64)
    np.add.at(deltas, np.searchsorted(tokens.ends, starts, "right"), 1)
    np.add.at(deltas, np.searchsorted(tokens.starts, ends), -1)
    return deltas[:-1].cumsum() > 0


def _extract_features(tokens: Tokens) -> np.ndarray:
    """Return hashed features with one row per feature type and one column per token.

    A prefix may include the end-of-word boundary.
    """
    features = np.empty((FEATURES_PER_TOKEN, len(tokens.starts)), np.int32)
    after_end = tokens.ends + 1
    feature_ends = (
        *(np.minimum(tokens.starts + n, after_end) for n in PREFIX_LENGTHS),
        after_end,
    )
    for row, ends in zip(features, feature_ends):
        row[:] = tokens.caseless_hashes(tokens.starts, ends) >> 64 - FEATURE_BITS
    return features


def _cue_strengths(sample: DataFrame) -> np.ndarray:
    """Return each feature's strength: in (0, 1] if overrepresented in toxic documents, else 0."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
        for batch in batches:
            for rows in chunks(batch["text"]):
                tokens = Tokens.of(batch["text"][rows].to_pylist())
                features = _extract_features(tokens)
                doc_idx = bounds_to_run_ids(tokens.bounds)
                # Count each word once per document, and deduplicate a short word's equal prefixes.
                _, first_idx = np.unique(
                    doc_idx << FEATURE_BITS | features[-1], return_index=True
                )
                labels = batch["label"][rows].to_numpy()[doc_idx[first_idx]]
                flat_idx = labels << FEATURE_BITS | features[:, first_idx]
                is_distinct = np.diff(flat_idx, axis=0, prepend=-1) != 0
                np.add.at(counts.ravel(), flat_idx[is_distinct], np.int32(1))
        seen = np.flatnonzero(counts[0] | counts[1])
        yield pa.record_batch(
            {"feature": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    partial_counts = sample.mapInArrow(
        count_features, "feature long, clean int, toxic int"
    )
    counts = checkpoint(partial_counts.groupBy("feature").agg(*sum_exprs))
    totals = counts.agg(*sum_exprs).first()
    strengths = np.zeros(1 << FEATURE_BITS, np.float32)
    if not all(totals):
        return strengths
    clean, toxic = col("clean"), col("toxic")
    log_likelihood_ratio = sum(
        zeroifnull(count * log(count / (clean + toxic) * (sum(totals) / total)))
        for count, total in zip((clean, toxic), totals)
    )
    is_cue = toxic / totals.toxic >= MIN_CUE_LIFT * clean / totals.clean
    cues = (
        counts.filter(is_cue)
        .select("feature", log_likelihood_ratio.alias("evidence"))
        .toArrow()
    )
    strengths[cues["feature"].to_numpy()] = cues["evidence"].to_numpy() / FULL_EVIDENCE
    return strengths.clip(0, 1)


def _sample_training_windows(sample: DataFrame, is_cue: np.ndarray) -> DataFrame:
    """Select each document's first window, all with a cue or annotation, and a sample of the rest."""
    get_cue_mask = broadcast_value(sample.sparkSession, is_cue)

    def sample_chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
        tokens = Tokens.of(docs["text"].to_pylist())
        features = _extract_features(tokens)
        lengths = np.diff(tokens.bounds)
        n_windows = np.maximum(1, -(-lengths // WINDOW_TOKENS))
        doc_idx = bounds_to_run_ids(lengths_to_bounds(n_windows))
        start = WINDOW_TOKENS * concat_ranges(0, n_windows)
        sizes = np.minimum(WINDOW_TOKENS, lengths[doc_idx] - start)
        bounds = lengths_to_bounds(sizes)
        is_annotated = _marked_tokens(tokens, docs["marks"])
        is_candidate = is_annotated | get_cue_mask()[features].any(axis=0)
        is_required = (start == 0) | (reduce_runs(is_candidate, bounds) > 0)
        hashes = mix64((docs["doc"].to_numpy()[doc_idx] + start).view(np.uint64))
        window_idx = np.flatnonzero(is_required | (hashes % PLAIN_WINDOW_STRIDE == 0))
        token_idx = concat_ranges(bounds[window_idx], sizes[window_idx])
        offsets = lengths_to_bounds(sizes[window_idx])
        values = features[:, token_idx].T.ravel()
        columns = {
            name: docs[name].take(doc_idx[window_idx])
            for name in ("doc", "label", "weight")
        } | {
            "tokens": lengths[doc_idx[window_idx]],
            "start": start[window_idx],
            "stride": np.where(is_required[window_idx], 1, PLAIN_WINDOW_STRIDE),
            "features": pa.ListArray.from_arrays(FEATURES_PER_TOKEN * offsets, values),
            "has_marks": docs["marks"].is_valid().take(doc_idx[window_idx]),
            "is_marked": pa.ListArray.from_arrays(offsets, is_annotated[token_idx]),
        }
        return pa.record_batch(columns)

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            sample_chunk(batch[rows])
            for batch in batches
            for rows in chunks(batch["text"])
        )

    schema = (
        "doc long, label int, weight double, tokens long, start long, stride long, "
        "features array<int>, has_marks boolean, is_marked array<boolean>"
    )
    return sample.mapInArrow(sample_partition, schema)


def _infer_token_labels(
    features: np.ndarray,
    strengths: np.ndarray,
    doc_bounds: np.ndarray,
    doc_labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Infer token labels from document labels using a noisy-or model."""
    feature_type, token_idx = np.nonzero(strengths[features])
    cues, cue_idx = np.unique(features[feature_type, token_idx], return_inverse=True)
    candidates, candidate_idx = np.unique(token_idx, return_inverse=True)
    doc_idx = bounds_to_run_ids(doc_bounds)[candidates]
    strength = strengths[cues][cue_idx]

    def compute_logits(coefs: np.ndarray) -> np.ndarray:
        return INNOCENT_LOGIT + np.bincount(
            candidate_idx, strength * coefs[cue_idx], len(candidates)
        )

    def objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        # Negative log probability that a document is clean. The leak term covers toxicity with no cue.
        hazard = 0.01 + np.bincount(
            doc_idx, np.logaddexp(0, compute_logits(coefs)), len(doc_labels)
        )
        doc_probs = -np.expm1(-hazard)
        loss = (weights * np.where(doc_labels, -np.log(doc_probs), hazard)).sum()
        logit_grads = (weights * (1 - doc_labels / doc_probs))[doc_idx] * sigmoid(
            compute_logits(coefs)
        )
        gradient = (
            np.bincount(cue_idx, strength * logit_grads[candidate_idx], len(cues))
            + BLAME_PENALTY * coefs
        )
        return loss + BLAME_PENALTY / 2 * (coefs * coefs).sum(), gradient

    token_probs = sigmoid(
        compute_logits(minimize(objective, np.zeros(len(cues)), steps=100))
    )
    token_labels = np.zeros(features.shape[1])
    token_labels[candidates] = (token_probs >= MIN_BLAME) & (doc_labels[doc_idx] == 1)
    return token_labels


def _aggregate_evidence(
    marginals: np.ndarray, bounds: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Aggregate token marginals into one feature row per document.

    Squaring prevents many low-probability tokens from adding up to a high score.
    """
    sum_squares = reduce_runs(marginals**2, bounds)
    max_probs = reduce_runs(marginals, bounds, np.maximum)
    density = 100 * sum_squares / (lengths + 100)
    return np.column_stack(
        [np.ones(len(sum_squares)), max_probs, np.log1p(sum_squares), np.sqrt(density)]
    )


def _fit_calibration_curve(
    evidence: np.ndarray, doc_labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with L2 regularization towards a prior.

    Under the prior, a document with one token of probability 1 scores about 0.5.
    """
    prior = np.array([-5.0, 0.0, 2.0, 4.0])

    def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
        logits = evidence @ (prior + delta)
        loss = (weights * (np.logaddexp(0, logits) - doc_labels * logits)).sum()
        gradient = (
            weights * (sigmoid(logits) - doc_labels)
        ) @ evidence + CURVE_PENALTY * delta
        return loss + CURVE_PENALTY / 2 * (delta * delta).sum(), gradient

    return prior + minimize(objective, np.zeros(len(prior)), steps=100)


def _extract_spans(tokens: Tokens, marginals: np.ndarray) -> pa.ListArray:
    doc_idx = bounds_to_run_ids(tokens.bounds)
    runs = find_run_bounds(np.where(marginals > 0.5, doc_idx, -1))
    max_probs = reduce_runs(marginals, runs, np.maximum)
    first = runs[:-1][max_probs > 0.5]
    last = runs[1:][max_probs > 0.5] - 1
    doc_offsets = tokens.point_bounds[doc_idx[first]]
    columns = (
        tokens.starts[first] - doc_offsets,
        tokens.ends[last] - doc_offsets,
        max_probs[max_probs > 0.5],
    )
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "probability"])
    return pa.ListArray.from_arrays(np.searchsorted(first, tokens.bounds), spans)
