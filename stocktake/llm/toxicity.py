"""Tag toxic spans with a conditional random field (CRF), and score documents from its marginals."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    inline,
    octet_length,
)

from stocktake.cluster.skew import join_lookup
from stocktake.llm.arrays import (
    split_batches_by_size,
    run_start_mask,
    lists,
    counts_to_offsets,
    run_offsets,
)
from stocktake.llm.corpus import standardize_documents, saved
from stocktake.llm.crf import Crf, WordFeatures
from stocktake.llm.probminhash import ShingleBagBatch

TOXICITY_THRESHOLD = 0.7

# Decay factor applied to a toxic text's weight each time a selected feature matches it.
_COVERED_TEXT_WEIGHT = 0.6

_PREDICTION_SCHEMA = "struct<score: double, spans: array<struct<start: bigint, end: bigint, probability: double>>>"
_MODEL_SCHEMA = (
    "features binary, weights binary, bias double, cohesion double, calibration binary"
)


class ToxicityModel(NamedTuple):
    """A CRF span tagger and the logistic ``calibration`` coefficients that map its marginals to a document score."""

    tagger: Crf
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the toxicity score and toxic spans for each text in a binary array."""
        words = WordFeatures(texts)
        marginals = self.tagger.marginals(words)
        scores = _sigmoid(
            _calibration_features(words, marginals) @ self.calibration
        ) * (np.diff(words.offsets) > 0)
        return pa.StructArray.from_arrays(
            [pa.array(scores), _extract_spans(words, marginals)], ["score", "spans"]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 8_000,
    max_bytes: int = 12 * 1024**2,
) -> ToxicityModel:
    """Train a model on ``docs`` (doc_id, text) and their ``labels`` (doc_id, toxic as 0 or 1).

    Training uses a hash-based sample of the deduplicated labelled texts: at most ``max_texts`` untruncated texts
    and ``max_bytes`` bytes, with both limits split evenly between the classes. Rows with a null id or label are
    dropped, and a text with conflicting labels counts as toxic. With no toxic examples, all scores are near 0.
    Training runs in a single task, and only the model is collected to the driver.
    """
    doc_labels = labels.where("toxic is not null").groupBy(
        col("doc_id").cast("bigint").alias("doc_id")
    )
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("int") > 0).alias("toxic"))
    rows = standardize_documents(docs).where("doc_id is not null")
    labelled = join_lookup(
        rows.select("doc_id", "doc", octet_length("text").alias("n_bytes")),
        doc_labels,
        ["doc_id"],
    )
    deduped = labelled.groupBy("doc.variant", "n_bytes").agg(
        F.min("doc").alias("doc"), F.max("toxic").alias("toxic")
    )
    deduped = saved(deduped.where(col("n_bytes") <= max_bytes // 2), "labelled-texts")
    toxic, clean = [
        deduped.where(cond).orderBy("variant").limit(max_texts // 2)
        for cond in ("toxic", "not toxic")
    ]
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("toxic").orderBy("variant")
    )
    selected = (
        toxic.union(clean)
        .withColumn("total", cumulative_bytes)
        .where(col("total") <= max_bytes // 2)
    )
    sample = (
        rows.join(broadcast(selected), "doc")
        .select(col("text").cast("binary"), "toxic", "variant")
        .distinct()
    )
    toxic_share = deduped.agg(avg(col("toxic").cast("double"))).first()[0]
    fitted = (
        sample.repartition(1)
        .mapInArrow(partial(_fit_batches, toxic_share), _MODEL_SCHEMA)
        .first()
    )
    if fitted is None:
        return fit_toxicity(pa.array([], pa.binary()), np.zeros(0, bool), 0.0)
    tagger = Crf(
        np.frombuffer(fitted.features, np.uint64),
        np.frombuffer(fitted.weights),
        fitted.bias,
        fitted.cohesion,
    )
    return ToxicityModel(tagger, np.frombuffer(fitted.calibration))


def fit_toxicity(
    texts: pa.Array, toxic: np.ndarray, toxic_share: float
) -> ToxicityModel:
    """Fit a model to a sample of binary ``texts`` and labels. ``toxic_share`` is the corpus-wide toxic fraction."""
    if not toxic.any():
        return ToxicityModel(Crf.fit([]), np.array([-10.0, 0, 0, 0]))
    chunks = list(
        split_batches_by_size(
            [pa.record_batch({"text": texts, "toxic": toxic})], 1024**2
        )
    )
    batches = [
        (WordFeatures(chunk["text"]), chunk["toxic"].to_numpy(zero_copy_only=False))
        for chunk in chunks
    ]
    # Class weight for clean texts that restores the corpus class ratio, given a weight of 1 for toxic texts.
    clean_weight = (
        (1 - toxic_share) / toxic_share * toxic.sum() / max((~toxic).sum(), 1)
    )
    lexicon = _select_toxic_features(
        batches,
        1 / _estimate_near_duplicate_counts([chunk["text"] for chunk in chunks]),
        clean_weight,
    )
    tags = [
        np.isin(words.features, lexicon).any(axis=1)[words.kinds] & labels[words.owners]
        for words, labels in batches
    ]
    tagger = Crf.fit(
        [
            (words, word_tags)
            for (words, _), word_tags in zip(batches, tags, strict=True)
        ]
    )
    features = np.concatenate(
        [_calibration_features(words, tagger.marginals(words)) for words, _ in batches]
    )
    return ToxicityModel(
        tagger, _fit_calibration(features, toxic, np.where(toxic, 1, clean_weight))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Tag and score the full text of every row of ``docs`` (doc_id, text), without a shuffle.

    Returns one row per input row: ``doc_id``; ``score`` from 0 to 1; ``spans`` of (start, end, probability), the
    runs of words with a toxicity probability above 0.5, as half-open character offsets; and ``row``, the input row.

    Scores depend only on the text, so null or duplicate ids and other columns have no effect. A text that is null
    or has no words scores 0. A very long text is tagged in full by a single task. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.tagger), model.calibration)
    )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        tagger, calibration = broadcast_model.value
        chunks = split_batches_by_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                ToxicityModel(Crf(*tagger), calibration).judge(chunk["text"])
                for chunk in chunks
            ]
        )

    scored = standardize_documents(docs).select(
        "doc_id", predict(col("text").cast("binary")).alias("verdict"), "row"
    )
    return scored.select("doc_id", inline(array("verdict")), "row")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose :func:`score_toxicity` score is below ``threshold``."""
    return score_toxicity(docs, model).where(col("score") < threshold).select("row.*")


def _fit_batches(
    toxic_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        sample = pa.concat_batches(buffered).sort_by("variant")
        buffered.clear()
        tagger, calibration = fit_toxicity(
            sample["text"], sample["toxic"].to_numpy(zero_copy_only=False), toxic_share
        )
        serialized = tagger._replace(
            features=tagger.features.tobytes(), weights=tagger.weights.tobytes()
        )
        yield pa.RecordBatch.from_pylist(
            [serialized._asdict() | {"calibration": calibration.tobytes()}]
        )


def _estimate_near_duplicate_counts(chunks: Sequence[pa.Array]) -> np.ndarray:
    """Estimate each text's near-duplicate count (itself included) as the median size of its MinHash buckets."""
    signatures = pd.DataFrame(
        np.concatenate([ShingleBagBatch(texts, 5).signatures(9) for texts in chunks])
    )
    return (
        signatures.apply(lambda column: column.map(column.value_counts()))
        .median(axis=1)
        .to_numpy()
    )


def _select_toxic_features(
    batches: Sequence[tuple[WordFeatures, np.ndarray]],
    weights: np.ndarray,
    clean_weight: float,
) -> np.ndarray:
    """Select the words and stems that predict toxicity, used to derive word labels from document labels.

    Greedily picks the feature with the highest gain: the total ``weights`` of its toxic texts, minus a cost for the
    clean texts that contain it or that sampling may have missed. A text's weight decays each time a selected feature
    matches it, so words that merely co-occur with toxic ones soon have no positive gain.
    """
    toxic = np.concatenate([labels for _, labels in batches])
    batch_offsets = counts_to_offsets([len(labels) for _, labels in batches])
    costs = (_count_candidates_in_clean_texts(batches) + 1) * max(clean_weight, 1) - 0.5

    # One row per distinct (toxic text, word) pair that has a candidate feature, with the indices of its candidates.
    text_ids, candidate_ids = [], []
    for (words, labels), batch_offset in zip(batches, batch_offsets, strict=False):
        batch_text_ids, word_ids = _distinct_text_word_pairs(words, labels)
        word_candidates = costs.index.get_indexer(words.features.ravel()).reshape(
            words.features.shape
        )
        has_candidate = (word_candidates.max(axis=1, initial=-1) >= 0)[word_ids]
        text_ids.append(batch_text_ids[has_candidate] + batch_offset)
        candidate_ids.append(word_candidates[word_ids[has_candidate]])
    text_ids = np.concatenate(text_ids)
    candidate_ids = np.concatenate(candidate_ids)
    rows, columns = np.nonzero(candidate_ids >= 0)
    pairs, pair_ids = np.unique(
        candidate_ids[rows, columns] * len(toxic) + text_ids[rows], return_inverse=True
    )
    pair_candidates, pair_texts = np.divmod(pairs, len(toxic))

    weights = weights.copy()
    uncovered = np.ones(len(text_ids), bool)
    selected = []
    while uncovered.any():
        is_active = np.bincount(pair_ids, uncovered[rows], len(pairs)) > 0
        gains = (
            np.bincount(pair_candidates, weights[pair_texts] * is_active, len(costs))
            - costs.to_numpy()
        )
        best = gains.argmax()
        if gains[best] <= 0:
            break
        newly_covered = uncovered & (candidate_ids == best).any(axis=1)
        weights[text_ids[newly_covered]] *= _COVERED_TEXT_WEIGHT
        uncovered &= ~newly_covered
        selected.append(best)
    return costs.index.to_numpy()[selected]


def _count_candidates_in_clean_texts(
    batches: Sequence[tuple[WordFeatures, np.ndarray]],
) -> pd.Series:
    """Count the clean texts containing each feature that is significantly overrepresented in toxic texts.

    To correct for multiple comparisons, a feature's likelihood ratio must exceed the number of features that are
    at least as frequent.
    """
    n_clean = (
        pd.concat([_document_frequencies(words, ~labels) for words, labels in batches])
        .groupby(level=0)
        .sum()
    )
    n_toxic = (
        pd.concat([_document_frequencies(words, labels) for words, labels in batches])
        .groupby(level=0)
        .sum()
    )
    base_rate = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
    n_clean = n_clean.reindex(n_toxic.index, fill_value=0)
    n_total = n_toxic + n_clean
    log_likelihood_ratio = n_toxic * np.log(n_toxic / n_total / base_rate)
    log_likelihood_ratio += n_clean * np.log(
        n_clean.clip(1) / n_total / (1 - base_rate)
    )
    n_comparisons = n_total.rank(ascending=False, method="max")
    return n_clean[
        (n_toxic > n_total * base_rate) & (log_likelihood_ratio > np.log(n_comparisons))
    ]


def _distinct_text_word_pairs(
    words: WordFeatures, text_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word index) pairs of the texts selected by ``text_mask``, as two arrays."""
    pairs = pd.unique(
        (words.owners.astype(np.int64) << 32 | words.kinds)[text_mask[words.owners]]
    )
    return pairs >> 32, pairs & (2**32 - 1)


def _document_frequencies(words: WordFeatures, text_mask: np.ndarray) -> pd.Series:
    """Return each feature's document frequency among the texts selected by ``text_mask``."""
    text_ids, word_ids = _distinct_text_word_pairs(words, text_mask)
    codes, features = pd.factorize(words.features.ravel())
    pairs = pd.unique(
        (
            text_ids[:, None] << 32 | codes.reshape(words.features.shape)[word_ids]
        ).ravel()
    )
    counts = pd.Series(
        np.bincount(pairs & (2**32 - 1), minlength=len(features)), features
    )
    return counts[counts > 0]


def _calibration_features(words: WordFeatures, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, max marginal, log sum of squared marginals, and max times log length."""
    n_words = np.diff(words.offsets)
    max_marginal = np.zeros(len(n_words))
    np.maximum.at(max_marginal, words.owners, marginals)
    # Square the marginals so that many small values in a long clean text don't add up.
    sum_squares = np.bincount(words.owners, marginals**2, len(n_words))
    return np.column_stack(
        [
            np.ones(len(n_words)),
            max_marginal,
            np.log1p(sum_squares),
            max_marginal * np.log1p(n_words / 1000),
        ]
    )


def _fit_calibration(
    features: np.ndarray, toxic: np.ndarray, weights: np.ndarray, ridge: float = 0.05
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression using damped Newton steps."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(60):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (toxic - probs)) - ridge * coefficients
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(coefficients))
        coefficients += np.linalg.solve(hessian, gradient) / 2
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _extract_spans(words: WordFeatures, marginals: np.ndarray) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals > 0.5)
    runs = run_offsets(
        run_start_mask(toxic_indices - np.arange(len(toxic_indices)))
        | run_start_mask(words.owners[toxic_indices])
    )
    first_word = toxic_indices[runs[:-1]]
    last_word = toxic_indices[runs[1:] - 1]
    utf8_continuations = np.flatnonzero(
        np.frombuffer(words.texts.buffer, np.uint8) >> 6 == 2
    )
    text_start, start, end = [
        byte_offsets - np.searchsorted(utf8_continuations, byte_offsets)
        for byte_offsets in (
            words.texts.starts[words.owners[first_word]],
            words.starts[first_word],
            words.ends[last_word],
        )
    ]
    fields = [
        start - text_start,
        end - text_start,
        np.maximum.reduceat(marginals[toxic_indices], runs[:-1]),
    ]
    spans = pa.StructArray.from_arrays(
        [pa.array(field) for field in fields], ["start", "end", "probability"]
    )
    return lists(spans, np.searchsorted(first_word, words.offsets))
