"""A toxicity classifier with a fairness penalty on its sensitivity to identity terms.

Toxic text often mentions an identity group, so a naive classifier learns to flag the term itself.
Each labelled sentence with an identity term is paired with counterfactuals naming other groups, and
training penalises differences in their logits (counterfactual logit pairing; Garg et al., 2019).

The model is a sparse logistic regression on words and word prefixes. Its weights are
non-negative, so padding toxic text with benign text does not lower the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    split_words,
    count_values,
    iter_text_chunks,
)
from tillhouse.llm.storage import checkpoint_with_metrics

# Identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "arab", "latino", "indigenous"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)

# Word prefixes are also features, so unseen inflections of a known stem still match.
_STEM_LENGTHS = (3, 4, 5, 6)
_SENTENCE = re.compile(r"[^.!?\n]+")
_SENTENCE_BATCH_SIZE = 256
_MAX_SWEEPS, _CONVERGED = 100, 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` and ``max_features`` bound the design matrix.

    If there are more than ``max_examples`` labelled documents, those with the smallest id hashes
    are used. ``fairness`` weights the squared logit difference between a sentence and its
    counterfactuals, relative to the loss of one example. ``sparsity`` and ``shrinkage`` are the L1
    and L2 regularisation strengths.
    """

    max_examples: int = 50_000
    max_features: int = 1024
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    fairness: float = 5.0
    sparsity: float = 0.25
    shrinkage: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Features ending in a space are whole words; the rest are prefixes."""

    features: list[str]
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        rows, columns, values = _featurize(texts, self.features)
        logits = self.bias + np.bincount(
            rows, values * self.weights[columns], len(texts)
        )
        return _sigmoid(logits)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the ``docs`` that ``labels`` marks as ``toxic`` (1) or not (0).

    Null labels and ids are ignored. A document with multiple labels is toxic if any is positive,
    and duplicate rows count as one example. Unless both classes are present, the model returns a
    constant score, which is 1/3 if there are no examples.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples, class_counts = checkpoint_with_metrics(
        labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")),
        toxic=F.count_if("toxic"),
        harmless=F.count_if(~F.col("toxic")),
    )
    features = _select_features(
        examples, class_counts["toxic"], class_counts["harmless"], config.max_features
    )
    prior_logit = float(
        np.log((class_counts["toxic"] + 1) / (class_counts["harmless"] + 2))
    )
    if not features:
        return ToxicityModel([], np.zeros(0), prior_logit)
    gap_matrix = _counterfactual_gap_matrix(examples, features, config.identity_terms)
    return ToxicityModel(
        features,
        *_fit(
            _build_design_matrix(examples, features), gap_matrix, prior_logit, config
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] for the full ``text``, and ``predicted`` (1 if score >= 0.5).

    The score depends only on the text, with null treated as empty. All rows and other columns are
    preserved; existing ``score`` and ``predicted`` columns are overwritten.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(model.scores(chunk) for _, chunk in chunks)])
        )

    scored_docs = docs.withColumn("score", score("text"))
    return scored_docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, list[str]]]:
    """Yield each sentence containing an identity term, with variants that each swap one term."""
    substitutes = {term.lower(): group for group in identity_terms for term in group}
    for sentence in _SENTENCE.findall(text.lower()):
        words = re.findall(r"\w+", sentence)
        counterfactuals = [
            " ".join(substitute if word == term else word for word in words)
            for term in sorted(substitutes.keys() & words)
            for substitute in substitutes[term]
            if substitute.lower() != term
        ]
        if counterfactuals:
            yield " ".join(words), counterfactuals


def _word_features(texts: list[bytes]) -> tuple[TokenizedTexts, list[pa.Array]]:
    """Return the tokenized texts and one array per feature type, aligned with the vocabulary."""
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    words = split_words(lowercased, ASCII_NON_ALPHANUMERIC)
    vocabulary = words.vocabulary.cast(pa.string())
    lengths = pc.utf8_length(vocabulary)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, n),
            pc.utf8_slice_codeunits(vocabulary, 0, n),
            None,
        )
        for n in _STEM_LENGTHS
    ]
    return words, [pc.binary_join_element_wise(vocabulary, "", " "), *stems]


def _featurize(texts: list[bytes], features: list[str]) -> tuple[np.ndarray, ...]:
    """Return the sparse text-by-feature matrix in COO format: rows, columns and values."""
    words, feature_arrays = _word_features(texts)
    feature_names = pa.array(features, pa.string())
    text_ids = words.owners
    cell_keys = []
    for feature_array in feature_arrays:
        columns = (
            pc.index_in(feature_array, feature_names)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        matched = np.flatnonzero(columns >= 0)
        cell_keys.append(text_ids[matched] << 32 | columns[matched])
    unique_keys, counts = count_values(np.concatenate(cell_keys))
    return unique_keys >> 32, unique_keys & 0xFFFFFFFF, np.log2(1 + counts)


def _select_features(
    examples: DataFrame, n_toxic: int, n_non_toxic: int, max_features: int
) -> list[str]:
    """Select the top features overrepresented in toxic documents, by likelihood-ratio test."""
    if not n_toxic or not n_non_toxic:
        return []

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            words, feature_arrays = _word_features(texts)
            is_toxic = np.asarray(chunk["toxic"])
            text_ids = words.owners
            for feature_array in feature_arrays:
                encoded = feature_array.dictionary_encode(null_encoding="encode")
                pairs, _ = count_values(
                    text_ids << 32 | encoded.indices.to_numpy()[words.codes]
                )
                codes = pairs & 0xFFFFFFFF
                n_features = len(encoded.dictionary)
                toxic_counts = np.bincount(
                    codes[is_toxic[pairs >> 32]], minlength=n_features
                )
                yield pa.record_batch(
                    {
                        "feature": encoded.dictionary,
                        "hits": toxic_counts,
                        "seen": np.bincount(codes),
                    }
                )

    def log_likelihood(positives: Column, total: Column) -> Column:
        """Return the log-likelihood of ``positives`` out of ``total`` at the observed rate."""
        return sum(
            F.zeroifnull(n * F.log(F.try_divide(n, total)))
            for n in (positives, total - positives)
        )

    toxic_freq = F.col("hits")
    doc_freq = F.col("seen")
    n_docs = n_toxic + n_non_toxic
    likelihood_score = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_docs - doc_freq
    )
    ranked_features = (
        examples.mapInArrow(count_documents, "feature string, hits bigint, seen bigint")
        .dropna()
        .groupBy("feature")
        .agg(F.sum(toxic_freq).alias("hits"), F.sum(doc_freq).alias("seen"))
        .filter(toxic_freq * n_docs > doc_freq * n_toxic)
        .orderBy(likelihood_score.desc(), "feature")
    )
    return [row.feature for row in ranked_features.take(max_features)]


def _counterfactual_gap_matrix(
    examples: DataFrame, features: list[str], identity_terms: Sequence[Sequence[str]]
) -> np.ndarray:
    """Compute G such that w^T G w is the sum of each sentence's mean squared logit gap."""
    n_features = len(features)

    def featurize_dense(sentences: list[str]) -> np.ndarray:
        rows, columns, values = _featurize(
            [sentence.encode() for sentence in sentences], features
        )
        matrix = np.zeros((len(sentences), n_features))
        matrix[rows, columns] = values
        return matrix

    def sum_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features))
        for _, texts in iter_text_chunks(batches):
            decoded = (text.decode(errors="replace") for text in texts)
            pairs = [
                pair
                for text in decoded
                for pair in generate_counterfactuals(text, identity_terms)
            ]
            for start in range(0, len(pairs), _SENTENCE_BATCH_SIZE):
                sentences, counterfactuals = zip(
                    *pairs[start : start + _SENTENCE_BATCH_SIZE]
                )
                counts = np.array([len(variants) for variants in counterfactuals])
                deltas = featurize_dense(
                    [variant for variants in counterfactuals for variant in variants]
                )
                deltas -= np.repeat(featurize_dense(list(sentences)), counts, axis=0)
                changed_cols = np.flatnonzero(deltas.any(axis=0))
                deltas = (
                    deltas[:, changed_cols]
                    / np.sqrt(np.repeat(counts, counts))[:, None]
                )
                total[np.ix_(changed_cols, changed_cols)] += deltas.T @ deltas
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "gap": total.flat[cells]})

    partial_sums = examples.select("text").mapInArrow(
        sum_gaps, "cell bigint, gap double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("gap").alias("gap")).toArrow()
    gap_matrix = np.zeros((n_features, n_features))
    gap_matrix.flat[sums["cell"].to_numpy()] = sums["gap"].to_numpy()
    return gap_matrix


def _build_design_matrix(examples: DataFrame, features: list[str]) -> pa.Table:
    """Collect each example's label and sparse feature vector (``columns`` and ``values``)."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            rows, columns, values = _featurize(texts, features)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].cast(pa.int64()),
                    "toxic": chunk["toxic"],
                    "columns": pa.ListArray.from_arrays(
                        offsets, columns.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(
                        offsets, values.astype(np.float32)
                    ),
                }
            )

    schema = "doc_id bigint, toxic boolean, columns array<int>, values array<float>"
    return examples.mapInArrow(featurize, schema).toArrow().sort_by("doc_id")


def _fit(
    design_matrix: pa.Table, gap_matrix: np.ndarray, bias: float, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise the penalised logistic loss by coordinate descent with clipped Newton steps."""
    labels = design_matrix["toxic"].to_numpy().astype(float)
    columns = pc.list_flatten(design_matrix["columns"]).to_numpy()
    order = np.argsort(columns, kind="stable")
    splits = np.searchsorted(columns[order], np.arange(1, len(gap_matrix)))
    rows_by_column = np.split(
        pc.list_parent_indices(design_matrix["columns"]).to_numpy()[order], splits
    )
    values_by_column = np.split(
        pc.list_flatten(design_matrix["values"]).to_numpy()[order], splits
    )
    penalty = 2 * (
        config.fairness * gap_matrix + config.shrinkage * np.eye(len(gap_matrix))
    )

    weights = np.zeros(len(gap_matrix))
    logits = np.full(len(labels), bias)
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for column, (rows, values) in enumerate(zip(rows_by_column, values_by_column)):
            scores = _sigmoid(logits[rows])
            gradient = (
                (scores - labels[rows]) @ values
                + penalty[column] @ weights
                + config.sparsity
            )
            hessian = (scores * (1 - scores)) @ values**2 + penalty[column, column]
            step = max(np.clip(-gradient / hessian, -0.5, 0.5), -weights[column])
            weights[column] += step
            logits[rows] += step * values
        scores = _sigmoid(logits)
        step = np.clip(
            (labels - scores).sum() / ((scores * (1 - scores)).sum() + 1), -1, 1
        )
        bias, logits = bias + step, logits + step
        if max(abs(step), np.abs(weights - prev_weights).max()) < _CONVERGED:
            break
    return weights, float(bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
