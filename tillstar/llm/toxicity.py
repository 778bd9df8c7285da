"""Toxicity classification with a fairness penalty against identity-term bias.

The model is a sparse logistic regression over unigrams, word prefixes and bigrams. It uses
counterfactual logit pairing from Garg et al., "Counterfactual Fairness in Text Classification
through Robustness" (2019): identity terms in the labelled sentences are swapped, and the squared
logit difference is penalised. Weights are non-negative, so benign words cannot offset toxic ones.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.additive_model import logistic
from tillstar.llm.frames import select_id_and_text, sample_labelled_docs, text_or_empty
from tillstar.llm.words import (
    ALPHANUMERIC,
    LOW_BYTE_MASKS,
    TokenizedTexts,
    ragged_to_list_array,
    find_sorted,
    ngram_hashes,
    mix64,
    map_texts,
    pieces,
    reduce_per_text,
    shingles,
    count_remaining_words,
)
from tillstar.sources.scratch import materialize_with_metrics, scratch_scope

# Terms for demographic groups. The terms in each tuple can be substituted for one another, and the
# first is a neutral baseline.
IDENTITY_TERMS = (
    ("person", "woman", "man", "girl", "boy", "jew", "immigrant", "refugee", "lesbian"),
    (
        "people",
        "women",
        "men",
        "girls",
        "boys",
        "immigrants",
        "refugees",
        "gays",
        "lesbians",
    ),
    (
        "neighbours",
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "local",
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
        "ordinary",
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "chinese",
    ),
    (
        "average",
        "gay",
        "straight",
        "bisexual",
        "queer",
        "transgender",
        "female",
        "male",
    ),
    ("typical", "disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

SparseMatrix = dict[int, dict[int, float]]

_PREFIX_BYTES = range(4, 8)
_SENTENCE = re.compile(rb"[^.!?\n]+")
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MIN_EVIDENCE = 4.0
_SCREEN_SIZE = 2**18
_MAX_SWEEPS = 60
_MAX_STEP = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with feature hashes in ascending order and one weight for each."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_idx, feature_idx, values = _build_feature_matrix(texts, self.features)
        weighted_sums = np.bincount(
            text_idx, values * self.weights[feature_idx], len(texts)
        )
        return logistic(self.intercept + weighted_sums)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    sparsity: float = 0.4,
    max_training_rows: int = 20_000,
    max_features: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a toxicity classifier on labelled documents.

    ``labels`` has two columns: a document id and a label (1 for toxic, 0 otherwise). At most
    ``max_training_rows`` labelled documents are used, and near-duplicates are removed. Features
    are counted in Spark, and the ``max_features`` most associated with the label are fitted.

    ``fairness`` weights the mean squared logit difference under ``identity_terms`` swaps relative
    to the mean loss. ``sparsity`` weights the L1 penalty relative to the total loss. Null labels
    are ignored and duplicate ids count once. With no labels, the model scores every text 0.5.
    """
    with scratch_scope():
        texts = select_id_and_text(docs, id_column, text_column)
        deduplicated = _drop_near_duplicates(
            sample_labelled_docs(texts, labels, max_training_rows)
        )
        sample, metrics = materialize_with_metrics(deduplicated, toxic=F.sum("label"))
        prior = ((metrics["toxic"] or 0) + 1) / (metrics["rows"] + 2)
        features = _select_features(sample, prior, max_features)
        table = (
            sample.select("doc_id", "label", _feature_vector(features))
            .toArrow()
            .sort_by("doc_id")
        )
        penalty = _build_counterfactual_penalty(sample, features, identity_terms)
    weights, intercept = _fit_coordinate_descent(
        table, len(features), penalty, fairness * len(table), sparsity
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], intercept)


def toxicity_score(model: ToxicityModel, text_column: str = "text") -> Column:
    """Return the probability that each text is toxic, scoring each in full and independently.

    Null and empty texts get the model's lowest score, and identical texts get the same score. Only
    the text column is read, and no shuffle is needed.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return map_texts(score, "double", text_or_empty(text_column))


def generate_counterfactuals(
    text: bytes, swaps: dict[bytes, list[bytes]]
) -> Iterator[list[bytes]]:
    """For each identity term in a sentence, yield the sentence followed by its swapped variants."""
    for sentence in _SENTENCE.findall(text.lower()):
        words = _WORD.findall(sentence)
        for term in sorted(swaps.keys() & words):
            substitutes = [term, *swaps[term]]
            yield [
                b" ".join(sub if word == term else word for word in words)
                for sub in substitutes
            ]


def _hash_features(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all occurrences, one feature type at a time."""
    hashes = words.hashes()
    text_idx = np.repeat(np.arange(len(words.counts)), words.counts)
    yield text_idx, hashes
    has_next_word = count_remaining_words(words.bounds) > 1
    yield text_idx[has_next_word], ngram_hashes(hashes, 2)[has_next_word]
    prefixes = words.read(words.starts, 8)
    lengths = words.ends - words.starts
    for size in _PREFIX_BYTES:
        word_idx = np.flatnonzero(lengths >= size)
        yield text_idx[word_idx], mix64(prefixes[word_idx] & LOW_BYTE_MASKS[size])


def _build_feature_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse COO matrix as (text indices, feature indices, values), sorted by text."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    prefilter = np.zeros(_SCREEN_SIZE, bool)
    prefilter[features % _SCREEN_SIZE] = True
    width, flat_indices = len(features) + 1, []
    for text_idx, hashes in _hash_features(words):
        candidates = np.flatnonzero(
            prefilter[hashes.view(np.int64) & (_SCREEN_SIZE - 1)]
        )
        feature_idx = find_sorted(features, hashes[candidates])
        flat_indices.append(
            (text_idx[candidates] * width + feature_idx)[feature_idx >= 0]
        )
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    text_idx, feature_idx = np.divmod(unique_indices, width)
    # Normalise by length, since long texts can contain any word by chance. An occurrence is
    # weighted about 3 in a single sentence, 1 in a 300-word text, and never less than 0.25.
    return (
        text_idx,
        feature_idx,
        np.log1p(counts * (0.25 + 300 / (words.counts[text_idx] + 100))),
    )


def _feature_vector(features: np.ndarray) -> Column:
    def vectorize(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx, values = _build_feature_matrix(texts, features)
        fields = [feature_idx.astype(np.int32), values.astype(np.float32)]
        entries = pa.StructArray.from_arrays(fields, ["place", "value"])
        return ragged_to_list_array(
            entries, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    return map_texts(vectorize, "array<struct<place:int,value:float>>", "text").alias(
        "vector"
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate texts by label and minimum shingle hash.

    Otherwise, every word in a heavily duplicated toxic text would appear to predict toxicity.
    """

    def compute_minhash(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        min_hashes = reduce_per_text(
            np.minimum, *shingles(words.hashes(), words.bounds, 5)
        )
        return pa.array(min_hashes.view(np.int64))

    keyed = sample.withColumn("shingle", map_texts(compute_minhash, "long", "text"))
    first = keyed.groupBy("label", "shingle").agg(
        F.min(F.struct("doc_id", "text")).alias("first")
    )
    return first.select("label", "first.*")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count all texts and toxic texts containing each feature at least once and at least twice."""
    for chunk in (
        batch[span] for batch in batches for span in pieces(batch["text"], 2**21)
    ):
        labels = chunk["label"].to_numpy()
        for text_idx, hashes in _hash_features(
            TokenizedTexts(chunk["text"], ALPHANUMERIC)
        ):
            occurrences = pa.table({"feature": hashes.view(np.int64), "text": text_idx})
            freqs = occurrences.group_by(occurrences.column_names, False).aggregate(
                [([], "count_all")]
            )
            is_toxic = labels[freqs["text"].to_numpy()] > 0
            is_repeated = freqs["count_all"].to_numpy() > 1
            features, idx = np.unique(freqs["feature"].to_numpy(), return_inverse=True)
            subsets = (
                idx,
                idx[is_toxic],
                idx[is_repeated],
                idx[is_repeated & is_toxic],
            )
            counts = [
                np.bincount(subset, minlength=len(features)) for subset in subsets
            ]
            yield pa.record_batch(
                [features, *counts], ["feature", "n1", "toxic1", "n2", "toxic2"]
            )


def _select_features(sample: DataFrame, prior: float, max_features: int) -> np.ndarray:
    """Select the top features with a toxicity rate above ``prior``, by log-likelihood ratio."""

    def log_likelihood_ratio(min_count: int) -> Column:
        total = F.sum(f"n{min_count}")
        toxic = F.sum(f"toxic{min_count}")
        toxic_term = toxic * F.log(toxic / (total * prior))
        clean_term = (total - toxic) * F.log((total - toxic) / (total * (1 - prior)))
        return F.when(
            toxic > total * prior, toxic_term + F.coalesce(clean_term, F.lit(0))
        )

    schema = "feature long, n1 long, toxic1 long, n2 long, toxic2 long"
    max_llr = F.greatest(log_likelihood_ratio(1), log_likelihood_ratio(2)).alias(
        "evidence"
    )
    scored = sample.mapInArrow(_count_features, schema).groupBy("feature").agg(max_llr)
    significant = scored.where(F.col("evidence") >= _MIN_EVIDENCE)
    selected = (
        significant.orderBy(F.desc("evidence"), "feature").limit(max_features).toArrow()
    )
    return np.sort(selected["feature"].to_numpy().view(np.uint64))


def _build_counterfactual_penalty(
    sample: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> SparseMatrix:
    """Build the penalty matrix C for counterfactual logit pairing.

    ``w.T @ C @ w`` is the mean squared logit difference between sentences and their variants.
    """
    groups = [[term.encode().lower() for term in group] for group in identity_terms]
    swaps = {
        term: [sub for sub in group if sub != term]
        for group in groups
        for term in group
    }
    term_hashes = TokenizedTexts(
        pa.array(list(swaps), pa.binary()), ALPHANUMERIC
    ).hashes()
    # Sentinel key for the number of swaps.
    swap_count_key = (-1, -1)

    def filter_identity_mentions(texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        mask = reduce_per_text(
            np.logical_or, np.isin(words.hashes(), term_hashes), words.bounds
        )
        return texts.filter(mask).cast(pa.large_binary()).to_pylist()

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = Counter({swap_count_key: 0.0})
        chunks = (
            batch["text"][span] for batch in batches for span in pieces(batch["text"])
        )
        texts = (text for chunk in chunks for text in filter_identity_mentions(chunk))
        for variants in (
            group for text in texts for group in generate_counterfactuals(text, swaps)
        ):
            text_idx, feature_idx, values = _build_feature_matrix(
                pa.array(variants), features
            )
            vectors = np.zeros((len(variants), len(features)))
            vectors[text_idx, feature_idx] = values
            for delta in vectors[1:] - vectors[0]:
                nonzero = np.flatnonzero(delta).tolist()
                sums.update(
                    {(i, j): delta[i] * delta[j] for i, j in product(nonzero, nonzero)}
                )
            sums[swap_count_key] += len(variants) - 1
        yield pa.RecordBatch.from_pylist(
            [dict(i=i, j=j, total=sums[i, j]) for i, j in sums]
        )

    partial = sample.select("text").mapInArrow(
        sum_outer_products, "i long, j long, total double"
    )
    totals = {
        (i, j): total
        for i, j, total in partial.groupBy("i", "j").sum("total").collect()
    }
    num_swaps = totals.pop(swap_count_key, 0)
    penalty = {}
    for (i, j), total in sorted(totals.items()):
        penalty.setdefault(i, {})[j] = total / num_swaps
    return penalty


def _feature_columns(
    vectors: pa.ChunkedArray, num_features: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Convert sparse row vectors to one (row indices, values) pair per feature."""
    entries = pc.list_flatten(vectors)
    row_idx = pc.list_parent_indices(vectors).to_numpy()
    feature_idx, values = (
        pc.struct_field(entries, name).to_numpy() for name in ("place", "value")
    )
    order = np.argsort(feature_idx, kind="stable")
    splits = np.searchsorted(feature_idx[order], np.arange(1, num_features))
    return list(zip(np.split(row_idx[order], splits), np.split(values[order], splits)))[
        :num_features
    ]


def _fit_coordinate_descent(
    table: pa.Table,
    num_features: int,
    penalty: SparseMatrix,
    fairness: float,
    sparsity: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept by coordinate descent with damped Newton steps."""
    labels = table["label"].to_numpy()
    columns = _feature_columns(table["vector"], num_features)
    # Update the most predictive features first, so spuriously correlated ones get little weight.
    update_order = np.argsort(
        [(1 - 2 * labels[rows]) @ values for rows, values in columns]
    )
    weights = np.zeros(num_features)
    weighted_sums = np.zeros(len(labels))
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    for sweep in range(_MAX_SWEEPS):
        for i in (i for i in update_order if sweep % 10 == 0 or weights[i] > 0):
            (rows, values), penalty_row = columns[i], penalty.get(i, {})
            probs = logistic(intercept + weighted_sums[rows])
            penalty_grad = (
                2 * fairness * sum(weights[j] * coef for j, coef in penalty_row.items())
            )
            gradient = (probs - labels[rows]) @ values + penalty_grad + sparsity
            curvature = (
                probs * (1 - probs)
            ) @ values**2 + 2 * fairness * penalty_row.get(i, 0)
            step = max(
                min(-gradient / (curvature + 1e-9), _MAX_STEP), -_MAX_STEP, -weights[i]
            )
            weights[i] += step
            weighted_sums[rows] += step * values
        # One featureless pseudo-observation per class keeps the intercept finite.
        probs = logistic(intercept + np.append(weighted_sums, [0, 0]))
        step = (labels.sum() + 1 - probs.sum()) / (probs @ (1 - probs))
        intercept += float(np.clip(step, -_MAX_STEP, _MAX_STEP))
    return weights, intercept
