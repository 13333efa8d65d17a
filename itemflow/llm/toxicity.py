"""Toxicity scoring with a k-nearest-neighbours classifier.

Texts are represented as TF-IDF vectors. The vocabulary is limited to words associated with the toxic
label: abuse is a small part of a text, so a full vocabulary would match examples by topic instead. Two
aggregate features, the vocabulary word count and the total word count, distinguish an isolated toxic
word from sustained abuse. A block-max index finds the exact nearest neighbours by cosine similarity.
Their distance-weighted vote is calibrated to a probability by Platt scaling, fitted on the training
examples' leave-one-out votes. The neighbours are returned as evidence.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import materialize, scratch_scope
from itemflow.llm.block_max import BlockMaxIndex, SparseVectors
from itemflow.llm.corpus import is_held_out, read_table, text_or_empty
from itemflow.llm.shingles import compute_minhashes, hash_shingles
from itemflow.llm.texts import (
    BATCH_BYTES,
    LETTER_OR_DIGIT,
    BroadcastModel,
    to_list_array,
    to_struct_array,
    split_by_weight,
    from_list_array,
    hash_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
    make_text_udf,
    to_utf8_buffers,
)
from itemflow.session import register_module_by_value

register_module_by_value(__name__)

TOXICITY_THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
NUM_NEIGHBOURS = 7
NUM_DEDUP_HASHES = 3

# Feature selection thresholds: the likelihood-ratio statistic (p about 0.0001) and the ratio of a word's
# rates in toxic and non-toxic examples. In a large sample, significance alone would admit common words.
MIN_ASSOCIATION = 15.0
MIN_RATE_RATIO = 5

# Added to each neighbour's distance so that an exact match does not dominate the vote.
DISTANCE_FLOOR = 0.25

_PREDICTION_SCHEMA = "score DOUBLE, evidence ARRAY<STRUCT<doc_id: BIGINT, cosine: DOUBLE, toxic: BOOLEAN>>"


def count_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each distinct lowercased word in each text."""
    words = split_words(pc.utf8_lower(texts), LETTER_OR_DIGIT)
    encoded = words.values.dictionary_encode()
    hashes = hash_strings(encoded.dictionary)
    pair_ids, counts = np.unique(
        offsets_to_segment_ids(words.offsets) * len(hashes)
        + encoded.indices.to_numpy(),
        return_counts=True,
    )
    text_ids, codes = np.divmod(pair_ids, max(len(hashes), 1))
    return text_ids, hashes[codes], counts


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the selected words, with IDF weights for those words and the two aggregate features."""

    hashes: pd.Index
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return L2-normalized TF-IDF vectors with sublinear TF; empty for texts with no vocabulary words."""
        text_ids, hashes, counts = count_words(texts)
        terms = self.hashes.get_indexer(hashes)
        in_vocab = terms >= 0
        matched_ids = np.unique(text_ids[in_vocab])
        entries = [(text_ids[in_vocab], terms[in_vocab], counts[in_vocab])]
        for term, word_counts in enumerate(
            (counts * in_vocab, counts), start=len(self.hashes)
        ):
            entries.append(
                (
                    matched_ids,
                    np.full(len(matched_ids), term),
                    np.bincount(text_ids, word_counts)[matched_ids],
                )
            )
        text_ids, terms, counts = map(np.concatenate, zip(*entries, strict=True))
        weights = (1 + np.log(counts)) * self.idf[terms]
        weights /= np.sqrt(np.bincount(text_ids, weights**2))[text_ids]
        order = np.argsort(text_ids, kind="stable")
        return SparseVectors(
            terms[order],
            weights[order],
            lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed training examples and the Platt scaling parameters that convert their vote to a score."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``score``, with its nearest neighbours as ``evidence``."""
        indices, cosines, offsets = self._search(texts)
        evidence = to_struct_array(
            doc_id=self.doc_ids[indices], cosine=cosines, toxic=self.toxic[indices]
        )
        scores = _sigmoid(
            self.slope * self._votes(indices, cosines, offsets) + self.intercept
        )
        return to_struct_array(score=scores, evidence=to_list_array(offsets, evidence))

    def votes_of_others(self, texts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
        """Return each text's leave-one-out vote, excluding the example with the same id."""
        return self._votes(*self._search(texts, doc_ids))

    def _search(
        self, texts: pa.Array, excluded_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        terms, weights, offsets = self.vocabulary.vectors(texts)
        indices = [np.empty(0, np.int64)]
        cosines = [np.empty(0)]
        counts = np.zeros(len(texts), np.int64)
        top_k = self.neighbours + (excluded_ids is not None)
        for text_id in np.flatnonzero(np.diff(offsets)):
            text_slice = slice(offsets[text_id], offsets[text_id + 1])
            matches, similarities = self.index.nearest(
                terms[text_slice], weights[text_slice], top_k
            )
            if excluded_ids is not None:
                included = np.flatnonzero(
                    self.doc_ids[matches] != excluded_ids[text_id]
                )[: self.neighbours]
                matches = matches[included]
                similarities = similarities[included]
            indices.append(matches)
            cosines.append(similarities)
            counts[text_id] = len(matches)
        return (
            np.concatenate(indices),
            np.concatenate(cosines),
            lengths_to_offsets(counts),
        )

    def _votes(
        self, indices: np.ndarray, cosines: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the weighted toxic vote fraction. A non-toxic prior of weight 1 dominates weak evidence."""
        text_ids = offsets_to_segment_ids(offsets)
        num_texts = len(offsets) - 1
        weights = cosines / (1 - cosines + DISTANCE_FLOOR)
        return np.bincount(text_ids, weights * self.toxic[indices], num_texts) / (
            np.bincount(text_ids, weights, num_texts) + 1
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_neighbours: int = NUM_NEIGHBOURS,
    min_association: float = MIN_ASSOCIATION,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` of the ``docs`` that have a ``toxic`` value in ``labels``.

    Examples are sampled by a hash of the id, then exact and near duplicates are removed. Null ids
    and labels are ignored, and conflicting labels resolve to toxic. With no training examples,
    every text scores 0.5.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        examples = _deduplicate_examples(_sample_examples(docs, labels, max_examples))
        vocabulary = _select_terms(examples, min_association)
        model = _index_examples(examples, vocabulary, num_neighbours)
        broadcast_model = BroadcastModel(spark, model)

        def compute_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, texts in _split_batches(batches):
                votes = broadcast_model.get().votes_of_others(
                    texts, batch["doc_id"].to_numpy()
                )
                yield pa.record_batch({"vote": votes, "toxic": batch["toxic"]})

        votes = examples.mapInArrow(
            compute_votes, "vote DOUBLE, toxic BOOLEAN"
        ).toArrow()
    votes = votes.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    slope, intercept = _fit_logistic(
        votes["vote"].to_numpy(), votes["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def assess(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Return a struct column of ``score`` (0 to 1) and ``evidence``, computed from the text alone."""
    broadcast_model = BroadcastModel(spark, model)
    return make_text_udf(
        lambda texts: broadcast_model.get().assess(texts), _PREDICTION_SCHEMA
    )(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``evidence`` for each row, in one scan without a shuffle.

    Texts with no vocabulary words, including null and empty texts, get no evidence and the score of
    a fully non-toxic vote. Long texts are not truncated, and neighbour ties are broken by lowest id.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns
    no rows.
    """
    prediction = assess(docs.sparkSession, model, F.col("text"))
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return docs.where(assess(docs.sparkSession, model, F.col("text")).score < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sampled_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sampled_docs = texts.join(F.broadcast(sampled_labels), "doc_id")
    return materialize(
        sampled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate same-label examples by MinHash, as duplicates would inflate their words' significance."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        minhashes = compute_minhashes(*hash_shingles(texts, 5), NUM_DEDUP_HASHES)
        return to_list_array(
            np.arange(len(texts) + 1) * NUM_DEDUP_HASHES,
            minhashes.ravel().astype(np.int64),
        )

    minhashes = make_text_udf(compute_signatures, "array<bigint>")(F.col("text"))
    signatures = examples.select("doc_id", "toxic", minhashes.alias("marks"))
    buckets = signatures.select(
        "*", F.posexplode("marks").alias("place", "mark")
    ).groupBy("toxic", "place", "mark")
    bucket_min_ids = buckets.agg(F.min("doc_id").alias("doc_id"))
    canonical_ids = (
        bucket_min_ids.groupBy("doc_id")
        .count()
        .where(F.col("count") == NUM_DEDUP_HASHES)
        .select("doc_id")
    )
    return examples.join(
        F.broadcast(examples.sparkSession.createDataFrame(canonical_ids.toArrow())),
        "doc_id",
    )


def _select_terms(examples: DataFrame, min_association: float) -> Vocabulary:
    """Select words overrepresented in toxic examples, using a G-test and a minimum rate ratio."""
    total, positives = examples.select(F.count("*"), F.count_if("toxic")).first()

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in _split_batches(batches):
            text_ids, hashes, _ = count_words(texts)
            codes, terms = pd.factorize(hashes)
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_ids]
            toxic_counts = np.bincount(codes[is_toxic], minlength=len(terms))
            yield pa.record_batch(
                {
                    "term": terms.view(np.int64),
                    "docs": np.bincount(codes),
                    "toxic": toxic_counts,
                }
            )

    def deviance(successes: Column, trials: Column) -> Column:
        log_likelihoods = (
            F.when(n > 0, n * F.ln(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )
        return -2 * sum(log_likelihoods)

    doc_freq = F.col("docs")
    toxic_freq = F.col("toxic")
    null_deviance = deviance(F.lit(positives), F.lit(total))
    g_statistic = (
        null_deviance
        - deviance(toxic_freq, doc_freq)
        - deviance(positives - toxic_freq, total - doc_freq)
    )
    selected = (
        examples.mapInArrow(
            count_doc_frequencies, "term BIGINT, docs BIGINT, toxic BIGINT"
        )
        .groupBy("term")
        .agg(F.sum(doc_freq).alias("docs"), F.sum(toxic_freq).alias("toxic"))
        .where(
            toxic_freq * (total - positives)
            > MIN_RATE_RATIO * (doc_freq - toxic_freq) * positives
        )
        .where(g_statistic >= min_association)
        .toArrow()
        .sort_by("term")
    )
    # The vocabulary word count gets the IDF of a word seen in one example, and the total word count
    # gets the IDF of a word seen in every toxic example.
    idf = np.log(
        (1 + total) / np.append(selected["docs"].to_numpy(), [1, max(positives, 1)])
    )
    return Vocabulary(pd.Index(selected["term"].to_numpy().view(np.uint64)), idf)


def _index_examples(
    examples: DataFrame, vocabulary: Vocabulary, num_neighbours: int
) -> ToxicityModel:
    broadcast_vocabulary = BroadcastModel(examples.sparkSession, vocabulary)

    def vectorize(texts: pa.Array) -> pa.Array:
        terms, weights, offsets = broadcast_vocabulary.get().vectors(texts)
        return to_struct_array(
            terms=to_list_array(offsets, terms), weights=to_list_array(offsets, weights)
        )

    vector = make_text_udf(vectorize, "terms ARRAY<BIGINT>, weights ARRAY<DOUBLE>")(
        F.col("text")
    )
    vectorized = examples.select("doc_id", "toxic", vector.alias("vector")).select(
        "doc_id", "toxic", "vector.*"
    )
    table = vectorized.toArrow().sort_by("doc_id")
    terms, offsets = from_list_array(table["terms"].combine_chunks())
    weights, _ = from_list_array(table["weights"].combine_chunks())
    index = BlockMaxIndex(SparseVectors(terms, weights, offsets), len(vocabulary.idf))
    return ToxicityModel(
        vocabulary,
        index,
        table["doc_id"].to_numpy(),
        table["toxic"].to_numpy(),
        num_neighbours,
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    for batch in batches:
        texts = batch["text"].cast(pa.large_string())
        for start, end in split_by_weight(
            np.diff(to_utf8_buffers(texts)[1]), 4 * BATCH_BYTES
        ):
            yield batch[start:end], texts[start:end]


def _fit_logistic(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep them finite on separable data."""
    positives = is_toxic.sum()
    targets = np.where(
        is_toxic, (positives + 1) / (positives + 2), 1 / (len(is_toxic) - positives + 2)
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        scores = _sigmoid(features @ coefficients)
        hessian = (features.T * (scores * (1 - scores))) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - scores))
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_on_training_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a model on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label at threshold 0.7, and nearest neighbours."""
    docs = read_table(spark, data_dir)
    scored = score_toxicity(docs, fit_on_training_labels(spark, docs, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )
