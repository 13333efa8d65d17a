"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
interleaved, with one bit per language in every slot, so a single probe returns a bitmask of all
languages that contain an n-gram. A text's hits are counted per language, and each count is
corrected for the known false positive rate of that language's filter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow.frames import collect_small, create_local_df, materialize
from itemflow.llm.corpus import is_held_out, read_table, text_or_empty
from itemflow.llm.texts import (
    BATCH_BYTES,
    LETTER,
    BroadcastModel,
    to_struct_array,
    split_by_weight,
    mix64,
    make_text_udf,
    to_utf8_buffers,
)
from itemflow.schemas import INT, LONG, STRING, record
from itemflow.session import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
NGRAM_BYTES = 4
NUM_HASHES = 3
SLOT_BITS = 21
MAX_LANGUAGES = 1000
MAX_BUFFERED_COUNTS = 2**21

# Minimum frequency for an n-gram to enter a language's filter, relative to its highest frequency in any
# language. Without this, quotations and mislabelled rows would put every n-gram into every filter.
MIN_RELATIVE_FREQUENCY = 0.25

# The n-gram must also make up at least this fraction of the language's n-grams. This caps each filter at
# 250,000 entries and keeps its false positive rate under 3 percent, regardless of corpus size.
MIN_FREQUENCY = 4e-6

_SPACE_BYTE = ord(" ")
_NORMALIZATION_TABLE = np.where(
    LETTER, np.frombuffer(bytes(range(256)).lower(), np.uint8), _SPACE_BYTE
).astype(np.uint8)


def extract_byte_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' 4-byte n-grams as an integer array, and each text's offset into that array.

    ASCII letters are lowercased, other ASCII characters become spaces, and each text is padded with spaces.
    """
    data, byte_offsets = to_utf8_buffers(texts)
    padded = np.insert(
        _NORMALIZATION_TABLE[data],
        np.repeat(byte_offsets, NGRAM_BYTES - 1),
        _SPACE_BYTE,
    )
    ngrams = np.ndarray(len(padded) - NGRAM_BYTES + 1, "<u4", padded, strides=(1,))
    return ngrams.copy(), byte_offsets + (NGRAM_BYTES - 1) * np.arange(
        len(byte_offsets)
    )


def hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    """Yield the slot indices of the n-grams for each hash function."""
    hashes = ngrams.astype(np.uint64)
    for _ in range(NUM_HASHES):
        hashes = mix64(hashes)
        yield (hashes >> np.uint64(64 - slot_bits)).view(np.int64)


class LanguageFilters:
    """Bit-sliced Bloom filters, where bit ``n % 8`` of ``masks[n // 8]`` holds the filter for ``languages[n]``."""

    def __init__(self, languages: list[str], masks: np.ndarray):
        self.languages = languages
        self._masks = masks
        fill_ratios = [
            np.mean(masks[n // 8] >> n % 8 & 1) for n in range(len(languages))
        ]
        self.false_positive_rates = np.array(fill_ratios) ** NUM_HASHES

    def corrected_hits(self, texts: pa.Array) -> np.ndarray:
        """Estimate the number of matching n-grams per text and language, corrected for false positives."""
        ngrams, offsets = extract_byte_ngrams(texts)
        slots = list(hash_to_slots(ngrams, self._masks.shape[1].bit_length() - 1))
        hits = np.zeros((len(texts), len(self.languages)))
        for plane, masks in enumerate(self._masks):
            hit_masks = np.bitwise_and.reduce([masks[slot] for slot in slots])
            for lang_index in range(8 * plane, min(8 * plane + 8, len(self.languages))):
                hits[:, lang_index] = np.add.reduceat(
                    hit_masks >> lang_index % 8 & 1, offsets[:-1], dtype=np.int32
                )
        fp_rates = self.false_positive_rates
        return np.maximum(hits - np.outer(np.diff(offsets), fp_rates), 0) / np.maximum(
            1 - fp_rates, 1e-9
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        """Predict the language with the most corrected hits for each text, scored by its fraction of all hits."""
        hits = np.column_stack([self.corrected_hits(texts), np.zeros(len(texts))])
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        best_index = np.where(has_letter, hits.argmax(axis=1), len(self.languages))
        score = hits[np.arange(len(texts)), best_index] / np.maximum(
            hits.sum(axis=1), 1e-9
        )
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_index),
            score=score,
        )


def fit_language_filters(
    docs: DataFrame, slot_bits: int = SLOT_BITS
) -> LanguageFilters:
    """Build filters of ``2 ** slot_bits`` slots from the ``text`` of all rows that have a ``lang``.

    Only the finished filters are collected to the driver, regardless of corpus size.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang STRING, gram BIGINT, uses BIGINT"
    )
    counts = materialize(
        partial_counts.groupBy("gram", "lang").agg(F.sum("uses").alias("uses"))
    )
    totals = sorted(
        collect_small(counts.groupBy("lang").sum("uses"), MAX_LANGUAGES, "languages")
    )
    indexed_totals = [
        (lang, lang_index, total) for lang_index, (lang, total) in enumerate(totals)
    ]
    languages = create_local_df(
        docs.sparkSession, indexed_totals, record(lang=STRING, number=INT, total=LONG)
    )

    frequency = F.col("uses") / F.col("total")
    frequent_ngrams = (
        counts.join(F.broadcast(languages), "lang")
        .filter(frequency >= MIN_FREQUENCY)
        .withColumn(
            "relative_use",
            frequency / F.max(frequency).over(Window.partitionBy("gram")),
        )
        .filter(F.col("relative_use") >= MIN_RELATIVE_FREQUENCY)
    )

    def compute_filter_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_indices = batch["number"].to_numpy().astype(np.int64)
            for slots in hash_to_slots(batch["gram"].to_numpy(), slot_bits):
                bit_indices = (
                    8 * ((lang_indices // 8 << slot_bits) + slots) + lang_indices % 8
                )
                yield pa.record_batch(
                    {"word": bit_indices // 64, "bits": np.int64(1) << bit_indices % 64}
                )

    bits = frequent_ngrams.select("gram", "number").mapInArrow(
        compute_filter_bits, "word BIGINT, bits BIGINT"
    )
    bitset_words = bits.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    masks = np.zeros((-(-len(totals) // 8), 2**slot_bits), np.uint8)
    masks.reshape(-1).view("<i8")[bitset_words["word"].to_numpy()] = bitset_words[
        "bits"
    ].to_numpy()
    return LanguageFilters([lang for lang, _ in totals], masks)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row, predicted from its text alone.

    A text that is null or has no letters is ``und`` with score 0, as is every text if the filters have
    no languages. Long texts are not truncated, and ties go to the first language by name. Duplicate rows
    and rows with null ids are preserved, other columns are ignored, and an empty input produces no rows.
    No shuffle is required.
    """
    broadcast_filters = BroadcastModel(docs.sparkSession, filters)
    identify = make_text_udf(
        lambda texts: broadcast_filters.get().identify(texts),
        "lang_pred STRING, score DOUBLE",
    )
    return docs.select("doc_id", identify(F.col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, pre-aggregating within the task before the shuffle."""
    buffer: list[pa.Table] = []
    for counts in _count_ngrams_by_slice(batches):
        buffer.append(counts)
        if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
            yield from _sum_counts(buffer)
            buffer = []
    if buffer:
        yield from _sum_counts(buffer)


def _count_ngrams_by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = (
                batch["text"]
                .filter(pc.equal(batch["lang"], lang))
                .cast(pa.large_string())
            )
            for start, end in split_by_weight(
                np.diff(to_utf8_buffers(texts)[1]), 4 * BATCH_BYTES
            ):
                ngrams, counts = np.unique(
                    extract_byte_ngrams(texts[start:end])[0], return_counts=True
                )
                yield pa.table(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams.astype(np.int64),
                        "uses": counts,
                    }
                )


def _sum_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("uses", "sum")])
    )
    return sums.rename_columns({"uses_sum": "uses"}).to_batches()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on the two thirds outside the holdout set."""
    docs = read_table(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
