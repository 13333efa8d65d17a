"""Detect and remove documents that overlap with benchmark items.

Words are runs of letters and digits, where every non-ASCII character counts as a letter and A to Z
are lowercased. A document's word overlaps if it lies inside a match of ``window`` consecutive words
of an item, or of an entire shorter item. ``winnowing`` finds all such matches.

Item fingerprints are broadcast and joined to document fingerprints during the scan, so no corpus
text or fingerprint is shuffled. The benchmark is processed in blocks, so it can be any size. Only one
block is searched against every document; the others only see texts that pass the ``sieve`` prefilter,
so the number of corpus scans does not grow with the benchmark.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import get_unused_column_name, materialize, union_by_name
from itemflow.llm.corpus import read_table, text_or_empty
from itemflow.llm.sieve import build_fingerprint_filter
from itemflow.llm.texts import BroadcastModel, make_text_udf
from itemflow.llm.winnowing import BenchmarkIndex
from itemflow.operators.keyed import lookup
from itemflow.operators.membership import split_by_keys

WINDOW_WORDS = 13
NGRAM_WORDS = 7
BLOCK_BYTES = 16 * 2**20
CONTAMINATION_THRESHOLD_PERCENT = 5

_OVERLAP_SCHEMA = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint, item_id: string>>>"


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the struct ``output_col`` with the text's ``n_words`` and the word ``spans`` that match benchmark items.

    A span has a ``start``, an exclusive ``end`` and the ``item_id`` as a string, empty for a null id.
    In both inputs, null and empty texts have no words and long texts are not truncated. Duplicate rows
    and rows with null ids are preserved, as are all other columns, regardless of name. An empty
    benchmark produces no spans, and an empty ``docs`` produces no rows.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = materialize(
        benchmark.select(
            item_id.alias("item_id"), text_or_empty().alias("text")
        ).distinct()
    )
    *searches, last_search = _build_block_searches(items, window, block_bytes)
    result = docs.withColumn(output_col, last_search)
    if not searches:
        return result

    digest_col = get_unused_column_name(result, "_digest")
    spans_col = get_unused_column_name(result, "_spans")
    text_digest = F.sha2(text_or_empty(), 256).alias(digest_col)
    candidates = _find_candidate_texts(docs, items, window)
    matches = (
        candidates.select(text_digest, s.spans.alias(spans_col)).filter(
            F.size(spans_col) > 0
        )
        for s in searches
    )
    distinct_matches = union_by_name(*(materialize(df.distinct()) for df in matches))
    by_text = materialize(
        distinct_matches.groupBy(digest_col).agg(
            F.flatten(F.collect_list(spans_col)).alias(spans_col)
        )
    )
    matched, unmatched = split_by_keys(
        docs.select("*", text_digest), by_text, [digest_col]
    )
    joined = lookup(
        matched,
        by_text,
        [digest_col],
        ["doc_id"],
        keys_like=candidates.select(text_digest),
    )
    result = union_by_name(joined, unmatched).withColumn(output_col, last_search)
    spans = F.concat(F.col(output_col).spans, F.coalesce(spans_col, F.array()))
    return result.withColumn(
        output_col, F.col(output_col).withField("spans", spans)
    ).drop(digest_col, spans_col)


def count_overlapping_words(overlap: Column) -> Column:
    """Count the words covered by at least one span."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reached, span.end)
        covered_words = acc.hit + max_end - F.greatest(acc.reached, span.start)
        return F.struct(covered_words.alias("hit"), max_end.alias("reached"))

    return F.aggregate(
        F.sort_array(overlap.spans),
        F.expr("struct(0L AS hit, 0L AS reached)"),
        merge_span,
    ).hit


def is_contaminated(
    overlap: Column, min_percent: int = CONTAMINATION_THRESHOLD_PERCENT
) -> Column:
    """Return whether the overlap is non-empty and covers at least ``min_percent`` of the words."""
    return (F.size(overlap.spans) > 0) & (
        100 * count_overlapping_words(overlap) >= min_percent * overlap.n_words
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Report each row's total and overlapping word counts, distinct matched item ids and contamination flag."""
    overlap = F.col("overlap")
    item_ids = F.sort_array(F.array_distinct(overlap.spans.item_id))
    return with_overlap(
        docs.select("doc_id", "text"), benchmark, "overlap", block_bytes=block_bytes
    ).select(
        "doc_id",
        overlap.n_words.alias("n_words"),
        count_overlapping_words(overlap).alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        is_contaminated(overlap).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that are not contaminated, preserving all columns."""
    overlap_col = get_unused_column_name(docs, "overlap")
    return (
        with_overlap(docs, benchmark, overlap_col)
        .filter(~is_contaminated(F.col(overlap_col)))
        .drop(overlap_col)
    )


def _find_candidate_texts(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return the ``text`` of each document that shares a window with an item, plus a few false positives."""
    fingerprint_filter = BroadcastModel(
        docs.sparkSession, build_fingerprint_filter(items, NGRAM_WORDS, window)
    )
    is_candidate = make_text_udf(
        lambda texts: fingerprint_filter.get().passes(texts), "boolean"
    )
    return materialize(docs.select("text").filter(is_candidate(F.col("text"))))


def _build_block_searches(
    items: DataFrame, window: int, block_bytes: int
) -> Iterator[Column]:
    """Split the items into blocks of about ``block_bytes`` and yield a column that searches ``text`` for each."""
    (total_bytes,) = items.select(
        F.sum(F.octet_length("item_id") + F.octet_length("text"))
    ).first()
    num_blocks = (total_bytes or 0) // block_bytes + 1
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        ids = block["item_id"].cast(pa.string())
        texts = block["text"].cast(pa.large_string())
        index = BenchmarkIndex(
            ids.combine_chunks(), texts.combine_chunks(), NGRAM_WORDS, window
        )
        yield _search(BroadcastModel(items.sparkSession, index))


def _search(index: BroadcastModel) -> Column:
    return make_text_udf(lambda texts: index.get().search(texts), _OVERLAP_SCHEMA)(
        F.col("text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap and whether it reaches the contamination threshold."""
    return build_contamination_report(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
