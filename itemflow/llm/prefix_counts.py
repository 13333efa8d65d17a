"""Exact token counts for every prefix of every text, for truncation and token budget queries.

Truncating a text changes the tokens near the end, so the count of a prefix cannot be derived from
the full encoding; it can even decrease as the prefix grows. ``count_prefix_tokens`` precomputes all
these counts, and the column functions here query them without tokenizing again.
"""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm.corpus import read_table, text_or_empty
from itemflow.llm.prefix_bpe import MergeTable
from itemflow.llm.texts import (
    BroadcastModel,
    to_list_array,
    from_list_array,
    make_text_udf,
)
from itemflow.llm.tokens import (
    ENCODING_BATCH_BYTES,
    ChunkCache,
    Encoder,
    split_chunks,
    get_tokenizer_path,
)
from itemflow.session import register_module_by_value

register_module_by_value(__name__)

CONTEXT_TOKENS = 1024

# Chunks that remain a single pre-token wherever they are truncated.
_PLAIN_CHUNK_PATTERN = r"^( ?\p{L}+| ?[0-9]+|[.,;:!?]+|\n)$"
# Exclude four separator control characters that Python treats as whitespace but the pre-tokenizer does not.
_TWO_SPACES = re.compile(r"[^\S\x1c-\x1f]{2}")
_OTHER_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class PrefixCounter:
    """Counts the tokens in every prefix of a text using a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        self._encoder = Encoder(path)
        model = self._encoder.model()
        if (
            not self._encoder.is_byte_level
            or model["type"] != "BPE"
            or any(map(model.get, _OTHER_MODEL_OPTIONS))
        ):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        self._merges = MergeTable(model["merges"])
        special_tokens = sorted(self._encoder.special_strings, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._memo = ChunkCache()

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token counts of the first 1, 2, 3, ... characters of each text."""
        chunks = split_chunks(texts)
        deltas, chunk_offsets = from_list_array(
            self._memo.lists_of(chunks.values, self._steps)
        )
        offsets = chunk_offsets[chunks.offsets]
        totals = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, out=totals[1:])
        return to_list_array(
            offsets, totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets))
        )

    def _steps(self, chunks: pa.Array) -> pa.Array:
        """Return the change in token count at each character of each chunk."""
        plain_mask = pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for special_token in self._encoder.special_strings:
            plain_mask = plain_mask & ~pc.match_substring(
                chunks, special_token
            ).to_numpy(zero_copy_only=False)
        chunk_counts = [
            self._count_piece(chunk) if is_plain else self._count_mixed(chunk)
            for chunk, is_plain in zip(
                chunks.to_numpy(zero_copy_only=False), plain_mask.tolist(), strict=True
            )
        ]
        counts, offsets = from_list_array(pa.array(chunk_counts, pa.list_(pa.int32())))
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return to_list_array(offsets, deltas)

    def _count_piece(self, pre_token: str) -> list[int]:
        """Return the token count after each character of a single pre-token."""
        counts = self._merges.prefix_counts(pre_token.encode())
        if pre_token.isascii():
            return counts[1:]
        return [counts[end] for end in accumulate(map(len, map(str.encode, pre_token)))]

    def _count_mixed(self, chunk: str) -> list[int]:
        """Return the token count after each character of a chunk that may contain special tokens."""
        parts = [*self._special.split(chunk), ""]
        counts = [0]
        for plain_text, special_token in zip(parts[::2], parts[1::2], strict=True):
            # An incomplete special token is tokenized as plain text.
            counts += self._count_pieces(plain_text + special_token, counts[-1])
            if special_token:
                counts[-1] = counts[-1 - len(special_token)] + 1
        return counts[1:]

    def _count_pieces(self, text: str, base: int) -> list[int]:
        """Return prefix token counts across several pre-tokens, whose boundaries can shift on truncation."""
        counts, prev_pre_token, prev_base = [], "", base
        for _, (start, end) in self._encoder.tokenizer.pre_tokenizer.pre_tokenize_str(
            text
        ):
            pre_token = text[start:end]
            pre_token_counts = [base + count for count in self._count_piece(pre_token)]
            next_base = pre_token_counts[-1]
            if _TWO_SPACES.fullmatch(prev_pre_token[-1:] + pre_token[0]):
                # The last character of a whitespace run starts the next pre-token, unless it ends the text.
                pre_token_counts[0] = (
                    prev_base + self._count_piece(prev_pre_token + pre_token[0])[-1]
                )
            if pre_token in ("'re", "'ve", "'ll"):
                # A truncated contraction is two tokens: an apostrophe and a letter.
                pre_token_counts[1] = base + 2
            counts += pre_token_counts
            prev_pre_token, prev_base, base = pre_token, base, next_base
        return counts


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens`` (the token count after each character) per row.

    Each count matches what the ``tokenizers`` library returns for that prefix alone. No shuffle is
    needed. A null or empty text has no counts, and long texts are not truncated. Duplicate rows and
    rows with a null ``doc_id`` are preserved, other columns are ignored, and empty input returns no rows.
    """
    counter = BroadcastModel(docs.sparkSession, PrefixCounter(tokenizer_path))
    count_udf = make_text_udf(
        lambda texts: counter.get().count(texts), "array<int>", ENCODING_BATCH_BYTES
    )
    return docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        count_udf(F.col("text")).alias("prefix_tokens"),
    )


def tokens_in_prefix(prefix_tokens: Column, num_chars: Column) -> Column:
    """Return the token count of a text truncated to ``num_chars`` characters."""
    last_index = F.least(num_chars.cast("int"), F.size(prefix_tokens)) - 1
    return F.coalesce(F.get(prefix_tokens, last_index), F.lit(0)).cast("long")


def longest_prefix_within(prefix_tokens: Column, budget: int) -> Column:
    """Return the length in characters of the longest prefix that encodes to at most ``budget`` tokens."""
    length = F.size(prefix_tokens)
    valid_lengths = F.transform(
        prefix_tokens, lambda count, i: F.when(count <= budget, i + 1).otherwise(0)
    )
    return F.when(tokens_in_prefix(prefix_tokens, length) <= budget, length).otherwise(
        F.array_max(valid_lengths)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds a 1,024-token context, and how many characters fit."""
    counts_df = count_prefix_tokens(
        read_table(spark, data_dir), get_tokenizer_path("byte_bpe_50k.json")
    )
    counts = F.col("prefix_tokens")
    n_tokens = tokens_in_prefix(counts, F.size(counts))
    return counts_df.select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_within(counts, CONTEXT_TOKENS).alias("chars_within_limit"),
    )
