"""Pack documents into training sequences, splitting only those longer than one sequence.

Uses best-fit decreasing over the whole corpus (Ding et al., "Fewer truncations improve language
modeling", ICML 2024). Spark counts and ranks the pieces of each length, ``best_fit`` turns the
counts into a packing plan, and a join applies that plan to every piece.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import collect_small, create_local_df, materialize
from itemflow.llm.best_fit import Placement, plan_best_fit
from itemflow.llm.corpus import read_table
from itemflow.llm.texts import (
    BroadcastModel,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    spread,
    make_text_udf,
)
from itemflow.llm.tokens import ENCODING_BATCH_BYTES, Encoder, get_tokenizer_path
from itemflow.operators.keyed import lookup
from itemflow.operators.ordered import KeyedOrder, RunningAggregate
from itemflow.schemas import LONG, record
from itemflow.session import register_module_by_value

register_module_by_value(__name__)

MAX_SEQUENCE_TOKENS = 4096
EOD_TOKEN_ID = 1

_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
_PLAN_SCHEMA = record(**dict.fromkeys(Placement._fields, LONG))


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (packed as little-endian uint32).
    A null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with a
    null ``doc_id`` are processed like any other. Other columns are ignored.
    """
    encoder = BroadcastModel(docs.sparkSession, Encoder(tokenizer_path))

    def encode_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.get().encode(texts, end_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        piece_indices = spread(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(
            np.repeat(offsets[:-1], piece_counts) + piece_indices * capacity, len(ids)
        )
        buffers = [
            None,
            pa.py_buffer(4 * piece_offsets),
            pa.py_buffer(ids.astype("<u4")),
        ]
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(piece_indices), buffers
        ).cast(pa.binary())
        pieces = to_struct_array(
            piece=piece_indices.astype(np.int32),
            start=piece_indices * capacity,
            length=np.diff(piece_offsets),
            ids=packed,
        )
        return to_list_array(lengths_to_offsets(piece_counts), pieces)

    pieces = make_text_udf(encode_and_split, _PIECES_SCHEMA, ENCODING_BATCH_BYTES)(
        F.col("text")
    )
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, preserving other columns.

    Pieces of equal ``length`` are ordered by a hash of ``doc_id`` and ``piece``, so the result does
    not depend on partitioning. Sequences are numbered from 0 and filled without gaps. Empty input
    returns no rows; a length outside 1 to ``capacity`` raises an error.
    """
    keyed_df = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.col("length").cast("long"),
            F.xxhash64("doc_id", "piece").alias("turn"),
            F.struct("*").alias("row"),
        )
    )
    length_counts = dict(
        collect_small(keyed_df.groupBy("length").count(), capacity, "different lengths")
    )
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    plan_df = create_local_df(
        pieces.sparkSession, plan_best_fit(length_counts, capacity), _PLAN_SCHEMA
    )

    aggs = {"rank": RunningAggregate(F.sum, F.lit(1))}
    ranked_df = (
        KeyedOrder(keyed_df, ["length"], ["turn", "row.doc_id"])
        .running(keyed_df, aggs)
        .fillna({"rank": 0})
    )
    placements = F.collect_list(F.struct(*Placement._fields[1:])).alias("placements")
    joined_df = lookup(
        ranked_df,
        plan_df.groupBy("length").agg(placements),
        ["length"],
        ["turn"],
        keys_like=keyed_df,
    )
    rank = F.col("rank")
    matching_placements = F.filter(
        "placements", lambda p: (p.first_rank <= rank) & (rank < p.end_rank)
    )
    return joined_df.select(
        "row", "length", "rank", F.inline(matching_placements)
    ).select(
        "row.*",
        F.expr("first_bin + (rank - first_rank) DIV per_bin").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % per_bin * length").alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated ``ids``, ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_and_split(
        docs, get_tokenizer_path("word_bpe_49k.json"), EOD_TOKEN_ID, MAX_SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), MAX_SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences using best-fit decreasing and return one row per piece."""
    return build_packing_layout(read_table(spark, data_dir))
