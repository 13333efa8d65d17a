"""Store token ids in ORC files, sorted by document id.

ORC stores the ids with integer run-length encoding. Each stripe can be read by a separate task,
and stripe statistics, row indexes and Bloom filters on ``doc_id`` let selective queries skip nearly
all of a file.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import materialize
from itemflow.llm.corpus import read_table
from itemflow.llm.texts import (
    BroadcastModel,
    to_list_array,
    from_list_array,
    make_text_udf,
)
from itemflow.llm.tokens import ENCODING_BATCH_BYTES, Encoder, get_tokenizer_path
from itemflow.operators.ordered import KeyedOrder, RunningAggregate
from itemflow.session import register_module_by_value, new_scratch_path

register_module_by_value(__name__)

STRIPE_BYTES = 16 * 2**20
ROWS_PER_INDEX_ENTRY = 1000
EOD_TOKEN_ID = 2


class TokenStore:
    """A directory of ORC files with one row per document: ``doc_id`` and ``ids``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        stripe_bytes: int = STRIPE_BYTES,
    ) -> None:
        """Tokenize ``docs``, append ``end_id`` to each, and write to the store's path, which must not exist.

        Read in file name order, rows are sorted by ``doc_id``, nulls first. A null or empty text
        encodes to just ``end_id``, and long texts are not split. Rows with a duplicate ``doc_id`` are
        all kept, sorted by text. Other columns are ignored, and empty input produces an empty store.
        """
        encoder = BroadcastModel(self.spark, Encoder(tokenizer_path))

        def encode(texts: pa.Array) -> pa.Array:
            ids, offsets = encoder.get().encode(texts, end_id)
            return to_list_array(offsets, ids)

        # Shuffle and sort before tokenizing, because texts are smaller than their token ids.
        sorted_df = (
            docs.select(F.col("doc_id").cast("long"), "text")
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        ids = make_text_udf(encode, "array<int>", ENCODING_BATCH_BYTES)(F.col("text"))
        options = {
            "compression": "zstd",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
            "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }
        sorted_df.select("doc_id", ids.alias("ids")).write.options(**options).orc(
            self.path
        )

    def read(self) -> DataFrame:
        """Read all stored rows. Filters on ``doc_id`` are pushed down to the ORC indexes."""
        return self.spark.read.schema("doc_id BIGINT, ids ARRAY<INT>").orc(self.path)

    def manifest(self) -> DataFrame:
        """Return each row's ``start`` offset in the global token stream, ``n_tokens`` and token id checksum."""
        sizes_df = materialize(
            self.read().select(
                "doc_id",
                F.size("ids").cast("long").alias("n_tokens"),
                ids_crc32(F.col("ids")).alias("ids_crc32"),
                F.struct(
                    "_metadata.file_block_start", F.monotonically_increasing_id()
                ).alias("place"),
            )
        ).withColumn("stream", F.lit(0))
        aggs = {"start": RunningAggregate(F.sum, F.col("n_tokens"))}
        offsets_df = KeyedOrder(sizes_df, ["stream"], ["doc_id", "place"]).running(
            sizes_df, aggs
        )
        return offsets_df.select(
            "doc_id",
            F.coalesce("start", F.lit(0)).alias("start"),
            "n_tokens",
            "ids_crc32",
        )


def ids_crc32(ids: Column) -> Column:
    """Compute the CRC-32 of an array of token ids serialized as little-endian uint32."""

    def compute_checksums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values, offsets = from_list_array(batch)
            rows = np.split(values.astype("<u4"), offsets[1:])[:-1]
            yield pa.array([zlib.crc32(row) for row in rows], pa.int64())

    return F.arrow_udf(compute_checksums, "long")(ids)


def stored_token_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC and return a manifest built from the written files."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        read_table(spark, data_dir),
        get_tokenizer_path("byte_bpe_50k.json"),
        EOD_TOKEN_ID,
    )
    return store.manifest()
