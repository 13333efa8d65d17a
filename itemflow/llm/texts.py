"""Vectorized text processing within a task, using flat NumPy and Arrow arrays."""

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from itemflow.session import register_module_by_value

register_module_by_value(__name__)

BATCH_BYTES = 2**20
MAX_BROADCAST_BYTES = 256 * 2**20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class BroadcastModel:
    """A size-checked model that is broadcast once, then deserialized and cached in each Python worker."""

    def __init__(self, spark: SparkSession, model: Any):
        payload = cloudpickle.dumps(model)
        if len(payload) > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"a {type(model).__name__} of {len(payload)} bytes is too large to broadcast"
            )
        self._broadcast = spark.sparkContext.broadcast({"payload": payload})

    def get(self) -> Any:
        cache = self._broadcast.value
        if "model" not in cache:
            cache["model"] = cloudpickle.loads(cache.pop("payload"))
        return cache["model"]


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``batch_fn`` with about ``batch_bytes`` of whole texts at a time.

    Nulls are passed as empty strings. A text larger than ``batch_bytes`` gets its own batch.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = pc.fill_null(batch, "").cast(pa.large_string())
            for start, end in split_by_weight(
                np.diff(to_utf8_buffers(texts)[1]), batch_bytes
            ):
                yield batch_fn(texts[start:end])

    # Declared nondeterministic so that the optimizer never copies the call into a filter.
    udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda text: udf(text.cast("string"))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ranges covering ``weights``, each with a total of at most ``limit`` or a single element."""
    totals = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield start, end
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and zero-based offsets of a numeric Arrow list array."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and zero-based offsets of an Arrow ``large_string`` array."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow ``large_string`` array from bytes and offsets; the inverse of ``to_utf8_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def make_byte_class(members: bytes, beyond_ascii: bool = True) -> np.ndarray:
    """Build a lookup table matching the ASCII ``members`` and, if ``beyond_ascii``, all non-ASCII bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    table[128:] = beyond_ascii
    return table


LETTER = make_byte_class(bytes(code for code in range(128) if chr(code).isalpha()))
LETTER_OR_DIGIT = make_byte_class(
    bytes(code for code in range(128) if chr(code).isalnum())
)
SPACE = make_byte_class(b" \t\n\v\f\r", beyond_ascii=False)


class Words(NamedTuple):
    """The flattened words of a batch of texts, with per-text offsets."""

    values: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Split each text into maximal runs of ``word_bytes``, lowercasing only A to Z."""
    data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
    in_word = word_bytes[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        from_utf8_buffers(data[in_word], lengths_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` values."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for i in range(window_size):
        hashes += values[i : i + num_windows]
        hashes = mix64(hashes)
    return hashes
