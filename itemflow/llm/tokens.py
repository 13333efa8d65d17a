"""Tokenize texts with a ``tokenizers`` file, encoding each distinct word once per worker.

Byte-pair encoding never merges across pre-token boundaries. Texts are split at positions that are
guaranteed to be such boundaries, and only chunks missing from the worker's cache are passed to the
library. The resulting ids are identical to those the library returns for the whole text.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from itemflow.llm.texts import (
    LETTER_OR_DIGIT,
    SPACE,
    Words,
    from_utf8_buffers,
    make_byte_class,
    from_list_array,
    to_utf8_buffers,
)
from itemflow.session import register_module_by_value

register_module_by_value(__name__)

ENCODING_BATCH_BYTES = 4 * 2**20
MEMO_BYTES = 48 * 2**20
TEXTS_PER_ENCODE_CALL = 2048

# Pre-tokenizer and normalizer configs for which ``split_chunks`` splits only at pre-token boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

_PUNCTUATION = make_byte_class(b".,;:!?", beyond_ascii=False)
_ASCII_WORD = LETTER_OR_DIGIT & (np.arange(256) < 128)
# UTF-8 lead bytes of the non-ASCII whitespace characters, which are two or three bytes long.
_MULTIBYTE_SPACE_LEAD = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_chunks(texts: pa.Array) -> Words:
    """Split texts before whitespace, between a word and trailing punctuation, and after an isolated newline."""
    data, text_offsets = to_utf8_buffers(texts)
    is_space = SPACE[data]
    is_space_lead = _MULTIBYTE_SPACE_LEAD[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[2:-1] &= ~is_space_lead[:-2]
    is_boundary[3:-1] &= ~is_space_lead[:-3]
    is_boundary[1:-1] |= (
        is_boundary[:-2] & (data[:-1] == ord("\n")) & ~is_space[1:] & ~is_space_lead[1:]
    )
    is_boundary[1:-1] |= _PUNCTUATION[data[1:]] & _ASCII_WORD[data[:-1]]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return Words(
        from_utf8_buffers(data, chunk_offsets),
        np.searchsorted(chunk_offsets, text_offsets),
    )


class ChunkCache:
    """Caches a list of integers per chunk, up to ``MEMO_BYTES`` in total, without eviction."""

    def __init__(self):
        self._chunks = pa.array([], pa.large_string())
        self._lists = pa.array([], pa.list_(pa.int32()))

    def lists_of(
        self, chunks: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the list for each chunk, calling ``compute`` only on the distinct cache misses."""
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary
        matches = pc.index_in(self._chunks, distinct)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct)), hit_indices)
        new_chunks = distinct.take(miss_indices)
        new_lists = compute(new_chunks)
        results = pa.concat_arrays([self._lists.filter(matches.is_valid()), new_lists])
        if (
            sum(
                array.nbytes
                for array in (self._chunks, self._lists, new_chunks, new_lists)
            )
            <= MEMO_BYTES
        ):
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._lists = pa.concat_arrays([self._lists, new_lists])
        result_indices = np.empty(len(distinct), np.int32)
        result_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(distinct)
        )
        return results.take(result_indices[encoded.indices.to_numpy()])


class Encoder:
    """Encodes whole texts without truncation, padding or added special tokens.

    The tokenizer file is read on the driver and shipped to the executors. If the tokenizer's
    pre-token boundaries are unknown, it is given whole texts instead of chunks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer: Tokenizer | None = None
        self._memo = ChunkCache()
        config = json.loads(self._definition)
        added = config["added_tokens"]
        self.special_strings = [token["content"] for token in added]
        steps = _steps(config["normalizer"], "normalizers") + _steps(
            config["pre_tokenizer"], "pretokenizers"
        )
        unsplit = len(
            split_chunks(pa.array(self.special_strings, pa.large_string())).values
        ) == len(added)
        chunk_safe = unsplit and not any(
            token[flag]
            for token in added
            for flag in ("lstrip", "rstrip", "single_word")
        )
        self.is_byte_level = chunk_safe and _matches(steps, _BYTE_LEVEL_STEPS)
        self._takes_chunks = (
            self.is_byte_level or chunk_safe and _matches(steps, _WORD_LEVEL_STEPS)
        )

    @property
    def tokenizer(self) -> Tokenizer:
        if self._tokenizer is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def model(self) -> dict:
        """Return the model section of the tokenizer file: vocabulary, merges and options."""
        return json.loads(self._definition)["model"]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, with ``end_id`` appended to each text."""
        chunks = (
            split_chunks(texts)
            if self._takes_chunks
            else Words(texts, np.arange(len(texts) + 1))
        )
        ids, chunk_offsets = from_list_array(
            self._memo.lists_of(chunks.values, self._encode_each)
        )
        offsets = chunk_offsets[chunks.offsets]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        strings = chunks.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(strings), TEXTS_PER_ENCODE_CALL):
            batch = strings[start : start + TEXTS_PER_ENCODE_CALL]
            ids += [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return pa.array(ids, pa.list_(pa.int32()))


def _steps(component: dict | None, sequence_field: str) -> list[dict]:
    return [] if component is None else component.get(sequence_field, [component])


def _matches(steps: list[dict], expected: list[dict]) -> bool:
    pairs = zip(steps, expected, strict=False)
    return len(steps) == len(expected) and all(
        step | expected_step == step for step, expected_step in pairs
    )
