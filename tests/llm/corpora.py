"""Small synthetic corpora and plain Python reference implementations of the operators."""

import hashlib
import random
import re
import struct
import zlib
from collections import defaultdict
from functools import cache
from itertools import combinations

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from itemflow.frames import create_local_df
from itemflow.llm.tokens import get_tokenizer_path
from itemflow.schemas import INT, LONG, STRING, record

DOCUMENT_SCHEMA = record(doc_id=LONG, text=STRING)
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": record(doc_id=LONG, toxic=INT),
    "benchmark": record(item_id=LONG, text=STRING),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score found overlap digest locator file row original bucket component shingles sketch ids pieces"
    " length start turn rank toxic prefix_tokens other_2 _word _bits _possible _salt _slice"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n \x0b\x0c",
    "a",
    "Hello,  world!\n\nIt's 12,345.67 -- they're   late;\twe'll wait...\n",
    "one\ntwo\n three \nfour\n five\n six\nÉté\n\x1cseven \x1f eight",
    "a  b \nc　\t d\u0085 e   f",
    "x<|endoftext|>y  <|endoftext|><|endoftext|> !<|endof <|startoftext|>\n<|endoftext|>",
    "é. ΟΔΟΣ İstanbul ǅ ß ́a\ń",
    "日本語のテキスト、中文。😀😀 👩‍👩‍👧",
    "'s't're've'm'll'd ''re 'R 'll.\x00\x01 ?!?.,;:'s",
    "a" * 70 + " " * 9 + "=" * 65 + "\n" * 5 + "0" * 33,
]


def documents(spark, rows):
    """Build a multi-partition DataFrame of (doc_id, text) rows, with extra columns to test name collisions."""
    df = create_local_df(spark, rows, DOCUMENT_SCHEMA)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).coalesce(3)


def edge_case_rows(long_words=6000):
    """Return rows with edge-case texts, a very long text, a duplicate, a null ID and the int64 boundary IDs."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=10),
        (-(2**63), generate_text(1, long_words)),
        (2**63 - 1, generate_text(2, 30)),
    ]
    return [
        *rows,
        (5, generate_text(3, 20)),
        (5, generate_text(3, 20)),
        (None, generate_text(4, 20)),
    ]


def words(
    seed,
    count,
    syllables=("ka", "lo", "mi", "ten", "sur", "ba", "ne", "vor", "id", "ul"),
):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed, count, **options):
    return " ".join(words(seed, count, **options))


def generate_noisy_texts(seed, count):
    """Generate short random texts from characters that affect token boundaries."""
    rng = random.Random(seed)
    parts = [
        *"ab Z9.,!'\n\t\r\x1c-é日  \u0085́😀",
        "  ",
        "'re",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(count)]


def read_table_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def is_holdout(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@cache
def _tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name, text):
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def to_lowercase_bytes(text):
    return (text or "").encode().lower()


def shingle_set(text, shingle_size):
    tokens = to_lowercase_bytes(text).split()
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def brute_force_components(rows, shingle_size):
    """Map each ID to the minimum ID in its connected component, with edges at Jaccard similarity >= 0.8."""
    shingle_sets = [
        (doc_id, shingle_set(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingle_sets, 2)
        if a
        and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    return {doc_id: doc_id for doc_id, _ in rows} | min_reachable_ids(edges)


def min_reachable_ids(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_contamination(rows, benchmark_items):
    """Yield contamination report rows by checking for benchmark n-grams at every word position."""

    def tokenize(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", to_lowercase_bytes(text))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index[tuple(tokens[start : start + 13])].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        yield doc_id, len(tokens), len(matched_positions), len(
            matched_ids
        ), digest, bool(matched_positions) and 20 * len(matched_positions) >= len(
            tokens
        )
