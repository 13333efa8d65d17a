"""The fixity check reports exactly the corrupted records. All pages and corruption are synthetic."""

import gzip
import hashlib
import re
from unittest.mock import patch

import pytest

from itemflow.frames import create_local_df
from itemflow.llm import fixity
from itemflow.llm.fixity import MerkleTree, locate_corruption
from itemflow.llm.warc import build_page_records, scan_archive, write_archive
from itemflow.schemas import LONG, STRING, record
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import assert_same_rows

PAGE_SCHEMA = record(page_id=LONG, url=STRING, html=STRING)
EDGE_CASE_PAGES = [(page_id, None, text) for page_id, text in edge_case_rows(40_000)]
EDGE_CASE_PAGES += [
    (1, "http://example.com/a b\r\nWARC-Type: fake", "\r\n\r\nWARC/1.1\r\n")
]
PAGES = [
    (n, f"http://example.com/{n}", generate_text(n, 600)) for n in range(100, 700)
] + EDGE_CASE_PAGES


def archive(spark, pages, archive_dir):
    conflicting_columns_df = (
        create_local_df(spark, pages, PAGE_SCHEMA)
        .selectExpr("*", "0 AS record", "0 AS file")
        .coalesce(1)
    )
    write_archive(
        build_page_records(conflicting_columns_df, "2026-03-02T00:00:00Z"),
        str(archive_dir),
        file_bytes=300_000,
    )
    return MerkleTree(spark, f"{archive_dir} tree").build(str(archive_dir))


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    """Return the intact archive's Merkle tree, file contents by name, and records per file."""
    archive_dir = tmp_path_factory.mktemp("warc") / "a b%20c"
    tree = archive(spark, PAGES, archive_dir)
    files = {path.name: path.read_bytes() for path in sorted(archive_dir.iterdir())}
    records = sorted(scan_archive(spark, str(archive_dir)).collect())
    return tree, files, [[row for row in records if row.file == name] for name in files]


def build_replica_tree(spark, files, replica_dir):
    replica_dir.mkdir()
    for name, data in files.items():
        (replica_dir / name).write_bytes(data)
    return MerkleTree(spark, f"{replica_dir} tree").build(str(replica_dir))


def test_archive_contains_every_page_and_scan_covers_every_byte(original):
    _, files, records = original
    bodies = []
    for data, rows in zip(files.values(), records, strict=True):
        members = [data[row.offset : row.offset + row.length] for row in rows]
        assert b"".join(members) == data
        for row, member in zip(rows, members, strict=True):
            header, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
            assert (
                row.digest == hashlib.sha256(member).digest()
                and header.count(b"\r\n") == 7
            )
            assert len(rest) == int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4
            bodies.append(rest[:-4].decode())
    assert bodies == [html or "" for _, _, html in PAGES] and len(files) >= 3


def test_scan_continues_past_corruption_in_uncompressed_file(spark, original, tmp_path):
    _, files, (rows, *_) = original
    records = [
        gzip.decompress(files[row.file][row.offset : row.offset + row.length])
        for row in rows[:4]
    ]
    stored_records = [
        records[0],
        records[1].replace(b"Content-Length: ", b"Content-Length: 99"),
        records[2],
        records[3][:-9],
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(stored_records))
    actual = [
        (row.length, row.record_id)
        for row in sorted(scan_archive(spark, str(tmp_path)).collect())
    ]
    assert actual == list(
        zip(
            map(len, stored_records),
            ["urn:page:100", None, "urn:page:102", None],
            strict=True,
        )
    )


def test_identical_replica_is_verified_by_root_hash_only(spark, original, tmp_path):
    tree, files, _ = original
    replica_tree = build_replica_tree(spark, files, tmp_path / "copy")
    with patch.object(fixity, "_children", side_effect=AssertionError):
        assert (
            replica_tree.root() == tree.root()
            and locate_corruption(tree, replica_tree).collect() == []
        )


def test_locates_bit_flip_by_traversing_one_branch(spark, original, tmp_path):
    tree, files, records = original
    target_record = records[1][70]
    data = bytearray(files[target_record.file])
    data[target_record.offset + 100] ^= 1
    corrupted_tree = build_replica_tree(
        spark, files | {target_record.file: data}, tmp_path / "copy"
    )
    with patch.object(fixity, "_classify", wraps=fixity._classify) as classify_spy:
        assert locate_corruption(tree, corrupted_tree).collect() == [
            (*target_record[:3], *target_record[4:], "altered")
        ]
    assert all(
        compared_df.count() < len(PAGES) / 10
        for compared_df in classify_spy.call_args.args
    )


def test_classifies_missing_altered_moved_and_extra_records(
    spark, original, tmp_path, no_broadcasts
):
    tree, files, (first_file_rows, second_file_rows, third_file_rows, *_) = original
    swapped_a = first_file_rows[0]
    swapped_b = first_file_rows[1]
    truncated = second_file_rows[-2]
    missing = second_file_rows[-1]
    data = files[swapped_a.file]
    modified_files = {
        swapped_a.file: data[swapped_b.offset : first_file_rows[2].offset]
        + data[: swapped_b.offset]
        + data[first_file_rows[2].offset :]
        + b"junk",
        truncated.file: files[truncated.file][: truncated.offset + 20],
        "stray.warc.gz": b"\x1f\x8b\x08 no record",
    }
    replica_files = {
        name: data
        for name, data in (files | modified_files).items()
        if name != third_file_rows[0].file
    }
    findings_df = locate_corruption(
        tree, build_replica_tree(spark, replica_files, tmp_path / "copy")
    )
    expected = [
        (swapped_a, "moved"),
        (swapped_b, "moved"),
        (truncated, "altered"),
        *((row, "missing") for row in [missing, *third_file_rows]),
    ]
    assert_same_rows(
        findings_df.select("file", "offset", "finding"),
        [(row.file, row.offset, finding) for row, finding in expected]
        + [(swapped_a.file, len(data), "extra"), ("stray.warc.gz", 0, "extra")],
    )


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    tree = archive(spark, [], tmp_path / "empty")
    assert tree.root() is None and locate_corruption(tree, tree).collect() == []
    with pytest.raises(FileExistsError):
        archive(spark, [], tmp_path / "empty")
