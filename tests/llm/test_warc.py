"""Test that WARC archives round-trip losslessly, are deterministic, and are visible only after commit."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest

from tests.comparing import NO_BROADCASTS, configured, rows
from tests.failures import InjectedFailure, crash_at_write
from tests.llm.corpora import with_conflicting_columns, frame, generate_prose
from wayfolk.llm.warc import read_archives, write_archives

PAGES = [
    (number, f"https://example.org/{number}", generate_prose(number % 70, lines=9))
    for number in range(100)
]
SMALL_FILES = {"file_bytes": 6000, "shard_bytes": 60_000}


def read_archive_bytes(folder, manifest):
    return {
        Path(entry.file).name: (folder / entry.file).read_bytes()
        for entry in manifest.orderBy("file").collect()
    }


def test_archives_are_sorted_size_limited_and_independent_of_partitioning(
    spark, tmp_path
):
    first_dir = tmp_path / "first run"
    second_dir = tmp_path / "second"
    archives = read_archive_bytes(
        first_dir,
        write_archives(frame(spark, "pages", PAGES), str(first_dir), **SMALL_FILES),
    )
    with configured(spark, NO_BROADCASTS | {"spark.sql.shuffle.partitions": "3"}):
        second_manifest = write_archives(
            frame(spark, "pages", PAGES[::-1]).repartition(5),
            str(second_dir),
            **SMALL_FILES,
        )
    assert read_archive_bytes(second_dir, second_manifest) == archives

    assert len({name.split("-")[1] for name in archives}) == 4 < len(archives)
    assert 5000 < max(map(len, archives.values())) <= 6000 and not list(
        tmp_path.rglob("*.open")
    )
    text = b"".join(map(gzip.decompress, archives.values())).decode()
    assert re.findall(r"\nWARC-Page-ID: (\d+)", text) == [
        str(number) for number in range(100)
    ]
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", text)
    assert len(set(record_ids)) == 100 + len(archives)
    assert len(set(re.findall(r"WARC-Refers-To: (\S+)", text)) & set(record_ids)) == 30


def test_record_conforms_to_warc_format(spark, tmp_path):
    manifest = write_archives(
        frame(spark, "pages", [(7, "http://a/", "é")]),
        str(tmp_path),
        "2024-05-06T07:08:09Z",
    )
    (archive,) = read_archive_bytes(tmp_path, manifest).values()
    raw_headers, block = (
        gzip.decompress(archive)
        .split(b"WARC/1.1\r\n")[2]
        .removesuffix(b"\r\n\r\n")
        .split(b"\r\n\r\n", 1)
    )
    headers = dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n"))
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        "Content-Length: 2\r\n\r\né".encode()
    )
    assert re.fullmatch(r"<urn:uuid:[-0-9a-f]{36}>", headers.pop("WARC-Record-ID"))
    assert headers == {
        "WARC-Type": "response",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": "http://a/",
        "WARC-Page-ID": "7",
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1("é".encode()).digest()).decode(),
        "WARC-Block-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_text = "x" * 3_000_000
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
    pages = [
        (1, None, None),
        (2, "a b\r\nX: é", warc_like_text),
        (0, "u", large_text),
        (0, "u", large_text),
        (None, "v", large_text),
    ]
    pages += [(2**62 + 1, "w", large_text), (2**62 + 1, "w", large_text)]
    write_archives(
        with_conflicting_columns(frame(spark, "pages", pages), "payload", "digest"),
        str(tmp_path),
        file_bytes=1,
    )
    assert rows(read_archives(spark, str(tmp_path)).drop("payload_digest")) == [
        (None, "v", "revisit", None, len(large_text), 2**62 + 1),
        *[(0, "u", "revisit", None, len(large_text), 2**62 + 1)] * 2,
        (1, None, "response", b"", 0, None),
        (
            2,
            "a%20b%0D%0AX:%20é",
            "response",
            warc_like_text.encode(),
            len(warc_like_text),
            None,
        ),
        *[(2**62 + 1, "w", "response", large_text.encode(), len(large_text), None)] * 2,
    ]


def test_read_ignores_uncommitted_files_and_detects_corruption(spark, tmp_path):
    manifest = write_archives(frame(spark, "pages", PAGES[:3]), str(tmp_path))
    with crash_at_write(1, "manifest"), pytest.raises(InjectedFailure):
        write_archives(frame(spark, "pages", PAGES), str(tmp_path), **SMALL_FILES)
    assert rows(read_archives(spark, str(tmp_path)).select("page_id")) == [
        (0,),
        (1,),
        (2,),
    ]

    # Simulate corruption by truncating the archive.
    archive = tmp_path / manifest.first().file
    archive.write_bytes(archive.read_bytes()[:-1])
    with pytest.raises(Exception, match="differs from its manifest"):
        read_archives(spark, str(tmp_path)).collect()
