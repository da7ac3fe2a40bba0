"""Tests for the WARC file format, archive commits and corruption detection. The pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from shelftally.llm.warc import ArchiveLayout, read_archive, write_archive
from shelftally.sources import files
from tests.llm.corpus import make_df, generate_text

SMALL_FILE_LAYOUT = ArchiveLayout(least_shards=4, file_bytes=12_000)
PAGES = [
    (
        page_id,
        f"https://site.example/{page_id % 50 if page_id % 3 else 'hot'}",
        generate_text(page_id % 200, 170),
    )
    for page_id in range(300)
]


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("an archive")
    write_archive(make_df(spark, PAGES, "pages"), str(archive_dir), SMALL_FILE_LAYOUT)
    return archive_dir


def test_round_trip_preserves_pages(spark, archive):
    records = {
        row.record_id: row for row in read_archive(spark, str(archive)).collect()
    }
    payloads = {
        record_id: records[row.refers_to_record or record_id].payload.decode()
        for record_id, row in records.items()
    }
    assert (
        sorted(
            (row.page_id, row.url, payloads[record_id])
            for record_id, row in records.items()
        )
        == PAGES
    )
    assert 50 < sum(row.record_type == "revisit" for row in records.values()) <= 100
    warc_files = read_warc_files(archive)
    assert all(
        record_id.encode() in gzip.decompress(warc_files[row.file][row.offset :])[:200]
        for record_id, row in records.items()
    )


def test_files_are_sorted_size_limited_and_valid_warc(archive):
    warc_files = read_warc_files(archive)
    assert (
        len({name.split("-")[1] for name in warc_files}) == 4 and len(warc_files) > 12
    )
    assert max(map(len, warc_files.values())) <= SMALL_FILE_LAYOUT.file_bytes
    remaining = gzip.decompress(b"".join(warc_files.values()))
    urls = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
        block = remaining[:length]
        terminator = remaining[length : length + 4]
        remaining = remaining[length + 4 :]
        assert header.startswith(b"WARC/1.1\r\n") and terminator == b"\r\n\r\n"
        assert (
            b"WARC-Block-Digest: sha1:" + base64.b32encode(hashlib.sha1(block).digest())
            in header
        )
        urls += re.findall(rb"WARC-Target-URI: (\S+)", header)
    assert urls == sorted(url.encode() for _, url, _ in PAGES)


def test_urls_with_long_common_prefix_are_sorted_and_sharded(spark, tmp_path):
    pages = [
        (
            page_id,
            f"https://site.example/{'path/' * 60}{page_id}",
            generate_text(page_id, 5),
        )
        for page_id in range(200)
    ]
    write_archive(make_df(spark, pages, "pages"), str(tmp_path), SMALL_FILE_LAYOUT)
    records = sorted(
        read_archive(spark, str(tmp_path)).select("file", "offset", "url").collect()
    )
    assert [row.url for row in records] == sorted(url for _, url, _ in pages)
    assert len({row.file.split("-")[1] for row in records}) == 4


def test_rerun_writes_identical_bytes_regardless_of_partitioning(
    spark, archive, tmp_path, monkeypatch, as_if_huge
):
    pages_df = make_df(spark, reversed(PAGES), "pages").repartition(7)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "rename", lambda *_: 1 / 0)
        write_archive(pages_df, str(tmp_path), SMALL_FILE_LAYOUT)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive(spark, str(tmp_path))

    manifest = write_archive(pages_df, str(tmp_path), SMALL_FILE_LAYOUT).collect()
    assert read_warc_files(tmp_path) == read_warc_files(archive) and not list(
        tmp_path.glob("*.open")
    )
    expected_manifest = {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in read_warc_files(archive).items()
    }
    assert {row.file: (row.bytes, row.sha256) for row in manifest} == expected_manifest
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path), SMALL_FILE_LAYOUT)

    truncated_file = tmp_path / manifest[0].file
    truncated_file.write_bytes(truncated_file.read_bytes()[:-20])
    with pytest.raises(PythonException, match="DamagedArchive"):
        read_archive(spark, str(tmp_path)).collect()
