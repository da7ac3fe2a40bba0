"""Write web pages to a deterministic, sharded WARC archive and read them back.

Records are compressed before the shuffle, then range-partitioned and sorted by URL. A task writes each shard as a
series of files of bounded compressed size. Each file is renamed into place once complete, and the manifest commits
the archive. A retried task writes identical bytes, and readers never see a partial archive.

Null HTML becomes an empty payload. A null id or URL is read back as null, and URLs come back percent-encoded.
Duplicate rows produce duplicate records in the same shard. Extra columns are ignored, and an empty table produces an
empty manifest. The folder must be on a filesystem that both Spark and ``pyarrow.fs`` can access.
"""

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    md5,
    replace,
    sha1,
    struct,
    to_json,
    unhex,
)

from shelftally.llm.columns import deterministic_uniform
from shelftally.llm.joins import Materializer, bloom_filtered_join, scratch_tables
from shelftally.llm.tasks import BLOCK_BYTES, slice_batches, map_batches
from shelftally.llm.warc_records import (
    PageIdentity,
    build_warcinfo_member,
    build_page_member,
    read_records,
)
from shelftally.sources import files

_MANIFEST_DIR = "manifest"
_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string"
_RECORD_SCHEMA = """
    file string, offset long, record_id string, record_type string, page_id long, url string, date string,
    payload_bytes long, payload_digest string, refers_to_record string, payload binary
"""
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 24


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size, deduplication and date settings for an archive.

    Each shard holds about ``shard_bytes`` before compression, with the shard count clamped between ``least_shards``
    and ``most_shards``. The writer rolls over to a new file before a record would take it past ``file_bytes``.
    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is written
    as the response, and the others as revisit records that refer to it.
    """

    shard_bytes: int = 1 << 31
    least_shards: int = 12
    most_shards: int = 50_000
    file_bytes: int = 1 << 28
    revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Archive pages (``page_id``, ``url``, ``html``) and return the manifest, with one row per file.

    Raises ``FileExistsError`` if the folder holds a committed archive. An uncommitted one is overwritten.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{_MANIFEST_DIR}"):
        raise FileExistsError(folder)
    keyed = _with_sort_key(pages)
    with scratch_tables() as materialize:
        index = materialize(keyed.drop("payload"))
        candidates = index.filter(col("size") >= layout.revisit_bytes)
        by_digest = candidates.groupBy("digest").agg(
            F.max("page").alias("original"), F.count("*").alias("copies")
        )
        originals = materialize(by_digest.filter(col("copies") > 1).drop("copies"))
        bounds = _compute_shard_bounds(index, layout, materialize)
        members = _build_gzip_members(
            bloom_filtered_join(keyed, originals, "digest", "left"), bounds, layout.date
        )
        shards = members.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions(
            "key"
        )

        tmp_dir = f"{folder}/_{_MANIFEST_DIR}-{uuid4().hex}"
        map_batches(
            shards,
            lambda batches: _write_shards(batches, folder, layout),
            _MANIFEST_SCHEMA,
        ).write.json(tmp_dir)
    files.rename(spark, tmp_dir, f"{folder}/{_MANIFEST_DIR}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` of a committed archive with its count of page ``records``, ``bytes`` and ``sha256``."""
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .option("mode", "FAILFAST")
        .json(f"{folder}/{_MANIFEST_DIR}")
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file``, ``offset`` and ``warc_records.Record`` fields of each page.

    Files are streamed, and corrupt data raises an error.
    """
    folder = files.qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        fs, path = _resolve_filesystem(folder)
        for name, sha256 in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with fs.open_input_stream(
                f"{path}/{name}", compression=None, buffer_size=BLOCK_BYTES
            ) as stream:
                rows = (
                    (name, offset, *record)
                    for offset, record in read_records(stream, sha256)
                )
                for _, chunk in _chunk_by_size(
                    rows, lambda row: len(row[-1] or b"") + _HEADER_BYTES, BLOCK_BYTES
                ):
                    yield map(list, zip(*chunk))

    manifest = read_manifest(spark, folder).select("file", "sha256")
    return map_batches(
        manifest.repartitionByRange(max(manifest.count(), 1), "file"),
        read_files,
        _RECORD_SCHEMA,
    )


def _with_sort_key(pages: DataFrame) -> DataFrame:
    """Add a ``key`` that sorts pages by full URL and is shared only by exact duplicates."""
    page = struct(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
    )
    rows = pages.select(
        page.alias("page"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    rows = rows.withColumns(
        {"size": length("payload").cast("long"), "digest": unhex(sha1("payload"))}
    )
    # Terminate the URL with two NUL bytes and escape embedded ones, so it sorts before any URL it is a prefix of.
    url = replace(coalesce("page.url", lit("")), lit("\0"), lit("\0\1")).cast("binary")
    tiebreaker = unhex(md5(concat(to_json("page").cast("binary"), "digest")))
    return rows.withColumn("key", concat(url, lit(b"\0\0"), tiebreaker))


def _compute_shard_bounds(
    index: DataFrame, layout: ArchiveLayout, materialize: Materializer
) -> list[bytes]:
    """Return boundary keys that split the records into ranges of roughly equal size.

    Spark's own range partitioning isn't used because its sampling differs between runs.
    """
    weight = col("size") + _HEADER_BYTES
    total = index.agg(F.sum(weight)).first()[0] or 0
    num_shards = min(
        max(-(-total // layout.shard_bytes), layout.least_shards), layout.most_shards
    )
    sample = index.filter(
        deterministic_uniform("shards", "key") * total
        < weight * (num_shards * _SAMPLES_PER_SHARD)
    )
    keys = materialize(sample.select("key").distinct())
    num_keys = keys.count()
    split_positions = {num_keys * shard // num_shards for shard in range(1, num_shards)}

    def extract_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield the shortest prefix of each boundary key that distinguishes it from the previous key."""
        previous_key = b""
        for position, key in enumerate(
            key for batch in batches for key in batch["key"].to_pylist()
        ):
            if position in split_positions:
                yield [[key[: len(commonprefix([previous_key, key])) + 1]]]
            previous_key = key

    bounds = map_batches(
        keys.coalesce(1).sortWithinPartitions("key"), extract_bounds, "bound binary"
    )
    return sorted(bounds.toArrow()["bound"].to_pylist())


def _build_gzip_members(pages: DataFrame, bounds: list[bytes], date: str) -> DataFrame:
    def build_member(row: dict) -> bytes:
        page = PageIdentity(**row["page"])
        original = row["original"] and PageIdentity(**row["original"])
        return build_page_member(
            page, row["payload"], None if original == page else original, date
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "payload"):
            rows = batch.to_pylist()
            yield [
                [bisect_right(bounds, row["key"]) for row in rows],
                batch["key"],
                list(map(build_member, rows)),
            ]

    return map_batches(
        pages.select("key", "page", "original", "payload"),
        encode,
        "shard int, key binary, member binary",
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ArchiveLayout
) -> Iterator[list]:
    fs, path = _resolve_filesystem(folder)
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["member"])
    )
    for shard, records in groupby(rows, itemgetter(0)):
        members = (member.as_py() for _, member in records)
        for file_index, chunk in _chunk_by_size(
            members, len, layout.file_bytes - _HEADER_BYTES
        ):
            name = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
            file_stats = _write_file(
                fs, f"{path}/{name}", build_warcinfo_member(name, layout.date), chunk
            )
            yield [[value] for value in (name, *file_stats)]


def _write_file(
    fs: FileSystem, path: str, warcinfo: bytes, members: Iterable[bytes]
) -> tuple[int, int, str]:
    """Write to a temporary path unique to this attempt, then rename. Return the member count, size and digest."""
    tmp_path = f"{path}.{uuid4().hex}.open"
    digest = hashlib.sha256(warcinfo)
    count = 0
    with fs.open_output_stream(
        tmp_path, compression=None, buffer_size=BLOCK_BYTES
    ) as stream:
        size = stream.write(warcinfo)
        for count, member in enumerate(members, start=1):
            size += stream.write(member)
            digest.update(member)
    fs.move(tmp_path, path)
    return count, size, digest.hexdigest()


def _chunk_by_size(
    items: Iterable, size_of: Callable, max_size: int
) -> Iterator[tuple[int, Iterator]]:
    """Group consecutive items into numbered chunks of at most ``max_size``. An oversized item gets its own chunk."""
    chunk_index = chunk_size = 0

    def assign_chunk(item) -> int:
        nonlocal chunk_index, chunk_size
        if chunk_size and chunk_size + size_of(item) > max_size:
            chunk_index, chunk_size = chunk_index + 1, 0
        chunk_size += size_of(item)
        return chunk_index

    return groupby(items, assign_chunk)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-qualified folder. The two name some URI schemes differently."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)
