"""Tests for WARC bundles. The pages are synthetic, and one bundle is deliberately corrupted."""

from __future__ import annotations

import io
import random
import struct
from datetime import UTC, datetime

import pandas as pd
import pytest
import zstandard
from pyspark.errors import PythonException

from staylift.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from staylift.llm.warc.archive import (
    fetch_records,
    read_archive,
    read_index,
    resolve_revisits,
    write_archive,
)
from staylift.session import create_local_df
from tests.llm.support import sort_rows, generate_random_words, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows

SHARED_TEXT = "é" * 500
PAGES = [
    *[
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/é\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    ],
    *[
        (4, "u", SHARED_TEXT),
        (5, "u", SHARED_TEXT),
        (5, "u", SHARED_TEXT),
        (None, "u", SHARED_TEXT),
        (6, "u", "long " * 600_000),
    ],
    *[
        (
            page_id,
            f"u{page_id}",
            " ".join(generate_random_words(random.Random(page_id), 80)),
        )
        for page_id in range(10, 70)
    ],
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "page_id bigint, url string, html string"
        ).coalesce(2)
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    captured_at = datetime(2025, 7, 1, tzinfo=UTC)
    write_archive(
        create_pages_df(spark, PAGES),
        str(archive_dir),
        captured_at,
        frame_bytes=3000,
        bundle_bytes=4000,
    )
    (archive_dir / "bundles/of-a-lost-task.warc.zst").write_bytes(b"half")
    return archive_dir


def test_edge_case_rows_round_trip(spark, crowded, archive):
    records_df = resolve_revisits(read_archive(spark, str(archive)))
    expected = [
        (page_id, (html or "").encode(), 5 if page_id in (4, None) else None)
        for page_id, _, html in PAGES
    ]
    assert collect_sorted_rows(
        records_df.select("page_id", "payload", "refers_to")
    ) == sort_rows(expected)
    assert dict(
        collect_sorted_rows(records_df.where("page_id < 4").select("page_id", "url"))
    ) == {
        1: "about:blank",
        2: "about:blank",
        3: "http://a.example/%C3%A9%0D%0AWARC-Type:%20x",
    }


def test_bundles_use_seekable_zstd_format_and_index_locates_records(spark, archive):
    index_pdf = read_index(spark, str(archive)).toPandas()
    assert (
        index_pdf.bundle.nunique() > 2
        and index_pdf.frame.max() > 0
        and index_pdf["offset"].max() > 0
    )
    for bundle_name, entries_pdf in index_pdf.groupby("bundle"):
        data = (archive / "bundles" / bundle_name).read_bytes()
        num_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
        assert (descriptor, magic) == (0, 0x8F92EAB1)
        stream, frames = io.BytesIO(data), []
        for compressed_size, decompressed_size in struct.iter_unpack(
            "<II", data[-9 - 8 * num_frames : -9]
        ):
            frames.append(zstandard.decompress(stream.read(compressed_size)))
            assert len(frames[-1]) == decompressed_size
        assert stream.read(8) == struct.pack("<II", 0x184D2A5E, 8 * num_frames + 9)
        assert zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        ).read() == b"".join(frames)
        for entry in entries_pdf.itertuples():
            record = frames[entry.frame][entry.offset : entry.offset + entry.length]
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert (
                f"WARC-Record-ID: {entry.record_id}\r\nWARC-Date: 2025-07-01T00:00:00Z".encode()
                in record
            )


def test_fetches_individual_records_by_id(spark, archive):
    requested_df = read_index(spark, str(archive)).where("page_id IN (3, 20, 21, 69)")
    records_df = fetch_records(requested_df.union(requested_df), str(archive)).select(
        "page_id", "payload"
    )
    assert collect_sorted_rows(records_df) == [
        (page_id, html.encode())
        for page_id, _, html in PAGES
        if page_id in (3, 20, 21, 69)
    ]


def test_rejects_archive_overwrite_and_detects_truncated_bundle(spark, tmp_path):
    [entry] = write_archive(create_pages_df(spark, PAGES[-1:]), str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_archive(create_pages_df(spark, []), str(tmp_path))
    bundle_path = tmp_path / "bundles" / entry.bundle
    bundle_path.write_bytes(bundle_path.read_bytes()[:-3])
    with pytest.raises(PythonException, match="seek table"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(create_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert resolve_revisits(read_archive(spark, str(tmp_path))).isEmpty()


def test_job_matches_reference_sql_with_skewed_payloads(
    spark, crowded, small_dir, tmp_path
):
    pages_pdf = pd.read_parquet(f"{small_dir}/pages.parquet")
    for remainder, html in enumerate([SHARED_TEXT, SHARED_TEXT, "x" * 999, None]):
        pages_pdf.loc[pages_pdf.page_id % 6 == remainder, "html"] = html
    pages_pdf.to_parquet(tmp_path / "pages.parquet")
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), tmp_path, ARCHIVED_PAGES_SQL
    )
