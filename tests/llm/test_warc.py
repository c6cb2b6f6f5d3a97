"""WARC read and write tests. All pages and URLs are synthetic."""

from __future__ import annotations

import struct
from collections import Counter

import pytest
import zstandard

from panelrisk.llm.warc import (
    ArchiveParams,
    payload_index,
    read_archives,
    write_archives,
)
from panelrisk.llm.warc_format import read_frames
from panelrisk.sources.tables import create_local_dataframe
from tests.llm.corpus import to_multiset, generate_words, add_conflicting_columns

BOILERPLATE = " ".join(generate_words(150, 0))


def make_html_page(seed: int, num_words: int = 30) -> str:
    return f"<html><nav>{BOILERPLATE}</nav><p>{' '.join(generate_words(num_words, seed))}</p></html>"


def round_trip_archives(
    spark, rows: list[tuple], base_dir, params: ArchiveParams = ArchiveParams()
):
    pages = add_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )
    write_archives(pages, str(base_dir / "out"), params)
    return read_archives(spark, str(base_dir / "out"))


def test_records_decompress_independently_with_embedded_dictionary(spark, tmp_path):
    rows = [(i, f"https://example.com/{i}", make_html_page(i)) for i in range(300)]
    records = round_trip_archives(
        spark, rows, tmp_path, ArchiveParams(archive_bytes=20_000)
    ).collect()
    assert (
        sorted((row.page_id, row.url, bytes(row.payload).decode()) for row in records)
        == rows
    )

    files = {
        file.name: file.read_bytes() for file in (tmp_path / "out").glob("*.warc.zst")
    }
    assert len(files) > 3
    size_without_dictionary = 0
    for row in records:
        data = files[row.archive.rpartition("/")[2]]
        magic, length = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + length])
        )
        frame = data[row.offset : row.offset + row.length]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and record.endswith(row.payload + b"\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(record))
    assert sum(row.length for row in records) < 0.6 * size_without_dictionary

    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(data, read_across_frames=True)
        .read()
    )
    assert decompressed == b"".join(
        record for _, _, record in read_frames(memoryview(data))
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(read_frames(memoryview(data[:-20])))


def test_revisit_records_and_edge_case_rows_round_trip(spark, at_scale, tmp_path):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    large_page = make_html_page(1, 200_000) + "\r\n\r\nWARC/1.1\r\n\x00"
    rows = [(i, f"u{i}", at_threshold) for i in (*range(50), None)] + [
        (49, "u49", at_threshold),
        (3, "u3", at_threshold),
    ]
    rows += [
        (60, "a", below_threshold),
        (61, "b", below_threshold),
        (62, None, None),
        (63, "c d\r\nWARC-Type: x", ""),
        (-64, "", large_page),
    ]
    records = round_trip_archives(spark, rows, tmp_path)
    expected = [(i, 1000, "revisit", 49) for i in (*range(49), None, 3)] + [
        (49, 1000, "response", None)
    ] * 2
    sizes = {60: 999, 61: 999, 62: 0, 63: 0, -64: len(large_page.encode())}
    expected += [(i, size, "response", None) for i, size in sizes.items()]
    assert to_multiset(payload_index(records).drop("payload_digest")) == Counter(
        expected
    )
    by_id = {row.page_id: row for row in records.collect()}
    assert (by_id[62].url, by_id[63].url) == (
        "about:blank",
        "c%20d%0D%0AWARC-Type:%20x",
    )
    assert by_id[-64].payload == large_page.encode() and by_id[0].payload is None


@pytest.mark.parametrize("rows", [[], [(0, None, None)]])
def test_handles_input_too_small_for_dictionary_training(spark, tmp_path, rows):
    assert [
        row.page_id
        for row in payload_index(round_trip_archives(spark, rows, tmp_path)).collect()
    ] == [0] * len(rows)
