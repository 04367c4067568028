"""Byte-exact round-trip tests for WARC archives. All pages, URLs and corruption are synthetic."""

import gzip
import hashlib
import zlib
from base64 import b32encode
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tariffmill.llm.queries import archived_pages
from tariffmill.llm.warc import (
    read_archives,
    read_manifest,
    restore_pages,
    write_archives,
)
from tariffmill.llm.warc_records import RecordBuilder, members, parse_record
from tariffmill.sinks.folders import Folder
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, records, stored, to_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
METADATA_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
ROLLOVER_OPTIONS = {"file_bytes": 20_000, "n_shards": 4}


def make_edge_case_pages() -> list[tuple]:
    bodies = [random_text(i, 20 + 9 * i) for i in range(120)] + [
        random_text(0, 400)
    ] * 70
    bodies += [
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        *EDGE_CASE_TEXTS * 2,
        random_text(1, 400_000),
    ]
    bodies.append("\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n")
    urls = [
        "http://hot.example/",
        None,
        "",
        "http://a.example/日本 語\r\nWARC-Type: revisit",
    ]
    return [
        (i - 5, urls[i % 7] if i % 7 < 4 else f"http://host{i % 11}.example/{i}", html)
        for i, html in enumerate(bodies)
    ]


def expected_metadata(pages: list[tuple]) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    max_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    rows = []
    for page_id, payload in payloads.items():
        is_revisit = len(payload) >= 1000 and max_id_by_payload[payload] != page_id
        type_and_ref = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    return rows


def read_warc_files(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def parse_warc_records(content: bytes) -> list[tuple[dict, bytes]]:
    """Parse a file into (headers, block) pairs per the WARC spec, without the production reader."""
    parsed_records = []
    remaining = gzip.decompress(content)
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert remaining[size : size + 4] == b"\r\n\r\n"
        parsed_records.append((fields, remaining[:size]))
        remaining = remaining[size + 4 :]
    return parsed_records


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("archive") / "with space"
    pages = make_edge_case_pages()
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, [*pages, *pages[:9], (None, None, "no id")])
    )
    write_archives(pages_df, str(folder), **ROLLOVER_OPTIONS)
    return folder


def test_pages_round_trip_byte_for_byte(spark, archive):
    archive_df = read_archives(spark, str(archive))
    assert_same_rows(
        archive_df.select(*METADATA_COLUMNS), expected_metadata(make_edge_case_pages())
    )
    rows_by_id = {row["page_id"]: row for row in records(archive_df)}
    for page_id, _, html in make_edge_case_pages():
        row = rows_by_id[page_id]
        assert rows_by_id.get(row["refers_to"], row)["payload"] == (html or "").encode()
        record_bytes = zlib.decompressobj(31).decompress(
            read_warc_files(archive)[row["file"]][row["offset"] :]
        )
        assert parse_record(record_bytes).page_id == page_id


def test_restore_resolves_html_for_revisit_records(spark, archive):
    restored_df = restore_pages(spark, str(archive)).select("page_id", "html")
    assert_same_rows(
        restored_df,
        [(page_id, html or "") for page_id, _, html in make_edge_case_pages()],
    )


@pytest.mark.parametrize("pages", [[], [(1, "http://a.example/", "one")]])
def test_restores_archive_without_revisit_records(spark, tmp_path, pages):
    write_archives(make_df(spark, PAGE_SCHEMA, pages), str(tmp_path))
    assert to_sorted_tuples(restore_pages(spark, str(tmp_path))) == pages


def test_files_conform_to_warc_spec_and_match_manifest(spark, archive):
    files = read_warc_files(archive)
    manifest = sorted(
        records(read_manifest(spark, str(archive))), key=lambda entry: entry["file"]
    )
    assert {path.name for path in archive.iterdir()} == {*files, "_manifest"}
    assert [entry["file"] for entry in manifest] == list(files)
    assert len(files) > len({entry["shard"] for entry in manifest}) > 2
    url_bounds = [
        entry[column] for entry in manifest for column in ("first_url", "last_url")
    ]
    assert url_bounds == sorted(url_bounds)

    headers_by_id = {}
    for entry, content in zip(manifest, files.values()):
        (warcinfo, _), *pages = parse_warc_records(content)
        assert (warcinfo["WARC-Type"], warcinfo["WARC-Filename"]) == (
            "warcinfo",
            entry["file"],
        )
        assert (len(pages), len(content)) == (entry["n_records"], entry["n_bytes"])
        assert hashlib.sha256(content).hexdigest() == entry["sha256"]
        assert len(content) <= ROLLOVER_OPTIONS["file_bytes"] or len(pages) == 1
        for fields, block in pages:
            digest = b32encode(hashlib.sha1(block).digest()).decode()
            assert fields["WARC-Block-Digest"] == f"sha1:{digest}"
            headers_by_id[fields["WARC-Record-ID"]] = fields
    assert len(headers_by_id) == len(make_edge_case_pages())
    for fields in headers_by_id.values():
        original = headers_by_id[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]


def test_failed_write_is_not_visible_and_retry_is_byte_identical(
    spark, archive, tmp_path, monkeypatch
):
    pages_df = make_df(spark, PAGE_SCHEMA, make_edge_case_pages()[::-1]).repartition(7)
    original_hand_over = Folder.hand_over

    def fail_mid_commit(self, names, target):
        original_hand_over(self, names.limit(2), target)
        raise OSError("the disk is gone")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="the disk is gone"
    ):
        patched.setattr(Folder, "hand_over", fail_mid_commit)
        write_archives(pages_df, str(tmp_path), **ROLLOVER_OPTIONS)
    with pytest.raises(FileNotFoundError):
        read_archives(spark, str(tmp_path))
    write_archives(pages_df, str(tmp_path), **ROLLOVER_OPTIONS)
    assert read_warc_files(tmp_path) == read_warc_files(archive)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_rejects_file_truncated_at_record_boundary(spark, tmp_path):
    write_archives(
        make_df(spark, PAGE_SCHEMA, [(1, "u", "a"), (2, "v", "b")]), str(tmp_path)
    )
    filename, offset = max(
        to_sorted_tuples(read_archives(spark, str(tmp_path)), "file", "offset")
    )
    (tmp_path / filename).write_bytes(read_warc_files(tmp_path)[filename][:offset])
    with pytest.raises(
        PythonException, match="not the file that the manifest describes"
    ):
        read_archives(spark, str(tmp_path)).count()


def test_rejects_corrupt_records():
    member = RecordBuilder("2026-01-01T00:00:00Z", 1).response(1, "u", b"payload")
    with pytest.raises(ValueError, match="cut off"):
        list(members([member, member[:-1]]))
    with pytest.raises(ValueError, match="damaged"):
        parse_record(gzip.decompress(member).replace(b"payload", b"pAyload"))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archives(make_df(spark, PAGE_SCHEMA, []), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()


def test_query_returns_metadata_for_every_input_page(spark, dirty_dir, tmp_path):
    pages = [(row["page_id"], "", row["html"]) for row in stored(dirty_dir, "pages")]
    archive_df = archived_pages(spark, dirty_dir, output_dir=str(tmp_path))
    assert_same_rows(archive_df.select(*METADATA_COLUMNS), expected_metadata(pages))
