"""Tests for WARC files and their derivatives. All pages and archives, including the malformed ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import time
import zlib
from html.parser import HTMLParser
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import jobs
from reelrank.llm.derivatives import build_derivatives
from reelrank.llm.warc import (
    RECORD_SCHEMA,
    field,
    read_warc,
    build_response_records,
    write_warc,
)
from reelrank.llm.web_content import Response, parse_html
from reelrank.sources.scratch import create_local_df
from tests.llm.corpora import input_rows, random_text, sha256
from tests.support import session_settings, to_tuples

HTML_RESPONSE_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def make_warc_record(record_id, block, warc_type="response", digest=None):
    digest = digest or "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = f"WARC-Type: {warc_type}\r\nwarc-record-id: <urn:test:{record_id}>\r\nX-Note: folded\r\n over two lines\r\n"
    return (
        f"WARC/1.0\r\n{fields}WARC-Block-Digest: {digest}\r\nContent-Length: {len(block)}\r\n",
        block,
    )


def serialize_record(header, block):
    return header.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


class VisibleTextParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.text, self.is_hidden = "", False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.is_hidden = tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.is_hidden = False

    def handle_data(self, data):
        self.text += "" if self.is_hidden else data


def test_each_page_yields_linked_records_with_text_and_digests(
    spark, sample_dir, output_dir
):
    pages = input_rows(sample_dir, "pages", "page_id", "url", "html")
    pages += [(-1, None, None), (-2, "http://a/\r\nWARC-Type: forged", "")]
    pages += [(-3, "http://é/", f"<p>{random_text(0, 600_000)}")]
    captures = create_local_df(
        spark, pages, "id bigint, url string, body string"
    ).repartition(3)
    constant_columns = {
        "date": F.lit("2024-01-01T00:00:00Z"),
        "http_head": F.lit(HTML_RESPONSE_HEADERS),
        "block": F.lit(1),
    }
    captures = captures.withColumns(constant_columns)
    responses = build_response_records(captures, "id", {"Page": F.col("id")})
    source_ids = dict(
        to_tuples(responses.select(field("Page"), field("WARC-Record-ID")))
    )
    rows = jobs.derive_archive(responses, output_dir, ("Page",)).collect()
    derived = {(int(row.page), row.warc_type): row for row in rows}
    assert len({row.record_id for row in rows}) == len(rows) == 2 * len(pages)
    for page_id, url, html in pages:
        metadata = derived[page_id, "metadata"]
        conversion = derived[page_id, "conversion"]
        assert metadata.refers_to == conversion.refers_to == source_ids[str(page_id)]
        assert (
            metadata.concurrent_to == conversion.record_id and metadata.digest_matches
        )
        assert conversion.target_uri == (url and url.replace("\r\n", "%0D%0A"))
        assert conversion.source_payload_digest == f"sha256:{sha256(html or '')}"
        assert conversion.block_digest == f"sha256:{sha256(conversion.content)}"
        assert "".join(conversion.content.split()) == "".join(
            VisibleTextParser(html or "").text.split()
        )
        parsed_metadata = json.loads(metadata.content)
        assert (
            parsed_metadata["block_digest_matches"]
            and parsed_metadata["payload_digest_matches"]
        )
        assert ["Page", str(page_id)] in parsed_metadata["warc_headers"]


def test_write_warc_writes_one_gzip_member_per_record(spark, output_dir):
    records = [
        make_warc_record(0, b""),
        make_warc_record(1, bytes(range(256)) * 3),
        make_warc_record(2, bytes(2**24)),
        make_warc_record(3, b"last"),
    ]
    write_warc(
        create_local_df(spark, [*records, (None, b"no head")], RECORD_SCHEMA).coalesce(
            1
        ),
        output_dir,
    )
    (file,) = Path(output_dir).glob("*.warc.gz")
    assert list(filter(None, gzip_members(file.read_bytes()))) == [
        serialize_record(*record) for record in records
    ]
    assert to_tuples(read_warc(spark, output_dir).select("head", "block")) == records


def test_read_warc_uses_content_length_and_tolerates_junk_and_truncation(
    spark, tmp_path
):
    nested = serialize_record(*make_warc_record(9, b"an archived archive"))
    random_bytes = np.random.default_rng(0).bytes(9000)
    records = [
        make_warc_record(0, b"software: test\r\n", "warcinfo"),
        make_warc_record(1, nested),
        make_warc_record(2, random_bytes),
    ]
    first, second, third = (serialize_record(*record) for record in records)
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, (first, second, third)))
    )
    (tmp_path / "b.warc").write_bytes(
        first + b"junk WARC/1.0\r\nNo: length\r\n\r\n" + second + third[:-104]
    )
    (tmp_path / "notes.txt").write_bytes(first)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        rows = sorted(to_tuples(read_warc(spark, str(tmp_path))))
    assert [row[2:] for row in rows] == [
        *records,
        *records[:2],
        (records[2][0], records[2][1][:-100]),
    ]
    assert [row[1] for row in rows[:3]] == [0, len(first), len(first + second)]
    assert [
        read_warc(spark, str(tmp_path / name)).count()
        for name in ("a.warc.gz", "b.warc")
    ] == [3, 3]


def test_read_warc_handles_uncompressed_records_spanning_splits(spark, tmp_path):
    rng, expected = np.random.default_rng(1), []
    for name in ("a.warc", "b.wet"):
        # Each block embeds a complete record, which a reader starting mid-block would mistake for a top-level one.
        blocks = (
            rng.bytes(size) + serialize_record(*make_warc_record(9, b"\n\n"))
            for size in rng.integers(0, 3000, 20)
        )
        records = [
            make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
        ]
        (tmp_path / name).write_bytes(
            b"".join(serialize_record(*record) for record in records)
        )
        expected += records
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        rows = sorted(to_tuples(read_warc(spark, str(tmp_path))))
    assert [row[2:] for row in rows] == expected


def test_converts_only_response_records_and_reports_errors(spark):
    page = HTML_RESPONSE_HEADERS.encode() + b"\r\n<p>hello"
    records = [
        *[make_warc_record(0, page, digest="sha1:WRONG")] * 2,
        make_warc_record(
            1, b"HTTP/1.1 404 Not Found\r\nContent-Type: image/png\r\n\r\n\x89PNG"
        ),
        make_warc_record(
            2,
            HTML_RESPONSE_HEADERS.encode()
            + b"Content-Encoding: gzip\r\n\r\n\xff\xff not gzip",
        ),
        make_warc_record(3, page, "request"),
        (make_warc_record(4, b"")[0], None),
        (None, page),
    ]
    derived = build_derivatives(
        create_local_df(spark, records, RECORD_SCHEMA).coalesce(1)
    )
    rows = to_tuples(
        derived.select(field("WARC-Refers-To"), field("WARC-Type"), "head", "block")
    )
    expected_types = [(0, "metadata"), (0, "conversion")] * 2 + [
        (1, "metadata"),
        (2, "metadata"),
        (4, "metadata"),
    ]
    assert [row[:2] for row in rows] == [
        (f"<urn:test:{record_id}>", warc_type)
        for record_id, warc_type in expected_types
    ]
    assert rows[:2] == rows[2:4]
    bad_digest, image, corrupt_gzip, empty = (
        json.loads(rows[index][3]) for index in (0, 4, 5, 6)
    )
    assert (
        bad_digest["block_digest_matches"] is False
        and ["X-Note", "folded over two lines"] in bad_digest["warc_headers"]
    )
    assert (
        image["http_status"],
        image["block_digest_matches"],
        image["payload_digest_matches"],
    ) == (404, True, None)
    assert (
        corrupt_gzip["error"] == "damaged gzip content" and empty["http_status"] is None
    )


def test_empty_archive_has_no_derivatives(spark):
    assert (
        jobs.derive_archive(create_local_df(spark, [], RECORD_SCHEMA)).collect() == []
    )


@pytest.mark.parametrize(
    "headers, payload",
    [
        ("Content-Type: text/html; charset=ISO-8859-1", b"<p>caf\xe9 \x80"),
        ("Content-Type: text/html", b"<meta charset='cp1252'>caf\xe9 \x80"),
        ("Content-Type: text/html; charset=hex", b"caf&eacute; &#8364;"),
        ("Content-Type: text/plain", "café €".encode("utf-16")),
        ("Content-Encoding: gzip", gzip.compress("<p>café €".encode(), mtime=0)),
        ("Content-Encoding: deflate", zlib.compress("<p>café €".encode(), wbits=-15)),
        (
            "Transfer-Encoding: chunked",
            b"7;x=y\r\n<p>caf\xc3\r\n5\r\n\xa9 \xe2\x82\xac\r\n0\r\n\r\n",
        ),
        ("Transfer-Encoding: chunked", "<p>café €".encode()),
    ],
)
def test_payloads_are_decompressed_and_decoded(headers, payload):
    assert (
        Response.parse(f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload)
        .page()
        .text
        == "café €"
    )


def test_parse_html_extracts_text_title_meta_tags_and_links():
    page = parse_html(
        """<!DOCTYPE html><TITLE>A &amp; B</TITLE><meta name=Robots content="none"><script>a = "</p>" < 1</script>
        <p title="1 > 0">one <b>t</b>wo<br>1 < 2 &lt;p&gt;<!-- <p>hidden --><li><A HREF='/?a=1&copy=2&amp;b'>a
        <i>link</i></a><img src=x.png><style>never closed"""
    )
    assert (page.text, page.title, page.metas) == (
        "one two\n1 < 2 <p>\na link",
        "A & B",
        {"robots": "none"},
    )
    anchor = {"element": "a", "url": "/?a=1&copy=2&b", "text": "a link"}
    image = {"element": "img", "url": "x.png"}
    assert page.links == [anchor, image]


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<a b='", "<!--", "<script>", "<a href=x>y", "&#9", "9", "<a =   "],
)
def test_pathological_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    parse_html("&#" + unit * 100_000)
    assert time.process_time() - start_time < 5
