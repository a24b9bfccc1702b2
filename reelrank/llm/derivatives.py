"""Web archive derivatives: a metadata record and a plain-text conversion record for each WARC response.

Both reference the response by its record id, target URI and date, copy its digests and have their own digest.
The metadata record also references its conversion record and stores all source WARC and HTTP headers as JSON.
Responses are converted within their partition, without a shuffle.
"""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.batches import SLICE_SIZE, slices_by_size, get_offsets
from reelrank.llm.texts import sanitise_text
from reelrank.llm.warc import RECORD_SCHEMA, VERSION_LINE
from reelrank.llm.web_content import Response, headers_to_dict, parse_header_fields

DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Maps each derivative header field to the response header field it is copied from.
INHERITED_FIELDS = {
    "WARC-Target-URI": "warc-target-uri",
    "WARC-Date": "warc-date",
    "WARC-Refers-To": "warc-record-id",
    "WARC-Refers-To-Block-Digest": "warc-block-digest",
    "WARC-Refers-To-Payload-Digest": "warc-payload-digest",
}


def build_derivatives(
    records: DataFrame, passthrough_fields: Sequence[str] = ()
) -> DataFrame:
    """Build the derivative records for each response, also copying the headers in ``passthrough_fields``.

    Every response gets a metadata record. It also gets a conversion record if its payload is HTML or plain text,
    even if empty. Payload decoding errors and digest mismatches are reported in the metadata. Records of other
    types or without a header are skipped, a null block is treated as empty, and other columns are ignored.
    Ids and dates are derived from the response, so duplicate responses and task retries produce identical records.
    """
    field_mapping = INHERITED_FIELDS | {
        name: name.lower() for name in passthrough_fields
    }

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_size(
                np.diff(get_offsets(batch["block"])), SLICE_SIZE
            ):
                sources = zip(
                    batch["head"][chunk].to_pylist(),
                    batch["block"][chunk].to_pylist(),
                    strict=True,
                )
                if derived := [
                    record
                    for head, block in sources
                    for record in _derive_records(head, block or b"", field_mapping)
                ]:
                    yield pa.record_batch(
                        list(map(list, zip(*derived, strict=True))),
                        names=["head", "block"],
                    )

    return records.select(sanitise_text("head").alias("head"), "block").mapInArrow(
        derive_batches, RECORD_SCHEMA
    )


def digest_matches(declared_digest: str | None, content: bytes) -> bool | None:
    """Verify content against a base32 or hex digest like ``sha1:...``; return None if it is missing or unsupported."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in DIGEST_ALGORITHMS:
        return None
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _derive_records(
    head: str, block: bytes, field_mapping: dict[str, str]
) -> Iterator[tuple[str, bytes]]:
    fields = parse_header_fields(head)
    headers = headers_to_dict(fields)
    if headers.get("warc-type", "").lower() != "response":
        return
    response = Response.parse(block)
    metadata = {
        "warc_headers": fields,
        "block_length": len(block),
        "block_digest_matches": digest_matches(headers.get("warc-block-digest"), block),
        "http_status": response.status,
        "http_headers": response.headers,
        "payload_length": len(response.payload),
        "payload_digest_matches": digest_matches(
            headers.get("warc-payload-digest"), response.payload
        ),
    }
    try:
        page = response.page()
    except ValueError as error:
        page, metadata["error"] = None, str(error)

    inherited_headers = "".join(
        f"{name}: {headers[key]}\r\n"
        for name, key in field_mapping.items()
        if key in headers
    )
    record_key = (
        head
        if "warc-record-id" in headers
        else head + hashlib.sha256(block).hexdigest()
    )
    metadata_id, text_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, prefix + record_key).urn}>"
        for prefix in ("meta", "text")
    )
    if page:
        metadata |= {"title": page.title, "metas": page.metas, "links": page.links}
    concurrent_to = f"WARC-Concurrent-To: {text_id}\r\n" if page else ""
    yield _build_record(
        "metadata",
        metadata_id,
        inherited_headers + concurrent_to,
        "application/json",
        json.dumps(metadata).encode(),
    )
    if page:
        yield _build_record(
            "conversion",
            text_id,
            inherited_headers,
            "text/plain; charset=utf-8",
            page.text.encode(),
        )


def _build_record(
    warc_type: str, record_id: str, extra_headers: str, content_type: str, block: bytes
) -> tuple[str, bytes]:
    head = (
        f"{VERSION_LINE}WARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\n{extra_headers}"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\n"
        f"Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n"
    )
    return head, block
