"""Parse an archived HTTP response into its status, headers, page text and links."""

import codecs
import re
import zlib
from dataclasses import dataclass, field
from html import unescape

MAX_BODY_BYTES = 2**28
HTML_TYPES = ("text/html", "application/xhtml+xml")

# HTML elements that start a new line, and the URL attribute of each linking element.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "iframe": "src",
    "img": "src",
    "link": "href",
}

# Unclosed markup matches to the end of the page, which keeps the scan linear.
_MARKUP = re.compile(
    r"""<(?:
        (?i:(script|style|template|title)(?![^\s/>])[^>]*+>?(.*?)(?:</\1\s*>|\Z))
        | (/?[a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
        | !--.*?(?:-->|\Z)
        | [!?][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{10,};?")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


def parse_header_fields(head: str) -> list[tuple[str, str]]:
    """Parse HTTP or WARC headers into ordered (name, value) pairs, skipping the start line and joining folded lines."""
    unfolded = (
        _HEADER_CONTINUATION.sub(" ", head) if "\n " in head or "\n\t" in head else head
    )
    lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]


def headers_to_dict(fields: list[tuple[str, str]]) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


@dataclass
class Page:
    """A page's visible text (one line per block element), title, meta tags and unresolved links."""

    text: str = ""
    title: str | None = None
    metas: dict[str, str] = field(default_factory=dict)
    links: list[dict[str, str]] = field(default_factory=list)


@dataclass(frozen=True)
class Response:
    """An HTTP response. A block with no leading status line is treated entirely as payload."""

    status: int | None
    headers: list[tuple[str, str]]
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response":
        status_match = _STATUS_LINE.match(block[:32].decode("latin-1"))
        if not status_match:
            return cls(None, [], block)
        head, *payload = _BLANK_LINE.split(block, maxsplit=1)
        return cls(
            int(status_match[1]),
            parse_header_fields(head.decode("latin-1")),
            b"".join(payload),
        )

    def page(self) -> Page | None:
        """Parse the payload as a page, or return None if it isn't text. Raises ``ValueError`` if decompression fails."""
        headers = headers_to_dict(self.headers)
        content_type = headers.get("content-type", "")
        media_type = content_type.partition(";")[0].strip().lower()
        if media_type not in (*HTML_TYPES, "text/plain", ""):
            return None
        body = (
            _decode_chunked(self.payload)
            if "chunked" in headers.get("transfer-encoding", "").lower()
            else self.payload
        )
        body = _decompress(body, headers.get("content-encoding", "").lower())
        if not media_type and not body.lstrip().startswith(b"<"):
            return None
        text = _decode_body(body, content_type)
        return Page(text) if media_type == "text/plain" else parse_html(text)


def parse_html(html: str) -> Page:
    """Parse HTML, tolerating malformed markup. Scripts, styles, templates and comments are excluded from the text."""
    page = Page()
    parts = _MARKUP.split(html.replace("\0", "\ufffd"))
    fragments, anchor = [parts[0]], None
    for raw_tag, raw_text, tag, attributes, text in zip(
        *(parts[start::5] for start in range(1, 6)), strict=True
    ):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in BLOCK_ELEMENTS:
                fragments.append("\0")
            elif tag == "/a" and anchor:
                link, start = anchor
                link["text"], anchor = (
                    _normalise_whitespace(
                        "".join(fragments[start:]).replace("\0", " ")
                    ),
                    None,
                )
            elif tag in LINK_ATTRIBUTES and (
                url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[tag])
            ):
                page.links.append({"element": tag, "url": url})
                anchor = (page.links[-1], len(fragments)) if tag == "a" else anchor
            elif tag == "meta" and "content" in (
                meta_attrs := _parse_attributes(attributes)
            ):
                name = (
                    meta_attrs.get("name")
                    or meta_attrs.get("property")
                    or meta_attrs.get("http-equiv", "")
                )
                page.metas.setdefault(name.lower(), meta_attrs["content"])
        elif raw_tag and raw_tag.lower() == "title" and page.title is None:
            page.title = _normalise_whitespace(raw_text)
        fragments.append(text)
    lines = (
        _normalise_whitespace(line) for line in "".join(fragments).split("\0") if line
    )
    page.text = "\n".join(filter(None, lines))
    return page


def _unescape_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


def _normalise_whitespace(text: str) -> str:
    text = _unescape_entities(text)
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _parse_attributes(source: str) -> dict[str, str]:
    pairs = (
        (name.lower(), "".join(values))
        for name, *values in reversed(_ATTRIBUTE.findall(source))
    )
    # Only unescape entities that end in a semicolon, to preserve query strings like "?a=1&copy=2".
    return {
        name: (
            re.sub(r"&#?\w+;", lambda match: _unescape_entities(match[0]), value)
            if "&" in value
            else value
        )
        for name, value in pairs
    }


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Crawlers often store a decoded body but keep the original header, so such bodies are returned unchanged.
    """
    chunks, pos = [], 0
    while (size_match := _CHUNK_SIZE.match(payload, pos)) and (
        length := int(size_match[1], 16)
    ):
        pos = size_match.end() + length
        chunks.append(payload[size_match.end() : pos])
    return b"".join(chunks) if chunks or size_match else payload


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not body:
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    # Try gzip or zlib first, then fall back to the raw deflate stream that some servers send.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                body, MAX_BODY_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > MAX_BODY_BYTES:
            raise ValueError(f"the body unpacks to more than {MAX_BODY_BYTES} bytes")
        return decompressed
    raise ValueError(f"damaged {encoding} content")


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using the charset from the BOM, Content-Type header or page (in that order), falling back to UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for charset in (
        bom_charsets
        or _CHARSET.findall(content_type)
        or _CHARSET.findall(body[:1024].decode("latin-1"))
    ):
        try:
            codec = codecs.lookup(charset).name
            # Browsers treat both ASCII and ISO-8859-1 as Windows-1252.
            text = body.decode(
                "cp1252" if codec in ("ascii", "iso8859-1") else codec, "replace"
            )
            return text if codec == "utf-8" else text.encode(errors="replace").decode()
        except (LookupError, ValueError):
            continue
    return body.decode(errors="replace")
