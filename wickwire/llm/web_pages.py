"""Parse archived HTTP responses to extract the header and the page's title, links and plain text."""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa

from wickwire.llm.warc import unfold_header

# Guards against decompression bombs.
MAX_DECOMPRESSED_BYTES = 2**28

# HTML elements that start a new line of text, and those whose content is not visible text.
_BLOCK_TAGS = (
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section summary table td th title tr ul"
)
_HIDDEN_TAGS = "script style noscript template"
# Maps HTTP Content-Encoding values to Arrow codec names. Arrow's gzip codec also reads zlib streams.
_CODECS = {
    "gzip": "gzip",
    "x-gzip": "gzip",
    "deflate": "gzip",
    "br": "brotli",
    "zstd": "zstd",
}

_LINE_BREAK_TAGS = frozenset(
    f"{slash}{name}" for name in _BLOCK_TAGS.split() for slash in ("", "/")
)
_LINK_TAGS = frozenset(["a", "area", "link", "img", "iframe"])
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |({"|".join(_HIDDEN_TAGS.split())})(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |(/?[a-z][^\s/<>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>=]++|=)*+)>
        |[!?][^<>]*+>)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_LINK_ATTRIBUTE = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))""", re.IGNORECASE
)
_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})(?:[ ;][^\r\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE | re.ASCII)
_CHARSET_SNIFF_BYTES = 1024


def parse_http_response(block: bytes) -> dict:
    """Parse a response into `http_header`, `payload_start`, and `title`, `links` and `text` or a `problem` code."""
    if not block.startswith(b"HTTP/"):
        return {"payload_start": 0, "problem": "not_http"}
    header_end = _HEADER_END.search(block)
    header = unfold_header(block[: header_end.start()].decode("latin-1"))
    body = block[header_end.end() :]
    metadata = {"http_header": header, "payload_start": header_end.end()}
    fields = {
        name: value.strip()
        for name, _, value in (
            line.partition(":") for line in header.lower().split("\n")
        )
    }
    content_type = fields.get("content-type", "text/html")
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return metadata | {"problem": "not_text"}
    if "chunked" in fields.get("transfer-encoding", ""):
        body = _decode_chunked_body(body)
    if (codec := _CODECS.get(fields.get("content-encoding"))) and (
        body := _decompress_body(body, codec)
    ) is None:
        return metadata | {"problem": "not_unpacked"}
    page = _decode_text(body, content_type)
    return metadata | (
        {"text": page} if content_type.startswith("text/plain") else parse_html(page)
    )


def parse_html(html: str) -> dict:
    """Extract the `title`, unresolved `links` and visible `text` (one line per block). Tolerates malformed HTML."""
    leading_text, *parts = _MARKUP.split(html)
    lines = [[leading_text]]
    links = []
    title = None
    anchor_text = None
    for tag, attributes, text in zip(parts[1::4], parts[2::4], parts[3::4]):
        tag = tag and tag.lower()
        if tag in _LINE_BREAK_TAGS:
            lines.append([])
            if tag == "title" and title is None:
                title = lines[-1]
        elif tag == "/a":
            anchor_text = None
        elif tag in _LINK_TAGS and (url_match := _LINK_ATTRIBUTE.search(attributes)):
            links.append((tag, url_match[url_match.lastindex], label := []))
            if tag == "a":
                anchor_text = label
        if text:
            lines[-1].append(text)
            if anchor_text is not None:
                anchor_text.append(text)
    return {
        "title": _normalize_text(title) if title else None,
        "links": [
            {"tag": tag, "url": _unescape_url(url), "text": _normalize_text(label)}
            for tag, url, label in links
        ],
        "text": "\n".join(filter(None, map(_normalize_text, filter(None, lines)))),
    }


def _normalize_text(texts: list[str]) -> str:
    return " ".join(unescape("".join(texts)).split())


def _unescape_url(url: str) -> str:
    """Unescape only semicolon-terminated HTML entities, since `&copy=1` in an attribute is a query parameter."""
    return (
        re.sub(r"&#?\w+;", lambda match: unescape(match[0]), url).strip()
        if "&" in url
        else url.strip()
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a possibly truncated chunked body, or return it unchanged if it has no chunks.

    Crawlers often dechunk the body without removing the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, codec: str) -> bytes | None:
    content = bytearray()
    try:
        with pa.input_stream(pa.py_buffer(body), codec) as stream:
            while len(content) <= MAX_DECOMPRESSED_BYTES and (
                chunk := stream.read(2**20)
            ):
                content += chunk
    except OSError:
        return None
    return bytes(content) if len(content) <= MAX_DECOMPRESSED_BYTES else None


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode using the charset declared in the header, or else at the start of the page, falling back to UTF-8."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:_CHARSET_SNIFF_BYTES].decode("latin-1")
    )
    try:
        text = body.decode(charset_match[1] if charset_match else "utf-8", "replace")
        text.encode()
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")
