"""Arrow UDFs for parsing RSS items and HTML paragraphs.

Spark cannot check that XML is well-formed without failing the task, and cannot decode HTML character references.
"""

import html
import re
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from wickwire.functions.columns import ColumnOrName

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22

# Code points with the Unicode White_Space property.
_SPACES = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _SPACES))

# Maps each output field to the RSS item child element it is read from.
_ITEM_CHILDREN = {
    "url": "link",
    "title": "title",
    "pub_date": "pubDate",
    "category": "category",
    "creator": "dc:creator",
}

# Matches the rest of a tag after its name. Quoted attribute values may contain `>`, and the page may be truncated.
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+>?"""
_MARKUP = re.compile(
    rf"""<(?:
        (?P<paragraph>/?p)(?=[\s/>]){_TAG_REST}
      | (?P<hidden>script|style)(?=[\s/>]){_TAG_REST}.*?(?:</(?P=hidden)(?=[\s/>])[^>]*+>?|\Z)
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | /?[a-z]{_TAG_REST}
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)


def _child_text(item: Element, name: str) -> str | None:
    for child in item:
        if child.tag == name:
            return "".join(child.itertext()).strip(WHITE_SPACE)
    return None


def parse_items(document: str | None) -> list[dict[str, str | None]] | None:
    """Return the fields of each RSS item in document order, or None if the document is not well-formed XML."""
    if document is None:
        return None
    # Namespace processing is disabled, so feeds with an undeclared `dc:` prefix still parse.
    parser = expat.ParserCreate()
    builder = TreeBuilder()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    items = builder.close().iter("item")
    return [
        {field: _child_text(item, tag) for field, tag in _ITEM_CHILDREN.items()}
        for item in items
    ]


def parse_paragraphs(page: str | None) -> list[str]:
    """Extract the trimmed text from each `<p>` up to the next `<p>`, `</p>` or the end of the page."""
    paragraphs: list[list[str]] = []
    in_paragraph, position = False, 0
    for match in _MARKUP.finditer(page or ""):
        if in_paragraph:
            paragraphs[-1].append(page[position : match.start()])
        position = match.end()
        if match["paragraph"]:
            in_paragraph = not match["paragraph"].startswith("/")
            if in_paragraph:
                paragraphs.append([])
    if in_paragraph:
        paragraphs[-1].append(page[position:])
    return [
        "".join(map(_unescape_html, fragments)).strip(WHITE_SPACE)
        for fragments in paragraphs
    ]


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integer strings with thousands of digits. Eight are enough to detect an invalid code point.
        return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _items_of_batch(documents: pa.Array) -> pa.Array:
    item_type = pa.struct([(field, pa.string()) for field in _ITEM_CHILDREN])
    return pa.array(
        [parse_items(document.as_py()) for document in documents], pa.list_(item_type)
    )


def _paragraphs_of_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [parse_paragraphs(page.as_py()) for page in pages], pa.list_(pa.string())
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit. Documents are never split.

    A worker holds both a batch and its parsed output in memory, which takes several times Spark's default batch size
    of 64 MB. The setting is not restored, because Spark only reads it when a plan executes.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def rss_items(document: ColumnOrName) -> Column:
    fields = ", ".join(f"{field}: string" for field in _ITEM_CHILDREN)
    return arrow_udf(_items_of_batch, f"array<struct<{fields}>>")(document)


def html_paragraphs(page: ColumnOrName) -> Column:
    return arrow_udf(_paragraphs_of_batch, "array<string>")(page)
