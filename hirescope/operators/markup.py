"""Element extraction from an HTML column using CSS selectors.

Spark has no parser for markup with unclosed tags, so a single Arrow pass finds the matching
elements and returns their raw text. Cleaning and business rules are left to the caller's column
expressions.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_TOKEN = re.compile(
    r"""
    (<(?:
        !-- (?: -?> | .*? (?:-->|\Z) )                                # a comment,
      | [!?] [^>]*+ >?                                                # a declaration, or
      | (?: (script|style|title|textarea)(?=[\s/>]) | /?[a-z] )       # a tag,
        (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ (?:>|\Z)  # whose values may hold ">"
    ))
    (?(2)( (?: [^<]++ | <(?!/\2[\s/>]) )*+ ))                         # content without markup
    """,
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_TAG = re.compile(r"<(/?)([^\s/>]*)(.*?)>?", re.DOTALL | re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""")
_ENTITY = re.compile(r"&#?\w+;")
_SELECTOR_PART = re.compile(r"""([.#]?)([\w-]+)|\[([\w:-]+)=["']?([^\]"']*)["']?\]""")

# HTML elements that cannot have child elements: void elements, script and style.
_LEAF_TAGS = set(
    "area base br col embed hr img input link meta source track wbr script style".split()
)

# HTML elements whose content is parsed as text, even if it looks like markup.
_TEXT_ONLY_TAGS = {"title", "textarea"}

# HTML elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "head": {"body"},
    "p": set(
        "p div ul ol li dl dt dd h1 h2 h3 h4 h5 h6 hr pre form table tr td th".split()
    ),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"tr", "td", "th"},
    "th": {"tr", "td", "th"},
    "option": {"option"},
}

_MATCH_SCHEMA = (
    StructType().add("start", "integer").add("end", "integer").add("value", "string")
)

# Text uses several times more memory as Python objects, so batches are read in slices of this size.
_SLICE_BYTES = 1 << 19

# Spark sends a worker 10,000 rows per batch, so pages are split into chunks of at most this many
# characters. Spark's own limit on bytes per batch can only be lowered session-wide.
_CHUNK_CHARS = 256


@dataclass(frozen=True)
class ExtractionRule:
    """A rule that extracts the text or an ``attribute`` of elements matching a CSS selector.

    Selectors support tags, ``.class``, ``#id``, ``[name=value]`` and the descendant combinator.
    The result is the first match's value: '' if it has no value, or null if nothing matches. With
    ``every``, the result is an array of all matches. Their ``start`` and ``end`` are tag indices,
    so an element is nested in another if its ``start`` falls within the other's range.
    """

    selector: str
    attribute: str | None = None
    every: bool = False

    @property
    def data_type(self) -> DataType:
        """The Spark data type of the extracted column."""
        return ArrayType(_MATCH_SCHEMA) if self.every else StringType()


def extract_elements(pages: DataFrame, html: str, **rules: ExtractionRule) -> DataFrame:
    """Replace the ``html`` column with one column per rule. Bad HTML never raises or drops a row."""
    passthrough_schema = pages.drop(html).schema
    types = [rule.data_type for rule in rules.values()]
    output_schema = StructType([*passthrough_schema, *map(StructField, rules, types)])
    selectors = [_parse_selector(rule.selector) for rule in rules.values()]

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            # Use a new scanner per batch: it caches tags, which may contain inline images.
            scan = _build_scanner(selectors)
            for row_slice in _slice_by_bytes(batch[html]):
                sub_batch = batch[row_slice]
                columns = [[] for _ in rules]
                for texts, matches in map(
                    scan, _reassemble_pages(sub_batch[html], buffer)
                ):
                    for column, rule, elements in zip(columns, rules.values(), matches):
                        column.append(_extract_values(rule, elements, texts))
                passthrough = sub_batch.filter(
                    pc.equal(sub_batch[html], "")
                ).drop_columns(html)
                arrays = map(pa.array, columns, map(to_arrow_type, types))
                yield pa.record_batch(
                    [*passthrough.columns, *arrays], names=output_schema.names
                )

    return _split_into_chunks(pages, html).mapInArrow(
        extract_from_batches, output_schema
    )


def decode_entities(text: Column) -> Column:
    """Decode the HTML entities in ``text``, removing only one level of escaping."""

    @F.arrow_udf("string")
    def decode_batch(texts: pa.Array) -> pa.Array:
        has_entity = pc.match_substring(texts, "&").fill_null(False)
        encoded = texts.filter(has_entity)
        chunks = (
            map(_decode, encoded[row_slice].to_pylist())
            for row_slice in _slice_by_bytes(encoded)
        )
        decoded = pa.chunked_array(chunks, texts.type).combine_chunks()
        return pc.replace_with_mask(texts, has_entity, decoded)

    return decode_batch(text)


class _Tag(NamedTuple):
    name: str
    opens: bool
    is_leaf: bool = False
    fitting_steps: int = 0
    attributes: dict[str, str] | None = None


@dataclass(slots=True)
class _Element:
    start: int
    end: int
    attributes: dict[str, str]
    code: str | None


def _split_into_chunks(pages: DataFrame, html: str) -> DataFrame:
    """Explode each page into consecutive chunks. Only the empty final one has the other columns."""
    page = F.collate(F.coalesce(html, F.lit("")), "UTF8_BINARY")
    # The pattern matches the empty string exactly once, at the end of the page.
    chunks = F.regexp_extract_all(page, F.lit(f"(?s).{{0,{_CHUNK_CHARS}}}"), 0)
    passthrough = {
        name: F.when(F.col(html) == "", F.col(name))
        for name in pages.drop(html).columns
    }
    return pages.withColumn(html, F.explode(chunks)).withColumns(passthrough)


def _reassemble_pages(chunks: pa.Array, buffer: list[str]) -> Iterator[str]:
    """Yield complete pages from ``chunks``. ``buffer`` holds any partial page for the next call."""
    for chunk in chunks.to_numpy(zero_copy_only=False):
        buffer.append(chunk)
        if not chunk:
            page = "".join(buffer)
            buffer.clear()
            yield page


def _slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices covering all rows, ending each once it reaches ``_SLICE_BYTES``."""
    start = total_bytes = 0
    for end, size in enumerate(pc.binary_length(texts).to_pylist(), 1):
        total_bytes += size or 0
        if total_bytes >= _SLICE_BYTES or end == len(texts):
            yield slice(start, end)
            start, total_bytes = end, 0


def _decode(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are invalid code points anyway.
        return unescape(re.sub(r"&#\d{100,}", "&#0", text))


def _extract_values(
    rule: ExtractionRule, elements: list[_Element], texts: list[str]
) -> list | str | None:
    def get_value(element: _Element) -> str:
        if rule.attribute:
            return element.attributes.get(rule.attribute.lower(), "")
        return element.code or "".join(map(_decode, texts[element.start : element.end]))

    if rule.every:
        return [
            (element.start, element.end, get_value(element)) for element in elements
        ]
    return get_value(elements[0]) if elements else None


def _parse_selector(selector: str) -> list[set[tuple[str, str]]]:
    """Parse a selector into steps, each a set of features that a matching element must have."""
    if (
        not selector.split()
        or _SELECTOR_PART.sub("", " ".join(selector.split())).strip()
    ):
        raise ValueError(f"Unsupported selector: {selector!r}")

    def parse_feature(
        prefix: str, name: str, attribute: str, value: str
    ) -> tuple[str, str]:
        if attribute:
            return attribute.lower(), value
        return {"": ("<", name.lower()), ".": (".", name), "#": ("id", name)}[prefix]

    return [
        {parse_feature(*part) for part in _SELECTOR_PART.findall(step)}
        for step in selector.split()
    ]


def _build_scanner(
    selectors: Sequence[list[set]],
) -> Callable[[str], tuple[list, list]]:
    """Build a function that returns a page's text after each tag and its matches per selector.

    Each selector step is one bit in a bitmask. An open element passes its children a mask of the
    steps they may match: every first step, plus any step that follows one matched by an ancestor.
    """
    steps, first_steps_mask, last_step_masks = [], 0, []
    for selector in selectors:
        first_steps_mask |= 1 << len(steps)
        steps.extend(selector)
        last_step_masks.append(1 << (len(steps) - 1))

    @lru_cache(maxsize=4096)
    def parse_tag(token: str) -> _Tag:
        slash, name, raw_attributes = _TAG.fullmatch(token).groups()
        name = name.lower()
        if slash or name[0] in "!?":
            return _Tag(name, opens=False)
        attributes = {
            key.lower(): _ENTITY.sub(lambda entity: _decode(entity[0]), "".join(value))
            for key, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
        }
        classes = (
            (".", class_name) for class_name in attributes.get("class", "").split()
        )
        features = {("<", name), *classes, *attributes.items()}
        step_mask = sum(
            1 << bit for bit, required in enumerate(steps) if required <= features
        )
        is_leaf = name in _LEAF_TAGS or bool(_SELF_CLOSING.search(raw_attributes))
        return _Tag(name, True, is_leaf, step_mask, attributes)

    def scan(page: str) -> tuple[list[str], list[list[_Element]]]:
        # Splitting yields three capture groups per token, then the text up to the next token.
        parts = _TOKEN.split(page)
        tags = map(parse_tag, parts[1::4])
        raw_texts = parts[3::4]
        texts = parts[4::4]
        stack = [("", first_steps_mask, None)]
        open_count = defaultdict(int)
        matches = []
        for i, (name, is_start_tag, is_leaf, step_mask, attributes) in enumerate(tags):
            # A start tag pops the elements it implicitly closes; an end tag pops to its start tag.
            while (
                (name in _IMPLICITLY_CLOSED_BY.get(stack[-1][0], ()))
                if is_start_tag
                else open_count[name]
            ):
                closed_name, _, element = stack.pop()
                open_count[closed_name] -= 1
                if element:
                    element.end = i
                if closed_name == name:
                    break
            if is_start_tag:
                if name in _TEXT_ONLY_TAGS and raw_texts[i] is not None:
                    texts[i], raw_texts[i] = raw_texts[i], None
                allowed, element = stack[-1][1], None
                if matched := allowed & step_mask:
                    element = _Element(
                        i, i if is_leaf else len(texts), attributes, raw_texts[i]
                    )
                    matches.append((matched, element))
                if not is_leaf:
                    stack.append((name, allowed | matched << 1, element))
                    open_count[name] += 1
        return texts, [
            [node for matched, node in matches if matched & mask]
            for mask in last_step_masks
        ]

    return scan
