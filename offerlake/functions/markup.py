"""Parse offer cards from HTML, the one step for which Spark has no built-in.

Malformed HTML never raises: unmatched end tags are ignored, unclosed elements end with their parent
or the document, truncated tags are dropped, and invalid characters are replaced with U+FFFD.

Selector matching depends only on the tags and classes of an element and its ancestors, and listing pages
repeat a few such nestings many times. Each `Nesting` node is therefore matched once and caches its tag transitions,
so parsing is mostly one dictionary lookup per tag. Link and image tags rarely repeat, so the cache is cleared
after each small chunk of pages, and that chunk's cards are returned to Spark.
"""

import re
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from html import unescape
from html.entities import html5
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from offerlake.functions.columns import ColumnOrName
from offerlake.functions.text import WHITE_SPACE
from offerlake.schemas import TEXT, optional

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Flush a chunk of pages once it reaches this much HTML. The parsed Python objects use many times more memory.
STRETCH_BYTES = 1 << 20

# The HTML elements that never have content.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP = re.compile(
    r"""(<(?: (?i:script)(?=[\s/>])(?:[^<]++|<(?!/(?i:script)))*+[^>]*+>?
            | (?i:style)(?=[\s/>])(?:[^<]++|<(?!/(?i:style)))*+[^>]*+>?
            | /?[a-zA-Z][^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?[^>=]*+)*+>?
            | !--.*?(?:-->|\Z)
            | [!?][^>]*+>? ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?""", re.ASCII
)
# Code points have at most seven decimal digits, so eight are enough to detect an out-of-range reference.
_LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")
_NAMED_REFERENCE = re.compile(r"&([a-zA-Z][a-zA-Z0-9]*+[;=]?)")
_SELECTOR_STEP = re.compile(r"([a-zA-Z][\w-]*)?((?:\.[\w-]+)*)")


class Field(NamedTuple):
    """Extraction rule for a card field: `attribute` of the first `selector` match, or its text if that is None."""

    selector: str
    attribute: str | None = None


@dataclass(slots=True, eq=False)
class Nesting:
    """A tree node representing the tag and classes of an element and its ancestors."""

    name: str = ""
    classes: frozenset[str] = frozenset()
    parent: "Nesting | None" = None
    depth: int = 0
    is_card: bool = False
    # Fields this element populates in its enclosing cards, as (name, attribute) pairs. None means text content.
    supplies: list[tuple[str, str | None]] = field(default_factory=list)
    children: dict[tuple[str, str], "Nesting"] = field(default_factory=dict)
    moves: dict[str, tuple] = field(default_factory=dict)

    def forget(self) -> None:
        """Clear the cached subtree, breaking reference cycles so it is freed without a full garbage collection."""
        stack = [self]
        while stack:
            node = stack.pop()
            stack += node.children.values()
            node.children.clear()
            node.moves.clear()


class Selector:
    """A CSS selector made of tags, classes, descendants and commas, such as `.old .price, div.new .price`."""

    def __init__(self, text: str):
        paths = [
            [_SELECTOR_STEP.fullmatch(step) for step in path.split()]
            for path in text.split(",")
        ]
        if not all(path and all(path) for path in paths):
            raise ValueError(
                f"{text!r}: only tags, classes, descendants and commas are supported"
            )
        self.paths = {
            tuple(
                ((step[1] or "").lower(), frozenset(step[2].split(".")[1:]))
                for step in path
            )
            for path in paths
        }

    def matches(self, element: Nesting) -> bool:
        for path in self.paths:
            steps, node = list(path), element
            while steps and node:
                name, classes = steps[-1]
                if classes <= node.classes and name in ("", node.name):
                    steps.pop()
                elif node is element:
                    break
                node = node.parent
            if not steps:
                return True
        return False


@dataclass
class _CardParser:
    card: Selector
    supplies: Callable[[Nesting], list[tuple[str, str | None]]]

    def read(self, pages: pa.Array, card_type: pa.DataType) -> Iterator[pa.Array]:
        """Parse each page into a list of cards, yielding one Arrow array per chunk of whole pages."""
        root, chunk, chunk_bytes = Nesting(), [], 0
        for page in pages.cast(pa.large_binary()):
            if chunk_bytes >= STRETCH_BYTES:
                root.forget()
                yield pa.array(chunk, pa.list_(card_type))
                chunk, chunk_bytes = [], 0
            html = page.as_py() or b""
            chunk.append(
                self._read_page(root, _MARKUP.split(html.decode(errors="replace")))
            )
            chunk_bytes += len(html)
        root.forget()
        yield pa.array(chunk, pa.list_(card_type))

    def _move(
        self, node: Nesting, markup: str
    ) -> tuple[Nesting, Nesting | None, dict[str, str] | None]:
        """Return the transition for a markup token: the next node, plus any opened element and its attributes."""
        tag = _TAG_NAME.match(markup)
        if (
            not tag
            or markup[-1] != ">"
            or (name := tag[1].lower()) in ("script", "style")
        ):
            return node, None, None
        if markup[1] == "/":
            ancestor = node
            while ancestor and ancestor.name != name:
                ancestor = ancestor.parent
            return node.moves.setdefault(
                markup, (ancestor.parent if ancestor else node, None, None)
            )

        raw_attrs = _ATTRIBUTE.findall(markup, tag.end())
        attributes = {
            key.lower(): _unescape_attribute("".join(value_groups))
            for key, *value_groups in raw_attrs[::-1]
        }
        child_key = (name, attributes.get("class", ""))
        element = node.children.get(child_key)
        if element is None:
            element = node.children[child_key] = Nesting(
                name, frozenset(child_key[1].split()), node, node.depth + 1
            )
            element.is_card, element.supplies = self.card.matches(
                element
            ), self.supplies(element)
        # A trailing slash makes the tag self-closing, unless it belongs to an unquoted attribute value.
        is_empty = name in _VOID_ELEMENTS or (
            markup[-2] == "/" and not (raw_attrs and raw_attrs[-1][-1].endswith("/"))
        )
        return node.moves.setdefault(
            markup, (node if is_empty else element, element, attributes)
        )

    def _read_page(
        self, node: Nesting, tokens: list[str]
    ) -> list[dict[str, str | None]]:
        """Extract a page's cards from its alternating text and markup tokens."""
        cards, open_cards, open_text_fields = [], [], []
        for index in range(1, len(tokens), 2):
            node, opened_element, attributes = node.moves.get(
                tokens[index]
            ) or self._move(node, tokens[index])
            if opened_element is None:
                while open_text_fields and open_text_fields[-1][0] > node.depth:
                    _, card, name, start = open_text_fields.pop()
                    card[name] = _join_text_nodes(tokens[start:index:2])
                while open_cards and open_cards[-1][0] > node.depth:
                    open_cards.pop()
                continue
            for name, attribute in opened_element.supplies:
                for _, card in open_cards:
                    if name not in card:
                        card[name] = attributes.get(attribute)
                        if attribute is None and opened_element is node:
                            open_text_fields.append((node.depth, card, name, index + 1))
            if opened_element.is_card:
                cards.append({})
                if opened_element is node:
                    open_cards.append((node.depth, cards[-1]))
        for _, card, name, start in open_text_fields:
            card[name] = _join_text_nodes(tokens[start::2])
        return cards


def _unescape_text(text: str) -> str:
    """Decode character references. Very long numeric ones are truncated first to stay within Python's digit limit."""
    return (
        unescape(_LONG_NUMERIC_REFERENCE.sub(r"&#0\1", text)) if "&" in text else text
    )


def _unescape_attribute(text: str) -> str:
    """Decode an attribute value. Entity names must match in full and not precede `=`, so `&region=` is not `&reg`."""
    return _unescape_text(
        _NAMED_REFERENCE.sub(
            lambda ref: ref[0] if ref[1] in html5 else f"&amp;{ref[1]}", text
        )
    )


def _join_text_nodes(nodes: list[str]) -> str | None:
    return (
        " ".join(
            [
                text
                for node in nodes
                if (text := _unescape_text(node).strip(WHITE_SPACE))
            ]
        )
        or None
    )


def _make_field_reader(
    card: str, fields: Mapping[str, Field]
) -> Callable[[pa.Array], Iterator[pa.Array]]:
    rules = [
        (Selector(selector), (name, attribute))
        for name, (selector, attribute) in fields.items()
    ]
    parser = _CardParser(
        Selector(card),
        lambda node: [spec for selector, spec in rules if selector.matches(node)],
    )
    return lambda pages: parser.read(
        pages, pa.struct([(name, pa.string()) for name in fields])
    )


def extract_card_fields(
    html: ColumnOrName, card: str, fields: Mapping[str, Field]
) -> Column:
    """Return an array with one struct of raw field values per element matching the `card` selector."""
    return extract_card_fields_by_layout(html, cards=(card, fields))["cards"]


def extract_card_fields_by_layout(
    html: ColumnOrName, **layouts: tuple[str, Mapping[str, Field]]
) -> Column:
    """Return a struct with the `extract_card_fields` result for each layout, a (card selector, fields) pair.

    All layouts share one Python worker, whereas each `extract_card_fields` call uses its own.
    """
    readers = [_make_field_reader(card, fields) for card, fields in layouts.values()]
    schema_fields = [
        StructField(name, ArrayType(StructType(optional(TEXT, *fields))))
        for name, (_, fields) in layouts.items()
    ]

    @F.arrow_udf(StructType(schema_fields))
    def read_cards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for layout_chunks in zip(*[read(pages) for read in readers], strict=True):
                yield pa.StructArray.from_arrays(layout_chunks, list(layouts))

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters, which would parse pages twice.
    return read_cards.asNondeterministic()(html)


def extract_text_by_selector(
    html: ColumnOrName, card: str, named_selectors: Mapping[str, str]
) -> Column:
    """Return, for each card, a map from every `.class` and `.outer .class` selector in it to the matched text.

    The map also includes the text for `named_selectors`, and the card's links under keys prefixed with `href`.
    """
    selectors = {name: Selector(selector) for name, selector in named_selectors.items()}

    def get_field_specs(element: Nesting) -> list[tuple[str, str | None]]:
        scopes, ancestor = {""}, element.parent
        while ancestor and not ancestor.is_card:
            scopes.update(f".{name} " for name in ancestor.classes)
            ancestor = ancestor.parent
        link_specs = (
            [(" ".join(["href", *sorted(element.classes)]), "href")]
            if element.name == "a"
            else []
        )
        text_keys = [
            f"{scope}.{name}"
            for scope in sorted(scopes)
            for name in sorted(element.classes)
        ]
        text_keys += [
            name for name, selector in selectors.items() if selector.matches(element)
        ]
        return link_specs + [(name, None) for name in text_keys]

    parser = _CardParser(Selector(card), get_field_specs)

    @F.arrow_udf("array<map<string, string>>")
    def read_cards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield from parser.read(pages, pa.map_(pa.string(), pa.string()))

    return read_cards.asNondeterministic()(html)
