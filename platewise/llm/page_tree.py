"""Parse possibly malformed HTML into a tree of block-level elements and text blocks."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple

# Traversal is recursive, so deeper trees are flattened. Elements beyond this depth whose subtree height exceeds
# `_FRAME_HEIGHT` are unwrapped, i.e. replaced by their children.
MAX_DEPTH = 64
_FRAME_HEIGHT = 32

# Tags grouped by their effect on text flow.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article div form main section".split())
_LANDMARK_TAGS = frozenset(("main", "article", "h1"))
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
_ROOT_TAGS = frozenset(("html", "head", "body"))
_PHRASING_TAGS = _INLINE_TAGS | frozenset(
    "audio button canvas label object select svg video".split()
)

# For elements with optional end tags, maps a start tag to the open tags it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Tags and keywords (in a class, id or role attribute) that mark an element as boilerplate or content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_ADVERT_CLASS = re.compile(
    r"""class=["']?(?:[\w -]*[ _-])?(?:ads?|advert(?:isement)?|promo|sponsored)(?![^\W_])"""
)

# Headings of comment and related-content sections in English, German, French and Spanish, with an optional count.
_BOILERPLATE_HEADING = re.compile(
    r"[\d\W]*(?:(?:readers?'? )?comments?|replies|related (?:articles|posts|stories)|kommentare?|commentaires?"
    r"|comentarios?)[\d\W]*",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS = re.compile(r"(?:has|is|no|with|tag|category)[-_]")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(r"[^\W_]*\d[^\W\d_][^\W_]*")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Role(IntEnum):
    """An element's classification based on its markup. `FURNITURE` means boilerplate."""

    UNKNOWN = 0
    CONTENT = 1
    FURNITURE = 2


class TextBlock(NamedTuple):
    """A block of text with its index in document order and its count of link characters."""

    position: int
    text: str
    link_chars: int


@dataclass
class Element:
    """A block-level element. `name` is its first class, falling back to its id, with numeric suffixes removed."""

    tag: str
    name: str = ""
    role: Role = Role.UNKNOWN
    children: list["Element | Block"] = field(default_factory=list)


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }


def _is_hidden(raw_attrs: str) -> bool:
    if "hidden" not in raw_attrs and "none" not in raw_attrs:
        return False
    attrs = _parse_attributes(raw_attrs)
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attrs.get("style", "")))
    )


def _create_element(tag: str, raw_attrs: str) -> Element:
    if not raw_attrs:
        return Element(
            tag, role=Role.FURNITURE if tag in _BOILERPLATE_TAGS else Role.UNKNOWN
        )
    attrs = _parse_attributes(raw_attrs)
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    names = [name for name in names if not _STATE_CLASS.match(name)]
    words = {
        word.lower()
        for word in _NAME_WORD.findall(_GENERATED_NAME.sub("", " ".join(names)))
    }
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS or _is_hidden(raw_attrs):
        role = Role.FURNITURE
    else:
        role = Role.CONTENT if words & _CONTENT_WORDS else Role.UNKNOWN
    return Element(tag, re.sub(r"[-_]\d+", "", names[0])[:64] if names else "", role)


class _TreeBuilder:
    """Builds an element tree from tags and text in document order."""

    def __init__(self) -> None:
        self.open = [Element("body")]
        self.depth = 1
        self._open_tags: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._blocks = self._link_chars = 0
        self._in_link = False

    def text(self, raw: str) -> None:
        fragment = (
            html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw)) if "&" in raw else raw
        )
        self._pieces.append(fragment)
        self._link_chars += len(fragment) if self._in_link else 0

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.open[-1].children.append(
                TextBlock(self._blocks, text, min(self._link_chars, len(text)))
            )
            self._blocks += 1
            if self.open[-1].tag in HEADING_TAGS - {
                "h1"
            } and _BOILERPLATE_HEADING.fullmatch(text):
                container = self.open[-2]
                if container.tag in ("div", "section") and len(container.children) == 1:
                    container.role = Role.FURNITURE
        self._pieces, self._link_chars = [], 0

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _INLINE_TAGS and (
            tag == "img"
            or not (_is_hidden(raw_attrs) or _ADVERT_CLASS.search(raw_attrs))
        ):
            self._in_link |= tag == "a" and "href" in raw_attrs.lower()
            return
        self.end_block()
        if (
            tag in _VOID_TAGS
            or tag in _ROOT_TAGS
            or raw_attrs.endswith(('"/', " /"))
            or raw_attrs == "/"
        ):
            return
        tags_to_close = (
            () if tag in _PHRASING_TAGS else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        )
        while self.open[-1].tag in tags_to_close:
            self._close()
        element = _create_element(tag, raw_attrs)
        self.open[-1].children.append(element)
        self.open.append(element)
        self._open_tags[tag] += 1
        self.depth = max(self.depth, len(self.open))

    def end(self, tag: str) -> None:
        if tag in _INLINE_TAGS and self.open[-1].tag != tag:
            self._in_link &= tag != "a"
            return
        self.end_block()
        self._in_link = False
        if self._open_tags[tag]:
            while self.open[-1].tag != tag:
                self._close()
            self._close()

    def _close(self) -> None:
        self._open_tags[self.open.pop().tag] -= 1


def _is_redundant_container(element: Element) -> bool:
    """Return whether an element wraps a single child with the same tag, name and role, or is a plain div around one div."""
    if len(element.children) != 1 or isinstance(
        child := element.children[0], TextBlock
    ):
        return False
    signature = element.tag, element.name, element.role
    return (
        signature == (child.tag, child.name, child.role)
        or signature == ("div", "", Role.UNKNOWN)
        and child.tag == "div"
    )


def _collapse_chains(body: Element) -> dict[int, int]:
    """Replace each redundant container with its only child. Return subtree heights keyed by `id(element)`."""
    elements, heights = [body], {}
    for element in elements:
        elements.extend(
            child for child in element.children if isinstance(child, Element)
        )
    for element in reversed(elements):
        element.children = [
            (
                child.children[0]
                if isinstance(child, Element) and _is_redundant_container(child)
                else child
            )
            for child in element.children
        ]
        child_heights = (
            heights[id(child)]
            for child in element.children
            if isinstance(child, Element)
        )
        heights[id(element)] = 1 + max(child_heights, default=0)
    return heights


def _reduce_depth(body: Element) -> None:
    """Collapse redundant containers, then unwrap elements beyond `MAX_DEPTH` that still have tall subtrees.

    Boilerplate and landmarks are preserved unless nested in another element of the same kind beyond that depth.
    """
    heights = _collapse_chains(body)
    stack: list[tuple[Element, int, frozenset[str | Role]]] = [
        (body, 1, _LANDMARK_TAGS | {Role.FURNITURE})
    ]
    while stack:
        parent, depth, preserved_kinds = stack.pop()
        pending_children, parent.children = parent.children[::-1], []
        while pending_children:
            child = pending_children.pop()
            if isinstance(child, Element) and heights[id(child)] > _FRAME_HEIGHT:
                kind = child.role if child.role == Role.FURNITURE else child.tag
                if depth >= MAX_DEPTH and kind not in preserved_kinds:
                    pending_children.extend(reversed(child.children))
                    continue
                stack.append(
                    (
                        child,
                        depth + 1,
                        (
                            preserved_kinds
                            if depth < MAX_DEPTH
                            else preserved_kinds - {kind}
                        ),
                    )
                )
            parent.children.append(child)


def _iter_until_boilerplate(element: Element) -> Iterator[Element]:
    """Yield descendant elements. Boilerplate elements are yielded, but their subtrees are skipped."""
    for child in element.children:
        if isinstance(child, Element):
            yield child
            if child.role != Role.FURNITURE:
                yield from _iter_until_boilerplate(child)


def _count_prose_chars(node: Element | TextBlock) -> int:
    """Count characters, excluding links, headings and nested boilerplate."""
    if isinstance(node, TextBlock):
        return len(node.text) - node.link_chars
    content_nodes = (
        child
        for child in node.children
        if isinstance(child, TextBlock) or child.role != Role.FURNITURE
    )
    return (
        0 if node.tag in HEADING_TAGS else sum(map(_count_prose_chars, content_nodes))
    )


def _content_tags(element: Element) -> set[str]:
    return {
        node.tag
        for node in _iter_until_boilerplate(element)
        if node.role != Role.FURNITURE
    }


def _unmark_article_containers(element: Element) -> None:
    """Clear the boilerplate role on article wrappers, such as a page-wide form or a `sidebar-right` layout.

    A container qualifies if it holds the `main` element, or if it holds a heading and most of the text while nothing
    outside it looks like an article container.
    """
    outer_tags = _content_tags(element)
    if "main" in outer_tags or {"article", "h1"} <= outer_tags:
        return
    containers = [
        node
        for node in _iter_until_boilerplate(element)
        if node.role == Role.FURNITURE and node.tag in _CONTAINER_TAGS
    ]
    has_outer_content = outer_tags & {"article", "h1"} or any(
        node.role == Role.CONTENT for node in _iter_until_boilerplate(element)
    )
    outer_chars = _count_prose_chars(element)
    for container in containers:
        _unmark_article_containers(container)
        inner_tags = _content_tags(container) | {container.tag}
        inner_chars = _count_prose_chars(container)
        is_wrapper = "article" in inner_tags or any(
            node.role == Role.FURNITURE for node in _iter_until_boilerplate(container)
        )
        is_fallback = (
            is_wrapper
            and inner_tags & HEADING_TAGS
            and not has_outer_content
            and inner_chars > 10 * outer_chars
        )
        if (
            "main" in inner_tags
            or "h1" in inner_tags
            and inner_chars > outer_chars
            or is_fallback
        ):
            container.role = Role.UNKNOWN


def parse_page(page: str) -> Element:
    """Parse a page into its body element, stripping inline tags, comments, scripts and styles.

    Missing end tags are inferred. In each text block, character references are decoded, whitespace and `<br>` are
    collapsed to single spaces, and leading and trailing whitespace is trimmed.
    """
    builder = _TreeBuilder()
    position = int(page.startswith("\ufeff"))
    for token in _MARKUP.finditer(page):
        if token.start() > position:
            builder.text(page[position : token.start()])
        position = token.end()
        if not (tag := (token["tag"] or "").lower()):
            continue
        if tag == "br":
            builder.text(" ")
        elif token["closing"]:
            builder.end(tag)
        else:
            builder.start(tag, token["attributes"])
    builder.text(page[position:])
    builder.end_block()
    if builder.depth > MAX_DEPTH:
        _reduce_depth(builder.open[0])
    _unmark_article_containers(builder.open[0])
    return builder.open[0]
