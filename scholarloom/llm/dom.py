"""Parse possibly malformed HTML into a tree of layout regions and the text blocks they contain."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_CONTAINER_TAGS = frozenset("center div ol section table td ul".split())
_LANDMARK_TAGS = frozenset("article main".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IMPLIED_TAGS = frozenset("body head html".split())
# Maps a start tag to the open elements that it implicitly closes.
_AUTO_CLOSED_SIBLINGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr", "td", "th"),
}
# Keywords in an element's id, class or role that mark it as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_HEADING_WORDS = frozenset({"header"})
# A class such as "has-sidebar" describes an element's context rather than the element itself.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False)
class Region:
    """A node in a page's layout tree. ``path`` is a hash of the host and the node's path from the root."""

    path: int
    parent: "Region | None" = None
    furniture: bool = False
    landmark: bool = False
    in_landmark: bool = False
    children: Counter = field(default_factory=Counter)

    @property
    def key(self) -> int:
        """A key shared across a host's pages by regions with the same path and boilerplate flag."""
        return ~self.path if self.furniture else self.path


class Block(NamedTuple):
    region: Region
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    region: Region
    unseen: bool


def parse_page(host: str, html: str) -> tuple[list[Region], list[Block]]:
    """Return a page's regions, parents first, and its visible text blocks in order, with whitespace collapsed.

    ``furniture`` flags boilerplate: regions marked up as menus, adverts, comments and the like, their descendants and,
    if an ``article`` or ``main`` element contains text, all regions outside such elements.
    """
    parser = _PageParser(host)
    parser.feed(html)
    parser.close()
    parser.end_block()
    for region in parser.regions[1:]:
        region.furniture |= region.parent.furniture
    if any(
        block.region.in_landmark and not block.region.furniture and not block.link_chars
        for block in parser.blocks
    ):
        for region in parser.regions:
            region.furniture |= not region.in_landmark
    return parser.regions, parser.blocks


def fingerprint(text: str, seed: int = 0) -> int:
    """Return a hash that fits in a bigint and is stable across processes."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")


class _PageParser(HTMLParser):
    def __init__(self, host: str):
        super().__init__()
        self.regions = [Region(fingerprint(host))]
        self.blocks = []
        self._stack = [_OpenElement("", self.regions[0], False)]
        self._open = Counter()
        self._pending = []
        self._link_chars = 0
        self._in_link = False
        self._awaited = {"main", "h1"}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        hidden = (
            self._stack[-1].unseen or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        )
        if tag in _IMPLIED_TAGS or (tag in _INLINE_TAGS and not hidden):
            self._in_link |= tag == "a" and "href" in attributes
            return
        if tag not in _INVISIBLE_TAGS and tag not in _INLINE_TAGS:
            self.end_block()
            while tag not in _VOID_TAGS and self._stack[-1].tag in (
                "p",
                *_AUTO_CLOSED_SIBLINGS.get(tag, ()),
            ):
                self._close()
            hidden = self._stack[-1].unseen or _is_hidden(attributes)
        if tag in _VOID_TAGS:
            return
        region = self._stack[-1].region
        self._stack.append(
            _OpenElement(
                tag,
                region if hidden else self._region_for(tag, attributes, region),
                hidden,
            )
        )
        self._open[tag] += 1
        if (
            tag in self._awaited
            and (tag == "main" or self._open["article"])
            and not self._open["aside"]
        ):
            self._awaited.remove(tag)
            # Ancestors of the main content are not boilerplate, even a page-wide form or an unclosed menu.
            for element in self._stack:
                element.region.furniture = False

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag not in _INLINE_TAGS and not self._stack[-1].unseen:
            self.end_block()
        if self._open[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pending.append(data)
            self._link_chars += self._in_link * len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a browser does. The base class would abort parsing the page."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(
                    Block(
                        self._stack[-1].region, text, min(self._link_chars, len(text))
                    )
                )
            self._pending, self._link_chars = [], 0

    def _close(self) -> str:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        self._in_link &= element.unseen
        return element.tag

    def _region_for(
        self, tag: str, attributes: dict[str, str | None], parent: Region
    ) -> Region:
        """Create a region for a layout element, or return ``parent`` for content elements such as paragraphs."""
        names = " ".join(filter(None, map(attributes.get, ("id", "class", "role"))))
        words = (
            [
                word.lower()
                for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
            ]
            if names
            else []
        )
        is_landmark = tag in _LANDMARK_TAGS or attributes.get("role") == "main"
        boilerplate_markers = _BOILERPLATE_WORDS.intersection(
            words
        ) | _BOILERPLATE_TAGS.intersection([tag])
        is_boilerplate = bool(
            boilerplate_markers - _HEADING_WORDS
            if parent.in_landmark
            else boilerplate_markers
        )
        if not (
            is_landmark
            or is_boilerplate
            or tag in _CONTAINER_TAGS
            and (words or not parent.in_landmark)
        ):
            return parent
        label = ".".join([tag, *words])
        path = fingerprint(f"{label}[{parent.children[label]}]", parent.path)
        parent.children[label] += 1
        region = Region(
            path, parent, is_boilerplate, is_landmark, is_landmark or parent.in_landmark
        )
        self.regions.append(region)
        return region
