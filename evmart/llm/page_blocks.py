"""Leaf blocks of a web page: runs of text between block-level tags, with the tags around them."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title script style noscript template iframe object svg math canvas audio video".split())
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
"""An open tag of these ends where the next of its kind begins in the same container."""
CONTAINERS = frozenset("html body div section article main aside nav header footer ul ol dl table form blockquote".split())
NAME_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Block(NamedTuple):
    text: str
    around: frozenset[str]
    """Tags of the open elements, and the words of their class, id and role names after a dot."""
    tag: str
    linked: int
    """Letters and digits inside links."""


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.hidden = 0
        self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag = next((tag for tag, _ in reversed(self.open) if tag not in INLINE), "")
            around = frozenset().union(*(names for _, names in self.open))
            self.blocks.append(Block(text, around, tag, self.linked))
        self.parts, self.linked = [], 0

    def pop(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[place:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag == "body":
            self.pop(next((i for i, (name, _) in enumerate(self.open) if name in ("head", "title")), len(self.open)))
        if tag in CLOSES_ITSELF or tag in CONTAINERS and tag != "body":
            ends = tag if tag in CLOSES_ITSELF else "p"
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place][0] == ends:
                    self.pop(place)
                    break
                if self.open[place][0] in CONTAINERS:
                    break
        if tag in VOID:
            return
        names = {tag}
        for name, value in attributes:
            if name in ("class", "id", "role") and value:
                names.update("." + word.lower() for word in NAME_WORDS.findall(value))
        self.open.append((tag, frozenset(names)))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag in HIDDEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self.pop(place)
                break
            if tag in INLINE | CLOSES_ITSELF and self.open[place][0] in CONTAINERS:
                break

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skips ``<![...]>`` like a comment, whatever its keyword; the base class raises an error for unknown ones."""
        return self.rawdata.find(">", start) + 1 or -1

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += sum(map(str.isalnum, data))


def read_blocks(html: str) -> list[Block]:
    """The page's visible blocks in page order; character references are decoded and white space is single."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks
