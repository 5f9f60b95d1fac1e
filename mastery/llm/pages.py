"""Blocks of text in a web page, each with its place in the site's style tree."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

#: Elements that hold no readable text, and elements without an end tag.
SILENT = frozenset("button annotation annotation-xml canvas head iframe noscript object option script select style svg template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that belong to a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())

#: Elements, and words of a class, id or role, that name a part around the main text.
AROUND = frozenset("aside dialog footer form menu nav".split())
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disqus footer form menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion recommended related "
    "replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
HEADER = frozenset(["header", "masthead"])

#: Words that may stand beside those in such a name, and elements that no name puts aside.
NEUTRAL_WORDS = frozenset("area bar block bottom box container content group inner left links list main page primary right secondary section site top wrap wrapper".split())
WHOLE = frozenset("article body html main".split())
MAIN = frozenset(["article", "main"])


def names_part(given: dict[str, str | None], parts: frozenset[str]) -> bool:
    """Whether a class, id or role is the name of one of these parts: `cookie-notice`
    or `sidebar-left` is, `share-price` or `no-sidebar` isn't."""
    for name in " ".join(given.get(k) or "" for k in ("class", "id", "role")).split():
        words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()))
        if words & parts and words <= parts | NEUTRAL_WORDS:
            return True
    return False


class Block(NamedTuple):
    """`place` is the same for equal paths of elements and classes; `main` is true
    within an article, `around` in a part that is named as not belonging to it."""

    place: int
    text: str
    main: bool
    around: bool


class _Element(NamedTuple):
    tag: str
    place: int
    main: bool
    around: bool
    silent: bool


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", 0, False, False, False)]
        self.count: dict[str, int] = {}
        self.pieces: list[str] = []
        self.holder = self.open[0]
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(self.holder.place, text, self.holder.main, self.holder.around))
        self.pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag == "p" or self.open[-1].tag == tag == "li":
            self.close_element(tag)  # an unclosed paragraph or item ends where the next begins
        parent, given = self.open[-1], dict(attrs)
        main = parent.main or tag in MAIN or given.get("role") == "main"
        header = not main and (tag == "header" or names_part(given, HEADER))
        named = tag in AROUND or names_part(given, AROUND_WORDS) or "hidden" in given
        around = parent.around or (tag not in WHOLE and (header or named))
        place = parent.place if tag in INLINE else xxhash.xxh3_64_intdigest(f"{parent.place}/{tag}.{given.get('class') or ''}".encode("utf-8", "replace")) >> 1
        self.open.append(_Element(tag, place, main, around, parent.silent or tag in SILENT))
        self.count[tag] = self.count.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close_element(tag)

    def close_element(self, tag: str) -> None:
        if self.count.get(tag):
            while True:
                last = self.open.pop()
                self.count[last.tag] -= 1
                if last.tag == tag:
                    return

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if element.silent:
            return
        if element.around != self.holder.around and self.pieces:
            self.end_block()
        if not self.pieces:
            self.holder = element
        self.pieces.append(data)


def read_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with white space made single spaces and
    character references decoded. Broken markup is read as far as it makes sense."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks
