"""Split a page's HTML into text blocks with the elements that each lies in.

A page is read once from left to right, so that broken pages take no longer than others of their size.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

_START = re.compile(r"<(?:!--|[!?]|(/?)([a-z][^\s/>]*))", re.I)
_ATTRIBUTES = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")

#: Elements whose content is no text of the page.
_HIDDEN = {name: re.compile(rf"</{name}\s*+>", re.I) for name in "script style noscript template title iframe".split()}
#: What ends a drawing, and the element in a drawing that may hold blocks.
_DRAWING = re.compile(r"</svg\s*+>|<(/?)foreignobject(?=[\s/>])|<(?:address|article|aside|blockquote|body|div|dl|footer|form|h[1-6]|header"
                      r"|li|main|nav|ol|p|pre|section|table|ul)(?=[\s/>])", re.I)

_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
                    "sub sup time tt u var wbr".split())
#: Elements that enclose no text; what follows an open head lies outside it.
_EMPTY = frozenset("area base br col embed head hr img input link meta source track wbr".split())
#: Elements that end when another one of their group begins in the same parent.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
             "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Tags with a quote that never closes, after which quotes mean nothing in the rest of a page.
MOST_OPEN_QUOTES = 8
#: Levels of elements whose names describe a block; browsers keep as many.
MOST_LEVELS = 512


class Block(NamedTuple):
    """``path`` has each name of the enclosing elements, classes and ids once; ``linked`` counts linked characters."""

    text: str
    path: tuple[str, ...]
    linked: int


class _Tag(NamedTuple):
    """Markup from ``begin`` to ``end``; comments and hidden elements have no ``name``."""

    begin: int
    end: int
    name: str = ""
    ending: bool = False
    attributes: str = ""


def _drawing_end(page: str, at: int) -> int:
    """Where an svg ends: after its end tag, or before a block that cannot stand in it."""
    inside = False
    for found in _DRAWING.finditer(page, at):
        if found[0].startswith("</") and found[1] is None:
            return found.end()
        if found[1] is not None:
            inside = not found[1]
        elif not inside:
            return found.start()
    return len(page)


def _tags(page: str) -> Iterator[_Tag]:
    at, last, open_quotes = 0, page.rfind(">"), 0
    while start := _START.search(page, at):
        begin, name = start.start(), (start[2] or "").lower()
        if start[0] == "<!--":
            at = page.find("-->", start.end()) + 3
            at = at if at > 2 else len(page)
            yield _Tag(begin, at)
            continue
        if begin > last:
            # No tag ends here any more, but a hidden element can still begin.
            if name in _HIDDEN and not start[1]:
                yield _Tag(begin, len(page))
                return
            at = start.end()
            continue
        close = _ATTRIBUTES.match(page, start.end()) if name and open_quotes < MOST_OPEN_QUOTES else None
        if name and not close:
            open_quotes += 1
        at = close.end() if close else page.find(">", start.end()) + 1
        attributes = page[start.end():at - 1]
        if name in _HIDDEN and not start[1]:
            end = _HIDDEN[name].search(page, at)
            at = end.end() if end else len(page)
            yield _Tag(begin, at)
        elif name == "svg":
            at = at if start[1] or attributes.endswith("/") else _drawing_end(page, at)
            yield _Tag(begin, at)
        else:
            yield _Tag(begin, at, name, bool(start[1]), attributes)


def blocks(page: str) -> list[Block]:
    """The non-empty blocks in page order, with references decoded and white space made single."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    opened: Counter[str] = Counter()
    names_around: Counter[str] = Counter()
    parts: list[str] = []
    path: tuple[str, ...] | None = ()
    linked, in_link, at = 0, False, 0

    def leave() -> None:
        nonlocal path
        tag, names = stack.pop()
        opened[tag] -= 1
        for name in names:
            names_around[name] -= 1
            if not names_around[name]:
                del names_around[name]
                path = None

    def close() -> None:
        nonlocal path, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            path = tuple(names_around) if path is None else path
            found.append(Block(text, path, linked))
        parts.clear()
        linked = 0

    for tag in _tags(page):
        parts.append(page[at:tag.begin])
        linked += in_link * (tag.begin - at)
        at = tag.end
        if not tag.name:
            continue
        if tag.name == "a":
            in_link = not tag.ending
        if tag.name in _INLINE:
            continue
        if tag.name == "br":
            parts.append(" ")
            continue
        close()
        if tag.ending:
            if opened[tag.name]:
                while stack[-1][0] != tag.name:
                    leave()
                leave()
        elif tag.name not in _EMPTY:
            if stack and stack[-1][0] in _SIBLINGS.get(tag.name, ()):
                leave()
            names = () if len(stack) >= MOST_LEVELS else (f"<{tag.name}>", *(
                w for m in _NAMES.finditer(tag.attributes) for w in _WORD.findall((m[1] or m[2] or m[3] or "").lower())))
            stack.append((tag.name, names))
            opened[tag.name] += 1
            for name in names:
                if not names_around[name]:
                    path = None
                names_around[name] += 1
    parts.append(page[at:])
    linked += in_link * (len(page) - at)
    close()
    return found
