"""Leaf blocks of an HTML page: stretches of text without a block element inside."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

#: Elements whose content is not markup and never shown as page text.
RAW = set("script style title textarea iframe noscript noembed noframes xmp".split())
#: Elements whose text belongs to controls or drawings, or is the source of a formula.  They stand within a line.
SILENT = set(
    "template svg foreignobject annotation annotation-xml select button object canvas audio video datalist".split()
)
#: Those of them that '/>' closes, and those that end where a block begins.
SELF_CLOSING = {"svg", "foreignobject", "annotation", "annotation-xml"}
DRAWN = {"svg", "annotation"}
#: Elements that part one block from the next.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID = {"hr"}
#: Elements that end an open one of their own kind when they begin, unless one of the second kind lies between.
SIBLINGS = (
    ({"li"}, {"ul", "ol", "menu", "dir"}),
    ({"dt", "dd"}, {"dl"}),
    ({"td", "th"}, {"tr", "table"}),
    ({"tr"}, {"table"}),
)
#: Names of ancestors that a block is described by; elements nested deeper add none.
MOST_NAMES = 200

_MARKUP = re.compile(r"<(?:(?P<comment>!--)|/?[!?]|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+))", re.IGNORECASE)
_ATTRIBUTES = re.compile(r"""(?:"[^"]*+"|'[^']*+'|[^"'>])*+>""")
_COMMENT_END = re.compile("--!?>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Block:
    """A leaf block: its text, the share of it in links, its element and what its ancestors are called."""

    text: str
    linked: float
    tag: str
    path: frozenset[str]


@lru_cache(maxsize=1 << 14)
def _path(above: frozenset[str], tag: str, rest: str) -> frozenset[str]:
    """The ancestors' names with those of one more element: its tag and the words of its class, id and role."""
    if len(above) >= MOST_NAMES:
        return above
    names = (part.lower() for found in _NAMES.findall(rest) for part in _PARTS.findall("".join(found)))
    return above | {f"<{tag}", *(f".{name}" for name in names)}


@lru_cache
def _raw_end(tag: str) -> re.Pattern[str]:
    return re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)


def _markup(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Tags and comments in order: where each begins and ends, its tag in lower case, if it is an end tag, and the rest.

    Reads on from where it is and never goes back: once the page has no further
    ``>``, nothing more is a tag, and once quotes are found to be unpaired, tags
    end at the first ``>``.  Scripts and the like end where their end tag begins.
    """
    at, last, paired = 0, page.rfind(">"), True
    while found := _MARKUP.search(page, at):
        start, at = found.span()
        if found["comment"]:
            # "<!-->" and "<!--->" are comments too
            end = _COMMENT_END.search(page, start + 2)
            at = end.end() if end else len(page)
            yield start, at, "", False, ""
            continue
        if at > last:
            at = page.find("<!--", at)
            if at < 0:
                return
            continue
        tag, begin = (found["tag"] or "").lower(), at
        end = _ATTRIBUTES.match(page, at) if tag and paired else None
        if tag and paired and not end:
            paired = False
        at = end.end() if end else page.index(">", at) + 1
        rest = page[begin : at - 1]
        if tag in RAW and not found["end"]:
            closed = _raw_end(tag).search(page, at)
            at = closed.start() if closed else len(page)
        yield start, at, tag, bool(found["end"]), rest


@dataclass(slots=True)
class _Element:
    """An open element: its tag, what it and its ancestors are called, if it is silent, and open elements by sibling rule."""

    tag: str
    path: frozenset[str]
    silent: bool
    siblings: tuple[int, ...]


def leaf_blocks(html: str | None) -> list[Block]:
    """The page's blocks in order, with character references decoded and white space made single.

    Scripts, styles, comments, drawings and controls give no text and do not part
    the text around them; formulas give theirs.  Unclosed and stray tags
    are taken as browsers take them, as far as blocks are concerned; inline tags
    do not part words, line breaks do.  Time grows with the length of the page,
    however malformed it is.
    """
    page, out = html or "", []
    stack = [_Element("", frozenset(), False, (0,) * len(SIBLINGS))]
    depths: dict[str, list[int]] = defaultdict(list)  # where the open elements of each tag are
    pieces: list[str] = []
    in_link, linked = False, 0

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                element = next(e for e in reversed(stack) if not e.silent)
                out.append(Block(text, min(1.0, linked / len(text)), element.tag, element.path))
            pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].silent:
            pieces.append(text)
            if in_link:
                linked += len(text)

    def push(tag: str, path: frozenset[str], silent: bool) -> None:
        depth, above = len(stack), stack[-1].siblings
        siblings = tuple(
            depth if tag in same else 0 if tag in bounds else at
            for at, (same, bounds) in zip(above, SIBLINGS, strict=True)
        )
        stack.append(_Element(tag, path, silent, siblings))
        depths[tag].append(depth)

    def close(depth: int) -> None:
        while len(stack) > depth:
            depths[stack.pop().tag].pop()

    at = 0
    for start, end, tag, closing, rest in _markup(page):
        add(page[at:start])
        at = end
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append(" ")
        elif closing and (tag in BLOCKS or tag in SILENT):
            depth = depths[tag][-1] if depths[tag] else None
            if tag in BLOCKS and not stack[depth or -1].silent:
                flush()
            if depth:
                close(depth)
        elif tag in SILENT:
            if tag not in SELF_CLOSING or not rest.endswith("/"):
                push(tag, stack[-1].path, True)
        elif tag in BLOCKS:
            while stack[-1].tag in DRAWN:
                close(len(stack) - 1)
            if not stack[-1].silent:
                flush()
            if stack[-1].tag == "p":
                close(len(stack) - 1)
            for depth, (same, _) in zip(stack[-1].siblings, SIBLINGS, strict=True):
                if depth and tag in same:
                    if not stack[depth].silent:
                        flush()
                    close(depth)
                    break
            if tag not in VOID:
                push(tag, _path(stack[-1].path, tag, rest), stack[-1].silent)
    add(page[at:])
    flush()
    return out
