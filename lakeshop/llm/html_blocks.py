"""The blocks of an HTML page: leaf texts with the tags that they stand in."""

from __future__ import annotations

import re
from html import unescape

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
WORDS = re.compile(r"[a-z]+")

# Elements that run within a line of text, and those that never have an end tag.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be missing, with those that end them.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


def blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Every block with text, in page order: its path, its text, and how many of its characters are in links.

    A path has an entry for each open element: the tag and the words of its
    class, id and role. References are decoded and white space is one space.
    """
    out: list[tuple[tuple[str, ...], str, int]] = []
    stack: list[tuple[str, str]] = []
    text: list[str] = []
    linked = at = links = 0

    def end() -> None:
        nonlocal linked
        if text and (whole := " ".join(unescape("".join(text)).split())):
            out.append((tuple(entry for tag, entry in stack if tag not in INLINE), whole, min(linked, len(whole))))
        text.clear()
        linked = 0

    for m in TOKEN.finditer(html):
        if m.start() > at:
            text.append(html[at : m.start()])
            linked += links and m.start() - at
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            links = int(not m[2]) if tag == "a" else links
            continue
        end()
        links = 0
        if m[2]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if stack and (stack[-1][0] == "p" or tag in CLOSED_BY.get(stack[-1][0], ())):
                stack.pop()
            names = " ".join(NAMES.findall(m[4])).lower() if m[4] else ""
            stack.append((tag, " ".join([tag, *WORDS.findall(names)])))
    text.append(html[at:])
    end()
    return out
