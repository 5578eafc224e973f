"""Splitting HTML into its sequence of text blocks, each with the path of tags above it."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

# Elements without text of the page are skipped whole. A custom element such as <svg-icon> is
# none of them, and of them only svg can close itself.
SKIPPED = {tag: re.compile(rf"</{tag}\s*>", re.I)
           for tag in ("script", "style", "template", "noscript", "title", "textarea", "svg", "iframe")}
_OPENING = re.compile(r"<(?:(!--)|(/?)([a-z][a-z0-9:-]*)|[/!?])", re.I)
_SPECIAL = re.compile("[>\"']")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKEN = re.compile(r"[a-z]+")

#: Tags within a line of text; they neither end a block nor count in its path.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of the first kind ends open tags of the second.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
#: Elements nested deeper add nothing to the paths of their texts; browsers flatten them too.
MAX_DEPTH = 512


class _TagEnds:
    """Finds where tags end: at the first > outside quotes. Called for tags in page order, it
    reads a page about once in total, however many quotes stay open."""

    def __init__(self, page: str):
        self.page, self.next, self.unclosed = page, -1, set()

    def _special(self, at: int) -> int:
        m = _SPECIAL.search(self.page, at)
        return m.start() if m else len(self.page)

    def after(self, at: int) -> int:
        """The end of the tag whose name ends at `at`; 0 if it has none."""
        if self.next < at:
            self.next = self._special(at)
        p, walked = self.next, []
        while p < len(self.page) and p not in self.unclosed:
            if self.page[p] == ">":
                return p + 1
            walked.append(p)
            closing = self.page.find(self.page[p], p + 1)
            if closing < 0:
                break
            p = self._special(closing + 1)
        self.unclosed.update(walked)
        return 0


def markup(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """The page's markup in order: start, end, whether it is a closing tag, the tag's name in lower
    case, its attributes. Comments, skipped elements and malformed tags have no name."""
    ends, last, at = _TagEnds(page), page.rfind(">"), 0
    while m := _OPENING.search(page, at):
        start, at = m.span()
        name = (m[3] or "").lower()
        if m[1]:
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
            yield start, at, False, "", ""
        elif at <= last:
            skipped = name in SKIPPED and not m[2] and (page[at] in "/>" or page[at].isspace())
            end = ends.after(at) if name and (name == "svg" or not skipped) else 0
            if skipped and not (end and page[end - 2] == "/"):
                closing = SKIPPED[name].search(page, page.find(">", at) + 1)
                end, name = closing.end() if closing else len(page), ""
            elif skipped or not end:
                end, name = end or page.find(">", at) + 1, ""
            yield start, end, bool(m[2]), name, page[at:end - 1] if name else ""
            at = end


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """The page's texts in order: the path (tags, with the words of their class, id and role),
    the text with single spaces, and how many of its characters are in links."""
    path: list[tuple[str, tuple[str, ...]]] = [("", ())]  # open tags, each with the whole path down to it
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def finished():
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        found = (path[-1][1], text, linked) if text else None
        parts, linked = [], 0
        return found

    def add(text: str):
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if in_link else 0

    def close():
        tag = path.pop()[0]
        is_open[tag] -= 1
        return tag

    for start, end, closing, tag, attributes in markup(page):
        add(page[at:start])
        at = end
        if tag in ("br", "hr", "img"):
            parts.append(" ")
        elif tag == "a":
            in_link = not closing
        if not tag or tag in INLINE or tag in VOID:
            continue
        if block := finished():
            yield block
        if closing:
            while is_open[tag] and close() != tag:
                pass
            continue
        ends = CLOSES.get(tag, {"p"})
        while path[-1][0] in ends:
            close()
        above = path[-1][1]
        if len(path) <= MAX_DEPTH:
            names = [t for groups in _NAMES.findall(attributes) for t in _TOKEN.findall("".join(groups).lower())]
            above = (*above, f"<{tag}>", *names)
        path.append((tag, above))
        is_open[tag] += 1
    add(page[at:])
    if block := finished():
        yield block
