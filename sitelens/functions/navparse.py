"""Navigation-link extraction from hand-written HTML (pure Python helper).

The parser tokenizes with the standard library's ``html.parser`` (which
lower-cases tag and attribute names, accepts unquoted attributes, decodes
entities and treats script/style content as text) and keeps a stack of open
elements with the recovery rules hand-written pages need:

* an ``li`` start or end tag closes an open ``li`` of the same list, not one
  outside the list or the ``nav`` it stands in;
* a ``ul``/``ol`` end tag closes the list's open ``li``;
* an ``a`` start or end tag closes an open ``a``, but nothing opened after it;
* a slash before the end of a start tag changes nothing;
* any other end tag closes the nearest open element of that name and everything
  opened after it; an end tag with no open element is ignored.

Every ``a`` element opened while a ``nav`` element is open is one link, in
document order: ``depth = max(0, open li elements - 1)`` (``li`` outside the
nav included), ``href``/``target`` attribute values (NULL when absent),
``text`` = all descendant text, untrimmed.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "keygen",
                  "link", "meta", "param", "source", "track", "wbr", "basefont", "bgsound",
                  "frame", "command"))
LISTS = frozenset(("ul", "ol", "nav"))  # an li belongs to the nearest of these


class _NavLinks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.nav_open = 0
        self.li_open = 0
        self.links: list[list] = []  # [depth, href, target, [text parts]]
        self.anchor_at: list[int | None] = []  # per stack slot: index into links

    def _pop_to(self, idx: int) -> None:
        while len(self.stack) > idx:
            tag = self.stack.pop()
            self.anchor_at.pop()
            if tag == "nav":
                self.nav_open -= 1
            elif tag == "li":
                self.li_open -= 1

    def _find(self, tag: str, stop: frozenset = frozenset()) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i]
            if t == tag:
                return i
            if t in stop:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            i = self._find("li", LISTS)
            if i >= 0:
                self._pop_to(i)
        elif tag == "a":
            self._close_anchor()
        if tag in VOID:
            return
        link = None
        if tag == "a" and self.nav_open > 0:
            values = {}
            for k, v in attrs:
                if k not in values:
                    values[k] = "" if v is None else v
            self.links.append([max(0, self.li_open - 1), values.get("href"),
                               values.get("target"), []])
            link = len(self.links) - 1
        self.stack.append(tag)
        self.anchor_at.append(link)
        if tag == "nav":
            self.nav_open += 1
        elif tag == "li":
            self.li_open += 1

    def _close_anchor(self) -> None:
        i = self._find("a")
        if i >= 0:
            del self.stack[i], self.anchor_at[i]

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self._close_anchor()
            return
        i = self._find(tag, LISTS if tag == "li" else frozenset())
        if i >= 0:
            self._pop_to(i)

    def handle_data(self, data):
        for slot in reversed(self.anchor_at):
            if slot is not None:
                self.links[slot][3].append(data)
                break


def extract_links(html: str | None) -> list[tuple[int, int, str | None, str | None, str]]:
    """``[(pos, depth, href, target, text), ...]`` for one page."""
    if not html:
        return []
    p = _NavLinks()
    p.feed(html)
    p.close()
    return [(i, d, h, t, "".join(parts)) for i, (d, h, t, parts) in enumerate(p.links)]
