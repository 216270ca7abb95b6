"""Flat HTML document model used inside Spark tasks.

A page is tokenised with one compiled regular expression (comments, doctype,
start and end tags with quoted or bare attributes, raw-text and RCDATA
elements, character data) and arranged into a tree following the HTML5
tree-construction rules that matter for the catalogue pages: void elements, implied end tags for ``li``/``p``/``dd``/``dt``,
one ``head`` and one ``body``, head-only elements kept in ``head``, and end
tags that are ignored when they would cross a special element.

Elements are stored in document (pre-)order.  Element ``i`` owns the subtree
``i .. end[i]`` and the text chunks ``text_lo[i] .. text_hi[i]``, so
"descendants of" and "descendant text of" are slices, never tree walks.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from html import unescape
from html.entities import html5 as html5_entities

# HTML5 void elements: they never hold children.
VOID = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta "
    "param source track wbr".split()
)
# Elements the "in head" insertion mode accepts.
HEAD_CONTENT = frozenset(
    "base basefont bgsound link meta noframes noscript script style template title".split()
)
# Start tags that close an open <p> in button scope.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt "
    "listing main menu nav ol p plaintext pre section summary table ul xmp".split()
)
# End tags handled by the "has an element in scope" rule.
BLOCK_END = frozenset(
    "address article aside blockquote button center details dialog dir div dl "
    "fieldset figcaption figure footer header hgroup listing main menu nav ol pre "
    "section summary ul form".split()
)
# The HTML5 "special" category.
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br "
    "button caption center col colgroup dd details dir div dl dt embed fieldset "
    "figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 head header "
    "hgroup hr html iframe img input keygen li link listing main marquee menu meta "
    "nav noembed noframes noscript object ol p param plaintext pre script search "
    "section select source style summary table tbody td template textarea tfoot th "
    "thead title tr track ul wbr xmp".split()
)
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BUTTON_SCOPE = frozenset(("button",))
# Elements whose content is text up to their own end tag: raw (no entities) and RCDATA.
RAW_TEXT = frozenset("script style xmp iframe noembed noframes".split())
RCDATA = frozenset("title textarea".split())

TOKEN = re.compile(
    r"""<!--(?P<comment>.*?)(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|xmp|iframe|noembed|noframes|title|textarea)(?=[\s/>])"""
    r"""(?P<rattrs>(?:[^>"']|"[^"]*"|'[^']*')*)>(?P<rbody>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)"""
    r"""|<(?P<end>/)?(?P<tag>[A-Za-z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"""|<[!?/][^>]*>"""
    r"""|(?P<text>[^<]+|<)""",
    re.S | re.I,
)
ATTR = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


# Python turns no more than 4,300 digits into a number, and eight are already past the last character.
_LONG_REF = re.compile(r"&#([0-9]{9,})")


def decode(text: str) -> str:
    """``text`` with its character references replaced, however many digits they have."""
    return unescape(_LONG_REF.sub(lambda m: "&#" + (m[1].lstrip("0")[:8] or "0"), text))


_ATTR_REF = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)")


def _attr_ref(m: re.Match) -> str:
    ref = m.group(1)
    if ref.endswith(";") or ref.startswith("#"):
        return decode(m.group(0))
    # HTML5 attribute rule: a reference without ';' is decoded only when it is a
    # whole legacy name not followed by '=' (letters and digits are in the name).
    following = m.string[m.end() : m.end() + 1]
    if ref in html5_entities and following != "=":
        return html5_entities[ref]
    return m.group(0)


def _unescape_attr(value: str) -> str:
    return _ATTR_REF.sub(_attr_ref, value)


def _attrs(raw: str) -> dict[str, str]:
    out: dict[str, str] = {}
    if not raw or raw.isspace():
        return out
    for name, dq, sq, bare in ATTR.findall(raw):
        name = name.lower()
        if name not in out:
            value = dq or sq or bare
            out[name] = _unescape_attr(value) if "&" in value else value
    return out


class Document:
    """Parse one HTML text into flat, pre-ordered element arrays."""

    def __init__(self, html: str):
        self.tags: list[str] = []
        self.attrs: list[dict[str, str]] = []
        self.end: list[int] = []
        self.text_lo: list[int] = []
        self.text_hi: list[int] = []
        self.texts: list[str] = []
        self.stack: list[int] = []
        self.head = -1
        self.body = -1
        self.mode = "initial"
        self.open_p = 0
        self._by_tag: dict[str, list[int]] | None = None
        self._feed(html)
        while self.stack:
            self._pop()

    def _feed(self, html: str) -> None:
        n = len(html)
        data = self.handle_data
        for m in TOKEN.finditer(html):
            _comment, raw, rattrs, rbody, end, tag, attrs, text = m.groups()
            if text is not None:
                if text == "<":
                    pos = m.end()
                    if pos < n and (html[pos].isalpha() or html[pos] in "/!?") and html.find(">", pos) < 0:
                        # End of file inside a tag: the unfinished tag is dropped.
                        return
                data(decode(text) if "&" in text else text)
            elif tag is not None:
                tag = tag.lower()
                if end:
                    self.handle_endtag(tag)
                else:
                    self.handle_starttag(tag, _attrs(attrs))
            elif raw is not None:
                raw = raw.lower()
                self.handle_starttag(raw, _attrs(rattrs))
                if rbody:
                    data(decode(rbody) if raw in RCDATA and "&" in rbody else rbody)
                self.handle_endtag(raw)

    # ----------------------------------------------------------------- tree
    def _open(self, tag: str, attrs: dict[str, str]) -> int:
        tags = self.tags
        i = len(tags)
        t = len(self.texts)
        tags.append(tag)
        self.attrs.append(attrs)
        self.end.append(i)
        self.text_lo.append(t)
        self.text_hi.append(t)
        if tag not in VOID:
            self.stack.append(i)
            if tag == "p":
                self.open_p += 1
        return i

    def _pop(self) -> int:
        i = self.stack.pop()
        self.end[i] = len(self.tags) - 1
        self.text_hi[i] = len(self.texts)
        if self.tags[i] == "p":
            self.open_p -= 1
        return i

    def _pop_until(self, tag: str) -> None:
        while self.stack:
            if self.tags[self._pop()] == tag:
                return

    def _in_scope(self, names: frozenset[str] | str, extra: frozenset[str] = frozenset()) -> bool:
        for i in reversed(self.stack):
            t = self.tags[i]
            if t == names or (not isinstance(names, str) and t in names):
                return True
            if t in SCOPE_BOUNDARY or t in extra:
                return False
        return False

    def _implied_end(self, keep: str = "") -> None:
        while self.stack and self.tags[self.stack[-1]] in IMPLIED_END and self.tags[self.stack[-1]] != keep:
            self._pop()

    def _close_p(self) -> None:
        if self.open_p and self._in_scope("p", BUTTON_SCOPE):
            self._implied_end("p")
            self._pop_until("p")

    def _ensure_body(self) -> None:
        if self.mode == "initial":
            self._ensure_head()
        if self.mode == "in_head":
            self._pop_until("head")
            self.mode = "after_head"
        if self.mode == "after_head":
            self.body = self._open("body", {})
            self.mode = "in_body"

    def _ensure_head(self) -> None:
        if self.mode == "initial":
            self._open("html", {})
            self.head = self._open("head", {})
            self.mode = "in_head"

    # ------------------------------------------------------------ callbacks
    def handle_starttag(self, tag: str, a: dict[str, str]) -> None:
        if tag == "html":
            if self.mode == "initial":
                self._open("html", a)
                self.head = self._open("head", {})
                self.mode = "in_head"
            return
        if self.mode == "initial":
            self._ensure_head()
        if tag == "head":
            return
        if self.mode == "in_head":
            if tag in HEAD_CONTENT:
                self._open(tag, a)
                return
            self._pop_until("head")
            self.mode = "after_head"
        if self.mode == "after_head":
            if tag in HEAD_CONTENT and self.end[self.head] == len(self.tags) - 1:
                # Head-only element after </head>: it still belongs to head.
                self.stack.append(self.head)
                self.mode = "in_head"
                self._open(tag, a)
                return
            if tag == "body":
                self.body = self._open("body", a)
                self.mode = "in_body"
                return
            self._ensure_body()
        self._body_start(tag, a)

    def _body_start(self, tag: str, a: dict[str, str]) -> None:
        if tag in ("body", "head", "frameset"):
            return
        if tag == "li":
            for i in reversed(self.stack):
                t = self.tags[i]
                if t == "li":
                    self._implied_end("li")
                    self._pop_until("li")
                    break
                if t in SPECIAL and t not in ("address", "div", "p"):
                    break
        elif tag in ("dd", "dt"):
            for i in reversed(self.stack):
                t = self.tags[i]
                if t in ("dd", "dt"):
                    self._implied_end(t)
                    self._pop_until(t)
                    break
                if t in SPECIAL and t not in ("address", "div", "p"):
                    break
        elif tag == "a":
            for i in reversed(self.stack):
                if self.tags[i] == "a":
                    self._pop_until("a")
                    break
        if tag in CLOSES_P:
            self._close_p()
        if tag in HEADINGS and self.stack and self.tags[self.stack[-1]] in HEADINGS:
            self._pop()
        self._open(tag, a)

    def handle_endtag(self, tag):
        if self.mode == "initial":
            return
        if self.mode == "in_head":
            if tag == "head":
                self._pop_until("head")
                self.mode = "after_head"
                return
            if tag in HEAD_CONTENT and self.stack and self.tags[self.stack[-1]] == tag:
                self._pop()
            return
        if self.mode == "after_head" or tag in ("body", "html", "head"):
            return
        if tag == "p":
            self._close_p()
        elif tag == "li":
            if self._in_scope("li", frozenset(("ol", "ul"))):
                self._implied_end("li")
                self._pop_until("li")
        elif tag in ("dd", "dt"):
            if self._in_scope(tag):
                self._implied_end(tag)
                self._pop_until(tag)
        elif tag in HEADINGS:
            if self._in_scope(HEADINGS):
                self._implied_end()
                while self.stack and self.tags[self._pop()] not in HEADINGS:
                    pass
        elif tag in BLOCK_END:
            if self._in_scope(tag):
                self._implied_end()
                self._pop_until(tag)
        else:
            for i in reversed(self.stack):
                t = self.tags[i]
                if t == tag:
                    self._implied_end(tag)
                    self._pop_until(tag)
                    return
                if t in SPECIAL:
                    return

    def handle_data(self, data):
        if self.mode in ("initial", "in_head", "after_head"):
            inside_raw = self.mode == "in_head" and self.stack and self.tags[self.stack[-1]] != "head"
            if not inside_raw and not data.strip():
                if self.mode != "initial":
                    self.texts.append(data)
                return
            if not inside_raw:
                self._ensure_body()
        self.texts.append(data)

    # ------------------------------------------------------------- queries
    def by_tag(self) -> dict[str, list[int]]:
        if self._by_tag is None:
            index: dict[str, list[int]] = {}
            for i, t in enumerate(self.tags):
                index.setdefault(t, []).append(i)
            self._by_tag = index
        return self._by_tag

    def text(self, i: int) -> str:
        return "".join(self.texts[self.text_lo[i] : self.text_hi[i]])

    def descendants(self, i: int, tag: str | None) -> list[int]:
        """Elements strictly inside ``i`` (``-1`` is the whole document)."""
        lo, hi = (0, len(self.tags) - 1) if i < 0 else (i + 1, self.end[i])
        if tag is None:
            return list(range(lo, hi + 1))
        cands = self.by_tag().get(tag, ())
        return list(cands[bisect_left(cands, lo) : bisect_right(cands, hi)])


@dataclass(frozen=True)
class Match:
    """One step of an element path: descendants that satisfy every test.

    ``tokens`` are (attribute, token) pairs matched against the
    white-space-separated attribute value (``class``, ``rel``); ``has`` lists
    attributes that must be present; ``contains`` and ``starts`` are
    (attribute, substring) and (attribute, prefix) tests on the raw value;
    ``equals`` are exact attribute values.  With ``first`` only the first match
    in document order is kept.  A path step may also be a tuple of matches,
    meaning any of them (their results merged in document order).
    """

    tag: str | None = None
    tokens: tuple[tuple[str, str], ...] = ()
    id: str | None = None
    has: tuple[str, ...] = ()
    contains: tuple[tuple[str, str], ...] = ()
    starts: tuple[tuple[str, str], ...] = ()
    equals: tuple[tuple[str, str], ...] = ()
    first: bool = False

    def accepts(self, attrs: dict[str, str]) -> bool:
        if self.id is not None and attrs.get("id") != self.id:
            return False
        for name in self.has:
            if name not in attrs:
                return False
        for name, token in self.tokens:
            value = attrs.get(name)
            if value is None or token not in value.split():
                return False
        for name, part in self.contains:
            value = attrs.get(name)
            if value is None or part not in value:
                return False
        for name, part in self.starts:
            value = attrs.get(name)
            if value is None or not value.startswith(part):
                return False
        for name, want in self.equals:
            if attrs.get(name) != want:
                return False
        return True


def css(tag: str | None = None, *classes: str, first: bool = False, **kw) -> Match:
    """Shorthand: ``css("span", "rank")`` is a ``span`` with class token ``rank``."""
    tokens = tuple(("class", c) for c in classes) + tuple(kw.pop("tokens", ()))
    return Match(tag=tag, tokens=tokens, first=first, **kw)


Step = Match | tuple[Match, ...]


def follow(doc: Document, roots: list[int], path: tuple[Step, ...]) -> list[int]:
    """Elements reached from ``roots`` by descending through ``path``."""
    current = roots
    for step in path:
        options = step if isinstance(step, tuple) else (step,)
        found: set[int] = set()
        ordered: list[int] = []
        for r in current:
            for m in options:
                for i in doc.descendants(r, m.tag):
                    if i not in found and m.accepts(doc.attrs[i]):
                        found.add(i)
                        ordered.append(i)
        if len(current) > 1 or len(options) > 1:
            ordered.sort()
        first = any(m.first for m in options)
        current = ordered[:1] if first else ordered
        if not current:
            break
    return current
