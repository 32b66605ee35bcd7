"""Extraction of the product header and review cards from one listing page.

A small streaming parser over the standard library's ``html.parser``: it keeps
a stack of open elements and, for each review card, captures the text of the
first element matching each field's selector. Text is rendered the way a
browser shows it: entities decoded, ``<br>`` as a newline, every other run of
white space (U+00A0 included) as one space, trimmed. Malformed or truncated
HTML never raises; elements still open at the end of the page are closed
there.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
})

# A stand-in for <br> while white space is collapsed; not white space itself.
_BREAK = "\ue000"

CARD_FIELDS = ("name", "rating", "title", "dateline", "other", "verified", "body")
HEADER_FIELDS = ("product_title", "byline", "count_text")


def render_text(raw: str) -> str:
    """Browser-like text of an element's collected character data."""
    return " ".join(raw.split()).replace(_BREAK, "\n").strip(" \n")


def _card_field(tag: str, attrs: dict[str, str | None]) -> str | None:
    """The card field an element holds, by the selectors of the listing page."""
    hook = attrs.get("data-hook") or ""
    cls = attrs.get("class")
    if tag == "span":
        if cls == "a-profile-name":
            return "name"
        if hook == "review-date":
            return "dateline"
        if hook == "avp-badge":
            return "verified"
        if hook == "review-body":
            return "body"
    elif tag == "i":
        if "review-star-rating" in hook:
            return "rating"
    elif tag == "a":
        if hook == "review-title":
            return "title"
        if hook == "format-strip":
            return "other"
    return None


def _header_field(tag: str, attrs: dict[str, str | None]) -> str | None:
    if tag != "div":
        return None
    cls = attrs.get("class")
    if cls == "a-row product-title":
        return "product_title"
    if cls == "a-row product-by-line":
        return "byline"
    if attrs.get("data-hook") == "cr-filter-info-review-rating-count":
        return "count_text"
    return None


class _Contents(NamedTuple):
    """What an element holds, by its tag and attributes."""

    is_card: bool
    id: str | None
    card_field: str | None
    header_field: str | None


def _contents(tag: str, attrs: list[tuple[str, str | None]]) -> _Contents:
    a: dict[str, str | None] = {}
    for name, value in attrs:
        # A repeated attribute keeps its first value, as in a browser.
        a.setdefault(name, value)
    return _Contents(tag == "div" and a.get("data-hook") == "review", a.get("id"),
                     _card_field(tag, a), _header_field(tag, a))


class _ListingPageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.header: dict[str, str | None] = dict.fromkeys(HEADER_FIELDS)
        self.cards: list[dict] = []
        self.open_cards: list[tuple[int, dict]] = []   # (depth, card)
        self.captures: list[list] = []                # [depth, target dict, field, parts]

    # -- element bookkeeping -------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            if tag == "br":
                self._data(_BREAK)
            return
        self._open(tag, _contents(tag, attrs))

    def handle_startendtag(self, tag, attrs):
        if tag == "br":
            self._data(_BREAK)
        # Other self-closed elements hold no text.

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] == tag:
                self._close_to(i)
                return
        # An end tag with no open element is ignored.

    def handle_data(self, data):
        if not self.stack or self.stack[-1] not in ("script", "style"):
            self._data(data)

    def parse_html_declaration(self, i):
        # Marked sections don't exist in HTML: as in a browser, they are comments.
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    # -- helpers ---------------------------------------------------------------
    def _open(self, tag: str, contents: _Contents) -> None:
        self.stack.append(tag)
        depth = len(self.stack)
        if contents.is_card:
            card = {"card_pos": len(self.cards) + 1, "review_id": contents.id,
                    **dict.fromkeys(CARD_FIELDS)}
            self.cards.append(card)
            self.open_cards.append((depth, card))
        field = contents.card_field
        if field is not None:
            for _, card in self.open_cards:
                if card[field] is None and not self._capturing(card, field):
                    self.captures.append([depth, card, field, []])
        hfield = contents.header_field
        if hfield is not None and self.header[hfield] is None \
                and not self._capturing(self.header, hfield):
            self.captures.append([depth, self.header, hfield, []])

    def _data(self, text: str) -> None:
        for cap in self.captures:
            cap[3].append(text)

    def _capturing(self, target: dict, field: str) -> bool:
        return any(c[1] is target and c[2] == field for c in self.captures)

    def _close_to(self, index: int) -> None:
        """Close the element at stack position ``index`` and everything inside it."""
        depth = index + 1
        # Both lists are in order of depth: the last entries close first.
        while self.captures and self.captures[-1][0] >= depth:
            _, target, field, parts = self.captures.pop()
            target[field] = render_text("".join(parts))
        if self.open_cards and self.open_cards[-1][0] >= depth:
            self.open_cards = [(d, c) for d, c in self.open_cards if d < depth]
        del self.stack[index:]

    def finish(self) -> None:
        # What is left of a cut-off page is an unfinished tag, which is dropped as a
        # browser does, or text up to a character reference.
        if not self.rawdata.startswith("<"):
            self.close()
        if self.stack:
            self._close_to(0)


# Text and the plain tag after it, whose attributes have a quoted value or none. Any other tag doesn't match.
_PLAIN_TAG = re.compile(r"""
    ([^<]*)<(/?)([a-zA-Z][a-zA-Z0-9]*)
    ((?:[ \t\r\n\f]+[a-zA-Z][-a-zA-Z0-9_:.]*(?:="[^"]*"|='[^']*')?)*)
    [ \t\r\n\f]*(/?)>""", re.VERBOSE)
_PLAIN_ATTRIBUTE = re.compile(r"""([a-zA-Z][-a-zA-Z0-9_:.]*)(?:=("[^"]*"|'[^']*'))?""")
# Elements whose content may be text even where it looks like tags.
_TEXT_ELEMENTS = frozenset({
    "iframe", "noembed", "noframes", "noscript", "plaintext", "script", "style", "textarea", "title", "xmp",
})


@lru_cache(maxsize=1024)
def _plain_contents(tag: str, attrs: str) -> _Contents:
    """What a plain element holds. A page is made from templates, so most of its tags come again and again."""
    return _contents(tag, [(name.lower(), unescape(quoted[1:-1]) if quoted else None)
                           for name, quoted in _PLAIN_ATTRIBUTE.findall(attrs)])


class _PlainRunParser(_ListingPageParser):
    """Reads each run of plain tags, which is most of a page, with one pattern.

    The standard parser reads everything between the runs, and both end in the same methods.
    The parser's position in the page isn't kept up within a run.
    """

    def parse_starttag(self, i):
        at = i
        while plain := _PLAIN_TAG.match(self.rawdata, at):
            text, closes, tag, attrs, is_empty = plain.groups()
            tag = tag.lower()
            if tag in _TEXT_ELEMENTS or closes and (attrs or is_empty):
                break
            if text and self.captures:
                self.handle_data(unescape(text))
            if closes:
                self.handle_endtag(tag)
            elif is_empty:
                self.handle_startendtag(tag, [])
            elif tag in VOID_TAGS:
                self.handle_starttag(tag, [])
            else:
                self._open(tag, _plain_contents(tag, attrs))
            at = plain.end()
        return at if at > i else super().parse_starttag(i)


def parse_listing_page(html: str | None) -> tuple[dict[str, str | None], list[dict]]:
    """(header fields, cards in document order) of one listing page.

    Missing elements give None; a page that is not a listing page gives an
    all-None header and no cards.
    """
    parser = _PlainRunParser()
    if html:
        try:
            parser.feed(html)
            parser.finish()
        except Exception:
            # A page the parser cannot finish keeps what was read before the error.
            pass
    return parser.header, parser.cards


class _CardSpans(_ListingPageParser):
    """Also notes where in the page each card begins and ends."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.html = html
        self.line_starts = [0] + [m.end() for m in re.finditer("\n", html)]
        self.spans: list[list[int]] = []  # [start, end] of each card, in document order

    def _position(self) -> int:
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def handle_starttag(self, tag, attrs):
        super().handle_starttag(tag, attrs)
        if len(self.cards) > len(self.spans):
            self.spans.append([self._position(), len(self.html)])

    def handle_endtag(self, tag):
        were_open = self.open_cards
        super().handle_endtag(tag)
        start = self._position()
        for depth, card in were_open[len(self.open_cards):]:
            # A card that its own end tag closes holds that tag; one that an outer end tag closes doesn't.
            own = depth == len(self.stack) + 1
            self.spans[card["card_pos"] - 1][1] = self.html.find(">", start) + 1 if own else start


def cut_cards(html: str, review_ids: set[str]) -> str:
    """The page without the cards of these reviews; everything else stays as it is.

    A card inside another is kept or cut by its own id: where a page leaves out an end
    tag, the cards that follow lie inside the unclosed one.
    """
    parser = _CardSpans(html)
    parser.feed(html)
    parser.finish()
    kept: list[str] = []
    at = 0
    around: list[tuple[int, bool]] = []  # (end, whether it is cut) of the cards around the current place

    def go_to(place: int) -> None:
        nonlocal at
        if not (around and around[-1][1]):
            kept.append(html[at:place])
        at = place

    for (start, end), card in zip(parser.spans, parser.cards):
        while around and around[-1][0] <= start:
            go_to(around[-1][0])
            around.pop()
        go_to(start)
        around.append((end, card["review_id"] in review_ids))
    while around:
        go_to(around[-1][0])
        around.pop()
    go_to(len(html))
    return "".join(kept)
