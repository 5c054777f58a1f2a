"""Tokenize HTML into a flat sequence of tags and text segments."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Token zones: unclassified, inside article markup, or inside boilerplate (``FURNITURE``).
UNMARKED = "unmarked"
ARTICLE = "article"
FURNITURE = "furniture"
_MAIN_ZONE = "main"

# Names for text tokens. All other tokens use their tag name.
WORDS, LINK_WORDS = "#words", "#link"

INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select textarea".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
_PHRASING_TAGS = INLINE_TAGS | _VOID_TAGS | _INVISIBLE_TAGS

# Keywords that identify boilerplate and article elements in class, id and role attributes.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])"
    r"(ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|dialog|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?"
    r"|pagination|popup|promo|related|replies|share|sidebar|social|sponsor[a-z]*|subscribe)"
    r"(?![a-z])"
)
_HEADER_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!post-)(?<!entry-)(?<!article-)header(?![a-z])"
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?<!\S)(article|content|entry|main|post|story)([-_]?(body|content|text))?(?!\S)"
)

# Modifier and taxonomy classes (e.g. has-sidebar, tag-social) don't indicate an element's role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without)-\S+|(?<!\S)(?:category|tag)-\S+"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Token(NamedTuple):
    """A tag (``count`` 1, empty ``text``) or ``count`` words of text, with its ``block`` index."""

    name: str
    zone: str
    block: int
    count: int
    text: str


def tokenize_html(html: str | None) -> list[Token]:
    """Tokenize the visible content of a page, decoding character references.

    The article zone is the content of ``<article>``, falling back to ``<main>`` or equivalent
    markup. Unclosed boilerplate elements end where ``<main>`` begins. If all non-link text is
    classified as boilerplate (e.g. the page is one large form), the page is reparsed in lenient
    mode, which always treats ``<article>`` as content and does not treat forms as boilerplate.
    """
    html = _OVERLONG_CHARREF_PATTERN.sub("\ufffd", html or "")
    for lenient in (False, True):
        parser = _HtmlTokenizer(lenient)
        parser.feed(html)
        parser.close()
        text_tokens = [token for token in parser.tokens if token.text and token.count]
        if any(
            token.name == WORDS and token.zone != FURNITURE for token in text_tokens
        ):
            break
    resolved_zone = (
        UNMARKED if any(token.zone == ARTICLE for token in text_tokens) else ARTICLE
    )
    return [
        token._replace(zone=resolved_zone) if token.zone == _MAIN_ZONE else token
        for token in parser.tokens
    ]


class _Element(NamedTuple):
    tag: str
    zone: str
    unseen: bool


class _HtmlTokenizer(HTMLParser):
    """HTML parser that tracks open elements and tolerates missing or unmatched end tags."""

    def __init__(self, lenient: bool):
        super().__init__()
        self.lenient = lenient
        self.furniture_tags = (
            _BOILERPLATE_TAGS - {"form"} if lenient else _BOILERPLATE_TAGS
        )
        self.tokens: list[Token] = []
        self.open = [_Element("", UNMARKED, False)]
        self.n_open: Counter[str] = Counter()
        self.block = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        current_tag = self.open[-1].tag
        closes_sibling = current_tag == tag and tag in _OPTIONAL_END_TAGS
        if closes_sibling or (current_tag == "p" and tag not in _PHRASING_TAGS):
            self.handle_endtag(current_tag)
        element = self._element(tag, dict(attrs))
        if tag not in _VOID_TAGS:
            self.open.append(element)
            self.n_open[tag] += 1
        self._add_tag(element)

    def handle_endtag(self, tag: str) -> None:
        if not self.n_open[tag]:
            self.block += tag == "p"
            return
        while True:
            element = self.open.pop()
            self.n_open[element.tag] -= 1
            if element.tag == tag:
                return self._add_tag(element)

    def handle_data(self, data: str) -> None:
        _, zone, is_invisible = self.open[-1]
        if not is_invisible:
            name = LINK_WORDS if self.n_open["a"] else WORDS
            self.tokens.append(Token(name, zone, self.block, len(data.split()), data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do; the base class rejects unknown types."""
        return self.parse_bogus_comment(i)

    def _add_tag(self, element: _Element) -> None:
        if not element.unseen:
            self.block += element.tag not in INLINE_TAGS
            self.tokens.append(Token(element.tag, element.zone, self.block, 1, ""))

    def _element(self, tag: str, attributes: dict) -> _Element:
        _, parent_zone, is_invisible = self.open[-1]
        attr_text = ""
        if attributes and tag not in ("html", "body"):
            attr_values = map(attributes.get, ("class", "id", "role", "itemprop"))
            attr_text = _CAMEL_CASE_BOUNDARY.sub(
                "-", " ".join(filter(None, attr_values))
            ).lower()
            attr_text = _MODIFIER_NAME_PATTERN.sub("", attr_text)
            hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style") or ""
            )
            is_invisible = is_invisible or bool(hidden)
        return _Element(
            tag,
            self._zone(tag, attr_text, parent_zone),
            is_invisible or tag in _INVISIBLE_TAGS,
        )

    def _zone(self, tag: str, attr_text: str, parent_zone: str) -> str:
        if tag == "article" and self.lenient:
            return ARTICLE
        if tag == "main":
            return ARTICLE if parent_zone == ARTICLE else _MAIN_ZONE
        if (
            parent_zone == FURNITURE
            or tag in self.furniture_tags
            or _BOILERPLATE_NAME_PATTERN.search(attr_text)
        ):
            return FURNITURE
        if tag == "article" or parent_zone == ARTICLE:
            return ARTICLE
        # Headers are boilerplate only outside an article; an article's header contains its title.
        if tag == "header" or _HEADER_NAME_PATTERN.search(attr_text):
            return FURNITURE
        return _MAIN_ZONE if _ARTICLE_NAME_PATTERN.search(attr_text) else parent_zone
