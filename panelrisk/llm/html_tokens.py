"""Tokenise a possibly malformed HTML page into a balanced token sequence.

A token represents the start or end of a block element, or the text between two such boundaries.
Each token hashes its content and its ancestor path, so identical markup in different contexts
produces different tokens. Start tokens are even and text tokens are odd. An end token is the
bitwise complement of its start token, and is therefore negative.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Container tags define the page layout; prose tags only structure its text.
_CONTAINER_TAGS = frozenset(
    """article aside center details dialog div fieldset footer form header main menu nav section
    td""".split()
)
_PROSE_TAGS = frozenset(
    """address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol
    p pre summary table tbody tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PROSE_TAGS
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_SKIPPED_CONTENT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and head nouns of class names, IDs and roles, that indicate boilerplate. The head noun is
# the last word of a name, ignoring words that only describe layout.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alertdialog aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog foot footer login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond search share sharing
    side sidebar signup skip social sponsor sponsored subscribe toolbar topbar""".split()
)
_LAYOUT_WORDS = frozenset(
    """area bar block body bottom box buttons column container content form inner item items left
    link links list main outer panel posts primary right row secondary section slot stories text top
    unit widget widgets wrap wrapper""".split()
)
_HEADER_WORDS = frozenset(("head", "header"))
_ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))

_MARKUP = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
           | [!?] [^>]*+ >?
           | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+ (?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)-\S*")
_NAME_WORD = re.compile(r"(?<![0-9])(?:[A-Z]?[a-z]++|[A-Z]++)(?![0-9]+[a-z])")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])[0-9]+|[0-9]{3,}")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")
_LETTER_OR_DIGIT = re.compile(r"\w")

# Divisor for the site template weight of prose flagged as boilerplate only by a name or a <form>.
_SUSPECT_PENALTY = 50


@dataclass(eq=False)
class Element:
    """An HTML element spanning the text blocks ``[first, stop)``, with their character counts.

    ``words`` come from its class, role and id attributes. ``is_apart`` is set if the element or an
    ancestor is hidden or has a boilerplate tag. ``is_suspect`` marks likely boilerplate that may
    still turn out to wrap the article.
    """

    tag: str
    token: int
    parent: "Element | None"
    words: Set[str] = frozenset()
    nth: int = 0
    first: int = 0
    stop: int = 0
    chars: int = 0
    link_chars: int = 0
    is_links: bool = True
    has_headline: bool = False
    in_content: bool = False
    is_apart: bool = False
    is_suspect: bool = False
    is_furniture: bool = False

    @property
    def is_box(self) -> bool:
        """Whether this is a layout container rather than a prose element."""
        return self.parent is None or self.tag in _CONTAINER_TAGS

    def nearest_box(self) -> "Element":
        """Return the closest enclosing container, which may be this element."""
        return next(element for element in self.lineage() if element.is_box)

    def nearest_article(self) -> "Element | None":
        """Return the closest enclosing ``<article>``, which may be this element, or None."""
        return next(
            (element for element in self.lineage() if element.tag == "article"), None
        )

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """A run of text with character references decoded and whitespace collapsed."""

    text: str
    token: int
    element: Element
    link_chars: int

    @property
    def prose(self) -> int:
        """The number of non-link characters, or 0 if the block is flagged as boilerplate."""
        return 0 if self.element.is_furniture else len(self.text) - self.link_chars

    @property
    def weight(self) -> int:
        """The block's contribution to its slot's weight.

        Suspected boilerplate is only down-weighted, so a template can override a misleading name.
        """
        is_suspect = self.element.is_furniture and not self.element.is_apart
        return (
            (len(self.text) - self.link_chars) // _SUSPECT_PENALTY
            if is_suspect
            else self.prose
        )


class Page:
    """A parsed HTML page.

    ``nths`` and ``parts`` are parallel to ``tokens``. ``nths`` holds each token's zero-based
    occurrence index. ``parts`` holds the element for a start token, the block for a text token,
    and None for an end token. Unclosed elements are closed with their parent, and unmatched end
    tags are ignored.
    """

    def __init__(self, source: str):
        self.tokens: list[int] = []
        self.nths: list[int] = []
        self.parts: list[Element | Block | None] = []
        self.elements: list[Element] = []
        self.blocks: list[Block] = []
        self.title = ""
        self._seen, self._open_tags = {}, Counter()
        self._open: list[Element] = []
        self._pieces: list[str] = []
        self._link_chars = self._link_depth = 0
        self._muting_tag = ""
        self._muting_count = 0
        self._muting_depth = 0
        self._push(Element("", 0, None))
        self._read(source)
        while self._open:
            self._pop()
        self._mark_furniture()
        self.clear(max(self.elements, key=self._claims().get))

    def clear(self, article: Element) -> None:
        """Clear the suspected boilerplate flag on ``article`` and its ancestors."""
        if article.is_furniture:
            for element in article.lineage():
                element.is_suspect = False
            self._mark_furniture()

    def identity(self) -> int:
        """Return a fingerprint shared by pages with the same article, regardless of boilerplate."""
        headlines = [block.text for block in self.blocks if block.element.tag == "h1"]
        longest = max(self.blocks, key=lambda block: block.prose, default=None)
        return _hash(
            "\n".join([self.title, *headlines, longest.text if longest else ""]), 0
        )

    def weights(self) -> list[int]:
        """Return per-token weights: the block weight for text, 1 for a container start, else 0."""
        return [
            (
                part.weight
                if isinstance(part, Block)
                else int(part is not None and part.is_box)
            )
            for part in self.parts
        ]

    def _read(self, source: str) -> None:
        position = 0
        while match := _MARKUP.search(source, position):
            self._text(source[position : match.start()])
            position = match.end()
            slash, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag == "br":
                self._text(" ")
            elif tag == "hr":
                self._end_block()
            elif slash:
                self._end_tag(tag)
            elif tag in _BLOCK_TAGS:
                self._start_block(tag, attributes)
            elif attributes.endswith("/") and tag != "a":
                continue
            elif tag in _RAW_TEXT_END:
                end_match = _RAW_TEXT_END[tag].search(source, position)
                if tag == "title" and end_match and not self.title:
                    self.title = source[position : end_match.start()]
                position = end_match.end() if end_match else len(source)
            else:
                self._start_inline(tag, attributes)
        self._text(source[position:])

    def _text(self, raw: str) -> None:
        if not raw or self._muting_count:
            return
        text = (
            html.unescape(_OVERLONG_REFERENCE.sub("&#0;", raw)) if "&" in raw else raw
        )
        self._pieces.append(text)
        if self._link_depth:
            self._link_chars += len(text.strip())
        elif _LETTER_OR_DIGIT.search(text):
            self._open[-1].is_links = False

    def _start_inline(self, tag: str, attributes: str) -> None:
        if self._muting_count:
            self._muting_count += tag == self._muting_tag
            return
        *_, nouns, is_hidden = _parse_attributes(attributes, self._open[-1].tag)
        # Within a sentence, a class or ID describes the text's topic, not its role on the page.
        in_prose = not self._open[-1].is_box or any(
            map(str.strip, reversed(self._pieces))
        )
        is_boilerplate = not in_prose and not _BOILERPLATE_WORDS.isdisjoint(nouns)
        if tag in _SKIPPED_CONTENT_TAGS or is_hidden or is_boilerplate:
            self._muting_tag, self._muting_count, self._muting_depth = (
                tag,
                1,
                len(self._open),
            )
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

    def _start_block(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        self._end_block()
        parent = self._open[-1]
        name, words, nouns, is_hidden = _parse_attributes(attributes, tag)
        element = Element(tag, _hash(f"{tag} {name}", parent.token), parent, words)
        is_main = tag == "main" or words == {"main"}
        is_header = tag == "header" or not _HEADER_WORDS.isdisjoint(nouns)
        in_article = parent.in_content or not _ARTICLE_WORDS.isdisjoint(
            words | parent.words
        )
        element.has_headline = is_main or tag == "h1"
        element.in_content = parent.in_content or is_main or tag == "article"
        element.is_apart = parent.is_apart or is_hidden or tag in _BOILERPLATE_TAGS
        element.is_suspect = (
            tag == "form"
            or not _BOILERPLATE_WORDS.isdisjoint(nouns)
            or (is_header and not in_article)
        )
        self._push(element)

    def _end_tag(self, tag: str) -> None:
        if self._muting_count and tag == self._muting_tag:
            self._muting_count -= 1
        elif tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag]:
            while self._pop().tag != tag:
                continue
        elif tag == "p":
            self._end_block()

    def _add(self, token: int, part: Element | Block | None) -> int:
        occurrence = self._seen[token] = self._seen.get(token, -1) + 1
        self.tokens.append(token)
        self.nths.append(occurrence)
        self.parts.append(part)
        return occurrence

    def _push(self, element: Element) -> None:
        element.first, element.nth = len(self.blocks), self._add(element.token, element)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> Element:
        self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._add(~element.token, None)
        element.stop = len(self.blocks)
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.is_links &= element.is_links
            parent.has_headline |= element.has_headline
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        if len(self._open) < self._muting_depth:
            self._muting_count = 0
        return element

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            block = Block(text, _hash(text, element.token) | 1, element, link_chars)
            self.blocks.append(block)
            self._add(block.token, block)
            element.chars += len(text)
            element.link_chars += link_chars
        self._pieces, self._link_chars = [], 0

    def _mark_furniture(self) -> None:
        for element in self.elements[1:]:
            flags = element.is_apart, element.is_suspect, element.parent.is_furniture
            element.is_furniture = any(flags)

    def _claims(self) -> dict[Element, tuple[int, bool]]:
        """Score each element as an article candidate by its markup. Non-boilerplate wins ties.

        Length is ignored, so a short article in a misnamed wrapper scores the same as a long one.
        """
        scores = dict.fromkeys(self.elements, 0)
        articles = [e for e in self.elements if e.tag == "article" and not e.is_apart]
        if len(articles) == 1:
            scores[articles[0]] = 1
        has_prose = any(block.prose for block in self.blocks)
        for heading, body in pairwise(block.element for block in self.blocks):
            if (
                heading.tag not in HEADING_TAGS
                or body.tag in HEADING_TAGS
                or body.is_links
            ):
                continue
            if heading.tag == "h1" and not any(map(_is_banner, heading.lineage())):
                scores[heading] = 4
            elif [heading.nearest_article()] == articles:
                scores[heading] = 3
            elif not (heading.is_furniture and has_prose):
                scores[heading] = 2
        scores |= {e: 5 for e in self.elements if e.in_content and e.has_headline}
        scores |= {e: 6 for e in self.elements if e.in_content and e.tag == "h1"}
        return {
            e: (0 if e.is_apart else score, not e.is_furniture)
            for e, score in scores.items()
        }


def _is_banner(element: Element) -> bool:
    names = element.words | {element.tag}
    return element.is_suspect and not names.isdisjoint(
        {*_HEADER_WORDS, "banner", "masthead"}
    )


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 2 << 1


def _parse_attributes(
    attributes: str, block_tag: str
) -> tuple[str, set[str], set[str], bool]:
    """Return an element's name (serial numbers stripped), words, head nouns and hidden flag.

    The head noun is ``ad`` for ``ad-slot`` and ``effects`` for ``side-effects``. IDs on or inside
    a heading are ignored because they only repeat its text.
    """
    if not attributes:
        return "", set(), set(), False
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )
    keys = ("class", "role") if block_tag in HEADING_TAGS else ("class", "role", "id")
    names = " ".join(values.get(key, "") for key in keys).split()
    words = set()
    nouns = set()
    for name in names:
        parts = [word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", name))]
        words.update(parts)
        nouns.update([word for word in parts if word not in _LAYOUT_WORDS][-1:])
    return _SERIAL_NUMBER.sub("", names[0]) if names else "", words, nouns, is_hidden
