"""Parse an HTML page into a flat list of text nodes and elements that index ranges of that list.

The parser is iterative, so deeply nested pages cannot hit the recursion limit.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_digest

from ebbtide.llm.text import WHITE_SPACE

# Tags grouped by their semantics in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist dialog iframe noscript object script select style svg template
    textarea title video""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())

# ARIA roles and class/id keywords that commonly indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
ADVERT_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner consent cookie cookies newsletter
    promo share sharing sponsor sponsored subscribe""".split()
)
COMMENT_WORDS = frozenset("comment commentlist comments replies".split())
BOILERPLATE_WORDS = frozenset(
    """breadcrumb breadcrumbs discussion footer gdpr header masthead menu modal nav navbar
    navigation notice pagination popup related reply sidebar social widget""".split()
)

# Generic words ignored when matching class names and ids such as "ad-slot" or "reader-comments".
FILLER_WORDS = frozenset(
    """area bar block bottom box buttons container inline list notice post reader section slot
    thread top unit user widget wrap wrapper""".split()
)

# Open elements that a start tag implicitly closes when their end tag is omitted.
_PARAGRAPH_TAGS = {"p"}
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Matches text and the markup after it. Unterminated markup consumes the rest of the input, so each
# page is scanned once. The standard library parser is several times slower and can rescan input.
_TEXT_AND_MARKUP = re.compile(
    r"""((?:[^<]++|<(?![a-z/!?]))*+)
    (?: <!--.*?(?:-->|\Z)
      | <(script|style|textarea)\b[^>]*+(?<!/).*?(?:</\2[^>]*+>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[^>]*+>?
      | \Z )""",
    re.DOTALL | re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HINT_ATTRIBUTE = re.compile("class|id|role|style|hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Modifiers such as "has-sidebar" and "tag-cookies", which do not indicate the element's purpose.
_QUALIFIER = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the text nodes in ``[start, end)``.

    Attributes:
        kind: ``main``, ``article``, ``furniture`` (boilerplate) or ``hidden`` based on tag or role;
            ``comments`` or ``advert`` if a class name or id matches, ignoring filler words;
            ``named`` if one merely contains a boilerplate keyword; otherwise empty.
        path: hash of the tags and class names from the root to this element.
        digest: content hash of the tag and all nested blocks and text. Attributes are excluded,
            so a menu hashes the same regardless of which entry is active.
        shape: structural hash of the path and the distinct child shapes, excluding text. A menu
            has the same shape regardless of the text or number of its entries.
        own_chars: length of the element's direct text, excluding child elements.
    """

    tag: str
    kind: str
    parent: Element | None
    start: int
    path: int = 0
    end: int = 0
    digest: int = 0
    shape: int = 0
    own_chars: int = 0
    children: list[Element] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)


class Outline:
    """A parsed page: its ``elements`` and decoded ``texts``, with a space at each block boundary.

    Elements are in document order and exclude inline formatting. Unclosed elements end where a
    browser would close them, or at the end of the page.
    """

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.elements = [Element("", "", None, 0)]
        self._open = list(self.elements)
        self._open_blocks = [""]
        self._open_tags = defaultdict(int)
        for text, _, slash, tag, attributes in _TEXT_AND_MARKUP.findall(html):
            if text:
                self.texts.append(_decode_entities(text) if "&" in text else text)
                self._open[-1].parts.append(self.texts[-1])
                self._open[-1].own_chars += len(text.strip())
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._close_through("")

    def _start(self, tag: str, attributes: str) -> None:
        if is_block := tag in BLOCK_TAGS:
            while tag != "br" and self._open_blocks[-1] in _IMPLIED_END_TAGS.get(
                tag, _PARAGRAPH_TAGS
            ):
                self._close_through(self._open_blocks[-1])
            self.texts.append(" ")
        if tag in VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        hint_attrs = (
            attributes if attributes and _HINT_ATTRIBUTE.search(attributes) else ""
        )
        kind, path_segment = _describe_element(
            tag, hint_attrs, self._open_tags["article"] > 0
        )
        if is_block or kind or self._open_tags[tag]:
            parent = self._open[-1]
            element = Element(
                tag,
                kind,
                parent,
                len(self.texts),
                _hash_parts(parent.path, path_segment),
            )
            for element_list in (self.elements, self._open, parent.children):
                element_list.append(element)
            self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(tag)

    def _end(self, tag: str) -> None:
        if self._open_tags[tag] and tag not in ("body", "html"):
            self._close_through(tag)
        elif tag in BLOCK_TAGS:
            self.texts.append(" ")

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.digest = text_hash(f"<{element.tag}>{''.join(element.parts)}")
            child_shapes = {
                child.shape for child in element.children if child.kind != "hidden"
            }
            element.shape = _hash_parts(element.path, *sorted(child_shapes))
            element.end, element.parts = len(self.texts), []
            if element.parent and element.kind != "hidden":
                element.parent.parts.append(f"<{element.digest}>")
            if element.tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self.texts.append(" ")
            if element.tag == tag:
                return


def text_hash(text: str) -> int:
    """Return a signed 64-bit hash of ``text``, ignoring whitespace."""
    return int.from_bytes(
        xxh3_64_digest(text.encode().translate(None, WHITE_SPACE)), signed=True
    )


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int parsing limit.
        return unescape(re.sub("&#[0-9]{99,};?", "\N{REPLACEMENT CHARACTER}", text))


@lru_cache(maxsize=4096)
def _hash_parts(*parts: int | str) -> int:
    return text_hash(repr(parts))


@lru_cache(maxsize=4096)
def _describe_element(tag: str, attributes: str, in_article: bool) -> tuple[str, str]:
    """Return an element's kind and path segment (its tag plus the words of its first class)."""
    if tag in ("body", "html"):
        return "", tag
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    first_class = "".join(attr_values.get("class", "").split()[:1])
    return _classify_element(tag, attr_values, in_article), ".".join(
        [tag, *_NAME_WORD.findall(first_class)]
    )


def _classify_element(tag: str, attr_values: dict[str, str], in_article: bool) -> str:
    role, style = (
        attr_values.get(name, "").replace(" ", "").lower() for name in ("role", "style")
    )
    names = _QUALIFIER.sub(
        "", f"{attr_values.get('class', '')} {attr_values.get('id', '')}"
    ).split()
    word_sets = [{word.lower() for word in _NAME_WORD.findall(name)} for name in names]

    def matches_keywords(keywords: frozenset[str]) -> bool:
        return any(
            words & keywords and words <= keywords | FILLER_WORDS for words in word_sets
        )

    if tag in NON_TEXT_TAGS or "hidden" in attr_values or "display:none" in style:
        return "hidden"
    if "main" in (tag, role):
        return "main"
    if matches_keywords(COMMENT_WORDS):
        return "comments"
    if "article" in (tag, role):
        return "article"
    # A header inside an article contains the headline, so it is not boilerplate.
    if role in BOILERPLATE_ROLES or (
        tag in BOILERPLATE_TAGS and not (in_article and tag == "header")
    ):
        return "furniture"
    if matches_keywords(ADVERT_WORDS):
        return "advert"
    hint_words = ADVERT_WORDS | COMMENT_WORDS | BOILERPLATE_WORDS
    return "named" if any(words & hint_words for words in word_sets) else ""
