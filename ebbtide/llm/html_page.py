"""Extract a page's main content, removing boilerplate first by host template and then by markup."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from itertools import accumulate, compress
from typing import NamedTuple

from ebbtide.llm.html_outline import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Element,
    Outline,
    text_hash,
)

_ASIDE_TAGS = ("aside", "footer", "nav")

# Inside an article, blocks over this many characters are never adverts, regardless of class or id.
_MAX_ADVERT_LENGTH = 200


class Template(NamedTuple):
    """A host's page template, inferred from block frequencies.

    Attributes:
        around: digests and shapes of blocks that repeat across many of the host's pages.
        inside: those frequent enough to be removed even from inside an article.
        body_paths: paths of the blocks that contain most of the non-repeated text.
    """

    around: Collection[int] = ()
    inside: Collection[int] = ()
    body_paths: Collection[int] = ()


class Page:
    """A page's text nodes with a keep mask. Scripts and hidden elements are dropped up front.

    If ``markup`` is false, tags, roles, class names and ids are not used as semantic hints.
    """

    def __init__(self, html: str, markup: bool = True):
        outline = Outline(html)
        self._texts = outline.texts
        self._elements = outline.elements
        self._markup = markup
        self._kept = [True] * len(self._texts)
        self._lengths = [len(text.strip()) for text in self._texts]
        self._drop(element for element in self._elements if element.kind == "hidden")
        self._through = [0, *accumulate(map(int.__mul__, self._lengths, self._kept))]
        self._declared = self._declared_parts() if markup else []

    def text(self) -> str:
        """Return the retained text with whitespace collapsed."""
        return " ".join("".join(compress(self._texts, self._kept)).split())

    def content_hash(self) -> int:
        """Hash the declared article, or all text if there is none, to detect duplicate pages."""
        content_roots = self._declared or self._elements[:1]
        return text_hash(
            "".join(
                text for e in content_roots for text in self._texts[e.start : e.end]
            )
        )

    def blocks(self) -> list[Element]:
        """Return the block-level elements that contain text."""
        return [e for e in self._elements if e.tag in BLOCK_TAGS and self._size(e)]

    def remove_template(self, template: Template) -> int:
        """Remove blocks matching the host template and return the number of characters removed.

        Blocks with repeated content are removed. Blocks with a repeated shape but varying text are
        template slots, and are removed unless they contain the article or are inside it.
        """
        if not (template.around or template.inside):
            return 0
        blocks = self.blocks()
        regions = {
            *self._declared,
            *(b.parent for b in blocks if b.path in template.body_paths),
        }
        headline = self._headline_region(regions)
        protected = {
            ancestor
            for region in regions | headline
            for ancestor in _iter_self_and_ancestors(region)
        }
        in_content = self._descendants(
            regions | headline if regions else self._elements[:1]
        )
        in_article = self._descendants(e for e in self._declared if e.kind == "article")
        return self._drop(
            block
            for block in blocks
            if block not in protected
            if block.digest
            in (template.inside if block in in_article else template.around)
            or (block not in in_content and block.shape in template.around)
        )

    def remove_by_markup(self) -> int:
        """Remove remaining boilerplate by markup and return the number of characters removed.

        This covers cases that frequency counts miss: hosts with few pages, and rare blocks.
        """
        if not self._markup:
            return 0
        content_roots = self._declared or self._elements[:1]
        size_before = self._kept_size()
        bounds = [
            0,
            *(bound for root in content_roots for bound in (root.start, root.end)),
            len(self._texts),
        ]
        for start, end in zip(bounds[::2], bounds[1::2]):
            self._kept[start:end] = [not length for length in self._lengths[start:end]]

        protected = {
            ancestor
            for root in content_roots
            for ancestor in _iter_self_and_ancestors(root)
        }
        candidates = [e for e in self._elements if e.kind and e not in protected]
        self._drop(
            element
            for element in candidates
            if self._surrounds(element, content_roots[0])
        )
        comments = [e for e in candidates if e.kind == "comments"]
        mask_with_comments = list(self._kept)
        self._drop(comments)
        if comments and content_roots[0].kind == "article":
            # Real comments come after the article, so restore matches followed by more article text.
            text_indices = compress(
                range(len(self._kept)), map(min, self._lengths, self._kept)
            )
            last_index = max(text_indices, default=0)
            self._kept[:last_index] = mask_with_comments[:last_index]
        return size_before - self._kept_size()

    def _surrounds(self, element: Element, content_root: Element) -> bool:
        """Return whether ``element`` is boilerplate.

        Inside a declared article, a class name or id is not enough, since authors set those too.
        """
        if element.kind == "advert" and content_root.kind == "article":
            is_section = any(child.tag in HEADING_TAGS for child in element.children)
            return not is_section and self._size(element) <= _MAX_ADVERT_LENGTH
        if element.kind == "named":
            is_section = content_root.kind == "article" or (
                content_root.kind,
                element.tag,
            ) == ("main", "section")
            return not is_section and 2 * self._size(element) <= self._size(
                content_root
            )
        return element.kind in ("furniture", "advert")

    def _size(self, element: Element) -> int:
        return self._through[element.end] - self._through[element.start]

    def _kept_size(self) -> int:
        return sum(compress(self._lengths, self._kept))

    def _drop(self, ordered_elements: Iterable[Element]) -> int:
        last_end = dropped_chars = 0
        for element in ordered_elements:
            if element.end > last_end:
                span = slice(element.start, element.end)
                last_end = element.end
                dropped_chars += sum(compress(self._lengths[span], self._kept[span]))
                self._kept[span] = [False] * (element.end - element.start)
        return dropped_chars

    def _descendants(self, roots: Iterable[Element]) -> set[Element]:
        """Return ``roots`` and all their descendants."""
        descendants = set(roots)
        for element in self._elements if descendants else ():
            if element.parent in descendants:
                descendants.add(element)
        return descendants

    def _headline_region(self, regions: Collection[Element]) -> set[Element]:
        """Return the headline's parent, or the headline itself if its parent is the whole page."""
        end = min((region.end for region in regions), default=0)
        for element in reversed(self._elements):
            if element.tag == "h1" and element.start < end:
                return {
                    (
                        element
                        if element.parent.tag in ("", "html", "body")
                        else element.parent
                    )
                }
        return set()

    def _declared_parts(self) -> list[Element]:
        """Return the longest declared article and its sibling articles, falling back to ``main``.

        Ties are broken by document order. Teasers and comments are always excluded, even when
        marked up as articles. A form or layout block may wrap the whole page, so an element inside
        one qualifies if it has more text than the rest of the page.
        """
        elements, size = self._elements, self._size
        boilerplate = self._descendants(
            e for e in elements if e.kind not in ("", "article", "main")
        )
        asides = (e for e in elements if e.kind == "comments" or e.tag in _ASIDE_TAGS)
        excluded = self._descendants(asides)
        content_size = self._through[-1] - sum(
            size(e) for e in boilerplate if e.parent not in boilerplate
        )
        for kind in ("article", "main"):
            declared = [e for e in elements if e.kind == kind and e not in excluded]
            preferred = [
                e
                for e in declared
                if e not in boilerplate and 4 * size(e) >= content_size
            ]
            if candidates := preferred or [
                e for e in declared if size(e) > content_size
            ]:
                parent = max(candidates, key=size).parent
                return [element for element in declared if element.parent is parent]
        headline = next(
            (e for e in elements if e.tag == "h1" and e not in excluded), None
        )
        return [
            e
            for e in _iter_self_and_ancestors(headline)
            if e.tag == "form" and size(e) > content_size
        ][:1]


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
