"""Extract visible text blocks from an HTML page and rank them as content or boilerplate based on the markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by how they are rendered.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"p": _BLOCK_TAGS, "tr": {"tr"}}

# Tags, ARIA roles and class name keywords that sites use to mark boilerplate and main content.
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies search share sharing sidebar
    signup social sponsor sponsored subscribe widget""".split()
)
_SECONDARY_CONTENT_WORDS = set(
    "comment comments disqus promo related replies sponsored widget".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
_WRAPPER_WORDS = set("container grid layout wrap wrapper".split())
_NEUTRAL_WORDS = _WRAPPER_WORDS | set("area body inner page site text".split())
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
_STATE_SUFFIXES = ("-open", "-closed", "-enabled", "-disabled", "-free")

_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"\W*(\d+ (replies|responses)|(\d+ |reader )?(comments?|kommentare|commentaires|comentarios)( \(\d+\))?"
    r"|leave a (comment|reply))\W*",
    re.IGNORECASE,
)
_SINGLE_WORD_PATTERN = re.compile(r"\W*\w+\W*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TAG_START_PATTERN = re.compile(r"<[A-Za-z/!]")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_MAX_LINK_SHARE = 2 / 3


class ContentRank(IntEnum):
    """How strongly the markup indicates that a block is main content.

    An article in a container named like a sidebar is ``DOUBTED_ARTICLE``; among comments or teasers, ``LAST_RESORT``.
    A class name can therefore demote an article below other text, but never discards a page's only article.
    """

    FURNITURE = 0
    LAST_RESORT = 1
    ANYWHERE = 2
    DOUBTED_ARTICLE = 3
    CONTENT = 4
    ARTICLE = 5


def best_content_rank(blocks: list[tuple[ContentRank, str]]) -> ContentRank:
    """Return the highest rank of any block, regardless of text length. The result is at least ``LAST_RESORT``."""
    return max([ContentRank.LAST_RESORT, *(rank for rank, _ in blocks)])


def extract_visible_blocks(html: str) -> list[tuple[ContentRank, str]]:
    """Return the rank and text of every visible block, in document order.

    Character references are decoded and whitespace is collapsed to single spaces. Malformed markup is tolerated.
    """
    # Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
    html = _OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html)
    truncated_tag = _TAG_START_PATTERN.search(html, html.rfind(">") + 1)
    parser = _BlockParser()
    parser.feed(
        (html[: truncated_tag.start()] if truncated_tag else html).removeprefix(
            "\ufeff"
        )
    )
    parser.close()
    return parser.blocks


class _ElementContext(NamedTuple):
    """The rank and visibility of an element's text, derived from the element and its ancestors.

    Within boilerplate, ``ceiling`` is the highest rank that a nested article can still receive.
    """

    place: ContentRank = ContentRank.ANYWHERE
    ceiling: ContentRank = ContentRank.ARTICLE
    unseen: bool = False

    def inside(
        self, tag: str, attributes: dict[str, str | None], use_name_hints: bool
    ) -> _ElementContext:
        """Return the context for a child element. Some sites wrap the whole page in a form or a sidebar grid."""
        if (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        ):
            return self._replace(unseen=True)
        if "main" in (tag, attributes.get("role")):
            return self._replace(
                place=max(self.place, ContentRank.CONTENT), ceiling=ContentRank.ARTICLE
            )
        names = (
            (attributes.get("class"), attributes.get("id"), attributes.get("role"))
            if use_name_hints
            else ()
        )
        boilerplate_hints, has_content_hint = _classify_names(names)
        exempt = {"header"} if self.place > ContentRank.ANYWHERE else set()
        if tag in _BOILERPLATE_TAGS and tag not in exempt:
            return self.condemned(ContentRank.FURNITURE)
        context = self.condemned(ContentRank.ARTICLE) if tag == "form" else self
        if boilerplate_hints - exempt and not (has_content_hint and tag == "article"):
            demoted_rank = min(
                max(self.place, ContentRank.DOUBTED_ARTICLE), ContentRank.CONTENT
            )
            context = self.condemned(
                ContentRank.LAST_RESORT
                if boilerplate_hints & _SECONDARY_CONTENT_WORDS
                else demoted_rank
            )
        if tag == "article" or attributes.get("itemprop") == "articleBody":
            return context._replace(place=context.ceiling)
        if has_content_hint:
            hinted_rank = (
                ContentRank.CONTENT
                if context.ceiling == ContentRank.ARTICLE
                else min(context.ceiling, ContentRank.LAST_RESORT)
            )
            return context._replace(place=max(context.place, hinted_rank))
        return context

    def condemned(self, ceiling: ContentRank) -> _ElementContext:
        """Return a copy marked as boilerplate, with the rank of nested articles capped at ``ceiling``."""
        return self._replace(
            place=ContentRank.FURNITURE, ceiling=min(self.ceiling, ceiling)
        )


class _BlockParser(HTMLParser):
    """Collects ``blocks`` of (rank, text). Each open element is (tag, context, depth of its innermost block).

    A block takes the highest rank of its parts, so an inline element's class name cannot drop words from a sentence.
    """

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[ContentRank, str]] = []
        self._open = [("", _ElementContext(), 0)]
        self._n_open = Counter()
        self._parts = []
        self._linked = 0
        self._place = ContentRank.FURNITURE
        self._headings = Counter()
        self._open_sections = []
        self._sections = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[self._open[-1][2]][0], ()
            ):
                self._close_to(self._open[-1][2])
        if tag not in _VOID_TAGS:
            _, context, block_depth = self._open[-1]
            use_name_hints = (
                tag not in _HEADING_TAGS
                and tag not in ("html", "body")
                and not self._n_open["pre"]
            )
            block_depth = len(self._open) if tag in _BLOCK_TAGS else block_depth
            self._open.append(
                (tag, context.inside(tag, dict(attrs), use_name_hints), block_depth)
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        start = len(self.blocks)
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._n_open[tag]:
            self._close_to(
                next(
                    depth
                    for depth in reversed(range(len(self._open)))
                    if self._open[depth][0] == tag
                )
            )
        if tag in _HEADING_TAGS and 0 < start < len(self.blocks):
            rank, text = self.blocks[start]
            if _COMMENTS_HEADING_PATTERN.fullmatch(text):
                self._open_sections.append((len(self._open), tag, start))
            else:
                self._headings[tag, rank] += 1

    def handle_data(self, data: str) -> None:
        _, context, block_depth = self._open[-1]
        if not context.unseen:
            self._parts.append(data)
            if not data.isspace():
                self._place = max(self._place, context.place)
            if self._n_open["a"] and self._open[block_depth][0] != "h1":
                self._linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error instead."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        """Finish parsing and mark each comments section as boilerplate, from its heading to the end of its parent.

        A one-word heading is an ordinary section title if it is in an article or other headings share its tag and rank.
        """
        super().close()
        self._end_block()
        self._close_to(0)
        marked_end = 0
        for start, end, tag in sorted(self._sections):
            rank, heading = self.blocks[start]
            if not (
                _SINGLE_WORD_PATTERN.fullmatch(heading)
                and (rank == ContentRank.ARTICLE or self._headings[tag, rank])
            ):
                start, marked_end = max(start, marked_end), max(end, marked_end)
                self.blocks[start:marked_end] = [
                    (ContentRank.FURNITURE, text)
                    for _, text in self.blocks[start:marked_end]
                ]

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._n_open[self._open.pop()[0]] -= 1
        while self._open_sections and self._open_sections[-1][0] > depth:
            _, tag, start = self._open_sections.pop()
            self._sections.append((start, len(self.blocks), tag))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            is_menu = (
                self._place != ContentRank.ARTICLE
                and self._linked > _MAX_LINK_SHARE * len(text)
            )
            self.blocks.append(
                (ContentRank.FURNITURE if is_menu else self._place, text)
            )
        self._parts, self._linked, self._place = [], 0, ContentRank.FURNITURE


@lru_cache(1024)
def _classify_names(names: tuple[str | None, ...]) -> tuple[frozenset[str], bool]:
    """Return the boilerplate keywords in an element's class, id and role, and whether any name marks only content.

    A wrapper name that mixes content and boilerplate keywords, such as ``content-sidebar-wrap``, counts as neither.
    """
    boilerplate_hints = frozenset()
    has_content_hint = False
    for name in " ".join(filter(None, names)).split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        has_content_hint |= (
            bool(words & _CONTENT_WORDS) and words <= _CONTENT_WORDS | _NEUTRAL_WORDS
        )
        wraps_content = (
            words & _CONTENT_WORDS
            and words & _WRAPPER_WORDS
            and not words & _SECONDARY_CONTENT_WORDS
        )
        if not (
            wraps_content
            or name.startswith(_MODIFIER_PREFIXES)
            or name.endswith(_STATE_SUFFIXES)
        ):
            boilerplate_hints |= words & _BOILERPLATE_WORDS
    return boilerplate_hints, has_content_hint
