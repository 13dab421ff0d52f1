"""Parse a web page into text blocks annotated with features from their markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories: block-level, void (no end tag), hidden (content is not prose), and
# boilerplate around an article.
_BLOCK_TAGS = _names(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre "
    "section summary table td th tr ul"
)
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_HIDDEN_TAGS = _names(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video"
)
_BOILERPLATE_TAGS = _names("aside dialog footer form header menu nav")
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_WORDS = _names(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright foot footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "side sidebar social sponsor sponsored subscribe widget"
)
_ARTICLE_WORDS = _names("article content entry main post story")
# ARIA roles of UI controls. In a class or id, these words are just as likely to name a topic.
_BOILERPLATE_ROLES = _names("alertdialog dialog menubar search tablist toolbar")
# Article confidence score by tag. A keyword from _ARTICLE_WORDS scores 1.
_ARTICLE_TAGS = {"main": 2, "article": 3}

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as has-sidebar or tag-social do not identify the element's purpose.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TRUNCATED_MARKUP = re.compile(r"<(?:[a-zA-Z/!?]|$)")


class Block(NamedTuple):
    """A text block and its markup features.

    ``heading`` is the heading tag, or empty for other text. ``in_article`` is a confidence score:
    0 outside any article markup, and higher for stronger article signals.
    """

    text: str
    link_density: float
    heading: str
    in_article: int
    in_furniture: bool


class Page(NamedTuple):
    """A parsed page. ``furniture`` maps each boilerplate element's index to its block range."""

    blocks: list[Block]
    furniture: dict[int, tuple[int, int]]

    def wrappers(self) -> set[int]:
        """Find boilerplate elements that contain an ``h1`` and most of the page's non-link text."""
        cum_chars = [
            0,
            *accumulate(len(b.text) * (1 - b.link_density) for b in self.blocks),
        ]
        cum_h1_count = [0, *accumulate(block.heading == "h1" for block in self.blocks)]
        return {
            element_index
            for element_index, (start, end) in self.furniture.items()
            if cum_h1_count[end] > cum_h1_count[start]
            and 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
        }


class _Scope(NamedTuple):
    """An open element and the properties inherited by the text inside it."""

    tag: str = ""
    unseen: bool = False
    link: bool = False
    heading: str = ""
    article: int = 0
    furniture: str = ""


def parse_page(html: str, wrappers: Container[int] = ()) -> Page:
    """Extract non-empty text blocks in page order, decoding entities and collapsing whitespace.

    Elements in ``wrappers`` are not treated as boilerplate based on attribute keywords or a
    ``form`` tag.
    """
    parser = _BlockParser(wrappers)
    # The standard parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
    if not _TRUNCATED_MARKUP.match(parser.rawdata):
        parser.close()
    return parser.end_page()


class _BlockParser(HTMLParser):
    def __init__(self, wrappers: Container[int]) -> None:
        super().__init__(convert_charrefs=True)
        self._page = Page([], {})
        self._wrappers = wrappers
        self._elements = 0
        self._scopes, self._open = [_Scope()], Counter()
        # Stack of (element index, first block index) for the open elements.
        self._starts: list[tuple[int, int]] = []
        self._parts: list[tuple[str, _Scope]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
        if tag in _BLOCK_TAGS:
            self._close("p")
        if (
            tag == "a"
            or tag == self._scopes[-1].tag
            and tag in ("li", "dd", "dt", "td", "th")
        ):
            self._close(tag)
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._elements += 1
            is_wrapper = self._elements in self._wrappers
            self._scopes.append(
                _enter_scope(self._scopes[-1], tag, dict(attrs), is_wrapper)
            )
            self._starts.append((self._elements, len(self._page.blocks)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._scopes[-1].unseen:
            self._parts.append((data, self._scopes[-1]))
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        parts, self._parts = self._parts, []
        # Drop inline boilerplate, such as a share button or ad, but keep the rest of the paragraph.
        if any(data.strip() and not scope.furniture for data, scope in parts):
            parts = [(data, scope) for data, scope in parts if not scope.furniture]
        if text := " ".join("".join(data for data, _ in parts).split()):
            link_chars = sum(
                len(" ".join(data.split())) for data, scope in parts if scope.link
            )
            scope = next(scope for data, scope in parts if data.strip())
            self._page.blocks.append(
                Block(
                    text,
                    link_chars / len(text),
                    scope.heading,
                    scope.article,
                    bool(scope.furniture),
                )
            )

    def end_page(self) -> Page:
        self.end_block()
        while self._starts:
            self._leave()
        return self._page

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._leave()

    def _leave(self) -> None:
        scope, (element_index, start) = self._scopes.pop(), self._starts.pop()
        self._open[scope.tag] -= 1
        if scope.furniture:
            self._page.furniture[element_index] = start, len(self._page.blocks)


def _enter_scope(
    parent: _Scope, tag: str, attributes: dict[str, str | None], is_wrapper: bool
) -> _Scope:
    words, is_hidden = set(), False
    if attributes and tag not in ("html", "body"):
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        words = {
            word.lower()
            for word in _NAME_PART.findall(_MODIFIER_CLASS.sub("", attr_text))
        }
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
    markers = {tag} & _BOILERPLATE_TAGS | {attributes.get("role")} & _BOILERPLATE_ROLES
    markers = markers - {"form"} if is_wrapper else markers | words & _BOILERPLATE_WORDS
    boilerplate_marker = parent.furniture or min(markers, default="")
    # An article's own header contains its title, and some pages wrap everything in a form.
    is_title = (
        tag in _HEADING_TAGS and boilerplate_marker == "header" and parent.article
    )
    if is_title or tag == "main" or tag == "article" and boilerplate_marker == "form":
        boilerplate_marker = ""
    has_article_keyword = tag in _BLOCK_TAGS and not words.isdisjoint(_ARTICLE_WORDS)
    return _Scope(
        tag,
        parent.unseen or is_hidden or tag in _HIDDEN_TAGS,
        parent.link or tag == "a" and "href" in attributes,
        tag if tag in _HEADING_TAGS else "" if tag in _BLOCK_TAGS else parent.heading,
        max(parent.article, _ARTICLE_TAGS.get(tag, int(has_article_keyword))),
        boilerplate_marker,
    )
