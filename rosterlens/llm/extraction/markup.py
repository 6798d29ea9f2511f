"""Parse HTML into text lines annotated with their markup context."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by their effect on text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "script style title noscript template svg iframe select textarea button".split()
)
_CONTAINER_TAGS = set("html body main article section div td".split())
_BOILERPLATE_TAGS = set("nav aside header footer form menu dialog".split())
_TEXT_BLOCK_TAGS = """
    address blockquote br caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4
    h5 h6 hgroup hr legend li ol p pre summary table tbody tfoot th thead tr ul
""".split()
_BLOCK_TAGS = {*_CONTAINER_TAGS, *_BOILERPLATE_TAGS, *_TEXT_BLOCK_TAGS}
# Tags that a sibling closes implicitly, mapped to the list or table tags that bound their scope.
_IMPLIED_END_TAG_SCOPES = {
    "li": {"ul", "ol", "menu"},
    "td": {"table"},
    "th": {"table"},
    "tr": {"table"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog disqus footer header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
_LAYOUT_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects integer strings with thousands of digits, which are invalid code points anyway.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
_TAG_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_MAX_IMPLIED_END_TAGS = 16
_MIN_WRAPPED_CHARS = 200


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and its inherited state. ``style`` hashes its path of tags and classes.

    ``furniture`` is the nearest enclosing boilerplate element, and ``article`` is the nearest
    enclosing element marked as an article.
    """

    tag: str
    parent: "Element | None" = None
    style: int = 0
    hidden: bool = False
    in_link: bool = False
    in_article_header: bool = False
    decorated: bool = False
    furniture: "Element | None" = None
    article: "Element | None" = None

    @property
    def is_container(self) -> bool:
        return self.tag in _CONTAINER_TAGS


class Line(NamedTuple):
    text: str
    block: Element
    link_chars: int

    @property
    def may_be_content(self) -> bool:
        """True outside boilerplate. Within an article header, only h1 and h2 lines qualify."""
        block = self.block
        return not block.furniture and (
            not block.in_article_header or block.tag in ("h1", "h2")
        )

    @property
    def is_links(self) -> bool:
        return 2 * self.link_chars > len(self.text)


def parse_html_lines(html: str) -> list[Line]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    _unmark_page_wrapper(parser.lines)
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._open = [Element("")]
        self._blocks = self._open.copy()
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._close_implied(tag)
        if tag not in _VOID_TAGS:
            element = _create_element(
                self._open[-1], tag, {name: value or "" for name, value in attrs}
            )
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._end_line()
                self._blocks.pop()
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.hidden and element.furniture is self._blocks[-1].furniture:
            self._texts.append(data)
            self._link_chars += element.in_link and len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Flush the remaining text, discarding a truncated trailing tag or comment."""
        if not _TAG_START_PATTERN.match(self.rawdata):
            super().close()
        self._end_line()

    def _end_line(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self.lines.append(Line(text, self._blocks[-1], self._link_chars))
        self._texts, self._link_chars = [], 0

    def _close_implied(self, tag: str) -> None:
        if self._blocks[-1].tag == "p" and tag != "br":
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAG_SCOPES:
            for block in reversed(self._blocks[-_MAX_IMPLIED_END_TAGS:]):
                if block.tag == tag:
                    self.handle_endtag(tag)
                if block.tag == tag or block.tag in _IMPLIED_END_TAG_SCOPES[tag]:
                    break


def _create_element(parent: Element, tag: str, attrs: dict[str, str]) -> Element:
    classes = attrs.get("class", "")
    role = attrs.get("role", "")
    is_main = "main" in (tag, role)
    is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
    in_article = parent.article is not None
    is_article_header = tag == "header" and in_article

    tokens = (
        _tokenize_names(f"{classes} {attrs.get('id', '')} {role}") if attrs else set()
    )
    if in_article and "header" in tokens:
        is_article_header = True
        tokens = tokens - {"header"}
    is_boilerplate = bool(tokens & _BOILERPLATE_KEYWORDS) or (
        tag in _BOILERPLATE_TAGS and not is_article_header
    )
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )

    element = Element(
        tag,
        parent,
        (
            hash((parent.style, tag, classes))
            if tag not in ("html", "body")
            else parent.style
        ),
        hidden=parent.hidden or bool(is_hidden),
        in_link=parent.in_link or (tag == "a" and "href" in attrs),
        in_article_header=parent.in_article_header or is_article_header,
        decorated=parent.decorated or bool(classes) or "id" in attrs,
        article=parent.article,
    )
    if not (is_main or tag in ("html", "body")):
        element.furniture = element if is_boilerplate else parent.furniture
    if is_main or (is_article and not (in_article and parent.article.tag == "article")):
        element.article, element.decorated = element, False
    return element


def _unmark_page_wrapper(lines: list[Line]) -> None:
    """Clear the boilerplate marker from blocks inside a page layout wrapper.

    A form, or a div named like 'sidebar-left', is layout if it holds the h1 and most of the text.
    """
    char_counts = Counter()
    for line in lines:
        char_counts[line.block.furniture] += len(line.text)
    threshold = max(char_counts.total() / 2, _MIN_WRAPPED_CHARS)
    for wrapper in {
        line.block.furniture for line in lines if line.block.tag == "h1"
    } - {None}:
        if (
            wrapper.tag in ("div", "section", "form", "article")
            and char_counts[wrapper] > threshold
        ):
            for block in (
                line.block for line in lines if line.block.furniture is wrapper
            ):
                block.furniture = None


def _tokenize_names(names: str) -> set[str]:
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(
            _LAYOUT_MODIFIER_PATTERN.sub("", names)
        )
    }
