"""Article boundary detection on the lines that remain after differencing."""

from collections import Counter
from collections.abc import Iterable

from rosterlens.llm.extraction.markup import Element, Line

# Without an article element, the article is the smallest container with this share of the page's
# unique prose. The share is lower for containers with the headline, to exclude long comments.
_SHARE, _SHARE_WITH_HEADLINE = 0.8, 0.3


def select_article_lines(
    lines: list[Line], unique_indices: list[int], template_indices: set[int]
) -> list[int]:
    """Return the indices of the article's unique lines and of shared lines in its body text.

    ``template_indices`` are the lines shared with all the nearest neighbours. Unless they are in an
    article element, they are restored only if they fall between the article's unique lines.
    """
    content = {i: line for i, line in enumerate(lines) if line.may_be_content}
    if article_element := _find_article_element(content.values()):
        content = {
            i: line
            for i, line in content.items()
            if line.block.article is article_element
        }
    unique_lines = {i: content[i] for i in unique_indices if i in content}
    prose = {
        i: line
        for i, line in unique_lines.items()
        if not line.is_links or line.block.tag == "h1"
    }
    styles = {line.block.style for line in prose.values()}

    if article_element and article_element.tag != "main":
        return [
            i
            for i, line in content.items()
            if line.block.style in styles or _is_plain(line.block)
        ]
    if not prose:
        return []
    container_elements = _find_main_container_elements(
        list(prose.values()), content.values()
    )
    body_indices = [
        i
        for i, line in prose.items()
        if line.block in container_elements or line.block.tag == "h1"
    ]
    same_style_indices = (
        i
        for i, line in content.items()
        if line.block in container_elements and line.block.style in styles
        if i not in template_indices or body_indices[0] < i < body_indices[-1]
    )
    return sorted({*body_indices, *same_style_indices})


def _find_article_element(lines: Iterable[Line]) -> Element | None:
    """Return the article element with the headline or the most text, falling back to ``<main>``."""
    weights, with_headline = Counter(), set()
    for line in lines:
        if (element := line.block.article) and not line.is_links:
            # Prefer an article over its enclosing <main>, unless it is only a short teaser.
            weights[element] += len(line.text) * (1 if element.tag == "main" else 4)
            if line.block.tag == "h1" and element.tag != "main":
                with_headline.add(element)
    return max(
        weights,
        key=lambda element: (element in with_headline, weights[element]),
        default=None,
    )


def _is_plain(block: Element) -> bool:
    return not block.decorated and block.tag != "li"


def _find_main_container_elements(
    prose: list[Line], content: Iterable[Line]
) -> set[Element]:
    """Return the article's container and its descendants that contain a line of ``content``."""
    top_down = _with_ancestors(line.block for line in content)
    char_counts = Counter()
    for line in prose:
        char_counts[line.block] += len(line.text) if line.block.tag != "h1" else 0
    for element in reversed(top_down):
        char_counts[element.parent] += char_counts[element]

    headlines = [line.block for line in prose if line.block.tag == "h1"]
    min_chars = char_counts[None] * (
        _SHARE_WITH_HEADLINE if len(headlines) == 1 else _SHARE
    )
    parents = {element.parent for element in top_down}
    container = top_down[0]
    for element in _with_ancestors(headlines) if len(headlines) == 1 else top_down:
        if (
            element.is_container
            and element in parents
            and char_counts[element] >= min_chars
        ):
            container = element

    container_elements = {container}
    for element in top_down:
        if element.parent in container_elements:
            container_elements.add(element)
    return container_elements


def _with_ancestors(elements: Iterable[Element]) -> list[Element]:
    """Return the elements and their ancestors, deduplicated, with parents before children."""
    seen: dict[Element, None] = {}
    for element in elements:
        unseen = []
        while element and element not in seen:
            unseen.append(element)
            element = element.parent
        seen.update(dict.fromkeys(reversed(unseen)))
    return list(seen)
