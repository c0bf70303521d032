"""Assign each token to a page region. A token's weight depends on its region and its kind.

Each boilerplate element, such as a menu, advert or comment list, is collapsed into one token
regardless of its content. Other tokens are ``inside`` or ``beside`` an ``article`` element. Since
many pages have no such element, tokens are also labelled ``likely`` or ``unlikely`` based on the
container with the most text near the title.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

from tillstream.llm.markup import LAYOUT, Element, Token, tokenize

_MENU_LINK_DENSITY = 0.8
# Container score weights for text in a child container and for text before the title.
_NESTED_SHARE, _BEFORE_TITLE_SHARE = 0.6, 0.25
# Distance from the title, in words, at which text gets half weight.
_DECAY_WORDS = 50
_BYLINE_WORDS = 15


class Page(NamedTuple):
    """A page's tokens, its declared article range (if any) and its inferred content range."""

    tokens: list[Token]
    declared: range | None
    likely: range

    def places(self, *, by_markup: bool = True) -> list[str]:
        """Return each token's region, preferring the declared article if ``by_markup`` is set."""
        span, labels = self.likely, ("unlikely", "likely")
        if by_markup and self.declared:
            span, labels = self.declared, ("beside", "inside")
        return [labels[i in span] for i in range(len(self.tokens))]


class _PrefixSum:
    """Prefix sums of a per-token metric, for range sum queries."""

    def __init__(self, tokens: list[Token], metric: Callable[[Token], int]):
        self.before = [*accumulate(map(metric, tokens), initial=0)]
        self.total = self.before[-1]

    def __call__(self, span: Element | range) -> int:
        return self.before[span.stop] - self.before[span.start]


def _find_boilerplate(
    tokens: list[Token], elements: list[Element]
) -> Iterator[Element]:
    """Yield the outermost boilerplate elements, identified by role or by high link density.

    An article's own header is not boilerplate. Neither is a form or suspiciously named element that
    wraps the page, meaning it contains the title and a substantial share of the words, or nearly
    all the words if the page has no title.
    """
    word_count = _PrefixSum(tokens, lambda token: token.words)
    link_word_count = _PrefixSum(
        tokens, lambda token: token.words * (token.kind == "link words")
    )
    title_count = _PrefixSum(tokens, lambda token: token.kind in ("<h1>", "<main>"))
    boilerplate_end = article_end = main_end = 0
    for element in elements:
        if element.start < boilerplate_end:
            continue
        match element.role:
            case "article":
                article_end = max(article_end, element.stop)
                is_boilerplate = False
            case "main":
                main_end = max(main_end, element.stop)
                is_boilerplate = False
            case "header":
                is_main_header = element.start < main_end and title_count(element)
                is_boilerplate = element.start >= article_end and not is_main_header
            case "suspect":
                word_share = word_count(element) / max(word_count.total, 1)
                is_boilerplate = (
                    word_share < 0.25
                    if title_count(element)
                    else title_count.total or word_share < 0.85
                )
            case None if element.name != "td" and not title_count(element):
                is_boilerplate = (
                    0
                    < _MENU_LINK_DENSITY * word_count(element)
                    <= link_word_count(element)
                )
            case role:
                is_boilerplate = role == "furniture"
        if is_boilerplate:
            boilerplate_end = element.stop
            yield element


def _find_article_range(
    elements: list[Element], word_count: _PrefixSum, title: range
) -> range | None:
    """Return the token range inside the main ``article`` element, if any, ignoring teasers."""
    candidates = [
        (has_title, word_count(element), -element.start, element.stop)
        for element in elements
        if element.role == "article" and word_count(element)
        if (has_title := bool(title) and element.start < title.start < element.stop)
        or 3 * word_count(element) >= word_count.total
    ]
    if not candidates:
        return None
    *_, negated_start, stop = max(candidates)
    return range(1 - negated_start, stop)


def _find_title_range(tokens: list[Token], word_count: _PrefixSum) -> range:
    """Return the range of the longest ``h1`` (empty if none). Shorter ones tend to be site names."""
    boundaries = [i for i, token in enumerate(tokens) if token.ends_block]
    blocks = map(range, boundaries, [*boundaries[1:], len(tokens)])
    titles = (
        block
        for block in blocks
        if tokens[block.start].kind == "<h1>" and word_count(block)
    )
    return max(titles, key=word_count, default=range(0))


def _infer_content_range(
    tokens: list[Token], elements: list[Element], word_count: _PrefixSum, title: range
) -> range:
    """Return the token range of the container with the highest text score.

    The range starts at the title if the title is inside the container or shortly before it.
    """
    break_count = _PrefixSum(
        tokens, lambda token: token.ends_block or token.kind == "<br>"
    )

    def is_container(element: Element) -> bool:
        if element.name == "section" and not element.start < title.start < element.stop:
            return False
        # An element with no internal breaks is just a paragraph.
        return (element.name in LAYOUT or element.name == "td") and break_count(
            element
        ) > 2

    containers = [range(len(tokens)), *filter(is_container, elements)]
    direct_word_counts = [*map(word_count, containers)]
    parents = [None]
    stack = [0]
    for i, container in enumerate(containers[1:], 1):
        while containers[stack[-1]].stop <= container.start:
            stack.pop()
        direct_word_counts[stack[-1]] -= word_count(container)
        parents.append(stack[-1])
        stack.append(i)

    scores = [0.0] * len(containers)
    for i, (container, parent) in enumerate(zip(containers, parents)):
        gap = max(word_count(range(title.stop, container.start)), 0) if title else 0
        weight = (
            _BEFORE_TITLE_SHARE
            if container.stop <= title.start
            else 1 / (1 + gap / _DECAY_WORDS)
        )
        scores[i] += direct_word_counts[i] * weight
        if parent is not None:
            scores[parent] += direct_word_counts[i] * weight * _NESTED_SHARE
    best = containers[scores.index(max(scores))]
    is_near_title = (
        title.start < best.stop
        and word_count(range(title.stop, best.start)) <= _BYLINE_WORDS
    )
    return range(title.start if title and is_near_title else best.start, best.stop)


def parse_page(html: str) -> Page:
    """Tokenize a page, collapse its boilerplate, and find its article and content ranges."""
    tokens, elements = tokenize(html)
    for start, stop, *_ in list(_find_boilerplate(tokens, elements)):
        collapsed = tokens[start]._replace(kind="furniture")
        tokens[start:stop] = [
            collapsed,
            *[Token("words", collapsed.position)] * (stop - start - 1),
        ]
    word_count = _PrefixSum(tokens, lambda token: token.words)
    title = _find_title_range(tokens, word_count)
    return Page(
        tokens,
        _find_article_range(elements, word_count, title),
        _infer_content_range(tokens, elements, word_count, title),
    )
