"""Tokenize HTML into a flat list of tags and text runs. Accepts any input, however malformed."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML element names, grouped by layout and parsing behavior.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
PROSE = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td "
    "tfoot th thead tr ul".split()
)
LAYOUT = frozenset(
    "address article aside body center details dialog div fieldset footer form head header hgroup "
    "hr html main menu nav section summary".split()
)
_BLOCKS = PROSE | LAYOUT
_CONTAINER_TAGS = LAYOUT | {"ol", "td", "ul"}
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
_AUTO_CLOSED_SIBLINGS = {
    name: group
    for group in (["a"], ["li"], ["dd", "dt"], ["td", "th"])
    for name in group
}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts alert alertdialog aside "
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion disqus foot footer gdpr login menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond responses share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar".split()
)
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_END_TAGS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _NON_RENDERED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Classes such as "has-sidebar" or "tag-social" describe the content and do not mark boilerplate.
_MODIFIER_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Token(NamedTuple):
    """A tag such as ``<p>``, boilerplate (``furniture``), or text (``words`` or ``link words``)."""

    kind: str
    position: int
    ends_block: bool = False
    text: str = ""
    words: int = 0


class Element(NamedTuple):
    """An element spanning the tokens in ``[start, stop)``. See :func:`_role` for the roles."""

    start: int
    stop: int
    name: str
    role: str | None


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference exceeded Python's digit limit for int conversion.
        return unescape(re.sub(r"(?<=&#)0*([0-9]{1,8})[0-9]*", r"\1", text))


def _role(name: str, raw_attrs: str) -> str | None:
    """Classify a tag as ``furniture``, ``header``, ``suspect``, ``article``, ``main`` or None."""
    if name in _BOILERPLATE_TAGS:
        return "furniture"
    attributes = {
        key.lower(): value.strip("'\"") for key, value in _ATTRIBUTE.findall(raw_attrs)
    }
    if attributes and name not in ("html", "body", "main"):
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            return "suspect"
        if attributes.get("role") in ("article", "main"):
            return attributes["role"]
        labels = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split()
        label_text = " ".join(
            label for label in labels if not _MODIFIER_PATTERN.search(label)
        )
        keywords = {part.lower() for part in _NAME_PARTS.findall(label_text)}
        if name == "header" or keywords & {"header", "masthead"}:
            return None if keywords & _ARTICLE_WORDS else "header"
        if keywords & _BOILERPLATE_WORDS:
            return "suspect"
    return (
        "suspect"
        if name == "form"
        else name if name in ("header", "article", "main") else None
    )


class _Scanner:
    """Collects tokens and elements, closing open elements as a browser would."""

    def __init__(self, html: str):
        self.tokens: list[Token] = []
        self.elements: list[Element] = []
        self._open: list[tuple[str, int, str | None]] = []
        self._depths = Counter()
        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()], position)
            closing, name, raw_attrs = match.groups("")
            name, position = name.lower(), match.end()
            if name in _END_TAGS and not closing:
                self.tokens.append(Token("unshown", match.start()))
                position = _END_TAGS[name].search(html, position).end()
            elif name:
                self._add_tag(name, closing, raw_attrs, match.start())
        self._add_text(html[position:], position)
        while self._open:
            self._close(self._open[0][0])

    def _add_text(self, raw_text: str, position: int) -> None:
        if raw_text:
            text = _unescape_html(raw_text)
            kind = "link words" if self._depths["a"] else "words"
            self.tokens.append(Token(kind, position, False, text, len(text.split())))

    def _add_tag(self, name: str, closing: str, raw_attrs: str, position: int) -> None:
        is_block = name in _BLOCKS
        if not closing:
            if is_block:
                self._close("p")
            if self._open and self._open[-1][0] in _AUTO_CLOSED_SIBLINGS.get(name, ()):
                self._close(self._open[-1][0])
        kind = f"<{closing}{name if is_block or name in INLINE else 'other'}>"
        self.tokens.append(Token(kind, position, is_block, " " * (name == "br")))
        if closing:
            self._close(name)
        elif name not in _VOID and (
            is_block or name == "a" or not raw_attrs.endswith("/")
        ):
            self._open.append((name, len(self.tokens) - 1, _role(name, raw_attrs)))
            self._depths[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, and its open descendants."""
        closed = None if self._depths[name] else name
        while closed != name:
            closed, start, role = self._open.pop()
            self._depths[closed] -= 1
            if role or closed in _CONTAINER_TAGS:
                self.elements.append(Element(start, len(self.tokens), closed, role))


def tokenize(html: str) -> tuple[list[Token], list[Element]]:
    """Return a page's tokens and its elements that are containers or have a role.

    Both lists are in document order. Character references are decoded.
    """
    scanner = _Scanner(html)
    return scanner.tokens, sorted(scanner.elements)
