"""Tokenize HTML into tags and text runs, each annotated with its structural context."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

# Token zones, in order: article content, boilerplate inside the article, boilerplate outside it,
# other content outside it, and non-boilerplate content on a page with no marked article.
ARTICLE = "article"
INSET = "inset"
FURNITURE = "furniture"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# HTML element categories: block-level, void (no content), and raw text (no markup or prose to extract).
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ELEMENTS = (
    "iframe noembed noframes noscript script style textarea title".split()
)

# Boilerplate indicators: element names, ARIA roles, and keywords in a class or id.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# Classes with these prefixes (e.g. "has-sidebar") describe an element's contents or topic rather than its role.
_QUALIFIERS = frozenset("category has no tag with without".split())

# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(_RAW_TEXT_ELEMENTS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_CACHED_ATTRIBUTE_CHARS = 200


class TokenContext(NamedTuple):
    """Structural context that a token inherits from its enclosing elements.

    Attributes:
        block: The innermost block element.
        link: Whether the token is inside a link.
        furniture: Whether the token is inside a boilerplate element nested in its container, or inside any
            boilerplate element if it has no container.
        container: The enclosing main-content candidate, as (outside boilerplate, priority, start token index).
            Stronger candidates compare greater.
    """

    block: str = "body"
    link: bool = False
    furniture: bool = False
    container: tuple[bool, int, int] | None = None


class Token(NamedTuple):
    """A tag such as ``p`` or ``/p``, or the text between two tags and its word count."""

    place: TokenContext
    tag: str | None
    text: str = ""
    words: int = 0

    @property
    def breaks(self) -> bool:
        return self.tag is not None and self.tag.lstrip("/") in BLOCK_ELEMENTS


def tokenize(page: str) -> list[Token]:
    """Tokenize a page in a single pass, tolerating malformed HTML.

    Comments, scripts and styles are dropped, and character references are decoded.
    """
    tokens = []
    tag_stack = [""]
    context_stack = [TokenContext()]
    open_counts = Counter()

    def close_element(name: str) -> None:
        closed_tag = None
        while open_counts[name] and closed_tag != name:
            closed_tag = tag_stack.pop()
            _ = context_stack.pop()
            open_counts[closed_tag] -= 1

    for text, closing, name, attributes in _scan_markup(page):
        if text:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            tokens.append(Token(context_stack[-1], None, text, len(text.split())))
        if name and closing:
            tokens.append(Token(context_stack[-1], f"/{name}"))
            close_element(name)
        elif name:
            if name in BLOCK_ELEMENTS and context_stack[-1].block == "p":
                close_element("p")
            if context_stack[-1].block in _IMPLICITLY_CLOSED_BY.get(name, ()):
                close_element(context_stack[-1].block)
            context = _enter_element(context_stack[-1], name, attributes, len(tokens))
            tokens.append(Token(context, name))
            if name not in _VOID_ELEMENTS and attributes[-2:] not in (
                "/",
                " /",
                '"/',
                "'/",
            ):
                tag_stack.append(name)
                context_stack.append(context)
                open_counts[name] += 1
    return tokens


def assign_zones(tokens: list[Token], marked: bool = True) -> list[str]:
    """Return each token's zone. The article is the highest-priority container, with ties broken by word count."""
    word_counts = Counter()
    for token in tokens if marked else ():
        if token.words and token.place.container and not token.place.furniture:
            word_counts[token.place.container] += token.words
    article = max(
        word_counts,
        key=lambda container: (container[:2], word_counts[container]),
        default=None,
    )
    # A container nested in boilerplate, such as a user comment, is the article only if there is no other content.
    if (
        article is None
        or not article[0]
        and any(token.words and not _in_boilerplate(token.place) for token in tokens)
    ):
        return [
            FURNITURE if _in_boilerplate(token.place) else UNMARKED for token in tokens
        ]
    return [_classify_zone(token.place, article) for token in tokens]


def _classify_zone(context: TokenContext, article: tuple) -> str:
    if context.container == article:
        return INSET if context.furniture else ARTICLE
    return FURNITURE if _in_boilerplate(context) else OUTSIDE


def _in_boilerplate(context: TokenContext) -> bool:
    return (
        context.furniture or context.container is not None and not context.container[0]
    )


def _scan_markup(page: str) -> Iterator[tuple[str, str | None, str | None, str | None]]:
    offset = 0
    for match in _MARKUP.finditer(page):
        _, closing, name, attributes = match.groups()
        yield page[offset : match.start()], closing, name and name.lower(), attributes
        offset = match.end()
    yield page[offset:], None, None, None


def _enter_element(
    parent: TokenContext, name: str, attributes: str, token_index: int
) -> TokenContext:
    is_boilerplate, priority = (
        _classify_element_cached
        if len(attributes) < _CACHED_ATTRIBUTE_CHARS
        else _classify_element
    )(name, attributes)
    block = name if name in BLOCK_ELEMENTS else parent.block
    in_link = parent.link or name == "a"
    if (
        is_boilerplate
        or not priority
        or parent.container
        and not parent.furniture
        and priority <= parent.container[1]
    ):
        return TokenContext(
            block, in_link, parent.furniture or is_boilerplate, parent.container
        )
    return TokenContext(
        block, in_link, False, (not _in_boilerplate(parent), priority, token_index)
    )


def _classify_element(name: str, attributes: str) -> tuple[bool, int]:
    """Return whether an element is boilerplate, and its priority as a main-content candidate."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    if name in ("html", "body", "main") or role == "main":
        return False, int("main" in (name, role))
    identifiers = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    identifier_parts = (
        [part.lower() for part in _NAME_PART.findall(identifier)]
        for identifier in identifiers
    )
    is_boilerplate = (
        name in _BOILERPLATE_ELEMENTS
        or role in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", "").lower()) is not None
        or any(
            _BOILERPLATE_KEYWORDS.intersection(parts) and parts[0] not in _QUALIFIERS
            for parts in identifier_parts
        )
    )
    return is_boilerplate, 2 * (
        "article" in (name, role) or attrs.get("itemprop") == "articleBody"
    )


_classify_element_cached = lru_cache(maxsize=4096)(_classify_element)
