"""Parse a web page into lines of text, one per block element, each with flags derived from its markup.

The parser tolerates malformed markup as a browser would and runs in time linear in the page length.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Bit flags describing a line's markup context.
PROSE = 1  # in a paragraph, heading, quotation, list item or table cell
HEADLINE = 2
ARTICLE = 4  # in an element marked as the page's main content
LINK = 8  # contains only link text
BOILERPLATE = 16  # in a menu, footer, sidebar, dialog or comment section
IN_BOILERPLATE_WRAPPER = (
    32  # in an element that looks like boilerplate but may also wrap the article
)
NAMED_BOILERPLATE = 64  # in an element whose class, id or role suggests boilerplate, even if it wraps an article
_HIDDEN = 128

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address article aside body br center details dialog div dl fieldset figure footer form header hgroup hr html
    legend main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Keywords in class names, ids and ARIA roles that indicate boilerplate around the article.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies share sidebar social sponsor sponsored subscribe toolbar""".split()
)
_COMMENT_WORDS = frozenset("comment comments replies".split())
_ADVERT_WORDS = frozenset("ad ads advert advertisement adverts promo sponsored".split())
# Qualifier words only give an element's position or type. Layout words mean the name describes the page instead.
_QUALIFIER_WORDS = frozenset(
    """area bar block bottom box buttons container inline left links list posts reader right section site slot top
    user widget wrapper""".split()
)
_LAYOUT_WORDS = frozenset("has no with without category tag layout".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}>?((?:[^<]++|<(?!/\1[\s>]))*+)
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)""",
    re.I | re.A | re.S | re.X,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+|&#0++")


class ParsedPage(NamedTuple):
    """A page's title, its visible lines with their bit flags, and its link targets."""

    title: str
    lines: list[str]
    kinds: list[int]
    links: list[str]


def parse_page(html: str, inline_adverts: bool = True) -> ParsedPage:
    """Strip markup, scripts and styles, decode character references, and collapse whitespace within each block.

    Inline adverts cannot be identified after parsing, so they are dropped here if `inline_adverts` is false.
    """
    title, lines, line_flags, links = None, [], [], []
    elements = _OpenElementStack(inline_adverts)
    fragments = []
    has_non_link_text = False
    tokens = iter(
        [*_MARKUP.split(html.removeprefix("\ufeff")), None, None, "", "hr", ""]
    )
    for text, raw_tag, raw_text, closing, tag, raw_attributes in zip(
        *[tokens] * 6, strict=True
    ):
        flags = elements.kind
        if text and not flags & _HIDDEN:
            fragments.append(text := _unescape_html(text))
            has_non_link_text = has_non_link_text or (
                not flags & LINK and any(map(str.isalnum, text))
            )
        if not tag:
            if title is None and raw_tag and raw_tag.lower() == "title":
                title = " ".join(_unescape_html(raw_text).split())
            continue
        if (tag := tag.lower()) in _BLOCK_TAGS and fragments:
            if line := " ".join("".join(fragments).split()):
                lines.append(line)
                line_flags.append(
                    flags & ~(LINK | _HIDDEN)
                    | (LINK if elements.saw_link and not has_non_link_text else 0)
                )
            fragments, has_non_link_text, elements.saw_link = (
                [],
                False,
                bool(flags & LINK),
            )
        if closing:
            elements.close(tag)
        elif tag not in _VOID_TAGS and not (
            tag in _HIDDEN_TAGS and raw_attributes.endswith("/")
        ):
            attributes = {
                name.lower(): "".join(value)
                for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
            }
            elements.open(tag, attributes)
            if tag == "a" and "href" in attributes:
                links.append(_unescape_html(attributes["href"]))
    return ParsedPage(title or "", lines, line_flags, links)


class _OpenElementStack:
    """Stack of open elements. `kind` holds the bit flags for text at the current position."""

    def __init__(self, inline_adverts: bool):
        self.kind = 0
        self.saw_link = False
        self._inline_adverts = inline_adverts
        self._block = ""
        self._stack = []
        self._counts = Counter()

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self.close("p")
        if tag == "a" or (tag == self._block and tag in _CLOSED_BY_SIBLING):
            self.close(tag)
        self._stack.append((tag, self.kind, self._block))
        self._counts[tag] += 1
        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or "display:none" in attributes.get("style", "").replace(" ", "")
        ):
            self.kind |= _HIDDEN
        if is_block:
            self.kind, self._block = _classify_block(tag, attributes, self.kind), tag
        elif tag == "a" and "href" in attributes:
            self.kind, self.saw_link = self.kind | LINK, True
        if not (is_block or self._inline_adverts) and any(
            _matches_only_keywords(words, _ADVERT_WORDS)
            for words in _iter_attribute_words(attributes)
        ):
            self.kind |= _HIDDEN

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._counts[tag] and closed_tag != tag:
            closed_tag, self.kind, self._block = self._stack.pop()
            self._counts[closed_tag] -= 1


def _classify_block(tag: str, attributes: dict[str, str], flags: int) -> int:
    if (
        tag in ("article", "main")
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "articleBody"
    ):
        flags = flags & ~(IN_BOILERPLATE_WRAPPER | PROSE) | ARTICLE
    elif tag in _PROSE_TAGS:
        flags |= PROSE | (HEADLINE if tag == "h1" else 0)
    elif tag in _BOILERPLATE_TAGS:
        flags |= BOILERPLATE
    elif tag == "form" or (tag == "header" and not flags & ARTICLE):
        flags |= IN_BOILERPLATE_WRAPPER
    for words in (
        () if tag in ("html", "body", "main") else _iter_attribute_words(attributes)
    ):
        if flags & ARTICLE:
            # Match strictly: an article's headings and sections are named after their topics, such as "related-work".
            is_boilerplate = tag not in _HEADING_TAGS and _matches_only_keywords(
                words, _BOILERPLATE_WORDS
            )
        else:
            is_boilerplate = "header" in words or not _BOILERPLATE_WORDS.isdisjoint(
                words
            )
            is_boilerplate = (
                is_boilerplate
                and _LAYOUT_WORDS.isdisjoint(words)
                and words[0] != "content"
            )
        if is_boilerplate:
            flags |= (
                BOILERPLATE
                if _matches_only_keywords(words, _COMMENT_WORDS)
                else IN_BOILERPLATE_WRAPPER | NAMED_BOILERPLATE
            )
    return flags


def _iter_attribute_words(attributes: dict[str, str]) -> Iterator[list[str]]:
    """Yield the lowercased words of each class name, id and role."""
    for name in (
        " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
        if attributes
        else ()
    ):
        yield [word.lower() for word in _NAME_WORD.findall(name)]


def _matches_only_keywords(words: list[str], keywords: frozenset[str]) -> bool:
    return not keywords.isdisjoint(words) and all(
        word in keywords or word in _QUALIFIER_WORDS for word in words
    )


def _unescape_html(text: str) -> str:
    """Decode character references. Overlong numeric references are truncated first, as they may fail to parse."""
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#0\1", text) if "&#" in text else text)
