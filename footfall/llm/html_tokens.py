"""Linear-time tokenizer that splits HTML, even if malformed, into tags and text runs."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import filterfalse
from typing import NamedTuple

# Feature for the boilerplate around an article: menus, ads, comments and so on.
BOILERPLATE = "furniture"

# Feature for non-prose tags inside an `article` or `main` element.
INNER = "inner"

# HTML elements, grouped by how they are parsed.
_HIDDEN_TAGS = {
    "iframe",
    "noscript",
    "script",
    "style",
    "template",
    "textarea",
    "title",
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
PROSE_TAGS = _INLINE_TAGS | set("blockquote h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
CONTAINER_TAGS = {"article", "main"}
_SIBLING_CLOSED_TAGS = {"dd", "dt", "li", "option", "td", "th"}
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe""".split()
)

# Exact class names, ids and roles that mark an element as content, even inside boilerplate.
_MAIN_CONTENT_NAMES = {"article-body", "entry-content", "main", "main-content"}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<closing>/?)(?P<name>[A-Za-z][^\s/>]*+)
         (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# Classes such as has-sidebar or comments-open describe an element's state, not its role.
_STATE_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]|[-_](?:open|closed|enabled)$"
)

# Matches names like commentList, but not generated ones like bxAdRt, whose short parts are noise.
_CAMEL_CASE_PATTERN = re.compile(
    r"(?<![A-Za-z\d])[A-Za-z][a-z]++(?:[A-Z][a-z]{2,}+)++(?![A-Za-z\d])"
)

# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces; two characters count as a word.
_UNSPACED_WORD_PATTERN = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u9fff]{2}"
)


class Token(NamedTuple):
    """A tag, whose `feature` is in angle brackets, or the text between two tags."""

    start: int
    feature: str
    text: str = ""
    words: int = 0
    ends_block: bool = False


class _Element(NamedTuple):
    name: str
    block: str
    in_furniture: bool
    in_link: bool


def tokenize(html: str) -> Iterator[Token]:
    """Yield the tokens of a page, skipping comments, scripts, styles and other non-rendered text.

    A text token's feature is `BOILERPLATE`, `a` inside a link, or otherwise the name of its
    enclosing block. A boilerplate element counts as a single tag regardless of nested markup.
    """
    stack, position = _OpenElementStack(), 0
    while position < len(html):
        markup = _MARKUP_PATTERN.search(html, position)
        start, end = markup.span() if markup else (len(html), len(html))
        if start > position:
            text = _unescape_html(html[position:start])
            yield Token(position, stack.text_feature(), text, _word_count(text))
        position = end
        if not (markup and markup["name"]):
            continue
        name = markup["name"].lower()
        attributes = markup["attributes"]
        if name not in _HIDDEN_TAGS:
            tag = (
                stack.close(name) if markup["closing"] else stack.open(name, attributes)
            )
            yield Token(
                start,
                tag and f"<{tag}>",
                " " * (name == "br"),
                0,
                name not in _INLINE_TAGS,
            )
        elif not (markup["closing"] or attributes.endswith("/")):
            end_tag = re.compile(rf"</{name}\b", re.IGNORECASE).search(html, end)
            position = end_tag.start() if end_tag else len(html)


class _OpenElementStack:
    """Stack of open elements that handles HTML's optional end tags."""

    def __init__(self):
        self._open = [_Element("", "body", False, False)]
        self._counts = Counter()

    def text_feature(self) -> str:
        current = self._open[-1]
        return (
            BOILERPLATE
            if current.in_furniture
            else "a" if current.in_link else current.block
        )

    def open(self, name: str, attributes: str) -> str:
        """Open an element and return its start tag's feature (empty for nested boilerplate)."""
        block = self._open[-1].block
        if (
            block == "p"
            and name not in _INLINE_TAGS
            or {block, name} <= _SIBLING_CLOSED_TAGS
        ):
            self.close(block)
        parent = self._open[-1]
        is_boilerplate = self._is_furniture(name, attributes)
        feature = self._tag_feature(BOILERPLATE if is_boilerplate else name)
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            block = parent.block if name in _INLINE_TAGS else name
            self._open.append(
                _Element(name, block, is_boilerplate, parent.in_link or name == "a")
            )
            self._counts[name] += 1
        return "" if is_boilerplate and parent.in_furniture else feature

    def close(self, name: str) -> str:
        """Close an element and its open descendants, and return its end tag's feature."""
        while self._counts[name]:
            element = self._open.pop()
            self._counts[element.name] -= 1
            if element.name == name:
                return "" if element.in_furniture else self._tag_feature(name)
        return ""

    def _tag_feature(self, name: str) -> str:
        return (
            name
            if name in PROSE_TAGS or name in CONTAINER_TAGS or not self._in_container()
            else INNER
        )

    def _in_container(self) -> bool:
        return any(self._counts[name] for name in CONTAINER_TAGS)

    def _is_furniture(self, name: str, attributes: str) -> bool:
        """Return whether the element being opened is boilerplate, directly or by inheritance."""
        attr_values = {
            key.lower(): value for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        identifiers = " ".join(
            attr_values.get(key, "").strip("'\"") for key in ("class", "id", "role")
        )
        names = {
            name,
            *filterfalse(
                _STATE_CLASS_PATTERN.search, map(_to_kebab_case, identifiers.split())
            ),
        }
        is_article_in_form = name == "article" and self._counts["form"]
        if (
            name in ("html", "body")
            or names & _MAIN_CONTENT_NAMES
            or is_article_in_form
        ):
            return False
        words = set(re.findall("[a-z]+", " ".join(names)))
        has_boilerplate_marker = name in _BOILERPLATE_TAGS or bool(
            words & _BOILERPLATE_KEYWORDS
        )
        style = attr_values.get("style", "").replace(" ", "").lower()
        is_hidden = "hidden" in attr_values or "display:none" in style
        is_page_header = "header" in words and not self._in_container()
        return (
            self._open[-1].in_furniture
            or has_boilerplate_marker
            or is_hidden
            or is_page_header
        )


def _to_kebab_case(name: str) -> str:
    """Convert a name to kebab-case, without splitting boilerplate keywords such as sideBar."""
    if name.lower() not in _BOILERPLATE_KEYWORDS:
        name = _CAMEL_CASE_PATTERN.sub(
            lambda match: re.sub(r"\B(?=[A-Z])", "-", match[0]), name
        )
    return name.lower()


def _word_count(text: str) -> int:
    return len(text.split()) + (
        0 if text.isascii() else len(_UNSPACED_WORD_PATTERN.findall(text))
    )


def _unescape_html(text: str) -> str:
    """Decode HTML character references, including numeric ones too long for Python to parse."""
    if "&#" in text:
        text = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)
    return unescape(text)
