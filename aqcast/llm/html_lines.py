"""Strip HTML markup and extract each block of text as a line.

Lines are split on tags rather than source line breaks, so indented and minified versions of a page
produce the same output. Malformed markup is handled as in browsers: an end tag closes every element
opened since its start tag, and an unmatched end tag is ignored.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tags grouped by layout role.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hr li ol p pre section summary "
    "table tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "td th".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SIBLING_CLOSED_TAGS = {"a", "dd", "dt", "li", "option", "td", "th"}

# Tags, roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Classes such as "has-sidebar" or "tag-social" describe the content and do not mark boilerplate.
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}

_MARKUP_PATTERN = re.compile(
    r"""
      <!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>?|\Z)
    | <(?P<ends>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CLASS_ATTRIBUTE_PATTERN = re.compile(
    r"""\sclass\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+|&#0{2,}")


@dataclass(slots=True, eq=False)
class Region:
    """A content or boilerplate element, with statistics collected during parsing."""

    tag: str
    outer: "Region | None"
    n_chars: int = 0
    has_headline: bool = False


@dataclass(slots=True, eq=False)
class Container:
    """A container element such as ``div``; ``stop`` is its exclusive end line number.

    Two containers have the same ``style`` if they and their ancestors have the same tags and classes.
    """

    outer: "Container | None" = None
    style: int = 0
    stop: float = math.inf


@dataclass(frozen=True, slots=True)
class Line:
    """A block of text.

    Attributes:
        number: Zero-based line number within the page.
        text: The text, with character references decoded and whitespace collapsed.
        n_link_chars: Number of characters inside links.
        tag: Tag of the innermost enclosing block element.
        container: The innermost enclosing container element, such as a ``div``.
        content: The enclosing ``article`` or ``main`` element.
        furniture: The innermost enclosing boilerplate element, such as a menu or advert.
        is_headline: Whether the line is an ``h1``, or a heading that is a prefix of the page title.
    """

    number: int
    text: str
    n_link_chars: int
    tag: str
    container: Container
    content: Region | None
    furniture: Region | None
    is_headline: bool

    @property
    def is_heading(self) -> bool:
        """Whether the line is a heading of any level."""
        return self.tag in _HEADING_TAGS

    @property
    def is_prose(self) -> bool:
        """Whether the line is a paragraph or a heading."""
        return self.tag == "p" or self.is_heading

    @property
    def article(self) -> Region | None:
        """The ``content`` region if it is an ``article`` element, otherwise None."""
        return self.content if self.content and self.content.tag == "article" else None


@dataclass(slots=True)
class _Element:
    tag: str
    block: str
    container: Container
    content: Region | None = None
    furniture: Region | None = None
    hides_text: bool = False


def extract_text_lines(html: str) -> list[Line]:
    """Return all blocks of visible text in document order."""
    return _LineParser().read(html)


def count_blank_lines_between(first: Line, second: Line, max_lines: int) -> int:
    """Count the markup-only lines between two blocks if the page were pretty-printed.

    Each container that closes or opens between them adds one line, and paragraph tags on either
    block add one more. The result is capped at ``max_lines``.
    """

    def get_ancestors(line: Line) -> list[Container | None]:
        ancestors = [line.container]
        while ancestors[-1] and len(ancestors) <= max_lines:
            ancestors.append(ancestors[-1].outer)
        return ancestors

    first_path = get_ancestors(first)
    second_path = get_ancestors(second)
    distances = (
        depth + second_path.index(node)
        for depth, node in enumerate(first_path)
        if node in second_path
    )
    has_paragraph_tags = first.tag in _PARAGRAPH_TAGS or second.tag in _PARAGRAPH_TAGS
    return min(next(distances, max_lines) + has_paragraph_tags, max_lines)


def _get_boilerplate_kind(tag: str, attributes: str) -> str | None:
    """Return the tag or keyword that marks an element as boilerplate, or None."""
    if tag in _BOILERPLATE_TAGS:
        return tag
    if not attributes or tag in ("html", "body", "main"):
        return None
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value):
            return "hidden"
        # For headings, ignore the id (it repeats the heading text) and the common "header" class.
        if name in ("class", "role") or name == "id" and tag not in _HEADING_TAGS:
            for token in value.split():
                words = {word.lower() for word in _NAME_WORD_PATTERN.findall(token)}
                keywords = (words & _BOILERPLATE_WORDS) - (
                    {"header"} if tag in _HEADING_TAGS else set()
                )
                if keywords and not words & _MODIFIER_WORDS:
                    return min(keywords)
    return None


def _decode_char_refs(text: str) -> str:
    if "&#" in text:
        text = _OVERLONG_CHARREF_PATTERN.sub(lambda match: f"&#{match[1] or 0}", text)
    return unescape(text)


class _LineParser:
    def __init__(self):
        self._lines = []
        self._texts = []
        self._n_link_chars = 0
        self._stack = [_Element("", "body", Container())]
        self._n_open = Counter()
        self._title = ""

    def read(self, html: str) -> list[Line]:
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            raw_text_tag, closing_slash, tag, attributes = match.groups()
            if tag and closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_text_tag and raw_text_tag.lower() == "title" and not self._title:
                title = match[0].partition(">")[2].rpartition("<")[0]
                self._title = " ".join(_decode_char_refs(title).split()) + " "
        self._add_text(html[position:])
        self._end_line()
        while len(self._stack) > 1:
            self._pop()
        return self._lines

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].hides_text:
            self._texts.append(_decode_char_refs(text))
            if self._n_open["a"]:
                self._n_link_chars += len(self._texts[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block and not self._stack[-1].hides_text:
            self._end("p")
        if tag in _SIBLING_CLOSED_TAGS and self._stack[-1].tag == tag:
            self._end(tag)
        if is_block or tag == "br":
            self._end_line()
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return

        parent = self._stack[-1]
        block = tag if is_block else parent.block
        container = parent.container
        if tag in _CONTAINER_TAGS:
            style = hash(
                (container.style, tag, *_CLASS_ATTRIBUTE_PATTERN.findall(attributes))
            )
            container = Container(container, style)
        element = _Element(
            tag, block, container, parent.content, parent.furniture, parent.hides_text
        )
        in_article = parent.content is not None and parent.content.tag == "article"
        if kind := _get_boilerplate_kind(tag, attributes):
            element.furniture = Region(kind, parent.furniture)
            element.hides_text |= not is_block
        elif tag in ("article", "main"):
            element.content = Region(tag, parent.content)
        if tag in ("h1", "main") and element.furniture:
            element.furniture.has_headline = True
        if tag == "h1" and element.content:
            element.content.has_headline = True
            # An h1 in an article's own header is the headline, not boilerplate.
            if in_article and element.furniture and element.furniture.tag == "header":
                element.furniture = element.furniture.outer
        self._stack.append(element)
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_line()

    def _pop(self) -> str:
        if self._stack[-1].block == self._stack[-1].tag:
            self._end_line()
        element = self._stack.pop()
        parent = self._stack[-1]
        self._n_open[element.tag] -= 1
        if element.container is not parent.container:
            element.container.stop = len(self._lines)
        if (
            element.furniture
            and parent.furniture
            and element.furniture.outer is parent.furniture
        ):
            parent.furniture.n_chars += element.furniture.n_chars
            parent.furniture.has_headline |= element.furniture.has_headline
        return element.tag

    def _end_line(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            element = self._stack[-1]
            in_title = element.block in _HEADING_TAGS and self._title.startswith(
                f"{text} "
            )
            context = (
                element.block,
                element.container,
                element.content,
                element.furniture,
                element.block == "h1" or in_title,
            )
            self._lines.append(
                Line(len(self._lines), text, self._n_link_chars, *context)
            )
            if element.furniture:
                element.furniture.n_chars += len(text)
        self._texts, self._n_link_chars = [], 0
