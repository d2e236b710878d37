"""Parse HTML into a tree of block elements and the text runs between them.

Like a browser, the parser tolerates missing or unmatched end tags and truncated pages.
"""

import html
import re
from functools import cache
from typing import NamedTuple

# Elements that hold a single text run, and elements that contain other blocks.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd th caption figcaption summary address".split()
)
CONTAINER_TAGS = frozenset("article main section div td center".split())

# Tags and ARIA roles of elements that are never part of an article.
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside menu dialog button select object".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu dialog alertdialog alert".split()
)

# Keywords in class names and ids that indicate boilerplate, user comments or article content.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies
    footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related share sharing side sidebar social sponsor sponsored subscribe widget""".split()
)
COMMENT_WORDS = frozenset("comment comments discussion replies reply".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())

_GROUPING_TAGS = frozenset(
    "ul ol dl table tr blockquote figure fieldset details form hgroup".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | CONTAINER_TAGS
    | _GROUPING_TAGS
    | (BOILERPLATE_TAGS - {"button", "select", "object"})
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_TRANSPARENT_TAGS = _VOID_TAGS | {"html", "head", "body"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^<>]*/>)
        .*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)(?:>|\Z)
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile("((.*[-_])?(has|with|without|no)|is|tag|category)[-_]")


class TagInfo(NamedTuple):
    """Classification of a start tag.

    ``step`` is the tag plus its classes or id, with numbers normalized to 0. ``is_furniture``
    flags boilerplate.
    """

    step: str
    is_furniture: bool
    is_wrapper: bool
    is_header: bool
    is_article: bool


class Element:
    """A tree node whose text runs are ``page.runs[first_run:end_run]``."""

    __slots__ = ("tag", "kind", "parent", "children", "first_run", "end_run")

    def __init__(
        self, tag: str, kind: TagInfo, parent: "Element | None", first_run: int
    ):
        self.tag = tag
        self.kind = kind
        self.parent = parent
        self.children = []
        self.first_run = self.end_run = first_run


class Run(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    text: str
    link_chars: int
    element: Element


class Page(NamedTuple):
    """Elements and text runs in document order. The first element is the root."""

    elements: list[Element]
    runs: list[Run]


def _classify_tag(tag: str, attribute_text: str) -> TagInfo:
    """Classify a start tag by its name and attributes.

    A wrapper counts as boilerplate only because it matches a keyword or is a form, so it may
    still contain the article.
    """
    attribute_pairs = _ATTRIBUTE.findall(attribute_text)
    attributes = {key.lower(): value.strip("\"'") for key, value in attribute_pairs}
    classes = [
        name
        for name in attributes.get("class", "").split()
        if not _STATE_CLASS.match(name)
    ]
    element_id = attributes.get("id", "")
    role = attributes.get("role", "").lower()
    names = " ".join([*classes, element_id, attributes.get("itemprop", "")])
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
    )
    is_definite_boilerplate = (
        is_hidden or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
    )
    is_definite_boilerplate = is_definite_boilerplate or bool(words & COMMENT_WORDS)
    is_wrapper = not is_definite_boilerplate and (
        tag == "form" or bool(words & BOILERPLATE_WORDS)
    )
    suffixes = [f".{name}" for name in classes] or [f"#{element_id}"] * bool(element_id)
    return TagInfo(
        step=tag
        + "".join(sorted({re.sub("[0-9]+", "0", suffix) for suffix in suffixes})),
        is_furniture=is_definite_boilerplate or is_wrapper,
        is_wrapper=is_wrapper,
        is_header=not is_hidden and (tag == "header" or "header" in words),
        is_article=tag in ("article", "main")
        or role == "main"
        or bool(words & ARTICLE_WORDS),
    )


def _unescape(text: str) -> str:
    """Decode character references, including numeric ones too long for ``int`` to parse."""
    return html.unescape(
        re.sub(r"&#0*([0-9]{1,9})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


class _PageBuilder:
    """Builds a ``Page`` incrementally from tags and text."""

    def __init__(self, root: TagInfo):
        self.top = Element("body", root, None, 0)
        self.page = Page([self.top], [])
        self.open_tags: dict[str, int] = {}
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False

    def end_run(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.page.runs.append(
                    Run(text, min(self.link_chars, len(text)), self.top)
                )
            self.pieces, self.link_chars = [], 0

    def add_text(self, text: str) -> None:
        self.pieces.append(_unescape(text) if "&" in text else text)
        if self.in_link:
            self.link_chars += len(text)

    def pop(self) -> str:
        closed, self.top = self.top, self.top.parent
        closed.end_run = len(self.page.runs)
        self.open_tags[closed.tag] -= 1
        return closed.tag

    def open(self, tag: str, kind: TagInfo) -> None:
        self.end_run()
        while self.top.tag == "p" or self.top.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.pop()
        element = Element(tag, kind, self.top, len(self.page.runs))
        self.top.children.append(element)
        self.page.elements.append(element)
        self.top, self.open_tags[tag] = element, self.open_tags.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        self.end_run()
        self.in_link = False
        while self.open_tags.get(tag) and self.pop() != tag:
            pass

    def finish(self) -> Page:
        self.end_run()
        while self.top.parent:
            self.pop()
        self.top.end_run = len(self.page.runs)
        return self.page


class PageParser:
    """Parses HTML pages, caching start tag classifications across pages."""

    def __init__(self):
        self.kind = cache(_classify_tag)

    def read(self, source: str) -> Page:
        builder = _PageBuilder(self.kind("body", ""))
        leading_text, *parts = _MARKUP.split(source)
        builder.add_text(leading_text)
        # Skip inline boilerplate, such as a button, until its end tag or the next block boundary.
        skipped_tag = None
        tags_and_texts = zip(*(parts[offset::5] for offset in range(1, 5)), strict=True)
        for closing, tag, attributes, text in tags_and_texts:
            tag = tag and tag.lower()
            if tag in _BLOCK_TAGS:
                skipped_tag = None
                if closing:
                    builder.close(tag)
                else:
                    builder.open(tag, self.kind(tag, attributes))
            elif tag == "a":
                builder.in_link = not closing
            elif tag == "br":
                builder.add_text(" ")
            elif tag == "hr":
                builder.end_run()
            elif closing:
                skipped_tag = None if tag == skipped_tag else skipped_tag
            elif (
                tag
                and tag not in _TRANSPARENT_TAGS
                and self.kind(tag, attributes).is_furniture
            ):
                skipped_tag = skipped_tag or tag
            if text and not skipped_tag:
                builder.add_text(text)
        return builder.finish()
