"""Parse a web page into lines of text with tag counts, using the standard library's event-driven HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass, field, replace
from functools import lru_cache
from html.parser import HTMLParser

# Multipliers for a line's text-to-tag ratio inside an element marked as boilerplate: by its tag or role, by its class
# or id, or by a class or id that could also describe a topic, such as ``related-work`` or ``share-price``.
FIRM, NAMED, AMBIGUOUS = 0.0, 0.125, 0.75

# Tag names grouped by their function on a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = set("article body center div main section td".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = HEADING_TAGS | {"p"}
_OTHER_BLOCK_TAGS = set(
    """address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr html li ol pre summary
    table tbody tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _CONTAINER_TAGS | _PROSE_TAGS | _OTHER_BLOCK_TAGS
_SIBLING_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_SIBLING_TAGS["tr"] = {"td", "th", "tr"}

# ARIA roles and class or id keywords that distinguish an article from the surrounding boilerplate.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_TOPIC_WORDS = {"related", "share", "social"}
_BOILERPLATE_WORDS = _TOPIC_WORDS | set(
    """ad advert advertisement banner breadcrumb comment consent cookie footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo replies reply sidebar signup sponsor sponsored subscribe""".split()
)
_STATE_WORDS = {"category", "has", "no", "tag", "with", "without"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_CONTENT_WORDS = _ARTICLE_WORDS | {"body", "content", "text"}

_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(comments?|reply|replies)[\W\d]*", re.IGNORECASE
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Container:
    """An element that groups blocks, spanning lines ``start`` (inclusive) to ``end`` (exclusive).

    ``lines`` counts the lines that do not belong to a nested multi-line container. For an article, ``has_paragraph``
    indicates whether its body text has started.
    """

    parent: "Container | None"
    style: tuple[str, str | None]
    start: int = 0
    end: float = float("inf")
    lines: int = 0
    has_paragraph: bool = False

    @property
    def is_named_as_text(self) -> bool:
        return any(
            words and words <= _CONTENT_WORDS
            for words in _tokenize_names(self.style[1] or "")
        )


@dataclass(eq=False, slots=True)
class Mark:
    """A boilerplate marker on an element, linked to the nearest enclosing marker."""

    tag: str
    weight: float
    outer: "Mark | None"


@dataclass(slots=True)
class Element:
    """An open element, with the state inherited from its ancestors."""

    tag: str
    container: Container
    article: Container | None = None
    block: str = "html"
    unseen: bool = False
    mark: Mark | None = None


@dataclass(eq=False, slots=True)
class Line:
    """The text between two block boundaries, with the number of tags since the previous line."""

    element: Element | None = None
    parts: list[str] = field(default_factory=list)
    text: str = ""
    tags: int = 0
    link_chars: int = 0

    @property
    def is_link_list(self) -> bool:
        return self.element.block not in _PROSE_TAGS and self.link_chars > 0.6 * len(
            self.text
        )

    @property
    def own_chars(self) -> int:
        """The number of characters outside links."""
        return max(len(self.text) - self.link_chars, 0)


def parse_lines(html: str) -> list[Line]:
    """Return the visible lines of a page in document order. Unclosed and unmatched tags are tolerated."""
    parser = _LineParser()
    # Truncate overlong character references: they are outside the Unicode range and can exceed Python's int digit limit.
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._line = Line()
        self._stack = [Element("", Container(None, ("", None)))]
        self._open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].unseen:
            self._end_line()
            while (block := self._stack[-1].block) == "p" or block in _SIBLING_TAGS.get(
                tag, ()
            ):
                self._close(block)
        self._line.tags += 1
        if tag not in _VOID_TAGS:
            self._stack.append(self._child(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._line.tags += 1
        if tag in _BLOCK_TAGS and not self._stack[-1].unseen:
            self._end_line()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element, line = self._stack[-1], self._line
        if element.unseen:
            return
        line.parts.append(data)
        if not _WHITE_SPACE.fullmatch(data):
            line.element = line.element or element
            line.link_chars += len(data.strip()) if self._open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while len(self._stack) > 1:
            self._close(self._stack[-1].tag)

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        while True:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.tag in _CONTAINER_TAGS:
                element.container.end = len(self.lines)
                element.container.parent.lines += element.container.lines == 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        line = self._line
        line.text = _WHITE_SPACE.sub(" ", "".join(line.parts)).strip(" ")
        line.parts.clear()
        if line.text:
            element = line.element
            element.container.lines += 1
            if element.article and element.block == "p" and not element.mark:
                element.article.has_paragraph = True
            if (
                element.block in HEADING_TAGS
                and element.block != "h1"
                and _COMMENTS_HEADING.fullmatch(line.text)
            ):
                self._mark_rest_of_container(line.element)
            self.lines.append(line)
            self._line = Line()

    def _mark_rest_of_container(self, heading: Element) -> None:
        """Mark the container as boilerplate from this heading on, copying open elements so earlier lines are unaffected."""
        heading.mark, depth = (
            Mark(heading.block, FIRM, heading.mark),
            len(self._stack) - 1,
        )
        while depth >= 0 and self._stack[depth].container is heading.container:
            self._stack[depth], depth = (
                replace(self._stack[depth], mark=heading.mark),
                depth - 1,
            )

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._stack[-1]
        role = attributes.get("role")
        semantic_tag = (
            role if tag in _CONTAINER_TAGS and role in ("article", "main") else tag
        )
        # Ignore heading ids, which repeat the heading text, and classes inside code, which are for syntax highlighting.
        names = f"{attributes.get('class') or ''} {'' if tag in HEADING_TAGS else attributes.get('id') or ''}"
        is_code_markup = tag not in _BLOCK_TAGS and (
            self._open["pre"] or self._open["code"]
        )
        weight = (
            1
            if is_code_markup
            else _element_weight(
                semantic_tag, role, names, bool(parent.article or self._open["main"])
            )
        )
        # By HTML convention, an article nested in another article's body is a comment on it.
        if (
            semantic_tag == "article"
            and parent.article
            and parent.article.has_paragraph
        ):
            weight = FIRM
        is_hidden = (
            "hidden" in attributes
            or _INVISIBLE.search(attributes.get("style") or "") is not None
        )
        skip_text = (
            parent.unseen
            or tag in _HIDDEN_TAGS
            or is_hidden
            or (weight < AMBIGUOUS and tag not in _BLOCK_TAGS)
        )

        mark = parent.mark
        if semantic_tag == "main" or (
            semantic_tag == "article" and mark and mark.tag == "form"
        ):
            # Some sites wrap the whole page in a form, or in a container named after its sidebar.
            mark = None
        if weight < 1 and tag in _BLOCK_TAGS:
            mark = Mark(tag, weight, mark)

        container = parent.container
        if tag in _CONTAINER_TAGS:
            container = Container(
                container,
                (semantic_tag, attributes.get("class") or None),
                len(self.lines),
            )
        article = parent.article or (container if semantic_tag == "article" else None)
        return Element(
            tag,
            container,
            article,
            tag if tag in _BLOCK_TAGS else parent.block,
            skip_text,
            mark,
        )


@lru_cache(maxsize=4096)
def _element_weight(part: str, role: str | None, names: str, in_text: bool) -> float:
    """Return the text-to-tag ratio multiplier for a tag, role and class/id names. A header ``in_text`` counts as content."""
    name_tokens = _tokenize_names(names)
    header_is_content = in_text or any(words & _ARTICLE_WORDS for words in name_tokens)

    def get_name_weight(words: set[str]) -> float:
        stems = {word.removesuffix("list").removesuffix("s") for word in words}
        matches = (words | stems) & (
            _BOILERPLATE_WORDS if header_is_content else _BOILERPLATE_WORDS | {"header"}
        )
        return (
            1
            if not matches
            else (
                AMBIGUOUS
                if matches <= _TOPIC_WORDS and stems - matches - _ARTICLE_WORDS
                else NAMED
            )
        )

    if role in _BOILERPLATE_ROLES or (
        part in _BOILERPLATE_TAGS and not (part == "header" and header_is_content)
    ):
        return NAMED if part == "form" else FIRM
    if part in ("html", "body", "main") or (
        name_tokens and name_tokens[0] and name_tokens[0] <= _ARTICLE_WORDS
    ):
        return 1
    return min(map(get_name_weight, name_tokens), default=1)


def _tokenize_names(names: str) -> list[set[str]]:
    """Split each class name or id into words, skipping state modifiers such as ``has-sidebar``."""
    name_tokens = (
        {word.lower() for word in _NAME_WORD.findall(name)} for name in names.split()
    )
    return [words for words in name_tokens if not words & _STATE_WORDS]
