"""Parse possibly malformed HTML into text nodes and their tag paths in linear time."""

import functools
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

# Element categories, based on the HTML standard.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody tfoot thead "
    "tr ul".split()
)
CONTAINER_TAGS = set(
    "article aside center dialog div fieldset footer form header main menu nav section td th".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)

# Tags, and keywords in a class, id or role, that indicate boilerplate rather than main content.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav select svg template".split()
)
COMMENT_WORDS = set(
    "comment commentlist comments disqus replies reply responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related share sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
ARTICLE_WORDS = {"article", "entry", "post", "story"}

# A byline (author or date) is at most this long and has no sentence-ending punctuation.
MAX_BYLINE_LENGTH = 80
SENTENCE_ENDS = tuple(".!?؟।。！？")

# Content score multipliers. The first applies under a clear boilerplate name such as "sidebar". The second applies
# under a mixed name such as "content-sidebar-wrap" or in a form, since these often wrap a whole page.
BOILERPLATE_NAME_WEIGHT = 0.02
MIXED_NAME_WEIGHT = 0.4

# A lower-level heading is promoted to headline only if it introduces more than this fraction of a page's prose.
MIN_HEADLINED_SHARE = 0.25

# Open blocks that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS
_RECORD_TAGS = {"article", "div", "li", "section"}
# Classes and ids on these tags aren't boilerplate hints: they come from a title, table layout or syntax highlighter.
_NAME_HINT_EXEMPT_TAGS = HEADING_TAGS | {
    "caption",
    "code",
    "pre",
    "tbody",
    "tfoot",
    "th",
    "thead",
    "tr",
}
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:says|said|wrote|replied|commented)\W*$|\b(?:minute|hour|day|week)s? ago\b",
    re.I,
)
_COMMENTS_TITLE_PATTERN = re.compile(
    rf"\W*(?:\d+|readers?\W*)?\s*(?:{'|'.join(sorted(COMMENT_WORDS))})[\W\d]*", re.I
)
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Modifier classes such as "has-sidebar" or "tag-social" don't identify the element's own role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)


class Label(NamedTuple):
    """One segment of a tag path: an element's tag, the words in its class, id and role, and its classification.

    ``furniture`` marks boilerplate, whose text is weighted by ``credit`` when selecting the main content.
    Two flags distinguish elements with identical or missing names. ``headed`` marks an element that contains
    a headline and other text. ``record`` marks one of several similar siblings that each have a byline,
    such as comments and teasers.
    """

    tag: str
    words: frozenset[str] = frozenset()
    furniture: bool = False
    article: bool = False
    headed: bool = False
    record: bool = False
    credit: float = 1.0


_PARAGRAPH = Label("p")


@dataclass(eq=False, slots=True)
class TagPath:
    """A path shared by all elements with the same label sequence. ``number`` is its index in ``Page.paths``."""

    number: int
    label: Label
    parent: "TagPath | None" = None


class TextNode(NamedTuple):
    """A text node. Nodes with the same ``block`` have no line break between them."""

    value: str
    path: TagPath
    block: int
    in_link: bool


@dataclass(eq=False, slots=True)
class _Element:
    """An element that forms a path segment. It spans the page's lines from ``first`` to ``end`` (exclusive)."""

    label: Label
    parent: "_Element | None"
    first: int
    end: int = 0
    has_headline: bool = False


@dataclass(slots=True)
class _TextBlock:
    """The visible text of one block."""

    block: int
    element: _Element
    opening: str
    length: int = 0
    linked: int = 0
    ends_sentence: bool = False
    attributes: bool = False

    def is_byline(self) -> bool:
        """Return whether this looks like an author or date line, or a heading that links to another page."""
        if self.element.label.tag in HEADING_TAGS:
            return 2 * self.linked > self.length
        return self.length <= MAX_BYLINE_LENGTH and not self.ends_sentence


class _OpenElement(NamedTuple):
    tag: str
    element: _Element
    block_depth: int
    in_link: bool


@dataclass
class Page:
    """A page's text nodes in document order, and its tag paths with parents before their children."""

    texts: list[TextNode] = field(default_factory=list)
    paths: list[TagPath] = field(default_factory=lambda: [TagPath(0, Label("body"))])


def parse(html: str) -> Page:
    """Parse HTML into a :class:`Page`, inferring missing end tags.

    Inline elements are omitted from tag paths unless they are boilerplate.
    """
    builder = _TreeBuilder()
    for tag, content, is_end in _tokens(html):
        if not tag:
            builder.add_text(
                unescape(re.sub("&#[0-9]{9,};?", "\ufffd", content))
                if "&" in content
                else content
            )
        elif is_end:
            builder.end(tag)
        else:
            builder.start(tag, content)
    return builder.finish()


def _tokens(html: str) -> Iterator[tuple[str, str, bool]]:
    """Tokenize HTML into ``(tag, content, is_end)`` tuples, skipping comments and non-rendered elements.

    For a tag, ``content`` holds its raw attributes. Text tokens have an empty ``tag``.
    """
    pos = int(html.startswith("\ufeff"))
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            yield "", html[pos : markup.start()], False
        pos, tag = markup.end(), (markup[2] or "").lower()
        if tag in NON_RENDERED_TAGS and not markup[1] and not markup[3].endswith("/"):
            end_tag = re.compile(f"</{tag}[^>]*>?", re.I).search(html, pos)
            pos = end_tag.end() if end_tag else len(html)
        elif tag:
            yield tag, markup[3], bool(markup[1])
    yield "", html[pos:], False


class _TreeBuilder:
    def __init__(self):
        self._elements = [_Element(Label("body"), None, 0)]
        self._block = 0
        self._open = [_OpenElement("", self._elements[0], 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[tuple[str, _Element, int, bool]] = []
        self._lines: list[_TextBlock] = []

    def add_text(self, value: str) -> None:
        top = self._open[-1]
        self._texts.append((value, top.element, self._block, top.in_link))
        if visible := value.strip():
            if not self._lines or self._lines[-1].block != self._block:
                self._lines.append(
                    _TextBlock(self._block, top.element, visible[:MAX_BYLINE_LENGTH])
                )
            line = self._lines[-1]
            line.length += len(visible)
            line.linked += len(visible) * top.in_link
            line.ends_sentence = visible.endswith(SENTENCE_ENDS)
            line.attributes = line.length <= MAX_BYLINE_LENGTH and bool(
                line.attributes or _ATTRIBUTION_PATTERN.search(visible)
            )
            top.element.has_headline |= top.element.label.tag == "h1"

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        self._block += is_block or tag in ("br", "hr")
        if (
            tag in VOID_TAGS
            or (attributes.endswith(('"/', "'/", " /")) or attributes == "/")
            and not is_block
        ):
            return
        while is_block and self._ends_with(
            tag, self._open[self._open[-1].block_depth].tag
        ):
            self._close(self._open[-1].block_depth)
        use_hints = not (
            tag in _NAME_HINT_EXEMPT_TAGS
            or tag in ("html", "body")
            or self._depths["pre"]
            or self._depths["code"]
        )
        top = self._open[-1]
        depth = len(self._open)
        label = _parse_label(tag, attributes, use_hints)
        element = top.element
        if is_block or label.furniture:
            self._elements.append(element := _Element(label, element, len(self._lines)))
        in_link = top.in_link or tag == "a" and "href" in attributes.lower()
        self._open.append(
            _OpenElement(tag, element, depth if is_block else top.block_depth, in_link)
        )
        self._depths[tag].append(depth)

    def end(self, tag: str) -> None:
        """Handle an end tag. A non-boilerplate inline end tag can't close a block opened inside its element."""
        self._block += tag in _BLOCK_TAGS or tag == "br"
        depths = self._depths[tag]
        if depths and (
            tag in _BLOCK_TAGS
            or tag in BOILERPLATE_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close(depths[-1])

    def finish(self) -> Page:
        """Merge the elements into tag paths. Text directly inside a container gets an implicit paragraph segment."""
        self._close(1)
        page = Page()
        children = {}
        records = self._records()
        self._mark_comments(records)
        self._choose_headline(records)

        def ensure_child(parent: TagPath, label: Label) -> TagPath:
            if (path := children.get((parent.number, label))) is None:
                path = children[parent.number, label] = TagPath(
                    len(page.paths), label, parent
                )
                page.paths.append(path)
            return path

        paths = {self._elements[0]: page.paths[0]}
        for element in self._elements[1:]:
            headed = element.has_headline and element.end - element.first > 1
            record = element in records
            label = (
                element.label._replace(headed=headed, record=record)
                if headed or record
                else element.label
            )
            paths[element] = ensure_child(paths[element.parent], label)
        for value, element, block, in_link in self._texts:
            path = (
                paths[element]
                if element.label.tag in PROSE_TAGS
                else ensure_child(paths[element], _PARAGRAPH)
            )
            page.texts.append(TextNode(value, path, block, in_link))
        return page

    def _records(self) -> set[_Element]:
        """Find repeated records: two or more non-empty, same-tag siblings that all start or end with a byline."""

        def has_byline(element: _Element) -> bool:
            edges = self._lines[element.first], self._lines[element.end - 1]
            return (
                edges[0] is not edges[1]
                and not element.has_headline
                and any(line.is_byline() for line in edges)
            )

        siblings = defaultdict(list)
        for element in self._elements:
            if element.label.tag in _RECORD_TAGS and element.end > element.first:
                siblings[element.parent, element.label.tag].append(element)
        return {
            el
            for group in siblings.values()
            if len(group) > 1 and all(map(has_byline, group))
            for el in group
        }

    def _mark_comments(self, records: set[_Element]) -> None:
        """Mark comments as boilerplate by their heading or attribution lines, even without a class or id hint."""
        for element in self._elements[1:]:
            if (
                element.label.tag in _RECORD_TAGS
                and element.end > element.first + 1
                and not element.has_headline
            ):
                first = self._lines[element.first]
                last = self._lines[element.end - 1]
                has_comments_title = (
                    first.element.label.tag in HEADING_TAGS
                    and _COMMENTS_TITLE_PATTERN.fullmatch(first.opening)
                )
                if (
                    has_comments_title
                    or element in records
                    and (first.attributes or last.attributes)
                ):
                    element.label = element.label._replace(
                        furniture=True, article=False, credit=BOILERPLATE_NAME_WEIGHT
                    )

    def _choose_headline(self, records: set[_Element]) -> None:
        """If the page has no usable ``h1``, promote the heading that starts the element with the most prose."""
        weights = {None: 1.0}
        for element in self._elements:
            weights[element] = (
                weights[element.parent]
                * element.label.credit
                * (element not in records)
            )
        if any(
            line.element.label.tag == "h1" and weights[line.element]
            for line in self._lines
        ):
            return
        cum_scores = [
            0,
            *accumulate(
                line.ends_sentence * line.length * weights[line.element]
                for line in self._lines
            ),
        ]
        candidates = [
            (cum_scores[element.parent.end] - cum_scores[element.first], element)
            for element in self._elements
            if element.label.tag in HEADING_TAGS
            and weights[element]
            and element.parent.first == element.first < element.end
        ]
        best_score, element = max(candidates, key=itemgetter(0), default=(0, None))
        if best_score > MIN_HEADLINED_SHARE * cum_scores[-1]:
            element.label = element.label._replace(tag="h1")
            while element:
                element.has_headline, element = True, element.parent

    @staticmethod
    def _ends_with(start_tag: str, open_tag: str) -> bool:
        return (
            open_tag == "p"
            or open_tag in HEADING_TAGS
            or open_tag in _IMPLIED_END_TAGS.get(start_tag, ())
        )

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element, *_ = self._open.pop()
            self._depths[tag].pop()
            element.end = len(self._lines)
            self._open[-1].element.has_headline |= element.has_headline


def _parse_label(tag: str, attributes: str, telling: bool) -> Label:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hidden = (
        "hidden" in values
        or "style" in values
        and bool(_HIDDEN_STYLE_PATTERN.search(values["style"]))
    )
    names = [values[name] for name in ("class", "role", "itemprop") if name in values]
    return _classify_element(
        tag, " ".join(names), values.get("id", ""), hidden, telling
    )


@functools.lru_cache(maxsize=4096)
def _classify_element(
    tag: str, names: str, anchor: str, hidden: bool, telling: bool
) -> Label:
    """Classify an element as boilerplate, article or neither.

    ``names`` and the element id (``anchor``) are used as boilerplate hints only if ``telling`` is set.
    A section id such as ``related-work`` is usually generated from the title, so it isn't treated as a hint.
    """
    *classes, anchor = map(
        _split_identifier, [*_DESCRIPTIVE_CLASS_PATTERN.sub("", names).split(), anchor]
    )
    words = anchor.union(*classes)
    is_title_slug = (
        tag == "section"
        and not anchor <= BOILERPLATE_WORDS
        and not anchor & COMMENT_WORDS
    )
    hints = [
        name
        for name in (classes if is_title_slug else [*classes, anchor])
        if telling and name & BOILERPLATE_WORDS
    ]
    if hidden or tag in BOILERPLATE_TAGS and tag != "form":
        return Label(tag, words, furniture=True, credit=0)
    if hints or tag == "form":
        has_strong_hint = any(
            name <= BOILERPLATE_WORDS or name & COMMENT_WORDS for name in hints
        )
        return Label(
            tag,
            words,
            furniture=True,
            credit=BOILERPLATE_NAME_WEIGHT if has_strong_hint else MIXED_NAME_WEIGHT,
        )
    return Label(tag, words, article=tag == "article" or bool(words & ARTICLE_WORDS))


def _split_identifier(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", name)))
