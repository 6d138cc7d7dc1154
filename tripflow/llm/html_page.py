"""Parse HTML into a tree of containers scored by text content, tolerating malformed markup."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Candidate article containers, elements that end a text block, and void elements.
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div dl fieldset figure footer form header main menu "
    "nav ol section table td ul".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary "
    "th tr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the innermost open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "a": {"a"},
}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright discussion "
    "foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply respond share sharing sidebar social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())

# CSS classes that encode state or topic, and so vary between pages with the same layout.
_TRANSIENT_CLASS_PATTERN = re.compile(
    r"(?:is|has|no|with|js|tag|category|author)[-_]|.*[-_](?:with|has|no)[-_]"
    r"|(?:active|current|even|odd|first|last|open|selected)$"
)
_GENERATED_ID_PATTERN = re.compile(r"(?<=[-_])[0-9a-f]*\d[0-9a-z]*|\d{3,}")
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
     (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w:-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# A container inherits this fraction of its nested containers' weight, so the innermost one scores
# highest unless an ancestor adds text, a headline, or an article tag or class.
INHERITED_SHARE = 0.75
ARTICLE_BONUS = 1.5

# Minimum link count and link density for a container to be classified as a menu.
MENU_LINKS = 3
MENU_LINK_SHARE = 0.8

# Deeper paths are truncated to their innermost steps.
MAX_PATH_DEPTH = 32


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its DOM path ``step`` and the range of text fragments it contains."""

    tag: str
    step: str
    parent: "Element | None"
    begin: int
    end: int = 0
    is_clutter: bool = False
    is_article: bool = False
    has_headline: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    weight: float = 0.0

    @property
    def score(self) -> float:
        """The content score, based on text in the element and its nearby descendants."""
        return self.weight * ARTICLE_BONUS ** (self.is_article + self.has_headline)

    @property
    def path(self) -> str:
        """The normalised DOM path from the body, such as ``body>div.post-#>article``."""
        steps, element = [], self
        while element and len(steps) < MAX_PATH_DEPTH:
            steps.append(element.step if element.tag in CONTAINER_TAGS else "")
            element = element.parent
        return ">".join(filter(None, reversed(steps)))


class Page:
    """A parsed HTML page. ``containers`` lists its non-boilerplate containers in document order."""

    def __init__(self, html: str):
        self._pieces: list[str] = []
        self._open = Element("body", "body", None, 0)
        self._open_tags: Counter[str] = Counter()
        self._elements = [self._open]
        self._parse(html)
        self.containers: list[Element] = []
        excluded: set[Element | None] = set()
        for element in self._elements:
            if element.parent in excluded:
                excluded.add(element)
            elif element.is_clutter:
                excluded.add(element)
                self._pieces[element.begin : element.end] = [""] * (
                    element.end - element.begin
                )
            elif element.tag in CONTAINER_TAGS:
                self.containers.append(element)

    def best_container(self) -> Element | None:
        """Return the first container with the highest score, or None if all scores are zero."""
        best = max(self.containers, key=lambda container: container.score)
        return best if best.score > 0 else None

    def containers_at(self, path: str) -> list[Element]:
        """Return the containers matching ``path`` in document order, skipping nested matches."""
        last_step = path.rpartition(">")[2]
        matches: list[Element] = []
        for container in self.containers:
            is_nested = bool(matches) and container.begin < matches[-1].end
            if container.step == last_step and not is_nested and container.path == path:
                matches.append(container)
        return matches

    def text_of(self, containers: Sequence[Element]) -> str:
        """Return the containers' text with boilerplate removed and whitespace collapsed."""
        texts = (
            "".join(self._pieces[container.begin : container.end])
            for container in containers
        )
        return " ".join(" ".join(texts).split())

    def _parse(self, html: str) -> None:
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                if closing:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, attributes)
        self._add_text(html[position:])
        while self._open.parent:
            self._close()
        self._open.end = len(self._pieces)

    def _add_text(self, text: str) -> None:
        self._pieces.append(unescape(text))
        num_chars = len(text.strip())
        self._open.chars += num_chars
        self._open.weight += num_chars

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and self._open_tags["p"]:
            self._end_tag("p")
        while self._open.tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        if tag in BLOCK_TAGS:
            self._pieces.append(" ")
        if tag in VOID_TAGS or (attributes.endswith("/") and tag not in BLOCK_TAGS):
            return
        step, is_boilerplate, is_article = _classify_element(
            tag, attributes, self._open_tags["article"] > 0
        )
        self._open = Element(
            tag, step, self._open, len(self._pieces), 0, is_boilerplate, is_article
        )
        self._open_tags[tag] += 1
        self._elements.append(self._open)

    def _end_tag(self, tag: str) -> None:
        """Close elements up to the matching start tag. An inline end tag never closes a block."""
        if self._open_tags[tag]:
            while (
                tag in BLOCK_TAGS or self._open.tag not in BLOCK_TAGS
            ) and self._close() != tag:
                continue
        if tag in BLOCK_TAGS:
            self._pieces.append(" ")

    def _close(self) -> str:
        """Close the innermost element, propagate its metrics to its parent and return its tag."""
        element, parent = self._open, self._open.parent
        self._open, element.end = parent, len(self._pieces)
        self._open_tags[element.tag] -= 1
        is_container = element.tag in CONTAINER_TAGS
        if element.tag == "a":
            element.links, element.link_chars, element.weight = 1, element.chars, 0.0
        elif element.tag == "main" or (element.is_article and element.has_headline):
            _unmark_article_wrappers(element)
        elif is_container and element.links >= MENU_LINKS:
            element.is_clutter |= element.link_chars >= MENU_LINK_SHARE * element.chars
        if not element.is_clutter:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.weight += element.weight * (INHERITED_SHARE if is_container else 1)
            parent.has_headline |= element.has_headline or element.tag == "h1"
        return element.tag


def _unmark_article_wrappers(element: Element | None) -> None:
    """Clear the boilerplate flag on main article wrappers, even forms or ones named "sidebar"."""
    for _ in range(MAX_PATH_DEPTH):
        if element is None:
            return
        element.is_clutter &= element.tag not in (
            "article",
            "div",
            "form",
            "main",
            "section",
        )
        element = element.parent


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, bool, bool]:
    """Return an element's DOM path step, boilerplate flag and article flag."""
    attrs = {
        name: "".join(groups)
        for name, *groups in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not _TRANSIENT_CLASS_PATTERN.match(name)
    ]
    names = {
        _GENERATED_ID_PATTERN.sub("#", name)
        for name in classes or attrs.get("id", "").split()
    }
    labels = " ".join([*classes, attrs.get("id", ""), attrs.get("role", "")])
    words = set(re.findall("[a-z]+", labels))
    boilerplate_markers = (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
    if in_article:
        boilerplate_markers.discard("header")
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    step = ".".join([tag, *sorted(names)]).replace(">", "")
    return (
        step,
        bool(boilerplate_markers or is_hidden),
        bool((words | {tag}) & ARTICLE_WORDS),
    )
