"""Tokenize a web page into a sequence of tags and words for main text extraction."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tablewright.llm.markup import tokenize_markup
from tablewright.llm.page_signs import Features, FeatureWeights

# Elements that have no content and no end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as body text.
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Block-level elements: text blocks, and containers that only provide layout.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | set(
    "address blockquote br caption dd dl dt figcaption figure hr li ol p pre summary table tbody "
    "td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset footer form header hgroup html main "
    "menu nav section".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Container tags used as features. The others are uninformative or would leak the label.
_FEATURE_TAGS = set("aside dialog fieldset footer form header menu nav".split())
# Class or id words that indicate an article, whose own header contains its headline.
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
# Class names such as has-sidebar or tag-cookies describe the page, not the element's role.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Scripts written without spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPT_CHAR = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]"
)
_CHARACTERS_PER_WORD = 2
# Probability-weighted word count that a container must exceed to be selected as the densest.
_MIN_WORDS = 0.25
# Word count multiplier for a container whose text starts right after a headline.
_HEADLINE_BONUS = 4


class Token(NamedTuple):
    """A text run or a tag. Tags have ``words=None``, and a newline as ``text`` if block-level.

    ``zone`` is the token's location relative to the most text-dense container: "in", "below" or
    "beside", or "loose" if that container is the body. ``chance`` is the probability that it is
    main text, given the features of its enclosing elements. ``in_article`` is its label on pages
    that mark their main text.
    """

    kind: str
    text: str
    words: int | None
    zone: str
    chance: float
    in_article: bool


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning event indices ``first`` to ``last``, with its derived properties.

    ``block`` and ``container`` are the nearest enclosing elements of each type, including itself.
    ``mark`` is the main text marker priority: 2 for an article, 1 for a main region, 0 for neither.
    ``doubt`` is a penalty: the negative log probability of being main text, given its own features.
    ``all_doubt`` is the cumulative penalty, including its ancestors.
    """

    name: str
    parent: "_Element | None"
    first: int
    block: "_Element | None" = None
    container: "_Element | None" = None
    last: int = 0
    mark: int = 0
    style_class: str | None = None
    words: int = 0
    link_words: int = 0
    density: float = 0
    signs: Features = ()
    doubt: float = 0
    all_doubt: float = 0
    is_unseen: bool = False
    in_link: bool = False
    in_code: bool = False
    in_story: bool = False
    has_headline: bool = False
    has_heading: bool = False


def tokenize_page(html: str, feature_weights: FeatureWeights) -> list[Token]:
    """Return the visible tokens of a page in document order."""
    page = _PageOutline(html, feature_weights)
    root = page.elements[0]
    article = _find_marked_article(page.elements)
    headlines = _score_containers(page.events)
    densest = _find_densest_containers(page.elements, headlines)
    _clear_wrapper_penalties(densest, page.elements)
    start = min(
        densest[0].first + 1,
        *(headlines.get(element, root.last) for element in densest),
    )
    # Text placed directly in the body has no boundary, so all containers are classed as "beside".
    direct_zone, nested_zone = (
        ("loose", "beside") if densest[0].name in ("html", "body") else ("in", "below")
    )
    span, densest = range(start, densest[-1].last), set(densest)
    article_span = range(article.first + 1, article.last) if article else ()

    tokens = []
    for index, (element, text) in enumerate(page.events):
        is_direct = element.container in densest or element.block.name == "h1"
        zone = (
            "beside" if index not in span else direct_zone if is_direct else nested_zone
        )
        probability = math.exp(-element.all_doubt)
        tokens.append(
            Token(
                *_classify_event(element, text),
                zone,
                probability,
                index in article_span,
            )
        )
    return tokens


def extract_labelled_features(html: str) -> Iterator[tuple[str, float]]:
    """Yield (feature, soft label) pairs from a page that marks its main text.

    The marked element and its ancestors are labelled 1, and the outermost elements outside it 0.
    Boilerplate such as adverts can also appear inside the marked element, so its descendants are
    labelled with their prior probability.
    """
    page = _PageOutline(html, FeatureWeights())
    if not (article := _find_marked_article(page.elements)):
        return

    def contains_article(element: _Element) -> bool:
        return element.first <= article.first and article.last <= element.last

    for element in page.elements[1:]:
        in_article = article.first < element.first < article.last
        if element.signs and (in_article or contains_article(element.parent)):
            label = (
                math.exp(-element.doubt)
                if in_article
                else float(contains_article(element))
            )
            yield from ((feature, label) for feature, _ in element.signs)


def _count_words(text: str) -> int:
    unspaced_chars = 0 if text.isascii() else len(_UNSPACED_SCRIPT_CHAR.findall(text))
    return len(text.split()) + unspaced_chars // _CHARACTERS_PER_WORD


def _classify_event(element: _Element, text: str | None) -> tuple[str, str, int | None]:
    if text is not None:
        kind = "link word" if element.in_link else "plain word"
        return kind, text.replace("\n", " "), _count_words(text)
    if element.block is not element:
        return "inline tag", "", None
    if element.words == element.link_words > 0 and element.name != "h1":
        return "link block", "\n", None
    return "container" if element.name in _CONTAINER_TAGS else "text block", "\n", None


def _clear_wrapper_penalties(densest: list[_Element], elements: list[_Element]) -> None:
    """Clear penalties on elements wrapping the densest text, as they affect all of it equally."""
    shared_penalty = min(element.doubt for element in densest)
    for element in densest:
        element.doubt -= shared_penalty
    wrapper = densest[0]
    while wrapper := wrapper.parent:
        wrapper.doubt = 0
    for element in elements[1:]:
        element.all_doubt = element.parent.all_doubt + element.doubt


def _score_containers(events: list[tuple]) -> dict[_Element, int]:
    """Add probability-weighted word counts to each container's density, and half to its parent's.

    Returns a mapping from container to headline start index, for containers whose first paragraph
    follows a headline with a similar probability of being main text.
    """
    headlines, headline = {}, None
    for element, text in events:
        if not text or element.in_link or text.isspace():
            continue
        probability = math.exp(-element.all_doubt)
        container = element.container
        weighted_words = _count_words(text) * probability
        if element.block.name == "h1":
            # A headline is not body text, but it may be the only text on the page.
            headline = element.block
            weighted_words = probability
        container.density += weighted_words
        if container.parent:
            container.parent.container.density += weighted_words / 2
        if headline and element.block.name == "p":
            if abs(element.all_doubt - headline.all_doubt) < math.log(2):
                headlines.setdefault(container, headline.first)
                headline = None
    return headlines


def _find_marked_article(elements: list[_Element]) -> _Element | None:
    def rank_key(element: _Element) -> tuple:
        weighted_words = (element.words - element.link_words) * math.exp(
            -element.all_doubt
        )
        return element.has_headline, element.mark, weighted_words

    return max(
        (elem for elem in elements if elem.mark and elem.words),
        key=rank_key,
        default=None,
    )


def _find_densest_containers(
    elements: list[_Element], headlines: dict[_Element, int]
) -> list[_Element]:
    """Return the most text-dense container and any sibling sections with the same tag and class."""
    sibling_groups = defaultdict(list)
    for element in elements:
        if element.density:
            is_groupable = element.name == "section" or element.style_class
            key = (
                (element.parent, element.name, element.style_class)
                if is_groupable
                else element
            )
            sibling_groups[key].append(element)

    def score_group(group: list[_Element]) -> float:
        densities = [element.density for element in group]
        follows_headline = any(element in headlines for element in group)
        return _HEADLINE_BONUS * sum(densities) if follows_headline else max(densities)

    groups = (
        group for group in sibling_groups.values() if score_group(group) > _MIN_WORDS
    )
    return max(groups, key=score_group, default=elements[:1])


class _PageOutline:
    """A parsed page: ``elements``, and ``events`` pairing each tag or text run with its element."""

    def __init__(self, html: str, feature_weights: FeatureWeights):
        root = _Element("html", None, first=-1)
        root.block = root.container = root
        self.elements, self.events = [root], []
        self._current, self._open = root, Counter()
        for token in tokenize_markup(html):
            if isinstance(token, str):
                self._add_text(token)
            elif token.attributes is None:
                self._end(token.name)
            else:
                self._start(*token)
        while self._current is not root:
            self._close_current()
        root.last = len(self.events)
        for element in self.elements[1:]:
            if element.signs:
                element.doubt = -math.log(
                    feature_weights.chance(element.signs, element.has_heading)
                )
            element.all_doubt = element.parent.all_doubt + element.doubt

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS
        if is_block and tag != "br":
            while (
                block := self._current.block.name
            ) == "p" or block in _IMPLICIT_CLOSE_RULES.get(tag, ()):
                self._end(block)
        parent = self._current
        element = _Element(tag, parent, first=len(self.events))
        element.block = element if is_block else parent.block
        element.container = (
            element if tag in _CONTAINER_TAGS or tag == "td" else parent.container
        )
        _annotate_element(element, attributes)
        if not element.is_unseen:
            self.elements.append(element)
            self.events.append((element, None))
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open[tag] and tag not in ("body", "html"):
            while self._close_current() != tag:
                pass

    def _add_text(self, text: str) -> None:
        if not self._current.is_unseen:
            self.events.append((self._current, text))
            word_count = _count_words(text)
            self._current.words += word_count
            self._current.link_words += word_count * self._current.in_link

    def _close_current(self) -> str:
        element = self._current
        parent = self._current.parent
        element.last = len(self.events)
        if not element.is_unseen:
            self.events.append((element, None))
            parent.words += element.words
            parent.link_words += element.link_words
            parent.has_headline |= element.has_headline
            parent.has_heading |= element.name in _HEADING_TAGS
        self._current = parent
        self._open[element.name] -= 1
        return element.name


def _annotate_element(element: _Element, attributes: dict[str, str]) -> None:
    """Set an element's flags, marker priority and features from its tag name and attributes."""
    name = element.name
    parent = element.parent
    role = attributes.get("role")
    element.is_unseen = (
        parent.is_unseen
        or name in _IGNORED_TAGS
        or "hidden" in attributes
        or ("style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"])))
    )
    element.in_link = parent.in_link or (name == "a" and "href" in attributes)
    element.style_class = attributes.get("class")
    element.has_headline = name == "h1"
    if name == "article" or attributes.get("itemprop") == "articleBody":
        element.mark = 2
    elif name == "main" or role == "main":
        element.mark = 1

    # Ignore classes and ids inside code (syntax highlighting), on html and body (they describe the
    # whole page) and on headings (the id repeats the heading text).
    element.in_code = parent.in_code or name in ("code", "pre")
    ignore_names = parent.in_code or name in _HEADING_TAGS or name in ("html", "body")
    words = set() if ignore_names or not attributes else _extract_name_words(attributes)
    element.in_story = parent.in_story or bool(
        element.mark or words & _ARTICLE_KEYWORDS
    )
    tags = {name} & _FEATURE_TAGS
    if element.in_story:
        words, tags = words - {"header"}, tags - {"header"}
    if words or tags or role:
        binary_features = [(f"<{tag}>", 1) for tag in tags] + [(f"@{role}", 1)] * bool(
            role
        )
        element.signs = (
            *binary_features,
            *((word, 1 / len(words)) for word in sorted(words)),
        )


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    names = " ".join(attributes[name] for name in ("class", "id") if name in attributes)
    return {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
    }
