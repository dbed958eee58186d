"""Main content extraction from web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors
with decaying weights. An element's score is discounted by its link density. The top-scoring element
is selected, along with any siblings that appear to be part of the same content.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTML tag categories.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p pre li dt dd figcaption caption summary address".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "script style title noscript template iframe object svg canvas audio video button select textarea".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog form".split())
_CONTAINER_TAGS = frozenset(
    "html body main article section div center blockquote figure details hgroup fieldset "
    "ul ol dl table thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_TABLE_PART_TAGS = frozenset("thead tfoot tr th td".split())

# Open elements implicitly closed by each start tag, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert alert banner breadcrumb comment complementary consent contentinfo cookie dialog disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply search share sharing sidebar social sponsor subscribe toolbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | frozenset("body content main text".split())
# Boilerplate keywords that also appear on page-level layout wrappers, e.g. "content-sidebar-wrap".
_LAYOUT_WORDS = frozenset(
    "footer header menu nav navbar navigation sidebar widget".split()
)
# Keywords that indicate a comment section after an article. Inside one, they may name a regular section.
_COMMENT_SECTION_WORDS = frozenset("discussion feedback respond responses".split())
# Boilerplate keywords that also match as substrings, e.g. in "commentlist" and "topbanner".
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|banner|breadcrumb|comment(?!ar[iy])|cookie|footer|navbar|newsletter|sidebar|sponsor"
)
# Modifier classes such as "has-sidebar" and "comments-open" describe an element's context, not its role.
_QUALIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|no|tag|category)[-_].|comments[-_](?:open|closed)|[-_](?:en|dis)abled"
)
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_COMMENT_HEADING_PATTERN = re.compile(
    r"(?:(?:readers?'? )?comments|\d+ (?:comments?|reply|replies|responses?)|leave a (?:comment|reply))[\W\d]*"
)
# Comma characters in Latin, Arabic, Chinese and Japanese scripts.
_COMMAS = ",،，、"
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# These references are outside the Unicode range, and the longest exceed Python's int conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_MAX_SIBLING_LINK_DENSITY = 0.25
_LONG_SIBLING_CHARS = 80
_MENU_LINK_DENSITY = 0.75
_MIN_CONTENT_CHARS = 140
_MAX_TITLE_CHARS = 40


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``, excluding boilerplate, scripts and user comments.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Blocks are joined with newlines in document order; a ``<br>`` also ends a block.

    Each page is parsed in full and independently, without a shuffle, so null and duplicate ids have no
    effect. Malformed markup and arbitrarily deep nesting are supported. Ties go to the first element.
    A null page or one with no main content gives an empty string, and empty input gives empty output.
    User comments are detected by their markup or an English heading; otherwise they are scored as prose.
    """
    return pages.withColumn(
        "text",
        F.arrow_udf(_extract_main_text_batch, "string")(
            F.make_valid_utf8(F.col("html").cast("string"))
        ),
    )


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    parser = _PageParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    blocks = _remove_boilerplate(parser.elements, parser.blocks)
    if not blocks:
        return ""
    _score_elements(parser.elements, blocks)
    content_elements = _select_content_elements(parser.elements)
    for element in parser.elements:
        if element.parent in content_elements and not _is_menu(element):
            content_elements.add(element)
    return "\n".join(
        block.text for block in blocks if block.element in content_elements
    )


@dataclass(eq=False)
class _Element:
    """An HTML element with its classification flags and scoring state.

    A ``suspect`` element is treated as boilerplate unless it wraps the article, as ``layout`` elements
    often do. Inside an article header, ``titled`` is the element that an ``<h1>`` is reparented to.
    """

    tag: str
    parent: "_Element | None" = None
    article: "_Element | None" = None
    titled: "_Element | None" = None
    in_main: bool = False
    in_link: bool = False
    dropped: bool = False
    suspect: bool = False
    layout: bool = False
    blocks_before: int = 0
    wraps_article: bool = False
    bonus: int = 0
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    ends_sentence: bool = False

    @property
    def link_density(self) -> float:
        return min(1.0, self.link_chars / max(1, self.chars))

    @property
    def score(self) -> float:
        return (
            (self.points + self.bonus) * (1 - self.link_density) if self.points else 0.0
        )

    def mark_as_article(self) -> None:
        """Mark this element and its ancestors as article wrappers, overriding their ``suspect`` flags."""
        wrapper = self
        while wrapper and not wrapper.wraps_article:
            wrapper.wraps_article, wrapper = True, wrapper.parent


@dataclass(frozen=True)
class _TextBlock:
    element: _Element
    text: str
    link_chars: int


class _PageParser(HTMLParser):
    """Parses a page into ``elements`` (parents before children) and text ``blocks``."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("")]
        self.blocks: list[_TextBlock] = []
        # Stack of open elements: (element, enclosing block element, whether to skip its text).
        self._open = [(self.elements[0], self.elements[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._words: list[str] = []
        self._link_chars = 0
        self._had_article = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS and not self._open[-1][2]:
            while (
                (open_tag := self._open[-1][1].tag) in _IMPLIED_END_TAGS.get(tag, ())
                or open_tag == "p"
                or open_tag in _HEADING_TAGS
            ):
                self.handle_endtag(open_tag)
        elif tag == "a":
            self.handle_endtag("a")
        parent, block, skip_text = self._open[-1]
        element = _create_element(
            tag,
            dict(attrs),
            parent,
            after_article=self._had_article and not parent.article,
        )
        element.blocks_before = len(self.blocks)
        self.elements.append(element)
        self._had_article |= tag == "article"
        skip_text = (
            skip_text
            or tag in _NON_TEXT_TAGS
            or (tag not in _BLOCK_TAGS and (element.dropped or element.suspect))
        )
        self._open.append(
            (element, element if tag in _BLOCK_TAGS else block, skip_text)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br"):
            self._end_block()
        while self._open_tags[tag]:
            element = self._open[-1][0]
            if element.tag in _BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._words.append(data)
            if self._open[-1][0].in_link:
                self._link_chars += len(" ".join(data.split())) + 1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...`` as a comment, as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open[-1][2]:
            self._open.pop()
        self._end_block()

    def _end_block(self) -> None:
        _, block, skip_text = self._open[-1]
        if self._words and not skip_text:
            if text := " ".join("".join(self._words).split()):
                starts_later_section = (
                    block.tag in _HEADING_TAGS
                    and 0 < len(self.blocks) == block.parent.blocks_before
                )
                if (
                    starts_later_section
                    and len(text) <= _MAX_TITLE_CHARS
                    and _COMMENT_HEADING_PATTERN.fullmatch(text.lower())
                ):
                    block.parent.suspect, block.parent.layout = True, False
                self.blocks.append(_TextBlock(block, text, self._link_chars))
            self._words, self._link_chars = [], 0


def _create_element(
    tag: str, attributes: dict[str, str | None], parent: _Element, after_article: bool
) -> _Element:
    if tag == "h1" and parent.titled:
        parent = parent.titled
    element = _Element(
        tag, parent, parent.article, in_main=parent.in_main or tag == "main"
    )
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
    words = (
        _extract_attribute_words(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    boilerplate_matches = words & (
        _BOILERPLATE_WORDS | _COMMENT_SECTION_WORDS
        if after_article and words
        else _BOILERPLATE_WORDS
    )
    # Avoid false positives: heading ids derive from the heading text, syntax highlighting uses a
    # "comment" class, and tables use a "header" class.
    if tag in _HEADING_TAGS or parent.tag in ("pre", "code"):
        boilerplate_matches.clear()
    elif tag in _TABLE_PART_TAGS and parent.article:
        boilerplate_matches -= {"header", "footer"}

    hidden = bool(attributes) and _is_hidden(attributes)
    element.dropped = hidden or (tag in _BOILERPLATE_TAGS and tag != "form")
    element.suspect = tag == "form" or bool(boilerplate_matches)
    element.layout = element.suspect and boilerplate_matches <= _LAYOUT_WORDS
    element.bonus = _CONTENT_BONUS * (
        tag in ("article", "main") or not words.isdisjoint(_CONTENT_WORDS)
    )
    if (
        not hidden
        and (tag == "header" or "header" in boilerplate_matches)
        and boilerplate_matches <= {"header"}
    ):
        if parent.article or parent.in_main or not words.isdisjoint(_ARTICLE_WORDS):
            element.titled = parent.titled or parent
    elif not element.dropped and not element.suspect:
        element.titled = parent.titled
    if tag == "article":
        # Per the HTML standard, a nested article holds related content, such as a comment on the outer one.
        element.suspect |= parent.article is not None and parent.article.wraps_article
        element.article = element
    if tag == "main" or (
        tag == "h1" and element.article and not element.article.wraps_article
    ):
        element.mark_as_article()
    return element


def _extract_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    """Return the words in an element's class, id and role, and in its aria-label if that is a single token."""
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    if len(label_tokens := (attributes.get("aria-label") or "").split()) == 1:
        names += label_tokens
    words = {
        word.lower()
        for name in names
        if not _QUALIFIER_PATTERN.search(name)
        for word in _ATTRIBUTE_WORD_PATTERN.findall(name)
    }
    return words.union(*map(_BOILERPLATE_STEM_PATTERN.findall, words))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style_match = _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(style_match)
    )


def _remove_boilerplate(
    elements: list[_Element], blocks: list[_TextBlock]
) -> list[_TextBlock]:
    """Return the blocks that are not inside a boilerplate element.

    If too little text remains, a form or layout wrapper may enclose the whole page. In that case, fall
    back to the top-scoring element inside them that is marked as content, and treat it as the article.
    """
    content_blocks = _filter_content_blocks(elements, blocks, layout_counts=True)
    if (
        sum(len(block.text) - block.link_chars for block in content_blocks)
        >= _MIN_CONTENT_CHARS
    ):
        return content_blocks
    _score_elements(elements, content_blocks)
    if any(
        element.bonus and element.score and element.tag != "main"
        for element in elements
    ):
        return content_blocks
    _score_elements(
        elements, _filter_content_blocks(elements, blocks, layout_counts=False)
    )
    if candidates := [
        element
        for element in elements
        if element.bonus and element.score and not element.suspect
    ]:
        max(candidates, key=lambda element: element.score).mark_as_article()
    return _filter_content_blocks(elements, blocks, layout_counts=True)


def _filter_content_blocks(
    elements: list[_Element], blocks: list[_TextBlock], layout_counts: bool
) -> list[_TextBlock]:
    """Return the blocks that are not inside a ``dropped`` or ``suspect`` element."""
    boilerplate: set[_Element] = set()
    for element in elements[1:]:
        is_likely_boilerplate = (
            element.suspect
            and not element.wraps_article
            and (layout_counts or not element.layout)
        )
        if element.dropped or is_likely_boilerplate or element.parent in boilerplate:
            boilerplate.add(element)
    return [block for block in blocks if block.element not in boilerplate]


def _is_menu(element: _Element) -> bool:
    """Return whether the element is a container with high link density outside any ``<article>``."""
    return (
        element.tag in _CONTAINER_TAGS
        and not element.article
        and element.link_density > _MENU_LINK_DENSITY
    )


def _score_elements(elements: list[_Element], blocks: list[_TextBlock]) -> None:
    for element in elements:
        element.points = element.chars = element.link_chars = 0
    for block in blocks:
        element, n_chars = block.element, len(block.text)
        element.chars += n_chars
        element.link_chars += block.link_chars
        element.ends_sentence = block.text.endswith((".", "!", "?"))
        n_commas = sum(map(block.text.count, _COMMAS))
        points = min(1, n_chars / _FULL_PARAGRAPH_CHARS) * (
            1 + n_commas + min(3, n_chars // 100)
        )
        ancestor = element.parent if element.tag in _PARAGRAPH_TAGS else element
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor:
                ancestor.points += weight * points
                ancestor = ancestor.parent
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _select_content_elements(elements: list[_Element]) -> set[_Element]:
    top_candidate = max(elements, key=lambda element: element.score)
    if not top_candidate.score:
        return set()
    # Expand a section to its enclosing article. An only child has no siblings, so use its parent's.
    content_root = top_candidate.article or top_candidate
    while (
        not top_candidate.article
        and content_root.parent
        and content_root.parent.chars == content_root.chars
    ):
        content_root = content_root.parent

    def meets_score_threshold(sibling: _Element) -> bool:
        has_min_score = sibling.score >= max(
            _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * top_candidate.score
        )
        return sibling is content_root or (
            has_min_score
            and sibling.points >= _SIBLING_SCORE_RATIO * top_candidate.points
        )

    def is_prose(sibling: _Element) -> bool:
        is_paragraph = sibling.tag == "p" and (
            sibling.ends_sentence or sibling.chars >= _LONG_SIBLING_CHARS
        )
        return not top_candidate.article and (
            is_paragraph or sibling.tag in _HEADING_TAGS
        )

    siblings = [
        element for element in elements if element.parent is content_root.parent
    ]
    selected_idx = [
        i for i, sibling in enumerate(siblings) if meets_score_threshold(sibling)
    ]
    # Lists, quotes and code score poorly but are part of the surrounding content.
    extra_siblings = [
        *siblings[selected_idx[0] : selected_idx[-1]],
        *filter(is_prose, siblings),
    ]
    return {siblings[i] for i in selected_idx} | {
        extra
        for extra in extra_siblings
        if extra.link_density < _MAX_SIBLING_LINK_DENSITY
    }


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_page_text(html.as_py() or "") for html in pages], pa.string()
    )
