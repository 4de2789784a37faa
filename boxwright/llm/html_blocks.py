"""Split a web page into text blocks and extract their structural features. Any string is accepted as HTML."""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Matches decimal character references that may exceed Python's int digit limit. Eight digits already exceed Unicode.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML tag categories.
_SKIPPED_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "template",
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = set("p blockquote pre figcaption".split())
_ITEM_TAGS = set("li dt dd td th caption".split())
_CONTAINER_TAGS = set("article aside div footer form header main nav section".split())
_BLOCK_TAGS = _HEADING_TAGS | _PROSE_TAGS | _ITEM_TAGS | _CONTAINER_TAGS
_BLOCK_TAGS |= set(
    "address body br center details dialog dl fieldset figure hr menu ol summary table tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
# Usually boilerplate, but these can also wrap an article or contain its title and lead.
_AMBIGUOUS_TAGS = {"form", "header"}
# Class names and ids on these tags are not used as boilerplate signals.
_NAME_CHECK_EXEMPT_TAGS = _HEADING_TAGS | set(
    "html body main thead tbody tr th".split()
)

# ARIA roles and class/id tokens that indicate boilerplate. The tokens are defaults that training data can override.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_NAMES = set(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments
    consent cookie cookies copyright foot footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply respond share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# Class names with these prefixes describe the content rather than the element, e.g. "has-sidebar" or "tag-social".
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}


class Block(NamedTuple):
    """A run of text between two block boundaries.

    Attributes:
        text: Decoded text with whitespace collapsed to single spaces.
        n_words: Number of words in the text.
        n_tags: Number of tags between the previous block and this one.
        role: ``furniture`` (boilerplate), ``menu``, ``heading``, ``prose``, ``item`` or ``loose``.
        seam: Boundary type between the readable blocks on either side of those tags: ``siblings``, ``titled``,
            ``alike``, ``nested`` or ``apart``.
        marked: Whether the block is inside the page's article element, or None if the page has none.
        holder: The element in which the block starts.
    """

    text: str
    n_words: int
    n_tags: int
    role: str
    seam: str
    marked: bool | None
    holder: "_Element"

    @property
    def readable(self) -> bool:
        return self.role not in ("furniture", "menu")


class _Element:
    def __init__(self, tag: str, attributes: str, parent: "_Element | None") -> None:
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        self.tag = tag
        self.parent = parent
        self.name = attrs.get("class", "")
        self.block = self if tag in _BLOCK_TAGS or not parent else parent.block
        self.container = (
            self if tag in _CONTAINER_TAGS or not parent else parent.container
        )
        if (
            parent
            and parent.block.tag == "td"
            and tag in _BLOCK_TAGS
            and tag not in _CONTAINER_TAGS
        ):
            # Treat a table cell that contains block elements as a layout container.
            self.container = parent.block
        self.in_link = tag == "a" and "href" in attrs or bool(parent and parent.in_link)
        self.in_code = tag in ("pre", "code") or bool(parent and parent.in_code)
        self.is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
        self.is_main = tag == "main" or attrs.get("role") == "main"
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        self.declared = (
            tag in _BOILERPLATE_TAGS
            or is_hidden
            or attrs.get("role") in _BOILERPLATE_ROLES
        )
        self.in_declared = self.declared or bool(parent and parent.in_declared)
        check_names = (
            bool(attrs) and not self.in_code and tag not in _NAME_CHECK_EXEMPT_TAGS
        )
        self.class_parts, self.id_parts = (
            _tokenise_names(attrs.get(key, "") * check_names) for key in ("class", "id")
        )
        self.own_words = self.n_words = self.prose_words = 0
        self.has_title = tag == "h1"
        self.has_heading = tag in _HEADING_TAGS
        self.furniture = self.in_furniture = self.marked = self.in_opening = False

    def suspect_parts(self, is_boilerplate_name: Callable[[str], bool]) -> set[str]:
        """Return the class, id and tag tokens that suggest boilerplate.

        The id of a section with prose is treated as a topic and ignored, unless all of its tokens match.
        """
        id_matches = set(filter(is_boilerplate_name, self.id_parts))
        is_topic = (
            self.tag == "section" and self.prose_words and id_matches != self.id_parts
        )
        return {
            *filter(is_boilerplate_name, self.class_parts),
            *(() if is_topic else id_matches),
            *_AMBIGUOUS_TAGS & {self.tag},
        }


def _tokenise_names(names: str) -> set[str]:
    token_lists = map(_NAME_PART.findall, names.split())
    return {
        token.lower()
        for tokens in token_lists
        if tokens and tokens[0] not in _QUALIFIERS
        for token in tokens
    }


class _TextRun(NamedTuple):
    n_tags: int
    pieces: list[tuple[_Element, str]]


def extract_blocks(
    page: str,
    is_boilerplate_name: Callable[[str], bool] = BOILERPLATE_NAMES.__contains__,
) -> list[Block]:
    """Return non-empty blocks in document order, using ``is_boilerplate_name`` to classify class and id tokens."""
    elements, runs = _parse_page(_LONG_CHAR_REFERENCE.sub(r"&#\1", page))
    has_article = _classify_elements(elements, is_boilerplate_name)
    classified_runs = [(run, *_text_and_role(run)) for run in runs]
    readable = [
        element
        for _, _, role, element in classified_runs
        if role not in ("furniture", "menu")
    ]
    boundaries = ["apart", *map(_classify_boundary, readable, readable[1:]), "apart"]
    n_readable = 0
    blocks = []
    for run, words, role, element in classified_runs:
        in_article = element.marked if has_article else None
        blocks.append(
            Block(
                " ".join(words),
                len(words),
                run.n_tags,
                role,
                boundaries[n_readable],
                in_article,
                element,
            )
        )
        n_readable += blocks[-1].readable
    return blocks


def count_words_by_name(
    blocks: Sequence[Block], content_flags: Sequence[bool]
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(token, total words, content words)`` for each element's class and id tokens, summed over its subtree."""
    word_counts, parents_first = {}, []
    for block, is_content in zip(blocks, content_flags):
        element, new_elements = block.holder, []
        while element and element not in word_counts:
            word_counts[element] = [0, 0]
            new_elements.append(element)
            element = element.parent
        parents_first += reversed(new_elements)
        word_counts[block.holder][bool(is_content)] += block.n_words
    for element in reversed(parents_first):
        n_other, n_content = word_counts[element]
        yield from (
            (token, n_other + n_content, n_content)
            for token in element.class_parts | element.id_parts
        )
        if element.parent:
            word_counts[element.parent][0] += n_other
            word_counts[element.parent][1] += n_content


def _parse_page(page: str) -> tuple[list[_Element], list[_TextRun]]:
    """Parse HTML into elements (parents first) and text runs. Unclosed tags are closed with their parent."""
    current = _Element("", "", None)
    elements, runs, open_tags = [current], [], Counter()
    pos, n_tags, in_run = 0, 0, False

    def close_tag(tag: str) -> None:
        nonlocal current
        while open_tags[tag]:
            closed_tag, current = current.tag, current.parent
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    while pos < len(page):
        markup = _MARKUP.search(page, pos)
        text = html.unescape(page[pos : markup.start() if markup else None])
        if n_words := len(text.split()):
            current.own_words += 0 if current.in_link else n_words
            if not in_run:
                runs.append(_TextRun(n_tags, []))
            n_tags, in_run = 0, True
        if text and in_run:
            runs[-1].pieces.append((current, text))
        if not markup:
            break
        pos, (closing, tag, attributes) = markup.end(), markup.groups("")
        if not (tag := tag.lower()):
            continue
        n_tags, in_run = n_tags + 1, in_run and tag not in _BLOCK_TAGS
        if closing:
            close_tag(tag)
        elif tag in _SKIPPED_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(f"</{tag}", re.IGNORECASE).search(page, pos)
            pos = end_tag.start() if end_tag else len(page)
        elif tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            if tag in _BLOCK_TAGS and current.block.tag == "p":
                close_tag("p")
            if (
                tag == "a"
                and current.in_link
                or tag in _ITEM_TAGS
                and current.block.tag in _ITEM_TAGS
            ):
                close_tag("a" if tag == "a" else current.block.tag)
            current = _Element(tag, attributes, current)
            elements.append(current)
            open_tags[tag] += 1
    return elements, runs


def _classify_elements(
    elements: list[_Element], is_boilerplate_name: Callable[[str], bool]
) -> bool:
    """Set the boilerplate (``in_furniture``) and article (``marked``) flags. Return whether an article was found."""
    descendants = elements[1:]
    n_words = sum(element.own_words for element in elements)
    headers = set()
    for element in reversed(descendants):
        element.n_words += element.own_words
        element.prose_words += (
            0 if element.block.tag in _HEADING_TAGS else element.own_words
        )
        boilerplate_tokens = element.suspect_parts(is_boilerplate_name)
        if boilerplate_tokens == {"header"} and not element.declared:
            headers.add(element)
        # A wrapper containing the title and over half the text is not boilerplate, regardless of its tag, class or id.
        is_wrapper = element.has_title and element.n_words > max(20, n_words / 2)
        element.furniture = (
            element.declared or bool(boilerplate_tokens)
        ) and not is_wrapper
        if not element.furniture:
            element.parent.n_words += element.n_words
            element.parent.prose_words += (
                0 if element.tag == "article" else element.prose_words
            )
        element.parent.has_title |= element.has_title
        element.parent.has_heading |= element.has_heading

    article = _find_article_element(_non_boilerplate_elements(elements))
    if recovered := (
        None
        if article and not article.is_main
        else _find_article_in_boilerplate(elements)
    ):
        while recovered:
            recovered.furniture, recovered = False, recovered.parent
        article = _find_article_element(_non_boilerplate_elements(elements))

    for element in descendants:
        element.marked = element is article or element.parent.marked
        is_nested = element.parent.marked and element.tag == article.tag == "article"
        if is_nested and article.prose_words and not element.has_title:
            _exclude_comment(element)
    for element in descendants:
        # Keep the title and lead in the article's own header, but exclude other text such as bylines and dates.
        is_article_header = element.marked and element in headers
        element.in_opening = is_article_header or element.parent.in_opening
        element.furniture = (
            element.parent.furniture or element.furniture and not is_article_header
        )
        is_title = element.marked and element.block.tag == "h1" and not element.declared
        is_byline = (
            element.in_opening and element.block.tag not in _HEADING_TAGS | _PROSE_TAGS
        )
        element.in_furniture = (element.furniture or is_byline) and not is_title
    return article is not None


def _non_boilerplate_elements(elements: list[_Element]) -> list[_Element]:
    for element in elements[1:]:
        element.in_furniture = element.furniture or element.parent.in_furniture
    return [element for element in elements if not element.in_furniture]


def _find_article_in_boilerplate(elements: list[_Element]) -> _Element | None:
    """Find content with a heading that is excluded only by its ancestors' names, on a page with little other text."""
    n_retained = elements[0].n_words
    excluded = (
        elem
        for elem in elements
        if elem.in_furniture and not (elem.furniture or elem.in_declared)
    )
    candidates = [
        elem
        for elem in excluded
        if elem.has_heading
        and elem.n_words > n_retained
        and (elem.is_article or n_retained < 5)
    ]
    return max(
        candidates,
        key=lambda element: (
            element.is_article,
            element.has_title,
            element.prose_words,
        ),
        default=None,
    )


def _exclude_comment(element: _Element) -> None:
    """Flag a nested article (a user comment) as boilerplate, along with ancestors that have no other prose or title."""
    while not (
        element.furniture or element.parent.prose_words or element.parent.has_title
    ):
        element.furniture, element = True, element.parent
    element.furniture = True


def _find_article_element(elements: list[_Element]) -> _Element | None:
    """Find the element that contains the article.

    Prefer ``<article>``, then the container with the title and the most paragraph text, then ``<main>``.
    """
    n_words = sum(element.own_words for element in elements)
    paragraph_lengths = defaultdict(list)
    for element in elements:
        if element.tag == "p" and element.n_words:
            paragraph_lengths[element.container].append(element.n_words)
    largest = max(
        paragraph_lengths,
        key=lambda container: sum(paragraph_lengths[container]),
        default=None,
    )
    has_title = any(
        element.tag == "h1" and element.container is largest for element in elements
    )
    titled = (
        [largest]
        if has_title and largest.parent and len(paragraph_lengths[largest]) > 1
        else []
    )

    eligible = [
        elem
        for elem in elements
        if elem.n_words and (elem.has_title or 3 * elem.n_words >= n_words)
    ]
    candidates = (
        [elem for elem in eligible if elem.is_article]
        or titled
        or [elem for elem in eligible if elem.is_main]
    )
    return max(
        candidates,
        key=lambda element: (element.has_title, element.n_words),
        default=None,
    )


def _text_and_role(run: _TextRun) -> tuple[list[str], str, _Element]:
    fragments = [
        (element, text) for element, text in run.pieces if not element.in_furniture
    ]
    words = "".join(text for _, text in fragments).split()
    start_element = run.pieces[0][0]
    if not words:
        return (
            "".join(text for _, text in run.pieces).split(),
            "furniture",
            start_element,
        )
    tag = start_element.block.tag
    link_texts = [text for element, text in fragments if element.in_link]
    if tag in _HEADING_TAGS:
        return words, "heading", start_element
    is_data_cell = start_element.marked and tag in ("td", "th")
    if (
        not is_data_cell
        and len(link_texts) > (tag in _PROSE_TAGS)
        and _count_alphanumeric(link_texts) >= 0.8 * _count_alphanumeric(words)
    ):
        return words, "menu", start_element
    return (
        words,
        "prose" if tag in _PROSE_TAGS else "item" if tag in _ITEM_TAGS else "loose",
        start_element,
    )


def _count_alphanumeric(texts: list[str]) -> int:
    return sum(map(str.isalnum, "".join(texts)))


def _classify_boundary(before: _Element, after: _Element) -> str:
    left, right = before.container, after.container
    if left is right:
        return "siblings"
    if before.block.tag == "h1":
        return "titled"
    if not (left.parent and right.parent) or "td" in (left.tag, right.tag):
        return "apart"
    if (left.tag, left.name, left.parent.container) == (
        right.tag,
        right.name,
        right.parent.container,
    ):
        return "siblings" if left.name or left.tag == "section" else "alike"
    return (
        "nested"
        if left.parent.container is right or right.parent.container is left
        else "apart"
    )
