"""Parse a page's visible text into one line per block, annotated with metadata from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories: void elements, elements with no readable text, prose blocks, boilerplate
# blocks, and the remaining block-level elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_SECTION_TAGS = set(
    "address article center details div figcaption figure header hr main section summary".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _SECTION_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Words in a class, id or role that indicate boilerplate, and exact names that identify the article.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related share sidebar social sponsor sponsored subscribe".split()
)
_ARTICLE_NAMES = set(
    "article article-body article-content articlebody content entry-content main main-content post post-body "
    "post-content story".split()
)
# Modifier classes such as `has-sidebar` or `tag-social` do not identify the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:category|has|no|tag|with)[-_]")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Line(NamedTuple):
    """The text of one block. Prose blocks whose ancestors have the same tags and classes share a `container` id."""

    text: str
    container: int
    in_article: bool
    is_furniture: bool


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    container: int = 0
    in_article: bool = False
    is_furniture: bool = False
    unseen: bool = False


def parse_page_lines(html: str) -> list[Line]:
    """Return lines in page order, with entities decoded and whitespace collapsed. Never raises on malformed HTML."""
    parser = _LineParser()
    # The trailing space flushes a final character reference. An incomplete tag is ignored, as in a browser.
    parser.feed(html + " ")
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._stack = [_Element()]
        self._open: Counter[str] = Counter()
        self._containers: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._only_links = True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].unseen:
            self.end_line()
        while tag in _BLOCK_TAGS and self._stack[-1].block in {
            "p",
            *_IMPLICITLY_CLOSED_BY.get(tag, ()),
        }:
            self.handle_endtag(self._stack[-1].block)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._stack.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS and not self._stack[-1].unseen:
                self.end_line()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            self._only_links &= bool(self._open["a"]) or not any(map(str.isalnum, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1]
            is_menu = (
                self._only_links
                and not element.in_article
                and any(map(str.isalnum, text))
            )
            self.lines.append(
                Line(
                    text,
                    element.container,
                    element.in_article,
                    element.is_furniture or is_menu,
                )
            )
        self._pieces, self._only_links = [], True

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        _, block, container, in_article, is_boilerplate, is_hidden = self._stack[-1]
        is_hidden |= (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_DISPLAY_NONE_PATTERN.search(attributes.get("style", "")))
        )
        if tag not in _BLOCK_TAGS:
            return _Element(
                tag,
                "" if tag in _HIDDEN_TAGS else block,
                container,
                in_article,
                is_boilerplate,
                is_hidden,
            )
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        ).split()
        words = {
            word.lower()
            for name in names
            if not _MODIFIER_CLASS_PATTERN.search(name)
            for word in _WORD_PATTERN.findall(name)
        }
        if tag == "main" or attributes.get("role") == "main":
            is_boilerplate = False
        elif (
            tag in _BOILERPLATE_TAGS
            or words & _BOILERPLATE_WORDS
            or not in_article
            and {tag, *words} & {"header", "masthead"}
        ):
            is_boilerplate = True
        in_article |= tag in ("article", "main") or any(
            name.lower() in _ARTICLE_NAMES for name in names
        )
        if tag not in _PROSE_TAGS or "class" in attributes:
            container_key = (container, tag, attributes.get("class"))
            container = self._containers.setdefault(
                container_key, len(self._containers) + 1
            )
        return _Element(tag, tag, container, in_article, is_boilerplate, is_hidden)
