"""Split HTML into text blocks annotated with their markup context."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Elements that a start tag implicitly closes, innermost first. Any block tag also closes a <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# A class such as "has-sidebar" or "tag-cookies" describes the page, not the element.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementContext(NamedTuple):
    """Markup context derived from an element and its ancestors."""

    tag: str = ""
    block_tag: str = ""
    depth: int = 0
    article: int = 0
    in_main: bool = False
    in_header: bool = False
    in_form: bool = False
    in_furniture: bool = False
    suspect: int = 0
    """Sequence number of the innermost element whose class or id suggests boilerplate, or 0."""

    in_link: bool = False
    is_unread: bool = False


class Block(NamedTuple):
    """The text between two block boundaries, with whitespace normalized and entities decoded."""

    text: str
    link_density: float
    context: ElementContext
    shared_depth: int
    """Depth of the lowest common block-level ancestor of this block and the previous one."""


def split_blocks(html: str) -> list[Block]:
    """Return visible text blocks in document order, tolerating missing and unmatched end tags."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks = []
        self._open = [ElementContext()]
        self._n_open = Counter()
        self._n_articles = 0
        self._n_suspects = 0
        self._pieces = []
        self._after_break = False
        self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            for tag_to_close in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1].block_tag == tag_to_close:
                    self._close(tag_to_close)
        elif tag == "br":
            # Treat a single <br> as whitespace and two in a row as a paragraph break.
            if self._after_break:
                self.end_block()
            self.handle_data(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            self._open.append(
                self._context_of(tag, {name: value or "" for name, value in attrs})
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._n_open[tag] and tag not in ("body", "html"):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append((data, self._open[-1]))
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join(data for data, _ in fragments).split()):
            link_text = "".join(data for data, context in fragments if context.in_link)
            link_density = len("".join(link_text.split())) / (
                len(text) - text.count(" ")
            )
            contexts = (context for data, context in fragments if data.strip())
            context = min(
                contexts, key=lambda context: (context.in_furniture, context.suspect)
            )
            self.blocks.append(Block(text, link_density, context, self._least_depth))
            self._least_depth = self._open[-1].depth

    def _close(self, tag: str) -> None:
        while (closed_tag := self._open.pop().tag) != tag:
            self._n_open[closed_tag] -= 1
        self._n_open[tag] -= 1
        self._least_depth = min(self._least_depth, self._open[-1].depth)

    def _context_of(self, tag: str, attributes: dict[str, str]) -> ElementContext:
        parent = self._open[-1]
        role = attributes.get("role", "").lower()
        is_main = "main" in (tag, role) or attributes.get("itemprop") == "articleBody"
        is_page_root = is_main or tag in ("body", "html")
        tokens = (
            _extract_name_tokens(attributes)
            if attributes and not is_page_root
            else frozenset()
        )
        # A nested article is a user comment or a teaser.
        is_nested_article = tag == "article" and parent.article > 0
        is_boilerplate = tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
        has_boilerplate_keyword = not tokens.isdisjoint(BOILERPLATE_KEYWORDS)
        is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        self._n_articles += tag == "article"
        self._n_suspects += has_boilerplate_keyword
        # Some sites wrap the whole page in a form or a layout element, or leave one unclosed.
        resets_context = is_main or tag == "article"
        return ElementContext(
            tag=tag,
            block_tag=tag if tag in BLOCK_TAGS else parent.block_tag,
            depth=parent.depth + (tag in BLOCK_TAGS),
            article=parent.article or (self._n_articles if tag == "article" else 0),
            in_main=parent.in_main or is_main,
            in_header=tag == "header"
            or "header" in tokens
            or parent.in_header
            and not resets_context,
            in_form=tag == "form" or parent.in_form and not resets_context,
            in_furniture=is_boilerplate
            or is_nested_article
            or parent.in_furniture
            and not is_main,
            suspect=(
                self._n_suspects
                if has_boilerplate_keyword
                else 0 if is_main else parent.suspect
            ),
            in_link=parent.in_link or tag == "a" and "href" in attributes,
            is_unread=bool(
                parent.is_unread
                or tag in SKIPPED_TAGS
                or is_hidden
                and not is_page_root
            ),
        )


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    names = MODIFIER_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return frozenset(map(str.lower, NAME_TOKEN_PATTERN.findall(names)))
