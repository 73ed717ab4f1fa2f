"""Main-text extraction from web pages using two-pass, rule-based block classification.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The
first pass labels blocks independently: prose is long, with high stop word density and low link
density. The second pass labels ambiguous, mostly short, blocks from their nearest labelled
neighbours. Semantic markup such as ``<nav>``, ``class="ad"`` or ``<article>`` is trusted, unless a
class or id would exclude the page's only article.
"""

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.html_blocks import HEADINGS, Block, split_blocks
from tallyard.llm.words import STOP_WORDS

# Elements intended for body text rather than page layout.
TEXT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)

# Comment section headings in the stop word languages, with an optional comment count.
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?P<before>\d+ )?(?:(?:reader )?comments?|responses?|repl(?:y|ies)|kommentare?|commentaires?"
    r"|comentarios?)(?P<after> \(\d+\))?:?",
    re.IGNORECASE,
)

# A block is content (True), boilerplate (False) or still ambiguous (None).
Label = bool | None


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification."""

    short_chars: int = 70
    """Shorter blocks have too few words to classify by stop word density."""

    long_chars: int = 150
    """Minimum length for a block outside article markup to be labelled as content."""

    min_stop_density: float = 0.15
    max_link_density: float = 0.5
    max_link_density_in_article: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS

    def is_prose(self, block: Block) -> bool:
        words = block.text.lower().split()
        n_stop_words = sum(
            [word.strip(string.punctuation) in self.stop_words for word in words]
        )
        return n_stop_words >= self.min_stop_density * len(words)

    def classify(self, block: Block, in_article: bool) -> Label:
        """Return the first-pass label for a block not already excluded by its markup."""
        link_threshold = (
            self.max_link_density_in_article if in_article else self.max_link_density
        )
        if block.link_density > link_threshold:
            return in_article and block.context.block_tag == "h1"
        if len(block.text) < self.short_chars:
            return None
        if self.is_prose(block):
            return True if in_article or len(block.text) >= self.long_chars else None
        # Code, tables and other languages also lack stop words, so defer to the second pass.
        return None if in_article or block.context.block_tag in TEXT_TAGS else False


class Neighbour(NamedTuple):
    """The nearest labelled block on one side, with the depth of the lowest common ancestor."""

    is_content: bool
    shared_depth: float
    block: Block | None


def extract_main_blocks(html: str, rules: BlockRules = BlockRules()) -> list[Block]:
    """Return a page's main content blocks in document order."""
    blocks = [block for block in split_blocks(html) if not _is_boilerplate(block)]
    wrapper_id = _find_misclassified_wrapper(blocks, rules)
    blocks = [block for block in blocks if block.context.suspect in (0, wrapper_id)]
    blocks = list(_skip_comment_sections(blocks, rules))
    article = _select_article_blocks(blocks, rules)
    blocks = article or blocks
    labels = [rules.classify(block, bool(article)) for block in blocks]
    title_index = None if article else _find_title_or_lead(blocks, labels)
    if title_index is not None and not any(labels):
        labels[title_index] = True

    # The sentinel at each end is an article boundary (content) or a page boundary (boilerplate).
    sentinel = Neighbour(bool(article), -1, None)
    shared_depths = [block.shared_depth for block in blocks] + [0]
    before = _find_labelled_neighbours(blocks, labels, shared_depths, sentinel)
    after = _find_labelled_neighbours(
        blocks[::-1], labels[::-1], shared_depths[::-1], sentinel
    )[::-1]
    return [
        block
        for i, (block, label, *neighbours) in enumerate(
            zip(blocks, labels, before, after)
        )
        if label
        or i == title_index
        or label is None
        and _classify_by_neighbours(block, *neighbours, bool(article))
    ]


def extract_main_text(
    html_col: str = "html", rules: BlockRules = BlockRules()
) -> Column:
    """Return a struct of the extracted ``text`` (one line per block) and a ``has_prose`` flag.

    Pages are parsed in full, however long or malformed. Null and empty pages yield empty text.
    """

    @F.arrow_udf("text string, has_prose boolean")
    def extract(pages: pa.Array) -> pa.Array:
        texts, has_prose = [], []
        for page in pages:
            blocks = extract_main_blocks(
                (page.as_py() or b"").decode(errors="replace"), rules
            )
            texts.append("\n".join(block.text for block in blocks).encode())
            has_prose.append(any(map(rules.is_prose, blocks)))
        columns = [pa.array(texts, pa.string()), pa.array(has_prose, pa.bool_())]
        return pa.StructArray.from_arrays(columns, ["text", "has_prose"])

    return extract(F.col(html_col).cast("binary"))


def extract_pages(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace ``html`` with the extracted ``text`` and its ``n_chars``, without deduplicating.

    Pages with no main text get an empty string. Existing ``text`` and ``n_chars`` columns are
    overwritten, and other columns pass through. Does not shuffle.
    """
    extracted = pages.withColumn("text", extract_main_text("html", rules)["text"]).drop(
        "html"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _is_boilerplate(block: Block) -> bool:
    context = block.context
    is_headline = context.block_tag in HEADINGS and (context.article or context.in_main)
    return (
        context.in_furniture or context.in_form or context.in_header and not is_headline
    )


def _find_misclassified_wrapper(blocks: list[Block], rules: BlockRules) -> int:
    """Return the id of a suspected boilerplate element that wraps the main content, or 0.

    An example is ``class="content-sidebar-wrap"``. The element must contain an ``<h1>`` and
    content, and the rest of the page must show no sign of an article.
    """
    ids_with_h1 = {
        block.context.suspect for block in blocks if block.context.block_tag == "h1"
    }
    if not ids_with_h1 or 0 in ids_with_h1:
        return 0
    content_chars = Counter()
    for block in blocks:
        is_content = rules.classify(block, in_article=False)
        context = block.context
        if not context.suspect and (is_content or context.article):
            return 0
        if is_content and context.suspect in ids_with_h1:
            content_chars[context.suspect] += len(block.text)
    return max(content_chars, key=content_chars.get, default=0)


def _skip_comment_sections(blocks: list[Block], rules: BlockRules) -> Iterator[Block]:
    """Once content has started, skip from a comments heading to the end of its parent element."""
    comments_depth, content_started = inf, False
    for previous, block in zip([None, *blocks], blocks):
        tag = block.context.block_tag
        if tag == "h1":
            comments_depth, content_started = inf, False
        elif block.shared_depth < comments_depth:
            comments_depth = inf
        if tag not in HEADINGS:
            content_started |= len(block.text) >= rules.long_chars
        elif content_started and _starts_comment_section(block, previous):
            comments_depth = min(comments_depth, block.context.depth - 1)
        if comments_depth == inf:
            yield block


def _starts_comment_section(heading: Block, previous: Block) -> bool:
    """Return whether ``heading`` starts a comment section.

    To rule out article sections with the same title, require a count or a separate container.
    """
    match = COMMENTS_HEADING_PATTERN.fullmatch(heading.text)
    is_separate = (
        heading.shared_depth < previous.context.depth - 1
        and not heading.context.article
    )
    return bool(match and (match["before"] or match["after"] or is_separate))


def _select_article_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return ``<article>`` blocks, falling back to ``<main>`` if there are none or only teasers."""
    ids_with_h1 = {
        block.context.article for block in blocks if block.context.block_tag == "h1"
    } - {0}
    if ids_with_h1:
        return [block for block in blocks if block.context.article in ids_with_h1]

    def count_content_chars(subset: list[Block]) -> int:
        return sum(
            len(block.text)
            for block in subset
            if rules.classify(block, in_article=False)
        )

    article_blocks = [block for block in blocks if block.context.article]
    if article_blocks and 4 * count_content_chars(
        article_blocks
    ) >= count_content_chars(blocks):
        return article_blocks
    return [block for block in blocks if block.context.in_main]


def _find_title_or_lead(blocks: list[Block], labels: list[Label]) -> int | None:
    """Return the index of the last ambiguous ``<h1>`` before the content, if any.

    If there is neither such a heading nor any content, use the longest ambiguous paragraph.
    """
    content_start = labels.index(True) if any(labels) else len(blocks)
    tags = {
        i: blocks[i].context.block_tag
        for i in range(content_start)
        if labels[i] is None
    }
    title_indices = [i for i, tag in tags.items() if tag == "h1"]
    if title_indices or any(labels):
        return max(title_indices, default=None)
    paragraph_indices = [i for i, tag in tags.items() if tag == "p"]
    return max(paragraph_indices, key=lambda i: len(blocks[i].text), default=None)


def _find_labelled_neighbours(
    blocks: list[Block],
    labels: list[Label],
    shared_depths: list[int],
    nearest: Neighbour,
) -> list[Neighbour]:
    """Return the nearest preceding labelled block for each block.

    ``shared_depths`` holds the depth of the lowest common ancestor of each adjacent pair.
    """
    neighbours = []
    for block, label, depth in zip(blocks, labels, shared_depths):
        nearest = Neighbour(
            nearest.is_content, min(nearest.shared_depth, depth), nearest.block
        )
        neighbours.append(nearest)
        if label is not None:
            nearest = Neighbour(label, inf, block)
    return neighbours


def _classify_by_neighbours(
    block: Block, before: Neighbour, after: Neighbour, in_article: bool
) -> bool:
    """Return the second-pass label. If the neighbours disagree, prefer the closer in the DOM."""
    if before.is_content == after.is_content:
        return before.is_content
    content, boilerplate = (before, after) if before.is_content else (after, before)
    tag = block.context.block_tag
    if content.block is None:
        return tag in TEXT_TAGS
    is_boilerplate_heading = tag in HEADINGS - {"h1"} and boilerplate is after
    if boilerplate.shared_depth + is_boilerplate_heading > content.shared_depth:
        return False
    is_sibling = content.shared_depth >= content.block.context.depth - 1
    return (
        in_article
        or is_sibling
        and (tag in TEXT_TAGS or tag == content.block.context.block_tag)
    )
