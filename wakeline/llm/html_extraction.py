"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass labels each block by length, link density and stop-word density. The second resolves
ambiguous blocks from their nearest good or bad neighbours. When the page structure identifies the article
container, blocks inside it use more lenient rules, which preserves one-word paragraphs, tables and text
in other languages. If the container is explicitly marked as content, blocks outside it still go through
both passes unless they are marked as boilerplate. If it is only inferred from the distribution of prose,
everything outside it is treated as boilerplate, since it cannot be distinguished from unmarked comments.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from wakeline.llm.columns import sanitize_text
from wakeline.llm.html_blocks import Block, Element, parse_blocks
from wakeline.llm.text_udf import apply_text_udf

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """the of and to a in is that it for was on are as with be at by this from or an not but have has had
    they we you he she his her their its which were been will would there
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch es er sie bei nach aus
    le la les de du un une et en est que qui dans pour pas par sur au il elle ce avec ne se
    el los las del y por con no una su para al lo como más pero sus""".split()
)

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Tags that form part of the article text and are never selected as its container.
_TEXT_TAGS = HEADINGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "figure",
    "figcaption",
}

# Article container scoring: the per-character weight for each block label, and the boost for containing a headline.
_PROSE_WEIGHTS = {GOOD: 1.0, NEAR_GOOD: 0.8, SHORT: 0.4, BAD: 0.4}
_HEADLINE_FACTOR = 4


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for classifying blocks. Lengths are in characters, and densities are fractions."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def main_text(self, page: str) -> str:
        """Return the article text of `page`, one block per line."""
        blocks, elements = parse_blocks(page)
        layout = _PageLayout(
            blocks, elements, [self._label(block, in_article=False) for block in blocks]
        )
        labels = [
            BAD if layout.is_furniture(block) else label
            for block, label in zip(blocks, layout.labels)
        ]
        article, is_marked = layout.article_blocks()
        content = _select_content_blocks(
            article,
            [self._label(block, in_article=True) for block in article],
            in_article=True,
        )
        if is_marked or not article:
            article_ids = set(map(id, article))
            content += [
                block
                for block in _select_content_blocks(blocks, labels, in_article=False)
                if id(block) not in article_ids
            ]
        content_ids = set(map(id, content))
        return "\n".join(block.text for block in blocks if id(block) in content_ids)

    def _label(self, block: Block, in_article: bool) -> str:
        """Classify a block without considering its neighbours (first pass)."""
        if in_article and block.element.tag == "h1":
            return GOOD
        if block.link_density > self.max_link_density:
            return (
                SHORT
                if in_article and block.link_density <= self.max_link_density_in_article
                else BAD
            )
        if len(block.text) < self.short_length:
            return SHORT
        words = block.text.lower().split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if stop_density >= self.high_stop_density and (
            in_article or len(block.text) > self.long_length
        ):
            return GOOD
        return NEAR_GOOD if in_article or stop_density >= self.low_stop_density else BAD


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Extract the main text from each row's full `html`, adding or replacing the `text` and `n_chars` columns.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Null or empty pages, and pages without an article, produce an empty string. Malformed HTML
    is parsed on a best-effort basis, and good blocks outside a marked article are also kept. Rows are
    processed independently with no shuffle, so duplicates are preserved and empty input produces no rows.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(thresholds.main_text, batch.to_pylist()), pa.string())

    extracted_df = pages.withColumn(
        "text", apply_text_udf(extract_batch, "string", sanitize_text("html"))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _select_content_blocks(
    blocks: list[Block], labels: list[str], in_article: bool
) -> list[Block]:
    """Resolve ambiguous labels from neighbouring blocks and return the good blocks (second pass).

    Article boundaries count as good neighbours, and page boundaries as bad ones.
    """

    def get_context_labels(sequence: Iterable[str]) -> list[str]:
        boundary_label = GOOD if in_article else BAD
        return list(
            accumulate(
                sequence,
                lambda acc, x: x if x in (GOOD, BAD) else acc,
                initial=boundary_label,
            )
        )[:-1]

    def reclassify(block: Block, label: str, prev_label: str, next_label: str) -> str:
        if block.element.tag in HEADINGS:
            return next_label
        if in_article or label == NEAR_GOOD:
            return GOOD if GOOD in (prev_label, next_label) else BAD
        return GOOD if prev_label == next_label == GOOD else BAD

    for target in (NEAR_GOOD, SHORT):
        entries = zip(
            blocks,
            labels,
            get_context_labels(labels),
            get_context_labels(reversed(labels))[::-1],
        )
        labels = [
            reclassify(block, label, *context) if label == target else label
            for block, label, *context in entries
        ]
    return [block for block, label in zip(blocks, labels) if label == GOOD]


class _PageLayout:
    """Identifies a page's boilerplate elements and article containers, given the first-pass labels."""

    def __init__(self, blocks: list[Block], elements: list[Element], labels: list[str]):
        self.labels = labels
        self._blocks = blocks
        self._elements = elements
        self._n_blocks = self._totals((block, 1) for block in blocks)
        self._in_content = self._within(
            {element for element in elements if element.is_content}
        )
        self._furniture = self._within(self._marked_furniture())

    def is_furniture(self, block: Block) -> bool:
        """Return whether the markup identifies `block` as boilerplate. The article's own headline is exempt."""
        tag = block.element.tag
        parent = block.element.parent
        if (
            tag in HEADINGS
            and "header" in f"{parent.tag} {parent.classes}"
            and parent in self._in_content
        ):
            return parent.parent in self._furniture
        return block.element in self._furniture

    def article_blocks(self) -> tuple[list[Block], bool]:
        """Return the article's headline and non-boilerplate blocks, and whether it is explicitly marked as content."""
        candidates = [
            (block, weight)
            for block, weight in self._weighed()
            if not self.is_furniture(block)
        ]
        containers = self._article_elements(candidates)
        article_elements = self._within(containers)
        indices = [
            i
            for i, (block, _) in enumerate(candidates)
            if block.element in article_elements
        ]
        article = [candidates[i][0] for i in indices]
        if article and not any(block.element.tag == "h1" for block in article):
            article = [
                block
                for block, _ in candidates[: indices[0]][-1:]
                if block.element.tag == "h1"
            ] + article
        return article, any(element.is_content for element in containers)

    def _marked_furniture(self) -> set[Element]:
        """Return the elements marked as boilerplate, excluding content wrappers.

        A wrapper such as `<div class="sidebar-layout">` is named like boilerplate but contains the headline and text.
        """
        scores = self._totals(self._weighed())
        n_headlines = self._headlines(self._blocks)
        n_good = self._totals(
            (block, 1)
            for block, label in zip(self._blocks, self.labels)
            if label == GOOD
        )
        in_article = self._within(
            {element for element in self._elements if element.tag == "article"}
        )

        def is_wrapper(element: Element) -> bool:
            has_text = (
                2 * scores[element] > scores[self._elements[0]]
                or element.tag != "header"
                and n_good[element] > 0
            )
            return element.tag == "main" or n_headlines[element] > 0 and has_text

        # A nested article is treated as a user comment or a teaser.
        return {
            element
            for element in self._elements
            if (
                element.is_furniture
                or element.tag == "article"
                and element.parent in in_article
            )
            and not is_wrapper(element)
        }

    def _article_elements(self, candidates: list[tuple[Block, float]]) -> set[Element]:
        """Select the element marked as content, or else the top-scoring container and its matching siblings."""
        scores = self._totals(candidates)
        n_headlines = self._headlines(block for block, _ in candidates)
        direct_scores = Counter()
        for block, weight in candidates:
            direct_scores[self._holder(block)] += weight

        def select_best(
            elements: Iterable[Element], weights: Counter
        ) -> Element | None:
            return max(
                elements,
                key=lambda e: weights[e] * (_HEADLINE_FACTOR if n_headlines[e] else 1),
                default=None,
            )

        container = select_best(direct_scores, direct_scores)
        marked = [
            e
            for e in self._elements
            if e.is_content
            and (n_headlines[e] or 3 * scores[e] > direct_scores[container])
        ]
        if marked:
            return {
                select_best(
                    [element for element in marked if element.tag == "article"]
                    or marked,
                    scores,
                )
            }
        if container is None or container.parent is None:
            return set()
        if (
            container.tag == "section"
            and container.parent.parent
            and direct_scores[container.parent]
            and n_headlines[container.parent]
        ):
            return {container.parent}
        sibling_key = (container.parent, container.tag, container.classes)
        return {
            container,
            *(
                e
                for e in self._elements
                if e.classes and (e.parent, e.tag, e.classes) == sibling_key
            ),
        }

    def _holder(self, block: Block) -> Element:
        element = block.element
        while element.parent and (
            element.tag in _TEXT_TAGS or self._n_blocks[element] < 2
        ):
            element = element.parent
        return element

    def _weighed(self) -> list[tuple[Block, float]]:
        labelled = zip(self._blocks, self.labels)
        return [
            (block, len(block.text) * (1 - block.link_density) * _PROSE_WEIGHTS[label])
            for block, label in labelled
        ]

    def _headlines(self, blocks: Iterable[Block]) -> Counter:
        return self._totals((block, 1) for block in blocks if block.element.tag == "h1")

    def _totals(self, block_values: Iterable[tuple[Block, float]]) -> Counter:
        """Sum the block values over each element's subtree."""
        totals = Counter()
        for block, value in block_values:
            totals[block.element] += value
        for element in reversed(self._elements[1:]):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def _within(self, roots: set[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self._elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements
