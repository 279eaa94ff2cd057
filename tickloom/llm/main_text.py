"""Extract the main text of web pages using two-pass, rule-based block classification.

The passes follow Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from itertools import dropwhile, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.html_blocks import HEADINGS, Block, PageRegion, extract_blocks
from tickloom.llm.texts import Columns, annotate_texts

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can for from had has have he her his i if in into is
    it its more not of on one or our she so than that the their there they this to was we were when which who
    will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist mit
    nach nicht noch oder sich sie sind und von war wie wir wird zu zum zur
    à au aux avec ce cette dans de du elle en est et il ils je la le les mais ne nous ou par pas plus pour que qui
    sa se son sont sur un une vous
    al como con del el ella este fue ha las lo los más no para pero por si sin su sus una y ya""".split()
)


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds. Lengths are in characters; densities are fractions of words or characters."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    min_stop_density: float = 0.05
    prose_stop_density: float = 0.15
    prose_link_density: float = 0.3
    max_link_density: float = 0.6


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    AMBIGUOUS = auto()


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a `text` column with the `html` blocks chosen by `select_main_blocks`, separated by blank lines.

    `n_blocks` and `n_kept_blocks` count the blocks before and after filtering. There is no shuffle and no
    limit on page length or nesting depth. Null or empty pages, and pages without an article, produce empty
    text. Rows are processed independently, so duplicate rows and nulls in other columns pass through. Other
    columns are preserved unless one of the three output columns overwrites them.
    """
    return annotate_texts(
        pages,
        "html",
        partial(_extract_batch, rules=rules),
        "text string, n_blocks long, n_kept_blocks long",
    )


def select_main_blocks(
    blocks: Sequence[Block], rules: BlockRules = BlockRules()
) -> list[Block]:
    """Return the blocks that make up the article.

    Boilerplate identified by the markup (menus, adverts, comments, etc.) is removed first so that it cannot
    split an article. If the page marks up its article, everything outside it is removed too. The first pass
    classifies each remaining block independently, and the second resolves ambiguous blocks from their
    nearest unambiguous neighbours.
    """
    candidates = _select_candidate_blocks(blocks, rules)
    has_article_markup = any(block.zone is PageRegion.ARTICLE for block in candidates)
    labels = [classify_block(block, rules) for block in candidates]
    if not has_article_markup and BlockLabel.GOOD not in labels:
        _promote_longest(candidates, labels, rules)

    unambiguous_indices = [
        idx for idx, label in enumerate(labels) if label is not BlockLabel.AMBIGUOUS
    ]
    good_blocks = {
        idx: candidates[idx]
        for idx in unambiguous_indices
        if labels[idx] is BlockLabel.GOOD
    }
    for prev_idx, next_idx in pairwise([-1, *unambiguous_indices, len(labels)]):
        # Treat the boundary of a marked-up article as a GOOD neighbour.
        accept_run = has_article_markup and (
            prev_idx < 0
            or next_idx == len(labels)
            or prev_idx in good_blocks
            or next_idx in good_blocks
        )
        for idx in range(prev_idx + 1, next_idx):
            is_good = accept_run or _is_good_in_context(
                candidates[idx], good_blocks.get(prev_idx), good_blocks.get(next_idx)
            )
            labels[idx] = BlockLabel.GOOD if is_good else BlockLabel.BAD
    return [
        block for block, label in zip(candidates, labels) if label is BlockLabel.GOOD
    ]


def classify_block(block: Block, rules: BlockRules) -> BlockLabel:
    """Classify a block independently of its neighbours (the first pass).

    High link density indicates navigation, © a footer, and long text with stop words prose. A long block
    without stop words is treated as a keyword list, except in a marked-up article, where it could also be
    a table, code or another language.
    """
    if (
        block.link_density > rules.max_link_density
        or "©" in block.text
        and block.zone is not PageRegion.ARTICLE
    ):
        return BlockLabel.BAD
    if len(block.text) < rules.long_length:
        return BlockLabel.AMBIGUOUS
    density = stop_word_density(block.text, rules.stop_words)
    if (
        density >= rules.prose_stop_density
        and block.link_density <= rules.prose_link_density
    ):
        return BlockLabel.GOOD
    return (
        BlockLabel.BAD
        if density < rules.min_stop_density and block.zone is not PageRegion.ARTICLE
        else BlockLabel.AMBIGUOUS
    )


def stop_word_density(text: str, stop_words: frozenset[str]) -> float:
    words = text.lower().split()
    return sum(word.strip(string.punctuation) in stop_words for word in words) / len(
        words
    )


def _select_candidate_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[Block]:
    """Return the marked-up article, or the plain blocks if it is missing or the headline and more text are outside it.

    Plain blocks before the headline are dropped if most of the text comes after it.
    """

    def content_length(subset: Sequence[Block]) -> int:
        return sum(
            len(block.text)
            for block in subset
            if block.link_density <= rules.max_link_density
        )

    article_blocks, plain_blocks = (
        [block for block in blocks if block.zone is region]
        for region in (PageRegion.ARTICLE, PageRegion.PLAIN)
    )
    from_headline = list(dropwhile(lambda block: block.tag != "h1", plain_blocks))
    if (
        content_length(article_blocks) > content_length(from_headline)
        or content_length(article_blocks)
        and any(block.tag == "h1" for block in article_blocks)
    ):
        return article_blocks
    if content_length(article_blocks) and not any(
        classify_block(block, rules) is BlockLabel.GOOD for block in from_headline
    ):
        return article_blocks
    return (
        from_headline
        if 2 * content_length(from_headline) > content_length(plain_blocks)
        else plain_blocks
    )


def _is_good_in_context(
    block: Block, prev_good: Block | None, next_good: Block | None
) -> bool:
    """Return whether a block should inherit the GOOD label from its nearest unambiguous neighbours.

    With only one GOOD neighbour, the block must be a heading before it or a similar element in the same container.
    """
    if prev_good and next_good or next_good and block.tag in HEADINGS:
        return True
    neighbour = prev_good or next_good
    if not neighbour or neighbour.container != block.container:
        return False
    return (
        block.tag == neighbour.tag
        or block.tag in ("blockquote", "li", "pre")
        and not block.link_density
    )


def _promote_longest(
    blocks: Sequence[Block], labels: list[BlockLabel], rules: BlockRules
) -> None:
    """Label the longest sentence-like block GOOD, as a fallback for pages without long prose."""
    candidate_indices = [
        idx
        for idx, block in enumerate(blocks)
        if labels[idx] is BlockLabel.AMBIGUOUS
        and len(block.text) >= rules.short_length
        and stop_word_density(block.text, rules.stop_words) >= rules.min_stop_density
    ]
    if candidate_indices:
        labels[max(candidate_indices, key=lambda idx: len(blocks[idx].text))] = (
            BlockLabel.GOOD
        )


def _extract_batch(pages: pa.Array, rules: BlockRules) -> Columns:
    page_blocks = [extract_blocks(html) for html in pages.to_pylist()]
    main_blocks = [select_main_blocks(blocks, rules) for blocks in page_blocks]
    return {
        "text": ["\n\n".join(block.text for block in blocks) for blocks in main_blocks],
        "n_blocks": list(map(len, page_blocks)),
        "n_kept_blocks": list(map(len, main_blocks)),
    }
