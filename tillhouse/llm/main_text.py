"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass labels the clear cases by stop-word density, length and link density. In the second,
undecided blocks take the label of their nearest decided neighbours, because content and boilerplate
both tend to be contiguous (Pomikalek, 2011). Pages are processed independently, without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import encode_utf8
from tillhouse.llm.html_blocks import Block, parse_page

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it
    its not of on or our she so that the their there they this to was we were which who will with
    would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für
    hat ich im ist mit nach nicht oder sich sie sind und von war werden wie wir wird zu zum zur
    à au aux avec ce ces cette dans de du elle en est et il ils je la le les mais ne nous ont ou par
    pas plus pour que qui sa se son sont sur un une vous
    al como con del el esta este ha las lo los más no o para pero por su sus una y
    """.split())

_PUNCTUATION = ".,;:!?\"'()"


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds.

    Lengths are in characters, and densities are fractions of characters or words.
    """

    max_link_density: float = 0.33
    max_article_link_density: float = 0.8
    short_length: int = 70
    long_length: int = 150
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    min_article_share: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    @cached_property
    def alphabet(self) -> frozenset[str]:
        return frozenset("".join(self.stop_words))


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html``, one per line.

    The text is empty for null pages and pages without an article. Malformed or truncated markup
    yields whatever text it contains. All rows and other columns are preserved; an existing ``text``
    column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        decoded_pages = (html.as_py().decode(errors="replace") for html in html_batch)
        return pa.array([main_text(page, rules) for page in decoded_pages], pa.string())

    return pages.withColumn("text", extract(encode_utf8("html")))


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the content blocks of a single page, one per line.

    A class such as ``sidebar-left`` may describe the layout around the article. If no body text is
    found, the page is therefore parsed again, ignoring the names of its wrapper elements.
    """

    def has_body(blocks: list[Block]) -> bool:
        return not all(block.heading for block in blocks)

    page = parse_page(html)
    good_blocks = _select_good_blocks(page.blocks, rules)
    if not has_body(good_blocks) and (wrappers := page.wrappers()):
        fallback_blocks = _select_good_blocks(parse_page(html, wrappers).blocks, rules)
        good_blocks = fallback_blocks if has_body(fallback_blocks) else good_blocks
    return "\n".join(block.text for block in good_blocks)


def classify_block(block: Block, rules: BlockRules) -> str:
    """Label a block independently of its neighbours (first pass).

    Inside article markup, low stop-word density alone never rejects a block. Text in a script with
    no configured stop words is classified by length and link density.
    """
    max_link_density = (
        rules.max_article_link_density if block.in_article else rules.max_link_density
    )
    if block.in_furniture:
        return BAD
    if block.link_density > max_link_density and not (
        block.heading and block.in_article
    ):
        return BAD
    if len(block.text) < rules.short_length:
        return SHORT if block.in_article or "©" not in block.text else BAD
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(_PUNCTUATION) in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    if (
        block.in_article
        or stop_density >= rules.low_stop_density
        and "©" not in block.text
    ):
        return LIKELY
    if "©" not in block.text and _is_unsupported_script(block.text, rules):
        return GOOD if len(block.text) >= rules.long_length else LIKELY
    return BAD


def propagate_labels(blocks: Sequence[Block], labels: Sequence[str]) -> list[str]:
    """Resolve undecided labels to ``GOOD`` or ``BAD`` using neighbouring blocks (second pass).

    ``LIKELY`` blocks are resolved first and need one good neighbour. A ``SHORT`` block needs two,
    or one if it is a heading above good text or is inside article markup.
    """
    labels = [
        (GOOD if GOOD in neighbours else BAD) if label == LIKELY else label
        for label, neighbours in zip(labels, _nearest_decided_labels(blocks, labels))
    ]

    def classify_short_block(block: Block, prev_label: str, next_label: str) -> str:
        if block.in_article:
            return GOOD if GOOD in (prev_label, next_label) else BAD
        return next_label if block.heading or prev_label == GOOD else BAD

    return [
        classify_short_block(block, *neighbours) if label == SHORT else label
        for block, label, neighbours in zip(
            blocks, labels, _nearest_decided_labels(blocks, labels)
        )
    ]


def _select_good_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    blocks = _select_article_blocks(blocks, rules)
    labels = propagate_labels(
        blocks, [classify_block(block, rules) for block in blocks]
    )
    return [block for block, label in zip(blocks, labels) if label == GOOD]


def _is_unsupported_script(text: str, rules: BlockRules) -> bool:
    num_unknown = sum(
        char not in rules.alphabet for char in filter(str.isalpha, text.lower())
    )
    return 2 * num_unknown > len(text)


def _select_article_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return blocks at or above the highest article confidence level that has enough text.

    A level needs ``min_article_share`` of the page's prose. If none qualifies, return all blocks.
    """
    chars_by_level = Counter()
    for block in blocks:
        if not block.in_furniture and block.link_density <= rules.max_link_density:
            chars_by_level[block.in_article] += len(block.text)
    min_chars = rules.min_article_share * chars_by_level.total()
    best_level = max(
        (level for level, size in chars_by_level.items() if size >= min_chars),
        default=0,
    )
    return [block for block in blocks if block.in_article >= best_level]


def _nearest_decided_labels(
    blocks: Sequence[Block], labels: Sequence[str]
) -> list[tuple[str, str]]:
    """Return the nearest ``GOOD`` or ``BAD`` label before and after each block.

    Page boundaries count as ``BAD``. Article boundaries count as ``GOOD`` from inside and ``BAD``
    from outside. Boilerplate elements nested in an article are skipped.
    """

    def forward_fill(labelled_blocks: list[tuple[Block, str]]) -> list[str]:
        prev_labels = []
        last_label = BAD
        in_article = False
        for block, label in labelled_blocks:
            if bool(block.in_article) != in_article:
                in_article, last_label = not in_article, BAD if in_article else GOOD
            prev_labels.append(last_label)
            if label in (GOOD, BAD) and not (in_article and block.in_furniture):
                last_label = label
        return prev_labels

    labelled_blocks = list(zip(blocks, labels))
    return list(
        zip(
            forward_fill(labelled_blocks), reversed(forward_fill(labelled_blocks[::-1]))
        )
    )
