"""Extract the main text of web pages using composite text density.

Content has many characters per tag and few links; menus and teasers have the opposite. Each node
gets a link-adjusted density, and the node with the highest sum of child densities is the core of
the article (Sun, Song and Liao, "DOM based content extraction via text density", 2011). The minimum
density on the path from the core to the body sets the threshold for including other sections.

The entire body is scored. Boilerplate markup such as ``<aside>`` or ``class="comments"`` only
penalizes a node's score, so an article is still found inside a misleadingly named wrapper.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from daychain.llm.batches import Columns, with_text_columns
from daychain.llm.html_tree import (
    ARTICLE_TAGS,
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT,
    Node,
    parse_body,
)

# Link text ratio at which a low-density article block with several links counts as a link list.
_LINK_LIST_RATIO = 0.7
_TITLE_BOOST = 8
_BOILERPLATE_PENALTY = 1 / 64
# Relax the threshold: on an article-only page, half the sections are less dense than the body.
_THRESHOLD_SLACK = 0.5

# An additional section needs a paragraph or bare text of the respective minimum length, plus a
# minimum fraction of the core's density. Notices and captions are dense, but short.
_PARAGRAPH_CHARS, _BARE_TEXT_CHARS = 40, 160
_MIN_CORE_RATIO = 0.2
# A node with this many child containers and no prose of its own is a thread or teaser list.
_MIN_THREAD_POSTS = 3
_POST_TAGS = CONTAINER_TAGS | {"li"}
_TEXT_BLOCK_TAGS = BLOCK_TAGS - CONTAINER_TAGS - {"tr"}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article extracted from each page's ``html``.

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined with a blank line in document order. Null or empty HTML and pages without content produce
    an empty string. Pages are parsed in full, even if long, deeply nested or malformed. Density
    ties go to the first section. All rows, including duplicates, keep their other columns; an
    existing ``text`` column is replaced. No shuffle is required, and empty input produces empty
    output.
    """
    return with_text_columns(pages, "html", _extract_batch, "text string")


def extract_page_text(html: str) -> str:
    """Extract the article text from a single page."""
    body = parse_body(html)
    metrics = compute_node_metrics(body)
    article = _Article(_find_densest_container(body, metrics), metrics)
    runs_by_block = groupby(article.text_runs(), attrgetter("block"))
    blocks = (
        " ".join("".join(run.text for run in runs).split()) for _, runs in runs_by_block
    )
    return "\n\n".join(filter(None, blocks))


@dataclass(slots=True)
class NodeMetrics:
    """A node's subtree counts, composite density and sum of child densities.

    ``trust`` is the score multiplier after boilerplate penalties on the node and its ancestors.
    ``place`` is the node's index in document order.
    """

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    trust: float = 1.0
    place: int = 0


def compute_node_metrics(body: Node) -> dict[Node, NodeMetrics]:
    """Compute metrics for every node in a page."""
    nodes = list(body.subtree())
    metrics: dict[Node, NodeMetrics] = defaultdict(NodeMetrics)
    for node in reversed(nodes[1:]):
        node_metrics = metrics[node]
        parent_metrics = metrics[node.parent]
        node_metrics.chars += len(node.text.strip())
        if node.tag == "a":
            node_metrics.link_chars = node_metrics.chars
        parent_metrics.chars += node_metrics.chars
        parent_metrics.link_chars += node_metrics.link_chars
        parent_metrics.tags += node_metrics.tags + (node.tag != TEXT)
        parent_metrics.link_tags += node_metrics.link_tags + (node.tag == "a")

    page_link_ratio = metrics[body].link_chars / max(metrics[body].chars, 1)
    metrics[body].density = _composite_density(metrics[body], page_link_ratio)
    for position, node in enumerate(nodes[1:], start=1):
        node_metrics = metrics[node]
        parent_metrics = metrics[node.parent]
        node_metrics.place = position
        node_metrics.trust = parent_metrics.trust * (
            _BOILERPLATE_PENALTY if node.is_furniture else 1
        )
        if parent_metrics.link_chars == parent_metrics.chars:
            node_metrics.link_chars = node_metrics.chars
        node_metrics.density = _composite_density(node_metrics, page_link_ratio)
        parent_metrics.density_sum += node_metrics.density
    return metrics


def _composite_density(node: NodeMetrics, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that decreases with the link ratio.

    The log base is clamped to at least e. Otherwise it would approach 1 on pages with very few
    links, giving the shortest texts the highest density.
    """
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    link_weight = node.chars * (node.link_chars / non_link_chars + page_link_ratio)
    base = max(math.log(link_weight + math.e), math.e)
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    )
    return node.chars / tags * math.log(inverse_link_ratio, base)


def _find_densest_container(body: Node, metrics: dict[Node, NodeMetrics]) -> Node:
    """Return the closest container of the node with the highest density sum after penalties.

    Unlabelled comment threads or surrounding notices can outscore a short article, so a container
    with both the title and a paragraph is boosted.
    """
    title_parents = {
        node.parent for node in body.subtree() if _is_title(node, metrics)
    } - {body}

    def score_node(node: Node) -> float:
        boilerplate_density = sum(
            metrics[child].density for child in node.children if child.is_furniture
        )
        score = (
            metrics[node].density_sum - (1 - _BOILERPLATE_PENALTY) * boilerplate_density
        )
        should_boost = node in title_parents and any(
            child.tag == "p" for child in node.children
        )
        return score * metrics[node].trust * (_TITLE_BOOST if should_boost else 1)

    densest = max((node for node in body.subtree() if node.tag != TEXT), key=score_node)
    return next(node for node in densest.path_up() if node.tag in CONTAINER_TAGS)


def _is_title(node: Node, metrics: dict[Node, NodeMetrics]) -> bool:
    return node.tag == "h1" and not metrics[node].link_chars


class _Article:
    """A page's core content node, plus nearby sections selected by the density threshold."""

    def __init__(self, core: Node, metrics: dict[Node, NodeMetrics]):
        self._heart, self._measures = core, metrics
        self._path = list(core.path_up())
        self._on_path = set(self._path)
        self._threshold = _THRESHOLD_SLACK * min(
            metrics[node].density for node in self._path
        )

    def text_runs(self) -> Iterator[Node]:
        """Yield the article's text nodes in document order."""
        sections = self._parts()
        stack = [(self._path[-1], False)]
        while stack:
            node, in_article = stack.pop()
            in_article = in_article or node in sections
            if in_article and node.tag == TEXT:
                yield node
            elif not (
                self._is_ruled_out(node) or in_article and self._is_link_list(node)
            ):
                stack.extend((child, in_article) for child in reversed(node.children))

    def _parts(self) -> set[Node]:
        """Return the core, its title, dense sections after the title, and the text between them."""
        title = self._title()
        start_position = 0 if title is None else self._measures[title].place
        sections = {self._heart, title} - {None}
        pending_blocks = []
        title_path = set() if title is None else set(title.path_up())
        for child, parent in pairwise(self._path):
            if child.tag in ARTICLE_TAGS:
                break
            siblings = [
                node
                for node in parent.children
                if node is not child
                and (self._measures[node].place >= start_position or node in title_path)
            ]
            dense_sections = list(self._dense_parts(siblings))
            pending_blocks += filter(_has_text_block, siblings)
            reaches_title = (
                parent in title_path and child not in title_path and parent.parent
            )
            if dense_sections or reaches_title or parent.tag == "article":
                sections.update(dense_sections, pending_blocks)
                pending_blocks = []
        return sections

    def _title(self) -> Node | None:
        """Return the first title in the core, falling back to the last one before it."""
        core_titles = (
            node
            for node in self._kept_nodes(self._heart)
            if _is_title(node, self._measures)
        )
        preceding_titles = [
            node
            for node in self._kept_nodes(self._path[-1])
            if _is_title(node, self._measures)
            and self._measures[node].place < self._measures[self._heart].place
        ]
        return next(core_titles, preceding_titles[-1] if preceding_titles else None)

    def _kept_nodes(self, root: Node) -> Iterator[Node]:
        stack = [root]
        while stack:
            if not self._is_ruled_out(node := stack.pop()):
                yield node
                stack.extend(reversed(node.children))

    def _dense_parts(self, roots: list[Node]) -> Iterator[Node]:
        """Yield prose nodes reachable from ``roots`` without crossing a low-density node.

        Ads often split an article into sections with the same markup. Such a section is included
        regardless of its density if it is a sibling of the core.
        """
        core, stack = self._heart, list(roots)
        min_density = max(
            self._threshold, _MIN_CORE_RATIO * self._measures[core].density
        )
        while stack:
            node = stack.pop()
            density = self._measures[node].density
            matches_core = (node.tag, node.style_class) == (core.tag, core.style_class)
            matches_core &= bool(core.style_class) or core.tag == "section"
            if matches_core and (
                density >= self._threshold or node.parent is core.parent
            ):
                yield node
            elif density < self._threshold or self._is_ruled_out(node):
                continue
            elif self._has_prose(node):
                if density >= min_density:
                    yield node
            elif (
                sum(child.tag in _POST_TAGS for child in node.children)
                < _MIN_THREAD_POSTS
            ):
                stack.extend(node.children)

    def _has_prose(self, node: Node) -> bool:
        def count_non_link_chars(element: Node) -> int:
            return self._measures[element].chars - self._measures[element].link_chars

        paragraphs = (
            element for element in (node, *node.children) if element.tag == "p"
        )
        bare_chars = sum(
            count_non_link_chars(child)
            for child in node.children
            if child.tag not in BLOCK_TAGS
        )
        max_paragraph_chars = max(map(count_non_link_chars, paragraphs), default=0)
        return max_paragraph_chars >= _PARAGRAPH_CHARS or bare_chars >= _BARE_TEXT_CHARS

    def _is_ruled_out(self, node: Node) -> bool:
        """Return whether to drop a node as boilerplate. The core and its ancestors are exempt."""
        if not node.is_furniture or node in self._on_path:
            return False
        min_density = max(self._measures[self._heart].density, _BARE_TEXT_CHARS)
        return self._measures[node].density * _BOILERPLATE_PENALTY <= min_density

    def _is_link_list(self, node: Node) -> bool:
        node_metrics = self._measures[node]
        return (
            node.tag in BLOCK_TAGS
            and node.tag not in HEADING_TAGS
            and node_metrics.link_tags > 1
            and node_metrics.link_chars >= _LINK_LIST_RATIO * node_metrics.chars
            and node_metrics.density <= self._threshold
        )


def _has_text_block(node: Node) -> bool:
    """Return whether a node is, or directly contains, a paragraph, heading or other text block."""
    blocks = node.children if node.tag in CONTAINER_TAGS else [node]
    return any(block.tag in _TEXT_BLOCK_TAGS for block in blocks)


def _extract_batch(pages: pa.Array) -> Columns:
    return {"text": [extract_page_text(html) for html in pages.to_pylist()]}
