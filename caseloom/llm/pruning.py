"""Select a page's article subtree using node importance scores from the site's style tree."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from caseloom.llm.page_outline import ARTICLE, FURNITURE, MAIN, NAMED_FURNITURE

# Give pure template nodes a small non-zero importance so that length and markup can break ties.
_MIN_IMPORTANCE = 0.01
_HEADING_PATTERN = re.compile(r"h[1-6]\b")


class PageNode(NamedTuple):
    """A node in a page tree. Only content nodes have ``n_chars``; the root's ``parent`` is -1."""

    parent: int
    look: str
    marks: int
    importance: float
    n_styles: int
    n_chars: int | None


@dataclass(frozen=True)
class PruningPolicy:
    """Thresholds and priors for separating a page's article from its boilerplate.

    The *core* is the content node with the highest weight, ``importance * prior * sqrt(length)``.
    A node is important if its importance is at least ``noise`` times the core's, and the article is
    the smallest subtree containing all important nodes. Unimportant content in that subtree is
    dropped as template text unless it is a label of at most ``label_chars`` characters. It is all
    kept if the subtree is inside an ``<article>`` or has a composite importance of at least
    ``whole``. Composite importance is a weighted average of a node's own importance and the mean of
    its children, where the children's weight is ``damping ** n_styles``.

    The prior comes from markup, because entropy cannot distinguish comments or rotating ads from
    articles. It multiplies ``furniture`` for each enclosing boilerplate element,
    ``named_furniture`` for each one identified as boilerplate only by name, and ``outside`` if the
    node is outside the page's main section. A boilerplate node can still be the core if its weight
    exceeds ``least_weight``. Boilerplate flags on the core's ancestors are ignored, and all other
    boilerplate is removed. If ``trust_markup`` is false, only the style tree is used.
    """

    noise: float = 0.5
    whole: float = 0.8
    damping: float = 0.9
    label_chars: int = 60
    furniture: float = 0.02
    named_furniture: float = 0.1
    outside: float = 0.25
    least_weight: float = 1.2
    trust_markup: bool = True

    def kept_places(self, nodes: Sequence[PageNode]) -> list[int]:
        """Return the indices of the content nodes to keep. ``nodes`` must be in document order."""
        markup_flags = [node.marks * self.trust_markup for node in nodes]
        is_outside = _flag_nodes_outside_main(nodes, markup_flags)
        importances = [
            max(node.importance, _MIN_IMPORTANCE) * (self.outside if outside else 1)
            for node, outside in zip(nodes, is_outside)
        ]
        if (core := self._core(nodes, markup_flags, importances)) is None:
            return []
        content_indices = _exclude_boilerplate(nodes, markup_flags, core)
        important = {
            i
            for i in content_indices
            if importances[i] >= self.noise * importances[core]
        }
        first, last = min(important), max(important)

        common_ancestors = [i for i in _get_path_to_root(nodes, last) if i < first]
        article_root = next(
            (i for i in common_ancestors if markup_flags[i] & ARTICLE), None
        )
        subtree = article_root or common_ancestors[0]
        end = next(
            (i for i in range(last, len(nodes)) if nodes[i].parent < subtree),
            len(nodes),
        )
        candidates = [i for i in content_indices if subtree < i < end]
        if (
            article_root
            or subtree
            and self._composite(nodes, subtree, candidates) >= self.whole
        ):
            return candidates

        def is_label(i: int) -> bool:
            in_article = (
                subtree
                or first < i < last
                or _HEADING_PATTERN.match(nodes[nodes[i].parent].look)
            )
            return (
                bool(in_article)
                and not is_outside[i]
                and nodes[i].n_chars <= self.label_chars
            )

        return [i for i in candidates if i in important or is_label(i)]

    def _core(
        self,
        nodes: Sequence[PageNode],
        markup_flags: list[int],
        importances: list[float],
    ) -> int | None:
        priors = {-1: 1.0}
        min_weights = {-1: 0.0}
        core = None
        best_weight = 0.0
        for i, (node, flags) in enumerate(zip(nodes, markup_flags)):
            name_factor = self.named_furniture if flags & NAMED_FURNITURE else 1.0
            priors[i] = priors[node.parent] * (
                self.furniture if flags & FURNITURE else name_factor
            )
            min_weight = self.least_weight if flags else min_weights[node.parent]
            min_weights[i] = 0.0 if flags & MAIN else min_weight
            weight = importances[i] * priors[i] * math.sqrt(node.n_chars or 0)
            if weight > max(best_weight, min_weights[i]):
                core, best_weight = i, weight
        return core

    def _composite(
        self, nodes: Sequence[PageNode], subtree: int, content_indices: list[int]
    ) -> float:
        """Compute a subtree's composite importance from the given content nodes."""
        child_scores: dict[int, list[float]] = {
            i: [nodes[i].importance] for i in content_indices
        }
        for i in range(content_indices[-1], subtree - 1, -1):
            if i in child_scores:
                score = nodes[i].importance
                weight = self.damping ** nodes[i].n_styles
                composite = score + weight * (
                    sum(child_scores[i]) / len(child_scores[i]) - score
                )
                child_scores.setdefault(nodes[i].parent, []).append(composite)
        return composite


def _flag_nodes_outside_main(
    nodes: Sequence[PageNode], markup_flags: list[int]
) -> list[bool]:
    """Flag nodes outside every article or main section, provided the page has such a section."""
    is_outside = [any(flags & MAIN for flags in markup_flags)]
    for node, flags in zip(nodes[1:], markup_flags[1:]):
        is_outside.append(is_outside[node.parent] and not flags & MAIN)
    return is_outside


def _exclude_boilerplate(
    nodes: Sequence[PageNode], markup_flags: list[int], core: int
) -> list[int]:
    """Return content nodes outside boilerplate, ignoring flags around the core or a ``<main>``."""
    core_path = set(_get_path_to_root(nodes, core))
    excluded = {-1: False}
    for i, (node, flags) in enumerate(zip(nodes, markup_flags)):
        exempt = i in core_path or flags & (MAIN | ARTICLE) == MAIN
        excluded[i] = not exempt and (
            excluded[node.parent] or flags & (FURNITURE | NAMED_FURNITURE)
        )
    return [i for i, node in enumerate(nodes) if node.n_chars and not excluded[i]]


def _get_path_to_root(nodes: Sequence[PageNode], node_idx: int) -> list[int]:
    """Return the indices of a node and its ancestors, ending at the root."""
    path = [node_idx]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path
