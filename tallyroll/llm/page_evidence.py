"""Per-node features for main-content extraction, and the prior weights they have before training."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyroll.llm.page_trees import MarkupHint, Node
from tallyroll.llm.segments import lengths_to_bounds, run_bounds

# Node states: wraps the main content, is part of it, or is boilerplate.
WRAPPER, CONTENT, CLUTTER = range(3)

# Unary log-potentials of each feature for the three states.
PRIOR_EVIDENCE = {
    "is_text": (-1.0, 0.0, 0.0),
    "is_paragraph_or_list": (-1.0, 0.0, 0.0),
    "is_container": (0.0, 0.0, 0.0),
    "text_length": (0.0, 0.5, 0.0),
    "ends_sentence": (0.0, 0.3, 0.0),
    "is_link_list": (0.0, -6.0, 5.0),
    "is_thread": (-2.0, -8.0, 5.0),
    "is_called_clutter": (-20.0, -20.0, 5.0),
    "is_called_content": (0.0, 1.0, -1.0),
    "is_article": (-8.0, 10.0, -8.0),
    "is_in_article": (0.0, 0.5, 0.0),
    "is_around_article": (2.0, -6.0, -2.0),
    "is_beside_article": (0.0, -1.5, 0.0),
    "is_headline": (0.0, 9.0, 0.0),
}
# Pairwise log-potentials, indexed by parent state (row) and child state (column).
PRIOR_EDGES = ((0.0, -3.0, 0.0), (-12.0, 0.0, -6.0), (-12.0, -12.0, 0.0))

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_HEADINGS_AND_ITEMS = (*_HEADINGS, "li", "dt", "th", "figcaption")
_LONGEST_SIGNATURE, _MOST_BLOCKS_IN_POST = 50, 8
_SENTENCE_ENDS = tuple('.!?…。"”»')


class Forest(NamedTuple):
    """Page trees sharing one node index, with nodes grouped by depth in `levels`. A root's parent is -1."""

    parents: np.ndarray
    levels: list[np.ndarray]

    @staticmethod
    def of(parents: np.ndarray, depths: np.ndarray, bounds: np.ndarray) -> "Forest":
        """Build a forest from page-local parent indices, with pages delimited by `bounds`."""
        order = np.argsort(depths, kind="stable")
        levels = [
            order[start:end]
            for start, end in pairwise(run_bounds(depths[order]).tolist())
        ]
        return Forest(
            np.where(
                parents < 0, -1, parents + np.repeat(bounds[:-1], np.diff(bounds))
            ),
            levels,
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def at_or_below(self, mask: np.ndarray) -> np.ndarray:
        mask = mask.copy()
        for level in self.levels[1:]:
            mask[level] |= mask[self.parents[level]]
        return mask


class PageBatch:
    """A batch of parsed pages, stored as flat per-node arrays."""

    def __init__(self, trees: Sequence[list[Node]]):
        self.nodes = [node for tree in trees for node in tree]
        self.bounds = lengths_to_bounds([len(tree) for tree in trees])
        self.parents = np.array([node.parent for node in self.nodes])
        self.depths = np.array([node.depth for node in self.nodes])
        self.forest = Forest.of(self.parents, self.depths, self.bounds)
        self._page = np.repeat(np.arange(len(trees)), np.diff(self.bounds))
        self._cues = np.array([node.cue for node in self.nodes])
        self._lengths = np.array([len(node.text) for node in self.nodes])
        self._link_lengths = np.array([node.link_length for node in self.nodes])
        self._is_container = np.array([node.is_container for node in self.nodes])
        self._tags = np.array([node.tag for node in self.nodes])
        self._is_title = self._tags == "h1"
        self._ends_sentence = np.array(
            [node.text.endswith(_SENTENCE_ENDS) for node in self.nodes]
        )
        self.is_text = self._lengths > 0

    def _best_of_page(self, is_eligible: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Flag the highest-scoring eligible node on each page. Ties go to the first node."""
        is_best = np.zeros(len(scores), bool)
        is_best[np.lexsort([-scores, ~is_eligible, self._page])[self.bounds[:-1]]] = (
            True
        )
        return is_best & is_eligible

    def _page_total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._page, values)[self._page]

    def _prose_shares(self, is_excluded: np.ndarray | bool) -> np.ndarray:
        """Return the fraction of the page's non-link text in each node's subtree."""
        prose_lengths = np.where(is_excluded, 0, self._lengths - self._link_lengths)
        return self.forest.subtree_sums(prose_lengths) / np.maximum(
            self._page_total(prose_lengths), 1
        )

    def _share_within(self, lengths: np.ndarray) -> np.ndarray:
        """Return each subtree's sum of `lengths` as a fraction of its text length."""
        return self.forest.subtree_sums(lengths) / np.maximum(
            self.forest.subtree_sums(self._lengths), 1
        )

    def _threads(self) -> np.ndarray:
        """Flag comment threads: containers made mostly of posts, each a few blocks with a signature such as a name."""
        forest = self.forest
        parents = np.maximum(self.forest.parents, 0)
        is_short = (
            self.is_text & (self._lengths <= _LONGEST_SIGNATURE) & ~self._ends_sentence
        )
        signatures = forest.subtree_sums(
            is_short & ~np.isin(self._tags[parents], _HEADINGS_AND_ITEMS)
        )
        blocks = forest.subtree_sums(self.is_text)
        is_eligible = (forest.subtree_sums(self._is_title) == 0) & ~forest.at_or_below(
            self._tags == "article"
        )[parents]
        is_post = (
            is_eligible
            & (0 < signatures)
            & (signatures < blocks)
            & (blocks <= _MOST_BLOCKS_IN_POST)
        )
        is_post &= self._is_container | (self._tags == "li")
        posts, post_blocks = (
            np.bincount(parents, is_post * weight, len(parents))
            for weight in (self.depths > 0, blocks)
        )
        return (
            is_eligible
            & (posts >= 2)
            & (post_blocks >= 0.6 * blocks)
            & (self._prose_shares(False) < 0.9)
        )

    def _called_clutter(self) -> np.ndarray:
        """The name is not believed of an element that holds the title and nearly all text, as page-wide forms do."""
        wraps_page = (self._prose_shares(False) > 0.9) & (
            self.forest.subtree_sums(self._is_title) > 0
        )
        return (self._cues == MarkupHint.CLUTTER) & ~wraps_page

    def _marked_article(self, shares: np.ndarray) -> np.ndarray:
        """Flag each page's innermost <article> or <main> with at least half as much text as the largest one.

        A small one without the page's title is treated as a teaser and skipped.
        """
        titles = self._is_title & (shares > 0)
        is_teaser = (
            (shares < 0.25)
            & (self.forest.subtree_sums(titles) == 0)
            & (self._page_total(titles) > 0)
        )
        is_landmark = (self._cues == MarkupHint.LANDMARK) & (shares > 0) & ~is_teaser
        max_share = self._page_total(shares * self._best_of_page(is_landmark, shares))
        return self._best_of_page(
            is_landmark & (shares >= max_share / 2), self.depths + shares
        )

    def marked_content(self) -> np.ndarray:
        """Flag the text blocks that each page's markup identifies as its article."""
        is_clutter = self.forest.at_or_below(self._called_clutter())
        is_article = self._marked_article(self._prose_shares(is_clutter))
        return self.forest.at_or_below(is_article) & ~is_clutter & self.is_text

    def _likely_article(
        self, is_excluded: np.ndarray, blocks: np.ndarray, link_density: np.ndarray
    ) -> np.ndarray:
        """Flag each page's innermost article candidate from the highest-priority rule that matches."""
        forest = self.forest
        shares = self._prose_shares(is_excluded)
        is_marked = self._marked_article(shares)
        has_content_hint = self._cues == MarkupHint.CONTENT
        is_dense = (
            self._is_container
            & (shares > 0.6)
            & ((blocks > 1) | (shares > 0.9) | has_content_hint)
        )
        is_heading = np.isin(self._tags, _HEADINGS) & ~is_excluded
        has_title, has_heading = np.zeros((2, len(shares)), bool)
        has_title[forest.parents[is_heading & self._is_title]] = True
        # In document order, an element's first child immediately follows it.
        has_heading[:-1] = is_dense[:-1] & is_heading[1:]
        wraps_section = forest.subtree_sums(has_heading) > has_heading
        rules = [
            is_marked & (self._tags == "article"),
            has_title
            & (self.depths > 0)
            & (shares > 0.25)
            & (blocks > 1)
            & (link_density < 0.15)
            & ~wraps_section,
            is_marked,
            is_dense & has_content_hint & (forest.subtree_sums(is_heading) > 0),
            is_dense,
        ]
        priority = np.select(rules, range(len(rules), 0, -1))
        return self._best_of_page(
            priority > 0, priority + self.depths / (1 + self.depths.max())
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per node and one column per entry of `PRIOR_EVIDENCE`."""
        forest = self.forest
        is_clutter = self._called_clutter()
        is_thread = self._threads()
        is_header = self._cues == MarkupHint.HEADER
        is_in_content = forest.at_or_below(
            np.isin(self._cues, [MarkupHint.LANDMARK, MarkupHint.CONTENT])
        )
        is_excluded = forest.at_or_below(
            is_clutter | is_thread | is_header & ~is_in_content
        )
        blocks = forest.subtree_sums(self.is_text & ~is_excluded)
        link_density = self._share_within(self._link_lengths)
        is_article = self._likely_article(is_excluded, blocks, link_density)
        is_inside = forest.at_or_below(is_article)
        is_ancestor = (forest.subtree_sums(is_article) > 0) & ~is_inside
        # If the article starts with its own heading, a title outside it is the site name.
        lacks_heading = (
            self._page_total(np.roll(is_article, 1) & np.isin(self._tags, _HEADINGS))
            == 0
        )
        is_title = (
            self._is_title
            & ~is_excluded
            & (is_inside | lacks_heading & (is_ancestor | is_header)[forest.parents])
        )
        columns = {
            "is_text": self.is_text,
            "is_paragraph_or_list": ~self.is_text & ~self._is_container & ~is_ancestor,
            "is_container": self._is_container,
            "text_length": np.log1p(self._lengths - self._link_lengths) / 6,
            "ends_sentence": self._ends_sentence,
            "is_link_list": (link_density > 0.7)
            & ((blocks > 1) | self._is_container)
            & ~is_ancestor
            & ~is_article,
            "is_thread": is_thread,
            "is_called_clutter": is_clutter | is_header & is_excluded & ~is_inside,
            "is_called_content": self._cues == MarkupHint.CONTENT,
            "is_article": is_article,
            "is_in_article": is_inside
            & ~forest.at_or_below(is_clutter | is_thread)
            & (link_density <= 0.7),
            "is_around_article": is_ancestor,
            "is_beside_article": ~is_inside & ~is_ancestor
            | forest.at_or_below(is_clutter | is_thread),
            "is_headline": self._best_of_page(
                is_title & (link_density <= 0.7), is_inside * 1.0 + self.depths / 1e6
            ),
        }
        return np.stack([columns[name] for name in PRIOR_EVIDENCE], axis=1)

    def texts(self, is_selected: np.ndarray) -> list[str]:
        """Join each page's selected text blocks, separated by blank lines."""
        indices = np.flatnonzero(is_selected & self.is_text)
        blocks = [self.nodes[node].text for node in indices.tolist()]
        return [
            "\n\n".join(blocks[start:end])
            for start, end in pairwise(np.searchsorted(indices, self.bounds).tolist())
        ]
