"""Vectorized DOM node features and tree-consistent node selection for batches of pages."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from phrasewell.llm.batches import sizes_to_offsets, find_run_starts
from phrasewell.llm.dom import (
    CONTENT_CUES,
    CUE_BITS,
    BOILERPLATE_CUES,
    HEADING_TAGS,
    TEXT_TAG,
    Node,
)

_TAG_GROUPS = [
    {TEXT_TAG},
    {"h1"},
    HEADING_TAGS - {"h1"},
    {"p"},
    {"ul", "ol", "dl", "li", "dd", "dt"},
    {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"},
    {"blockquote", "pre", "figure", "figcaption", "details", "summary"},
    {"article"},
    {"main"},
    {"section"},
    {"aside", "dialog", "fieldset", "footer", "form", "menu", "nav", "search"},
]
_TAG_TO_GROUP = {
    tag: 1 << index for index, tags in enumerate(_TAG_GROUPS) for tag in tags
}
# A header inside an article contains its title, so that cue alone does not indicate boilerplate.
_ASIDE_CUES = BOILERPLATE_CUES & ~CUE_BITS["header"]
_SENTENCE_PUNCTUATION = ".,!?。，"
_MAX_TEASER_TEXTS = 4


class DomForest:
    """Parsed pages flattened into one node list, with page boundaries in ``offsets``."""

    def __init__(self, pages: Sequence[list[Node]]):
        self.nodes = [node for page in pages for node in page]
        sizes = [len(page) for page in pages]
        self.offsets = sizes_to_offsets(sizes)
        self._root = np.repeat(self.offsets[:-1], sizes)
        self._parent = self._root + [node.parent for node in self.nodes]
        self._tags = np.array([_TAG_TO_GROUP.get(node.tag, 0) for node in self.nodes])
        self._cues = np.array([node.cues for node in self.nodes])
        self._hints = np.array([node.hints for node in self.nodes])
        self.chars = np.array([len(node.text) for node in self.nodes])

        depths = [-1] * len(self.nodes)
        for node_id, parent in enumerate(self._parent.tolist()):
            depths[node_id] = depths[parent] + 1
        self._depth = np.array(depths)
        by_depth = np.argsort(self._depth, kind="stable")
        self._levels = np.split(by_depth, find_run_starts(self._depth[by_depth]))[2:]

    def below(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node's subtree."""
        totals = values.copy()
        for level in reversed(self._levels):
            combine.at(totals, self._parent[level], totals[level])
        return totals

    def above(
        self, values: np.ndarray, combine: np.ufunc = np.bitwise_or
    ) -> np.ndarray:
        """Aggregate ``values`` over each node and its ancestors."""
        totals = values.copy()
        for level in self._levels:
            totals[level] = combine(totals[level], totals[self._parent[level]])
        return totals

    def marked_as_article(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the text nodes marked up as the article and of the ambiguous nodes.

        A page must have exactly one ``article`` element, containing an ``h1``. Within it, only
        tags such as ``aside`` exclude text. A boilerplate-like class or id is inconclusive.
        """
        is_article = self._has_tag("article")
        is_titled = is_article & self.below(self._has_tag("h1"), np.bitwise_or)
        has_one_article = self.below(is_article.astype(int))[self._root] == 1
        in_article = self.above(is_titled & has_one_article)
        in_article &= ~self.above(in_article & self._has_tag("aside"))
        is_suspect = (
            in_article & ~is_article & ((self._cues | self._hints) & _ASIDE_CUES > 0)
        )
        return in_article & (self.chars > 0), in_article & self.above(is_suspect)

    def features(self) -> np.ndarray:
        """Build one feature row per node: densities, tags, cues, depth, siblings and context."""
        parent, root = self._parent, self._root
        link_chars = np.array([node.link_chars for node in self.nodes])
        n_punct = np.array(
            [sum(map(node.text.count, _SENTENCE_PUNCTUATION)) for node in self.nodes]
        )
        chars = self.below(self.chars)
        n_texts = self.below((self.chars > 0).astype(int))
        link_density = _safe_divide(self.below(link_chars), chars)
        n_tags = self.below(np.array([node.n_tags for node in self.nodes]))
        densities = [
            chars,
            n_texts,
            link_density,
            link_density[parent],
            _safe_divide(chars, n_tags),
        ]
        densities += [
            _safe_divide(chars, n_texts),
            _safe_divide(self.below(n_punct), chars),
        ]
        densities += [
            _safe_divide(chars, chars[parent]),
            _safe_divide(chars, chars[root]),
        ]

        path_cues = self.above(self._cues)
        subtree_cues = self.below(self._cues, np.bitwise_or)
        is_boilerplate = self._cues & _ASIDE_CUES > 0
        is_content = (self._cues & CONTENT_CUES > 0) & ~is_boilerplate
        boilerplate_depth = self.above(is_boilerplate * self._depth, np.maximum)
        content_depth = self.above(is_content * self._depth, np.maximum)
        markup = [
            *_bits(self._tags, len(_TAG_GROUPS)),
            *_bits(path_cues, len(CUE_BITS)),
        ]
        markup += _bits(self.above(self._tags)[parent], len(_TAG_GROUPS))[1:]
        markup += [
            is_boilerplate,
            is_content,
            boilerplate_depth > 0,
            content_depth > boilerplate_depth,
        ]
        markup += [*_bits(subtree_cues, 2), *_bits(subtree_cues[root], 2)]

        # A page-level wrapper may itself have a boilerplate cue, e.g. class="sidebar-left".
        has_title = self.below(self._has_tag("h1"), np.bitwise_or)
        excluded = self.above(is_boilerplate & ~has_title)
        prose = np.where(excluded, 0, self.chars - link_chars)
        subtree_prose = self.below(prose)
        container = np.where(self._tags[parent] > 0, parent[parent], parent)
        prose_score = np.bincount(container, prose, len(prose))
        prose_score = _safe_divide(
            prose_score, self.below(prose_score, np.maximum)[root]
        )
        is_title = self._has_tag("h1") & (
            (link_density < 0.5) | (path_cues & CONTENT_CUES > 0)
        )
        title_depth = self.above(
            self.below(is_title, np.bitwise_or) * self._depth, np.maximum
        )
        title_dist = self.below(title_depth, np.maximum)[root] - title_depth
        context = [
            excluded,
            _safe_divide(subtree_prose, chars),
            _safe_divide(subtree_prose, subtree_prose[root]),
        ]
        context += [subtree_prose[root] > 0, has_title, has_title[root], title_dist]
        context += [
            self.above(prose_score, np.maximum),
            self.below(prose_score, np.maximum),
            self._depth,
        ]
        context += [
            self._before(is_title) > 0,
            _safe_divide(self._before(self.chars), chars[root]),
        ]

        columns = [
            *densities,
            *markup,
            *context,
            *self._sibling_features(chars, link_density),
        ]
        stats = [
            n_texts,
            link_density,
            _safe_divide(chars, n_texts),
            _safe_divide(chars, n_tags),
            title_dist,
        ]
        columns += self._suspect_features(has_title, chars, stats)
        columns += self._story_features(is_content, is_title, subtree_prose)
        columns += self._teaser_features(has_title, n_texts, link_density)
        return np.array(columns, np.float32).T

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Select the most likely text nodes, given each node's log odds of containing main text.

        Selecting a node requires its parent, and selecting an element requires at least one child.
        A bottom-up pass computes each subtree's best gain if selected, then a top-down pass makes
        the selection. If an element needs a child, all children tied for best are selected.
        """
        gain = np.where(self.chars > 0, log_odds, -np.inf)
        best_child_gain = np.full(len(gain), -np.inf)
        positive_gain = np.zeros(len(gain))
        for level in reversed(self._levels):
            parents = self._parent[level]
            np.maximum.at(best_child_gain, parents, gain[level])
            np.add.at(positive_gain, parents, np.maximum(gain[level], 0))
            penalty = np.minimum(best_child_gain[parents], 0)
            gain[parents] = log_odds[parents] + positive_gain[parents] + penalty
        is_best_child = (self._depth > 0) & (gain == best_child_gain[self._parent])
        return self.above((gain > 0) | is_best_child, np.bitwise_and) & (self.chars > 0)

    def _story_features(
        self, is_content: np.ndarray, is_title: np.ndarray, prose: np.ndarray
    ) -> list[np.ndarray]:
        """Build features relative to the *story*: the innermost content with a title and prose."""
        has_body_text = prose > self.below(is_title * prose)
        is_candidate = is_content & self.below(is_title, np.bitwise_or) & has_body_text
        is_story = is_candidate & (self.below(is_candidate.astype(int)) == 1)
        overlaps_story = self.above(is_story) | self.below(is_story, np.bitwise_or)
        ratio = _safe_divide(self.below(is_story * prose), prose)[self._root]
        has_article_cue = self.below(
            is_story & (self._cues & CUE_BITS["article"] > 0), np.bitwise_or
        )[self._root]
        return [
            overlaps_story,
            np.where(overlaps_story, 0, ratio),
            has_article_cue & ~overlaps_story,
        ]

    def _teaser_features(
        self, has_title: np.ndarray, n_texts: np.ndarray, link_density: np.ndarray
    ) -> list[np.ndarray]:
        """Build features relative to *teasers*: a few text nodes under a linked heading."""
        heading = self._parent[self._first_texts]
        has_link_heading = self._has_tag("h2")[heading] & (link_density[heading] > 0.5)
        is_teaser = (
            has_link_heading
            & ~has_title
            & (n_texts > 1)
            & (n_texts <= _MAX_TEASER_TEXTS)
        )
        n_teasers = np.bincount(self._parent, is_teaser, len(is_teaser))[self._parent]
        ratio = _safe_divide(
            self.below((self.above(is_teaser) & (self.chars > 0)).astype(int)), n_texts
        )
        return [
            self.above(is_teaser * n_teasers, np.maximum),
            ratio,
            ratio[self._parent],
        ]

    def _suspect_features(
        self, has_title: np.ndarray, chars: np.ndarray, stats: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Build features of each node's nearest enclosing element with a boilerplate-like name.

        A section whose name matches only by coincidence resembles the surrounding article.
        """
        parent, size = self._parent, len(chars)
        cues = (self._cues | self._hints) & _ASIDE_CUES
        is_suspect = (cues > 0) & ~has_title
        node_ids = np.arange(size)
        has_heading = self._has_tag("h2")[parent[self._first_texts]] & (chars > 0)
        clean_chars = np.where(is_suspect | (self._depth == 0), 0, chars)
        chars_before = self._among_earlier_siblings(clean_chars)
        chars_after = np.bincount(parent, clean_chars, size)[parent] - chars_before
        paragraph_chars = np.bincount(parent, chars * self._has_tag("p"), size)
        n_sections = np.bincount(
            parent, has_heading & (clean_chars > 0) & ~self._has_tag("h2"), size
        )[parent]
        _, group_ids, group_sizes = np.unique(
            parent << 32 | cues, return_inverse=True, return_counts=True
        )

        columns = [
            *stats,
            chars,
            _safe_divide(chars, chars[parent]),
            _safe_divide(paragraph_chars, chars),
        ]
        columns += [
            has_heading,
            chars_before,
            chars_after,
            n_sections,
            group_sizes[group_ids],
        ]
        columns += [
            self._cues & _ASIDE_CUES > 0,
            self._cues & CONTENT_CUES > 0,
            self._tags == 0,
        ]
        columns += [
            *_bits(cues, len(CUE_BITS))[2:],
            *_bits(self._tags, len(_TAG_GROUPS))[2:],
        ]
        nearest = self.above(np.where(is_suspect, node_ids, -1), np.maximum)
        nearest_features = [
            np.where(nearest >= 0, column[nearest], -1) for column in columns
        ]
        return [self.above(is_suspect.astype(int), np.add), *nearest_features]

    @cached_property
    def _first_texts(self) -> np.ndarray:
        size = len(self.nodes)
        return self.below(
            np.where(self.chars > 0, np.arange(size), size - 1), np.minimum
        )

    def _among_earlier_siblings(self, values: np.ndarray) -> np.ndarray:
        order = np.argsort(self._parent, kind="stable")
        sums = sizes_to_offsets(values[order])[:-1]
        starts = find_run_starts(self._parent[order])
        totals = np.empty_like(sums)
        totals[order] = sums - np.repeat(
            sums[starts], np.diff(starts, append=len(order))
        )
        return totals

    def _sibling_features(
        self, chars: np.ndarray, link_density: np.ndarray
    ) -> list[np.ndarray]:
        parent, size = self._parent, len(chars)
        is_child = (self._depth > 0) & (chars > 0)
        n_siblings = np.bincount(parent, is_child, size)[parent]
        n_paragraphs = np.bincount(parent, is_child & self._has_tag("p"), size)
        columns = [
            n_siblings,
            _safe_divide(n_paragraphs[parent], n_siblings),
            n_paragraphs,
        ]
        columns.append(_safe_divide(chars[parent], n_siblings))
        children = np.flatnonzero(is_child)
        children = children[np.argsort(parent[children], kind="stable")]
        adjacent = parent[children[:-1]] == parent[children[1:]]
        prev_ids = children[:-1][adjacent]
        next_ids = children[1:][adjacent]
        for values in (chars, link_density):
            for node, neighbour in ((prev_ids, next_ids), (next_ids, prev_ids)):
                columns.append(np.full(size, -1.0))
                columns[-1][node] = values[neighbour]
        return columns

    def _has_tag(self, tag: str) -> np.ndarray:
        return self._tags == _TAG_TO_GROUP[tag]

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` within each page."""
        sums = sizes_to_offsets(values)[:-1]
        return sums - sums[self._root]


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _bits(flags: np.ndarray, n_bits: int) -> list[np.ndarray]:
    return [flags >> bit & 1 for bit in range(n_bits)]
