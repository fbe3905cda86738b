"""Classifier features for DOM nodes, and weak labels derived from unambiguous markup.

The pages are unlabelled, so labels come from pages whose markup identifies their article and
boilerplate. To generalize to pages without such hints, each page is augmented into four views:
unchanged, with tags but no attribute hints, without content hints, and without any hints.
Boilerplate inside an article looks like article content once its hints are masked, so it is
excluded from the training data for those views.
"""

from dataclasses import replace
from typing import NamedTuple

import numpy as np

from eventlens.llm.batches import sizes_to_offsets
from eventlens.llm.dom import NAME_BITS, NodeKind, Nodes

_NAMED, _IN_MAIN, _IN_ARTICLE = 1, 2, 3


class MarkupSignals(NamedTuple):
    """Per-node content and boilerplate signals derived from markup.

    ``in_furniture`` flags nodes inside boilerplate. ``certainty`` ranks the enclosing content hint,
    from weakest to strongest: none (0), a class name, ``main``, ``article``. ``best_certainty`` is
    the maximum on the node's page, excluding boilerplate.
    """

    in_furniture: np.ndarray
    certainty: np.ndarray
    best_certainty: np.ndarray


def node_features(nodes: Nodes) -> np.ndarray:
    """Build a feature row per node: tags, attribute words, subtree densities, depth, siblings."""
    is_text = nodes.kind == NodeKind.TEXT
    signals = _compute_markup_signals(nodes)
    roots = _page_roots(nodes)
    text_lengths = _text_lengths(nodes)
    punctuation_counts = np.fromiter(
        (text.count(".") + text.count(",") for text in nodes.texts), np.int64
    )
    subtree_chars = _subtree_sums(nodes, text_lengths)
    n_texts = _subtree_sums(nodes, is_text)
    clamped_chars = np.maximum(subtree_chars, 1)
    node_ids = np.arange(len(subtree_chars))
    subtree_features = {
        "log_chars": np.log1p(subtree_chars),
        "share_of_page": subtree_chars / clamped_chars[roots],
        "share_of_parent": subtree_chars / clamped_chars[nodes.parent],
        "link_density": _subtree_sums(nodes, nodes.link_chars) / clamped_chars,
        "stop_density": _subtree_sums(nodes, punctuation_counts) / clamped_chars,
        "chars_per_text": subtree_chars / np.maximum(n_texts, 1),
        "chars_per_node": subtree_chars / (nodes.end - node_ids),
        "holds_title": _subtree_sums(nodes, nodes.kind == NodeKind.TITLE) > 0,
        "kind": nodes.kind,
        "n_siblings": np.bincount(nodes.parent, node_ids != roots)[nodes.parent],
    }
    max_child_chars = np.zeros(len(subtree_chars), np.int64)
    np.maximum.at(max_child_chars, nodes.parent, subtree_chars * (node_ids != roots))
    char_offsets = sizes_to_offsets(text_lengths)
    title_offsets = sizes_to_offsets(nodes.kind == NodeKind.TITLE)
    is_title_parent = np.zeros(len(subtree_chars), bool)
    is_title_parent[
        nodes.parent[(nodes.kind == NodeKind.TITLE) & ~signals.in_furniture]
    ] = True
    page_has_boilerplate = _subtree_sums(nodes, signals.in_furniture)[roots] > 0
    page_has_attr_hints = (
        _subtree_sums(nodes, nodes.named_content | nodes.named_furniture)[roots] > 0
    )
    link_percent = np.round(100 * subtree_features["link_density"])
    # An untitled article after a title or content-hinted text is often a comment or a teaser.
    content_offsets = sizes_to_offsets(
        (is_text & (signals.certainty > 0)) | is_title_parent
    )
    is_secondary_article = (
        (nodes.kind == NodeKind.ARTICLE)
        & ~subtree_features["holds_title"]
        & (content_offsets[:-1] > content_offsets[roots])
    )
    columns = [
        *(
            values[indices]
            for indices in _with_ancestors(nodes, node_ids)
            for values in subtree_features.values()
        ),
        subtree_chars / np.maximum(max_child_chars[nodes.parent], 1),
        _ancestor_sums(nodes, np.ones(len(subtree_chars))),
        (char_offsets[:-1] - char_offsets[roots]) / clamped_chars[roots],
        (char_offsets[nodes.end[roots]] - char_offsets[nodes.end])
        / clamped_chars[roots],
        title_offsets[1:] > title_offsets[roots],
        _ancestor_sums(nodes, is_title_parent) > 0,
        subtree_features["holds_title"][roots],
        nodes.named_content,
        nodes.named_furniture,
        *(nodes.name_bits >> bit & 1 for bit in range(NAME_BITS)),
        *signals,
        signals.best_certainty - signals.certainty,
        page_has_boilerplate,
        page_has_attr_hints,
        _subtree_sums(nodes, text_lengths * signals.in_furniture) / clamped_chars,
        _subtree_sums(nodes, text_lengths * signals.certainty) / clamped_chars,
        _ancestor_sums(nodes, (nodes.kind == NodeKind.ARTICLE) * link_percent),
        np.where(
            _ancestor_sums(nodes, is_secondary_article) > 0, -1, signals.certainty
        ),
    ]
    return np.array(columns, np.float32).T.copy()


def labelled_nodes(nodes: Nodes) -> tuple[np.ndarray, np.ndarray]:
    """Return training features and labels for the nodes of unambiguous pages.

    A node's label is true if it contains article text. A page is unambiguous if its markup
    identifies the article or flags all of its text as boilerplate.
    """
    signals = _compute_markup_signals(nodes)
    no_hint = np.zeros(len(nodes.kind), bool)
    is_article = _find_content_texts(nodes, signals)
    is_unambiguous = (signals.best_certainty > 0) | (
        _subtree_sums(nodes, is_article)[_page_roots(nodes)] == 0
    )
    attrs_masked = replace(
        nodes, named_content=no_hint, named_furniture=no_hint, name_bits=no_hint * 0
    )
    non_content_bits = nodes.name_bits * ~nodes.named_content
    content_masked = replace(nodes, named_content=no_hint, name_bits=non_content_bits)
    content_masked = _mask_kinds(content_masked, NodeKind.ARTICLE, NodeKind.MAIN)
    fully_masked = _mask_kinds(
        attrs_masked, NodeKind.ARTICLE, NodeKind.MAIN, NodeKind.FURNITURE
    )
    is_inline_boilerplate = _find_inline_boilerplate(nodes, signals)
    labels = _subtree_sums(nodes, is_article) > 0
    views = nodes, attrs_masked, content_masked, fully_masked
    training_masks = [
        is_unambiguous
        & (~is_inline_boilerplate | _compute_markup_signals(view).in_furniture)
        for view in views
    ]
    features = [
        node_features(view)[mask]
        for view, mask in zip(views, training_masks, strict=True)
    ]
    return np.concatenate(features), np.concatenate(
        [labels[mask] for mask in training_masks]
    )


def _find_inline_boilerplate(nodes: Nodes, signals: MarkupSignals) -> np.ndarray:
    """Flag boilerplate inside an article that cannot be recognized by its link density."""
    in_article = signals.certainty[nodes.parent] == np.maximum(
        signals.best_certainty, 1
    )
    is_prose = 2 * _subtree_sums(nodes, nodes.link_chars) < _subtree_sums(
        nodes, _text_lengths(nodes)
    )
    return _ancestor_sums(nodes, signals.in_furniture & in_article & is_prose) > 0


def _compute_markup_signals(nodes: Nodes) -> MarkupSignals:
    has_title = _subtree_sums(nodes, nodes.kind == NodeKind.TITLE) > 0
    is_tag_reliable = has_title | ~(nodes.named_furniture | _is_teaser(nodes))
    hint_masks = [
        (nodes.kind == kind) & is_tag_reliable
        for kind in (NodeKind.ARTICLE, NodeKind.MAIN)
    ]
    hint_masks.append(nodes.named_content & ~nodes.named_furniture)
    ranks = [_IN_ARTICLE, _IN_MAIN, _NAMED]
    certainty = np.select(
        [_ancestor_sums(nodes, mask) > 0 for mask in hint_masks], ranks
    )
    maybe_boilerplate = (nodes.kind == NodeKind.FURNITURE) | nodes.named_furniture
    maybe_boilerplate &= ~(
        has_title & _is_content_header(nodes, maybe_boilerplate, certainty)
    )
    is_boilerplate = maybe_boilerplate & ~_is_content_wrapper(
        nodes, maybe_boilerplate, has_title, np.select(hint_masks, ranks)
    )
    in_boilerplate = _ancestor_sums(nodes, is_boilerplate) > 0
    certainty[in_boilerplate] = 0
    best_certainty = np.zeros_like(certainty)
    roots = _page_roots(nodes)
    np.maximum.at(best_certainty, roots, certainty)
    return MarkupSignals(in_boilerplate, certainty, best_certainty[roots])


def _find_content_texts(nodes: Nodes, signals: MarkupSignals) -> np.ndarray:
    """Flag text nodes outside boilerplate that have the highest content certainty on their page."""
    has_best_certainty = signals.certainty == signals.best_certainty
    return (nodes.kind == NodeKind.TEXT) & ~signals.in_furniture & has_best_certainty


def _is_teaser(nodes: Nodes) -> np.ndarray:
    """Flag elements that start with a link and contain less than half of their page's text."""
    text_lengths = _text_lengths(nodes)
    text_node_ids = np.flatnonzero(nodes.kind == NodeKind.TEXT)
    is_link = np.append(
        nodes.link_chars[text_node_ids] == text_lengths[text_node_ids], False
    )
    subtree_chars = _subtree_sums(nodes, text_lengths)
    first_text_index = np.searchsorted(text_node_ids, np.arange(len(subtree_chars)))
    return is_link[first_text_index] & (
        2 * subtree_chars < subtree_chars[_page_roots(nodes)]
    )


def _is_content_header(
    nodes: Nodes, maybe_boilerplate: np.ndarray, certainty: np.ndarray
) -> np.ndarray:
    """Flag likely article headers: nodes inside content, before its titles and most of its text.

    A site header can also appear inside weakly hinted content, but is excluded because it contains
    nested boilerplate such as a menu.
    """
    char_offsets = sizes_to_offsets(_text_lengths(nodes))
    title_offsets = sizes_to_offsets(nodes.kind == NodeKind.TITLE)
    chars_before = char_offsets[:-1] - char_offsets[nodes.parent]
    chars_after = char_offsets[nodes.end[nodes.parent]] - char_offsets[nodes.end]
    parent_certainty = certainty[nodes.parent]
    in_content = (parent_certainty == _IN_ARTICLE) | (
        (parent_certainty > 0) & (_subtree_sums(nodes, maybe_boilerplate) == 1)
    )
    return (
        in_content
        & (chars_before < chars_after)
        & (title_offsets[:-1] == title_offsets[nodes.parent])
    )


def _is_content_wrapper(
    nodes: Nodes,
    maybe_boilerplate: np.ndarray,
    has_title: np.ndarray,
    hint_rank: np.ndarray,
) -> np.ndarray:
    """Flag elements that wrap the article, even if their tag or attributes suggest boilerplate.

    A wrapper contains an element with both a content hint and a title. An attribute-only hint must
    also cover more text than the non-link text outside all boilerplate candidates. If there is no
    such text, a content hint or a title with prose is enough.
    """
    text_lengths = _text_lengths(nodes)
    roots = _page_roots(nodes)
    boilerplate_depth = _ancestor_sums(nodes, maybe_boilerplate)
    subtree_chars = _subtree_sums(nodes, text_lengths)
    chars_outside = _subtree_sums(
        nodes, (text_lengths - nodes.link_chars) * (boilerplate_depth == 0)
    )[roots]
    is_definite_content = has_title & (
        (hint_rank > _NAMED) | ((hint_rank == _NAMED) & (subtree_chars > chars_outside))
    )
    has_definite_content = _subtree_sums(nodes, is_definite_content) > 0
    has_prose = _subtree_sums(nodes, nodes.kind == NodeKind.PARAGRAPH) > 0
    has_likely_content = (_subtree_sums(nodes, hint_rank) > 0) | (has_title & has_prose)
    is_page_wrapper = (
        (boilerplate_depth == 1)
        & (chars_outside == 0)
        & (2 * subtree_chars > subtree_chars[roots])
        & ~has_definite_content[roots]
    )
    return has_definite_content | (is_page_wrapper & has_likely_content)


def _text_lengths(nodes: Nodes) -> np.ndarray:
    return np.fromiter(map(len, nodes.texts), np.int64)


def _mask_kinds(nodes: Nodes, *kinds: NodeKind) -> Nodes:
    return replace(
        nodes, kind=np.where(np.isin(nodes.kind, kinds), NodeKind.BOX, nodes.kind)
    )


def _with_ancestors(nodes: Nodes, node_ids: np.ndarray) -> list[np.ndarray]:
    return [node_ids, nodes.parent, nodes.parent[nodes.parent]]


def _page_roots(nodes: Nodes) -> np.ndarray:
    """Return the index of each node's page root."""
    return np.maximum.accumulate(np.where(nodes.kind == NodeKind.PAGE, nodes.parent, 0))


def _subtree_sums(nodes: Nodes, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node and its descendants."""
    prefix_sums = sizes_to_offsets(values)
    return prefix_sums[nodes.end] - prefix_sums[:-1]


def _ancestor_sums(nodes: Nodes, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node and its ancestors."""
    return np.cumsum(values - np.bincount(nodes.end, values, len(values) + 1)[:-1])
