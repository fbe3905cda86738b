"""Main content extraction from web pages, using boosted trees to classify DOM nodes.

The model predicts the log-odds that a node contains article content. These scores are decoded per
page into the most likely selection that satisfies two constraints: a node is kept only if its
parent is kept, and an element is kept only if at least one of its children is kept.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, pmod, xxhash64

from eventlens.llm.batches import (
    Columns,
    matrix_to_binary,
    flatten_bytes,
    map_batches,
    apply_arrow_udf,
    split_batches,
)
from eventlens.llm.boosted_trees import BoostedTrees
from eventlens.llm.documents import valid_text
from eventlens.llm.dom import NodeKind, Nodes
from eventlens.llm.dom_features import labelled_nodes, node_features
from eventlens.llm.page_layouts import generate_synthetic_pages

_SYNTHETIC_PAGE_COUNT = 800
_TREES, _DEPTH = 60, 5


@dataclass(frozen=True)
class ArticleExtractor:
    """Removes boilerplate: menus, headers, footers, sidebars, notices, ads, forms and comments."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        sample_pages: int = 500,
        max_nodes: int = 50_000,
        seed: int = 0,
    ) -> Self:
        """Train on the markup of about ``sample_pages`` pages, plus synthetic layouts.

        Pages are sampled by hash from the whole table, and at most ``max_nodes`` of their
        labelled nodes are collected to the driver.
        """
        sample_modulus = max(1, math.ceil(pages.count() / sample_pages))
        html = pages.select(valid_text("html").alias("html"))
        sampled_html = html.filter(
            pmod(xxhash64(lit(seed), "html"), lit(sample_modulus)) == 0
        ).distinct()
        labelled = map_batches(sampled_html, _label, "features binary, label boolean")
        sample = (
            labelled.orderBy(xxhash64("features", "label")).limit(max_nodes).toArrow()
        )

        features, labels = labelled_nodes(
            Nodes.parse(generate_synthetic_pages(_SYNTHETIC_PAGE_COUNT, seed))
        )
        sample_features = flatten_bytes(sample["features"].combine_chunks())[0].view(
            np.float32
        )
        features = np.concatenate(
            [features, sample_features.reshape(-1, features.shape[1])]
        )
        labels = np.concatenate([labels, sample["label"].to_numpy()])
        return cls(BoostedTrees.fit(features, labels, _TREES, _DEPTH, seed))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return each row's ``page_id``, ``url``, main ``text`` and ``n_chars`` (in code points).

        Character references are decoded, whitespace is collapsed, and text blocks are joined with
        a single space. Null or empty HTML, or a page with no article, produces empty text.
        Each page is parsed independently and in full, regardless of length, depth, id or
        malformed markup. Empty input returns no rows. No shuffle is required.
        """
        broadcast_extractor = pages.sparkSession.sparkContext.broadcast(self)

        def extract_batch(html: pa.Array) -> Columns:
            return {"text": broadcast_extractor.value.main_texts(html.to_pylist())}

        text = apply_arrow_udf(valid_text("html"), extract_batch, "text string")[
            "text"
        ].alias("text")
        extracted = pages.select("page_id", "url", text)
        return extracted.withColumn("n_chars", length("text").cast("long"))

    def main_texts(self, pages: list[str]) -> list[str]:
        """Extract the main text of each page."""
        nodes = Nodes.parse(pages)
        keep_mask = select_content_nodes(
            nodes, self.trees.log_odds(node_features(nodes))
        )
        offsets = [
            *np.flatnonzero(nodes.kind == NodeKind.PAGE).tolist(),
            len(keep_mask),
        ]
        blocks = (
            compress(nodes.texts[start:end], keep_mask[start:end])
            for start, end in pairwise(offsets)
        )
        return [" ".join(filter(None, texts)) for texts in blocks]


def select_content_nodes(nodes: Nodes, log_odds: np.ndarray) -> list[bool]:
    """Return the node mask that maximizes total log-odds, using dynamic programming on the tree.

    The bottom-up pass computes each node's best subtree gain: its own gain plus all positive child
    gains, or the highest child gain if none is positive. The top-down pass applies those choices.
    """
    parents = nodes.parent.tolist()
    gains = log_odds.tolist()
    best_gain = np.where(nodes.kind == NodeKind.TEXT, 0, -np.inf).tolist()
    best_child = [None] * len(parents)
    for node in reversed(range(len(parents))):
        parent = parents[node]
        gains[node] += min(best_gain[node], 0)
        if parent != node:
            gains[parent] += max(gains[node], 0)
            if gains[node] >= best_gain[parent]:
                best_gain[parent], best_child[parent] = gains[node], node

    keep_mask = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        keep_mask[node] = keep_mask[parent] and (
            keep_mask[node] or best_child[parent] == node
        )
    return keep_mask


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, "html"):
        features, labels = labelled_nodes(Nodes.parse(batch["html"].to_pylist()))
        yield {"features": matrix_to_binary(features), "label": labels}
