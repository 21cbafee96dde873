"""Extract the main text of web pages using a conditional random field (CRF) over each page's DOM tree.

Each node is a wrapper, content or boilerplate. Unary potentials come from the node's features, and pairwise ones
from its state and its parent's. Sum-product message passing up and down the tree gives exact marginals. Labels only
indicate which text blocks are content; element states are latent and are marginalized out during training.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.page_evidence import (
    CONTENT,
    PRIOR_EDGES,
    PRIOR_EVIDENCE,
    Forest,
    PageBatch,
)
from tallyroll.llm.page_trees import parse_page
from tallyroll.llm.rows import bounded_sample
from tallyroll.llm.segments import to_binary_array, from_binary_array
from tallyroll.llm.tasks import (
    BroadcastModel,
    make_chunked_udf,
    make_struct_array,
    sanitize_text,
    with_struct_fields,
)

_CHUNK_BYTES = 1 << 20
_STEPS, _LEARNING_RATE = 30, 0.1
_EXCLUDED_LOG_POTENTIAL = -1e3


class ContentModel(NamedTuple):
    """CRF log-potentials: `evidence` per (feature, state) and `edges` per (parent state, child state)."""

    evidence: np.ndarray
    edges: np.ndarray

    def marginals(
        self, forest: Forest, potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state probabilities and the expected edge count for each pair of states."""
        subtree_scores = potentials.copy()
        conditional_probs = np.zeros((len(potentials), *self.edges.shape))
        for level in forest.levels[:0:-1]:
            joint_scores = self.edges + subtree_scores[level][:, None, :]
            messages = np.logaddexp.reduce(joint_scores, axis=2)
            conditional_probs[level] = np.exp(joint_scores - messages[:, :, None])
            np.add.at(subtree_scores, forest.parents[level], messages)
        probs = np.exp(
            subtree_scores - np.logaddexp.reduce(subtree_scores, axis=1, keepdims=True)
        )
        edge_counts = np.zeros_like(self.edges)
        for level in forest.levels[1:]:
            edge_probs = (
                probs[forest.parents[level]][:, :, None] * conditional_probs[level]
            )
            probs[level] = edge_probs.sum(axis=1)
            edge_counts += edge_probs.sum(axis=0)
        return probs, edge_counts


def _parse_pages(html: pa.Array) -> PageBatch:
    return PageBatch([parse_page(page) for page in html.to_pylist()])


def _build_training_examples(html: pa.Array, main_texts: pa.Array) -> pa.Array:
    """Pack each page as one row per node: parent, depth, label (1 content, -1 non-content, 0 unknown) and features."""
    pages = _parse_pages(html)
    is_marked_content = pages.marked_content()
    labels = np.zeros(len(pages.nodes))
    for start, end, main_text in zip(
        pages.bounds, pages.bounds[1:], main_texts.to_pylist()
    ):
        if main_text is not None:
            blocks = {" ".join(block.split()) for block in main_text.split("\n\n")}
            labels[start:end] = [
                1 if node.text in blocks else -1 for node in pages.nodes[start:end]
            ]
        elif is_marked_content[start:end].any():
            labels[start:end] = np.where(is_marked_content[start:end], 1, -1)
    rows = np.column_stack(
        [pages.parents, pages.depths, labels * pages.is_text, pages.features()]
    ).astype(np.float32)
    return to_binary_array(rows.ravel(), pages.bounds * rows.shape[1]).cast(pa.binary())


def fit_content_model(
    pages: DataFrame,
    html_column: str = "html",
    label_column: str | None = None,
    sample_size: int = 400,
    max_nodes: int = 4000,
    prior_pages: float = 200,
) -> ContentModel:
    """Fit the CRF on at most `sample_size` distinct pages, skipping those with more than `max_nodes` nodes.

    `label_column` holds the ground-truth main text. Pages without it are labelled from their <article> or <main>
    markup if present, and otherwise provide no training signal. The built-in prior has the weight of `prior_pages`
    pages, so its values are retained when the sample is empty or a feature never occurs.
    """
    label = F.col(label_column) if label_column else F.lit(None)
    labelled = pages.select(
        sanitize_text(html_column).alias("html"), label.cast("string").alias("label")
    )
    packed = make_chunked_udf(_build_training_examples, "binary", _CHUNK_BYTES)(
        "html", "label"
    ).alias("nodes")
    row_width = 3 + len(PRIOR_EVIDENCE)
    sample = bounded_sample(labelled, sample_size, "html").select(packed)
    sample = sample.filter(F.length("nodes") <= 4 * row_width * max_nodes)
    values, bounds = from_binary_array(
        sample.toArrow().sort_by("nodes")["nodes"].combine_chunks(), np.float32
    )
    rows = values.reshape(-1, row_width).astype(float)
    page_count = len(bounds) - 1
    forest = Forest.of(*rows[:, :2].T.astype(int), bounds // row_width)
    labels = rows[:, 2:3]
    features = rows[:, 3:]
    label_mask = _EXCLUDED_LOG_POTENTIAL * (
        labels * np.where(np.arange(len(PRIOR_EDGES)) == CONTENT, 1, -1) < 0
    )

    prior = ContentModel(np.array([*PRIOR_EVIDENCE.values()]), np.array(PRIOR_EDGES))
    model = ContentModel(*(weights.copy() for weights in prior))
    for _ in range(_STEPS):
        free, free_edges = model.marginals(forest, features @ model.evidence)
        clamped, clamped_edges = model.marginals(
            forest, features @ model.evidence + label_mask
        )
        for weights, prior_mean, grad in zip(
            model, prior, (features.T @ (clamped - free), clamped_edges - free_edges)
        ):
            regularized_grad = (grad - prior_pages * (weights - prior_mean)) / max(
                page_count, prior_pages, 1
            )
            weights += np.clip(_LEARNING_RATE * regularized_grad, -0.5, 0.5)
    return model


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    html_column: str = "html",
    threshold: float = 0.5,
) -> DataFrame:
    """Add the main `text` extracted from each full page, and its length in code points as `n_chars`.

    Keeps blocks whose content probability is strictly greater than `threshold`. Character references are decoded,
    whitespace is collapsed, and blocks are separated by a blank line. Malformed HTML is parsed on a best-effort
    basis. Pages that are null, empty or have no content yield an empty string.
    """
    broadcast_model = BroadcastModel(pages.sparkSession, model)

    def extract_chunk(html: pa.Array) -> pa.Array:
        parsed = _parse_pages(html)
        probs, _ = broadcast_model.value.marginals(
            parsed.forest, parsed.features() @ broadcast_model.value.evidence
        )
        texts = pa.array(parsed.texts(probs[:, CONTENT] > threshold), pa.string())
        return make_struct_array(
            text=texts, n_chars=pc.utf8_length(texts).cast(pa.int64())
        )

    return with_struct_fields(
        pages,
        make_chunked_udf(extract_chunk, "text string, n_chars long", _CHUNK_BYTES)(
            sanitize_text(html_column)
        ),
    )
