"""Per-tile matching for the Jaccard join. A tile holds a bounded number of rows of `id` and packed `shingles`."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyroll.llm.segments import from_binary_array
from tallyroll.llm.shingles import IncidenceMatrix, count_overlaps
from tallyroll.operators.components import contract_to_stars

LINK_SCHEMA = "left_id long, right_id long, overlap long, jaccard double"
STAR_SCHEMA = "id long, root long"
ANCHORED_STAR_SCHEMA = f"{STAR_SCHEMA}, is_anchored boolean"


@dataclass(frozen=True)
class TileMatcher:
    threshold: Fraction

    def _between(self, left: pa.Table, right: pa.Table) -> pa.Table:
        """Return the pairs of distinct documents whose Jaccard similarity meets the threshold."""
        matrices = [
            IncidenceMatrix(
                *from_binary_array(side["shingles"].combine_chunks(), np.uint64)
            )
            for side in (left, right)
        ]
        left_ids = left["id"].to_numpy()
        right_ids = right["id"].to_numpy()
        overlap = count_overlaps(*matrices)
        union = np.add.outer(matrices[0].sizes(), matrices[1].sizes()) - overlap
        meets_threshold = (
            self.threshold.denominator * overlap >= self.threshold.numerator * union
        )
        match_indices = np.nonzero(meets_threshold & (left_ids[:, None] != right_ids))
        min_ids, max_ids = np.sort(
            [left_ids[match_indices[0]], right_ids[match_indices[1]]], axis=0
        )
        overlap = overlap[match_indices]
        union = union[match_indices]
        return pa.table(
            {
                "left_id": min_ids,
                "right_id": max_ids,
                "overlap": overlap,
                "jaccard": overlap / union,
            }
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return matches between the probe rows (`is_guest`) and the remaining rows, as `LINK_SCHEMA`."""
        is_probe = tile["is_guest"].to_numpy()
        return self._between(tile.filter(is_probe), tile.filter(~is_probe))

    def connect(self, tile: pa.Table) -> pa.Table:
        """Contract the edges from `links` into star graphs (`STAR_SCHEMA`), with at most one row per document."""
        edges = self.links(tile)
        return pa.table(
            list(
                contract_to_stars(
                    edges["left_id"].to_numpy(), edges["right_id"].to_numpy()
                )
            ),
            ["id", "root"],
        )

    def connect_within(self, block: pa.Table) -> pa.Table:
        """Return each row's component root within the block and whether it is connected to the `is_anchor` row."""
        edges = self._between(block, block)
        ids = np.sort(block["id"].to_numpy())
        matched_ids, matched_roots = contract_to_stars(
            edges["left_id"].to_numpy(), edges["right_id"].to_numpy()
        )
        roots = ids.copy()
        roots[np.searchsorted(ids, matched_ids)] = matched_roots
        anchor_id = block["id"].to_numpy()[block["is_anchor"].to_numpy()]
        return pa.table(
            {
                "id": ids,
                "root": roots,
                "is_anchored": roots == roots[np.searchsorted(ids, anchor_id)],
            }
        )
