"""Per-task recommendation scoring for a block of products and the baskets of all their buyers.

A basket is a sorted array of items. Each item is encoded as `code - (owners << 32)`, where `code`
is the product's index in id order and `owners` is its buyer count, so baskets sort by descending
popularity.

This module is pickled by value for the executors, so it must not import the rest of the package.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_CODE_MASK = 2**32 - 1


@dataclass(frozen=True)
class BasketBlocks:
    """Scores recommendations per block. Products are partitioned by `code % blocks`, except hot keys in `crowded`."""

    blocks: int
    crowded: Sequence[int]
    all_purchases: int
    discount: float
    n: int

    def best(self, baskets: pa.Table) -> pa.Table:
        """Return `code` and `score` for each customer's top `n` unpurchased products, based on purchases in this block."""
        item_lists = baskets["items"].combine_chunks()
        items = item_lists.flatten().to_numpy()
        sizes = item_lists.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        codes = items & _CODE_MASK
        block_indices = np.flatnonzero(
            codes % self.blocks == baskets["block"][0].as_py()
        )
        block_indices = block_indices[~np.isin(codes[block_indices], self.crowded)]
        block_indices = block_indices[np.argsort(codes[block_indices], kind="stable")]
        buyers_by_product = np.split(
            np.searchsorted(starts, block_indices, "right") - 1,
            np.flatnonzero(np.diff(codes[block_indices])) + 1,
        )
        candidates = (
            self._through_product(buyers, items, starts, sizes)
            for buyers in buyers_by_product
        )
        customer, code, score = map(np.concatenate, zip(*candidates))

        order = np.lexsort((code, -score, customer))
        order = order[
            np.sort(np.unique((customer << 32 | code)[order], return_index=True)[1])
        ]
        customers, counts = np.unique(customer[order], return_counts=True)
        order = order[_offsets_within_groups(counts) < self.n]
        offsets = pa.array(
            np.append(0, np.cumsum(np.minimum(counts, self.n))), pa.int32()
        )
        return pa.table(
            {
                "customer_id": baskets["customer_id"].take(customers),
                "code": pa.ListArray.from_arrays(offsets, code[order].astype(np.int32)),
                "score": pa.ListArray.from_arrays(offsets, score[order]),
            }
        )

    def _through_product(
        self,
        buyers: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (buyer, code, score) for each buyer's top `n` unpurchased products, by co-occurrence with one product."""
        top_buyer = buyers[sizes[buyers].argmax()]
        other_buyers = buyers[buyers != top_buyer]
        largest_basket = items[starts[top_buyer] : starts[top_buyer] + sizes[top_buyer]]
        other_sizes = sizes[other_buyers]
        other_items = items[
            starts[other_buyers].repeat(other_sizes)
            + _offsets_within_groups(other_sizes)
        ]
        candidates, inverse = np.unique(
            np.append(
                other_items, largest_basket[: other_sizes.max(initial=0) + self.n]
            ),
            return_inverse=True,
        )
        inverse = inverse[: len(other_items)]
        in_largest_basket = (
            largest_basket.take(largest_basket.searchsorted(candidates), mode="clip")
            == candidates
        )
        cooccurrences = (
            np.bincount(inverse, minlength=len(candidates)) + in_largest_basket
        )
        code = candidates & _CODE_MASK
        score = -(candidates >> 32) / self.all_purchases + (
            cooccurrences - self.discount
        ) / len(buyers)
        order = np.lexsort((code, -score))

        # For each remaining buyer, scan the ranking just deep enough to include `n` unpurchased products.
        scan_depths = np.minimum(other_sizes + self.n, len(candidates))
        scan_starts = scan_depths.cumsum() - scan_depths
        ranks = order.argsort()[inverse]
        is_new = np.ones(scan_depths.sum(), bool)
        is_new[
            (scan_starts.repeat(other_sizes) + ranks)[
                ranks < scan_depths.repeat(other_sizes)
            ]
        ] = False
        new_prefix_sum = is_new.cumsum() - is_new
        is_selected = is_new & (
            new_prefix_sum - new_prefix_sum[scan_starts].repeat(scan_depths) < self.n
        )
        top_buyer_selected = order[~in_largest_basket[order]][: self.n]
        selected = np.append(
            order[_offsets_within_groups(scan_depths)[is_selected]], top_buyer_selected
        )
        return (
            np.append(
                other_buyers.repeat(scan_depths)[is_selected],
                np.full(len(top_buyer_selected), top_buyer),
            ),
            code[selected],
            score[selected],
        )


def _offsets_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - (sizes.cumsum() - sizes).repeat(sizes)
