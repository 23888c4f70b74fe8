"""Exact Jaccard similarity join between two blocks of sets, with one block indexed in a prefix tree."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ticketloom.llm.buffers import lengths_to_segment_ids


class TokenSets(NamedTuple):
    """Concatenated token sets, each sorted ascending. `sizes` also counts tokens omitted because they match nothing."""

    tokens: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray


@dataclass
class _Node:
    edge: np.ndarray
    most_remaining: int
    least_size: int
    first_set: int
    children: list["_Node"] = field(default_factory=list)


def similar_sets(
    indexed: TokenSets, probes: TokenSets, threshold_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each indexed set that has matches, with the probes whose similarity is at least `threshold_percent`.

    All probes traverse the tree together, so their overlap with a prefix is computed once for all sets below it. A
    probe is pruned from a subtree when it could not reach the threshold even if all remaining tokens on either side
    matched.
    """
    vocabulary, ranks = np.unique(
        np.append(indexed.tokens, probes.tokens), return_inverse=True
    )
    indexed_ranks, probe_ranks = np.split(ranks, [len(indexed.tokens)])
    token_probe_ids = lengths_to_segment_ids(np.diff(probes.offsets))
    membership = np.zeros((len(vocabulary), len(probes.sizes)), bool)
    membership[probe_ranks, token_probe_ids] = True
    probe_token_keys = token_probe_ids * len(vocabulary) + probe_ranks

    all_probes = np.arange(len(probes.sizes))
    stack = [
        (
            _build_prefix_tree(indexed._replace(tokens=indexed_ranks)),
            all_probes,
            np.zeros_like(all_probes),
            -1,
        )
    ]
    while stack:
        node, candidates, overlap, last_token = stack.pop()
        overlap = (
            overlap + membership[node.edge].sum(axis=0, dtype=np.int32)[candidates]
        )
        last_token = node.edge[-1] if len(node.edge) else last_token
        suffix_starts = np.searchsorted(
            probe_token_keys, candidates * len(vocabulary) + last_token, "right"
        )
        max_overlap = overlap + np.minimum(
            probes.offsets[candidates + 1] - suffix_starts, node.most_remaining
        )
        can_match = (100 + threshold_percent) * max_overlap >= threshold_percent * (
            probes.sizes[candidates] + node.least_size
        )
        if can_match.any():
            stack.extend(
                (child, candidates[can_match], overlap[can_match], last_token)
                for child in node.children
            )
            if not node.children:
                yield node.first_set, candidates[can_match]


def _build_prefix_tree(sets: TokenSets) -> _Node:
    """Build a path-compressed prefix tree (radix tree) in which every set has its own leaf."""
    paths = np.split(sets.tokens, sets.offsets[1:-1])
    order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
    lcp_lengths = np.array(
        [
            _common_prefix_length(paths[left], paths[right])
            for left, right in pairwise(order)
        ],
        np.int64,
    )
    lengths = np.diff(sets.offsets)[order]
    sizes = sets.sizes[order]

    roots: list[_Node] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, low, high, depth = stack.pop()
        split_depth = lcp_lengths[low : high - 1].min(initial=lengths[low])
        node = _Node(
            paths[order[low]][depth:split_depth],
            lengths[low:high].max() - split_depth,
            sizes[low:high].min(),
            order[low],
        )
        siblings.append(node)
        if high - low > 1:
            boundaries = [
                low,
                *(low + 1 + np.flatnonzero(lcp_lengths[low : high - 1] == split_depth)),
                high,
            ]
            stack.extend(
                (node.children, start, stop, split_depth)
                for start, stop in pairwise(boundaries)
            )
    return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
