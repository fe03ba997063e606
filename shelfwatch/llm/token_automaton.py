"""A deterministic finite automaton (DFA) accepting exactly the token sequences BPE can produce.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (CIAA 2024).
The DFA starts as one state with a self-loop for every byte. Each merge ``(u, v)`` then:

* adds a transition labelled ``uv`` from the start to the end of every path ``u v``;
* redirects transitions labelled ``u`` to a new copy of their target with no transition on ``v``.

Transitions with the same label share a target, and most states allow most labels. The transition
table therefore stores one target per label and, per state, the ranges of disallowed labels.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np

from shelfwatch.llm.words import Ragged

Merge = tuple[bytes, bytes]

_START_STATE = 0
_END_OF_WORD = 256

# Sentinel that selects the extra last entry of every label-indexed table.
_NO_LABEL = -1

# With this many words or fewer, a vectorized step is slower than stepping each word separately.
_MIN_VECTORIZED_WORDS = 24


class TokenAutomaton:
    """A BPE tokenization DFA built from ``token_ids`` and ``merges`` (highest priority first)."""

    def __init__(self, token_ids: Mapping[bytes, int], merges: Sequence[Merge]):
        alphabet = [token for token in token_ids if len(token) == 1]
        label_ids, range_ends = _number_labels(alphabet, merges)
        # A state is (ID, disallowed label ranges). It is freed once no transition targets it.
        start = _START_STATE, array("I")
        targets = dict.fromkeys(alphabet, start)
        for new_state, ((left, right), range_end) in enumerate(
            zip(merges, range_ends), _START_STATE + 1
        ):
            if left not in targets or right not in targets:
                continue
            _, gaps = targets[left]
            if bisect_right(gaps, label_ids[right]) % 2:
                continue
            targets[left + right] = targets[right]
            targets[left] = new_state, _add_range(gaps, label_ids[right], range_end)

        # The transition for (state, label) has flat index ``state * n_labels + label``.
        n_labels = len(label_ids)
        index_dtype = np.min_scalar_type((len(merges) + 1) * n_labels)
        gaps_by_state = dict([start, *targets.values()])
        bounds = (
            state * n_labels + bound
            for state in sorted(gaps_by_state)
            for bound in gaps_by_state[state]
        )
        self._gaps = np.fromiter(bounds, index_dtype)
        self._trie = _LabelTrie({label: label_ids[label] for label in targets})
        label_tables = np.zeros((3, n_labels + 1), np.intp)
        for label, (state, _) in targets.items():
            label_tables[:, label_ids[label]] = (
                token_ids[label],
                len(label),
                state * n_labels,
            )
        self._token, self._length, self._target_row = label_tables

    def encode(self, words: Ragged) -> Ragged:
        """Encode each word as the token IDs along its unique path from the start state.

        All words advance in vectorized steps, trying the longest match first and backtracking on
        failure. Each prefix of a word also has a unique path, so no position is entered twice and
        the running time is linear in the word length.
        """
        symbols = np.insert(
            words.values.astype(np.int16), words.offsets[1:], _END_OF_WORD
        )
        starts = words.offsets + np.arange(len(words) + 1)
        longest_match = self._trie.longest_from(symbols)
        if np.count_nonzero(longest_match == _NO_LABEL) > len(words):
            raise ValueError(
                f"the vocabulary lacks byte {symbols[longest_match == _NO_LABEL].min()}"
            )

        # Each transition is recorded at its last byte, so the slot before a word is always empty.
        path = np.full(len(symbols), _NO_LABEL)
        pos = starts[:-1][words.counts > 0]
        label = longest_match[pos]
        while len(pos) > _MIN_VECTORIZED_WORDS:
            pos, label = self._step(longest_match, path, pos, label)
        for cursor in zip(pos.tolist(), label.tolist()):
            self._finish(longest_match.data, path.data, *cursor)
        ends = np.flatnonzero(path != _NO_LABEL)
        return Ragged(
            self._token[path[ends]].astype(np.int32), ends.searchsorted(starts)
        )

    def _step(
        self,
        longest_match: np.ndarray,
        path: np.ndarray,
        pos: np.ndarray,
        label: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Try one transition per word; return the positions and next labels of unfinished words."""
        prev_label = path[pos - 1]
        backtrack = label == _NO_LABEL
        flat_idx = (self._target_row[prev_label] + label).astype(self._gaps.dtype)
        advance = ~backtrack & (self._gaps.searchsorted(flat_idx, "right") & 1 == 0)
        path[pos[backtrack] - 1] = _NO_LABEL
        pos = pos + advance * self._length[label] - backtrack * self._length[prev_label]
        path[pos[advance] - 1] = label[advance]
        label = np.where(
            advance,
            longest_match[pos],
            self._trie.shorter[np.where(backtrack, prev_label, label)],
        )
        unfinished = np.flatnonzero(longest_match[pos] != _NO_LABEL)
        return pos[unfinished], label[unfinished]

    def _finish(
        self, longest_match: memoryview, path: memoryview, pos: int, label: int
    ) -> None:
        """Finish encoding one word in a scalar loop once too few words remain to vectorize."""
        gaps = self._gaps.data
        rows = self._target_row.data
        length = self._length.data
        shorter = self._trie.shorter.data
        while longest_match[pos] != _NO_LABEL:
            prev_label = path[pos - 1]
            if label == _NO_LABEL:
                path[pos - 1] = _NO_LABEL
                pos = pos - length[prev_label]
                label = shorter[prev_label]
            elif bisect_right(gaps, rows[prev_label] + label) % 2:
                label = shorter[label]
            else:
                pos += length[label]
                path[pos - 1], label = label, longest_match[pos]


class _LabelTrie:
    """A double-array trie for finding the labels that match at each position in a batch of words.

    A node's child for a byte is ``base + byte``, provided that entry's parent is the node itself.
    ``shorter`` maps each label to its longest proper prefix that is also a label.
    """

    def __init__(self, label_ids: Mapping[bytes, int]):
        base, parent, longest_match = tables = [array("i") for _ in range(3)]

        def add_nodes(count: int) -> None:
            for table, fill_value in zip(tables, (0, -1, _NO_LABEL)):
                table.extend([fill_value] * count)

        self.shorter = np.full(max(label_ids.values()) + 2, _NO_LABEL)
        add_nodes(_END_OF_WORD)
        stack = [(0, 0, sorted(label_ids))]
        while stack:
            node, depth, labels = stack.pop()
            if len(labels[0]) == depth:
                label_id = label_ids[labels.pop(0)]
                self.shorter[label_id], longest_match[node] = (
                    longest_match[node],
                    label_id,
                )
            if labels:
                base[node] = len(base) - labels[0][depth]
                add_nodes(labels[-1][depth] - labels[0][depth] + 1)
            for byte, child_labels in groupby(labels, itemgetter(depth)):
                child = base[node] + byte
                parent[child], longest_match[child] = node, longest_match[node]
                stack.append((child, depth + 1, list(child_labels)))
        add_nodes(_END_OF_WORD)
        self._base, self._parent, self._longest = map(np.array, tables)

    def longest_from(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest label starting at each position. Words must end in ``_END_OF_WORD``."""
        deepest_node = np.zeros(len(symbols), np.int32)
        pos = np.arange(len(symbols))
        node = deepest_node.copy()
        depth = 0
        while len(pos):
            child = self._base.take(node) + symbols[depth:].take(pos)
            matched_idx = np.flatnonzero(self._parent.take(child) == node)
            pos = pos[matched_idx]
            node = child[matched_idx]
            depth = depth + 1
            deepest_node[pos] = node
        return self._longest.take(deepest_node)


def _number_labels(
    alphabet: Sequence[bytes], merges: Sequence[Merge]
) -> tuple[dict[bytes, int], list[int]]:
    """Assign label IDs so each merge disallows one contiguous range; return the IDs and range ends.

    A state that disallows ``v`` also disallows later labels that extend ``v`` to the right. These
    are numbered directly after ``v``, most recent first, each followed by its own descendants.
    """
    subtree_size = dict.fromkeys(alphabet, 1)
    for left, right in merges:
        if (
            left not in subtree_size
            or right not in subtree_size
            or left + right in subtree_size
        ):
            raise ValueError(
                f"merge {left!r} + {right!r} must make a new token of earlier ones"
            )
        subtree_size[left + right] = 1
    offset_from_parent, range_sizes = {}, []
    for left, right in reversed(merges):
        offset_from_parent[left + right] = subtree_size[left]
        subtree_size[left] += subtree_size[left + right]
        range_sizes.append(subtree_size[right])

    label_ids, next_id = {}, 0
    for byte in alphabet:
        label_ids[byte] = next_id
        next_id += subtree_size[byte]
    for left, right in merges:
        label_ids[left + right] = label_ids[left] + offset_from_parent[left + right]
    return label_ids, [
        label_ids[right] + size for (_, right), size in zip(merges, range_sizes[::-1])
    ]


def _add_range(bounds: array, start: int, end: int) -> array:
    """Merge ``[start, end)`` into a set of disjoint ranges stored as sorted bounds."""
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, end)
    new_bounds = [bound for bound, idx in ((start, lo), (end, hi)) if idx % 2 == 0]
    return bounds[:lo] + array("I", new_bounds) + bounds[hi:]
