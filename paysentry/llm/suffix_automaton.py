"""Count the phrases in a greedy longest-match parse of texts against a reference text."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from paysentry.llm.batches import to_binary_buffers, expand_run_lengths

# Texts are split into segments of this size for vectorised parsing. Phrases never cross segments.
SEGMENT_BYTES = 256

_PADDING, _UNSEEN = 0, 1


class SuffixAutomaton:
    """Minimal automaton accepting every substring of a reference text that has no NUL bytes.

    On a mismatch, the transition table starts a new phrase and flags this in the entry's low bit.
    """

    def __init__(self, reference: bytes):
        alphabet = sorted(set(reference))
        self._columns = np.full(256, _UNSEEN, np.uint8)
        self._columns[0] = _PADDING
        self._columns[alphabet] = np.arange(len(alphabet)) + 2
        width = len(alphabet) + 2

        transitions = _build_transitions(reference)
        state, _ = expand_run_lengths(np.array([len(edges) for edges in transitions]))
        column = self._columns[[byte for edges in transitions for byte in edges]]
        table = np.zeros((len(transitions), width), np.int32)
        table[state, column] = [
            2 * width * target for edges in transitions for target in edges.values()
        ]
        table[0] += 1
        table = np.where(table > 0, table, table[0])
        table[:, _PADDING] = 0
        self._moves = table.ravel()

    def phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in each segment, given as a zero-padded column of bytes."""
        row_offset, count = np.zeros((2, segments.shape[1]), np.int32)
        for current_bytes in segments:
            transition = self._moves.take(
                row_offset + self._columns.take(current_bytes)
            )
            count += transition & 1
            row_offset = transition >> 1
        return count


def count_phrases(texts: pa.Array, automata: Sequence[SuffixAutomaton]) -> np.ndarray:
    """Count greedy-parse phrases per text and automaton. An unseen byte counts as one phrase."""
    data, offsets = to_binary_buffers(texts)
    lengths = np.diff(offsets)
    text_idx, segment_idx = expand_run_lengths(-(-lengths // SEGMENT_BYTES))
    segments = np.zeros((len(text_idx), SEGMENT_BYTES), np.uint8)
    segments[
        np.arange(SEGMENT_BYTES)
        < (lengths[text_idx] - segment_idx * SEGMENT_BYTES)[:, None]
    ] = data
    segments = np.ascontiguousarray(segments.T)
    return np.stack(
        [np.bincount(text_idx, a.phrases(segments), len(texts)) for a in automata],
        axis=1,
    )


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction of Blumer et al. (1985)."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_link[state]
    return transitions
