"""Suffix sorting for repetitive text using prefix-free parsing (Boucher et al., 2019).

Windows whose rolling hash is 0 modulo a small number split the text into phrases that overlap by
one window. Repeated passages are split identically, so they add nothing to the phrase dictionary.
No phrase suffix longer than a window is a prefix of another. Text suffixes are therefore ordered
by the suffix array of the dictionary, with ties broken by the suffix array of the parse.
"""

import numpy as np

from epitherm.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    to_binary_array,
    run_start_mask,
    sliding_uint64,
    lengths_to_offsets,
    lengths_to_segment_ids,
)

TRIGGER_BYTES = 8
TRIGGER_MODULUS = 24


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every ``width``-byte window, vectorized. All-zero windows hash to 0."""
    if width == 1:
        return data * GOLDEN_GAMMA
    half_width = width // 2
    num_windows = max(0, len(data) - width + 1)
    half_hashes = rolling_hashes(data, half_width)
    hashes = half_hashes[:num_windows] * np.uint64(
        pow(int(GOLDEN_GAMMA), half_width, 1 << 64)
    )
    hashes += half_hashes[half_width : half_width + num_windows]
    return (hashes + data[width - 1 :]) * GOLDEN_GAMMA if width % 2 else hashes


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _rank_strings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Rank strings, none of which may be a proper prefix of another. Equal strings share a rank.

    Each pass sorts the strings that are still tied by as many additional bytes as fit in one sort key.
    """
    windows = sliding_uint64(text)
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    sort_positions = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    depth = 0
    while len(tied):
        width = (64 - int(group_ids[-1]).bit_length()) // 8
        next_bytes = (
            windows[starts[tied] + depth]
            & LOW_BYTE_MASKS[np.minimum(lengths[tied] - depth, width)]
        )
        keys = group_ids << 8 * width % 64 | next_bytes.byteswap() >> 64 - 8 * width
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        depth = depth + width
        ranks[tied] = np.maximum.accumulate(sort_positions * is_run_start)
        unresolved = np.flatnonzero(
            ~(is_run_start & np.roll(is_run_start, -1)) & (lengths[tied] > depth)
        )
        tied = tied[unresolved]
        sort_positions = sort_positions[unresolved]
        group_ids = np.cumsum(is_run_start[unresolved], dtype=np.uint64)
    return ranks


def _rank_parse_suffixes(
    phrase_ranks: np.ndarray, triggers: np.ndarray, depth: int
) -> np.ndarray:
    """Rank the parse's suffixes from 1, using prefix doubling until the compared phrases span ``depth`` bytes."""
    ranks = _dense_ranks(phrase_ranks) + 1
    prefix_len = 1
    while (
        prefix_len < len(ranks)
        and (triggers[prefix_len:] - triggers[:-prefix_len]).min() < depth
    ):
        next_ranks = np.append(ranks[prefix_len:], np.zeros(prefix_len, np.int64))
        ranks = _dense_ranks(ranks * (len(ranks) + 1) + next_ranks) + 1
        prefix_len = 2 * prefix_len
    return ranks


def suffix_order(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Return the permutation that sorts ``positions`` by the ``depth`` bytes of ``data`` starting at each."""
    text = np.pad(data, TRIGGER_BYTES)
    positions = positions + TRIGGER_BYTES
    triggers = np.flatnonzero(
        (rolling_hashes(text, TRIGGER_BYTES) >> 32).astype(np.uint32) % TRIGGER_MODULUS
        == 0
    )
    body_ids = (
        to_binary_array(text, triggers)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    end_window_ids = _dense_ranks(sliding_uint64(text)[triggers[1:]])
    _, first_occurrences, parse = np.unique(
        body_ids * len(triggers) + end_window_ids,
        return_index=True,
        return_inverse=True,
    )

    # The dictionary has one entry per byte of each distinct phrase, excluding its trailing window.
    phrase_sizes = np.diff(triggers)
    entry_offsets = lengths_to_offsets(phrase_sizes[first_occurrences])
    parse_indices = lengths_to_segment_ids(phrase_sizes)[positions]
    entries = (entry_offsets[parse] - triggers[:-1])[parse_indices] + positions
    is_needed = np.zeros(entry_offsets[-1], bool)
    is_needed[entries] = is_needed[entry_offsets[:-1]] = True
    needed_entries = np.flatnonzero(is_needed)
    phrase_ids = lengths_to_segment_ids(phrase_sizes[first_occurrences])[needed_entries]
    starts = (triggers[first_occurrences] - entry_offsets[:-1])[
        phrase_ids
    ] + needed_entries
    lengths = np.minimum(
        entry_offsets[phrase_ids + 1] - needed_entries + TRIGGER_BYTES, depth
    )

    dictionary_ranks = np.zeros(len(is_needed), np.int64)
    dictionary_ranks[needed_entries] = _rank_strings(text, starts, lengths)
    parse_ranks = np.append(
        _rank_parse_suffixes(dictionary_ranks[entry_offsets[parse]], triggers, depth), 0
    )
    return np.argsort(
        dictionary_ranks[entries] * len(parse_ranks) + parse_ranks[parse_indices + 1]
    )
