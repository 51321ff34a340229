"""Edit distance threshold checks, optimized for long, nearly identical strings."""

from contextlib import suppress
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ordermill.llm.batches import lengths_to_offsets

# Below this many pairs, the scalar implementation is faster.
MIN_VECTORIZED_PAIRS = 40

_ANCHOR_LENGTH = 12
# A vectorized step costs as much for a few pairs as for many, so it only pays off with at least
# one active pair per this many band columns.
_COLUMNS_PER_PAIR = 16
# Reserve one of the 64 bits for the carry, and one of the 64 symbols for padding.
_WORD_BITS = _SYMBOLS = 63
# Placeholder for any character that is not among the most frequent in a batch.
_RARE_SYMBOL = 255


def within_edits(first: str, second: str, allowed: int) -> bool:
    """Return whether the Levenshtein distance is at most ``allowed``. All fast paths are exact."""
    if abs(len(first) - len(second)) > allowed:
        return False
    if _upper_bound(first, second, allowed) <= allowed:
        return True
    # Trimming equal-length suffixes never increases the distance, so unrelated strings fail early.
    suffix_len = max(len(first), len(second)) - 3 * allowed // 2 - 4
    if (
        suffix_len > 0
        and levenshtein(first[:-suffix_len], second[:-suffix_len]) > allowed
    ):
        return False
    return levenshtein(first, second) <= allowed


def pairs_within_edits(
    strings: list[str], longer: np.ndarray, shorter: np.ndarray, allowed: np.ndarray
) -> np.ndarray:
    """Evaluate ``within_edits`` for many index pairs into ``strings``, each with its own limit.

    Common prefixes and suffixes add almost no cost, so lines that quote the same long passage are
    compared only on the remainder. Strings must not contain null characters.
    """
    symbols = _encode_symbols("".join(strings))
    offsets = lengths_to_offsets(list(map(len, strings)))
    is_lossless = (
        np.diff(np.searchsorted(np.flatnonzero(symbols == _RARE_SYMBOL), offsets)) == 0
    )
    both_lossless = is_lossless[longer] & is_lossless[shorter]
    is_match = np.zeros(len(longer), bool)
    undecided = np.flatnonzero(~both_lossless)
    if len(undecided) >= MIN_VECTORIZED_PAIRS:
        sides = ([strings[i] for i in side[undecided]] for side in (longer, shorter))
        undecided = undecided[
            edit_distance_lower_bounds(*sides, allowed.max()) <= allowed[undecided]
        ]
    if both_lossless.any():
        trimmed_spans = _trim_common_affixes(
            symbols, offsets, longer[both_lossless], shorter[both_lossless]
        )
        is_match[both_lossless], remaining = _check_banded_distances(
            symbols, *trimmed_spans, allowed[both_lossless]
        )
        undecided = np.append(undecided, np.flatnonzero(both_lossless)[remaining])
    for i in undecided:
        is_match[i] = within_edits(
            strings[longer[i]], strings[shorter[i]], int(allowed[i])
        )
    return is_match


def levenshtein(first: str, second: str) -> int:
    """Compute the Levenshtein distance with the bit-vector algorithm of Myers (1999).

    Each bit vector holds a whole column of the dynamic programming (DP) matrix in one integer.
    """
    for _ in range(2):
        prefix_len = len(commonprefix([first, second]))
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]
    match_masks = {}
    for i, character in enumerate(first):
        match_masks[character] = match_masks.get(character, 0) | 1 << i
    all_ones = (1 << len(first)) - 1
    vert_pos, vert_neg = all_ones, 0
    for character in second:
        matches = match_masks.get(character, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = (vert_neg | all_ones ^ (diag_zero | vert_pos)) << 1 | 1
        vert_pos = (
            (vert_pos & diag_zero) << 1 | all_ones ^ (diag_zero | horiz_pos)
        ) & all_ones
        vert_neg = horiz_pos & diag_zero & all_ones
    return len(second) + vert_pos.bit_count() - vert_neg.bit_count()


def edit_distance_lower_bounds(
    longer: list[str], shorter: list[str], allowed: int
) -> np.ndarray:
    """Compute a lower bound on each pair's edit distance, valid for distances up to ``allowed``.

    Every character outside a longest common subsequence (LCS) needs an edit. The LCS length is
    computed with the bit-vector algorithm of Hyyrö (2004) on a reduced alphabet, which can only
    overestimate it. Strings must not contain null characters.
    """
    table_offsets = np.arange(len(longer)) * (_SYMBOLS + 1)
    across, down = (_symbols(strings) + table_offsets for strings in (longer, shorter))
    carries = np.zeros(across.shape, np.uint8)
    all_ones = np.uint64((1 << _WORD_BITS) - 1)
    edits = np.fromiter(map(len, longer), np.int64)
    # Any alignment within the edit limit stays inside this band around the diagonal.
    length_diff = edits - np.fromiter(map(len, shorter), np.int64)
    lower_band = (allowed - length_diff.min()) // 2
    upper_band = (allowed + length_diff.max()) // 2
    for start in range(0, len(down), _WORD_BITS):
        match_masks = np.zeros(len(longer) * (_SYMBOLS + 1), np.uint64)
        for bit, symbols in enumerate(down[start : start + _WORD_BITS]):
            match_masks[symbols] |= np.uint64(1 << bit)
        match_masks[table_offsets] = 0
        vert_zero = np.full(len(longer), all_ones)
        band = slice(max(0, start - lower_band), start + _WORD_BITS + upper_band)
        for symbols, carry in zip(across[band], carries[band]):
            matches = vert_zero & match_masks.take(symbols)
            total = vert_zero + matches + carry
            carry[:] = total >> _WORD_BITS
            vert_zero = (total | vert_zero ^ matches) & all_ones
        edits -= np.bitwise_count(vert_zero ^ all_ones)
    return edits


def _encode_symbols(text: str) -> np.ndarray:
    """Encode characters as bytes: Latin-1 if all fit, else frequency rank or ``_RARE_SYMBOL``."""
    with suppress(UnicodeEncodeError):
        return np.frombuffer(text.encode("latin-1"), np.uint8)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    counts = np.bincount(codes)
    alphabet = np.flatnonzero(counts)
    ranks = np.zeros(len(counts), np.uint8)
    ranks[alphabet[np.argsort(-counts[alphabet])]] = np.minimum(
        np.arange(len(alphabet)) + 1, _RARE_SYMBOL
    )
    return ranks.take(codes)


def _sliding_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a zero-padded window of ``width`` symbols at every offset, including the end."""
    return sliding_window_view(
        np.concatenate([symbols, np.zeros(width, np.uint8)]), width
    )


def _trim_common_affixes(
    symbols: np.ndarray, offsets: np.ndarray, longer: np.ndarray, shorter: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Trim each pair's common prefix and suffix.

    Returns both start offsets, the shorter string's remaining length and the length difference.
    """
    lengths = np.diff(offsets)
    shorter_len = lengths[shorter]

    def common_prefix_lengths(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        windows = _sliding_windows(values, shorter_len.max() + 1)
        mismatches = windows[starts[longer]] != windows[starts[shorter]]
        mismatches[:, -1] = True
        return mismatches.argmax(axis=1)

    prefix_len = np.minimum(common_prefix_lengths(symbols, offsets), shorter_len)
    suffix_len = np.minimum(
        common_prefix_lengths(symbols[::-1], len(symbols) - offsets[1:]),
        shorter_len - prefix_len,
    )
    return (
        offsets[longer] + prefix_len,
        offsets[shorter] + prefix_len,
        shorter_len - prefix_len - suffix_len,
        lengths[longer] - shorter_len,
    )


def _check_banded_distances(
    symbols: np.ndarray,
    across: np.ndarray,
    down: np.ndarray,
    shorter_len: np.ndarray,
    length_diff: np.ndarray,
    allowed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fill each pair's DP matrix 64 rows at a time, within the band set by its edit limit.

    ``across`` and ``down`` are the start offsets of the longer and shorter strings. Along the
    diagonal ending in the final cell, distances never decrease and grow by at most one per row, so
    most pairs terminate early. Both strings are padded equally, which preserves their distance.
    Returns a mask of the pairs within their limit and the indices of the few left undecided.
    """
    is_match = shorter_len + length_diff <= allowed
    active = np.flatnonzero(~is_match & (length_diff <= allowed))
    if not len(active):
        return is_match, active
    lower_band = (allowed - length_diff)[active].max() // 2
    upper_band = (allowed + length_diff)[active].max() // 2
    windows = _sliding_windows(symbols, lower_band + 64 + upper_band)

    def gather_symbols(
        starts: np.ndarray, lengths: np.ndarray, first: int, stop: int
    ) -> np.ndarray:
        block = windows[starts[active] + first, : stop - first].T.copy()
        pad_start = min(stop, lengths[active].min())
        block[pad_start - first :] *= (
            np.arange(pad_start, stop)[:, None] < lengths[active]
        )
        return block

    top = left = 0
    corner_distance = np.zeros(len(active), np.int64)
    steps = np.ones((upper_band, len(active)), np.int8)
    while len(active) * _COLUMNS_PER_PAIR > lower_band + upper_band:
        bottom = top + 64
        steps = _steps_below(
            gather_symbols(
                across, shorter_len + length_diff, left, bottom + upper_band
            ),
            gather_symbols(down, shorter_len, top, bottom),
            np.concatenate([steps, np.ones((64, len(active)), np.int8)]),
        )
        off_diagonal_steps = steps[bottom - left :] * (
            np.arange(upper_band)[:, None] < length_diff[active]
        )
        edits = (
            corner_distance
            + 64
            + steps[: bottom - left].sum(axis=0)
            + off_diagonal_steps.sum(axis=0)
        )
        is_match[active] = (
            edits + np.maximum(shorter_len[active] - bottom, 0) <= allowed[active]
        )
        still_active = ~is_match[active] & (edits <= allowed[active])
        band_shift = max(0, bottom - lower_band) - left
        corner_distance = (corner_distance + 64 + steps[:band_shift].sum(axis=0))[
            still_active
        ]
        active, steps = active[still_active], steps[band_shift:].compress(
            still_active, axis=1
        )
        top, left = bottom, left + band_shift
    return is_match, active


def _steps_below(across: np.ndarray, down: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Advance ``steps``, the horizontal deltas in one row of each pair's DP matrix, by 64 rows."""
    pairs = np.arange(down.shape[1])
    match_masks = np.zeros(
        (int(max(across.max(), down.max())) + 1) * len(pairs), np.uint64
    )
    stride, one = np.uint32(len(pairs)), np.uint64(1)
    for bit, mask_idx in enumerate(down * stride):
        match_masks[mask_idx + pairs] |= np.uint64(1 << bit)
    vert_neg = np.zeros(len(pairs), np.uint64)
    vert_pos = ~vert_neg
    diag_zero = np.empty_like(vert_neg)
    horiz_deltas = np.empty((2, len(pairs)), np.uint64)
    # Positive and negative horizontal deltas share an array so they shift to the next row together.
    (horiz_pos, horiz_neg), signed_deltas = horiz_deltas, horiz_deltas.view(np.int64)
    carries = np.stack([steps > 0, steps < 0], axis=1)
    for mask_idx, carry in zip(across * stride + pairs.astype(np.uint32), carries):
        carry_in = carry.astype(np.uint64)
        matches = match_masks.take(mask_idx)
        matches |= vert_neg
        matches |= carry_in[1]
        np.bitwise_and(matches, vert_pos, out=diag_zero)
        diag_zero += vert_pos
        diag_zero ^= vert_pos
        diag_zero |= matches
        np.bitwise_or(~(diag_zero | vert_pos), vert_neg, out=horiz_pos)
        np.bitwise_and(vert_pos, diag_zero, out=horiz_neg)
        np.less(signed_deltas, 0, out=carry)
        horiz_deltas += horiz_deltas
        horiz_deltas |= carry_in
        vert_pos = ~(diag_zero | horiz_pos)
        vert_pos |= horiz_neg
        np.bitwise_and(horiz_pos, diag_zero, out=vert_neg)
    return carries[:, 0].view(np.int8) - carries[:, 1].view(np.int8)


def _symbols(strings: list[str]) -> np.ndarray:
    """Encode each string as a zero-padded column of symbols from the reduced alphabet."""
    codes = np.array(strings, str).view(np.uint32).reshape(len(strings), -1)
    return (
        (codes - codes // _SYMBOLS * _SYMBOLS + (codes > 0)).astype(np.uint8).T.copy()
    )


def _upper_bound(first: str, second: str, allowed: int) -> int:
    """Return the cost of a greedy alignment that matches anchors in order and replaces all gaps."""
    cost = first_pos = second_pos = 0
    for anchor_start in range(0, len(first) - _ANCHOR_LENGTH + 1, _ANCHOR_LENGTH):
        search_end = second_pos + (anchor_start - first_pos) + allowed + _ANCHOR_LENGTH
        if (
            match_start := second.find(
                first[anchor_start : anchor_start + _ANCHOR_LENGTH],
                second_pos,
                search_end,
            )
        ) >= 0:
            cost += max(anchor_start - first_pos, match_start - second_pos)
            first_pos = anchor_start + _ANCHOR_LENGTH
            second_pos = match_start + _ANCHOR_LENGTH
        elif cost + anchor_start - first_pos > allowed:
            break
    return cost + max(len(first) - first_pos, len(second) - second_pos)
