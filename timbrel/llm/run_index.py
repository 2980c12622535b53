"""Run-length Burrows-Wheeler index for streaming matching statistics over one bounded shard.

The BWT is run-length encoded, and the suffix array is sampled only at run boundaries (Gagie,
Navarro and Prezza 2018). Patterns are scanned backwards. On a mismatch, the search jumps to the
neighbouring run boundary that preserves the longer match (Bannai, Gagie and I 2020; Boucher et al.
2021).
"""

import numpy as np

from timbrel.llm.ragged import lengths_to_offsets, concat_ranges, find_runs
from timbrel.llm.suffix_array import build_suffix_array

_END_OF_SECTION, _END_OF_STRING, _FIRST_BYTE = range(3)
_SYMBOL_BITS = 9


class RunLengthIndex:
    """Index of byte strings grouped into independent sections that share the same arrays.

    ``starts`` and ``lengths`` locate the strings in ``data``. Their ``sections`` must be sorted and
    contiguous from 0.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        sections: np.ndarray,
    ):
        offsets = lengths_to_offsets(lengths + 1)
        self.size = int(offsets[-1])
        first_idx, string_counts = find_runs(sections)
        self._section_starts = offsets[first_idx]
        self._section_ends = offsets[first_idx + string_counts] - 1
        self._text = np.full(self.size + 8, _END_OF_STRING, np.uint16)
        symbols = data[concat_ranges(starts, lengths)].astype(np.uint16) + _FIRST_BYTE
        self._text[concat_ranges(offsets[:-1], lengths)] = symbols
        self._text[self._section_ends] = _END_OF_SECTION

        section_by_pos = np.repeat(sections, lengths + 1)
        keys = section_by_pos
        prefix_length = (63 - len(first_idx).bit_length()) // _SYMBOL_BITS
        for shift in range(prefix_length):
            keys = keys << _SYMBOL_BITS | self._text[shift : shift + self.size]
        suffix_array = build_suffix_array(keys, prefix_length)
        bwt = section_by_pos << _SYMBOL_BITS | self._text[: self.size][suffix_array - 1]

        # Sort runs by symbol, then row, and pad both ends with empty sentinels that match no symbol.
        run_starts, run_lengths = find_runs(bwt)
        order = np.argsort(bwt[run_starts], kind="stable")
        run_starts = run_starts[order]
        run_lengths = run_lengths[order]
        self._symbols = np.concatenate(
            [[-1], bwt[run_starts], [len(first_idx) << _SYMBOL_BITS]]
        )
        self._rows = np.pad(run_starts, 1)
        self._sizes = np.pad(run_lengths, 1)
        self._first_samples = np.pad(suffix_array[run_starts], 1)
        self._last_samples = np.pad(suffix_array[run_starts + run_lengths - 1], 1)
        self._run_keys = self._symbols * self.size + self._rows
        self._targets = lengths_to_offsets(self._sizes)

    @property
    def run_count(self) -> int:
        """Number of BWT runs, which grows with the amount of unique content, not total length."""
        return len(self._rows) - 2

    def matching_statistics(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        sections: np.ndarray,
        min_length: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each byte of ``data``.

        Each pattern is matched within its own section, and all advance together, one byte per step.
        Patterns that can no longer reach ``min_length`` bytes are pruned, so shorter matches may be
        reported as 0. Bytes outside the patterns are also reported as 0.
        """
        match_lengths = np.zeros(len(data), np.int32)
        cursor = starts + lengths
        length = np.zeros(len(starts), np.int64)
        row = self._section_starts[sections]
        text_pos = self._section_ends[sections]
        while True:
            is_active = (cursor > starts) & (cursor - starts + length >= min_length)
            if not is_active.all():
                state = (cursor, starts, sections, row, text_pos, length)
                cursor, starts, sections, row, text_pos, length = (
                    array[is_active] for array in state
                )
            if not len(cursor):
                return match_lengths
            cursor = cursor - 1
            row, text_pos, length = self._prepend(
                data[cursor], sections, row, text_pos, length
            )
            match_lengths[cursor] = length

    def _prepend(self, byte, sections, row, text_pos, length):
        """Extend each match one byte to the left and return its BWT row, text position and length."""
        symbol = (sections << _SYMBOL_BITS) + _FIRST_BYTE + byte
        run = np.searchsorted(self._run_keys, symbol * self.size + row, "right") - 1
        run_offset = row - self._rows[run]
        mismatches = np.flatnonzero(
            (self._symbols[run] != symbol) | (run_offset >= self._sizes[run])
        )
        row = self._targets[run] + run_offset
        if len(mismatches):
            prev_run = run[mismatches]
            next_run = run[mismatches] + 1
            query_symbol = symbol[mismatches]
            pos = text_pos[mismatches]
            limit = length[mismatches]
            prev_sample = self._last_samples[prev_run]
            next_sample = self._first_samples[next_run]
            prev_lcp = np.where(
                self._symbols[prev_run] == query_symbol,
                self._shared(pos, prev_sample, limit),
                -1,
            )
            next_lcp = np.where(
                self._symbols[next_run] == query_symbol,
                self._shared(pos, next_sample, limit),
                -1,
            )
            length[mismatches] = np.maximum(prev_lcp, next_lcp)
            text_pos[mismatches] = np.where(
                prev_lcp > next_lcp, prev_sample, next_sample
            )
            row[mismatches] = self._targets[next_run] - (prev_lcp > next_lcp)
            not_found = mismatches[length[mismatches] < 0]
            row[not_found] = self._section_starts[sections[not_found]]
            text_pos[not_found] = self._section_ends[sections[not_found]] + 1
        return row, text_pos - 1, length + 1

    def _shared(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, capped at ``limit``.

        Most pairs differ within four symbols, so those are compared first.
        """
        packed_prefixes = np.ndarray(self.size, "<u8", self._text, strides=2)
        diff_bits = packed_prefixes[left] ^ packed_prefixes[right]
        lcp = np.minimum(np.bitwise_count(~diff_bits & (diff_bits - 1)) // 16, limit)
        long_matches = np.flatnonzero((diff_bits == 0) & (limit > 4))
        if len(long_matches):
            scan_lengths = limit[long_matches]
            pair_idx = np.repeat(long_matches, scan_lengths)
            offset = concat_ranges(0, scan_lengths)
            is_equal = self._text[left[pair_idx] + offset] == self._text.take(
                right[pair_idx] + offset, mode="clip"
            )
            mismatch_offsets = np.where(is_equal, limit[pair_idx], offset)
            lcp[long_matches] = np.minimum.reduceat(
                mismatch_offsets, lengths_to_offsets(scan_lengths)[:-1]
            )
        return lcp
