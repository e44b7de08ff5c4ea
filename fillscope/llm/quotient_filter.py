"""A counting quotient filter (Pandey et al., "A General-Purpose Counting Filter", 2017).

A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run that starts at the home slot or is shifted
right. Scanning the slots therefore recovers every fingerprint in sorted order, so filters of
different sizes can be merged losslessly.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

MAX_LOAD_FACTOR = 0.95


class QuotientFilter(NamedTuple):
    """An immutable filter in packed form. Its fields are the columns of ``SCHEMA``.

    ``flags`` holds three bit vectors marking occupied quotients, run ends and counter slots. A
    counter slot stores the count of the preceding remainder and is omitted when the count is one.
    """

    remainder_bits: int
    slot_bytes: int
    slots: bytes
    flags: bytes

    SCHEMA = "remainder_bits int, slot_bytes int, slots binary, flags binary"

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> "QuotientFilter":
        """Build a filter from one or more unsigned fingerprints of ``bits`` bits, in any order."""
        return cls.of_counts(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merged(cls, filters: Iterable["QuotientFilter"], bits: int) -> "QuotientFilter":
        """Merge filters by summing their counts. A stable sort combines their sorted runs."""
        fingerprints, counts = map(
            np.concatenate, zip(*(part.counts() for part in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = counts[order]
        group_starts = np.flatnonzero(
            np.r_[True, fingerprints[1:] != fingerprints[:-1]]
        )
        return cls.of_counts(
            fingerprints[group_starts], np.add.reduceat(counts, group_starts), bits
        )

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order and their counts."""
        packed = np.frombuffer(self.slots, np.uint8).reshape(-1, self.slot_bytes)
        padded = np.zeros((len(packed), 8), np.uint8)
        padded[:, : self.slot_bytes] = packed
        slots = padded.view("<u8").ravel()
        flags = np.unpackbits(np.frombuffer(self.flags, np.uint8), count=3 * len(slots))
        occupied, run_ends, is_counter = flags.reshape(3, -1).astype(bool)

        # The n-th run belongs to the n-th occupied quotient; a slot is in use while a run is open.
        run_ids = np.cumsum(run_ends) - run_ends
        positions = np.flatnonzero((np.cumsum(occupied) > run_ids) & ~is_counter)
        quotients = np.flatnonzero(occupied)[run_ids[positions]].astype(np.uint64)
        counts = np.where(is_counter[positions + 1], slots[positions + 1], 1).astype(
            np.int64
        )
        return quotients << np.uint64(self.remainder_bits) | slots[positions], counts

    @classmethod
    def of_counts(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        """Build a filter from distinct fingerprints in ascending order and their ``counts``."""
        has_counter = counts > 1
        widths = 1 + has_counter
        remainder_bits = max(bits - int(widths.sum() / MAX_LOAD_FACTOR).bit_length(), 0)
        quotients = (fingerprints >> np.uint64(remainder_bits)).astype(np.int64)
        dense_offsets = np.cumsum(widths) - widths
        positions = dense_offsets + np.maximum.accumulate(quotients - dense_offsets)
        ends = positions + widths

        slots = np.zeros(ends[-1] + 1, "<u8")
        slots[positions] = fingerprints & np.uint64(2**remainder_bits - 1)
        slots[positions[has_counter] + 1] = counts[has_counter]
        occupied, run_ends, is_counter = flags = np.zeros((3, len(slots)), bool)
        occupied[quotients] = True
        run_ends[ends[np.r_[quotients[1:] != quotients[:-1], True]] - 1] = True
        is_counter[positions[has_counter] + 1] = True

        slot_bytes = max((int(slots.max()).bit_length() + 7) // 8, 1)
        packed = slots.view(np.uint8).reshape(-1, 8)[:, :slot_bytes]
        return cls(
            remainder_bits, slot_bytes, packed.tobytes(), np.packbits(flags).tobytes()
        )
