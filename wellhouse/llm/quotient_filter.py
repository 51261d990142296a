"""A counting quotient filter for 64-bit fingerprints.

Uses the rank-and-select layout of Pandey et al., "A General-Purpose Counting Filter" (2017). The high
bits of a fingerprint (the quotient) determine its home slot, and only the low bits (the remainder) are stored.
Remainders with the same quotient form a sorted run starting at the home slot or the next free slot.
Full fingerprints can be recovered in sorted order, so filters of any size merge losslessly.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from wellhouse.llm import arrays

MAX_LOAD = 0.95
_HEADER = struct.Struct("<BQ")


@dataclass(frozen=True)
class CountingQuotientFilter:
    """Stores three flags and a remainder per slot. Counters are allocated only for fingerprints seen more than once."""

    quotient_bits: int
    is_home: np.ndarray
    ends_run: np.ndarray
    has_counter: np.ndarray
    remainders: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> CountingQuotientFilter:
        """Build a filter from an array of unsigned fingerprints."""
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merge(cls, filters: Iterable[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Merge the sorted contents of one or more filters, summing the counts per fingerprint."""
        fingerprints, counts = zip(*(cqf.items() for cqf in filters))
        return cls._from_sorted(
            *arrays.sum_by_key(np.concatenate(fingerprints), np.concatenate(counts))
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints and their counts. The n-th home slot corresponds to the n-th run end."""
        home_slots = np.flatnonzero(self.is_home)
        ends = np.flatnonzero(self.ends_run) + 1
        starts = np.maximum(home_slots, np.append(0, ends)[:-1])
        slots = arrays.expand_ranges(starts, ends - starts)
        quotients = np.repeat(home_slots, ends - starts).astype(np.uint64)
        counts = np.ones(len(slots), np.int64)
        counts[self.has_counter[slots]] = self.counters
        return (
            quotients << np.uint64(64 - self.quotient_bits) | self.remainders[slots],
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter, bit-packing the flags and storing remainders in the fewest whole bytes."""
        flags = np.packbits([self.is_home, self.ends_run, self.has_counter])
        remainders = self.remainders.view(np.uint8).reshape(-1, 8)[
            :, : _remainder_bytes(self.quotient_bits)
        ]
        header = _HEADER.pack(self.quotient_bits, len(remainders))
        return (
            header
            + flags.tobytes()
            + remainders.tobytes()
            + self.counters.astype("<i8").tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        """Deserialize a filter written by ``to_bytes``."""
        quotient_bits, num_slots = _HEADER.unpack_from(data)
        width = _remainder_bytes(quotient_bits)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        flags, packed_remainders, counters = np.split(
            body, np.cumsum([math.ceil(3 * num_slots / 8), num_slots * width])
        )
        remainders = np.zeros(num_slots, "<u8")
        remainders.view(np.uint8).reshape(-1, 8)[:, :width] = packed_remainders.reshape(
            -1, width
        )
        flags = (
            np.unpackbits(flags, count=3 * num_slots).view(bool).reshape(3, num_slots)
        )
        return cls(quotient_bits, *flags, remainders, counters.view("<i8"))

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> CountingQuotientFilter:
        quotient_bits = max(1, math.ceil(math.log2(max(1, len(counts)) / MAX_LOAD)))
        quotients = (fingerprints >> np.uint64(64 - quotient_bits)).astype(np.int64)
        indices = np.arange(len(counts))
        slots = np.maximum.accumulate(quotients - indices) + indices
        num_slots = max(1 << quotient_bits, slots.max(initial=0) + 1)
        is_home, ends_run, has_counter = np.zeros((3, num_slots), bool)
        is_home[quotients] = True
        ends_run[slots[arrays.run_offsets(quotients)[1:] - 1]] = True
        has_counter[slots] = counts > 1
        remainders = np.zeros(num_slots, "<u8")
        remainders[slots] = fingerprints & np.uint64((1 << 64 - quotient_bits) - 1)
        return cls(
            quotient_bits,
            is_home,
            ends_run,
            has_counter,
            remainders,
            counts[counts > 1],
        )


def _remainder_bytes(quotient_bits: int) -> int:
    return math.ceil((64 - quotient_bits) / 8)
