"""Assign source blocks to the slots of a mix, deterministically from a seed and each source's size and quota."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from mirepoix.llm.arrays import concat_ranges, row_indices, splitmix64

SLOTS_SCHEMA = "shard bigint, slot bigint, source_number bigint, epoch bigint, block bigint, block_tokens bigint"
_FEISTEL_ROUNDS = 4


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: int
) -> list[float]:
    """Allocate ``total`` by weight, capping each source at ``max_repeats`` times its size and redistributing the excess."""
    targets = {
        source: Fraction(0) for source, weight in enumerate(weights) if weight == 0
    }
    while len(targets) < len(sizes):
        unassigned = [source for source in range(len(sizes)) if source not in targets]
        per_weight = (Fraction(total) - sum(targets.values())) / sum(
            Fraction(weights[source]) for source in unassigned
        )
        shares = {
            source: per_weight * Fraction(weights[source]) for source in unassigned
        }
        caps = {source: max_repeats * sizes[source] for source in unassigned}
        targets |= {
            source: cap for source, cap in caps.items() if shares[source] > cap
        } or shares
    return [float(targets[source]) for source in range(len(sizes))]


def permute(indexes: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a pseudorandom permutation of ``range(count)``, determined by its key.

    Uses a Feistel network over the next even power of two, with cycle walking: out-of-range values are permuted again
    until they are in range. The permutation is never materialized.
    """
    values = indexes.astype(np.uint64)
    counts = counts.astype(np.uint64)
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key + 1)
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= counts[pending]]
    return values.astype(np.int64)


def sample_counts(
    rng: np.random.Generator, num_slots: int, remaining: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to each source's ``remaining`` capacity, resampling any overflow."""
    counts = np.zeros_like(remaining)
    while shortfall := min(num_slots, remaining.sum()) - counts.sum():
        capacity = remaining - counts
        counts += np.minimum(
            rng.multinomial(shortfall, capacity / capacity.sum()), capacity
        )
    return counts


@dataclass(frozen=True)
class MixingSchedule:
    """A schedule that samples ``quotas`` tokens from sources containing ``sizes`` tokens.

    Blocks are sampled without replacement within an epoch and reshuffled between epochs. A source's partial block comes
    last in each epoch, and its final slot is truncated so that the quota is met exactly.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_length: int
    blocks_per_shard: int
    seed: int

    @cached_property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_length)

    @cached_property
    def slot_counts(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self.blocks - (-remainder // self.block_length)

    @cached_property
    def sections(self) -> int:
        """Number of sections, and of shards per section. Sections save tasks from replaying every earlier draw."""
        return math.isqrt(int(self.slot_counts.sum()) // self.blocks_per_shard) + 1

    def section_slots(self, section: int) -> Iterator[pa.RecordBatch]:
        """Yield one batch of slot assignments for each shard in ``section``."""
        rng = np.random.default_rng([self.seed, 0])
        used = np.zeros_like(self.sizes)
        for _ in range(section):
            used += sample_counts(
                rng, self.sections * self.blocks_per_shard, self.slot_counts - used
            )
        limit = used + sample_counts(
            rng, self.sections * self.blocks_per_shard, self.slot_counts - used
        )
        rng = np.random.default_rng([self.seed, section + 1])
        for shard in range(section * self.sections, (section + 1) * self.sections):
            counts = sample_counts(rng, self.blocks_per_shard, limit - used)
            yield self._fill(
                shard,
                rng.permutation(counts.sum()),
                row_indices(counts),
                concat_ranges(used, counts),
            )
            used += counts

    def _fill(
        self,
        shard: int,
        slots: np.ndarray,
        sources: np.ndarray,
        draw_indexes: np.ndarray,
    ) -> pa.RecordBatch:
        epochs, indexes = np.divmod(draw_indexes, self.blocks[sources])
        sizes = self.sizes[sources]
        full_blocks = self.sizes[sources] // self.block_length
        keys = splitmix64(
            splitmix64(sources.astype(np.uint64) + (self.seed << 32))
            + epochs.astype(np.uint64)
        )
        blocks = indexes.copy()
        is_full = indexes < full_blocks
        blocks[is_full] = permute(indexes[is_full], full_blocks[is_full], keys[is_full])
        remaining_in_epoch = (
            np.minimum(sizes, self.quotas[sources] - epochs * sizes)
            - indexes * self.block_length
        )
        return pa.record_batch(
            {
                "shard": np.full(len(slots), shard),
                "slot": slots,
                "source_number": sources,
                "epoch": epochs,
                "block": blocks,
                "block_tokens": np.minimum(remaining_in_epoch, self.block_length),
            }
        )
