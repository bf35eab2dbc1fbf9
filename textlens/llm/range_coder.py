"""Adaptive range coding for a block of token ids, using context mixing over orders 0 to 2.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes advance in lockstep and
update a shared model, so each step takes only a few vectorized operations. Integer-only arithmetic ensures that the
decoder reproduces the encoder's model exactly on any machine.
"""

import numpy as np

from textlens.llm.batches import lengths_to_offsets, concat_ranges

LANE_LENGTH = 512
# Counts from the second half of a lane would only be applied after its last step, so they are not collected.
COUNTED_STEPS = LANE_LENGTH // 2
# Fixed-point precision: the order-0 distribution is scaled to 2^SLOT_BITS and the mixing weights to 2^WEIGHT_BITS.
SLOT_BITS = 20
WEIGHT_BITS = 8
MAX_VOCABULARY = 2 ** (SLOT_BITS - 1)
PAIR_TABLE_BITS = 18
PAIR_MULTIPLIER = 40503
DIGIT_BITS = 32
DIGIT_MASK = 2**DIGIT_BITS - 1
FULL_RANGE = 2**64 - 1


class ContextMixer:
    """Models the probability of the next id as a weighted sum of three predictions.

    Order 0 uses the frequency of each id so far. Orders 1 and 2 predict the id that last followed the same one or two
    ids, and track whether their last two predictions were hits. These hit histories, and whether the two predictions
    agree, form a mixing context that selects a set of weights. The weights adapt to each order's hit rate in that context.
    """

    def __init__(self, vocabulary_size: int, num_lanes: int):
        self.counts = np.zeros(vocabulary_size, np.int64)
        self.outcomes = np.ones((32, 4), np.int64)
        # Each entry packs the predicted id into the high bits and its hit history into the low two bits.
        self.after_one = np.zeros(vocabulary_size, np.int32)
        self.after_two = np.zeros(2**PAIR_TABLE_BITS, np.int32)
        self.one = np.zeros(num_lanes, np.intp)
        self.two = np.zeros(num_lanes, np.intp)
        self.steps, self.recent = 0, []
        self._rescale()

    def _rescale(self) -> None:
        free_slots = 2**SLOT_BITS - len(self.counts)
        self.slots = (1 + self.counts * free_slots // max(self.counts.sum(), 1)).astype(
            np.int32
        )
        self.first_slot = lengths_to_offsets(self.slots).astype(np.int32)
        self.slot_owner = None
        _, order1_only_hits, order2_only_hits, joint_hits = self.outcomes.T
        scale = 2**WEIGHT_BITS - 1
        total = self.outcomes.sum(axis=1)
        self.masses_one = (order1_only_hits * scale // total << SLOT_BITS).astype(
            np.int32
        )
        self.masses_two = (
            (order2_only_hits + joint_hits) * scale // total << SLOT_BITS
        ).astype(np.int32)

    def predict(self) -> None:
        self.entry_one, self.entry_two = self.after_one.take(
            self.one
        ), self.after_two.take(self.two)
        self.guess_one, self.guess_two = self.entry_one >> 2, self.entry_two >> 2
        mixing_context = (
            (self.entry_one & 3) << 3
            | (self.entry_two & 3) << 1
            | (self.guess_one == self.guess_two)
        )
        self.situation = mixing_context.astype(np.intp)
        self.mass_one, self.mass_two = self.masses_one.take(
            self.situation
        ), self.masses_two.take(self.situation)
        self.weight_zero = 2**WEIGHT_BITS - (self.mass_one + self.mass_two >> SLOT_BITS)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval in its lane's cumulative distribution."""
        start = self.weight_zero * self.first_slot.take(ids)
        start += self.mass_one * (ids > self.guess_one) + self.mass_two * (
            ids > self.guess_two
        )
        size = self.weight_zero * self.slots.take(ids)
        size += self.mass_one * (ids == self.guess_one) + self.mass_two * (
            ids == self.guess_two
        )
        return start.astype(np.uint64), size.astype(np.uint64)

    def ids_at(self, cdf_values: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `cdf_values`. Removing the order-1 and order-2 mass gives the slot."""
        if self.slot_owner is None:
            self.slot_owner = np.repeat(
                np.arange(len(self.slots), dtype=np.int32), self.slots
            )
        is_order1_first = self.guess_one <= self.guess_two
        order1_start = (
            self.weight_zero * self.first_slot.take(self.guess_one)
            + self.mass_two * ~is_order1_first
        )
        order2_start = (
            self.weight_zero * self.first_slot.take(self.guess_two)
            + self.mass_one * is_order1_first
        )
        preceding_mass = np.minimum(
            np.maximum(cdf_values, order1_start) - order1_start, self.mass_one
        )
        preceding_mass += np.minimum(
            np.maximum(cdf_values, order2_start) - order2_start, self.mass_two
        )
        return self.slot_owner.take((cdf_values - preceding_mass) // self.weight_zero)

    def learn(self, ids: np.ndarray) -> None:
        """Update the context tables immediately, and the frequencies and weights each time the step count doubles."""
        order1_hit = ids == self.guess_one
        order2_hit = ids == self.guess_two
        self.after_one[self.one] = ids << 2 | (self.entry_one & 1) << 1 | order1_hit
        self.after_two[self.two] = ids << 2 | (self.entry_two & 1) << 1 | order2_hit
        previous_ids, self.one = self.one, ids.astype(np.intp)
        self.two = (previous_ids * PAIR_MULTIPLIER + self.one) & (
            len(self.after_two) - 1
        )
        self.steps += 1
        if self.steps > COUNTED_STEPS:
            return
        self.recent.append(
            (
                ids,
                self.situation.astype(np.uint8) * 4
                + order2_hit.view(np.uint8) * 2
                + order1_hit,
            )
        )
        if self.steps.bit_count() == 1:
            recent_ids, outcomes = map(np.concatenate, zip(*self.recent))
            self.counts += np.bincount(recent_ids, minlength=len(self.counts))
            self.outcomes += np.bincount(
                outcomes, minlength=self.outcomes.size
            ).reshape(self.outcomes.shape)
            self.recent = []
            self._rescale()


def _lane_grid_shape(num_tokens: int) -> tuple[int, int]:
    num_lanes = max(1, -(-num_tokens // LANE_LENGTH))
    return num_lanes, -(-num_tokens // num_lanes)


def compress(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Range-encode `ids`. The output is each lane's digit count (uint16), then all digits (uint32), little-endian."""
    if vocabulary_size > MAX_VOCABULARY:
        raise ValueError(f"a vocabulary may have {MAX_VOCABULARY} ids at most")
    num_lanes, num_steps = _lane_grid_shape(len(ids))
    grid = (
        np.pad(ids.astype(np.int32), (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    model = ContextMixer(vocabulary_size, num_lanes)
    range_width = np.full(num_lanes, FULL_RANGE, np.uint64)
    # Each lane encodes to a multi-precision integer. A window accumulates the additions to two adjacent digits.
    windows = np.zeros(num_lanes * (num_steps + 2), np.uint64)
    lane_starts = np.arange(num_lanes) * (num_steps + 2)
    positions = lane_starts.copy()
    low = np.zeros(num_lanes, np.uint64)
    for step_ids in grid:
        model.predict()
        start, size = model.interval(step_ids)
        scale = range_width >> SLOT_BITS + WEIGHT_BITS
        low += scale * start
        range_width = scale * size
        renorm_lanes = np.flatnonzero(range_width <= DIGIT_MASK)
        windows[positions[renorm_lanes]], low[renorm_lanes] = low[renorm_lanes], 0
        positions[renorm_lanes] += 1
        range_width[renorm_lanes] <<= DIGIT_BITS
        model.learn(step_ids)
    windows[positions] = low

    lengths = positions - lane_starts + 2
    windows = windows[concat_ranges(lane_starts, lengths)]
    digits = windows >> DIGIT_BITS
    digits[1:] += windows[:-1] & DIGIT_MASK
    while len(carry_indices := np.flatnonzero(digits > DIGIT_MASK)):
        digits[carry_indices] -= 2**DIGIT_BITS
        digits[carry_indices - 1] += 1
    return lengths.astype("<u2").tobytes() + digits.astype("<u4").tobytes()


def decompress(compressed: bytes, num_tokens: int, vocabulary_size: int) -> np.ndarray:
    num_lanes, num_steps = _lane_grid_shape(num_tokens)
    digits = np.frombuffer(compressed, "<u4", offset=2 * num_lanes).astype(np.uint64)
    positions = lengths_to_offsets(np.frombuffer(compressed, "<u2", num_lanes))[:-1] + 2
    range_offset = digits[positions - 2] << DIGIT_BITS | digits[positions - 1]
    model = ContextMixer(vocabulary_size, num_lanes)
    range_width = np.full(num_lanes, FULL_RANGE, np.uint64)
    grid = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in grid:
        model.predict()
        scale = range_width >> SLOT_BITS + WEIGHT_BITS
        step_ids[:] = model.ids_at((range_offset // scale).astype(np.int32))
        start, size = model.interval(step_ids)
        range_offset -= scale * start
        range_width = scale * size
        renorm_lanes = np.flatnonzero(range_width <= DIGIT_MASK)
        range_offset[renorm_lanes] = (
            range_offset[renorm_lanes] << DIGIT_BITS | digits[positions[renorm_lanes]]
        )
        positions[renorm_lanes] += 1
        range_width[renorm_lanes] <<= DIGIT_BITS
        model.learn(step_ids)
    return grid.T.ravel()[:num_tokens]
