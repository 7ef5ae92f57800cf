"""Compresses blocks of token ids with an adaptive range coder.

For each id, the last id seen after the same two ids and after the same one id are guesses. The
coder writes which guess is right, or else the id's magnitude and the bits below it. The odds of
these outcomes are mixed from counts under how well the order-2 guess has done, how well the
order-1 guess has done, and no context at all. They are mixed anew after 1, 2, 4, ... ids and then
at even distances, since mixing costs more than coding an id.

Every block begins with empty counts, so blocks are independent of each other; many are coded at
once, one in each lane of the arrays.
"""

from __future__ import annotations

import numpy as np

BLOCK, LANES = 2048, 2048
#: Ids are below 2 ** 16. Up to 2 ** SMALL they share a magnitude.
BITS, SMALL = 16, 8
OUTCOMES = 3 + BITS - SMALL
#: For each outcome, the bits that follow it and the least id that it stands for.
BELOW = np.array([0, 0, SMALL, *range(SMALL, BITS)])
LEAST = np.array([0, 0, 0, *(1 << b for b in range(SMALL, BITS))])
MAGNITUDE = 2 + np.searchsorted(LEAST[3:], np.arange(1 << BITS), "right")
#: Contexts that a lane tells apart, what an outcome adds to its counts, ids until they halve.
SLOTS, GAIN, HALVE = 1024, 4, 1024
#: Ids between two mixings of the odds, and the power of two that the odds add up to.
HOLD, ODDS = 512, 12
#: A range is below 2 ** 62. Below 2 ** LOW it moves one word of 32 bits on.
LOW = 30


def _mix(counts: np.ndarray) -> np.ndarray:
    """Where each outcome's part of the odds starts: (order-2 context, order-1 context, outcome, lane)."""
    seen = counts[:, :, :OUTCOMES]
    second, first = seen.sum(1, dtype=np.int32, keepdims=True), seen.sum(0, dtype=np.int32, keepdims=True)
    sums = (3 + GAIN * (second + (first + first.sum(1, dtype=np.int32, keepdims=True)))).cumsum(2, dtype=np.int32)
    ends = np.zeros_like(counts)
    ends[:, :, 1:OUTCOMES + 1] = sums * (((1 << ODDS) - OUTCOMES) / sums[:, :, -1:])
    ends[:, :, 1:OUTCOMES + 1] += np.arange(1, OUTCOMES + 1, dtype=np.int32)[:, None]  # none is impossible
    ends[:, :, OUTCOMES:] = 1 << ODDS
    return ends.reshape(-1)


def _divide(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a // b of numbers that are not negative; numpy divides unsigned ones faster."""
    return (a.view(np.uint64) // b.view(np.uint64)).view(np.int64)


def _run(ids: np.ndarray | None, words: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes ids (step, lane) into words (place, lane), or decodes words if ids is None. Returns the
    ids, the low ends of the ranges and the numbers of words. A word that is coded may have a 33rd bit,
    which belongs to the word before."""
    decoding, n = ids is None, words.shape[1]
    out = np.zeros((steps, n), np.int32) if decoding else ids
    lane, words = np.arange(n), words.reshape(-1)
    low, size, at = np.zeros(n, np.int64), np.full(n, 1 << 62), lane.copy()
    if decoding:  # how far the coded number lies above the low end; then the words that follow it
        code, words = words[:-n] << LOW | words[n:] >> 32 - LOW, None
        code, words = code[:n].copy(), (code[n:] & 0xFFFFFFFF).astype(np.uint32)
    counts = np.zeros((4, 4, 16, n), np.int32)
    flat = counts.reshape(-1)
    seconds, firsts = (np.full(SLOTS * n, -4, np.int32) for _ in range(2))  # guess * 4 + times right, up to 3
    one = two = np.zeros(n, np.int32)
    choice = np.zeros((3, n), np.int32)
    for t in range(steps):
        if t % HOLD == 0 or t < HOLD and t & (t - 1) == 0:
            if t and t % HALVE == 0:
                counts >>= 1
            ends = _mix(counts)
        slot2, slot1 = (one * 613 + two & SLOTS - 1) * n + lane, (one & SLOTS - 1) * n + lane
        known2, known1 = seconds.take(slot2), firsts.take(slot1)
        second, first, right2, right1 = known2 >> 2, known1 >> 2, known2 & 3, known1 & 3
        place = ((right2 << 2) + right1) * (16 * n) + lane
        step = size >> ODDS
        if decoding:
            found = np.minimum(_divide(code, step), (1 << ODDS) - 1).astype(np.int32)
            outcome = np.zeros(n, np.int64)
            for jump in 8, 4, 2, 1:
                more = (ends.take(place + jump * n) <= found) * jump
                outcome += more
                place += more * n
        else:
            now = ids[t]
            hit2, hit1 = second == now, first == now
            outcome = (MAGNITUDE.take(now) * ~hit1 + hit1) * ~hit2
            place += outcome * n
        start, bits, least = ends.take(place), BELOW.take(outcome), LEAST.take(outcome)
        skip = step * start
        size = step * (ends.take(place + n) - start) >> bits
        if decoding:
            code -= skip
            below = _divide(code, size)
            code -= below * size
            choice[0], choice[1], choice[2] = second, first, least + below
            now = out[t] = choice.take(np.minimum(outcome, 2) * n + lane) & (1 << BITS) - 1
            hit2, hit1 = second == now, first == now
        else:
            low += skip + (now - least) * (outcome > 1) * size
        moves = size < 1 << LOW
        shift = moves * 32
        size <<= shift
        if decoding:
            code = code << shift | words.take(at, mode="clip") * moves
        else:
            word = low >> LOW
            words[at] = word  # written again unless the range moves on
            low = low - (word << LOW) * moves << shift
        at += moves * n
        flat[place] += 1
        now4 = now << 2
        seconds[slot2] = now4 + np.minimum(right2 + 1, 3) * hit2
        firsts[slot1] = now4 + np.minimum(right1 + 1, 3) * hit1
        one, two = now, one
    return out, low, at // n


def _turned(table: np.ndarray) -> np.ndarray:
    """The table with rows for columns, copied in strips that fit a processor's cache."""
    out = np.empty(table.shape[::-1], table.dtype)
    for k in range(0, len(table), 16):
        out[:, k:k + 16] = table[k:k + 16].T
    return out


def encode(blocks: list[np.ndarray]) -> list[bytes]:
    """Each block of at least one id, coded."""
    if any(b.max() >> BITS for b in blocks):
        raise ValueError(f"ids must be below {1 << BITS}")
    steps = max(map(len, blocks))
    ids = np.zeros((len(blocks), steps), np.int32)
    for k, block in enumerate(blocks):
        ids[k, :len(block)] = block
    words = np.zeros((steps + 1, len(blocks)), np.int64)
    _, low, at = _run(_turned(ids), words, steps)
    # Every range is at least 2 ** LOW wide here, so a number with LOW zeros at its end lies in it.
    words[at, np.arange(len(blocks))] = low + (1 << LOW) - 1 >> LOW
    words = words[:at.max() + 1]
    while (carry := words >> 32).any():
        words &= 0xFFFFFFFF
        words[:-1] += carry[1:]
    words = _turned(words.astype("<u4"))
    return [words[k, :end].tobytes() for k, end in enumerate((at + 1).tolist())]


def decode(coded: list[bytes], sizes: list[int]) -> list[np.ndarray]:
    """The blocks of these sizes."""
    words = np.zeros((len(coded), max(map(len, coded)) // 4 + 3), np.uint32)
    for k, block in enumerate(coded):
        words[k, :len(block) // 4] = np.frombuffer(block, "<u4", len(block) // 4)
    ids, _, _ = _run(None, _turned(words).astype(np.int64), max(sizes))
    ids = _turned(ids)
    return [ids[k, :size] for k, size in enumerate(sizes)]
