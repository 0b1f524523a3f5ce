"""Adaptive range coder for blocks of token ids.

A block's ids are dealt to lanes that are coded in lockstep, so every step is
a few array operations. Three predictions are mixed for each id: the id last
seen after the same two ids (order 2), after the same one (order 1), and the
ids' frequencies (order 0). How large a share of the probability the first two
get is learned per confidence state. The model starts afresh with each block
and learns, in the coder and the decoder alike, from the steps already coded.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 4096
TOTAL_BITS = 24  # probabilities are multiples of 2**-24
ORDER0_BITS = 18  # frequencies of single ids add up to 2**18
HASH_BITS = 18
LEARN_EVERY = 32  # steps; the first updates come after 1, 1, 2, 4, ... steps

TOTAL, ORDER0 = 1 << TOTAL_BITS, 1 << ORDER0_BITS
U = np.uint64
WORD, LOW32, TOTAL_SHIFT, ORDER0_SHIFT = U(32), U(0xFFFFFFFF), U(TOTAL_BITS), U(ORDER0_BITS)


class _Model:
    """Mixed order-0 to order-2 predictions for ids below ``vocabulary``."""

    def __init__(self, vocabulary: int):
        self.counts = np.zeros(vocabulary, np.int64)
        self.next1, self.sure1 = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, np.int8)
        self.next2, self.sure2 = np.zeros(1 << HASH_BITS, np.int64), np.zeros(1 << HASH_BITS, np.int8)
        self.tally = np.zeros((32, 3), np.int64)  # per state: order 2 right, order 1 right, neither
        self._refresh()

    def _refresh(self) -> None:
        size = len(self.counts)
        share = 1 + self.counts * (ORDER0 - size) // max(1, int(self.counts.sum()))
        share[np.argmax(share)] += ORDER0 - int(share.sum())
        ends = np.cumsum(share)
        self.start, self.share_end = (ends - share).astype(U), ends.astype(U)
        self.id_at = np.repeat(np.arange(size), share)
        seen = self.tally.sum(1) + 2.0
        least, most = TOTAL >> 12, TOTAL - 2 * ORDER0
        both = [np.clip((self.tally[:, k] + 0.5) / seen * most, least, None).astype(np.int64) for k in (0, 1)]
        scale = np.minimum(1.0, most / (both[0] + both[1]))
        self.weight2, self.weight1 = ((w * scale).astype(U) for w in both)

    def predict(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        slot = ((before * 40503 + last * 30011) ^ (last >> 5)) & ((1 << HASH_BITS) - 1)
        second, first = self.next2[slot], self.next1[last]
        state = self.sure2[slot] * 8 + self.sure1[last] * 2 + (first == second)
        return slot, second, first, state, self.weight2[state], self.weight1[state]

    def order0(self, ids: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = self.start[ids] * rest >> ORDER0_SHIFT
        return low, (self.share_end[ids] * rest >> ORDER0_SHIFT) - low

    def learn(self, last: np.ndarray, ids: np.ndarray, predicted: tuple[np.ndarray, ...]) -> None:
        last, ids = last.ravel(), ids.ravel()
        slot, second, first, state = (p.ravel() for p in predicted[:4])
        right2, right1 = second == ids, first == ids
        branch = np.where(right2, 0, np.where(right1, 1, 2))
        self.tally += np.bincount(state * 3 + branch, minlength=96).reshape(32, 3)
        self.counts += np.bincount(ids, minlength=len(self.counts))
        for at, right, guess, sure in ((slot, right2, self.next2, self.sure2), (last, right1, self.next1, self.sure1)):
            held = sure[at]
            new = np.where(right | (held > 0), guess[at], ids)
            # Of several updates to one place the last in order counts, here as in the decoder.
            guess[at], sure[at] = new, np.where(right, np.minimum(held + 1, 3), held >> 1)
        self._refresh()


def _epochs(steps: int):
    start, size = 0, 1
    while start < steps:
        stop = min(steps, start + size)
        yield start, stop
        size = min(LEARN_EVERY, max(1, stop))
        start = stop


def _renew(low, span, lanes):
    """Lanes whose range has run short: shorten it to one leading word and shift that out."""
    a, s = low[lanes], span[lanes]
    apart = (a ^ (a + s - U(1))) >> WORD != 0
    s = np.where(apart, (~a + U(1)) & LOW32, s)
    low[lanes], span[lanes] = a << WORD, s << WORD
    return a >> WORD


def encode_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code ids (each in 0..vocabulary-1) into bytes that only their number and the vocabulary size decode."""
    lanes = min(LANES, max(1, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    table = np.zeros((lanes, steps + 2), np.int64)
    flat = np.zeros(lanes * steps, np.int64)
    flat[: len(ids)] = ids
    table[:, 2:] = flat.reshape(lanes, steps)
    table = np.ascontiguousarray(table.T)
    model = _Model(vocabulary)
    low, span = np.zeros(lanes, U), np.full(lanes, ~U(0))
    words, owners = [], []
    every = np.arange(lanes)
    for start, stop in _epochs(steps):
        before, last, now = table[start:stop], table[start + 1 : stop + 1], table[start + 2 : stop + 2]
        predicted = model.predict(before, last)
        _, second, first, _, weight2, weight1 = predicted
        low0, size0 = model.order0(now, U(TOTAL) - weight2 - weight1)
        is2, is1 = second == now, first == now
        begins = np.where(is2, U(0), np.where(is1, weight2, weight2 + weight1 + low0))
        sizes = np.where(is2, weight2, np.where(is1, weight1, size0))
        for begin, size in zip(begins, sizes):
            unit = span >> TOTAL_SHIFT
            low += unit * begin
            span = unit * size
            short = np.flatnonzero(span <= LOW32)
            if len(short):
                words.append(_renew(low, span, short))
                owners.append(short)
        model.learn(last, now, predicted)
    words += [low >> WORD, low & LOW32]
    owners += [every, every]
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    counts = zlib.compress(np.bincount(owner, minlength=lanes).astype("<u4").tobytes())
    return len(counts).to_bytes(4, "little") + counts + np.concatenate(words)[order].astype("<u4").tobytes()


def decode_ids(coded: bytes, length: int, vocabulary: int) -> np.ndarray:
    """The ``length`` ids that ``encode_ids`` coded."""
    lanes = min(LANES, max(1, length // 64))
    steps = -(-length // lanes)
    split = 4 + int.from_bytes(coded[:4], "little")
    counts = np.frombuffer(zlib.decompress(coded[4:split]), "<u4").astype(np.int64)
    words = np.append(np.frombuffer(coded, "<u4", offset=split), [0, 0]).astype(U)
    at = np.cumsum(counts) - counts
    code = words[at] << WORD | words[at + 1]  # counted from the low end of the range
    at += 2
    low, span = np.zeros(lanes, U), np.full(lanes, ~U(0))
    table = np.zeros((steps + 2, lanes), np.int64)
    model = _Model(vocabulary)
    for start, stop in _epochs(steps):
        steps_seen = []
        for step in range(start, stop):
            predicted = model.predict(table[step], table[step + 1])
            steps_seen.append(predicted[:4])
            _, second, first, _, weight2, weight1 = predicted
            guessed = weight2 + weight1
            rest = U(TOTAL) - guessed
            unit = span >> TOTAL_SHIFT
            value = np.minimum(code // unit, U(TOTAL - 1))
            is2, is1 = value < weight2, value < guessed
            left = np.where(is1, U(0), value - guessed)
            now = model.id_at[((left + U(1) << ORDER0_SHIFT) - U(1)) // rest]
            low0, size0 = model.order0(now, rest)
            begin = np.where(is2, U(0), np.where(is1, weight2, guessed + low0))
            size = np.where(is2, weight2, np.where(is1, weight1, size0))
            table[step + 2] = np.where(is2, second, np.where(is1, first, now))
            shift = unit * begin
            low += shift
            code -= shift
            span = unit * size
            short = np.flatnonzero(span <= LOW32)
            if len(short):
                _renew(low, span, short)
                code[short] = code[short] << WORD | words[at[short]]
                at[short] += 1
        model.learn(table[start + 1 : stop + 1], table[start + 2 : stop + 2], tuple(map(np.stack, zip(*steps_seen))))
    return table[2:].T.reshape(-1)[:length]
