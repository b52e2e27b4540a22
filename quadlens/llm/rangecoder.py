"""A range coder for token ids that mixes order-0, order-1 and order-2 predictions.

One block holds one run of ids and can be decoded alone: every model starts afresh with it, and
checksums guard both the coded bytes and the ids.

The ids of a block are laid out in parallel lanes, and each step codes one id of every lane, so
that numpy does the arithmetic. All lanes share the block's adaptive models:

* order 2 and order 1 each predict the id that followed the same two ids, or the same id, last
  time, together with how often that guess has held lately;
* order 0 gives every id a probability by its count so far.

How far each order is trusted is learned per pair of confidence levels. The mixture is coded in
two steps: which order was right, then, if neither guess was, the id by its order-0 count.

Layout, little-endian: magic ``QTB1``, n uint32, alphabet uint32, lanes uint32, crc32 of the ids
as uint32 values, crc32 of all that follows it, then one uint32 code length per lane and the codes
as 24-bit digits.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"QTB1"
_HEADER = "<4sIIIII"
_HEADER_SIZE = struct.calcsize(_HEADER)
# A lane's share of a block: fewer ids per lane give more parallelism and a larger header.
LANE_IDS = 256
MAX_ALPHABET = 1 << 19
_DIGIT = 24
_LOW = (1 << _DIGIT) - 1
_LEVELS = 4
_PAIRS = 1 << 18
# Steps between two rebuilds of the order-0 table, and the sum at which counts are halved.
_REFRESH = 16
_MAX_TOTAL = 1 << 20


class CorruptBlock(ValueError):
    """The bytes are not a whole, unchanged block."""


class _Models:
    """The adaptive state of one block; tables are flat, so that ``take`` reads them fast."""

    def __init__(self, alphabet: int):
        self.counts = np.ones(alphabet, np.int64)
        self.seen: list[np.ndarray] = []
        # Guessed id * _LEVELS + trust in it: by the last id, and by a hash of the last two.
        self.by_last = np.zeros(alphabet, np.int64)
        self.by_pair = np.zeros(_PAIRS, np.int64)
        # Per pair of trust levels: how often order 2, order 1 or neither was right.
        self.right = np.ones(_LEVELS * _LEVELS * 3, np.int64)
        self._sum_right()
        self._sum_counts()

    def _sum_right(self) -> None:
        upto = np.cumsum(self.right.reshape(-1, 3), axis=1)
        self.right_from = (upto - self.right.reshape(-1, 3)).reshape(-1)
        self.right_share = self.right.copy()
        self.first_end, self.second_end, self.right_total = np.ascontiguousarray(upto.T)

    def _sum_counts(self) -> None:
        self.upto = np.zeros(len(self.counts) + 1, np.int64)
        np.cumsum(self.counts, out=self.upto[1:])
        self.total = int(self.upto[-1])
        self.held_by: np.ndarray | None = None

    def holder(self, place: np.ndarray) -> np.ndarray:
        """The ids whose share of the order-0 table holds each place."""
        if self.held_by is None:  # one entry a place, so that a look replaces a search
            self.held_by = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)
        return self.held_by.take(place)

    def predict(self, before: np.ndarray, last: np.ndarray) -> None:
        self.last, self.pair = last, (before * 40503 + last * 10007) & (_PAIRS - 1)
        self.one, self.two = self.by_last.take(last), self.by_pair.take(self.pair)
        self.first, self.second = self.one >> 2, self.two >> 2
        self.state = (self.two & 3) << 2 | self.one & 3

    def learn(self, ids: np.ndarray, row: np.ndarray) -> None:
        """Every lane's update in turn; where lanes share a slot, the last one stays.

        A guess that held gains trust. One that failed loses half, and is replaced at the
        lower two levels.
        """
        fresh = ids << 2
        for table, slot, old, guessed in (
            (self.by_last, self.last, self.one, self.first),
            (self.by_pair, self.pair, self.two, self.second),
        ):
            missed = np.where(old & 2, old - 1 - (old & 1), fresh)
            table[slot] = np.where(guessed == ids, np.minimum(old + 1, old | 3), missed)
        self.right += np.bincount(row, minlength=len(self.right))
        self.seen.append(ids)
        if len(self.seen) == _REFRESH:
            self.counts += 2 * np.bincount(np.concatenate(self.seen), minlength=len(self.counts))
            self.seen = []
            if self.total > _MAX_TOTAL:
                self.counts = (self.counts + 1) >> 1
            self._sum_counts()
            if self.right_total.sum() > _MAX_TOTAL:
                self.right = (self.right + 1) >> 1
            self._sum_right()


def _divided(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """Whole quotients of values below 2**49, which float division gives exactly."""
    return (a / b).astype(np.int64)


def _lanes(n: int) -> tuple[int, int]:
    lanes = max(1, n // LANE_IDS)
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """One block holding ``ids``, which must lie from 0 to ``MAX_ALPHABET`` - 1."""
    ids = np.asarray(ids, np.int64)
    n = len(ids)
    alphabet = int(ids.max()) + 1 if n else 1
    if n and (ids.min() < 0 or alphabet > MAX_ALPHABET):
        raise ValueError(f"ids must lie from 0 to {MAX_ALPHABET - 1}")
    lanes, steps = _lanes(n)
    # The last lanes are padded with id 0; decoding cuts the padding off by n.
    table = np.zeros((lanes, steps), np.int64)
    table.reshape(-1)[:n] = ids
    table = np.ascontiguousarray(table.T)
    models = _Models(alphabet)
    low = np.zeros(lanes, np.int64)
    width = np.full(lanes, 1 << (2 * _DIGIT), np.int64)
    digits: list[np.ndarray] = []
    owners: list[np.ndarray] = []

    def shift(narrow: np.ndarray) -> None:
        digits.append(low[narrow] >> _DIGIT)
        owners.append(narrow)
        low[narrow] = (low[narrow] & _LOW) << _DIGIT
        width[narrow] <<= _DIGIT

    before = last = np.zeros(lanes, np.int64)
    for now in table if n else ():
        models.predict(before, last)
        other = models.second != now
        row = models.state * 3 + other + (other & (models.first != now))
        unit = _divided(width, models.right_total.take(models.state))
        low += unit * models.right_from.take(row)
        width = unit * models.right_share.take(row)
        shift(np.flatnonzero(width <= _LOW))
        missed = np.flatnonzero(other & (models.first != now))
        wanted = now.take(missed)
        unit = _divided(width.take(missed), models.total)
        start = models.upto.take(wanted)
        low[missed] += unit * start
        width[missed] = unit * (models.upto.take(wanted + 1) - start)
        shift(np.flatnonzero(width <= _LOW))
        models.learn(now, row)
        before, last = last, now
    every = np.arange(lanes)
    shift(every)
    shift(every)
    owner = np.concatenate(owners)
    # Numpy sorts short integers in linear time.
    order = np.argsort(owner.astype(np.min_scalar_type(lanes)), kind="stable")
    code = np.concatenate(digits)[order]
    # Additions to ``low`` may have overflowed into digits written earlier.
    while (carry := code >> _DIGIT).any():
        code &= _LOW
        code[:-1] += carry[1:]
    packed = code.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
    body = np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + packed
    return struct.pack(
        _HEADER, MAGIC, n, alphabet, lanes, zlib.crc32(ids.astype("<u4").tobytes()), zlib.crc32(body)
    ) + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block as uint32; raises ``CorruptBlock`` unless both checksums hold."""
    if len(block) < _HEADER_SIZE:
        raise CorruptBlock("shorter than a header")
    magic, n, alphabet, lanes, ids_crc, body_crc = struct.unpack_from(_HEADER, block)
    body = memoryview(block)[_HEADER_SIZE :]
    if magic != MAGIC or zlib.crc32(body) != body_crc or _lanes(n)[0] != lanes:
        raise CorruptBlock("header or coded bytes are damaged")
    steps = _lanes(n)[1]
    lengths = np.frombuffer(body[: 4 * lanes], "<u4").astype(np.int64)
    packed = np.frombuffer(body[4 * lanes :], np.uint8).reshape(-1, 3).astype(np.int64)
    code = packed[:, 0] | packed[:, 1] << 8 | packed[:, 2] << 16
    # Lanes may read past their own end, never past the padding.
    code = np.concatenate([code, np.zeros(2, np.int64)])
    at = np.cumsum(lengths) - lengths
    value = code[at] << _DIGIT | code[at + 1]
    at += 2
    width = np.full(lanes, 1 << (2 * _DIGIT), np.int64)

    def shift(narrow: np.ndarray) -> None:
        value[narrow] = value[narrow] << _DIGIT | code[at[narrow]]
        width[narrow] <<= _DIGIT
        at[narrow] += 1

    models = _Models(alphabet)
    table = np.zeros((steps, lanes), np.int64)
    before = last = np.zeros(lanes, np.int64)
    for step in range(steps):
        models.predict(before, last)
        unit = _divided(width, models.right_total.take(models.state))
        place = _divided(value, unit)
        other = place >= models.first_end.take(models.state)
        neither = place >= models.second_end.take(models.state)
        row = models.state * 3 + other + neither
        value -= unit * models.right_from.take(row)
        width = unit * models.right_share.take(row)
        shift(np.flatnonzero(width <= _LOW))
        now = np.where(other, models.first, models.second)
        missed = np.flatnonzero(neither)
        unit = _divided(width.take(missed), models.total)
        wanted = models.holder(_divided(value.take(missed), unit))
        start = models.upto.take(wanted)
        value[missed] -= unit * start
        width[missed] = unit * (models.upto.take(wanted + 1) - start)
        now[missed] = wanted
        shift(np.flatnonzero(width <= _LOW))
        models.learn(now, row)
        table[step] = now
        before, last = last, now
    ids = np.ascontiguousarray(table.T).reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != ids_crc:
        raise CorruptBlock("decoded ids do not match their checksum")
    return ids
