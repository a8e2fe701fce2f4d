"""Sorted runs of suffixes: front coding, and merging without comparing known prefixes.

In a sorted run each suffix repeats the beginning of the one before it. A run
therefore stores the length of that common prefix and the rest only. The same
lengths speed up merging: of two candidates, the one that shares more with the
suffix put out last is the smaller one, and where both share equally much, the
comparison starts behind the shared part.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import zstandard

ENTRY = struct.Struct("<IIqI")


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree on ``known`` bytes."""
    most, at = min(len(a), len(b)), known
    while at < most and a[at:at + 64] == b[at:at + 64]:
        at += 64
    for step in (32, 16, 8, 4, 2, 1):
        if a[at:at + step] == b[at:at + step]:
            at += step
    return min(at, most)


def pack_run(entries: Iterable[tuple[bytes, bytes, int]]) -> bytes:
    """A compressed run of (suffix, text before it, name), sorted by suffix."""
    out, last = [], b""
    for suffix, before, name in sorted(entries):
        shared = common_prefix(last, suffix)
        out += [ENTRY.pack(shared, len(suffix) - shared, name, len(before)),
                suffix[shared:], before]
        last = suffix
    return zstandard.ZstdCompressor(level=3).compress(b"".join(out))


def unpack_run(run: bytes) -> Iterator[tuple[int, bytes, bytes, int]]:
    """(prefix shared with the suffix before, suffix, text before it, name)."""
    raw, at, last = zstandard.ZstdDecompressor().decompress(run), 0, b""
    while at < len(raw):
        shared, rest, name, before = ENTRY.unpack_from(raw, at)
        at += ENTRY.size
        last = last[:shared] + raw[at:at + rest]
        at += rest + before
        yield shared, last, raw[at - before:at], name


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, bytes, bytes, int]]:
    """Merge packed runs with a loser tree; yields like ``unpack_run``."""
    sources = [unpack_run(r) for r in runs]
    size = 1 << max(len(sources) - 1, 0).bit_length()
    # Of each run's next suffix: prefix shared with the last output, and the entry.
    heads = [next(s, None) for s in sources] + [None] * (size - len(sources))
    shared = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser then knows what it shares with the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y = heads[a][1], heads[b][1]
        both = common_prefix(x, y, shared[a])
        won, lost = (a, b) if x[both:both + 1] <= y[both:both + 1] else (b, a)
        shared[lost] = both
        return won, lost

    losers, level = [0] * size, list(range(size))
    while len(level) > 1:
        games = [play(*level[k:k + 2]) for k in range(0, len(level), 2)]
        losers[len(games):2 * len(games)] = [lost for _, lost in games]
        level = [won for won, _ in games]
    best = level[0]
    while heads[best] is not None:
        yield shared[best], *heads[best][1:]
        heads[best] = next(sources[best], None)
        shared[best] = heads[best][0] if heads[best] else 0
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
