"""Byte-level BPE encoding and decoding with a queue of merge ranks.

Pre-tokens lie one after another in one linked list of tokens.  The queue has
a bucket of list positions per merge rank, and a hierarchy of bitmaps finds
the lowest rank that has any.  All positions of that rank merge at once; those
whose pair has changed since they were queued are stale and skipped.  The cost
grows with the number of bytes, whether they form many short pre-tokens or one
very long one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.chunk_cache import ChunkCache
from riskloom.llm.common import TaskFile, slices

#: how text is split before merging, as the vocabulary's publisher defines it
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RankQueue:
    """Positions by rank, lowest rank first.

    A bit of a level says whether the 64-bit word below it has any bit set, so
    the next rank is found with one find-first-set per level.
    """

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels: list[list[int]] = []
        while ranks > 1:
            ranks = -(-ranks // 64)
            self.levels.append([0] * ranks)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, part in zip(ranks[starts].tolist(), np.split(positions, starts[1:])):
            if rank in self.buckets:
                self.buckets[rank].append(part)
                continue
            self.buckets[rank] = [part]
            for level in self.levels:
                word, bit = divmod(rank, 64)
                level[word] |= 1 << bit
                rank = word

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank and its positions in ascending order."""
        if not self.buckets:
            return None
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank * 64 + (word & -word).bit_length() - 1
        parts, at = self.buckets.pop(rank), rank
        for level in self.levels:
            word, bit = divmod(at, 64)
            level[word] &= ~(1 << bit)
            if level[word]:
                break
            at = word
        return rank, np.unique(np.concatenate(parts)) if len(parts) > 1 else parts[0]


class BytePairs:
    """Encoder and decoder for a vocabulary of byte strings by rank; an id is a rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.size = ranks, max(ranks.values()) + 2
        self.bytes = {i: b for b, i in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = [(ranks[a], ranks[b], r) for whole, r in ranks.items() for k in range(1, len(whole))
                 if (a := whole[:k]) in ranks and (b := whole[k:]) in ranks]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        keys = left * self.size + right
        order = np.argsort(keys)
        self.keys, self.merged = np.append(keys[order], -1), np.append(merged[order], -1)
        #: by token, the tokens of lower rank that it can become part of
        self.lower: dict[int, set[int]] = {}
        for part in (left, right):
            for a, r in zip(part[merged < part].tolist(), merged[merged < part].tolist()):
                self.lower.setdefault(a, set()).add(r)
        self.reaches: dict[int, int] = {}
        self.split = regex.compile(SPLIT_PATTERN)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each neighbouring pair, -1 where the two don't merge."""
        wanted = left * self.size + right
        at = np.searchsorted(self.keys[:-1], wanted)
        return np.where(self.keys[at] == wanted, self.merged[at], -1)

    def _reach(self, rank: int) -> int:
        """How far a merge of ``rank`` can spread, in bytes, before the next merge of that rank; 0 if not at all."""
        if rank not in self.lower:
            return 0
        if rank not in self.reaches:
            seen, new = set(), {rank}
            while new:
                seen |= new
                new = {r for x in new for r in self.lower.get(x, ()) if r < rank} - seen
            self.reaches[rank] = 2 * max(len(self.bytes[r]) for r in seen)
        return self.reaches[rank]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each pre-token as little-endian unsigned 32-bit integers."""
        lengths = np.array([len(w) for w in words], np.int64)
        stops = np.cumsum(lengths + 1)  # a barrier, which no pair contains, closes each pre-token
        token = np.full(int(stops[-1]) if len(words) else 0, self.size - 1, np.int64)
        word = np.repeat(np.arange(len(words)), lengths + 1)
        inside = np.ones(len(token), bool)
        inside[stops - 1] = False
        token[inside] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        rank = np.append(self._pair_ranks(token[:-1], token[1:]), -1) if len(token) else token
        queue = RankQueue(self.size)
        first = np.flatnonzero(rank >= 0)
        queue.push(rank[first], first)
        while (head := queue.pop()) is not None:
            merged, at = head
            at = at[rank[at] == merged]  # the others are stale
            if not len(at):
                continue
            if len(at) > 1 and (reach := self._reach(merged)):
                # a lower rank may come up beside the first merge and go before its neighbours
                close = np.append(False, (np.diff(at) <= reach) & (word[at[1:]] == word[at[:-1]]))
                if close.any():
                    queue.push(np.full(np.count_nonzero(close), merged), at[close])
                    at = at[~close]
            chained = np.append(False, after[at[:-1]] == at[1:])
            if chained.any():  # of overlapping pairs the leftmost merges, then every second one
                k = np.arange(len(at))
                at = at[(k - np.maximum.accumulate(np.where(chained, 0, k))) % 2 == 0]
            gone = after[at]
            token[at], token[gone], rank[gone] = merged, -1, -1
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            changed = np.concatenate((at, left[left >= 0]))
            rank[changed] = self._pair_ranks(token[changed], token[after[changed]])
            changed = changed[rank[changed] >= 0]
            if len(changed):
                queue.push(rank[changed], changed)
        kept = token >= 0
        places = np.cumsum(kept)[stops - 1] if len(words) else stops  # ids up to each barrier, with it
        ids = token[kept].astype("<u4").tobytes()
        starts = [0, *(4 * places).tolist()]
        return [ids[a:b - 4] for a, b in zip(starts, starts[1:])]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Split each string into pre-tokens and encode those that are not tokens themselves."""
        parts = [[x.encode() for x in self.split.findall(c)] for c in chunks]
        known = {w: self.ranks.get(w) for w in set().union(*parts)}
        rest = [w for w, r in known.items() if r is None]
        ids = {w: r.to_bytes(4, "little") for w, r in known.items() if r is not None} | dict(zip(rest, self.merge(rest)))
        return [b"".join(map(ids.__getitem__, p)) for p in parts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_ranks(content: bytes) -> tuple[BytePairs, ChunkCache]:
    """Encoder and its cache from the lines of a rank file: a base64 token and its rank."""
    pairs = BytePairs({base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())})
    return pairs, ChunkCache(pairs.encode_chunks, max_chars=8_000_000)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` per row of ``docs``.

    ``ids`` holds little-endian unsigned 32-bit integers and ``decoded`` the
    bytes they stand for.  A null or empty text has no ids.  Special tokens are
    ordinary text.  Repeated rows and null doc_ids stay as they are.
    """
    vocabulary = TaskFile(docs.sparkSession, rank_file, load_ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, cache = vocabulary.get()
        for names, texts in (b.columns for b in slices(batches, 2000)):
            ids = cache.encode(texts.to_pylist())
            yield pa.record_batch({"doc_id": names, "ids": pa.array(ids, pa.binary()),
                                   "decoded": pa.array(map(pairs.decode, ids), pa.binary())})

    return (docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded"))
