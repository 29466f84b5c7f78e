"""Token ids of whole texts from the ids of their chunks.

A tokenizer that splits text before a space followed by a word gives a text the
same ids as its chunks one after another.  Most chunks repeat, so each Python
process encodes a chunk once and remembers its ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence

import numpy as np
from tokenizers import Tokenizer

#: A cut that no pre-tokenizer rule crosses: before a single space between two visible characters.
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Further ones inside a chunk: between a letter and punctuation or a line end, and after a single line end.
INNER_CUT = re.compile(r"(?<=[^\W\d_])(?=[.,;:!?\n])|(?<=\S\n)(?=[^\W\d_])")


class ChunkCache:
    """``encode`` returns each text's ids as little-endian unsigned 32-bit integers.

    ``encode_chunks`` gives the ids of strings that it may see in any order.
    Memory is bounded: at ``max_chars`` remembered characters the cache starts anew.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]], lower_case: bool = False,
                 max_chars: int = 8_000_000):
        self.encode_chunks, self.lower_case, self.max_chars = encode_chunks, lower_case, max_chars
        self._clear()

    def _clear(self) -> None:
        #: ids by exact string; ids of a space and the string, or None where a cut there is not safe
        self.exact: dict[str, bytes] = {}
        self.spaced: dict[str, bytes | None] = {}
        self.chars = 0

    def _learn(self, exact: set[str], spaced: set[str]) -> None:
        """Remember the ids of new strings, and of new words as they are after a space."""
        parts = {}
        for w in spaced:
            if not w or w[0].isspace() or w[-1].isspace():
                self.spaced[w] = None
            elif len(found := INNER_CUT.split(w)) > 1 and not found[0][-1].isspace():
                parts[w] = found
        whole = [w for w in spaced | {p[0] for p in parts.values()} if w not in parts and w not in self.spaced]
        strings = list(exact.union(*(p[1:] for p in parts.values())) - self.exact.keys())
        ids = self.encode_chunks(strings + [" " + w for w in whole])
        self.exact.update(zip(strings, ids))
        self.spaced.update(zip(whole, ids[len(strings):]))
        for w, (first, *rest) in parts.items():
            self.spaced[w] = self.spaced[first] + b"".join(map(self.exact.__getitem__, rest))
        self.chars += sum(len(w) + 8 for group in (strings, whole, parts) for w in group)

    def prepare(self, text: str | None) -> str:
        """The text to look up; A-Z in lower case where the tokenizer would do that anyway."""
        return (text or "").encode().lower().decode() if self.lower_case else text or ""

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        texts = list(map(self.prepare, texts))
        if self.chars > self.max_chars:
            self._clear()
        heads, known, gaps, new = [], [], {}, set()
        for k, text in enumerate(texts):
            head, *rest = text.split(" ")
            ids = list(map(self.spaced.get, rest))
            if None in ids:
                gaps[k] = [(j, rest[j]) for j, x in enumerate(ids) if x is None]
                new.update(w for _, w in gaps[k])
            heads.append(head)
            known.append(ids)
        self._learn(set(heads), new - self.spaced.keys())
        uncut = {k: SAFE_CUT.split(texts[k]) for k, head in enumerate(heads) if head[-1:].isspace()}
        for k, words in gaps.items():
            for j, w in words:
                known[k][j] = self.spaced[w]
            if None in known[k]:
                uncut[k] = SAFE_CUT.split(texts[k])
        self._learn(set().union(*uncut.values()), set())
        return [b"".join(map(self.exact.__getitem__, uncut[k])) if k in uncut else self.exact[head] + b"".join(ids)
                for k, (head, ids) in enumerate(zip(heads, known))]


def library_cache(content: bytes) -> ChunkCache:
    """A cache over a tokenizer of the tokenizers library, given the contents of its JSON file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.encode_special_tokens = True

    # many words are encoded as one text, with a token between them that none of them contains
    joint, mark = next((x, ids[0]) for x in ("\n", " \x01 ")
                       if len(ids := tokenizer.encode(x, add_special_tokens=False).ids) == 1)

    def simple(chunk: str) -> bool:
        word = chunk[1:] if chunk[:1] == " " else chunk
        return word.split() == [word] and "\x01" not in word

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        words, others = [], []
        for c in chunks:
            (words if simple(c) else others).append(c)
        ids: list[bytes] = []
        for lo in range(0, len(words), 4000):
            part = words[lo:lo + 4000]
            texts = [joint.join(part[k:k + 200]) for k in range(0, len(part), 200)]
            for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                found = np.array(x.ids, "<u4")
                cuts, found = (4 * np.flatnonzero(found == mark)).tolist(), found.tobytes()
                ids += [found[i:j] for i, j in zip([0, *(k + 4 for k in cuts)], [*cuts, len(found)])]
        known = dict(zip(words, ids))
        for lo in range(0, len(others), 50):
            part = others[lo:lo + 50]
            known.update(zip(part, (array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(part, add_special_tokens=False))))
        return list(map(known.__getitem__, chunks))

    normalizer = json.loads(content)["normalizer"] or {}
    steps = normalizer.get("normalizers", [normalizer])
    return ChunkCache(encode_chunks, lower_case=any(x.get("type") == "Lowercase" for x in steps))
