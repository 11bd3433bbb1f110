"""Byte-pair encoding of whole text columns with numpy.

Texts are cut into pre-tokens by character classes, and pre-tokens not met before are
merged together: they are held as one ragged array of symbols, every sequence applies
its lowest-ranked pair in the same step, and what survives are the token ids. Results
equal those of the ``tokenizers`` library for byte-level vocabularies (checked in the
tests), special strings inside texts included.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from cinerank.llm.arrays import blocks, span_hashes

LETTER, NUMBER, SPACE, OTHER, SPECIAL = range(5)
NO_RANK = np.int32(2**31 - 1)
CACHE_SLOTS = 1 << 20
CACHE_IDS = 1 << 23


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    chars = "".join(map(chr, [*range(0xD800), *[0x20] * 0x800, *range(0xE000, 0x110000)]))
    classes = np.full(len(chars), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, chars):
            classes[run.start() : run.end()] = kind
    return classes


@lru_cache(1)
def byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCoder:
    """Token ids of texts under a byte-level vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_ids = np.zeros(256, np.int32)
        for character, byte in byte_characters().items():
            self.byte_ids[byte] = vocabulary[character]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pairs, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged_ids = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        self.forget()

    def forget(self) -> None:
        """Empty the table of known pre-tokens, which keeps its memory bounded."""
        self.known = np.zeros(CACHE_SLOTS, np.uint64)
        self.known_at = np.zeros((CACHE_SLOTS, 2), np.int64)
        self.pool, self.pooled = np.zeros(1 << 16, np.int32), 0

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens in one array, and where each one's ids start and end in it."""
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        symbols = self.byte_ids[np.frombuffer(b"".join(tokens), np.uint8)]
        owner = np.repeat(np.arange(len(tokens)), lengths)
        out_symbols, out_owner = [], []
        joined = np.concatenate((owner[1:] == owner[:-1], [False]))  # with the next symbol
        ranks = np.where(joined, self.ranks_of(symbols, np.roll(symbols, -1)), NO_RANK)
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(first, append=len(symbols))
            lowest = np.minimum.reduceat(ranks, first)
            open_ = np.repeat(lowest != NO_RANK, sizes)
            if not open_.all():  # sequences without a mergeable pair are finished
                out_symbols.append(symbols[~open_])
                out_owner.append(owner[~open_])
                symbols, owner, ranks = symbols[open_], owner[open_], ranks[open_]
                lowest, sizes = lowest[lowest != NO_RANK], sizes[lowest != NO_RANK]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run such as "aaa" pairs overlap: every second one counts, from the left.
            run = np.concatenate(([True], np.diff(hits) != 1))
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            symbols[hits] = self.merged_ids[ranks[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            moved = hits - np.arange(len(hits))
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            touched = np.zeros(len(symbols) + 1, bool)  # the place past the end takes "one before the first"
            touched[moved] = touched[moved - 1] = True
            changed = np.flatnonzero(touched[:-1])
            following = np.minimum(changed + 1, len(symbols) - 1)
            same = (following > changed) & (owner[changed] == owner[following])
            ranks[changed] = np.where(same, self.ranks_of(symbols[changed], symbols[following]), NO_RANK)
        owner = np.concatenate([*out_owner, owner])
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(tokens)))
        return np.concatenate([*out_symbols, symbols])[order], np.stack((np.append(0, ends[:-1]), ends), 1)

    def pre_tokens(self, codes: np.ndarray, offsets: np.ndarray, specials: list[tuple[int, int]]) -> np.ndarray:
        """Where pre-tokens start: contractions, words, numbers and signs with one blank
        before them, and white space, whose last character stands alone before a word."""
        kinds = character_classes()[codes]
        cut = np.zeros(len(codes) + 1, bool)
        cut[offsets] = True
        for a, b in specials:
            kinds[a:b] = SPECIAL
            cut[[a, b]] = True
        run = cut[:-1].copy()
        run[1:] |= kinds[1:] != kinds[:-1]
        start = run.copy()
        space = kinds == SPACE
        last = np.flatnonzero(space[:-1] & ~space[1:] & ~cut[1:-1])  # white space before other text
        start[last] = True
        blank = last[codes[last] == 0x20]
        start[blank + 1] = False
        # 's 't 'm 'd 're 've 'll where an apostrophe starts a pre-token
        quote = np.flatnonzero(start[:-1] & (codes[:-1] == ord("'")) & ~cut[1:-1])
        one = codes[quote + 1]
        two = np.where(cut[np.minimum(quote + 2, len(codes))], 0, codes[np.minimum(quote + 2, len(codes) - 1)])
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        for part, size in ((quote[single], 2), (quote[double], 3)):
            start[part + 1] = False
            after = part + size
            start[after[after < len(codes)]] = True
        return np.flatnonzero(start)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For texts given as UTF-8 bytes: per pre-token the start and end of its ids in
        ``self.pool``, and per text the index of its first pre-token."""
        text = data.tobytes().decode("utf-8")
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if len(codes) != len(data):
            offsets = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        if not len(codes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        specials = [m.span() for s in self.special if s in text for m in regex.finditer(regex.escape(s), text)]
        ends_of_texts = set(offsets.tolist()) if specials else ()
        specials = [(a, b) for a, b in specials if not any(c in ends_of_texts for c in range(a + 1, b))]
        starts = self.pre_tokens(codes, offsets, specials)
        ends = np.append(starts[1:], len(codes))
        hashes = span_hashes(codes.astype(np.uint64) + np.uint64(1), starts, ends)
        if self.pooled > CACHE_IDS:
            self.forget()
        slots = (hashes & np.uint64(CACHE_SLOTS - 1)).astype(np.int64)
        at = self.known_at[slots]
        missed = np.flatnonzero(self.known[slots] != hashes)
        if len(missed):
            _, which, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            new = missed[which]
            tokens = [text[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            ids, spans = self.merge([t.encode() for t in tokens])
            for i in [i for i, t in enumerate(tokens) if t in self.special] if specials else ():
                ids[spans[i, 0]], spans[i, 1] = self.special[tokens[i]], spans[i, 0] + 1
            spans += self.pooled
            while self.pooled + len(ids) > len(self.pool):
                self.pool = np.concatenate((self.pool, np.zeros_like(self.pool)))
            self.pool[self.pooled : self.pooled + len(ids)] = ids
            self.pooled += len(ids)
            at[missed] = spans[back]
            self.known[slots[new]] = hashes[new]
            self.known_at[slots[new]] = spans
        return at[:, 0], at[:, 1], np.searchsorted(starts, offsets)

    def counts(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        found = [np.zeros(0, np.int64)]
        for _, _, data, offsets in blocks(column):
            first, last, texts = self.encode(data, offsets)
            found.append(np.diff(np.append(0, np.cumsum(last - first))[texts]))
        return np.concatenate(found)


@lru_cache(2)
def coder(path: str) -> BytePairCoder:
    """One coder per process and vocabulary, so known pre-tokens serve later batches."""
    return BytePairCoder(path)
