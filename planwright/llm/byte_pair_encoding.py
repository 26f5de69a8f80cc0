"""Byte-level BPE in batched numpy merge rounds, and the way back from ids to text.

The vocabulary is read from a tokenizer file; nothing is trained. The distinct words of a
batch are merged together: their symbols lie in one flat array, each round merges the
lowest-ranked pair of every word, and a pair's rank is found by binary search in the
sorted keys of all known pairs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_PAIR = np.iinfo(np.int32).max
SPACE_BESIDE_SPACE = regex.compile(r" [\t-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u3000]|[\t-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u3000] ")
CHUNK_CHARS = 500_000  # texts encoded together
CHUNK_IDS = 200_000  # ids decoded together
CACHED_STRETCHES = 600_000  # distinct stretches remembered by a task before it starts afresh


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {chr(b if b in printable else next(spare)): b for b in range(256)}


class BytePairModel:
    """Vocabulary, merge table and special tokens of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or spec["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab, alphabet = model["vocab"], byte_alphabet()
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_ids = np.zeros(256, np.int32)
        for char, byte in alphabet.items():
            self.byte_ids[byte] = vocab[char]
        left, right = (np.array([vocab[m[i]] for m in merges], np.int64) for i in (0, 1))
        keys = left << 32 | right
        self.rank_at = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.rank_at]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        pieces = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            pieces[i] = bytes(alphabet[c] for c in token)
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_size = np.fromiter(map(len, pieces), np.int64)
        self.piece_start = np.cumsum(self.piece_size) - self.piece_size

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, NO_PAIR where there is none."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), self.keys.size - 1)
        return np.where(self.keys[at] == wanted, self.rank_at[at], NO_PAIR)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and how many each word has. Words are not empty."""
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = np.full(symbols.size, NO_PAIR, np.int32)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while symbols.size:
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=word.size))
            over = lowest == NO_PAIR
            if over.any():
                done.append((word[over], symbols[over]))
                symbols, word, rank, lowest = (x[~over] for x in (symbols, word, rank, lowest))
            at = np.flatnonzero(rank == lowest)
            order = np.arange(at.size)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
            at = at[(order - run) % 2 == 0]  # in a run like "aaaa" the pairs overlap: take every other one
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(symbols.size, bool)
            keep[at + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            at -= np.arange(at.size)
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = NO_PAIR
            changed = changed[changed + 1 < word.size]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        if not done:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts that the ids stand for; text i takes the next `counts[i]` ids."""
        size = self.piece_size[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        data = self.piece_bytes[np.repeat(self.piece_start[ids] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
        cuts = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])].tolist()
        return [data[i:j].decode("utf-8", "replace") for i, j in zip(cuts, cuts[1:])]


class Encoder(dict):
    """Encodes texts chunk by chunk and remembers the stretches it has met.

    A text is cut where a space stands between two other characters, since no word of
    the pattern reaches over such a place, and each distinct stretch is split into words
    and merged once. The keys are the stretches and the values their rows in `start` and
    `size`: a plain string is a stretch after a space, a tuple (stretch,) one without
    that space, and (token, id) a special token.
    """

    def __init__(self, model: BytePairModel):
        super().__init__()
        self.model = model
        self.find_words = regex.compile(WORD_PATTERN).findall
        self.find_stretches = regex.compile(r"\s*\S+|\s+").findall
        names = sorted(model.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.fresh: list = []
        self.ids = np.zeros(0, np.int32)
        self.size = np.zeros(0, np.int64)
        self.start = np.zeros(0, np.int64)

    def __missing__(self, stretch: str | tuple) -> int:
        self.fresh.append(stretch)
        self[stretch] = row = len(self)
        return row

    def stretches(self, text: str) -> list:
        if self.special is not None and any(token in text for token in self.model.special):
            parts = self.special.split(text)
            return [
                s
                for i, part in enumerate(parts)
                for s in ([(part, self.model.special[part])] if i % 2 else [(x,) for x in self.find_stretches(part)])
            ]
        found = text.split(" ")
        if "" in found or SPACE_BESIDE_SPACE.search(text):
            return [(x,) for x in self.find_stretches(text)]
        found[0] = (found[0],)
        return found

    def learn(self) -> None:
        """Merge the words of the stretches met for the first time."""
        words: dict[str, int] = {}
        rows, counts = [], []
        for stretch in self.fresh:
            if isinstance(stretch, tuple):
                found = [stretch] if len(stretch) == 2 else self.find_words(stretch[0])
            else:
                found = self.find_words(" " + stretch)
            counts.append(len(found))
            rows += [words.setdefault(w, len(words)) for w in found]
        plain = [w for w in words if isinstance(w, str)]
        ids, size = self.model.merge_words([w.encode() for w in plain])
        tokens = [w for w in words if not isinstance(w, str)]
        if tokens:  # put the special tokens behind the plain words
            place = {w: i for i, w in enumerate([*plain, *tokens])}
            order = np.array([place[w] for w in words])
            rows = order[rows]
            ids = np.concatenate([ids, np.array([i for _, i in tokens], np.int32)])
            size = np.concatenate([size, np.ones(len(tokens), np.int64)])
        ids, size = _gather(ids, np.cumsum(size) - size, size, np.array(rows, np.int64), np.array(counts))
        self.start = np.concatenate([self.start, self.ids.size + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, ids])
        self.fresh = []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        if len(self) > CACHED_STRETCHES:
            self.forget()
        rows, counts = [], []
        for text in texts:
            found = self.stretches(text) if text else []
            counts.append(len(found))
            rows.append(np.fromiter(map(self.__getitem__, found), np.int64, len(found)))
        if self.fresh:
            self.learn()
        return _gather(self.ids, self.start, self.size, np.concatenate(rows), np.array(counts))


def _gather(values: np.ndarray, start: np.ndarray, size: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> tuple:
    """Lay the pieces `values[start[r]:start[r] + size[r]]` end to end; also how many values each run of `counts` rows has."""
    size = size[rows]
    ends = np.concatenate([[0], np.cumsum(size)])
    laid = values[np.repeat(start[rows] - ends[:-1], size) + np.arange(ends[-1])]
    return laid, np.diff(ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])])


def _chunks(texts: Iterator[str]) -> Iterator[list[str]]:
    chunk, chars = [], 0
    for text in texts:
        chunk.append(text)
        chars += len(text)
        if chars >= CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
    if chunk:
        yield chunk


def load_model(tokenizer: str | None = None) -> BytePairModel:
    """Read a tokenizer file; without a path, byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    return BytePairModel(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encode_column(text: Column, model: BytePairModel) -> Column:
    """Token ids of a text column as an array of int; null and empty texts give an empty array.

    The strings of special tokens inside a text become those tokens; none is added.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for batch in batches:
            ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for chunk in _chunks(t.as_py() or "" for t in batch):
                found, count = encoder.encode(chunk)
                ids.append(found)
                counts.append(count)
            ends = np.cumsum(np.concatenate(counts)).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_column(ids: Column, model: BytePairModel) -> Column:
    """The text that a column of token ids stands for; null gives null, no ids give an empty text."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, ends = np.asarray(batch.flatten()), batch.offsets.to_numpy() - batch.offsets[0].as_py()
            # decoding takes many times the memory of the text, so a batch is decoded in parts
            cuts = [0, *(np.flatnonzero(np.diff(ends[1:] // CHUNK_IDS)) + 1).tolist(), len(batch)]
            texts = [t for i, j in zip(cuts, cuts[1:]) for t in model.decode(ids[ends[i] : ends[j]], np.diff(ends[i : j + 1]))]
            yield pa.array(texts, pa.string(), mask=np.asarray(batch.is_null()))

    return F.arrow_udf(decode, "string")(ids)
