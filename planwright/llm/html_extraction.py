"""Main text of web pages: a linear-chain conditional random field over the blocks of a page.

A page is read as a sequence of leaf blocks, the stretches of text between block-level
tags. Each block is described by its ancestors (tags, words in class and id) and its text.
The field scores main text against the rest for each block and for each step from one block to
the next; Viterbi decoding picks the best sequence. Weights are learnt from labelled pages.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from planwright.llm.labelled_pages import labelled_pages

ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+(?:>|\Z)"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|noscript|template|svg|select|iframe)\b{ATTRIBUTES}.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Tags that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An item ends where the next one begins, unless a new list or table starts between them.
ITEMS = {"li": "ul ol menu", "td": "table", "th": "table", "tr": "table", "dt": "dl", "dd": "dl"}
TRAINING_PAGES = 600
SEEN_TAGS = 100_000  # opening tags whose features a process remembers


def leaf_blocks(html: str) -> list[tuple[str, frozenset[str]]]:
    """The text blocks of a page in order, each with its features."""
    blocks: list[tuple[str, frozenset[str]]] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    text: list[str] = []
    chars = [0, 0]  # outside and inside of links
    links = at = 0

    def close_block() -> None:
        nonlocal text
        words = " ".join("".join(text).split())
        if words:
            blocks.append((words, stack_features() | _text_features(words, chars)))
        text = []
        chars[:] = 0, 0

    def stack_features() -> frozenset[str]:
        return stack[-1][1]

    def leave(depth: int) -> None:
        nonlocal links
        links -= sum(tag == "a" for tag, _ in stack[depth:])
        del stack[depth:]

    for m in MARKUP.finditer(html):
        if m.start() > at:
            piece = html[at : m.start()]
            text.append(unescape(piece) if "&" in piece else piece)
            chars[links > 0] += len(piece)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br" or tag == "img":
            text.append(" ")
            continue
        inline = tag in INLINE
        if not inline:
            close_block()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth and not (inline and any(t not in INLINE for t, _ in stack[depth + 1 :])):
                leave(depth)
            continue
        if not inline:
            _end_implied(stack, tag, leave)
        if tag not in VOID:
            stack.append((tag, stack[-1][1] if inline else stack[-1][1] | _tag_features(tag, m[4])))
            links += tag == "a"
    if at < len(html):
        piece = html[at:]
        text.append(unescape(piece))
        chars[links > 0] += len(piece)
    close_block()
    return blocks


def _end_implied(stack: list, tag: str, leave) -> None:
    """Close the open elements that a new element ends without a closing tag."""
    around = ITEMS.get(tag, "").split()
    for i in range(len(stack) - 1, 0, -1):
        name = stack[i][0]
        if name == "p" or (around and name == tag):
            leave(i)
        elif name not in INLINE and (not around or name in around):
            break


seen_tags: dict[tuple[str, str], frozenset[str]] = {}


def _tag_features(tag: str, attributes: str) -> frozenset[str]:
    if (tag, attributes) not in seen_tags:
        if len(seen_tags) >= SEEN_TAGS:
            seen_tags.clear()
        names = " ".join(NAMES.findall(attributes)) if len(attributes) > 1 else ""
        spaced = re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()
        seen_tags[tag, attributes] = frozenset([f"<{tag}>", *re.findall(r"[a-z]+", spaced)])
    return seen_tags[tag, attributes]


def _text_features(text: str, chars: list[int]) -> frozenset[str]:
    size = "short" if len(text) < 30 else "medium" if len(text) < 150 else "long"
    linked = "linked" if chars[1] > chars[0] else "unlinked"
    return frozenset([f"#{size}", f"#{linked}", "#sentence" if text[-1] in ".!?…:" else "#phrase"] + ["#©"] * ("©" in text))


class BlockField:
    """The trained field. Only the lead of "main text" over "other" matters for a block, so each feature has one weight."""

    def __init__(self, pages: list[tuple[list[frozenset[str]], list[int]]], steps: int = 300, decay: float = 1e-3):
        names = sorted({f for blocks, _ in pages for features in blocks for f in features})
        number = {name: i for i, name in enumerate(names)}
        longest = max(len(labels) for _, labels in pages)
        inputs = np.zeros((len(pages), longest, len(names)), np.float32)
        labels, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
        for i, (blocks, own) in enumerate(pages):
            labels[i, : len(own)], real[i, : len(own)] = own, True
            for j, features in enumerate(blocks):
                inputs[i, j, [number[f] for f in features]] = 1
        weights, moves = np.zeros(len(names)), np.zeros((2, 2))
        moment = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, moves)]
        flat = inputs.reshape(-1, len(names))
        seen_moves = np.zeros((2, 2))
        both = real[:, 1:]
        np.add.at(seen_moves, (labels[:, :-1][both], labels[:, 1:][both]), 1)
        for step in range(1, steps + 1):
            scores = (flat @ weights.astype(np.float32)).reshape(real.shape)
            expected, expected_moves = _marginals(scores, moves, real)
            slopes = (
                flat.T @ ((labels - expected) * real).ravel() / len(pages) - decay * weights,
                (seen_moves - expected_moves) / len(pages) - decay * moves,
            )
            for p, slope, (first, second) in zip((weights, moves), slopes, moment):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                p += 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        self.weights = dict(zip(names, weights.tolist()))
        self.moves = moves.tolist()

    def decode(self, blocks: list[frozenset[str]]) -> list[bool]:
        """For each block whether it is main text, in the most likely sequence (Viterbi)."""
        (oo, om), (mo, mm) = self.moves
        weigh = self.weights.get
        back, other, main = [], 0.0, 0.0
        for i, features in enumerate(blocks):
            score = sum([weigh(f, 0.0) for f in features])
            if i:
                from_main = (main + mo > other + oo, main + mm >= other + om)
                other, main = max(main + mo, other + oo), max(main + mm, other + om)
                back.append(from_main)
            main += score
        path = [main > other]
        for from_main in reversed(back):
            path.append(from_main[path[-1]])
        return path[::-1] if blocks else []


def _marginals(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward for all pages at once: the chance of main text per block, expected counts of moves."""
    pages, longest = scores.shape
    emit = np.stack([np.zeros_like(scores), scores], axis=2).astype(np.float64)
    ahead, behind = np.zeros((longest, pages, 2)), np.zeros((longest, pages, 2))
    ahead[0] = emit[:, 0]
    for t in range(1, longest):
        step = np.logaddexp(*(ahead[t - 1][:, i, None] + moves[i] for i in (0, 1))) + emit[:, t]
        ahead[t] = np.where(real[:, t, None], step, ahead[t - 1])
    for t in range(longest - 2, -1, -1):
        after = emit[:, t + 1] + behind[t + 1]
        step = np.logaddexp(*(moves[None, :, j] + after[:, j, None] for j in (0, 1)))
        behind[t] = np.where(real[:, t + 1, None], step, 0)
    total = np.logaddexp(ahead[-1][:, 0], ahead[-1][:, 1])
    main = np.exp(ahead[..., 1] + behind[..., 1] - total).T
    pairs = ahead[:-1, :, :, None] + moves + (emit.transpose(1, 0, 2) + behind)[1:, :, None, :] - total[:, None, None]
    return main, (np.exp(pairs) * real.T[1:, :, None, None]).sum(axis=(0, 1))


@lru_cache(1)
def train_field(count: int = TRAINING_PAGES) -> BlockField:
    """Fit the field on `count` labelled pages; takes a few seconds, once per process."""
    pages = []
    for html, labels in labelled_pages(count):
        blocks = leaf_blocks(html)
        own = [labels[re.search(r"w\d+a*", text)[0]] for text, _ in blocks]
        if own:
            pages.append(([features for _, features in blocks], own))
    return BlockField(pages)


def main_text(html: str, field: BlockField) -> str:
    """The main text of one page, its blocks separated by an empty line."""
    blocks = leaf_blocks(html)
    kept = field.decode([features for _, features in blocks])
    return "\n\n".join(text for (text, _), keep in zip(blocks, kept) if keep)


def main_text_column(html: Column, field: BlockField | None = None) -> Column:
    """The main text of a column of whole pages; empty for null, for empty pages and where there is none."""
    field = field or train_field()

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", field) for p in pages], pa.string())

    return F.arrow_udf(extract, "string")(html)
