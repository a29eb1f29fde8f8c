"""Token counts that follow edits without encoding a document again.

A byte-pair encoding never crosses the pre-tokens that a pattern splits a text into, so the count of a text is the sum over
its pre-tokens. Each document keeps them in the leaves of a segment tree whose inner nodes hold the sums of characters
and tokens below. An edit encodes only the pre-tokens it touches and those whose split could depend on it,
until the new split meets the old one; then only the sums above the touched leaves change.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

# The split pattern that belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
LEAF = 64
CACHED_PIECES = 500_000


class PieceCounter:
    """Splits texts into pre-tokens and counts their tokens; remembers the counts of recent pre-tokens."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(SPLIT)
        self.known: dict[str, int] = {}

    def count(self, piece: str) -> int:
        number = self.known.get(piece)
        if number is None:
            if len(self.known) >= CACHED_PIECES:
                self.known.clear()
            number = self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return number


@functools.lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(path)


class TokenTree:
    """Pre-tokens of one text as (characters, tokens), ``LEAF`` to a leaf, under a binary tree of sums."""

    def __init__(self, pieces: np.ndarray) -> None:
        leaves = max(1, -(-len(pieces) // LEAF))
        self.first = 1 << (leaves - 1).bit_length()
        self.leaves = [pieces[k * LEAF : (k + 1) * LEAF] for k in range(self.first)]
        self.sums = np.zeros((2 * self.first, 2), np.int64)
        self.sums[self.first : self.first + leaves] = [leaf.sum(axis=0) for leaf in self.leaves[:leaves]]
        for node in range(self.first - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    @classmethod
    def of_text(cls, text: str, counter: PieceCounter) -> TokenTree:
        pieces = counter.pattern.findall(text)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        return cls(np.column_stack([sizes, np.fromiter(map(counter.count, pieces), np.int64, len(pieces))]))

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the position at which it begins; the last one for the end."""
        node, begin = 1, 0
        while node < self.first:
            node *= 2
            if position - begin >= self.sums[node, 0] and self.sums[node + 1, 0]:
                begin += int(self.sums[node, 0])
                node += 1
        return node - self.first, begin

    def replace(self, text: str, start: int, end: int, new: str, counter: PieceCounter) -> tuple[str, int]:
        """Put ``new`` in place of ``text[start:end]``; returns the new text and how many pre-tokens were encoded."""
        edited = text[:start] + new + text[end:]
        # A pre-token's split can depend on two characters after it.
        low, begin = self.leaf_at(max(start - 2, 0))
        while low and begin + (self.leaves[low][0, 0] if len(self.leaves[low]) else 0) > start - 2:
            low -= 1
            begin -= int(self.sums[self.first + low, 0])
        bounds = begin + np.cumsum(self.leaves[low][:, 0])
        kept = int(np.searchsorted(bounds, start - 2, side="right"))
        position = int(bounds[kept - 1]) if kept else begin
        shift, edge = len(edited) - len(text), start + len(new)
        high, high_begin, encoded = low, begin, []
        bounds = np.concatenate(([begin], bounds))
        for match in counter.pattern.finditer(edited, position):
            encoded.append((match.end() - match.start(), counter.count(match[0])))
            position = match.end()
            if position < edge:
                continue
            while position - shift > bounds[-1]:
                high_begin, high = int(bounds[-1]), high + 1
                bounds = high_begin + np.concatenate(([0], np.cumsum(self.leaves[high][:, 0])))
            if position - shift in bounds:
                break
        else:
            high, bounds = self.first - 1, np.zeros(0)
        after = int(np.searchsorted(bounds, position - shift)) if len(bounds) else len(self.leaves[high])
        middle = np.array(encoded, np.int64).reshape(-1, 2)
        joined = np.concatenate([self.leaves[low][:kept], middle, self.leaves[high][after:]])
        for leaf in range(low, high + 1):
            self._set_leaf(leaf, joined if leaf == low else joined[:0])
        return edited, len(encoded)

    def _set_leaf(self, leaf: int, pieces: np.ndarray) -> None:
        change = pieces.sum(axis=0) - self.sums[self.first + leaf]
        self.leaves[leaf] = pieces
        node = self.first + leaf
        while node and change.any():
            self.sums[node] += change
            node //= 2

    def to_bytes(self) -> bytes:
        return np.concatenate(self.leaves).astype(np.uint32).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenTree:
        return cls(np.frombuffer(data, np.uint32).astype(np.int64).reshape(-1, 2))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_tree(text: Column | str, vocabulary: str | None = None) -> Column:
    """The token tree of a text, as bytes to store with the document; null for a null text."""

    @F.pandas_udf(BinaryType())
    def build(texts: pd.Series) -> pd.Series:
        counter = piece_counter(vocabulary or default_vocabulary())
        return texts.map(lambda t: None if t is None else TokenTree.of_text(t, counter).to_bytes())

    return build(text)


def edit_counts(docs: DataFrame, tree: Column | None = None, vocabulary: str | None = None) -> DataFrame:
    """Apply the ``edits`` of every row of ``docs`` (``doc_id``, ``text``, ``edits``) in order and keep its count current.

    ``edits`` is an array of (``start``, ``end``, ``new``): characters from ``start`` up to ``end`` of the text so far give way
    to ``new``. Positions beyond the text mean its end; a null edit, or null ``edits``, changes nothing. Returned are
    ``doc_id``, ``text`` after the edits, ``tokens_before``, ``tokens_after`` and ``encoded``, the pre-tokens that the edits
    had encoded. A null text counts as empty. With ``tree``, the stored tree of the text, only the edits are
    encoded and the new ``tree`` is returned too; without it the text is encoded first and no tree is returned.
    ``vocabulary`` is a rank file that every executor can read, by default from the folder TOKENIZER_DIR.
    """
    fields = [StructField("text", StringType())]
    fields += [StructField(name, LongType()) for name in ("tokens_before", "tokens_after", "encoded")]
    fields += [StructField("tree", BinaryType())] if tree is not None else []

    def update(texts: pd.Series, edits: pd.Series, *trees: pd.Series) -> pd.DataFrame:
        counter = piece_counter(vocabulary or default_vocabulary())
        rows = []
        for text, changes, *stored in zip(texts, edits, *trees, strict=True):
            held = TokenTree.from_bytes(stored[0]) if stored else TokenTree.of_text(text, counter)
            before, encoded = held.tokens, 0
            for change in changes if changes is not None else ():
                if change is not None and None not in (change["start"], change["end"], change["new"]):
                    start = min(max(change["start"], 0), len(text))
                    end = min(max(change["end"], start), len(text))
                    text, number = held.replace(text, start, end, change["new"], counter)
                    encoded += number
            rows.append((text, before, held.tokens, encoded, *[held.to_bytes() for _ in stored]))
        return pd.DataFrame(rows, columns=[f.name for f in fields])

    text = F.coalesce("text", F.lit(""))
    new = F.pandas_udf(update, StructType(fields))(text, "edits", *([] if tree is None else [tree]))
    return docs.select("doc_id", new.alias("new")).select("doc_id", "new.*")
