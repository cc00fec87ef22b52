"""Byte-level BPE encoding and decoding by prefixes.

For every prefix of a piece of text exactly one token can end its encoding: the
one whose remaining prefix ends in a token that it may follow. Storing this last
token for each prefix gives the whole encoding by stepping back from the end,
makes appended bytes cost only themselves, and lets an edit keep all prefixes
before it. Pieces are the matches of a split pattern and are encoded separately.
"""

from __future__ import annotations

import base64
import uuid
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from eventide.llm.frames import with_text_columns
from eventide.llm.parts import Parts
from eventide.llm.words import slices

# The split pattern that the public 50k byte-level vocabularies were made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pairs of tokens that a worker remembers before it starts afresh.
REMEMBERED_PAIRS = 1_500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a base64 token and its id on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Tokens and what may follow what."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.known: dict[tuple[int, int], bool] = {}
        found = ahocorasick.Automaton()
        for token, rank in ranks.items():
            found.add_word(token.decode("latin-1"), (rank, len(token)))
        found.make_automaton()
        self.matches = found.iter

    def merged(self, piece: bytes) -> list[int]:
        """Encode a short piece by its definition: join the adjacent pair of lowest rank until none is a token."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 62), i) for i in range(len(parts) - 1))
            if rank == 1 << 62:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def follows(self, before: int, after: int) -> bool:
        """Whether ``after`` may stand behind ``before`` (-1: at the start of a piece)."""
        if len(self.known) > REMEMBERED_PAIRS:
            self.known.clear()
        both = self.tokens.get(before, b"") + self.tokens[after]
        fits = self.known[before, after] = self.merged(both) == ([before, after] if before >= 0 else [after])
        return fits


class Prefixes:
    """A piece of bytes with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece, self.last = vocabulary, b"", [-1]
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Extend the piece; the prefixes so far stay as they are."""
        old, last = len(self.piece), self.last
        last.extend([None] * len(more))
        self.piece += more
        known, follows = self.vocabulary.known, self.vocabulary.follows
        # Tokens that end in the new bytes can start up to a token's length before them.
        begin = max(0, old + 1 - self.vocabulary.longest)
        for end, (token, length) in self.vocabulary.matches(self.piece[begin:].decode("latin-1")):
            end += begin + 1
            if end > old and last[end] is None:
                before = last[end - length]
                fits = known.get((before, token))
                if follows(before, token) if fits is None else fits:
                    last[end] = token

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of ``piece[start:end]``; only prefixes beyond ``start`` are found anew."""
        rest = new + self.piece[end:]
        self.piece = self.piece[:start]
        del self.last[start + 1:]
        self.append(rest)

    def ids(self) -> list[int]:
        whole = self.vocabulary.ranks.get(self.piece)
        if whole is not None:
            return [whole]
        found, end = [], len(self.piece)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return found[::-1]


class Encoder:
    """Encodes texts by their parts and remembers the parts."""

    def __init__(self, vocabulary: Vocabulary, split: str):
        self.vocabulary, self.split = vocabulary, regex.compile(split)
        self.parts = Parts(lambda parts: [self._part(p) for p in parts])

    def _part(self, part: str) -> bytes:
        ids = array("i")
        for piece in self.split.findall(part):
            piece = piece.encode()
            whole = self.vocabulary.ranks.get(piece)
            ids.extend([whole] if whole is not None else Prefixes(self.vocabulary, piece).ids())
        return ids.tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as 32-bit integers."""
        return [b"".join(parts) for parts in self.parts.values(texts)]


# The encoder of the job that a worker process serves.
_encoders: dict[str, Encoder] = {}


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], split: str = SPLIT, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``tokens``, the ids of each whole text, to the columns of ``docs`` (or to those in ``keep``).

    Strings of special tokens are ordinary text. Null and empty texts have no tokens; repeated
    rows are encoded alike. An input column called ``tokens`` gives way. The broadcast
    vocabulary has the size of its rank file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    name = uuid.uuid4().hex

    def compute(texts: pa.Array) -> list[pa.Array]:
        if name not in _encoders:
            _encoders.clear()
            _encoders[name] = Encoder(Vocabulary(shared.value), split)
        ids = [i for start, stop in slices(texts) for i in _encoders[name].encode(texts[start:stop].fill_null("").to_pylist())]
        offsets = np.cumsum([0, *(len(i) // 4 for i in ids)])
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))]

    return with_text_columns(docs, text, [StructField("tokens", ArrayType(IntegerType()))], compute, keep)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens") -> DataFrame:
    """Append ``decoded``, the bytes that the ids stand for. Null ids give empty bytes; an unknown id is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in encoded.columns if c.lower() != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: list[bytes | None] = [None] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            table[rank] = token
        known = pa.array(table, pa.large_binary())
        for batch in batches:
            decoded = [pa.array([], pa.binary())]
            for first in range(0, len(batch), 256):
                ids = batch.column(tokens)[first:first + 256]
                found = known.take(ids.flatten())
                if found.null_count:
                    raise ValueError("an id stands for no token")
                ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) if len(found) else np.zeros(1, np.int64)
                bounds = ends[np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))].astype(np.int32)
                decoded.append(pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), found.buffers()[2] or pa.py_buffer(b"")]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.concat_arrays(decoded)], names=[*kept, "decoded"])

    return encoded.select(*kept).mapInArrow(run, encoded.select(*kept).schema.add(StructField("decoded", BinaryType())))
