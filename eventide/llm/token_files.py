"""Token ids in binary files of patched frame-of-reference blocks.

A file is a run of blocks of BLOCK ids. A block stores its smallest id and each
id's distance to it in as many bits as most distances need; the few larger ones
stand in a list of exceptions. An index of the blocks' places ends the file, so
that any range of ids can be read without the rest.

    block   smallest id u32, bits u8, exceptions u16, ids u16; packed distances;
            exceptions' places u16 each; exceptions' distances u32 each
    index   place of each block u64; number of ids u64; number of blocks u64
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from eventide.llm.components import stored
from eventide.llm.words import hash_runs, same_runs, slices, text_buffers

BLOCK = 8192
HEAD = struct.Struct("<IBHH")
TAIL = struct.Struct("<QQ")
# Share of distances that a block's width must hold.
WITHIN = 0.95


def pack(ids: np.ndarray) -> bytes:
    """One block of at most BLOCK ids."""
    low = int(ids.min())
    distances = (ids - np.uint32(low)).astype("<u4")
    enough = int(np.partition(distances, int(WITHIN * (len(ids) - 1)))[int(WITHIN * (len(ids) - 1))])
    bits = enough.bit_length()
    beyond = np.flatnonzero(distances >> np.uint32(bits)) if bits < 32 else np.zeros(0, np.int64)
    flat = np.unpackbits(distances.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return b"".join([HEAD.pack(low, bits, len(beyond), len(ids)), np.packbits(flat, bitorder="little").tobytes(),
                     beyond.astype("<u2").tobytes(), distances[beyond].tobytes()])


def unpack(block: bytes) -> np.ndarray:
    low, bits, exceptions, count = HEAD.unpack_from(block)
    packed = -(-bits * count // 8)
    flat = np.unpackbits(np.frombuffer(block, np.uint8, packed, HEAD.size), count=bits * count, bitorder="little").reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = flat
    distances = np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()
    places = np.frombuffer(block, "<u2", exceptions, HEAD.size + packed)
    distances[places] = np.frombuffer(block, "<u4", exceptions, HEAD.size + packed + 2 * exceptions)
    return distances + np.uint32(low)


class TokenWriter:
    """Appends ids to a new file; close it to write the index."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.out, self.starts, self.total, self.rest = store.open_output_stream(path), [], 0, np.zeros(0, np.uint32)

    def write(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) - len(ids) % BLOCK
        for at in range(0, whole, BLOCK):
            self._block(ids[at:at + BLOCK])
        self.rest = ids[whole:]

    def _block(self, ids: np.ndarray) -> None:
        self.starts.append(self.out.tell())
        self.out.write(pack(ids))
        self.total += len(ids)

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        self.starts.append(self.out.tell())
        self.out.write(np.array(self.starts, "<u8").tobytes() + TAIL.pack(self.total, len(self.starts) - 1))
        self.out.close()


class TokenReader:
    """Reads ranges of ids; blocks that consecutive ranges share are read once."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.file = store.open_input_file(path)
        size = self.file.size()
        self.total, blocks = TAIL.unpack(self.file.read_at(TAIL.size, size - TAIL.size))
        index = 8 * (blocks + 1)
        self.starts = np.frombuffer(self.file.read_at(index, size - TAIL.size - index), "<u8")
        self.at, self.block = -1, np.zeros(0, np.uint32)

    def read(self, start: int, count: int) -> np.ndarray:
        found = []
        while count:
            number, skip = divmod(start, BLOCK)
            if number != self.at:
                begin, end = int(self.starts[number]), int(self.starts[number + 1])
                self.at, self.block = number, unpack(self.file.read_at(end - begin, begin))
            found.append(self.block[skip:skip + count])
            start, count = start + len(found[-1]), count - len(found[-1])
        return np.concatenate(found) if found else np.zeros(0, np.uint32)


# Texts are encoded together in slices of about this many bytes; the more, the more parts they share.
TOGETHER = 1 << 23
# Parts in one text for the library, and texts in one call; its answers take far more memory than the ids.
GROUP, CALL = 64, 512
# The kinds of characters between which a byte-level split pattern cuts text of Latin letters, digits, marks and single line
# ends, as such vocabularies write their bytes. An apostrophe can start a piece of its own, so it isn't among the marks.
_INNER, _LEAD, _MARKS = "\u0122-\u0143\u00a1-\u00ac\u00ae-\u00bf", "\u00c3-\u00c9", r"!-&(-/:-@\[-`{-~"
_IN_PLAIN_TEXT = re.compile(f"[{_INNER}]?(?:[!-&(-~\u0120\u010a]|[{_LEAD}][{_INNER}])*[{_LEAD}]?")
_OF_ONE_KIND = re.compile(f"\u0120?(?:[A-Za-z{_INNER}{_LEAD}]*|[0-9]*|[{_MARKS}]*)|\u010a*|\u0120*")
_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[[0x0A, *range(0x20, 0x27), *range(0x28, 0x7F), *range(0x80, 0xC0), *range(0xC3, 0xCA)]] = True
_WIDE_SPACES = [int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0x3001)) if c.isspace()]
_SPACES = np.array([chr(b).isspace() for b in range(128)] + [False] * 128)


def runs_of(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of runs that begin at ``starts``, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def part_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where texts are cut: at their starts and before each space behind a character other than white space. Then the other spaces."""
    spaces = np.flatnonzero(data == 0x20)
    white = _SPACES[data[spaces - 1]]
    wide = np.flatnonzero(data[spaces - 1] >= 0x80)
    last = [data[spaces[wide] - k].astype(np.int64) << 8 * (k - 1) for k in (1, 2, 3)]
    white[wide] = np.isin(last[0] + last[1], _WIDE_SPACES) | np.isin(sum(last), _WIDE_SPACES)
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[spaces[~white]] = True
    begins[offsets] = True
    return np.flatnonzero(begins[:-1]), spaces[~begins[spaces]]


def without_splitting(tokenizer_json: str) -> Tokenizer | None:
    """The tokenizer without its split pattern, if no token spans two pieces of plain text, so that this text gets the same ids."""
    told = json.loads(tokenizer_json)
    model, splitter = told["model"], told.get("pre_tokenizer") or {}
    if (model.get("type") != "BPE" or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
            or told.get("normalizer") or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex", True)
            or any(_IN_PLAIN_TEXT.fullmatch(token) and not _OF_ONE_KIND.fullmatch(token) for token in model["vocab"])):
        return None
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


def plain_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each of the runs that ``data`` is cut into holds only Latin letters, digits, marks, spaces and single line ends."""
    odd = ~_PLAIN[data]
    before, after = data[:-1], data[1:]
    # Two signs among the letters: multiplication and division.
    odd[1:] |= (before == 0x0A) & (after == 0x0A) | (before == 0xC3) & ((after == 0x97) | (after == 0xB7))
    plain = np.ones(len(starts), dtype=bool)
    plain[np.searchsorted(starts, np.flatnonzero(odd), side="right") - 1] = False
    return plain


class TextEncoder:
    """Encodes texts by their parts (see ``parts``), each different part once.

    Parts behind a space go to the library many at a time, which costs far less than a call for each:
    only the first token of such a part starts with a space, so their ids can be told apart.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.unsplit = without_splitting(tokenizer_json) or self.tokenizer
        for tokenizer in (self.tokenizer, self.unsplit):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and how many each text has."""
        offsets, data = text_buffers(texts)
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        starts, more = part_starts(data, offsets)
        sizes = np.diff(starts, append=len(data))
        _, one, which = np.unique(hash_runs(data, starts), return_index=True, return_inverse=True)
        if not same_runs(data, starts, starts[one][which], sizes, sizes[one][which]):
            one = which = np.arange(len(starts))
        # White space at both ends of a part could join that of its neighbours.
        spaced = (data[starts] == 0x20) & (sizes > 1) & ~_SPACES[data[starts + sizes - 1]]
        spaced[np.searchsorted(starts, more, side="right") - 1] = False
        spaced[spaced] = ~_SPACES[data[starts[spaced] + 1]]
        ids, at, count = self._encode_parts(data, starts[one], sizes[one], spaced[one])
        # The end of a text is a part of its own.
        first = np.searchsorted(starts, offsets)
        which = np.insert(which, first[1:], len(at))
        at, count = np.append(at, len(ids)), np.append(count, 1)
        ids = np.append(ids, np.uint32(end_id))
        counts = count[which]
        totals = np.append(0, np.cumsum(counts))[first + np.arange(len(first))]
        return np.concatenate([ids[:0], *(ids[runs_of(at[which[k:k + BLOCK]], counts[k:k + BLOCK])] for k in range(0, len(which), BLOCK))]), np.diff(totals)

    def _encode_parts(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, spaced: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different parts, and where each part's ids begin and how many they are."""
        joined = np.flatnonzero(spaced)
        text = data[runs_of(starts[joined], sizes[joined])]
        begins = np.cumsum(sizes[joined]) - sizes[joined]
        plain = plain_runs(text, begins)
        at, count, found, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), [], 0
        for tokenizer, some in ((self.unsplit, plain), (self.tokenizer, ~plain)):
            own = joined[some]
            ids, openings, lengths = self._encode_joined(tokenizer, text[np.repeat(some, sizes[joined])].tobytes(), sizes[own])
            at[own], count[own] = total + openings, lengths
            found.append(ids)
            total += len(ids)
        single = np.flatnonzero(count == 0)
        ids, lengths = self._call(self.tokenizer, [data[a:a + n].tobytes().decode() for a, n in zip(starts[single].tolist(), sizes[single].tolist())])
        at[single], count[single] = total + np.cumsum(lengths) - lengths, lengths
        return np.concatenate([*found, ids]), at, count

    def _encode_joined(self, tokenizer: Tokenizer, text: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the parts of these sizes in ``text``, where each part's ids begin and how many they are: none if they can't be told apart."""
        bounds = np.append(0, np.cumsum(sizes))[[*range(0, len(sizes), GROUP), len(sizes)]].tolist()
        ids, lengths = self._call(tokenizer, [text[a:b].decode() for a, b in zip(bounds, bounds[1:])])
        ends, expected = np.cumsum(lengths), np.minimum(GROUP, len(sizes) - GROUP * np.arange(len(lengths)))
        opening = np.flatnonzero(self.opens[ids])
        group = np.searchsorted(ends, opening, side="right")
        fits = np.bincount(group, minlength=len(lengths)) == expected
        at, count, clear = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), np.repeat(fits, expected)
        at[clear] = opening[fits[group]]
        count[clear] = (np.minimum(np.append(opening, len(ids))[1:], ends[group]) - opening)[fits[group]]
        return ids, at, count

    def _call(self, tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        ids, lengths = [np.zeros(0, np.uint32)], []
        for k in range(0, len(texts), CALL):
            own = [e.ids for e in tokenizer.encode_batch_fast(texts[k:k + CALL], add_special_tokens=False)]
            lengths += map(len, own)
            ids.append(np.fromiter(chain.from_iterable(own), np.uint32))
        return np.concatenate(ids), np.array(lengths, np.int64)


# The encoder of the job that a worker process serves.
_encoders: dict[str, TextEncoder] = {}


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text, append ``end_id`` and write all ids in ascending order of ``doc_id``.

    ``folder`` must be reachable for all executors. Returns the index of the documents: ``doc_id``,
    ``part`` (files in order), ``file``, ``at`` (first id in the file) and ``n_tokens``. A repeated
    task writes a file of its own, and the index names only the files of the tasks that counted.
    Null and empty texts hold the end id alone; null ids come first; rows that repeat an id are
    ordered by a hash of their text.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    ids = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), F.xxhash64(f"`{text}`").alias("tie"))
    # A shuffle partition makes a file.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name_of_job = uuid.uuid4().hex
    ordered = rows.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name_of_job not in _encoders:
            _encoders.clear()
            _encoders[name_of_job] = TextEncoder(shared.value)
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, writer, at = f"part-{part:06d}-{uuid.uuid4().hex}.tokens", None, 0
        for batch in batches:
            writer = writer or TokenWriter(store, f"{root}/{name}")
            texts = batch.column("text")
            for start, stop in slices(texts, TOGETHER):
                ids, counts = _encoders[name_of_job].encode(texts[start:stop], end_id)
                writer.write(ids)
                places = at + np.cumsum(counts) - counts
                at += int(counts.sum())
                size = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:stop], pa.array([part] * size, pa.int32()), pa.array([name] * size), pa.array(places), pa.array(counts)],
                    names=["doc_id", "part", "file", "at", "n_tokens"])
        if writer:
            writer.close()

    return stored(spark, ordered.mapInArrow(run, f"doc_id {ids}, part int, file string, at long, n_tokens long"), "token-index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """The documents of an index with their ids read from the files, and ``start``, the number of ids of all documents before."""
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    rows = index.join(before, "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "file", "at", "n_tokens", "part")
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "part", "at").sortWithinPartitions("part", "at").drop("part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, reader = None, None
        for batch in batches:
            for first in range(0, len(batch), 256):
                some = batch.slice(first, 256)
                tokens = []
                for file, at, count in zip(some.column("file").to_pylist(), some.column("at").to_pylist(), some.column("n_tokens").to_pylist()):
                    if file != name:
                        name, reader = file, TokenReader(store, f"{root}/{file}")
                    tokens.append(reader.read(at, count))
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), some.column("start"), some.column("n_tokens"), pa.array([t.astype("<u4").tobytes() for t in tokens], pa.binary()),
                     pa.array([zlib.crc32(t.astype("<u4").tobytes()) for t in tokens], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids", "ids_crc32"])

    return rows.mapInArrow(run, f"doc_id {index.schema['doc_id'].dataType.simpleString()}, start long, n_tokens long, ids binary, ids_crc32 long")
