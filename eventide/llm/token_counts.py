"""Counting the tokens of documents without encoding them.

The number of tokens of a text is the sum over its space-separated parts. Two
tables answer nearly all parts: one of the corpus's frequent parts, broadcast to
all workers, and each worker's memory of the rest. Only parts that are in neither
reach the tokenizer, and no part is ever shuffled.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField
from tokenizers import Tokenizer

from eventide.llm.frames import with_text_columns
from eventide.llm.parts import Parts, cut
from eventide.llm.words import slices

# Entries of the broadcast table, and the documents from which they are chosen.
FREQUENT, SAMPLE = 50_000, 4_000
# Parts that one of these documents contributes at most, and their greatest length.
PARTS_OF_TEXT, LONGEST = 1_000, 64


def token_lengths(tokenizer: Tokenizer, parts: list[str]) -> list[int]:
    return [len(e) for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]


def frequent_parts(docs: DataFrame, text: str, size: int = FREQUENT, sample: int = SAMPLE) -> list[str]:
    """Parts that stand often behind a space, most frequent first, from a random sample of about ``sample`` documents.

    The choice decides how fast parts are counted, never the result. Each document of the sample
    sends its most frequent parts straight to the driver, so what arrives there is bounded by the
    constants above, however large the corpus is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for body in batch.column(0):
                counts.update(dict(Counter(p for p in cut(body.as_py() or "")[1] if len(p) <= LONGEST).most_common(PARTS_OF_TEXT)))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["part", "n"])

    fraction = min(1.0, sample / max(docs.count(), 1))
    found = docs.select(F.col(f"`{text}`").alias("text")).sample(fraction, seed=1).mapInArrow(run, "part string, n long").toArrow()
    top = found.group_by("part").aggregate([("n", "sum")]).sort_by([("n_sum", "descending"), ("part", "ascending")])
    return top.column("part").slice(0, size).to_pylist()


# The memory of the job that a worker process serves.
_parts: dict[str, Parts] = {}


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to the columns of ``docs``.

    ``tokenizer_json`` is the content of a tokenizers file whose tokens don't run into a
    following space. No special tokens are added, and special strings in a text count as the
    library's default has it. Null and empty texts have no tokens. Input columns with the names
    of new ones give way. An empty table gives an empty result.
    """
    tokenizer = _load(tokenizer_json)
    frequent = frequent_parts(docs, text)
    lengths = dict(zip(frequent, token_lengths(tokenizer, [" " + p for p in frequent])))
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, lengths))
    name = uuid.uuid4().hex

    def compute(texts: pa.Array) -> list[pa.Array]:
        if name not in _parts:
            own = _load(shared.value[0])
            _parts.clear()
            _parts[name] = Parts(lambda parts: token_lengths(own, parts), shared.value[1])
        counts, sizes = [], []
        for start, stop in slices(texts):
            some = texts[start:stop].fill_null("").to_pylist()
            counts += map(sum, _parts[name].values(some))
            sizes += [len(t.encode()) for t in some]
        return [pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array([c > limit for c in counts], pa.bool_())]

    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]
    return with_text_columns(docs, text, fields, compute, keep)


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
