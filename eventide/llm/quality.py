"""Scoring text quality by compression.

One zstandard dictionary is built from good labelled texts and one from bad ones.
A text that compresses better with the good dictionary reads like good text: the
difference of its two compressed sizes, relative to its length, becomes a
probability by way of a curve fitted on labelled texts that the dictionaries
haven't seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from eventide.llm.calibration import fit_logistic, probability
from eventide.llm.components import stored
from eventide.llm.frames import with_text_columns
from eventide.llm.words import text_buffers

# Texts are compressed in pieces of this size, so that a long text keeps meeting the dictionary.
PIECE = 2048
DICTIONARY = 112_640


@dataclass
class QualityModel:
    """Dictionaries of bad and good text and the curve from size difference to probability."""

    dictionaries: tuple[bytes, bytes]
    curve: tuple[float, float]

    def measure(self, texts: pa.Array) -> np.ndarray:
        """(size with the bad dictionary - size with the good one) / bytes; 0 for null and empty texts."""
        packers = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
                   for d in self.dictionaries]
        offsets, data = text_buffers(texts)
        found = np.zeros(len(texts))
        for k, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
            pieces = [data[at:min(at + PIECE, end)] for at in range(start, end, PIECE)]
            bad, good = (sum(len(p.compress(piece)) for piece in pieces) for p in packers)
            found[k] = (bad - good) / max(1, end - start)
        return found

    def score(self, measure: np.ndarray) -> np.ndarray:
        return probability(self.curve[0] + self.curve[1] * measure)


def _dictionary(texts: list[str]) -> bytes:
    pieces = [raw[at:at + PIECE] for raw in (t.encode() for t in texts) for at in range(0, len(raw), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces, k=200, d=8).as_bytes()
    except zstandard.ZstdError:  # too few texts to choose from: the texts themselves serve
        return b"".join(pieces)[-DICTIONARY:].rjust(8, b" ")


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 1000, seed: int = 7, doc_id: str = "doc_id",
                  text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from ``labels`` (``doc_id`` and ``label`` 0 or 1) of documents in ``docs``.

    About ``sample`` labelled texts of either label, drawn at random, bound what is learned
    from; a third of them fits the curve. Rows without an id, a text or a label teach nothing.
    With no usable rows of a label the scores stay near the share of the other.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{label}`").cast("int").alias("label")).where("id is not null and label in (0, 1)")
    totals = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    drawn = known.sampleBy("label", {k: min(1.0, sample / n) for k, n in totals.items()}, seed).withColumn("fit", F.rand(seed) < 1 / 3)
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text")).where("text <> ''")
    # The drawn labels are few by the bound above.
    rows = stored(spark, texts.join(F.broadcast(stored(spark, drawn, "labels")), "id").drop("id"), "labelled").toPandas()
    model = QualityModel(tuple(_dictionary(rows["text"][(rows["label"] == k) & ~rows["fit"]].tolist()) for k in (0, 1)), (0.0, 0.0))
    fit = rows[rows["fit"]]
    truth = fit["label"].to_numpy(float)
    weight = np.array([totals[k] / max(1, (truth == k).sum()) for k in fit["label"]], float)
    weight = weight / weight.mean() if len(weight) else weight
    return QualityModel(model.dictionaries, fit_logistic(model.measure(pa.array(fit["text"], pa.string())), truth, weight))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``score``, the probability that a text is good, to the columns of ``docs``.

    Null and empty texts get the score of a text that neither dictionary fits better. An input
    column called ``score`` gives way. Repeated rows score alike; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, text, [StructField("score", DoubleType())],
                             lambda texts: [pa.array(shared.value.score(shared.value.measure(texts)))], keep)
