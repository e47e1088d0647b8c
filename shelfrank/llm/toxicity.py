"""Toxic texts found by how well toxic and ordinary vocabulary compress them.

Two zstandard dictionaries are trained from labelled texts.  Both end with the
same frequent words; before these each holds the words that set its own class
apart.  A window of text that the toxic dictionary compresses better than the
ordinary one therefore repeats words of toxic texts, and a window without such
words compresses alike under both.  A logistic threshold, calibrated on
labelled texts that trained no dictionary, turns the gains of a text's windows
into a score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.storage import with_fields
from shelfrank.llm.texts import text_buffer

#: labelled texts of each class used for fitting, at most
SAMPLE_ROWS = 3000

#: bytes of text compressed at once
WINDOW = 1024

#: frequent words that both dictionaries share
SHARED_WORDS = 1000

#: a word sets a class apart if it is in this share of its texts and so many times rarer in the other's.
#: It counts no more often than it follows different words, so that copies of a text don't make its words typical
LEAST_SHARE, LEAST_RATIO = 0.02, 4.0

LEAST_LETTERS = 4
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of the two dictionaries and the weights of the calibrated threshold."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        parameters = zstandard.ZstdCompressionParameters(
            compression_level=3, strategy=zstandard.STRATEGY_GREEDY, min_match=5, search_log=4, hash_log=14,
            chain_log=14, window_log=16, write_content_size=False, write_dict_id=False)
        return [zstandard.ZstdCompressor(compression_params=parameters, dict_data=zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for content in (self.toxic, self.ordinary)]


def features(texts: list[bytes], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Per text: 1, gain per byte, largest gain of a window, share of windows with a gain."""
    toxic, ordinary = compressors
    out = np.zeros((len(texts), 4))
    for i, text in enumerate(texts):
        gains = [len(ordinary.compress(w)) - len(toxic.compress(w))
                 for w in (text[at: at + WINDOW] for at in range(0, max(len(text), 1), WINDOW))]
        out[i] = (1, 50 * sum(gains) / (len(text) + 200), min(max(gains), 30) / 10,
                  sum(g >= 3 for g in gains) / len(gains))
    return out


def score(values: np.ndarray, weights: tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values @ np.asarray(weights), -30, 30)))


def calibrated(values: np.ndarray, labels: np.ndarray, counts: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton steps; each row counts as so many rows as ``counts`` says."""
    weights, counts = np.zeros(values.shape[1]), counts / counts.sum()
    for _ in range(25):
        p = score(values, weights)
        slope = values.T @ (counts * (p - labels)) + ridge * weights
        curve = (values * (counts * p * (1 - p))[:, None]).T @ values + ridge * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return tuple(weights.tolist())


def train(texts: list[str], toxic: list[bool], stands_for: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Fit on labelled texts: even rows train the dictionaries, odd rows the threshold.

    An ordinary and a toxic row stand for so many labelled rows as
    ``stands_for`` says, so that scores follow the real share of toxic texts.
    Without rows of both classes there is nothing to tell apart; every text
    then scores the share of toxic rows, or 0 without any rows.
    """
    labels = np.asarray(toxic, float)
    if not 0 < labels.sum() < len(labels):
        share = float(labels.mean()) if len(labels) else 0.0
        return ToxicityModel(b" ", b" ", (30.0 if share else -30.0, 0.0, 0.0, 0.0))
    held, seen, texts_with = [0, 0], [set(), set()], [Counter(), Counter()]
    for text, label in list(zip(texts, toxic))[::2]:
        words = WORD.findall(text.lower())
        held[label] += 1
        seen[label].update(zip(["", *words], words))
        texts_with[label].update(set(words))
    found = [Counter(word for _, word in pairs if len(word) >= LEAST_LETTERS) & own for pairs, own in zip(seen, texts_with)]

    def own_words(of: int) -> list[str]:
        share = {w: n / held[of] for w, n in found[of].items() if n >= max(3, LEAST_SHARE * held[of])}
        other = {w: (found[1 - of][w] + 0.5) / (held[1 - of] + 1) for w in share}
        apart = [w for w in share if share[w] >= LEAST_RATIO * other[w]]
        return sorted(apart, key=lambda w: (-share[w] * math.log(share[w] / other[w]), w))

    own = [own_words(0), own_words(1)]
    apart = {*own[0], *own[1]}
    both = found[0] + found[1]
    shared = sorted((w for w in both if w not in apart), key=lambda w: (-both[w], w))[:SHARED_WORDS]
    contents = [" {} {} ".format(" ".join(words), " ".join(reversed(shared))).encode() for words in own]
    model = ToxicityModel(contents[1], contents[0])
    rest = [t.lower().encode() for t in texts[1::2]]
    counts = np.where(labels[1::2] == 1, stands_for[1], stands_for[0])
    return ToxicityModel(model.toxic, model.ordinary, calibrated(features(rest, model.compressors()), labels[1::2], counts))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
        sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled rows of each class, chosen by a hash of their ids.

    The threshold weighs the classes by their numbers among all labelled rows.
    Rows without an id, a label or a text are left out.
    """
    known = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("toxic"))
             .where("id IS NOT NULL").withColumn("order", F.xxhash64("id")))
    chosen = {r.id: bool(r.toxic) for value in (0, 1)
              for r in known.where(F.col("toxic") == value).orderBy("order", "id").limit(sample_rows).collect()}
    if not chosen:
        return train([], [])
    counts = {bool(r.toxic): r["count"] for r in known.groupBy("toxic").count().collect()}
    stands_for = tuple(max(1.0, counts.get(value, 0) / sample_rows) for value in (False, True))
    spark = docs.sparkSession
    ids = spark.createDataFrame([(i,) for i in chosen], known.select("id").schema)
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
            .join(F.broadcast(ids), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text")).collect())
    rows.sort(key=lambda r: (zlib.crc32(str(r.id).encode()), r.id))
    return train([r.text for r in rows], [chosen[r.id] for r in rows], stands_for)


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and a toxicity ``score`` from 0 to 1 of every row; an empty or null text scores as any text without gains."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            data, offsets = text_buffer(batch.column(batch.num_columns - 1))
            whole = data.tobytes()
            texts = [whole[a:b].decode().lower().encode() for a, b in zip(offsets[:-1], offsets[1:])]
            scores = score(features(texts, compressors), model.weights) if texts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=[*keep, "score"])

    rows = docs.select(*keep, F.col(text).alias("_text"))
    return rows.mapInArrow(scored, with_fields(rows.drop("_text").schema, "score double"))
