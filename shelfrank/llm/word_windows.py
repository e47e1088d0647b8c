"""Text without the passages that stand in earlier documents.

Every window of consecutive words is reduced to a Rabin-Karp hash.  Where a
window also starts in a document with a smaller id, its words are removed;
overlapping windows join into the longest stretches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.repeats import identified, in_earlier, part_count, repeated_places, with_places
from shelfrank.llm.storage import stored
from shelfrank.llm.texts import covered, split_words, window_hashes

WINDOW = 13


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space, for every row.

    Words are set apart by ASCII white space and compared unchanged.  Windows
    are judged on the input, not on what is left of it, and only against
    smaller ids: rows with one id leave each other alone, and rows without an id
    count as last.  A null text has no words.  Two windows are taken for equal
    if their 64-bit hashes are.
    """
    def keys_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(texts)
        keys, starts = window_hashes(words.hashes(), words.rows, window)
        row = np.repeat(np.arange(len(texts)), words.counts)[starts]
        return keys, row, starts - words.rows[row]

    def cut(batch: pa.RecordBatch, row: np.ndarray, at: np.ndarray) -> pa.Table:
        words = split_words(batch.column("text"))
        removed = covered(words.rows[row] + at, window, len(words.codes))
        left = np.concatenate([[0], np.cumsum(removed)])[words.rows]
        return pa.table([batch.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(np.diff(left), pa.int64()),
                         pa.array([t.decode() for t in words.joined(~removed)], pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    texts = identified(docs, doc_id, text)
    parts = part_count(texts)
    blocks = stored(repeated_places(texts, keys_of, in_earlier, parts), "word_windows")
    return with_places(texts, blocks, parts, cut, "doc_id long, n_words long, n_removed long, kept string")
