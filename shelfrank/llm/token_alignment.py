"""Which tokens of two tokenizers share bytes of the same text.

All tokens of both tokenizers are sorted by where they start, and the furthest
end so far is carried along.  Where a token starts at that end, both tokenizers
have just finished one, and a new group begins.  Inside a group every pair of
tokens that overlap is a link.

Neither tokenizer joins text across the start of white space, so each distinct
word is coded and aligned once per task with the white space before it, and the
texts are put together from their words.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from shelfrank.llm.storage import stored, with_fields
from shelfrank.llm.texts import byte_class, slices, text_buffer

#: text handled at once, in bytes
SLICE = 4 << 20

#: distinct words whose alignment a task keeps
KNOWN_WORDS = 400_000

#: Words of up to this many bytes are coded together by a faster coder, which gives the same ids but fails on very long white space.
SHORT_WORD = 1000

#: how a byte-level tokenizer splits text before it merges bytes
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: distinct pairs of token ids that are sent to the tasks at once
BLOCK_PAIRS = 1 << 22

#: White space outside ASCII, which the first tokenizer joins to the white space after it.  A text that holds any is coded whole.
WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

#: bytes that can't stand before the start of a word, and those that can start one
SPACE, STARTS = ~byte_class([0x20, *range(0x09, 0x0E)]), ~byte_class([0x20, 0x0A, 0x09])

COUNTS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_level_tokens(tokenizer: Tokenizer) -> dict[bytes, int]:
    """The bytes and id of each token of a byte-level tokenizer, whose vocabulary writes every byte as one visible character."""
    visible = {byte for byte in range(256) if 33 <= byte <= 126 or 161 <= byte != 173}
    others = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = tokenizer.get_added_tokens_decoder()
    return {bytes(map(byte_of.__getitem__, name)): i for name, i in tokenizer.get_vocab().items() if i not in special}


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]


def runs(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """firsts[0], firsts[0] + 1, ... up to sizes[0] of them, then the same for each other run."""
    return np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def stands_alone(word: bytes) -> bool:
    """Whether a word can't be coded together with others: it ends with white space, which would join that of the next, or is too long."""
    return len(word) > SHORT_WORD or word.decode()[-1].isspace()


class WordAlignments:
    """How the tokens of each known word line up."""

    def __init__(self, a_file: str, b_model: bytes, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
        self.a, self.b = Tokenizer.from_str(a_file), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True
        tokens, self.b_bytes = byte_level_tokens(self.a), piece_bytes(self.b)
        # merges are numbered in the order in which they apply, so the ids serve as ranks
        self.short = Encoding("short", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.a_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.a_sizes[list(tokens.values())] = list(map(len, tokens))
        self.b_sizes = np.array([len(p) for p in self.b_bytes])
        names = [self.b.id_to_piece(i) for i in range(len(self.b_bytes))]
        if any(re.search("[^▁]▁|.[\n\t]", name) for name in names):
            raise ValueError("the second tokenizer joins text across the start of white space")
        self.pairs, self.counts, self.best = pairs, counts, best
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.texts: list[str] = []
        # by word: whether it can be aligned, tokens of both kinds, groups, links, best links, sum of counts
        self.stats = np.zeros((0, 7), np.int64)
        self.links = np.zeros(0, np.int64)

    def entries(self, vocabulary: list[bytes]) -> np.ndarray:
        """Where each word stands among the known ones; new words are aligned first."""
        if len(self.known) + len(vocabulary) > KNOWN_WORDS:
            self.clear()
        new = sorted((w for w in vocabulary if w not in self.known), key=stands_alone)
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.add(new)
        return np.fromiter(map(self.known.__getitem__, vocabulary), np.int64, len(vocabulary))

    def pieces(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The second tokenizer's ids for words that follow one another, and whether each word can be restored from them."""
        joined = b"".join(words)
        # the line break keeps the space that is put before every text apart from the words
        ids = self.b.encode("\n" + joined.decode(), num_threads=1)[2:]
        if b"".join(map(self.b_bytes.__getitem__, ids)) == joined:
            return np.array(ids, np.int64), np.ones(len(words), bool)
        if len(words) <= 1:
            return np.zeros(0, np.int64), np.zeros(len(words), bool)
        halves = self.pieces(words[: len(words) // 2]), self.pieces(words[len(words) // 2:])
        return np.concatenate([ids for ids, _ in halves]), np.concatenate([whole for _, whole in halves])

    def add(self, words: list[bytes]) -> None:
        joined = bisect_left(words, True, key=stands_alone)
        b_ids, whole = map(np.concatenate, zip(self.pieces(words[:joined]), *(self.pieces([word]) for word in words[joined:])))
        a_ids = self.short.encode_ordinary(b"".join(w for w, ok in zip(words[:joined], whole) if ok).decode())
        for word, ok in zip(words[joined:], whole[joined:]):
            a_ids += self.a.encode(word.decode(), add_special_tokens=False).ids if ok else []
        a_ids = np.array(a_ids, np.int64)
        bounds = np.cumsum([len(w) if ok else 0 for w, ok in zip(words, whole)])
        a_end, b_end = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        a_start, b_start = a_end - self.a_sizes[a_ids], b_end - self.b_sizes[b_ids]

        ids, start = np.concatenate([a_ids, b_ids]), np.concatenate([a_start, b_start])
        second = np.arange(len(ids)) >= len(a_ids)
        order = np.lexsort((second, start))
        reach = np.maximum.accumulate(np.concatenate([a_end, b_end])[order])
        opens = np.append(True, start[order][1:] >= reach[:-1])[: len(order)]
        group = np.empty(len(ids), np.int64)
        group[order] = np.cumsum(opens) - 1

        first = np.searchsorted(b_end, a_start, side="right")
        overlaps = np.searchsorted(b_start, a_end, side="left") - first
        links = np.repeat(a_ids, overlaps) << 32 | b_ids[runs(first, overlaps)]
        at = np.searchsorted(self.pairs, links)
        here = np.flatnonzero(at < len(self.pairs))
        here = here[self.pairs[at[here]] == links[here]]
        counts, best = np.zeros((2, len(links)), np.int64)
        counts[here], best[here] = self.counts[at[here]], self.best[at[here]]

        def by_word(places: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(np.searchsorted(bounds, places, side="right"), weights, len(words)).astype(np.int64)

        link_places = np.repeat(a_start, overlaps)
        stats = [whole, by_word(a_start), by_word(b_start), by_word(start[order][opens]), by_word(link_places), by_word(link_places, best), by_word(link_places, counts)]
        self.stats = np.concatenate([self.stats, np.stack(stats, axis=1)])
        self.links = np.concatenate([self.links, links])

        order = np.lexsort((start, second, group))
        word = np.searchsorted(bounds, start[order], side="right")
        following = np.where(np.diff(word, append=-1) != 0, "", np.where(np.diff(group[order], append=-1) != 0, ";", np.where(np.diff(second[order], append=0) != 0, "|", ",")))
        tokens = [str(i) + mark for i, mark in zip(ids[order].tolist(), following.tolist())]
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        self.texts += ["".join(tokens[a:b]) for a, b in zip([0, *ends], ends)]


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The words of each text after a space, with the white space before each: codes, the offsets of each text's words, and the distinct words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    whole = pc.match_substring_regex(texts, WIDE_SPACE).to_numpy(zero_copy_only=False)
    data, offsets = text_buffer(pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))))
    first = STARTS[data]
    first[1:] &= ~SPACE[data[:-1]]
    for row in np.flatnonzero(whole):
        first[offsets[row]: offsets[row + 1]] = False
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    begin = np.flatnonzero(first)
    bounds = np.append(begin, len(data)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
    return words.indices.to_numpy(), np.searchsorted(begin, offsets), words.dictionary.to_pylist()


def align(docs: DataFrame, a_file: str, b_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """The columns ``keep`` of every row, and how the tokens of its text line up.

    ``a_file`` is a byte-level tokenizer (JSON), ``b_file`` a sentencepiece
    model; both code the text after one space, and neither knows special tokens.

    * ``n_a``, ``n_b``: tokens of each; ``n_groups``: the smallest stretches that both cut alike
    * ``n_links``: pairs of tokens that share a byte
    * ``count_sum``: for all links, how often the corpus links their two ids
    * ``n_best``: links whose ids are linked as often as the second id is with any other
    * ``groups_sha256``: SHA-256 of all groups, as ``a1,a2|b1;a3|b2,b3``

    A text that is null or empty, or that the second tokenizer's pieces don't
    restore, counts 0 everywhere and has an empty digest.  Repeated rows are rows
    of their own.  A column of ``keep`` with the name of a result is left out.

    The counts of all pairs go to the tasks in blocks of about ``block_pairs``.
    The texts are read once to count and once for each block, so memory stays
    bounded however many pairs a corpus has.
    """
    spark = docs.sparkSession
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    none = np.zeros(0, np.int64)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        known = WordAlignments(*files.value, none, none, none)
        for batch in slices(batches, "_text", SLICE):
            codes, rows, vocabulary = words_of(batch.column("_text"))
            entries = known.entries(vocabulary)
            sound = sound_rows(known.stats[entries, 0], codes, rows)
            times = np.bincount(codes[np.repeat(sound, np.diff(rows))], minlength=len(entries))
            sizes = known.stats[:, 4]
            links = known.links[runs((np.cumsum(sizes) - sizes)[entries], sizes[entries])]
            pairs, place = np.unique(links, return_inverse=True)
            counts = np.bincount(place, np.repeat(times, sizes[entries]), len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x[counts > 0]) for x in (pairs, counts)], names=["pair", "count"])

    rows = docs.select(F.struct(*keep).alias("_row"), F.col(text).alias("_text"))
    counts = rows.select("_text").mapInArrow(linked, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    counts = stored(counts, "token_pairs").withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    blocks = counts.count() // block_pairs + 1
    known_pairs = stored(counts.join(most, "b").select(
        "pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"), F.pmod(F.xxhash64("pair"), F.lit(blocks)).cast("int").alias("block")), "token_pairs")

    rows = rows.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for number in range(blocks):
        block = known_pairs.where(F.col("block") == number).select("pair", "count", "best").toArrow().sort_by("pair")
        block = spark.sparkContext.broadcast([column.to_numpy() for column in block.columns])
        last = number == blocks - 1
        rows = counted(rows, files, block, last)
        if not last:
            rows = stored(rows, "token_pairs")
    results = [field.split()[0] for field in COUNTS.split(", ")]
    return rows.select(*[F.col("_row")[name].alias(name) for name in keep if name not in results], *results)


def sound_rows(whole: np.ndarray, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each text has words, and all of them can be aligned."""
    broken = np.append(0, np.cumsum(whole[codes] == 0))
    return (broken[rows[1:]] == broken[rows[:-1]]) & (np.diff(rows) > 0)


def counted(rows: DataFrame, files, block, last: bool) -> DataFrame:
    """Add what the links of a block of pairs count; the last block brings all other results."""
    schema = with_fields(rows.select("_row").schema, COUNTS) if last else rows.schema

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        known = WordAlignments(*files.value, *block.value)
        for batch in slices(batches, "_text", SLICE):
            codes, offsets, vocabulary = words_of(batch.column("_text"))
            entries = known.entries(vocabulary)
            sound = sound_rows(known.stats[entries, 0], codes, offsets)
            columns = {}
            for name, at in (("n_a", 1), ("n_b", 2), ("n_groups", 3), ("n_links", 4), ("n_best", 5), ("count_sum", 6)):
                sums = np.append(0, np.cumsum(known.stats[entries, at][codes]))
                columns[name] = np.where(sound, sums[offsets[1:]] - sums[offsets[:-1]], 0)
            for name in ("n_best", "count_sum"):
                columns[name] = columns[name] + batch.column(name).to_numpy()
            columns = {name: pa.array(column) for name, column in columns.items()} | {"_row": batch.column("_row"), "_text": batch.column("_text")}
            if last:
                texts = [known.texts[i] for i in entries]
                codes = codes.tolist()
                columns["groups_sha256"] = pa.array([hashlib.sha256(";".join([texts[c] for c in codes[a:b]]).encode()).hexdigest() if ok else ""
                                                     for a, b, ok in zip(offsets.tolist(), offsets[1:].tolist(), sound)], pa.string())
            yield pa.RecordBatch.from_arrays([columns[name] for name in schema.names], names=schema.names)

    return rows.mapInArrow(summed, schema)
