"""Aligned tokens against a plain version that codes whole texts and compares all tokens, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfrank.llm import token_alignment

TEXTS = ["Hello world, it's 2024!", "Hello world, it's 2024!", None, "", " ", "  two  spaces ", "line\nbreak\r\nand\ttabs \n\n end\n", "x\r y();\r\n z", "naïve café 東京タワー 𝔘𝔫𝔦 🙂🙂",
         "wide   space　 and   more", "a literal ▁ mark", "before▁ it", "<|endoftext|> and <s> </s> <unk> <0x41>", "\x00 nul \x1c x", "aaaa" * 3000, "don't won't we'll 's", "﻿bom ﬁ ①",
         " ".join("word{} Überßeen{}".format(i * i, i) for i in range(400))]


def plain(texts, a_file, b_file):
    """Rows in the order of the texts: tokens, groups, links, best links, sum of counts and digest."""
    a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    letters = {}  # the characters that a byte-level vocabulary writes for the bytes
    rest = 0
    for byte in range(256):
        shown = 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte
        letters[chr(byte) if shown else chr(256 + rest)] = byte
        rest += not shown
    rows, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a_ids = a.encode(whole.decode(), add_special_tokens=False).ids
        b_ids = b.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append(None)
            continue
        a_ends = [sum(map(len, a_bytes[: i + 1])) for i in range(len(a_ids))] if len(a_ids) < 500 else list(ends(a_bytes))
        b_ends = list(ends(b_bytes))
        common = sorted(set(a_ends) & set(b_ends))
        groups, links, i, j = [], [], 0, 0
        for end in common:
            p, q = i, j
            while i < len(a_ids) and a_ends[i] <= end:
                i += 1
            while j < len(b_ids) and b_ends[j] <= end:
                j += 1
            groups.append((a_ids[p:i], b_ids[q:j]))
            links += [(a_ids[x], b_ids[y]) for x in range(p, i) for y in range(q, j)
                      if max(a_ends[x] - len(a_bytes[x]), b_ends[y] - len(b_bytes[y])) < min(a_ends[x], b_ends[y])]
        counts.update(links)
        rows.append((len(a_ids), len(b_ids), groups, links))
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    out = []
    for row in rows:
        if row is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = row
        digest = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        out.append((n_a, n_b, len(groups), len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links), hashlib.sha256(digest.encode()).hexdigest()))
    return out


def ends(pieces):
    total = 0
    for piece in pieces:
        total += len(piece)
        yield total


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("block_pairs", [token_alignment.BLOCK_PAIRS, 700])
def test_alignments_equal_a_plain_version(spark, files, block_pairs):
    df = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, _text string, n_a int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align(df, *files, block_pairs=block_pairs).collect()}
    assert got == dict(enumerate(plain(TEXTS, *files)))


def test_empty_tables_and_clashing_names(spark, files):
    df = spark.createDataFrame([(1, "one two", "x", 5)], "doc_id long, text string, _text string, n_a int")
    assert token_alignment.align(df.limit(0), *files).count() == 0
    row, = token_alignment.align(df, *files, keep=("_text", "n_a", "doc_id")).collect()
    assert (row._text, row.doc_id, row.n_a) == ("x", 1, 2)


def test_stored_documents(spark, files, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text")
    rows = docs.orderBy("doc_id").collect()
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align(docs, *files).collect()}
    assert got == dict(zip([r.doc_id for r in rows], plain([r.text for r in rows], *files)))
