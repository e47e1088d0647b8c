"""Document operators against plain versions of what they compute, on small tables made up for the tests."""

from __future__ import annotations

import base64
import gzip
import os
import re
import zlib

import pytest

from shelfrank.llm import decontamination, packing, secrets, sharding, shingle_join, suffix_repeats, toxicity, word_windows

SCHEMA = "doc_id long, text string, size string, part string"
WORDS = "ash birch cedar date elm fir gum hazel iris juniper kapok larch maple neem oak pine quince rowan sumac teak".split()


def prose(start, count, step=7):
    return " ".join(WORDS[(start + i * step + i * i // 5) % len(WORDS)] + str((start * 31 + i) % 97) for i in range(count))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, white space, repeated ids, nulls and a long text."""
    passage = prose(3, 60)
    texts = [(1, prose(1, 120)), (2, prose(1, 120)), (3, prose(1, 110) + " other end"), (4, prose(40, 30) + " " + passage), (5, passage + "\n" + prose(77, 40)),
             (6, None), (7, ""), (8, " \t\n"), (9, "Two words"), (9, "two WORDS"), (10, prose(500, 4000)), (None, passage), (11, "é" * 500), (1, prose(1, 120))]
    return [(i, t, "x", None) for i, t in texts]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def order(i):
    return 2**63 - 1 if i is None else i


def test_words_of_earlier_documents_go(docs, rows, none):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - 12):
            key = tuple(words[k:k + 13])
            first[key] = min(first.get(key, order(i)), order(i))
    want = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < order(i) for j in range(13)}
        want.append((order(i), len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    got = word_windows.without_repeats(docs).collect()
    assert sorted((order(r[0]), *r[1:]) for r in got) == sorted(want)
    assert word_windows.without_repeats(none).count() == 0


def test_repeated_bytes_go(docs, rows, none):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = {}
    for _, b in texts:
        for k in range(len(b) - 199):
            seen[b[k:k + 200]] = seen.get(b[k:k + 200], 0) + 1
    want = []
    for i, b in texts:
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        want.append((order(i), len(b), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(b, gone) if not g)))
    got = suffix_repeats.without_repeats(docs).collect()
    assert sorted((order(r[0]), *r[1:4], bytes(r[4])) for r in got) == sorted(want)
    assert suffix_repeats.without_repeats(none).count() == 0


def test_near_copies_share_a_group(docs, none):
    got = {(r.doc_id, r.n_shingles): r.component_id for r in shingle_join.near_copies(docs).collect()}
    groups = {i: g for (i, _), g in got.items()}
    assert groups[1] == groups[2] == groups[3] == 1
    assert [groups[i] for i in (4, 5, 6, 7, 8, 9, 10)] == [4, 5, 6, 7, 8, 9, 10]
    assert shingle_join.near_copies(none).count() == 0
    own = docs.withColumn("_id", docs.doc_id + 1).withColumn("_mark", docs.size).withColumn("row", docs.size)
    assert all(r._id == (r.doc_id and r.doc_id + 1) and r._mark == r.row == "x" for r in shingle_join.one_of_each(own).collect())
    kept = [r.doc_id for r in shingle_join.one_of_each(docs).collect()]
    assert sorted(map(order, kept)) == sorted(map(order, [1, 4, 5, 6, 7, 8, 9, 10, 11, None]))


def test_benchmark_words_are_marked(spark, docs, none):
    items = spark.createDataFrame([("b", prose(3, 14)), ("a", "TWO words"), ("c", ""), ("d", None), (None, prose(1, 20))], "item_id string, text string")
    got = decontamination.mark_items(docs, items, cleaned=True).collect()
    by_id = {r.doc_id: r for r in got if r.doc_id is not None}
    assert len(got) == docs.count()
    assert (by_id[4].n_hit, by_id[4]["items"]) == (14, ["b"])
    assert (by_id[9].n_words, by_id[9].n_hit, by_id[9]["items"], by_id[9].clean_text) == (2, 2, ["a"], "")
    assert by_id[6].n_words == 0 and by_id[1].n_hit == 0
    in_blocks = decontamination.mark_items(docs, items, cleaned=True, block_bytes=40).collect()
    assert sorted(map(str, in_blocks)) == sorted(map(str, got))
    assert decontamination.mark_items(none, items).count() == 0


def test_nested_secrets_lead_back_to_the_text():
    # made-up credentials
    inner = 'password = "Abc123xyz"'
    wrapped = base64.b64encode(zlib.compress(inner.encode())).decode()
    text = "see {} and token%3Dq1w2e3r4 or AKIA{} ".format(wrapped, "Z" * 16)
    found = [(kind, text[a:b], depth) for kind, a, b, depth in secrets.secrets_of(text)]
    assert ("assign", wrapped, 1) in found
    assert ("assign", "token%3Dq1w2e3r4", 1) in found
    assert ("access", "AKIA" + "Z" * 16, 0) in found
    assert secrets.secrets_of("%2525252525 plain") == []


def test_every_copy_of_an_encoded_secret_is_found():
    # made-up credentials
    part = base64.b64encode(b'password = "Abc123xyz"').decode()
    outer = base64.b64encode("copy {} end".format(part).encode()).decode()
    text = "first {0} second {0} third {1} fourth {1}".format(part, outer)
    found = [(text[a:b], depth) for _, a, b, depth in secrets.secrets_of(text)]
    assert found == [(part, 1), (part, 1), (outer, 2), (outer, 2)]


@pytest.mark.parametrize("width", [50, 64, 76])
def test_secrets_in_wrapped_base64_are_found(width):
    # made-up credentials
    secret = 'password = "Abc123xyz"'
    for before in range(30, 60):
        lines = base64.b64encode((prose(1, 40)[:before] + " " + secret + " é " + prose(5, 40)).encode()).decode()
        lines = [lines[i: i + width] for i in range(0, len(lines), width)]
        text = "-----BEGIN KEY-----\n{}\n-----END KEY-----\n".format("\n".join(lines))
        (kind, a, b, depth), = secrets.secrets_of(text)
        first, last = (before + 1) * 4 // 3 // width, (before + len(secret) - 1) * 4 // 3 // width
        assert (kind, text[a:b], depth) == ("assign", "\n".join(lines[first: last + 1]), 1)
    packed = base64.b64encode(zlib.compress((prose(1, 300) + secret).encode())).decode()
    wrapped = "\r\n".join(packed[i: i + width] for i in range(0, len(packed), width))
    text = "key: {}\r\nend of it".format(wrapped)
    assert [text[a:b] for _, a, b, _ in secrets.secrets_of(text)] == [wrapped]


def test_secrets_in_base64_parts_of_a_path_are_found():
    # made-up credentials
    for secret in (b"token=q1w2e3r4", b"token=q1w2e3r4t", b"token=q1w2e3r4t5"):
        part = base64.urlsafe_b64encode(secret).decode().rstrip("=")
        for text in ("https://host.com/callback/{}", "https://host.com/a/{}/next/page", "my-key_{}-old"):
            text = text.format(part)
            assert [text[a:b] for _, a, b, _ in secrets.secrets_of(text)] == [part]


def test_compressed_content_is_read_to_its_end(monkeypatch):
    # made-up credentials
    secret = b'password = "Abc123xyz"'
    nested = gzip.compress(zlib.compress(gzip.compress(secret)))
    members = gzip.compress(prose(1, 50).encode()) + gzip.compress(secret)
    long = gzip.compress(("é" + prose(1, 3000)).encode() + secret + prose(9, 3000).encode())
    monkeypatch.setattr(secrets, "UNPACKED_BYTES", 5000)
    monkeypatch.setattr(secrets, "CHUNK_BYTES", 700)
    for data in (nested, members, long, gzip.compress(members), gzip.compress(long)):
        part = base64.b64encode(data).decode()
        assert [("see " + part)[a:b] for _, a, b, _ in secrets.secrets_of("see " + part)] == [part]
        escaped = "".join("%{:02x}".format(c) for c in data)
        assert ("assign", 4, 4 + len(escaped), 1) in secrets.secrets_of("see {} end".format(escaped))
    broken = base64.b64encode(nested[:30] + b"\xff" * 30).decode()
    assert secrets.secrets_of(broken) == []


def test_secrets_are_masked(spark, none):
    # made-up credentials
    df = spark.createDataFrame([(1, "é token=abcdef99 end"), (2, None), (3, "plain")], "doc_id long, text string")
    found = secrets.find_secrets(df, keep=("doc_id", "text")).select("doc_id", secrets.redacted("text", "spans").alias("text"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: "é [redacted] end", 2: None, 3: "plain"}
    assert secrets.find_secrets(none).count() == 0


def test_shards_hold_alike_sizes(docs, rows, none):
    dims = {"length": sharding.magnitude("doc_id"), "kind": sharding.category("size")}
    got = sharding.kd_shards(docs, dims, 4).collect()
    assert sorted((order(r.doc_id), r.size, r.text_crc32) for r in got) == sorted(
        (order(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.shard for r in got} <= set(range(4))
    assert sharding.kd_shards(none, dims, 4).count() == 0


def test_packing_keeps_every_token(docs, rows, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack(docs, path, length=256, with_ids=True).collect()
    pieces = {}
    for r in sorted(got, key=lambda r: r.start):
        assert r.offset + r.length <= 256 and r.length == len(r.ids)
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text, *_ in rows:
        if [x[0] for x in rows].count(i) == 1:
            assert sum((r.ids for r in pieces[i]), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    assert packing.pack(none, path).count() == 0


def test_toxic_words_raise_the_score(spark, none):
    # made-up texts: "grumble" and "snarl" stand for abusive words
    data = [(i, prose(i * 13, 80) + (" grumble {} snarl".format(WORDS[i % 20]) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    model = toxicity.fit(df.where("doc_id < 300"), df.where("doc_id < 300").select("doc_id", "toxic"))
    held = toxicity.score_texts(df.where("doc_id >= 300"), model, keep=("doc_id", "toxic")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in held) >= 0.95 * len(held)
    assert toxicity.score_texts(none, toxicity.fit(none, df.limit(0))).count() == 0


def test_a_bounded_sample_keeps_the_share_of_toxic_texts(spark):
    # made-up texts that show nothing of their label, so that every score is the share of toxic ones
    df = spark.createDataFrame([(i, prose(i * 13, 40), int(i % 10 == 0)) for i in range(1000)], "doc_id long, text string, toxic int")
    for sample_rows in (60, 1000):
        model = toxicity.fit(df, df.select("doc_id", "toxic"), sample_rows=sample_rows)
        scores = [r.score for r in toxicity.score_texts(df, model).collect()]
        assert 0.05 < sum(scores) / len(scores) < 0.2
