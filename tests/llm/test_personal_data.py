"""Personal data and the words that reveal it, on small tables made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shelfrank.llm import personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    """What the patterns say, without any of the shortcuts."""
    found = []
    for kind, pattern in (("email", EMAIL), ("ip", IP), ("card", CARD), ("phone", PHONE)):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            found.append((kind, m.start(), m.end()))
    return found


# made-up addresses and numbers
ODD = ["a@b.c_d@e.f", "x@y@z.org.", "é mail: ann.lee+x@mail-1.example.com, bob@x", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.02.3.255", "4111 1111 1111 1111, 4111-1111-1111-1112",
       "4111111111111111 4111111111111111", "+1 (171) 555-2028 x +12345 +1 (171) 555-2028.", "", None, "@.@", "+", "𝔘 +49 30 1234567 𝔘 10.0.0.1", "0" * 5000, "a" * 20000 + "@", "1.1.1",
       " ".join("u{}@h.example.org".format(i) for i in range(1300))]


def test_spans_equal_a_plain_search(spark):
    df = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(ODD)], "doc_id long, text string, spans string, _row string")
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind != "term"] for r in personal_data.find_personal_data(df).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(ODD)}
    assert personal_data.find_personal_data(df.limit(0)).count() == 0
    assert personal_data.find_personal_data(df, keep=("doc_id", "spans", "_row")).columns == ["doc_id", "_row", "spans"]


@pytest.fixture(scope="module")
def letters(spark):
    """Five different texts about one made-up person, copies of one text about another, and much else."""
    fill = ["".join(chr(97 + (i * 7 + j * j * (i + 3)) % 26) for j in range(6)) for i in range(60)]
    rows = [(i, "{} {} wrote Zorvald Quint zorvald.q@example.org {} about".format(fill[i], fill[i + 20], fill[i + 40])) for i in range(5)]
    rows += [(10, "Later Zorvald came, alone"), (11, "QUINT, quint and Quintet"), (12, None), (13, "")]
    rows += [(20 + i, "the copied text of somebody@example.org near rareword, number {}".format(i)) for i in range(6)]
    rows += [(100 + i, "{} wrote about {} {}".format(fill[i], fill[-i], i)) for i in range(60)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_words_that_reveal_an_entity_are_found_everywhere(letters):
    rows = personal_data.find_personal_data(letters, keep=("doc_id", "text"), cleaned=True).collect()
    terms = {r.doc_id: [r.text[s.start:s.end] for s in r.spans if s.kind == "term"] for r in rows}
    clean = {r.doc_id: r.clean_text for r in rows}
    assert terms[0] == ["Zorvald", "Quint"] and terms[10] == ["Zorvald"] and terms[11] == ["QUINT", "quint"]
    assert not any(terms[i] for i in terms if i > 11)
    assert clean[10] == "Later [removed] came, alone" and clean[12] == clean[13] == ""
    assert clean[0].split()[2:6] == ["wrote", "[removed]", "[removed]", "[email]"]


def test_vaguer_words_are_generalised(letters):
    more = letters.select((F.col("doc_id") + 1000).alias("doc_id"), F.concat(F.lit("Quint of "), F.col("text")).alias("text")).where("doc_id BETWEEN 1100 AND 1110")
    rows = {r.doc_id: r.clean_text for r in personal_data.find_personal_data(letters.union(more), cleaned=True).collect()}
    assert rows[1103].startswith("Q. of ") and rows[10] == "Later [removed] came, alone"


def test_the_bits_a_word_leaves_open(letters):
    """log2(n(t) / n(e, t)), counted by hand over the distinct texts."""
    texts = letters.select(F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("key"), F.coalesce("text", F.lit("")).alias("_text"))
    left = {r.word: r.left for r in personal_data.telling_words(texts).select("word", "left").distinct().collect()}
    assert set(left) == {"zorvald", "quint"}
    assert left["zorvald"] == left["quint"] == pytest.approx(0.263, abs=0.001)  # 6 texts hold the word, 5 of them near the address


def test_running_sums_over_several_parts(spark):
    n = 3 * personal_data.PART + 5
    got = spark.range(1).select(personal_data.running_sum(F.sequence(F.lit(1), F.lit(n))).alias("s")).first().s
    assert got == [i * (i + 1) // 2 for i in range(1, n + 1)]
