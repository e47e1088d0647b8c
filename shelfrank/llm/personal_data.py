"""Personal data in texts, and the words that give it away.

Addresses, card and phone numbers have a form of their own, so patterns find
them.  Other words can reveal them too: a name that keeps turning up beside one
e-mail address tells whose it is.  The corpus itself shows how much.  With
``n(t)`` the texts that hold a word ``t`` and ``n(e, t)`` those where it stands
near the entity ``e``, the word tells

    PMI(e; t) = log2(n(e, t) * N / (n(e) * n(t)))

of the ``IC(e) = log2(N / n(e))`` bits that identify ``e``, and leaves
``IC(e) - PMI(e; t) = log2(n(t) / n(e, t))`` bits open.  A word that leaves at
most one bit is removed, one that leaves at most three is generalised to its
initial.  A word only counts once it stands near the entity in several
different surroundings, since copies of one text say nothing new.

All of it is built of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.storage import stored

#: What each kind looks like.  Possessive quantifiers and the bounds in front
#: of addresses only spare the search places where no match can start.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: a quick test for texts that may hold a kind at all
SIGNS = {"email": "@", "ip": r"\.[0-9]++\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}

#: four numbers of at most 255
IP_PARTS = r"\A0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}\z"

#: a word that can reveal an entity, and the characters beside an entity where it is looked for
WORD = r"(?<![\p{L}\p{N}])\p{L}{3,}+(?![\p{L}\p{N}])"
NEAR = 80

#: different surroundings in which a word must stand near an entity
SURROUNDINGS = 3

#: open bits up to which a word is removed, and generalised
REMOVED_BITS, GENERALISED_BITS = 1.0, 3.0

#: values summed in one go; longer arrays are summed in parts of this size
PART = 512

SPAN = "struct<kind: string, start: int, end: int>"


def running_sum(values: Column) -> Column:
    """Each value of an array plus all before it."""
    def summed(part: Column, before: Column) -> Column:
        return F.aggregate(
            part, F.struct(before.cast("int").alias("sum"), F.array().cast("array<int>").alias("all")),
            lambda s, v: F.struct((s["sum"] + v).alias("sum"), F.array_append(s["all"], s["sum"] + v).alias("all")), lambda s: s["all"])

    parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / PART).cast("int")), lambda i: F.slice(values, i * PART + 1, PART))
    totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda s, v: s + v))
    before = F.concat(F.array(F.lit(0)), summed(totals, F.lit(0)))
    return F.flatten(F.zip_with(parts, F.slice(before, 1, F.size(parts)), summed))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_sound(kind: str, value: Column) -> Column:
    """Whether a match of a kind's pattern is one of that kind."""
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.length(digits(value)).between(16, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    return F.lit(True)


def spans(kind: str) -> Column:
    """Spans of a kind's sound matches, from the columns that ``matched`` adds.

    Places count characters from 0, the end excluded.
    """
    found = F.col("_found_" + kind)
    placed = F.zip_with(F.slice(running_sum(F.col("_steps_" + kind)), 1, F.size(found)), found, lambda start, value: F.struct(
        F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), is_sound(kind, value).alias("sound")))
    kept = F.transform(F.filter(placed, lambda s: s["sound"]), lambda s: F.struct(s["kind"], s["start"], s["end"]).cast(SPAN))
    return F.when(F.size(found) > 0, kept).otherwise(F.array().cast("array<{}>".format(SPAN)))


def matched(rows: DataFrame, patterns: dict[str, str | Column], signs: dict[str, str]) -> DataFrame:
    """Add, for each kind, the matches of its pattern in ``_text``, the text between them, and the steps from match to match."""
    none = F.array().cast("array<string>")
    for kind, pattern in patterns.items():
        pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
        found = F.regexp_extract_all("_text", pattern, F.lit(0))
        rows = rows.withColumn("_found_" + kind, F.coalesce(F.when(F.col("_text").rlike(signs[kind]), found) if kind in signs else found, none))
        rows = rows.withColumn("_between_" + kind, F.when(F.size("_found_" + kind) > 0, F.split("_text", pattern, -1)))
        sizes = F.concat(F.array(F.lit(0)), F.transform("_found_" + kind, F.length))
        rows = rows.withColumn("_steps_" + kind, F.zip_with(F.transform("_between_" + kind, F.length), sizes, lambda gap, size: gap + size))
    return rows


def surroundings(texts: DataFrame) -> DataFrame:
    """``entity``, the ``words`` near it and the ``row`` of the text, for every sound match."""
    def edge(piece: Column, start: int) -> Column:
        return F.substring(F.concat(F.lit(" "), piece, F.lit(" ")), start, NEAR)

    def of(kind: str) -> Column:
        between, found = F.col("_between_" + kind), F.col("_found_" + kind)
        after = F.slice(between, 2, F.size(found))
        sides = F.zip_with(F.slice(between, 1, F.size(found)), after, lambda a, b: F.concat(edge(a, -NEAR), F.lit("\n"), edge(b, 1)))
        near = F.zip_with(found, sides, lambda value, side: F.struct(value.alias("entity"), side.alias("side")))
        return F.when(F.size(found) > 0, F.filter(near, lambda m: is_sound(kind, m["entity"])))

    # a window cuts its outermost words, which then have no character beside them
    whole = r"(?<=[^\p{L}\p{N}])\p{L}{3,}+(?=[^\p{L}\p{N}])"
    near = F.explode(F.concat(*[F.coalesce(of(kind), F.array().cast("array<struct<entity: string, side: string>>")) for kind in PATTERNS]))
    rows = matched(texts, PATTERNS, SIGNS).select("row", near.alias("near"))
    return rows.select("row", F.lower("near.entity").alias("entity"), F.array_distinct(F.regexp_extract_all(F.lower("near.side"), F.lit(whole), F.lit(0))).alias("words"))


def telling_words(texts: DataFrame, contexts: int = SURROUNDINGS) -> DataFrame:
    """``key``, ``word`` and the bits it leaves open (``left``), for each distinct text and each word in it that reveals an entity.

    ``texts`` holds ``_text`` and its ``key``, equal for equal texts.
    """
    near = surroundings(texts.withColumn("row", F.monotonically_increasing_id())).select("row", "entity", F.hash("words").alias("context"), F.explode("words").alias("word"))
    pairs = near.groupBy("entity", "word").agg(F.count_distinct("row").alias("texts"), F.count_distinct("context").alias("contexts"))
    candidates = stored(pairs.where(F.col("contexts") >= contexts).groupBy("word").agg(F.max("texts").alias("near")), "telling_words")
    words = texts.select("key", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("_text"), F.lit(WORD), F.lit(0)))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("held"))
    left = F.log2(F.col("held") / F.col("near")).alias("left")
    telling = stored(counts.join(candidates, "word").select("word", left).where(F.col("left") <= GENERALISED_BITS), "telling_words")
    return words.join(telling, "word").distinct()


def find_personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), contexts: int = SURROUNDINGS, cleaned: bool = False) -> DataFrame:
    """The columns ``keep`` and ``spans`` of every row: personal data by kind and place, then the words that reveal it.

    A span has a ``kind``, ``start`` and ``end`` in characters, the end excluded;
    kinds stand in the order of ``PATTERNS``, then ``term``.  A null or empty text
    has none.  Rows with equal texts get equal spans, whatever their other
    columns hold.  ``cleaned`` adds ``clean_text``: each entity replaced by its
    kind, and revealing words removed or reduced to their initial.  A column of
    ``keep`` with the name of a result column is left out.
    """
    rows = docs.select(F.struct(*keep).alias("_row"), F.coalesce(text, F.lit("")).alias("_text")).withColumn("key", F.md5(F.col("_text").cast("binary")))
    telling = telling_words(rows.select("key", "_text"), contexts)

    def pattern(chosen: Column) -> Column:
        words = F.collect_set(F.when(chosen, F.col("word")))
        return F.when(F.size(words) > 0, F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?=(\p{L}))(?:"), F.array_join(F.sort_array(words), "|"), F.lit(r")(?![\p{L}\p{N}])")))

    removed = F.col("left") <= REMOVED_BITS
    terms = stored(telling.groupBy("key").agg(pattern(F.lit(True)).alias("_terms"), pattern(removed).alias("_removed"), pattern(~removed).alias("_general")), "telling_words")
    rows = matched(matched(rows.join(terms, "key", "left"), PATTERNS, SIGNS), {"term": F.col("_terms")}, {})
    rows = rows.withColumn("_base", F.concat(*map(spans, PATTERNS))).withColumn("_words", spans("term"))
    apart = F.filter("_words", lambda w: ~F.exists("_base", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    rows = rows.withColumn("_spans", F.concat("_base", apart))
    results = {"spans": "_spans"}
    if cleaned:
        rows = masked(rows)
        results["clean_text"] = "_text"
    return rows.select(*[F.col("_row")[name].alias(name) for name in keep if name not in results], *[F.col(column).alias(name) for name, column in results.items()])


def masked(rows: DataFrame) -> DataFrame:
    """``rows`` with every entity in ``_text`` replaced by its kind, and revealing words removed or generalised."""
    for kind, pattern in PATTERNS.items():
        def mark(piece: Column, value: Column, kind: str = kind) -> Column:
            return F.concat(piece, F.when(value.isNull(), F.lit("")).when(is_sound(kind, value), F.lit("[{}]".format(kind))).otherwise(value))

        rows = rows.withColumn("_found", F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)))
        rows = rows.withColumn("_text", F.when(F.size("_found") > 0, F.array_join(F.zip_with(F.split("_text", pattern, -1), "_found", lambda a, b: mark(a, b)), "")).otherwise(F.col("_text")))
    for words, instead in (("_removed", "[removed]"), ("_general", "$1.")):
        rows = rows.withColumn("_text", F.when(F.col(words).isNotNull(), F.regexp_replace("_text", F.col(words), F.lit(instead))).otherwise(F.col("_text")))
    return rows
