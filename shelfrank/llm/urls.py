"""Verdicts on page addresses from host rules and gradient-boosted trees.

Rules decide the addresses they fit.  Those addresses are also the labelled
examples from which boosted trees learn to judge all others by how they are
written: length, depth, digits, entropy, parameters and how often addresses
with the same host ending were blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.config import materialize

#: labelled addresses used for training, at most
SAMPLE_ROWS = 20_000

#: weight of the usual block rate in the rate of a host ending
PRIOR = 10.0

#: a table of host endings is sent to all tasks up to this many rows, and joined by shuffling beyond
BROADCAST_ROWS = 50_000

FEATURES = ("length", "host_length", "labels", "depth", "digits", "entropy", "parameters", "suffix_rate")


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none fits."""
    chosen = F.lit(None).cast("struct<text:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def lexical(judged: DataFrame) -> DataFrame:
    """Add the features that an address shows by itself, and the last part of its host as ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    count = lambda pattern, of=url: F.length(F.regexp_replace(of, pattern, "")).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    return judged.withColumns({
        "length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"), "labels": count("[^.]", F.col("host")),
        "depth": count("[^/]", F.col("path")), "digits": count("[^0-9]") / size, "parameters": count("[^=&]"),
        "entropy": F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total - F.when(F.length(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0)),
        "suffix": F.substring_index("host", ".", -1)})


def add_suffix_rate(df: DataFrame, endings: DataFrame, usual: float, small: bool) -> DataFrame:
    """Add ``suffix_rate``: the smoothed share of blocked addresses among those with the same host ending, or the usual one."""
    rates = endings.select("suffix", ((F.col("blocked") + PRIOR * usual) / (F.col("n") + PRIOR)).alias("suffix_rate"))
    joined = df.join(F.broadcast(rates) if small else rates, "suffix", "left")
    return joined.withColumn("suffix_rate", F.coalesce("suffix_rate", F.lit(usual)))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", keep: tuple[str, ...] = ("page_id",), sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``keep``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row.

    The verdict is that of the longest fitting rule, else that of the trees.
    They are trained on at most ``sample_rows`` distinct addresses that rules
    fit, chosen by hash; the rates of host endings come from all of them.  An
    ending that the rules only block, or only allow, says which rules exist, not
    how its other addresses are, so it gets the usual rate of the endings with
    both verdicts.  Of rules of the same length that fit, the last one given
    decides.  A null address and one without ``://`` have an empty
    host and path and are judged by the trees too.  If the labelled addresses
    are all of one kind or there are none, the trees have nothing to tell apart
    and the rest gets that kind, or allow.
    """
    named = {"k{}".format(i): F.col(k) for i, k in enumerate(keep)}
    judged = pages.select(*[c.alias(n) for n, c in named.items()], F.col(url).alias("url"))
    judged = judged.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = judged.withColumn("fit", rule_of(F.col("host"), F.col("path"), rules))
    labelled = judged.where("fit IS NOT NULL").select("url", "host", "path", (F.col("fit.verdict") == "block").cast("double").alias("label"))
    sample = lexical(labelled.dropDuplicates(["url"]).orderBy(F.xxhash64("url"), "url").limit(sample_rows))
    sample = sample.drop("url", "path").coalesce(2).persist()
    rate = sample.agg(F.avg("label")).first()[0]
    out = [F.col(n).alias(k) for n, k in zip(named, keep)]
    result = lambda verdict: [*out, "host", "path", F.col("fit.text").alias("rule"), F.coalesce("fit.verdict", verdict).alias("verdict")]
    if rate is None or rate in (0.0, 1.0):
        sample.unpersist()
        return judged.select(*result(F.lit("block" if rate else "allow")))
    endings = materialize(labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix"))
                          .agg(F.sum("label").alias("blocked"), F.count("*").alias("n")).where("blocked > 0 AND blocked < n"))
    count, usual = endings.agg(F.count("*"), F.try_divide(F.sum("blocked"), F.sum("n"))).first()
    add_rate = lambda df: add_suffix_rate(df, endings, rate if usual is None else usual, count <= BROADCAST_ROWS)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=20, maxDepth=4, seed=7, featuresCol="features", labelCol="label").fit(assembler.transform(add_rate(sample)))
    sample.unpersist()
    verdict = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return trees.transform(assembler.transform(add_rate(lexical(judged)))).select(*result(verdict))
