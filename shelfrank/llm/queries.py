"""Jobs that run the operators of this package over whole tables and describe their results compactly."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import decontamination, hard_negatives, packing, personal_data, secrets, sharding, shingle_join, suffix_repeats, token_alignment, toxicity, urls, vector_links, word_windows
from shelfrank.sources.tables import read_table

#: which hosts may be read, from the crawl's policy
URL_RULES = [
    urls.Rule("allow", "com", "/"), urls.Rule("block", "example.com", "/en/"), urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"), urls.Rule("block", "net", "/fr/")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its address: page_id, host, path, rule and verdict."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and a digest of those that stand openly, and the spans of all."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    found = found.withColumn("open", F.filter("spans", lambda s: s.depth == 0))
    counts = [F.expr("CAST(size(filter(open, s -> s.kind = '{0}')) AS BIGINT) AS n_{0}".format(kind)) for kind in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("open")).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, alike in language, source and length."""
    docs = read_table(spark, data_dir, "documents")
    dimensions = {"length": sharding.magnitude(F.octet_length("text")), "lang": sharding.category("lang"), "source": sharding.category("source")}
    shards = sharding.kd_shards(docs, dimensions, 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 4096 tokens, by the tokenizer in the folder TOKENIZER_DIR."""
    return packing.pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and a digest of those items."""
    found = decontamination.mark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training, so that the scores can be tested."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 13 words or more that earlier documents hold, as counts and a digest."""
    kept = word_windows.without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of one another: the number of shingles and the group of each."""
    return shingle_join.near_copies(read_table(spark, data_dir, "documents"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings are nearly equal: links and group of each, and whether it stands for its group."""
    found = vector_links.similar_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes that stand anywhere else too, as counts and a digest."""
    kept = suffix_repeats.without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and a digest of what patterns find, and the spans of all, revealing words included."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    formal = F.filter("spans", lambda s: s.kind != "term")
    counts = [F.expr("CAST(size(filter(spans, s -> s.kind = '{0}')) AS BIGINT) AS n_{0}".format(kind)) for kind in personal_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(spans_text(formal).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document, by the files in the folder TOKENIZER_DIR."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.align(read_table(spark, data_dir, "documents"), *files)


def hard_negatives_of_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five hard negatives for each of the five nearest positives of every hundredth vector; every seventh takes the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, label)
