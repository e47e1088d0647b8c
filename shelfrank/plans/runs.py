"""The full run from raw exports, as stages that survive a stop.

Stages, each stored as Parquet under the run folder:

    quarantine -> entries -> vectors -> matrix -> partials -> scores -> ranking

A run from text files stores their lines first.  Each stage is noted with what
it was made from: the export lines and, from the partial scores on, the chosen
books.  A rerun reads the stages whose note fits as they are and replaces all
others, whether they were cut off, made from other input or written by another
release.  The answer is the named top k of the ranking.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank import __version__
from shelfrank.operators.cooccurrence import cooccurrence
from shelfrank.operators.entries import list_vectors
from shelfrank.operators.scoring import attach_names, partial_scores, rank_all, seeds_from_items, total_scores
from shelfrank.plans import common
from shelfrank.plans.model import model_dir
from shelfrank.sources import exports, text_files
from shelfrank.sources.matrix_store import fingerprint
from shelfrank.sources.sinks import save_stage, stage_source
from shelfrank.sources.tables import read_table

STAGES = ("quarantine", "entries", "vectors", "matrix", "partials", "scores", "ranking")

TOTAL = "decimal(38,8)"


class StageStopped(RuntimeError):
    """Raised after a stage when a run is asked to stop there."""

    def __init__(self, stage: str):
        super().__init__("stopped after stage " + stage)
        self.stage = stage


@dataclass
class StagedRun:
    """The stages stored in ``folder``.

    With ``reuse=False`` every stage is built anew.  ``stop_after`` names a stage
    after which the run raises ``StageStopped``, as an interrupted run would end.
    ``built`` collects the names of the stages that were computed.
    """

    spark: SparkSession
    folder: str
    reuse: bool = True
    stop_after: str | None = None
    built: list[str] = field(default_factory=list)

    def stage(self, name: str, made_from: str, build: Callable[[], DataFrame], sort_by=None) -> DataFrame:
        path, made_from = "{}/{}".format(self.folder.rstrip("/"), name), __version__ + " " + made_from
        if self.reuse and stage_source(self.spark, path) == made_from:
            out = self.spark.read.parquet(path)
        else:
            out = save_stage(build(), path, sort_by=sort_by, made_from=made_from)
            self.built.append(name)
        if self.stop_after == name:
            raise StageStopped(name)
        return out

    def rank(self, parsed: Callable[[], DataFrame], source: str, seeds: DataFrame, small_seeds: bool) -> DataFrame:
        """All stages from the ``parsed`` export lines, which ``source`` identifies, to the ranking."""
        entries = self.stage("entries", source, lambda: exports.export_entries(parsed()))
        self.stage("vectors", source, lambda: list_vectors(entries))
        matrix = self.stage("matrix", source, lambda: cooccurrence(entries), sort_by=["item_a", "item_b"])
        scored_from = source + " " + fingerprint(seeds)
        partials = self.stage("partials", scored_from, lambda: partial_scores(matrix, seeds, small_seeds))
        scores = self.stage("scores", scored_from, lambda: total_scores(partials))
        return self.stage("ranking", scored_from, lambda: rank_all(scores))


def named_top(ranking: DataFrame, names: DataFrame, k: int) -> DataFrame:
    return attach_names(ranking.where(F.col("rank") <= k), names).select("profile_id", "rank", "item_id", "score", "name")


def run_from_exports(spark: SparkSession, lines: DataFrame, names: DataFrame, seeds: DataFrame,
                     run_dir: str, k: int = 5, stop_after: str | None = None,
                     built: list | None = None, small_seeds: bool = False, reuse: bool = True) -> DataFrame:
    """Run (or resume) the staged job in ``run_dir`` and return the named top k.

    ``small_seeds`` marks ``seeds`` as a literal profile of a few books, which
    is broadcast into the scoring join.  For the others see ``StagedRun``.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError("unknown stage " + stop_after)
    run = StagedRun(spark, run_dir, reuse, stop_after, [] if built is None else built)
    source = fingerprint(exports.latest_uploads(lines).select("file_name", "line_no", "line"))
    run.stage("quarantine", source, lambda: exports.quarantine(lines))
    return named_top(run.rank(lambda: exports.parse_export_lines(lines), source, seeds, small_seeds), names, k)


def run_from_text_files(spark: SparkSession, export_paths, profile_path: str, names: DataFrame, run_dir: str,
                        k: int = 5, built: list | None = None, reuse: bool = True) -> DataFrame:
    """The staged job from export files (or folders of them) and one profile file, all given by path.

    All files form one bag of entries, so a list may span files.  Malformed lines
    are set aside in the stage ``quarantine`` with file, line number and reason.
    A file counts as changed when its size or time of change differs.
    """
    run = StagedRun(spark, run_dir, reuse, built=[] if built is None else built)
    source = fingerprint(text_files.file_versions(spark, export_paths))
    lines = run.stage("lines", source, lambda: text_files.read_placed_lines(spark, export_paths))

    def malformed() -> DataFrame:
        bad = exports.classify(lines).where("status = 'malformed'").select("file_name", "block", "place", "line", "reason")
        return text_files.number_lines(bad, lines).select("file_name", "line_no", "line", "reason")

    run.stage("quarantine", source, malformed)
    parsed = lambda: exports.parse_export_lines(lines.withColumnRenamed("place", "line_no"), current_only=False)
    return named_top(run.rank(parsed, source, text_files.read_seeds(spark, profile_path), small_seeds=False), names, k)


def stage_totals(spark: SparkSession, run_dir: str) -> DataFrame:
    """``stage, rows, total`` of the stored stages from the vectors on: lists and preferences, cells and weights, or books and scores."""
    def totals(stage: str, value: Column) -> DataFrame:
        rows = spark.read.parquet("{}/{}".format(run_dir.rstrip("/"), stage))
        total = F.coalesce(F.sum(value.cast(TOTAL)), F.lit(0)).cast(TOTAL)
        return rows.agg(F.count("*").alias("rows"), total.alias("total")).select(F.lit(stage).alias("stage"), "rows", "total")

    preferences = F.aggregate("entries", F.lit(0).cast(TOTAL), lambda total, entry: (total + entry["pref"]).cast(TOTAL))
    return text_files.union_batches([totals("vectors", preferences), totals("matrix", F.col("weight")), totals("partials", F.col("partial")),
                                     totals("scores", F.col("score")), totals("ranking", F.col("score"))])


def default_seeds(spark: SparkSession) -> DataFrame:
    """The fixed profile's chosen books."""
    return seeds_from_items(spark, common.DEFAULT_SEED_ITEMS, common.DEFAULT_SEED_WEIGHT, common.DEFAULT_PROFILE_ID)


def _run(spark: SparkSession, data_dir: str, folder: str, **options) -> DataFrame:
    return run_from_exports(spark, read_table(spark, data_dir, "export_lines"), common.names(spark, data_dir), default_seeds(spark),
                            model_dir(spark, data_dir) + folder, common.TOP_K, small_seeds=True, **options)


def run_recommender_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full staged run from the raw export files to the fixed profile's named top 5; every stage replaces its earlier output."""
    return _run(spark, data_dir, "/run", reuse=False)


def resume_recommender_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the staged run after its partial scores, then resume it.

    The run keeps to one folder, so it also goes on from the stages of an earlier
    session that stopped there.  Its answer equals an uninterrupted run.
    """
    try:
        _run(spark, data_dir, "/resumed", stop_after="partials")
    except StageStopped:
        pass
    return _run(spark, data_dir, "/resumed")
