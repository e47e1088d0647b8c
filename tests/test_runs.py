"""Staged and nightly runs: stops, changed input and text files."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from shelfrank.config import new_run_dir
from shelfrank.plans import common
from shelfrank.plans.runs import STAGES, StageStopped, run_from_exports, run_from_text_files
from shelfrank.sources.tables import read_table
from shelfrank.sources.text_files import number_lines

from helpers import rows


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    from shelfrank.operators.scoring import seeds_from_items
    seeds = seeds_from_items(spark, common.DEFAULT_SEED_ITEMS, common.DEFAULT_SEED_WEIGHT, "0")
    return read_table(spark, small_dir, "export_lines"), common.names(spark, small_dir), seeds


@pytest.fixture(scope="module")
def full_answer(spark, inputs):
    lines, names, seeds = inputs
    return rows(run_from_exports(spark, lines, names, seeds, new_run_dir(spark, "test-run"), small_seeds=True))


@pytest.mark.parametrize("stop", STAGES)
def test_resume_after_each_stage(spark, inputs, full_answer, stop):
    lines, names, seeds = inputs
    run_dir = new_run_dir(spark, "test-run")
    first = []
    with pytest.raises(StageStopped):
        run_from_exports(spark, lines, names, seeds, run_dir, stop_after=stop, built=first, small_seeds=True)
    assert first == list(STAGES[:STAGES.index(stop) + 1])
    second = []
    answer = run_from_exports(spark, lines, names, seeds, run_dir, built=second, small_seeds=True)
    assert second == list(STAGES[STAGES.index(stop) + 1:])
    assert rows(answer) == full_answer
    third = []
    assert rows(run_from_exports(spark, lines, names, seeds, run_dir, built=third, small_seeds=True)) == full_answer
    assert third == []


def test_cut_off_stage_is_rebuilt(spark, inputs, full_answer):
    lines, names, seeds = inputs
    run_dir = new_run_dir(spark, "test-run")
    with pytest.raises(StageStopped):
        run_from_exports(spark, lines, names, seeds, run_dir, stop_after="matrix", small_seeds=True)
    # a partial write of the next stage: files without the completion marker
    partial = os.path.join(run_dir, "partials")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000-cut.parquet"), "wb") as f:
        f.write(b"not parquet")
    built = []
    assert rows(run_from_exports(spark, lines, names, seeds, run_dir, built=built, small_seeds=True)) == full_answer
    assert built == ["partials", "scores", "ranking"]


def test_only_stages_of_changed_input_are_rebuilt(spark, inputs, full_answer):
    lines, names, seeds = inputs
    run_dir = new_run_dir(spark, "test-run")
    run_from_exports(spark, lines, names, seeds, run_dir, small_seeds=True)
    built = []
    run_from_exports(spark, lines, names, seeds.limit(2), run_dir, built=built, small_seeds=True)
    assert built == ["partials", "scores", "ranking"]
    built = []
    fewer = lines.where("line_no < 20")
    want = rows(run_from_exports(spark, fewer, names, seeds, new_run_dir(spark, "test-run"), small_seeds=True))
    assert rows(run_from_exports(spark, fewer, names, seeds, run_dir, built=built, small_seeds=True)) == want
    assert built == list(STAGES)
    assert rows(run_from_exports(spark, lines, names, seeds, run_dir, small_seeds=True)) == full_answer


def test_text_files_give_the_rows_of_their_lines(spark, tmp_path):
    """Line ends of all three kinds, files read in many blocks, and malformed lines with their place."""
    texts = {"a.tsv": ["userid\tx", "1\t10\tx\t4\t1\t100", "", "1\t20\tx\t3\t0.5\t100"] + ["2\t30\tx\t1\t0\t{}".format(i) for i in range(90)],
             "b.tsv": ["3\t40\tx\t{}\t0\t100".format("four" if i % 7 == 5 else i) for i in range(60)], "c.tsv": []}
    (tmp_path / "exports").mkdir()
    for (name, lines), end in zip(texts.items(), ["\r\n", "\r", "\n"]):
        (tmp_path / "exports" / name).write_bytes("".join(line + end for line in lines).encode())
    (tmp_path / "profile").write_text("10:5\n20:2\nbad\n")
    names = spark.createDataFrame([("40", "Forty")], "item_id string, name string")
    run_dir, built = new_run_dir(spark, "test-run"), []
    arguments = spark, str(tmp_path / "exports"), str(tmp_path / "profile"), names, run_dir
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        top = run_from_text_files(*arguments).orderBy("rank").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    stored = spark.read.parquet(run_dir + "/lines")
    assert stored.select("file_name", "block").distinct().count() > 10
    numbered = {(r.file_name.rsplit("/", 1)[1], r.line_no, r.line) for r in number_lines(stored, stored).collect()}
    assert numbered == {(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)}
    bad = {(r.file_name.rsplit("/", 1)[1], r.line_no, r.reason) for r in spark.read.parquet(run_dir + "/quarantine").collect()}
    assert bad == {("a.tsv", 3, "fewer than 6 fields")} | {("b.tsv", i + 1, "bad rating") for i in range(60) if i % 7 == 5}
    weight = sum(i for i in range(60) if i % 7 != 5)
    assert [(r.rank, r.item_id, r.score, r.name) for r in top] == [(1, "40", 7 * weight, "Forty"), (2, "20", Decimal("17.5"), None), (3, "10", 10, None)]
    assert run_from_text_files(*arguments, built=built).orderBy("rank").collect() == top and built == []
    (tmp_path / "exports" / "c.tsv").write_text("1\t50\tx\t1\t0\t100\n")
    assert run_from_text_files(*arguments, built=built).count() == 4 and built[0] == "lines"
