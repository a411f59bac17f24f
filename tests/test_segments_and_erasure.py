"""Segments, approval bands and erasure against plain counts on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from creditlens.operators.segments import approval_bands, segment_performance
from creditlens.plans.erasure import erase_applicants, old_copies
from creditlens.plans.scoring_job import ScoringJob
from creditlens.sources.checkpoint import read_checkpoint
from creditlens.sources.tables import RAW_TABLES


def test_segments_equal_a_plain_count(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["M", "m", "M ", "é", None]), "all", rng.choice([0.5, rng.random()]), int(rng.random() < 0.3))
            for _ in range(300)] + [("once", "all", 0.7, 1)]
    got = {(r["COLUMN_NAME"], r["VALUE"]): tuple(r)[2:] for r in segment_performance(
        spark.createDataFrame(rows, "who string, same string, SCORE double, TARGET int"), ["who", "same"], 0.5).collect()}
    wanted = {}
    for i, column in enumerate(["who", "same"]):
        for value in {r[i] for r in rows}:
            group = [r for r in rows if r[i] == value]
            bad, good = [r[2] for r in group if r[3]], [r[2] for r in group if not r[3]]
            auc = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good)) if bad and good else None
            wanted[column, value or "None"] = (
                len(group), len(bad), pytest.approx(sum(r[2] for r in group) / len(group)),
                sum(r[2] > 0.5 for r in group), sum(b > 0.5 for b in bad), auc if auc is None else pytest.approx(auc))
    assert got == wanted


@pytest.mark.parametrize("levels", [3, 1000])
def test_bands_equal_a_plain_count(spark, tmp_path, levels):
    rng = random.Random(levels)
    train = [(rng.randrange(levels) / levels, int(rng.random() < 0.3), 100.0 * rng.randrange(9)) for _ in range(137)]
    new = [(i, rng.random()) for i in range(40)]
    scores = sorted(r[0] for r in train)
    edges = [next(s for s in scores if 10 * sum(t <= s for t in scores) >= k * len(scores)) for k in range(1, 10)]

    def band(score: float) -> int:
        return 1 + sum(e < score for e in edges)

    got = approval_bands(spark.createDataFrame(train, "SCORE double, TARGET int, AMT_CREDIT double"),
                         spark.createDataFrame(new, "SK_ID_CURR long, SCORE double"), str(tmp_path)).orderBy("BAND").collect()
    wanted = []
    for b in range(1, 11):
        here, up_to = [r for r in train if band(r[0]) == b], [r for r in train if band(r[0]) <= b]
        wanted.append((b, len(here), sum(r[1] for r in here), sum(r[2] for r in here if r[1]),
                       sum(r[1] for r in up_to) / len(up_to) if up_to else None, sum(band(s) == b for _, s in new)))
    assert [tuple(r) for r in got] == wanted
    assert [r["SCORE"] for r in read_checkpoint(spark, str(tmp_path), "edges").orderBy("EDGE").collect()] == edges
    assert {tuple(r) for r in read_checkpoint(spark, str(tmp_path), "bands").collect()} == {(i, band(s)) for i, s in new}


def test_erasure_can_stop_and_start_again(spark, sf0001, tmp_path, monkeypatch):
    jobs = [ScoringJob(spark, sf0001, str(tmp_path / name)) for name in ("whole", "stopped")]
    for job in jobs:
        job.run(stop_after="features")
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in RAW_TABLES}
    asked = tables["application_train"].select("SK_ID_CURR").where("SK_ID_CURR % 3 = 1")
    report = {r["TABLE_NAME"]: r for r in erase_applicants(jobs[0], asked).collect()}
    assert set(report) == set(RAW_TABLES) and report["bureau_balance"]["ROWS_ERASED"] > 0
    assert old_copies(jobs[0])

    from creditlens.plans import erasure
    write, written = erasure.write_checkpoint, []

    def stops(*args):
        if len(written) == 3:
            raise RuntimeError("stopped")
        written.append(write(*args))

    monkeypatch.setattr(erasure, "write_checkpoint", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        erase_applicants(jobs[1], asked)
    monkeypatch.undo()
    erase_applicants(jobs[1], asked)
    for name in RAW_TABLES:
        whole, stopped = (read_checkpoint(spark, job.raw_root, name) for job in jobs)
        assert whole.exceptAll(stopped).isEmpty() and stopped.exceptAll(whole).isEmpty()
        assert whole.count() == report[name]["ROWS_LEFT"]
        assert "SK_ID_CURR" not in whole.columns or whole.join(asked, "SK_ID_CURR", "left_semi").isEmpty()
    for name in ("train_features", "rollup_bureau"):
        stored = read_checkpoint(spark, jobs[0].feature_root, name)
        assert stored.count() > 0 and stored.join(asked, "SK_ID_CURR", "left_semi").isEmpty()
    assert erase_applicants(jobs[0], asked).agg(F.sum("ROWS_ERASED")).first()[0] == 0
