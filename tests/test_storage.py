"""Checkpoints, CSV reading, upserts, export guards and stream restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from creditlens.operators.export import (
    ExportCheckError,
    UpsertError,
    read_submission,
    upsert_predictions,
    write_submission,
)
from creditlens.operators.rollup import installment_rollup
from creditlens.sources import checkpoint
from creditlens.sources.csv_ingest import read_csv_typed
from creditlens.sources.fingerprint import same_rows
from creditlens.streaming import sink
from creditlens.streaming.installments import read_installment_rollup, start_installment_rollup


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_checkpoint_replaces_and_ignores_incomplete_versions(spark):
    root = _scratch()
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "x long, y string")
    checkpoint.write_checkpoint(old, root, "t")
    new = spark.createDataFrame([(9.5,)], "z double")
    checkpoint.write_checkpoint(new, root, "t")
    back = checkpoint.read_checkpoint(spark, root, "t")
    assert back.columns == ["z"] and back.count() == 1
    # A version folder without the commit marker stands for a write that stopped half-way.
    os.makedirs(f"{root}/t/v-0000000099-deadbeef0000")
    with open(f"{root}/t/v-0000000099-deadbeef0000/part-0.parquet", "w") as f:
        f.write("not parquet")
    assert checkpoint.read_checkpoint(spark, root, "t").columns == ["z"]
    assert checkpoint.read_checkpoint(spark, root, "missing") is None


def test_checkpoint_keeps_rows_repeats_and_nulls(spark):
    root = _scratch()
    df = spark.createDataFrame([(1, None), (1, None), (None, "x")], "a long, b string")
    checkpoint.write_checkpoint(df, root, "t")
    back = checkpoint.read_checkpoint(spark, root, "t")
    assert same_rows(df, back)
    assert not same_rows(df, spark.createDataFrame([(1, None), (None, "x")], "a long, b string"))
    moved = spark.createDataFrame([(None, None), (1, None), (1, "x")], "a long, b string")
    assert not same_rows(df, moved)
    assert not same_rows(df, df.select("b", "a"))


def test_csv_round_trip_keeps_text_and_types(spark):
    folder = _scratch()
    # Made-up rows: quotes, commas, missing-value tokens, Y/N flags and non-ASCII text.
    lines = [
        'SK_ID_CURR,TARGET,FLAG,NAME,AMOUNT,RATE,OK',
        '1,0,Y,"Smith, ""Jr""",12.5,1e-3,true',
        '2,1,N,Café – bar,,NA,false',
        '3,0,Y, padded ,7,-0.5,',
        '4,,N,NULL,1.0E7,inf,True',
        '1234567890123456789,0,N,x,1,1,true',
    ]
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    df = read_csv_typed(spark, folder)
    types = dict(df.dtypes)
    assert types == {"SK_ID_CURR": "bigint", "TARGET": "bigint", "FLAG": "string",
                     "NAME": "string", "AMOUNT": "double", "RATE": "double", "OK": "boolean"}
    rows = {r["SK_ID_CURR"]: r for r in df.collect()}
    assert rows[1]["NAME"] == 'Smith, "Jr"' and rows[2]["NAME"] == "Café – bar"
    assert rows[3]["NAME"] == " padded " and rows[4]["NAME"] is None
    assert rows[2]["AMOUNT"] is None and rows[2]["RATE"] is None and rows[4]["TARGET"] is None
    assert rows[4]["AMOUNT"] == 1.0e7 and rows[4]["RATE"] == float("inf")
    assert rows[3]["OK"] is None and rows[4]["OK"] is True


def test_csv_round_trip_of_a_spark_export(spark, sf001):
    train = spark.read.parquet(f"{sf001}/application_train.parquet")
    folder = _scratch()
    train.write.mode("overwrite").option("header", True).option("escape", '"').csv(f"{folder}/t")
    back = read_csv_typed(spark, f"{folder}/t")
    expected = train.withColumn("TARGET", F.col("TARGET").cast("long"))
    assert back.columns == expected.columns
    assert same_rows(back, expected)


def test_upsert_inserts_replaces_and_is_all_or_nothing(spark):
    root = _scratch()
    stored = spark.createDataFrame([(1, 0.1, 1), (2, 0.2, 1)], "SK_ID_CURR long, SCORE double, BATCH int")
    upsert_predictions(stored, root, "p")
    batch = spark.createDataFrame([(2, 0.9, 2), (3, 0.3, 2)], "SK_ID_CURR long, SCORE double, BATCH int")
    merged = {r[0]: (r[1], r[2]) for r in upsert_predictions(batch, root, "p").collect()}
    assert merged == {1: (0.1, 1), 2: (0.9, 2), 3: (0.3, 2)}
    again = {r[0]: (r[1], r[2]) for r in upsert_predictions(batch, root, "p").collect()}
    assert again == merged
    repeated = spark.createDataFrame([(4, 0.4, 3), (4, 0.5, 3)], "SK_ID_CURR long, SCORE double, BATCH int")
    with pytest.raises(UpsertError):
        upsert_predictions(repeated, root, "p")
    after = {r[0]: (r[1], r[2]) for r in checkpoint.read_checkpoint(spark, root, "p").collect()}
    assert after == merged


def test_submission_written_only_when_checks_pass(spark):
    root = _scratch()
    good = spark.createDataFrame([(2, 1.0), (1, 0.0)], "SK_ID_CURR long, TARGET double")
    path = write_submission(good, root, single_file=True)
    assert [tuple(r) for r in read_submission(spark, path).collect()] == [(1, 0.0), (2, 1.0)]
    for bad in ([(1, 1.01)], [(1, None)], [(1, float("nan"))], [(1, 0.5), (1, 0.6)],
                [(None, 0.5)]):
        other = _scratch()
        with pytest.raises(ExportCheckError):
            write_submission(spark.createDataFrame(bad, "SK_ID_CURR long, TARGET double"), other)
        assert not os.path.exists(f"{other}/submission") or not os.listdir(f"{other}/submission")


def test_instalment_stream_restarts_without_loss_or_double_counting(spark, sf001):
    src = spark.read.parquet(f"{sf001}/installments_payments.parquet")
    # Split the payments into files that arrive in two waves.
    staged = _scratch()
    src.repartition(6, "SK_ID_PREV").write.mode("overwrite").parquet(f"{staged}/all")
    files = sorted(f for f in os.listdir(f"{staged}/all") if f.endswith(".parquet"))
    inbox = _scratch()
    for name in files[:3]:
        os.link(f"{staged}/all/{name}", f"{inbox}/{name}")
    root = _scratch()
    start_installment_rollup(spark, inbox, root).awaitTermination()
    first = read_installment_rollup(spark, root)
    part = spark.read.parquet(*[f"{inbox}/{n}" for n in files[:3]])
    _assert_rollups_close(first, installment_rollup(part).select(first.columns))
    for name in files[3:]:
        os.link(f"{staged}/all/{name}", f"{inbox}/{name}")
    start_installment_rollup(spark, inbox, root).awaitTermination()
    final = read_installment_rollup(spark, root)
    _assert_rollups_close(final, installment_rollup(src).select(final.columns))


def test_files_that_wait_for_the_instalment_stream_are_read_together(spark):
    source = f"{_scratch()}/payments"
    rows = [(i % 4, -10.0, -10.0 + i, 5.0, 4.0 + i) for i in range(20)]
    spark.createDataFrame(rows, "SK_ID_CURR long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, "
                                "AMT_PAYMENT double").repartition(5).write.parquet(source)
    expected = installment_rollup(spark.read.parquet(source))
    for limit, batches in (({}, 1), ({"max_files_per_trigger": 2}, 3)):
        root = _scratch()
        start_installment_rollup(spark, source, root, **limit).awaitTermination()
        assert len(os.listdir(f"{root}/rollup")) == batches
        _assert_rollups_close(read_installment_rollup(spark, root), expected)


def test_keyed_sink_reads_one_snapshot_and_the_batches_after_it(spark):
    root = _scratch()
    write = sink.batch_writer(root, "id", merge_every=3)
    expected = {}
    for batch in [0, 1, 2, 3, 4, 5, 5, 6]:  # the sixth batch is replayed
        rows = [(i, 10.0 * batch + i) for i in range(batch, batch + 3)]
        expected |= dict(rows)
        write(spark.createDataFrame(rows, "id long, value double"), batch)
        assert {r.id: r.value for r in sink.read_latest_per_key(spark, root, "id", "id long, value double").collect()} == expected
        assert len(sink.current_paths(spark, root)) == (batch % 3 + 1 if batch < 2 else (batch + 1) % 3 + 1)
    assert sink.read_all(spark, root, "id long, value double").count() == 7 * 3
    assert sink.read_latest_per_key(spark, _scratch(), "id", "id long, value double").count() == 0


def _assert_rollups_close(got, expected):
    """Same applicants, and values equal up to floating summation order."""
    assert got.count() == expected.count()
    diff = got.alias("a").join(expected.alias("b"), "SK_ID_CURR", "full_outer")
    bad = diff.where(
        F.col("a.INSTAL_AMT_PAYMENT_SUM").isNull() != F.col("b.INSTAL_AMT_PAYMENT_SUM").isNull()
        | (F.abs(F.col("a.INSTAL_AMT_PAYMENT_SUM") - F.col("b.INSTAL_AMT_PAYMENT_SUM")) > 1e-6)
        | (F.abs(F.col("a.INSTAL_PAYMENT_RATIO_MEAN") - F.col("b.INSTAL_PAYMENT_RATIO_MEAN")) > 1e-9)
        | (F.col("a.INSTAL_PAYMENT_DELAY_MAX") != F.col("b.INSTAL_PAYMENT_DELAY_MAX")))
    assert bad.count() == 0


def test_raw_ingest_reads_csv_exports_and_skips_missing_tables(spark, sf0001):
    from creditlens.plans.scoring_job import load_stored_tables, raw_ingest
    from creditlens.sources.tables import RAW_TABLES
    exports = _scratch()
    present = [n for n in RAW_TABLES if n != "bureau_balance"]
    for name in present:
        (spark.read.parquet(f"{sf0001}/{name}.parquet").write.mode("overwrite")
         .option("header", True).option("escape", '"').csv(f"{exports}/{name}.csv"))
    root = _scratch()
    report = {r[0]: r[1] for r in raw_ingest(spark, exports, root, fmt="csv")}
    assert set(report) == set(present)
    for name in present:
        assert report[name] == spark.read.parquet(f"{sf0001}/{name}.parquet").count()
    tables, missing = load_stored_tables(spark, root)
    assert missing == ["bureau_balance"] and set(tables) == set(present)


def test_command_line_runs_stages_and_resumes(spark, sf0001):
    from creditlens.__main__ import main
    root = f"{_scratch()}/job"
    job = main(["--source", sf0001, "--root", root, "--compact", "--stop-after", "features"])
    assert job.complete("ingest") and job.complete("features") and not job.complete("training")
    train, test, features = job.matrices()
    assert train.count() == spark.read.parquet(f"{sf0001}/application_train.parquet").count()
    assert len(features) == len(train.columns) - 2 == len(test.columns) - 1
