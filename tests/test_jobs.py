"""End-to-end jobs over the small test tables: properties of the history,
streams against their batch versions, and the turnout model's quality."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from rollkeeper.config import VALIDITY_COLUMNS
from rollkeeper.operators.model import fit_and_score, turnout_features
from rollkeeper.plans import delivery, histories
from rollkeeper.sources import tables
from rollkeeper.streaming import ballots, register as register_stream


def payloads(df):
    return {tuple(r) for r in df.drop(*VALIDITY_COLUMNS).collect()}


def test_history_run_properties(spark, small_dir):
    extracts = histories.extract_runs(spark, small_dir)
    store = histories.history(spark, small_dir, extracts, delivery.DELIVERY_DATE)
    runs = store.published()
    assert [r.kind for r in runs] == ["first_load", "incremental", "incremental", "incremental"]
    h = store.read()
    assert h.count() == runs[-1].total_after
    assert store.open_rows().count() == runs[-1].open_after
    # Open payloads equal, as a set, the payloads of the last snapshot.
    incoming = histories.align_to_target_schema(spark, small_dir)
    assert payloads(store.open_rows()) == payloads(incoming)
    # Running the month again publishes nothing new.
    again, reports = histories.build_history(spark, small_dir, extracts, delivery.DELIVERY_DATE, store.path)
    assert {r.outcome for r in reports} == {"skipped"}
    assert h.count() == again.read().count()


def test_history_reports_agree(spark, small_dir):
    summary = {r.run_date: r for r in histories.monthly_change_summary(spark, small_dir).collect()}
    stale = histories.stale_payload_keys(spark, small_dir).agg(F.sum("open_rows")).first()[0]
    added = histories.new_payload_rows(spark, small_dir).count()
    last = summary[max(summary)]
    assert (last.closed, last.added) == (stale, added)
    assert histories.reject_new_columns_report(spark, small_dir).count() == 0


def test_change_feed_stream_equals_replay(spark, small_dir):
    streamed = Counter(tuple(r) for r in register_stream.stream_register_change_feed(spark, small_dir).collect())
    replayed = Counter(tuple(r) for r in histories.scd2_replay_extracts(spark, small_dir).collect())
    assert streamed == replayed


def test_delivery_stream_equals_batch_load(spark, small_dir):
    streamed = Counter(tuple(r) for r in register_stream.stream_delivery_ingest(spark, small_dir).collect())
    batch = Counter(tuple(r) for r in delivery.load_register_delivery(spark, small_dir).collect())
    assert streamed == batch


def test_turnout_stream_equals_batch_scores(spark, small_dir):
    streamed = {(r.VOTER_ID, r.REGISTRATION_DATE): (r.PVG, r.PVP)
                for r in ballots.stream_turnout_scores(spark, small_dir).collect()}
    snap = delivery.delivered_snapshot(spark, small_dir)
    votes = tables.votes(spark, small_dir).collect()
    generals = {"2022-11-08", "2020-11-03", "2018-11-06", "2016-11-08"}
    primaries = {"2022-06-28", "2020-06-30", "2018-06-26", "2016-06-28"}
    g = Counter(v.VOTER_ID for v in votes if v.ELECTION_DATE and v.ELECTION_DATE.isoformat() in generals)
    p = Counter(v.VOTER_ID for v in votes if v.ELECTION_DATE and v.ELECTION_DATE.isoformat() in primaries)
    expected = {}
    for r in snap.select("VOTER_ID", "REGISTRATION_DATE").distinct().collect():
        new = r.REGISTRATION_DATE is not None and r.REGISTRATION_DATE.isoformat() > "2022-11-08"
        expected[(r.VOTER_ID, r.REGISTRATION_DATE)] = ("PVG" + str(5 if new else g[r.VOTER_ID]),
                                                       "PVP" + str(5 if new else p[r.VOTER_ID]))
    assert streamed == expected


def test_households_by_address_brute_force(spark, small_dir):
    got = {r.ADDRESS_LIBRARY_ID: (r.voters, r.surnames) for r in delivery.households_by_address(spark, small_dir).collect()}
    rows = delivery.delivered_snapshot(spark, small_dir).select("ADDRESS_LIBRARY_ID", "VOTER_ID", "LAST_NAME").collect()
    voters, names = {}, {}
    for r in rows:
        if r.ADDRESS_LIBRARY_ID is None:
            continue
        voters.setdefault(r.ADDRESS_LIBRARY_ID, set()).add(r.VOTER_ID)
        if r.LAST_NAME is not None:
            names.setdefault(r.ADDRESS_LIBRARY_ID, set()).add(r.LAST_NAME)
    expected = {a: (len(v), len(names.get(a, ()))) for a, v in voters.items() if len(v) >= 2}
    assert got == expected


def auc(pairs):
    """Area under the ROC curve by the rank statistic (ties count half)."""
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_turnout_model_held_out_auc(spark, medium_dir, work_dir):
    import datetime as dt
    snap = delivery.delivered_snapshot(spark, medium_dir)
    voters = snap.where(F.col("REGISTRATION_DATE") < F.lit(dt.date(2022, 10, 1)))
    turnout_features(voters, tables.votes(spark, medium_dir), dt.date(2022, 11, 8)) \
        .write.mode("overwrite").parquet(f"{work_dir}/features")
    feats = spark.read.parquet(f"{work_dir}/features")
    train, test = feats.randomSplit([0.7, 0.3], seed=11)
    _, model = fit_and_score(train)
    scored = test.select(model.probability().alias("p"), "label")
    assert auc([(r.p, int(r.label)) for r in scored.collect()]) >= 0.70

