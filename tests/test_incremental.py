"""The marts kept load by load equal a full rebuild after every load."""

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import T0, ball, empty_raw, innings, match, raw_frame
from compare import normalized
from crease.plans import incremental
from crease.plans.incremental import MATCH_MARTS, SEASON_MARTS, MatchMarts, apply_loads
from crease.plans.warehouse import Warehouse
from crease.session import scratch_folder
from crease.sources.raw import RawZone

HOUR = dt.timedelta(hours=1)


def doc(n, **more):
    """A made-up match with ``n`` balls."""
    return match(innings_list=[innings("Alpha Aces", [ball(runs=k % 7) for k in range(n)])], **more)


def made_up_loads():
    """Made-up loads: new matches, copies, corrections, stale revisions and finals won, doubled and moved."""
    final = {"stage": "Final"}
    return [
        [("a", doc(3)), ("f", doc(2, winner="Alpha Aces", **final))],
        [("a", doc(3)), ("b", doc(4, season="2025"))],                                  # a: identical copy
        [("a", doc(5, revision=2)), ("a", doc(9, revision=1))],                         # corrected; the other is stale at once
        [("a", doc(7, revision=1))],                                                    # stale
        [("f", doc(2, winner="Beta Bulls", **final)), ("c", "no document")],            # another champion
        [("g", doc(1, winner="Beta Bulls", **final))],                                  # a second final: no champion
        [("g", doc(1, winner="Beta Bulls", season="2025", **final)), ("b", doc(0, revision=None))],  # the second final moves; b is stale
    ]


def rows_of(spark, loads):
    return raw_frame(spark, [(key, d, f"{k:064x}", T0 + k * HOUR) for k, load in enumerate(loads) for key, d in load])


def rebuilt(spark, raw):
    return Warehouse(RawZone(matches=raw, players=empty_raw(spark), teams=empty_raw(spark)))


def assert_marts(spark, home, raw):
    kept, whole = MatchMarts(spark, home), rebuilt(spark, raw)
    for name in [*MATCH_MARTS, *SEASON_MARTS]:
        want = whole.table(name)
        assert normalized(map(tuple, kept.table(name).select(*want.columns).collect())) == normalized(map(tuple, want.collect())), name


def test_every_load_is_judged_singly_and_the_marts_equal_a_rebuild(spark):
    loads = made_up_loads()
    wanted = [  # added, changed, balls removed, balls added, champions changed, matches, balls
        (2, 0, 0, 5, 1, 2, 5), (1, 0, 0, 4, 0, 3, 9), (0, 1, 3, 5, 0, 3, 11), (0, 0, 0, 0, 0, 3, 11),
        (1, 1, 2, 2, 1, 4, 11), (1, 0, 0, 1, 1, 5, 12), (0, 1, 1, 1, 2, 5, 12),
    ]
    raw = rows_of(spark, loads)
    at_once, in_steps = scratch_folder(spark, "marts"), scratch_folder(spark, "marts")
    apply_loads(spark, raw, at_once)
    for upto in (1, 3, 6, 7, 7):  # the last step brings nothing new
        known = raw.where(F.col("loaded_at") < F.lit(T0 + upto * HOUR))
        log = apply_loads(spark, known, in_steps)
        assert [tuple(r)[1:] for r in log.orderBy("loaded_at").collect()] == wanted[:upto]
        if upto in (3, 6):
            assert_marts(spark, in_steps, known)
    assert normalized(map(tuple, MatchMarts(spark, at_once).log().collect())) == normalized(map(tuple, log.collect()))
    assert_marts(spark, at_once, raw)
    assert_marts(spark, in_steps, raw)


def test_only_differing_texts_are_compared_as_json(spark, monkeypatch):
    """Made-up loads: copies of one text, then the same match with its keys in another order."""
    home, one = scratch_folder(spark, "marts"), doc(3)
    loads = [[("a", one), ("b", doc(2))], [("a", one)], [("a", dict(reversed(one.items())))]]
    raw = rows_of(spark, loads)
    with monkeypatch.context() as m:
        m.setattr(incremental, "canonical_payload_hash", lambda: F.raise_error(F.col("raw_payload")).cast("string"))
        apply_loads(spark, raw.where(F.col("loaded_at") < F.lit(T0 + 2 * HOUR)), home)
    log = apply_loads(spark, raw, home).orderBy("loaded_at").collect()
    assert [tuple(r)[1:] for r in log] == [(2, 0, 0, 5, 0, 2, 5), (0, 0, 0, 0, 0, 2, 5), (0, 0, 0, 0, 0, 2, 5)]
    assert_marts(spark, home, raw)


def test_a_run_that_broke_off_is_done_again(spark):
    """Tables without a log, as an ended run leaves them, are neither read nor overwritten."""
    home = scratch_folder(spark, "marts")
    raw = rows_of(spark, made_up_loads())
    raw.select("record_id").write.parquet(f"{home}/run=0/fact_matches/bucket=1")
    assert apply_loads(spark, raw.limit(0), home).count() == 0 and MatchMarts(spark, home).table("fact_matches").count() == 0
    assert apply_loads(spark, raw, home).count() == 7
    assert_marts(spark, home, raw)


def test_sample_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = RawZone.from_folder(spark, folder).matches
    home = scratch_folder(spark, "marts")
    log = apply_loads(spark, raw, home)
    assert log.count() == raw.select("loaded_at").distinct().count()
    assert_marts(spark, home, raw)
