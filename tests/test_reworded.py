"""Payloads are compared as parsed JSON only for matches that were landed with different texts."""

import json

from pyspark.sql import functions as F

from builders import T0, empty_raw, match, raw_frame
from crease.operators import revisions
from crease.plans.quality_report import CHECKS
from crease.plans.warehouse import Warehouse
from crease.sources.raw import RawZone

CHECK = {name: check for name, _, check in CHECKS}["match_revisions"]


def zone(spark, *documents):
    """A made-up match landed as each of the documents."""
    raw = raw_frame(spark, [("m", d, f"h{k}", T0) for k, d in enumerate(documents)])
    return Warehouse(RawZone(matches=raw, players=empty_raw(spark), teams=empty_raw(spark)))


def test_copies_of_a_text_are_not_parsed(spark, monkeypatch):
    monkeypatch.setattr(revisions, "canonical_payload_hash", lambda: F.raise_error(F.col("raw_payload")).cast("string"))
    assert CHECK(zone(spark, match(), match())).count() == 0


def test_other_content_is_found_and_other_spacing_is_not(spark):
    one = match()
    assert CHECK(zone(spark, one, json.dumps(one, indent=2, sort_keys=True))).count() == 0
    assert CHECK(zone(spark, one, match(revision=2))).first().distinct_payload_versions == 2
