"""Mixing sources to target weights by a low-discrepancy schedule of equal-token blocks.

The points of a golden-ratio sequence fall into the sources' cumulative shares, so
every stretch of the schedule holds each source in its proportion. The k-th slot of a
source takes the k-th block of its shuffled documents. A source that gives more than
it has starts over. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"[\x20\x09-\x0D]*" + WORD
#: 2**32 over the golden ratio: its multiples modulo 2**32 are the sequence's points.
GOLDEN = 2654435769
CELLS = 1024
SLOT_RUN = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words each source gives: ``share`` of all words, dealt by weight.

    ``sizes`` has ``source`` and ``source_size``. No source gives more than ``most``
    times its size; what it can't give is dealt to the others by weight. Sources take
    the weights in turn, in code-point order with null last. One row a source.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sizes = sizes.withColumn("source_no", number)
    sizes = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int")))
    every, cap = Window.partitionBy(), most * F.col("source_size")
    # Sources reach their caps in the order of cap / weight. Capping the first k leaves a
    # level for the others; it is largest when exactly those below it are capped.
    before = Window.orderBy(cap / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / left
    return sizes.withColumn("level", level).select("source", "source_no", "source_size", F.least(cap, F.max("level").over(every) * F.col("weight")).alias("target"))


def _block_count(targets: DataFrame, block_words: int) -> int:
    return targets.agg(F.coalesce(F.sum(F.ceil(F.round("target").cast("long") / block_words)), F.lit(0))).first()[0]


def _slots(targets: DataFrame, count: int) -> DataFrame:
    """Schedule positions: ``source_no``, ``block`` (the source's how-manieth) and ``slot``."""
    to = F.sum("target").over(Window.orderBy("source_no")) / F.sum("target").over(Window.partitionBy())
    shares = targets.where("target > 0").withColumn("to", to).withColumn("from", F.coalesce(F.lag("to").over(Window.orderBy("source_no")), F.lit(0.0)))
    last = F.least(F.lit(CELLS - 1), F.floor(F.col("to") * CELLS)).cast("int")
    cells = shares.select("source_no", "from", "to", F.explode(F.sequence(F.least(F.lit(CELLS - 1), F.floor(F.col("from") * CELLS)).cast("int"), last)).alias("cell"))
    point = (F.col("slot") % (1 << 31) * GOLDEN) % (1 << 32) / float(1 << 32)
    slots = targets.sparkSession.range(count).withColumnRenamed("id", "slot").withColumn("point", point).withColumn("cell", F.floor(F.col("point") * CELLS).cast("int"))
    slots = slots.join(cells, "cell").where("point >= from and point < to").select("slot", "source_no", F.floor(F.col("slot") / SLOT_RUN).alias("run"))
    earlier = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = slots.groupBy("source_no", "run").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("source_no", "run").orderBy("slot"))
    return slots.withColumn("rank", rank).join(runs, ["source_no", "run"]).select("source_no", (F.col("before") + F.col("rank") - 1).alias("block"), "slot")


def _sized(documents: DataFrame, id_column: str, text_column: str, source_column: str, *others: Column) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the ``draw`` that shuffles documents and the ``part`` of all draws that it is in."""
    size = F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), size.alias("size"), *others)
    return rows.withColumn("draw", F.xxhash64("doc_id", F.lit("mixture"))).withColumn("part", F.shiftrightunsigned("draw", 52))


def _with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    return rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop(targets["source"])


def _parts(rows: DataFrame) -> DataFrame:
    """Words ``held`` by each part of a source, and by the parts before it (``offset``)."""
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy("source_no", "part").agg(F.sum("size").alias("held")).withColumn("offset", F.coalesce(F.sum("held").over(before), F.lit(0)))


def _stream_positions(rows: DataFrame, parts: DataFrame, *ties: str) -> DataFrame:
    """Adds ``start``: words of the same source that come before the document in shuffled order."""
    inside = Window.partitionBy("source_no", "part").orderBy("draw", "doc_id", "size", *ties).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return rows.join(parts, ["source_no", "part"]).withColumn("start", F.col("offset") + F.col("inside")).drop("part", "held", "offset", "inside")


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 8192,
) -> DataFrame:
    """One row per document with its part in the mix.

    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words its source
    gives), ``taken`` (words of this document in the mix, repeats counted), ``copies``
    (how often the document starts in the mix) and ``first_slot`` (the earliest scheduled
    block that holds a part of it, null if none does). ``most`` is 2 at most.

    Null and blank texts have no words and take none. A null source is a source of its
    own. Repeated rows count each. Other columns are ignored; an empty table gives an
    empty result. The same table gives the same mix on every run.
    """
    own = saved(_sized(documents, id_column, text_column, source_column, F.monotonically_increasing_id().alias("row")), "sizes")
    targets = saved(source_targets(own.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")
    rows = _with_targets(own, targets)
    rows = saved(_stream_positions(rows, _parts(rows)), "positions")

    target = F.round("target").cast("long")
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    end = F.least(begin + F.col("size"), target)
    passes = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("pass")).withColumns({"begin": begin, "end": end}).where("begin < end")
    block_of = lambda at: F.floor(at / block_words)
    parts = passes.select("row", "source_no", "begin", "end", F.explode(F.sequence(block_of(F.col("begin")), block_of(F.col("end") - 1))).alias("block"))
    words = F.least("end", (F.col("block") + 1) * block_words) - F.greatest("begin", F.col("block") * block_words)

    count = _block_count(targets, block_words)
    slots = saved(_slots(targets, count), "slots")
    # The sequence may give a source a few slots less than it has blocks; those close the schedule.
    slot = F.coalesce("slot", F.lit(count) + F.col("block"))
    taken = parts.withColumn("words", words).join(slots, ["source_no", "block"], "left").groupBy("row").agg(F.sum("words").alias("taken"), F.min(slot).alias("first_slot"))
    copies = sum((F.when(F.col("start") + k * F.col("source_size") < target, 1).otherwise(0) for k in (0, 1)), F.lit(0))
    return rows.join(taken, "row", "left").select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), copies.alias("copies"), "first_slot")


def mixed_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 8192,
) -> DataFrame:
    """The mix of ``mix_sources`` itself: its documents in the order of the schedule.

    A document has a row for each time that it starts in the mix, at the slot of the block
    in which it starts, so a repeated document comes again where its source starts over.
    Texts stay whole, but the one in which a source reaches its target ends there, after
    a word. Repeated rows count each. All columns are kept.
    """
    own = saved(_sized(documents, id_column, text_column, source_column), "sizes")
    targets = saved(source_targets(own.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")
    count = _block_count(targets, block_words)
    block_of = lambda at: F.floor(at / block_words)

    # Each part of a source brings the slots of its blocks along. Texts meet them where they
    # are put in shuffled order, and move only once more, to their place in the schedule.
    parts = saved(_parts(_with_targets(own, targets)), "parts")
    sizes = targets.select("source_no", "source_size", F.explode(F.array(F.lit(0), F.lit(1))).alias("pass"))
    first = F.col("offset") + F.col("pass") * F.col("source_size")
    blocks = parts.join(sizes, "source_no").select("source_no", "part", F.explode(F.sequence(block_of(first), block_of(first + F.col("held")))).alias("block")).distinct()
    slots = blocks.join(_slots(targets, count), ["source_no", "block"]).groupBy("source_no", "part").agg(F.map_from_entries(F.collect_list(F.struct("block", "slot"))).alias("slots"))
    parts = saved(parts.join(slots, ["source_no", "part"], "left"), "slots")

    rows = _sized(documents, id_column, text_column, source_column, F.struct("*").alias("document"), F.xxhash64(text_column).alias("text_hash"))
    rows = _stream_positions(_with_targets(rows, targets), parts, "text_hash")
    target = F.round("target").cast("long")
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    rows = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("pass")).withColumn("begin", begin).where(F.col("begin") < target)
    slot = F.coalesce(F.col("slots")[block_of(F.col("begin"))], F.lit(count) + block_of(F.col("begin")))

    text, left = F.col("document")[text_column], target - F.col("begin")
    words = F.slice(F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0)), F.lit(1), left.cast("int"))
    text = F.when(left < F.col("size"), F.array_join(words, "")).otherwise(text)
    rows = rows.select(F.col("document").withField(text_column, text).alias("document"), slot.alias("slot"), "source_no", "begin", "draw")
    return rows.orderBy("slot", "source_no", "begin", "draw").select("document.*")
