"""Mixing sources to target weights: capped water-filling, then seeded repetitions.

Every source has a weight and may be repeated a limited number of times.  The
mix's words are shared out in proportion to the weights; a source whose share
is more than it may give is held at its limit, and what is left over goes to
the others in proportion, until no share is too large.

A source that gives e times its words takes each document floor(e) times.  The
rest comes from documents in the order of a seeded hash, up to the word where
the target is met; only the last one is taken in part.  A histogram of the
hashes finds that place, so no task sees all documents of a source.  Every
document then decides by its own hash, whatever the number of rows.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions.keys import assign_ids
from procura.llm.text import saved

#: Words are what stands between blanks and the control characters 9 to 13.
WORD, SPACE = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]+"
#: Sources that are sent to every task, at most; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000
#: Bits of the hash that the histogram does not look at.
FINE_BITS = 52


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``_size``, its words, and ``_key``, its place in the seeded order; both depend on the row alone."""
    return docs.withColumns({
        "_size": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long"),
        "_key": F.xxhash64(F.lit(seed), "doc_id", "text")})


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's row; null is a source of its own."""
    return rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def fill_level(sources: DataFrame, total: float, epochs: float) -> float:
    """The words a weight of 1 brings, so that all sources together give ``total``.

    ``sources`` has ``weight`` and ``source_size``; each gives at most
    ``epochs`` times its size.  If all of them reach that, the level is the
    largest number there is.  Each round clamps more sources and passes on
    their excess; it costs one aggregate over one row per source.
    """
    limit = F.col("source_size") * epochs
    level, clamped = 0.0, None
    while True:
        full = F.col("weight") * level >= limit
        given, weights, count = sources.agg(F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
                                            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)), F.count_if(full)).first()
        if count == clamped:
            return level
        clamped, level = count, (total - given) / weights if weights else sys.float_info.max


def _plan(sized: DataFrame, weights: DataFrame, share: float, epochs: float) -> DataFrame:
    """One row per source: its size and target, whole repetitions, and where the order of its documents is cut."""
    sizes = sized.groupBy("source").agg(F.sum("_size").alias("source_size"))
    weights = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sources = saved(_with_source(sizes, weights))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = fill_level(sources, total, epochs)
    size, wanted = F.greatest("source_size", F.lit(1)), F.round("target").cast("long")
    sources = (sources.withColumn("target", F.least(F.col("weight") * level, F.col("source_size") * epochs))
               .select(F.col("source").alias("_source"), "source_size", "target",
                       F.floor(wanted / size).alias("_whole"), F.pmod(wanted, size).alias("_rest")))

    def crossing(counts: DataFrame, place: str) -> DataFrame:
        """For each source the place at which its running words reach ``_rest``, and what is then still missing."""
        before = F.coalesce(F.sum("_words").over(Window.partitionBy("source").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        return (counts.withColumn("_before", before).where((F.col("_before") < F.col("_rest")) & (F.col("_rest") <= F.col("_before") + F.col("_words")))
                .select(F.col("source").alias("_source"), place, (F.col("_rest") - F.col("_before")).alias("_rest"), "_words"))

    slot = F.shiftright("_key", FINE_BITS)
    coarse = sized.groupBy("source", slot.alias("_slot")).agg(F.sum("_size").alias("_words"))
    edge = saved(crossing(_with_source(coarse, sources), "_slot")).drop("_words").withColumnRenamed("_slot", "_edge")
    fine = _with_source(sized, _small(edge)).where(slot == F.col("_edge"))
    fine = fine.groupBy("source", "_key", "_rest").agg(F.sum("_size").alias("_words"))
    cut = crossing(fine, "_key").select(F.col("_source").alias("source"), F.col("_key").alias("_cut"), F.col("_rest").alias("_part"), "_words")
    return saved(sources.drop("_rest").join(cut, F.col("_source").eqNullSafe(F.col("source")), "left").drop("source"))


def _small(sources: DataFrame) -> DataFrame:
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def _taken():
    """Words taken beyond the whole repetitions; rows with equal hashes share what is missing at the cut."""
    return (F.when(F.col("_key") < F.col("_cut"), F.col("_size"))
            .when(F.col("_key") == F.col("_cut"), F.floor(F.col("_size") * F.col("_part") / F.col("_words"))).otherwise(F.lit(0)))


def mixture(docs: DataFrame, weights: DataFrame, share: float = 1.0, epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """What a mix takes of each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``, ``weights`` one row per
    ``source`` with a ``weight`` above 0; documents of other sources aren't in
    the mix.  The mix has ``share`` times the words of all its sources, as far
    as they may be repeated ``epochs`` times.  Returns per row of ``docs``:
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (its
    source's words in the mix) and ``taken`` (its own, repeats counted).  A
    source's ``taken`` add up to its target, rounded; copies of a row with one
    id may miss it by a word each.

    A null text has no words, a null source is a source, null or repeated ids
    are rows like others.  Equal input gives an equal mix.
    """
    sized = saved(_sized(docs, seed).select("doc_id", "source", "_size", "_key"))
    rows = _with_source(sized, _small(_plan(sized, weights, share, epochs)))
    return rows.select("doc_id", "source", F.col("_size").alias("size"), "source_size", "target",
                       (F.col("_whole") * F.col("_size") + _taken()).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, weights: DataFrame, share: float = 1.0, epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: ``doc_id``, ``source``, ``repetition`` from 1 and ``text``, one row for each time a text is taken.

    Takes what ``mixture`` says.  A text taken in part gives its first words,
    with one blank between them; texts without words are left out.
    """
    sized = _sized(docs.select("doc_id", "source", "text"), seed)
    plan = _plan(saved(sized.select("doc_id", "source", "_size", "_key")), weights, share, epochs)
    rows = _with_source(sized, _small(plan)).withColumn("_more", _taken().cast("int"))
    times = F.col("_whole").cast("int") + F.when(F.col("_more") > 0, 1).otherwise(0)
    rows = rows.where((F.col("_size") > 0) & (times > 0)).withColumn("repetition", F.explode(F.sequence(F.lit(1), times)))
    part = F.array_join(F.slice(F.split(F.regexp_replace("text", f"^{SPACE}", ""), SPACE), F.lit(1), F.col("_more")), " ")
    cut = (F.col("repetition") > F.col("_whole")) & (F.col("_more") < F.col("_size"))
    return rows.select("doc_id", "source", "repetition", F.when(cut, part).otherwise(F.col("text")).alias("text"))


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """``source`` and ``weight``: the numbers of ``cycle`` in turn, by the sources' code points, null last."""
    sources = docs.select("source").distinct().withColumn("_none", F.col("source").isNull())
    place = F.pmod(F.col("_place") - 1, F.lit(len(cycle))).cast("int")
    return assign_ids(sources, ["_none", "source"], "_place", 0).select(
        "source", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), place + 1).alias("weight"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All the folder's ``documents`` mixed to weights of 5, 2 and 1 in turn, 1.5 times their words, each source twice at most."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mixture(docs, cyclic_weights(docs, (5, 2, 1)), share=1.5, epochs=2).drop("source")
