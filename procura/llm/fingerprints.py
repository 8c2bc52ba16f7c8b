"""Document fingerprints that follow edit distance: order MinHash, as Spark SQL functions.

A text's k-mers are its runs of ``SHINGLE`` words, numbered by occurrence, so
that the third "to be or" differs from the second.  Their hashes fall into 64
bins.  In every bin the two smallest are selected, put back into the order
in which they stand in the text, and hashed together.  Two texts agree in a bin only if they share its smallest k-mers and have them in
the same order, which moving or editing parts of a text both disturb.

One sort per text replaces a permutation per bin: a hash's upper bits name its
bin, so the sorted hashes have the bins' smallest in front of each bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.llm.text import saved

#: Words in a k-mer; bits of a hash that name its bin.
SHINGLE, BIN_BITS = 3, 6
#: Documents whose ids agree but for these lower bits are put in order together.
RANGE_BITS = 12
#: Ranges whose first ids are broadcast, at most (two numbers each); beyond, Spark joins them by shuffle.
FIRSTS = 1_000_000

_KMERS = "array<struct<h:bigint,p:int>>"


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x["h"], 64 - BIN_BITS)


def _kmers(words: Column) -> Column:
    """Every k-mer's hash and place, sorted; a shorter text is one k-mer."""
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
    found = F.transform(places, lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))).alias("h"), i.alias("p")))
    return F.when(F.size(words) > 0, F.array_sort(found)).otherwise(F.array().cast(_KMERS))


def _repeated(kmers: Column) -> Column:
    """The k-mers that stand earlier in the text as well, hashed anew with the number of their occurrence."""
    def occurrence(i: Column) -> Column:
        # How many equal hashes stand before place i of the sorted array: binary descent over the distance.
        def descend(t: Column, bit: Column) -> Column:
            there = F.get(kmers, i - t - bit)["h"] == F.get(kmers, i)["h"]
            return F.when((i - t >= bit) & there, t + bit).otherwise(t)
        return F.aggregate(F.array(*(F.lit(1 << b) for b in range(24, -1, -1))), F.lit(0), descend)

    return F.filter(F.transform(kmers, lambda x, i: F.when(
        (i > 0) & (F.get(kmers, i - 1)["h"] == x["h"]), F.struct(F.xxhash64(x["h"], occurrence(i)).alias("h"), x["p"].alias("p")))),
        lambda x: x.isNotNull())


def _least(kmers: Column) -> Column:
    """The two smallest k-mers of every bin, of a sorted array."""
    return F.filter(kmers, lambda x, i: (i < 2) | (_bin(F.get(kmers, i - 2)) != _bin(x)))


def _signatures(chosen: Column) -> Column:
    """One word for each bin that has k-mers: its number, and the hash of its k-mers in text order."""
    def signature(x: Column, i: Column) -> Column:
        other = F.get(chosen, i + 1)
        pair = F.when(other["p"] < x["p"], F.xxhash64(other["h"], x["h"])).otherwise(F.xxhash64(x["h"], other["h"]))
        own = F.when(other.isNotNull() & (_bin(other) == _bin(x)), pair).otherwise(F.xxhash64(x["h"]))
        first = (i == 0) | (_bin(F.get(chosen, i - 1)) != _bin(x))
        return F.when(first, F.concat(F.lpad(F.hex(_bin(x)), 2, "0"), F.substring(F.lpad(F.hex(own), 16, "0"), 11, 6)))

    return F.array_join(F.transform(chosen, signature), " ")


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the fingerprint of column ``text`` as column ``name``.

    It is a string of up to 64 words in a fixed order; equal texts have equal
    ones, null and blank texts an empty one.  The steps are columns of their
    own, so that each is computed once; a column they would hide is an error.
    """
    steps = [f"_{name}_{k}" for k in ("words", "kmers", "firsts", "least")]
    if set(steps) & set(df.columns):
        raise ValueError(f"columns {steps} must be free")
    words, kmers, firsts, least = map(F.col, steps)
    split = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return (df.withColumn(steps[0], split).withColumn(steps[1], _kmers(words)).drop(steps[0])
            .withColumn(steps[2], F.filter(kmers, lambda x, i: (i == 0) | (F.get(kmers, i - 1)["h"] != x["h"])))
            .withColumn(steps[3], F.array_sort(F.concat(_least(firsts), _repeated(kmers)))).drop(steps[1], steps[2])
            .withColumn(steps[3], _least(least)).withColumn(name, _signatures(least)).drop(steps[3]))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprinted texts are, 0 to 1: about the share of their words that an edit leaves in place.

    A bin agrees if both its k-mers are shared, so the root of the share of
    agreeing bins estimates the similarity of the k-mer sets.
    """
    a, b = F.split(a, " "), F.split(b, " ")
    bins = lambda x: F.transform(x, lambda w: F.substring(w, 1, 2))
    root = F.sqrt(F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b))))
    return 2 * root / (1 + root)


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>``: values of the next document by ascending doc_id, for the last those of the first.

    Rows with one id follow each other by text, null ids come first.  Ids are
    dealt out by range; the first document of each range is sent to the range
    before it too, so every row finds the next one where it is.
    """
    range_ = F.coalesce(F.shiftright("doc_id", RANGE_BITS), F.lit(-(1 << 62)))
    firsts = documents.groupBy(range_.alias("_range")).agg(F.min("doc_id").alias("_first"))
    # One row for several thousand ids.
    every = Window.orderBy("_range")
    before = F.coalesce(F.lag("_range").over(every), F.max("_range").over(Window.partitionBy()))
    firsts = saved(firsts.select("_first", before.alias("_before")))
    if firsts.count() <= FIRSTS:
        firsts = F.broadcast(firsts)  # else the texts would travel once more
    order = Window.partitionBy("_range").orderBy("_copy", F.asc_nulls_first("doc_id"), "text")
    rows = documents.join(firsts, documents["doc_id"].eqNullSafe(firsts["_first"]), "left")
    rows = (rows.withColumn("_to", F.explode(F.when(F.col("_before").isNull(), F.array(F.struct(range_.alias("r"), F.lit(0).alias("c"))))
                                             .otherwise(F.array(F.struct(range_.alias("r"), F.lit(0).alias("c")),
                                                                F.struct(F.col("_before").alias("r"), F.lit(1).alias("c"))))))
            .withColumn("_range", F.col("_to.r")).withColumn("_copy", F.col("_to.c")))
    return (rows.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where("_copy = 0")
            .select(*documents.columns, *(f"next_{c}" for c in columns)))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the folder's ``documents`` and of edited texts, whose second half comes from the next document."""
    documents = (spark.read.parquet(f"{folder}/documents.parquet")
                 .select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")))
    rows = with_next(with_fingerprint(documents, "text", "fingerprint"), ["text", "fingerprint"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    return (with_fingerprint(rows, "edited", "edited_fingerprint")
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
