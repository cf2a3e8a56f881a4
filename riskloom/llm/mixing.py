"""Mix sources to target weights by systematic sampling, with DataFrame expressions alone.

Every source gets a number of words to give.  Its documents are put in a fixed order, each
adds its expected copies to a running sum that starts at one random offset, and a document
is taken once for each whole number that its step crosses.  The long documents of a source
go first.  Of a fixed set of random offsets they get the one by which their words come nearest
to their share, and what they took is known before the rate of the others is set.  So the words
taken come near the target even where one document is a large part of its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.words import words_column
from riskloom.session import shared_dir

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
#: A document with at least this part of its source's words counts as long; a source has 200 at most.
LONG_PART = 0.005
#: Documents of one source and like size are dealt to so many groups, to be ranked apart.
GROUPS = 4096
#: Offsets that are tried for the long documents of each source.
OFFSETS = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per source with its words (``source_size``) and its ``target``.

    Sources, by code point with null last, weigh ``weights``, repeating.  Together they get
    ``share`` times all words; no source gets more than ``MOST_COPIES`` times its own, and what
    a full source leaves goes to the others by weight.  ``sizes`` has ``source`` and ``size``.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source: these windows never see documents.
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(order, F.lit(len(weights))))
    per = per.withColumn("weight", weight).withColumn("cap", F.lit(float(MOST_COPIES)) * F.col("source_size"))
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    whole = F.sum("source_size").over(Window.partitionBy())
    # Sources fill up in this order, so those before a full one are full too.
    level = (share * whole - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    per = per.withColumn("level", level)
    per = per.withColumn("open_level", F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct(
        F.col("cap") / F.col("weight"), F.col("level")))).over(Window.partitionBy()))
    shared = F.coalesce(F.col("open_level")["level"] * F.col("weight"), F.col("cap"))
    return per.select("source", "source_size", F.least("cap", shared).alias("target"))


def _copies(position: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers crossed by the step that ends at ``position`` steps of ``rate``."""
    return (F.floor(position * rate + offset) - F.floor((position - 1) * rate + offset)).cast("long")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = 42) -> DataFrame:
    """Per document: id, ``size`` in words, ``source_size``, its source's ``target``, ``copies``, ``taken``.

    ``taken`` is ``copies`` times ``size``; no document has more than two copies.  The result
    depends on the rows and the seed only, not on their layout.  Null texts have size 0, null
    sources are one source, repeated rows count as documents of their own, and an empty table
    gives an empty one.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"),
                        F.size(words_column(text)).cast("long").alias("size")).checkpoint()
    # Sources are few, and each has one row here; Spark decides how to join them.
    sized = _joined(sizes, source_targets(sizes, weights, share))
    sized = sized.withColumn("long", F.col("size") >= F.greatest(F.lit(1), LONG_PART * F.col("source_size")))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)

    by_size = Window.partitionBy("source").orderBy(F.desc("size"), "hash", "id")
    rate = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    hashed = sized.withColumn("hash", F.xxhash64("id", F.lit(seed)))
    # A source has few long documents, which are tried with every offset.
    long = hashed.where("long").withColumn("rank", F.row_number().over(by_size)).withColumn("rate", rate)
    long = long.withColumn("offset", offset).drop("hash", "long").checkpoint()
    moved = F.pmod(F.col("offset") + F.col("try") / OFFSETS, F.lit(1.0))
    tried = long.withColumn("try", F.explode(F.sequence(F.lit(0), F.lit(OFFSETS - 1)))).groupBy("source", "try").agg(
        F.abs(F.sum(_copies(F.col("rank"), F.col("rate"), moved) * F.col("size")) - F.sum(F.col("rate") * F.col("size"))).alias("off"))
    nearest = tried.groupBy("source").agg(F.min(F.struct("off", "try"))["try"].alias("try"))
    long = _joined(long, nearest).withColumn("copies", _copies(F.col("rank"), F.col("rate"), moved)).checkpoint()

    given = long.groupBy("source").agg(F.sum("size").alias("long_size"),
                                       F.sum(F.col("copies") * F.col("size")).alias("long_taken"))
    short = _joined(hashed.where("NOT long"), given, "left").na.fill(0, ["long_size", "long_taken"])
    left = F.col("source_size") - F.col("long_size")
    rest_rate = F.when(left > 0, F.least(F.lit(float(MOST_COPIES)), F.greatest(
        F.lit(0.0), (F.col("target") - F.col("long_taken")) / left))).otherwise(0.0)
    # Documents of like size stand together, so that every stretch of the order gives its share.
    short = (
        short.withColumn("rate", rest_rate)
        .withColumn("like", F.floor(4 * F.log2(F.col("size") + 1)).cast("int"))
        .withColumn("group", F.pmod("hash", F.lit(GROUPS)).cast("int"))
    )
    groups = short.groupBy("source", "like", "group").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("like", "group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("source", "like", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "like", "group").orderBy("hash", "id")
    ranked = short.withColumn("rank", F.row_number().over(within))
    ranked = _joined(ranked, groups, "inner", ("source", "like", "group"))
    short = ranked.withColumn("copies", _copies(F.col("before") + F.col("rank"), F.col("rate"), offset))

    columns = ["id", "size", "source_size", "target", "copies"]
    return long.select(columns).unionByName(short.select(columns)).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def _joined(rows: DataFrame, per: DataFrame, how: str = "inner", keys: tuple[str, ...] = ("source",)) -> DataFrame:
    """Join on keys of which the source may be null."""
    other = per.select(*(F.col(k).alias(f"_{k}") for k in keys), *(c for c in per.columns if c not in keys))
    match = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(other, match, how).drop(*(f"_{k}" for k in keys))


def take_copies(docs: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its own columns.

    Rows that share an id are each taken as often as the one among them that is taken least.
    """
    taken = mix_sources(docs, id_col, **how).groupBy(F.col(id_col).alias("_id")).agg(F.min("copies").alias("copies"))
    taken = taken.where("copies > 0")
    joined = docs.join(taken, F.col(id_col).eqNullSafe(F.col("_id")))
    return joined.select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")
