"""Mixing sources to target weights: how often, and how far, each document enters the mix.

A source whose target exceeds its size is taken whole as often as it fits (complete epochs). The
rest is a weighted sample without replacement: each document draws an exponential key, divided
by its quality weight, and documents are taken by ascending key until the words are used up.

To find that point, keys are counted in buckets of about ``BUCKET_DOCUMENTS`` documents a source
and the buckets' words are summed up in order. Only the documents of the one bucket in which the
budget ends are sorted themselves, so no source is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logflow.session import materialize

BUCKET_DOCUMENTS = 4096
WORD = r"[^\x20\x09-\x0D]+"
_HASHES = 1 << 52


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _in_order(sources: DataFrame, order: list[Column]) -> DataFrame:
    """The rows with ``place``, their number from 0 in the given order, found without bringing
    them together: each sorted partition counts on from the ones before it."""
    sorted_once = materialize(sources.orderBy(*order).withColumns(
        {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}))
    ends = sorted_once.groupBy("part").agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (sorted_once.join(ends.select("part", before.alias("before")), "part")
            .withColumn("place", F.col("place") % (1 << 33) + F.col("before"))
            .drop("part", "before"))


def source_targets(sizes: DataFrame, weights: list[float], share: float,
                   most_epochs: float) -> DataFrame:
    """Adds ``target`` to rows of ``source`` and ``source_size``.

    Sources in order of code points, null last, have the ``weights`` in turn and share ``share``
    times all words by them. A target stops at ``most_epochs`` times its source's size, and what
    is cut off goes to the others by weight.
    """
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    weighed = materialize(
        _in_order(sizes, [F.col("source").asc_nulls_last()])
        .withColumn("weight", F.get(pattern, (F.col("place") % len(weights)).cast("int")))
        .withColumn("most", most_epochs * F.col("source_size")))
    budget = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:  # each round fills more sources; it ends when their number stays
        filled = F.col("most") <= F.lit(level) * F.col("weight")
        held, open_weight, now = weighed.agg(
            F.sum(F.when(filled, F.col("most"))), F.sum(F.when(~filled, F.col("weight"))),
            F.count_if(filled)).first()
        if now == full or not open_weight:
            break
        level, full = (budget - (held or 0)) / open_weight, now
    return weighed.withColumn("target", F.least("most", F.lit(level) * F.col("weight"))) \
        .drop("place", "weight", "most")


def mix_sources(documents: DataFrame, id_column: str, size_column: str, source_column: str,
                quality: Column, weights: list[float], share: float = 1.5,
                most_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``: the document's words, its
    source's words and target, and how many words of the document the mix takes.

    ``taken`` counts repeats: twice the size means two copies. Where a source's budget ends within
    a document, its first words are taken, so a source's words differ from its target by less than
    one. ``quality`` is a positive weight; null and others count as 1. The same rows and
    ``seed`` give the same mix. A null size is 0; a null source is a
    source. Rows that repeat an id are documents of their own.
    """
    chance = (F.pmod(F.xxhash64(id_column, F.lit(seed)), F.lit(_HASHES)) + 0.5) / _HASHES
    weight = F.when((quality > 0) & (quality < float("inf")), quality).otherwise(1.0)
    sized = materialize(documents.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.coalesce(F.col(size_column), F.lit(0)).cast("long").alias("size"), (-F.log(chance) / weight).alias("key")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("documents"))
    source_size = F.col("source_size")
    epochs = F.when(source_size > 0, F.floor(F.col("target") / source_size)).otherwise(0)
    plan = materialize(
        source_targets(sources, weights, share, most_epochs).withColumn("epochs", epochs)
        .withColumn("budget", F.floor(F.col("target") - F.col("epochs") * source_size))
        .withColumn("buckets", F.ceil(F.col("documents") / BUCKET_DOCUMENTS)))
    bucket = F.floor(F.col("buckets") * (1 - F.exp(-F.col("key"))))
    dealt = (sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
             .select("d.doc_id", "d.source", "size", "key", "source_size", "target", "epochs",
                     "budget", bucket.alias("bucket")))
    totals = dealt.groupBy("source", "budget", "bucket").agg(F.sum("size").alias("words"))
    through = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    last = (totals.withColumn("through", through).where("through > budget").groupBy("source")
            .agg(F.min(F.struct("bucket", (F.col("through") - F.col("words")).alias("before")))
                 .alias("last")))
    placed = (dealt.alias("d").join(last.alias("l"), F.expr("d.source <=> l.source"), "left")
              .select("d.*", "last"))
    repeats = F.col("epochs") * F.col("size")
    columns = ["doc_id", "size", "source_size", "target"]
    whole = placed.where("last IS NULL OR bucket != last.bucket").select(
        *columns, (repeats + F.when(F.expr("last IS NULL OR bucket < last.bucket"), F.col("size"))
                   .otherwise(0)).alias("taken"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = F.col("budget") - F.col("last.before") - (so_far - F.col("size"))
    ending = placed.where("bucket = last.bucket").select(
        *columns, (repeats + F.greatest(F.lit(0), F.least("size", left))).alias("taken"))
    return whole.unionByName(ending)
