"""Mix sources to target weights by Poisson replication.

A document of source *s* is repeated Poisson(r_s) times, where r_s is the
target share of the source divided by its present share. The draw inverts the
Poisson distribution at a uniform number taken from a hash of the document and
a seed, so it needs no state and a recomputed task repeats it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Without given targets, a source's share follows its size to this power,
#: which raises small sources and lowers large ones.
SIZE_POWER = 0.7
#: Source tables up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_SOURCES = 10_000


def source_rates(documents: DataFrame, targets: dict[str, float] | None = None,
                 size_power: float = SIZE_POWER) -> DataFrame:
    """Mean repetition rate of each source: ``src``, ``rate``.

    Shares are of characters. Sources missing from ``targets`` have rate 0.
    Rates keep the expected total size of the corpus, up to sources that are
    wanted but absent. A null source counts as a source of its own.
    """
    sizes = documents.groupBy(F.col("source").alias("src")).agg(
        F.sum(F.char_length(F.coalesce("text", F.lit("")))).alias("chars"), F.count("*").alias("rows"))
    sizes = sizes.withColumn("size", F.greatest(F.col("chars"), F.col("rows")).cast("double"))
    if targets is None:
        wanted = F.pow("size", F.lit(size_power))
    else:
        wanted = F.lit(0.0)
        for name, weight in targets.items():
            wanted = F.when(F.col("src") == name, float(weight)).otherwise(wanted)
    sizes = sizes.withColumn("wanted", wanted)
    total = sizes.agg(F.sum("size").alias("s"), F.sum("wanted").alias("w")).first()
    scale = (total["s"] or 0.0) / total["w"] if total["w"] else 0.0
    return sizes.select("src", (F.col("wanted") * scale / F.col("size")).alias("rate"))


def poisson_count(uniform: Column, rate: Column) -> Column:
    """Smallest k whose cumulative Poisson probability exceeds ``uniform``.

    Rates above 30 are split off as whole repetitions, so the search stays
    short: 30 to 31 of the rate are drawn, the rest is repeated as is.
    """
    fixed = F.floor(F.greatest(rate - 30, F.lit(0.0))).cast("int")
    drawn = rate - fixed
    none = F.exp(-drawn)
    steps = F.sequence(F.lit(1), F.lit(90))
    # Each step adds the next probability while the sum has not passed ``uniform``.
    start = F.struct(none.alias("p"), none.alias("sum"), F.lit(0).alias("k"))
    end = F.aggregate(steps, start, lambda acc, k: F.when(acc["sum"] > uniform, acc).otherwise(F.struct(
        (acc["p"] * drawn / k).alias("p"), (acc["sum"] + acc["p"] * drawn / k).alias("sum"), k.alias("k"))))
    return end["k"] + fixed


def mix_sources(documents: DataFrame, targets: dict[str, float] | None = None,
                seed: int = 0) -> DataFrame:
    """Documents repeated to the target weights, in globally shuffled order.

    Returns all columns of ``documents`` as they are. Equal rows get equal
    counts. An empty table stays empty, and a source with rate 0 disappears.
    """
    rates = source_rates(documents, targets).checkpoint()
    small = rates.count() <= BROADCAST_SOURCES
    names = documents.columns
    key = F.xxhash64("doc_id", "source", "text", F.lit(seed))
    # 52 hash bits give an exact fraction in [0, 1).
    uniform = F.shiftrightunsigned(key, 12).cast("double") / float(1 << 52)
    inner = documents.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("row"),
                             F.col("source").alias("from"), key.alias("key"), uniform.alias("u"))
    drawn = inner.join(F.broadcast(rates) if small else rates, F.col("from").eqNullSafe(F.col("src")))
    copies = drawn.withColumn("n", poisson_count(F.col("u"), F.col("rate"))).where("n > 0").select(
        "row", "key", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    order = F.xxhash64("key", "copy")
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return copies.withColumn("order", order).repartition(parts, "order").sortWithinPartitions(
        "order").select("row.*")


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with its sources mixed to smoothed weights."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
