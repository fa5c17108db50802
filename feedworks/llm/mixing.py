"""Mix sources of text to target weights by temperature.

Each source's share of all tokens is raised to an exponent: 1 keeps the shares,
0 makes all sources equal. The exponent is found by bisection, so that the mix
reaches a target entropy or no source is repeated too often. The weights are
then realised as permutations of blocks: every pass over a source takes its
blocks in a new order, until the source's budget of tokens is spent.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.llm import pieces
from feedworks.llm.shared import saved, tokenizer_file

#: Tokens that a block holds on average.
BLOCK_TOKENS = 100_000
#: Exponents tried in one aggregation, and aggregations: together 20 halvings.
TRIED, STEPS = 31, 4
#: Ranges of hashes in which the blocks of a source are ordered.
RANGES = 1024
#: How much more often than the least repeated source another may be repeated.
REPEATS = 2.0


def find_exponent(sources: DataFrame, entropy: float | None = None, repeats: float | None = None) -> float:
    """The largest exponent in 0..1 whose mix has at least ``entropy`` (as a part
    of that of equal shares), or the smallest whose sources are each passed over
    at most ``repeats`` times as often as the least repeated one.

    ``sources`` has a row per source with its ``share`` above zero. A limit that
    cannot be met gives the nearest end. The sources stay in Spark: each
    aggregation halves the interval five times.
    """
    if (entropy is None) == (repeats is None):
        raise ValueError("give either an entropy or a limit of repeats")
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        tried = [low + (high - low) * (i + 1) / (TRIED + 1) for i in range(TRIED)]
        power = F.pow("share", "x")
        found = sources.select("share", F.explode(F.lit(tried)).alias("x")).groupBy("x").agg(
            F.sum(power), F.sum(power * F.log("share")), F.max(power / F.col("share")), F.min(power / F.col("share")), F.count("*"))
        k = 0  # exponents below the one sought: entropy and repeats both fall as it grows
        for x, total, logs, most, least, n in found.collect():
            k += log(total) - x * logs / total >= entropy * log(n) if entropy is not None else most / least > repeats
        edges = [low, *tried, high]
        low, high = edges[k], edges[k + 1]
    return low if entropy is not None else high


def block_starts(blocks: DataFrame, seed: int) -> DataFrame:
    """Tokens ``before`` each block in the random order of its source and pass.

    ``blocks`` has a row per source, pass and block with its ``size``. The blocks
    are ordered within ranges of their hash, so those of a large source are
    shared out to RANGES tasks; only the totals of the ranges meet in one.
    """
    blocks = blocks.select("source", "pass", "block", "size", F.xxhash64(F.lit(seed), "pass", "block").alias("place"))
    blocks = blocks.withColumn("range", F.floor(F.col("place") / (2.0**64 / RANGES)).cast("int"))
    order = Window.partitionBy("source", "pass").orderBy("range")
    ranges = blocks.groupBy("source", "pass", "range").agg(F.sum("size").alias("total"))
    ranges = ranges.select(F.col("source").alias("s"), F.col("pass").alias("p"), F.col("range").alias("r"), (F.sum("total").over(order) - F.col("total")).alias("above"))
    within = Window.partitionBy("source", "pass", "range").orderBy("place", "block")
    inside = blocks.withColumn("inside", F.sum("size").over(within) - F.col("size"))
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("pass") == F.col("p")) & (F.col("range") == F.col("r"))
    return inside.join(ranges, same).select("source", "pass", "block", (F.col("above") + F.col("inside")).alias("before"))


def mix(docs: DataFrame, source: Column, tokens: Column, entropy: float | None = None, repeats: float | None = None,
        budget: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` in the proportions of a temperature mix, with columns ``source_weight``, ``pass`` and ``position``.

    ``tokens`` is the size of a row (null or below 1 counts as 1). ``budget`` is
    the tokens of the whole mix; by default it is as large as it takes to use
    every row at least once. A row that is used again returns with the next
    ``pass``; ``position`` (0 to 1) is its place in the mix, and every stretch
    of positions has the target weights. Null sources are a source of their
    own. Columns of these names are replaced. An empty table gives no rows.
    """
    kept = [c for c in docs.columns if c not in ("source_weight", "pass", "position")]
    row = F.struct(*kept)
    # The hash of a row says its block; the blocks and rows of a pass are ordered by further hashes.
    rows = docs.select(row.alias("row"), F.xxhash64(F.lit(seed), row).alias("drawn"), source.alias("source"), F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long").alias("tokens"))
    totals = saved(rows.groupBy("source").agg(F.sum("tokens").alias("total")))
    whole = totals.agg(F.sum("total")).first()[0]
    if whole is None:
        return docs.select(*kept, F.lit(0.0).alias("source_weight"), F.lit(0).alias("pass"), F.lit(0.0).alias("position"))
    shares = totals.withColumn("share", F.col("total") / whole)
    exponent = find_exponent(shares, entropy, repeats)
    raised = F.pow("share", F.lit(exponent))
    norm, least = shares.agg(F.sum(raised), F.min(raised / F.col("total"))).first()
    passes = raised / F.col("total") * (budget / norm if budget is not None else 1 / least)
    blocks = F.greatest(F.round(F.col("total") / BLOCK_TOKENS), F.lit(1)).cast("int")
    plan = saved(shares.select("source", "total", (raised / norm).alias("source_weight"), F.round(passes, 9).alias("passes"), blocks.alias("blocks")))

    planned = rows.join(plan, rows["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    copies = planned.withColumn("block", F.pmod("drawn", "blocks").cast("int")).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes").cast("int") - 1, F.lit(0)))))
    sizes = saved(planned.groupBy("source", "passes", F.pmod("drawn", "blocks").cast("int").alias("block")).agg(F.sum("tokens").alias("size")))
    starts = block_starts(sizes.withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes").cast("int") - 1, F.lit(0))))), seed)
    starts = saved(starts).select(F.col("source").alias("s"), F.col("pass").alias("p"), F.col("block").alias("b"), "before")
    placed = copies.join(starts, copies["source"].eqNullSafe(starts["s"]) & (copies["pass"] == starts["p"]) & (copies["block"] == starts["b"]))
    within = Window.partitionBy("source", "pass", "block").orderBy(F.xxhash64("drawn", "pass"), "tokens")
    at = F.col("pass") + (F.col("before") + F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens") / 2) / F.col("total")
    used = placed.withColumn("position", at / F.col("passes")).where("position < 1")
    return used.select("row.*", "source_weight", "pass", "position")


def source_mix(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The mix of all documents in which no source is repeated more than twice as often as another, by tokens.

    ``tokenizers`` is the folder of the model file (default: TOKENIZER_DIR).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    ids = pieces.encode(docs, tokenizer_file("piece_bpe_32k.model", tokenizers), keep=["doc_id", "source"])
    sized = saved(ids.select("doc_id", "source", pieces.count("ids").alias("n_tokens")))
    return mix(sized, F.col("source"), F.col("n_tokens"), repeats=REPEATS)
