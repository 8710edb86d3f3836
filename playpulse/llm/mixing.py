"""Mixing document sources to target weights.

Every source is cut into blocks of words. How many blocks each source gives is fixed
exactly by its target; how they spread over the output shards is drawn from a tree:
each node splits its quotas between its two halves by the multivariate hypergeometric
distribution, as if shuffled blocks were dealt out. Every leaf can be drawn alone, from
seeds on its path, so shards are planned in parallel. A shard then takes the next
blocks of each source in a permuted order and shuffles them within itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.common import SPACE, stored, word_count

WEIGHTS = (1.0, 2.0, 3.0)
#: A document is repeated this often at most.
MAX_REPEATS = 3
#: Words per block. Longer documents are cut into even blocks; a source misses its
#: target by half a block at most.
BLOCK_WORDS = 256
#: Blocks per output shard.
SHARD_BLOCKS = 50_000
#: Rows that one task numbers at a time, about.
RANK_ROWS = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per source of ``sizes`` (source, size): ``source_size`` and ``target``, in words.

    Sources in code-point order, null last, take ``weights`` in turn. Targets share all
    words by weight, but none exceeds ``max_repeats`` times its source; what is cut off
    is shared by the others. Sources are capped in order of size over weight, which one
    pass of running sums finds.
    """
    by = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = by.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                    (place % len(weights) + 1).cast("int")))
    cap = F.col("source_size") * max_repeats
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # What a unit of weight gets if exactly the sources before this one are capped; it
    # falls from the first source on that stays below its cap.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))) \
        / F.sum("weight").over(rest)
    levels = weighted.withColumn("level", level).withColumn("capped", F.col("level") * F.col("weight") > cap)
    settled = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.when(F.col("capped"), cap).otherwise(
        F.col("weight") * settled).cast("double").alias("target"))


def running_total(rows: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Sums ``value`` over all earlier rows of the same group by ``order``, a hash of 64
    bits that no two rows of a group share.

    Ranges of the hash hold about ``RANK_ROWS`` rows and are summed apart; a group of
    any size is spread over tasks, and only its ranges' totals meet."""
    ranges = max(1, rows.count() // RANK_ROWS)
    cut = rows.withColumn("_range", F.floor((F.col(order) / F.lit(2.0 ** 64) + 0.5) * ranges))
    totals = cut.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col(group).alias("_g"), F.col("_range").alias("_r"),
                           F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summed = cut.withColumn("_own", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(totals, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_range") == F.col("_r"))) \
        .withColumn(out, F.col("_base") + F.col("_own")).drop("_range", "_own", "_g", "_r", "_base")


def leaf_quotas(quotas: list[int], shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of each source in one shard, and those in all shards before it."""
    low, high = 0, shards
    here, before = np.array(quotas, np.int64), np.zeros(len(quotas), np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high])
        total = int(here.sum())
        share = total * (middle - low) // (high - low)
        left = split_quotas(draw, here, share)
        if shard < middle:
            here, high = left, middle
        else:
            here, before, low = here - left, before + left, middle
    return here, before


def split_quotas(draw: np.random.Generator, quotas: np.ndarray, share: int) -> np.ndarray:
    """Multivariate hypergeometric: ``share`` blocks drawn from all, counted by source.
    One source is drawn after another; totals past numpy's limit of 10**9 are drawn
    from the matching normal distribution, rounded into the possible range."""
    left, rest = np.zeros(len(quotas), np.int64), int(quotas.sum())
    for i, own in enumerate(map(int, quotas)):
        others = rest - own
        if rest < 10 ** 9:
            got = int(draw.hypergeometric(own, others, share)) if own and share else 0
        else:
            p = share / rest
            spread = (own * p * (1 - p) * others / (rest - 1)) ** 0.5
            got = int(round(draw.normal(own * p, spread)))
        left[i] = min(max(got, share - others, 0), own, share)
        share, rest = share - int(left[i]), others
    return left


def mix(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """Draws a mix of all ``docs`` in which each source comes near its target.

    Returns the documents as (doc_id, size, source, source_size, target) and the mix as
    (shard, position, doc_id, block, blocks, repeat, words), one row for each drawn
    block; ``position`` orders a shard's blocks. Null and blank texts have no words and
    are never drawn; rows that share an id count apart but are drawn under that id. All
    draws follow from ``seed`` and the ids, so reruns agree.
    """
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")))
    targets = stored(source_targets(sized, weights))
    known = sized.join(F.broadcast(targets.withColumnRenamed("source", "_s")),
                       F.col("source").eqNullSafe(F.col("_s"))).drop("_s")

    count = F.ceil(F.col("size") / BLOCK_WORDS)
    blocks = known.where("size > 0").withColumn("blocks", count).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    edge = lambda k: F.floor(k * F.col("size") / F.col("blocks"))
    blocks = blocks.withColumn("words", edge(F.col("block") + 1) - edge(F.col("block")))
    blocks = stored(blocks.withColumn("hash", F.xxhash64(F.lit(seed), "doc_id", "block", "size")))

    # Whole rounds through a source, then the first blocks of a permuted order up to the target.
    rounds = F.floor(F.col("target") / F.col("source_size"))
    last = F.col("target") - rounds * F.col("source_size")
    placed = running_total(blocks, "source", "hash", "words", "earlier")
    repeats = rounds + (F.col("earlier") + F.col("words") / 2 < last).cast("long")
    drawn = placed.withColumn("repeats", repeats).where("repeats > 0").withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.col("repeats") - 1)))
    drawn = stored(drawn.select("source", "doc_id", "block", "blocks", "repeat", "words", F.xxhash64(
        F.lit(seed), "hash", "repeat").alias("order")))
    ranked = running_total(drawn.withColumn("one", F.lit(1)), "source", "order", "one", "rank").drop("one")

    quotas = drawn.groupBy("source").count().orderBy("source").collect()  # a row per source
    names, numbers = [q["source"] for q in quotas], [q["count"] for q in quotas]
    shards = max(1, -(-sum(numbers) // SHARD_BLOCKS))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                here, before = leaf_quotas(numbers, shard, shards, seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array([shard] * len(names)), pa.array(before), pa.array(here)],
                    ["_source", "shard", "first", "taken"])

    spans = docs.sparkSession.range(shards).mapInArrow(plan, "_source string, shard long, first long, taken long") \
        .where("taken > 0").select("_source", "shard", F.explode(F.expr("sequence(first, first + taken - 1)")).alias("_rank"))
    spans = stored(spans)  # as many rows as blocks: Spark must know its size to join it well
    dealt = ranked.join(spans, F.col("source").eqNullSafe(F.col("_source")) & (F.col("rank") == F.col("_rank")))
    position = F.row_number().over(Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "order", "shard"), "order"))
    return known, dealt.select("shard", position.alias("position"), "doc_id", "block", "blocks", "repeat", "words")


def taken_words(known: DataFrame, mixed: DataFrame) -> DataFrame:
    """``known`` documents with the words that the mix takes of each, repeats counted,
    and the number of shards that hold some."""
    taken = mixed.groupBy("doc_id").agg(F.sum("words").alias("taken"), F.count_distinct("shard").alias("n_shards"))
    return known.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("n_shards", F.lit(0)).alias("n_shards"))


def mixed_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` as the mix draws them: one for each repeat of a document.

    A document of which only some blocks are drawn keeps the words of those, in order.
    ``length_col``, if given, is set to the new text's length. Rows follow the mix's
    shards and the positions in them.
    """
    drawn = stored(mixed.groupBy("doc_id", "repeat").agg(
        F.sort_array(F.collect_set("block")).alias("_drawn"), F.first("blocks").alias("_blocks"),
        F.min(F.struct("shard", "position")).alias("_place")).withColumnRenamed("doc_id", "_id"))
    rows = docs.join(drawn, docs[id_col] == F.col("_id"))
    # Each word with the white space before it; blocks are even runs of these.
    words = F.regexp_extract_all(F.col(text_col), F.lit(f"[{SPACE}]*[^{SPACE}]+"), F.lit(0))
    rows = rows.withColumn("_words", F.when(F.size("_drawn") < F.col("_blocks"), words))
    part = F.expr("""array_join(flatten(transform(_drawn, b -> slice(_words,
        int(b * size(_words) div _blocks) + 1,
        int((b + 1) * size(_words) div _blocks - b * size(_words) div _blocks)))), '')""")
    rows = rows.withColumn(text_col, F.when(F.col("_words").isNull(), F.col(text_col)).otherwise(F.ltrim(part)))
    if length_col:
        rows = rows.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    return rows.repartitionByRange(F.col("_place.shard"), F.col("_place.position")) \
        .sortWithinPartitions("_place").select(*docs.columns)
