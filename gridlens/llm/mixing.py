"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A target above the source's own size gives every document its
certain whole copies; the rest is a sample without replacement. Longer documents have higher odds of being in it:
inclusion odds grow in proportion to length and add up to the words still wanted, and documents whose odds
would reach one are certain too. The others are ranked by random odds divided by inclusion odds, and the lowest
ranks are taken until the target is reached. The randomness is a hash of id and text, so reruns agree.

Ranks are never sorted per source as a whole: words are summed in narrow bins of rank, and only the
bin that the target falls into is sorted. What is missing then is filled with the lowest ranks of every length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.text import words
from gridlens.session import reliable_checkpoint

#: Weights dealt to the sources in code-point order, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BINS = 65536
#: Plans of more sources than this aren't broadcast to the documents.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """source, source_size -> adds target: the total shared by weight, at most `most` times each size.

    What a full source can't take is shared among the others by weight. In order of size per weight,
    the first source that stays within its limit at the level reached fixes the level for all after it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    fits = F.col("level") <= F.col("limit") / F.col("weight")
    return (sizes.withColumns({"weight": weight, "limit": F.col("source_size") * most})
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(fits, F.col("level"))).over(everything))
            .withColumn("target", F.least(F.col("level") * F.col("weight"), F.col("limit").cast("double")))
            .drop("weight", "limit", "level"))


def rank_of(odds_of: Column, draw: Column) -> Column:
    """Pareto rank in [0, 1): random odds over inclusion odds, squeezed monotonically."""
    u = F.shiftrightunsigned(draw, 11).cast("double") / F.lit(2.0 ** 53)
    q = u / (1 - u) * (1 - odds_of) / odds_of
    return q / (1 + q)


def length_class(size: Column) -> Column:
    """Two classes of length for each doubling."""
    return F.floor(F.log2(size) * 2)


def inclusion_odds(size: Column) -> Column:
    """The odds of a document to be in its source's sample, given the source's `scale`."""
    return F.least(F.lit(1.0), F.col("scale") * F.pow(F.lit(2.0), length_class(size) / 2))


def odds_scales(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """source_key, scale: inclusion odds per length, so that all odds times sizes add up to the words wanted.

    From the longest class on, the first one whose odds stay below one fixes the scale; longer ones are certain.
    """
    kind = length_class(F.col("size")).alias("kind")
    longest = Window.partitionBy("source_key").orderBy(F.desc("kind"))
    before, onward = (longest.rowsBetween(Window.unboundedPreceding, -1), longest.rowsBetween(0, Window.unboundedFollowing))
    length = F.pow(F.lit(2.0), F.col("kind") / 2)
    classes = (sized.where("size > 0").groupBy("source_key", kind).agg(F.sum("size").alias("words")).join(wanted, "source_key")
               .withColumn("scale", (F.col("wanted") - F.coalesce(F.sum("words").over(before), F.lit(0)))
                           / F.sum(length * F.col("words")).over(onward)))
    return classes.where((F.col("scale") > 0) & (F.col("scale") * length <= 1)).groupBy("source_key").agg(
        F.max_by("scale", "kind").alias("scale"))


def drawn(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds source_key (never null), size in words and draw, the hash that stands for chance."""
    return docs.withColumns({
        "source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "size": F.size(words(F.col(text))).cast("long"), "draw": F.xxhash64("doc_id", text)})


def ranked(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents with their source's plan, their odds, their Pareto rank and its bin; null where chance plays no part."""
    rank = F.when((F.col("odds") > 0) & (F.col("odds") < 1), rank_of(F.col("odds"), F.col("draw")))
    odds = F.when((F.col("size") > 0) & F.col("scale").isNotNull(), inclusion_odds(F.col("size")))
    return (sized.join(plan, "source_key").withColumn("odds", odds).withColumn("rank", rank)
            .withColumn("bin", F.floor(F.col("rank") * BINS)))


def fillers(beyond: DataFrame) -> DataFrame:
    """source_key, last: the draws of documents beyond the taken ranks that fill what is still missing.

    Of every class of length the lowest rank is a candidate. They are taken by falling size as far as they
    fit, and one that goes over the target if that comes nearer to it.
    """
    near = beyond.where(F.col("size") < 2 * F.col("missing"))
    best = near.groupBy("source_key", "missing", length_class(F.col("size")), F.col("size") <= F.col("missing")).agg(
        F.min_by(F.struct("size", "draw"), F.struct("rank", "draw")).alias("one"))
    candidates = best.groupBy("source_key", "missing").agg(F.reverse(F.sort_array(F.collect_list("one"))).alias("all"))
    start = F.struct(F.col("missing").cast("double").alias("gap"), F.array().cast("array<bigint>").alias("taken"))
    fitted = F.aggregate("all", start, lambda s, d: F.when(d["size"] <= s["gap"], F.struct(
        (s["gap"] - d["size"]).alias("gap"), F.array_append(s["taken"], d["draw"]).alias("taken"))).otherwise(s))
    over = F.array_min(F.transform(
        F.filter("all", lambda d: (d["size"] < 2 * F.col("fitted.gap")) & ~F.array_contains("fitted.taken", d["draw"])),
        lambda d: F.struct(F.abs(d["size"] - F.col("fitted.gap")).alias("off"), d["draw"].alias("draw"))))
    return candidates.withColumn("fitted", fitted).select("source_key", F.array_compact(
        F.array_append("fitted.taken", over["draw"])).alias("last"))


def sampling_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How to take each source: `whole` copies of every document, and one more for certain ones and the lowest ranks.

    These are all bins below `turn`, inside that bin the ranks up to `inside`, and the documents in `last`.
    """
    totals = sized.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (source_targets(totals, weights, most).withColumn("whole", F.floor(ratio))
            .withColumn("wanted", (ratio - F.col("whole")) * F.col("source_size")))
    scales = odds_scales(sized, plan.where("wanted > 0").select("source_key", "wanted"))
    plan = reliable_checkpoint(plan.join(scales, "source_key", "left"))
    sample = ranked(sized.where("size > 0"), plan.where("scale > 0").select("source_key", "scale", "wanted"))
    # Certain documents come before all ranks.
    sample = sample.withColumns({"bin": F.coalesce("bin", F.lit(-1)), "rank": F.coalesce("rank", F.lit(-1.0))})
    by_bin = Window.partitionBy("source_key").orderBy("bin")
    turn = (sample.groupBy("source_key", "wanted", "bin").agg(F.sum("size").alias("words"))
            .withColumn("up_to", F.sum("words").over(by_bin)).where("up_to > wanted")
            .groupBy("source_key").agg(F.min(F.struct("bin", F.col("up_to") - F.col("words"))).alias("first"))
            .select("source_key", F.col("first.bin").alias("turn"), F.col("first.col2").alias("before")))
    beyond = sample.join(turn, "source_key").where("bin >= turn")
    by_rank = Window.partitionBy("source_key").orderBy("rank")
    inside = (beyond.where("bin = turn").withColumn("up_to", F.col("before") + F.sum("size").over(by_rank))
              .withColumn("fits", F.col("up_to") <= F.col("wanted")).groupBy("source_key")
              .agg(F.max(F.when(F.col("fits"), F.col("rank"))).alias("inside"),
                   F.max("wanted") - F.coalesce(F.max(F.when(F.col("fits"), F.col("up_to"))), F.max("before"))))
    inside = inside.toDF("source_key", "inside", "missing")
    last = fillers(beyond.join(inside, "source_key").where(F.col("rank") > F.coalesce("inside", F.lit(-2.0))))
    return (plan.join(turn.drop("before"), "source_key", "left").join(inside.drop("missing"), "source_key", "left")
            .join(last, "source_key", "left").drop("source", "wanted"))


def mix_sources(docs: DataFrame, text: str = "text", weights: tuple[float, ...] = WEIGHTS,
                most: int = MOST_COPIES) -> DataFrame:
    """Adds size, source_size, target and copies, how often the mix takes the document.

    `docs` has doc_id, source and `text`. Rows without a source form one. Documents without words add
    nothing to a target; they are taken as often as their source's whole copies. Identical rows share
    one rank and are taken alike. Columns of `docs` with these names are replaced.
    """
    used = docs.select("doc_id", "source", text)
    sized = reliable_checkpoint(drawn(used, text).select("source", "source_key", "size", "draw"))
    plan = reliable_checkpoint(sampling_plan(sized, weights, most))
    # Without a broadcast every text would be shuffled by its source.
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    added = ("source_key", "size", "draw", *(c for c in plan.columns if c != "source_key"), "odds", "rank", "bin", "copies")
    more = ((F.col("odds") == 1) | (F.col("bin") < F.coalesce("turn", F.lit(BINS + 1))) | (F.col("rank") <= F.col("inside"))
            | F.array_contains("last", F.col("draw")))
    return (ranked(drawn(docs.drop(*added), text), plan)
            .withColumn("copies", F.col("whole") + F.coalesce(more, F.lit(False)).cast("long"))
            .drop("source_key", "draw", "whole", "scale", "turn", "inside", "last", "odds", "rank", "bin"))


def take_copies(mixed: DataFrame) -> DataFrame:
    """Every row as often as its copies say."""
    times = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return mixed.withColumn("_copy", F.explode(times)).drop("_copy")
