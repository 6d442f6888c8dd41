"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each one block of words long. As many slots are used as some Fibonacci number, for
which the golden-ratio points fall on an even grid of [0, 1), one on each place. The sources' shares cut the grid into
pieces; the piece a slot's point falls in names the slot's source, and every stretch of the sequence so has close to the
target proportions. A source's slots are ranked in their order, and slot r takes block r of that source's shuffled
documents, starting over when they run out. Blocks are of even length, so that all of them meet the target.

Ranks and running word counts over a large source are built in two steps: totals of small parts, then places
inside each part. No task ever holds a whole source.

The schedule is unfolded from a few rows, so Spark takes it for small until it is built. Joins between tables that grow
with the texts are therefore marked as merge joins: left alone, Spark would send a whole schedule through its driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Words per block, at most. What a source gives is its target, rounded to whole words.
BLOCK_WORDS = 256
#: Rows per part of a running count, at most about.
PART_ROWS = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """(key, source, source_size, target): all words shared by weight, none above ``most`` times its source.

    The capped sources are those with the smallest size per weight. Capping one more source in that order raises
    the words per weight of the rest for as long as it should be capped, and lowers them after that, so the
    highest value along the order is the right one. One row per source.
    """
    totals = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    named = totals.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    named = named.withColumn("weight", F.get(cycle, F.col("n") % len(weights)))
    cap = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    poorest = Window.orderBy(F.col("source_size") / F.col("weight"), "n")
    before = poorest.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (named.withColumn("left", F.sum("source_size").over(everything).cast("double")
                               - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.max(F.col("left") / F.col("open")).over(everything)))
    return ranked.select("key", "source", "source_size", F.least(cap, F.col("level") * F.col("weight")).alias("target"))


def running(rows: DataFrame, group: str, part: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the group's earlier rows, parts in order and rows in order within them."""
    parts = rows.groupBy(group, part).agg(F.sum(value).alias("_sum"))
    ahead = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, part, F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_ahead"))
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(parts.hint("merge"), [group, part])
            .withColumn(name, (F.col("_inside") + F.col("_ahead")).cast("long")).drop("_inside", "_ahead"))


def golden_grid(least: int) -> tuple[int, int]:
    """The first Fibonacci number from ``least`` on, and the one before it: their quotient is close to the golden ratio."""
    before, size = 1, 2
    while size < least:
        before, size = size, before + size
    return size, before


def slot_at(place: Column, size: int, step: int) -> Column:
    """The slot whose golden-ratio point, ``slot * step % size``, is a given place of the grid; sizes up to 2 ** 40."""
    back = pow(step, -1, size)
    high, low = back >> 20, back & ((1 << 20) - 1)
    return (place * F.lit(high) % F.lit(size) * F.lit(1 << 20) + place * F.lit(low)) % F.lit(size)


def slots(goals: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The schedule: (key, source_size, slot, from, words), where ``from`` counts the source's words over all its rounds.

    ``goals`` has key, source_size and goal (whole words, above 0). Every source gets a slot at least, and the others by
    its share of all goals.
    """
    sums = goals.agg(F.count(F.lit(1)).alias("sources"), F.sum("goal").alias("words")).first()
    words = sums["words"] or 1
    size, step = golden_grid(sums["sources"] + -(-words // block))
    in_order = Window.orderBy("key")
    until = F.row_number().over(in_order) + F.floor(F.sum("goal").over(in_order) / F.lit(words) * F.lit(size - sums["sources"]))
    pieces = (goals.withColumn("until", until.cast("long")).withColumn("since", F.lag("until", 1, 0).over(in_order).cast("long"))
              .withColumn("n", F.col("until") - F.col("since")))
    runs = pieces.withColumn("run", F.explode(F.sequence("since", F.col("until") - 1, F.lit(PART_ROWS)))).repartition("key", "run")
    placed = (runs.withColumn("place", F.explode(F.sequence("run", F.least(F.col("run") + PART_ROWS, "until") - 1)))
              .withColumn("slot", slot_at(F.col("place"), size, step))
              .withColumn("part", F.floor(F.col("slot") / PART_ROWS)))
    ranked = running(placed, "key", "part", ["slot"], F.lit(1), "rank")
    even, longer = F.floor(F.col("goal") / F.col("n")), F.col("goal") % F.col("n")
    return ranked.select("key", "source_size", "slot", (F.col("rank") * even + F.least("rank", longer)).alias("from"),
                         (even + (F.col("rank") < longer).cast("long")).alias("words")).where("words > 0")


def take(placed_docs: DataFrame, schedule: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """(slot, round, key, start, first_word, words): the stretch of each document that each slot takes.

    ``placed_docs`` has key, start (the source's words before the document) and size. Both sides are cut at the same
    even places of their source and meet there.
    """
    size, end = F.col("source_size"), F.col("from") + F.col("words")
    rounds = (schedule.withColumn("round", F.explode(F.sequence(F.floor(F.col("from") / size), F.floor((end - 1) / size))))
              .select("key", "slot", "round", F.greatest(F.col("from") - F.col("round") * size, F.lit(0)).alias("a"),
                      F.least(end - F.col("round") * size, size).alias("b")))
    cells = lambda a, b: F.explode(F.sequence(F.floor(a / block), F.floor((b - 1) / block)))
    asked = rounds.withColumn("cell", cells(F.col("a"), F.col("b")))
    given = placed_docs.withColumn("cell", cells(F.col("start"), F.col("start") + F.col("size")))
    first = F.greatest("a", "start", F.col("cell") * block)
    last = F.least("b", F.col("start") + F.col("size"), (F.col("cell") + 1) * block)
    return (asked.join(given.select("key", "start", "size", "cell").hint("merge"), ["key", "cell"])
            .select("slot", "round", "key", "start", (first - F.col("start")).alias("first_word"), (last - first).alias("words"))
            .where("words > 0"))


class Mix:
    """One mix of a table of documents: ``sequence`` is the mix itself, ``report`` sums it up for each document."""

    def __init__(self, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                 block: int = BLOCK_WORDS, seed: int = 17):
        self.sizes = docs.select("doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
                                 word_count(F.col("text")).alias("size")).checkpoint()
        self.goals = targets(self.sizes, weights, most).withColumn("goal", F.round("target").cast("long")).checkpoint()
        parts = max(1, -(-self.sizes.count() // PART_ROWS))
        order = F.xxhash64(F.lit(seed), "doc_id")
        shuffled = self.sizes.where("size > 0").withColumn("order", order).withColumn("part", F.pmod(order, F.lit(parts)))
        self.placed = running(shuffled, "key", "part", ["order", "doc_id", "size"], F.col("size"), "start")
        self.taken = take(self.placed, slots(self.goals.where("goal > 0").select("key", "source_size", "goal"), block), block)

    def sequence(self) -> DataFrame:
        """slot, round, place, doc_id, source, first_word, words: sorted by the first three, this is the mix.

        A slot takes ``words`` words of a document from ``first_word`` on. ``round`` counts how often the source had been
        used up before, ``place`` the source's words ahead of these.
        """
        return (self.taken.join(self.placed.select("key", "start", "doc_id", "source").hint("merge"), ["key", "start"])
                .select("slot", "round", (F.col("start") + F.col("first_word")).alias("place"), "doc_id", "source", "first_word", "words"))

    def report(self) -> DataFrame:
        taken = self.taken.groupBy("key", "start").agg(F.sum("words").alias("taken"))
        nothing = F.lit(0).cast("long")
        used = self.placed.select("key", "doc_id", "size", "start").join(taken.hint("merge"), ["key", "start"], "left").drop("start")
        whole = used.unionByName(self.sizes.where("size = 0").select("key", "doc_id", "size", nothing.alias("taken")))
        return (whole.join(self.goals.drop("source"), "key")
                .select("doc_id", "size", "source_size", "target", F.coalesce("taken", nothing).alias("taken")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
        block: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken (words the mix takes, repeats counted).

    Null texts have size 0 and are never taken; null sources are one source, last in order. Documents with equal
    ids and texts count separately. An empty table gives an empty result. The same input gives the same mix.
    """
    return Mix(docs, weights, most, block, seed).report()
