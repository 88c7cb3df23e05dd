"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source is a stream: its documents in a random but repeatable order, read
as often as its target asks, at most twice. Streams are cut into blocks of equal
word counts, so a source's quota is an exact number of blocks plus one shorter
last one. A binary tree then splits the quotas of all sources among the output
shards: at each node the left half receives a multivariate-hypergeometric draw,
which is how many blocks of each source it would get if all blocks had been
shuffled together. Each shard finally draws its own, disjoint run of blocks from
every stream and shuffles them by hash.

All of this is column expressions and grouped sums. The tree works on one array
of quotas per node, with one entry per source, so its size does not depend on
the number of documents. Positions in a stream are prefix sums over three levels
(document, group, row of groups), so no window holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portmon.session import materialise

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 2048
SHARDS = 64
SEED = 20
GROUP_ROWS = 1000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _uniform(*parts: Column | int) -> Column:
    """A repeatable random number in (0, 1) for the given values."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *[F.lit(x) if isinstance(x, int) else x for x in parts]), 11).cast("double") + 0.5) / F.lit(2.0 ** 53)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """``source``, ``source_size``, ``target`` from ``source``, ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn. Targets
    share ``total_share`` of all words by weight; a target above ``MAX_REPEATS``
    times its source stops there, and the excess is shared out again until none
    is above. Water level L solves this in one pass: a source is capped exactly
    if size / weight is small enough, so the capped ones are a prefix in that
    order. Its one window holds a row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    ordered = sizes.withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = (ordered.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
               .withColumn("cap", F.lit(float(MAX_REPEATS)) * F.col("source_size"))
               .withColumn("fills_at", F.col("cap") / F.col("weight")))
    by_fill = everything.orderBy("fills_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    left = (weighed.withColumn("budget", total_share * F.sum("source_size").over(everything))
            .withColumn("capped", F.coalesce(F.sum("cap").over(by_fill), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_fill), F.lit(0.0)))
            .withColumn("level", (F.col("budget") - F.col("capped")) / F.col("open")))
    # The first source in this order that does not fill up fixes the level for all after it.
    level = F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "place", "level"))).over(everything)["level"]
    return (left.withColumn("final", level)
            .select("source", "source_size", F.coalesce(F.least("cap", F.col("weight") * F.col("final")), "cap").alias("target")))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _hypergeometric(drawn: Column, good: Column, rest: Column, uniform: Column) -> Column:
    """How many of ``drawn`` blocks, out of ``good`` + ``rest``, are good ones: the inverse of the exact distribution.

    Probabilities follow from their neighbours' ratio, outwards from the mode.
    Values over 9 standard deviations away, whose chance is under 1e-16, are left out.
    """
    total = good + rest
    low, high = F.greatest(F.lit(0), drawn - rest), F.least(drawn, good)
    mode = F.least(F.greatest(F.floor((drawn + 1.0) * (good + 1.0) / (total + 2.0)).cast("long"), low), high)
    spread = (9 * F.sqrt(drawn * (good / total) * (rest / total) * (total - drawn) / F.greatest(total - 1, F.lit(1))) + 9).cast("long")

    def pick(span: Column) -> Column:
        first, mode, last = span["first"], span["mode"], span["last"]
        outwards = F.concat(F.sequence(mode, last), F.when(first < mode, F.sequence(mode - 1, first, F.lit(-1).cast("long"))).otherwise(F.array().cast("array<bigint>")))

        def ratio(value: Column) -> Column:
            """The value's chance over that of its neighbour towards the mode."""
            k = value.cast("double")
            return (F.when(value > mode, (good - k + 1) * (drawn - k + 1) / (k * (rest - drawn + k)))
                    .when(value < mode, (k + 1) * (rest - drawn + k + 1) / ((good - k) * (drawn - k))).otherwise(1.0))

        def walk(aim: Column) -> Column:
            """Adds up chances from the mode's, taken as 1, outwards; ``at`` is the value at which the sum reaches ``aim``."""
            def step(state: Column, value: Column) -> Column:
                return _let(F.when(value == mode - 1, 1.0).otherwise(state["chance"]) * ratio(value), lambda chance: F.struct(
                    chance.alias("chance"), (state["sum"] + chance).alias("sum"), F.when(state["sum"] < aim, value).otherwise(state["at"]).alias("at")))
            return F.aggregate(outwards, F.struct(F.lit(1.0).alias("chance"), F.lit(0.0).alias("sum"), mode.alias("at")), step)

        return _let(uniform * walk(F.lit(0.0))["sum"], lambda aim: walk(aim)["at"])

    span = F.struct(F.greatest(low, mode - spread).alias("first"), mode.alias("mode"), F.least(high, mode + spread).alias("last"))
    return F.when(total == 0, F.lit(0).cast("long")).otherwise(_let(span, pick))


def shard_quotas(blocks: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``source``, ``bounds``: the blocks ``bounds[i]`` .. ``bounds[i + 1] - 1`` of a source go to shard i.

    ``blocks`` has ``source`` and its number of blocks ``n``; ``shards`` is a power of two.
    """
    node = blocks.agg(F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("null"), "source", F.col("n").cast("long").alias("n")))).alias("quotas")).withColumn("node", F.lit(1).cast("long"))
    for _ in range(shards.bit_length() - 1):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q["n"])
        start = F.struct(F.col("all").alias("pool"), F.floor((F.col("all") + F.col("node") % 2) / 2).cast("long").alias("room"),
                         F.array().cast("array<bigint>").alias("left"))

        def draw(acc: Column, q: Column) -> Column:
            got = _hypergeometric(acc["room"], q["n"], acc["pool"] - q["n"], _uniform(F.col("node"), F.size(acc["left"])))
            return _let(got, lambda g: F.struct((acc["pool"] - q["n"]).alias("pool"), (acc["room"] - g).alias("room"),
                                                F.concat(acc["left"], F.array(g)).alias("left")))

        split = node.withColumn("all", total).withColumn("left", F.aggregate("quotas", start, draw)["left"])
        half = lambda take: lambda left: F.zip_with("quotas", left, lambda q, g: F.struct(q["null"].alias("null"), q["source"].alias("source"), take(q["n"], g).alias("n")))
        node = (split.select("node", _let(F.col("left"), lambda left: F.array(half(lambda n, g: g)(left), half(lambda n, g: n - g)(left))).alias("halves"))
                .select("node", F.posexplode("halves").alias("side", "quotas"))
                .select((F.col("node") * 2 + F.col("side")).alias("node"), "quotas"))
    flat = node.select((F.col("node") - shards).cast("int").alias("shard"), F.explode("quotas").alias("q")).select("shard", "q.source", "q.n")
    counts = F.transform(F.sort_array(F.collect_list(F.struct("shard", "n"))), lambda x: x["n"])
    return flat.groupBy("source").agg(counts.alias("counts")).select("source", F.aggregate(
        "counts", F.array(F.lit(0).cast("long")), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n))).alias("bounds"))


def _stream_offsets(docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """``docs`` with ``offset``, the words before each document in its source's random order.

    Sums are taken from ``sizes``, the same rows without their texts.
    """
    counted = F.broadcast(sizes.groupBy("source_key").agg(F.count("*").alias("n_docs"), F.sum("size").cast("long").alias("source_size")))
    grouped = lambda rows: (rows.join(counted, "source_key")
                            .withColumn("group", F.pmod("order", F.ceil(F.col("n_docs") / GROUP_ROWS)).cast("long"))
                            .withColumn("row", F.floor(F.col("group") / GROUP_ROWS)))
    groups = grouped(sizes).groupBy("source_key", "row", "group").agg(F.sum("size").alias("words"))
    rows = groups.groupBy("source_key", "row").agg(F.sum("words").alias("row_words"))
    before = lambda window, order: window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("row_start", F.coalesce(F.sum("row_words").over(before(Window.partitionBy("source_key"), "row")), F.lit(0)))
    starts = (groups.join(rows, ["source_key", "row"])
              .withColumn("group_start", F.col("row_start") + F.coalesce(F.sum("words").over(before(Window.partitionBy("source_key", "row"), "group")), F.lit(0)))
              .select("source_key", "group", "group_start"))
    # The window and the join below need the same distribution, so texts move once.
    inside = Window.partitionBy("source_key", "group").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (grouped(docs).withColumn("offset", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(starts, ["source_key", "group"])
            .withColumn("offset", (F.col("offset") + F.col("group_start")).cast("long"))
            .drop("group_start", "group", "row", "n_docs"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``pieces`` for every row of ``docs``.

    ``pieces`` lists what the mix takes of the document: ``shard``, ``position``
    (random order within the shard), ``start`` (words of the document before the
    piece) and ``words``. A document without words, or whose source's target is
    used up before it, has none. Null sources are one source; repeated rows are
    documents of their own; an empty table gives an empty result.
    """
    sizes = _sizes(docs)
    return _pieces(_stream_offsets(sizes, sizes), sizes, weights, total_share, shards)


def _sizes(docs: DataFrame) -> DataFrame:
    """Size and random order of every document, written once: the plans below read them several times."""
    return materialise(_ordered(docs).drop("text"), "document-sizes")


def _ordered(docs: DataFrame) -> DataFrame:
    # A key that is never null lets sources be joined by plain equality. The order follows the text, too, as ids may be missing.
    return docs.select("doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), "text", word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(SEED), "doc_id", "source", "text").alias("order"))


def _pieces(placed: DataFrame, sizes: DataFrame, weights: tuple[float, ...], total_share: float, shards: int) -> DataFrame:
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, total_share).withColumn("wanted", F.round("target").cast("long"))
    quotas = shard_quotas(targets.select("source", F.ceil(F.col("wanted") / BLOCK_WORDS).alias("n")), shards)
    # One row per source, and the tree above has held all of them in a single row: small enough to broadcast.
    plan = F.broadcast(targets.join(quotas.withColumnRenamed("source", "q"), F.col("source").eqNullSafe(F.col("q")))
                       .select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), "target", "wanted", "bounds"))
    passes = F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda k: F.col("offset") + k * F.col("source_size"))

    def cut(begin: Column) -> Column:
        """The document's pieces in the pass in which it begins at word ``begin`` of the stream."""
        end = F.least(begin + F.col("size"), F.col("wanted"))
        blocks = F.when(end > begin, F.sequence(F.floor(begin / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))).otherwise(F.array().cast("array<bigint>"))

        def piece(block: Column) -> Column:
            start = F.greatest(begin, block * BLOCK_WORDS)
            shard = F.size(F.filter("bounds", lambda b: b <= block)) - 1
            return F.struct(shard.alias("shard"), F.xxhash64(F.lit(SEED), F.col("source"), block).alias("position"),
                            (start - begin).cast("long").alias("start"), (F.least(end, (block + 1) * BLOCK_WORDS) - start).cast("long").alias("words"))

        return F.transform(blocks, piece)

    return (placed.join(plan, "source_key")
            .withColumn("pieces", F.flatten(F.transform(passes, cut))).drop("source_key", "wanted", "bounds", "offset", "order"))


def mixed_shards(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, shards: int = SHARDS) -> DataFrame:
    """The mix itself: one row per piece with ``shard``, ``position``, ``doc_id``, ``source``, ``start``, ``words`` and ``text``.

    A piece keeps the white space within it. Rows of a shard are dealt to tasks in runs of
    its random order, sorted, so each output file holds shuffled runs of a shard.
    """
    sizes = _sizes(docs)
    taken = _pieces(_stream_offsets(_ordered(docs), sizes), sizes, weights, total_share, shards)
    # Only documents cut by a block edge are taken apart, once each: into words with what follows them.
    parts = F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)"), F.lit(1))
    cut = _let(parts, lambda words: F.transform("pieces", lambda p: F.array_join(F.slice(words, (p["start"] + 1).cast("int"), p["words"].cast("int")), "")))
    whole = F.transform("pieces", lambda _: F.col("text"))
    texts = F.when(F.exists("pieces", lambda p: p["words"] < F.col("size")), cut).otherwise(whole)
    return (taken.select("doc_id", "source", F.explode(F.arrays_zip("pieces", texts.alias("text"))).alias("p"))
            .select("p.pieces.shard", "p.pieces.position", "doc_id", "source", "p.pieces.start", "p.pieces.words", "p.text")
            .repartition("shard", F.shiftrightunsigned("position", 58))
            .sortWithinPartitions("shard", "position", "doc_id", "start"))
