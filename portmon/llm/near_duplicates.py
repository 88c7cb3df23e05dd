"""Near-duplicate classes by weighted MinHash signatures from hashed darts.

A document is the multiset of its five-word shingles; two documents are linked
when the weighted Jaccard similarity of these multisets is at least 0.8, and a
class is a connected group of links.

Signatures follow the dart-throwing scheme for weighted sets. Every element owns
a region one unit wide per occurrence; hashed darts land in it at increasing
heights, the same for every document. A document looks only below a height that
lets in about ``k ln k + 2 k`` darts however many shingles it has, deals them to
``k`` coordinates and keeps the lowest of each. Coordinates of two documents
agree with a probability equal to their similarity.

The plan stays linear in the documents:

* Exact copies fall together first; only one document per distinct word
  sequence goes on.
* Documents that share a band of coordinates meet in a bucket. No pairs are
  listed: each bucket returns a spanning tree of its most similar documents (by
  agreeing coordinates) with one spare link per member, so at most two per member.
* These links are then verified on the whole texts. Most similar documents are in
  one class by then.
* Where members of a bucket are still in different classes, those outside its
  largest class are compared with all members on the whole texts. So no link
  between documents that share a bucket is lost, whatever the trees left out.
* Classes are the connected components of the verified links.

For the trees, buckets over ``BUCKET_ROWS`` members are dealt anew into several by
hash. Each part also gets the bucket's most central members, those that meet most
others over all bands: around them the copies of one original gather.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmon.llm.bit_filter import bit_table, may_have
from portmon.llm.components import component_of
from portmon.llm.text import mix, shingles, span_hashes, text_slices, words
from portmon.session import materialise

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 5: documents at similarity 0.8 share a band with probability 0.9999.
BANDS, BAND_ROWS = 24, 5
COORDINATES = BANDS * BAND_ROWS
BUCKET_ROWS = 4096
CENTRAL_MEMBERS = 8
#: Whole texts are compared in blocks of about this many words a side.
BLOCK_WORDS = 500_000
#: Links this far under the threshold by agreeing coordinates are still verified (about 3 standard errors).
ESTIMATE_SLACK = 0.11

_SIGNED_GAP = np.uint64(0xD1B54A32D192ED03)


def _occurrences(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Elements as (row, hash), the n-th repeat of a shingle within a row being an element of its own."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.arange(len(rows))
    repeat = at - np.maximum.accumulate(np.where(new, at, 0))
    return rows, np.where(repeat == 0, hashes, mix(hashes + repeat.astype(np.uint64) * _SIGNED_GAP))


def dart_signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``COORDINATES`` dart numbers per text; texts without shingles get zeros."""
    count = len(bounds) - 1
    sizes = np.diff(bounds)
    out = np.zeros((count, COORDINATES), dtype=np.uint64)
    all_rows, all_elements = _occurrences(np.repeat(np.arange(count), sizes), hashes)
    height = np.where(sizes > 0, (COORDINATES * np.log(COORDINATES) + 2 * COORDINATES) / np.maximum(sizes, 1), 0.0)
    open_rows = sizes > 0
    while open_rows.any():
        use = open_rows[all_rows]
        rows, darts = all_rows[use], all_elements[use]
        reached = np.zeros(len(rows))
        kept: list[tuple[np.ndarray, ...]] = []
        while len(rows):  # the next dart of every element that still has room below its text's height
            darts = mix(darts + _SIGNED_GAP)
            reached = reached - np.log(((darts >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
            below = reached <= height[rows]
            rows, darts, reached = rows[below], darts[below], reached[below]
            kept.append((rows, darts, reached))
        rows, darts, reached = (np.concatenate(x) for x in zip(*kept))
        names = mix(darts ^ np.uint64(0x5851F42D4C957F2D))
        cells = rows * COORDINATES + ((names >> np.uint64(32)) * np.uint64(COORDINATES) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((reached, cells))
        cells, names = cells[order], names[order]
        lowest = np.ones(len(cells), dtype=bool)
        lowest[1:] = cells[1:] != cells[:-1]
        full = np.bincount(cells[lowest] // COORDINATES, minlength=count) == COORDINATES
        done = full & open_rows
        place = lowest & done[cells // COORDINATES]
        out.reshape(-1)[cells[place]] = names[place] | np.uint64(1)
        open_rows &= ~full
        height = np.where(open_rows, height * 2, height)
    return out


def _sequence_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each text's words in their order."""
    order = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes + order.astype(np.uint64) * _SIGNED_GAP), dtype=np.uint64)))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]])


def content_hashes(texts: pa.Array) -> pa.Array:
    """The hash by which exact copies (white space aside) fall together."""
    out = [np.zeros(0, dtype=np.uint64)]
    for part in text_slices(texts):
        found = words(part)
        out.append(_sequence_hashes(span_hashes(part.data, found.starts, found.ends), found.bounds))
    return pa.array(np.concatenate(out).view(np.int64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row: word count, hash of the word sequence, hashes of the bands, and 16 bits of every coordinate."""
    for batch in batches:
        for part in text_slices(batch.column(1)):
            found = words(part)
            hashes = span_hashes(part.data, found.starts, found.ends)
            grams, bounds = shingles(hashes, found.bounds, SHINGLE_WORDS)
            content = _sequence_hashes(hashes, found.bounds)
            signature = dart_signatures(grams, bounds)
            bands = np.zeros((part.rows, BANDS), dtype=np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands + signature[:, k::BAND_ROWS])
            short = (signature >> np.uint64(17)).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, part.rows), pa.array(np.diff(found.bounds)), pa.array(content.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)), pa.array(bands.view(np.int64).ravel())),
                 pa.array([x.tobytes() for x in short], pa.binary())],
                ["id", "n_words", "content", "bands", "short"])


def _tree_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning tree of each bucket's members by agreeing coordinates, grown from the most central one."""
    for batch in batches:
        links: list[tuple[int, int]] = []
        for members in batch.column(0):
            members = members.values
            ids = members.field("content").to_numpy()
            if len(ids) < 2:
                continue
            short = np.frombuffer(b"".join(members.field("short").to_pylist()), dtype=np.uint16).reshape(len(ids), COORDINATES)
            order = np.lexsort((ids, -members.field("central").to_numpy()))
            ids, short = ids[order], short[order]
            # The best partner so far of every member, and the one that was best before it: the estimate may err.
            agree, parent, rest = np.full((2, len(ids)), -1), np.zeros((2, len(ids)), dtype=np.int64), np.arange(1, len(ids))
            last = 0
            while len(rest):
                now = (short[rest] == short[last]).sum(axis=1)
                second = rest[(now > agree[1, rest]) & (now <= agree[0, rest])]
                agree[1, second], parent[1, second] = (short[second] == short[last]).sum(axis=1), last
                better = now > agree[0, rest]
                first = rest[better]
                agree[1, first], parent[1, first] = agree[0, first], parent[0, first]
                agree[0, first], parent[0, first] = now[better], last
                k = int(agree[0, rest].argmax())
                last = int(rest[k])
                rest = np.delete(rest, k)
                links += [(int(ids[parent[i, last]]), int(ids[last])) for i in (0, 1) if agree[i, last] >= (SIMILARITY - ESTIMATE_SLACK) * COORDINATES]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _links_in_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each of a block's ``rest`` with all its ``members`` on whole texts; one link for each two classes that belong together."""
    for batch in batches:
        links: list[tuple[int, int]] = []
        for block in batch.column(0):
            block = block.values
            ids, component = (block.field(x).to_numpy() for x in ("content", "component"))
            component = component.copy()
            rest, member = (block.field(x).to_numpy(zero_copy_only=False) for x in ("rest", "member"))
            found = []
            for part in text_slices(block.field("text")):
                spans = words(part)
                grams, bounds = shingles(span_hashes(part.data, spans.starts, spans.ends), spans.bounds, SHINGLE_WORDS)
                found.append(_occurrences(np.repeat(np.arange(part.first, part.first + part.rows), np.diff(bounds)), grams))
            rows, elements = (np.concatenate(x) for x in zip(*found))
            sizes = np.bincount(rows, minlength=len(ids))
            _, elements, owners = np.unique(elements, return_inverse=True, return_counts=True)
            several = owners[elements] > 1
            rows, elements = rows[several], elements[several]
            starts = np.searchsorted(rows, np.arange(len(ids) + 1))
            wanted = np.zeros(len(owners), dtype=bool)
            for k in np.flatnonzero(rest):
                own = elements[starts[k]:starts[k + 1]]
                wanted[own] = True
                shared = np.bincount(rows[wanted[elements]], minlength=len(ids))
                wanted[own] = False
                near = np.flatnonzero(member & (component != component[k]) & (shared / np.maximum(sizes + sizes[k] - shared, 1) >= SIMILARITY))
                for other in near:
                    if component[other] != component[k]:
                        links.append((int(ids[k]), int(ids[other])))
                        component[component == component[other]] = component[k]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _links_between_classes(met: DataFrame, classes: DataFrame, described: DataFrame, rows: DataFrame) -> DataFrame:
    """Links between the classes that meet in a bucket, so that none is lost whatever the spanning trees left out.

    ``met`` has the members of all buckets. Of two members in different classes, one
    at least is outside the bucket's largest class: it is compared with all members.
    Large buckets are compared block by block.
    """
    bucket = ["band", "value"]
    named = materialise(met.join(classes, F.col("content") == F.col("node"), "left")
                        .select("content", "n_words", *bucket, F.coalesce("component", "content").alias("component")), "buckets-by-class")
    counts = named.groupBy(*bucket, "component").agg(F.count("*").alias("n"), F.sum("n_words").alias("words"))
    blocks = lambda n, size: F.ceil(F.greatest(n / BUCKET_ROWS, size / BLOCK_WORDS)).cast("int")
    largest = F.max(F.struct("n", "component", "words"))
    sizes = (counts.groupBy(bucket).agg(largest.alias("largest"), F.sum("n").alias("n"), F.sum("words").alias("words"))
             .filter("n > largest.n")
             .select(*bucket, F.col("largest.component").alias("largest"), blocks(F.col("n"), F.col("words")).alias("parts"),
                     blocks(F.col("n") - F.col("largest.n"), F.col("words") - F.col("largest.words")).alias("rest_parts")))
    open_ = named.join(sizes, bucket).withColumn("outside", F.col("component") != F.col("largest"))
    dealt = lambda parts: F.pmod(F.xxhash64("content", "band"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    place = ["content", "component", *bucket, "part", "rest_part"]
    rest = open_.filter("outside").withColumn("rest_part", dealt("rest_parts")).withColumn("part", every("parts"))
    members = open_.withColumn("part", dealt("parts")).withColumn("rest_part", every("rest_parts"))
    placed = materialise(rest.select(*place, F.lit(True).alias("rest"), F.lit(False).alias("member"))
                         .union(members.select(*place, F.lit(False), F.lit(True)))
                         .groupBy(place).agg(F.max("rest").alias("rest"), F.max("member").alias("member")), "blocks")
    compared = (placed.join(_texts(placed.select("content").distinct(), described, rows), "content")
                .groupBy(*bucket, "part", "rest_part").agg(F.collect_list(F.struct("content", "component", "rest", "member", "text")).alias("block")))
    return materialise(compared.select("block").mapInArrow(_links_in_block, "a long, b long").distinct(), "links-between-classes")


def weighted_jaccard(first: pa.Array, second: pa.Array) -> pa.Array:
    """Row by row, the similarity of two texts' shingle multisets."""
    out = np.zeros(len(first))
    at = 0
    while at < len(first):  # both columns in step, a bounded number of bytes at a time
        part = next(text_slices(first.slice(at), 1 << 20))
        rows, sides = part.rows, []
        for column in (first, second):
            for piece in text_slices(column.slice(at, rows), 1 << 62):
                found = words(piece)
                grams, bounds = shingles(span_hashes(piece.data, found.starts, found.ends), found.bounds, SHINGLE_WORDS)
                sides.append(_occurrences(np.repeat(np.arange(rows), np.diff(bounds)), grams))
        owners = np.concatenate([x[0] for x in sides])
        elements = np.concatenate([x[1] for x in sides])
        order = np.lexsort((elements, owners))
        owners, elements = owners[order], elements[order]
        shared = np.bincount(owners[1:][(owners[1:] == owners[:-1]) & (elements[1:] == elements[:-1])], minlength=rows)
        out[at:at + rows] = shared / np.maximum(np.bincount(owners, minlength=rows) - shared, 1)
        at += rows
    return pa.array(out)


def _texts(contents: DataFrame, described: DataFrame, rows: DataFrame) -> DataFrame:
    """``content``, ``text`` of the given contents; no other texts are moved."""
    chosen = described.join(contents, "content", "left_semi").groupBy("content").agg(F.min("id").alias("chosen"))
    ids = rows.sparkSession.sparkContext.broadcast(bit_table(chosen.select(F.xxhash64("chosen"))))

    def content_of_chosen(id_hashes: pa.Array, texts: pa.Array) -> pa.Array:
        """Content of the texts whose id may be a chosen one; null for the others."""
        wanted = may_have(ids.value, id_hashes.to_numpy(zero_copy_only=False).view(np.uint64))
        out = np.zeros(len(wanted), dtype=np.int64)
        out[wanted] = content_hashes(texts.filter(pa.array(wanted))).to_numpy()
        return pa.array(out, mask=~wanted)

    # Not deterministic: the filter below must not run the function a second time.
    content = F.arrow_udf(content_of_chosen, "long").asNondeterministic()
    return (rows.withColumn("content", content(F.xxhash64("id"), "text")).filter("content is not null")
            .join(chosen, "content").filter(F.col("id").eqNullSafe(F.col("chosen"))).select("content", "text").dropDuplicates(["content"]))


def _verified(links: DataFrame, described: DataFrame, rows: DataFrame) -> DataFrame:
    """The links whose whole texts are similar enough; only texts of linked documents are moved."""
    texts = _texts(links.select(F.explode(F.array("a", "b")).alias("content")).distinct(), described, rows)
    first, second = (texts.select(F.col("content").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    same = F.arrow_udf(weighted_jaccard, "double")
    return (links.join(first, "a").join(second, "b")
            .filter(same("text_a", "text_b") >= SIMILARITY).select("a", "b"))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``class_id`` (smallest id of its class), ``class_size``.

    Words are taken as written; white space does not count. Documents without
    words (null, empty or blank) are not duplicates of anything: each is a class
    of its own. Texts under five words match only exactly. A repeated id is in
    the class once per row; a null id is returned with the class its text is in
    (null where the whole class has no id).
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    described = materialise(rows.mapInArrow(_describe, f"id {dict(rows.dtypes)['id']}, n_words long, content long, bands array<long>, short binary"), "signatures")
    # One document stands for all that have the same words in the same order.
    distinct = (described.filter("n_words > 0").groupBy("content")
                .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("short").alias("short"), F.first("n_words").alias("n_words")))

    member = distinct.select("content", "n_words", F.posexplode("bands").alias("band", "value"))
    shared = member.groupBy("band", "value").agg(F.count("*").alias("members")).filter("members > 1")
    met = member.join(shared, ["band", "value"])
    central = met.groupBy("content").agg(F.sum("members").alias("central"))
    met = met.join(central, "content")
    top = Window.partitionBy("band", "value").orderBy(F.desc("central"), "content")
    # The most central members of a divided bucket, found without gathering it: ties are told apart by hash.
    parts = F.ceil(F.col("members") / BUCKET_ROWS).cast("int")
    large = met.filter(parts > 1)
    leaders = (large.groupBy("band", "value", "members", F.pmod("content", F.lit(64)).alias("slot"))
               .agg(F.max_by("content", "central").alias("content"), F.max("central").alias("central"))
               .withColumn("rank", F.row_number().over(top)).filter(F.col("rank") <= CENTRAL_MEMBERS)
               .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))))
    dealt = met.withColumn("part", F.pmod(F.xxhash64("content", "band"), parts).cast("int"))
    columns = ["content", "band", "value", "part", "central"]
    placed = dealt.select(columns).union(leaders.select(columns)).distinct()
    buckets = (placed.join(distinct.select("content", "short"), "content")
               .groupBy("band", "value", "part").agg(F.collect_list(F.struct("content", "short", "central")).alias("members")))
    links = materialise(buckets.select("members").mapInArrow(_tree_links, "a long, b long").distinct(), "candidate-links")

    verified = materialise(_verified(links, described, rows), "links")
    classes = component_of(verified, spark)
    classes = component_of(verified.union(_links_between_classes(met, classes, described, rows)), spark)
    keyed = described.join(classes, described["content"] == classes["node"], "left").select(
        "id", F.when(F.col("n_words") > 0, F.coalesce("component", "content")).alias("key"))
    sizes = (keyed.filter("key is not null").groupBy("key").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size")))
    return keyed.join(sizes, "key", "left").select(
        F.col("id").alias("doc_id"), F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))
