"""Exact Jaccard join of documents on their word shingles, with a count-vector R-tree.

Each document is the set of its distinct shingles. Hashing the shingles into groups and counting each
group makes it a point; the sum over the groups of the smaller count bounds the overlap of two sets,
and the same sum with the largest counts below a node of an R-tree bounds it for all its points. So
that the tree can be spread over tasks, only documents that share one of their rarest shingles are
indexed together: two similar sets always do. A point also notes which of many finer groups hold an odd
number of shingles. Two sets differ in at least as many shingles as in such groups, which rules out most
pairs that are only somewhat alike. Pairs that pass both bounds are verified on the sets.

Documents with the same set are one point. Of a group of near copies not all pairs are needed: links
along neighbours are verified first, and only points that these leave in different components are
searched for further pairs.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from salespark.llm.corpus import by_steps, table, text_rows
from salespark.llm.span_hash import SPACE, Spans
from salespark.session import materialize

#: Coordinates of a point, finer groups of which it notes the odd ones, children of a tree node, and counters
#: that tell rare shingles from common.
GROUPS, FINE_GROUPS, FANOUT, COUNTERS = 128, 1024, 16, 1 << 20
_FACTORS = np.random.default_rng(4).integers(1, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``words`` words; A-Z count as a-z. A text with fewer
    words has them all as one shingle, one without words has none."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    inside = np.concatenate([[False], ~SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    hashes = Spans(data)(edges[::2], edges[1::2])
    n = min(words, len(hashes))
    mixed = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        mixed = (mixed ^ hashes[k:len(hashes) - n + 1 + k]) * _FACTORS[k % 16]
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def _set_id(shingles: np.ndarray) -> int:
    return int((shingles * (shingles | np.uint64(1))).sum().view(np.int64)) ^ len(shingles)


def _mapped(texts: DataFrame, row, schema: str, words: int) -> DataFrame:
    """``row(doc_id, shingles, seen)`` for each text gives columns of output rows. ``seen`` lives as long
    as the task, so that copies within it can be left out."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        seen: set = set()
        for batch in by_steps(batches):
            found = [row(i, shingle_set(t, words), seen) for i, t in
                     zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())]
            found = [f for f in found if f is not None]
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c)) if isinstance(c[0], np.ndarray)
                                       else pa.array(list(itertools.chain(*c))) for c in zip(*found)], names)
    return texts.mapInArrow(run, schema)


def point_of(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in each group, and one bit for each finer group: whether its number of shingles is odd."""
    counts = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS)
    fine = np.bincount((shingles >> np.uint64(12)).astype(np.int64) % FINE_GROUPS, minlength=FINE_GROUPS)
    return counts, np.packbits(fine & 1 == 1)


def sketch_of(shingles: np.ndarray) -> bytes:
    """Like the finer groups of a point, but at least two of them for each shingle, so that the sketches of
    long texts tell as much as those of short ones. It takes a thirtieth of the room of the set."""
    groups = max(FINE_GROUPS, 1 << (2 * len(shingles)).bit_length())
    odd = np.bincount(((shingles >> np.uint64(12)) % np.uint64(groups)).astype(np.int64), minlength=groups) & 1
    return np.packbits(odd == 1).tobytes()


def least_apart(x: bytes, y: bytes) -> int:
    """Lower bound of the number of shingles that only one of two sets has, from their sketches."""
    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum(dtype=np.int64))


def _packed(counts: np.ndarray, odd: np.ndarray) -> bytes:
    """The counts with all their lowest bytes first: the others are mostly zero and compress well."""
    return counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() + odd.tobytes()


def _unpacked(points: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(points.to_pylist()), np.uint8).reshape(-1, 4 * GROUPS + FINE_GROUPS // 8)
    planes = data[:, :4 * GROUPS].reshape(-1, 4, GROUPS)
    return (np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[:, :, 0].astype(np.int64),
            np.ascontiguousarray(data[:, 4 * GROUPS:]).view(np.uint64))


def most_shared(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Upper bound of the overlap of sets, from their points and the sum of their sizes."""
    apart = np.bitwise_count(x[1] ^ y[1]).sum(-1, dtype=np.int64)
    return np.minimum(np.minimum(x[0], y[0]).sum(-1), (sizes - apart) // 2)


def _described(texts: DataFrame, words: int) -> DataFrame:
    """Set id, size, point and sketch of each text. The first row of each step also has ``often``: numbers of
    counters and what to add to them, for shingles that occur more than twice in that step."""
    def run(batches):
        for batch in by_steps(batches):
            sets = [shingle_set(t, words) for t in batch.column("text").to_pylist()]
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            place = (shingles[counts > 2] % np.uint64(COUNTERS)).astype(np.int64)
            often = np.stack([place, counts[counts > 2]]).tobytes()
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([_set_id(s) for s in sets]), pa.array([len(s) for s in sets]),
                 pa.array([_packed(*point_of(s)) for s in sets]), pa.array([sketch_of(s) for s in sets]),
                 pa.array([often] + [None] * (len(sets) - 1), pa.binary())],
                ["doc_id", "set_id", "size", "point", "sketch", "often"])
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, set_id long, size long, point binary, sketch binary, often binary")


def _common(described: DataFrame) -> np.ndarray:
    """How often shingles occur, in a fixed number of counters. Shingles that never repeat within a step
    stay at zero: they are rare enough to start a search."""
    def run(batches):
        for batch in batches:
            for often in batch.column("often").to_pylist():
                place, n = np.frombuffer(often, np.int64).reshape(2, -1)
                yield pa.record_batch([pa.array(place), pa.array(n)], ["place", "n"])
    found = (described.where("often is not null").select("often").mapInArrow(run, "place long, n long")
             .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    counters = np.zeros(COUNTERS, np.uint32)
    counters[found["place"].to_numpy()] = np.minimum(found["n"].to_numpy(), (1 << 20) - 1)
    return counters


def tree_pairs(points: np.ndarray, odd: np.ndarray, sizes: np.ndarray, parts: np.ndarray, percent: int,
               best: int | None = None) -> np.ndarray:
    """Pairs of rows of different ``parts`` whose overlap may reach ``percent`` of their union; with
    ``best``, only so many for each row, those with the highest bound.

    The rows are packed into an R-tree by size; a node keeps its largest counts and its smallest size.
    """
    order = np.lexsort((points.argmax(1), sizes))
    points, odd, sizes, parts = points[order].astype(np.int64), odd[order], sizes[order].astype(np.int64), parts[order]
    levels = [(points, sizes)]
    while len(levels[-1][0]) > FANOUT:
        starts = np.arange(0, len(levels[-1][0]), FANOUT)
        levels.append((np.maximum.reduceat(levels[-1][0], starts), np.minimum.reduceat(levels[-1][1], starts)))
    found = []
    for i in range(len(points)):
        nodes = np.arange(len(levels[-1][0]))
        for depth in range(len(levels) - 1, -1, -1):
            most, least = levels[depth][0][nodes], levels[depth][1][nodes]
            bound = np.minimum(most, points[i]).sum(1)
            nodes = nodes[(100 + percent) * bound >= percent * (sizes[i] + least)]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(levels[depth - 1][0])]
        nodes = nodes[(parts[nodes] != parts[i]) & ((nodes > i) | (best is not None))]
        both = sizes[nodes] + sizes[i]
        bound = most_shared((points[nodes], odd[nodes]), (points[i], odd[i]), both)
        near = (100 + percent) * bound >= percent * both
        nodes, bound = nodes[near], (bound / both)[near]
        if best is not None and len(nodes) > best:
            nodes = nodes[np.argsort(-bound, kind="stable")[:best]]
        found.append(np.stack([np.full(len(nodes), i), nodes], 1))
    return order[np.concatenate(found)]


def _neighbours(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs that follow each other by size among the sets with a common rare shingle."""
    after = Window.partitionBy("token").orderBy("size", "set_id")
    return (shared.select(F.col("set_id").alias("a"), F.lead("set_id").over(after).alias("b"), "size",
                          F.lead("size").over(after).alias("larger"))
            .where(100 * F.col("size") >= percent * F.col("larger")).select("a", "b").distinct())


def _within_bound(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches allow an overlap of ``percent`` of the union."""
    def compare(batches):
        for batch in batches:
            both = batch.column("n").to_numpy() + batch.column("m").to_numpy()
            apart = [least_apart(x, y) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            near = (100 + percent) * ((both - np.array(apart, np.int64)) // 2) >= percent * both
            yield batch.select(["a", "b"]).filter(pa.array(near))
    return (pairs.join(points.select(F.col("set_id").alias("a"), F.col("size").alias("n"), F.col("sketch").alias("x")), "a")
            .join(points.select(F.col("set_id").alias("b"), F.col("size").alias("m"), F.col("sketch").alias("y")), "b")
            .select("a", "b", "n", "m", "x", "y").mapInArrow(compare, "a long, b long"))


def _sets_of(texts: DataFrame, points: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``set_id`` and ``shingles`` of the ``wanted`` set ids, each once.

    One document stands for each set. A filter of fixed size over document ids tells which texts need
    their shingles again, so that the others are neither hashed nor moved.
    """
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(COUNTERS)).cast("int")
    first = points.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    bits = np.zeros(COUNTERS, bool)
    bits[first.select(bucket.alias("bucket")).distinct().toArrow()["bucket"].to_numpy()] = True
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def run(batches):
        for batch in batches:
            b = batch.column("bucket").to_numpy()
            chosen = batch.filter(pa.array((shared.value[b >> 3] >> (7 - (b & 7))) & 1 == 1))
            for step in by_steps(iter([chosen])):
                sets = [shingle_set(t, words) for t in step.column("text").to_pylist()]
                ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
                yield pa.record_batch(
                    [pa.array([_set_id(s) for s in sets]),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                    ["set_id", "shingles"])
    sets = texts.withColumn("bucket", bucket).mapInArrow(run, "set_id long, shingles array<long>")
    return materialize(sets.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")


class Verifier:
    """Verifies pairs of set ids, first on the sketches and then on the sets; reads each set from the texts,
    and tests each pair on its sets, once. ``indexed`` has one sketch for each set id."""

    def __init__(self, texts: DataFrame, points: DataFrame, indexed: DataFrame, words: int, percent: int):
        self.texts, self.points, self.indexed, self.words, self.percent = texts, points, indexed, words, percent
        self.sets = self.tested = None

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b), smaller id first, that overlap in at least ``percent`` of their union. Pairs
        of an earlier call are left out."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if self.tested is not None:
            pairs = pairs.join(self.tested, ["a", "b"], "left_anti")
        pairs = materialize(_within_bound(pairs, self.indexed, self.percent), "new-pairs")
        if self.tested is not None and not pairs.head(1):
            return pairs
        self.tested = pairs if self.tested is None else self.tested.unionAll(pairs)
        used = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        wanted = used
        if self.sets is not None:
            wanted = wanted.join(self.sets.select("set_id"), "set_id", "left_anti")
        wanted = materialize(wanted, "wanted-sets")
        if self.sets is None or wanted.head(1):
            more = _sets_of(self.texts, self.points, wanted, self.words)
            self.sets = more if self.sets is None else self.sets.unionAll(more)
        sets = self.sets.join(used, "set_id", "left_semi")
        shared = F.size(F.array_intersect("x", "y")).cast("long")
        return materialize(
            pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
            .where((100 + self.percent) * shared >= self.percent * (F.size("x").cast("long") + F.size("y")))
            .select("a", "b"), "links")


def components(links: DataFrame) -> DataFrame:
    """``set_id`` and ``part``, the smallest id reachable over ``links`` (a, b), for all linked ids.

    Every step takes the smallest part among a node's neighbours and then that node's own part, so the
    number of steps grows with the logarithm of the longest path.
    """
    both = materialize(links.unionAll(links.select("b", "a")).distinct(), "link-ends")
    parts = materialize(both.groupBy(F.col("a").alias("set_id")).agg(F.min("b").alias("m"))
                        .select("set_id", F.least("set_id", "m").alias("part")), "parts")
    while True:
        near = (both.join(parts.select(F.col("set_id").alias("b"), "part"), "b")
                .groupBy(F.col("a").alias("set_id")).agg(F.min("part").alias("near")))
        step = parts.join(near, "set_id").select("set_id", F.col("part").alias("old"), F.least("part", "near").alias("part"))
        jump = parts.select(F.col("set_id").alias("part"), F.col("part").alias("further"))
        new = materialize(step.join(jump, "part", "left").select(
            "set_id", "old", F.least("part", "further").alias("part")), "parts")
        parts = new.select("set_id", "part")
        if not new.where("old != part").head(1):
            return parts


def _search(shared: DataFrame, parts: DataFrame, points: DataFrame, percent: int, best: int | None) -> DataFrame:
    """Candidate pairs (a, b) of different components, from an R-tree over the sets of each shingle. With
    ``best``, a row of its own names in ``unfinished`` each shingle whose sets may have further pairs."""
    placed = shared.join(parts, "set_id", "left").withColumn("part", F.coalesce("part", "set_id"))
    open_tokens = materialize(placed.groupBy("token").agg(F.min("part").alias("x"), F.max("part").alias("y"))
                              .where("x != y").select("token"), "open-shingles")
    rows = (placed.join(open_tokens, "token", "left_semi").join(points.select("set_id", "point"), "set_id")
            .select("token", "set_id", "size", "part", "point").repartition("token").sortWithinPartitions("token"))

    def run(batches):
        held = None
        for batch in itertools.chain(batches, [None]):
            rows = [b for b in (held, batch) if b is not None and b.num_rows]
            if not rows:
                continue
            rows = pa.Table.from_batches(rows).combine_chunks()
            token = rows["token"].to_numpy()
            cuts = np.append(np.flatnonzero(np.append(True, token[1:] != token[:-1])), len(token))
            held = rows.slice(cuts[-2]).to_batches()[0] if batch is not None else None
            ids, size, part = (rows[c].to_numpy() for c in ("set_id", "size", "part"))
            points, odd = _unpacked(rows["point"])
            found, unfinished = [np.zeros((0, 2), np.int64)], []
            for a, b in zip(cuts[:-1], cuts[1:] if batch is None else cuts[1:-1]):
                pairs = tree_pairs(points[a:b], odd[a:b], size[a:b], part[a:b], percent, best)
                found.append(ids[a:b][pairs].reshape(-1, 2))
                if best is not None and len(pairs) and np.bincount(pairs[:, 0]).max() == best:
                    unfinished.append(token[a])
            pairs = np.unique(np.sort(np.concatenate(found), 1), axis=0)
            none = [None] * len(unfinished)
            yield pa.record_batch([pa.array([*pairs[:, 0].tolist(), *none], pa.int64()),
                                   pa.array([*pairs[:, 1].tolist(), *none], pa.int64()),
                                   pa.array([None] * len(pairs) + unfinished, pa.int64())], ["a", "b", "unfinished"])
    return materialize(rows.mapInArrow(run, "a long, b long, unfinished long").distinct(), "candidates")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents link when their shingle sets overlap in at least ``percent`` of their union; a
    component is all documents reachable over links, named by its smallest id. Null, empty and blank
    texts have no shingles and are their own component, even where an id repeats; rows without an id take
    part, but only name a component that has no id at all.
    """
    texts = text_rows(docs, id_column, text_column)
    kind = texts.schema["doc_id"].dataType.simpleString()

    points = materialize(_described(texts, words), "points")
    common = texts.sparkSession.sparkContext.broadcast(_common(points))
    points = points.drop("often")

    def rarest(_, shingles, seen):
        key, n = _set_id(shingles), len(shingles)
        if not n or key in seen:
            return None
        seen.add(key)
        often = common.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
        some, rare = n + (-percent * n) // 100 + 1, shingles[often == 0]
        # The sets are sorted, so only common shingles need to be put in order.
        first = rare[:some] if len(rare) >= some else shingles[np.argsort(often, kind="stable")[:some]]
        return first.view(np.int64), np.full(len(first), key), np.full(len(first), n, np.int32)
    tokens = _mapped(texts, rarest, "token long, set_id long, size int", words)
    group = Window.partitionBy("token")
    shared = materialize(tokens.withColumn("least", F.min("set_id").over(group)).withColumn("most", F.max("set_id").over(group))
                         .where("least != most").drop("least", "most").distinct(), "shared-shingles")
    # Shingles that the same sets share would only repeat the search.
    groups = shared.groupBy("token").agg(F.bit_xor(F.xxhash64("set_id")).alias("who"), F.count("*").alias("n"))
    shared = materialize(shared.join(groups.groupBy("who", "n").agg(F.min("token").alias("token")).select("token"),
                                     "token", "left_semi"), "search-groups")
    one_point = materialize(points.join(shared.select("set_id").distinct(), "set_id", "left_semi")
                            .groupBy("set_id").agg(*(F.first(c).alias(c) for c in ("size", "point", "sketch"))),
                            "indexed-points")
    verifier = Verifier(texts, points, one_point, words, percent)
    links = verifier.links(_neighbours(shared, percent))
    parts = components(links)
    # Each set is first linked to those that look nearest, which joins most of a group of near copies;
    # the last search takes every pair between the components that are left. Where a search has found all
    # pairs of a shingle's sets, later ones pass it over.
    for best in (2, 2, None):
        found = _search(shared, parts, one_point, percent, best)
        more = verifier.links(found.where("unfinished is null").select("a", "b"))
        if more.head(1):
            links = links.unionAll(more)
            parts = components(links)
        unfinished = found.where("unfinished is not null").select(F.col("unfinished").alias("token"))
        if not unfinished.head(1):
            break
        shared = shared.join(unfinished, "token", "left_semi")

    of_set = points.where("size > 0").join(parts, "set_id", "left").withColumn("part", F.coalesce("part", "set_id"))
    names = materialize(of_set.groupBy("part").agg(F.min("doc_id").alias("component_id")), "components")
    return (of_set.join(names, "part").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
            .unionAll(points.where("size = 0").select("doc_id", "size", "doc_id")))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, that name their component: of each group of linked documents
    the one with the smallest id stays. Of rows that repeat id and text one stays; documents without
    words stay."""
    judged = (similar_documents(docs, words, percent).groupBy(F.col("doc_id").alias("judged_id"))
              .agg(F.count("*").alias("n"), F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays")))
    judged = materialize(judged.where("n > 1 or not stays"), "doubtful-documents")

    def bucket(column):
        return F.pmod(F.xxhash64(column), F.lit(COUNTERS)).alias("bucket")
    # At most COUNTERS rows tell most of the documents that stay, so that these are not moved.
    doubtful = F.broadcast(judged.select(bucket("judged_id")).distinct())
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"),
                       F.xxhash64("text").alias("text_id"), bucket("doc_id"))
    same = Window.partitionBy("id", "text_id").orderBy("text_id")
    first = (rows.join(doubtful, "bucket", "left_semi")
             .join(judged, F.col("id").eqNullSafe(F.col("judged_id")), "left").where("stays is null or stays")
             .withColumn("copy", F.row_number().over(same)).where("copy = 1"))
    return rows.join(doubtful, "bucket", "left_anti").select("doc.*").unionAll(first.select("doc.*"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 85 % of their four-word shingles."""
    return similar_documents(table(spark, folder, "documents"), words=4, percent=85)
