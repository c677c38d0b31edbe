"""Link documents whose sets of word n-grams are alike: an exact join by Jaccard similarity.

The join treats sets by size.  Two alike sets share at least two of the lowest-hashed items
of each, so a small set is filed under every pair of its lowest items; few unrelated sets meet
there.  A large set would have too many pairs and is filed under single items.  Their inverted
lists are scanned for sets that meet often enough, and of each set's shared items only the
rarest are followed, as an alike set must be on one of those lists.  The boundary between
small and large is where the rows written are fewest; sets just above it are filed both ways.

Sets that meet form clusters, and only within a cluster are the whole sets compared.  Common
phrases chain ever more unlike sets together as a corpus grows.  The sets of a cluster too large
for a task therefore meet once more, under all their items: most lack the share of common
items that an alike set would have, and fall out.  A cluster is searched breadth first, so a
cluster of copies ends after its first sets, and one still too large is split into pairs of blocks.  Equal sets are joined as one from the
start.  No pair of documents is ever written out.

Words are runs without ASCII white space; A-Z count as a-z.  A text of fewer than ``n`` words
is one n-gram; null, empty and blank texts have none and are alike to nothing.  Repeated rows
are documents of their own.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoledger.llm import graph, textscan
from autoledger.operators.keys import ensure_checkpoint_dir

_LARGEST_SMALL = 200
_NO_ID = -(1 << 63)


def shingle_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Blocks of rows with each row's n-gram hashes, sorted and without repeats."""
    for batch in batches:
        for rows, data, offsets in textscan.blocks(batch):
            data = textscan.lower_ascii(data)
            starts, ends, first = textscan.words(data, offsets)
            words = textscan.mix(textscan.span_hashes(textscan.prefix_hashes(data), starts, ends))
            grams = textscan.windows(words, n)
            sets = []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                own = grams[a : b - n + 1] if b - a >= n else textscan.windows(words[a:b], b - a) if b > a else grams[:0]
                sets.append(np.unique(own))
            yield rows, sets


def _set_id(items: np.ndarray) -> int:
    """One number for the whole set; 0 for the empty one."""
    return int(np.sum(textscan.mix(items), dtype=np.uint64).astype(np.int64)) if len(items) else 0


class Filing:
    """Under which keys a set of ``n`` items is filed, so that alike sets meet.

    ``share`` is the least similarity in hundredths; ``boundary`` the largest small set.
    """

    def __init__(self, share: int, boundary: int = 0) -> None:
        self.share, self.boundary = share, boundary

    def spare(self, n: int) -> int:
        """Items that an alike set may lack."""
        return n - -(-self.share * n // 100)

    def pairs(self, n: int) -> int:
        k = min(self.spare(n) + 2, n)
        return k * (k - 1) // 2

    def singles(self, n: int) -> int:
        return min(self.spare(n) + n // 10 + 1, n)

    def least_met(self, n: int) -> int:
        """Single items under which an alike set of any size is filed too."""
        return self.share * n // 1000 + 1

    def keys(self, items: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Keys, and how many of them an alike set shares."""
        n = len(items)
        if self.share * n <= 100 * self.boundary and n > 1:
            low = textscan.mix(items[: self.spare(n) + 2])
            a, b = np.triu_indices(len(low), 1)
            yield textscan.mix(low[a] + np.uint64(3) * low[b]), 1
        if n > self.boundary:
            yield items[: self.singles(n)], self.least_met(n)

    def cheapest(self, sizes: dict[int, int]) -> Filing:
        """With the boundary for which the sets, given by size, are filed under the fewest keys."""

        def cost(boundary: int) -> int:
            return sum(c * (self.pairs(n) * (self.share * n <= 100 * boundary) + self.singles(n) * (n > boundary)) for n, c in sizes.items())

        return Filing(self.share, min(range(_LARGEST_SMALL), key=cost))


def _described(docs: DataFrame, n: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in shingle_sets(batches, n):
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())], ["doc_id", "text_hash", "set", "size"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(scan, "doc_id long, text_hash long, set long, size long")


def _filed(docs: DataFrame, n: int, filing: Filing) -> DataFrame:
    """Each set's keys; a set that a task has met before is left out."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for _, sets in shingle_sets(batches, n):
            out = []
            for items in sets:
                own = _set_id(items)
                if own not in known:
                    known.add(own)
                    out.extend((keys, own, least) for keys, least in filing.keys(items))
            if out:
                many = [len(k) for k, _, _ in out]
                columns = [np.concatenate([k for k, _, _ in out]).view(np.int64), np.repeat([s for _, s, _ in out], many), np.repeat(np.array([x for _, _, x in out], np.int32), many)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "set", "least"])

    return docs.mapInArrow(scan, "key long, set long, least int")


def _meetings(filed: DataFrame) -> DataFrame:
    """``set`` and ``hub``: each set with others that it may be alike to, by way of one of them."""
    by_key, by_set = Window.partitionBy("key"), Window.partitionBy("set", "least")
    met = (
        filed.repartition("key")
        .groupBy("key", "set", "least")
        .agg(F.lit(1).alias("one"))
        .select("key", "set", "least", F.count("*").over(by_key).alias("many"), F.min("set").over(by_key).alias("hub"), F.max("set").over(by_key).alias("top"))
        .where("hub < top")
    )
    rarest = met.select("set", "hub", "least", F.row_number().over(by_set.orderBy("many", "key")).alias("place"), F.count("*").over(by_set).alias("shared"))
    return rarest.where("place <= shared - least + 1").select("set", "hub").distinct()


def _whole_sets(docs: DataFrame, n: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in shingle_sets(batches, n):
            ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            items = pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64)) if sets else pa.array([], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in sets], pa.int64()), items], ["set", "items"])

    return docs.mapInArrow(scan, "set long, items array<long>")


def linked(sets: list[np.ndarray], share: int) -> np.ndarray:
    """For each set the first one that links of at least ``share`` hundredths lead to."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    root = np.full(n, -1)
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(items, kind="stable")
    lists, members = items[order], owner[order]  # the inverted lists of sets not yet reached
    left = n
    for seed in range(n):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        left -= 1
        ahead = [seed]
        while ahead and left:
            own = sets[ahead.pop()]
            low, high = np.searchsorted(lists, own), np.searchsorted(lists, own, "right")
            many = high - low
            at = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
            common = np.bincount(members[at], minlength=n)
            found = np.flatnonzero((root < 0) & (common > 0) & (100 * common >= share * (len(own) + sizes - common)))
            root[found] = seed
            left -= len(found)
            ahead.extend(found.tolist())
            if len(found) > 0.1 * left:
                open_ = root[members] < 0
                lists, members = lists[open_], members[open_]
        if not left:
            break
    return root


def _apart(members: DataFrame, share: int, most_items: int) -> DataFrame:
    """``members`` (cluster, set and items) with clusters of more than ``most_items`` items taken apart.

    Sets are filed under all their items here.  An alike set has at least ``share`` hundredths
    of them, so no link is lost.
    """
    large = members.groupBy("cluster").agg(F.sum(F.size("items")).alias("_items")).where(F.col("_items") > most_items).select("cluster").checkpoint()
    if large.isEmpty():
        return members
    inside = members.join(large, "cluster", "left_semi").select("set", "items")
    least = F.ceil(F.size("items") * share / 100).cast("int")
    met = _meetings(inside.select(F.explode("items").alias("key"), "set", least.alias("least")))
    clusters = graph.connected_components(met.select(F.col("set").alias("a"), F.col("hub").alias("b")))
    parts = inside.join(clusters.select(F.col("node").alias("set"), F.col("root").alias("cluster")), "set")
    return members.join(large, "cluster", "left_anti").unionByName(parts).checkpoint()


def _links(members: DataFrame, share: int, block_items: int) -> DataFrame:
    """``a`` and ``b`` for links between whole sets, enough to connect what belongs together.

    ``members`` has cluster, set and items; a cluster of more than ``block_items`` items is dealt
    out to blocks, and each two blocks are compared by a task.
    """
    blocks = F.ceil(F.sum("size") / block_items).cast("int")
    parts = members.select("cluster", F.size("items").alias("size")).groupBy("cluster").agg(blocks.alias("blocks"), F.count("*").alias("sets")).where("sets > 1")
    own, other = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"), F.col("other")
    dealt = members.join(parts, "cluster").select("cluster", "set", "items", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("set")
        ids, items = table.column("set").to_numpy(), table.column("items").combine_chunks()
        ends = items.offsets.to_numpy()
        values = items.values.to_numpy().view(np.uint64)
        root = linked([values[a:b] for a, b in zip(ends[:-1], ends[1:])], share)
        some = np.flatnonzero((root >= 0) & (root != np.arange(len(ids))))
        return pa.table({"a": ids[some], "b": ids[root[some]]})

    return dealt.groupBy("cluster", F.least("own", other).alias("first"), F.greatest("own", other).alias("second")).applyInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, n: int, share: int, block_items: int) -> DataFrame:
    """doc_id, text_hash and size of each document, and the root of its component."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    described = _described(texts, n).checkpoint()
    sizes = described.where(F.col("size").between(1, 2 * _LARGEST_SMALL)).groupBy("size").count().collect()  # a row for each size
    filing = Filing(share).cheapest({r["size"]: r["count"] for r in sizes})
    met = _meetings(_filed(texts, n, filing)).checkpoint()
    clusters = graph.connected_components(met.select(F.col("set").alias("a"), F.col("hub").alias("b")))
    members = met.select(F.col("set").alias("node")).distinct().join(clusters, "node").select(F.col("node").alias("set"), F.col("root").alias("cluster"))
    key = F.coalesce("doc_id", F.lit(_NO_ID))
    chosen = described.join(members, "set").groupBy("set").agg(F.min(key).alias("_id")).select("_id").distinct()
    whole = _whole_sets(texts.withColumn("_id", key).join(chosen, "_id", "left_semi").select("text"), n).dropDuplicates(["set"])
    members = _apart(members.join(whole, "set").checkpoint(), share, block_items)
    roots = graph.connected_components(_links(members, share, block_items))
    return described.join(roots.withColumnRenamed("node", "set"), "set", "left").select("doc_id", "text_hash", "size", F.coalesce("root", "set").alias("root"))


def link_documents(docs: DataFrame, n: int = 5, share: int = 80, block_items: int = 4_000_000) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    Two documents are linked if their sets of word ``n``-grams have at least ``share``
    hundredths of their union in common; component_id is the smallest doc_id that links lead
    to, its own included.  Sets are compared in tasks of about ``block_items`` n-grams.
    """
    grouped = _grouped(docs, n, share, block_items)
    least = grouped.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return grouped.join(least, "root", "left").select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))


def one_of_each(docs: DataFrame, n: int = 5, share: int = 80, block_items: int = 4_000_000) -> DataFrame:
    """The documents with one row of each linked group, that of the smallest doc_id.

    Documents without words all stay.
    """
    grouped = _grouped(docs, n, share, block_items)
    first = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    staying = grouped.where("size > 0").groupBy("root").agg(F.min(first).alias("first")).select("first.*", F.lit(True).alias("once"))
    staying = staying.union(grouped.where("size = 0").select(F.lit(False), "doc_id", "text_hash", F.lit(False)).distinct())
    # One set of keys that are never null, for the join and for counting repeats, moves each text only once.
    key = lambda doc: {"_null": doc.isNull(), "_doc": F.coalesce(doc, F.lit(0))}
    staying = staying.withColumns(key(F.col("doc_id"))).select("_null", "_doc", F.col("text_hash").alias("_text"), F.col("once").alias("_once"))
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), docs["doc_id"].cast("long").alias("_id"), F.xxhash64(docs["text"].cast("string")).alias("_text"))
    found = found.withColumns(key(F.col("_id"))).drop("_id").join(staying, ["_null", "_doc", "_text"])
    repeat = F.row_number().over(Window.partitionBy("_null", "_doc", "_text").orderBy("_once"))
    return found.withColumn("_repeat", repeat).where("not _once or _repeat = 1").select("_row.*")
