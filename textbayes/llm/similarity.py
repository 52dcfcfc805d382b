"""Near-duplicate documents: an exact Jaccard join on sets of word n-grams.

Two documents link when their sets of shingles (runs of ``length`` words) overlap
by ``percent`` or more; four words and 85 percent unless the caller says otherwise.
Documents connected by links form a component.

1. Equal sets are one node, known by a hash of the set.
2. A linked pair differs in at most T shingles, T following from its size. So if
   the shingles are dealt to T + 1 parts by hash, the pair has a part in common.
   Nodes that share a part are neighbours; what is connected by neighbourhood
   is a cluster, and every link lies inside a cluster.
3. Inside a cluster, shingles are counted in 128 groups. The count vectors are the
   points of an R-tree, whose boxes bound how many shingles a node can share with
   anything inside: the summed minima of its counts and the box's largest ones.
   Only the counts are sent to where nodes meet. The texts of nodes with a partner
   that survives are fetched, and the pairs verified on the sets. Nodes already
   connected need no further check.

Large clusters are cut into blocks by set size. Each block also gets the cluster's
first nodes, which connects groups of near copies across blocks. Afterwards, nodes
outside their cluster's main component are cut into chunks the same way, and each
chunk meets the blocks whose sizes it can link with, one block at a time.

Odd input: null and empty texts have an empty set, link with nothing and are
components of their own; a text shorter than a shingle is one shingle;
repeated rows are exact copies; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textbayes.llm.components import connected_components
from textbayes.llm.text import table
from textbayes.llm.wordcodes import cuts_of, mix, pack, pieces, shingles_of, unpack, words_of
from textbayes.session import cut_lineage

SHINGLE = 4
PERCENT = 85
GROUPS = 128
# Counts of longer sets may not fit; they are always verified.
COUNTED = (1 << 16) - 1
# Codes are gathered in ranges, each of about this many shingles of text.
RANGES = 64
RANGE_SHINGLES = 5_000_000
BLOCK = 3000
SHARED = 16
LEAF = 32
# In a block, a set of so many shingles weighs as much as two very small ones.
LONG = 1000
# Documents that must hold a shingle to make it common, and how many are listed.
COMMON = 64
COMMON_LISTED = 1 << 21
# Common shingles are known by the upper 40 bits of their codes.
HEAD = np.uint64(0xFFFFFFFFFF000000)


def _sets(texts: list, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds and sorted distinct shingle codes of each text."""
    owners, codes = shingles_of(words_of(texts), length)
    order = np.lexsort((codes, owners))
    owners, codes = owners[order], codes[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])
    owners, codes = owners[new], codes[new]
    return np.searchsorted(owners, np.arange(len(texts) + 1)), codes


def _keys(bounds: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A hash of each set (0 for an empty one)."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def most_different(smaller: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles in which linked sets can differ if the smaller has ``smaller``."""
    larger = smaller * 100 // percent
    return (smaller + larger) * (100 - percent) // (100 + percent)


def _levels(percent: int) -> np.ndarray:
    """Set sizes at which a new level begins; linked sets lie on one level or on two that follow each other."""
    levels = [1]
    while levels[-1] < 1 << 40:
        levels.append(levels[-1] * 100 // percent + 1)
    return np.array(levels, dtype=np.int64)


def _parts(bounds: np.ndarray, codes: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the set, signature) of the parts of all sets.

    A set is dealt to parts on its own level, where it meets larger partners,
    and on the level below, where it meets smaller ones. There are spare parts,
    and a set keeps as many as if there were none: those with the most shingles
    that are not ``common``, then the fullest. This ranking follows from what a
    part holds. So the best part that a linked pair has in common ranks below
    differing parts only, which are too few to push it out: both sets keep it.
    Unrelated sets, which share a passage or a stray shingle, seldom meet.
    """
    levels, sizes = _levels(percent), np.diff(bounds)
    own = np.searchsorted(levels, sizes, side="right") - 1
    rare = ~_listed(codes, common)
    out = []
    for down in (0, 1):
        level = own - down
        sets = np.flatnonzero((sizes > 0) & (level >= 0))
        level, lengths = level[sets], sizes[sets]
        different = most_different(levels[level + 1] - 1, percent)
        # Sets that may not differ at all are equal, and equal sets are one node.
        sets, level, lengths, different = (x[different > 0] for x in (sets, level, lengths, different))
        n_parts = different + 1 + 3 + different // 6
        first = np.cumsum(n_parts) - n_parts
        at = np.repeat(bounds[sets] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        picked = codes[at]
        slot = np.repeat(first, lengths) + ((picked >> np.uint64(20)) % np.repeat(n_parts, lengths).astype(np.uint64)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(picked[order]), dtype=np.uint64)])
        filled = np.bincount(slot, minlength=n_parts.sum())
        ends = np.cumsum(filled)
        content = sums[ends] - sums[ends - filled]
        owner = np.repeat(np.arange(len(sets)), n_parts)
        number = np.arange(len(content)) - first[owner]
        place = mix((level[owner] * 100_000_007 + number).astype(np.uint64) + np.uint64(1))
        signature = mix(content + place)
        unusual = np.bincount(slot[rare[at]], minlength=n_parts.sum())
        # Parts of a set stay side by side, so a part's rank takes the place of its number.
        best = np.lexsort((signature, -filled, -unusual, owner))[number <= different[owner]]
        out.append((sets[owner[best]], signature[best]))
    return np.concatenate([o[0] for o in out]), np.concatenate([o[1] for o in out])


def common_shingles(documents: DataFrame, length: int, ranges: int = RANGES, at_least: int = COMMON) -> np.ndarray:
    """Sorted heads of the shingles that many documents hold, counted over all documents.

    Of a very long list, the most frequent ones are returned. Any choice gives
    the same links; this one keeps unrelated documents from meeting in passages
    that many share.
    """

    def gather(batches):
        for batch in batches:
            values = batch["text"].tolist()
            for first, last in pieces(values):
                heads = np.sort(_sets(values[first:last], length)[1] & HEAD)
                cuts = cuts_of(heads, ranges)
                rows = [(k, pack(heads[cuts[k] : cuts[k + 1]])) for k in range(ranges) if cuts[k] < cuts[k + 1]]
                yield pd.DataFrame(rows, columns=["range", "heads"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        heads, n = np.unique(np.concatenate([unpack(x) for x in rows["heads"]]), return_counts=True)
        heads, n = heads[n >= at_least], n[n >= at_least]
        most = np.argsort(-n, kind="stable")[: max(1, COMMON_LISTED // ranges)]
        return pd.DataFrame({"heads": [heads[most].tobytes()]})

    gathered = documents.select("text").where("text is not null").mapInPandas(gather, "range int, heads binary")
    found = gathered.groupBy("range").applyInPandas(count, "heads binary").collect()
    return np.sort(np.frombuffer(b"".join(bytes(r["heads"]) for r in found), np.uint64))


def _listed(codes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Which of the codes are common."""
    if not len(common):
        return np.zeros(len(codes), dtype=bool)
    heads = codes & HEAD
    return common[np.minimum(np.searchsorted(common, heads), len(common) - 1)] == heads


def _signatures(length: int, percent: int, ranges: int, common: np.ndarray):
    """Per batch of texts: signatures by range, with the nodes that have them."""

    def run(batches):
        done: set[int] = set()
        for batch in batches:
            texts, nodes, signatures = batch["text"].tolist(), [], []
            for first, last in pieces(texts):
                bounds, codes = _sets(texts[first:last], length)
                keys = _keys(bounds, codes)
                owners, found = _parts(bounds, codes, common, percent)
                # Of the copies that one task meets, only the first is dealt out.
                new = np.zeros(len(keys), dtype=bool)
                for i, key in enumerate(keys.tolist()):
                    new[i] = key not in done
                    done.add(key)
                nodes.append(keys[owners[new[owners]]])
                signatures.append(found[new[owners]])
            if not nodes:
                continue
            node, signature = np.concatenate(nodes), np.concatenate(signatures)
            order = np.argsort(signature)
            node, signature = node[order], signature[order]
            cuts = cuts_of(signature, ranges)
            rows = []
            for k in range(ranges):
                part = slice(cuts[k], cuts[k + 1])
                if cuts[k] < cuts[k + 1]:
                    named, index = np.unique(node[part], return_inverse=True)
                    rows.append((k, pack(signature[part]), named.tobytes(), index.astype(np.uint16 if len(named) < 1 << 16 else np.uint32).tobytes()))
            yield pd.DataFrame(rows, columns=["range", "signatures", "nodes", "index"])

    return run


def _neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """Edges from every node to the smallest one that shares a signature with it."""
    signatures, nodes = [], []
    for packed, named, index in zip(rows["signatures"], rows["nodes"], rows["index"]):
        signatures.append(unpack(packed))
        kind = np.uint16 if len(index) == 2 * len(signatures[-1]) else np.uint32
        nodes.append(np.frombuffer(named, np.int64)[np.frombuffer(index, kind)])
    signature, node = np.concatenate(signatures), np.concatenate(nodes)
    order = np.lexsort((node, signature))
    signature, node = signature[order], node[order]
    begins = np.append(True, signature[1:] != signature[:-1])
    smallest = node[begins][np.cumsum(begins) - 1]
    edge = node != smallest
    pairs = pd.DataFrame({"a": node[edge], "b": smallest[edge]})
    return pairs.drop_duplicates()


class _Forest:
    """Which nodes are connected so far."""

    def __init__(self, labels: np.ndarray):
        self.label = np.unique(labels, return_inverse=True)[1]

    def connect(self, a: int, b: int) -> None:
        self.label[self.label == self.label[a]] = self.label[b]


def _counts(bounds: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """How many shingles of each set fall into each group."""
    sizes = np.diff(bounds)
    place = np.repeat(np.arange(len(sizes)), sizes) * GROUPS + ((codes >> np.uint64(8)) % np.uint64(GROUPS)).astype(np.int64)
    return np.bincount(place, minlength=len(sizes) * GROUPS).reshape(-1, GROUPS).astype(np.int32)


class _Tree:
    """Count vectors of sets ordered by size, as leaves of an R-tree.

    Leaves are runs of sets; a leaf's box is the largest count in each group.
    """

    def __init__(self, sizes: np.ndarray, counts: np.ndarray, percent: int):
        self.sizes, self.counts, self.percent = sizes, counts, percent
        self.boxes = np.maximum.reduceat(counts, np.arange(0, len(sizes), LEAF))

    def partners(self, i: int, other: np.ndarray) -> np.ndarray:
        """The ``other`` sets before the ``i``-th that share enough with it, by their counts."""
        sizes, counts, percent = self.sizes, self.counts, self.percent
        # Partners are smaller or equal, and at least ``percent`` of the size.
        low = int(np.searchsorted(sizes, -(-sizes[i] * percent // 100)))
        if low >= i:
            return np.empty(0, np.int64)
        needed = -(-percent * (sizes[i] + sizes[low]) // (100 + percent))
        leaves = np.arange(low // LEAF, (i - 1) // LEAF + 1)
        leaves = leaves[np.minimum(self.boxes[leaves], counts[i]).sum(axis=1) >= needed]
        near = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        near = near[(near >= low) & (near < i)]
        near = near[other[near]]
        shared = np.minimum(counts[near], counts[i]).sum(axis=1)
        return near[shared * (100 + percent) >= percent * (sizes[near] + sizes[i])]


def _links(bounds: np.ndarray, codes: np.ndarray, labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect sets with different labels, found through an R-tree of count vectors.

    The sets must be ordered by size.
    """
    sizes = np.diff(bounds)
    tree = _Tree(sizes, _counts(bounds, codes), percent)
    forest, links = _Forest(labels), []
    for i in range(1, len(sizes)):
        near = tree.partners(i, forest.label != forest.label[i])
        mine = codes[bounds[i] : bounds[i + 1]]
        for j in near.tolist():
            if forest.label[i] != forest.label[j]:
                other = codes[bounds[j] : bounds[j + 1]]
                at = np.minimum(np.searchsorted(mine, other), len(mine) - 1)
                same = int((mine[at] == other).sum())
                if 100 * same >= percent * (len(mine) + len(other) - same):
                    links.append((i, j))
                    forest.connect(i, j)
    return links


def _with_partner(percent: int):
    """Per task: the nodes of each of its blocks that may link with another one there, by their counts."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in rows.groupby(["cluster", "block"]):
            block = block.drop_duplicates("node").sort_values(["size", "node"])
            sizes, labels = block["size"].to_numpy(), block["label"].to_numpy()
            counts = np.frombuffer(b"".join(block["counts"]), np.uint16).reshape(-1, GROUPS)
            tree, kept = _Tree(sizes, counts, percent), sizes > COUNTED
            for i in range(1, len(sizes)):
                near = tree.partners(i, labels != labels[i])
                kept[near] = True
                kept[i] |= len(near) > 0
            found.append(block.loc[kept, ["cluster", "block", "node"]])
        return pd.concat(found)

    return run


def _verify(length: int, percent: int):
    """Per task: links inside each of its blocks."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in rows.groupby(["cluster", "block"]):
            block = block.drop_duplicates("node").sort_values(["size", "node"])
            texts, sets = block["text"].tolist(), []
            for first, last in pieces(texts):
                bounds, codes = _sets(texts[first:last], length)
                sets += [codes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            node = block["node"].to_numpy()
            found += [(node[i], node[j]) for i, j in _links(bounds, np.concatenate(sets), block["label"].to_numpy(), percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _verified(documents: DataFrame, placed: DataFrame, task: Column, length: int, percent: int) -> DataFrame:
    """Links among nodes placed as (doc_id, text_code, node, size, counts, cluster, block, label)."""
    counted = placed.select("node", "size", "counts", "cluster", "block", "label").groupBy(task.alias("task"))
    survivors = cut_lineage(counted.applyInPandas(_with_partner(percent), "cluster bigint, block bigint, node bigint"), "candidates")
    placed = placed.drop("counts").join(survivors, ["cluster", "block", "node"], "left_semi")
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_code"), "text").where("text is not null")
    same = texts["doc_id"].eqNullSafe(placed["doc_id"]) & (texts["text_code"] == placed["text_code"])
    rows = placed.join(texts, same).select("node", "size", "cluster", "block", "label", "text")
    return cut_lineage(rows.groupBy(task.alias("task")).applyInPandas(_verify(length, percent), "a bigint, b bigint"), "links")


def _by_size(nodes: DataFrame, block: int, name: str) -> DataFrame:
    """Number each cluster's nodes by size into blocks of up to about ``block`` nodes, fewer if they are long."""
    weight = F.col("size") + LONG
    sizes = nodes.groupBy("cluster", "size").agg(F.count("*").alias("_n"))
    upto = F.sum(F.col("_n") * weight).over(Window.partitionBy("cluster").orderBy("size"))
    sizes = sizes.withColumn("_before", upto - F.col("_n") * weight)
    place = F.col("_before") + F.pmod(F.xxhash64("node"), "_n") * weight
    return nodes.join(sizes, ["cluster", "size"]).withColumn(name, F.floor(place / (block * LONG))).drop("_n", "_before")


def _spans(nodes: DataFrame, name: str) -> DataFrame:
    """Smallest and largest set of every block."""
    return nodes.groupBy("cluster", name).agg(F.min("size").alias(f"{name}_low"), F.max("size").alias(f"{name}_high"))


def _meetings(nodes: DataFrame, outside: DataFrame, percent: int, block: int) -> DataFrame:
    """``nodes`` and the ones ``outside`` placed so that each of the latter meets all it can link with.

    A place holds nodes of one block and one chunk of the nodes outside.
    """
    chunks = cut_lineage(_by_size(outside, block, "chunk"), "chunks")
    can_link = (F.col("chunk_high") * 100 >= F.col("block_low") * percent) & (F.col("block_high") * 100 >= F.col("chunk_low") * percent)
    pairs = cut_lineage(_spans(nodes, "block").join(_spans(chunks, "chunk"), "cluster").where(can_link), "pairs")

    def sent(rows: DataFrame, own: str, other: str) -> DataFrame:
        near = (F.col("size") * 100 >= F.col(f"{other}_low") * percent) & (F.col(f"{other}_high") * 100 >= F.col("size") * percent)
        place = F.shiftleft("block", 31) + F.col("chunk")
        return rows.join(pairs, ["cluster", own]).where(near).withColumn("block", place).select(nodes.columns)

    return sent(nodes, "block", "chunk").unionByName(sent(chunks.drop("block"), "chunk", "block"))


def ranges_for(sets: DataFrame) -> int:
    """How many ranges keep what one task gathers bounded, however large the collection."""
    shingles = sets.agg(F.sum("size").alias("n")).first()["n"] or 0
    return max(RANGES, -(-shingles // RANGE_SHINGLES))


def find_links(documents: DataFrame, sets: DataFrame, length: int, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """(node, component) of all nodes that are linked with another one.

    ``sets`` has (doc_id, text_code, size, node, counts) of every document.
    """
    ranges = ranges_for(sets)
    signed = documents.select("text").where("text is not null").mapInPandas(
        _signatures(length, percent, ranges, common_shingles(documents, length, ranges)), "range int, signatures binary, nodes binary, index binary"
    )
    neighbours = cut_lineage(signed.groupBy("range").applyInPandas(_neighbours, "a bigint, b bigint"), "neighbours")
    clusters = connected_components(neighbours).withColumnRenamed("component", "cluster")
    one_each = sets.where("size > 0").groupBy("node").agg(F.min(F.struct("doc_id", "text_code", "size", "counts")).alias("first")).select("node", "first.*")
    nodes = cut_lineage(_by_size(clusters.join(one_each, "node"), block, "block"), "nodes")
    weight = nodes.agg(F.sum(F.col("size") + LONG).alias("all")).first()["all"] or 0
    tasks = max(1, 2 * weight // (block * LONG)) * 4
    place = F.xxhash64("cluster", "block")

    large = nodes.join(nodes.where("block > 0").select("cluster").distinct(), "cluster", "left_semi")
    first = large.groupBy("cluster", F.pmod("node", F.lit(SHARED)).alias("s")).agg(F.min("node").alias("node")).select("cluster", "node")
    shared = large.join(first, ["cluster", "node"], "left_semi").drop("block").join(large.select("cluster", "block").distinct(), "cluster")
    found = _verified(documents, nodes.unionByName(shared).withColumn("label", F.col("node")), F.pmod(place, F.lit(tasks)), length, percent)
    components = connected_components(found)
    if large.isEmpty():
        return components

    labelled = large.join(components, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    sizes = labelled.groupBy("cluster", "label").agg(F.count("*").alias("n"))
    main = sizes.groupBy("cluster").agg(F.max(F.struct("n", "label")).alias("main")).select("cluster", "main.label")
    outside = labelled.join(main, ["cluster", "label"], "left_anti")
    across = _verified(documents, _meetings(labelled, outside, percent, block), place, length, percent)
    return connected_components(found.unionByName(across))


def measured_sets(documents: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_code, size, node, counts): size, hash and group counts of every document's shingle set."""

    @F.pandas_udf("size bigint, node bigint, counts binary")
    def measure(texts: pd.Series) -> pd.DataFrame:
        values, found = texts.tolist(), []
        for first, last in pieces(values):
            bounds, codes = _sets(values[first:last], length)
            counts = [row.tobytes() for row in np.minimum(_counts(bounds, codes), COUNTED).astype(np.uint16)]
            found.append(pd.DataFrame({"size": np.diff(bounds), "node": _keys(bounds, codes), "counts": counts}))
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"size": [], "node": [], "counts": []})

    return documents.select("doc_id", F.xxhash64("text").alias("text_code"), measure("text").alias("_set")).select("doc_id", "text_code", "_set.*")


def _assigned(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """(doc_id, text_code, size, component) of every document; an empty set has no component."""
    sets = cut_lineage(measured_sets(documents, length), "sets")
    own = sets.join(find_links(documents, sets, length, percent), "node", "left")
    component = F.when(F.col("size") > 0, F.coalesce("component", "node"))
    return own.select("doc_id", "text_code", "size", component.alias("component"))


def components(documents: DataFrame, length: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``component_id`` is the smallest doc_id that can be reached by links.
    """
    own = _assigned(documents, length, percent)
    smallest = own.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    with_set = own.where("size > 0").join(smallest, "component").select("doc_id", "size", "component_id")
    alone = own.where("size = 0").select("doc_id", "size", F.col("doc_id").alias("component_id"))
    return with_set.unionByName(alone).withColumnRenamed("size", "n_shingles")


def one_of_each(documents: DataFrame, length: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents that stand for their component, with all their columns.

    A document is known by its id and text together, as ids may be null or
    repeated. Rows that repeat both stay one row.
    """
    own = _assigned(documents, length, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_code")).alias("first")
    with_set = own.where("size > 0").groupBy("component").agg(first).select("first.doc_id", "first.text_code")
    kept = with_set.unionByName(own.where("size = 0").select("doc_id", "text_code").distinct()).toDF("_kept_id", "_kept_text")
    coded = documents.withColumn("_text_code", F.xxhash64("text"))
    same = coded["doc_id"].eqNullSafe(kept["_kept_id"]) & (coded["_text_code"] == kept["_kept_text"])
    return coded.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_code"]).drop("_text_code")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return components(table(spark, tables_dir, "documents"))
