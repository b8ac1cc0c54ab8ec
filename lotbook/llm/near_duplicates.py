"""Near-duplicate documents by a chosen-path set similarity join.

Each document is its set of five-word shingles. Documents with equal sets form
one class. Every class keeps several wide minwise tokens, the first branches of
independent trees, and a signature of short minwise tokens. Classes meet in a
node when they chose the same token; nodes too large for a task branch again on
further tokens. Inside a node, all signatures are compared; members already
joined by pairs of high estimated likeness need no further pairs. The surviving
pairs are confirmed on the full shingle sets, so no false link is reported.
Nodes whose members are not all linked by then are compared again, large ones
piece against piece. In the end, the full sets of members that still have a
possible pair between components are brought together node by node, so that
every possible pair lies in one component or has been confirmed or refuted,
while only members and joining links travel, never all pairs of a group. A pair
is possible if 56 % of its signature tokens are equal; by the binomial
distribution, one link in 800,000 at exactly 75 % likeness has fewer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.components import connected_components
from lotbook.llm.scratch import saved, small_side
from lotbook.llm.words import mix, shingle_hashes, text_chunks

SIMILARITY_PERCENT = 75
ROOT_TOKENS = 8          # four trees of two first branches each
SIGNATURE_TOKENS = 128
NODE_ROWS = 2048         # small enough to compare exhaustively; larger nodes branch
LEVELS = 2               # of further branches; what is still larger is compared in pieces, then piece against piece
NODE_SHINGLES = 1 << 20  # of all full sets that are compared at a time; nodes with more are compared piece against piece
BLOCK_ROWS = 256
FORESTS = 4
CERTAIN, POSSIBLE = 0.88, 0.56   # estimated likeness: joined without further comparison; worth confirming

_draw = np.random.default_rng(20240229)
_ROOTS = _draw.integers(1, 1 << 63, (ROOT_TOKENS, 2), np.uint64) | np.uint64(1)
_TOKENS = _draw.integers(1, 1 << 32, (SIGNATURE_TOKENS, 2), np.uint64).astype(np.uint32) | np.uint32(1)

_SKETCH = "doc_id long, n_shingles long, set_key long, roots array<long>, signature binary"


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for first, end in text_chunks(texts):
            values, owners = shingle_hashes(texts.slice(first, end - first))
            n = np.bincount(owners, minlength=end - first) if len(owners) else np.zeros(end - first, np.int64)
            full = np.flatnonzero(n)
            key = np.zeros(end - first, np.uint64)
            roots = np.zeros((end - first, ROOT_TOKENS), np.uint64)
            tokens = np.zeros((end - first, SIGNATURE_TOKENS), np.uint16)
            if len(full):
                starts = (np.cumsum(n) - n)[full]
                key[full] = mix(np.add.reduceat(mix(values), starts) + n[full].astype(np.uint64))
                for k, (a, b) in enumerate(_ROOTS):
                    roots[full, k] = mix(np.minimum.reduceat(values * a + b, starts) + np.uint64(k))
                short = (values >> np.uint64(32)).astype(np.uint32)
                for k, (a, b) in enumerate(_TOKENS):
                    low = np.minimum.reduceat(short * a + b, starts).astype(np.uint64)
                    tokens[full, k] = mix(low).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, end - first), pa.array(n, pa.int64()), pa.array(key.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, len(n) * ROOT_TOKENS + 1, ROOT_TOKENS, dtype=np.int32),
                                         roots.view(np.int64).ravel()),
                pa.array([row.tobytes() for row in tokens], pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "roots", "signature"])


def _alike_blocks(sizes: np.ndarray, tokens: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Equal signature tokens of all pairs in blocks, with the first members of both sides; 0 where sizes rule a link out."""
    for first in range(0, len(sizes), BLOCK_ROWS):
        for second in range(first, len(sizes), BLOCK_ROWS):
            a, b = slice(first, first + BLOCK_ROWS), slice(second, second + BLOCK_ROWS)
            same = np.zeros((len(sizes[a]), len(sizes[b])), np.int16)
            for token in range(SIGNATURE_TOKENS):
                same += tokens[a, token][:, None] == tokens[b, token][None, :]
            fits = 100 * np.minimum.outer(sizes[a], sizes[b]) >= SIMILARITY_PERCENT * np.maximum.outer(sizes[a], sizes[b])
            alike = np.where(fits, same, 0)
            yield first, second, np.triu(alike, 1) if first == second else alike


def open_pairs(keys: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, components: np.ndarray,
               share: int) -> tuple[np.ndarray, np.ndarray]:
    """Possible pairs of one node between components that are still apart: one in ``share``, and a forest of the likeliest."""
    order = np.argsort(keys)
    keys, sizes, tokens = keys[order], sizes[order], tokens[order]
    group = np.unique(components[order], return_inverse=True)[1]
    pairs, likely = [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)]
    for first, second, alike in _alike_blocks(sizes, tokens) if group.any() else ():
        apart = group[first:first + BLOCK_ROWS][:, None] != group[second:second + BLOCK_ROWS][None, :]
        i, j = np.nonzero((alike >= POSSIBLE * SIGNATURE_TOKENS) & apart)
        pairs.append(np.stack([i + first, j + second], 1))
        likely.append(alike[i, j])
    found = np.concatenate(pairs)
    if share > 1:
        drawn = mix(keys[found[:, 0]].view(np.uint64) ^ mix(keys[found[:, 1]].view(np.uint64))) % np.uint64(share) == 0
        ranked = found[np.argsort(-np.concatenate(likely), kind="stable")]
        found = np.concatenate([found[drawn], *spanning_forests(group, ranked, 1)])
    return keys[found[:, 0]], keys[found[:, 1]]


def node_pairs(keys: np.ndarray, sizes: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of one node that are worth confirming first, as two arrays of keys.

    All members are compared by signature. Members of certain likeness form groups, spanned by one
    pair per joined member. Of the pairs between groups, disjoint forests of the likeliest ones come
    first, so that their number grows with the members, not with their square; ``open_pairs`` gives
    those that are left where groups stay apart.
    """
    order = np.argsort(keys)
    keys, sizes, tokens = keys[order], sizes[order], tokens[order]
    group = np.arange(len(keys))
    sure, unsure, likely = [], [], []
    for first, second, alike in _alike_blocks(sizes, tokens):
        for i in np.flatnonzero((alike >= CERTAIN * SIGNATURE_TOKENS).any(1)):
            for j in np.flatnonzero(alike[i] >= CERTAIN * SIGNATURE_TOKENS) + second:
                if group[first + i] != group[j]:
                    sure.append((first + i, j))
                    group[group == group[j]] = group[first + i]
        i, j = np.nonzero((alike >= POSSIBLE * SIGNATURE_TOKENS)
                          & (group[first:first + BLOCK_ROWS][:, None] != group[second:second + BLOCK_ROWS][None, :]))
        unsure.append(np.stack([i + first, j + second], 1))
        likely.append(alike[i, j])
    order = np.argsort(-np.concatenate(likely), kind="stable")
    pairs = np.concatenate([np.array(sure, np.int64).reshape(-1, 2), *spanning_forests(
        group, np.concatenate(unsure)[order], FORESTS)])
    return keys[pairs[:, 0]], keys[pairs[:, 1]]


def spanning_forests(group: np.ndarray, pairs: np.ndarray, forests: int) -> list[np.ndarray]:
    """Disjoint forests of the first possible pairs, each joining all groups that the pairs left can join."""
    found = []
    for _ in range(forests):
        joined, taken = group.copy(), np.zeros(len(pairs), bool)
        while True:
            ends = joined[pairs]
            open_pairs = np.flatnonzero(ends[:, 0] != ends[:, 1])
            if not len(open_pairs):
                break
            # The first pair of every group; a pair may be the first of both its groups.
            flat, first = ends[open_pairs].ravel(), np.full(len(group), -1)
            first[flat[::-1]] = np.arange(len(flat))[::-1] // 2      # of equal places, the last one written stays
            for k in open_pairs[np.unique(first[first >= 0])]:
                a, b = joined[pairs[k]]
                if a != b:
                    taken[k] = True
                    joined[joined == b] = a
        found.append(pairs[taken])
        pairs = pairs[~taken]
    return found


def few_open_pairs(keys: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, components: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Possible pairs between components, no more than about one and a half times the members."""
    return open_pairs(keys, sizes, tokens, components, max(2, len(keys)))


def open_members(keys: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, components: np.ndarray,
                 nodes: np.ndarray) -> tuple[np.ndarray, ...]:
    """The members of one node that have a possible pair with another component."""
    pairs = open_pairs(keys, sizes, tokens, components, 1)
    found = np.isin(keys, pairs[0]) | np.isin(keys, pairs[1])
    return keys[found], sizes[found], components[found], nodes[found]


def joining_links(keys: np.ndarray, components: np.ndarray, sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Links between the components of one node, found on full sets: as many as it takes to join all that are linked."""
    group, members = np.unique(components, return_inverse=True, return_counts=True)[1:]
    # Members of the largest component come last: among themselves, there is nothing to find.
    order = np.lexsort((keys, group, members[group]))
    keys, group, sets = keys[order], group[order], sets.take(pa.array(order))
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    starts = np.append(0, np.cumsum(sizes))
    values = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    own, found = np.zeros(len(values), bool), []
    for i in range(len(keys) - 1):
        apart = group[i + 1:] != group[i]
        if not apart.any():
            continue
        own[values[starts[i]:starts[i + 1]]] = True
        shared = np.add.reduceat(own[values[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1], dtype=np.int64)
        own[values[starts[i]:starts[i + 1]]] = False
        linked = np.flatnonzero(apart & (100 * shared >= SIMILARITY_PERCENT * (sizes[i] + sizes[i + 1:] - shared))) + i + 1
        for other, k in zip(*np.unique(group[linked], return_index=True)):
            found.append((i, linked[k]))
            group[group == other] = group[i]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return keys[pairs[:, 0]], keys[pairs[:, 1]]


def _column(values: pa.ChunkedArray) -> np.ndarray | pa.ListArray:
    if pa.types.is_binary(values.type):
        return np.frombuffer(b"".join(values.to_pylist()), np.uint16).reshape(len(values), -1)
    return values.combine_chunks() if pa.types.is_list(values.type) else values.to_numpy()


def _by_node(find: Callable[..., tuple[np.ndarray, ...]], columns: list[str], names: list[str]):
    """Calls ``find`` with the columns of one node after the other, and names what it finds.

    Rows come sorted by node; a node may go on in the next batch.
    """
    def compared(rows: pa.Table) -> pa.RecordBatch:
        node = rows.column("node").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(node)) + 1), len(node)]
        values = [_column(rows.column(c)) for c in columns]
        found = [find(*[v[a:b] for v in values]) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([x[k] for x in found] or [np.zeros(0, np.int64)])) for k in range(len(names))], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            node = table.column("node").to_numpy()
            if not len(node):
                continue
            last = int(np.searchsorted(node, node[-1]))
            if last:
                yield compared(table.slice(0, last))
            held = table.slice(last)
        if held is not None and held.num_rows:
            yield compared(held)
    return compare


def _nodes(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``set_key, node, count``: the nodes that fit a task, and those that all branches left too large."""
    members = classes.select("set_key", F.posexplode("roots").alias("at", "token")).select(
        "set_key", F.xxhash64("at", "token").alias("node"))
    sizes = members.groupBy("node").count().where("count > 1")
    members = saved(members.join(sizes, "node")).select("set_key", "node", "count")
    ready = members.where(F.col("count") <= NODE_ROWS)
    large = members.where(F.col("count") > NODE_ROWS)
    for _ in range(LEVELS):
        if large.isEmpty():
            break
        tokens = [F.pmod(F.xxhash64("node", F.lit(k)), F.lit(SIGNATURE_TOKENS)).cast("int") for k in (0, 1)]
        children = large.join(classes.select("set_key", "signature"), "set_key").select("set_key", F.explode(F.array(*[
            F.xxhash64("node", t, F.substring("signature", 2 * t + 1, F.lit(2))) for t in tokens])).alias("node"))
        members = saved(children.join(children.groupBy("node").count().where("count > 1"), "node")).select(
            "set_key", "node", "count")
        ready = ready.unionByName(members.where(F.col("count") <= NODE_ROWS))
        large = members.where(F.col("count") > NODE_ROWS)
    return ready, large


def _compared(nodes: DataFrame, find: Callable[..., tuple[np.ndarray, ...]], columns: list[str], names: list[str]) -> DataFrame:
    """What ``find`` gives for the columns of each node, every row once."""
    return saved(nodes.select("node", *[c for c in columns if c != "node"]).repartition("node").sortWithinPartitions("node")
                 .mapInArrow(_by_node(find, columns, names), ", ".join(f"{n} long" for n in names)).distinct())


def _dealt(large: DataFrame, filled: Column | None = None) -> DataFrame:
    """Adds the number of pieces of each large node, and the piece that a member is in; two pieces fit a task.

    ``filled`` says how many tasks' worth a node holds; without it, its members are counted.
    """
    filled = F.col("count") / NODE_ROWS if filled is None else filled
    return large.withColumn("pieces", F.ceil(2 * filled).cast("int")).withColumn(
        "piece", F.pmod(F.xxhash64("set_key", "node"), F.col("pieces")).cast("int"))


def _every_two_pieces(dealt: DataFrame) -> DataFrame:
    """Nodes of every two pieces of a large node."""
    both = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).where("other <> piece")
    return both.withColumn("node", F.xxhash64("node", F.least("piece", "other"), F.greatest("piece", "other")))


def _still_apart(ready: DataFrame, large: DataFrame, components: DataFrame) -> DataFrame:
    """``set_key, node, component`` of nodes with several components; of large nodes, every two pieces make a node."""
    def labelled(nodes: DataFrame) -> DataFrame:
        x = nodes.join(components, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
        mixed = x.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        return x.join(mixed.select("node"), "node", "left_semi")

    both = _every_two_pieces(_dealt(labelled(large))).select("set_key", "node", "component")
    return labelled(ready.where("count > 2")).select("set_key", "node", "component").unionByName(both)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, texts = batch.column(0), batch.column(1)
        for first, end in text_chunks(texts):
            values, owners = shingle_hashes(texts.slice(first, end - first))
            ends = np.searchsorted(owners, np.arange(end - first + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([keys.slice(first, end - first), pa.ListArray.from_arrays(
                ends, values.view(np.int64))], ["set_key", "shingles"])


def _full_sets(texts: DataFrame, classes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_key, shingles`` of the wanted classes."""
    wanted = wanted.join(classes.select("set_key", "doc_id"), "set_key")
    return saved(texts.join(wanted, "doc_id").select("set_key", "text").mapInArrow(
        _shingle_sets, "set_key long, shingles array<long>").dropDuplicates(["set_key"]))


def _links(texts: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs that share enough of their full shingle sets."""
    sets = _full_sets(texts, classes, pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct())
    both = (pairs.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return saved(both.where(100 * shared >= SIMILARITY_PERCENT * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def _links_between(texts: DataFrame, classes: DataFrame, members: DataFrame) -> DataFrame:
    """Links that join the components of each node's members (``set_key, n_shingles, component, node``)."""
    sets = _full_sets(texts, classes, members.select("set_key").distinct())
    members = members.join(members.groupBy("node").agg(F.sum("n_shingles").alias("held")), "node")
    large = _dealt(members.where(F.col("held") > NODE_SHINGLES), F.col("held") / NODE_SHINGLES)
    columns = ["set_key", "component", "node"]
    nodes = members.where(F.col("held") <= NODE_SHINGLES).select(*columns).unionByName(_every_two_pieces(large).select(*columns))
    return _compared(nodes.join(sets, "set_key"), joining_links, ["set_key", "component", "shingles"], ["a", "b"])


def _components(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """``set_key, component`` of all linked classes."""
    signed = classes.select("set_key", "n_shingles", "signature")
    columns = ["set_key", "n_shingles", "signature"]
    ready, large = _nodes(classes)
    pieces = _dealt(large).select("set_key", F.xxhash64("node", "piece").alias("node"))
    nodes = ready.select("set_key", "node").unionByName(pieces)
    links = _links(texts, classes, _compared(nodes.join(signed, "set_key"), node_pairs, columns, ["a", "b"]))
    components = connected_components(links).withColumnRenamed("id", "set_key")
    for last in (False, True):
        apart = _still_apart(ready, large, components).join(signed, "set_key")
        if last:
            left = _compared(apart, open_members, [*columns, "component", "node"], ["set_key", "n_shingles", "component", "node"])
        else:
            left = _compared(apart, few_open_pairs, [*columns, "component"], ["a", "b"])
        if left.isEmpty():
            break
        found = _links_between(texts, classes, left) if last else _links(texts, classes, left)
        if not found.isEmpty():
            links = links.unionByName(found)
            components = connected_components(links).withColumnRenamed("id", "set_key")
    return components


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``, others ignored).

    ``n_shingles`` counts the distinct five-word shingles (A-Z lower-cased); ``component_id`` is the
    smallest ``doc_id`` that links of at least 75 % shared shingles reach, itself included, and
    ``kept`` marks that document. Null, empty and blank texts have no shingles and stand alone.
    Repeated rows come back as often as they are there; a null ``doc_id`` joins a component only
    through its text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = saved(texts.mapInArrow(_sketches, _SKETCH))
    classes = saved(sketches.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"),
        F.any_value("roots").alias("roots"), F.any_value("signature").alias("signature")))
    reached = _components(texts, classes)
    grouped = classes.select("set_key", "doc_id").join(reached, "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    lowest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(lowest, "component").select("set_key", "component_id")
    found = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    return found.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that remain when one of each near-duplicate group stays, the one with the smallest id.

    Rows without an id stay; of rows with equal id and text, one stays.
    """
    found = saved(near_duplicate_components(docs).select("doc_id", "kept"))
    dropped = saved(found.where("not kept and doc_id is not null").select(F.col("doc_id").alias("_dropped")).distinct())
    left = docs.join(small_side(dropped, 2_000_000), F.col("doc_id") == F.col("_dropped"), "left_anti")
    repeated = found.where("kept").groupBy("doc_id").count().where("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of a table folder."""
    return near_duplicate_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
