"""Near-duplicate texts: chosen-path similarity join of word-shingle sets.

Every text becomes its set of word shingles, and the set a row of minwise
tokens. Texts with equal tokens at a tree's first coordinate share a node. Small
nodes are compared exhaustively by their tokens. A large node compares its
members with one of them, lets those close to it go, and branches the others by
a further chosen token, so a tree never holds a text more than once at a depth.
Several independent trees bring the recall to the target. What they find are
candidate groups; links are then confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrecs.llm.arrow_groups import list_values, ragged, sorted_runs
from courtrecs.llm.arrow_text import FOLDED_WORDS, hashes, mix, set_batches, text_slices, words
from courtrecs.operators.components import connected_components
from courtrecs.session import shared_root

# A pair of similarity 0.8 misses all eight trees' first nodes once in 390,000 times.
TREES = 8
TOKENS = 64
SMALL_NODE = 100
MAX_DEPTH = 8
# Shares of equal tokens: near enough to be a candidate; to leave a large node together with
# its chosen member; and to be a candidate there, wide enough to take in every partner of a leaver.
CANDIDATE, LEAVES, AROUND = 0.55, 0.75, 0.3
# What a block of a large group holds; a task compares two of them.
BLOCK_TEXTS, BLOCK_SHINGLES = 2048, 1 << 19

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, TREES + TOKENS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row of a slice."""
    starts, first = words(data, offsets)
    names = hashes(data, starts, FOLDED_WORDS)
    shingles = names[: max(0, len(names) - size + 1)].copy()
    for k in range(1, size):
        shingles = mix(shingles) + names[k : k + len(shingles)]
    shingles = mix(shingles)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            yield np.unique(shingles[a : b - size + 1])
        elif b > a:
            short = names[a : a + 1]
            for k in range(a + 1, b):
                short = mix(short) + names[k : k + 1]
            yield mix(short + np.uint64(b - a))
        else:
            yield shingles[:0]


def _describe(size: int):
    def run(batches):
        for batch in batches:
            n, keys, marks = [], [], []
            for _, data, offsets in text_slices(batch.column("text")):
                for shingles in shingle_sets(data, offsets, size):
                    n.append(len(shingles))
                    keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                    least = np.full(len(_SEEDS), np.uint64(0))
                    for at in range(0, len(shingles), 4096):
                        part = np.multiply.outer(_SEEDS, shingles[at : at + 4096])
                        part = part.min(axis=1)
                        least = np.minimum(least, part) if at else part
                    marks.append(least)
            marks = mix(np.array(marks, dtype=np.uint64).reshape(len(n), -1))
            roots, tokens = marks[:, :TREES].view(np.int64), marks[:, TREES:].astype(np.uint16).view(np.int16)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n, pa.int64()),
                    pa.array(keys, pa.binary()),
                    ragged(roots.ravel(), np.full(len(n), TREES), pa.int64()),
                    ragged(tokens.ravel(), np.full(len(n), TOKENS), pa.int16()),
                ],
                ["doc_id", "n_shingles", "set_key", "roots", "tokens"],
            )

    return run


def _small_nodes(batches):
    """Candidate links within small nodes, as few as keep each group of candidates together."""
    for table, cuts in sorted_runs(batches, "node"):
        ids, tokens = table.column("id").to_numpy(), list_values(table.column("tokens"), np.int16)
        a, b = [], []
        for i, j in zip(cuts[:-1], cuts[1:]):
            rest = np.arange(i, j)
            while len(rest):
                group, rest = rest[:1], rest[1:]
                while len(group) and len(rest):
                    near = (tokens[rest] == tokens[group[0]]).mean(axis=1) >= CANDIDATE
                    a.extend([ids[group[0]]] * int(near.sum()))
                    b.extend(ids[rest[near]])
                    group, rest = np.r_[group[1:], rest[near]], rest[~near]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def spread(members: DataFrame, group: str) -> DataFrame:
    """Deal the rows of ``members(id, blocks, ...)`` so that any two of a group meet, but no task gets a large group whole.

    Each pair of a group's blocks becomes a group of its own, numbered anew in the column ``group``.
    """
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != block)
    pairs = F.transform(others, lambda b: F.xxhash64(group, F.least(b, block), F.greatest(b, block)))
    own = F.when(F.col("blocks") > 1, pairs).otherwise(F.array(F.col(group)))
    return members.withColumn("pair", F.explode(own)).drop(group, "blocks").withColumnRenamed("pair", group)


def _compare_nodes(members: DataFrame) -> DataFrame:
    """Candidate links within the nodes of ``members(node, id, tokens)``."""
    dealt = members.select("node", "id", "tokens").repartition("node").sortWithinPartitions("node")
    return dealt.mapInArrow(_small_nodes, "a long, b long")


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that hold every pair of similar sets in one group; ``sets`` has id, roots and tokens.

    Members of large nodes take their tokens along as they branch, so a further depth reads only what the last one has left.
    """
    paths = [F.xxhash64(F.lit(t), F.col("roots")[t]) for t in range(TREES)]
    nodes = sets.select("id", F.explode(F.array(*paths)).alias("node"))
    sizes = nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    sized = nodes.join(sizes, "node").join(sets.select("id", "tokens"), "id")
    links = _compare_nodes(sized.where(F.col("n") <= SMALL_NODE))

    left = sized.where(F.col("n") > SMALL_NODE).select("node", "id", "tokens").checkpoint()
    small, wide = [], []
    same = F.aggregate(F.zip_with("tokens", "chosen.tokens", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    at = F.pmod(F.xxhash64("node"), F.lit(TOKENS)).cast("int")
    for _ in range(MAX_DEPTH):
        if left.isEmpty():
            break
        chosen = left.groupBy("node").agg(F.count("*").alias("n"), F.min(F.struct("id", "tokens")).alias("chosen")).where("n > 1")
        near = F.when(F.col("n") > SMALL_NODE, same / TOKENS)  # null in small nodes
        members = left.join(chosen, "node").select("node", "id", "tokens", F.col("chosen.id").alias("chosen"), near.alias("near"))
        members = members.checkpoint()
        small.append(members.where("near is null").select("node", "id", "tokens"))
        others = members.where("id <> chosen")
        wide.append(others.where(F.col("near") >= AROUND).select("id", "chosen"))
        left = others.where(F.col("near") < LEAVES).select(F.xxhash64("node", F.get("tokens", at)).alias("node"), "id", "tokens")
    else:  # whatever is left at the last depth is compared exhaustively
        blocks = left.groupBy("node").agg(F.count("*").alias("n"), F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks")).where("n > 1")
        links = links.union(_compare_nodes(spread(left.join(blocks.drop("n"), "node"), "node")))
    if small:
        # Few rows are left at most depths, so the parts of all are read by as many tasks as those of one.
        parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        small, wide = (reduce(DataFrame.union, x).coalesce(parts) for x in (small, wide))
        links = links.union(wide).union(_compare_nodes(small))
    return links


def links_in_large_groups(members: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that hold every pair of similar sets of a large group together; ``members`` has part, id and tokens.

    Texts that share boilerplate reach each other over wide candidates, though few are near copies. Only
    those with three equal tokens in a row of places are compared by all tokens. A pair of similarity 0.8 misses all
    rows once in three million times.
    """
    rows = [F.xxhash64("part", F.lit(k), *[F.col("tokens")[k + i] for i in range(3)]) for k in range(0, TOKENS - 2, 3)]
    nodes = members.select("id", "tokens", F.explode(F.array(*rows)).alias("node"))
    sizes = nodes.groupBy("node").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    return _compare_nodes(spread(nodes.join(sizes.drop("n"), "node"), "node"))


def with_blocks(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``(part, id, blocks)``: the group of each text, and how many blocks its full sets fill."""
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    groups = groups.withColumnRenamed("component", "part")
    sizes = groups.join(sets.select("id", "n_shingles"), "id").groupBy("part").agg(blocks.alias("blocks"))
    return groups.join(sizes, "part").select("part", "id", "blocks")


def link_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches over links of at least ``percent`` similarity.

    A set that has been reached is compared only with those that have not, so a
    group of near copies costs little more than one pass.
    """
    sizes = np.array([len(s) for s in sets])
    _, names = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)]
    marked = np.zeros(int(names.max()) + 1, dtype=np.int32)
    label = np.full(len(sets), -1)
    left = np.arange(len(sets))
    while len(left):
        root, left = left[0], left[1:]
        label[root] = root
        queue = [root]
        flat = None
        while queue and len(left):
            x = queue.pop()
            if flat is None:
                flat = np.concatenate([names[starts[i] : starts[i + 1]] for i in left])
                cuts = np.r_[0, np.cumsum(sizes[left])[:-1]]
            own = names[starts[x] : starts[x + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[flat], cuts)
            marked[own] = 0
            linked = 100 * common >= percent * (sizes[left] + sizes[x] - common)
            if linked.any():
                label[left[linked]] = root
                queue.extend(left[linked])
                left, flat = left[~linked], None
    return label


def _full_sets(size: int):
    def run(batches):
        for batch in batches:
            sets = [s.tobytes() for _, d, o in text_slices(batch.column("text")) for s in shingle_sets(d, o, size)]
            groups = [batch.column(c) for c in ("part", "blocks", "id")]
            yield pa.RecordBatch.from_arrays([*groups, pa.array(sets, pa.binary())], ["part", "blocks", "id", "shingles"])

    return run


def _confirm(percent: int):
    def run(batches):
        for table, cuts in sorted_runs(batches, "part"):
            ids, sets = table.column("id").to_numpy(), table.column("shingles")
            linked = ids.copy()
            for i, j in zip(cuts[:-1], cuts[1:]):
                order = i + np.argsort(ids[i:j])
                own = [np.frombuffer(sets[int(k)].as_buffer(), np.uint64) for k in order]
                linked[order] = ids[order][link_groups(own, percent)]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked)], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the texts of ``docs(doc_id, text)`` by word-shingle similarity.

    Two texts are linked if their sets of ``shingle_words``-word shingles share
    at least ``percent`` % of their union. A text with fewer words is one
    shingle; an empty or null text has none and is linked with nothing. Returns
    for each row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links, its own included) and ``kept`` (whether that is
    the row itself). Rows that repeat a doc_id are described each by its text; a null
    doc_id stays alone, with a null component, and is kept. Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    set_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, set_key binary, roots array<long>, tokens array<short>"
    described = texts.mapInArrow(_describe(shingle_words), schema).checkpoint()

    # Texts with equal sets are one: the smallest doc_id stands for all.
    usable = described.where("doc_id is not null and set_key is not null")
    classes = usable.groupBy("set_key").agg(F.min("doc_id").alias("id"))
    chosen = classes.join(usable, (classes.id == usable.doc_id) & (classes.set_key == usable.set_key))
    sets = chosen.select("id", "n_shingles", "roots", "tokens").dropDuplicates(["id"]).checkpoint()

    groups = with_blocks(connected_components(candidate_links(sets)), sets).checkpoint()
    large = groups.where("blocks > 1")
    if not large.isEmpty():
        closer = with_blocks(connected_components(links_in_large_groups(large.join(sets.select("id", "tokens"), "id"))), sets)
        groups = groups.where("blocks = 1").union(closer).checkpoint()
    full = (
        texts.join(groups, texts.doc_id == groups.id)
        .select("part", "blocks", "id", "text")
        .mapInArrow(_full_sets(shingle_words), "part long, blocks long, id long, shingles binary")
    )
    full = spread(full, "part").select("part", "id", "shingles")
    confirmed = full.repartition("part").sortWithinPartitions("part").mapInArrow(_confirm(percent), "a long, b long")
    linked = connected_components(confirmed).withColumnRenamed("component", "linked")

    rows = described.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left").join(linked, "id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("linked", "id", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def near_duplicates_job(spark, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, similarity of 0.85 or more."""
    from courtrecs.tables import read_table

    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
