"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Two sets as similar as asked can differ in few shingles. So under any order of all shingles, each
must share one of its first few with the other, and it must do so under every order. Orders that
put rare shingles first are strict: a shingle that only one set has can match nothing.

1. The first order begins with a fixed share of all hash values. A document with too many
   shingles of its own among them has no partner, which settles most documents after one exchange of
   that share.
2. For the rest, shingles are counted exactly and ordered by rarity, ties being broken by a different hash in each
   order. Pairs must share a first shingle under all of these orders before they are compared.

Equal sets are compared once. Within a group that shares a shingle, all are first compared with the
member that has the fewest shingles of its own. Only members that are then still apart, and whose own
shingles leave room for a link, are compared with each other; so large groups of near copies
do not need all their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statecast.llm.components import connected_components
from statecast.llm.words import blocks, find_words, hash_groups, mix, whole_windows, window_hashes
from statecast.storage import stage_table

#: Orders by rarity that a pair's sets are compared under.
ORDERS = 3

#: Rows of 64 bits each in the filter that texts pass before they are shuffled: at most 2**20 small rows are broadcast.
_FILTER_ROWS = 1 << 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as sorted hashes, one text after another, and their bounds.

    Words are lower-cased (A to Z only). A text with fewer words than a shingle is one shingle; a text
    without words has none.
    """
    words = find_words(texts, lower=True)
    starts, docs = whole_windows(words.doc_offsets, size)
    hashes, owners = [window_hashes(words.hashes, size)[starts]], [docs]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        hashes.append(mix(window_hashes(words.hashes, n)[words.doc_offsets[short]] + np.uint64(n)))
        owners.append(short)
    hash_, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hash_, owner))
    hash_, owner = hash_[order], owner[order]
    new = np.ones(len(hash_), dtype=bool)
    new[1:] = (hash_[1:] != hash_[:-1]) | (owner[1:] != owner[:-1])
    return hash_[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_names(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A name of two 64-bit numbers for each set; equal sets have equal names."""
    sums = []
    for salt in (1, 2):
        total = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(salt))))
        sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
    return sums[0], sums[1]


def _binary(x: np.ndarray) -> bytes:
    return np.ascontiguousarray(x).tobytes()


def _name_sets(size: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            hashes, bounds = shingle_sets(batch.column("text"), size)
            first, second = set_names(hashes, bounds)
            columns = [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(first), pa.array(second)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "name", "name2"])

    return name


def _own_shingles(
    source: DataFrame, read: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], n_shingles: int
) -> DataFrame:
    """How many shingles only one set has, by set (``name, own``).

    ``read`` gives the shingles to compare in a batch of ``source``, and the name of each one's set. There are
    about ``n_shingles`` in all.

    Hashes travel as arrays. A shingle that several sets of a batch share is sent for two of them: that
    suffices to show that it is shared, and keeps a very common one small.
    """
    parts = hash_groups(source.sparkSession, n_shingles)

    def deal(target: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(target, kind="stable")
        cuts = np.searchsorted(target[order], np.arange(parts + 1))
        full = np.flatnonzero(np.diff(cuts))
        data = {"part": pa.array(full.astype(np.int32))}
        for i, x in enumerate(columns):
            x = x[order]
            data[f"x{i}"] = pa.array([_binary(x[cuts[p] : cuts[p + 1]]) for p in full], pa.binary())
        return pa.RecordBatch.from_pydict(data)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle, name = read(batch)
            order = np.argsort(shingle, kind="stable")
            shingle, name = shingle[order], name[order]
            starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1])) if len(shingle) else order
            if len(starts):
                keep = np.zeros(len(shingle), dtype=bool)
                keep[starts] = True
                group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(shingle))))
                other = np.flatnonzero(name != name[starts][group])
                keep[other[np.unique(group[other], return_index=True)[1]]] = True
                shingle, name = shingle[keep], name[keep]
            yield deal((mix(shingle) % np.uint64(parts)).astype(np.int32), shingle, name)

    def joined(table: pa.Table, column: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[column].to_pylist()), dtype=dtype)

    def find_own(table: pa.Table) -> pa.Table:
        shingle, name = joined(table, "x0", np.uint64), joined(table, "x1", np.int64)
        order = np.argsort(shingle, kind="stable")
        shingle, name = shingle[order], name[order]
        starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        alone = np.minimum.reduceat(name, starts) == np.maximum.reduceat(name, starts)
        names, own = np.unique(name[starts][alone], return_counts=True)
        return pa.Table.from_batches([deal((names % parts).astype(np.int32), names, own.astype(np.int32))])

    def add_up(table: pa.Table) -> pa.Table:
        names, place = np.unique(joined(table, "x0", np.int64), return_inverse=True)
        own = np.bincount(place, weights=joined(table, "x1", np.int32), minlength=len(names))
        return pa.table({"name": names, "own": own.astype(np.int64)})

    dealt = source.mapInArrow(spread, "part int, x0 binary, x1 binary")
    own = dealt.groupBy("part").applyInArrow(find_own, "part int, x0 binary, x1 binary")
    return own.groupBy("part").applyInArrow(add_up, "name long, own long")


def _of_texts(size: int, share: int) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]:
    """Reads the shingles of texts that lie in 1 of ``share`` parts of all hash values."""

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles, names = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for block in blocks(batch):
            hashes, bounds = shingle_sets(block.column("text"), size)
            chosen = hashes % np.uint64(share) == 0
            shingles.append(hashes[chosen])
            names.append(np.repeat(set_names(hashes, bounds)[0], np.diff(bounds))[chosen])
        return np.concatenate(shingles), np.concatenate(names)

    return read


def _of_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Reads the shingles of sets that are stored as arrays."""
    lists = batch.column("shingles")
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy().view(np.uint64), np.repeat(batch.column("id").to_numpy(), sizes)


def link_similar(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100. ``component_id`` is the smallest ``doc_id`` reachable by links. A document without words
    links with nothing. Rows with equal ``doc_id`` are compared one by one; a row without one takes
    part under the ids of others and has no component if there are none. Other columns are ignored, and an empty table
    gives no rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, name long, name2 long"
    named = stage_table(docs.mapInArrow(_name_sets(size), schema), "sets")
    room = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    share = max(1, int(100 / (100 - percent) / 2.5))
    own = _own_shingles(docs.select("text"), _of_texts(size, share), _n_shingles(named) // share)
    distinct = named.filter("n_shingles > 0").groupBy("name", "name2", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    open_sets = distinct.join(own, "name", "left").filter(F.coalesce("own", F.lit(0)) <= room)
    components = _components(docs, stage_table(open_sets.drop("own"), "open"), size, percent)

    linked = distinct.join(components, ["name", "name2"])
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    linked = linked.join(smallest, "component").select("name", "name2", "smallest")
    by_set = distinct.join(linked, ["name", "name2"], "left").select(
        "name", "name2", F.coalesce("smallest", "doc_id").alias("component_id")
    )
    alone = named.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (
        named.filter("n_shingles > 0")
        .join(by_set, ["name", "name2"])
        .select("doc_id", "n_shingles", "component_id")
        .unionByName(alone)
    )


def _likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most rows whose ``doc_id`` is not in ``wanted``, found without a shuffle of ``docs``.

    The filter has a fixed number of bits. The more ids are wanted the more other rows pass, so a join must follow.
    """
    hashed = F.xxhash64("doc_id")
    row, bit = F.pmod(hashed, F.lit(_FILTER_ROWS)), F.shiftrightunsigned(hashed, 58).cast("int")
    bits = wanted.select(row.alias("_row"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    bits = bits.groupBy("_row").agg(F.bit_or("_bit").alias("_bits"))
    found = docs.withColumn("_row", row).join(F.broadcast(bits), "_row")
    return found.filter(F.getbit("_bits", bit) == 1).select(docs.columns)


def _components(docs: DataFrame, open_sets: DataFrame, size: int, percent: int) -> DataFrame:
    """``name, name2, component`` of all sets that are linked."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            hashes, bounds = shingle_sets(batch.column("text"), size)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
            names = ["name", "name2", "shingles"]
            sets = pa.RecordBatch.from_arrays([batch.column("name"), batch.column("name2"), lists], names=names)
            # Rows may share an id but not a text.
            first, second = set_names(hashes, bounds)
            same = (first == sets["name"].to_numpy()) & (second == sets["name2"].to_numpy())
            yield sets.filter(pa.array(same))

    texts = _likely(docs, open_sets).join(open_sets, "doc_id").select("text", "name", "name2")
    read = texts.mapInArrow(shingles, "name long, name2 long, shingles array<long>")
    sets = read.groupBy("name", "name2").agg(F.first("shingles").alias("shingles"))
    sets = stage_table(sets.withColumn("id", F.monotonically_increasing_id()), "shingles")
    names = sets.select("name", "name2", F.col("id").alias("node"))
    links = _links(sets.select("id", "shingles"), percent, _n_shingles(open_sets))
    return names.join(connected_components(links), "node").drop("node")


def _n_shingles(sets: DataFrame) -> int:
    return sets.agg(F.sum("n_shingles")).first()[0] or 0


def _links(sets: DataFrame, percent: int, n_shingles: int) -> DataFrame:
    """Links ``a, b`` between sets, enough of them to connect all that are similar."""
    room = F.floor(F.size("shingles") * (100 - percent) / 100)
    own_counts = _own_shingles(sets, _of_sets, n_shingles).withColumnRenamed("name", "id")
    sets = sets.join(own_counts, "id", "left").filter(F.coalesce("own", F.lit(0)) <= room).drop("own")

    counted = sets.select("id", F.explode("shingles").alias("shingle"))
    common = counted.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    shared = counted.join(common, "shingle").groupBy("id").agg(F.collect_list(F.struct("n", "shingle")).alias("shared"))
    n = F.size("shingles")
    own = n - F.size("shared")
    first = room + 1 - own

    def first_shingles(order: int) -> Column:
        ranked = F.transform("shared", lambda x: F.struct(x["n"], F.xxhash64(x["shingle"], F.lit(order)), x["shingle"]))
        return F.transform(F.slice(F.sort_array(ranked), F.lit(1), first.cast("int")), lambda x: x["shingle"])

    ready = sets.join(shared, "id").filter(first > 0)
    ready = ready.select(
        "id",
        n.alias("n"),
        own.alias("own"),
        F.transform("shared", lambda x: x["shingle"]).alias("shared"),
        *(first_shingles(i).alias(f"first{i}") for i in range(ORDERS)),
    )
    ready = stage_table(ready, "ordered")
    members = ready.select("id", "n", "own", F.posexplode("first0").alias("at", "shingle"))

    centre = members.groupBy("shingle").agg(F.min(F.struct(F.col("own") / F.col("n"), "id")).alias("centre"))
    to_centre = members.join(centre, "shingle").select(F.col("id").alias("a"), F.col("centre.id").alias("b"))
    near = stage_table(_similar(to_centre.filter("a != b"), ready, percent), "near")
    parts = connected_components(near)
    placed = members.join(parts.withColumnRenamed("node", "id"), "id", "left")
    placed = stage_table(placed.withColumn("component", F.coalesce("component", "id")), "placed")

    # Sets may differ in few shingles, and their own ones count in full. Keep members for which some other
    # component of the group leaves enough room.
    def may_differ(a: Column, b: Column) -> Column:
        return (a + b) * (100 - percent) / (100 + percent)

    for _ in range(3):
        least = placed.groupBy("shingle", "component").agg(F.min("own").alias("least"))
        two = least.groupBy("shingle").agg(
            F.min(F.struct("least", "component")).alias("best"), F.count("*").alias("components")
        )
        second = (
            least.join(two, "shingle")
            .filter("component != best.component")
            .groupBy("shingle", "best")
            .agg(F.min("least").alias("second"))
        )
        others = F.when(F.col("component") == F.col("best.component"), F.col("second")).otherwise(F.col("best.least"))
        largest = F.col("n") * 100 / percent
        placed = stage_table(
            placed.join(second, "shingle")
            .filter(F.col("own") + others <= may_differ(F.col("n"), largest) + 1e-6)
            .select("id", "n", "own", "at", "shingle", "component"),
            "placed",
        )
    # The smaller set of a pair may lack less in the other, so fewer of its shingles count as first.
    few = F.floor(F.col("n") * (100 - percent) / (100 + percent)) - F.col("own")
    a, b = placed.filter(F.col("at") <= few).alias("a"), placed.alias("b")
    least_common = F.ceil((F.col("a.n") + F.col("b.n")) * percent / (100 + percent) - 1e-6)
    apart = a.join(b, F.col("a.shingle") == F.col("b.shingle")).filter(
        (F.col("a.component") != F.col("b.component"))
        & ((F.col("a.n") < F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.id") < F.col("b.id"))))
        # No shingle before the first common one is in both, so neither set may have too many before it.
        & (F.col("a.own") + F.col("a.at") <= F.col("a.n") - least_common)
        & (F.col("b.own") + F.col("b.at") <= F.col("b.n") - least_common)
        & (F.col("a.n") * 100 >= F.col("b.n") * percent)
    )
    rest = _similar(apart.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")), ready, percent)
    return near.unionByName(rest)


def _similar(pairs: DataFrame, ready: DataFrame, percent: int) -> DataFrame:
    """Those pairs that share a first shingle under every order and are similar enough."""
    side = {c: F.struct(*ready.columns).alias(c) for c in ("x", "y")}
    both = (
        pairs.distinct()
        .join(ready.select(F.col("id").alias("a"), side["x"]), "a")
        .join(ready.select(F.col("id").alias("b"), side["y"]), "b")
    )
    orders = (F.arrays_overlap(f"x.first{i}", f"y.first{i}") for i in range(ORDERS))
    common = F.size(F.array_intersect("x.shared", "y.shared"))
    union = F.col("x.n") + F.col("y.n") - common
    return both.filter(reduce(Column.__and__, orders)).filter(common * 100 >= union * percent).select("a", "b")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of ``documents`` whose three-word shingles agree to nine tenths."""
    return link_similar(spark.read.parquet(f"{source_dir}/documents.parquet"), size=3, percent=90)
