"""Near-duplicate join of documents by the Jaccard similarity of their word shingles.

Two documents link when their sets of ``width``-word shingles share at least
``percent`` per cent of their union. The result names each document's connected
component. Candidates come from prefix filtering under several global orders of
the shingles: each set is sorted by how many sets hold a shingle, rarest first,
with different ties in each order, and linked sets must share a shingle within
their first few under every order. Candidates are then checked exactly.

To count who holds a shingle, tasks send it to its owner with the place of its
set: a chunk of the task's sets and a number within it. Owners answer to the
chunk, so what a shingle costs doesn't depend on how many owners there are. Only
sets that may have copies in other chunks are named to every owner. A repeated
task must meet its rows in the same order, as it does in stored tables.

Equal sets are one node, so copies cost nothing. Sets that may link are compared
in families, block by block, with matrix products over their shingles. A task
reports only what connects its sets, so a large group of near copies gives no
more rows than it has members.

Words are cut at ASCII white space and compared without the case of A-Z. A text
with fewer words than a shingle is one shingle. Texts without words, nulls
included, have an empty set and link with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gaugeline.llm import marks
from gaugeline.llm.components import connected_components
from gaugeline.llm.text import run_hashes, small_batches, stored, whole_text, word_hashes

ORDERS = 3
_BLOCK = 1000  # sets of a family that are compared at once
_COLUMNS = 4096
_WIDTH = 6  # bytes kept of a shingle's hash
_OWNERS_PER_TASK = 2
_CHUNK = 1_000_000  # shingles that a task sends at once
# Rows with ``sizes`` name all sets of a chunk; the others hold shingles.
_SENT = "owner int, chunk long, refs binary, shingles binary, keys binary, sizes binary"
_HELD = "chunk long, refs binary, shingles binary, holders binary, keys binary, sizes binary"


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles."""
    hashes = word_hashes(text.lower().split())
    return np.unique(run_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def _key(shingles: np.ndarray) -> int:
    """Name of a set: a 64-bit hash of all its shingles; 0 for the empty set."""
    return int(np.uint64(xxh3_64_intdigest(shingles.tobytes())).view(np.int64)) if len(shingles) else 0


def _name(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(t.as_py(), width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_key(s) for s in sets], pa.int64())], ["doc_id", "text_key", "n_shingles", "key"])

    return name


def _packed(shingles: np.ndarray) -> bytes:
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_WIDTH].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    raw = np.zeros((len(data) // _WIDTH, 8), np.uint8)
    raw[:, :_WIDTH] = np.frombuffer(data, np.uint8).reshape(-1, _WIDTH)
    return raw.view("<i8").ravel()


def _steps(refs: np.ndarray) -> bytes:
    """Ascending numbers below 2**16 as differences, which compress well."""
    return np.diff(refs, prepend=0).astype("<u2").tobytes()


def _from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, "<u2"), dtype=np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[dict[int, np.ndarray]]:
    """Distinct sets by their names, about ``_CHUNK`` shingles at a time."""
    sets, held = {}, 0
    for batch in small_batches(batches):
        for text in batch.column(0):
            shingles = shingle_set(text.as_py(), width)
            if len(shingles) and (key := _key(shingles)) not in sets:
                sets[key] = shingles
                held += len(shingles)
                if held >= _CHUNK or len(sets) == 2**16:
                    yield sets
                    sets, held = {}, 0
    if sets:
        yield sets


def _send(width: int, owners: int, copied: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingles of each chunk by the shingle's owner, and one row that names the chunk's sets.

    Sets that ``copied`` marks come first in a chunk, and each owner gets their names.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _chunks(batches, width):
            keys = np.array(list(sets), np.int64)
            again = marks.are_marked(keys, copied.value)
            keys, n_again = keys[np.argsort(~again, kind="stable")], int(again.sum())
            lists = [sets[k] for k in keys.tolist()]
            sizes = np.array([len(s) for s in lists], "<i4")
            shingles, refs = np.concatenate(lists), np.repeat(np.arange(len(keys)), sizes)
            owner = ((shingles >> np.uint64(40)) % np.uint64(owners)).astype(np.int32)
            order = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[order], np.arange(owners + 1))
            chunk = _key(keys)
            rows = [(chunk % owners, chunk, None, None, keys.tobytes(), sizes.tobytes())]
            for o in np.flatnonzero(np.diff(bounds)).tolist():
                own = order[bounds[o]:bounds[o + 1]]
                ref = refs[own]
                named = np.unique(ref[:np.searchsorted(ref, n_again)])
                rows.append((o, chunk, _steps(ref), _packed(shingles[own]), keys[named].tobytes(), None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), *[pa.binary()] * 4])],
                ["owner", "chunk", "refs", "shingles", "keys", "sizes"])

    return send


def _count(sent: pd.DataFrame) -> pd.DataFrame:
    """The owner's shingles that several sets hold, with the number of their holders, by chunk.

    Of equal sets only the first place counts, which is the same for every owner.
    """
    names = sent[sent["sizes"].notna()][["chunk", "keys", "sizes"]]
    sent = sent[sent["sizes"].isna()].sort_values("chunk")
    if sent.empty:
        return names.assign(refs=None, shingles=None, holders=None)
    places, sets = [], []
    for i, row in enumerate(sent.itertuples()):
        ref, keys = _from_steps(row.refs), np.frombuffer(row.keys, "<i8")
        place = ref + (i << 16)
        named = np.cumsum(np.diff(ref, prepend=ref[0]) > 0)
        named = named[:np.searchsorted(named, len(keys))]
        places.append(place)
        sets.append(np.concatenate([keys[named], place[len(named):]]))
    shingles, places, sets = np.concatenate([*map(_unpacked, sent["shingles"])]), np.concatenate(places), np.concatenate(sets)
    order = np.argsort(shingles)
    ordered = shingles[order]
    same = ordered[1:] == ordered[:-1]
    more = np.zeros(len(order), bool)
    more[1:] |= same
    more[:-1] |= same
    order = order[more]
    order = order[np.lexsort((places[order], sets[order], shingles[order]))]
    shingles, places, sets = shingles[order], places[order], sets[order]
    new = np.ones(len(sets), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1])
    shingles, places = shingles[new], places[new]
    _, which, holders = np.unique(shingles, return_inverse=True, return_counts=True)
    holders = holders[which]
    order = np.flatnonzero(holders > 1)
    order = order[np.argsort(places[order], kind="stable")]
    shingles, places, holders = shingles[order], places[order], holders[order]
    bounds, rows, chunks = np.searchsorted(places >> 16, np.arange(len(sent) + 1)), [], sent["chunk"].tolist()
    for i in np.flatnonzero(np.diff(bounds)).tolist():
        own = slice(bounds[i], bounds[i + 1])
        rows.append((chunks[i], _steps(places[own] & 0xFFFF), _packed(shingles[own]), holders[own].astype("<i4").tobytes()))
    found = pd.DataFrame(rows, columns=["chunk", "refs", "shingles", "holders"]).assign(keys=None, sizes=None)
    return pd.concat([found, names.assign(refs=None, shingles=None, holders=None)]) if len(names) else found


def _mixed(values: np.ndarray, order: int) -> np.ndarray:
    out = (values.astype(np.uint64) + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15 ^ (order << 17))
    return out ^ (out >> np.uint64(31))


def _prefixes(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Prefixes of each set of a chunk under every order; sets whose prefix no other set can meet go.

    Shingles that only one set holds come first in every order. They fill the
    prefix but never match, so only their number counts.
    """

    def prefixes(held: pd.DataFrame) -> pd.DataFrame:
        columns = ["key", "size", "shingles", *(f"prefix{i}" for i in range(ORDERS))]
        names, held = held[held["sizes"].notna()].iloc[0], held[held["sizes"].isna()]
        if held.empty:
            return pd.DataFrame(columns=columns)
        keys, sizes = np.frombuffer(names["keys"], "<i8"), np.frombuffer(names["sizes"], "<i4")
        refs, shingles = np.concatenate([*map(_from_steps, held["refs"])]), np.concatenate([*map(_unpacked, held["shingles"])])
        holders = np.concatenate([np.frombuffer(x, "<i4") for x in held["holders"]])
        order = np.argsort(refs, kind="stable")
        refs, first = np.unique(refs[order], return_index=True)
        cuts, rows = first[1:], []
        for key, size, values, counts in zip(keys[refs].tolist(), sizes[refs].tolist(),
                                             np.split(shingles[order], cuts), np.split(holders[order], cuts)):
            left = size + (-percent * size // 100) + 1 - (size - len(values))
            if left <= 0:
                continue
            classes = (counts, np.floor(np.log2(counts)), np.floor(np.log2(counts) * 2))
            rows.append((key, size, np.sort(values), *(
                values[np.lexsort((_mixed(values, i), classes[i]))[:left]] for i in range(ORDERS))))
        return pd.DataFrame(rows, columns=columns)

    return prefixes


def _shared(lists: list[np.ndarray]) -> np.ndarray:
    """How many values each two lists have in common, as a matrix."""
    n = len(lists)
    row = np.repeat(np.arange(n), [len(x) for x in lists])
    _, column, holders = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    useful = holders[column] > 1
    row, (_, column) = row[useful], np.unique(column[useful], return_inverse=True)
    out = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        held = np.zeros((n, _COLUMNS), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        out += held @ held.T
    return out


def _joined(sets: pd.DataFrame, percent: int) -> np.ndarray:
    """The first set, by place, that links reach from each set of one family."""
    linked = np.ones((len(sets), len(sets)), bool)
    for i in range(ORDERS):
        linked &= _shared(list(sets[f"prefix{i}"])) > 0
    label = np.arange(len(sets))
    some = np.flatnonzero(linked.sum(axis=1) > linked.diagonal())
    if not len(some):
        return label
    both = _shared(list(sets["shingles"].iloc[some]))
    size = sets["size"].to_numpy(np.float64)[some]
    linked = linked[np.ix_(some, some)] & (100 * both >= percent * (size[:, None] + size - both))
    np.fill_diagonal(linked, True)
    own, last = np.arange(len(some)), None
    while last is None or (own != last).any():
        last, own = own, np.where(linked, own, len(some)).min(axis=1)
    label[some] = some[own]
    return label


def _check(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links of the families in one group: each set with the one of smallest key that it reaches.

    Sets arrive in any order, so they are sorted: a repeated task gives the same links.
    """

    def check(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, sets in group.sort_values("key").groupby("family"):
            keys, label = sets["key"].to_numpy(), _joined(sets, percent)
            more = label != np.arange(len(sets))
            out.append(pd.DataFrame({"a": keys[more], "b": keys[label[more]]}))
        return pd.concat(out)

    return check


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar sets.

    Sets that share a shingle of their first prefix, also through others, are a
    family. Small families are checked several to a task, and large ones in
    pairs of blocks.
    """
    entries = sets.select("key", F.explode("prefix0").alias("shingle"))
    first = entries.groupBy("shingle").agg(F.min("key").alias("b"), F.max("key").alias("last")).where("b != last")
    families = connected_components(entries.join(first, "shingle").where("key != b").select(F.col("key").alias("a"), "b").distinct())
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    parts = _OWNERS_PER_TASK * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (sets.join(families.join(blocks, "component"), "key")
             .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumn("group", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(parts)))
                         .otherwise(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")))))
    columns = ["key", "size", "shingles", *(f"prefix{i}" for i in range(ORDERS))]
    return (dealt.select("group", F.col("component").alias("family"), *columns)
            .groupBy("group").applyInPandas(_check(percent), "a long, b long"))


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, component, component_id`` for every row; sets without shingles have no component."""
    spark = docs.sparkSession
    kind = dict(docs.dtypes)["doc_id"]
    text = whole_text().cast("binary")
    named = stored(docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
                   .mapInArrow(_name(width), f"doc_id {kind}, text_key long, n_shingles long, key long"), "shingle-sets")
    owners = _OWNERS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    copies = named.where("n_shingles > 0").groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    copied = spark.sparkContext.broadcast(marks.as_array(marks.bitmap(copies, "key")))
    held = (docs.select(text.alias("text")).mapInArrow(_send(width, owners, copied), _SENT)
            .groupBy("owner").applyInPandas(_count, _HELD))
    prefix_columns = "".join(f", prefix{i} array<long>" for i in range(ORDERS))
    sets = stored(held.groupBy("chunk").applyInPandas(
        _prefixes(percent), f"key long, size int, shingles array<long>{prefix_columns}"), "prefixes")

    final = connected_components(_links(sets, percent)).toDF("key", "component")

    smallest = named.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first"))
    grouped = (smallest.join(final, "key", "left").select("key", "first", F.coalesce("component", "key").alias("component")))
    by_component = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    answer = grouped.join(by_component, "component").select("key", "component", "component_id")
    return named.join(answer, "key", "left").select("doc_id", "text_key", "n_shingles", "component", "component_id")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own included.
    """
    return _grouped(docs, width, percent).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, the one of smallest ``doc_id``, with all its columns.

    Null ids come last. Rows repeated with the same id and text stay or go together.
    """
    rows = stored(_grouped(docs, width, percent).where("component IS NOT NULL"), "near-copies")
    name = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("text_key"))
    first = rows.groupBy("component").agg(F.min(name).alias("first"), F.max(name).alias("last")).where("first != last")
    gone = stored(rows.join(first, "component").where(name != F.col("first"))
                  .select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).distinct(), "gone")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id",
                         F.xxhash64(whole_text().cast("binary")).alias("text_key"))
    both = gone.select(F.xxhash64("gone_id", "gone_key").alias("mark"))
    split = marks.marked(packed, F.xxhash64("doc_id", "text_key"), marks.bitmap(both, "mark"))
    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("text_key") == F.col("gone_key"))
    return (split.where("not __marked").select("row.*")
            .unionByName(split.where("__marked").join(gone, same, "left_anti").select("row.*")))
