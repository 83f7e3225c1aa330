"""The prefixes that conversations share, as a trie over their turns.

Such a trie tells how often each opening occurs and what a model saves that reads shared openings once. It is a z-fast trie:
runs of turns without a branch are one node, found in a hash table under its handle, the depth within the run that is divisible
by the highest power of two. A binary search over these fattest depths finds the node where a new conversation leaves the trie.

Conversations are dealt to tasks in the order of their turns, so that each task holds one stretch of the trie and only the path
along each border lies in two of them. Texts stay where they are: turns travel as digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.sources.store import work_root

#: Turns of distinct conversations that one task holds, and the least number of tasks.
PART_TURNS, LEAST_PARTS = 200_000, 8
#: Ids that are written into one text.
RUN_IDS = 10_000
NO_IDS = hashlib.sha256(b"").hexdigest()


def fattest(above: int, below: int) -> int:
    """The number in (above, below] that is divisible by the highest power of two."""
    return below & (-1 << ((above ^ below).bit_length() - 1))


class ZFastTrie:
    """A trie over sequences, each given by a name for every one of its prefixes, from the empty one on."""

    def __init__(self, root: bytes):
        self.names: list[list[bytes]] = [[root]]
        # for each node: depths (top, extent] of its run, a sequence that passes it, its parent, and the sequence that ends there
        self.top, self.extent, self.sample, self.parent, self.ends = [0], [0], [0], [0], [-1]
        self.handles: dict[bytes, int] = {}
        self.branches: dict[bytes, int] = {}  #: nodes by the first prefix of their runs

    def _handle(self, node: int) -> bytes:
        return self.names[self.sample[node]][fattest(self.top[node], self.extent[node])]

    def _add(self, top: int, extent: int, sample: int, parent: int) -> int:
        node = len(self.top)
        for column, value in zip((self.top, self.extent, self.sample, self.parent, self.ends), (top, extent, sample, parent, -1), strict=True):
            column.append(value)
        self.handles[self._handle(node)] = node
        self.branches[self.names[sample][top + 1]] = node
        return node

    def exit(self, names: list[bytes]) -> int:
        """The deepest node whose whole run a sequence has."""
        node, low, high = 0, 0, len(names) - 1
        while low < high:
            at = fattest(low, high)
            found = self.handles.get(names[at])
            if found is None:
                high = at - 1
                continue
            extent = self.extent[found]
            if extent >= len(names) or self.names[self.sample[found]][extent] != names[extent]:
                return self.parent[found]  # the sequence leaves within this run
            node, low = found, extent
        return node

    def insert(self, batch: list[list[bytes]]) -> None:
        """Adds sequences; each gets the next number. Equal ones end at the same node, which keeps the last."""
        for names in batch:
            number, length = len(self.names), len(names) - 1
            self.names.append(names)
            node = self.exit(names)
            depth = self.extent[node]
            child = self.branches.get(names[depth + 1]) if depth < length else None
            if child is not None:
                other, low, high = self.names[self.sample[child]], depth + 1, min(length, self.extent[child])
                while low < high:
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if other[middle] == names[middle] else (low, middle - 1)
                # the run is cut where the sequence leaves it
                del self.handles[self._handle(child)]
                node = self._add(depth, low, self.sample[child], node)
                self.top[child], self.parent[child], depth = low, node, low
                self.handles[self._handle(child)] = child
                self.branches[other[low + 1]] = child
            if depth < length:
                node = self._add(depth, length, number, node)
            self.ends[node] = number


def _expanded(trie: ZFastTrie, words: list, ids: list, members: list, digests: list, border: dict, first: int, last: int) -> dict[str, list]:
    """Every prefix in the trie with its figures; those that neighbouring tasks have too are `open` and count in part.

    A prefix that a task before this one has is not counted again as a child, nor are its words.
    """
    size = len(trie.top)
    count, least, leaves, saved, children = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size
    branching, on_first, on_last = [False] * size, set(), set()
    for number, path in ((first, on_first), (last, on_last)):
        node = trie.ends.index(number)
        while node:
            path.add(node)
            node = trie.parent[node]
        path.add(0)
    out: dict[str, list] = {n: [] for n in ("name", "depth", "parent", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends", "open")}
    before, after = border["before"], border["after"]
    order = sorted(range(size), key=trie.extent.__getitem__, reverse=True)
    for node in order:
        end, extent, top = trie.ends[node], trie.extent[node], trie.top[node]
        if end >= 0:
            count[node] += members[end]
            least[node] = ids[end] if least[node] is None else min(least[node], ids[end])
        if not branching[node]:
            leaves[node] = int(not (end == last and after == extent))
        seen = before if node in on_first else -1
        shared = max(seen, after if node in on_last else -1)
        names, own, n, total, below = trie.names[trie.sample[node]], words[trie.sample[node]], count[node], saved[node], children[node]
        for depth in range(extent, top if node else -1, -1):
            total += (n - (depth > seen)) * own[depth - 1] if depth else 0
            row = names[depth], depth, names[depth - 1] if depth else None, least[node], n, below, leaves[node], total
            for column, value in zip(out.values(), (*row, digests[end] if end >= 0 and depth == extent else None, depth <= shared), strict=True):
                column.append(value)
            below = int(depth > seen)
        if node:
            up = trie.parent[node]
            branching[up] = True
            count[up] += n
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
            leaves[up] += leaves[node]
            saved[up] += total
            children[up] += below
    # a closed prefix knows its parent's smallest id, unless that is open
    known = {name: conv for name, conv, is_open in zip(out["name"], out["conv_id"], out["open"], strict=True) if not is_open}
    out["parent_conv_id"] = [known.get(p) for p in out["parent"]]
    out["parent"] = [None if p in known else p for p in out["parent"]]
    return out


def _turns(turns: DataFrame, conversations: DataFrame | None, key: str) -> DataFrame:
    """One row per conversation: its turns' digests and word counts, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.where(F.col(key).isNotNull()).select(F.col(key).alias("conv_id"), turn.alias("t"))
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        rows = conversations.select(F.col(key).alias("conv_id")).where(F.col("conv_id").isNotNull()).distinct().join(rows, "conv_id", "left")
    part = lambda name, kind: F.coalesce(F.col(f"t.{name}"), F.array().cast(f"array<{kind}>")).alias(name)
    return rows.select("conv_id", part("digest", "binary"), part("words", "int"))


def _members(rows: DataFrame) -> DataFrame:
    """For each sequence the number of its conversations, the smallest id, and a digest of all ids in order.

    Ids are sorted over all tasks and written into texts first, so that a sequence with very many conversations is few rows
    when its digest is made.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences, ids = batch.column("sequence").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [0, *(i for i in range(1, len(ids)) if sequences[i] != sequences[i - 1]), len(ids)] if ids else [0]
            spans = [(a, min(a + RUN_IDS, z)) for start, z in zip(cuts, cuts[1:], strict=False) for a in range(start, z, RUN_IDS)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([sequences[a] for a, _ in spans], pa.string()), batch.column("conv_id").take(pa.array([a for a, _ in spans], pa.int64())),
                    pa.array([z - a for a, z in spans], pa.int64()), pa.array([",".join(map(str, ids[a:z])) for a, z in spans], pa.string()),
                ],
                ["sequence", "conv_id", "members", "ids"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, schema = None, None

        def row(x) -> dict:
            return {"sequence": x[0], "conv_id": x[1], "members": x[2], "ends": x[3].hexdigest()}

        for batch in batches:
            done = []
            schema = pa.schema([batch.schema.field("sequence"), batch.schema.field("conv_id"), batch.schema.field("members"), ("ends", pa.string())])
            for r in batch.to_pylist():
                if held and held[0] == r["sequence"]:
                    held[2] += r["members"]
                    held[3].update(b"," + r["ids"].encode())
                else:
                    done += [row(held)] if held else []
                    held = [r["sequence"], r["conv_id"], r["members"], hashlib.sha256(r["ids"].encode())]
            yield pa.RecordBatch.from_pylist(done, schema)
        if held:
            yield pa.RecordBatch.from_pylist([row(held)], schema)

    ids = rows.select("sequence", "conv_id").repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id")
    texts = ids.mapInArrow(write, f"sequence string, conv_id {kind}, members bigint, ids string")
    texts = texts.repartition("sequence").sortWithinPartitions("sequence", "conv_id")
    return texts.mapInArrow(digest, f"sequence string, conv_id {kind}, members bigint, ends string")


def _borders(placed: DataFrame) -> dict[int, dict]:
    """For each task how many turns its first conversation shares with the last one before it, and so on for the next."""
    ends = placed.groupBy("part").agg(F.min("digest").alias("first"), F.max("digest").alias("last"))
    # one row per task
    ends = ends.withColumn("previous", F.lag("last").over(Window.orderBy("part")))
    same = F.zip_with("previous", "first", lambda a, b: F.coalesce(a == b, F.lit(False)))
    shared = F.when(F.array_contains(same, False), F.array_position(same, False) - 1).otherwise(F.size(same))
    rows = ends.select("part", F.when(F.col("previous").isNotNull(), shared).alias("before")).orderBy("part").collect()
    before = [-1 if r["before"] is None else r["before"] for r in rows] + [-1]
    return {r["part"]: {"before": before[i], "after": before[i + 1]} for i, r in enumerate(rows)}


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """Every distinct prefix of the conversations in `turns` (key, turn, role, text).

    Columns: conv_id (the smallest of its conversations), depth (turns), parent_conv_id (conv_id of the prefix one turn shorter,
    null for the empty one), n_convs, n_children, n_leaves (prefixes from here on that no conversation continues), saved_tokens
    (words that need not be read again from here on if each prefix is read once) and ends_sha256 (digest of the ids of
    the conversations that end here, in order, with commas between them).

    Turns are in the order of `turn`, null first; equal ones by role and digest, so repeated rows are turns of their own. A null
    role or text is empty. Conversations with a null key are left out. `conversations` may name some without any turn.
    Other columns are not read. The digests of one conversation's turns have to fit a task.
    """
    work_root(turns.sparkSession)
    rows = _turns(turns, conversations, key).withColumn("sequence", F.sha2(F.array_join(F.transform("digest", F.hex), ""), 256)).checkpoint()
    kind = rows.schema["conv_id"].dataType.simpleString()
    distinct = rows.groupBy("sequence").agg(F.any_value("digest").alias("digest"), F.any_value("words").alias("words"))
    distinct = distinct.join(_members(rows), "sequence").drop("sequence").checkpoint()
    total = distinct.agg(F.sum(F.size("digest"))).first()[0] or 0
    placed = distinct.repartitionByRange(max(LEAST_PARTS, -(-total // PART_TURNS)), "digest")
    placed = placed.withColumn("part", F.spark_partition_id()).checkpoint()
    borders = _borders(placed)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = bytes(16)
        trie, words, ids, members, ends, part, bounds = ZFastTrie(root), [[]], [None], [0], [None], 0, []
        for batch in batches:
            found = []
            for number, turns in enumerate(batch.column("digest").to_pylist(), len(ids)):
                names = [root]
                for turn in turns:
                    names.append(hashlib.blake2b(names[-1] + turn, digest_size=16).digest())
                found.append(names)
                here = turns, number
                bounds = [min(bounds[0], here), max(bounds[1], here)] if bounds else [here, here]
            trie.insert(found)
            for held, column in ((words, "words"), (ids, "conv_id"), (members, "members"), (ends, "ends")):
                held += batch.column(column).to_pylist()
            part = batch.column("part")[0].as_py() if len(batch) else part
        if bounds:
            out = _expanded(trie, words, ids, members, ends, borders[part], bounds[0][1], bounds[1][1])
            table = pa.table({n: pa.array(v, types.get(n, pa.int64())) for n, v in out.items()})
            yield from table.select([n for n in types]).to_batches(max_chunksize=50_000)

    id_type = pa.string() if kind == "string" else pa.int64() if kind == "bigint" else pa.int32()
    types = {
        "name": pa.binary(), "depth": pa.int64(), "parent": pa.binary(), "parent_conv_id": id_type, "conv_id": id_type, "n_convs": pa.int64(),
        "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends": pa.string(), "open": pa.bool_(),
    }
    schema = (
        f"name binary, depth bigint, parent binary, parent_conv_id {kind}, conv_id {kind}, n_convs bigint, n_children bigint, "
        "n_leaves bigint, saved_tokens bigint, ends string, open boolean"
    )
    nodes = placed.mapInArrow(build, schema).checkpoint()
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = nodes.where("open").groupBy("name", "depth").agg(
        F.max("parent").alias("parent"), F.max("parent_conv_id").alias("parent_conv_id"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends").alias("ends")
    )
    borders_size = sum(b["before"] + 1 for b in borders.values())
    parents = whole.select(F.col("name").alias("parent"), F.col("conv_id").alias("_parent_conv"))
    # open prefixes are no more than the borders are long
    parents = F.broadcast(parents) if borders_size <= 100_000 else parents
    closed = nodes.where("not open").drop("open")
    hanging = closed.where("parent is not null").unionByName(whole).join(parents, "parent", "left")
    found = closed.where("parent is null").withColumn("_parent_conv", F.lit(None).cast(kind)).unionByName(hanging)
    return found.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256"),
    )
