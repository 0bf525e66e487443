"""Ranked search for words with Block-Max MaxScore.

Documents are indexed in shards of bounded size. A shard keeps, for each
term, the documents that hold it in packed blocks, and the highest score
that the term gives in each block and in the whole shard.

A search adds up a document's terms. Terms whose highest scores together
can't lift a document into the results are not essential: documents are
found through the others alone. For those found, the blocks' highest scores
tell whether the remaining terms could still matter, and a block is unpacked
only then. A first search of a few shards sets the score to beat; the best
of all shards are merged in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shipwake.llm.store import beside_text, stored
from shipwake.llm.text import LOWER, MARKS, hashes_in_steps, text_slices, word_ranges

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK = 256  # documents; their numbers within a block take one byte
STRIDE = 8  # blocks searched at once
SHARD_BYTES = 1 << 23  # text of one shard, unless a single document is longer
ITEMS = 1024  # searched together
FIRST_SHARDS = 32  # one shard in so many is searched first
SMALL = 1 << 23  # bytes of the items' terms up to which they are sent to all tasks instead of moving the lists
BLOCKS = np.dtype([("block", "<u4"), ("end", "<u4"), ("top", "<u4")])


def impacts(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Score of a term that occurs so often in documents of relative length `size`, before its weight."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 20 * size)


def packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each run of `values`, which end at `ends`."""
    offsets = np.r_[0, ends].astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def shard_lists(data: np.ndarray, offsets: np.ndarray, rank: np.ndarray, n_docs: int, n_terms: int):
    """Relative lengths of a shard's documents by rank, and its lists: term, df, top, blocks, docs, counts."""
    low = LOWER[data]
    start, end, first = word_ranges(low, offsets, MARKS)
    sizes = np.diff(first)
    size = np.zeros(len(sizes), np.int64)
    size[rank] = 50 + 50 * sizes * n_docs // max(n_terms, 1)
    h, example, term = np.unique(hashes_in_steps(low, start, end), return_index=True, return_inverse=True)
    posting, counts = np.unique(term * len(sizes) + np.repeat(rank, sizes), return_counts=True)
    term, doc = np.divmod(posting, max(len(sizes), 1))
    score = impacts(counts, size[doc])
    block = doc // BLOCK
    opens = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (block[1:] != block[:-1])][: len(term)])
    ends = np.searchsorted(term, np.arange(len(h)), "right")
    last = np.searchsorted(term[opens], np.arange(len(h)), "right")
    begins = np.r_[0, ends[:-1]] if len(h) else ends
    table = np.zeros(len(opens), BLOCKS)
    table["block"] = block[opens]
    table["end"] = np.r_[opens[1:], len(term)][: len(opens)] - begins[term[opens]]
    table["top"] = np.maximum.reduceat(score, opens) if len(opens) else 0
    raw = low.tobytes()
    names = [raw[i:j].decode() for i, j in zip(start[example].tolist(), end[example].tolist())]
    top = np.maximum.reduceat(score, begins) if len(h) else begins
    width = np.min_scalar_type(counts.max(initial=1))
    return size, [
        pa.array(names, pa.string()), pa.array(ends - begins, pa.int64()), pa.array(top, pa.int64()),
        packed(table, last), packed((doc % BLOCK).astype(np.uint8), ends), packed(counts.astype(width), ends),
    ]


def _index(n_docs: int, n_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(0), SHARD_BYTES):
                ids = batch.column(1).slice(row, len(offsets) - 1)
                order = pc.sort_indices(ids, null_placement="at_end")
                rank = np.argsort(order.to_numpy(), kind="stable")
                size, lists = shard_lists(data, offsets, rank, n_docs, n_terms)
                shard = batch.column(2)[row].as_py()
                kinds = [pa.list_(ids.type), pa.list_(pa.int64())]
                about = [[None], [0], [0], [None], [None], [None]]
                names = ["shard", "term", "df", "top", "blocks", "docs", "counts", "ids", "sizes"]
                own = [pa.ListArray.from_arrays([0, len(ids)], ids.take(order)), pa.ListArray.from_arrays([0, len(ids)], pa.array(size))]
                head = [pa.array([shard]), *(pa.array(v, x.type) for v, x in zip(about, lists)), *own]
                yield pa.RecordBatch.from_arrays(head, names)
                n = len(lists[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, shard)), *lists, *(pa.nulls(n, k) for k in kinds)], names)

    return run


def search_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """The stored lists of all shards, and the number of documents with at least one term.

    In each shard, the row without a term lists the documents (ids, sizes).
    """
    n = F.regexp_count("text", F.lit(TERM))
    n_docs, n_terms = docs.select(n.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"shard long, term string, df long, top long, blocks binary, docs binary, counts binary, ids array<{kind}>, sizes array<long>"
    rows = beside_text(docs.withColumn("shard", F.monotonically_increasing_id()).select("text", "doc_id", "shard"), ["doc_id", "shard"])
    return stored(rows.mapInArrow(_index(n_docs, n_terms), schema), "search-index"), n_docs


class TermList:
    """One term's documents in a shard; blocks are unpacked when first needed."""

    def __init__(self, top: int, blocks: bytes, docs: bytes, counts: bytes, sizes: np.ndarray):
        self.top, self.sizes = top, sizes
        table = np.frombuffer(blocks, BLOCKS)
        self.block, self.tops = table["block"].astype(np.int64), table["top"].astype(np.int64)
        self.ends = np.r_[0, table["end"]].astype(np.int64)
        self.docs = np.frombuffer(docs, np.uint8)
        self.counts = np.frombuffer(counts, f"<u{len(counts) // len(docs)}")
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def unpacked(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the i-th block."""
        if i not in self.open:
            part = slice(self.ends[i], self.ends[i + 1])
            docs = self.docs[part] + self.block[i] * BLOCK
            self.open[i] = docs, impacts(self.counts[part], self.sizes[docs])
        return self.open[i]


def best_documents(lists: list[tuple[TermList, int]], n_docs: int, floor: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k documents of a shard with the highest scores of at least `floor`, and these scores.

    Each term comes with its weight. Of equal scores the first document counts more.
    """
    lists = sorted(lists, key=lambda x: x[0].top * x[1])
    reach = np.cumsum([x.top * w for x, w in lists])  # what the lists up to each can give together
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    beat, span = max(floor, 1), STRIDE * BLOCK
    for low in range(0, n_docs, span):
        first = int(np.searchsorted(reach, beat, "left"))  # the first essential list
        if first == len(lists):
            break
        total = np.zeros(span, np.int64)
        blocks = [np.searchsorted(x.block, [low // BLOCK, low // BLOCK + STRIDE]) for x, _ in lists]
        for (x, w), (a, b) in zip(lists[first:], blocks[first:]):
            for i in range(a, b):
                at, score = x.unpacked(i)
                total[at - low] += w * score
        found = np.flatnonzero(total)
        if first and len(found):
            bounds = np.zeros((first, STRIDE), np.int64)
            for own, (x, w), (a, b) in zip(bounds, lists, blocks):
                own[x.block[a:b] - low // BLOCK] = w * x.tops[a:b]
            bounds = np.cumsum(bounds, axis=0)
            for j in range(first - 1, -1, -1):
                found = found[total[found] + bounds[j, found // BLOCK] >= beat]
                x, w = lists[j]
                needed = np.zeros(STRIDE, bool)
                needed[found // BLOCK] = True
                for i in range(*blocks[j]):
                    if needed[x.block[i] - low // BLOCK]:
                        at, score = x.unpacked(i)
                        total[at - low] += w * score
        found = found[total[found] >= beat]
        docs, scores = np.r_[docs, found + low], np.r_[scores, total[found]]
        order = np.argsort(-scores, kind="stable")[:k]
        docs, scores = docs[order], scores[order]
        if len(scores) == k:
            beat = max(beat, int(scores[-1]) + 1)  # an equal score counts less further on
    return docs, scores


def _search(k: int):
    def run(rows: pa.Table) -> pa.Table:
        head = rows.filter(pc.is_null(rows["term"]))
        ids = head["ids"].combine_chunks().flatten()
        sizes = head["sizes"].combine_chunks().flatten().to_numpy()
        items: dict[int, list] = {}
        floors: dict[int, int] = {}
        for row in rows.filter(pc.is_valid(rows["term"])).select(["top", "blocks", "docs", "counts", "uses"]).to_pylist():
            uses = row.pop("uses")
            own = TermList(**row, sizes=sizes)
            for use in uses:
                items.setdefault(use["item"], []).append((own, use["weight"]))
                floors[use["item"]] = use["floor"]
        item, docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for key, lists in items.items():
            found, score = best_documents(lists, len(sizes), floors[key], k)
            item.append(np.full(len(found), key))
            docs.append(found)
            scores.append(score)
        columns = [pa.array(np.concatenate(item)), ids.take(pa.array(np.concatenate(docs))), pa.array(np.concatenate(scores))]
        return pa.Table.from_arrays(columns, ["item", "doc_id", "score"])

    return run


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The k documents with the highest scores above 0 for every row of `items`: item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, of which
    A-Z match a-z; each term of an item's text counts once. Rare terms weigh
    more, and repeats of a term add less and less, the less the longer the
    document. Equal scores are ranked by doc_id, null last. A text that is
    null or has no term finds nothing and is never found; repeated rows are
    ranked each on its own. All numbers are integers, so results don't
    depend on how the documents are stored.
    """
    index, n_docs = search_index(docs)
    terms = F.array_distinct(F.regexp_extract_all(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(f"({TERM})"), 1))
    items = stored(items.select("item_id", terms.alias("terms"), F.monotonically_increasing_id().alias("item")), "search-items")
    groups = max(1, -(-items.count() // ITEMS))
    used = items.select("item", F.explode("terms").alias("term"))
    size = used.agg(F.coalesce(F.sum(F.octet_length("term") + 50), F.lit(0))).first()[0]

    def met(terms: DataFrame) -> DataFrame:
        return F.broadcast(terms) if size <= SMALL else terms

    lists = index.join(met(used.select("term").distinct()), "term", "left_semi")
    rarity = lists.groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    used = stored(used.join(rarity, "term").select("item", "term", weight.alias("weight")).filter("weight > 0"), "search-terms")
    heads = index.filter("term is null").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def hits(floors: DataFrame | None, some: int) -> DataFrame:
        """The best documents of every shard, or of one shard in `some`, among those that reach the items' floors."""
        own = used.withColumn("floor", F.lit(0).cast("long")) if floors is None else used.join(floors, "item", "left").fillna(0, ["floor"])
        uses = own.withColumn("group", F.pmod(F.hash("item"), F.lit(groups))).groupBy("group", "term").agg(F.collect_list(F.struct("item", "weight", "floor")).alias("uses"))
        rows = index.join(met(uses), "term").unionByName(heads, allowMissingColumns=True)
        if some > 1:
            rows = rows.filter(F.pmod(F.xxhash64("shard"), F.lit(some)) == 0)
        return rows.groupBy("shard", "group").applyInArrow(_search(k), f"item long, doc_id {kind}, score long")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    floors = stored(best(hits(None, FIRST_SHARDS)).filter(F.col("rank") == k).select("item", F.col("score").alias("floor")), "search-floors")
    return best(hits(floors, 1)).join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
