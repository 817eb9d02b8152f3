"""Groups of documents whose sets of word shingles are nearly the same.

An exact similarity join in the manner of prefix filtering. All sets are read
in one order, rare and long shingles first; two sets can only be similar if they
share several shingles among their first ones. The lists of sets behind those
shingles are searched in blocks sorted by position, and blocks whose positions
already rule out a link are skipped. Sets that meet possible partners in too few
lists are dropped; those left carry sketches long enough to tell unlike texts with
a common passage apart. Within a list, a set that is close to an earlier one takes
over its group: only pairs that would join two groups are looked at. Pairs that
meet in too few lists are dropped before any set is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm import tables, words
from obsframe.llm.components import components
from obsframe.llm.sorted_rows import Columns, whole_lists

#: Counters for how common shingles are; a fixed number, whatever the corpus.
COUNTERS = 1 << 20
#: Shares of the counters at which the next rank of common shingles begins. Sets are
#: searched by their first fifth at most, which mostly comes from the lowest rank: a shingle
#: that many texts share rarely falls on a counter so low.
RANKS = (0.25, 0.5, 0.75, 0.9, 0.97, 0.99, 0.997)
#: Rows of a list compared at once.
BLOCK = 512
#: Lists up to this length are compared many at a time.
SHORT = 4
#: Pairs whose long sketches are compared at once.
TOGETHER = 1 << 14

SKETCH_BITS = 2048

POSTING = "token long, digest long, n int, place int, bits0 long, bits1 long"
PAIR = "a long, b long, shared long, least long"


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; sets link from ``percent`` % of their union in common."""

    words: int = 5
    percent: int = 80

    def meetings(self, n: np.ndarray | int) -> np.ndarray | int:
        """How many of its first shingles a set of ``n`` shares at least with a larger set that it links to."""
        return np.minimum(1 + n // 64, -(-self.percent * n // 100))

    def prefix(self, n: int) -> int:
        """How many first shingles that takes: all but those which may come after the last of the meetings."""
        return n - -(-self.percent * n // 100) + int(self.meetings(n))

    def may_link(self, difference: np.ndarray, both: np.ndarray) -> np.ndarray:
        """Whether sets of ``both`` elements together can differ in ``difference`` elements."""
        return (100 + self.percent) * difference <= (100 - self.percent) * both


def shingle_sets(rows: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a shorter text is one shingle."""
    return [np.unique(hashes) for hashes, _ in _shingles(rows, size)]


def _shingles(rows: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash and letter count of every shingle of each text."""
    block = words.word_block(rows, words.NOT_SPACE, lower=True)
    first, hashes = block.grams(size)
    cuts = np.searchsorted(first, block.word_offsets)
    letters = np.concatenate([[0], np.cumsum(block.ends - block.starts)])
    lengths = letters[first + size] - letters[first]
    whole = words.run_hashes(block.hashes, block.word_offsets[:-1], block.word_offsets[1:])
    for i, count in enumerate(block.counts):
        if 0 < count < size:
            yield whole[i : i + 1], np.ones(1, np.int64)
        else:
            yield hashes[cuts[i] : cuts[i + 1]], lengths[cuts[i] : cuts[i + 1]]


def _digest(shingles: np.ndarray) -> int:
    """A name for the whole set."""
    values = words.mix(shingles + np.uint64(0x1234567))
    return (int(np.bitwise_xor.reduce(values * np.uint64(3))) + int(values.sum(dtype=np.uint64))) % (1 << 64)


def _signed(values: list[int] | np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _summaries(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch):
                sets = shingle_sets(rows, size)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), _signed([_digest(s) for s in sets])], ["doc_id", "n_shingles", "digest"]
                )

    return summarise


def _shingle_counts(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for rows in words.slices(batch):
                every = np.concatenate(shingle_sets(rows, size))
                np.add.at(total, (every % COUNTERS).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    return count


def _counter_ranks(docs: DataFrame, size: int) -> np.ndarray:
    """For each counter, how common its shingles are among those of all texts: 0 for the rarest."""
    ranks = np.zeros(COUNTERS, np.uint8)
    counted = docs.mapInArrow(_shingle_counts(size), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    if counted.num_rows:
        counter, n = (counted.column(c).to_numpy() for c in ("counter", "n"))
        ranks[counter] = np.searchsorted(np.quantile(n, RANKS), n)
    return ranks


def _postings(ranks: Broadcast, like: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first shingles of every distinct set, each with a 128-bit parity sketch of the set.

    ``place`` is how many of the shingles before this one a linked set lacks at
    least, if this is one of their first meetings.

    The order is the same for all sets: by the rank of their counters, and of one
    rank the long ones first, since long runs rarely recur by chance.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, seen = ranks.value, set()
        for batch in batches:
            for rows in words.slices(batch):
                parts: list[list[np.ndarray]] = [[] for _ in range(6)]
                for hashes, lengths in _shingles(rows, like.words):
                    shingles, at = np.unique(hashes, return_index=True)
                    digest = _digest(shingles)
                    if not len(shingles) or digest in seen:
                        continue
                    seen.add(digest)
                    n, length = len(shingles), like.prefix(len(shingles))
                    order = np.lexsort((shingles, -lengths[at], rank[(shingles % COUNTERS).astype(np.int64)]))[:length]
                    spots = np.uint64(1) << ((shingles >> np.uint64(40)) & np.uint64(63))
                    upper = ((shingles >> np.uint64(46)) & np.uint64(1)).astype(bool)
                    bits = [np.bitwise_xor.reduce(spots[~upper], initial=np.uint64(0)), np.bitwise_xor.reduce(spots[upper], initial=np.uint64(0))]
                    same = lambda value, kind: np.full(length, value, kind)
                    for part, values in zip(parts, (shingles[order], same(digest, np.uint64), same(n, np.int32), np.maximum(np.arange(length, dtype=np.int32) + 1 - np.int32(like.meetings(n)), 0), same(bits[0], np.uint64), same(bits[1], np.uint64))):
                        part.append(values)
                if parts[0]:
                    joined = [np.concatenate(p) for p in parts]
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for x in joined], ["token", "digest", "n", "place", "bits0", "bits1"])

    return post


def _shared(rows: Columns) -> Columns:
    """Of rows sorted by token and digest, those whose token several sets have; each set once."""
    new = np.concatenate([[True], (np.diff(rows["token"]) != 0) | (np.diff(rows["digest"]) != 0)])
    same = np.diff(rows["token"][new]) == 0
    shared = np.flatnonzero(new)[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
    return {name: values[shared] for name, values in rows.items()}


def _accompanied(like: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Postings of the sets that may link with another set of the same list.

    ``needs`` is in how many lists a set has to be among them, if it links with
    any set at all.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_lists(batches, "token"):
            shared = _shared(rows)
            kept = np.unique(np.concatenate(_near(shared | {"group": shared["digest"]}, like, spanning=True)))
            found = {name: values[kept] for name, values in shared.items()}
            smallest = -(-like.percent * found["n"].astype(np.int64) // 100)  # set that one of size n links to
            yield pa.RecordBatch.from_pydict({**{name: pa.array(values) for name, values in found.items()}, "needs": pa.array(like.meetings(smallest).astype(np.int32))})

    return search


def _may_link(rows: Columns, a: np.ndarray, b: np.ndarray, like: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Whether position, size and short sketch allow rows a and b to link, and how far apart the sketches are."""
    apart = sum(np.bitwise_count((rows[bits][a] ^ rows[bits][b]).view(np.uint64)).astype(np.int64) for bits in ("bits0", "bits1"))
    least = np.maximum(np.maximum(apart, rows["place"][a] + rows["place"][b]), np.abs(rows["n"][a] - rows["n"][b]))
    return like.may_link(least, rows["n"][a] + rows["n"][b]) & (rows["group"][a] != rows["group"][b]), apart


def _by_sketch(rows: Columns, a: np.ndarray, b: np.ndarray, apart: np.ndarray, like: Similarity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the row pairs (a, b), those that long sketches allow to link, if the rows have any."""
    if "sketch" not in rows or not len(a):
        return a, b, apart
    cuts = range(0, len(a), TOGETHER)
    apart = np.concatenate([np.bitwise_count(rows["sketch"][a[i : i + TOGETHER]] ^ rows["sketch"][b[i : i + TOGETHER]]).sum(axis=1, dtype=np.int64) for i in cuts])
    near = like.may_link(apart, rows["n"][a] + rows["n"][b])
    return a[near], b[near], apart[near]


def _long_list(rows: Columns, like: Similarity, spanning: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(rows["place"], kind="stable")
    rows = {name: values[order] for name, values in rows.items()}
    n, place, group = rows["n"], rows["place"], rows["group"]
    largest = np.maximum.accumulate(n[::-1])[::-1]  # from each row to the end of the list
    for i in range(0, len(n), BLOCK):
        for j in range(i, len(n), BLOCK):
            a, b = np.arange(i, min(i + BLOCK, len(n)))[:, None], np.arange(j, min(j + BLOCK, len(n)))[None, :]
            if not like.may_link(place[i] + place[j], n[a].max() + largest[j]):
                break  # places only grow from here on, and no later set is larger
            if not like.may_link(place[i] + place[j], n[a].max() + n[b].max()):
                continue
            possible, apart = _may_link(rows, a, b, like)
            x, y = np.nonzero(possible & (a < b))
            x, y, apart = _by_sketch(rows, x + i, y + j, apart[x, y], like)
            if not spanning:
                yield order[x], order[y]
                continue
            nearest = np.argsort(apart, kind="stable")
            for p, q in zip(x[nearest].tolist(), y[nearest].tolist()):
                if group[p] != group[q]:
                    group[group == group[q]] = group[p]
                    yield order[p : p + 1], order[q : q + 1]


def _near(rows: Columns, like: Similarity, spanning: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows from different groups that share a token and may link, once for each token.

    With ``spanning``, a pair of a longer list joins its groups at once, the
    closest pairs first, so a list of m sets gives fewer than m pairs.
    """
    rows = {name: values if name == "sketch" else values.astype(np.int64) for name, values in rows.items()}
    edges = np.flatnonzero(np.concatenate([[True], np.diff(rows["token"]) != 0, [True]])) if len(rows["token"]) else np.zeros(1, np.int64)
    sizes = np.diff(edges)
    in_short = np.repeat(sizes <= SHORT, sizes)
    pairs = []
    for gap in range(1, SHORT):
        a = np.flatnonzero(in_short[:-gap] & (rows["token"][gap:] == rows["token"][:-gap]))
        possible, apart = _may_link(rows, a, a + gap, like)
        pairs.append(_by_sketch(rows, a[possible], a[possible] + gap, apart[possible], like)[:2])
    for k in np.flatnonzero(sizes > SHORT):
        one = slice(edges[k], edges[k + 1])
        pairs += [(a + edges[k], b + edges[k]) for a, b in _long_list({n: v[one] for n, v in rows.items()}, like, spanning)]
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _pairs(rows: Columns, like: Similarity, spanning: bool) -> dict[str, pa.Array]:
    """The pairs of ``_near`` by digest, each once, with how many tokens they share and must share."""
    a, b = _near(rows, like, spanning)
    least = like.meetings(np.minimum(rows["n"][a], rows["n"][b]).astype(np.int64))
    ends = np.sort([rows["digest"][a], rows["digest"][b]], axis=0)
    order = np.lexsort(ends[::-1])
    ends, least = ends[:, order], least[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(ends) != 0).any(axis=0)])[: len(least)])
    shared = np.diff(np.append(new, len(least)))
    return {"a": pa.array(ends[0, new]), "b": pa.array(ends[1, new]), "shared": pa.array(shared), "least": pa.array(least[new])}


def _candidates(like: Similarity, spanning: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs that may link between the groups in lists of postings with long sketches."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_lists(batches, "token"):
            sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(-1, SKETCH_BITS // 64)
            yield pa.RecordBatch.from_pydict(_pairs(rows | {"sketch": sketch}, like, spanning))

    return search


def _by_token(rows: DataFrame) -> DataFrame:
    return rows.repartition("token").sortWithinPartitions("token", "digest")


def _meeting(pairs: DataFrame) -> DataFrame:
    """Each candidate pair (a, b) once, and whether it meets ``often`` enough to link."""
    return pairs.groupBy("a", "b").agg((F.sum("shared") >= F.min("least")).alias("often"))


def _sketches(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``SKETCH_BITS`` bits for each set, each the parity of the shingles that fall on it.

    Two sketches never differ in more bits than their sets in elements.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch):
                sets = shingle_sets(rows, size)
                parity = [np.bincount(((s >> np.uint64(20)) % SKETCH_BITS).astype(np.int64), minlength=SKETCH_BITS) % 2 for s in sets]
                bits = pa.array([np.packbits(p.astype(np.uint8)).tobytes() for p in parity], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("digest"), bits], ["digest", "sketch"])

    return sketch


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch):
                sets = pa.array([s.view(np.int64) for s in shingle_sets(rows, size)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([rows.column("digest"), sets], ["digest", "shingles"])

    return read


def _both_ends(pairs: DataFrame, about: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the columns of ``about`` (digest, ...) for either end."""
    for end in "ab":
        named = about.select(F.col("digest").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in about.columns if c != "digest"))
        pairs = pairs.join(named, end)
    return pairs


def _verified(pairs: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """The pairs whose sets really have enough in common; ``texts`` has a text for each digest."""
    pairs = tables.stored(pairs, "near-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
    sets = texts.join(ends, "digest", "left_semi").mapInArrow(_sets(like.words), "digest long, shingles array<long>")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    enough = common * 100 >= (F.size("shingles_a") + F.size("shingles_b") - common) * like.percent
    return _both_ends(pairs, sets).where(enough).select("a", "b")


def similar_documents(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, other columns).

    Words are runs without white space, A-Z lower-cased. ``component_id`` is the
    smallest doc_id reachable over links, the row's own if it has none. Null,
    empty and blank texts have an empty set and link with nothing. Rows with
    equal sets count as one in the search, however many there are, so copies
    never meet as pairs. An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    summaries = tables.stored(docs.mapInArrow(_summaries(like.words), f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, digest long"), "shingle-sets")
    ranks = spark.sparkContext.broadcast(_counter_ranks(docs, like.words))
    postings = docs.mapInArrow(_postings(ranks, like), POSTING)
    met = tables.stored(_by_token(postings).mapInArrow(_accompanied(like), f"{POSTING}, needs int"), "shared-shingles")

    possible = met.groupBy("digest").agg(F.count("*").alias("met"), F.max("needs").alias("needs")).where("met >= needs").select("digest")
    source = summaries.join(possible, "digest").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    texts = tables.stored(docs.join(source, "doc_id").select("digest", "text"), "candidate-texts")
    sketches = tables.stored(texts.mapInArrow(_sketches(like.words), "digest long, sketch binary"), "set-sketches")
    lists = met.drop("needs").join(sketches, "digest")

    each = lists.withColumn("group", F.col("digest"))
    tried = tables.stored(_meeting(_by_token(each).mapInArrow(_candidates(like, spanning=True), PAIR)).where("often").select("a", "b"), "pairs")
    links = tables.stored(_verified(tried, texts, like), "set-links")
    groups = components(links).withColumnRenamed("node", "digest").withColumnRenamed("component", "found")
    regrouped = lists.join(groups, "digest", "left").withColumn("group", F.coalesce("found", "digest")).drop("found")
    second = _meeting(_by_token(regrouped).mapInArrow(_candidates(like, spanning=False), PAIR)).where("often").select("a", "b").join(tried, ["a", "b"], "left_anti")
    links = links.union(_verified(second, texts, like))

    least = summaries.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("least_id"))
    merged = components(links).withColumnRenamed("node", "digest")
    merged = least.join(merged, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    named = merged.groupBy("component").agg(F.min("least_id").alias("component_id"))
    names = merged.join(named, "component").select("digest", "component_id")
    empty = F.col("n_shingles") == 0
    return summaries.join(names, "digest", "left").select("doc_id", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``docs`` without those that resemble one with a smaller id; columns unchanged."""
    extra = similar_documents(docs, like).where("doc_id != component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the folder's documents by shingles of three words that agree to 90 %."""
    return similar_documents(tables.read(spark, folder, "documents"), Similarity(words=3, percent=90))
