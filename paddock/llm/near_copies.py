"""Near copies: documents whose sets of word shingles overlap almost fully.

Every set is held as a bit sketch in which each shingle flips one bit, so two sketches differ
in at most as many places as the sets do.  Linked sets differ in so few shingles that, cut
into more parts than that, their sketches must agree in several whole parts.  Each set can
therefore do without its most frequent parts, which hold what many texts share.  Joining
equal parts within a band of set sizes finds every possible link; sets that meet are then
compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.text import SOLID, WordReader, scramble, text_chunks
from paddock.operators.graph import linked_components
from paddock.operators.shipping import ship_by_value
from paddock.sources.workspace import discard, written

ship_by_value(__name__)


def allowed_difference(total: int, percent: int) -> int:
    """Most elements in which two sets of ``total`` elements together may differ and still link."""
    return total * (100 - percent) // (100 + percent)


def size_bands(percent: int) -> list[int]:
    """Largest set size of each band; band 0 holds sizes at which only equal sets link."""
    tops = [1]
    while allowed_difference(2 * tops[0] + 2, percent) == 0 and tops[0] < 1 << 40:
        tops[0] += 1
    while tops[-1] < 1 << 40:
        tops.append(tops[-1] * 3 // 2 + 1)
    return tops


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    reader = WordReader(SOLID)
    for _, data, offsets in text_chunks(texts):
        starts, ends, rows = reader.spans(data, offsets)
        words = reader.hashes(data, starts, ends)

        def joined(part: np.ndarray, size: int) -> np.ndarray:
            total = np.full(max(0, len(part) - size + 1), size, np.uint64)
            for k in range(size):
                total = scramble(total + part[k:k + len(total)])
            return total

        whole = joined(words, width)
        for first, last in zip(rows[:-1], rows[1:]):
            if last - first >= width:
                yield np.unique(whole[first:last - width + 1])
            else:
                yield joined(words[first:last], last - first) if last > first else words[:0]


def part_keys(shingles: np.ndarray, percent: int, tops: list[int]) -> list[tuple[int, int, np.ndarray]]:
    """(band, spare, join keys) of one set, for every band that a partner may be in.

    A pair belongs to the band of its larger set.  There are ``extra`` more sketch parts than
    two linked sets can differ in, so those sets agree in that many parts.  Put any common
    order on the parts: the first one they agree in is followed by ``extra - 1`` others in
    both sets, so each set may leave out its last ``extra - 1``.  Empty parts come last in
    that order and are left out here; ``spare`` says how many more keys may go.
    """
    size, found = len(shingles), []
    low, high = np.searchsorted(tops, [size, size * 100 // percent])
    for band in range(max(1, int(low)), int(high) + 1):
        most = allowed_difference(2 * tops[band], percent)
        extra = 1 + most // 2
        parts = most + extra
        slots = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        firsts = np.flatnonzero(np.concatenate([[True], slots[1:] != slots[:-1]]))
        bits, used = np.bitwise_xor.reduceat(shingles, firsts), slots[firsts]
        spare = extra - 1 - (parts - len(firsts))
        if spare < 0:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), used)[:-spare]
            bits, used = np.concatenate([bits, np.zeros(len(empty), np.uint64)]), np.concatenate([used, empty])
        found.append((band, max(0, spare), scramble(bits ^ scramble(used + np.uint64(band << 32)))))
    return found


def _sketch(percent: int, width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = size_bands(percent)
        for batch in batches:
            sizes, prints, bands, counts = [], [], [], [0]
            for shingles in shingle_sets(batch["text"], width):
                bands += part_keys(shingles, percent, tops) if len(shingles) else []
                counts.append(len(bands))
                sizes.append(len(shingles))
                prints.append((np.bitwise_xor.reduce(shingles), scramble(shingles ^ np.uint64(width)).sum()))
            prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            keys = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *(len(keys) for _, _, keys in bands)]), pa.int32()),
                pa.array(np.concatenate([np.zeros(0, np.uint64), *(keys for _, _, keys in bands)]).view(np.int64)))
            parts = pa.StructArray.from_arrays(
                [pa.array([band for band, _, _ in bands], pa.int32()), pa.array([spare for _, spare, _ in bands], pa.int32()), keys],
                names=["band", "spare", "keys"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints[:, 0].copy()), pa.array(prints[:, 1].copy()),
                 pa.ListArray.from_arrays(pa.array(counts, pa.int32()), parts)],
                names=["doc_id", "n_shingles", "print_a", "print_b", "parts"])
    return sketch


def telling_keys(sketches: DataFrame) -> DataFrame:
    """(doc_id, key) for the keys by which sets can meet, without each set's most frequent spare ones.

    Keys that one row alone has lead nowhere.  The others are ordered by how many rows have
    them, so what goes is what many texts share: common passages and notices.
    """
    keys = sketches.select("doc_id", F.inline("parts")).select("doc_id", "band", "spare", F.explode("keys").alias("key"))
    shared = written(keys.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1"), "shared-keys")
    own = (keys.join(shared, "key").groupBy("doc_id", "band")
           .agg(F.min("spare").alias("spare"), F.sort_array(F.collect_list(F.struct("holders", "key"))).alias("keys")))
    return (own.where(F.size("keys") > F.col("spare"))
            .select("doc_id", F.explode(F.slice("keys", F.lit(1), F.size("keys") - F.col("spare"))).alias("kept"))
            .select("doc_id", "kept.key"))


def _hashed(width: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"], width)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["cluster"], batch["blocks"], pa.array(sets, pa.list_(pa.int64()))],
                names=["doc_id", "cluster", "blocks", "shingles"])
    return hashed


def _compare(percent: int):
    def compare(block: pa.Table) -> pa.Table:
        """Links from every joined set to the smallest doc_id of its component in this block."""
        ids = block["doc_id"].to_numpy()
        lists = block["shingles"].combine_chunks()
        edges, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        sets = [values[a:b] for a, b in zip(edges[:-1], edges[1:])]
        sizes = np.array([len(s) for s in sets])
        depth = max(9, int(4 * sizes.max()).bit_length())
        sketches = np.zeros((len(sets), 1 << depth >> 6), np.uint64)
        for row, own in zip(sketches, sets):
            odd = np.bincount((own >> np.uint64(64 - depth)).astype(np.int64), minlength=1 << depth) & 1
            row[:] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
        label = np.arange(len(sets))
        for i in range(1, len(sets)):
            apart = np.bitwise_count(sketches[:i] ^ sketches[i]).sum(1, dtype=np.int64)
            near = np.flatnonzero(apart * (100 + percent) <= (sizes[:i] + sizes[i]) * (100 - percent))
            near = near[np.argsort(apart[near], kind="stable")]
            while len(near := near[label[near] != label[i]]):
                j, near = near[0], near[1:]
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    label[label == label[j]] = label[i]
        least = np.full(len(sets), np.iinfo(np.int64).max)
        np.minimum.at(least, label, ids)
        joined = ids != least[label]
        return pa.table({"left": ids[joined], "right": least[label][joined]})
    return compare


def near_copy_groups(docs: DataFrame, percent: int = 90, width: int = 3, block_rows: int = 512,
                     block_shingles: int = 2_000_000) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id).

    Words are runs without white space, with A-Z lower-cased; a document's set holds its
    distinct runs of ``width`` words, or its whole sequence if it has fewer.  Two documents
    link when their sets share at least ``percent`` of their union, and ``component_id`` is
    the smallest doc_id that links lead to.  A NULL or blank text has an empty set and links
    with nothing.  Equal texts count as linked; rows that repeat a doc_id are kept.  Columns
    other than doc_id and text are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = written(docs.mapInArrow(
        _sketch(percent, width),
        "doc_id long, n_shingles long, print_a long, print_b long, "
        "parts array<struct<band: int, spare: int, keys: array<long>>>"), "sketches")
    equal = ["n_shingles", "print_a", "print_b"]
    # Stored first, so that the join can split a set that very many documents share.
    firsts = written(sketches.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("first_id")), "equal-sets")
    copies = written(sketches.drop("parts").join(firsts, equal, "left")
                     .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "copies")

    keys = written(telling_keys(sketches), "telling-keys")
    discard(sketches)
    shared = written(keys.groupBy("key").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id"))
                     .where("other_id < last_id").select("key", "other_id"), "meetings")
    met = linked_components(keys.join(shared, "key").where("doc_id != other_id").select("doc_id", "other_id"),
                            "doc_id", "other_id")
    distinct = (copies.where("doc_id = first_id").select("doc_id", "n_shingles").distinct()
                .join(met, F.col("doc_id") == F.col("node")).select("doc_id", "n_shingles", F.col("component").alias("cluster")))
    clusters = (distinct.groupBy("cluster").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
                .where("sets > 1")
                .select("cluster", F.ceil(F.greatest(F.col("sets") / block_rows, F.col("shingles") / block_shingles))
                        .cast("int").alias("blocks")))
    members = written(distinct.join(clusters, "cluster").select("doc_id", "cluster", "blocks"), "clusters")

    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))).otherwise(
        F.transform(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own),
                    lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))))
    links = (docs.join(members, "doc_id")
             .mapInArrow(_hashed(width), "doc_id long, cluster long, blocks int, shingles array<long>")
             .select("doc_id", "cluster", "shingles", F.explode(pairs).alias("pair"))
             .groupBy("cluster", "pair.low", "pair.high")
             .applyInArrow(_compare(percent), "left long, right long"))
    found = linked_components(links, "left", "right")
    return (copies.join(found, F.col("first_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")))
