"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Compute the document frequency of every shingle. Each document keeps the shingles it shares with
   another document, rarest first, and is pruned if there are too few to reach the threshold.
2. Documents with the same set size and shared shingles have the same similarity to all others. They
   form an equivalence *class*, and only its smallest id is joined.
3. Apply prefix filtering: two similar sets must share a prefix token. All sets with such a token are
   grouped under one of them, the *host*, so a set is shuffled once per host rather than once per token.
4. Join each host's sets with :class:`~tallyweek.llm.set_index.SetIndex`. Groups too large for one task
   are split into parts, and pairs of parts are joined as separate *tiles*.

Shingles are compared by their 64-bit hashes; nothing else is approximated.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tallyweek.llm.arrays import (
    Batches,
    binary_column,
    list_column,
    mix64,
    lengths_to_offsets,
    to_ragged_bytes,
    concat_ranges,
    find_runs,
    split_batches,
    iter_rows,
)
from tallyweek.llm.corpus import (
    join_by_id,
    deduplicate_by_id,
    select_texts,
    count_text_bytes,
    write_step,
)
from tallyweek.llm.packed import (
    bucket_count,
    partition_by_key,
    iter_key_groups,
    pack_records,
    packed_schema,
    map_buckets,
    make_records,
    unpack,
)
from tallyweek.llm.set_index import SetIndex, min_candidate_size, min_overlap
from tallyweek.llm.words import build_shingle_sets, split_words
from tallyweek.operators.components import connected_components
from tallyweek.operators.frames import look_up

BYTES_PER_WORD = 6
MAX_DOC_FREQUENCY = 0xFFFF
# Fixed cost added to each set's token count, so that many tiny sets cannot overload a tile either.
SET_OVERHEAD = 100
OUTPUT_ROWS = 1 << 16

# Only one record per document has ``size`` set.
SHINGLE_DTYPE = np.dtype(
    [("key", "<u8"), ("doc", "<i8"), ("size", "<u4"), ("frequent", "?")]
)
COUNTED_SHINGLE_DTYPE = np.dtype(
    [("key", "<u8"), ("doc", "<i8"), ("size", "<u4"), ("holders", "<u2")]
)
PROFILE_SCHEMA = "doc_id long, n_shingles long, n_shared long, digest binary, prefix array<long>, n_indexed long, tokens binary"


class JaccardJoin:
    """A similarity join that links documents whose shingle sets have ``100 * intersection >= percent * union``.

    A document's set contains its distinct n-grams of ``shingle_size`` words, with ASCII letters lowercased.
    A shorter text becomes a single shingle; a null or blank text has no shingles and matches nothing.
    Rows with a null id are dropped, and duplicate ids are reduced to the row with the greatest text.
    Other columns are ignored, texts may have any length, and an empty corpus returns no rows. Each host's
    sets are split into parts of about ``part_tokens`` shingles.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_size: int = 5,
        percent: int = 80,
        part_tokens: int = 1 << 18,
    ):
        if shingle_size < 1 or not 0 < percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100.")
        self.percent = percent
        self.part_tokens = part_tokens
        texts = deduplicate_by_id(select_texts(docs))
        self._ids = texts.select("doc_id")
        self._profiles = write_step(_profiles(texts, shingle_size, percent))
        self._joinable = self._profiles.filter(col("digest").isNotNull())
        self._classes = self._joinable.groupBy("digest").agg(
            F.min("doc_id").alias("class_id")
        )
        self._guests = write_step(self._assign_hosts())

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``class_id`` and ``linked_within`` (class members match each other)."""
        return self._documents_with(self._classes).select(
            "doc_id", "n_shingles", "class_id", "linked_within"
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair of classes: ``left_id`` < ``right_id``, ``n_common`` and ``n_union``.

        Each row implies a match between every member of one class and every member of the other.
        """
        tiles = self._paired_parts(self._guests.withColumn("is_open", lit(True)))
        return self._join_tiles(
            tiles, _find_tile_pairs, ["left_id", "right_id", "n_common", "n_union"]
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component."""
        edge_cols = greatest("class_id", "linked_id").alias("node"), least(
            "class_id", "linked_id"
        ).alias("root")
        star_edges = connected_components(self._spanning_links().select(*edge_cols))
        roots = star_edges.select(
            explode(array("node", "root")).alias("class_id"), "root"
        ).distinct()
        component_id = coalesce(
            "root", when(col("linked_within"), col("class_id")), "doc_id"
        )
        members = self._documents_with(self._classes.join(roots, "class_id", "left"))
        return members.select(
            "doc_id", "n_shingles", component_id.alias("component_id")
        )

    def _documents_with(self, classes: DataFrame) -> DataFrame:
        """Join every document to the columns of its class. Documents that cannot match form singleton classes."""
        doc_classes = look_up(
            self._joinable.select("doc_id", "digest"), classes, ["digest"]
        )
        is_linked = 100 * col("n_shared") >= self.percent * (
            2 * col("n_shingles") - col("n_shared")
        )
        defaults = {
            "n_shingles": coalesce("n_shingles", lit(0)),
            "class_id": coalesce("class_id", "doc_id"),
            "linked_within": coalesce(is_linked, lit(False)),
        }
        doc_sizes = self._ids.join(
            self._profiles.select("doc_id", "n_shingles", "n_shared"), "doc_id", "left"
        )
        return doc_sizes.join(doc_classes, "doc_id", "left").withColumns(defaults)

    def _assign_hosts(self) -> DataFrame:
        """Return each ``host`` with its number of ``parts``, and each assigned ``class_id``, ``weight`` and set.

        A host belongs to its own group and is chosen by hash, so it is effectively a random member.
        """
        representatives = self._classes.select(
            col("class_id").alias("doc_id"), "class_id"
        )
        postings = join_by_id(self._joinable, representatives).select(
            "class_id",
            (col("n_shared") + SET_OVERHEAD).alias("weight"),
            "n_indexed",
            posexplode("prefix").alias("position", "token"),
        )
        token_hosts = postings.groupBy("token").agg(
            min_by("class_id", xxhash64("class_id")).alias("host"),
            ((F.count("*") > 1) & F.max(col("position") < col("n_indexed"))).alias(
                "can_link"
            ),
        )
        assignments = look_up(
            postings, token_hosts.filter("can_link"), ["token"], "inner"
        )
        assignments = assignments.select("host", "class_id", "weight").distinct()
        part_counts = assignments.groupBy("host").agg(
            self._parts_for(col("weight")).alias("parts")
        )
        assignments = look_up(assignments, part_counts, ["host"]).withColumn(
            "doc_id", col("class_id")
        )
        return join_by_id(
            self._joinable.select("doc_id", "n_shingles", "tokens"), assignments
        ).drop("doc_id")

    def _spanning_links(self) -> DataFrame:
        """Return enough edges (``class_id``, ``linked_id``) to give the same components as the full join.

        Each part is first joined with only its host added. Sets that this connects to the host need no edges
        between them, so a large cluster of near-duplicates takes linear work. The rest are joined with every part.
        """
        tile_ids = when(
            col("class_id") == col("host"), _index_sequence(col("parts"))
        ).otherwise(array(_part("parts")))
        names = ["host", "class_id", "linked_id"]
        edges = write_step(
            self._join_tiles(
                self._guests.withColumn("tile", explode(tile_ids)),
                _build_tile_spanning_forest,
                names,
            )
        )
        multipart_sets = self._guests.filter("parts > 1 AND class_id != host")
        multipart_sets = multipart_sets.join(
            edges.filter("linked_id = host"), ["host", "class_id"], "left"
        )
        multipart_sets = multipart_sets.withColumn("is_open", col("linked_id").isNull())
        if multipart_sets.filter("is_open").count() == 0:
            return edges
        return edges.union(
            self._join_tiles(
                self._paired_parts(multipart_sets), _build_tile_spanning_forest, names
            )
        )

    def _paired_parts(self, assignments: DataFrame) -> DataFrame:
        """Replicate sets across tiles so each ``is_open`` set shares a tile with every other set of its host."""
        is_open = col("is_open")
        weight = col("weight")
        open_parts = col("open_parts")
        part_counts = assignments.groupBy("host").agg(
            self._parts_for(when(is_open, weight).otherwise(0)).alias("open_parts"),
            self._parts_for(when(is_open, 0).otherwise(weight)).alias("closed_parts"),
        )
        total_parts = open_parts + col("closed_parts")
        part_id = when(is_open, _part("open_parts")).otherwise(
            open_parts + _part("closed_parts")
        )
        return (
            look_up(assignments, part_counts.filter(open_parts > 0), ["host"], "inner")
            .withColumn(
                "other",
                explode(
                    _index_sequence(when(is_open, total_parts).otherwise(open_parts))
                ),
            )
            .withColumn(
                "tile",
                least(part_id, "other") * total_parts + greatest(part_id, "other"),
            )
        )

    def _parts_for(self, weight: Column) -> Column:
        return ceil(F.sum(weight) / self.part_tokens)

    def _join_tiles(
        self, tiles: DataFrame, join: Callable, names: list[str]
    ) -> DataFrame:
        return (
            tiles.select("host", "tile", "class_id", "n_shingles", "tokens")
            .repartition("host", "tile")
            .sortWithinPartitions("host", "tile", "n_shingles", "class_id")
            .mapInArrow(
                partial(_map_tiles, join=join, names=names, percent=self.percent),
                ", ".join(f"{name} long" for name in names),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :class:`JaccardJoin` component, with all its columns."""
    docs = deduplicate_by_id(docs)
    kept_ids = (
        JaccardJoin(docs, shingle_size, percent)
        .components()
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return join_by_id(docs, kept_ids, "left_semi").to(docs.schema)


def _part(parts: str) -> Column:
    return pmod(xxhash64("host", "class_id"), col(parts))


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _profiles(texts: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Return one row per non-blank text. ``digest``, ``prefix`` and ``tokens`` are populated only if it can match."""
    buckets = bucket_count(
        texts.sparkSession, count_text_bytes(texts) // BYTES_PER_WORD
    )

    def partition_shingles(batches: Batches) -> Batches:
        return partition_by_key(
            (
                _extract_shingles(batch, shingle_size)
                for batch in split_batches(batches)
            ),
            buckets,
        )

    bucketed = texts.mapInArrow(partition_shingles, packed_schema(SHINGLE_DTYPE))
    # Materialising the few shared shingles frees the shuffle data of all shingles before the next shuffle starts.
    counted = write_step(
        map_buckets(
            bucketed,
            buckets,
            partial(_count_doc_frequencies, buckets=buckets),
            packed_schema(COUNTED_SHINGLE_DTYPE),
        )
    )
    return map_buckets(
        counted, buckets, partial(_assemble_profiles, percent=percent), PROFILE_SCHEMA
    )


def _extract_shingles(batch: pa.RecordBatch, shingle_size: int) -> np.ndarray:
    shingles, offsets = build_shingle_sets(
        split_words(*to_ragged_bytes(batch["text"])), shingle_size
    )
    sizes = np.diff(offsets)
    records = make_records(
        SHINGLE_DTYPE, key=shingles, doc=batch["doc_id"].to_numpy().repeat(sizes)
    )
    records["size"][offsets[:-1][sizes > 0]] = sizes[sizes > 0]
    return records


def _count_doc_frequencies(batches: Batches, buckets: int) -> Batches:
    """Count document frequencies and repartition shared shingles by document.

    The counts only determine sort order, so frequent shingles may tie at the cap.
    """
    for records, _, lengths in iter_key_groups(batches, SHINGLE_DTYPE):
        doc_freqs = np.where(
            records["frequent"],
            MAX_DOC_FREQUENCY,
            np.minimum(lengths, MAX_DOC_FREQUENCY).repeat(lengths),
        )
        keep_indices = np.flatnonzero((doc_freqs > 1) | (records["size"] > 0))
        records = records.take(keep_indices)
        doc_freqs = doc_freqs[keep_indices]
        counted = make_records(
            COUNTED_SHINGLE_DTYPE,
            key=records["key"],
            doc=records["doc"],
            size=records["size"],
            holders=doc_freqs,
        )
        yield pack_records(counted, mix64(counted["doc"]), buckets)


def _assemble_profiles(batches: Batches, percent: int) -> Batches:
    records = np.concatenate(
        [unpack(batch, COUNTED_SHINGLE_DTYPE) for batch in batches]
    )
    records = records.take(
        np.lexsort((records["key"], records["holders"], records["doc"]))
    )
    starts, lengths = find_runs(records["doc"])
    sizes = np.maximum.reduceat(records["size"], starts).astype(np.int64)
    n_shared = np.add.reduceat(records["holders"] > 1, starts, dtype=np.int64)
    prefix_lengths = np.maximum(n_shared - min_candidate_size(sizes, percent) + 1, 0)

    keys = records["key"].view(np.int64)
    shared_starts = starts + lengths - n_shared
    token_counts = n_shared * (prefix_lengths > 0)
    tokens = keys[concat_ranges(shared_starts, token_counts)]
    offsets = lengths_to_offsets(token_counts)
    digests = [
        (
            hashlib.blake2b(
                tokens[start:end], digest_size=16, salt=size.tobytes()
            ).digest()
            if start < end
            else None
        )
        for size, (start, end) in zip(sizes, pairwise(offsets.tolist()), strict=True)
    ]
    yield pa.record_batch(
        {
            "doc_id": records["doc"][starts],
            "n_shingles": sizes,
            "n_shared": n_shared,
            "digest": pa.array(digests, pa.binary()),
            "prefix": list_column(
                keys[concat_ranges(shared_starts, prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ),
            "n_indexed": n_shared - min_overlap(sizes, sizes, percent) + 1,
            "tokens": binary_column(tokens, offsets),
        }
    )


def _map_tiles(
    batches: Batches, join: Callable, names: list[str], percent: int
) -> Batches:
    buffer, buffer_size = [], 0
    for (host, _), rows in groupby(iter_rows(batches), itemgetter(0, 1)):
        _, _, ids, sizes, packed_sets = zip(*rows, strict=True)
        tokens = np.frombuffer(b"".join(packed_sets), np.int64)
        offsets = lengths_to_offsets([len(packed) // 8 for packed in packed_sets])
        for columns in join(
            host, np.array(ids), SetIndex(np.array(sizes), tokens, offsets, percent)
        ):
            buffer.append(np.stack(columns))
            buffer_size += len(columns[0]) + 1
            if buffer_size >= OUTPUT_ROWS:
                yield pa.record_batch(list(np.hstack(buffer)), names)
                buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(np.hstack(buffer)), names)


def _find_tile_pairs(
    host: int, ids: np.ndarray, index: SetIndex
) -> Iterator[list[np.ndarray]]:
    for probe_idx, match_indices, overlaps in index.links():
        probe_id = ids[probe_idx]
        match_ids = ids[match_indices]
        union_sizes = index.sizes[probe_idx] + index.sizes[match_indices] - overlaps
        yield [
            np.minimum(probe_id, match_ids),
            np.maximum(probe_id, match_ids),
            overlaps,
            union_sizes,
        ]


def _build_tile_spanning_forest(
    host: int, ids: np.ndarray, index: SetIndex
) -> Iterator[list[np.ndarray]]:
    """Yield an edge from each non-root set to its root: the host if connected, else the smallest connected id."""
    roots = ids.copy()
    for probe_idx, match_indices, _ in index.links():
        linked_roots = roots[match_indices]
        if (linked_roots != roots[probe_idx]).any():
            linked_roots = np.unique(np.append(linked_roots, roots[probe_idx]))
            roots[np.isin(roots, linked_roots, kind="sort")] = (
                host if host in linked_roots else linked_roots[0]
            )
    non_roots = np.flatnonzero(roots != ids)
    yield [np.full(len(non_roots), host), ids[non_roots], roots[non_roots]]
