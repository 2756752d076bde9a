"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Distinct fingerprints are ordered by popcount and split into tiles. Each pair of tiles is compared
exactly using XOR and popcount, unless their popcounts already differ by more than the radius. To
prune most comparisons, tiles are built within cells: buckets of fingerprints that match under a bit
mask. The masks guarantee that any two fingerprints within the radius share a cell, so there are no
false negatives. A skewed cell simply has more tiles, which are distributed across the cluster.
"""

import math
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from risecast.llm.components import find_connected_components, reduce_to_spanning_edges
from risecast.llm.corpus import unique_column_name
from risecast.llm.tasks import Batches, map_batches, map_texts
from risecast.operators.groups import join_lookup, top_n_per_key
from risecast.sources.scratch import materialize

HASH_SEED = 42
# Comparing two full tiles takes 8 MB and a few milliseconds.
TILE_SIZE = 1024
MAX_CELLS_PER_FINGERPRINT = 64


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, radius: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` per row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the lowest ``doc_id`` in the connected component, and ``is_first`` marks that canonical
    document. Texts with no words, including nulls, have fingerprint 0 and are matched normally. A
    null ``doc_id`` sorts last, so it identifies a component only if there is no other id. Duplicate
    rows are preserved, and ties between different texts with the same id go to the lowest
    ``text_hash``. Other columns are ignored.
    """
    if shingle_size < 1 or not 0 <= radius < 64:
        raise ValueError("shingles need a word, and the radius must be from 0 to 63")
    hashed = map_texts(
        docs.select("doc_id", "text"),
        lambda texts: [(compute_simhash(text, shingle_size),) for text in texts],
        "fingerprint long",
    )
    fingerprints = materialize(
        hashed.select("doc_id", _text_hash(), "fingerprint"), "fingerprints"
    )

    # Collapse exact duplicates into one node, mostly through map-side aggregation.
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min(rank).alias("own"), F.count("*").alias("rows")
    )
    nodes = materialize(nodes, "nodes")
    roots = find_connected_components(
        find_near_duplicate_edges(nodes, radius, tile_size)
    ).toDF("fingerprint", "root")
    members = roots.unionByName(
        roots.select(F.col("root").alias("fingerprint"), "root").distinct()
    )
    canonical_docs = (
        members.join(nodes, "fingerprint")
        .groupBy("root")
        .agg(F.min("own").alias("first"))
    )
    canonical_lookup = join_lookup(
        members, materialize(canonical_docs, "firsts"), ["root"]
    )

    groups = (
        nodes.join(canonical_lookup, "fingerprint", "left")
        .filter((F.col("rows") > 1) | F.col("first").isNotNull())
        .select("fingerprint", F.coalesce("first", "own").alias("first"))
    )
    canonical = F.coalesce("first", rank)
    return join_lookup(
        fingerprints, materialize(groups, "groups"), ["fingerprint"], "left"
    ).select(
        *fingerprints.columns,
        canonical["doc_id"].alias("component_id"),
        (rank == canonical).alias("is_first")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one canonical row per near-duplicate group, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "copy_no")
    groups = find_near_duplicate_groups(docs, shingle_size, radius)
    canonical_keys = groups.filter("is_first").select(
        F.struct("doc_id", "text_hash").alias(key_col)
    )
    keyed = docs.withColumn(
        key_col,
        F.struct("doc_id", _text_hash()).cast(canonical_keys.schema[key_col].dataType),
    )
    metadata_json = F.to_json(F.struct("*").dropFields("text"))
    with_tiebreaker = keyed.withColumn(rank_col, F.xxhash64(metadata_json))
    deduplicated = top_n_per_key(with_tiebreaker, [key_col], [rank_col], 1, rank_col)
    # An inner join on identically typed keys reuses the window's shuffle of the texts.
    return deduplicated.join(canonical_keys.distinct(), key_col).drop(key_col, rank_col)


def compute_simhash(text: bytes, shingle_size: int) -> int:
    """Return the SimHash of the text's word shingles as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters
    are lowercased. A text with fewer than ``shingle_size`` words is treated as one shingle.
    """
    words = text.lower().split()
    shingles = zip(*[words[start:] for start in range(min(shingle_size, len(words)))])
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_near_duplicate_edges(
    nodes: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that span each near-duplicate group."""
    tiles = materialize(_build_tiles(nodes, radius, tile_size), "tiles")
    compare = partial(_compare_tiles, radius=radius)
    return map_batches(
        build_tile_pairs(tiles, radius), compare, "left long, right long"
    )


def build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the members of each same-cell tile pair whose popcount gap is at most ``radius``."""
    left_tiles = tiles.select(
        "cell",
        F.col("tile").alias("earlier"),
        F.col("most_ones").alias("earlier_most_ones"),
        F.col("members").alias("left"),
    )
    left_tile_ids = F.explode(F.sequence(F.lit(0), F.col("tile") - 1)).alias("earlier")
    cross_pairs = (
        tiles.filter("tile > 0")
        .select("cell", "tile", "fewest_ones", left_tile_ids)
        .join(left_tiles, ["cell", "earlier"])
        .filter(F.col("fewest_ones") - F.col("earlier_most_ones") <= radius)
        .join(
            tiles.select("cell", "tile", F.col("members").alias("right")),
            ["cell", "tile"],
        )
    )
    self_pairs = (
        tiles.filter(F.size("members") > 1)
        .select("members", "members")
        .toDF("left", "right")
    )
    return self_pairs.unionByName(cross_pairs.select("left", "right"))


def build_cell_masks(n_fingerprints: int, radius: int, tile_size: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match under at least one.

    The differing bits fall in at most ``radius`` bands, so there is one mask for each way to omit
    that many bands. Larger corpora use more bands so that the average cell fits in one tile. At
    radius 3, four 16-bit masks cover 67 million fingerprints, and ten masks of about 26 bits cover
    50 billion.
    """
    for n_bands in range(radius + 1, 65):
        fits_in_tile = n_fingerprints <= tile_size * 2 ** (
            64 * (n_bands - radius) / n_bands
        )
        if fits_in_tile or math.comb(n_bands + 1, radius) > MAX_CELLS_PER_FINGERPRINT:
            break
    bounds = pairwise(64 * band // n_bands for band in range(n_bands + 1))
    masks = map(
        sum,
        combinations([(1 << hi) - (1 << lo) for lo, hi in bounds], n_bands - radius),
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def _build_tiles(nodes: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Split cells into tiles of about ``tile_size`` fingerprints, numbered by ascending popcount.

    Positions are derived from the cell's popcount histogram and a hash, which avoids sorting cells.
    """
    fingerprint = F.col("fingerprint")
    popcount = F.col("ones")
    count = F.col("count")
    masks = build_cell_masks(nodes.count(), radius, tile_size)
    cells = [F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks]
    members = nodes.select(
        fingerprint,
        F.bit_count(fingerprint).alias("ones"),
        F.explode(F.array(*cells)).alias("cell"),
    )
    offset = F.sum(count).over(Window.partitionBy("cell").orderBy(popcount)) - count
    histogram = members.groupBy("cell", popcount).count().withColumn("before", offset)
    overflow_bins = histogram.filter(F.col("before") + count > tile_size)
    position = F.coalesce(
        F.col("before") + F.pmod(F.xxhash64(fingerprint), count), F.lit(0)
    )
    return (
        members.join(
            materialize(overflow_bins, "crowded-cells"), ["cell", "ones"], "left"
        )
        .groupBy("cell", F.floor(position / tile_size).alias("tile"))
        .agg(
            F.min(popcount).alias("fewest_ones"),
            F.max(popcount).alias("most_ones"),
            F.collect_list(fingerprint).alias("members"),
        )
    )


def _compare_tiles(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        edges = []
        for left, right in zip(
            _to_numpy_arrays(batch["left"]), _to_numpy_arrays(batch["right"])
        ):
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.nonzero((distances <= radius) & (distances > 0))
            if len(rows):
                edges.append(
                    reduce_to_spanning_edges(np.stack([left[rows], right[columns]]))
                )
        if edges:
            left, right = reduce_to_spanning_edges(np.concatenate(edges, axis=1))
            yield pa.record_batch({"left": left, "right": right})


def _to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    values = list_array.values.to_numpy()
    offsets = list_array.offsets.to_pylist()
    return [values[start:end] for start, end in pairwise(offsets)]


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")
