"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The join builds an inverted index over the documents and queries it with the same documents:

1. Identical shingle sets are deduplicated, and a pre-filter drops sets with too few shared shingles.
2. The remaining sets are partitioned into index shards of bounded size, co-locating likely matches.
3. Each set is routed as a query to the shards that contain a set with one of its rarest shingles.
4. Within each shard, a T-occurrence search with DivideSkip finds the sets that meet the required overlap.

No step truncates its results. Large near-duplicate clusters span several shards, whose queries are also
split into slices.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from keepstep.llm.components import connected_components
from keepstep.llm.divide_skip import InvertedIndex
from keepstep.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    aggregate_for_skew_join,
    shuffle_partitions,
)
from keepstep.llm.scratch import Scratch
from keepstep.llm.shingles import PROFILE_TYPE, Shingling, filter_candidate_sets
from keepstep.llm.words import make_text_udf

# Target total weight of an index shard or query slice. A set's weight is its size plus a fixed overhead.
SHARD_WEIGHT = 500_000
_SET_WEIGHT = 1_000


def similarity_groups(
    docs: DataFrame,
    shingling: Shingling = Shingling(),
    shard_weight: int = SHARD_WEIGHT,
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each.

    ``n_links`` is the number of similar documents, including exact duplicates. ``component_id`` is the smallest
    id in the document's connected component. Pairs are aggregated within the task that finds them.

    Null or wordless text matches nothing, and long text is never truncated. For duplicate ids, the row with
    the greatest text is used. Rows with a null id have no links and a null component.
    Other columns are ignored, and empty input produces empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        doc_sets, cells = _prepare_join(scratch, docs, shingling, shard_weight)
        schema = "set_id bigint, root bigint, n_links bigint"
        links = scratch.store(
            cells.applyInArrow(lambda cell: _summarise_links(shingling, cell), schema)
        )
        edges = links.filter("root < set_id").select(
            F.col("set_id").alias("node"), "root"
        )
        roots = connected_components(scratch, edges).selectExpr(
            "node AS set_id", "root", "0L AS n_links"
        )
        set_stats = aggregate_for_skew_join(
            links.union(roots),
            "set_id",
            F.min("root").alias("root"),
            F.sum("n_links").alias("n"),
        )
        groups = doc_sets.join(set_stats, "set_id", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "set_id").alias("component_id"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        return scratch.result(groups)


def similar_pairs(
    docs: DataFrame,
    shingling: Shingling = Shingling(),
    shard_weight: int = SHARD_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs (``set_id``, a smaller ``other_set_id``, ``similarity``) and the ``set_id`` of each ``doc_id``.

    A set's id is the smallest id among the documents with that set. Nulls and duplicate ids are handled as in
    ``similarity_groups``. Prefer that function for large near-duplicate clusters, where pairs grow quadratically.
    """
    with Scratch(docs.sparkSession) as scratch:
        doc_sets, cells = _prepare_join(scratch, docs, shingling, shard_weight)
        schema = "set_id bigint, other_set_id bigint, similarity double"
        pairs = cells.applyInArrow(lambda cell: _list_pairs(shingling, cell), schema)
        return scratch.result(pairs), scratch.result(
            doc_sets.select("doc_id", "set_id")
        )


def drop_near_duplicates(
    docs: DataFrame, shingling: Shingling = Shingling()
) -> DataFrame:
    """Keep the smallest id in each ``similarity_groups`` cluster, plus rows with a null id. Preserves all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = (
        similarity_groups(docs, shingling)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _prepare_join(
    scratch: Scratch, docs: DataFrame, shingling: Shingling, shard_weight: int
) -> tuple[DataFrame, GroupedData]:
    """Return the document-to-set mapping and the cells to search, one per index shard and query slice."""
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("bigint"), "text"))
    profile = make_text_udf(spark, shingling.profiles, PROFILE_TYPE)("text")
    profiles = scratch.store(
        docs.select("doc_id", profile.alias("profile")).select("doc_id", "profile.*")
    )

    is_eligible = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    digests = profiles.filter(is_eligible).withColumnRenamed("digest", "shared_digest")
    duplicates = aggregate_for_skew_join(
        digests,
        "shared_digest",
        F.min("doc_id").alias("least"),
        F.count("*").alias("n"),
    ).filter("n > 1")
    doc_sets = profiles.join(
        duplicates, is_eligible & (F.col("digest") == F.col("shared_digest")), "left"
    )
    doc_sets = scratch.store(
        doc_sets.selectExpr(
            "doc_id",
            "size",
            "coalesce(least, doc_id) AS set_id",
            "coalesce(n, 1) AS copies",
        )
    )

    distinct_sets = doc_sets.filter("doc_id = set_id").drop("doc_id")
    n_shingles = profiles.agg(F.sum("size")).first()[0] or 0
    candidates = scratch.store(
        filter_candidate_sets(
            docs.filter("doc_id IS NOT NULL"), distinct_sets, n_shingles, shingling
        )
    )
    shingles = make_text_udf(spark, shingling.sets, "array<bigint>")("text")
    texts = docs.withColumnRenamed("doc_id", "set_id").join(
        broadcast_if_small(candidates), "set_id"
    )
    sets = scratch.store(texts.select(*candidates.columns, shingles.alias("shingles")))

    assignments = _assign_shards(
        scratch, _compute_prefixes(scratch, sets, shingling), shard_weight
    )
    return doc_sets, assignments.join(sets.drop("size"), "set_id").groupBy(
        "shard", "slice"
    )


def _compute_prefixes(
    scratch: Scratch, sets: DataFrame, shingling: Shingling
) -> DataFrame:
    """Compute each set's ``prefix`` for prefix filtering and its index partition key, ``home``.

    The prefix is the size - overlap + 1 rarest shingles, excluding those unique to the set. Similar sets always
    share a prefix shingle. The partition key is the first prefix shingle that is more than half as frequent as
    the last, so near-duplicates tend to get the same key despite their edits.
    """
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    shared_shingles = aggregate_for_skew_join(
        postings, "shingle", F.count("*").alias("frequency")
    ).filter("frequency > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))
    ranked = (
        postings.join(shared_shingles, "shingle")
        .groupBy("set_id")
        .agg(rarest_first.alias("ranked"))
    )

    prefix_length = (F.size("ranked") - shingling.overlap_column("size") + 1).cast(
        "int"
    )
    prefixes = ranked.join(sets.select("set_id", "size"), "set_id").filter(
        prefix_length > 0
    )
    prefixes = prefixes.select(
        "set_id", "size", F.slice("ranked", 1, prefix_length).alias("rarest")
    )
    key_candidates = F.filter(
        "rarest",
        lambda entry: 2 * entry.frequency > F.element_at("rarest", -1).frequency,
    )
    prefix_columns = F.col("rarest.shingle").alias("prefix"), key_candidates[
        0
    ].shingle.alias("home")
    return scratch.store(
        prefixes.select(
            "set_id", (F.col("size") + _SET_WEIGHT).alias("weight"), *prefix_columns
        )
    )


def _assign_index_and_query_roles(prefixes: DataFrame) -> DataFrame:
    """Index each set under its own ``home`` key, and route it as a query to keys where a smaller id may match."""
    postings = prefixes.select(
        "set_id", "weight", "home", F.explode("prefix").alias("shingle")
    )
    min_set_ids = postings.groupBy("shingle", "home").agg(
        F.min("set_id").alias("least")
    )
    routes = postings.drop("home").join(min_set_ids, "shingle").filter("least < set_id")
    queries = routes.selectExpr(
        "set_id", "weight", "home", "false AS indexed"
    ).distinct()
    return prefixes.selectExpr("set_id", "weight", "home", "true AS indexed").union(
        queries
    )


def _assign_shards(
    scratch: Scratch, prefixes: DataFrame, shard_weight: int
) -> DataFrame:
    """Pack small ``home`` groups into shards and split large ones across shards, then slice each shard's queries."""
    n_parts = F.ceil(F.sum("weight") / shard_weight).alias("parts")
    total_weight = prefixes.agg(F.sum("weight")).first()[0] or 0
    n_shards = max(
        shuffle_partitions(scratch.spark), math.ceil(total_weight / shard_weight)
    )

    roles = _assign_index_and_query_roles(prefixes).join(
        aggregate_for_skew_join(prefixes, "home", n_parts), "home"
    )
    salted = roles.withColumn(
        "piece", F.explode(_target_partition_ids(all_if=~F.col("indexed")))
    )
    shard = (F.pmod(F.xxhash64("home"), F.lit(n_shards)) + F.col("piece")) % n_shards
    role_flags = F.bool_or("indexed").alias("indexed"), F.bool_or(
        ~F.col("indexed")
    ).alias("asks")
    sharded = scratch.store(
        salted.groupBy("set_id", "weight", shard.alias("shard")).agg(*role_flags)
    )

    slice_counts = scratch.store(sharded.filter("asks").groupBy("shard").agg(n_parts))
    sliced = sharded.join(slice_counts, "shard").withColumn(
        "slice", F.explode(_target_partition_ids(all_if=F.col("indexed")))
    )
    is_query = F.col("asks") & (F.col("slice") == _hash_partition_id())
    return sliced.select("set_id", "shard", "slice", "indexed", is_query.alias("asks"))


def _hash_partition_id() -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col("parts"))


def _target_partition_ids(all_if: Column) -> Column:
    return F.when(all_if, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(_hash_partition_id())
    )


def _search_cell(
    shingling: Shingling, cell: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (query row, earlier matching rows, similarities) for each query with a match. ``cell`` must be sorted by id."""
    sets = cell["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    indexed_rows = np.flatnonzero(cell["indexed"].to_numpy())
    indexed_sets = sets.take(indexed_rows)
    index = InvertedIndex(
        indexed_sets.flatten().to_numpy(), indexed_sets.offsets.to_numpy()
    )
    for row in np.flatnonzero(cell["asks"].to_numpy()).tolist():
        query = sets[row].values.to_numpy()
        candidates, overlaps = index.search(
            query,
            shingling.overlap(len(query)),
            int(np.searchsorted(indexed_rows, row)),
        )
        union_sizes = sizes[row] + sizes[indexed_rows[candidates]] - overlaps
        is_similar = 100 * overlaps >= shingling.percent * union_sizes
        if is_similar.any():
            yield row, indexed_rows[candidates[is_similar]], (overlaps / union_sizes)[
                is_similar
            ]


def _summarise_links(shingling: Shingling, cell: pa.Table) -> pa.Table:
    """Return each matched set's count of similar documents and the smallest set id in its component within the cell."""
    cell = cell.sort_by("set_id")
    ids = cell["set_id"].to_numpy()
    doc_counts = cell["copies"].to_numpy()
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for row, matches, _ in _search_cell(shingling, cell):
        n_links[row] += doc_counts[matches].sum()
        n_links[matches] += doc_counts[row]
        merge_mask = np.zeros(len(ids), bool)
        merge_mask[roots[matches]] = merge_mask[roots[row]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    return pa.table({"set_id": ids, "root": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _list_pairs(shingling: Shingling, cell: pa.Table) -> pa.Table:
    cell = cell.sort_by("set_id")
    ids = cell["set_id"].to_numpy()
    pairs = [(ids[:0], ids[:0], np.zeros(0))]
    pairs += [
        (np.full(len(matches), ids[row]), ids[matches], scores)
        for row, matches, scores in _search_cell(shingling, cell)
    ]
    return pa.table(
        [np.concatenate(column) for column in zip(*pairs)],
        ["set_id", "other_set_id", "similarity"],
    )
