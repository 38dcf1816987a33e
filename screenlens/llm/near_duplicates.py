"""Near-duplicate detection using MinHash LSH with tensored banding, verified against full shingle sets.

Buckets are never expanded into all pairs, because a single bucket may hold a third of the corpus:

1. Documents with identical shingle sets are deduplicated.
2. Each document is compared with the leaders (most central members) of its buckets. This links most of a large
   group at the cost of a few comparisons per member.
3. Some buckets still span several groups. Where many of their sets share one prefix shingle, they are first compared
   with the most representative set.
4. A set whose rarest shingles occur in few sets of other groups is compared with all of them. This prefix filter finds
   its remaining edges exactly (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
5. Sets with many such candidates, like pages from one template, are banded again with longer keys. More candidates
   mean more tables and longer keys, so the work per set grows roughly as the square root of the candidate count.

After step 2, compact signatures filter out most pairs before their full sets are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from screenlens.llm.corpus import map_texts, select_texts
from screenlens.llm.minhash import (
    N_SIGNATURE_HASHES,
    SETS_PER_CHUNK,
    Banding,
    compute_long_lsh_keys,
    max_differing_bits,
    compute_minhashes,
    iter_shingle_sets,
    compute_signatures,
)
from screenlens.llm.ragged import sizes_to_offsets, to_list_array, matrix_to_list_array
from screenlens.llm.worker_memory import kept_between_tasks
from screenlens.operators.graph import connected_components, replace_with_roots
from screenlens.operators.joins import skew_safe_join
from screenlens.sources.workspace import Scratch, checkpoint

_DOCUMENTS_PER_TASK = 100_000
_HOT_SHINGLE_THRESHOLD = 32

# A set with up to this many candidates is in tier 0. Each further tier allows sixteen times the candidates and has four
# times the tables of the previous one.
_MAX_PREFIX_CANDIDATES = 256
_FIRST_TIER_TABLES = 128
_CANDIDATE_LANES = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent``.

    ``miss_chance`` bounds the probability that a pair exactly at the threshold shares no bucket; that probability drops
    quickly above the threshold. It also bounds the false negative rates of the signature filter and the longer keys.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_chance: float = 1e-4


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept`` per row.

    A text shorter than a shingle counts as one shingle. A null text or one with no words has no shingles, matches
    nothing and is kept. A row with a null id is also unmatched and kept, with a null ``component_id``. Long texts are
    compared in full. Rows sharing an id are assumed to be one document: each gets an output row, and identical rows get
    identical results. Empty input gives empty output, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = select_texts(docs)
    min_percent = config.min_percent
    banding = Banding.for_similarity(min_percent / 100, config.miss_chance)
    with Scratch(docs.sparkSession) as scratch:
        sketches, n_documents = scratch.save_counted(
            _compute_sketches(texts, config.shingle_words, banding)
        )
        scratch.max_files = (
            docs.sparkSession.sparkContext.defaultParallelism
            + n_documents // _DOCUMENTS_PER_TASK
        )
        distinct_sets = scratch.save(_deduplicate_sets(sketches))
        members = scratch.save(
            _get_bucket_members(
                scratch.save(_find_shared_half_keys(distinct_sets, banding))
            )
        )
        candidates = scratch.save(
            members.select("node").distinct().sortWithinPartitions("node"),
            compression="zstd",
        )
        sets = scratch.save(
            _build_candidate_sets(texts, candidates, config.shingle_words)
        )

        groups = _merged(
            scratch,
            None,
            _confirmed(_generate_leader_pairs(members), sets, min_percent),
        )
        unresolved_sets = scratch.save(
            sets.join(_find_unresolved_nodes(members, groups), "node", "left_semi")
        )
        prefixes = scratch.save(
            _build_prefixes(unresolved_sets, min_percent)
        ).withColumn("label", col("node"))

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            return _confirmed(
                _filter_by_signature_distance(pairs, unresolved_sets, config),
                unresolved_sets,
                min_percent,
            )

        groups = _merged(
            scratch,
            groups,
            verify_pairs(
                _generate_hot_shingle_pairs(
                    replace_with_roots(prefixes, "label", groups), min_percent
                )
            ),
        )
        cross_label_prefixes = _find_cross_label_prefixes(
            replace_with_roots(prefixes, "label", groups), min_percent
        )
        cross_label_prefixes, n_high_fanout = scratch.save_counted(
            cross_label_prefixes, "tier > 0"
        )
        low_fanout = cross_label_prefixes.filter("tier = 0")
        high_fanout = cross_label_prefixes.filter("tier > 0")
        pairs = _generate_prefix_pairs(low_fanout, cross_label_prefixes, min_percent)
        if n_high_fanout:
            entries = scratch.save(
                _filter_mixed_buckets(
                    scratch.save(
                        _assign_tiered_buckets(high_fanout, unresolved_sets, config)
                    )
                )
            )
            pairs = pairs.union(
                _generate_prefix_pairs(high_fanout, low_fanout, min_percent)
            ).union(_generate_bucket_pairs(entries, min_percent))
        groups = _merged(scratch, groups, verify_pairs(pairs.distinct()))
        return checkpoint(scratch.save(_labelled(sketches, distinct_sets, groups)))


def _merged(scratch: Scratch, groups: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Merge ``edges`` into the existing groups and return each linked ``node`` with the ``root`` of its component."""
    if groups is None:
        return scratch.save(
            connected_components(scratch.save(edges), scratch.max_files)
        )
    root_edges, n_root_edges = scratch.save_counted(
        replace_with_roots(replace_with_roots(edges, "a", groups), "b", groups)
    )
    if n_root_edges == 0:
        return groups
    merged_roots = scratch.save(connected_components(root_edges, scratch.max_files))
    return scratch.save(
        replace_with_roots(groups, "root", merged_roots).union(merged_roots).distinct()
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        # Clear any cache left by an earlier operator, because the upcoming shuffles need the executor memory.
        kept_between_tasks.cache_clear()
        sets = list(iter_shingle_sets(batch["text"], shingle_words))
        half_keys = matrix_to_list_array(banding.half_keys(sets).view(np.int64))
        return [
            batch["doc_id"],
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            half_keys,
        ]

    return map_texts(
        texts,
        sketch_batch,
        "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, halves ARRAY<BIGINT>",
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, identified by its minimum non-null ``doc_id``."""
    return (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("node"),
            count("*").alias("n_copies"),
            any_value("halves").alias("halves"),
        )
    )


def _find_shared_half_keys(distinct_sets: DataFrame, banding: Banding) -> DataFrame:
    """Return the ``lefts`` and ``rights`` each node shares with another; only those can form a shared table key.

    ``centrality`` counts the nodes sharing these half keys, so it is highest for the text that others were copied from.
    The number of exact duplicates breaks ties.
    """
    half_keys = distinct_sets.select(
        "node", "n_copies", posexplode("halves").alias("place", "half")
    )
    shared_keys = half_keys.groupBy("half").count().filter("count > 1")
    is_left = col("place") < banding.n_halves
    return (
        skew_safe_join(half_keys, shared_keys, ["half"])
        .groupBy("node")
        .agg(
            collect_set(when(is_left, col("half"))).alias("lefts"),
            collect_set(when(~is_left, col("half"))).alias("rights"),
            (F.sum("count") - 1 / (1 + F.max("n_copies"))).alias("centrality"),
        )
    )


def _get_bucket_members(half_keys: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-member ``bucket``, with the bucket's ``size`` and ``leader``."""
    bucket_keys_sql = "flatten(transform(lefts, left -> transform(rights, right -> xxhash64(left, right))))"
    entries = half_keys.selectExpr(
        "node", "centrality", f"explode({bucket_keys_sql}) AS bucket"
    )
    leader = max_by("node", struct("centrality", "node")).alias("leader")
    buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), leader)
        .filter("size > 1")
    )
    return skew_safe_join(entries.drop("centrality"), buckets, ["bucket"])


def _build_candidate_sets(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the full ``shingles`` and the ``signature`` of the nodes that share a bucket."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        sets = list(iter_shingle_sets(batch["text"], shingle_words))
        shingles = to_list_array(
            np.concatenate(sets).view(np.int64), sizes_to_offsets(list(map(len, sets)))
        )
        return [batch["node"], shingles, matrix_to_list_array(compute_signatures(sets))]

    candidate_texts = (
        texts.withColumnRenamed("doc_id", "node")
        .join(nodes, "node", "left_semi")
        .distinct()
    )
    schema = "node BIGINT, shingles ARRAY<BIGINT>, signature ARRAY<BIGINT>"
    return map_texts(candidate_texts, shingle_batch, schema, spread_first=False)


def _generate_leader_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with its most frequent leader, its largest bucket's leader, and its partners in size-2 buckets."""
    leader_stats = (
        members.filter("node != leader")
        .groupBy("node", "leader")
        .agg(
            count("*").alias("n_buckets"),
            F.max("size").alias("largest"),
            F.min("size").alias("smallest"),
        )
    )
    selected_leaders = leader_stats.groupBy("node").agg(
        array(
            *(
                max_by("leader", struct(metric, "leader"))
                for metric in ("n_buckets", "largest")
            )
        ).alias("best"),
        collect_list(when(col("smallest") == 2, col("leader"))).alias("partners"),
    )
    return selected_leaders.selectExpr(
        "node AS a", "explode(array_union(best, partners)) AS b"
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the pairs ``a``, ``b`` whose exact Jaccard similarity is at least ``min_percent``."""
    joined = _join_pair_attributes(pairs, sets.select("node", "shingles"))
    overlap_sql = f"{100 + min_percent}L * size(array_intersect(of_a, of_b))"
    return joined.filter(
        f"{overlap_sql} >= {min_percent}L * (size(of_a) + size(of_b))"
    ).select("a", "b")


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    return skew_safe_join(
        skew_safe_join(pairs, attributes.toDF("a", "of_a"), ["a"]),
        attributes.toDF("b", "of_b"),
        ["b"],
    )


def _find_unresolved_nodes(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each ``node`` whose group shares a bucket with another group it may not have been compared with.

    Such groups are detected by a member being outside its leader's group. A node has few leaders, even in many buckets.
    """
    leader_pairs = (
        members.filter("size > 2 AND node != leader")
        .select("node", "leader")
        .distinct()
    )
    cross_group_pairs = replace_with_roots(
        replace_with_roots(leader_pairs, "node", groups), "leader", groups
    ).filter("node != leader")
    roots = cross_group_pairs.selectExpr(
        "explode(array(node, leader)) AS root"
    ).distinct()
    return (
        skew_safe_join(groups, roots, ["root"], "left_semi")
        .select("node")
        .union(roots)
        .distinct()
    )


def _build_prefixes(unresolved_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each node's rarest shingles with their ``rank``, enough that any similar set must share at least one."""
    node_shingles = unresolved_sets.selectExpr("node", "explode(shingles) AS shingle")
    with_counts = skew_safe_join(
        node_shingles, node_shingles.groupBy("shingle").count(), ["shingle"]
    )
    ranked = with_counts.groupBy("node").agg(
        expr("sort_array(collect_list(struct(count, shingle))) AS ranked")
    )
    prefix_sql = (
        f"slice(ranked, 1, int(size(ranked) * {100 - min_percent}L DIV 100) + 1)"
    )
    exploded = ranked.selectExpr(
        "node", "size(ranked) AS size", f"posexplode({prefix_sql}) AS (rank, entry)"
    )
    return exploded.filter("entry.count > 1").select(
        "node", "size", "rank", "entry.shingle"
    )


def _generate_hot_shingle_pairs(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Pair nodes with the ``centre`` of each hot shingle in their prefix: the node where it has the lowest ``rank``."""
    centre = F.min(struct("rank", "size", "node", "label")).alias("centre")
    hot_shingles = (
        prefixes.groupBy("shingle")
        .agg(count("*").alias("n"), centre)
        .filter(f"n > {_HOT_SHINGLE_THRESHOLD}")
    )
    candidate_filter = f"label != centre.label AND {_build_positional_filter_sql('size', 'rank', 'centre.size', min_percent)}"
    return (
        skew_safe_join(prefixes, hot_shingles, ["shingle"])
        .filter(candidate_filter)
        .selectExpr("node AS a", "centre.node AS b")
        .distinct()
    )


def _find_cross_label_prefixes(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Return the prefix rows whose shingle spans several labels, with a ``tier`` based on the node's candidate count.

    Candidates are the nodes that the prefix filter would pair it with. They are estimated by hashing a shingle's nodes
    into a few lanes and sampling one representative per lane, which is accurate enough to choose a strategy.
    """
    lane = pmod(xxhash64("shingle", "node"), lit(_CANDIDATE_LANES))
    representative = min_by(
        struct("label", "size", "rank"), xxhash64("node", "shingle")
    )
    lanes = prefixes.groupBy("shingle", lane).agg(
        representative.withField("n", count("*")).alias("lane"),
        F.min("label").alias("low"),
        F.max("label").alias("high"),
    )
    is_mixed = F.min("low") < F.max("high")
    shingle_stats = lanes.groupBy("shingle").agg(
        collect_list("lane").alias("lanes"), is_mixed.alias("mixed")
    )
    positional_filters = _build_positional_filter_sql(
        "size", "rank", "one.size", min_percent
    ), _build_positional_filter_sql("one.size", "one.rank", "size", min_percent)
    n_candidates_sql = f"aggregate(lanes, 0L, (n, one) -> n + if(one.label != label AND {' AND '.join(positional_filters)}, one.n, 0))"
    with_counts = skew_safe_join(
        prefixes, shingle_stats.filter("mixed"), ["shingle"]
    ).withColumn("n_rivals", expr(n_candidates_sql))
    tier_sql = f"greatest(ceil(log(16, sum(n_rivals) OVER (PARTITION BY node) / {_MAX_PREFIX_CANDIDATES})), 0) AS tier"
    return with_counts.selectExpr(*prefixes.columns, tier_sql)


def _generate_prefix_pairs(
    prefixes: DataFrame, other_prefixes: DataFrame, min_percent: int
) -> DataFrame:
    """Pair nodes with equal-size or smaller nodes of another label that pass the prefix and positional filters.

    Nodes are first joined to each shingle's distinct sizes and labels in ``other_prefixes``, and only then to the
    individual nodes, which avoids a self-join within a large group.
    """
    prefix_index = other_prefixes.filter(
        _build_positional_filter_sql("size", "rank", "size", min_percent)
    ).selectExpr(
        "shingle", "node AS b", "label AS b_label", "size AS b_size", "rank AS b_rank"
    )
    join_keys = ["shingle", "b_size", "b_label"]
    key_matches = skew_safe_join(
        prefixes, prefix_index.select(join_keys).distinct(), ["shingle"]
    )
    key_matches = key_matches.filter(
        f"label != b_label AND b_size <= size AND {_build_positional_filter_sql('size', 'rank', 'b_size', min_percent)}"
    )
    pairs = skew_safe_join(key_matches, prefix_index, join_keys).filter(
        _build_positional_filter_sql("b_size", "b_rank", "size", min_percent)
    )
    return pairs.selectExpr("least(node, b) AS a", "greatest(node, b) AS b")


def _assign_tiered_buckets(
    prefixes: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each node to buckets in its own and all lower tiers, so two nodes can collide in the lower of their tiers."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, shingles in _iter_set_chunks(batches):
            minhashes = compute_minhashes(shingles, N_SIGNATURE_HASHES)
            tiers = chunk["tier"].to_numpy()
            for tier in range(1, tiers.max() + 1):
                rows, n_tables = np.flatnonzero(
                    tiers >= tier
                ), _FIRST_TIER_TABLES * 4 ** (tier - 1)
                keys = compute_long_lsh_keys(
                    minhashes[rows],
                    config.min_percent / 100,
                    config.miss_chance,
                    n_tables,
                )
                rows = np.repeat(rows, n_tables)
                bucket_columns = {
                    "bucket": keys.ravel().view(np.int64),
                    "is_own": tiers[rows] == tier,
                }
                node_columns = {
                    name: chunk[name].take(rows)
                    for name in ("node", "label", "size", "rank")
                }
                yield pa.record_batch(node_columns | bucket_columns)

    nodes = prefixes.groupBy("node", "label", "size", "tier").agg(
        F.min("rank").alias("rank")
    )
    schema = (
        "node BIGINT, label BIGINT, size INT, rank INT, bucket BIGINT, is_own BOOLEAN"
    )
    return (
        sets.select("node", "shingles")
        .join(nodes, "node")
        .mapInArrow(assign_buckets, schema)
    )


def _filter_mixed_buckets(entries: DataFrame) -> DataFrame:
    bucket_flags = entries.groupBy("bucket").agg(
        expr("any(is_own) AND min(label) < max(label) AS is_mixed")
    )
    return skew_safe_join(
        entries, bucket_flags.filter("is_mixed"), ["bucket"], "left_semi"
    )


def _generate_bucket_pairs(entries: DataFrame, min_percent: int) -> DataFrame:
    """Pair nodes with those of other labels in their own tier's buckets, joining to distinct keys first as above.

    No match shares a shingle before a node's first cross-label ``rank``, so both must pass the positional filter there.
    """
    other_entries = entries.selectExpr(
        "bucket", "label AS b_label", "size AS b_size", "rank AS b_rank", "node AS b"
    )
    distinct_keys = other_entries.drop("b").distinct()
    positional_filters = _build_positional_filter_sql(
        "size", "rank", "b_size", min_percent
    ), _build_positional_filter_sql("b_size", "b_rank", "size", min_percent)
    key_matches = skew_safe_join(
        entries.filter("is_own"), distinct_keys, ["bucket"]
    ).filter(" AND ".join(["label != b_label", *positional_filters]))
    return skew_safe_join(key_matches, other_entries, distinct_keys.columns).selectExpr(
        "least(node, b) AS a", "greatest(node, b) AS b"
    )


def _filter_by_signature_distance(
    pairs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    joined = _join_pair_attributes(pairs, sets.select("node", "signature"))
    hamming_sql = " + ".join(
        f"bit_count(of_a[{i}] ^ of_b[{i}])" for i in range(N_SIGNATURE_HASHES // 64)
    )
    max_distance = max_differing_bits(config.min_percent / 100, config.miss_chance)
    return joined.filter(f"{hamming_sql} <= {max_distance}").select("a", "b")


def _iter_set_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for chunk in (
            batch.slice(start, SETS_PER_CHUNK)
            for start in range(0, len(batch), SETS_PER_CHUNK)
        ):
            yield chunk, [shingles.values.to_numpy() for shingles in chunk["shingles"]]


def _build_positional_filter_sql(
    size: str, rank: str, other_size: str, min_percent: int
) -> str:
    """Build a SQL predicate for whether a set can reach ``min_percent`` if it shares no shingles before ``rank``."""
    return f"{100 + min_percent}L * ({size} - {rank}) >= {min_percent}L * ({size} + {other_size})"


def _labelled(
    sketches: DataFrame, distinct_sets: DataFrame, roots: DataFrame
) -> DataFrame:
    min_ids = skew_safe_join(
        roots, roots.groupBy("root").agg(F.min("node").alias("least")), ["root"]
    )
    set_components = distinct_sets.join(min_ids, "node", "left").select(
        "fingerprint", coalesce("least", "node").alias("least")
    )
    joined = skew_safe_join(
        sketches.drop("halves"), set_components, ["fingerprint"], "left"
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("least", "doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )
