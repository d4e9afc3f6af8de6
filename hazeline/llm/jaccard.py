"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

If the threshold allows a set at most k differences, its sketch must agree with a matching set's in
at least one of any k + 1 of its non-empty blocks. This pigeonhole principle is applied twice:

1. A set with more than k unique blocks has no matches. This prunes most of a corpus using only a
   prefix of each sketch, and no further data for those sets is shuffled or stored.
2. The remaining sets are joined, within a size band, on their k + 1 rarest blocks (prefix filtering).
   Passages shared by many documents sort last, so they generate no candidate pairs.

Candidate pairs are filtered by the Hamming distance of their sketches, then verified on their shingles.
There are no false negatives, unless the 64-bit hashes of two shingles in the same pair collide.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    least,
    lit,
    map_from_entries,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from hazeline.functions.sql_text import identifier
from hazeline.llm.arrays import build_struct_lists
from hazeline.llm.batches import with_arrow_columns
from hazeline.llm.expressions import text_or_empty
from hazeline.llm.linking import find_component_roots, materialize_lookup, with_root
from hazeline.llm.parity_sketch import (
    SimilarityConfig,
    Sketches,
    set_digests,
    shingle_sets,
)
from hazeline.operators.joins import lookup_join
from hazeline.session import IterationCheckpoint, materialize, eager_shuffle_cleanup

_DIGEST_COLUMNS = ["high", "low"]

# Number of leading sketch blocks that vote for a set's most likely original.
_VOTING_BLOCKS = 9
# Each block has one leader in the first iteration; the limit grows by this factor per iteration.
_LEADER_GROWTH = 64
# Salting for skewed blocks: target sets per salt bucket (`lane`), and maximum buckets per block.
_LANE_SETS, _MOST_LANES = 256, 1024


def near_duplicate_components(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the minimum key in its component).

    Matches are followed transitively. The cost of a cluster of duplicates or near duplicates scales
    with its size rather than its pair count, because sets already connected are not compared.

    Text that is null or has no words has no shingles and matches nothing. Duplicate rows are kept,
    and each row is evaluated on its own text. Null keys are ignored when taking the minimum. Other
    columns are dropped, and empty input produces empty output.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        members, sets, nodes = _prefilter_candidates(docs, key, text, similarity)
        nodes_with_root = with_root(nodes, _find_components(nodes, similarity))
    min_ids = materialize_lookup(
        nodes_with_root.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    )
    component_ids = nodes_with_root.join(min_ids, "root").select(
        *_DIGEST_COLUMNS, "lowest"
    )
    labeled = _add_canonical_id(
        members,
        sets.select(*_DIGEST_COLUMNS, "doc_id").union(component_ids),
        "component_id",
    )
    return labeled.select("doc_id", col("size").alias("n_shingles"), "component_id")


def similar_pairs(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from rows to sets.

    A set is identified by its minimum key. Pairs are `(set_id, other_id, jaccard)`, with the lower
    ID first; the mapping is `(doc_id, set_id)`. Edge cases are handled as in
    `near_duplicate_components`, which is preferable when near-duplicate clusters can be large.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        members, sets, nodes = _prefilter_candidates(docs, key, text, similarity)
        nodes = materialize(
            nodes.dropDuplicates(_DIGEST_COLUMNS).withColumn("root", col("node"))
        )
        postings = materialize(_build_postings(nodes, similarity))
    candidate_pairs = _generate_candidate_pairs(
        postings.filter("reach >= need"), postings, similarity
    )
    matches = _verify(candidate_pairs, nodes, similarity)
    pairs = matches.selectExpr(
        "least(a_id, b_id) set_id", "greatest(a_id, b_id) other_id", "jaccard"
    )
    return pairs, _add_canonical_id(members, sets, "set_id").select("doc_id", "set_id")


def _add_canonical_id(
    members: DataFrame, names: DataFrame, output_col: str
) -> DataFrame:
    """Add the minimum `doc_id` in `names` for each row's set, falling back to the row's own ID."""
    min_ids = materialize_lookup(
        names.groupBy(*_DIGEST_COLUMNS).agg(F.min("doc_id").alias(output_col))
    )
    return members.join(min_ids, _DIGEST_COLUMNS, "left").withColumn(
        output_col, coalesce(output_col, "doc_id")
    )


def _prefilter_candidates(
    docs: DataFrame, key: str, text: str, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set digest, the distinct sets, and a node for each set that may have a match."""
    texts = docs.select(
        col(identifier(key)).alias("doc_id"), text_or_empty(text).alias("text")
    )
    texts = texts.withColumn("row", xxhash64("doc_id", "text"))
    members = materialize(_compute_set_metadata(texts, similarity))
    sets = materialize(
        _deduplicate_sets(members, _count_unique_blocks(texts, similarity), similarity)
    )
    candidates = materialize_lookup(
        sets.filter("NOT isolated").select("row", "doc_id", "own_blocks", "high")
    )
    candidate_texts = texts.drop("doc_id").join(
        candidates.withColumnRenamed("high", "wanted"), "row"
    )
    nodes = _compute_sketches(candidate_texts, similarity).filter("high = wanted")
    return (
        members,
        sets,
        materialize(nodes.withColumn("node", monotonically_increasing_id())),
    )


def _compute_set_metadata(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each set's `size`, digest, one or two size bands, and maximum `crowded` over its sketches."""

    def compute_metadata(batch: pa.Array) -> list:
        sets = shingle_sets(batch, similarity.words)
        sketches = Sketches(sets, similarity)
        max_crowded = np.zeros(len(sets), np.int64)
        np.maximum.at(max_crowded, sketches.sets, sketches.crowded)
        return [
            sets.lengths,
            *set_digests(sets),
            *similarity.bands(sets.lengths),
            max_crowded,
        ]

    schema = (
        "size long, high long, low long, lower_band int, own_band int, crowded long"
    )
    return with_arrow_columns(
        texts, col("text"), compute_metadata, schema, keep=["doc_id", "row"]
    )


def _count_unique_blocks(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count the prefix blocks unique to each set, in its `even` and `odd` bands.

    This is the largest shuffle, so sets are identified by only half of their digest.
    """
    # A prefix long enough to prune a set that shares up to about a third of its shingles.
    prefix_fraction = max(0.1, 1.6 * (100 - similarity.percent) / 100)

    def extract_prefix_keys(batch: pa.Array) -> list:
        sets = shingle_sets(batch, similarity.words)
        sketches = Sketches(sets, similarity)
        keys = sketches.leading_keys(prefix_fraction).merge(sketches.by_set)
        return [set_digests(sets)[0], keys.to_lists()]

    return (
        with_arrow_columns(
            texts,
            col("text"),
            extract_prefix_keys,
            "high long, keys array<long>",
            keep=[],
        )
        .select("high", explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min("high").alias("high"), F.max("high").alias("last_holder"))
        .filter("high = last_holder")
        .groupBy("high")
        .agg(
            expr("count_if(key & 1 = 0) AS even"), expr("count_if(key & 1 = 1) AS odd")
        )
    )


def _deduplicate_sets(
    members: DataFrame, own_blocks: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each distinct set with its minimum `doc_id`, a representative `row` and an `isolated` flag.

    A unique block contains a shingle missing from any other set, unless the block is crowded in that set.
    """
    band_cols = ("lower_band", "own_band")
    max_diff_percent = 100 - similarity.percent
    by_band = (
        members.select(explode(array(*band_cols)), "crowded")
        .groupBy("col")
        .max("crowded")
    )
    max_crowded_by_band = by_band.agg(
        map_from_entries(collect_list(struct("*")))
    ).scalar()

    def build_isolation_predicate(band_col: str) -> str:
        max_missing = f"size * {max_diff_percent} DIV 100 + most_crowded[{band_col}]"
        max_differences = f"size * {max_diff_percent} DIV {similarity.percent}"
        return f"IF({band_col} % 2 = 0, even, odd) > least({max_missing}, {max_differences})"

    return (
        members.filter("size > 0")
        .groupBy(*_DIGEST_COLUMNS, "size", *band_cols)
        .agg(F.min("doc_id").alias("doc_id"), F.min("row").alias("row"))
        .join(own_blocks, "high", "left")
        .fillna(0, ["even", "odd"])
        .withColumns(
            {"most_crowded": max_crowded_by_band, "own_blocks": expr("even + odd")}
        )
        .withColumn("sole", F.count("*").over(Window.partitionBy("high")) == 1)
        .withColumn(
            "isolated",
            expr(" AND ".join(["sole", *map(build_isolation_predicate, band_cols)])),
        )
        .select(*_DIGEST_COLUMNS, "doc_id", "row", "own_blocks", "isolated")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace `text` with its shingle set and parity sketches."""

    def sketch_batch(batch: pa.Array) -> list:
        sets = shingle_sets(batch, similarity.words)
        sketches = Sketches(sets, similarity)
        keys = sketches.keys()
        by_band = build_struct_lists(
            sketches.by_set,
            band=sketches.bands,
            bits=sketches.parity_bits().to_lists(),
            keys=keys.to_lists(),
            blocks=keys.lengths,
            crowded=sketches.crowded,
        )
        shingles = sets.to_lists().view(pa.list_(pa.int64()))
        return [*set_digests(sets), sets.lengths, shingles, by_band]

    schema = (
        "high long, low long, size long, shingles array<long>, sketches "
        "array<struct<band int, bits array<long>, keys array<long>, blocks long, crowded long>>"
    )
    return with_arrow_columns(
        texts, col("text"), sketch_batch, schema, texts.drop("text").columns
    )


def _find_components(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each matched `node` to the `root` of its connected component.

    Each set is first compared with its most likely original, which connects most clusters. The exact
    search then only needs to find edges between components. Each iteration selects leaders per block,
    compares them with the block's sets in other components, and removes them from its postings.
    """
    roots = find_component_roots(
        _verify(_find_likely_originals(nodes), nodes, similarity).select("a", "b")
    )
    checkpoint = IterationCheckpoint()
    postings = checkpoint.store(_build_postings(with_root(nodes, roots), similarity))
    leader_rank = row_number().over(
        Window.partitionBy("key").orderBy(expr("need - reach"), "node")
    )
    for max_leaders in (_LEADER_GROWTH**iteration for iteration in count()):
        # The first leader is the block's set with the largest `reach - need`. Later iterations exclude
        # the main component from the leaders, since all other components are compared with it.
        eligible = postings.filter("root <> main") if max_leaders > 1 else postings
        leaders = materialize(
            eligible.withColumn("turn", leader_rank).filter(col("turn") <= max_leaders)
        )
        matches = _verify(
            _generate_candidate_pairs(leaders, postings, similarity), nodes, similarity
        )
        roots = find_component_roots(matches.select("a", "b").union(roots))
        if leaders.filter(col("turn") == max_leaders).isEmpty():
            return roots
        postings = checkpoint.store(
            _filter_unresolved_postings(
                postings.join(leaders, ["key", "node"], "anti"), roots
            )
        )
        if postings.isEmpty():
            return roots


def _most_central(column: str) -> Column:
    """Aggregate to the `column` value of the set with the fewest unique blocks (the likely original)."""
    return min_by(column, expr("shiftleft(own_blocks, 32) + hash(node)"))


def _find_likely_originals(nodes: DataFrame) -> DataFrame:
    """Pair each set `a` with `b`, the set most often ranked most central across its leading blocks."""
    prefix_keys = explode(F.slice(col("sketches")[0]["keys"], 1, _VOTING_BLOCKS))
    voting_blocks = nodes.select("node", "own_blocks", prefix_keys.alias("key"))
    central_nodes = voting_blocks.groupBy("key").agg(
        _most_central("node").alias("b"), expr("count(*) holders")
    )
    votes = voting_blocks.join(
        materialize_lookup(central_nodes.filter("holders > 1")), "key"
    )
    return (
        votes.groupBy(col("node").alias("a")).agg(mode("b").alias("b")).filter("a <> b")
    )


def _build_postings(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index of each sketch's k + 1 rarest blocks, keeping those shared across roots.

    Blocks confined to one component rank as the rarest. Every block before the first one that two
    sketches share contains a shingle missing from the other set, unless the block is crowded in that
    set. This bounds their overlap (positional filtering): they can match only if, in some block, each
    set's `reach` is at least the other's `need`.
    """
    percent = similarity.percent
    sketches = nodes.select(
        "node", "root", "size", "own_blocks", inline("sketches")
    ).withColumn("need", expr(f"{percent} * size - {100 + percent} * crowded"))
    blocks = sketches.withColumn("key", explode("keys")).drop("keys", "bits")
    block_stats = blocks.groupBy("key").agg(
        F.count("*").alias("holders"),
        F.min("need").alias("least_need"),
        _most_central("root").alias("main"),
        expr("min(root) < max(root) AS crosses"),
    )
    # The band-wide key does not represent a difference, so rank it as the most frequent.
    frequency_window = Window.partitionBy("node", "band").orderBy(
        expr("IF(key = band, NULL, -holders)"), "key"
    )
    return (
        blocks.join(materialize(block_stats.filter("crosses")).hint("merge"), "key")
        .withColumn("rarer", col("blocks") - row_number().over(frequency_window))
        .withColumn("reach", expr(f"100 * size - {100 + percent} * rarer"))
        .filter(f"{percent} * rarer <= {100 - percent} * size AND reach >= least_need")
        .select("key", "holders", "main", "node", "root", "size", "reach", "need")
    )


def _generate_candidate_pairs(
    leaders: DataFrame, postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs `(a, b)` of a leader and another set in the same block.

    At least one of the two must be `strong` (`reach >= need`). The join key excludes all other pairs.
    """
    num_salts = least(ceil(col("holders") / _LANE_SETS), lit(_MOST_LANES))
    left = leaders.withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    ).withColumn(
        "strong", expr("explode(IF(reach >= need, array(true, false), array(true)))")
    )
    right = postings.withColumns(
        {"lane": pmod(xxhash64("node"), num_salts), "strong": expr("reach >= need")}
    )
    return (
        left.alias("a")
        .join(right.hint("merge").alias("b"), ["key", "lane", "strong"])
        .filter("a.root <> b.root AND a.reach >= b.need AND b.reach >= a.need")
        .filter(
            f"100 * least(a.size, b.size) >= {similarity.percent} * greatest(a.size, b.size)"
        )
        .selectExpr("least(a.node, b.node) AS a", "greatest(a.node, b.node) AS b")
        .distinct()
    )


def _verify(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs that meet the threshold, with their `jaccard`, prefiltering by sketch Hamming distance."""
    percent = similarity.percent
    sets = nodes.select(
        "node", "doc_id", "size", "shingles", "sketches.band", "sketches.bits"
    )
    suffixes = ("", "_id", "_size", "_set", "_bands", "_bits")
    left, right = (sets.toDF(*(side + suffix for suffix in suffixes)) for side in "ab")
    candidate_pairs = materialize_lookup(pairs)
    pairs = left.join(candidate_pairs, "a").join(
        right.join(candidate_pairs.select("b"), "b", "semi"), "b"
    )
    band = "greatest(a_bands[0], b_bands[0])"
    bits = ", ".join(f"get({side}_bits, {band} - {side}_bands[0])" for side in "ab")
    hamming = (
        f"aggregate(zip_with({bits}, (x, y) -> bit_count(x ^ y)), 0L, (n, m) -> n + m)"
    )
    within_hamming_bound = (
        f"{100 + percent} * {hamming} <= {100 - percent} * (a_size + b_size)"
    )
    intersection_size = (
        f"IF({within_hamming_bound}, BIGINT(size(array_intersect(a_set, b_set))), 0)"
    )
    # Wrap in a generator so that the filter does not recompute the intersection.
    return (
        pairs.selectExpr("*", f"explode(array({intersection_size})) AS common")
        .filter(f"{100 + percent} * common >= {percent} * (a_size + b_size)")
        .selectExpr(
            "a", "b", "a_id", "b_id", "common / (a_size + b_size - common) AS jaccard"
        )
    )


def _filter_unresolved_postings(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep postings that may still merge two components, setting `main` to each block's largest one."""
    postings_with_root = with_root(postings.drop("root", "main"), roots)
    block_stats = (
        postings_with_root.groupBy("key", "root")
        .agg(F.count("*").alias("sets"), F.min("need").alias("need"))
        .groupBy("key")
        .agg(
            *map(
                expr,
                ["max_by(root, sets) main", "min(need) least_need", "count(*) roots"],
            )
        )
        .filter("roots > 1")
    )
    unresolved = lookup_join(postings_with_root, block_stats, ["key"], "inner").filter(
        "reach >= least_need"
    )
    return unresolved.drop("least_need", "roots")
