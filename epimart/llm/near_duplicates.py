"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Exact duplicates collapse into one node. LSH banding of its sketch assigns each node to buckets.
2. Each member of a bucket is compared only with the bucket's leader, which connects even a huge
   group of near duplicates with a linear number of comparisons.
3. Members of a bucket that end up in different components may still be similar to each other. An
   exact prefix-filter join checks these, so no bucket is capped and no candidate is dropped.

Every edge is verified against the two full shingle sets.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from epimart.llm.arrays import to_list_array, to_struct_array
from epimart.llm.sketches import band_keys, shingle_sets, sketch_sets
from epimart.llm.tables import join_lookup, materialize, stored, text_digest
from epimart.llm.tasks import map_texts
from epimart.operators.graphs import connected_components
from epimart.operators.joins import join_salted


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Texts match if their Jaccard similarity is at least ``percent``.

    Texts of similarity s share no bucket with a probability of at most (1 - s^band_size)^bands.
    That is 5 in 100 million at the default threshold, and falls steeply for higher similarities.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_size: int = 4

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap.cast("long") >= self.percent * (
            size.cast("long") + other_size - overlap
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and a row is kept if it
    has that id. A null text, or one without words, has no shingles and matches nothing. Null ids
    sort last, so ``component_id`` is null only if all ids in a group are. Duplicate rows get the
    same result.
    """
    sketches = materialize(_sketch_documents(docs, similarity))
    doc_digests = sketches.select("doc_id", "digest", "n_shingles")
    is_singleton = col("is_first_text").isNull()
    component = when(is_singleton, col("doc_id")).otherwise(col("component_id"))
    return join_lookup(
        doc_digests,
        _group_duplicate_texts(docs, sketches, similarity),
        "digest",
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate each group to one row with its smallest id. Rows without words are all kept."""
    with stored(_sketch_documents(docs, similarity)) as sketches:
        texts_to_drop = _group_duplicate_texts(docs, sketches, similarity).filter(
            ~col("is_first_text")
        )
    has_word = coalesce(col("text").rlike(r"[^\x20\x09-\x0D]"), lit(False))
    # Spark also applies the row_number limit before the shuffle, so duplicates don't cause skew.
    dedup_window = Window.partitionBy("digest").orderBy(
        col("row.doc_id").asc_nulls_last()
    )
    return (
        docs.filter(has_word)
        .select(text_digest(), struct("*").alias("row"))
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .join(texts_to_drop, "digest", "left_anti")
        .select("row.*")
        .union(docs.filter(~has_word))
    )


def _sketch_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch_fn = partial(_sketch_slice, similarity=similarity)
    sketch_col = map_texts(
        docs.sparkSession, sketch_fn, "n_shingles long, buckets array<long>"
    )
    return docs.select("doc_id", text_digest(), sketch_col.alias("sketch")).select(
        "doc_id", "digest", "sketch.*"
    )


def _group_duplicate_texts(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``digest``, ``component_id`` and ``is_first_text`` for exact and near duplicates."""
    distinct_texts = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            any_value("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    with stored(distinct_texts) as texts:
        grouped = (
            texts.join(_find_components(docs, texts, similarity), "node", "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .select(
                "digest", "first_id", coalesce("component", "node").alias("component")
            )
        )
        with stored(grouped) as grouped:
            first_text = F.min(
                struct(isnull("first_id").alias("is_null"), "first_id", "digest")
            )
            representatives = grouped.groupBy("component").agg(
                first_text.alias("first")
            )
            groups = join_lookup(grouped, representatives, "component").select(
                "digest",
                col("first.first_id").alias("component_id"),
                (col("digest") == col("first.digest")).alias("is_first_text"),
            )
            return materialize(groups)


def _find_components(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` with at least one edge."""
    with ExitStack() as cleanup:

        def store(df: DataFrame) -> DataFrame:
            return cleanup.enter_context(stored(df))

        node_buckets = texts.select("node", explode("buckets").alias("bucket"))
        shared_buckets = store(
            node_buckets.groupBy("bucket").count().filter("count > 1")
        )
        # The node with the largest total bucket size is the most likely original of its group.
        total_bucket_size = (
            F.sum("count").over(Window.partitionBy("node")).alias("company")
        )
        members = store(
            join_lookup(node_buckets, shared_buckets, "bucket").select(
                "node", "bucket", total_bucket_size
            )
        )
        leader = F.max(struct("company", "node"))["node"].alias("leader")
        leaders = store(members.groupBy("bucket").agg(leader))
        followers = store(
            join_lookup(members, leaders, "bucket").filter("node != leader")
        )

        sets = store(
            _build_shingle_sets(
                docs, texts.join(members, "node", "left_semi"), similarity
            )
        )
        leader_pairs = store(
            followers.selectExpr("node AS a", "leader AS b").distinct()
        )
        components = store(
            connected_components(store(_verify_pairs(leader_pairs, sets, similarity)))
        )

        assignments = store(
            followers.join(components, "node", "left").select(
                "node", "bucket", coalesce("component", "node").alias("component")
            )
        )
        unresolved = join_lookup(
            assignments,
            store(_find_cross_component_keys(assignments, "bucket")),
            "bucket",
            "left_semi",
        )
        unresolved_sets = store(
            sets.join(unresolved.select("node", "component").distinct(), "node")
        )
        shingles = unresolved_sets.select(
            "node",
            "component",
            F.size("set").alias("size"),
            explode("set").alias("shingle"),
        )
        frequencies = store(shingles.groupBy("shingle").count().filter("count > 1"))
        prefixes = store(
            _build_prefix_index(
                join_lookup(shingles, frequencies, "shingle"), similarity
            )
        )
        shared_prefixes = store(
            join_lookup(
                prefixes,
                store(_find_cross_component_keys(prefixes, "shingle")),
                "shingle",
            )
        )
        edges = store(
            _verify_pairs(
                store(_find_prefix_candidates(shared_prefixes, similarity)),
                sets,
                similarity,
            )
        )
        if edges.isEmpty():
            return materialize(components)
        return materialize(connected_components(edges.union(components)))


def _build_shingle_sets(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a shingle ``set`` for candidate nodes only, since sets are larger than their texts."""
    candidates = join_lookup(
        docs.select(text_digest(), "text"), texts.select("digest", "node"), "digest"
    )
    shingle_fn = partial(_shingle_slice, size=similarity.shingle_words)
    return candidates.dropDuplicates(["node"]).select(
        "node", map_texts(docs.sparkSession, shingle_fn, "array<long>").alias("set")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose full shingle sets meet the similarity threshold."""
    for side in ("a", "b"):
        pairs = join_salted(pairs, sets.toDF(side, f"set_{side}"), [side], "inner")
    overlap = F.size(array_intersect("set_a", "set_b"))
    is_match = similarity.is_reached(overlap, F.size("set_a"), F.size("set_b"))
    return pairs.filter(is_match).select("a", "b")


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that span multiple components, each with its ``largest`` component."""
    return (
        df.groupBy(key, "component")
        .count()
        .groupBy(key)
        .agg(
            count("*").alias("components"),
            max_by("component", "count").alias("largest"),
        )
        .filter("components > 1")
        .select(key, "largest")
    )


def _build_prefix_index(shingles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's prefix: shared shingles rare enough to be its first overlap with a match.

    ``remaining`` counts the set's shingles from the current one on, ordered rarest first. It is an
    upper bound on the overlap of two sets with no rarer shingle in common. Boilerplate is frequent,
    so it sorts last.
    """
    most_frequent_first = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    return (
        shingles.withColumn("remaining", row_number().over(most_frequent_first))
        .filter(similarity.is_reached(col("remaining"), col("size"), col("remaining")))
        .drop("count")
    )


def _find_prefix_candidates(
    shared_prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and could still meet the threshold.

    One side of the self-join excludes the shingle's largest component, so no pairs are generated
    within that component.
    """
    smaller_components = shared_prefixes.filter("component != largest").select(
        "shingle", struct("node", "component", "size", "remaining").alias("other")
    )
    max_overlap = least("remaining", "other.remaining")
    return (
        join_lookup(shared_prefixes, smaller_components, "shingle")
        .filter("component = largest OR component < other.component")
        .filter(similarity.is_reached(max_overlap, col("size"), col("other.size")))
        .selectExpr("least(node, other.node) AS a", "greatest(node, other.node) AS b")
        .distinct()
    )


def _sketch_slice(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    shingles, bounds = shingle_sets(texts, similarity.shingle_words)
    sketches = sketch_sets(shingles, bounds, similarity.bands * similarity.band_size)
    keys = band_keys(sketches, similarity.bands)
    buckets = to_list_array(keys.ravel(), np.arange(len(texts) + 1) * similarity.bands)
    return to_struct_array(n_shingles=np.diff(bounds), buckets=buckets)


def _shingle_slice(texts: pa.Array, size: int) -> pa.Array:
    shingles, bounds = shingle_sets(texts, size)
    return to_list_array(shingles.view(np.int64), bounds)
