"""Exact set similarity join: find pairs with a Jaccard similarity of at least 0.5 without comparing all pairs.

Uses prefix filtering: with items ordered by frequency, two sets with ``overlap`` items in common still share one
after each drops its ``overlap - 1`` most frequent items (Chaudhuri et al., 2006). In a large table, however, single
items produce too many chance collisions. Each set therefore extends its prefix by ``parts`` items and hashes it into
that many parts. Similar sets then share ``parts + 1`` items, two of which must fall in the same part, so sets can be
joined on these item pairs (Wang et al., 2016). Each additional prefix item guarantees one more collision, so
candidates with fewer collisions can be pruned without a comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, store

MIN_SIMILARITY = 0.5

_NUM_SALTS = 256
_ITEMS_PER_PART = 4
_ITEMS_PER_COLLISION = 64
_ITEMS_PER_TASK = 500_000


def similar_pairs(sets: DataFrame) -> DataFrame:
    """Return similar pairs (``id_a`` < ``id_b``) with their ``shared`` item count and Jaccard ``similarity``.

    Each input row has an ``id`` and its sorted ``items``. Identical sets are deduplicated before the search,
    so exact duplicates only add the cost of their output rows.
    """
    sets = store(
        sets.withColumn("shape", F.unhex(F.sha2(F.col("items").cast("string"), 256))),
        "sets",
    )
    deduplicated = sets.select("shape", "items").dropDuplicates(["shape"])
    unique_sets = store(
        deduplicated.withColumn("member", F.monotonically_increasing_id()), "shapes"
    )
    candidates = store(candidate_pairs(unique_sets), "candidates")

    overlap = F.size(F.array_intersect("items_a", "items_b"))
    matches = (
        candidates.join(unique_sets.toDF("bucket_a", "items_a", "id_a"), "id_a")
        .join(unique_sets.toDF("bucket_b", "items_b", "id_b"), "id_b")
        .select(
            "bucket_a",
            "bucket_b",
            overlap.alias("shared"),
            (overlap / (F.size("items_a") + F.size("items_b") - overlap)).alias(
                "similarity"
            ),
        )
        .filter(F.col("similarity") >= MIN_SIMILARITY)
    )
    members = sets.select("id", "shape", F.size("items")).toDF(
        "member", "bucket", "shared"
    )
    exact_matches = _shared_buckets(members, "shared").withColumn(
        "similarity", F.lit(1.0)
    )
    return _expand_bucket_pairs(
        matches.unionByName(exact_matches), members, "shared", "similarity"
    )


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """Return candidate pairs of ``member`` ids. Sharing only a template or an incidental item is not enough."""
    total_items = sets.agg(F.sum(F.size("items"))).first()[0] or 0
    num_partitions = max(
        sets.sparkSession.sparkContext.defaultParallelism,
        total_items // _ITEMS_PER_TASK,
    )
    prefixes = store(_select_rare_items(sets, num_partitions), "rare-items")
    members = store(
        _item_pair_buckets(prefixes, num_partitions).unionByName(
            _single_item_buckets(prefixes)
        ),
        "buckets",
    )
    matches = members.select(
        F.col("bucket").alias("bucket_a"), F.col("meets").alias("bucket_b"), "scale"
    ).distinct()
    return (
        _expand_bucket_pairs(matches, members.hint("merge"), "scale")
        .filter(F.col("id_a") != F.col("id_b"))
        .groupBy("id_a", "id_b", "scale")
        .count()
        .filter(F.col("count") >= _required_collisions(F.col("scale")))
        .select("id_a", "id_b")
        .distinct()
    )


def _select_rare_items(sets: DataFrame, num_partitions: int) -> DataFrame:
    """Return the ``items`` to pair and the ``rarest`` to match individually, per ``member``, ``scale`` and part.

    A set's scale is its size rounded down to a power of two. Two sets are matched at the scale of the larger, which
    has at most twice as many items, so each set is indexed at its own scale and the next. Items that occur in only
    one set are dropped. A set is matched on single items (``singly``) if it is too small to partition, or if its item
    pairs would include an item, such as a template item, that is more frequent than all its rarest items combined.
    """
    items = sets.select(
        "member", F.size("items").alias("size"), F.explode("items").alias("item")
    )
    # Force a sort-merge join: these rows compress so well that Spark would otherwise broadcast millions of them.
    item_counts = store(
        items.groupBy("item").count().filter(F.col("count") > 1), "item-counts"
    ).hint("merge")

    size = F.col("size")
    scale = F.col("scale")
    frequency = F.col("count")
    rank = F.col("rank")
    base_scale = F.pow(2, F.length(F.bin(size)) - 1).cast("bigint")
    set_window = Window.partitionBy("member")
    prefix_start = _first_rare_rank(base_scale)
    single_item_collisions = F.sum(
        F.when(rank >= prefix_start, frequency - 1).otherwise(0)
    ).over(set_window)
    max_frequency = F.max(
        F.when(rank >= prefix_start - _num_parts(base_scale), frequency).otherwise(1)
    ).over(set_window)
    return (
        items.join(item_counts, "item")
        .repartition(num_partitions, "member")
        .withColumn(
            "rank", F.row_number().over(set_window.orderBy(frequency.desc(), "item"))
        )
        .withColumn(
            "singly",
            (size < _ITEMS_PER_PART) | (max_frequency > single_item_collisions),
        )
        .withColumn("scale", F.explode(F.array(base_scale, 2 * base_scale)))
        .filter(
            rank
            >= _first_rare_rank(scale)
            - F.when(F.col("singly"), 0).otherwise(_num_parts(scale))
        )
        .groupBy(
            "member",
            "singly",
            "scale",
            F.pmod(F.xxhash64("item"), _num_parts(scale)).alias("part"),
        )
        .agg(
            F.sort_array(F.collect_list("item")).alias("items"),
            F.collect_list(
                F.when(rank >= _first_rare_rank(scale), F.col("item"))
            ).alias("rarest"),
        )
        .drop("part")
    )


def _first_rare_rank(scale: Column) -> Column:
    """Return the rank, by descending frequency, where the single-item prefix starts for this ``size`` and scale."""
    size = F.col("size")
    min_other_size = F.when(scale > size, scale).otherwise(size * MIN_SIMILARITY)
    min_overlap = F.ceil(
        (size + min_other_size) * MIN_SIMILARITY / (1 + MIN_SIMILARITY)
    )
    return min_overlap - _required_collisions(scale) + 1


def _required_collisions(scale: Column) -> Column:
    return F.floor(scale / _ITEMS_PER_COLLISION) + 1


def _num_parts(scale: Column) -> Column:
    return F.greatest(F.floor(scale / _ITEMS_PER_PART), F.lit(1))


def _item_pair_buckets(prefixes: DataFrame, num_partitions: int) -> DataFrame:
    """Build a ``bucket`` for each same-part item pair found in multiple sets, matched (``meets``) only with itself."""
    return (
        prefixes.filter(~F.col("singly"))
        .select(
            "member",
            "scale",
            "items",
            F.posexplode("items").alias("position", "second"),
        )
        .select(
            "member",
            "scale",
            "second",
            F.explode(F.slice("items", 1, F.col("position"))).alias("first"),
        )
        .select(
            "member", "scale", F.xxhash64("scale", "first", "second").alias("bucket")
        )
        .repartition(num_partitions, "bucket")
        .withColumn("count", F.count("*").over(Window.partitionBy("bucket")))
        .filter(F.col("count") > 1)
        .select("member", "scale", "bucket", F.col("bucket").alias("meets"))
    )


def _single_item_buckets(prefixes: DataFrame) -> DataFrame:
    """Build two buckets per item, for ``singly`` sets and for the rest, both matched (``meets``) with the former."""
    keys = ["scale", "item"]
    rarest_items = prefixes.select(
        "member", "singly", "scale", F.explode("rarest").alias("item")
    )
    lookup = broadcast_if_small(rarest_items.filter("singly").select(*keys).distinct())
    return rarest_items.join(lookup, keys, "left_semi").select(
        "member",
        "scale",
        F.xxhash64(*keys, "singly").alias("bucket"),
        F.xxhash64(*keys, F.lit(True)).alias("meets"),
    )


def _shared_buckets(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each bucket with two or more members, paired with itself."""
    buckets = members.groupBy("bucket", *extra_cols).count().filter(F.col("count") > 1)
    return buckets.select(
        F.col("bucket").alias("bucket_a"),
        F.col("bucket").alias("bucket_b"),
        *extra_cols,
    )


def _expand_bucket_pairs(
    matches: DataFrame, members: DataFrame, *extra_cols: str
) -> DataFrame:
    """Expand matched buckets into ordered member pairs, salting the joins to avoid skew from large buckets."""
    salted = members.select(
        "bucket",
        F.pmod(F.xxhash64("member"), F.lit(_NUM_SALTS)).alias("salt"),
        "member",
    )
    salts = salted.groupBy("bucket").agg(F.collect_set("salt"))
    for side in "ab":
        matches = matches.join(
            salts.toDF(f"bucket_{side}", f"salts_{side}"), f"bucket_{side}"
        )
    for side in "ab":
        keys = [f"bucket_{side}", f"salt_{side}"]
        matches = matches.withColumn(keys[1], F.explode(f"salts_{side}")).join(
            salted.toDF(*keys, side), keys
        )
    pairs = matches.filter(
        (F.col("bucket_a") != F.col("bucket_b")) | (F.col("a") < F.col("b"))
    )
    return pairs.select(
        F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), *extra_cols
    )
