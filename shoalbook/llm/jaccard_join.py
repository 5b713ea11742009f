"""Exact Jaccard similarity self-join on word shingles, using partition-based pigeonhole filtering.

See :mod:`shoalbook.llm.segments` for the signature scheme. A *member* is a shingle set in one size
band. The Spark job has five steps:

1. *Filter candidates.* Only the signatures of segment subsets are shuffled. A set that shares too
   few of them cannot match, which prunes most of a corpus. Identical sets are deduplicated.
2. *Assign blocks.* Sets with the same signatures get the same ``cell``, which is split into blocks
   of bounded size. The members of a large cell are first compared with its leader, the most
   representative member. Those that match are flagged ``is_tied``: they are already connected and
   need not be compared with each other.
3. *Replicate.* Each set is sent as a probe row (``is_visitor``) to the other blocks that contain
   one of its lowest-cost signatures.
4. *Verify.* A task indexes a block's subsets and one-deletion neighbourhoods, allocates each
   probe's thresholds by cost, and verifies candidates on their words. It emits an edge per document.
5. *Compute connected components* from those edges.

Posting lists, blocks and matches are never truncated, so every similar pair ends up in the same
component.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoalbook.llm.frames import prepare_arrow_input, bind_once, unpack_row, pack_row
from shoalbook.llm.jaccard_tasks import (
    BAND_BITS,
    BLOCK_KEY,
    EDGE_SCHEMA,
    PROFILE_SCHEMA,
    JaccardTasks,
)
from shoalbook.operators.components import build_edges_by_key, find_component_roots
from shoalbook.operators.joins import broadcast_if_small_result, join_null_safe
from shoalbook.operators.lineage import checkpoint
from shoalbook.operators.rows import first_per_key

_SHINGLES_PER_BUCKET = 3_000_000
_TEXT_KEY = ["doc_id", "text_hash"]
_CELL_KEY = ["band", "cell"]


def find_similar_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: Fraction = Fraction(4, 5),
    block_shingles: int = 100_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    Documents are connected if the Jaccard similarity of their :mod:`~shoalbook.llm.shingles` is at
    least the threshold, compared in integer arithmetic. A task indexes about ``block_shingles``
    shingles at a time, or one longer text. ``docs`` is scanned three times, so it should be a
    materialized table.

    A null or empty text has no shingles and no edges. Rows that share an id belong to the same
    component, and a row with a null id belongs to none. Other columns are ignored, and empty input
    returns an empty result.
    """
    tasks = JaccardTasks(shingle_words, threshold)
    docs = prepare_arrow_input(docs).withColumn("text_hash", xxhash64("text"))
    profiles = checkpoint(
        docs.mapInArrow(tasks.profile, from_arrow_schema(PROFILE_SCHEMA))
    )
    docs = docs.where(col("doc_id").isNotNull())

    candidates = checkpoint(_filter_candidates(docs, profiles, tasks))
    candidate_keys = broadcast_if_small_result(candidates.select(*_TEXT_KEY))
    texts = checkpoint(docs.join(candidate_keys, _TEXT_KEY, "left_semi").distinct())
    block_members = checkpoint(_assign_blocks(candidates, texts, tasks, block_shingles))
    verified_edges = (
        _split_skewed_blocks(_replicate_to_probe_blocks(block_members), block_shingles)
        .join(texts, _TEXT_KEY)
        .repartition(*BLOCK_KEY, "shift")
        .sortWithinPartitions(*BLOCK_KEY, "shift", "is_visitor")
        .mapInArrow(tasks.link, from_arrow_schema(EDGE_SCHEMA))
    )
    leader_edges = block_members.where("is_tied").select("doc_id", "leader_id")
    duplicate_edges = build_edges_by_key(profiles, "doc_id", "set_key")
    roots = find_component_roots(
        checkpoint(verified_edges).union(leader_edges).union(duplicate_edges)
    )
    return profiles.join(
        broadcast_if_small_result(roots.toDF("doc_id", "root")), "doc_id", "left"
    ).select("doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id"))


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the row of ``docs`` with the smallest id in each component, unchanged.

    If several rows share that id, the one whose JSON form sorts first is kept. All rows with a
    null id are kept.
    """
    duplicate_ids = (
        components.where(col("doc_id").isNotNull())
        .groupBy("doc_id", (col("doc_id") == col("component_id")).alias("is_root"))
        .count()
        .where(~col("is_root") | (col("count") > 1))
    )
    duplicate_ids = broadcast_if_small_result(duplicate_ids)
    packed_df = docs.select(pack_row(), "doc_id")
    duplicate_roots = packed_df.join(
        duplicate_ids.where("is_root"), "doc_id", "left_semi"
    )
    deduplicated_roots = duplicate_roots.groupBy("doc_id").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unpack_row(
        packed_df.join(duplicate_ids, "doc_id", "left_anti").unionByName(
            deduplicated_roots
        )
    )


def _filter_candidates(
    docs: DataFrame, profiles: DataFrame, tasks: JaccardTasks
) -> DataFrame:
    """Return the members that may have a match, with their shared posting lists, longest first."""
    total_shingles = profiles.agg(zeroifnull(F.sum("n_shingles"))).first()[0]
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scatter = partial(
        tasks.scatter,
        buckets=max(num_partitions, total_shingles // _SHINGLES_PER_BUCKET),
    )
    shared_postings = checkpoint(
        docs.select("text")
        .mapInArrow(scatter, "bucket long, postings binary")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: tasks.gather(bucket), "signature long, member long"
        )
    )
    signature_stats = shared_postings.groupBy("signature").agg(
        count("*").alias("cost"), F.min("member").alias("hub")
    )
    sorted_lists = sort_array(
        collect_set(struct("cost", "signature", "hub")), asc=False
    )
    postings_with_stats = join_null_safe(
        shared_postings, signature_stats, ["signature"]
    )
    lists_by_member = postings_with_stats.groupBy("member").agg(
        sorted_lists.alias("lists")
    )
    distinct_sets = first_per_key(
        profiles.dropna(subset=["doc_id", "set_key"]), ["set_key"], _TEXT_KEY
    )

    # A member's longest posting lists come from empty segments and boilerplate phrases. The next
    # longest are shared with all its near-duplicates, so their smallest member is the cell id.
    def filter_typical_lists(cost: Column) -> Column:
        return F.filter(
            "lists", lambda entry: entry["cost"].between(cost / 2, cost * 2)
        )

    band = pmod("member", lit(2**BAND_BITS)).cast("int")
    upper_octile_cost = col("lists")[shiftright(size("lists") + 4, 3)]["cost"]
    return (
        lists_by_member.withColumn("set_id", shiftright("member", BAND_BITS))
        .join(distinct_sets, "set_id")
        .where(size("lists") >= get("equal_segments", band - col("home")))
        .withColumn("typical", bind_once(upper_octile_cost, filter_typical_lists))
        .select(
            *_TEXT_KEY,
            "n_shingles",
            band.alias("band"),
            array_min("typical.hub").alias("cell"),
            size("typical").alias("centrality"),
            "lists",
            when(band == col("home"), col("spare_segments")).alias("spare_segments"),
        )
    )


def _assign_blocks(
    members: DataFrame, texts: DataFrame, tasks: JaccardTasks, block_shingles: int
) -> DataFrame:
    """Assign each member to a block, splitting large cells by ``is_tied`` and a hashed ``slot``."""
    large_cells = (
        members.groupBy(*_CELL_KEY)
        .agg(
            least(ceil(F.sum("n_shingles") / block_shingles), count("*")).alias(
                "slots"
            ),
            F.max(struct("centrality", *_TEXT_KEY)).alias("leader"),
        )
        .where(col("slots") > 1)
        .select(*_CELL_KEY, "slots", "leader.doc_id", "leader.text_hash")
        .toDF(*_CELL_KEY, "slots", "leader_id", "leader_hash")
    )
    members = members.join(broadcast_if_small_result(large_cells), _CELL_KEY, "left")
    leader_matches = (
        members.join(texts, _TEXT_KEY)
        .join(
            texts.toDF("leader_id", "leader_hash", "leader_text"),
            ["leader_id", "leader_hash"],
        )
        .select(*_TEXT_KEY, "band", lit(True).alias("is_tied"), "text", "leader_text")
        .mapInArrow(tasks.tie, "doc_id long, text_hash long, band int, is_tied boolean")
    )
    return members.join(
        broadcast_if_small_result(leader_matches), [*_TEXT_KEY, "band"], "left"
    ).withColumns(
        {
            "is_tied": col("is_tied").isNotNull(),
            "slot": zeroifnull(pmod("text_hash", "slots")),
        }
    )


def _replicate_to_probe_blocks(block_members: DataFrame) -> DataFrame:
    """Return a build row for each member's own block and a probe row per other block to search."""
    assignment_cols = [*_TEXT_KEY, "n_shingles", *BLOCK_KEY]
    postings = block_members.select(
        *assignment_cols,
        "slots",
        "spare_segments",
        posexplode("lists").alias("costlier", "list"),
    ).withColumn("signature", col("list.signature"))
    # Map signatures to blocks rather than members. A posting list long enough to cover nearly every
    # slot of a cell is stored as a slot range, so a group of any size takes a single entry.
    target_blocks = postings.groupBy(
        "signature",
        col("cell").alias("host_cell"),
        col("is_tied").alias("host_is_tied"),
        when(col("list.cost") < 2 * col("slots"), col("slot")).alias("named_slot"),
    ).agg(F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"))
    probe_postings = postings.where(col("costlier") >= col("spare_segments"))
    is_same_group = (col("cell") == col("host_cell")) & (
        col("is_tied") == col("host_is_tied")
    )
    is_already_covered = col("is_tied") | expr("first_slot = slot AND last_slot = slot")
    slot_ranges = collect_set(array("first_slot", "last_slot"))
    target_slots = flatten(
        transform(slot_ranges, lambda bounds: sequence(bounds[0], bounds[1]))
    )
    probe_rows = (
        join_null_safe(probe_postings, target_blocks, ["signature"])
        .where(~(is_same_group & is_already_covered))
        .groupBy(*assignment_cols, "host_cell", "host_is_tied")
        .agg(array_distinct(target_slots).alias("host_slots"))
        .withColumn("host_slot", explode("host_slots"))
        .where(~(is_same_group & (col("slot") == col("host_slot"))))
        .select(
            *_TEXT_KEY,
            "n_shingles",
            "band",
            "host_cell",
            "host_is_tied",
            "host_slot",
            lit(True),
        )
    )
    return block_members.select(*assignment_cols, lit(False).alias("is_visitor")).union(
        checkpoint(probe_rows)
    )


def _split_skewed_blocks(assignments: DataFrame, block_shingles: int) -> DataFrame:
    """Salt the probe rows of skewed blocks and replicate the build rows to each salt (``shift``)."""
    skewed_blocks = (
        assignments.where("is_visitor")
        .groupBy(*BLOCK_KEY)
        .agg(
            least(ceil(F.sum("n_shingles") / block_shingles), count("*")).alias(
                "shifts"
            )
        )
        .where(col("shifts") > 1)
    )
    num_salts = coalesce("shifts", lit(1))
    probe_salt = array(pmod(xxhash64("text_hash"), num_salts))
    salts = when(col("is_visitor"), probe_salt).otherwise(
        sequence(lit(0), num_salts - 1)
    )
    assignments = assignments.join(
        broadcast_if_small_result(skewed_blocks), BLOCK_KEY, "left"
    )
    return assignments.select(
        *_TEXT_KEY, *BLOCK_KEY, "is_visitor", explode(salts).alias("shift")
    )
