"""Co-author graph operators. A person is an exact (author, affiliation) pair; persons who share a paper are linked.

Only :func:`build_coauthor_pairs` enumerates the links. Communities and scores use the bipartite person-paper graph
instead, so a paper with ``n`` authors needs ``n`` rows rather than ``n²``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from scholarloom.functions.columns import index_range
from scholarloom.operators.connectivity import find_component_roots
from scholarloom.operators.overlap import count_shared_groups
from scholarloom.operators.partitioning import (
    hash_bucket,
    prefilter_by_bitmap,
    with_group_aggregates,
)
from scholarloom.session import tune_for_iteration
from scholarloom.sources.schemas import PERSON_FIELDS
from scholarloom.sources.workspace import materialise, materialise_and_measure

# Join keys are salted for any person or paper with more links than this.
LINKS_PER_SPLIT = 100_000
# Papers with at most this many entries yield under eight pairs per entry, too few to justify the shuffles of tiling.
SMALL_PAPER_ENTRIES = 16
_ITERATIONS_PER_PLAN = 5
_NODE_KEYS = {"person": ["person"], "hub": ["hub", "own"]}


def filter_complete_entries(entries: DataFrame) -> DataFrame:
    """Keep entries whose author and affiliation are neither null nor empty."""
    return entries.filter((col("author") != "") & (col("affiliation") != ""))


def build_coauthor_pairs(entries: DataFrame) -> DataFrame:
    """Return each co-author pair once, in name order, with the number of shared papers as ``weight``.

    Small and large papers are separated before any names are shuffled. This takes one scan of the paper ids and one
    scan for each size class, so ``entries`` should be a materialised table.
    """
    group_id = col("paper_id").alias("group_id")
    large_papers = (
        entries.groupBy(group_id).count().filter(col("count") > SMALL_PAPER_ENTRIES)
    )
    members = filter_complete_entries(entries).select(
        group_id, struct(*PERSON_FIELDS).alias("member")
    )
    large = prefilter_by_bitmap(members, large_papers, "group_id")
    small = prefilter_by_bitmap(members, large_papers, "group_id", passing=False)
    pairs = count_shared_groups(large.distinct(), small=small)
    person_cols = [
        col(f"{side}.{name}").alias(f"{name}_{side}")
        for side in "ab"
        for name in PERSON_FIELDS
    ]
    return pairs.select(*person_cols, col("shared").alias("weight"))


def _assign_person_ids(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Use each person's lowest ``entry_id`` as their id. Return the paper-person pairs and an id-to-name lookup."""
    complete = filter_complete_entries(entries).select(
        "entry_id", "paper_id", *PERSON_FIELDS
    )
    with_ids = with_group_aggregates(
        complete, PERSON_FIELDS, salt_by=["entry_id"], person=F.min("entry_id")
    )
    name_if_first_entry = when(col("entry_id") == col("person"), struct(*PERSON_FIELDS))
    rows = materialise(
        with_ids.select("paper_id", "person", name_if_first_entry.alias("name"))
    )
    return rows.select("paper_id", "person").distinct(), rows.dropna(
        subset="name"
    ).select("person", "name.*")


def find_communities(entries: DataFrame) -> DataFrame:
    """Return each person with their connected component's root (its first person in name order) and size."""
    authorships, names = _assign_person_ids(entries)
    # Linking a paper's authors to one of them (a star) gives the same components as linking every pair (a clique).
    star_edges = with_group_aggregates(
        authorships, ["paper_id"], salt_by=["person"], lowest=F.min("person")
    )
    roots = find_component_roots(
        star_edges.select("person", "lowest").toDF("a", "b")
    ).withColumnRenamed("node", "person")
    grouped = with_group_aggregates(
        names.join(roots, "person", "left").select(
            *PERSON_FIELDS, coalesce("root", "person").alias("community")
        ),
        ["community"],
        salt_by=PERSON_FIELDS,
        first=F.min(struct(*PERSON_FIELDS)),
        members=count("*"),
    )
    return grouped.select(
        *PERSON_FIELDS,
        *(col(f"first.{name}").alias(f"root_{name}") for name in PERSON_FIELDS),
        "members",
    )


def power_iteration(
    entries: DataFrame, iterations: int, links_per_piece: int = LINKS_PER_SPLIT
) -> DataFrame:
    """Return each linked person's ``degree`` and ``score`` after power iteration (Lin and Cohen, 2010).

    Scores are initialised to the degrees. Each iteration replaces a score with the weighted mean of its neighbours'
    scores by summing scores per hub and sending the sums back. Means cannot overflow and commute with scaling, so the
    scores are normalised to sum to 1 only once, at the end.
    """
    if iterations < 1:
        raise ValueError("power iteration takes at least one iteration")
    authorships, names = _assign_person_ids(entries)
    links, metrics = materialise_and_measure(
        _build_hub_links(authorships, links_per_piece),
        links=count("*"),
        split=bool_or(greatest("person_pieces", "hub_pieces") > 1),
    )
    scores, total = _propagate_scores(
        tune_for_iteration(links, metrics["links"] or 0),
        iterations,
        split=bool(metrics["split"]),
    )
    person_scores = names.join(
        links.filter("own").select("person", "degree"), "person"
    ).join(scores, "person")
    return person_scores.select(
        *PERSON_FIELDS, "degree", (col("value") / total).alias("score")
    )


def _propagate_scores(
    links: DataFrame, iterations: int, *, split: bool
) -> tuple[DataFrame, float | None]:
    """Run the iterations and return each person's unnormalised score (``value``) and the sum of all scores."""
    value = col("value")
    weighted_value = col("value") * col("weight")
    initial_scores = links.filter("own").select(
        "person", "person_pieces", col("degree").cast("double")
    )
    scores = initial_scores.toDF("person", "pieces", "value")
    for completed in range(0, iterations, _ITERATIONS_PER_PLAN):
        for _ in range(min(_ITERATIONS_PER_PLAN, iterations - completed)):
            hub_sums = _aggregate_messages(
                scores, links, "person", "hub", value, split=split
            )
            scores = _aggregate_messages(
                hub_sums, links, "hub", "person", weighted_value, split=split
            )
        scores, metrics = materialise_and_measure(scores, total=F.sum(value))
    return scores, metrics["total"]


def _build_hub_links(authorships: DataFrame, links_per_piece: int) -> DataFrame:
    """Build the person-hub links, with the ``weight`` of each hub's sum in the person's next score.

    Every paper with multiple authors is a hub. Its sum includes the person's own score, which must not count as a
    neighbour's, so each person also gets a self-loop hub (``own``) with a negative weight that cancels it.
    """
    is_self_loop = col("own")
    num_authors = col("persons")
    num_papers = col("papers")
    coauthored = with_group_aggregates(
        authorships, ["paper_id"], salt_by=["person"], persons=count("*")
    ).filter(num_authors > 1)
    aggregates = {
        "papers": count("*"),
        "degree": F.sum(num_authors - 1),
        "first_paper": F.min("paper_id"),
    }
    loop_flags = when(
        col("paper_id") == col("first_paper"), lit([False, True])
    ).otherwise(lit([False]))
    person_buckets = ceil(num_papers / links_per_piece)
    hub_buckets = when(is_self_loop, 1).otherwise(ceil(num_authors / links_per_piece))
    return (
        with_group_aggregates(
            materialise(coauthored), ["person"], salt_by=["paper_id"], **aggregates
        )
        .withColumn("own", explode(loop_flags))
        .select(
            "person",
            "own",
            "degree",
            when(is_self_loop, col("person")).otherwise(col("paper_id")).alias("hub"),
            (when(is_self_loop, -num_papers).otherwise(1) / col("degree")).alias(
                "weight"
            ),
            person_buckets.alias("person_pieces"),
            hash_bucket(["paper_id"], person_buckets).alias("person_piece"),
            hub_buckets.alias("hub_pieces"),
            hash_bucket(["person"], hub_buckets).alias("hub_piece"),
        )
    )


def _aggregate_messages(
    values: DataFrame,
    links: DataFrame,
    sender: str,
    receiver: str,
    message: Column,
    *,
    split: bool,
) -> DataFrame:
    """Send ``message`` along each sender's links and sum the messages per receiver as its ``value``.

    The join is salted only if ``split`` is set. Otherwise it can reuse the partitioning of the previous aggregation.
    """
    join_keys = _NODE_KEYS[sender]
    if split:
        values = values.withColumn(
            f"{sender}_piece", explode(index_range(col("pieces")))
        )
        join_keys = [*join_keys, f"{sender}_piece"]
    per_receiver = links.join(values.hint("shuffle_hash"), join_keys).groupBy(
        _NODE_KEYS[receiver]
    )
    return per_receiver.agg(
        F.max(f"{receiver}_pieces").alias("pieces"), F.sum(message).alias("value")
    )
