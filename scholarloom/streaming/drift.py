"""Streaming jobs that apply a saved model to incoming rows and monitor it for drift.

``model`` is the directory containing the model's tables; it defaults to ``source``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, sqrt, to_date

from scholarloom.functions.text import tokens
from scholarloom.operators.editions import LatestRecordMerge, AggregateMerge
from scholarloom.operators.kmeans import (
    Centres,
    extract_coordinates,
    squared_distance,
    select_valid_points,
)
from scholarloom.operators.online_kmeans import (
    update_centres,
    timed_by_arrival,
    timed_by_count,
)
from scholarloom.operators.vocabulary import TOKEN_KEYS, unpivot_fields
from scholarloom.plans.scoring import load_model, score_or_quarantine, get_scored_table
from scholarloom.sources.inputs import read_table
from scholarloom.sources.local import create_local_dataframe
from scholarloom.sources.schemas import AXES, TEXT_FIELDS
from scholarloom.sources.tables import Output, Table
from scholarloom.sources.workspace import keeping_nothing
from scholarloom.streaming.runner import read_stream, write_stream

_DAILY_CLUSTER_SCHEMA = "day date, centre_id bigint, entries bigint, distance double"
_NEW_TOKENS_SCHEMA = """
    field_name string, token string, occurrences bigint, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz"""
_ONLINE_CENTRES_SCHEMA = "centre_id bigint, centre array<double>, weight double, points bigint, clock double, version bigint"
# Centres are updated between batches, so the batch size is fixed rather than scaled with the Spark cluster size.
_POINT_BATCH_BYTES = 4 * 2**30
_TOKEN_AGGREGATES = {
    "occurrences": F.sum,
    "first_seen_at": F.min,
    "last_seen_at": F.max,
}


def stream_cluster_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming author entries, store the scored rows, and track each cluster's daily count and mean distance."""
    saved_model = load_model(spark, model or source)
    output_folder = Output(spark, output)
    aggregate_daily = AggregateMerge(
        ["day", "centre_id"], {"entries": F.sum, "distance": F.sum}
    )
    scored_table = get_scored_table(output_folder, "streamed_scores")
    daily_table = output_folder.table(
        "cluster_days", _DAILY_CLUSTER_SCHEMA, merge=aggregate_daily
    )

    def score_batch(batch_df: DataFrame, commit_label: str) -> DataFrame:
        scored_df = scored_table.append(
            score_or_quarantine(batch_df, saved_model), commit_label
        ).read(commit_label)
        return aggregate_daily(
            scored_df.withColumns({"day": to_date("extracted_at"), "entries": lit(1)})
        )

    totals_df = write_stream(
        read_stream(source, "author_entries", daily_table),
        daily_table,
        score_batch,
        every,
    )
    return totals_df.select(
        "day",
        "centre_id",
        "entries",
        (col("distance") / col("entries")).alias("mean_distance"),
    )


def stream_new_tokens(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Collect out-of-vocabulary tokens from incoming author entries for the next retraining of the word vectors."""
    vocabulary_df = read_table(spark, model or source, "token_vectors")
    aggregate_by_text = AggregateMerge(["field_name", "text"], _TOKEN_AGGREGATES)
    aggregate_by_token = AggregateMerge(TOKEN_KEYS, _TOKEN_AGGREGATES)

    def find_unknown_tokens(batch_df: DataFrame, _: str) -> DataFrame:
        extracted_at = col("extracted_at")
        occurrences_df = batch_df.withColumns(
            {
                "occurrences": lit(1),
                "first_seen_at": extracted_at,
                "last_seen_at": extracted_at,
            }
        )
        texts_df = aggregate_by_text(
            unpivot_fields(occurrences_df, TEXT_FIELDS, *_TOKEN_AGGREGATES)
        )
        return aggregate_by_token(
            texts_df.withColumn("token", explode(tokens(col("text"))))
        ).join(vocabulary_df, TOKEN_KEYS, "left_anti")

    table = Output(spark, output).table(
        "new_tokens", _NEW_TOKENS_SCHEMA, merge=aggregate_by_token
    )
    entries_df = read_stream(source, "author_entries", table).dropna(subset=TEXT_FIELDS)
    return write_stream(entries_df, table, find_unknown_tokens, every)


def stream_online_centres(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    half_life: float = 10_000.0,
    saved_weight: float = 100.0,
    every: str | None = None,
) -> DataFrame:
    """Update the saved centres from a stream of points using online k-means with count-based decay.

    A centre is the weighted mean of its points, and a point's weight halves with every ``half_life`` subsequent
    points. Each saved centre has an initial weight of ``saved_weight`` points. Returns each centre's coordinates, its
    ``shift`` from the saved centre, its decayed ``weight`` and the total number of ``points`` ever assigned to it.
    """
    table = _get_centre_table(Output(spark, output), "online_centres")
    points_df = select_valid_points(
        read_stream(source, "author_points", table, _POINT_BATCH_BYTES)
    )
    initial_centres_df = read_table(spark, model or source, "saved_centres").withColumn(
        "weight", lit(saved_weight)
    )
    return _run_online_kmeans(
        points_df,
        timed_by_count,
        initial_centres_df.withColumn("clock", lit(0.0)),
        table,
        half_life,
        every,
    )


def stream_drifting_centres(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    half_life_days: float = 7.0,
    saved_weight: float = 100.0,
    every: str | None = None,
) -> DataFrame:
    """Update the saved centres from a stream of points using online k-means with time-based decay.

    A variant of :func:`stream_online_centres` for timestamped points. Decay is independent of daily volume, late
    points are weighted by their actual age, and a cluster that stops receiving points shows a declining ``weight``.
    """
    table = _get_centre_table(Output(spark, output), "drifting_centres")
    points_df = select_valid_points(
        read_stream(source, "arriving_points", table, _POINT_BATCH_BYTES), "arrived_at"
    )
    initial_centres_df = read_table(spark, model or source, "saved_centres").withColumn(
        "weight", lit(saved_weight)
    )
    return _run_online_kmeans(
        points_df,
        timed_by_arrival,
        initial_centres_df.withColumn("clock", lit(None)),
        table,
        half_life_days,
        every,
    )


def _get_centre_table(output: Output, name: str) -> Table:
    return output.table(
        name,
        _ONLINE_CENTRES_SCHEMA,
        merge=LatestRecordMerge(["centre_id"], ["version"]),
    )


def _run_online_kmeans(
    points: DataFrame,
    assign_time: Callable[[DataFrame, float | None], DataFrame],
    initial_centres_df: DataFrame,
    table: Table,
    half_life: float,
    every: str | None,
) -> DataFrame:
    """Maintain a table of centres seeded from the weighted ``initial_centres_df``, and report each centre's shift."""
    if not table.exists():
        table.replace(
            initial_centres_df.withColumns({"points": lit(0), "version": lit(0)})
        )

    def process_batch(batch_df: DataFrame, _: str) -> DataFrame:
        state = Centres.checked_rows(table.read())
        clock = next((c.clock for c in state), None)
        weights = [c.weight for c in state]
        centres = Centres.from_rows(state)
        with keeping_nothing():
            updated_centres, weights, counts, updated_clock = update_centres(
                assign_time(batch_df, clock), centres, weights, clock, half_life
            )
        progress_columns = (
            counts + [c.points for c in state],
            [updated_clock] * len(state),
            [c.version + 1 for c in state],
        )
        return create_local_dataframe(
            table.spark,
            _ONLINE_CENTRES_SCHEMA,
            updated_centres.ids,
            updated_centres.places.tolist(),
            weights,
            *progress_columns,
        )

    current_centres_df = write_stream(points, table, process_batch, every)
    shift = sqrt(squared_distance(AXES, (get("centre", i) for i in range(len(AXES)))))
    return (
        current_centres_df.select(
            "centre_id", *extract_coordinates("centre"), "weight", "points"
        )
        .join(initial_centres_df.drop("weight"), "centre_id")
        .select("centre_id", *AXES, shift.alias("shift"), "weight", "points")
    )
