"""Tests for streaming jobs across micro-batches, restarts and replays."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from scholarloom.plans import extraction, store
from scholarloom.sources.inputs import locate_table
from scholarloom.sources.tables import Table
from scholarloom.streaming import (
    articles,
    articles_sql,
    drift,
    drift_sql,
    responses,
    responses_sql,
)
from scholarloom.streaming.runner import deduplicate_stream, read_stream
from tests import brute_force
from tests.builders import page_xml, points, record_xml, make_response
from tests.support import (
    NOON,
    append_rows,
    assert_same_rows,
    load_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


def simulate_crash_before_commit(output: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commit_log,) = Path(output).glob("*/_stream/commits")
    last_batch_id = max(
        int(file.name) for file in commit_log.iterdir() if file.name.isdigit()
    )
    for file in commit_log.iterdir():
        if file.name in (str(last_batch_id), f".{last_batch_id}.crc"):
            file.unlink()


def run_with_crash_and_late_data(
    spark, job, table: str, rows: list[dict], source: str, output: str
):
    """Run the job on alternate rows, simulate a crash, then restart with the rest as late, possibly duplicate data."""
    append_rows(source, table, rows[::-2])
    job(spark, source, output)
    simulate_crash_before_commit(output)
    append_rows(source, table, rows[-2::-2])
    return job(spark, source, output)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            responses.stream_search_progress,
            "api_responses",
            responses_sql.SEARCH_PROGRESS,
        ),
        (responses.stream_crawl_health, "api_responses", responses_sql.CRAWL_HEALTH),
        (
            articles.stream_author_rows,
            "article_documents",
            articles_sql.AFFILIATED_AUTHOR_ROWS,
        ),
        (
            articles.stream_article_upsert,
            "article_records",
            articles_sql.NEWEST_ARTICLES,
        ),
        (drift.stream_cluster_counts, "author_entries", drift_sql.DAILY_CLUSTER_COUNTS),
        (drift.stream_new_tokens, "author_entries", drift_sql.NEW_TOKENS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_reference_sql_across_batches_and_restarts(
    spark, sample, source_with_model, output, job, table, sql
):
    rows = load_rows(sample, table)
    redelivered = rows[:21] if table == "api_responses" else []
    result = run_with_crash_and_late_data(
        spark, job, table, redelivered + rows, source_with_model, output
    )
    assert_same_rows(result, run_sql(sample, sql))


def test_each_response_is_stored_exactly_once(spark, sample, source, output):
    rows = load_rows(sample, "api_responses")
    job = responses.stream_harvest_records
    expected = [
        response
        | {
            "record_pos": position,
            "article_id": brute_force.article_id(record),
            "journal_name": brute_force.text_of(
                record.find("journalInfo/journal-name")
            ),
            "author_count": len(record.findall(brute_force.AUTHORS_PATH)),
        }
        for response in brute_force.distinct_responses(sample)
        for position, record in enumerate(brute_force.parse_page(response)[2] or [])
    ]
    assert_same_rows(
        run_with_crash_and_late_data(
            spark, job, "api_responses", rows[:21] + rows, source, output
        ),
        expected,
    )


def test_stream_is_partially_deduplicated_before_shuffle(spark, source, output):
    for _ in range(2):
        append_rows(
            source,
            "api_responses",
            [make_response(i % 7 if i % 3 else -1) for i in range(25_000)],
        )
    stream = deduplicate_stream(
        read_stream(source, "api_responses", Table(spark, output, "")), "response_id"
    )
    query = (
        stream.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=output)
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 8 and state.customMetrics["numDroppedDuplicateRows"] <= 8
    )


def test_stream_reads_harvested_documents_incrementally(spark, source):
    def harvest_page(page: int) -> None:
        body = page_xml(
            record_xml(authors=f"<author>Ann {page}(North)</author><author>Bo</author>")
        )
        append_rows(
            source,
            "api_responses",
            [
                make_response(page, body, page=page),
                make_response(100, "<cut", search_id=2),
            ],
        )
        store.harvest_to_store(spark, source, source)

    with pytest.raises(FileNotFoundError, match="article_documents"):
        articles.stream_author_rows(spark, source, source)
    harvest_page(1)
    documents = locate_table(spark, source, "article_documents")
    for page in (2, 3):
        harvest_page(page)
        Path(documents.latest().folder, "_SUCCESS").unlink()
        harvest_page(page)
        batch = extraction.extract_author_rows(spark, source, source).dropna(
            subset="affiliation"
        )
        assert collect_sorted_tuples(
            articles.stream_author_rows(spark, source, source)
        ) == collect_sorted_tuples(batch)
        assert batch.count() == page

    documents.compact()
    assert [
        articles.stream_author_rows(spark, source, target).count()
        for target in (source, None)
    ] == [3, 3]
    documents.replace(documents.read())
    with pytest.raises(StreamingQueryException, match="rebuilt"):
        articles.stream_author_rows(spark, source, source)


@pytest.fixture
def two_centres(source) -> str:
    centres = [
        {"centre_id": 4, "centre": [0.0, 0, 0]},
        {"centre_id": 9, "centre": [100.0, 0, 0]},
    ]
    return append_rows(source, "saved_centres", centres)


def test_online_centre_equals_cluster_mean_without_decay(spark, two_centres, output):
    def job(*args):
        return drift.stream_online_centres(*args, half_life=np.inf, saved_weight=0.0)

    coords = np.random.default_rng(0).normal(3, 1, (200, 3))
    rows = points(*coords.tolist(), None, [1.0, np.nan, 0])
    updated, unchanged = collect_sorted_tuples(
        run_with_crash_and_late_data(
            spark, job, "author_points", rows, two_centres, output
        )
    )
    mean = coords.mean(axis=0)
    assert updated == pytest.approx((4, *mean, np.linalg.norm(mean), 200, 200))
    assert unchanged == (9, 100, 0, 0, 0, 0, 0)


def test_decay_applies_within_a_batch(spark, two_centres):
    append_rows(
        two_centres,
        "author_points",
        points(*[[-10.0, 0, 0]] * 1600, *[[10.0, 0, 0]] * 1600)[::-1],
    )
    (updated,) = collect_dicts(
        drift.stream_online_centres(spark, two_centres, half_life=200.0).filter(
            "centre_id = 4"
        )
    )
    assert (
        9.8 < updated["x"] < 10
        and updated["points"] == 3200
        and updated["weight"] < 400
    )


def test_decay_depends_on_point_count_not_id_gaps(spark, two_centres):
    rows = points(*[[-10.0, 0, 0]] * 100, *[[10.0, 0, 0]] * 100)
    append_rows(
        two_centres,
        "author_points",
        [row | {"point_id": row["point_id"] ** 8} for row in rows],
    )
    (updated,) = collect_dicts(
        drift.stream_online_centres(spark, two_centres, half_life=50.0).filter(
            "centre_id = 4"
        )
    )
    weights = 0.5 ** (np.arange(200)[::-1] / 50)
    total_weight = weights.sum() + 100 * 0.5**4
    assert (updated["x"], updated["weight"]) == pytest.approx(
        (weights @ np.repeat([-10, 10], 100) / total_weight, total_weight)
    )


def test_late_points_are_weighted_by_event_time(spark, two_centres, output):
    def job(*args):
        return drift.stream_drifting_centres(
            *args, half_life_days=1.0, saved_weight=0.0
        )

    x_by_day = {0: 8.0, 2: 2.0, 1: 4.0, 3: 1.0}
    rows = [
        {"point_id": d, "arrived_at": NOON + timedelta(d), "pca_features": [x, 0, 0]}
        for d, x in x_by_day.items()
    ]
    updated, _ = collect_sorted_tuples(
        run_with_crash_and_late_data(
            spark, job, "arriving_points", rows, two_centres, output
        )
    )
    assert updated == pytest.approx((4, 4 / 1.875, 0, 0, 4 / 1.875, 1.875, 4))
