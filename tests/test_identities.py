"""Check author identity resolution against hand-written cases and a pure-Python union-find reference."""

from collections import defaultdict

from scholarloom.operators import identities
from scholarloom.operators.identities import text_key
from scholarloom.plans.authors import resolve_author_identities
from scholarloom.sources.workspace import materialise
from tests.builders import make_entry
from tests.support import append_rows, load_rows, collect_sorted_tuples


def brute_force_resolve_identities(entries: list[dict]) -> list[tuple]:
    normalised = [
        (
            e["entry_id"],
            e["paper_id"],
            text_key(e["author"]),
            text_key(e["affiliation"]),
        )
        for e in entries
    ]
    rows = [row for row in normalised if row[2]]
    authors_by_paper = defaultdict(set)
    first_entry_by_key = {}
    for _, paper, name, affiliation in rows:
        authors_by_paper[paper] |= {(name, affiliation)} if affiliation else set()
    parent = {row[0]: row[0] for row in rows}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for entry_id, paper, name, affiliation in rows:
        for match_key in (
            paper,
            *filter(None, [affiliation]),
            *(coauthor for coauthor in authors_by_paper[paper] if coauthor[0] != name),
        ):
            min_root, max_root = sorted(
                [
                    find_root(entry_id),
                    find_root(
                        first_entry_by_key.setdefault((name, match_key), entry_id)
                    ),
                ]
            )
            parent[max_root] = min_root
    papers_by_person = defaultdict(set)
    for entry_id, paper, *_ in rows:
        papers_by_person[find_root(entry_id)].add(paper)
    return sorted(
        (
            entry_id,
            name,
            find_root(entry_id),
            len(papers_by_person[find_root(entry_id)]),
        )
        for entry_id, _, name, _ in rows
    )


def test_identities_match_brute_force(spark, tables):
    assert collect_sorted_tuples(
        resolve_author_identities(spark, tables)
    ) == brute_force_resolve_identities(load_rows(tables, "author_entries"))


def test_merges_name_variants_but_not_unrelated_authors_with_same_name(spark, source):
    mentions = [
        (1, "Zoé  Kim", "North"),
        (1, "Bo", "East"),
        (2, "　ZOÉ\xa0KIM", None),
        (2, "bo", " east"),
        (3, "Zoé Kim", "north"),
        (3, "Zoé Kim", "West"),
        (4, "Zoé Kim", "South"),
        (4, "Bo", ""),
        (4, " ", "East"),
    ]
    rows = [
        make_entry(i, **dict(zip(("paper_id", "author", "affiliation"), row)))
        for i, row in enumerate(mentions)
    ]
    resolved_df = resolve_author_identities(
        spark, append_rows(source, "author_entries", rows)
    )
    zoe, bo = ("zoé kim", 0, 3), ("bo", 1, 2)
    assert [row[1:] for row in collect_sorted_tuples(resolved_df)] == [
        zoe,
        bo,
        zoe,
        bo,
        zoe,
        zoe,
        ("zoé kim", 6, 1),
        ("bo", 7, 1),
    ]


def test_large_author_list_avoids_quadratic_self_join(spark, source):
    large_paper_entries = [
        make_entry(i, paper_id=-1, author=f"A{i}") for i in range(20_000)
    ]
    same_name_entries = [
        make_entry(20_000 + i, author=f"A{i}", affiliation="Elsewhere")
        for i in range(20_000)
    ]
    resolved_df = resolve_author_identities(
        spark,
        append_rows(source, "author_entries", large_paper_entries + same_name_entries),
    )
    assert resolved_df.filter("entry_id = person_id").count() == 40_000


def test_names_are_paired_only_with_coauthors_on_multiple_papers(
    spark, source, monkeypatch
):
    materialised_dfs = []
    monkeypatch.setattr(
        identities,
        "materialise",
        lambda df: materialised_dfs.append(materialise(df)) or materialised_dfs[-1],
    )
    rows = [
        make_entry(i, paper_id=i % 3, author=f"A{i // 3}", affiliation=f"Place {i % 3}")
        for i in range(600)
    ]
    rows += [
        make_entry(600 + paper, paper_id=paper, author="Bo", affiliation="East")
        for paper in (0, 1)
    ]
    resolved_df = resolve_author_identities(
        spark, append_rows(source, "author_entries", rows)
    )
    assert collect_sorted_tuples(resolved_df) == brute_force_resolve_identities(rows)
    assert max(df.count() for df in materialised_dfs) <= len(rows)
