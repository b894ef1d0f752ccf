"""Plain Python and NumPy reference implementations, written for clarity and used to verify the Spark jobs."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import permutations
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import numpy as np

from scholarloom.sources.schemas import TEXT_FIELDS
from tests.support import load_rows

ARTICLE_PATHS = {
    "journal_name": "journalInfo/journal-name",
    "publisher_name": "journalInfo/publisher-name",
    "pub_year": "journalInfo/pub-year",
    "article_categories": "articleInfo/article-categories",
}
AUTHORS_PATH = "articleInfo/author-group/author"
TITLES_PATH = "articleInfo/title-group/article-title"
ABSTRACTS_PATH = "articleInfo/abstract-group/abstract"


def parse_page(response: dict) -> tuple[str, int | None, list[Element] | None]:
    """Return a response's parse status, reported total and records."""
    if response["status"] != 200:
        return "no_answer" if response["status"] is None else "http_error", None, None
    if not response["body"]:
        return "empty_body", None, None
    try:
        root = ElementTree.fromstring(response["body"])
    except ElementTree.ParseError:
        return "malformed", None, None
    if root.tag != "MetaData" or root.find("outputData") is None:
        return "no_output", None, None
    total = root.findtext("outputData/result/total", "").strip()
    records = root.findall("outputData/record")
    return (
        ("ok", int(total), records)
        if re.fullmatch("[0-9]{1,9}", total)
        else ("bad_total", None, records)
    )


def distinct_responses(folder: str) -> list[dict]:
    """Return the responses deduplicated by ``response_id``, in attempt order."""
    by_id = {row["response_id"]: row for row in load_rows(folder, "api_responses")}
    return [by_id[response_id] for response_id in sorted(by_id)]


def latest_page_responses(folder: str) -> dict[int, dict[int, dict]]:
    """Return the latest response and the number of ``attempts``, keyed by search and page."""
    searches = defaultdict(dict)
    for response in distinct_responses(folder):
        pages = searches[response["search_id"]]
        pages[response["page"]] = response | {
            "attempts": pages.get(response["page"], {"attempts": 0})["attempts"] + 1
        }
    return searches


def take_until_failure(pages: dict[int, dict]) -> Iterator[dict]:
    for _, response in sorted(pages.items()):
        if response["status"] != 200:
            return
        yield response


def iter_harvested_records(folder: str) -> Iterator[tuple[dict, Element]]:
    """Yield ``(response, record)`` for each harvested record, with ``record_pos`` added to the response."""
    for pages in latest_page_responses(folder).values():
        for response in take_until_failure(pages):
            for record_pos, record in enumerate(parse_page(response)[2] or []):
                yield response | {"record_pos": record_pos}, record


def text_of(element: Element | None) -> str | None:
    return None if element is None else (element.text or "").strip()


def article_id(record: Element) -> str | None:
    return next(
        (info.get("article-id") for info in record.findall("articleInfo")), None
    )


def extracted_fields(record: Element) -> dict:
    """Extract the four article fields, using ``''`` for a missing element and None for an empty one."""
    raw_fields = {
        name: text_of(record.find(path)) for name, path in ARTICLE_PATHS.items()
    }
    return {
        name: "" if text is None else text or None for name, text in raw_fields.items()
    }


def split_author(entry: str) -> dict:
    match = re.match(r"[^()]*\(([^)]*)\)", entry)
    affiliation = (
        match[1].strip() if match else "" if {"(", ")"} <= set(entry) else None
    )
    return {"author": re.match(r"[^(]*", entry)[0].strip(), "affiliation": affiliation}


def harvested_author_rows(folder: str) -> list[dict]:
    rows = [
        response
        | extracted_fields(record)
        | {"author_pos": author_pos}
        | split_author(text_of(author))
        for response, record in iter_harvested_records(folder)
        for author_pos, author in enumerate(record.findall(AUTHORS_PATH))
    ]
    return filter_complete(rows)


def tokens(text: str) -> list[str]:
    parts = re.split("[ \t\n\v\f\r]", text.lower())
    while text and parts and not parts[-1]:
        parts.pop()
    return parts


def filter_complete(rows: list[dict]) -> list[dict]:
    return [row for row in rows if all(row[name] is not None for name in TEXT_FIELDS)]


def features(
    rows: list[dict], vectors: list[dict], fields: Sequence[str] = TEXT_FIELDS
) -> np.ndarray:
    embeddings = {
        (row["field_name"], row["token"]): np.array(row["embedding"], float)
        for row in vectors
    }
    zero_vector = np.zeros(128)

    def embed_text(name: str, text: str) -> np.ndarray:
        return np.mean(
            [embeddings.get((name, token), zero_vector) for token in tokens(text)]
            or [zero_vector],
            axis=0,
        )

    return np.array(
        [
            np.concatenate([embed_text(name, row[name]) for name in fields])
            for row in rows
        ]
    )


def entry_features(folder: str) -> tuple[list[dict], np.ndarray]:
    entries = filter_complete(load_rows(folder, "author_entries"))
    return entries, features(entries, load_rows(folder, "token_vectors"))


def principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute all principal axes and their variances by singular value decomposition of the centred rows."""
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    return np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    ), singular_values**2 / (len(matrix) - 1)


def valid_points(folder: str) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        row
        for row in load_rows(folder, "author_points")
        if len(row["pca_features"] or []) == 3
    ]
    points = np.array([row["pca_features"] for row in rows], float)
    is_finite = np.isfinite(points).all(axis=1)
    return np.array([row["point_id"] for row in rows])[is_finite], points[is_finite]


def saved_centres(folder: str) -> np.ndarray:
    return np.array(
        [
            row["centre"]
            for row in sorted(
                load_rows(folder, "saved_centres"), key=lambda r: r["centre_id"]
            )
        ]
    )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, None, axis] - other_points[None, :, axis]) ** 2
        for axis in range(points.shape[1])
    )


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    costs = squared_distances(points, centres)
    return costs.argmin(axis=1), costs.min(axis=1)


def gain_from_recentring(points: np.ndarray, centres: np.ndarray) -> float:
    """Return the relative cost reduction from moving each centre to the mean of its assigned points."""
    labels, costs = find_nearest_centres(points, centres)
    clusters = [points[labels == label] for label in set(labels)]
    recentred_cost = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    return 1 - recentred_cost / costs.sum()


def mean_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    is_member = labels[:, None] == np.unique(labels)
    mean_distances = (
        squared_distances(points, points)
        @ is_member
        / np.maximum(is_member.sum(axis=0) - is_member, 1)
    )
    intra_dist = mean_distances[is_member]
    inter_dist = np.where(is_member, np.inf, mean_distances).min(axis=1)
    return np.mean(
        np.where(
            np.bincount(labels)[labels] > 1,
            (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
            0,
        )
    )


def group_cosines(
    rows: list[dict], matrix: np.ndarray, keys: Sequence[str]
) -> tuple[dict[tuple, int], np.ndarray]:
    """Return each group's index and the cosine similarity matrix of the group means, with -inf on the diagonal.

    Groups with an empty key or only zero vectors are excluded.
    """
    groups = defaultdict(list)
    for row, vector in zip(rows, matrix):
        groups[tuple(row[key] for key in keys)].append(vector)
    means = {
        key: np.mean(vectors, axis=0)
        for key, vectors in groups.items()
        if all(key) and np.any(vectors)
    }
    unit_vectors = np.array([mean / np.linalg.norm(mean) for mean in means.values()])
    return {key: i for i, key in enumerate(means)}, np.where(
        np.eye(len(unit_vectors)), -np.inf, unit_vectors @ unit_vectors.T
    )


def power_scores(entries: list[dict], iterations: int = 20) -> list[dict]:
    authors_by_paper = defaultdict(set)
    for row in entries:
        if row["author"] and row["affiliation"]:
            authors_by_paper[row["paper_id"]].add((row["author"], row["affiliation"]))
    adjacency = defaultdict(Counter)
    for author, coauthor in (
        pair
        for authors in authors_by_paper.values()
        for pair in permutations(authors, 2)
    ):
        adjacency[author][coauthor] += 1
    scores = {author: weights.total() for author, weights in adjacency.items()}
    for _ in range(iterations):
        means = {
            p: sum(w * scores[q] for q, w in weights.items()) / weights.total()
            for p, weights in adjacency.items()
        }
        total = sum(means.values())
        scores = {author: mean / total for author, mean in means.items()}
    return [
        {
            "author": p[0],
            "affiliation": p[1],
            "degree": adjacency[p].total(),
            "score": scores[p],
        }
        for p in adjacency
    ]
