"""Brute-force, single-machine reference implementations used to verify the library's results."""

import csv
import io
import math
import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime
from itertools import permutations

import numpy as np

from tests.samples import BYTE_ORDER_MARK
from titlemart.functions.parsing import MISSING_MARKERS
from titlemart.schema import CATALOG_COLUMNS

SPACE_CHARS = "".join(
    char
    for char in map(chr, range(sys.maxunicode))
    if unicodedata.category(char) == "Zs"
)


def present(text: str | None) -> str | None:
    """Return the text, or None if it is a missing-value marker."""
    return None if text in MISSING_MARKERS else text


def names(text: str | None) -> list[str]:
    """Split a comma-separated list into distinct non-empty items, in order of first occurrence."""
    return [
        name
        for name in dict.fromkeys(
            item.strip(SPACE_CHARS) for item in (text or "").split(",")
        )
        if name
    ]


def band(rating: float | None) -> str | None:
    """Return the band that a rating falls into."""
    if rating is None:
        return None
    return (
        "excellent"
        if rating >= 8
        else "good" if rating >= 6.5 else "average" if rating >= 5 else "below_average"
    )


def build_measure_matrix(
    titles: Sequence[dict], measures: Sequence[str]
) -> tuple[list[dict], np.ndarray]:
    """Return the titles with a valid vote count and no null measures, and a matrix of their measure values."""
    with_votes = [
        row
        for row in titles
        if row["imdb_votes"] is not None and row["imdb_votes"] >= 0
    ]
    with_log_votes = [
        row | {"log_votes": math.log1p(row["imdb_votes"])} for row in with_votes
    ]
    rows = [
        row for row in with_log_votes if all(row[name] is not None for name in measures)
    ]
    return rows, np.array([[row[name] for name in measures] for row in rows])


def standardize_features(titles: Sequence[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return record ids and the z-scored feature vectors used for title similarity."""
    rows, values = build_measure_matrix(
        titles, ["year", "runtime_min", "imdb_rating", "log_votes"]
    )
    return np.array([row["record_id"] for row in rows]), (
        values - values.mean(axis=0)
    ) / values.std(axis=0, ddof=1)


def nearest(
    ids: np.ndarray, points: np.ndarray, k: int
) -> list[tuple[int, int, int, float]]:
    """Return (id, rank, neighbor id, distance) for each point's k nearest neighbors."""
    results = []
    for query_id, point in zip(ids, points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        neighbors = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        results += [
            (int(query_id), rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(neighbors, start=1)
        ]
    return results


def count_director_pairs(titles: Sequence[dict]) -> Counter:
    """Count the shared credits for each ordered pair of directors."""
    return Counter(
        pair for row in titles for pair in permutations(names(row["director"]), 2)
    )


def find_connected_components(nodes: Sequence, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _has_stray_quote(text: str) -> bool:
    before_opening_quotes = text.split('"')[:-1:2]
    return any(
        segment and segment[-1] not in ",\n" for segment in before_opening_quotes
    )


def parse_delivery(content: str) -> tuple[str, list[dict], int]:
    """Parse a delivered CSV file and return its status, its records and the number of records with too few fields."""
    # Mask lone carriage returns, which the csv module would treat as line terminators.
    text = re.sub("\r(?!\n)", "\x01", content.removeprefix(BYTE_ORDER_MARK))
    try:
        rows = [
            row for row in csv.reader(io.StringIO(text, newline=""), strict=True) if row
        ]
    except csv.Error:
        return "bad_quoting", [], 0
    if _has_stray_quote(text):
        return "bad_quoting", [], 0
    if not rows:
        return "empty", [], 0
    header, *rows = [[field.replace("\x01", "\r") for field in row] for row in rows]
    if any(header.count(name) != 1 for name in CATALOG_COLUMNS):
        return "bad_header", [], 0
    if any(len(row) > len(header) for row in rows):
        return "long_record", [], 0
    records = [
        {name: present(dict(zip(header, row)).get(name)) for name in CATALOG_COLUMNS}
        for row in rows
    ]
    return "accepted", records, sum(len(row) < len(header) for row in rows)


def _extract_number(text: str, pattern: str) -> float | None:
    match = re.search(pattern, text)
    return float(match[0]) if match else None


def _number(text: str) -> float | None:
    try:
        return (
            float(text)
            if set(text) <= set("0123456789+-.eE ") and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def _parse_date(text: str, layout: str) -> date | None:
    try:
        return datetime.strptime(text, layout).date() if text == text.strip() else None
    except ValueError:
        return None


def clean(record: dict) -> tuple:
    """Convert a raw record to its sixteen staging column values."""
    converters = {
        "year": lambda text: _extract_number(text, "[0-9]{4}"),
        "released_at": lambda text: _parse_date(text, "%d %b %Y"),
        "added_at": lambda text: _parse_date(text, "%B %d, %Y"),
        "runtime": lambda text: _extract_number(text, "[0-9]+"),
        "metascore": _number,
        "imdb_rating": _number,
        "imdb_votes": lambda text: _number(text.replace(",", "")),
    }
    return tuple(
        present(record[name]) and converters.get(name, str)(record[name])
        for name in CATALOG_COLUMNS
    )
