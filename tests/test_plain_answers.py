"""Check query results on the edge-case tables against pure-Python references independent of the library and its SQL."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, product
from math import floor
from statistics import correlation, mean, median, stdev
from types import SimpleNamespace

import numpy as np
import pytest

from tests.brute_force import SPACE_CHARS, band, names, present
from tests.comparing import assert_same_rows
from tests.samples import SCHEMAS, read_rows
from titlemart.queries import all_queries

MEASURES = ("imdb_rating", "imdb_votes", "metascore", "runtime_min", "year")
REFERENCE_QUERIES = []


def answer(function):
    """Register a reference implementation that yields the expected rows for the query of the same name."""
    REFERENCE_QUERIES.append(function)
    return function


def drop_nulls(rows, *columns):
    return [
        row for row in rows if all(getattr(row, name) is not None for name in columns)
    ]


def values(rows, column):
    return [getattr(row, column) for row in drop_nulls(rows, column)]


def group_rows(rows, get_keys):
    """Group rows by key. A row may belong to any number of groups."""
    groups = defaultdict(list)
    for row in rows:
        for key in get_keys(row):
            groups[key].append(row)
    return dict(groups)


def mean_rating(rows):
    return mean(ratings) if (ratings := values(rows, "imdb_rating")) else None


def round_half_up(number, places):
    return (
        floor(abs(Fraction(number)) * 10**places + Fraction(1, 2))
        / Fraction(10**places)
        * (-1 if number < 0 else 1)
    )


def count_and_correlate(rows, x_column, y_column, method="linear"):
    samples = [
        values(drop_nulls(rows, x_column, y_column), name)
        for name in (x_column, y_column)
    ]
    is_defined = all(len(set(sample)) > 1 for sample in samples)
    return len(samples[0]), (
        float(round_half_up(correlation(*samples, method=method), 4))
        if is_defined
        else None
    )


def primary_country(row):
    return None if row.country is None else row.country.split(",")[0].strip(SPACE_CHARS)


def decade(row):
    return None if row.year is None else int(row.year) // 10 * 10


def quarter(day):
    return day.year, (day.month + 2) // 3


def deduplicate_by_id(rows, id_column):
    return list({getattr(row, id_column): row for row in rows}.values())


def group_changes_by_title(data):
    sorted_changes = sorted(
        data.title_changes, key=lambda change: (change.changed_at, change.change_id)
    )
    return group_rows(
        sorted_changes,
        lambda change: [change.imdb_id] if present(change.imdb_id) else [],
    )


@answer
def calendar_rollup(data):
    def get_rollup_keys(row):
        day = row.added_at
        starts = [
            date(day.year, 1, 1),
            date(day.year, 3 * quarter(day)[1] - 2, 1),
            day.replace(day=1),
            day,
        ]
        path = list(zip(["year", "quarter", "month", "day"], starts))
        return [tuple(path[:depth]) for depth in range(5)]

    groups = group_rows(drop_nulls(data.staged_titles, "added_at"), get_rollup_keys)
    for path in filter(None, groups):
        yield *path[-1], len(groups[path]), mean_rating(groups[path]), len(
            groups[path]
        ) / len(groups[path[:-1]])


@answer
def catalog_growth(data):
    dated = drop_nulls(data.staged_titles, "added_at", "type")
    start = min(values(dated, "added_at"))
    end = max(values(dated, "added_at"))
    for (title_type, rows), offset in product(
        group_rows(dated, lambda row: [row.type]).items(), range((end - start).days + 1)
    ):
        ages = [offset - (row.added_at - start).days for row in rows]
        yield title_type, start + timedelta(offset), ages.count(0), sum(
            a >= 0 for a in ages
        ), sum(0 <= a < 28 for a in ages)


@answer
def genre_share_trend(data):
    quarters = group_rows(
        drop_nulls(data.staged_titles, "added_at"), lambda row: [quarter(row.added_at)]
    )
    counts = {
        key: Counter(genre for row in rows for genre in names(row.genre))
        for key, rows in quarters.items()
    }
    for (year, qtr), genres in counts.items():
        for genre, n in genres.items():
            rank = 1 + sum(other > n for other in genres.values())
            prior_counts = counts.get((year - 1, qtr), Counter())
            yield year, qtr, genre, n, n / len(quarters[year, qtr]), rank, prior_counts[
                genre
            ]


@answer
def release_to_catalog_lag(data):
    valid_rows = drop_nulls(data.staged_titles, "released_at", "added_at", "type")
    for key, rows in group_rows(
        valid_rows, lambda row: [(row.added_at.year, row.type)]
    ).items():
        lags = [float((row.added_at - row.released_at).days) for row in rows]
        yield *key, len(lags), sum(lag < 0 for lag in lags), mean(lags), *np.quantile(
            lags, [0.5, 0.9]
        ).tolist()


@answer
def series_running_per_year(data):
    running = Counter()
    started = Counter()
    ended = Counter()
    for row in data.raw_titles:
        if row.type == "series" and (
            match := re.fullmatch(
                " *([0-9]{4})(?:([-–])([0-9]{4})?)? *", row.year or ""
            )
        ):
            is_ongoing = bool(match[2] and not match[3])
            if years := range(
                int(match[1]), (2025 if is_ongoing else int(match[3] or match[1])) + 1
            ):
                running.update(years)
                started[years[0]] += 1
                ended[years[-1]] += not is_ongoing
    yield from ((year, n, started[year], ended[year]) for year, n in running.items())


@answer
def catalog_cube(data):
    def get_cube_keys(row):
        dimensions = {4: row.type, 2: primary_country(row), 1: decade(row)}
        return [
            (
                mask,
                *(None if mask & bit else value for bit, value in dimensions.items()),
            )
            for mask in range(8)
        ]

    for key, rows in group_rows(data.staged_titles, get_cube_keys).items():
        votes = values(rows, "imdb_votes")
        yield *key, len(rows), len(drop_nulls(rows, "imdb_rating")), mean_rating(
            rows
        ), (sum(votes) if votes else None)


@answer
def weighted_genre_totals(data):
    def weighted_sum(rows, column=None):
        return sum(
            ((getattr(row, column) or 0) if column else 1) / len(names(row.genre))
            for row in rows
        )

    for genre, rows in group_rows(
        data.staged_titles, lambda row: names(row.genre)
    ).items():
        rated_rows = drop_nulls(rows, "imdb_rating")
        rating = (
            weighted_sum(rated_rows, "imdb_rating") / weighted_sum(rated_rows)
            if rated_rows
            else None
        )
        yield genre, len(rows), weighted_sum(rows), weighted_sum(
            rows, "imdb_votes"
        ), rating


@answer
def top_titles_per_genre(data):
    valid_rows = drop_nulls(data.staged_titles, "imdb_rating", "year")
    valid_rows.sort(
        key=lambda row: (
            -row.imdb_rating,
            row.imdb_votes is None,
            -(row.imdb_votes or 0),
            row.record_id,
        )
    )
    for key, rows in group_rows(
        valid_rows, lambda row: [(genre, decade(row)) for genre in names(row.genre)]
    ).items():
        for position, row in enumerate(rows[:10], start=1):
            yield *key, position, row.record_id, row.title, row.imdb_rating, row.imdb_votes


@answer
def weighted_rating_rank(data):
    valid_rows = [
        row
        for row in drop_nulls(data.staged_titles, "imdb_rating", "imdb_votes")
        if row.imdb_votes >= 0
    ]
    ratings, votes = (
        [Fraction(str(x)) for x in values(valid_rows, name)]
        for name in ("imdb_rating", "imdb_votes")
    )
    prior = round_half_up(mean(ratings), 2)
    scores = [
        round_half_up((n * rating + 1000 * prior) / (n + 1000), 4)
        for rating, n in zip(ratings, votes)
    ]
    for row, score in zip(valid_rows, scores):
        yield row.record_id, float(score), 1 + sum(other > score for other in scores)


@answer
def coproduction_pairs(data):
    for pair, rows in group_rows(
        data.staged_titles, lambda row: combinations(sorted(names(row.country)), 2)
    ).items():
        union_size = sum(
            not set(pair).isdisjoint(names(row.country)) for row in data.staged_titles
        )
        yield *pair, len(rows), mean_rating(rows), len(rows) / union_size


@answer
def recode_countries(data):
    lookup = {
        row.spelling: (row.country_name, row.region_name) for row in data.country_lookup
    }
    for row in data.staged_titles:
        yield row.record_id, primary_country(row), *lookup.get(
            primary_country(row), (None, None)
        )


@answer
def awards_by_rating_band(data):
    def extract_counts(rows, *patterns):
        matches_per_row = (
            [re.search(pattern, (row.awards or "").lower()) for pattern in patterns]
            for row in rows
        )
        return [
            float(sum(int(match[1]) for match in matches if match))
            for matches in matches_per_row
        ]

    for band_name, rows in group_rows(
        drop_nulls(data.staged_titles, "imdb_rating"),
        lambda row: [band(row.imdb_rating)],
    ).items():
        wins = extract_counts(rows, "won ([0-9]+)", "([0-9]+) win")
        nominations = extract_counts(
            rows, "nominated for ([0-9]+)", "([0-9]+) nomination"
        )
        yield band_name, len(rows), sum(n > 0 for n in wins), mean(wins), mean(
            nominations
        )


@answer
def dim_director_with_bridge(data):
    directors = sorted(
        {name for row in data.staged_titles for name in names(row.director)}
    )
    for row in data.staged_titles:
        for order, name in enumerate(names(row.director), start=1):
            yield row.record_id, name, directors.index(name) + 1, order, 1 / len(
                names(row.director)
            )


@answer
def director_type_matrix(data):
    title_types = ("episode", "movie", "series")
    valid_rows = [
        row
        for row in drop_nulls(data.staged_titles, "imdb_rating")
        if row.type in title_types
    ]
    for director, rows in group_rows(
        valid_rows, lambda row: names(row.director)
    ).items():
        yield director, *(
            mean_rating([row for row in rows if row.type == title_type]) or 0.0
            for title_type in title_types
        )


@answer
def director_track_record(data):
    valid_rows = drop_nulls(data.staged_titles, "year", "imdb_rating")
    for director, rows in group_rows(
        valid_rows, lambda row: names(row.director)
    ).items():
        for row in rows:
            prior_titles = [other for other in rows if other.year < row.year]
            gap_years = (
                int(row.year - max(values(prior_titles, "year")))
                if prior_titles
                else None
            )
            yield row.record_id, director, row.imdb_rating, len(
                prior_titles
            ), mean_rating(prior_titles), gap_years


@answer
def measure_summary(data):
    by_type = group_rows(drop_nulls(data.staged_titles, "type"), lambda row: [row.type])
    for (title_type, rows), measure in product(by_type.items(), MEASURES):
        non_null = values(rows, measure)
        stats = 7 * [None]
        if non_null:
            quartiles = np.quantile(non_null, [0, 0.25, 0.5, 0.75, 1]).tolist()
            stats = [
                mean(non_null),
                stdev(non_null) if len(non_null) > 1 else None,
                *quartiles,
            ]
        yield title_type, measure, len(non_null), len(rows) - len(non_null), *stats


@answer
def genre_correlation_matrix(data):
    for genre, rows in group_rows(
        data.staged_titles, lambda row: names(row.genre)
    ).items():
        yield from (
            (genre, *pair, *count_and_correlate(rows, *pair))
            for pair in combinations(MEASURES, 2)
        )


@answer
def rank_correlations(data):
    for measure in ("runtime_min", "imdb_votes", "metascore"):
        yield measure, *count_and_correlate(
            data.staged_titles, measure, "imdb_rating", "ranked"
        )


@answer
def genre_outliers(data):
    for genre, rows in group_rows(
        drop_nulls(data.staged_titles, "imdb_rating"), lambda row: names(row.genre)
    ).items():
        ratings = values(rows, "imdb_rating")
        for row in rows if len(set(ratings)) > 1 else []:
            if abs(z := (row.imdb_rating - mean(ratings)) / stdev(ratings)) > 2:
                yield genre, row.record_id, row.imdb_rating, z, (
                    "high" if z > 0 else "low"
                )


@answer
def robust_runtime_outliers(data):
    for title_type, rows in group_rows(
        drop_nulls(data.staged_titles, "type", "runtime_min"), lambda row: [row.type]
    ).items():
        median_runtime = median(values(rows, "runtime_min"))
        mad = median(abs(row.runtime_min - median_runtime) for row in rows)
        for row in rows if mad else []:
            if (
                abs(modified_z := 0.6745 * (row.runtime_min - median_runtime) / mad)
                > 3.5
            ):
                yield row.record_id, title_type, row.runtime_min, median_runtime, mad, modified_z


@answer
def duplicate_id_report(data):
    for imdb_id, rows in group_rows(
        drop_nulls(data.staged_titles, "imdb_id"), lambda row: [row.imdb_id]
    ).items():
        versions = {tuple((vars(row) | {"record_id": None}).values()) for row in rows}
        n_genre_entries = sum(genre.count(",") + 1 for genre in values(rows, "genre"))
        if len(rows) > 1:
            yield imdb_id, len(rows), len(versions), n_genre_entries, len(
                rows
            ) * n_genre_entries


@answer
def title_history(data):
    def get_state(change):
        tracked = (
            change.title,
            change.type,
            change.rated,
            change.genre,
            change.country,
        )
        return None if change.change_kind == "delete" else tuple(map(present, tracked))

    for imdb_id, changes in group_changes_by_title(data).items():
        transitions = [(None, None)]
        for changed_at, state in {
            change.changed_at: get_state(change) for change in changes
        }.items():
            transitions += [(changed_at, state)] if state != transitions[-1][1] else []
        end_times = [changed_at for changed_at, _ in transitions[1:]] + [None]
        versions = [
            (start, end, *tracked)
            for (start, tracked), end in zip(transitions, end_times)
            if tracked
        ]
        yield from (
            (imdb_id, number, *version)
            for number, version in enumerate(versions, start=1)
        )


@answer
def readings_with_title_version(data):
    changes = group_changes_by_title(data)
    for reading in deduplicate_by_id(data.rating_readings, "reading_id"):
        version = (None, "unchanged", None, None)
        for change in changes.get(reading.imdb_id, []):
            if change.changed_at <= reading.read_at:
                edit = ("edited", present(change.type), present(change.rated))
                version = (
                    change.change_id,
                    *(
                        ("removed", None, None)
                        if change.change_kind == "delete"
                        else edit
                    ),
                )
        yield reading.reading_id, reading.imdb_id, reading.read_at, *version


@answer
def feed_lateness_audit(data):
    def is_out_of_order(reading):
        title_readings = [
            row
            for row in drop_nulls(data.rating_readings, "imdb_id")
            if row.imdb_id == reading.imdb_id
        ]
        return any(
            row.arrived_at < reading.arrived_at and row.read_at > reading.read_at
            for row in title_readings
        )

    for day, rows in group_rows(
        data.rating_readings, lambda row: [row.arrived_at.date()]
    ).items():
        readings = deduplicate_by_id(rows, "reading_id")
        delays = [(row.arrived_at - row.read_at).total_seconds() for row in readings]
        n_late = sum(delay > 3600 for delay in delays)
        n_out_of_order = sum(map(is_out_of_order, readings))
        yield day, len(readings), len(rows) - len(readings), n_late, max(
            delays
        ), n_out_of_order


@pytest.mark.parametrize("expected", REFERENCE_QUERIES)
def test_query_matches_python_reference(spark, odd_dir, expected):
    tables = {
        name: [SimpleNamespace(**row) for row in read_rows(odd_dir, name)]
        for name in SCHEMAS
    }
    expected_rows = list(expected(SimpleNamespace(**tables)))
    assert expected_rows
    assert_same_rows(all_queries()[expected.__name__](spark, odd_dir), expected_rows)
