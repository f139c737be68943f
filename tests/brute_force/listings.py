"""Reference implementations of the iterative listing jobs, using pairwise comparisons and dense matrices."""

import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np

from rentlake.schemas import OFFER_KEYS
from tests.support import read_rows


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def offer_of(row: dict) -> tuple:
    return tuple(row[name] for name in OFFER_KEYS)


def priced_rows(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_rows(data_dir, "raw_listings")
        if 0 < (row["price"] or 0) < math.inf
    ]


@cache
def edit_distance(a: str, b: str) -> int:
    distances = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, distances = distances, [i]
        for j, char_b in enumerate(b, 1):
            distances.append(
                min(
                    prev_row[j] + 1,
                    distances[-1] + 1,
                    prev_row[j - 1] + (char_a != char_b),
                )
            )
    return distances[-1]


def normalize_locations(data_dir: str) -> Iterator[dict]:
    def normalize_text(text: str | None) -> str:
        chars = (
            char
            for char in unicodedata.normalize("NFD", text or "")
            if unicodedata.category(char)[0] != "M"
        )
        return " ".join("".join(chars).lower().split())

    counts = Counter(
        (row["address"], row["neighborhood"])
        for row in read_rows(data_dir, "raw_listings")
    )
    for (address, neighborhood), row_count in counts.items():
        street, _, rest = normalize_text(address).partition(",")
        for abbreviation, expansion in [
            ("r. ", "rua "),
            ("av. ", "avenida "),
            ("tv. ", "travessa "),
        ]:
            street = (
                expansion + street.removeprefix(abbreviation)
                if street.startswith(abbreviation)
                else street
            )
        *districts, city = normalize_text(neighborhood).split(",")
        parts = {
            "street": street,
            "house_number": "".join(re.findall("[0-9]+", rest)[:1]),
            "district": "".join(districts[:1]),
            "city": city,
        }
        cleaned_parts = {name: part.strip() or None for name, part in parts.items()}
        yield {
            "address": address,
            "neighborhood": neighborhood,
            **cleaned_parts,
            "row_count": row_count,
        }


def property_clusters(data_dir: str) -> Iterator[dict]:
    rows_with_number = (
        row
        for row in _read_rows_with_area_and_neighborhood(data_dir)
        if re.search("[0-9]", row["address"] or "")
    )
    valid_rows = (row for row in rows_with_number if row["bedrooms"] is not None)
    offers = [
        {
            **rows[0],
            **{
                name: rows[0][name].strip().lower()
                for name in ("address", "neighborhood")
            },
            **{name: min(row[name] for row in rows) for name in ("row_id", "price")},
        }
        for rows in group_rows(valid_rows, offer_of).values()
    ]
    for unvisited in group_rows(
        offers, lambda offer: (offer["neighborhood"], offer["bedrooms"])
    ).values():
        while unvisited:
            cluster = [unvisited.pop()]
            for member in cluster:
                offers_by_match = group_rows(
                    unvisited, lambda candidate: _are_linked(member, candidate)
                )
                cluster += offers_by_match[True]
                unvisited = offers_by_match[False]
            ids = [offer["row_id"] for offer in cluster]
            yield from (
                {"offer_id": offer_id, "cluster_id": min(ids), "cluster_size": len(ids)}
                for offer_id in ids
            )


def clipped_rent_levels(data_dir: str) -> Iterator[dict]:
    for neighborhood, rows in group_rows(
        _read_rows_with_area_and_neighborhood(data_dir), lambda row: row["neighborhood"]
    ).items():
        log_rents, iterations = [
            math.log(row["price"] / row["area"]) for row in rows
        ], 0
        while len(log_rents) > 1:
            mean, max_deviation = statistics.mean(log_rents), 3 * statistics.stdev(
                log_rents
            )
            inliers = [x for x in log_rents if abs(x - mean) <= max_deviation]
            if inliers == log_rents:
                break
            log_rents, iterations = inliers, iterations + 1
        counts = {
            "kept": len(log_rents),
            "removed": len(rows) - len(log_rents),
            "rounds": iterations,
        }
        yield {
            "neighborhood": neighborhood,
            **counts,
            "price_m2": math.exp(statistics.mean(log_rents)),
        }


def site_and_neighborhood_effects(data_dir: str) -> Iterator[dict]:
    rows = _read_rows_with_area_and_neighborhood(data_dir)
    kinds = ("website", "neighborhood")
    counts = Counter((kind, row[kind]) for row in rows for kind in kinds)
    effect_index = {effect: index for index, effect in enumerate(counts)}
    log_rents = np.log([row["price"] / row["area"] for row in rows])
    normal_matrix = np.eye(len(counts))
    rhs = np.zeros(len(counts))
    for row, centered_log_rent in zip(rows, log_rents - log_rents.mean()):
        indices = [effect_index[kind, row[kind]] for kind in kinds]
        normal_matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += centered_log_rent
    for ((kind, name), listing_count), effect in zip(
        counts.items(), np.linalg.solve(normal_matrix, rhs)
    ):
        yield {
            "kind": kind,
            "name": name,
            "listings": listing_count,
            "factor": math.exp(effect),
        }


def _read_rows_with_area_and_neighborhood(data_dir: str) -> list[dict]:
    rows_by_id = {row["row_id"]: row for row in priced_rows(data_dir)}
    return [
        row
        for row in rows_by_id.values()
        if (row["area"] or 0) > 0 and row["neighborhood"] is not None
    ]


def _are_linked(a: dict, b: dict) -> bool:
    return (
        abs(a["area"] - b["area"]) <= 2
        and 10 * max(a["price"], b["price"]) <= 11 * min(a["price"], b["price"])
        and re.findall("[0-9]", a["address"]) == re.findall("[0-9]", b["address"])
        and (
            a["address"] == b["address"]
            or edit_distance(a["address"], b["address"]) <= 2
        )
    )
