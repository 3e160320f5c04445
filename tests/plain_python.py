"""Naive pure-Python reference implementations used to verify the library's results."""

from __future__ import annotations

import json
import math

from tapledger.schema import COORDINATES, FIELDS


def parse_json_objects(line: str) -> list[dict] | None:
    """Parse a line holding a JSON object or array of objects; return ``None`` otherwise."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    elements = value if isinstance(value, list) else [value]
    return elements if all(isinstance(element, dict) for element in elements) else None


def extract_raw_fields(record: dict) -> tuple:
    def to_text(value):
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    return tuple(to_text(record.get(field)) for field in FIELDS)


def parse_and_clean_line(line: str) -> list[tuple]:
    """Return one line's silver rows, with NaN represented as in ``comparison.to_sorted_rows``."""

    def clean_field(field, text):
        if text is None or field not in COORDINATES:
            return text and text.strip(" ")
        try:
            return "NaN" if math.isnan(float(text)) else float(text)
        except ValueError:
            return None

    records = parse_json_objects(line)
    if records is None:
        records = [{}] if line.strip(" \t") else []
    return [
        tuple(map(clean_field, FIELDS, extract_raw_fields(record)))
        for record in records
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    cos_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    haversine = math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    haversine += cos_product * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(haversine)))


def find_connected_components(edges) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
