"""Small test tables that combine many edge cases.

All rows are synthetic, including the malformed lines. Values are multiples of 1/8, so
that sums are exact in any order and ties are not affected by rounding.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from warpweft.sources.tables import SCHEMAS, get_table_path

LOWEST, HIGHEST = -(2**63), 2**63 - 1
SHARED_INDICES = [*range(-3, 42), 2**33, LOWEST, HIGHEST]
ROW_INDICES = [*range(-5, 90), LOWEST, HIGHEST]
SPECIAL_VALUES = [0.0, -0.0, math.nan, math.inf, -math.inf, None]
START = datetime(2025, 3, 3, tzinfo=timezone.utc)

WELL_FORMED_LINES = [
    "+1,002,1e2",
    "-0,3,.5,a note, with a comma",
    "4,0,5.,",
    "5,1,-0.0",
    "6,2,NaN",
    "7,3,-Infinity",
    "8,4,+Infinity",
    "9,900,2e23",
    "10,900,2.5E-4",
    "11,900,1e7",
    "12,900,1e999",
    f"{HIGHEST},{LOWEST},0.125",
]
MALFORMED_LINES = [
    "",
    " ",
    "i,j,v",
    "1,2",
    "1;2;3",
    "1\t2\t3",
    ",1,2,3",
    "1,,2",
    "1,2,",
    "1, 2,3",
    "1,2,3 ",
    '"1",2,3',
    "1.0,2,3",
    f"{HIGHEST + 1},2,3",
    f"1,{LOWEST - 1},3",
    "1,2,inf",
    "1,2,nan",
    "1,2,2.5d",
    "1,2,1e",
    "1,2,.",
    "1,2,0x10",
    "١,2,3",
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables to a data directory; tables that are not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        write_rows(get_table_path(str(folder), name), tables.get(name, []), ddl)
    return str(folder)


def write_rows(path: Path | str, rows: list[tuple], ddl: str) -> None:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    left = _make_low_rank_entries(rng)
    return {
        "left_entries": _add_dirty_entries(rng, left),
        "right_entries": _add_dirty_entries(
            rng, _make_skewed_entries(rng, SHARED_INDICES, ROW_INDICES[::3], 150)
        ),
        "link_entries": _add_dirty_entries(rng, _make_links(rng)),
        "mesh_entries": _add_dirty_entries(rng, _make_mesh(rng)),
        "vector_entries": [
            (i, v)
            for i, _, v in _add_dirty_entries(
                rng, _make_skewed_entries(rng, SHARED_INDICES, [0], 60)
            )
        ],
        "dense_rows": _make_vectors(rng, SHARED_INDICES + list(range(500, 560)), 8),
        "embeddings": _make_vectors(rng, list(range(40)), 5),
        "entry_updates": _make_updates(rng),
        "cell_edits": _make_edits(rng, left),
        "index_info": _make_index_info(rng),
        "row_targets": [
            (i, rng.choice([_random_value(rng)] * 9 + SPECIAL_VALUES))
            for i in [*ROW_INDICES, 999]
        ],
        "operand_lines": _make_operand_lines(rng),
        "run_files": _make_run_files(rng),
        "lineitem": _make_line_items(rng),
    }


def _random_value(rng: random.Random) -> float:
    return rng.randint(-24, 24) / 8


def _make_skewed_entries(
    rng: random.Random, row_indices: list[int], column_indices: list[int], n: int
) -> list[tuple]:
    """Generate entries with about a third in row 0 and a third in column 0."""

    def sample_index(indices: list[int]) -> int:
        return rng.choice([0, *rng.choices(indices, k=2)])

    return [
        (sample_index(row_indices), sample_index(column_indices), _random_value(rng))
        for _ in range(n)
    ]


def _add_dirty_entries(rng: random.Random, entries: list[tuple]) -> list[tuple]:
    """Add duplicates, cancelling entries, special values and nulls."""
    dirty = (
        entries
        + rng.sample(entries, 6)
        + [(i, j, -v) for i, j, v in rng.sample(entries, 4)]
    )
    dirty += [(*rng.choice(entries)[:2], value) for value in SPECIAL_VALUES * 2]
    dirty += [(None, 0, 1.0), (0, None, 1.0), (None, None, None)] + [(1, 1, 0.125)] * 40
    rng.shuffle(dirty)
    return dirty


def _make_low_rank_entries(rng: random.Random) -> list[tuple]:
    """Sample entries from a rank-one matrix, with a hot column 0 and a fully populated row 0."""
    column_factors = {j: rng.choice([-1, 1, 2, 3, 5]) / 2 for j in SHARED_INDICES}
    entries = [(0, j, weight) for j, weight in column_factors.items()]
    for i in ROW_INDICES:
        row_factor = rng.randint(1, 8) / 4
        entries += [
            (i, j, row_factor * column_factors[j])
            for j in {0, *rng.sample(SHARED_INDICES, 7)}
        ]
    return entries


def _make_links(rng: random.Random) -> list[tuple]:
    """Generate a graph with four communities, a hub, a long path ending in a cycle, and a disconnected component."""
    communities = [SHARED_INDICES[start::4] for start in range(4)]
    edges = [
        (i, j)
        for community in communities
        for i in community
        for j in rng.sample(community, 4)
    ]
    edges += [(i, 0) for i in SHARED_INDICES[::2]] + [
        (0, j) for j in SHARED_INDICES[::5]
    ]
    edges += [
        (3, 100),
        *((i, i + 1) for i in range(100, 117)),
        (117, 116),
        (200, 201),
        (202, 201),
    ]
    return [(i, j, rng.randint(1, 16) / 8) for i, j in edges]


def _make_mesh(rng: random.Random, grid_size: int = 12) -> list[tuple]:
    """Generate an asymmetric grid matrix that is only partly diagonally dominant; ``LOWEST`` is only a column index."""
    entries = [(5, LOWEST, -0.125), (HIGHEST, HIGHEST, -2.0)]
    for i in range(grid_size * grid_size):
        neighbours = [
            j
            for j in (i - 1, i + 1, i - grid_size, i + grid_size)
            if 0 <= j < grid_size * grid_size
        ]
        weights = [rng.randint(1, 8) / 8 for _ in neighbours]
        entries += [(i, j, -weight) for j, weight in zip(neighbours, weights)]
        entries += [(i, i, sum(weights)), (i, i, rng.choice([0.0, 0.5, 1.0, 1.0, 2.0]))]
    return entries


def _make_vectors(rng: random.Random, indices: list[int], n_dims: int) -> list[tuple]:
    vectors = [[rng.gauss(0, 1 + dim) for dim in range(n_dims)] for _ in indices]
    valid = vectors[0]
    vectors[5:13] = [
        None,
        [],
        valid[:3],
        valid * 2,
        valid,
        valid,
        [0.0] * n_dims,
        [None] * n_dims,
    ]
    vectors[13:16] = [[*valid[1:], value] for value in (None, math.nan, math.inf)]
    return list(zip(indices, vectors))


def _make_updates(rng: random.Random) -> list[tuple]:
    updates = []
    for position, entry in enumerate(
        _add_dirty_entries(
            rng,
            _make_skewed_entries(rng, SHARED_INDICES[:12], SHARED_INDICES[:12], 200),
        )
    ):
        operand = rng.choice(["M"] * 6 + ["N"] * 4 + ["m", None])
        event_time = START + timedelta(hours=6 * rng.randint(0, 20))
        first_arrival = event_time + timedelta(
            hours=rng.choice([-60, 0, 0, 6, 24, 24.01, 72])
        )
        event_time = rng.choice([event_time] * 9 + [None])
        for hours in rng.choice([[0], [0], [0], [0, 0], [0, 3], [0, 90]]):
            updates.append(
                (
                    position // 2,
                    operand,
                    *entry,
                    event_time,
                    first_arrival + timedelta(hours=hours),
                )
            )
    return updates


def _make_edits(rng: random.Random, left: list[tuple]) -> list[tuple]:
    cells = [entry[:2] for entry in rng.sample(left, 50)]
    cells += [(500, 0), (501, 3), (None, 0), (0, None)]
    edits = [
        (
            edit_id,
            *rng.choice(cells),
            rng.choice(["set"] * 5 + ["delete"] * 3 + ["SET", None]),
            rng.choice([_random_value(rng)] * 9 + SPECIAL_VALUES),
            START + timedelta(hours=rng.randint(0, 4)),
        )
        for edit_id in range(150)
    ]
    return edits + rng.sample(edits, 30)


def _make_index_info(rng: random.Random) -> list[tuple]:
    info = [
        (300, None, True, None, "train"),
        (301, 1, None, "a", None),
        (200, 1, True, None, None),
    ]
    for position, i in enumerate(SHARED_INDICES):
        block = rng.choice([None, LOWEST, 0, 0, 1, 2])
        fold = rng.choice(["train", "train", "test", "Train", None])
        info.append(
            (i, block, i in (3, HIGHEST), ["a", "A", "b", ""][position % 4], fold)
        )
    return info


def _make_entry_lines(rng: random.Random, n: int) -> list[str]:
    return [
        f"{i},{j},{v}"
        for i, j, v in _make_skewed_entries(
            rng, SHARED_INDICES[:15], SHARED_INDICES[:15], n
        )
    ]


def _make_operand_lines(rng: random.Random) -> list[tuple]:
    edge_case_lines = WELL_FORMED_LINES + MALFORMED_LINES * 2
    return [
        (f"{operand}-{position % 2}.txt", position // 2 + 1, operand, text)
        for operand in ("M", "N", "n")
        for position, text in enumerate(_make_entry_lines(rng, 60) + edge_case_lines)
    ]


def _make_run_files(rng: random.Random) -> list[tuple]:
    def make_text(line_ending: str = "\n", n: int = 8) -> str:
        return line_ending.join(_make_entry_lines(rng, n))

    duplicate_text = make_text()
    runs = [
        [("M", make_text(n=150) + "\n"), ("N", make_text("\r\n", n=150) + "\r\n")],
        [("M", make_text("\r")), ("N", "\n".join(WELL_FORMED_LINES))],
        [
            ("M", duplicate_text),
            ("M", duplicate_text),
            ("N", make_text()),
            ("notes", "not a matrix"),
            ("m", None),
        ],
        [("M", ""), ("N", make_text())],
        [("M", "0,1,1"), ("N", "2,0,1")],
        [("M", make_text())],
        [("M", make_text()), ("N", make_text()), ("N", None)],
        [("M", "1,2"), ("N", None)],
        [("M", make_text() + "\n\n"), ("N", make_text())],
        [("M", "\n"), ("N", make_text())],
        [("M", make_text()), ("N", make_text() + "\n99,99,oops")],
    ]
    return [
        (run_id, operand, f"{operand}.txt", file_text)
        for run_id, files in enumerate(runs)
        for operand, file_text in files
    ]


def _make_line_items(rng: random.Random) -> list[tuple]:
    flags = [*"RRANr", "R ", None]
    return [
        (order or 0, part, rng.choice([1, 2, 3, None]), quantity, rng.choice(flags))
        for order, part, quantity in _add_dirty_entries(
            rng, _make_skewed_entries(rng, SHARED_INDICES, SHARED_INDICES, 120)
        )
    ]
