"""Generate a snapshot in which nearly every row is an edge case.

Values are drawn from small pools, so duplicate keys and tied timestamps are common. All data is synthetic, and the
malformed CSV content is intentional.
"""

import math
import random
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from platewise.schema import (
    ALIAS_CHANGES,
    BOOSTING_PARAMETERS,
    FEATURES,
    MODEL_VERSIONS,
    PITCH,
    PITCH_FIELDS,
    PITCH_KEY,
    TREE_NODES,
)
from platewise.sources.snapshot import SNAPSHOT_TABLES
from tests.builders import day, build_model, pitch, random_tree, record, write_parquet

TABLES = {
    **SNAPSHOT_TABLES,
    "model_versions": MODEL_VERSIONS,
    "tree_nodes": TREE_NODES,
    "alias_changes": ALIAS_CHANGES,
}

_CALLS = [
    "StrikeCalled",
    "StrikeCalled",
    "BallCalled",
    "BallinDirt",
    "BallInDirt",
    " StrikeCalled",
    "InPlay",
    None,
]
_TEXTS = [
    None,
    "",
    " ",
    "007",
    "7",
    "8:15",
    "\u00e9",
    "e\u0301",
    "\uff21",
    "\U0001f94e",
    "it's",
    'a"b\\c',
]
_MEASUREMENTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1e9,
    -2.0,
    -0.71,
    0.0,
    0.25,
    0.5,
    0.71,
    1.5,
    2.0,
    3.5,
    4.5,
]
_VALUES_BY_TYPE = {"string": _TEXTS, "int": [None, -1, 0, 3], "double": _MEASUREMENTS}
_CELLS_BY_TYPE = {
    "string": _TEXTS,
    "int": [
        None,
        "",
        "3",
        " 3 ",
        "+03",
        "-0",
        "2.0",
        "99999999999",
        "2147483647",
        "\t3",
        "\u0663",
    ],
    "double": [
        None,
        " ",
        "1.5",
        ".5",
        "2.",
        "-1E-2",
        "nan",
        "-NaN",
        "-Inf",
        "1e999",
        "NA",
        "1d",
        "0x1p3",
        "4,75",
    ],
    "date": [
        None,
        "3/7/2025",
        "03/07/2025",
        "3/7/2025",
        "12/31/1499",
        "5/1/2025",
        "2/30/2025",
        "3/7/25",
        " 3/7/2025",
    ],
}
_KEY_CELLS = {
    "Date": _CELLS_BY_TYPE["date"],
    "PitcherId": [None, "007", "7"],
    "PitchofPA": ["1", " 1", "2", "x"],
}
_FILES = [
    "a.csv",
    "a b.csv",
    "é+%20.csv",
    "x:y[1]*.csv",
    "n" * 300 + ".csv",
    "B.csv",
    "c.csv",
    "d.csv",
    "e.csv",
]
_IGNORED_PATHS = [
    "/landing/.a.csv",
    "/landing/_a.csv",
    "/landing/a.CSV",
    "/landing/old/a.csv",
    "/elsewhere/a.csv",
]


def _generate_pitches(
    rng: random.Random, count: int, load_days: list[int]
) -> list[dict]:
    choice, rows = rng.choice, []
    for _ in range(count):
        columns = {
            name: choice(_VALUES_BY_TYPE[dtype])
            for name, dtype in PITCH.items()
            if name not in PITCH_KEY
        }
        columns["game_date"] = choice(
            [None, date(2024, 12, 29), date(2024, 12, 30), date(2025, 3, 7)]
        )
        columns.update(
            pitcher_id=choice([None, "007", "7", ""]), pitch_call=choice(_CALLS)
        )
        columns.update(
            choice([{}, dict.fromkeys(("inning", "inning_half", "pa_of_inning"))])
        )
        rows.append(pitch(choice([None, 0, 1, 2]), choice(load_days), **columns))
    return rows + rng.sample(rows, count // 10)


def _generate_plate_appearances() -> list[dict]:
    """Generate pitches with non-null keys whose pitch numbers and ball-strike counts are mostly out of sequence."""
    rng = random.Random(2)
    choice = rng.choice
    counts = [None, 0, 0, 1, 1, 2**31 - 1]
    pitch_numbers = [-(2**31), 0, 1, 2, 3, 4, 2**31 - 1]
    return [
        pitch(
            number,
            batter_id=str(batter),
            balls=choice(counts),
            strikes=choice(counts),
            pitch_call=choice(_CALLS),
        )
        | {"kor_bb": choice([None, None, "Undefined", "walk", "Walk"])}
        for batter in range(25)
        for number in rng.sample(pitch_numbers, 5)
    ]


def _generate_cells(rng: random.Random) -> dict[str, str | None]:
    pools = {
        field.header: _CELLS_BY_TYPE[field.type]
        for field in PITCH_FIELDS
        if field.column not in PITCH_KEY
    }
    pools.update(
        _KEY_CELLS,
        PitchCall=_CALLS,
        **{"relspeed": ["80"], "Top.Bottom": ["Top"], "a[0]": _TEXTS, "": ["x"]},
    )
    return {
        header: rng.choice(pool) for header, pool in pools.items() if rng.random() < 0.9
    }


def _generate_csv(rng: random.Random) -> str:
    def format_line(cells: list[str | None]) -> str:
        texts = [cell or "" for cell in cells]
        return ",".join(
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
            for text in texts
        )

    names = list(_generate_cells(rng))
    header = rng.choice([names, rng.sample(names, len(names)), [*names, names[0]]])
    records = [
        format_line([cells.get(name) for name in header])
        for cells in (_generate_cells(rng) for _ in range(12))
    ]
    malformed = [
        "",
        "   ",
        ",,,",
        f"{records[0]},",
        records[1][:20],
        '1,"left open, to the end',
        format_line(header),
    ]
    lines = [
        *rng.choice([[], ["", "  "]]),
        format_line(header),
        *rng.sample(records + malformed, 17),
    ]
    return rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines)


def _notices(rng: random.Random) -> list[dict]:
    contents = [_generate_csv(rng) for _ in range(6)]
    paths = [f"/landing/{name}" for name in _FILES] + _IGNORED_PATHS
    arrivals = [
        (path, offset, rng.choice(contents))
        for path in paths
        for offset in rng.sample(range(55, 62), 2)
    ]
    arrivals += [
        ("/landing/empty.csv", 55, ""),
        ("/landing/empty.csv", 60, contents[0]),
    ]
    arrivals += [
        ("/landing/mark.csv", 56, "\ufeff"),
        ("/landing/header.csv", 58, "Date,PitchNo\r\n"),
        arrivals[0],
    ]
    return [
        {
            "file_path": path,
            "arrived_at": day(offset),
            "file_modification_time": day(-offset % 3 * 30),
            "content": content,
        }
        for path, offset, content in arrivals
    ]


def _generate_date_corrections() -> list[dict]:
    march, may = date(2025, 3, 7), date(2025, 5, 9)
    corrections = [
        (_FILES[0], "3/7/25", [march, march, None]),
        (_FILES[1], "3/7/25", [may]),
        (_FILES[2], "3/7/25", [march, may]),
        (_FILES[0], "2/30/2025", [None]),
        (_FILES[1], "2/30/2025 ", [march]),
        (_FILES[2], " 3/7/2025", [date(2025, 5, 1)]),
        (_FILES[2], "3/7/2025", [may]),
        ("unknown.csv", "3/7/25", [march]),
    ]
    return [
        {
            "file_path": f"/landing/{file_name}",
            "date_text": date_text,
            "game_date": corrected_date,
        }
        for file_name, date_text, corrected_dates in corrections
        for corrected_date in corrected_dates
    ]


def _generate_registry_tables(rng: random.Random) -> dict[str, list[dict]]:
    versions = [
        (11, "strike_predictor", 9),
        (5, "strike_predictor", 10),
        (8, "Strike_Predictor", 1),
        (2, "unused", 1),
    ]
    alias_changes = [
        (11, "prod", False, 2),
        (11, "prod", True, 3),
        (5, "prod", False, 4),
        (11, "prod", False, 4),
        (5, "challenger", False, 1),
        (5, "it's", False, 1),
        (5, "Prod", False, 9),
        (8, "prod", False, 5),
        (8, "prod", True, 6),
    ]
    return {
        "model_versions": [
            {
                "model_id": model_id,
                "model_name": name,
                "version": version,
                "created_at": day(0),
                "base_margin": -0.1,
            }
            for model_id, name, version in versions
        ],
        "tree_nodes": [
            {**node, "model_id": model_id}
            for model_id, _, _ in versions
            for node in build_model(
                (0.25, 7), *(random_tree(rng, FEATURES[:5], 4) for _ in range(5))
            )
            .nodes()
            .to_pylist()
        ],
        "alias_changes": [
            {
                "change_id": change_id,
                "model_id": model_id,
                "alias_name": alias,
                "removed": removed,
                "changed_at": day(offset),
            }
            for change_id, (model_id, alias, removed, offset) in enumerate(
                alias_changes
            )
        ],
    }


def _generate_trial_tables(rng: random.Random) -> dict[str, list[dict]]:
    edge_cases = [
        None,
        math.nan,
        -0.1,
        1.1,
        0.0,
        5e-324,
        0.15,
        0.35,
        0.5,
        math.nextafter(0.5, 0),
        math.nextafter(1, 0),
        1.0,
    ]
    random_scores = [(rng.randint(0, 1), rng.choice(edge_cases)) for _ in range(80)]
    scores = {
        1: random_scores,
        2: random_scores,
        3: [(0, 0.5), (1, 0.5)],
        4: [(0, 0.2), (0, 0.7)],
        5: [(1, math.nan)],
        6: [],
    }
    params = dict.fromkeys(BOOSTING_PARAMETERS, 1)
    return {
        "tuning_trials": [
            {
                "trial_id": trial_id,
                "study_id": (trial_id + 1) // 2,
                "trial_no": trial_id % 2,
                "started_at": day(0),
                **params,
            }
            for trial_id in scores
        ],
        "trial_scores": [
            {
                "trial_id": trial_id,
                "example_id": example_id,
                "is_strike": label,
                "strike_probability": probability,
            }
            for trial_id, rows in scores.items()
            for example_id, (label, probability) in enumerate(rows)
        ],
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return the generated rows for each snapshot table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    silver = _generate_pitches(rng, 150, [1, 2, 3])
    records = [
        record(
            1, choice([5, 13, 14, 36, 37]), choice(_FILES[:3]), **_generate_cells(rng)
        )
        for _ in range(150)
    ]
    scored = rng.sample(silver, 50) + _generate_pitches(rng, 40, [1])
    scores = [0.0, 0.2, 0.5, 0.8, 1.0]
    file_notifications = _notices(rng)
    updates = _generate_pitches(rng, 120, [1, 2, 3, 4, 5]) + rng.sample(silver, 30)
    return {
        "landing_files": file_notifications,
        "bronze_records": records + records[:30],
        "silver_pitches": silver,
        "silver_updates": updates + _generate_plate_appearances(),
        "gold_history": [
            {
                **row,
                "strike_probability": choice(scores),
                "model_version": choice("12"),
                "scored_at": day(1),
            }
            for row in scored
        ],
        "date_corrections": _generate_date_corrections(),
        **_generate_registry_tables(rng),
        **_generate_trial_tables(rng),
    }


def write_snapshot(
    spark: SparkSession, folder: Path, tables: dict[str, list[dict]]
) -> str:
    """Write every snapshot table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in TABLES.items():
        write_parquet(spark, folder / f"{name}.parquet", tables.get(name, []), columns)
    return str(folder)
