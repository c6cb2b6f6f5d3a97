"""Small test tables of edge-case rows. All IDs, values and corrupted lines are synthetic."""

from __future__ import annotations

import csv
import io
import itertools
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from panelrisk.plans.inputs_sql import CODED_CATEGORICALS, MEASURES, SAVED_FEATURES
from panelrisk.sources.tables import STATEMENT_SCHEMA

NAN = float("nan")
HEADER = ",".join(STATEMENT_SCHEMA.names)

IDS = [
    "a",
    "A",
    "a ",
    " a",
    "é",
    "é",
    "😀",
    'say "hi", twice',
    "x" * 1500,
    "back\\slash",
    "${env:HOME}",
]
IDS += [f"c{number}" for number in range(15)]

# Dates on both sides of each boundary: every window start, the as-of date and the cutoff.
BOUNDARY_DATES = [
    date.fromisoformat(day) + timedelta(offset)
    for day in "2017-03-31 2017-06-30 2017-09-30 2017-11-28 2017-12-31 2018-02-28 2018-03-31 2018-04-30".split()
    for offset in (0, 1)
]

# The last two non-null d_63 levels sort in opposite orders by code point and by UTF-16 code unit.
TEXT_LEVELS = {
    "d_63": ["KA", "KD", "kd", "KD ", "K.`Ö'", "～", "😀", None],
    "d_64": ["", "E", "a,b", None],
}


def write_tables(data_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write each table to a Parquet file in `data_dir` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _make_table(rows: list[dict], *int32_columns: str) -> pa.Table:
    table = pa.Table.from_pylist(rows)
    fields = [
        field.with_type(pa.int32()) if field.name in int32_columns else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _random_amount(rng: random.Random) -> float | None:
    return (
        rng.choice([None, NAN, 0.0, -0.0, 4096.0])
        if rng.random() < 0.3
        else rng.randint(-16, 64) / 64
    )


def _make_statement(rng: random.Random, customer_id: str | None) -> dict:
    row = {
        "customer_id": customer_id,
        "s_2": rng.choice([*BOUNDARY_DATES, None]),
        "target": rng.choice([0, 0, 1, None]),
    }
    row |= {name: _random_amount(rng) for name in MEASURES}
    row |= {
        name: rng.choice([None, NAN, -1.0, 0.0, -0.0, 1.0, 2.0, 6.0, 10.0])
        for name in CODED_CATEGORICALS
    }
    row |= {name: rng.choice(levels) for name, levels in TEXT_LEVELS.items()}
    row |= {
        "s_1": 5000 + rng.randint(0, 3) / 1024,
        "p_2": 0.1,
        "d_4": None,
        "d_66": NAN,
        "d_116": 1.0,
    }
    return row | (
        dict.fromkeys(["r_1", "r_2", "r_3", "r_4"], 0.0) if customer_id == "c1" else {}
    )


def _make_statements(rng: random.Random) -> pa.Table:
    customer_ids = [
        customer_id
        for customer_id in [*IDS, "", None]
        for _ in range(rng.choice([1, 2, 6, 12]))
    ]
    rows = [
        _make_statement(rng, customer_id)
        for customer_id in customer_ids + ["pooled"] * (len(customer_ids) // 2)
    ]
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(STATEMENT_SCHEMA))


def format_csv_line(statement: Mapping, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format a statement as a CSV line, leaving missing columns empty."""
    line = io.StringIO()
    csv.writer(line, quoting=quoting, lineterminator="").writerow(
        map(statement.get, STATEMENT_SCHEMA.names)
    )
    return line.getvalue()


def _make_statement_lines(rng: random.Random) -> pa.Table:
    overrides = [
        {"p_1": text}
        for text in [
            "1.",
            ".5",
            "1e999",
            "1d",
            " 1",
            "1,5",
            "٣",
            "Infinity",
            "+1E-3",
            "nan",
        ]
    ]
    overrides += [
        {"s_2": text}
        for text in ["2018-02-30", "2018-3-1", "2018-03-01 ", "20180301", "NA"]
    ]
    overrides += [{"target": text} for text in ["2", "1.0", "01", "null"]] + [
        {"customer_id": "N/A"},
        {"b_30": "x"},
    ]
    rows = [{"file_name": "header only.csv", "line_no": 1, "line_text": HEADER}]
    for name in ["a+b.csv", "Z.csv", "ü.csv"]:
        statements = [
            _make_statement(rng, rng.choice([*IDS[:12], "pooled", "new"]))
            for _ in range(60)
        ]
        statements += [
            {**rng.choice(statements), "s_2": BOUNDARY_DATES[9], **override}
            for override in overrides
        ]
        lines = [
            format_csv_line(row, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
            for row in statements
        ]
        lines = [line.replace("nan", "NaN") for line in lines]
        lines += [*lines[:3], "", HEADER, ",", lines[3] + ",", ",".join(lines[:40])]
        rng.shuffle(lines)
        rows += [
            {"file_name": name, "line_no": i, "line_text": line}
            for i, line in enumerate([HEADER, *lines], 1)
        ]
    narrow_lines = ["customer_id,count,count", "k,1,1", "k,+2,", "k,3"]
    rows += [
        {"file_name": "narrow.csv", "line_no": i, "line_text": line}
        for i, line in enumerate(narrow_lines, 1)
    ]
    rng.shuffle(rows)
    return _make_table(rows)


def _make_saved_features(rng: random.Random) -> pa.Table:
    vectors = [
        {name: _random_amount(rng) for name in SAVED_FEATURES} for _ in range(40)
    ]
    vectors = [vector | {"d_4_mean_9m": NAN, "b_3_max": 0.25} for vector in vectors]
    vectors += [
        *vectors[:15],
        dict.fromkeys(SAVED_FEATURES),
        dict.fromkeys(SAVED_FEATURES, NAN),
    ]
    customer_ids = itertools.chain(
        [*IDS, "", "NA", "two\nlines", "#1"], map(str, itertools.count())
    )
    splits = itertools.cycle(["train", "test1", "train", "test2"])
    rows = [
        {
            "customer_id": customer_id,
            "split_name": split,
            "target": rng.choice([0, 0, 1, 1, None]),
            **vector,
        }
        for vector, customer_id, split in zip(vectors, customer_ids, splits)
    ]
    return _make_table(rows, "target")


def _make_score_log(rng: random.Random) -> pa.Table:
    scores = [
        None,
        NAN,
        0.0,
        1.0,
        0.6,
        0.65,
        0.93,
        0.07,
        0.29,
        0.57,
        0.58,
        0.5,
        0.5 + 1e-15,
    ]
    rows = [
        {
            "customer_id": rng.choice([*IDS, "pooled", "stranger"]),
            "scorecard": rng.choice(["champion", "champion", "Champion", "legacy"]),
            "split_name": rng.choice(["train", "train", "test1", "test2"]),
            "y_hat": rng.choice([*scores, rng.random()]),
            "target": rng.choice([0, 0, 0, 0, 1, None]),
            "scored_at": datetime(2018, 6, rng.randint(1, 3))
            - timedelta(microseconds=rng.randint(0, 1)),
        }
        for _ in range(250)
    ]
    rows += [*rows[:30], rows[0] | {"scorecard": "unscored", "y_hat": NAN}]
    rows += [
        row | {"scorecard": "holdout only", "split_name": "test2", "target": 0}
        for row in rows[:5]
    ]
    rng.shuffle(rows)
    return _make_table(rows, "target")


def _make_trials(rng: random.Random, grid: Mapping[str, list]) -> pa.Table:
    def make_trial(entry_id: int) -> dict:
        search_id = rng.choice([1, 1, 1, 1, 2, 2, 3, rng.randint(4, 12)])
        aucs = (
            [None, NAN]
            if search_id == 3
            else [None, NAN, 0.75, 0.75, 0.8125, 0.875, 0.875]
        )
        row = {"entry_id": entry_id, "search_id": search_id} | {
            name: rng.choice(grid[name]) for name in grid
        }
        return row | {
            name: rng.choice(aucs) for name in ["auc_train", "auc_test1", "auc_test2"]
        }

    int32_columns = [
        name for name, values in grid.items() if isinstance(values[0], int)
    ]
    return _make_table(
        [make_trial(entry_id) for entry_id in rng.sample(range(1000), 150)],
        *int32_columns,
    )


def _make_trees(rng: random.Random) -> tuple[pa.Table, pa.Table]:
    splits = []
    leaves = []
    node_ids = iter(rng.sample(range(10**6), 5000))

    def build_subtree(
        tree_key: dict, depth: int, features: list[str]
    ) -> tuple[int, float]:
        node = {"node_id": next(node_ids), **tree_key}
        if depth == 0 or rng.random() < 0.2:
            leaves.append(
                node
                | {
                    "leaf_value": rng.randint(-999, 999) / 1024,
                    "cover": rng.randint(1, 99) / 2,
                }
            )
            return node["node_id"], leaves[-1]["cover"]
        (left, left_cover), (right, right_cover) = (
            build_subtree(tree_key, depth - 1, features) for _ in range(2)
        )
        feature = rng.choice(features)
        # Only min, max and sum are exact in any aggregation order, so only their thresholds may equal a feature value.
        threshold = rng.randint(0, 4) / 8 + (
            0 if feature.split("_")[2] in ("min", "max", "sum") else 1e-5
        )
        node |= {
            "feature": feature,
            "threshold": threshold,
            "missing_left": rng.random() < 0.5,
        }
        splits.append(
            node
            | {"left_id": left, "right_id": right, "cover": left_cover + right_cover}
        )
        splits[-1]["gain"] = rng.random()
        return node["node_id"], left_cover + right_cover

    for model in ["final", "model_1", "model_2", "Final"]:
        for tree_no, depth in enumerate([6, 0, 1, 2, 3, 4, 5, 6, 3, 3, 2, 4, 4], 1):
            build_subtree(
                {"model_name": model, "tree_no": tree_no},
                depth,
                rng.sample(SAVED_FEATURES[1:], 5),
            )
    return _make_table(splits, "tree_no"), _make_table(leaves, "tree_no")


def _make_network_units(rng: random.Random) -> pa.Table:
    architectures = {
        "flat": [["sigmoid"]],
        "mixed": [["relu", "tanh", "sigmoid"], ["tanh", "relu"], ["sigmoid"]],
    }
    rows = []
    for name, layers in architectures.items():
        for layer_no, (units, inputs) in enumerate(
            zip(layers, [SAVED_FEATURES, *layers]), 1
        ):
            for unit_no, activation in enumerate(units, 1):
                weights = [
                    rng.gauss(0, 0.001 if name == "flat" else 0.3) for _ in inputs
                ]
                unit = {
                    "unit_id": -len(rows),
                    "model_name": name,
                    "layer_no": layer_no,
                    "unit_no": unit_no,
                }
                rows.append(
                    unit
                    | {
                        "activation": activation,
                        "bias": rng.gauss(),
                        "weights": weights,
                    }
                )
    rng.shuffle(rows)
    return _make_table(rows, "layer_no", "unit_no")


def make_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    """Build all nine edge-case tables, keyed by table name."""
    rng = random.Random(seed)
    boosting_grid = {
        "trees": [50, 100, 7],
        "lr": [0.01, 0.1],
        "subsample": ["50%", "80%", "50% "],
        "pct_features": ["100%"],
        "default_weight": [1, 10],
    }
    network_grid = {
        "hidden_layers": [2, 4],
        "nodes": [4, 5],
        "activation": ["relu", "tanh", "ReLU"],
        "dropout": ["0%"],
        "batch_size": [100, 10000],
    }
    splits, leaves = _make_trees(rng)
    return {
        "statements": _make_statements(rng),
        "statement_lines": _make_statement_lines(rng),
        "split_features": _make_saved_features(rng),
        "score_log": _make_score_log(rng),
        "boost_trials": _make_trials(rng, boosting_grid),
        "network_trials": _make_trials(rng, network_grid),
        "tree_splits": splits,
        "tree_leaves": leaves,
        "network_units": _make_network_units(rng),
    }
