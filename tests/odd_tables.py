"""Small edge-case tables. All patients, files and requests are synthetic test data."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from panelrisk import clinical
from panelrisk.queries.preparation_sql import (
    DERIVED_FEATURES,
    RETAINED_VARIABLES,
    SERVING_FEATURES,
)
from panelrisk.schema import INTEGER_COLUMNS, LAB_VARIABLES, VARIABLES
from tests.support import copy_tables, write_rows

START = datetime(2025, 3, 1)

_EDGE_VALUES = {
    "fio2": [-30, 0.2, 0.21, 0.5, 1, 2, 21, 50, 100, 101],
    "base_excess": [-40, -32, -0.0, 0.0, 45, 50],
    "calcium": [8, 20, 26],
    "creatinine": [0, 1.1, 20, 44],
    "glucose": [90, 800, 1240],
    "phosphate": [3, 18, 21],
    "hr": [0, 20, 70, 70, 71.5, 80, 90, 110, 250, 291],
    "o2sat": [97],
    "wbc": [7] * 12 + [160],
}


def random_measurements(rng: random.Random) -> dict:
    """Generate one hour of values, often missing, tied, constant, or at or near clinical bounds."""
    values = {}
    for name in VARIABLES:
        if rng.random() < (0.8 if name in LAB_VARIABLES else 0.25):
            continue
        if name in INTEGER_COLUMNS:
            values[name] = rng.randint(0, 1)
        else:
            default_value = round(rng.gauss(50, 30), 1)
            values[name] = float(rng.choice(_EDGE_VALUES.get(name, [default_value])))
    return values | {
        "age": 40.0 + rng.randint(0, 2),
        "gender": 1,
        "iculos": rng.randint(1, 90),
    }


def icu_hours() -> list[dict]:
    """Build ICU rows with step gaps, a third hospital, and a third of the rows on one patient."""
    rng = random.Random(1)
    patient_specs = {
        "A_hot": (range(1, 131), {60, 61, 129}),
        "A_gaps": ([1, 2, 9, 10, 11, 300, 5000, 5001, 70000], {5000}),
        "B_single": ([7], {7}),
        "B_recovers": (range(1, 9), {2, 3}),
        "C_élan": (range(12, 15), set()),
        **{
            f"{'AB'[n % 2]}_p{n}": (range(1, 4 + n), set() if n % 5 else {3})
            for n in range(19)
        },
    }
    rows = []
    for patient, (steps, positive_steps) in patient_specs.items():
        for step in steps:
            keys = {"patient_id": patient, "hospital": patient[0], "time_step": step}
            rows.append(
                keys
                | random_measurements(rng)
                | {"sepsis_label": int(step in positive_steps)}
            )
            rows[-1].update(etco2=None, hgb=None if patient != "B_single" else 9.0)
            if patient[0] == "B":
                rows[-1]["platelets"] = None
    rng.shuffle(rows)
    return rows


def feature_rows() -> list[dict]:
    """Build rows with a constant feature, a zero-IQR feature, and a patient in both splits."""
    rng = random.Random(2)
    rows = []
    for patient in range(8):
        for step in range(1, 4 + 3 * patient):
            values = {
                name: (
                    rng.randint(0, 1)
                    if name in INTEGER_COLUMNS or name.endswith("_missing")
                    else round(rng.gauss(60, 40), 1)
                )
                for name in (*RETAINED_VARIABLES, *DERIVED_FEATURES)
            }
            values.update(ph=7.4, lactate=9.0 if step == 20 else 1.5)
            split = "test" if patient < 3 or (patient == 7 and step > 22) else "train"
            keys = {
                "patient_id": f"p{patient}",
                "hospital": "ABC"[patient % 3],
                "time_step": step,
            }
            rows.append(keys | values | {"split": split, "sepsis_label": int(step > 8)})
    return rows


def model_scores() -> list[dict]:
    """Build scores covering ties, exact thresholds, one class, one split, and all-null scores."""
    rng = random.Random(3)
    models = {
        "boosted": lambda label: (label, round(rng.betavariate(2 + 2 * label, 3), 6)),
        "forest": lambda label: (
            label,
            rng.choice([0.0, 0.05, 0.29, 0.5, 0.57, 0.58, 0.95, 1.0]),
        ),
        "baseline": lambda label: (label, 0.5),
        "no_positives": lambda label: (0, rng.random()),
        "only 'positives'": lambda label: (1, rng.random()),
        "legacy": lambda label: (label, None),
    }
    rows = []
    for name, predict in models.items():
        for patient in range(12):
            for step in range(1, 41 if patient == 0 else 7):
                y_true, y_prob = predict(
                    int(patient % 3 < 2 and 3 <= step <= 4 + patient)
                )
                split = "oof" if patient % 4 == 3 else "test"
                if split == "oof" or name != "no_positives" or patient < 6:
                    keys = {
                        "model_name": name,
                        "patient_id": f"p{patient}",
                        "time_step": 2 * step,
                    }
                    y_true = None if rng.random() < 0.05 else y_true
                    rows.append(
                        keys | {"split": split, "y_true": y_true, "y_prob": y_prob}
                    )
    oof_only_keys = {
        "model_name": "untested",
        "patient_id": "p3",
        "time_step": 2,
        "split": "oof",
    }
    return [*rows, oof_only_keys | {"y_true": 1, "y_prob": 0.4}]


def evaluated_hours() -> list[dict]:
    """Build hourly rows that omit some scored hours and include some unscored ones."""
    rng = random.Random(4)
    return [
        {"patient_id": f"p{patient}", "hospital": "A", "time_step": step}
        | {name: rng.randint(1, 9) for name in clinical.CASE_VARIABLES}
        for patient in range(10)
        for step in range(2, 30)
    ]


def patient_files() -> list[dict]:
    """Build raw patient file records, including deliberately malformed files."""
    file_contents = {
        (
            "A",
            "plain.psv",
        ): "HR|Age|ICULOS|SepsisLabel\n80|61.5|1|0\nNaN|61.5|2|1\n|61.5|2|1\n",
        (
            "B",
            "plain.psv",
        ): '﻿SepsisLabel|Note|HR\r\n\r\n0|再測定 "x|1e2\r\n0||+7.5\r\n0||+7.5',
        (
            "A",
            "damaged.psv",
        ): "\nHR|Gender|SepsisLabel\n1|1\n1|1|0|9\nHR|Gender|SepsisLabel\n"
        " 1|1|0\n1d|1|0\nInfinity|1|0\n1,5|1|0\nnan|1|0\n1|1.0|0\n1|99999999999|0\n1|1|2\n1|1|\n"
        " \n-3|0|1\n1|1|0\r",
        ("A", "unlabelled.psv"): "hr|HR\n1|2\n",
        ("A", "twice.psv.psv"): "SepsisLabel\n1\n",
        ("B", "header_only.psv"): "HR|SepsisLabel\n\n",
        ("B", "empty.psv"): "",
        ("B", "shouting.PSV"): "HR|SepsisLabel\n1|0\n",
        ("B", "plain.psv.bak"): "HR|SepsisLabel\n1|0\n",
    }
    return [
        {"hospital": hospital, "file_name": name, "landed_at": START, "file_text": text}
        for (hospital, name), text in file_contents.items()
    ]


def score_requests() -> list[dict]:
    """Build requests with valid and malformed bodies. Some are duplicated, one many times."""
    rng = random.Random(5)

    def make_record(**overrides) -> dict:
        return {
            name: round(rng.gauss(60, 45), 1) for name in SERVING_FEATURES
        } | overrides

    def make_body(*records) -> str:
        return json.dumps({"records": list(records)})

    without_hr = {name: value for name, value in make_record().items() if name != "hr"}
    bodies = [
        *(
            make_body(*(make_record(patient_id=f"p{n}") for _ in range(n)))
            for n in range(6)
        ),
        make_body(make_record(hr=None, iculos=None, sbp="120.5", bed={"hr": "n/a"})),
        make_body(without_hr, make_record(), {}),
        json.dumps(
            {"sender": "ward", "records": [make_record(lactate=1e-7)]}, indent=2
        ),
        make_body(without_hr | {"HR": 80}),
        *(
            make_body(make_record(), make_record(hr=invalid))
            for invalid in ("high", "", "1,5", [80], {"v": 1}, True)
        ),
        *(
            None,
            "",
            "ping",
            "[]",
            '{"records": null}',
            '{"records": {}}',
            '{"records": [null]}',
        ),
        *(
            make_body(make_record())[:-9],
            make_body(make_record()) + " junk",
            f"[{make_body(make_record())}]",
            make_body(make_record(), 7),
        ),
    ]
    rows = [
        {
            "request_id": index,
            "received_at": START + timedelta(minutes=20 * index),
            "body": text,
        }
        for index, text in enumerate(bodies)
    ]
    return [*rows, rows[1], rows[20], *[rows[3]] * 12]


def monitor_feed() -> list[dict]:
    """Build an arrival-ordered feed with duplicates, corrections, late data, time ties and NaNs."""
    rng = random.Random(6)
    rows = []
    for index in range(120):
        patient = rng.choice(["hot", "hot", "hot", "a", "b", "c", "d", None])
        step = rng.choice([index // 2 + 1] * 6 + [index // 2 - 1, 1, None])
        keys = {
            "message_id": index,
            "patient_id": patient,
            "hospital": "A",
            "time_step": step,
        }
        received_at = START + timedelta(hours=index // 3 + rng.choice([0] * 9 + [30]))
        overrides = rng.choice(
            [{}, {}, {"hr": float("nan")}, {"age": float("nan"), "iculos": None}]
        )
        message = (
            keys | {"received_at": received_at} | random_measurements(rng) | overrides
        )
        rows += [message] * rng.choice([1, 1, 2])
    return sorted(rows, key=lambda row: (row["received_at"], row["message_id"]))


TABLES = (
    icu_hours,
    feature_rows,
    model_scores,
    evaluated_hours,
    patient_files,
    score_requests,
    monitor_feed,
)
FIXED_TABLES = ("panel_variables", "model_cards", "model_inputs", "tree_nodes")


def write_all(output_dir: Path) -> None:
    """Write the edge-case tables and copy the sample variable catalogue and stored models."""
    copy_tables(output_dir, *FIXED_TABLES)
    for build_rows in TABLES:
        write_rows(output_dir, build_rows.__name__, build_rows())
