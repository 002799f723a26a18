"""Small test tables covering edge cases. All names, CSV lines and payloads are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from holdfast.functions.features import MODEL_FEATURES
from holdfast.schema import FORM_FLAGS, INPUTS, RECORD_COLUMNS, SOURCE_NAMES

HOT_CUSTOMER_ID = 7
START = datetime(2024, 12, 30, tzinfo=UTC)
HEADER = ",".join(SOURCE_NAMES.values())

VALID_CUSTOMER = {
    "surname": "Quill",
    "credit_score": 640,
    "geography": "France",
    "gender": "Female",
    "age": 41,
    "tenure": 3,
    "balance": 52000.5,
    "num_of_products": 2,
    "has_cr_card": 1,
    "is_active_member": 0,
    "estimated_salary": 61000.0,
    "exited": 0,
    "complain": 0,
    "satisfaction_score": 4,
    "card_type": "DIAMOND",
    "point_earned": 380,
}
VALID_PAYLOAD = {SOURCE_NAMES[name]: VALID_CUSTOMER[name] for name in INPUTS}

# The last two geographies sort one way by code point and the other way in UTF-16.
EDGE_CASE_VALUES = {
    "surname": ["", " ", "Null", 'O"Hara, Jr.', "René", "René", "x" * 600],
    "credit_score": [0, 299, 300, 900, 901, -(2**31), 2**31 - 1],
    "geography": ["", "germany", "France ", "(all)", "(unknown)", "Ａ", "\U0001f30d"],
    "gender": ["", "male", "a|b"],
    "age": [-1, 17, 18, 19, 30, 31, 45, 46, 60, 61, 100, 101],
    "tenure": [-1, 16],
    "balance": [math.nan, math.inf, -math.inf, -0.0, -5.0, 4e9],
    "num_of_products": [0, 10],
    "is_active_member": [2],
    "estimated_salary": [math.nan, math.inf, 0.0, -0.0, -1.0],
    "exited": [9, -1],
    "complain": [2],
    "card_type": ["gold", ""],
}


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def _random_customer_state(rng: random.Random) -> dict:
    age = rng.randint(19, 75)
    exited = int(rng.random() < (0.6 if age > 45 else 0.15))
    state = {
        **VALID_CUSTOMER,
        "surname": rng.choice(["Quill", "Varn", "Oske"]),
        "credit_score": rng.randint(350, 850),
        "geography": rng.choice(["France", "Germany", "Spain"]),
        "gender": rng.choice(["Female", "Male"]),
        "age": age,
        "tenure": rng.randint(0, 10),
        "balance": rng.choice([0.0, round(rng.uniform(1, 2e5), 2)]),
        "num_of_products": rng.randint(1, 4),
        "is_active_member": rng.randint(0, 1),
        "estimated_salary": round(rng.uniform(1e3, 2e5), 2),
        "exited": exited,
        "complain": exited,
        "satisfaction_score": rng.randint(1, 5),
        "card_type": rng.choice(["DIAMOND", "GOLD", "SILVER"]),
        "point_earned": rng.randint(100, 999),
    }
    for name in state:
        if rng.random() < 0.05:
            state[name] = rng.choice([None, *EDGE_CASE_VALUES.get(name, [])])
    return state


def _random_customer_id(rng: random.Random) -> int | None:
    return rng.choices([HOT_CUSTOMER_ID, None, rng.randint(1, 400)], [33, 3, 64])[0]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp, biased toward ties and day boundaries and never in February."""
    day = rng.choice([0, 1, 2, 3, 32, 61, 62, 92])
    return at(24 * day + rng.choice([0, 0.5, 12, 23])) - timedelta(
        microseconds=rng.choice([0, 0, 1]) * (day != 61)
    )


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[1]] * 20
    rng.shuffle(rows)
    return rows


def csv_line(**overrides) -> str:
    """Build a CSV export line from valid defaults and the given raw field overrides."""
    values = {"row_no": 1, "customer_id": 1, **VALID_CUSTOMER, **overrides}
    return ",".join(str(values[name]) for name in RECORD_COLUMNS)


def _export_lines() -> list[tuple]:
    long_field = '"' + '""x' * 9000 + '"'
    surnames = [
        '"a,b"',
        '"a ""b"""',
        'a"b',
        ' "a',
        '"open',
        '"a"b',
        '""',
        '"NA"',
        "Null",
        " pad ",
        long_field,
    ]
    ages = [
        "+41",
        "-0",
        "007",
        "41.0",
        " 41",
        "41 ",
        "4e1",
        "2147483648",
        "-2147483648",
        "0x1F",
        "٤١",
        "N/A",
        '"41"',
    ]
    balances = [
        "1.",
        ".5",
        "-1E+3",
        ".",
        "1e",
        "1e999",
        "Infinity",
        "nan",
        "NaN",
        "1d",
        "1_0",
        '"1,5"',
        "null",
    ]
    balances += ["1e-999", "+", "e5", "1.2.3", "--1"]
    files = {
        "mixed.csv": [
            HEADER,
            *[csv_line(surname=surname) for surname in surnames],
            *[csv_line(age=age, exited=1, customer_id="") for age in ages],
            *[
                csv_line(balance=balance, exited=9, customer_id=2)
                for balance in balances
            ],
            *(
                "",
                " ",
                HEADER,
                csv_line() + ",",
                "1,2",
                csv_line(row_no=2**63),
                csv_line(row_no=2**63 - 1),
            ),
        ],
        "reordered.csv": [
            'Age,"Exited",Age,age,"a,b",,Surname,age',
            "30,1,x,y,z,,Varn,",
            "x,1,30,,,,,",
        ],
        "only_header.csv": [HEADER],
        "broken_header.csv": ['Age,"Exited', "30,1", "30"],
        "empty_header.csv": ["", "30", "30,1"],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [
        *lines,
        ("headless.csv", 2, csv_line()),
        ("headless.csv", 3, '"open'),
        ("blank.csv", 5, ""),
    ]


def _payloads(rng: random.Random) -> list[str | None]:
    valid = json.dumps(VALID_PAYLOAD)
    extras = [
        *(
            '"Age": 70',
            '"Age": null',
            '"Age": "70"',
            '"Age": true',
            '"Age": [70]',
            '"Age": 45.5',
            '"Age": 4.6e1',
        ),
        *('"\\u0041ge": 55', '"age": 1, "age": null', '"x": {"Age": 1, "Age": 2}'),
        *('"Geography": 5', '"Geography": "Germ\\u0061ny"', '"Gender": null'),
        *(
            '"EstimatedSalary": -1',
            '"Balance": -0.0',
            '"": 1',
            '"end": 0',
            '"q\\"": "\\\\"',
        ),
    ]
    incomplete = [
        json.dumps(
            {key: value for key, value in VALID_PAYLOAD.items() if key != omitted}
        )
        for omitted in VALID_PAYLOAD
    ]
    states = [
        {
            SOURCE_NAMES[name]: value
            for name, value in _random_customer_state(rng).items()
        }
        for _ in range(40)
    ]
    return [
        *(
            None,
            "",
            "null",
            "42",
            '"text"',
            "[]",
            f"[{valid}]",
            "{}",
            valid[:-1],
            f"{valid} x",
            valid + valid,
        ),
        *(
            f"{valid},{valid}",
            f"{valid}]",
            f" \n{valid}\t",
            valid.replace('"', "'"),
            json.dumps(VALID_PAYLOAD, indent=2),
        ),
        *[f"{valid[:-1]}, {extra}}}" for extra in extras],
        *incomplete,
        *[
            text
            for text in map(json.dumps, states)
            if "NaN" not in text and "Infinity" not in text
        ],
    ]


def _rules() -> list[tuple]:
    constraints = [
        ("age", "age", 18.0, 100.0, None),
        ("Age_narrow", "age", 30.5, 45.0, ["ignored"]),
        ("balance", "balance", 0.0, 1e6, None),
        ("salary_nan", "estimated_salary", math.nan, math.nan, None),
        ("tenure_inverted", "tenure", 8.0, 7.0, None),
        ("geography", "geography", 1.0, 2.0, ["France", None, "Spain", ""]),
        ("gender_free", "gender", None, None, None),
        ("flag", "has_cr_card", 0.0, 1.0, ["Yes", "No"]),
        ("customer", "customer_id", 10.0, math.inf, None),
        ("surname_none", "surname", None, None, []),
        ("wrong_case", "AGE", 0.0, 1.0, None),
    ]
    target_tables = ("churn_records", "form_requests")
    rules = [
        (f"{name}_{table}", table, *rest)
        for table in target_tables
        for name, *rest in constraints
    ]
    filtered_rules = [
        rule for rule in rules if rule[0] != "tenure_inverted_form_requests"
    ]
    return [*filtered_rules, ("other_table", "Churn_Records", "age", 50.0, 51.0, None)]


def _linear_model(rng: random.Random) -> list[tuple]:
    scales = {
        "credit_score": 90.0,
        "age": 11.0,
        "balance": 5e4,
        "estimated_salary": 4e4,
        "point_earned": 240.0,
    }
    terms = [
        (name, scales.get(name, 0.4), scales.get(name, 1.5), rng.uniform(-0.4, 0.5))
        for name in MODEL_FEATURES
    ]
    edge_case_terms = [
        ("intercept", 0.5, 2.0, -1.3),
        ("has_mortgage", 0.2, 0.4, -0.1),
        ("Age", 1.0, 1.0, 0.25),
        ("gender_male", 0.5, 0.0, 0.25),
        ("geography_spain", 0.5, -0.0, 0.25),
        ("tenure", 5.0, math.nan, 9.0),
        ("card_type_gold", 0.0, 1.0, math.inf),
    ]
    return list({term[0]: term for term in terms + edge_case_terms}.values())


FOREST = [
    ("deep", "T", "age", 45.0, 100.0, 0.47),
    ("deep", "TL", "geography_germany", 0.0, 70.0, 0.33),
    ("deep", "TLL", "age", 30.0, 50.0, 0.24),
    ("deep", "TLLL", None, None, 20.0, 0.1031),
    ("deep", "TLLR", None, None, 30.0, 0.3377),
    ("deep", "TLR", None, None, 20.0, 0.6113),
    ("deep", "TR", "has_mortgage", 0.5, 30.0, 0.8),
    ("deep", "TRL", "balance_salary_ratio", 0.25, 18.0, 0.9),
    ("deep", "TRLL", None, None, 0.0, 0.8519),
    ("deep", "TRLR", None, None, 0.0, 0.9823),
    ("deep", "TRR", None, None, 12.0, 0.6541),
    ("damaged", "T", "is_active_member", 0.0, 100.0, 0.5),
    ("damaged", "TL", "tenure", 3.0, 55.0, 0.7211),
    ("damaged", "TLL", "balance", 1.0, 25.0, 0.9),
    ("damaged", "TLLL", None, None, 5.0, 0.9),
    ("damaged", "TLLR", None, None, 20.0, 0.9),
    ("damaged", "TLR", None, None, math.nan, 0.4),
    ("damaged", "TR", "credit_score", None, 45.0, 0.2297),
    ("damaged", "TRL", None, None, 5.0, 0.0),
    ("damaged", "TRR", None, None, 40.0, 1.0),
    ("damaged", "TX", None, None, 1.0, 1.0),
    ("rootless", "T", "age", math.inf, 10.0, 0.5),
    ("rootless", "TL", None, None, 5.0, 1.0),
    ("rootless", "TR", None, None, 5.0, 1.0),
    ("stump", "T", None, 1.0, 10.0, 0.4409),
]


def _probability(rng: random.Random, model: str) -> float | None:
    if rng.random() < 0.25:
        return rng.choice(
            [
                None,
                math.nan,
                math.inf,
                -0.1,
                1.1,
                -0.0,
                0.0,
                1.0,
                0.3,
                0.5,
                0.6,
                0.35,
                0.55,
            ]
        )
    return {
        "tied": round(rng.random(), 1),
        "bunched": 0.6 + rng.uniform(-1e-12, 1e-12),
    }.get(model, rng.random())


def tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    records = [
        {
            "row_no": 3 * i - 40,
            "customer_id": _random_customer_id(rng),
            **_random_customer_state(rng),
        }
        for i in range(600)
    ]
    requests = [
        {
            **_random_customer_state(rng),
            **{
                flag: rng.choices(["Yes", "No", "yes", "1", None], [9, 9, 1, 1, 1])[0]
                for flag in FORM_FLAGS
            },
            **({"card_type": rng.choice(["BRONZE", "GOLD "])} if i % 25 == 0 else {}),
            "request_id": i,
            "customer_id": _random_customer_id(rng),
            "submitted_at": _random_timestamp(rng),
            "received_at": _random_timestamp(rng),
        }
        for i in range(400)
    ]
    updates = [
        {
            "update_id": i,
            "customer_id": _random_customer_id(rng) or 1000 + i,
            "changed_at": _random_timestamp(rng),
            **(
                {"is_deleted": True}
                if rng.random() < 0.2
                else {"is_deleted": False, **_random_customer_state(rng)}
            ),
        }
        for i in range(300)
    ]
    models = rng.choices(
        ["tied", "bunched", "smooth", "Smooth", "", "a/ä b", "one_class"], k=900
    )
    scores = [
        (
            *(
                i,
                model,
                _random_customer_id(rng),
                _random_timestamp(rng),
                _probability(rng, model),
            ),
            (
                0
                if model == "one_class"
                else rng.choices([0, 1, None, 9], [12, 6, 1, 1])[0]
            ),
        )
        for i, model in enumerate(models)
    ]
    return {
        "churn_records": _with_duplicates(rng, records),
        "export_lines": _export_lines(),
        "form_requests": _with_duplicates(rng, requests),
        "score_payloads": [
            (i, _random_customer_id(rng), START, text)
            for i, text in enumerate(_payloads(rng))
        ],
        "record_updates": _with_duplicates(rng, updates),
        "past_scores": [
            *scores,
            (900, "unlabelled", 1, START, 0.7, None),
            (901, "only_churned", 1, START, 0.5, 1),
        ],
        "field_rules": _rules(),
        "saved_linear_model": _linear_model(rng),
        "saved_forest_nodes": FOREST,
    }
