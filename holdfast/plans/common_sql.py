"""SQL fragments shared by the ``*_sql`` modules.

Those modules define each job's expected result in plain DuckDB SQL over views named after the input tables. They
favour clarity over speed and share no code with the jobs, so the tests can use them as an independent reference.
"""

from collections.abc import Iterable

RECORD_COLUMNS = {
    "row_no": ("BIGINT", "RowNumber"),
    "customer_id": ("BIGINT", "CustomerId"),
    "surname": ("VARCHAR", "Surname"),
    "credit_score": ("INTEGER", "CreditScore"),
    "geography": ("VARCHAR", "Geography"),
    "gender": ("VARCHAR", "Gender"),
    "age": ("INTEGER", "Age"),
    "tenure": ("INTEGER", "Tenure"),
    "balance": ("DOUBLE", "Balance"),
    "num_of_products": ("INTEGER", "NumOfProducts"),
    "has_cr_card": ("INTEGER", "HasCrCard"),
    "is_active_member": ("INTEGER", "IsActiveMember"),
    "estimated_salary": ("DOUBLE", "EstimatedSalary"),
    "exited": ("INTEGER", "Exited"),
    "complain": ("INTEGER", "Complain"),
    "satisfaction_score": ("INTEGER", "Satisfaction Score"),
    "card_type": ("VARCHAR", "Card Type"),
    "point_earned": ("INTEGER", "Point Earned"),
}
STATE_COLUMNS = list(RECORD_COLUMNS)[2:]
INPUTS = [
    name for name in STATE_COLUMNS if name not in ("surname", "exited", "complain")
]
TEXT_INPUTS = ["geography", "gender", "card_type"]
NUMERIC_INPUTS = [name for name in INPUTS if name not in TEXT_INPUTS]
CONTINUOUS_INPUTS = ["age", "credit_score", "balance", "estimated_salary", "tenure"]

AGE_GROUP = """CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 45 THEN '31-45'
    WHEN age > 45 AND age <= 60 THEN '46-60' WHEN age > 60 AND age <= 100 THEN '60+' END"""


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for ``$``, and join the results."""
    return separator.join(template.replace("$", name) for name in names)


def union_each(template: str, names: Iterable[str]) -> str:
    return "(" + each(template, names, " UNION ALL ") + ")"


def finite_or_null(name: str) -> str:
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name} END"


def tier(probability: str) -> str:
    return f"""CASE WHEN {probability} IS NULL THEN 'unscored' WHEN {probability} >= 0.6 THEN 'high'
        WHEN {probability} >= 0.3 THEN 'medium' ELSE 'low' END"""


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def pearson(a: str, b: str) -> str:
    non_null = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    return f"CASE WHEN min({a}) {non_null} < max({a}) {non_null} AND min({b}) {non_null} < max({b}) {non_null} THEN corr({a}, {b}) END"


FEATURES = {
    **{name: finite_or_null(name) for name in NUMERIC_INPUTS},
    "has_zero_balance": "coalesce(balance = 0, false)::INTEGER",
    "balance_salary_ratio": f"{finite_or_null('balance')} / nullif({finite_or_null('estimated_salary')} + 1, 0)",
    "geography_germany": "coalesce(geography = 'Germany', false)::INTEGER",
    "geography_spain": "coalesce(geography = 'Spain', false)::INTEGER",
    "gender_male": "coalesce(gender = 'Male', false)::INTEGER",
    "card_type_gold": "coalesce(card_type = 'GOLD', false)::INTEGER",
    "card_type_platinum": "coalesce(card_type = 'PLATINUM', false)::INTEGER",
    "card_type_silver": "coalesce(card_type = 'SILVER', false)::INTEGER",
    "age_group_31_45": "coalesce(age > 30 AND age <= 45, false)::INTEGER",
    "age_group_46_60": "coalesce(age > 45 AND age <= 60, false)::INTEGER",
    "age_group_60_plus": "coalesce(age > 60 AND age <= 100, false)::INTEGER",
}
FEATURE_NAMES = "[" + each("'$'", FEATURES) + "]"
FEATURE_VECTOR = "[" + each("$::DOUBLE", FEATURES) + "]"
HAS_COMPLETE_FEATURES = (
    "coalesce(" + each("isfinite($::DOUBLE)", FEATURES, " AND ") + ", false)"
)


def features(source: str, passthrough: str) -> str:
    return f"(SELECT {passthrough}, {', '.join(f'{expr} AS {name}' for name, expr in FEATURES.items())} FROM {source})"


LABELLED_RECORDS = "(SELECT * FROM churn_records WHERE exited IN (0, 1))"
DISTINCT_RECORDS = "(SELECT DISTINCT ON (row_no) * FROM churn_records)"
USABLE_RECORDS = f"(SELECT * FROM {features(DISTINCT_RECORDS, 'row_no, exited')} WHERE exited IN (0, 1) AND {HAS_COMPLETE_FEATURES})"
LATEST_RECORDS = """(SELECT * FROM churn_records WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no DESC) = 1)"""
LATEST_UPDATES = """(SELECT * FROM record_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1)"""
DISTINCT_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM form_requests)"
REQUEST_FEATURES = features(
    f"""(SELECT * REPLACE (coalesce(has_cr_card = 'Yes', false)::INTEGER AS has_cr_card,
        coalesce(is_active_member = 'Yes', false)::INTEGER AS is_active_member) FROM {DISTINCT_REQUESTS})""",
    "request_id, customer_id, submitted_at",
)
EVALUATION_CASES = (
    "(SELECT * FROM past_scores WHERE exited IN (0, 1) AND probability BETWEEN 0 AND 1)"
)

LINEAR_TERMS = f"""(SELECT feature, center, if(spread = 0, 1, spread) AS spread, weight,
        list_position({FEATURE_NAMES}, feature) AS place
    FROM saved_linear_model WHERE isfinite(center) AND isfinite(saved_linear_model.spread) AND isfinite(weight))"""
FOREST_NODES = """(
    WITH sound AS (SELECT * FROM saved_forest_nodes
        WHERE isfinite(node_weight) AND isfinite(churn_share) AND coalesce(isfinite(threshold), true))
    SELECT n.*, n.feature IS NOT NULL AND n.threshold IS NOT NULL
        AND l.node_path IS NOT NULL AND r.node_path IS NOT NULL AS is_split
    FROM sound n
    LEFT JOIN sound l ON l.tree_name = n.tree_name AND l.node_path = n.node_path || 'L'
    LEFT JOIN sound r ON r.tree_name = n.tree_name AND r.node_path = n.node_path || 'R')"""


def linear_scores(source: str, key: str) -> str:
    """Build SQL that adds the linear model's ``z`` and ``probability`` to a feature query."""
    value = f"coalesce({FEATURE_VECTOR}[place], (feature = 'intercept')::DOUBLE)"
    return f"""(
        WITH given AS {source},
        sums AS (
            SELECT {key}, sum(weight * ({value} - center) / spread) AS z
            FROM given, {LINEAR_TERMS} WHERE {HAS_COMPLETE_FEATURES} GROUP BY {key})
        SELECT given.*, z, 1 / (1 + exp(-z)) AS probability FROM given LEFT JOIN sums USING ({key}))"""


def forest_scores(source: str, key: str) -> str:
    """Build SQL that adds the forest's ``probability`` to a feature query."""
    return f"""(
        WITH RECURSIVE given AS {source}, nodes AS {FOREST_NODES},
        walk AS (
            SELECT {key}, {FEATURE_VECTOR} AS vector, tree_name, node_path
            FROM given, nodes WHERE node_path = 'T' AND {HAS_COMPLETE_FEATURES}
            UNION ALL
            SELECT {key}, vector, tree_name,
                node_path || if(coalesce(vector[list_position({FEATURE_NAMES}, feature)], 0) <= threshold, 'L', 'R')
            FROM walk JOIN nodes USING (tree_name, node_path) WHERE is_split),
        means AS (
            SELECT {key}, avg(churn_share ORDER BY tree_name) AS probability
            FROM walk JOIN nodes USING (tree_name, node_path) WHERE NOT is_split GROUP BY {key})
        SELECT given.*, probability FROM given LEFT JOIN means USING ({key}))"""


def confusion_counts_sql(predicted: str = "probability > 0.5") -> str:
    return f"""count(*) FILTER (exited = 1 AND {predicted}) AS tp, count(*) FILTER (exited = 0 AND {predicted}) AS fp,
        count(*) FILTER (exited = 1 AND NOT {predicted}) AS fn,
        count(*) FILTER (exited = 0 AND NOT {predicted}) AS tn"""


PRECISION_RECALL = f"{safe_divide('tp', 'tp + fp')} AS precision, {safe_divide('tp', 'tp + fn')} AS recall"
F1 = f"{safe_divide('2 * tp', '2 * tp + fp + fn')} AS f1"


def metrics(source: str, group_by: str, score: str = "probability") -> str:
    """Build SQL for the confusion matrix, classification metrics and ROC-AUC per group.

    ROC-AUC is computed from the rank sum of the positive class, using average ranks for ties.
    """
    return f"""(
        SELECT {group_by}, count(*) AS n_cases, {confusion_counts_sql()}, {safe_divide("tp + tn", "n_cases")} AS accuracy,
            {PRECISION_RECALL}, {F1},
            (sum(mid_rank) FILTER (exited = 1) - (tp + fn) * (tp + fn + 1) / 2)
                / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score})
                + (count(*) OVER (PARTITION BY {group_by}, {score}) - 1) / 2 AS mid_rank FROM {source})
        GROUP BY {group_by})"""


def rule_checks(
    source: str,
    table: str,
    passthrough: str,
    text_columns: Iterable[str],
    numeric_columns: Iterable[str],
) -> str:
    """Build SQL with one row per source row and rule, flagging missing, out-of-range and disallowed values."""
    text_values = union_each(
        f"SELECT {passthrough}, '$' AS field_name, NULL::DOUBLE AS number, $ AS text FROM given",
        text_columns,
    )
    numeric_values = union_each(
        f"SELECT {passthrough}, '$', nullif($::DOUBLE, 'NaN'::DOUBLE), NULL FROM given",
        numeric_columns,
    )
    return f"""(
        WITH given AS (FROM {source})
        SELECT {passthrough}, rule_name, number IS NULL AND text IS NULL AS is_missing,
            coalesce(number < nullif(min_value, 'NaN'::DOUBLE), false) AS is_below,
            coalesce(number > nullif(max_value, 'NaN'::DOUBLE), false) AS is_above,
            text IS NOT NULL AND allowed IS NOT NULL AND list_position(allowed, text) IS NULL AS is_not_allowed
        FROM ({text_values} UNION ALL {numeric_values}) JOIN field_rules USING (field_name)
        WHERE applies_to = '{table}')"""


_FORM_TEXT_COLUMNS = [*TEXT_INPUTS, "has_cr_card", "is_active_member"]
REQUEST_RULE_CHECKS = rule_checks(
    DISTINCT_REQUESTS,
    "form_requests",
    "request_id, customer_id, received_at",
    _FORM_TEXT_COLUMNS,
    [name for name in INPUTS if name not in _FORM_TEXT_COLUMNS],
)

PAYLOAD_OBJECTS = """(SELECT * FROM score_payloads
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END)"""
PAYLOAD_ENTRIES = f"""(
    SELECT payload_id, entry.key AS key_name, entry.type = 'NULL' AS is_null, entry.type = 'VARCHAR' AS is_text,
        entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number, entry.value ->> '$' AS content
    FROM {PAYLOAD_OBJECTS}, json_each(payload) entry
    QUALIFY row_number() OVER (PARTITION BY payload_id, entry.key ORDER BY entry.id DESC) = 1)"""


def _payload_input(name: str) -> str:
    value = (
        "if(is_text, content, NULL)"
        if name in TEXT_INPUTS
        else finite_or_null("if(is_number, content::DOUBLE, NULL)")
    )
    key_filter = f"FILTER (key_name = '{RECORD_COLUMNS[name][1]}')"
    return (
        f"max({value}) {key_filter} AS {name}, count(*) {key_filter} > 0 AS {name}_sent"
    )


PAYLOAD_INPUTS = f"""(SELECT payload_id, {", ".join(map(_payload_input, INPUTS))}
    FROM {PAYLOAD_OBJECTS} LEFT JOIN {PAYLOAD_ENTRIES} USING (payload_id) GROUP BY payload_id)"""
