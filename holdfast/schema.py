"""Input table schemas and model feature column definitions."""

CUSTOMER_KEY = "customer_id"
LABEL = "exited"
CLASS_NAMES = {0: "Stayed", 1: "Churned"}
SEED = 42

# Customer record fields: (column name, data type, source name used in CSV headers and JSON keys).
_RECORD_FIELDS = (
    ("row_no", "bigint", "RowNumber"),
    ("customer_id", "bigint", "CustomerId"),
    ("surname", "string", "Surname"),
    ("credit_score", "int", "CreditScore"),
    ("geography", "string", "Geography"),
    ("gender", "string", "Gender"),
    ("age", "int", "Age"),
    ("tenure", "int", "Tenure"),
    ("balance", "double", "Balance"),
    ("num_of_products", "int", "NumOfProducts"),
    ("has_cr_card", "int", "HasCrCard"),
    ("is_active_member", "int", "IsActiveMember"),
    ("estimated_salary", "double", "EstimatedSalary"),
    ("exited", "int", "Exited"),
    ("complain", "int", "Complain"),
    ("satisfaction_score", "int", "Satisfaction Score"),
    ("card_type", "string", "Card Type"),
    ("point_earned", "int", "Point Earned"),
)

RECORD_TYPES = {name: data_type for name, data_type, _ in _RECORD_FIELDS}
SOURCE_NAMES = {name: source_name for name, _, source_name in _RECORD_FIELDS}
RECORD_COLUMNS = tuple(RECORD_TYPES)

ID_COLUMNS = ("row_no", "customer_id", "surname")
# Target leakage: complaints are recorded when the customer churns, so they are unavailable at prediction time.
LEAK_COLUMNS = ("complain",)
STATE_COLUMNS = tuple(
    name for name in RECORD_COLUMNS if name not in ("row_no", "customer_id")
)

INPUTS = tuple(
    name for name in RECORD_COLUMNS if name not in (*ID_COLUMNS, *LEAK_COLUMNS, LABEL)
)
TEXT_INPUTS = tuple(name for name in INPUTS if RECORD_TYPES[name] == "string")
NUMERIC_INPUTS = tuple(name for name in INPUTS if name not in TEXT_INPUTS)
CONTINUOUS_INPUTS = ("age", "credit_score", "balance", "estimated_salary", "tenure")
FORM_FLAGS = ("has_cr_card", "is_active_member")

TABLE_SCHEMAS = {
    "churn_records": RECORD_TYPES,
    "export_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "form_requests": {
        "request_id": "bigint",
        "customer_id": "bigint",
        "submitted_at": "timestamp",
        "received_at": "timestamp",
        **{
            name: "string" if name in FORM_FLAGS else RECORD_TYPES[name]
            for name in INPUTS
        },
    },
    "score_payloads": {
        "payload_id": "bigint",
        "customer_id": "bigint",
        "received_at": "timestamp",
        "payload": "string",
    },
    "record_updates": {
        "update_id": "bigint",
        "customer_id": "bigint",
        "changed_at": "timestamp",
        "is_deleted": "boolean",
        **{name: RECORD_TYPES[name] for name in STATE_COLUMNS},
    },
    "past_scores": {
        "score_id": "bigint",
        "model_name": "string",
        "customer_id": "bigint",
        "scored_at": "timestamp",
        "probability": "double",
        "exited": "int",
    },
    "field_rules": {
        "rule_name": "string",
        "applies_to": "string",
        "field_name": "string",
        "min_value": "double",
        "max_value": "double",
        "allowed": "array<string>",
    },
    "saved_linear_model": {
        "feature": "string",
        "center": "double",
        "spread": "double",
        "weight": "double",
    },
    "saved_forest_nodes": {
        "tree_name": "string",
        "node_path": "string",
        "feature": "string",
        "threshold": "double",
        "node_weight": "double",
        "churn_share": "double",
    },
}


def ddl(table_name: str) -> str:
    """Return an input table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table_name].items()
    )
