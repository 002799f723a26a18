"""Data quality checks for the extract and scoring requests, to run before training or scoring."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.copies import deduplicate_by_key
from holdfast.operators.encoding import find_unseen_levels
from holdfast.operators.features import drop_non_features, feature_table
from holdfast.operators.integrity import (
    integrity_report,
    find_duplicate_customers,
    training_readiness,
)
from holdfast.operators.order_statistics import first_n_distinct_by_key
from holdfast.operators.payloads import audit_payload_keys
from holdfast.operators.rules import (
    FieldRule,
    failed_rule_columns,
    count_violations,
    load_rules,
)
from holdfast.schema import ID_COLUMNS, INPUTS, LEAK_COLUMNS, RECORD_COLUMNS
from holdfast.sources.folder import Folder
from holdfast.sources.tables import check_schema, read_payloads, read_table


def validate_raw_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the extract's missing values, duplicates, label distribution and shape.

    Fails if a column is missing or its type doesn't match the schema; only ID and leakage columns are optional.
    Writes ``validation_report``, and ``cleaned_records`` without those columns.
    """
    missing_cols = check_schema(
        spark, data_dir, "churn_records", optional=(*ID_COLUMNS, *LEAK_COLUMNS)
    )
    records = read_table(spark, data_dir, "churn_records").drop(*missing_cols)
    report, _ = Folder.for_output(spark, out_dir, "validation").write_tables(
        {
            "validation_report": integrity_report(records),
            "cleaned_records": drop_non_features(records),
        }
    )
    return report


def preview_first_records(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first ``count`` distinct records by row number."""
    return first_n_distinct_by_key(
        read_table(spark, data_dir, "churn_records"), "row_no", count
    )


def repeated_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers with multiple rows, distinguishing harmless duplicates from conflicting records."""
    return find_duplicate_customers(read_table(spark, data_dir, "churn_records"))


def training_readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the extract is usable for training and why any rows would be excluded."""
    return training_readiness(
        feature_table(read_table(spark, data_dir, "churn_records"))
    )


def record_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per field rule: values that are missing, below the minimum, above the maximum or not allowed."""
    rules = load_rules(
        read_table(spark, data_dir, "field_rules"), "churn_records", RECORD_COLUMNS
    )
    checks = {
        "n_missing": FieldRule.missing,
        "n_below": FieldRule.below,
        "n_above": FieldRule.above,
        "n_not_allowed": FieldRule.not_allowed,
    }
    return count_violations(read_table(spark, data_dir, "churn_records"), rules, checks)


def quarantine_form_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate form requests, quarantine the invalid ones and return them with their failed rules.

    Writes ``valid_requests`` and ``quarantined_requests``; every request is in exactly one of them.
    """
    rules = load_rules(
        read_table(spark, data_dir, "field_rules"), "form_requests", INPUTS
    )
    validation_results = read_table(spark, data_dir, "form_requests").withColumns(
        failed_rule_columns(rules)
    )
    tables = {
        "valid_requests": validation_results.filter("n_failed = 0").drop(
            "failed_rules", "n_failed"
        ),
        "quarantined_requests": validation_results.filter("n_failed > 0"),
    }
    _, quarantined = Folder.for_output(
        spark, out_dir, "request-quarantine"
    ).write_tables(
        {
            name: deduplicate_by_key(requests, "request_id")
            for name, requests in tables.items()
        }
    )
    return quarantined.select("request_id", "customer_id", "failed_rules", "n_failed")


def payload_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, mistyped and unexpected JSON keys, which scoring would silently zero-fill or drop."""
    return audit_payload_keys(read_payloads(spark, data_dir))


def unseen_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List category levels found in requests but not in the extract; scoring treats them as the baseline level."""
    return find_unseen_levels(
        read_table(spark, data_dir, "churn_records"),
        read_table(spark, data_dir, "form_requests"),
    )
