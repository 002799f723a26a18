import pytest
from pyspark.sql.functions import lit

from holdfast.llm.corpus import deduplicate_by_id, exclude_ids
from holdfast.operators import joins
from holdfast.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_key, documents
from tests.support import physical_plan


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["small", "large"]
)
def test_deduplicate_keeps_max_text_per_id_and_preserves_schema(
    spark, odd_docs, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    docs = odd_docs.withColumn("untyped", lit(None))
    result = exclude_ids(
        deduplicate_by_id(docs), create_small_df(spark, [(4,)], "doc_id bigint")
    )
    assert result.dtypes == docs.dtypes
    assert collect_by_key(result, "text") == {
        doc_id: text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id != 4
    }


def test_deduplicate_does_not_shuffle_rows_with_unique_ids(odd_docs):
    assert "hashpartitioning" not in physical_plan(deduplicate_by_id(odd_docs))


def test_deduplicate_breaks_ties_on_other_columns_regardless_of_row_order(spark):
    rows = [
        (1, "same", "de", "web"),
        (1, "same", "en", "books"),
        (1, None, "fr", "web"),
        (2, "other"),
    ]
    for input_rows in (rows, rows[::-1]):
        assert collect_by_key(
            deduplicate_by_id(documents(spark, input_rows)), "source"
        ) == {1: "books", 2: "web"}
