"""Pipeline that turns raw documents into packed training sequences. Part of ``holdfast.llm``.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve their input columns, regardless of column names, and empty input produces empty output. Stages before source
mixing drop rows with a null ``doc_id`` and deduplicate by ``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import jobs
from holdfast.llm.corpus import read_corpus_table
from holdfast.llm.jaccard import drop_near_duplicates
from holdfast.llm.line_dedup import drop_repeated_lines
from holdfast.llm.mixing import mix_sources
from holdfast.llm.packing import pack_documents
from holdfast.llm.quality_classifier import drop_low_quality
from holdfast.sources.folder import Folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words and those flagged as junk or toxic by a classifier co-trained on ``labels``."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier three-line passages and drop documents emptied by this. Other texts are unchanged."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per cluster (five-word shingle Jaccard >= 0.8). Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Copies keep their ID; texts with no words are dropped."""
    return mix_sources(docs, jobs.rotating_weights, jobs.MIX_SCALE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, into chunks with their packed positions. Null text counts as empty."""
    return pack_documents(
        docs, jobs.tokenizer_file(jobs.PACKING_TOKENIZER), jobs.END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_passages),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to ``out_dir`` by stage name and read by the next."""
    folder = Folder.for_output(spark, out_dir, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = folder.write_table(name, stage(spark, docs, sf_dir))
    return docs
