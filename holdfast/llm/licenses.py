"""Detect the license of each file using only DataFrame functions.

License notices are matched to templates by the cosine similarity of their sparse TF-IDF vectors. A file without its own
notice inherits the license of the nearest ancestor directory that contains a license file.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    length,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    unhex,
    when,
)

from holdfast.llm.corpus import deduplicate_by_id, null_to_empty
from holdfast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from holdfast.llm.literals import literal_table
from holdfast.llm.scratch import Store, scratch_tables, materialize
from holdfast.operators.joins import Lookup

MIN_COSINE = 0.8
# Assigned to license files that match no template. Inherited like any other license, overriding those of ancestors.
UNRECOGNISED = "NOASSERTION"

_LICENCE_FILE = r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
# A notice may be a comment block, paragraph, line or sentence. A line with only comment markers ends a paragraph.
_PASSAGE_ENDS = (
    r"(?m)^(?![ \t]*[#*/;-]).+$",
    r"\n[ \t\r#*/;-]*\n",
    r"\n",
    r"\n|(?<=[.!?])\s+(?=\p{Lu})",
)
# Outside a license context, treat "mit" as the German word for "with", even in uppercase.
_GERMAN_MIT = (
    r"(?i)mit\b(?<!\p{L}mit)(?!\W{1,8}licen)"
    r"(?<!(?:licen[sc]e|identifier)\W{1,80}mit)(?<!\b(?:under|the|or)[\s#*/\[]{1,8}mit)"
)


def _extract_terms(text_col: str) -> Column:
    """Tokenize text into words and numbers (e.g. 2.1), normalizing "2.0" to "2" and "v2" to "version 2"."""
    lowercased = replace(lower(text_col), lit("licenc"), lit("licens"))
    normalized = regexp_replace(
        regexp_replace(lowercased, r"\.(?<=\d\.)0\b", ""), r"v(?=\d)", " version "
    )
    return regexp_extract_all(normalized, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)


def _term_counts(passages_df: DataFrame, *key: str) -> DataFrame:
    """Compute the log-scaled term frequency ``tf`` of each ``term`` in ``passage``, grouped by ``key``."""
    term_col = explode(_extract_terms("passage")).alias("term")
    return (
        passages_df.select(*key, term_col)
        .groupBy(*key, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _to_sql_list(terms_df: DataFrame) -> str:
    """Collect the terms and format them as a SQL ``IN`` list. Terms contain no quotes, so they need no escaping."""
    return (
        "('"
        + "', '".join(sorted(row.term for row in terms_df.select("term").collect()))
        + "')"
    )


def _passages(files_df: DataFrame, index_df: DataFrame, min_cosine: float) -> DataFrame:
    """Extract candidate notice passages, considering both the full text of each file and its segments.

    The prefilter never drops a passage that reaches ``min_cosine``. Such a passage contains a cue term, and indexed
    terms account for at least ``min_cosine ** 2`` of its squared norm. In units of the maximum squared IDF, each
    out-of-vocabulary term adds at least 1 to the squared norm, and each indexed term adds at most 4 / e per occurrence.
    """
    has_cue = expr(
        f"exists(terms, term -> term IN {_to_sql_list(index_df.filter('is_cue'))})"
    )
    normalized_df = files_df.withColumn(
        "text", regexp_replace("text", _GERMAN_MIT, "with")
    )
    candidate_files_df = normalized_df.withColumn(
        "terms", _extract_terms("text")
    ).filter(has_cue)
    segments = array_distinct(
        concat(
            array("text"), *[split("text", delimiter) for delimiter in _PASSAGE_ENDS]
        )
    )
    passages_df = candidate_files_df.select(
        "doc_id", explode(segments).alias("passage")
    )
    # Explode a single-element array so the column is evaluated once, however often a filter references it.
    passages_df = passages_df.withColumn(
        "terms", explode(array(_extract_terms("passage")))
    )
    passages_df = passages_df.withColumn(
        "others",
        expr(
            f"explode(array(filter(terms, term -> term NOT IN {_to_sql_list(index_df)})))"
        ),
    )
    max_indexed_weight = 4 / math.e * (size("terms") - size("others"))
    min_oov_weight = size(array_distinct("others"))
    return passages_df.filter(
        has_cue
        & (max_indexed_weight >= min_cosine**2 * (max_indexed_weight + min_oov_weight))
    ).drop("terms", "others")


def _match_notices(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_cosine: float,
    store: Store,
) -> DataFrame:
    """Return the ``license``, its ``cosine`` similarity and all ``licenses_named`` for each file with a notice.

    IDF is computed over the licenses, so the most discriminative terms get the highest weight and each file's result
    is independent of the other files. Each passage is assigned to its most similar template. The match with the
    highest dot product determines the file's license, except that "all rights reserved" ranks below any license.
    """
    template_rows = [
        {"template": template_id, "license": name, "passage": text}
        for template_id, (name, text) in enumerate(templates)
    ]
    templates_df = literal_table(
        files_df.sparkSession,
        template_rows,
        "template int, license string, passage string",
    )
    num_licenses = lit(len({name for name, _ in templates}))

    def compute_idf(doc_freq: Column) -> Column:
        return 1 + log((1 + num_licenses) / (1 + doc_freq))

    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    vectors_df = _term_counts(
        templates_df.coalesce(1), "template", "license"
    ).withColumn("idf", compute_idf(doc_freq))
    template_norm = sqrt(
        F.sum(F.pow(col("tf") * col("idf"), 2)).over(Window.partitionBy("template"))
    )
    # Prefix filtering: mark a template's rarest terms as cues until the remaining terms alone cannot reach min_cosine.
    # Short terms sort last because they occur in any text by chance.
    rarity_window = Window.partitionBy("template").orderBy(
        length("term") < 6, desc("idf"), "term"
    )
    suffix_norm = sqrt(
        F.sum(F.pow("unit", 2)).over(
            rarity_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        )
    )
    postings_df = vectors_df.withColumn(
        "unit", expr("tf * idf") / template_norm
    ).withColumn("is_cue", suffix_norm >= min_cosine - 1e-9)
    postings_by_term_df = postings_df.groupBy("term", "idf").agg(
        collect_list(struct("template", "license", "unit")).alias("entries"),
        F.max("is_cue").alias("is_cue"),
    )
    # The inverted index is small: one row per term in the templates, which are already in driver memory.
    index_df = store(postings_by_term_df)

    # Notices often repeat verbatim, so deduplicate the passages and score each one once.
    key = ["digest"]
    passages_df = store(
        _passages(files_df, index_df, min_cosine).withColumn(
            "digest", unhex(sha2("passage", 256))
        )
    )
    distinct_passages_df = passages_df.drop("doc_id").distinct().repartition(*key)
    terms_df = _term_counts(distinct_passages_df, *key).join(
        broadcast(index_df), "term", "left"
    )
    weighted_df = terms_df.withColumn(
        "weight", col("tf") * coalesce("idf", compute_idf(lit(0)))
    )
    with_norm_df = weighted_df.withColumn(
        "norm", sqrt(F.sum(F.pow("weight", 2)).over(Window.partitionBy(*key)))
    )
    grouped_pairs = with_norm_df.select(
        *key, "weight", "norm", inline("entries")
    ).groupBy(*key, "template", "license")
    matches_df = grouped_pairs.agg(
        expr("round(sum(weight * unit / norm), 9) AS cosine"),
        expr("round(sum(weight * unit), 9) AS dot"),
    ).filter(col("cosine") >= min_cosine)
    best_matches_df = matches_df.groupBy(*key).agg(
        expr("max(struct(cosine, license, dot)) AS m")
    )
    best_matches_df = Lookup.measured(store(best_matches_df)).join(
        passages_df.drop("passage"), key, "inner"
    )
    best_file_match = max_by(
        "m",
        struct(
            col("m.license") != ALL_RIGHTS_RESERVED, "m.dot", "m.license", "m.cosine"
        ),
    ).alias("m")
    file_matches_df = best_matches_df.groupBy("doc_id").agg(
        best_file_match, sort_array(collect_set("m.license")).alias("licenses_named")
    )
    return file_matches_df.select("doc_id", "m.license", "m.cosine", "licenses_named")


def _resolve_inherited_licenses(files_df: DataFrame, store: Store) -> Lookup:
    """Map each ``directory`` to the match result of the nearest license file in it or its ancestors, if any."""
    license_match = struct(
        col("cosine").isNotNull().alias("recognised"), "cosine", "license", "path"
    )
    directory_licenses_df = store(
        files_df.filter("is_licence_file")
        .groupBy("directory")
        .agg(F.max(license_match).alias("verdict"))
    )
    ancestors_df = (
        files_df.filter("directory IS NOT NULL").select("directory").distinct()
    )
    ancestors_df = ancestors_df.selectExpr(
        "directory", "explode(sequence(0, size(directory))) AS depth"
    )
    ancestors_df = store(
        ancestors_df.selectExpr("*", "slice(directory, 1, depth) AS ancestor")
    )
    ancestor_licenses_df = Lookup.measured(
        directory_licenses_df.withColumnRenamed("directory", "ancestor")
    ).join(ancestors_df, ["ancestor"], "inner")
    return Lookup.measured(
        store(
            ancestor_licenses_df.groupBy("directory").agg(
                max_by("verdict", "depth").alias("above")
            )
        )
    )


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return the ``license`` of each file and its provenance, given ``doc_id``, ``path`` and ``text`` columns.

    ``basis`` is ``license_file``, ``notice``, ``inherited`` or ``none``. ``decided_by`` is the path of the file that
    determined the license, ``cosine`` is its similarity score, and ``licenses_named`` lists every license with a notice
    in the file itself. If a directory has multiple license files, the best match is used, with ties broken by license
    name and then path, both descending.

    Null text is treated as empty, and files with a null path neither inherit nor propagate a license. Text is scanned
    in full regardless of length, extra columns are ignored, and empty input returns an empty result. Null and
    duplicate IDs are handled by ``deduplicate_by_id``.
    """
    files_df = deduplicate_by_id(
        files_df.select("doc_id", "path", null_to_empty("text"))
    ).withColumns(
        {
            "is_licence_file": coalesce(col("path").rlike(_LICENCE_FILE), lit(False)),
            "directory": array_remove(
                split(regexp_replace("path", "[^/]+$", ""), "/"), ""
            ),
        }
    )
    with scratch_tables(files_df.sparkSession, "licenses") as store:
        notices_df = store(_match_notices(files_df, templates, min_cosine, store))
        direct_license = coalesce("license", when(col("is_licence_file"), UNRECOGNISED))
        scanned_df = store(
            files_df.drop("text")
            .join(notices_df, "doc_id", "left")
            .withColumn("license", direct_license)
        )
        resolved_df = _resolve_inherited_licenses(scanned_df, store).join(
            scanned_df, ["directory"]
        )
        result_df = resolved_df.selectExpr(
            "doc_id",
            "path",
            "coalesce(license, above.license) AS license",
            """CASE WHEN is_licence_file THEN 'license_file' WHEN license IS NOT NULL THEN 'notice'
                    WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS basis""",
            "nvl2(license, path, above.path) AS decided_by",
            "nvl2(license, cosine, above.cosine) AS cosine",
            "coalesce(licenses_named, array()) AS licenses_named",
        )
        return materialize(result_df, "licenses")
