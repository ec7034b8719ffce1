"""License detection by hashing normalized text, using only built-in Spark functions.

Copies of a license differ in case, punctuation, line breaks, comment markers, list numbering, copyright lines and a few
spellings. Normalization removes these differences, so detection is a hash join on the SHA-256 of the result. A text
that differs in any other word is a different license and is intentionally not matched.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
)

from tidystar.llm.license_texts import FULL_TEXT_DIGESTS, iter_license_variants
from tidystar.plans.sizing import repartition_small_scan

# Maps spelling variants (as stems) that are equivalent in license text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organisation": "organization",
    "recognise": "recognize",
    "whilst": "while",
    "wilful": "willful",
}

# These patterns match lowercased text. A copyright line must have a symbol or a year, which distinguishes it from a
# wrapped line that happens to start with "copyright".
_NON_WORD_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_PATTERN = (
    r"(?:copyright[ :]*+(?:©|\(c\)|[0-9]{4}|[<\[]y)|©|\(c\) *+[0-9]{4})[^\n]*+"
)
_RIGHTS_RESERVED_PATTERN = (
    rf"(?:\n{_NON_WORD_PATTERN}all rights reserved{_NON_WORD_PATTERN}$)?"
)
_LIST_NUMBER_PATTERN = r"\(?(?:[0-9]{1,2}[.)]|[a-z]\)|[a-h]\.)(?= ++\p{L})"
_BOILERPLATE_PATTERN = rf"(?md)^{_NON_WORD_PATTERN}(?:{_COPYRIGHT_PATTERN}{_RIGHTS_RESERVED_PATTERN}|{_LIST_NUMBER_PATTERN})"


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text, strip boilerplate and keep only letters, digits and line breaks."""
    content = regexp_replace(lower(coalesce(text, lit(""))), _BOILERPLATE_PATTERN, "")
    return regexp_replace(
        replace(content, lit("&"), lit("and")), r"[^a-z\n\p{L}\p{N}]++", ""
    )


def _digest(lines: Column) -> Column:
    """Return the SHA-256 of normalized lines after joining them and standardizing their spelling."""
    joined = replace(lines, lit("\n"))
    canonical = reduce(
        lambda text, pair: replace(text, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        joined,
    )
    return sha2(canonical, 256)


def build_license_catalog(texts: DataFrame) -> DataFrame:
    """Build a (``digest``, ``license``) lookup table from (``license``, ``text``) rows.

    Rows with a null license or no content are dropped. If several licenses share a digest, the name that sorts first
    is kept.
    """
    lines = texts.select("license", _normalize_lines(col("text")).alias("lines"))
    lines = lines.filter(col("license").isNotNull() & col("lines").rlike(r"[^\n]"))
    return lines.groupBy(_digest(col("lines")).alias("digest")).agg(
        F.min("license").alias("license")
    )


def get_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog with a broadcast hint, since its size is fixed at a few thousand rows."""
    spdx_ids, texts = zip(*dict.fromkeys(iter_license_variants()))
    variant_digests = build_license_catalog(
        spark.createDataFrame(pa.table({"license": spdx_ids, "text": texts}))
    )
    full_text_digests = pa.table(
        {"digest": list(FULL_TEXT_DIGESTS), "license": list(FULL_TEXT_DIGESTS.values())}
    )
    return broadcast(
        variant_digests.unionByName(spark.createDataFrame(full_text_digests))
    )


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each full text, and each of its paragraphs and lines, against a :func:`build_license_catalog` catalog.

    Returns one row per id with the full text's ``digest``, the ``license`` matching the full text (or null), and the
    sorted ``licenses`` matching the full text or any paragraph or line. Only ids and digests are shuffled, never texts.

    Null text is treated as empty and matches nothing. Texts are never truncated. Rows that share an id, including a
    null id, are aggregated into one row with the union of their licenses and the smallest ``digest`` and ``license``.
    Other columns are ignored, and empty input gives empty output.
    """
    catalog = get_builtin_catalog(docs.sparkSession) if catalog is None else catalog
    rows = repartition_small_scan(
        docs.select(col(id_column).alias("id"), col(text_column).alias("text")), "id"
    )
    rows = rows.select("id", _normalize_lines(col("text")).alias("lines"))
    paragraphs = r"if(contains(lines, '\n\n'), split(lines, '\n\n+'), array())"
    segments = rf"posexplode_outer(concat(array(lines), {paragraphs}, split(lines, '\n'))) AS (place, part)"
    segments = rows.selectExpr("id", segments).select(
        "id", "place", _digest(col("part")).alias("digest")
    )
    matches = segments.join(
        catalog.select("digest", "license"), "digest", "left"
    ).filter("place = 0 OR isnotnull(license)")
    return matches.groupBy(col("id").alias(id_column)).agg(
        expr("min(digest) FILTER (WHERE place = 0) AS digest"),
        expr("min(license) FILTER (WHERE place = 0) AS license"),
        expr("sort_array(collect_set(license)) AS licenses"),
    )
