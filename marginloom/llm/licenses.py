"""Detect the license of every file in a directory tree using only DataFrame operations.

Headers and license files are matched to templates by cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams. One-line notices differ only in the license name, so the name must also
match. A file that declares no license inherits from the nearest ancestor with a license file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from marginloom.functions.expressions import is_in, literal, named_columns
from marginloom.llm.documents import unnest_document, nest_document
from marginloom.llm.license_templates import PROPRIETARY, TEMPLATES
from marginloom.llm.text import let, extract_matches
from marginloom.operators.joins import lookup
from marginloom.sources.scratch import materialize

UNRECOGNIZED = "NOASSERTION"
# Limits the size of the broadcast template index.
MAX_TEMPLATE_CHARACTERS = 2**23

_LICENSE_FILE = literal(
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
_SENTENCE_END = literal(r"\n|(?<=[.!?]) +(?=\p{Lu})")
_FIRST_PARAGRAPH = literal(r"(?s)\S.*?(?=\n\s*\n|\z)")
_VERSION_AFFIXES = literal(r"v(?=\d)|(?<=\d)\.0\b")
# Keyword stems that identify a sentence as legal text.
_LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permi",
    "distribut",
    "warrant",
    "endorse",
    "free software",
    "public domain",
)
_SPDX_TAG = "SPDX-License-Identifier:"
# A template of at most this many words is a notice. Its non-filler words form the license name.
_NOTICE_WORDS = 16
_FILLER_WORDS = "this work is licensed released under a the license version international spdx identifier"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.4,
) -> DataFrame:
    """Add license columns to ``files`` based on ``path`` and ``text``, and drop ``text``.

    - ``own_license`` and ``similarity``: the best template match for the file itself, if any. A
      grant takes precedence over "all rights reserved", which often accompanies one. Ties are
      broken by name. A license file, SPDX tag or notice with no matching template yields
      NOASSERTION, so that no file inherits a license that may have been overridden.
    - ``license``: the file's own license, falling back to the inherited one, or null. Multiple
      license files in a directory are combined with AND.
    - ``inherited_from``: the directory that supplied the license, with leading and trailing slashes.

    These columns and ``is_license_file`` overwrite existing columns of the same names. Null or empty
    text declares no license, and a null path inherits none. Duplicate rows are preserved and get
    the same result.
    """
    scanned = materialize(_extract_passages(files))
    distinct_passages = (
        scanned.filter("digest IS NOT NULL").select("digest", "passages").distinct()
    )
    template_index = _build_template_index(files.sparkSession, templates)
    best_matches = materialize(
        _match_templates(distinct_passages, template_index, min_similarity)
    )
    matched = lookup(scanned.drop("passages"), best_matches, "digest").withColumn(
        "own_license",
        expr(f"coalesce(own_license, if(declares, '{UNRECOGNIZED}', NULL))"),
    )
    inherited = materialize(
        _find_nearest_licenses(scanned, matched.filter("is_license_file"))
    )
    return unnest_document(
        lookup(matched, inherited, "directory"),
        is_license_file="is_license_file",
        own_license="own_license",
        similarity="similarity",
        license="coalesce(own_license, nearest.license)",
        inherited_from="if(own_license IS NULL, nearest.ancestor, NULL)",
    )


def _extract_passages(files: DataFrame) -> DataFrame:
    """Extract the passages to match: headers, plus the title and full text of license files."""
    headers = _extract_headers("body")
    title = f"regexp_extract(body, {_FIRST_PARAGRAPH}, 0)"
    extracted = nest_document(
        files,
        body="text",
        directory="regexp_extract(concat('/', ltrim('/', path)), '(?s)^.*/', 0)",
        is_license_file=f"coalesce(path RLIKE {_LICENSE_FILE}, FALSE)",
    ).select(
        col("document").dropFields("text").alias("document"),
        "directory",
        "is_license_file",
        *named_columns(
            declares=f"is_license_file OR contains(body, '{_SPDX_TAG}')",
            passages=f"""CASE WHEN is_license_file THEN {headers} || array({title}, body)
                WHEN {_has_legal_keyword("body")} THEN {headers} END""",
        ),
    )
    return extracted.withColumn("digest", expr("sha2(to_json(passages), 256)"))


def _extract_headers(text: str) -> str:
    """Build SQL to extract sentences with legal keywords: concatenated, by run, and individually.

    This finds a notice anywhere in the text, even if the rest often mentions rights or permits.
    Line-wrapped license text has lines without a keyword, so a run ends only after three of them.
    """
    return let(
        "array_distinct(array(array_join(legal, ' ')) || array_remove(runs, '') || legal)",
        marked=f"""transform(split({text}, {_SENTENCE_END}),
            sentence -> if({_has_legal_keyword("sentence")}, trim(sentence), NULL))""",
        legal="array_compact(marked)",
        runs=r"""transform(split(array_join(marked, ' ', '\n'), '\n \n \n[\n ]*'),
            run -> btrim(run, '\n '))""",
    )


def _has_legal_keyword(text: str) -> str:
    predicate = " OR ".join(
        f"contains(lowered, '{keyword}')" for keyword in _LEGAL_KEYWORDS
    )
    return let(predicate, lowered=f"lower({text})")


def _term_frequencies(passages: DataFrame, *key_cols: str) -> DataFrame:
    """Compute log-scaled unigram and bigram frequencies, normalizing "v2" and "2.0" to "2"."""
    us_spelling = "replace(lower(passage), 'licenc', 'licens')"
    normalized = f"regexp_replace({us_spelling}, {_VERSION_AFFIXES}, ' ')"
    terms = let(
        "concat(words, array_compact(transform(words, (w, i) -> w || ' ' || get(words, i + 1))))",
        words=extract_matches(normalized, r"\p{L}+|\d+(?:\.\d+)?"),
    )
    return (
        passages.selectExpr(*key_cols, f"explode({terms}) AS term")
        .groupBy(*key_cols, "term")
        .agg(*named_columns(frequency="1 + ln(count(*))"))
    )


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of each term's IDF across licenses and its weight per template."""
    template_texts = [
        (name, text)
        for name, variants in templates.items()
        for text in (*variants, f"{_SPDX_TAG} {name}")
    ]
    if not 0 < sum(len(text) for _, text in template_texts) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates must hold 1 to {MAX_TEMPLATE_CHARACTERS} characters"
        )
    values_sql = ", ".join(
        f"({template_id}, {literal(name)}, {len(text.split()) <= _NOTICE_WORDS}, {literal(text)})"
        for template_id, (name, text) in enumerate(template_texts)
    )
    key_cols = ("template", "license", "is_notice")
    passages = spark.sql(f"VALUES {values_sql}").toDF(*key_cols, "passage")
    in_name = f"is_notice AND NOT exists(split(term, ' '), w -> {is_in('w', _FILLER_WORDS.split())})"
    posting = """struct(template, license, share, in_name, name_terms,
        startswith(term, 'licens') AS of_license)"""
    doc_frequency = "size(collect_set(license) OVER (PARTITION BY term))"
    norm = "sqrt(sum(pow(frequency * rarity, 2)) OVER (PARTITION BY template))"
    return (
        _term_frequencies(passages.coalesce(1), *key_cols)
        .selectExpr("*", f"1 + ln({len(templates)} / {doc_frequency}) AS rarity")
        .selectExpr("*", f"frequency * rarity / {norm} AS share")
        .selectExpr("*", f"{in_name} AS in_name")
        .selectExpr("*", "count_if(in_name) OVER (PARTITION BY template) AS name_terms")
        .groupBy("term", "rarity")
        .agg(*named_columns(postings=f"collect_list({posting})"))
    )


def _match_templates(
    candidates: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Find the best matching template once per digest, regardless of how many files share it.

    Out-of-vocabulary terms, such as names and years, get the minimum IDF. A one-word license name
    like "MIT" could be an ordinary word, so it only matches if the passage mentions a license.
    """
    passages = candidates.selectExpr(
        "digest", "posexplode(passages) AS (part, passage)"
    )
    norm = "sqrt(sum(weight * weight) OVER (PARTITION BY digest, part))"
    name_matches = "found_terms = name_terms AND (name_terms != 1 OR of_license)"
    sort_key = f"""struct(
        verdict = '{PROPRIETARY}', verdict = '{UNRECOGNIZED}', -similarity, verdict)"""
    return (
        _term_frequencies(passages.repartition("digest"), "digest", "part")
        .join(broadcast(index), "term", "left")
        .selectExpr(
            "digest", "part", "postings", "frequency * coalesce(rarity, 1) AS weight"
        )
        .selectExpr("digest", "part", "postings", f"weight / {norm} AS weight")
        .selectExpr("digest", "part", "weight", "inline(postings)")
        .groupBy("digest", "part", "template", "license", "name_terms")
        .agg(
            *named_columns(
                similarity="round(sum(weight * share), 9)",
                found_terms="count_if(in_name)",
                of_license="bool_or(of_license)",
            )
        )
        .filter(
            f"similarity >= {literal(min_similarity)} AND (of_license OR {name_matches})"
        )
        .selectExpr("*", f"if({name_matches}, license, '{UNRECOGNIZED}') AS verdict")
        .groupBy("digest")
        .agg(
            *named_columns(
                own_license=f"min_by(verdict, {sort_key})",
                similarity=f"min_by(similarity, {sort_key})",
            )
        )
    )


def _find_nearest_licenses(files: DataFrame, license_files: DataFrame) -> DataFrame:
    """Find each directory's nearest ancestor (including itself) that contains a license file."""
    directory_licenses = license_files.groupBy(
        *named_columns(ancestor="directory")
    ).agg(
        *named_columns(
            license="array_join(sort_array(collect_set(own_license)), ' AND ')"
        )
    )
    ancestors = (
        files.select("directory")
        .distinct()
        .selectExpr("*", "explode(sequence(1, regexp_count(directory, '/'))) AS depth")
        .selectExpr("*", "substring_index(directory, '/', depth) || '/' AS ancestor")
    )
    return (
        lookup(ancestors, materialize(directory_licenses), "ancestor", "inner")
        .groupBy("directory")
        .agg(*named_columns(nearest="max(struct(depth, ancestor, license))"))
    )
