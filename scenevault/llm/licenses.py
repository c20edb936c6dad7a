"""License detection for file trees, using only DataFrame operations.

1. Scan each file in full and extract the passages (lines, paragraphs and comment blocks) that
   contain license keywords. The entire text of a license file (`LICENSE`, `COPYING.txt`, ...)
   also counts as a passage.
2. Score each distinct passage against the templates by cosine similarity of TF-IDF vectors over
   word unigrams and bigrams. The sparse dot product is computed with a join on term.
3. Files without a direct match inherit from the nearest ancestor directory with a license file,
   found by joining each directory's ancestors to the directories that contain one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    try_element_at,
    unhex,
    when,
)

from scenevault.llm.license_templates import ALL_RIGHTS_RESERVED, common_templates
from scenevault.operators.frames import with_column_computed_once, aggregate_by
from scenevault.operators.joins import lookup_join, size_checked_join
from scenevault.session import configure

MIN_SIMILARITY = 0.6
UNRECOGNISED = "NOASSERTION"

LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying|copyright)([-_][a-z0-9-]+(\.[0-9]+)?)?"
    r"(\.(txt|md|rst|lesser|lib))?$"
)
LICENSE_KEYWORD_PATTERN = (
    r"(?i)(?=[clpr])(?:licen[cs]|copyright|creative commons|cc[- ]?(?:by|0)\b|public domain"
    r"|permission (?:is|to)|redistribut|released under|rights reserved)"
)
NON_COMMENT_LINE_PATTERN = r"(?m)^(?![ \t]*+(?:#|//|/\*|\*|--|;|%)).++"
BLANK_LINE_PATTERN = r"\n[ \t\r]*+\n"
COPYRIGHT_PATTERN = (
    r"(?m)copyright\s*+(?:\(c\)|©|[0-9]{4}).{0,200}?(?=all rights|licensed|released|$)"
)
WORD_PATTERN = r"\p{L}++|[0-9]++(?:\.[1-9][0-9]*+)?"

DIRECTORY_KEY = ["repository", "directory"]


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the applicable license for each `doc_id, repo, path, text` row.

    Returns `doc_id, repo, path, license, similarity, origin, license_path`. `origin` is `header`
    or `license_file` for a direct match, `inherited` for a match from the license file at
    `license_path`, or `none`. `templates` has `license, text` and defaults to common licenses.

    Multiple matches in a file or directory are ranked by how much license text they cover, then
    by name; "all rights reserved" on its own is used only as a fallback. An unmatched license
    file is `NOASSERTION`, and files under its directory inherit that value instead of a license
    from a higher directory.

    Null or empty texts have no direct match. Rows without a repo or path neither inherit nor
    propagate a license. Null ids and duplicate rows are preserved, other columns are ignored, and
    empty input produces empty output.
    """
    spark = configure(files.sparkSession)
    parts_sql = "filter(split(path, '/'), part -> part NOT IN ('', '.'))"
    with_parts = files.selectExpr(
        "doc_id", "repo", "path", "text", f"{parts_sql} AS parts"
    ).withColumn(
        "is_license_file", try_element_at("parts", lit(-1)).rlike(LICENSE_FILE_PATTERN)
    )
    scanned_files = with_parts.select(
        "doc_id",
        "repo",
        "path",
        "is_license_file",
        expr("IF(path IS NULL, NULL, repo) AS repository"),
        expr(
            "array_join(slice(parts, 1, greatest(size(parts) - 1, 0)), '/') AS directory"
        ),
        _extract_passages(col("text"), col("is_license_file")).alias("passages"),
        monotonically_increasing_id().alias("file"),
    ).checkpoint()

    templates = common_templates(spark) if templates is None else templates
    direct_matches = _direct_matches(scanned_files, templates, min_similarity)
    with_matches = size_checked_join(
        scanned_files.drop("passages"), direct_matches, ["file"], "left"
    )
    with_inherited = size_checked_join(
        with_matches, _inherited_matches(with_matches), DIRECTORY_KEY, "left"
    )
    return with_inherited.selectExpr(
        "doc_id",
        "repo",
        "path",
        f"""inline(array(CASE
            WHEN is_license_file THEN struct(
                coalesce(match.license, '{UNRECOGNISED}') AS license, match.similarity,
                'license_file' AS origin, path AS license_path)
            WHEN match IS NOT NULL THEN struct(
                match.license, match.similarity, 'header' AS origin, path AS license_path)
            ELSE struct(
                above.license, above.similarity,
                IF(above IS NULL, 'none', 'inherited') AS origin, above.path AS license_path)
            END))""",
    )


def match_passages(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each passage's most similar template as `passage, license, similarity, n_terms`.

    `passages` has `text` and a `passage` key shared by identical texts. Term weights are
    `(1 + ln count) * (1 + ln((1 + templates) / (1 + templates with the term)))`. `n_terms` is the
    template's distinct term count. Passages that share no terms with any template are omitted.
    """
    postings, n_templates = _build_postings(templates)
    # All later aggregations group by passage, so they need no further shuffle. The small input
    # explodes into many terms, so set an explicit partition count to prevent AQE coalescing.
    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deduplicated = passages.distinct().repartition(n_partitions, "passage")
    terms = size_checked_join(
        _term_frequencies(deduplicated, "passage"), postings, ["term"], "left"
    )
    weighted_terms = terms.selectExpr(
        "*", f"frequency * coalesce(idf, 1 + ln({1 + n_templates})) AS weight"
    )
    dot_products = aggregate_by(
        weighted_terms,
        ["passage", "template", "license", "n_terms"],
        dot="sum(weight * unit_weight)",
        squares="sum(weight * weight / coalesce(n_holders, 1))",
    )
    best_matches = aggregate_by(
        dot_products,
        ["passage"],
        best="min(struct(round(-dot, 9) AS rank, license, n_terms, dot)) FILTER (WHERE dot > 0)",
        length="sqrt(sum(squares))",
    )
    return best_matches.filter("best IS NOT NULL").selectExpr(
        "passage",
        "best.license",
        "round(best.dot / length, 9) AS similarity",
        "best.n_terms",
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    comment_blocks = split(
        regexp_replace(text, NON_COMMENT_LINE_PATTERN, ""), BLANK_LINE_PATTERN
    )
    candidates = concat(
        split(text, "\n"), split(text, BLANK_LINE_PATTERN), comment_blocks
    )
    empty_array = array().cast("array<string>")
    keyword_matches = when(
        text.rlike(LICENSE_KEYWORD_PATTERN),
        F.filter(candidates, lambda x: x.rlike(LICENSE_KEYWORD_PATTERN)),
    )
    full_text = when(is_license_file & text.isNotNull(), array(text))
    return array_union(
        keyword_matches.otherwise(empty_array), full_text.otherwise(empty_array)
    )


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Return the log-scaled `frequency` of each unigram and bigram, excluding copyright holders."""
    normalized = regexp_replace(lower("text"), COPYRIGHT_PATTERN, " ")
    normalized = regexp_replace(
        replace(normalized, lit("licenc"), lit("licens")), r"\.0\b", ""
    )
    words = texts.select(
        *keys, regexp_extract_all(normalized, lit(WORD_PATTERN), 0).alias("found")
    )
    bigrams_sql = """zip_with(
        slice(words, 1, size(words) - 1), slice(words, 2, size(words)), (a, b) -> a || ' ' || b)"""
    terms = (
        with_column_computed_once(words, "words", "found")
        .filter("size(words) > 0")
        .selectExpr(*keys, f"explode(words || {bigrams_sql}) AS term")
    )
    return aggregate_by(terms, [*keys, "term"], frequency="1 + ln(count(*))")


def _build_postings(templates: DataFrame) -> tuple[DataFrame, int]:
    """Return the L2-normalized TF-IDF weights per template and term, and the template count."""
    templates_with_ids = (
        templates.select("license", "text")
        .dropna()
        .distinct()
        .withColumn("template", monotonically_increasing_id())
        .checkpoint()
    )
    n_templates = templates_with_ids.count()
    postings = (
        _term_frequencies(templates_with_ids, "template", "license")
        .selectExpr("*", "count(*) OVER (PARTITION BY term) AS n_holders")
        .selectExpr("*", f"1 + ln({1 + n_templates} / (1 + n_holders)) AS idf")
        .selectExpr(
            "term",
            "template",
            "license",
            "n_holders",
            "idf",
            "count(*) OVER (PARTITION BY template) AS n_terms",
            """frequency * idf / sqrt(sum(pow(frequency * idf, 2)) OVER (PARTITION BY template))
               AS unit_weight""",
        )
    )
    return postings, n_templates


def _direct_matches(
    scanned_files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each file's best match as `file, match`. The `match` structs sort best first."""
    passages = scanned_files.selectExpr("file", "explode(passages) AS text").withColumn(
        "passage", unhex(sha2("text", 256))
    )
    matches = match_passages(passages.drop("file"), templates)
    accepted_matches = matches.filter(col("similarity") >= min_similarity)
    match_sql = f"""struct(
        license = '{ALL_RIGHTS_RESERVED}' AS reserved, -pow(similarity, 2) * n_terms AS rank,
        license, similarity)"""
    file_matches = lookup_join(
        passages.drop("text"), accepted_matches, ["passage"], "inner"
    )
    return aggregate_by(file_matches, ["file"], match=f"min({match_sql})")


def _inherited_matches(file_matches: DataFrame) -> DataFrame:
    """Return the best license file of each directory's nearest licensed ancestor as `above`."""
    repo_files = file_matches.filter("repository IS NOT NULL")
    licensed_dirs = aggregate_by(
        repo_files.filter("is_license_file").withColumnRenamed("directory", "ancestor"),
        ["repository", "ancestor"],
        best="min(struct(match IS NULL AS unrecognised, match, path))",
    )
    ancestors = (
        repo_files.select(*DIRECTORY_KEY)
        .distinct()
        .selectExpr(
            "*", "explode(sequence(0, regexp_count(directory, '[^/]+'))) AS depth"
        )
        .selectExpr("*", "substring_index(directory, '/', depth) AS ancestor")
    )
    match_sql = f"""struct(
        coalesce(best.match.license, '{UNRECOGNISED}') AS license,
        best.match.similarity, best.path)"""
    candidates = lookup_join(
        ancestors, licensed_dirs, ["repository", "ancestor"], "inner"
    )
    return aggregate_by(candidates, DIRECTORY_KEY, above=f"max_by({match_sql}, depth)")
