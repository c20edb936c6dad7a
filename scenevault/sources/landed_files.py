"""Readers for catalogue pages and item documents landed as raw JSON files."""

from pyspark.sql import DataFrame, SparkSession

from scenevault.functions.sql import literal
from scenevault.operators.frames import with_columns
from scenevault.sources import storage


def read_document_files(spark: SparkSession, folder: str, url_prefix: str) -> DataFrame:
    """Read a mirror of item documents as the documents table.

    Each file's URL is `url_prefix` followed by its path relative to `folder`.
    """
    url_expr = f"concat({literal(url_prefix)}, path) AS url"
    return _read_json_files(spark, folder).selectExpr(url_expr, "last_modified", "body")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses saved at `<concept_id>/<yyyy-mm-dd>/<page_no>.json` as the pages table.

    Response headers are not saved, so the empty page that ends every query marks the last page.
    """
    concept_id, day, file_name = (
        f"split_part(path, '/', {depth})" for depth in (1, 2, 3)
    )
    has_no_entries = r"""body RLIKE r'"entry"\s*:\s*\[\s*\]'"""
    return _read_json_files(spark, folder).selectExpr(
        f"xxhash64({concept_id}, date({day})) AS harvest_id",
        f"int(substring_index({file_name}, '.', 1)) AS page_no",
        f"{concept_id} AS collection_concept_id",
        f"date({day}) AS query_day",
        "last_modified AS fetched_at",
        "200 AS http_status",
        "int(NULL) AS hits",
        f"IF({has_no_entries}, NULL, path) AS search_after",
        "body",
    )


def _read_json_files(spark: SparkSession, folder: str) -> DataFrame:
    location = storage.qualify_location(spark, str(folder)).rstrip("/")
    root_path = storage.URI_PATTERN.fullmatch(location).groups("")[2]
    reader = spark.read.options(pathGlobFilter="*.json", recursiveFileLookup=True)
    return with_columns(
        reader.format("binaryFile").load(location),
        path=f"substr(regexp_replace(path, '^[^:]+:(//[^/]*)?', ''), {len(root_path) + 2})",
        last_modified="modificationTime",
        body="string(content)",
    )
