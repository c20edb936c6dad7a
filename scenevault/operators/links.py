"""Queries on cached links: month partitions, hosts and fetch outcomes."""

from pyspark.sql import DataFrame

from scenevault import layout
from scenevault.functions import urls
from scenevault.functions.sql import first_matching_label, is_blank
from scenevault.layout import MONTH_KEY
from scenevault.operators.frames import aggregate_by, with_columns
from scenevault.operators.items import parse_items, parse_usable_items
from scenevault.operators.joins import lookup_join

NOT_FOUND = "not_found"
UNAVAILABLE = "unavailable"
REFUSED = "refused"

# No response, a timeout, throttling or a server error: the document may still exist.
IS_TRANSIENT_FAILURE = "status IN (0, 408, 429) OR status >= 500"

# Failure reason derived from the HTTP status; null if the request succeeded.
STATUS_PROBLEM = first_matching_label(
    {
        UNAVAILABLE: IS_TRANSIENT_FAILURE,
        REFUSED: "status IN (401, 403, 407)",
        NOT_FOUND: "status != 200",
    }
)

# Failure reason derived from the parsed body; null if the body is usable.
BODY_PROBLEM = first_matching_label(
    {"empty": is_blank("body"), "unreadable": "NOT usable"}
)


def filter_to_link_folders(df: DataFrame) -> DataFrame:
    """Filter to rows whose `path` is in a monthly link folder and add the month key columns."""
    collection, year, month = (
        f"substring_index(substring_index(path, '/', {depth}), '/', -1)"
        for depth in (2, 3, 4)
    )
    return with_columns(
        df.filter(f"path RLIKE r'{layout.LINK_FOLDER_PATTERN}'"),
        collection_id=collection,
        file_year=f"try_cast({year} AS int)",
        file_month=f"try_cast({month} AS int)",
    )


def host_summary(links: DataFrame) -> DataFrame:
    """Count links, objects and files per scheme and host, and flag hosts that need credentials."""
    url_parts = links.selectExpr(
        "path",
        f"{urls.scheme('url')} AS scheme",
        f"{urls.host('url')} AS host",
        f"{urls.object_path('url')} AS object_path",
    )
    hosts = aggregate_by(
        url_parts,
        ["scheme", "host"],
        n_links="count(*)",
        n_objects="count(DISTINCT object_path)",
        n_files="count(DISTINCT path)",
    )
    return with_columns(hosts, needs_credentials="scheme = 's3'")


def failed_links(links: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the links without a usable document, with the failure `reason`.

    Bodies are validated before the join, so only URLs and validation results are shuffled.
    """
    validated = parse_items(documents, []).selectExpr(
        "url", "usable", f"{BODY_PROBLEM} AS reason"
    )
    failed = lookup_join(links, validated, ["url"], "left").filter("usable IS NOT TRUE")
    return failed.fillna({"reason": NOT_FOUND}).select(*links.columns, "reason")


def download_outcomes(
    links: DataFrame, responses: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return each link's final `status`, `n_requests` and an `outcome` based on status and body."""
    validated = parse_items(documents, []).selectExpr(
        "url", f"coalesce({BODY_PROBLEM}, 'fetched') AS of_body"
    )
    url_results = lookup_join(responses, validated, ["url"], "left")
    outcome = f"IF(status IS NULL, '{NOT_FOUND}', coalesce({STATUS_PROBLEM}, of_body, 'empty'))"
    return lookup_join(links, url_results, ["url"], "left").selectExpr(
        "link_id",
        "url",
        "status",
        "coalesce(n_requests, 0) AS n_requests",
        f"{outcome} AS outcome",
    )


def fetch_outcomes(links: DataFrame, documents: DataFrame) -> DataFrame:
    """Count per month the links that a build would write, drop, or relabel with its collection."""
    items = with_columns(parse_usable_items(documents, ["collection"]), usable="true")
    fetched = lookup_join(filter_to_link_folders(links), items, ["url"], "left")
    return aggregate_by(
        fetched,
        MONTH_KEY,
        n_links="count(*)",
        n_written="count(usable)",
        n_failed="count_if(usable IS NULL)",
        n_relabelled="count_if(usable AND collection IS DISTINCT FROM collection_id)",
        failed_share="count_if(usable IS NULL) / count(*)",
    )


def property_profile(links: DataFrame, documents: DataFrame) -> DataFrame:
    """Count documents per month, property and JSON type.

    Documents are pre-aggregated by their full property list, which has low cardinality.
    """
    distinct_links = filter_to_link_folders(links).select(*MONTH_KEY, "url").distinct()
    shapes = lookup_join(
        distinct_links,
        parse_usable_items(documents, ["property_types"]),
        ["url"],
        "inner",
    )
    shapes = aggregate_by(
        shapes, [*MONTH_KEY, "property_types"], n="count(*)"
    ).checkpoint()
    property_counts = aggregate_by(
        shapes.selectExpr(*MONTH_KEY, "n", "inline(property_types)"),
        [*MONTH_KEY, "property", "json_type"],
        n_documents="sum(n)",
    )
    profile = property_counts.join(
        aggregate_by(shapes, MONTH_KEY, n_all="sum(n)"), MONTH_KEY
    )
    return with_columns(profile, share="n_documents / n_all").drop("n_all")
