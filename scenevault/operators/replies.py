"""Aggregate remote service response logs into the final outcome of each request."""

from pyspark.sql import DataFrame

from scenevault.functions.sql import let
from scenevault.operators import pages
from scenevault.operators.frames import aggregate_by, with_columns
from scenevault.operators.joins import lookup_join
from scenevault.operators.links import IS_TRANSIENT_FAILURE

MAX_ATTEMPTS = 3
QUERY_KEY = ["region_id", "collection_concept_id", "query_day"]


def final_responses(
    document_responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each URL's final `status` (0 for no response) and request count, `n_requests`.

    Use the first response that is not a transient failure, falling back to the last one within
    `max_attempts`. Later log entries are ignored.
    """
    attempts = document_responses.filter(f"attempt <= {max_attempts}").selectExpr(
        "url", "attempt", "coalesce(http_status, 0) AS status"
    )
    terminal_filter = f"FILTER (WHERE NOT ({IS_TRANSIENT_FAILURE}))"
    return aggregate_by(
        attempts,
        ["url"],
        status=f"coalesce(min_by(status, attempt) {terminal_filter}, max_by(status, attempt))",
        n_requests=f"coalesce(min(attempt) {terminal_filter}, max(attempt))",
    )


def final_harvests(
    catalog_responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Audit each query's first fully read attempt, falling back to its last attempt.

    An attempt's pages are found by following continuation tokens from the first page. Pagination
    stops at an invalid page, the last page, a token cycle, or a token with no logged response.
    """
    eligible_responses = with_columns(
        catalog_responses.filter(f"attempt <= {max_attempts}"),
        harvest_id=f"struct({', '.join(QUERY_KEY)}, attempt)",
    )
    parsed_pages = with_columns(
        pages.parse_pages(eligible_responses),
        n_entries="array_size(entries)",
        closing=pages.IS_LAST_PAGE,
    )
    responses = parsed_pages.drop("body", "entries", "problem").distinct().checkpoint()
    numbered_pages = lookup_join(
        responses,
        _follow_continuation_tokens(responses),
        ["harvest_id", "token"],
        "inner",
    )
    attempts = (
        pages.audit_harvests(numbered_pages)
        .drop(*QUERY_KEY)
        .selectExpr("*", "harvest_id.*")
    )
    rank = f"IF({pages.IS_FULLY_READ}, attempt - {max_attempts}, 1 + {max_attempts} - attempt)"
    audit = "struct(attempt, n_pages, n_entries, hits, verdict)"
    final_attempts = aggregate_by(attempts, QUERY_KEY, audit=f"min_by({audit}, {rank})")
    return final_attempts.select(*QUERY_KEY, "audit.*")


def _follow_continuation_tokens(responses: DataFrame) -> DataFrame:
    """Return the `page_no` of each `token` reachable from an attempt's initial empty token."""
    edge = "struct(token, IF(n_entries IS NULL, NULL, search_after))"
    token_maps = aggregate_by(
        responses, ["harvest_id"], onward=f"map_from_entries(collect_list({edge}))"
    )
    step = let(
        "next",
        "try_element_at(onward, element_at(seen, -1))",
        "IF(next IS NULL OR array_contains(seen, next), seen, array_append(seen, next))",
    )
    token_chain = f"aggregate(map_keys(onward), array(''), (seen, _) -> {step})"
    tokens = token_maps.selectExpr(
        "harvest_id", f"posexplode({token_chain}) AS (position, token)"
    )
    return tokens.selectExpr("harvest_id", "token", "position + 1 AS page_no")
