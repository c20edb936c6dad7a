"""SQL expressions to filter item-document links and extract URL components.

Uses pattern matching instead of a URL parser because stored links may contain spaces and accents.
"""

from string import ascii_lowercase, ascii_uppercase

from scenevault.functions.sql import literal

# URL suffix that identifies a scene's STAC item document.
DOCUMENT_SUFFIX = "stac.json"


def filter_document_links(hrefs: str, protocol: str = "") -> str:
    """Filter hrefs to item-document links that start with `protocol`, preserving order."""
    predicate = (
        f"endswith(href, '{DOCUMENT_SUFFIX}') AND startswith(href, {literal(protocol)})"
    )
    return f"filter({hrefs}, href -> {predicate})"


def first_document_link(hrefs: str, protocol: str) -> str:
    return f"get({filter_document_links(hrefs, protocol)}, 0)"


def scheme(url: str) -> str:
    """Extract the lowercase URL scheme.

    Avoids `lower` for ASCII input because Spark's Unicode case tables take seconds to load.
    """
    raw_scheme = f"left({url}, instr({url}, '://') - 1)"
    is_ascii = f"length({raw_scheme}) = octet_length({raw_scheme})"
    lowercase_scheme = (
        f"translate({raw_scheme}, '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"IF({is_ascii}, {lowercase_scheme}, lower({raw_scheme}))"


def host(url: str) -> str:
    """Extract the host, preserving its case and port."""
    return f"regexp_extract({url}, '://([^/?#]*)', 1)"


def object_path(url: str) -> str:
    """Extract the path, excluding query and fragment. A URL without a scheme is returned as is."""
    return f"IF(contains({url}, '://'), regexp_extract({url}, '://[^/?#]*([^?#]*)', 1), {url})"


def file_name(url: str) -> str:
    return f"substring_index({url}, '/', -1)"
