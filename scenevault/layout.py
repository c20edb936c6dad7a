"""Path layout of a store, as Python strings for jobs and as SQL expressions for tables.

links/<collection_id>/<yyyy>/<mm>/<yyyy-mm-dd>.json       one JSON array of URLs per day
<version>/<collection_id>/year=<y>/month=<m>/*.parquet    archive data, month not zero-padded
<version>/<collection_id>/year=<y>/month=<m>/_month.json  manifest of the month's current files
<version>/<collection_id>/table/                          snapshots
<version>/<collection_id>/iceberg/                        Iceberg snapshot metadata and pointer
replaced/<run>/                                           files superseded by a publish
reports/                                                  rows and links quarantined by jobs
"""

import uuid
from datetime import UTC, date, datetime
from urllib.parse import quote

from scenevault.model import Month

DEFAULT_VERSION = "v2"
LINK_ROOT = "links"
REPLACED_ROOT = "replaced"
MONTH_MARKER = "_month.json"
RUN_NAME_PATTERN = "[0-9]{8}T[0-9]{6}-[0-9a-f]{12}"
LINK_FOLDER_PATTERN = r"^links/[^/]+/[0-9]{4}/(0[1-9]|1[0-2])/"
DAY_FILE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9].json"

# The columns that identify a month partition.
MONTH_KEY = ["collection_id", "file_year", "file_month"]


def link_folder(month: Month) -> str:
    return f"{LINK_ROOT}/{month.collection_id}/{month.year:04d}/{month.month:02d}/"


def day_file(collection_id: str, day: date) -> str:
    return f"{link_folder(Month(collection_id, day.year, day.month))}{day.isoformat()}.json"


def collection_folder(version: str, collection_id: str) -> str:
    """Return a collection's archive path, relative to the store root."""
    if not collection_id.strip("."):
        raise ValueError(f"{collection_id!r} cannot name a collection's folder")
    return f"{version}/{quote(collection_id, safe='')}"


def month_folder(month: Month) -> str:
    """Return a month's partition path, relative to its collection."""
    return f"year={month.year}/month={month.month}"


def standard_file(month: Month) -> str:
    """Return the collection-relative path of the first file of an exported or imported month."""
    filename = (
        f"{quote(month.collection_id, safe='')}-{month.year}-{month.month}.parquet"
    )
    return f"{month_folder(month)}/{filename}"


def completion_markers(month: Month) -> tuple[str, str]:
    """Return two collection-relative file paths, either of which marks a month as complete."""
    return standard_file(month), f"{month_folder(month)}/{MONTH_MARKER}"


def new_run_name() -> str:
    """Generate a unique run name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def report_path(kind: str) -> str:
    return f"reports/{kind}/{new_run_name()}"


def day_file_sql(collection_id: str = "collection_id", day: str = "day") -> str:
    date_path = f"date_format({day}, 'yyyy/MM/yyyy-MM-dd')"
    return f"concat('{LINK_ROOT}/', {collection_id}, '/', {date_path}, '.json')"


def standard_file_sql(version: str, collection_id: str, year: str, month: str) -> str:
    return (
        f"concat({version}, '/', {collection_id}, '/year=', {year}, '/month=', {month}, '/', "
        f"{collection_id}, '-', {year}, '-', {month}, '.parquet')"
    )


def normalize_completion_marker_sql(path: str = "path") -> str:
    """Return SQL mapping `completion_markers` to the standard file; other paths are unchanged."""
    marker_pattern = rf"([^/]+)/year=([0-9]+)/month=([0-9]+)/\Q{MONTH_MARKER}\E\z"
    return f"regexp_replace({path}, r'{marker_pattern}', '$1/year=$2/month=$3/$1-$2-$3.parquet')"


def file_date_sql(path: str = "path") -> str:
    """Return SQL that parses a file name's date prefix; null if it is missing or invalid."""
    filename = f"substring_index({path}, '/', -1)"
    return f"try_cast(regexp_substr({filename}, '^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS date)"
