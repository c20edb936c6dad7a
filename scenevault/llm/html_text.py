"""Extract the visible text of web pages, preserving block spacing, lists and table columns."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from scenevault.llm.html_layout import render_text
from scenevault.llm.html_tree import parse
from scenevault.llm.runtime import configure_session
from scenevault.llm.texts import sanitize_text


def extract_text(pages: DataFrame) -> DataFrame:
    """Return `page_id, title, text` for each input row of `page_id, html`, without a shuffle.

    `text` is all visible text on the page, including menus and footers. Malformed or truncated
    markup is repaired at any nesting depth. Null or empty HTML produces empty text, and `title` is
    null if the page has none. Rows are rendered independently, so null ids and duplicate rows are
    preserved, and empty input produces empty output. Other columns are ignored.
    """
    configure_session(pages.sparkSession)

    def render_pages(html_batch: pa.Array) -> pa.Array:
        rendered = [
            (page.title, render_text(page)) for page in map(parse, html_batch.tolist())
        ]
        return pa.array(
            rendered, pa.struct({"title": pa.string(), "text": pa.string()})
        )

    result = arrow_udf(render_pages, "title string, text string")(sanitize_text("html"))
    return pages.select("page_id", result.alias("result")).select("page_id", "result.*")
