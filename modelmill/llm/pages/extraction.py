"""Layout-aware text extraction for a DataFrame of web pages. Runs in the scan stage, without a shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace

from modelmill.llm.batches import map_texts
from modelmill.llm.pages.layout import render
from modelmill.llm.pages.tree import parse


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with all visible text in ``html``, including menus and footers.

    Block elements start a new line, and paragraphs, headings, lists and tables are separated by blank lines. List
    items keep their bullets, numbers and nesting, table cells are aligned, and preformatted text keeps its spacing.
    Excludes scripts, templates, closed dialogs and details, and anything hidden by the ``hidden`` attribute, an
    inline style or an embedded style sheet. Scripts are not run and external style sheets are not fetched.

    Each row is rendered independently, including duplicates and rows without an id or URL. A null or empty page
    produces empty text. Long or deeply nested pages are not truncated. An existing ``text`` column is overwritten
    and other columns are preserved. Empty input gives empty output.
    """

    def render_pages(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                render(*parse(html.removeprefix("\ufeff")))
                for html in html_batch.to_pylist()
            ],
            pa.string(),
        )

    html_col = col("html")
    for search, replacement in (("\r\n", "\n"), ("\r", "\n"), ("\0", "")):
        html_col = replace(html_col, lit(search), lit(replacement))
    return pages.withColumn("text", map_texts(render_pages, "string", html_col))
