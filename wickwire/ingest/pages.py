"""Extract article text from fetched HTML pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from wickwire.functions.columns import alias_columns
from wickwire.functions.markup import html_paragraphs, limit_arrow_batch_size
from wickwire.operators.balance import spread
from wickwire.operators.spans import filter_to_value_range
from wickwire.sources.warehouse import read_table


def with_page_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with `fetch_ok`, `paragraph_count` and `content` (the paragraphs joined by spaces)."""
    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn("paragraphs", html_paragraphs("html")).select(
        *(column for column in pages.columns if column != "html"),
        *alias_columns(
            fetch_ok=col("html").isNotNull(),
            paragraph_count=size("paragraphs"),
            content=array_join("paragraphs", " "),
        ),
    )


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Extract the text of every page."""
    return with_page_text(spread(pages, "page_id").select("page_id", "url", "html"))


def extract_selected_page_texts(pages: DataFrame, selected: DataFrame) -> DataFrame:
    """Extract the text of pages whose `page_id` is in `selected`, keeping the other columns of `selected`."""
    pages_in_range = spread(
        filter_to_value_range(pages, selected, "page_id"), "page_id"
    )
    return with_page_text(
        pages_in_range.select("page_id", "html").join(selected, "page_id")
    )


def article_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concatenated paragraphs of each fetched page. Failed fetches yield an empty string."""
    return extract_page_texts(read_table(spark, data_dir, "article_pages"))
