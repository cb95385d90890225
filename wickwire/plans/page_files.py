"""Index landed page files by URL so that small batches can skip unrelated files."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickwire.sources.files import exists
from wickwire.sources.schemas import ARTICLE_PAGES, TableSpec
from wickwire.sources.topics import read_landing_files, stream_landing_files
from wickwire.sources.url_index import UrlIndex
from wickwire.sources.warehouse import Warehouse
from wickwire.streaming.runner import run_batches

# If more files than this match, fall back to a full folder scan, which includes the same pages.
MOST_NAMED_FILES = 256

PAGE_FILES, PREFERRED_PAGE_FILES = (
    UrlIndex(TableSpec(name, {"url": "string", "file": "string"}), ("file",))
    for name in ("page_files", "preferred_page_files")
)


def read_candidate_pages(
    warehouse: Warehouse, index: UrlIndex, folder: str, wanted: DataFrame
) -> DataFrame:
    """Return a superset of the pages in a landing folder whose `url` appears in `wanted`.

    `index` is first updated with the files that landed since the last call, so each file is indexed only once.
    Each folder needs its own index. Files that have since been deleted are skipped.
    """
    spark, source_spec = warehouse.spark, index.source
    url_files = stream_landing_files(spark, folder, ARTICLE_PAGES).select(
        "url", col("_metadata.file_path").alias("file")
    )
    run_batches(
        url_files,
        warehouse.table(source_spec).append,
        warehouse.progress_folder(source_spec.name),
    )
    matched_files = (
        index.find(warehouse, wanted)
        .select("file")
        .distinct()
        .take(MOST_NAMED_FILES + 1)
    )
    if len(matched_files) > MOST_NAMED_FILES:
        return read_landing_files(spark, folder, ARTICLE_PAGES)
    paths = [
        path
        for path in (unquote(row.file) for row in matched_files)
        if exists(spark, path)
    ]
    return spark.read.schema(ARTICLE_PAGES.ddl).parquet(*paths)
