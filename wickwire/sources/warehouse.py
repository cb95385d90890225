"""The warehouse folder, and readers for warehouse tables and Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickwire.scratch import new_scratch_path
from wickwire.sources import files, schemas
from wickwire.sources.schemas import TableSpec
from wickwire.sources.table import Table

_HISTORY_FILE = "_history"
_EXPORTS = {
    spec.name: spec
    for spec in (*schemas.LANDING_TABLES, *schemas.EXPORT_SPECS_BY_TABLE.values())
}
_TABLE_SPECS_BY_EXPORT = {
    schemas.EXPORT_SPECS_BY_TABLE[spec.name].name: spec
    for spec in schemas.STAR_SCHEMA
    if spec.name in schemas.EXPORT_SPECS_BY_TABLE
}


class Warehouse:
    """A folder containing the star schema, quarantine tables, live tables and streaming checkpoints."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        pointer_path = f"{self.location}/{_HISTORY_FILE}"
        self.history = (
            files.read_text(spark, pointer_path)
            if files.exists(spark, pointer_path)
            else None
        )
        self._exports = find_exports(spark, self.history) if self.history else {}

    @classmethod
    def on_top_of(
        cls, spark: SparkSession, export_dir: str, location: str
    ) -> Warehouse:
        """Open or create a warehouse based on the exported tables, which are read in place and never modified."""
        if cls(spark, location).history != export_dir:
            if files.glob(spark, location, "*"):
                raise ValueError(f"{location} already holds another warehouse")
            find_exports(spark, export_dir)
            files.write_text(spark, f"{location}/{_HISTORY_FILE}", export_dir)
        return cls(spark, location)

    @classmethod
    def temporary(cls, spark: SparkSession, export_dir: str | None = None) -> Warehouse:
        """Create a warehouse that lasts until the application ends, either empty or based on the given exports."""
        location = new_scratch_path(spark, "warehouse")
        return (
            cls.on_top_of(spark, export_dir, location)
            if export_dir
            else cls(spark, location)
        )

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark,
            f"{self.location}/{spec.name}",
            spec,
            self._exports.get(spec.name),
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def progress_folder(self, job: str) -> str:
        return f"{self.location}/_progress/{job}"

    def mark(self, job: str) -> int | None:
        """Return a batch job's high-water mark: the highest input version processed, or None before its first run."""
        return max(
            map(int, files.glob(self.spark, self.progress_folder(job), "[0-9]*")),
            default=None,
        )

    def set_mark(self, job: str, version: int) -> None:
        path = f"{self.progress_folder(job)}/{version}"
        if not files.exists(self.spark, path):
            files.write_text(self.spark, path, "")

    def topic_folder(self, topic: str) -> str:
        return f"{self.location}/topics/{topic}"


def export_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def find_exports(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the path of every warehouse table exported to `data_dir`, keyed by table name."""
    paths = {
        table: export_path(data_dir, export.name)
        for table, export in schemas.EXPORT_SPECS_BY_TABLE.items()
    }
    existing_paths = {
        table: path for table, path in paths.items() if files.exists(spark, path)
    }
    if not existing_paths:
        raise FileNotFoundError(f"no exported warehouse tables in {data_dir}")
    return existing_paths


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the export `<name>.parquet` with its declared schema, or the live table if `data_dir` is a warehouse."""
    path = export_path(data_dir, name)
    if name in _TABLE_SPECS_BY_EXPORT and not files.exists(spark, path):
        table = Warehouse(spark, data_dir).table(_TABLE_SPECS_BY_EXPORT[name])
        if table.history or table.is_written():
            return table.read().select(*_EXPORTS[name].columns)
    return spark.read.schema(_EXPORTS[name].ddl).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def build_indicator_type_dim(spark: SparkSession) -> DataFrame:
    """Build the seed rows of the indicator type dimension."""
    values_sql = ", ".join(
        f"({type_id}, '{name}')" for type_id, name in schemas.INDICATOR_TYPES.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS seed(type_id, type_name)")
