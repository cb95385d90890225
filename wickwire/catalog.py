"""Catalog of named queries: public functions with the signature `(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from wickwire import ingest, models, plans, reports, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def discover_queries() -> dict[str, Query]:
    packages = (ingest, plans, streaming, reports, models)
    module_names = [
        module.name
        for package in packages
        for module in iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return dict(
        query
        for name in module_names
        for query in inspect.getmembers(import_module(name), _is_query)
    )
