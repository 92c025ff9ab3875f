"""E-commerce analytics, with one package per domain.

In each package, ``jobs`` contains the streaming jobs and ``queries`` runs each analysis against a directory of
stored tables. ``sql`` contains equivalent DuckDB SQL, used as reference definitions for readers and tests.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

# Maps each streaming job to its result name, which identifies the SQL definition it shares with a batch query.
_RESULT_NAME_BY_JOB = {
    "hot_items_job": "hot_items",
    "page_views_job": "page_views",
    "unique_visitors_job": "unique_visitors",
    "bitmap_visitors_job": "unique_visitors_bitmap",
    "marketing_by_channel_job": "marketing_by_channel",
    "marketing_total_job": "marketing_total",
    "ad_clicks_by_province_job": "ad_clicks_by_province",
    "screened_ad_clicks_job": "screened_clicks_by_province",
    "consecutive_login_failures_job": "consecutive_login_failures",
    "order_payment_status_job": "order_payment_status",
    "order_timeout_job": "order_timeout",
    "wall_clock_ad_clicks_job": "wall_clock_ad_clicks",
}


def get_query_functions() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all batch query functions that run against a directory of stored tables, keyed by name."""
    packages = (
        package.name for package in pkgutil.iter_modules(__path__) if package.ispkg
    )
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{package}.queries") for package in packages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_definitions() -> dict[str, str]:
    """Return the SQL definitions, keyed by both result name and streaming job name."""
    sql_dirs = (
        package / "sql"
        for package in resources.files(__name__).iterdir()
        if package.is_dir()
    )
    files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text()
        for file in files
        if file.name.endswith(".sql")
    }
    return sql_by_name | {
        job: sql_by_name[result_name]
        for job, result_name in _RESULT_NAME_BY_JOB.items()
    }
