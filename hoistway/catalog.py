"""Registry of reports and jobs by name, with temporary view registration for ``spark.sql``."""

import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from hoistway.plans import (
    alerts,
    baselines,
    dashboards,
    feed_health,
    forecast,
    imports,
    loads,
    publishing,
    registry,
    rollups,
    services,
    upkeep,
    usage,
    weather,
)
from hoistway.sources.dataset import Dataset
from hoistway.storage import folders, tables
from hoistway.streaming import feeds, ingest, live, monitors

MODULES = (
    *(usage, weather, dashboards, feed_health, alerts, baselines, forecast),
    *(
        imports,
        loads,
        ingest,
        feeds,
        monitors,
        live,
        registry,
        rollups,
        upkeep,
        publishing,
        services,
    ),
)

# All public functions in MODULES whose first two parameters are (spark, data_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def is_write_job(name: str) -> bool:
    """Return whether the job takes a ``store_dir``, as opposed to a report that only reads ``data_dir``."""
    return "store_dir" in inspect.signature(JOBS[name]).parameters


def register_views(
    spark: SparkSession, data_dir: str, reports: Iterable[str] = ()
) -> None:
    """Register every table in ``data_dir`` and the given reports as temporary views."""
    for table in tables.ALL:
        if folders.exists(spark, table.path(data_dir)):
            Dataset(spark, data_dir).read(table).createOrReplaceTempView(table.name)
    for name in reports:
        if is_write_job(name):
            raise ValueError(f"{name} is a job and not a report")
        JOBS[name](spark, data_dir).createOrReplaceTempView(name)
