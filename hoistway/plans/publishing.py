"""Publish a store to the catalog so dashboards and other tools can query it by name with Spark SQL."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoistway.plans import loads, rollups, upkeep
from hoistway.plans.defaults import AS_OF
from hoistway.plans.views import VIEWS
from hoistway.session import run_in_parallel
from hoistway.sources.dataset import Dataset
from hoistway.storage import folders
from hoistway.storage.store import Store
from hoistway.storage.tables import (
    CORRECTIONS,
    DAILY_ROLLUP,
    FORECASTS,
    HOURLY_ROLLUP,
    LIFTS,
    POLLS,
)

log = logging.getLogger(__name__)

TABLES = (LIFTS, FORECASTS, *upkeep.RETENTION, HOURLY_ROLLUP, DAILY_ROLLUP)


def publish(store: Store, database: str | None = None) -> str:
    """Register a store's ``TABLES`` and ``VIEWS`` in the session catalog and return the database name.

    Publishing is idempotent and rewrites no data. Missing tables are created first. Afterwards, every job that
    writes to the store using this catalog keeps the catalog entries up to date.
    """
    catalog_db = store.database(database)
    run_in_parallel(
        store.spark,
        *(partial(store.create, table) for table in TABLES if not store.holds(table)),
    )
    run_in_parallel(
        store.spark, *(partial(catalog_db.register, table) for table in TABLES)
    )
    for name, query in VIEWS.items():
        catalog_db.create_view(name, query.format(db=catalog_db.name))
    log.info(
        "The store at %s is published as the database %s", store.root, catalog_db.name
    )
    return catalog_db.name


def publish_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    database: str | None = None,
) -> DataFrame:
    """Refresh and publish a store, then return a summary of each published table and view.

    The refresh upserts weather polls, corrects and rolls up events, and expires old chunks. A store without
    forecasts is seeded with those in ``data_dir``.
    """
    store = Store(spark, store_dir, data_dir)

    def correct_and_roll_up() -> None:
        upkeep.correct_events(store, store.read(CORRECTIONS))
        rollups.catch_up(store)

    def seed_forecasts() -> None:
        if not store.holds(FORECASTS) and folders.exists(
            spark, FORECASTS.path(data_dir)
        ):
            forecasts = Dataset(spark, data_dir).read(FORECASTS).drop("elevator_id")
            store.append(
                FORECASTS, forecasts.join(store.read(LIFTS), "elevator_name", "left")
            )

    upsert_weather = partial(loads.store_weather_polls, store, store.read(POLLS))
    run_in_parallel(spark, correct_and_roll_up, upsert_weather, seed_forecasts)
    upkeep.expire_tables(store, as_of)
    return summarize_relations(spark, publish(store, database))


def summarize_relations(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count of each published table and view, and its ``ts`` or ``bucket`` range if it has one."""

    def build_summary_sql(name: str) -> str:
        columns = spark.table(f"{database}.{name}").columns
        time_expr = next(
            (column for column in ("ts", "bucket") if column in columns),
            "CAST(NULL AS timestamp)",
        )
        return f"""
        SELECT '{name}' AS relation_name, '{"view" if name in VIEWS else "table"}' AS kind, count(*) AS row_count,
               min({time_expr}) AS first_ts, max({time_expr}) AS last_ts
        FROM {database}.{name}
        """

    return spark.sql(
        " UNION ALL ".join(
            map(build_summary_sql, [*(table.name for table in TABLES), *VIEWS])
        )
    )
