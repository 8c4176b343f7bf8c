"""Flight data: views, summary metrics, and CSV reads filtered by row number."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import quote_qualified_name
from millrace.operators.reshape import group_by_unordered_pair
from millrace.plans.landing.zone import CSV_FOLDERS, load_folder_lines
from millrace.session import stored
from millrace.sources.catalog import (
    ViewScope,
    create_view,
    list_visible_objects,
    register_external_table,
)
from millrace.sources.datasets import create_inline_table
from millrace.sources.files import FileNameFn
from millrace.sources.lines import (
    data_lines,
    drop_row_range,
    parse_lines,
    read_lines,
    skip_rows,
)

FLIGHT_SCHEMA = (
    "flight_date date, delay int, distance int, origin string, destination string"
)
FLIGHT_CSV = CSV_FOLDERS["flights"]
FLIGHT_VIEWS = {
    "abq_lax": (ViewScope.LASTING, "origin = 'ABQ' AND destination = 'LAX'"),
    "delay_gt_120": (ViewScope.SESSION, "delay > 120"),
    "distance_gt_1000": (ViewScope.APPLICATION, "distance > 1000"),
    "atl_den_late": (
        ViewScope.SESSION,
        "origin = 'ATL' AND destination = 'DEN' AND delay > 120",
    ),
}
SCOPED_VIEWS = {
    "route_flights": FLIGHT_VIEWS["abq_lax"],
    "late_flights": FLIGHT_VIEWS["delay_gt_120"],
    "long_flights": FLIGHT_VIEWS["distance_gt_1000"],
}
LATE_ROUTES_SQL = """
WITH routes(origin, destination, late_flights, longest_delay) AS (
    WITH late AS (
        SELECT * FROM {flights} WHERE delay > :minutes AND flight_date BETWEEN date(:first_day) AND date(:last_day)
    )
    SELECT origin, destination, count(*), max(delay) FROM late GROUP BY 1, 2
)
SELECT *, late_flights / (SELECT sum(late_flights) FROM routes) AS share
FROM routes
ORDER BY late_flights DESC, origin, destination
"""


def publish_flight_views(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Register flights as an external table, create ``FLIGHT_VIEWS``, and return their union tagged by view_name."""
    table = f"{database}.flights"
    register_external_table(
        spark,
        table,
        folder,
        "csv",
        FLIGHT_SCHEMA,
        FLIGHT_CSV.read_options,
        recursive=True,
    )
    view_dfs = []
    for name, (scope, condition) in FLIGHT_VIEWS.items():
        view_name = f"{database}.{name}" if scope is ViewScope.LASTING else name
        view = create_view(
            spark,
            view_name,
            f"SELECT * FROM {quote_qualified_name(table)} WHERE {condition}",
            scope,
        )
        view_dfs.append(
            spark.table(quote_qualified_name(view)).select(
                F.lit(name).alias("view_name"), "*"
            )
        )
    return reduce(DataFrame.union, view_dfs)


def list_views_per_session(
    spark: SparkSession, folder: str, database: str
) -> DataFrame:
    """Register flights and ``SCOPED_VIEWS`` in a new session, and list those visible to it and to a second session.

    Returns one row per session_no and object_name, with the object's namespace (listed_under), is_temporary,
    its row_count in that session, and the session's current_database. The caller's session is not modified.
    """
    sessions = spark.newSession(), spark.newSession()
    sessions[0].catalog.setCurrentDatabase(quote_qualified_name(database))
    register_external_table(
        sessions[0],
        "flights",
        folder,
        "csv",
        FLIGHT_SCHEMA,
        FLIGHT_CSV.read_options,
        recursive=True,
    )
    for name, (scope, condition) in SCOPED_VIEWS.items():
        create_view(
            sessions[0],
            name,
            f"SELECT * FROM {quote_qualified_name(database)}.flights WHERE {condition}",
            scope,
        )
    sessions[1].catalog.setCurrentDatabase(quote_qualified_name(database))

    report_rows = []
    for session_no, session in enumerate(sessions, start=1):
        current_database = session.catalog.currentDatabase()
        for obj in list_visible_objects(session):
            if obj.name in ("flights", *SCOPED_VIEWS):
                namespace = (
                    "current" if obj.database == current_database else obj.database
                )
                row_count = session.table(obj.full_name).count()
                report_rows.append(
                    (
                        session_no,
                        obj.name,
                        namespace,
                        obj.is_temporary,
                        row_count,
                        current_database,
                    )
                )
    schema = (
        "session_no int, object_name string, listed_under string, is_temporary boolean, "
        "row_count bigint, current_database string"
    )
    return create_inline_table(spark, report_rows, schema)


def parse_flights(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into flight records, skipping headers and blank lines."""
    return parse_lines(data_lines(lines), FLIGHT_CSV, FLIGHT_SCHEMA)


def flight_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, LAX-BOS and BOS-LAX flight counts, maximum delay and distinct origin count in a single pass."""
    return parse_flights(load_folder_lines(spark, data_dir, "flights")).selectExpr(
        "count(*) AS total_flights",
        "count_if(origin = 'LAX' AND destination = 'BOS') AS lax_bos_flights",
        "count_if(origin = 'BOS' AND destination = 'LAX') AS bos_lax_flights",
        "max(delay) AS longest_delay",
        "count(DISTINCT origin) AS distinct_origins",
    )


def late_route_report(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date.min,
    last_day: date = date.max,
    minutes: int = 120,
) -> DataFrame:
    """Return each route's count and share of flights delayed over ``minutes`` in a date range, highest count first."""
    flights = parse_flights(load_folder_lines(spark, data_dir, "flights"))
    query_params = {
        "first_day": first_day.isoformat(),
        "last_day": last_day.isoformat(),
        "minutes": minutes,
    }
    return spark.sql(LATE_ROUTES_SQL, args=query_params, flights=flights)


def route_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and total delay per airport pair, regardless of direction."""
    flights = parse_flights(load_folder_lines(spark, data_dir, "flights"))
    routes = group_by_unordered_pair(
        flights, "origin", "destination", ("airport_a", "airport_b")
    )
    return routes.agg(
        F.count("*").alias("flight_count"), F.sum("delay").alias("total_delay")
    )


def csv_skip_rows(spark: SparkSession, data_dir: str, skipped: int = 10) -> DataFrame:
    """Skip the first ``skipped`` flights in each file and return the rest with their per-file row_no."""
    rows = skip_rows(load_folder_lines(spark, data_dir, "flights"), skipped)
    return parse_lines(rows, FLIGHT_CSV, FLIGHT_SCHEMA, "file_name", "row_no")


def read_flights_skipping_rows(
    spark: SparkSession,
    folder: str,
    skipped: int,
    file_name_fn: FileNameFn | None = None,
) -> DataFrame:
    """Read flights directly from a folder, skipping the first ``skipped`` data rows in each file."""
    rows = skip_rows(stored(read_lines(spark, folder, file_name_fn)), skipped)
    return parse_lines(rows, FLIGHT_CSV, FLIGHT_SCHEMA, "file_name", "row_no")


def csv_drop_row_range(
    spark: SparkSession, data_dir: str, first: int = 11, last: int = 20
) -> DataFrame:
    """Return all flights except rows ``first`` to ``last``, numbered across all files in file name order."""
    rows = drop_row_range(load_folder_lines(spark, data_dir, "flights"), first, last)
    return parse_lines(rows, FLIGHT_CSV, FLIGHT_SCHEMA, "row_no")
