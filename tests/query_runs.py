"""Run built-in queries concurrently, since a single small query cannot use all cores."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

from onefold.queries import get_all_queries
from onefold.queries.expected import list_sql_relations

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_sql_relations()]


def run_selected_queries(request, spark, folder: str) -> dict[str, Future]:
    """Run the queries for the requesting class's selected tests and return futures by name."""
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = {item.callspec.params["name"] for item in selected_tests}

    def run_query(name: str):
        return QUERIES[name](spark, folder).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in sorted(query_names, reverse=True)
        }
