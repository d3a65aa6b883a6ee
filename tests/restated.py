"""Registry of the built-in queries that have a reference SQL statement, keyed by name."""

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from typing import NamedTuple

import tillmark.queries


class ReferenceQuery(NamedTuple):
    analysis: Callable
    statement: str


def _discover_reference_queries() -> Iterator[tuple[str, ReferenceQuery]]:
    for module_info in pkgutil.iter_modules(
        tillmark.queries.__path__, "tillmark.queries."
    ):
        members = vars(importlib.import_module(module_info.name))
        for sql_constant in [name for name in members if name.endswith("_SQL")]:
            name = sql_constant.removesuffix("_SQL").lower()
            yield name, ReferenceQuery(members[name], members[sql_constant])


REFERENCE_QUERIES = dict(_discover_reference_queries())
