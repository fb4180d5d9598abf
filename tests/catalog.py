"""Discover the built-in query functions and index them by name."""

from __future__ import annotations

import inspect
from importlib import import_module
from pathlib import Path

from leadledger import plans

_QUERY_MODULES = [
    import_module(f"{plans.__name__}.{path.parent.name}.queries")
    for path in sorted(Path(plans.__file__).parent.glob("*/queries.py"))
]

QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
