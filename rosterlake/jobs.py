"""Job discovery for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from rosterlake import plans, streaming


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in `plans` and `streaming` that take `spark` and `data_dir`; no registration needed."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def writes_output(job: Callable[..., DataFrame]) -> bool:
    return "output_dir" in inspect.signature(job).parameters
