"""Job discovery and the registry of jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from rainfare import plans, streaming

Job = Callable[..., DataFrame]


def get_folder_params(job: Job) -> dict[str, bool]:
    """Map each of a job's path parameters (all those after the session) to whether it is required."""
    _session, *params = inspect.signature(job).parameters.values()
    return {param.name: param.default is param.empty for param in params}


def discover_jobs(package: ModuleType) -> Iterator[Job]:
    """Yield the public functions that take ``spark`` and an input directory, excluding ``read_`` helpers."""
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and not name.startswith(("_", "read_"))
            ):
                parameters = inspect.signature(member).parameters
                if "spark" in parameters and (
                    "data_dir" in parameters or "input_dir" in parameters
                ):
                    yield member


JOBS: dict[str, Job] = {
    job.__name__: job
    for package in (plans, streaming)
    for job in discover_jobs(package)
}
