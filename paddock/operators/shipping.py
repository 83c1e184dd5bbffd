"""Make Python functions that run on executors independent of how the package is deployed.

Functions sent to Python workers are normally pickled by reference, which requires this
package to be installed on every executor.  Modules that define such functions register
themselves here so their functions (and the helpers they call) travel by value instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when they are sent to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
