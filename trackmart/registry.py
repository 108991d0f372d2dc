"""Registry of all jobs by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trackmart.analytics import jobs as analytics
from trackmart.analytics import overviews
from trackmart.learning import jobs as learning
from trackmart.matching import jobs as matching
from trackmart.plans import jobs as plans
from trackmart.quality import jobs as quality
from trackmart.streaming import jobs as streaming
from trackmart.validation import jobs as validation
from trackmart.warehouse import jobs as warehouse

_MODULES = (
    validation,
    plans,
    quality,
    warehouse,
    streaming,
    analytics,
    overviews,
    matching,
    learning,
)

# Every public function in these modules is a job that takes a SparkSession and a data directory.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
