"""Memoization of Column expression builders.

Every expression node requires calls into the JVM, and a streaming job needs the same expressions in each micro-batch.
Columns are immutable, so they are safe to reuse.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark.sql.utils import get_active_spark_context

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize an expression builder. A Column is bound to one JVM, so the cache key includes the SparkContext."""

    @lru_cache(maxsize=32)
    def cached_build(_spark_context, *args, **kwargs):
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        return cached_build(get_active_spark_context(), *args, **kwargs)

    return wrapper
