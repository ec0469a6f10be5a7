"""Memoization for column expressions that are expensive to build."""

import functools
from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize ``build`` per SparkContext. Its arguments must be hashable.

    Building each expression node requires JVM calls, and nearly every report uses the same few
    hundred nodes. Columns are immutable, so they are safe to share.
    """

    @functools.lru_cache(maxsize=16)
    def cached_build(_context: SparkContext, *args, **kwargs) -> Built:
        return build(*args, **kwargs)

    @functools.wraps(build)
    def wrapper(*args, **kwargs) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
