"""Named intermediate results that are built once, on first use, from any thread."""

from collections.abc import Callable, Iterable
from functools import wraps
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from markwise.session import run_concurrently
from markwise.sources.scratch import Scratch


class Stages:
    """Base of objects whose `stage` properties are DataFrames that depend on each other.

    Stages stay lazy, except those named in `stored`. These are written to scratch storage, so that
    several consumers, or two branches of one plan, do not each compute them. `close`, or the end of a
    `with` block, releases them.
    """

    def __init__(
        self, spark: SparkSession, stored: Iterable[str], scratch: Scratch | None
    ):
        self.spark = spark
        self._scratch = scratch
        self._owns_scratch = scratch is None
        self._stored = frozenset(stored)
        self._frames: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    @property
    def scratch(self) -> Scratch:
        """Where stored stages go."""
        with self._locks.setdefault("scratch", Lock()):
            self._scratch = self._scratch or Scratch(self.spark)
        return self._scratch

    def close(self) -> None:
        """Remove the stored stages, unless they lie in the caller's own scratch folder."""
        if self._owns_scratch and self._scratch:
            self._scratch.close()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exception: object) -> None:
        self.close()

    def given(self, **frames: DataFrame) -> Self:
        """Supply stages that are already known, before anything is built from them."""
        self._frames.update(frames)
        return self

    def together(self, *names: str) -> list[DataFrame]:
        """Several stages, built side by side."""
        return run_concurrently(self.spark, lambda name: getattr(self, name), names)

    def _is_built(self, name: str) -> bool:
        return name in self._frames

    def _once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._frames:
                frame = build()
                self._frames[name] = (
                    self.scratch.keep(frame, name) if name in self._stored else frame
                )
        return self._frames[name]


def stage(build: Callable[..., DataFrame]) -> property:
    """Declare a method of a `Stages` subclass as a stage."""

    @wraps(build)
    def get(self: Stages) -> DataFrame:
        return self._once(build.__name__, lambda: build(self))

    return property(get)
