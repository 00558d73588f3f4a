"""Fault injection helpers that make a job fail once at a chosen point."""

from types import ModuleType

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pytest import MonkeyPatch

from daychain.plans.keyed_table import KeyedTable


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


def fail_after(monkeypatch: MonkeyPatch, module: ModuleType, name: str) -> None:
    """Make the next call to a job fail after it has written its files."""
    original_job = getattr(module, name)

    def run_then_fail(*args, **kwargs):
        monkeypatch.setattr(module, name, original_job)
        original_job(*args, **kwargs)
        raise SimulatedCrash

    monkeypatch.setattr(module, name, run_then_fail)


def fail_before(monkeypatch: MonkeyPatch, target_class: type, name: str) -> None:
    """Make the next call to a method fail before the method runs."""
    original_method = getattr(target_class, name)

    def fail_once(*args, **kwargs):
        monkeypatch.setattr(target_class, name, original_method)
        raise SimulatedCrash

    monkeypatch.setattr(target_class, name, fail_once)


def fail_next_merge(monkeypatch: MonkeyPatch, table_name: str) -> None:
    """Make the next merge into the keyed table ``table_name`` fail."""
    original_merge = KeyedTable.merge

    def merge_or_fail(table, batch, changes):
        if not table.path.endswith(table_name):
            return original_merge(table, batch, changes)
        monkeypatch.setattr(KeyedTable, "merge", original_merge)
        raise SimulatedCrash

    monkeypatch.setattr(KeyedTable, "merge", merge_or_fail)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """``rows``, but each task that reads them fails at the end of its first attempt."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("first attempt")

    return df.mapInArrow(yield_then_fail, df.schema)
