"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame

from storelens.sources.files import delete_folder, work_dir

#: Folders written on the way to a table that ``stored_alone`` is about to write.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written to the shared work folder and read back.

    Spark then knows its size, and broadcasts it in joins only if it is small.
    """
    path = f"{work_dir(table.sparkSession)}/{name}-{uuid4().hex}"
    table.write.parquet(path)
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    return table.sparkSession.read.parquet(path)


def stored_alone(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """As ``stored`` of what ``build`` returns; all tables that it stored on the way are deleted."""
    outer = _on_the_way.set([])
    try:
        table = build()
        path = f"{work_dir(table.sparkSession)}/{name}-{uuid4().hex}"
        table.write.parquet(path)
    finally:
        made = _on_the_way.get()
        _on_the_way.reset(outer)
    for folder in made:
        delete_folder(table.sparkSession, folder)
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    return table.sparkSession.read.parquet(path)
