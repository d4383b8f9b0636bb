"""Fold the rows of each group in order with the caller's own function."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.operators.scan import store_in_order


def _fold_sorted(batches: Iterable[pa.RecordBatch], n_by: int, init: Callable[[], Any], step: Callable[[Any, tuple], Any]) -> Iterator[tuple[tuple, Any]]:
    """Fold runs of rows whose first ``n_by`` values are equal; only one state is held."""
    key, state = None, None
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            if row[:n_by] != key:
                if key is not None:
                    yield key, state
                key, state = row[:n_by], init()
            state = step(state, row[n_by:])
    if key is not None:
        yield key, state


def _batches(rows: Iterable[tuple], schema: StructType, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    arrow, rows = to_arrow_schema(schema), iter(rows)
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)


def fold_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    init: Callable[[], Any],
    step: Callable[[Any, tuple], Any],
    finish: Callable[[Any], tuple],
    schema: str,
    merge: Callable[[Any, Any], Any] | None = None,
) -> DataFrame:
    """``functools.reduce`` per group: ``state = step(state, values)`` for each row in ``order``, from ``init()``.

    ``values`` are those of ``columns`` (NULL is None); ``finish(state)`` gives the
    values of ``schema``, which follow the columns ``by`` in the result, a row per group.
    NULL is a group like any other.

    Without ``merge`` one task folds a whole group, row by row.  With it the rows are cut into
    blocks in order, which are folded in parallel, each from ``init()``, and ``merge(earlier,
    later)`` puts the states of a group together in order.  For the same result, merging the states
    of two runs of rows must equal the state of the one followed by the other.
    """
    by, values, places = list(by), [f"_v{i}" for i in range(len(columns))], [f"_o{i}" for i in range(len(order))]
    needed = [*by, *[F.col(c).alias(v) for c, v in zip(columns, values)], *[F.col(c).alias(p) for c, p in zip(order, places)]]
    keys = rows.select(*by).schema
    out = StructType([*keys, *StructType.fromDDL(schema)])

    def result(folded: Iterable[tuple[tuple, Any]]) -> Iterator[pa.RecordBatch]:
        return _batches(((*key, *finish(state)) for key, state in folded), out)

    if merge is None:
        ready = rows.select(*needed).repartition(*by).sortWithinPartitions(*by, *places).select(*by, *values)
        return ready.mapInArrow(lambda b: result(_fold_sorted(b, len(by), init, step)), out)

    blocks = store_in_order(rows.select(*needed), [*by, *places], "_part", "_seq", "folds")
    blocks = blocks.repartition("_part").sortWithinPartitions("_part", "_seq").select("_part", *by, *values)
    partial = StructType([*StructType.fromDDL("_part int"), *keys, *StructType.fromDDL("_state binary")])

    def fold_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((*key, pickle.dumps(state)) for key, state in _fold_sorted(batches, len(by) + 1, init, step)), partial)

    def join(state: Any, row: tuple) -> Any:
        later = pickle.loads(row[0])
        return later if state is None else merge(state, later)

    states = blocks.mapInArrow(fold_blocks, partial).repartition(*by).sortWithinPartitions(*by, "_part")
    return states.select(*by, "_state").mapInArrow(lambda b: result(_fold_sorted(b, len(by), lambda: None, join)), out)
