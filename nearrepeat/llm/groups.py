"""Links within groups of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 2000) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of complete groups with the groups' bounds, from rows that are sorted by integer keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        joined = pa.concat_batches(held)
        bounds = group_bounds(joined, keys)
        if len(bounds) > 2:
            yield joined.slice(0, bounds[-2]), bounds[:-1]
            joined = joined.slice(bounds[-2])
        held = [joined]
        rows = max(rows, 2 * joined.num_rows) if len(bounds) == 2 else rows
    if held:
        joined = pa.concat_batches(held)
        yield joined, group_bounds(joined, keys)


def group_bounds(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Where each group of equal neighbouring keys begins, and the end."""
    new = np.zeros(batch.num_rows - 1, bool)
    for k in keys:
        v = batch.column(k).to_numpy()
        new |= v[1:] != v[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [batch.num_rows]])


def shared_keys(rows: DataFrame, key: str = "key") -> DataFrame:
    """The rows whose key at least one other row has; the rest never leaves its sort partition."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, matched = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is not None:
                batch = pa.concat_batches([last, batch])
            k = batch.column(key).to_numpy()
            same = k[1:] == k[:-1]
            found = np.zeros(len(k), bool)
            found[1:] = same
            found[:-1] |= same
            found[0] |= matched
            yield batch.slice(0, len(k) - 1).filter(pa.array(found[:-1]))
            last, matched = batch.slice(len(k) - 1), bool(found[-1])
        if last is not None and matched:
            yield last

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(keep, rows.schema)


def in_blocks(rows: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """Rows dealt to tasks by (key, lo, hi), so that every two rows of a key meet in some task.

    A key with up to ``block`` rows stays whole. A larger one is split at
    random into blocks and every two blocks meet, which bounds a task's memory
    whatever the size of the group.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    dealt = (rows.join(sizes, key).withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"lo": F.least("mine", "other"), "hi": F.greatest("mine", "other")})
             .drop("blocks", "mine", "other"))
    return dealt.repartition(key, "lo", "hi").sortWithinPartitions(key, "lo", "hi")


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever links of a group of n members connect, at most n - 1.

    ``linked(i, others)`` says which of the others i is linked with. Each
    member is compared only with those that nothing has reached yet.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            near = linked(i, left)
            links += [(i, j) for j in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links
