"""Sets of rows whose amounts add up to a given total."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosscheck.workspace import materialize

# Amounts that one task compares for a group before the group's work is shared among several.
COMPARED_PER_PART = 2_000_000_000
# Sets that are handed over at once.
_SETS_PER_BATCH = 100_000


def _pairs(amounts: np.ndarray, missing: int, start: int) -> Iterator[np.ndarray]:
    """Positions of two rising ``amounts`` from ``start`` on that add up to ``missing``, a bounded number at a time."""
    if len(amounts) - start < 2 or not 2 * int(amounts[start]) <= missing <= 2 * int(amounts[-1]):
        return
    # The smaller amount is at most half of the sum, and the larger one at most the largest there is.
    low = max(start, int(np.searchsorted(amounts, missing - int(amounts[-1]))))
    high = int(np.searchsorted(amounts, missing // 2, "right"))
    wanted = missing - amounts[low:high]
    # Looked up in rising order, which is faster.
    begin = np.searchsorted(amounts, wanted[::-1])[::-1]
    hit = np.flatnonzero(amounts[np.minimum(begin, len(amounts) - 1)] == wanted)
    first = hit + low
    begin = np.maximum(begin[hit], first + 1)
    count = np.maximum(np.searchsorted(amounts, wanted[hit], "right") - begin, 0)
    ends = np.cumsum(count)
    done = 0
    while done < len(first):
        stop = max(done + 1, int(np.searchsorted(ends, ends[done] - count[done] + _SETS_PER_BATCH, "right")))
        n = count[done:stop]
        if n.any():
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield np.column_stack([np.repeat(first[done:stop], n), np.repeat(begin[done:stop], n) + place])
        done = stop


def _sets(amounts: np.ndarray, missing: int, size: int, start: int = 0, step: int = 1) -> Iterator[np.ndarray]:
    """Positions of ``size`` rising ``amounts`` that add up to ``missing``; the first is every ``step``-th from ``start`` on."""
    if size == 2:
        yield from _pairs(amounts, missing, start)
        return
    largest = int(amounts[-1])
    for i in range(start, len(amounts) - size + 1, step):
        amount = int(amounts[i])
        if size * amount > missing:
            return
        if amount + (size - 1) * largest >= missing:
            for found in _sets(amounts, missing - amount, size - 1, i + 1):
                yield np.column_stack([np.full(len(found), i), found])


def _search(within: Sequence[str], largest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def found_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.select(within)
            lines, totals = batch.column("lines"), batch.column("totals")
            amounts, numbers = (lines.values.field(f).to_numpy() for f in ("amount", "number"))
            ends, parts = lines.offsets.to_numpy(), batch.column("parts").to_pylist()
            rows, sums, sets, held = [], [], [], 0

            def output() -> pa.RecordBatch:
                chosen = groups.take(pa.array(np.repeat(rows, [len(s) for s in sets])))
                lengths = np.concatenate([np.full(len(s), s.shape[1]) for s in sets])
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("int32")
                members = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([s.ravel() for s in sets])))
                total = pa.array(np.repeat(np.array(sums, "int64"), [len(s) for s in sets]))
                return pa.RecordBatch.from_arrays([*chosen.columns, total, members], [*within, "total", "numbers"])

            for row, part in enumerate(batch.column("part").to_pylist()):
                own = slice(ends[row], ends[row + 1])
                order = np.argsort(amounts[own], kind="stable")
                sorted_amounts, own_numbers = amounts[own][order], numbers[own][order]
                for total in totals[row].as_py():
                    for size in range(2, min(largest, len(order)) + 1):
                        if size == 2 and part:
                            continue
                        for found in _sets(sorted_amounts, total, size, part if size > 2 else 0, parts[row]):
                            rows.append(row)
                            sums.append(total)
                            sets.append(own_numbers[found])
                            held += len(found)
                            if held >= _SETS_PER_BATCH:
                                yield output()
                                rows, sums, sets, held = [], [], [], 0
            if sets:
                yield output()

    return found_sets


def sets_with_total(
    lines: DataFrame, totals: DataFrame, within: Sequence[str], largest: int = 3, compared_per_part: int = COMPARED_PER_PART
) -> DataFrame:
    """Every set of two to ``largest`` different ``lines`` of one group whose amounts add up to a wanted total.

    ``lines`` have the group columns ``within``, an ``amount`` of up to 18 digits,
    two of them decimals, and any other columns; ``totals`` have the group columns
    and a ``total``. Returns one row per different total and set: the group
    columns, ``total`` and ``lines``, an array of the set's rows. Repeated rows are
    different lines; rows with a NULL amount, total or group column are in no set.

    A task holds the amounts and line numbers of a group, sorted by amount. It
    goes through all but the last two lines of a set, and looks the last one up by
    the amount still missing. Sets of three so cost the square of a group's lines
    in time, but nothing is written except the sets found. A group that needs more
    than ``compared_per_part`` comparisons is shared among several tasks.
    """
    if not 2 <= largest <= 9:
        raise ValueError("a set has two to nine lines")
    within = list(within)
    spark = lines.sparkSession
    values = F.struct(*[F.col(f"`{c}`") for c in lines.columns]).alias("line")
    # Written once, so that the line numbers stay what they are.
    numbered = lines.select(*within, F.col("amount").cast("decimal(18,2)").alias("amount"), values, F.monotonically_increasing_id().alias("number"))
    numbered = materialize(numbered.dropna(subset=[*within, "amount"]), "numbered-lines")
    # Whole hundredths; a total that does not fit is larger than nine amounts together can be.
    wanted = totals.select(*within, F.expr("try_cast(CAST(total AS decimal(38,2)) AS decimal(19,2))").alias("total")).dropna()
    wanted = wanted.groupBy(*within).agg(F.collect_set((F.col("total") * 100).try_cast("long")).alias("totals"))
    line = F.struct((F.col("amount") * 100).cast("long").alias("amount"), "number")
    groups = numbered.groupBy(*within).agg(F.collect_list(line).alias("lines")).where(F.size("lines") > 1).join(wanted, within)
    compared = F.size("totals") * F.pow(F.size("lines").cast("double"), F.lit(max(1, largest - 1)))
    parts = F.least(F.size("lines"), F.ceil(compared / compared_per_part).cast("int"))
    groups = groups.withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # A fixed number of partitions, since the work of a group does not show in its bytes.
    groups = groups.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *within, "part")
    schema = T.StructType([*[groups.schema[c] for c in within], T.StructField("total", T.LongType()), T.StructField("numbers", T.ArrayType(T.LongType()))])
    # The search travels by value, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    found = groups.mapInArrow(_search(within, largest), schema)
    found = found.withColumn("total", (F.col("total").cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast("decimal(38,2)"))
    # Only the sets found get their lines' other columns back.
    found = materialize(found.withColumn("set", F.monotonically_increasing_id()), "line-sets")
    members = found.select("set", F.explode("numbers").alias("number")).join(numbered.select("number", "line"), "number")
    members = members.groupBy("set").agg(F.collect_list("line").alias("lines"))
    return found.join(members, "set").select(*within, "total", "lines")
