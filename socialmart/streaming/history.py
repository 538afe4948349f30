"""Daily user extracts applied to the history as they arrive on a stream.

A day's extract may arrive over several micro-batches, so arriving rows are first
added to a stored buffer of pending extract rows. A day is complete once rows of a later
day have arrived, or when the caller states that the input is complete (``flush``). Until
then it stays pending, so an extract may also arrive over several runs. Complete days are merged in ascending ``as_of`` order with the batch merge's rules.
Rows of a day at or before the last merged day (a late or repeated extract) are refused
and stored in ``rejected_extracts`` with reason ``out_of_order``.

Every step is keyed by the micro-batch id or the day: a replayed batch finds its buffer
snapshot already written and its days already merged, so a restart neither loses nor
repeats a day.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.functions.columns import at
from socialmart.operators import scd2
from socialmart.plans import jobs
from socialmart.schemas import STG_USERS, USER_SNAPSHOTS, conform
from socialmart.session import stamp
from socialmart.sources.warehouse import Warehouse
from socialmart.streaming.sources import run_available

REJECTED = "rejected_extracts"
PENDING = "pending_extracts"
_APPLIED = "streamed_days"


def applied_days(wh: Warehouse) -> list[str]:
    """Stamps of the days merged so far, in order."""
    text = wh.get_value(_APPLIED)
    return text.split("\n") if text else []


def day_of(key: str) -> datetime:
    """The instant a day stamp stands for."""
    return datetime.strptime(key, "%Y%m%dT%H%M%S%fZ").replace(tzinfo=timezone.utc)


def _merge_day(wh: Warehouse, rows: DataFrame, day) -> str:
    key = stamp(day)
    staged = conform(scd2.staged_extract(rows, day), STG_USERS)
    wh.overwrite(staged, "stg_users", label=key)
    jobs.merge_staged_users(wh, day)
    done = applied_days(wh)
    if not done or done[-1] != key:
        wh.set_value(_APPLIED, "\n".join(done + [key]))
    return key


def buffer_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> DataFrame:
    """Add a micro-batch's extract rows to the pending buffer; returns the buffer.

    Batch rows of days already merged are refused; buffered rows of merged days are
    dropped. The buffer is written as a snapshot labelled with the batch id, so a
    replayed batch reuses it.
    """
    label = f"b{batch_id:09d}"
    cur = wh.current(PENDING)
    if cur is not None and cur[1] == label:
        return wh.read(PENDING)
    done = applied_days(wh)
    last = done[-1] if done else None
    rows = conform(batch, USER_SNAPSHOTS)
    if last is not None:
        late_cut = at(day_of(last))
        late = rows.where(F.col("as_of") <= late_cut)
        if not late.isEmpty():
            wh.write_batch(late.withColumn("reason", F.lit("out_of_order")), REJECTED,
                           f"{batch_id:09d}")
        rows = rows.where(F.col("as_of") > late_cut)
    old = wh.read(PENDING) if cur is not None else None
    if old is not None and last is not None:
        old = old.where(F.col("as_of") > at(day_of(last)))
    pending = rows if old is None else old.unionByName(rows)
    wh.overwrite(pending, PENDING, label=label)
    return wh.read(PENDING)


def apply_complete_days(wh: Warehouse, pending: DataFrame, flush: bool = False) -> list[str]:
    """Merge, in order, every buffered day that is complete: every day but the latest,
    or all of them with ``flush``. Returns the stamps merged by this call."""
    days = jobs.extract_days(pending)
    done = set(applied_days(wh))
    ready = days if flush else days[:-1]
    merged = []
    for day in ready:
        if stamp(day) in done:
            continue
        merged.append(_merge_day(wh, pending, day))
    return merged


def apply_extract_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> list[str]:
    """Buffer one micro-batch of extract rows and merge the days it completes."""
    return apply_complete_days(wh, buffer_batch(wh, batch, batch_id))


def flush(wh: Warehouse) -> list[str]:
    """Merge every buffered day: called once all rows of these days have arrived."""
    if not wh.exists(PENDING):
        return []
    return apply_complete_days(wh, wh.read(PENDING), flush=True)


def streaming_scd2_merge(stream: DataFrame, wh: Warehouse, checkpoint: str,
                         input_complete: bool = False) -> DataFrame:
    """Apply streamed user extracts to ``wh``'s history until the available input is
    processed; returns the stored history.

    The newest day stays pending, since more of its rows may come, unless ``input_complete``
    says that none will."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_extract_batch(wh, batch, batch_id)

    run_available(stream.writeStream.foreachBatch(on_batch), checkpoint)
    if input_complete:
        flush(wh)
    return wh.read("dim_users")
