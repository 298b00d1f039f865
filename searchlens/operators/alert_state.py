"""Alert delivery state with a cooldown.

Per alert, signals are processed in time order (a FIRE before a RESOLVE at
the same time). A FIRE is delivered when nothing was delivered before or
when at least ``cooldown`` minute boundaries separate it from the last
delivered FIRE; a delivered FIRE sets the state FIRING and counts. A
RESOLVE turns FIRING into RESOLVED; it does not restart the cooldown.

Only the first FIRE of a minute can be delivered and only the first RESOLVE
after a change can matter, so signals are first reduced, in parallel, to at
most three events per alert and minute. A day depends on the days before it
only through the cooldown carried across midnight (one of ``cooldown``
values) and whether a firing is still open, so days are folded in parallel
for every carry-in and then chained. The same transition rule serves the
streaming state.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.timecols import epoch_seconds

# The fold runs in Python workers; shipping this module by value means the
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRE, RESOLVE = "FIRE", "RESOLVE"
STATE_COLUMNS = ["alert_name", "last_fired", "last_resolved", "current_state", "fire_count"]
LATENESS = pd.Timedelta(hours=1)  # how late a streamed signal may arrive and still be put in order
STREAM_STATE = ("last_minute long, last_fired timestamp_ntz, last_resolved timestamp_ntz, current_state string, "
                "fire_count long, held string")
DELIVERY_SCHEMA = "alert_name string, fired_at timestamp_ntz, resolved_at timestamp_ntz"


@dataclass
class AlertState:
    last_minute: int | None = None
    last_fired: pd.Timestamp | None = None
    last_resolved: pd.Timestamp | None = None
    current_state: str | None = None
    fire_count: int = 0


def minute_index(ts: pd.Timestamp) -> int:
    return int(pd.Timestamp(ts).value // 60_000_000_000)


def step(state: AlertState, ts, action: str, cooldown: int = 15) -> bool:
    """Apply one signal to ``state``; returns True when a FIRE is delivered."""
    if action == FIRE:
        minute = minute_index(ts)
        if state.last_minute is None or minute - state.last_minute >= cooldown:
            state.last_minute = minute
            state.last_fired = ts
            state.current_state = "FIRING"
            state.fire_count += 1
            return True
        return False
    if action == RESOLVE and state.current_state == "FIRING":
        state.current_state = "RESOLVED"
        state.last_resolved = ts
    return False


def reduce_signals(signals: DataFrame) -> DataFrame:
    """At most three ordered events per alert and minute with the same
    effect on the state as all of that minute's signals: the first RESOLVE
    before the minute's first FIRE, that FIRE, and the first RESOLVE at or
    after it (or the minute's first RESOLVE when it has no FIRE)."""
    minute = F.floor(epoch_seconds(F.col("evaluated_at")) / 60).cast("long")
    s = signals.withColumn("_m", minute)
    fires = (s.filter(F.col("action") == FIRE).groupBy("alert_name", "_m")
              .agg(F.min("evaluated_at").alias("_fire")))
    resolves = s.filter(F.col("action") == RESOLVE).select("alert_name", "_m", "evaluated_at")
    joined = resolves.join(fires, ["alert_name", "_m"], "left")
    before = F.col("_fire").isNull() | (F.col("evaluated_at") < F.col("_fire"))
    res = (joined.groupBy("alert_name", "_m")
                 .agg(F.min(F.when(before, F.col("evaluated_at"))).alias("_r_before"),
                      F.min(F.when(~before, F.col("evaluated_at"))).alias("_r_after")))
    events = fires.join(res, ["alert_name", "_m"], "full")
    stacked = F.array(
        F.struct(F.col("_r_before").alias("t"), F.lit(0).alias("o"), F.lit(RESOLVE).alias("action")),
        F.struct(F.col("_fire").alias("t"), F.lit(1).alias("o"), F.lit(FIRE).alias("action")),
        F.struct(F.col("_r_after").alias("t"), F.lit(2).alias("o"), F.lit(RESOLVE).alias("action")))
    return (events.select("alert_name", "_m", F.inline(stacked))
                  .filter(F.col("t").isNotNull())
                  .select("alert_name", F.col("_m").alias("minute"), F.col("o").alias("order"),
                          F.col("t").alias("evaluated_at"), "action"))


DAY_MINUTES = 1440
BLOCK_DAYS = 7
SUMMARY_SCHEMA = ("alert_name string, day long, carry long, carry_out long, early_resolve timestamp_ntz, "
                  "deliveries long, ends_firing boolean")
BLOCK_DELIVERY_SCHEMA = "alert_name string, day long, fired_at timestamp_ntz, resolved_at timestamp_ntz, last boolean"


def run_block(events: pd.DataFrame, day: int, carry: int, cooldown: int, block_minutes: int = BLOCK_DAYS * DAY_MINUTES):
    """Fold one alert's reduced events of one block of time, given that no
    FIRE before minute ``carry`` of the block may be delivered (the cooldown
    of an earlier block's delivery).

    Returns the deliveries as [fired_at, resolved_at] pairs, the first
    RESOLVE before the block's first delivery (it ends a firing carried in),
    and the constraint carried into the next block.
    """
    allowed = day * block_minutes + carry
    deliveries, early_resolve, firing = [], None, False
    for minute, ts, action in zip(events["minute"], events["evaluated_at"], events["action"]):
        if action == FIRE:
            if minute >= allowed:
                deliveries.append([ts, None])
                allowed = minute + cooldown
                firing = True
        elif deliveries:
            if firing:
                deliveries[-1][1] = ts
                firing = False
        elif early_resolve is None:
            early_resolve = ts
    carry_out = max(0, allowed - (day + 1) * block_minutes)
    return deliveries, early_resolve, carry_out, firing


def _sorted_block(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["minute", "order"], kind="stable")


def _summarize_blocks(cooldown: int, block_minutes: int):
    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted_block(pdf)
        name, day = pdf["alert_name"].iloc[0], int(pdf["day"].iloc[0])
        start = day * block_minutes
        early_fire = bool(((pdf["action"] == FIRE) & (pdf["minute"] < start + cooldown - 1)).any())
        rows, first = [], None
        for carry in range(cooldown):
            if carry == 0 or early_fire:
                first = run_block(pdf, day, carry, cooldown, block_minutes)
            deliveries, early, carry_out, firing = first
            rows.append((name, day, carry, carry_out, early, len(deliveries), firing))
        out = pd.DataFrame(rows, columns=["alert_name", "day", "carry", "carry_out", "early_resolve", "deliveries",
                                          "ends_firing"])
        out["early_resolve"] = pd.to_datetime(out["early_resolve"])
        return out
    return summarize


def choose_carries(summaries: DataFrame) -> DataFrame:
    """Chain each alert's block summaries in time order: a block's carry-in
    follows from the block before (0 after a gap), and a firing left open is
    ended by a later block's early RESOLVE. It folds, with ``aggregate``, the
    alert's summaries sorted by block and carry, which number ``cooldown``
    per block with events."""
    entry = F.struct("day", "carry", "carry_out", "early_resolve", "deliveries", "ends_firing")
    per_alert = summaries.groupBy("alert_name").agg(F.array_sort(F.collect_list(entry)).alias("_s"))
    out_type = "array<struct<day: bigint, carry: bigint, patch_day: bigint, patch_resolve: timestamp_ntz>>"
    init = F.struct(F.lit(None).cast("long").alias("cur_day"), F.lit(0).cast("long").alias("need"),
                    F.lit(None).cast("long").alias("prev_day"), F.lit(0).cast("long").alias("prev_out"),
                    F.lit(False).alias("firing"), F.lit(None).cast("long").alias("open_day"),
                    F.array().cast(out_type).alias("out"))

    def merge(acc, e):
        new_block = acc["cur_day"].isNull() | (e["day"] != acc["cur_day"])
        carried = F.when(acc["prev_day"].isNotNull() & (e["day"] == acc["prev_day"] + 1), acc["prev_out"]) \
                   .otherwise(F.lit(0).cast("long"))
        need = F.when(new_block, carried).otherwise(acc["need"])
        match = e["carry"] == need
        patch = match & acc["firing"] & e["early_resolve"].isNotNull()
        delivered = match & (e["deliveries"] > 0)
        firing = F.when(delivered, e["ends_firing"]).when(patch, F.lit(False)).otherwise(acc["firing"])
        open_day = F.when(delivered, F.when(e["ends_firing"], e["day"])).otherwise(acc["open_day"])
        row = F.struct(e["day"].alias("day"), e["carry"].alias("carry"),
                       F.when(patch, acc["open_day"]).alias("patch_day"),
                       F.when(patch, e["early_resolve"]).alias("patch_resolve"))
        return F.struct(e["day"].alias("cur_day"), need.alias("need"),
                        F.when(match, e["day"]).otherwise(acc["prev_day"]).alias("prev_day"),
                        F.when(match, e["carry_out"]).otherwise(acc["prev_out"]).alias("prev_out"),
                        firing.alias("firing"), open_day.alias("open_day"),
                        F.when(match, F.concat(acc["out"], F.array(row))).otherwise(acc["out"]).alias("out"))

    folded = per_alert.select("alert_name", F.aggregate("_s", init, merge)["out"].alias("_out"))
    return folded.select("alert_name", F.inline("_out"))


def _replay_blocks(cooldown: int, block_minutes: int):
    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted_block(pdf)
        name, day, carry = pdf["alert_name"].iloc[0], int(pdf["day"].iloc[0]), int(pdf["carry"].iloc[0])
        deliveries, _, _, _ = run_block(pdf, day, carry, cooldown, block_minutes)
        n = len(deliveries)
        return pd.DataFrame({
            "alert_name": pd.Series([name] * n, dtype="object"),
            "day": pd.Series([day] * n, dtype="int64"),
            "fired_at": pd.Series(pd.to_datetime([d[0] for d in deliveries]), dtype="datetime64[us]"),
            "resolved_at": pd.Series(pd.to_datetime([d[1] for d in deliveries]), dtype="datetime64[us]"),
            "last": pd.Series([i == n - 1 for i in range(n)], dtype="bool")})
    return replay


def alert_deliveries(signals: DataFrame, cooldown: int = 15, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Delivered firings per alert, each with the RESOLVE that ended it.

    Blocks of ``block_days`` days are folded in parallel: each (alert, block)
    is folded for every cooldown that can be carried in from the block before
    (once when no FIRE falls in the block's first minutes), the per-block
    summaries are chained per alert (``cooldown`` rows per block), and each
    block is then replayed with its actual carry-in. No group holds more than
    one alert-block of reduced events (three per minute at most).
    """
    block_minutes = block_days * DAY_MINUTES
    events = reduce_signals(signals).withColumn("day", F.floor(F.col("minute") / block_minutes).cast("long"))
    summaries = events.groupBy("alert_name", "day").applyInPandas(_summarize_blocks(cooldown, block_minutes),
                                                                  SUMMARY_SCHEMA)
    choices = choose_carries(summaries)
    chosen = events.join(choices.select("alert_name", "day", "carry"), ["alert_name", "day"])
    per_day = chosen.groupBy("alert_name", "day").applyInPandas(_replay_blocks(cooldown, block_minutes),
                                                               BLOCK_DELIVERY_SCHEMA)
    patches = choices.filter(F.col("patch_day").isNotNull()).select(
        "alert_name", F.col("patch_day").alias("day"), F.lit(True).alias("last"), "patch_resolve")
    patched = per_day.join(patches, ["alert_name", "day", "last"], "left")
    return patched.select("alert_name", "fired_at",
                          F.coalesce(F.col("resolved_at"), F.col("patch_resolve")).alias("resolved_at"))


def alert_state(signals: DataFrame, cooldown: int = 15, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Per alert with at least one delivered FIRE: last fired and resolved
    times, current state and number of deliveries."""
    return state_from_deliveries(alert_deliveries(signals, cooldown, block_days))


def state_from_deliveries(deliveries: DataFrame) -> DataFrame:
    last = F.max_by(F.col("resolved_at"), F.col("fired_at"))
    return (deliveries.groupBy("alert_name")
                      .agg(F.max("fired_at").alias("last_fired"), F.max("resolved_at").alias("last_resolved"),
                           F.when(last.isNull(), "FIRING").otherwise("RESOLVED").alias("current_state"),
                           F.count(F.lit(1)).alias("fire_count"))
                      .select(*STATE_COLUMNS))


def fold_firings_state(key, batches, state):
    """Streaming fold of one alert's signals (``applyInPandasWithState``),
    with the same transition as the batch fold. Rows without an ``action``
    column are firings; FIRE comes before RESOLVE at equal times.

    Signals may arrive late. Those within LATENESS of the alert's newest one
    are held in the state, so that later ones can still be put before them;
    only older signals are settled for good. The state put out counts both, so
    it equals the batch fold of all signals that came in time. A signal later
    than that is applied when it comes."""
    (name,) = key
    st, signals = AlertState(), set()
    if state.exists:
        *values, held = state.get
        st, signals = AlertState(*values), {(pd.Timestamp(t), action) for t, action in json.loads(held)}
    for pdf in batches:
        actions = pdf["action"] if "action" in pdf.columns else [FIRE] * len(pdf)
        signals.update(zip(pd.to_datetime(pdf["evaluated_at"]), actions))  # a repeated signal changes nothing
    ordered = sorted(signals, key=lambda s: (s[0], s[1] != FIRE))
    settled = sum(t < ordered[-1][0] - LATENESS for t, _ in ordered)
    for ts, action in ordered[:settled]:
        step(st, ts, action)
    state.update((st.last_minute, st.last_fired, st.last_resolved, st.current_state, st.fire_count,
                  json.dumps([(t.value, action) for t, action in ordered[settled:]])))
    for ts, action in ordered[settled:]:
        step(st, ts, action)
    if st.fire_count:
        yield pd.DataFrame({"alert_name": [name], "last_fired": [st.last_fired],
                            "last_resolved": [st.last_resolved], "current_state": [st.current_state],
                            "fire_count": [st.fire_count]})
