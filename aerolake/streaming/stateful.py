"""Per-site state carried across micro-batches.

Both operators keep a few values per site with ``applyInPandasWithState``.
Sites are dealt by hash into ``SITE_GROUPS`` groups; Spark shuffles each group's
rows to the task that owns its state, and a call handles all sites of a group at
once, since a call for each site takes far longer than its few rows.

* ``impute_last_value``: fill a null travel time from the site's previous
  imputed value, else 0.  State: each site's last imputed pair and its time.
* ``rolling_features``: lag, delta, rolling-mean and centred features.  State:
  each site's last three rows (a four-row frame includes the current row).

With ``in_order`` set, rows wait in the state until the watermark passes them,
so each site's rows are handled in event-time order whatever order they arrive
in; results come later by the watermark's delay.  Otherwise rows are handled at
once, in event-time order within their micro-batch.  With ``idle_ms`` set, a
site starts afresh after so long without a row, and its values are dropped once
the watermark shows this.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SITE_GROUPS = 256

# Rows that wait for the watermark, and the values carried for each site.
STATE = T.StructType([T.StructField("waiting", T.BinaryType()), T.StructField("carried", T.BinaryType())])


def _micros(ts: pd.Series) -> pd.Series:
    return pd.to_datetime(ts).astype("datetime64[us]").astype("int64")


def _packed(rows: pd.DataFrame) -> bytes | None:
    """Rows as an Arrow stream, to be kept in the state; None if there are none."""
    if rows.empty:
        return None
    table, out = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _unpacked(rows: bytes | None) -> pd.DataFrame:
    return pd.DataFrame() if rows is None else pa.ipc.open_stream(bytes(rows)).read_pandas()


def _due_rows(batches: Iterator[pd.DataFrame], waiting: bytes | None, state: GroupState, in_order: bool
              ) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The rows to handle now, oldest first, and those that still wait for the watermark."""
    frames = [b for b in (_unpacked(waiting), *batches) if len(b)]
    if not frames:
        return pd.DataFrame(), pd.DataFrame()
    rows = pd.concat(frames, ignore_index=True).sort_values("event_ts", kind="stable", ignore_index=True)
    if not in_order:
        return rows, rows.iloc[:0]
    due = _micros(rows["event_ts"]) <= state.getCurrentWatermarkMs() * 1000
    return rows[due].reset_index(drop=True), rows[~due]


def _after_carried(due: pd.DataFrame, carried: pd.DataFrame, keys: list[str], columns: dict[str, str],
                   idle_ms: int | None) -> pd.DataFrame:
    """Each site's carried rows, then its due ones.

    Adds ``_row``, the place among the due rows (-1 if carried), ``_site``, and
    ``_stretch``, which numbers the stretches of a site's rows between idle times.
    """
    own = due[keys].assign(ms=_micros(due["event_ts"]) // 1000, **{c: pd.to_numeric(due[c]) for c in columns})
    own["_row"] = np.arange(len(due))
    rows = pd.concat([carried.assign(_row=-1), own], ignore_index=True) if len(carried) else own
    rows = rows.astype({"ms": "int64", **columns})
    rows["_site"] = rows.groupby(keys, sort=False, dropna=False).ngroup()
    rows = rows.sort_values("_site", kind="stable", ignore_index=True)
    gap = rows.groupby("_site")["ms"].diff()
    rows["_stretch"] = (gap.isna() if idle_ms is None else gap.isna() | (gap >= idle_ms)).cumsum()
    return rows


def _own(rows: pd.DataFrame) -> pd.DataFrame:
    """The due ones of these rows, in their first order."""
    return rows[rows["_row"] >= 0].sort_values("_row", ignore_index=True)


def _with_state(df: DataFrame, keys: Sequence[str], schema: T.StructType, idle_ms: int | None, in_order: bool,
                handle: Callable[[pd.DataFrame, pd.DataFrame], tuple[pd.DataFrame, pd.DataFrame]]) -> DataFrame:
    """``handle`` turns due rows and the rows carried for their sites into results and the rows to carry on.

    Carried rows have the keys and their time ``ms``.
    """
    keys, out_cols = list(keys), schema.names

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting, packed = state.get if state.exists else (None, None)
        due, later = _due_rows(batches, waiting, state, in_order)
        carried = _unpacked(packed)
        if len(due):
            result, carried = handle(due, carried)
        timers = [-(-int(_micros(later["event_ts"]).iloc[0]) // 1000)] if len(later) else []
        if idle_ms is not None and len(carried):
            ends = carried.groupby(keys, dropna=False)["ms"].transform("max") + idle_ms
            active = ends > state.getCurrentWatermarkMs()
            carried = carried[active]
            timers += [int(ends[active].min())] if len(carried) else []
        if len(later) or len(carried):
            state.update((_packed(later), _packed(carried)))
            if timers:  # call again when the oldest waiting row is due or a site has been idle
                state.setTimeoutTimestamp(min(timers))
        elif state.exists:
            state.remove()
        if len(due):
            yield result[out_cols]

    timeout = GroupStateTimeout.EventTimeTimeout if in_order or idle_ms is not None else GroupStateTimeout.NoTimeout
    grouped = df.withColumn("_group", F.pmod(F.hash(*keys), F.lit(SITE_GROUPS)))
    return grouped.groupBy("_group").applyInPandasWithState(fn, schema, STATE, "append", timeout)


def impute_last_value(df: DataFrame, keys: Sequence[str] = ("lat", "lon"), current: str = "current_travel_time",
                      free_flow: str = "free_flow_travel_time", idle_ms: int | None = None, in_order: bool = False
                      ) -> DataFrame:
    """Add ``<col>_imputed`` for both travel times, carried per site across batches.

    Adds ``state_fresh`` (true when the site had no carried values).  The
    input needs an event-time watermark when ``idle_ms`` or ``in_order`` is set.
    """
    keys, times = list(keys), [current, free_flow]
    schema = T.StructType(list(df.schema.fields) + [
        T.StructField(f"{current}_imputed", T.LongType()), T.StructField(f"{free_flow}_imputed", T.LongType()),
        T.StructField("state_fresh", T.BooleanType()),
    ])

    def handle(due: pd.DataFrame, carried: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        rows = _after_carried(due, carried, keys, dict.fromkeys(times, "Int64"), idle_ms)
        rows[times] = rows.groupby("_stretch")[times].ffill().fillna(0)
        rows["state_fresh"] = ~rows["_stretch"].duplicated()
        own = _own(rows)
        for c in times:
            due[f"{c}_imputed"] = own[c].to_numpy("int64")
        due["state_fresh"] = own["state_fresh"]
        last = rows.drop_duplicates("_site", keep="last")
        if len(carried):  # rows older than the carried ones don't replace them
            last = pd.concat([rows[rows["_row"] < 0], last]).sort_values("ms", kind="stable").drop_duplicates("_site", keep="last")
        return due, last[[*keys, "ms", *times]]

    return _with_state(df, keys, schema, idle_ms, in_order, handle)


ROLL_INPUTS = ["label_aqi", "pm25", "pm10", "free_flow_speed", "free_flow_travel_time", "current_travel_time",
               "temperature", "humidity"]
ROLLING = ["pm25", "pm10", "free_flow_speed", "free_flow_travel_time", "current_travel_time"]
HISTORY = 3  # rows kept per site: a four-row frame includes the current row

FEATURE_FIELDS = [
    T.StructField("event_ts_sec", T.LongType()),
    T.StructField("aqi_lag_1", T.DoubleType()), T.StructField("aqi_lag_2", T.DoubleType()),
    T.StructField("aqi_delta_1", T.DoubleType()),
    *[T.StructField(f"{c}_roll_mean_4", T.DoubleType()) for c in ROLLING],
    T.StructField("temp_centered", T.DoubleType()), T.StructField("humidity_centered", T.DoubleType()),
]


def window_features(rows: pd.DataFrame, stretch: pd.Series) -> pd.DataFrame:
    """Features over the rows of each stretch, which are in event order."""
    before = [rows[ROLL_INPUTS], *(rows.groupby(stretch)[ROLL_INPUTS].shift(i) for i in range(1, HISTORY + 1))]
    known = sum(b.notna().astype("int64") for b in before)
    means = sum(b.fillna(0.0) for b in before) / known.where(known > 0)
    out = pd.DataFrame({"aqi_lag_1": before[1]["label_aqi"], "aqi_lag_2": before[2]["label_aqi"]})
    out["aqi_delta_1"] = rows["label_aqi"] - out["aqi_lag_1"]
    for c in ROLLING:
        out[f"{c}_roll_mean_4"] = means[c]
    for name, src in (("temp_centered", "temperature"), ("humidity_centered", "humidity")):
        out[name] = rows[src] - means[src]
    return out


def rolling_features(df: DataFrame, keys: Sequence[str] = ("lat", "lon"), idle_ms: int | None = None,
                     in_order: bool = False) -> DataFrame:
    """Sequence features per site, with the last three rows kept in state.

    The input needs an event-time watermark when ``idle_ms`` or ``in_order`` is set.
    """
    keys, df = list(keys), df.drop("event_ts_sec")
    schema = T.StructType(df.schema.fields + FEATURE_FIELDS)

    def handle(due: pd.DataFrame, carried: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        rows = _after_carried(due, carried, keys, dict.fromkeys(ROLL_INPUTS, "float64"), idle_ms)
        found = _own(pd.concat([rows["_row"], window_features(rows, rows["_stretch"])], axis=1)).drop(columns="_row")
        result = pd.concat([due, found], axis=1)
        result["event_ts_sec"] = _micros(due["event_ts"]) // 1_000_000
        return result, rows.groupby("_site").tail(HISTORY)[[*keys, "ms", *ROLL_INPUTS]]

    return _with_state(df, keys, schema, idle_ms, in_order, handle)
