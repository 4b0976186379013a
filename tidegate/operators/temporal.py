"""Point-in-time lookups and trailing window aggregations without a range join.

A *probe* is a row to compute values for, as of its key and timestamp; *events* are the rows being
aggregated. Both have the key column, an integer timestamp ``ts`` and an ``id``. They are unioned
into one timeline per key and scanned once, so the cost is linear in the row count regardless of
window size. Duplicate rows count once. Every probe is returned; a probe with a null key or
timestamp matches no events.

Timelines with the same key column can share a ``sample`` from ``sample_timeline`` to detect hot
keys. ``derive_window_sample`` adapts it to windows on its other keys. If no sample is given, each
operator samples its own input.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tidegate.functions.times import period_start
from tidegate.operators.aggregates import Aggregate, Max, Min, Sum
from tidegate.operators.frames import to_select_exprs, with_columns, union_by_name
from tidegate.operators.ordered import RowFilter, OrderedRows, Sample

# The tie-break order determines whether a probe includes events with the same timestamp.
_EVENTS_FIRST = ("ts", "_is_probe", "id")
_PROBES_FIRST = ("ts", "_is_event", "id")


def _drop_null_key_or_ts(events: DataFrame, key: str) -> DataFrame:
    return events.where(f"{key} IS NOT NULL AND ts IS NOT NULL")


def _to_entry_and_exit_events(events: DataFrame, window_size: int) -> DataFrame:
    """Emit each event twice: at its own timestamp and at the last one whose window includes it."""
    exploded = events.selectExpr("*", "explode(array(false, true)) AS _leaving")
    return with_columns(
        exploded, ts=f"IF(_leaving, try_add(ts, {window_size}), ts)"
    ).where("ts IS NOT NULL")


def _to_probes_and_events(df: DataFrame, key: str, window_size: int) -> DataFrame:
    """Explode each row into a probe, an entry event and an exit event in a single table scan."""
    exploded = with_columns(
        df.selectExpr("*", "explode(array(NULL, false, true)) AS _leaving"),
        _is_event="_leaving IS NOT NULL",
        ts=f"IF(_leaving, try_add(ts, {window_size}), ts)",
    )
    return exploded.where(f"NOT _is_event OR ({key} IS NOT NULL AND ts IS NOT NULL)")


def _union_probe_events(
    probes: DataFrame, key: str, window_size: int, event_exprs: Mapping[str, str]
) -> DataFrame:
    """Return the probes plus derived events with only the key, ts, id and ``event_exprs`` set."""
    probe_exprs = {
        name: name for name in probes.columns if name not in (key, "ts", "id")
    }
    columns = {
        name: f"IF(_is_event, {event_exprs.get(name, 'NULL')}, {probe_exprs.get(name, 'NULL')})"
        for name in {**probe_exprs, **event_exprs}
    }
    return with_columns(_to_probes_and_events(probes, key, window_size), **columns)


def sample_timeline(
    key: str, *tables: DataFrame, subkeys: Sequence[str] = ()
) -> Sample:
    """Sample the given probes and events once, for reuse by all timelines built from them.

    ``subkeys`` columns are retained where present, for scans that group by one of them.
    """

    def select_key_columns(df: DataFrame) -> DataFrame:
        return df.select(
            key, "ts", "id", *(name for name in subkeys if name in df.columns)
        )

    return Sample.of(union_by_name(*map(select_key_columns, tables)))


def derive_window_sample(
    sample: Sample,
    key: str,
    window_size: int,
    is_probe: str,
    is_event: str,
    event_id: str,
) -> Sample:
    """Derive the ``outline`` sample for one trailing window from a stored sample of more tables.

    The ``is_probe`` and ``is_event`` predicates select the window's probes and events from the
    sampled rows. A row may match both.
    """

    def build_timeline(sampled_df: DataFrame) -> DataFrame:
        df = _to_probes_and_events(sampled_df, key, window_size).where(
            f"IF(_is_event, {is_event}, {is_probe})"
        )
        return with_columns(df, id=f"IF(_is_event, {event_id}, id)")

    # Three rows per input row is the fallback size estimate if nothing was sampled.
    return replace(sample.map(build_timeline), n_rows=3 * sample.n_rows).recounted()


def as_of(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    aggregates: Mapping[str, Aggregate],
    preceding: Mapping[str, Aggregate] | None = None,
    sample: Sample | None = None,
    keep: RowFilter | None = None,
) -> DataFrame:
    """For each probe, aggregate all events with the same key at or before its timestamp.

    The aggregated values must be null on probe rows, which holds for any event-only column. They
    may reference the ``preceding`` columns, which aggregate the events before each event.
    If no ``sample`` is given, the ``keep`` filter allows sampling in a single pass.
    """

    def build_timeline(probe_df: DataFrame, event_df: DataFrame) -> DataFrame:
        valid_events = _drop_null_key_or_ts(event_df, key)
        return union_by_name(
            with_columns(probe_df, _is_probe="true"),
            with_columns(valid_events, _is_probe="false"),
        )

    timeline = build_timeline(probes, events)
    if sample is None:
        timeline_sample = Sample.of(timeline.select(key, *_EVENTS_FIRST), keep)
    else:
        timeline_sample = sample.map(lambda df: build_timeline(df, df), copies=2)
    ordered = OrderedRows.of(timeline, [key], _EVENTS_FIRST, timeline_sample).distinct()
    if preceding:
        ordered = ordered.scan(before=preceding)
    result = ordered.scan(through=aggregates).rows.where("_is_probe")
    return result.selectExpr(*probes.columns, *aggregates)


def trailing(
    probes: DataFrame,
    events: DataFrame | None,
    key: str,
    window_size: int,
    aggregates: Mapping[str, Aggregate],
    sample: Sample | None = None,
    *,
    outline: Sample | None = None,
    own_events: Mapping[str, str] | None = None,
) -> DataFrame:
    """For each probe, aggregate the events with the same key in ``[ts - window_size, ts)``.

    Time is divided into blocks of ``window_size``, so a window is a suffix of one block plus a
    prefix of the next. Both are running aggregates. Values are never subtracted, so a very large
    value causes no floating-point error after it leaves the window.

    With ``own_events``, every probe is also an event, with the given ``column: expression`` pairs.
    This scans the table once, whereas passing it as both probes and events would scan it twice.
    """

    def add_block_column(df: DataFrame) -> DataFrame:
        return with_columns(df, _block=period_start("ts", window_size))

    def build_partial_aggregates(prefix: str, condition: str) -> dict[str, Aggregate]:
        return {
            f"{prefix}{name}": type(aggregate)(
                f"CASE WHEN {condition} THEN {aggregate.value} END"
            )
            for name, aggregate in aggregates.items()
        }

    if own_events is None:
        timeline = with_columns(probes, _is_event="false")
    else:
        timeline = _union_probe_events(probes, key, window_size, own_events)
    if events is not None:
        boundary_events = _to_entry_and_exit_events(
            _drop_null_key_or_ts(events, key), window_size
        )
        timeline = union_by_name(
            timeline, with_columns(boundary_events, _is_event="true")
        )
    if sample and not outline:
        outline = sample.map(
            lambda df: _to_probes_and_events(df, key, window_size), copies=3
        )
    block_sample = outline and outline.map(add_block_column)
    scanned = (
        OrderedRows.of(
            add_block_column(timeline), [key, "_block"], _PROBES_FIRST, block_sample
        )
        .distinct()
        .scan(
            before=build_partial_aggregates("_new_", "NOT _leaving"),
            after=build_partial_aggregates("_old_", "_leaving"),
        )
    )
    merged_exprs = {
        name: agg.merge(f"_old_{name}", f"_new_{name}")
        for name, agg in aggregates.items()
    }
    return scanned.rows.where("NOT _is_event").selectExpr(
        *probes.columns, *to_select_exprs(merged_exprs)
    )


def _compute_span_deltas(
    events: DataFrame,
    key: str,
    window_size: int,
    conditions: Sequence[str],
    sample: Sample,
) -> DataFrame:
    """Emit a ``_step`` of 1 at the start of each span in which an ID counts, and -1 at its end.

    ``_count`` holds the index of the condition. A span continues while consecutive matching events
    for the ID are at most ``window_size`` apart.
    """
    match_ts_exprs = {
        f"_met_{i}": f"CASE WHEN {condition} THEN ts END"
        for i, condition in enumerate(conditions)
    }
    match_times = events.selectExpr(key, "id", "ts", *to_select_exprs(match_ts_exprs))
    ordered = OrderedRows.of(match_times, [key, "id"], ["ts"], sample).distinct()
    scanned = ordered.scan(
        before={f"_previous{ts_col}": Max(ts_col) for ts_col in match_ts_exprs},
        after={f"_next{ts_col}": Min(ts_col) for ts_col in match_ts_exprs},
    )
    boundaries = []
    for i, ts_col in enumerate(match_ts_exprs):
        end_ts = f"try_add({ts_col}, {window_size})"
        is_span_start = f"_previous{ts_col} IS NULL OR try_add(_previous{ts_col}, {window_size}) < {ts_col}"
        is_span_end = f"_next{ts_col} IS NULL OR {end_ts} < _next{ts_col}"
        boundaries += [
            f"{i}, IF({is_span_start}, {ts_col}, NULL), 1",
            f"{i}, IF({is_span_end}, {end_ts}, NULL), -1",
        ]
    stack_expr = (
        f"stack({len(boundaries)}, {', '.join(boundaries)}) AS (_count, ts, _step)"
    )
    return scanned.rows.selectExpr(key, "id", stack_expr).where("ts IS NOT NULL")


def add_trailing_distinct_counts(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    window_size: int,
    counts: Mapping[str, str],
    like: DataFrame | None = None,
    outline: Sample | None = None,
) -> DataFrame:
    """For each probe, add exact counts of distinct ``id`` values in ``[ts - window_size, ts)``.

    Here an event's ``id`` is the entity to count, such as a user. ``counts`` maps each output column
    to its event filter. No sets are collected: each entity's events are merged into disjoint spans
    in which it counts, and the result is a running sum over span starts and ends. If ``events`` is
    expensive to compute, pass ``like`` as a proxy for hot key detection. Pass a precomputed sample
    as ``outline`` to skip sampling.
    """

    def filter_valid_events(df: DataFrame) -> DataFrame:
        return _drop_null_key_or_ts(df, key).where("id IS NOT NULL")

    tagged_probes = with_columns(probes, _is_event="false")
    events_to_sample = filter_valid_events(
        (events if like is None else like).selectExpr(key, "id", "ts")
    )
    boundary_events = with_columns(
        _to_entry_and_exit_events(events_to_sample, window_size), _is_event="true"
    )
    sample = outline or Sample.of(union_by_name(tagged_probes, boundary_events))
    entry_sample = sample.map(lambda df: df.where("NOT _leaving"))
    deltas = _compute_span_deltas(
        filter_valid_events(events),
        key,
        window_size,
        list(counts.values()),
        entry_sample,
    )

    totals = {name: Sum(f"IF(_count = {i}, _step, 0)") for i, name in enumerate(counts)}
    timeline = union_by_name(tagged_probes, with_columns(deltas, _is_event="true"))
    ordered = OrderedRows.of(timeline, [key], _PROBES_FIRST, sample)
    result = ordered.distinct().scan(through=totals).rows.where("NOT _is_event")
    return result.selectExpr(*probes.columns, *counts)
