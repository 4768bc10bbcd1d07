"""Streaming jobs for the ward feed of raw hourly messages (``schema.MONITOR_FEED``).

Features are computed by running the batch operators on each micro-batch plus the most recent stored
rows for its patients. Training and live scoring therefore share every feature definition, and a
skewed patient key is split across tasks, which a per-key state function could not do.

File order within a batch does not matter. A message is out of order if a later arrival for the same
patient has already been processed. It cannot change existing output, so it is treated as arriving
now and logged in ``out_of_order``. While that table is empty, results are independent of batching.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelrisk.model import StoredModel
from panelrisk.operators import scoring
from panelrisk.operators.cleaning import nan_as_null
from panelrisk.operators.frames import checkpoint, keep, union_all
from panelrisk.operators.joins import join_lookup, join_patients
from panelrisk.operators.ordering import with_prior_max
from panelrisk.operators.preprocessing import FeatureRecipe
from panelrisk.schema import (
    ARRIVAL_FIELDS,
    KEYS,
    PANEL_KEY_FIELDS,
    ROW_KEY,
    VARIABLES,
    columns_ddl,
)
from panelrisk.streaming.backlog import make_stepwise_handler
from panelrisk.streaming.latest_rows import LatestRows
from panelrisk.streaming.repeats import make_dedup_handler
from panelrisk.streaming.runtime import start
from panelrisk.streaming.sinks import append_batch

_MESSAGE_KEY = ("message_id", *ROW_KEY)
_ARRIVAL_ORDER = ("received_at", "message_id")
_ARRIVAL = f"struct({', '.join(_ARRIVAL_ORDER)})"
_IS_IDENTIFIED = "patient_id IS NOT NULL AND time_step IS NOT NULL"


class _RoutedMessages(NamedTuple):
    """One processing step's output: on-time features, and all other messages with a ``reason``."""

    features: DataFrame
    late: DataFrame
    unidentified: DataFrame


def _select_unidentified(messages: DataFrame) -> DataFrame:
    return messages.filter(f"NOT ({_IS_IDENTIFIED})").selectExpr(
        "*", "'unidentified' AS reason"
    )


def _flag_late(messages: DataFrame, history: DataFrame | None) -> DataFrame:
    """Set ``_late`` where an earlier arrival for the patient has the same or a later time step.

    ``history`` rows have no message ID or arrival time, so they sort before all new messages.
    """
    order_cols = [*_ARRIVAL_ORDER, "time_step"]
    combined = keep(
        messages if history is None else union_all([messages, history]),
        "patient_id",
        *order_cols,
    )
    arrivals = with_prior_max(combined, ["patient_id"], order_cols, "time_step")
    late_ids = arrivals.filter("time_step <= prior_max").selectExpr(
        "message_id", "true AS _late"
    )
    return join_lookup(
        messages, late_ids, ["message_id"], spread_by=ROW_KEY, how="left"
    )


def _flag_out_of_order(
    messages: DataFrame, last_arrivals: DataFrame | None
) -> DataFrame:
    """Set ``_overtaken`` where a previous batch contained a later arrival for the patient."""
    if last_arrivals is None:
        return messages.selectExpr("*", "false AS _overtaken")
    arrival_lookup = last_arrivals.selectExpr("patient_id", f"{_ARRIVAL} AS _last")
    flag_expr = f"coalesce({_ARRIVAL} < _last, false) AS _overtaken"
    return join_patients(messages, arrival_lookup, "left").selectExpr(
        "* EXCEPT (_last)", flag_expr
    )


def _start_feature_stream(
    feed: DataFrame,
    recipe: FeatureRecipe,
    folder: str,
    write_outputs: Callable[[_RoutedMessages, int], None],
    every: str | None,
) -> StreamingQuery:
    history_schema = (
        f"patient_id string, time_step bigint, {columns_ddl(recipe.variables)}"
    )
    history_table = LatestRows(
        f"{folder}/history",
        history_schema,
        ["patient_id"],
        "time_step",
        recipe.lookback,
    )
    arrivals_table = LatestRows(
        f"{folder}/last_arrivals",
        f"patient_id string, {ARRIVAL_FIELDS}",
        ["patient_id"],
        _ARRIVAL,
    )

    def process_step(messages: DataFrame, step_id: int) -> None:
        identified = messages.filter(_IS_IDENTIFIED)
        history, last_arrivals = (
            table.look_up(identified, before=step_id)
            for table in (history_table, arrivals_table)
        )
        flagged = _flag_out_of_order(_flag_late(identified, history), last_arrivals)
        on_time = keep(
            flagged.filter("_late IS NULL"), *_MESSAGE_KEY, *recipe.variables
        )
        combined = on_time if history is None else union_all([on_time, history])
        features = checkpoint(
            recipe.apply(combined, _MESSAGE_KEY).filter("message_id IS NOT NULL")
        )
        reason_expr = "IF(_overtaken, 'out_of_order', 'late') AS reason"
        late = flagged.filter("_late").selectExpr(*messages.columns, reason_expr)
        out_of_order = flagged.filter("_overtaken").selectExpr(
            *_MESSAGE_KEY, "received_at", reason_expr
        )

        write_outputs(
            _RoutedMessages(features, late, _select_unidentified(messages)), step_id
        )
        append_batch(out_of_order, folder, "out_of_order", step_id)
        arrivals_table.merge(keep(identified, "patient_id", *_ARRIVAL_ORDER), step_id)
        history_table.merge(keep(features, *ROW_KEY, *recipe.variables), step_id)

    return start(
        feed,
        folder,
        make_stepwise_handler(
            folder, make_dedup_handler(folder, "message_id", process_step)
        ),
        every,
    )


def engineer_features(
    feed: DataFrame, recipe: FeatureRecipe, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append one row per message to ``features``, routing messages with null keys to ``set_aside``.

    Late messages are flagged, have no features and do not affect other rows.
    """

    def write_outputs(batch: _RoutedMessages, batch_id: int) -> None:
        feature_dfs = [
            batch.late.selectExpr(*_MESSAGE_KEY, "true AS is_late"),
            batch.features.selectExpr("*", "false AS is_late"),
        ]
        append_batch(batch.unidentified, folder, "set_aside", batch_id)
        append_batch(union_all(feature_dfs), folder, "features", batch_id)

    return _start_feature_stream(feed, recipe, folder, write_outputs, every)


def raise_alerts(
    feed: DataFrame, model: StoredModel, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append a prediction per on-time message to ``scores``, routing the rest to ``set_aside``."""

    def write_outputs(batch: _RoutedMessages, batch_id: int) -> None:
        unscored = union_all([batch.unidentified, batch.late])
        scores = keep(
            scoring.score(batch.features, model), *_MESSAGE_KEY, *scoring.RESULT_COLUMNS
        )
        append_batch(unscored, folder, "set_aside", batch_id)
        append_batch(scores, folder, "scores", batch_id)

    return _start_feature_stream(
        feed, FeatureRecipe.of_inputs(model.inputs), folder, write_outputs, every
    )


def current_panel_table(folder: str) -> LatestRows:
    """Return the table maintained by :func:`upsert_panel`."""
    panel_schema = f"{PANEL_KEY_FIELDS}, {columns_ddl(VARIABLES)}, {ARRIVAL_FIELDS}"
    return LatestRows(f"{folder}/panel", panel_schema, ROW_KEY, version="message_id")


def upsert_panel(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the most recently sent message per patient and hour, regardless of arrival order."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = keep(
            batch_df.filter(_IS_IDENTIFIED),
            *KEYS,
            *VARIABLES,
            "message_id",
            "received_at",
        )
        append_batch(_select_unidentified(batch_df), folder, "set_aside", batch_id)
        current_panel_table(folder).merge(nan_as_null(updates), batch_id)

    return start(feed, folder, upsert_batch, every)
