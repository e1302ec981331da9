"""Recover the rows that the merge rejected as late, without running a full backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.events import ENGAGEMENT, JSON, EventKind
from viewlake.operators.frames import union_by_name
from viewlake.operators.joins import lookup_join
from viewlake.operators.sieve import KeyPrefilter
from viewlake.plans.silver.attribution import attribute_full_rows, gather_evidence
from viewlake.plans.silver.merge import record_batch_stats
from viewlake.plans.silver.parsing import QUARANTINE_TABLE, get_latest_events, parse
from viewlake.plans.silver.tables import (
    LOAD_ORDER,
    SilverSnapshot,
    union_event_tables,
    table_name,
    typed_table,
)
from viewlake.session import cached, materialize, run_concurrently
from viewlake.sources.broker import OFFSET_COLUMNS
from viewlake.sources.store import Store, Transaction

RECOVERED_TABLE = "recovered_rows"

_ROW_KEY = [*OFFSET_COLUMNS, "ingested_at"]
_RECOVERED_SCHEMA = "src_topic string, src_partition int, src_offset bigint, ingested_at timestamp, event_id string, outcome string"


def recover_late_rows(silver: Store) -> None:
    """Upsert all fields of each quarantined late row, unless a newer version of its event exists.

    The same transaction moves the rows from the quarantine to `RECOVERED_TABLE`, each with its ``outcome``:
    ``superseded``, ``inserted``, ``updated`` or ``same_values``. Rows without an event ID or event time stay
    quarantined. Engagement is processed last, and its upserted rows are re-attributed.
    """
    with silver.transaction() as txn:
        txn.declare(RECOVERED_TABLE, _RECOVERED_SCHEMA)
        if QUARANTINE_TABLE not in txn:
            return
        late_df = txn[QUARANTINE_TABLE].filter("reason = 'late'")
        with cached(parse(late_df, drop_late=False)) as parsed_df:
            kinds = list(record_batch_stats(txn, parsed_df))
            if not kinds:
                return
            late_prefilter = KeyPrefilter.of([parsed_df], ["event_id"])
            non_engagement_kinds = [kind for kind in kinds if kind is not ENGAGEMENT]
            outcome_dfs = run_concurrently(
                silver.spark,
                lambda kind: _upsert_recovered_events(
                    txn, parsed_df, kind, late_prefilter
                ),
                non_engagement_kinds,
            )
            if ENGAGEMENT in kinds:
                outcome_dfs.append(
                    _upsert_recovered_events(txn, parsed_df, ENGAGEMENT, late_prefilter)
                )
        txn.append(
            RECOVERED_TABLE,
            late_df.join(union_by_name(outcome_dfs), _ROW_KEY, "left").fillna(
                {"outcome": "superseded"}
            ),
        )
        txn.replace(
            QUARANTINE_TABLE, None, txn[QUARANTINE_TABLE].filter("reason != 'late'")
        )


def build_recovery_report(silver: SilverSnapshot) -> DataFrame:
    """Return each recovered row with its event's current timestamps and, for upserted engagement, its play source."""
    recovered_prefilter = KeyPrefilter.of([silver[RECOVERED_TABLE]], ["event_id"])
    events_df = recovered_prefilter.caught(
        union_event_tables(
            silver, "event_id", "occurred_at", "received_at", "play_source"
        )
    )
    report_df = lookup_join(
        silver[RECOVERED_TABLE].select("*", table_name()),
        events_df,
        ["table_name", "event_id"],
    )
    return report_df.withColumn(
        "play_source", F.expr("if(outcome = 'superseded', null, play_source)")
    ).drop("table_name")


def _upsert_recovered_events(
    txn: Transaction,
    parsed_df: DataFrame,
    kind: EventKind,
    late_prefilter: KeyPrefilter,
) -> DataFrame:
    """Upsert the late events of one kind that are not superseded, and return their `_ROW_KEY` and outcome."""
    table = typed_table(kind)
    events_df = get_latest_events(parsed_df, kind)
    load_order = F.struct(*LOAD_ORDER)
    stored_df = late_prefilter.caught(table.read(txn))
    stored_order = F.when(F.col("src_offset").isNotNull(), load_order).alias(
        "stored_order"
    )
    stored_df = stored_df.select(
        "event_id", stored_order, _normalized_fields(kind).alias("stored")
    )
    outcome = F.when(F.isnull("stored"), "inserted").when(
        F.col("stored") == _normalized_fields(kind), "same_values"
    )
    upserts_df = materialize(
        events_df.join(stored_df, "event_id", "left")
        .filter(F.isnull("stored_order") | (F.col("stored_order") < load_order))
        .select(*events_df.columns, outcome.otherwise("updated").alias("outcome"))
    )
    if kind is ENGAGEMENT:
        # Upsert directly into the base table, since a pending row would keep the existing play source.
        table.fold(txn)
        with cached(
            attribute_full_rows(upserts_df, gather_evidence(SilverSnapshot(txn)))
        ) as attributed_df:
            table.upsert(txn, attributed_df)
    else:
        table.revise(txn, upserts_df)
    return upserts_df.selectExpr(
        f"'{kind.topic}' as src_topic",
        *OFFSET_COLUMNS[1:],
        "received_at as ingested_at",
        "outcome",
    )


def _normalized_fields(kind: EventKind) -> Column:
    """Return a struct of an event's fields, with JSON normalized to ignore whitespace and key order."""
    canonical_json = {
        name: F.to_json(F.try_parse_json(name))
        for name, type_ in kind.fields.items()
        if type_ == JSON
    }
    return F.struct(
        *(
            F.coalesce(canonical_json.get(name, name), name).alias(name)
            for name in kind.fields
        )
    )
