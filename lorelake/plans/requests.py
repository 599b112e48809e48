"""Load logged requests into the mart, reconcile them, and deliver them to downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
)

from lorelake.errors import require
from lorelake.functions.arrays import null_to_empty_array
from lorelake.operators.grounding import DEFAULT_THRESHOLD, assess_log
from lorelake.operators.increments import filter_new_rows, exclude_existing_keys
from lorelake.operators.joins import lookup_join, apply_bloom_filter
from lorelake.operators.limits import require_within_limits
from lorelake.operators.ordinals import with_position
from lorelake.operators.requests import (
    ARRIVAL_ORDER,
    MEASURES,
    deduplicate_requests,
    find_rejected_requests,
    select_request_columns,
)
from lorelake.operators.rules import require_no_violations, require_same_rows
from lorelake.operators.sizing import has_small_files, is_broadcastable
from lorelake.operators.text_index import TextIndex
from lorelake.schemas import MART
from lorelake.storage.scratch import materialize, materialize_with_metrics
from lorelake.storage.store import (
    CommitMetadata,
    PartitionedWrite,
    Snapshot,
    TableStore,
    partition_value,
)
from lorelake.storage.upkeep import optimize_tables

FACTS = "fact_ai_request"
BRIDGE = "bridge_ai_request_technology"
REJECTED = "rejected_requests"
VERDICTS = "request_verdicts"
REQUESTS = "requests"

# Partition column of the request tables.
REQUEST_DATE_COLUMN = "request_date"

# Columns required to record a logged request.
RECORDED_COLUMNS = (
    "request_date",
    "request_timestamp",
    "logged_at",
    *MEASURES,
    "error_type",
    "model_name",
    "technology_ids",
    "question_fault",
)


def record_requests(
    mart: TableStore,
    ask_log: DataFrame,
    technologies: DataFrame,
    metadata: CommitMetadata | None = None,
    strict: bool = False,
) -> None:
    """Append a fact row and its bridge rows for each request not yet in the mart.

    A request with an invalid question or an unknown technology is quarantined in full. No
    question text is stored. The three tables are committed atomically, after the written bridge has
    been read back and compared with the log. With ``strict``, a value over the mart's limits fails the load.
    """
    if strict:
        require_within_limits({"request": ask_log})
    requests = deduplicate_requests(ask_log, *RECORDED_COLUMNS)
    requests = filter_new_rows(
        requests, mart, [FACTS, REJECTED], "request_id", REQUEST_DATE_COLUMN
    )
    rejected = materialize(find_rejected_requests(requests, technologies))
    first_key = mart.last_key(FACTS) + 1
    accepted = with_position(
        requests.join(rejected, "request_id", "anti"),
        ARRIVAL_ORDER,
        "request_key",
        first_key,
    )
    grounding = accepted.filter("citation_flag").selectExpr(
        "request_key", REQUEST_DATE_COLUMN, "explode(technology_ids) technology_id"
    )
    technology_keys = technologies.select("technology_id", "technology_key")

    def audit(staged: Snapshot) -> None:
        written = lookup_join(
            staged.added_since(mart, BRIDGE), technology_keys, "technology_key"
        )
        require_same_rows(
            grounding, written, "the bridge differs from the logged grounding ids"
        )

    bridge = lookup_join(
        grounding, technology_keys, "technology_id", "inner", keys_from=grounding
    )
    writes = {
        FACTS: PartitionedWrite(
            accepted.select(*MART[FACTS].names), REQUEST_DATE_COLUMN
        ),
        BRIDGE: PartitionedWrite(
            bridge.select(*MART[BRIDGE].names), REQUEST_DATE_COLUMN
        ),
        REJECTED: rejected,
    }
    mart.commit(append=writes, marks=metadata, audit=audit)
    optimize_tables(mart)


def filter_unrecorded_requests(mart: Snapshot, requests: DataFrame) -> DataFrame:
    """Return the requests whose ID is in neither the fact table nor the quarantine table, across all dates."""
    existing = [
        apply_bloom_filter(df, ["request_id"], requests)
        for df in mart.read_present(FACTS, REJECTED)
    ]
    return exclude_existing_keys(requests, existing, "request_id")


def read_facts_with_technology_keys(
    mart: Snapshot, requests: DataFrame | None = None
) -> DataFrame:
    """Read fact rows with their sorted ``technology_keys`` from the bridge, optionally filtered to ``requests``."""
    facts = mart.read(FACTS)
    bridge = mart.read(BRIDGE)
    if requests is not None:
        facts = materialize(
            apply_bloom_filter(facts, ["request_id"], requests).join(
                requests, "request_id", "semi"
            )
        )
        bridge = apply_bloom_filter(bridge, ["request_key"], facts)
    technology_keys = bridge.groupBy("request_key").agg(
        sort_array(collect_list("technology_key")).alias("technology_keys")
    )
    return facts.join(technology_keys, "request_key", "left").withColumn(
        "technology_keys", null_to_empty_array("technology_keys")
    )


def quarantine_requests(
    store: TableStore, ask_log: DataFrame, technologies: DataFrame
) -> None:
    """Overwrite the quarantine table with the requests that :func:`record_requests` would reject."""
    requests = select_request_columns(
        ask_log, "request_date", "technology_ids", "question_fault"
    )
    store.commit({REJECTED: find_rejected_requests(requests, technologies)})


def reconcile_out_of_domain(
    mart: TableStore,
    ask_log: DataFrame,
    chunks: DataFrame | TextIndex,
    terms: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    again: bool = False,
) -> dict[str, int]:
    """Clear the citation flag and delete the bridge rows of out-of-domain requests above the guard's key watermark.

    The retrieved chunk count is preserved because retrieval did happen. Only directories written since the last
    run are scanned, and only those for dates with an invalid citation are rewritten. Verdicts are stored in a
    separate table and are null for requests missing from ``ask_log``. Set ``again`` to reprocess all requests,
    for example after recalibration.
    """
    watermark = {} if again else mart.marks.get("guarded", {})
    last_key = watermark.get("request_key", 0)
    last_version = watermark.get("version", 0)
    if VERDICTS in mart and mart.last_key(FACTS) == last_key:
        return {"facts_updated": 0, "bridge_rows_deleted": 0}

    facts = mart.scan(FACTS, mart.folders(FACTS, since=last_version)).filter(
        col("request_key") > last_key
    )
    if last_key:
        (earliest_micros,) = facts.agg(unix_micros(F.min("request_timestamp"))).first()
        recent_log = ask_log.filter(
            col("requested_at") >= timestamp_micros(lit(earliest_micros))
        )
        ask_log = materialize(
            recent_log.select("request_id", "question").join(
                facts, "request_id", "semi"
            )
        )
    assessed = assess_log(
        deduplicate_requests(ask_log, "question"), chunks, terms, threshold
    )
    has_invalid_citation = col("citation_flag") & ~col("in_domain")
    verdicts, metrics = materialize_with_metrics(
        facts.select(
            "request_id", "request_key", REQUEST_DATE_COLUMN, "citation_flag"
        ).join(assessed, "request_id", "left"),
        wrongly_cited=count_if(has_invalid_citation),
        days=collect_set(
            when(has_invalid_citation, partition_value(REQUEST_DATE_COLUMN))
        ),
    )
    out_of_domain = verdicts.filter(~col("in_domain")).select(
        "request_key", lit(True).alias("off_topic")
    )

    def audit(staged: Snapshot) -> None:
        staged_facts, staged_bridge = (
            staged.scan(name, staged.folders(name, since=last_version))
            for name in (FACTS, BRIDGE)
        )
        grounded = (
            staged_facts.filter("citation_flag")
            .select("request_key")
            .union(staged_bridge.select("request_key"))
        )
        require_no_violations(
            grounded.join(out_of_domain, "request_key", "semi"),
            "an off-topic request is still grounded",
        )
        require(
            staged.rows(FACTS) == mart.rows(FACTS),
            "the correction would change the number of requests",
        )

    verdict_write = PartitionedWrite(
        verdicts.drop(REQUEST_DATE_COLUMN, "citation_flag"),
        None,
        mart.folders(VERDICTS) if again else (),
    )
    corrections = (
        _remove_grounding(mart, out_of_domain, metrics["days"], last_version)
        if metrics["days"]
        else {}
    )
    bridge_count_before = mart.rows(BRIDGE)
    new_watermark = {"request_key": mart.last_key(FACTS), "version": mart.version + 1}
    mart.commit(
        append={VERDICTS: verdict_write, **corrections},
        marks={"guarded": new_watermark},
        audit=audit,
    )
    return {
        "facts_updated": metrics["wrongly_cited"],
        "bridge_rows_deleted": bridge_count_before - mart.rows(BRIDGE),
    }


def _remove_grounding(
    mart: Snapshot, out_of_domain: DataFrame, dates: list[str], since_version: int
) -> dict[str, PartitionedWrite]:
    fact_dirs, bridge_dirs = (
        mart.folders(name, dates, since_version) for name in (FACTS, BRIDGE)
    )
    facts = mart.scan(FACTS, fact_dirs)
    bridge = mart.scan(BRIDGE, bridge_dirs)
    out_of_domain = materialize(out_of_domain)
    if in_place := not has_small_files(facts) and is_broadcastable(out_of_domain):
        out_of_domain = broadcast(out_of_domain)
    facts = facts.join(out_of_domain, "request_key", "left")
    facts = facts.withColumn(
        "citation_flag", col("citation_flag") & col("off_topic").isNull()
    ).drop("off_topic")
    return {
        FACTS: PartitionedWrite(
            facts, REQUEST_DATE_COLUMN, fact_dirs, in_place=in_place
        ),
        BRIDGE: PartitionedWrite(
            bridge.join(out_of_domain, "request_key", "anti"),
            REQUEST_DATE_COLUMN,
            bridge_dirs,
            in_place=in_place,
        ),
    }


def prepare_new_requests(store: Snapshot, requests: DataFrame) -> DataFrame:
    """Return the requests not yet in the request table, assigning the next surrogate keys in arrival order."""
    new_requests = filter_new_rows(
        requests.distinct(), store, [REQUESTS], "request_id", REQUEST_DATE_COLUMN
    )
    return with_position(
        new_requests, ARRIVAL_ORDER, "request_key", store.last_key(REQUESTS) + 1
    )


def load_requests(store: TableStore, ask_log: DataFrame) -> None:
    """Append every request that isn't loaded yet. Late-arriving requests also get new, higher keys."""
    requests = select_request_columns(
        ask_log, "request_date", "requested_at", "logged_at", *MEASURES, "model_name"
    )
    store.commit(
        append={
            REQUESTS: PartitionedWrite(
                prepare_new_requests(store, requests), REQUEST_DATE_COLUMN
            )
        }
    )


def deliver_new_requests(source: Snapshot, consumer: TableStore) -> None:
    """Deliver the requests above the consumer's watermark, committing the rows and the new watermark atomically."""
    run_number = consumer.marks.get("run_number", 0) + 1
    new_requests = source.read(REQUESTS).filter(
        col("request_key") > consumer.marks.get("request_key", 0)
    )
    consumer.commit(
        append={REQUESTS: new_requests.withColumn("run_number", lit(run_number))},
        marks={"run_number": run_number, "request_key": source.last_key(REQUESTS)},
    )
