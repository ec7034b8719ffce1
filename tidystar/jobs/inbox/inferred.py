"""Process delivered files without a declared schema by inferring each file's column types from its values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, when

from tidystar.functions.text import missing_to_null_sql
from tidystar.jobs.audit.trail import Clock, record_runs, with_run_timestamps, utc_now
from tidystar.jobs.cleaning import Transform
from tidystar.jobs.inbox.parsing import data_records, infer_types, parse_deliveries
from tidystar.jobs.inbox.runs import build_run_rows, get_pending_deliveries
from tidystar.jobs.inbox.schemas import SCHEMA_TYPES
from tidystar.models.audit import READ_FAILED, RUNS, SUCCEEDED
from tidystar.models.spec import Field, Table, id_field
from tidystar.operators.joins import join_dimension
from tidystar.plans.concurrency import run_concurrently
from tidystar.plans.workspace import materialize
from tidystar.sources.store import TableStore, Transaction

TYPED_CELLS = Table(
    "typed_cells",
    (
        id_field("delivery_id"),
        id_field("record_no"),
        Field("column_name"),
        Field("column_type"),
        *(
            Field(f"{name}_value", "bigint" if name == "long" else name)
            for name in SCHEMA_TYPES
        ),
    ),
    ("delivery_id", "record_no", "column_name"),
)


def parse_typed_records(inbox: DataFrame) -> DataFrame:
    """The data records of the readable files, each with its typed ``cells``. Of a repeated header the first counts."""
    file_schemas = (
        infer_types(inbox)
        .groupBy("delivery_id", "column_name")
        .agg(expr("min(struct(column_no, column_name, inferred_type)) AS found"))
        .groupBy("delivery_id")
        .agg(expr("sort_array(collect_list(found)) AS layout"))
    )
    records = data_records(
        parse_deliveries(inbox.join(materialize(file_schemas), "delivery_id")),
        ["delivery_id", "layout"],
    )
    raw_value = missing_to_null_sql("get(fields, it.column_no - 1)")
    typed_values = (
        f"if(it.inferred_type = '{t}', try_cast({raw_value} AS {t}), NULL) AS {t}_value"
        for t in SCHEMA_TYPES
    )
    cell = f"struct(it.column_name AS column_name, it.inferred_type AS column_type, {', '.join(typed_values)})"
    return records.selectExpr(
        "delivery_id", "record_no", f"transform(layout, it -> {cell}) AS cells"
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Count distinct records per delivery by hashing their typed values. Adding zero normalizes -0.0 to 0.0."""
    value = "coalesce(string(it.long_value), string(it.double_value + 0D), string(it.boolean_value), it.string_value)"
    digest = expr(f"unhex(sha2(to_json(transform(cells, it -> {value})), 256))")
    return records.groupBy("delivery_id").agg(
        count_distinct(digest).alias("count_of_distinct_records")
    )


def run_with_inferred_types(
    store: TableStore,
    inbox: DataFrame,
    transform: Transform | None = None,
    clock: Clock = utc_now,
) -> DataFrame:
    """Write the typed cells of pending deliveries, and audit each delivery with its distinct record count.

    ``transform`` takes and returns rows of ``TYPED_CELLS``; if it fails, nothing is committed and the deliveries stay
    pending. An unreadable file is audited with counts of 0. Returns the stored cells of all deliveries in ``inbox``,
    each with its file's ``distinct_records``.
    """

    def process_pending(tx: Transaction) -> None:
        start_time = clock()
        pending = get_pending_deliveries(tx, inbox)
        status = when(col("readable"), SUCCEEDED).otherwise(READ_FAILED)
        run_rows = build_run_rows(
            parse_deliveries(pending).withColumn("run_status", status)
        )
        records = materialize(parse_typed_records(pending))
        cells = records.selectExpr("delivery_id", "record_no", "inline(cells)")
        with_counts = run_rows.join(
            _deduplicate_records(records), "delivery_id", "left"
        )
        cells = transform(cells) if transform else cells
        written, run_rows = run_concurrently(
            tx.spark,
            lambda: tx.append(TYPED_CELLS, cells),
            lambda: materialize(with_counts),
        )
        if transform:
            processed_counts = written.groupBy("delivery_id").agg(
                count_distinct("record_no").alias("count_of_processed_records")
            )
            run_rows = run_rows.drop("count_of_processed_records").join(
                processed_counts, "delivery_id", "left"
            )
        record_runs(
            tx,
            with_run_timestamps(run_rows.fillna(0), start_time, clock()),
            order_by="delivery_id",
        )

    store.retrying(process_pending)
    inbox_runs = store.read(RUNS).join(inbox, "delivery_id", "semi")
    counts = inbox_runs.selectExpr(
        "delivery_id", "count_of_distinct_records AS distinct_records"
    )
    return join_dimension(
        store.read(TYPED_CELLS),
        counts,
        "delivery_id",
        how="inner",
        spread_by="record_no",
    )
