"""Load selected catch, series and result files, and log row counts for each one.

All selected deliveries are loaded in one pass. The result matches loading them sequentially by
minimum ``row_id``: a new location or series row that appears in several deliveries is attributed
to the earliest one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from shoalbook.areas import resolve_area
from shoalbook.audits import names
from shoalbook.functions.csv_lines import is_damaged
from shoalbook.functions.text import match_key
from shoalbook.loads.assessments import published_results
from shoalbook.loads.captures import CAPTURE_DIMENSIONS, resolve_captures
from shoalbook.loads.ledger import DELIVERY_KEY, LEDGER_TABLE, loaded_files, with_layout
from shoalbook.loads.series import SERIES_DEDUP_KEY, SeriesLoader
from shoalbook.operators.joins import broadcast_if_small_result, join_null_safe
from shoalbook.operators.lineage import checkpoint
from shoalbook.operators.numbering import increasing_ids
from shoalbook.operators.rows import filled, union_all
from shoalbook.sources.deliveries import capture_rows, is_body_line, parse_series_rows
from shoalbook.sources.layouts import SERIES_LAYOUTS
from shoalbook.sources.schemas import DELIVERY_TABLES, SCHEMAS
from shoalbook.sources.shapes import empty_table
from shoalbook.sources.store import Store

DELIVERY_LOG_TABLE = "delivery_log"

_COUNT_COLUMNS = ("stored_rows", "no_species_rows", "new_locations")


class NamedDeliveryLoader:
    """Load a store's pending deliveries by file name."""

    def __init__(self, store: Store):
        self.store = store
        captures_df, series_df, lines_df = (
            (
                store.read(table)
                if store.has(table)
                else empty_table(store.spark, SCHEMAS[table])
            )
            for table in DELIVERY_TABLES
        )
        self.feeds = (
            with_layout(capture_rows(captures_df)),
            parse_series_rows(series_df, *SERIES_LAYOUTS),
            lines_df.filter(col("layout") == "results"),
        )
        is_record = is_body_line() & ~is_damaged(col("line"))
        all_rows_df = union_all(
            feed_df.select(*DELIVERY_KEY, "row_id", lit(is_counted).alias("is_counted"))
            for feed_df, is_counted in zip(self.feeds, (True, True, is_record))
        )
        deliveries_df = all_rows_df.groupBy(*DELIVERY_KEY).agg(
            F.min("row_id").alias("turn"),
            count_if("is_counted").alias("delivered_rows"),
        )
        self.deliveries = checkpoint(increasing_ids(deliveries_df, "delivery_no", 0))

    def first_names(self) -> list[str]:
        """Return the lexicographically first file name for each layout."""
        min_names_df = self.deliveries.groupBy("layout").agg(F.min("file_name"))
        return [name for _, name in min_names_df.collect()]

    def load(self, step_name: str, file_names: Sequence[str] | None) -> None:
        """Atomically load the named files (all if ``None``), skipping already loaded deliveries."""
        store = self.store.step(step_name)
        pending_df = broadcast_if_small_result(self._pending(file_names))
        if pending_df.isEmpty():
            return
        captures_df, series_df, lines_df = (
            feed_df.join(pending_df, DELIVERY_KEY) for feed_df in self.feeds
        )
        areas_df, *species_dfs = store.read_all(*CAPTURE_DIMENSIONS)
        official_captures_df = resolve_captures(captures_df, areas_df, *species_dfs)
        results_df = published_results(
            lines_df, *species_dfs, store.read("species_group")
        )
        results_df = checkpoint(
            resolve_area(results_df, areas_df).join(pending_df, DELIVERY_KEY)
        )
        call_no = (
            store.read(DELIVERY_LOG_TABLE)
            .agg(zeroifnull(F.max("call_no")) + 1)
            .first()[0]
        )

        with (
            store.alongside(
                unmatched_capture_codes=names.find_unmatched_codes(
                    captures_df, *species_dfs
                ),
                unmatched_series_names=names.find_unmatched_names(
                    series_df, *species_dfs
                ),
                unmatched_results=names.find_misclassified_records(
                    results_df, *species_dfs
                ),
            ),
            store.together(),
        ):
            new_locations_df, local_captures_df = _load_series(store, series_df)
            store.insert(
                "capture_fact",
                union_all(
                    [official_captures_df, local_captures_df.orderBy("turn", "row_id")]
                ),
            )
            current_results_df = results_df.withColumn("result_flag", lit("current"))
            store.insert("assessment_history", current_results_df, ["turn", "row_id"])

            target_table = when(col("layout") == "results", "assessment_history")
            ledger_columns = {
                "table_name": target_table.otherwise("capture_fact"),
                "run_id": lit(store.run_id),
            }
            store.append(
                LEDGER_TABLE,
                pending_df.withColumns({**ledger_columns, "streamed": lit(False)}),
            )
            counts_df = _count_per_delivery(
                pending_df,
                [official_captures_df, local_captures_df, results_df],
                new_locations_df,
            )
            store.append(
                DELIVERY_LOG_TABLE, counts_df.withColumn("call_no", lit(call_no))
            )

    def _pending(self, file_names: Sequence[str] | None) -> DataFrame:
        selected_df = self.deliveries
        if file_names is not None:
            selected_df = selected_df.filter(col("file_name").isin(list(file_names)))
            found_names = {
                row.file_name
                for row in selected_df.select("file_name").distinct().collect()
            }
            if missing_names := sorted(set(file_names) - found_names):
                raise FileNotFoundError(
                    f"These files were not delivered: {', '.join(missing_names)}."
                )
        target_tables = ("capture_fact", "assessment_history")
        loaded_df = union_all(
            loaded_files(self.store, table) for table in target_tables
        )
        return selected_df.join(loaded_df, DELIVERY_KEY, "left_anti")


def _load_series(store: Store, series_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert new locations and return their source deliveries and the series rows to append."""
    loader = SeriesLoader(store, SERIES_LAYOUTS)
    location_key = match_key("location_code").alias("key")
    variants_df = series_df.select(
        "delivery_no", "turn", "layout", "location_code", "common_name"
    )
    variants_df = checkpoint(variants_df.distinct().select("*", location_key))
    earliest_delivery_df = variants_df.groupBy("key").agg(F.min("turn").alias("turn"))
    first_seen_df = join_null_safe(
        variants_df, earliest_delivery_df, ["key", "turn"], "left_semi"
    )
    inserted_df = loader.register_locations(first_seen_df)
    new_locations_df = first_seen_df.join(
        inserted_df.select(location_key), "key"
    ).select("delivery_no", "key")

    new_rows_df = loader.unseen_rows(
        series_df, store.read("stock_location").union(inserted_df), variants_df
    )
    fact_columns = (
        name for name in new_rows_df.columns if name in SCHEMAS["capture_fact"]
    )
    new_rows_df = checkpoint(
        new_rows_df.select("delivery_no", "turn", "row_id", *fact_columns)
    )
    return new_locations_df.distinct(), _deduplicate_across_deliveries(new_rows_df)


def _deduplicate_across_deliveries(df: DataFrame) -> DataFrame:
    """Drop series rows whose key appears in an earlier delivery. Keys with a null are always kept.

    Only keys shared by multiple deliveries are joined, to avoid shuffling all rows for a few
    duplicates.
    """
    duplicate_keys_df = (
        df.filter(filled(*SERIES_DEDUP_KEY))
        .groupBy(*SERIES_DEDUP_KEY)
        .agg(F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"))
        .filter("first_turn < last_turn")
    )
    joined_df = join_null_safe(
        df,
        broadcast_if_small_result(duplicate_keys_df.drop("last_turn")),
        SERIES_DEDUP_KEY,
        "left",
    )
    return joined_df.filter("first_turn IS NULL OR turn = first_turn").drop(
        "first_turn"
    )


def _count_per_delivery(
    deliveries_df: DataFrame, inserted_dfs: list[DataFrame], new_locations_df: DataFrame
) -> DataFrame:
    no_species_expr = "int(species_id IS NULL) AS no_species_rows"
    count_dfs = [
        *(
            df.selectExpr("delivery_no", "1 AS stored_rows", no_species_expr)
            for df in inserted_dfs
        ),
        new_locations_df.selectExpr("delivery_no", "1 AS new_locations"),
        deliveries_df.select("delivery_no"),
    ]
    agg_exprs = (zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    return (
        union_all(count_dfs)
        .groupBy("delivery_no")
        .agg(*agg_exprs)
        .join(deliveries_df, "delivery_no")
    )
